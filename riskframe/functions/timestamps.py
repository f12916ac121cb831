"""Event-time helpers. Timestamps are `timestamp_ntz`, so they are independent of the system and session time zones."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, extract, lit, trunc
from pyspark.sql.types import StringType, StructField, TimestampType

from riskframe.functions.sql import quoted

# Checks the format only. The cast rejects invalid dates and times.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def parse_local_timestamp(field: StructField) -> Column:
    """Parse a column as wall-clock time, ignoring any UTC offset. Unparseable strings become null.

    The accepted format is `YYYY-MM-DD`, `T` or a space, `HH:MM:SS`, then optionally `Z` or an offset like `+03:00`.
    Timestamp columns pass through, in UTC.
    """
    quoted_name = quoted(field.name)
    if isinstance(field.dataType, StringType):
        return expr(
            f"IF({quoted_name} RLIKE r'{_TIMESTAMP_PATTERN}', TRY_CAST(left({quoted_name}, 19) AS TIMESTAMP_NTZ), NULL)"
        )
    if isinstance(field.dataType, TimestampType):
        return expr(
            f"timestampadd(MICROSECOND, unix_micros({quoted_name}), TIMESTAMP_NTZ '1970-01-01')"
        )
    return expr(f"CAST({quoted_name} AS TIMESTAMP_NTZ)")


def parse_utc_timestamp(field: StructField) -> Column:
    """Parse a column and convert it to UTC, assuming UTC if there is no offset. Unparseable strings become null."""
    if not isinstance(field.dataType, StringType):
        return parse_local_timestamp(field)
    quoted_name = quoted(field.name)
    offset = f"TRY_CAST(right({quoted_name}, 6) AS INTERVAL HOUR TO MINUTE)"
    return parse_local_timestamp(field) - expr(
        f"IF(octet_length({quoted_name}) = 25, {offset}, INTERVAL '0' MINUTE)"
    )


def time_literal(moment: datetime | str | None) -> Column:
    """Build a literal from a naive UTC timestamp. `F.lit` alone would interpret a datetime in the system time zone."""
    return lit(moment and str(moment)).cast("timestamp_ntz")


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from `start` to `end`, rather than calendar days."""
    return extract(lit("DAY"), end - start).cast("long")


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")
