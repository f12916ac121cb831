"""Calendar features extracted from the transaction timestamp."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    format_string,
    hour,
    month,
    raise_error,
    when,
    year,
)
from pyspark.sql.types import StructField

from riskframe.features.base import Step
from riskframe.functions.timestamps import parse_utc_timestamp, parse_local_timestamp
from riskframe.schema import START_TIME

_FIELD_EXTRACTORS = {
    "transaction_hour": hour,
    "transaction_day": dayofmonth,
    "transaction_month": month,
    "transaction_year": year,
}
CALENDAR_FIELDS = tuple(_FIELD_EXTRACTORS)


def _validate_timestamp(timestamp: Column, field: StructField, strict: bool) -> Column:
    if not strict:
        return timestamp
    raw_value = col(field.name)
    parse_error = raise_error(
        format_string(f"unreadable {field.name}: '%s'", raw_value)
    )
    return when(raw_value.isNotNull(), coalesce(timestamp, parse_error))


@dataclass(eq=False)
class CalendarFieldExtractor(Step):
    """Replaces a timestamp column, if present, with its hour, day, month and year, ignoring any UTC offset.

    Unparseable timestamps produce nulls, or fail the job if `strict` is set.
    """

    column: str = START_TIME
    strict: bool = False

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.column not in df.columns:
            return df
        field = df.schema[self.column]
        parsed_df = df.withColumn(
            self.column,
            _validate_timestamp(parse_local_timestamp(field), field, self.strict),
        )
        return parsed_df.withColumns(
            {name: extract(self.column) for name, extract in _FIELD_EXTRACTORS.items()}
        ).drop(self.column)


def with_parsed_time(
    df: DataFrame, column: str = START_TIME, strict: bool = False
) -> DataFrame:
    """Add the UTC timestamp `started_at` and a `time_status` of `ok`, `missing` or `unreadable`."""
    field = df.schema[column]
    status = when(col(column).isNull(), "missing").when(
        col("started_at").isNull(), "unreadable"
    )
    parsed_df = df.withColumn(
        "started_at", _validate_timestamp(parse_utc_timestamp(field), field, strict)
    )
    return parsed_df.select(
        *df.columns, status.otherwise("ok").alias("time_status"), "started_at"
    )
