"""Strict numeric parsing of strings and handling of missing-value tokens."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskframe.functions.sql import quoted

# Tokens that spreadsheet and dataframe tools write to CSV for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def null_if_missing(column: str) -> Column:
    """Replace missing-value tokens with null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"IF({quoted(column)} IN ({tokens}), NULL, {quoted(column)})")


def parse_double(column: str) -> Column:
    """Parse a string column as a double, returning null for invalid or non-finite values.

    A plain cast would also accept surrounding whitespace, `NaN`, hexadecimal and suffixes such as `1d`.
    """
    quoted_name = quoted(column)
    parsed = f"IF({quoted_name} RLIKE r'{_DECIMAL_PATTERN}', CAST({quoted_name} AS DOUBLE), NULL)"
    return expr(f"nullif(nullif({parsed}, DOUBLE('Infinity')), DOUBLE('-Infinity'))")


def parse_integer(column: str) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer, returning null for invalid values."""
    quoted_name = quoted(column)
    return expr(
        f"IF({quoted_name} RLIKE r'{_INTEGER_PATTERN}', TRY_CAST({quoted_name} AS BIGINT), NULL)"
    )


def to_double(column: str) -> Column:
    """Cast a numeric column to double, replacing NaN with null."""
    return expr(f"nanvl(CAST({quoted(column)} AS DOUBLE), NULL)")
