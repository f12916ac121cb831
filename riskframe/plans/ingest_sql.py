"""DuckDB SQL equivalents of the `ingest` jobs."""

from riskframe.functions.numbers import MISSING_TOKENS
from riskframe.plans.shared_sql import (
    FEED_CTE,
    HISTORY_CTE,
    NUMERIC_FIELDS,
    TEXT_FIELDS,
    amount_statistics_query,
    parse_decimal_expr,
    each,
    union,
)
from riskframe.schema import EXPORT_HEADER, FIELDS, MONEY_COLUMNS

_FIELD = '("([^"]|"")*"|[^",]*)'
_WHOLE_FIELDS = [name for name in NUMERIC_FIELDS if name not in MONEY_COLUMNS]
_NUMBER = parse_decimal_expr("@")
_WHOLE_NUMBER = f"IF({_NUMBER} % 1 = 0, TRY_CAST({_NUMBER} AS INT), NULL)"

_LINES = f"""
split AS (
    SELECT line_id, regexp_full_match(line_text, '{_FIELD}(,{_FIELD}){{15}}') AS well_formed,
        [IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)] AS fields
    FROM transaction_csv_lines WHERE line_text NOT IN ('', '{EXPORT_HEADER}')),
lines AS MATERIALIZED (
    SELECT line_id, well_formed, {each(f"IF(@ IN {MISSING_TOKENS}, NULL, @) AS @", FIELDS)}
    FROM (SELECT *, {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(FIELDS, 1))} FROM split))"""

INGEST_TRANSACTION_CSV = f"""
WITH {_LINES},
typed AS (
    SELECT * REPLACE ({each(f"{_NUMBER} AS @", MONEY_COLUMNS)}, {each(f"{_WHOLE_NUMBER} AS @", _WHOLE_FIELDS)}) FROM lines),
judged AS (
    SELECT typed.*, CASE WHEN NOT typed.well_formed THEN 'malformed'
        WHEN {each("lines.@ IS NOT NULL AND typed.@ IS NULL", NUMERIC_FIELDS, " OR ")} THEN 'bad_number'
        ELSE 'loaded' END AS status
    FROM typed JOIN lines USING (line_id))
SELECT line_id, status, {each("IF(status = 'loaded', @, NULL) AS @", FIELDS)} FROM judged"""

_IS_INTEGER = (
    "regexp_full_match(@, '[+-]?[0-9]+') AND TRY_CAST(@ AS BIGINT) IS NOT NULL"
)
_KIND_COUNTS = f"""
    SELECT '@' AS column_name, count(*) - count(@) AS missing_count,
        count(*) FILTER ({_IS_INTEGER}) AS integer_count, count({_NUMBER}) - integer_count AS decimal_count,
        count(@) - count({_NUMBER}) AS text_count
    FROM lines WHERE well_formed"""

INFER_CSV_TYPES = f"""
WITH {_LINES}
SELECT *, CASE WHEN text_count > 0 THEN 'string' WHEN integer_count > 0 AND decimal_count = 0 THEN 'bigint'
    ELSE 'double' END AS inferred_type
FROM ({union(_KIND_COUNTS, FIELDS)})"""

_COERCED = f"SELECT line_id, '@' AS column_name, {_NUMBER} AS number_value FROM lines WHERE well_formed"
COERCE_NUMERIC = f"""
WITH {_LINES}
SELECT * FROM ({union(_COERCED, FIELDS)})
QUALIFY count(number_value) OVER (PARTITION BY column_name) > 0"""

CSV_ROUND_TRIP = f"""
WITH {HISTORY_CTE}
SELECT * REPLACE ({each(f"IF(@ IN {MISSING_TOKENS}, NULL, @) AS @", TEXT_FIELDS)}) FROM history"""

MERGE_TRANSACTION_FEED = f"""
WITH {HISTORY_CTE}, {FEED_CTE}
SELECT {", ".join(FIELDS)}, origin, row_order
FROM (SELECT *, 'history' AS origin FROM history UNION ALL BY NAME SELECT *, 'feed' AS origin FROM feed)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY origin, arrived_at DESC, row_order DESC) = 1"""

REFRESH_CUSTOMER_STATS = amount_statistics_query(f"({MERGE_TRANSACTION_FEED})")
