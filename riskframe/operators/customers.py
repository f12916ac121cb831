"""Per-customer aggregates. All use map-side partial aggregation, so skewed customer keys add no cost."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from riskframe.functions.numbers import to_double
from riskframe.functions.timestamps import (
    time_literal,
    parse_utc_timestamp,
    full_days_between,
)
from riskframe.operators.ranking import with_average_ranks
from riskframe.schema import CUSTOMER_ID, START_TIME, TRANSACTION_ID, require_columns
from riskframe.sources.workspace import materialize

RFM_MEASURES = ("recency", "frequency", "monetary")
RFM_RANKS = ("recency_rank", "frequency_rank", "monetary_rank")

# Detect constant amounts by comparing min and max, since rounding error would leave a tiny nonzero deviation.
_AMOUNT_STATISTICS_SQL = {
    "total_transaction_amount": "ifnull(sum(amount), 0)",
    "average_transaction_amount": "IF(min(amount) < max(amount), avg(amount), ifnull(min(amount), 0))",
    "transaction_count": "count(amount)",
    "std_dev_transaction_amount": "IF(min(amount) < max(amount), stddev_samp(amount), 0)",
}
AMOUNT_STATISTICS = tuple(_AMOUNT_STATISTICS_SQL)


def filter_known_customers(df: DataFrame, key: str = CUSTOMER_ID) -> DataFrame:
    return df.filter(col(key).isNotNull())


def amount_statistics() -> list[Column]:
    """Return sum, mean, count and sample standard deviation aggregates of a double `amount`, 0 where undefined."""
    return [expr(sql).alias(name) for name, sql in _AMOUNT_STATISTICS_SQL.items()]


def select_customer_amounts(
    transactions: DataFrame, key: str = CUSTOMER_ID, amount: str = "amount"
) -> DataFrame:
    """Select the key column and `amount` cast to double."""
    require_columns(transactions, [key, amount])
    return transactions.select(key, to_double(amount).alias("amount"))


def summarise_amounts(
    transactions: DataFrame, key: str = CUSTOMER_ID, amount: str = "amount"
) -> DataFrame:
    """Compute the four amount statistics for each non-null customer key."""
    amounts_df = filter_known_customers(
        select_customer_amounts(transactions, key, amount), key
    )
    return amounts_df.groupBy(key).agg(*amount_statistics())


def aggregate_debits_and_credits(
    transactions: DataFrame, key: str = CUSTOMER_ID, amount: str = "amount"
) -> DataFrame:
    """Compute each customer's count and absolute total of debits (positive) and credits (negative)."""
    amounts_df = filter_known_customers(
        select_customer_amounts(transactions, key, amount), key
    )
    return amounts_df.groupBy(key).agg(
        expr("count_if(amount > 0) AS debit_count"),
        expr("sum(IF(amount > 0, amount, 0)) AS debit_total"),
        expr("count_if(amount < 0) AS credit_count"),
        expr("sum(IF(amount < 0, -amount, 0)) AS credit_total"),
    )


def events(
    transactions: DataFrame,
    key: str = CUSTOMER_ID,
    transaction: str = TRANSACTION_ID,
    time: str = START_TIME,
    amount: str = "amount",
) -> DataFrame:
    """Return each transaction's `customer_id` and its contribution to `last_time`, `frequency` and `monetary`."""
    require_columns(transactions, [key, transaction, time, amount])
    return transactions.select(
        col(key).alias(CUSTOMER_ID),
        parse_utc_timestamp(transactions.schema[time]).alias("last_time"),
        col(transaction).isNotNull().cast("long").alias("frequency"),
        greatest(to_double(amount), lit(0.0)).alias("monetary"),
    )


def activity_totals() -> list[Column]:
    """Return the aggregate expressions that combine `events` or partially aggregated activity."""
    return [
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in ("frequency", "monetary")),
    ]


def aggregate_activity(activity_df: DataFrame, *keys: Column | str) -> DataFrame:
    return activity_df.groupBy(*keys).agg(*activity_totals())


def activity(transactions: DataFrame, **columns: str) -> DataFrame:
    """Compute each customer's latest valid timestamp, count of non-null transaction IDs and sum of debits.

    Rows with a null customer ID form their own group, because their timestamps count towards the snapshot.
    `columns` overrides the input column names, as in `events`.
    """
    return aggregate_activity(events(transactions, **columns), CUSTOMER_ID)


def snapshot() -> Column:
    """Return the aggregate for the reference time: the latest `last_time` plus one day, so recency starts at 1."""
    return F.max("last_time") + expr("INTERVAL 1 DAY")


def snapshot_time(customers: DataFrame) -> str | None:
    """Return `snapshot` as a string, since the day after a sentinel like 9999-12-31 would overflow a datetime."""
    return customers.agg(snapshot().cast("string")).first()[0]


def with_recency(customers: DataFrame, snapshot_ts: str | None) -> DataFrame:
    """Drop null customer IDs and add `recency` in whole days before `snapshot_ts`; null if a timestamp is missing."""
    recency = full_days_between(col("last_time"), time_literal(snapshot_ts))
    other_columns = customers.drop(CUSTOMER_ID, "last_time").columns
    return filter_known_customers(customers).select(
        CUSTOMER_ID, "last_time", recency.alias("recency"), *other_columns
    )


def compute_rfm(
    transactions: DataFrame, **columns: str
) -> tuple[DataFrame, str | None]:
    """Return each customer's recency, frequency and monetary value, along with the snapshot time.

    Transactions are scanned once and the aggregates are materialized, so the result is cheap to reuse.
    `columns` overrides the input column names, as in `events`.
    """
    customers = materialize(activity(transactions, **columns))
    snapshot_ts = snapshot_time(customers)
    return with_recency(customers, snapshot_ts).drop("last_time"), snapshot_ts


def with_rfm_score(
    rfm: DataFrame, add_ranks: Callable[..., DataFrame] = with_average_ranks
) -> DataFrame:
    """Add the three RFM ranks and their sum, `rfm_score`; higher means more engaged.

    Monetary value is ranked in whole cents, so floating-point summation order cannot break a tie.
    """
    measures = (-col("recency"), col("frequency"), F.round(col("monetary") * 100))
    return add_ranks(rfm, dict(zip(RFM_RANKS, measures))).withColumn(
        "rfm_score", expr(" + ".join(RFM_RANKS))
    )
