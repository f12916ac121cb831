"""Point-in-time borrower features as of each loan's issue time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from riskframe.functions.timestamps import full_days_between
from riskframe.operators.customers import aggregate_activity, events
from riskframe.operators.ranking import with_running_totals
from riskframe.schema import CUSTOMER_ID, require_columns


def with_point_in_time_rfm(
    loans: DataFrame,
    transactions: DataFrame,
    key: str = "loan_id",
    time_col: str = "issued_at",
) -> DataFrame:
    """Add `recency`, `frequency` and `monetary` over the customer's transactions strictly before `time_col`.

    Loans with no prior transactions are dropped. This is an as-of join: loans and transactions are unioned into one
    timeline per customer and features come from its running totals, which avoids joining loans to each transaction.
    """
    require_columns(loans, [key, CUSTOMER_ID, time_col], "the loans")
    payments = aggregate_activity(
        events(transactions), CUSTOMER_ID, col("last_time").alias("time")
    )
    loan_events = loans.select(
        CUSTOMER_ID,
        col(time_col).alias("time"),
        col(key).alias("key"),
        struct("*").alias("loan"),
    )
    loan_events = loan_events.withColumns(
        {"frequency": lit(0), "monetary": lit(0.0), "is_payment": lit(False)}
    )
    timeline = payments.withColumn("is_payment", lit(True)).unionByName(
        loan_events, allowMissingColumns=True
    )
    timeline = timeline.filter(isnotnull(CUSTOMER_ID) & isnotnull("time"))
    # Sort loans before payments with the same timestamp so those payments are excluded.
    sort_columns = ["time", "is_payment", "key"]
    totals = with_running_totals(
        timeline, CUSTOMER_ID, sort_columns, ["frequency", "monetary"], ["last_time"]
    )
    recency = full_days_between(col("last_time"), col("time")).alias("recency")
    return totals.filter("NOT is_payment AND last_time IS NOT NULL").select(
        "loan.*", recency, "frequency", "monetary"
    )
