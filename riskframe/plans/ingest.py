"""Jobs that import and export transaction CSVs and merge the feed of new and corrected transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.concurrency import run_concurrently
from riskframe.operators import csv_text
from riskframe.operators.customers import summarise_amounts
from riskframe.operators.ledger import (
    BUCKETS,
    CustomerView,
    Ledger,
    get_rows_missing_id,
)
from riskframe.schema import CUSTOMER_ID, FIELDS, ORDER
from riskframe.sources import files
from riskframe.sources.csv_files import read_csv, read_lines
from riskframe.sources.outputs import JobOutput
from riskframe.sources.tables import (
    repartition_if_small,
    read_feed,
    read_table,
    read_transactions,
    table_path,
)


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "transaction_csv_lines"))


def _read_well_formed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = csv_text.split_lines(_read_csv_lines(spark, data_dir))
    return lines_df.filter("is_well_formed").select("line_id", *FIELDS)


def _load_history(spark: SparkSession, data_dir: str, ledger: Ledger) -> None:
    history_df = read_transactions(spark, data_dir)
    ledger.load_history(
        history_df,
        files.get_path_metadata(spark, table_path(data_dir, "raw_transactions")),
    )


def ingest_transaction_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load exported CSV lines into a typed table and quarantine those that do not match the schema.

    Reads `csv_path` if given, otherwise `transaction_csv_lines` in `data_dir`. Writes `raw_transactions`, so that
    the output directory can serve as another job's `data_dir`, and `quarantine`. Returns each line's status and fields.
    """
    output = JobOutput(spark, "ingest_transaction_csv", output_dir)
    # Not cached: parsing twice costs about as much as caching every line and uses no disk space.
    parsed_df = csv_text.parse_lines(
        read_lines(spark, csv_path) if csv_path else _read_csv_lines(spark, data_dir)
    )
    valid_df = parsed_df.filter("status = 'loaded'").selectExpr(
        f"line_id AS {ORDER}", *FIELDS
    )
    invalid_df = (
        parsed_df.filter("status != 'loaded'")
        .drop(*FIELDS)
        .withColumnRenamed("status", "reason")
    )
    loaded_df, quarantined_df = run_concurrently(
        spark,
        [
            partial(output.table, "raw_transactions", valid_df),
            partial(output.table, "quarantine", invalid_df),
        ],
    )
    return loaded_df.selectExpr(
        f"{ORDER} AS line_id", "'loaded' AS status", *FIELDS
    ).unionByName(
        quarantined_df.selectExpr("line_id", "reason AS status"),
        allowMissingColumns=True,
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values, and include the value counts per type."""
    return csv_text.count_value_types(
        _read_well_formed_lines(spark, data_dir).drop("line_id")
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast CSV columns to numbers, using null for invalid values and dropping columns with no numeric values."""
    numeric_df = csv_text.coerce_to_numbers(
        _read_well_formed_lines(spark, data_dir), keep=["line_id"]
    )
    if numeric_df.columns == ["line_id"]:
        return numeric_df.selectExpr(
            "line_id", "'' AS column_name", "0D AS number_value"
        ).limit(0)
    return numeric_df.unpivot("line_id", None, "column_name", "number_value")


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the transactions to CSV and read them back as a downstream job would."""
    output = JobOutput(spark, "csv_round_trip", output_dir)
    transactions_df = read_transactions(spark, data_dir)
    output.csv("transactions", repartition_if_small(transactions_df))
    return read_csv(spark, output.path("transactions.csv"), transactions_df.schema)


def merge_transaction_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert new, redelivered and corrected transactions into the stored `ledger`, deduplicated by ID.

    Rows without an ID go to `quarantine`. If interrupted, the previous ledger stays readable and a rerun completes the merge.
    """
    output = JobOutput(spark, "merge_transaction_feed", output_dir)
    history_df = read_transactions(spark, data_dir)
    feed_df = read_feed(spark, data_dir)
    missing_id_df = get_rows_missing_id(
        feed_df.unionByName(history_df, allowMissingColumns=True)
    )
    ledger = Ledger(spark, output.path("ledger"), buckets=buckets)
    run_concurrently(
        spark,
        [
            partial(_load_history, spark, data_dir, ledger),
            partial(output.table, "quarantine", missing_id_df),
        ],
    )
    ledger.merge(feed_df)
    return ledger.read()


def refresh_customer_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Incrementally refresh the stored `customer_stats` from the feed, rewriting only affected customers."""
    output = JobOutput(spark, "refresh_customer_stats", output_dir)
    ledger = Ledger(spark, output.path("amounts"), [CUSTOMER_ID, "amount"], buckets)
    customer_view = CustomerView(
        ledger, output.path("customer_stats"), summarise_amounts
    )
    _load_history(spark, data_dir, ledger)
    customer_view.refresh()
    ledger.merge(read_feed(spark, data_dir))
    customer_view.refresh()
    return customer_view.table.read()
