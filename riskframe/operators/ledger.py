"""The persisted table of current transactions, and customer tables maintained incrementally from it."""

import hashlib
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from riskframe.operators.joins import lookup_join, split_by_bloom_filter
from riskframe.operators.rows import last_per_key
from riskframe.schema import (
    CUSTOMER_ID,
    FIELD_TYPES,
    FIELDS,
    LONG,
    ORDER,
    TEXT,
    TRANSACTION_ID,
    UTC_TIME,
    struct_of,
)
from riskframe.sources import files
from riskframe.sources.versioned import NEW, REMOVED, KeyedTable
from riskframe.sources.workspace import materialize

# Sized for a table of a few gigabytes. For larger tables, use one bucket per few hundred megabytes.
BUCKETS = 16
# Size of a full Bloom filter's bit array. Replaced ids that fit in this size are broadcast instead of a filter.
_KEY_LIST_BYTES = 8 * 2**20
# Each row records the customer of the row it replaced, so summaries can find affected customers without a scan.
_REPLACED = "replaced"
_FORMER = struct_of(customer_id=TEXT)


def _precedence() -> Column:
    return struct((col("origin") == "feed").alias("is_feed"), "arrived_at", ORDER)


def get_rows_missing_id(df: DataFrame) -> DataFrame:
    """Return rows with a null transaction id, which cannot be loaded into a ledger."""
    return df.filter(col(TRANSACTION_ID).isNull())


class Ledger:
    """Transactions deduplicated by id. Precedence is feed over history, then latest arrival, then row order.

    A stored row is replaced only by one with higher precedence, so merges are idempotent and batches can be applied
    in any order. Only the customer and `fields` are stored, so a ledger that serves one summary can stay narrow.
    A merge reads only the `buckets` containing its ids; an existing ledger keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Sequence[str] = FIELDS,
        buckets: int = BUCKETS,
    ):
        self.spark, self.path = spark, path
        field_types = {
            name: FIELD_TYPES[name]
            for name in FIELDS
            if name in (TRANSACTION_ID, CUSTOMER_ID, *fields)
        }
        self.fields = list(field_types)
        schema = struct_of(
            **field_types,
            origin=TEXT,
            row_order=LONG,
            arrived_at=UTC_TIME,
            replaced=_FORMER,
        )
        if bucket_markers := files.glob_paths(spark, f"{path}/_BUCKETS_*"):
            buckets = int(bucket_markers[0].rpartition("_")[2])
        else:
            files.mark(spark, f"{path}/_BUCKETS_{buckets}")
        self.table = KeyedTable(
            spark,
            path,
            schema,
            TRANSACTION_ID,
            buckets=buckets,
            key_list_bytes=_KEY_LIST_BYTES,
        )

    def read(self) -> DataFrame:
        """Return the current transactions with their `origin` and their `row_order` within that source."""
        return self.table.read().select(*self.fields, "origin", ORDER)

    def load_history(
        self, history: DataFrame, fingerprint: Mapping | None = None
    ) -> None:
        """Sync the ledger's historical rows with `history`, except those overridden by the feed.

        This diffs against the whole ledger, and is skipped if the input `fingerprint` matches the previous call's.
        """
        marker = f"{self.path}/_HISTORY"
        digest = hashlib.sha256(json.dumps(fingerprint).encode()).digest()
        if (
            fingerprint
            and files.exists(self.spark, marker)
            and files.read_bytes(self.spark, marker) == digest
        ):
            return
        files.mark(self.spark, marker)
        deduplicated = self._history_winners(
            history.withColumn("arrived_at", lit(None).cast(UTC_TIME))
        )
        self.table.upsert(
            self._history_changes(deduplicated)
            if self.table.version()
            else deduplicated
        )
        files.write_bytes(self.spark, marker, digest)

    def merge(self, feed: DataFrame, version: int | None = None) -> None:
        """Upsert new and corrected transactions from `feed`."""
        updates = last_per_key(
            self._as_stored(feed, "feed"), TRANSACTION_ID, _precedence()
        )
        if self.table.version():
            updates = materialize(updates)
            id_hashes = updates.select(xxhash64(TRANSACTION_ID))
            candidates, _ = split_by_bloom_filter(
                self.table.read(near=updates), TRANSACTION_ID, id_hashes
            )
            existing = candidates.join(updates, TRANSACTION_ID, "left_semi").select(
                TRANSACTION_ID,
                struct(CUSTOMER_ID).alias(_REPLACED),
                _precedence().alias("stored"),
            )
            should_upsert = col("stored").isNull() | (_precedence() > col("stored"))
            updates = (
                updates.drop(_REPLACED)
                .join(existing, TRANSACTION_ID, "left")
                .filter(should_upsert)
            )
        self.table.upsert(updates.withColumn(NEW, isnull(_REPLACED)), version)

    def _history_changes(self, deduplicated: DataFrame) -> DataFrame:
        row = struct(*deduplicated.drop(_REPLACED).columns)
        previous_customer = when(
            isnotnull("old"), struct(col("old")[CUSTOMER_ID].alias(CUSTOMER_ID))
        )
        return (
            deduplicated.select(TRANSACTION_ID, row.alias("new"))
            .join(
                self.table.read().select(TRANSACTION_ID, row.alias("old")),
                TRANSACTION_ID,
                "full",
            )
            .filter("NOT old.origin <=> 'feed' AND NOT new <=> old")
            .withColumn("row", coalesce("new", "old"))
            .select(
                "row.*",
                previous_customer.alias(_REPLACED),
                isnull("new").alias(REMOVED),
                isnull("old").alias(NEW),
            )
        )

    def _history_winners(self, history: DataFrame) -> DataFrame:
        """Deduplicate `history` by id. Duplicates are detected by hash to avoid shuffling rows with unique ids."""
        df = self._as_stored(history, "history")
        duplicate_hashes = (
            df.groupBy(xxhash64(TRANSACTION_ID))
            .count()
            .filter("count > 1")
            .drop("count")
        )
        possible_duplicates, unique_rows = split_by_bloom_filter(
            df, TRANSACTION_ID, duplicate_hashes
        )
        return unique_rows.unionByName(
            last_per_key(possible_duplicates, TRANSACTION_ID, _precedence())
        )

    def _as_stored(self, df: DataFrame, origin: str) -> DataFrame:
        valid_rows = df.filter(col(TRANSACTION_ID).isNotNull())
        valid_rows = valid_rows.withColumns(
            {"origin": lit(origin), _REPLACED: lit(None).cast(_FORMER)}
        )
        return valid_rows.select(self.table.schema.names)


class CustomerView:
    """A materialized view with one row per customer, computed from a ledger by `summarise`.

    It keeps a copy of the ledger's fields bucketed by customer, so a refresh reads only the ledger's changes and
    the affected customers' buckets. It shares the ledger's version numbers, so `refresh` can resume after an
    interruption between two writes.
    """

    def __init__(
        self, ledger: Ledger, path: str, summarise: Callable[[DataFrame], DataFrame]
    ):
        self.source = ledger.table
        self.fields = ledger.fields
        self.summarise = summarise
        empty_df = self.source.read(0)
        self.table = KeyedTable(
            ledger.spark, path, summarise(empty_df).schema, CUSTOMER_ID
        )
        schema = self._entries(empty_df).schema
        buckets = self.source.buckets
        self._copy = KeyedTable(
            ledger.spark,
            f"{path}/entries",
            schema,
            "entry",
            buckets=buckets,
            bucket_by=CUSTOMER_ID,
        )

    def refresh(self) -> None:
        """Recompute only customers whose transactions changed, and delete those with none left."""
        view_version = self.table.version()
        target_version = self.source.version()
        if view_version >= target_version:
            return
        if (copy_version := self._copy.version()) < target_version:
            self._copy.upsert(
                (
                    self._moves(copy_version)
                    if copy_version
                    else self._entries(self.source.read(target_version))
                ),
                target_version,
            )
        if not view_version:
            self.table.upsert(self.summarise(self._copy.read()), target_version)
            return
        affected_ids = materialize(
            self._copy.changes_since(view_version).select(CUSTOMER_ID).distinct()
        )
        # Aggregate before joining to avoid customer skew. Spark pushes a broadcast join below the aggregation itself.
        bucket_summaries = self.summarise(self._copy.read(near=affected_ids))
        summaries = lookup_join(
            bucket_summaries, affected_ids, CUSTOMER_ID, "left_semi", one_to_one=True
        )
        self.table.upsert(summaries, target_version, scope=affected_ids)

    def _entries(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.select(
            to_json(array(CUSTOMER_ID, TRANSACTION_ID)).alias("entry"),
            *self.fields,
            *extra_columns,
        )

    def _moves(self, version: int) -> DataFrame:
        """Return ledger changes as entries, with a tombstone for the previous customer of each reassigned row."""
        changes = self.source.changes_since(version)
        previous_customer = col(_REPLACED)[CUSTOMER_ID]
        reassigned = changes.filter(
            isnotnull(_REPLACED) & ~previous_customer.eqNullSafe(col(CUSTOMER_ID))
        )
        all_changes = changes.unionByName(
            reassigned.withColumns({CUSTOMER_ID: previous_customer, REMOVED: lit(True)})
        )
        return last_per_key(
            self._entries(all_changes, REMOVED, "version"), "entry", col("version")
        )
