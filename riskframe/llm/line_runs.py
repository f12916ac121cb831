"""Incremental index from line hashes to document ids, stored as LSM-style levels of sorted runs."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, row_number

from riskframe.functions.sql import name_literal
from riskframe.sources import files
from riskframe.sources.tables import create_small_df

_RUN_SCHEMA = "line_hash binary, doc_id bigint, place int"


class LineHashIndex:
    """Tracks the `min_docs` largest document ids per line hash, which is all that deduplication needs.

    A run is a Parquet table, bucketed and sorted by hash, so joining or merging runs never shuffles them. Each
    batch adds a run at level 0, and `fanout` runs at one level are compacted into one run at the next. Adding
    documents is idempotent and order-independent.

    A run is committed once a finished manifest lists it, so an interrupted job leaves the previous state intact.
    Reopening an existing `index_dir` reuses its stored `buckets`. Concurrent writers are not supported. Compacted
    runs are not deleted, as earlier results may still read them.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_docs: int = 3,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if min_docs < 2 or fanout < 2:
            raise ValueError("min_docs and fanout must be at least 2")
        self.spark = spark
        self.folder = str(index_dir).rstrip("/")
        self.min_docs = min_docs
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self._version = 0
        if commit_markers := files.glob_paths(
            spark, f"{self.folder}/manifests/*.finished"
        ):
            self._version = max(
                int(path.rpartition("/")[2].removesuffix(".finished"))
                for path in commit_markers
            )
            manifest = files.read_json(
                spark, f"{self.folder}/manifests/{self._version}.json"
            )
            if manifest["min_docs"] != min_docs:
                raise ValueError(
                    f"the runs in {index_dir} were built with min_docs={manifest['min_docs']}"
                )
            self.buckets = manifest["buckets"]
            self.levels = manifest["levels"]

    def add(self, lines: DataFrame) -> None:
        """Store a batch's new (`line_hash`, `doc_id`) pairs, found by a sort-merge anti-join against every run."""
        entries = (
            lines.select("line_hash", col("doc_id").cast("long")).dropna().distinct()
        )
        new_entries = self._largest_holders(entries).alias("fresh")
        is_redundant = expr(
            "fresh.line_hash = run.line_hash"
            f" AND (fresh.doc_id = run.doc_id OR fresh.doc_id < run.doc_id AND run.place = {self.min_docs})"
        )
        for run_name in self._names():
            new_entries = new_entries.join(
                self._read([run_name]).alias("run").hint("merge"),
                is_redundant,
                "left_anti",
            )
        self.levels[0].append(self._write(new_entries))
        self._compact()
        self._version += 1
        manifest_prefix = f"{self.folder}/manifests/{self._version}"
        manifest = {
            "min_docs": self.min_docs,
            "buckets": self.buckets,
            "levels": self.levels,
        }
        files.write_json(self.spark, f"{manifest_prefix}.json", manifest)
        files.mark(self.spark, f"{manifest_prefix}.finished")

    def repeated(self) -> DataFrame:
        """Return each `line_hash` found in at least `min_docs` documents, with the largest `doc_id` as `keeper`."""
        grouped = self._read(self._names()).groupBy("line_hash")
        doc_counts = grouped.agg(
            F.max("doc_id").alias("keeper"), count_distinct("doc_id").alias("holders")
        )
        return doc_counts.filter(col("holders") >= self.min_docs).drop("holders")

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged_run = self._write(
                self._largest_holders(
                    self._read(self.levels[level]).drop("place").distinct()
                )
            )
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(merged_run)

    def _largest_holders(self, entries: DataFrame) -> DataFrame:
        """Keep the `min_docs` largest document ids per line hash.

        Spark also applies this limit before the shuffle, so a line found in every document does not cause skew.
        """
        rank = row_number().over(
            Window.partitionBy("line_hash").orderBy(desc("doc_id"))
        )
        return entries.withColumn("place", rank).filter(col("place") <= self.min_docs)

    def _names(self) -> list[str]:
        return [run_name for level in self.levels for run_name in level]

    # Spark tracks bucketing only in its catalog. These tables are external, so dropping them keeps the files.

    def _write(self, entries: DataFrame) -> str:
        run_name = f"line_run_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(run_name, format="parquet", path=self._location(run_name))
        self.spark.sql(f"DROP TABLE {run_name}")
        return run_name

    def _read(self, run_names: list[str]) -> DataFrame:
        """Read multiple runs as one bucketed table, so a single task reads the same bucket from every run."""
        if not run_names:
            return create_small_df(self.spark, [], _RUN_SCHEMA)
        table_name = f"line_runs_{uuid.uuid4().hex}"
        path_glob = self._location("{" + ",".join(run_names) + "}")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash)"
            f" INTO {self.buckets} BUCKETS LOCATION {name_literal(path_glob)}"
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _location(self, name: str) -> str:
        return files.qualify_path(self.spark, f"{self.folder}/{name}")
