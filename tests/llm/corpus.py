"""Small synthetic corpora and helpers for the tests."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.sources.tables import create_small_df

# Edge cases for tokenization, counting and case folding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École école İstanbul ſ K",
    "no break and\x85other\x1fblanks",
    "nul\x00byte and 🧬 日本語 é",
    "\n\nleading and trailing\n\n",
]

# Spark settings that force small tables to use the same query plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(2000 ** rng.random())}x" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with new random words."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return create_small_df(
        spark, rows, f"doc_id long, text string{extra_schema}"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own, plus one whose name needs quoting."""
    return df.withColumns(
        {
            name: lit(f"own {name}")
            for name in ("row_key", "doc", "a.b `c`", *column_names)
        }
    )


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_corpus_sql(sql: str, data_dir: str, table_name: str = "documents") -> pa.Table:
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        connection.read_parquet(
            str(Path(data_dir, f"{table_name}.parquet"))
        ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()
