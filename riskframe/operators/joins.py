"""Skew-aware joins against lookup tables with one row per join key."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from riskframe.functions.sql import quoted

# A key with at least this fraction of the rows is hot, so there are at most about a thousand hot keys.
HOT_KEY_FRACTION = 0.001
# Broadcasting a table this small costs no more than sending the task's code, whatever the session's threshold.
_NEGLIGIBLE_BYTES = 16 * 1024
BYTES_PER_CELL = 16
# Bloom filter size in 64-bit words. The false positive rate is 1 in 14 with ten million keys.
_BLOOM_FILTER_WORDS = 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold`, in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.match(r"(-?\d+)([kmgt]?)", setting).groups()
    return max(
        _NEGLIGIBLE_BYTES, int(amount) * 1024 ** ["", "k", "m", "g", "t"].index(unit)
    )


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a materialized table with a flat schema fits in `max_bytes` (default: the broadcast threshold)."""
    variable_width_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    length_exprs = [
        f"ifnull(octet_length({quoted(name)}), 0)" for name in variable_width_columns
    ]
    row_bytes = " + ".join([f"{BYTES_PER_CELL * len(df.columns)}L", *length_exprs])
    (total_bytes,) = df.selectExpr(f"ifnull(sum({row_bytes}), 0)").first()
    return total_bytes <= (max_bytes or get_broadcast_threshold(df.sparkSession))


def hot_key_hashes(rows: DataFrame, key: str) -> list[int]:
    """Return the `xxhash64` of each hot key, including null, using a fixed-size sketch built in one scan."""
    top_keys, row_count = rows.selectExpr(
        f"approx_top_k(xxhash64({quoted(key)}), {int(1 / HOT_KEY_FRACTION)})",
        "count(*)",
    ).first()
    return [
        entry["item"]
        for entry in top_keys
        if entry["count"] >= HOT_KEY_FRACTION * row_count
    ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    is_small: bool | None = None,
    one_to_one: bool = False,
) -> DataFrame:
    """Join `rows` to a materialized `lookup_df` that is unique by `key`, using a left, inner, semi or anti join.

    A lookup table within the broadcast threshold is broadcast; pass `is_small` if its size is already known.
    Otherwise, rows with hot keys use a broadcast join against just those keys, and only the remaining
    non-skewed rows are shuffled. The join is null-safe: a null key matches a null key in the lookup table.
    Pass `one_to_one` to skip hot key detection if `rows` is also unique by `key`.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        join_condition = col(quoted(key)).eqNullSafe(col("lookup_key"))
        return left.join(
            right.withColumnRenamed(key, "lookup_key"), join_condition, how
        ).drop("lookup_key")

    if fits_broadcast(lookup_df) if is_small is None else is_small:
        return join(rows, broadcast(lookup_df))
    hot_hashes = [] if one_to_one or rows.isStreaming else hot_key_hashes(rows, key)
    if not hot_hashes:
        return join(rows, lookup_df)
    cast_key = f"TRY_CAST({quoted(key)} AS {dict(rows.dtypes)[key]})"
    is_hot = expr(
        f"xxhash64({cast_key}) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    hot_df = join(rows.filter(is_hot), broadcast(lookup_df.filter(is_hot)))
    return hot_df.unionByName(join(rows.filter(~is_hot), lookup_df))


def split_by_bloom_filter(
    rows: DataFrame, key: str, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against the single column of `hashes_df`.

    The `xxhash64` of `key` is tested against a broadcast Bloom filter of bounded size, so non-matches can skip
    a shuffle. Rows with equal keys always end up in the same output.
    """

    def word_index(hash_sql: str) -> str:
        return f"pmod(shiftright({hash_sql}, 12), {_BLOOM_FILTER_WORDS})"

    def bitmask(hash_sql: str) -> str:
        return f"(shiftleft(1L, INT({hash_sql} & 63)) | shiftleft(1L, INT(shiftright({hash_sql}, 6) & 63)))"

    bloom = hashes_df.toDF("value").groupBy(
        expr(word_index("value")).alias("filter_word")
    )
    bloom = bloom.agg(expr(f"bit_or({bitmask('value')}) AS filter_bits"))
    key_hash = f"xxhash64({quoted(key)})"
    joined_df = rows.join(
        broadcast(bloom), expr(f"{word_index(key_hash)} = filter_word"), "left"
    )
    may_match = expr(
        f"(ifnull(filter_bits, 0) & {bitmask(key_hash)}) = {bitmask(key_hash)}"
    )
    return joined_df.filter(may_match).drop(*bloom.columns), joined_df.filter(
        ~may_match
    ).drop(*bloom.columns)
