"""Deduplicate lines across documents, either for a full corpus or incrementally by batch.

Text is split on line feeds, and null or empty text counts as one empty line. A line's deduplication key is the line
with ASCII whitespace trimmed and A-Z lowercased. If a key has at least `min_chars` code points and appears in at
least `min_docs` documents, only the document with the largest `doc_id` keeps those lines.

Every input row is returned with its deduplicated `text` (null stays null), its original line count `n_lines` and
`n_dropped`; these overwrite columns of the same names. Rows that share an id count as one document. Rows with a
null id do not count toward the threshold, but still have their duplicate lines removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from riskframe.functions.sql import quoted, with_computed_columns
from riskframe.llm.documents import (
    ASCII_WHITESPACE,
    ascii_lower,
    row_key,
    sanitized_text,
)
from riskframe.llm.line_runs import LineHashIndex
from riskframe.operators.joins import hot_key_hashes, lookup_join
from riskframe.sources.workspace import materialize, unique_shared_path


def deduplicate_lines(
    docs: DataFrame,
    min_docs: int = 3,
    min_chars: int = 20,
    batches: int = 3,
    index_dir: str | None = None,
) -> DataFrame:
    """Index the corpus in `batches` batches, then deduplicate every document against the final index.

    The result does not depend on `batches`. Pass `index_dir` to continue later with `deduplicate_batch`.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    spark = docs.sparkSession
    index = LineHashIndex(
        spark, index_dir or unique_shared_path(spark, "line-runs"), min_docs
    )
    hashed_docs = _hash_lines(docs, min_chars)
    for batch_id in range(batches):
        index.add(
            _explode_line_hashes(
                hashed_docs.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id)
            )
        )
    return _remove_repeated_lines(docs, _explode_line_hashes(hashed_docs), index)


def deduplicate_batch(
    docs: DataFrame, index: LineHashIndex, min_chars: int = 20
) -> DataFrame:
    """Add a batch to `index` and deduplicate it against all indexed lines. Earlier batches are not reprocessed."""
    lines = _explode_line_hashes(_hash_lines(docs, min_chars))
    index.add(lines)
    return _remove_repeated_lines(docs, lines, index)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Materialize each line key's SHA-256, truncated to 128 bits, or null for keys shorter than `min_chars`."""

    def hash_key(key: Column) -> Column:
        return when(
            length(key) >= min_chars,
            unhex(substring(sha2(ascii_lower(key), 256), 1, 32)),
        )

    keys = transform(
        split(sanitized_text(), "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE))
    )
    return materialize(
        docs.select(row_key(), "doc_id", transform(keys, hash_key).alias("hashes"))
    )


def _explode_line_hashes(hashed_docs: DataFrame) -> DataFrame:
    lines = hashed_docs.select(
        "row_key", "doc_id", posexplode("hashes").alias("line_no", "line_hash")
    )
    return lines.filter(isnotnull("line_hash"))


def _remove_repeated_lines(
    docs: DataFrame, lines: DataFrame, index: LineHashIndex
) -> DataFrame:
    lines_to_drop = _join_repeated_lines(lines, index.repeated()).filter(
        "NOT doc_id <=> keeper"
    )
    lines_to_drop = lines_to_drop.groupBy("row_key").agg(
        to_json(collect_set("line_no")).alias("lost")
    )
    doc_columns = docs.drop("n_lines", "n_dropped").columns
    keyed_docs = docs.select(row_key(), struct(*map(quoted, doc_columns)).alias("doc"))
    split_docs = lookup_join(keyed_docs, materialize(lines_to_drop), "row_key").select(
        "doc",
        split(coalesce("doc.text", lit("")), "\n").alias("lines"),
        from_json("lost", "array<int>").alias("lost"),
    )
    retained_lines = expr(
        "transform(array_except(sequence(0, size(lines) - 1), lost), number -> lines[number])"
    )
    text = when(isnull("lost"), col("doc.text")).otherwise(
        array_join(retained_lines, "\n")
    )
    return with_computed_columns(split_docs, text.alias("text")).select(
        *[
            (col("text") if name.lower() == "text" else col("doc")[name]).alias(name)
            for name in doc_columns
        ],
        size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("lost"), lit(0)).cast("long").alias("n_dropped"),
    )


def _join_repeated_lines(lines: DataFrame, repeated_hashes: DataFrame) -> DataFrame:
    """Sort-merge join lines to repeated hashes. Hot keys (at most 1,000) use a broadcast join to avoid skew."""
    hot_keys_sql = ", ".join(
        f"{value}L" for value in hot_key_hashes(lines, "line_hash")
    )
    is_hot = expr(
        f"xxhash64(line_hash) IN ({hot_keys_sql})" if hot_keys_sql else "false"
    )
    merge_joined = lines.filter(~is_hot).join(
        repeated_hashes.hint("merge"), "line_hash"
    )
    return merge_joined.union(
        lines.filter(is_hot).join(
            broadcast(repeated_hashes.filter(is_hot)), "line_hash"
        )
    )
