"""Column expressions and sampling helpers shared by the corpus operators."""

import os
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    translate,
    when,
    xxhash64,
)

from riskframe import SEED

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def row_key(*extra_cols: str) -> Column:
    """Build a compact join key from `doc_id`, `text` and `extra_cols`, for joining results back to their rows.

    The key is never null, distinguishes rows with duplicate or null ids, and is deterministic across task retries.
    """
    content_hash = xxhash64("text", *extra_cols, *map(isnull, ("text", *extra_cols)))
    return concat_ws(":", "doc_id", F.hex(content_hash)).alias("row_key")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using `lower` as a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count() -> Column:
    """Count the whitespace-separated words in `text`, returning 0 for null."""
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")


def hash_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Return the `size` rows with the lowest hash of `key`, prefiltering to keep the final sort small."""
    normalized_hash = pmod(xxhash64(lit(seed), key), lit(2**53)) / 2**53
    return (
        df.filter(normalized_hash * df.count() < 2 * size + 100)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
