"""Document fingerprints using consistent weighted sampling (Ioffe, 2010), implemented with built-in Spark functions.

A text is a bag of lowercased, whitespace-separated words, each weighted by its frequency times its length. Each
sample in a fingerprint selects a word and a quantised level of its weight. Corresponding samples of two texts match
with probability equal to the generalised Jaccard similarity of the bags: the sum of the minimum weights divided by
the sum of the maximum weights.
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    substr,
    xxhash64,
)

from riskframe import SEED
from riskframe.functions.sql import quoted
from riskframe.llm.documents import WORD_PATTERN, sanitized_text

CELL_DIGITS = 8
# The minimum rank times the text's total weight is exponentially distributed. Exceeding this cutoff is less likely
# than a hash collision between two samples, so the logarithms are skipped for words guaranteed to exceed it.
_PRUNING_CUTOFF = 23


def fingerprint_documents(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    samples: int = 32,
    seed: int = SEED,
) -> DataFrame:
    """Return each row's `keep` columns and a `fingerprint` made of `samples` hashes of eight hex digits each.

    The fingerprint depends only on the text. Texts that are null or have no words share a fingerprint whose hashes
    match no other text's. Null ids and duplicate rows are preserved, and other columns are ignored. Words are
    counted per row and sampled map-side, so only the aggregated samples are shuffled.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    aliases = [f"kept_{i}" for i in range(len(keep))]
    keep_cols = [
        col(quoted(column)).alias(alias) for column, alias in zip(keep, aliases)
    ]
    words = sort_array(
        regexp_extract_all(lower(sanitized_text()), lit(WORD_PATTERN), 0)
    )
    terms = (
        docs.select(
            *keep_cols, xxhash64("text").alias("text_hash"), words.alias("words")
        )
        .withColumn(
            "edges",
            expr(
                "filter(sequence(0, size(words)), i -> NOT get(words, i) <=> get(words, i - 1))"
            ),
        )
        .selectExpr(
            "*",
            f"try_divide({_PRUNING_CUTOFF}D, length(array_join(words, ''))) AS hopeless_rank",
        )
        .selectExpr(
            "*", "posexplode_outer(slice(edges, 2, size(edges))) AS (term_no, run_end)"
        )
        .selectExpr("*", "get(words, run_end - 1) AS word")
        .selectExpr(
            "*",
            "xxhash64(word) AS term",
            "DOUBLE(run_end - edges[term_no]) * length(word) AS weight",
        )
        .selectExpr("*", "ln(weight) AS log_weight", "weight * hopeless_rank AS reach")
    )
    rng = random.Random(seed)
    min_ranks = [
        expr(f"min({_log_rank_sql(rng)}) AS sample_{i}") for i in range(samples)
    ]
    hashes_sql = ", ".join(f"hash(sample_{i})" for i in range(samples))
    return (
        terms.groupBy(*aliases, "text_hash")
        .agg(expr("count_if(ifnull(term_no, 0) = 0) AS repeats"), *min_ranks)
        .withColumn(
            "fingerprint",
            expr(f"format_string('{f'%0{CELL_DIGITS}x' * samples}', {hashes_sql})"),
        )
        .withColumn("repeat", expr("explode(sequence(1, repeats))"))
        .select(
            *[col(alias).alias(column) for column, alias in zip(keep, aliases)],
            "fingerprint",
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching hashes in two fingerprints."""
    starts = sequence(lit(1), length(left), lit(CELL_DIGITS))
    width = lit(CELL_DIGITS)
    matches = F.filter(
        starts, lambda start: substr(left, start, width) == substr(right, start, width)
    )
    return size(matches) / size(starts)


def _log_rank_sql(rng: random.Random) -> str:
    """Build the SQL for one sample's log rank from `term` and `log_weight`. The lowest-ranked term is selected.

    The rank depends only on the term and its quantised weight, so it also identifies the sample.
    """
    hash_a, hash_b = (f"xxhash64(term ^ {rng.getrandbits(63)}L)" for _ in range(2))

    def uniform_sql(hash_sql: str, shift: int, bits: int) -> str:
        return f"((DOUBLE(shiftright({hash_sql}, {shift}) & {2**bits - 1}L) + 0.5D) * {2.0**-bits!r}D)"

    # The negative log of the product of two uniform variables follows a Gamma(2, 1) distribution.
    step_product = f"({uniform_sql(hash_a, 0, 21)} * {uniform_sql(hash_a, 21, 21)})"
    scale_product = f"({uniform_sql(hash_b, 0, 32)} * {uniform_sql(hash_b, 32, 32)})"
    step = f"(-ln{step_product})"
    scale = f"(-ln{scale_product})"
    offset = uniform_sql(hash_a, 42, 21)
    log_rank = f"ln{scale} - {step} * (DOUBLE(floor(log_weight / {step} + {offset})) - {offset} + 1D)"
    # Prune using the lower bounds rank >= scale * exp(-step) / weight and -ln(x) >= 2 * (1 - x) / (1 + x).
    return f"IF(2D * (1D - {scale_product}) * {step_product} <= reach * (1D + {scale_product}), {log_rank}, NULL)"
