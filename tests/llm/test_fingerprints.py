from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from riskframe.llm.fingerprints import fingerprint_documents, estimate_similarity
from riskframe.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan


def generalised_jaccard(text_a, text_b):
    a, b = (
        Counter({word: n * len(word) for word, n in Counter(text.split()).items()})
        for text in (text_a, text_b)
    )
    return (a & b).total() / (a | b).total()


def compute_similarities(spark, pairs):
    docs_df = documents(spark, enumerate(text for pair in pairs for text in pair))
    fingerprints = [
        row.fingerprint for row in sorted(fingerprint_documents(docs_df).collect())
    ]
    pairs_df = create_small_df(
        spark, zip(fingerprints[::2], fingerprints[1::2]), "one string, other string"
    )
    return np.array(
        pairs_df.select(estimate_similarity(col("one"), col("other"))).collect()
    ).ravel()


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    # The first three pairs have identical word sets and differ only in term weights.
    word_counts = [
        ([1, 1], [2, 2]),
        ([9, 1], [1, 9]),
        ([40, 3], [30, 4]),
        ([5, 0], [5, 5]),
        ([3, 0], [0, 3]),
    ]
    pairs = [
        [
            f"a{trial} " * short_count + f"lengthier{trial} " * long_count
            for short_count, long_count in pair
        ]
        for pair in word_counts
        for trial in range(300)
    ]
    actual = compute_similarities(spark, pairs).reshape(len(word_counts), -1)
    expected = np.reshape(
        [generalised_jaccard(*pair) for pair in pairs], actual.shape
    ).mean(axis=1)
    np.testing.assert_allclose(actual.mean(axis=1), expected, atol=0.016)
    # If the hash samples are independent, the estimate has the standard deviation of a binomial proportion.
    np.testing.assert_allclose(
        actual.std(axis=1), np.sqrt(expected * (1 - expected) / 32), atol=0.015
    )


def test_similarity_uses_full_text_and_ignores_case_whitespace_and_word_order(spark):
    text = generate_text(1, 500)
    prefix = generate_text(2, 100_000)
    equivalent, near_duplicate, different_suffix, empty, disjoint = (
        compute_similarities(
            spark,
            [
                (text, "\n\t".join(text.upper().split()[::-1])),
                (text, replace_random_words(text, 1, 5)),
                (f"{prefix} {'ending ' * 400_000}", prefix),
                (None, " "),
                ("", "word"),
            ],
        )
    )
    assert (
        equivalent == empty == 1
        and near_duplicate > 0.8
        and different_suffix < 0.4
        and disjoint == 0
    )


def test_preserves_all_rows_and_fingerprint_depends_only_on_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (None, None),
        (None, None),
        (20, "one"),
        (20, "one"),
        (20, "two"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "words", "term", "fingerprint"
    )
    result_rows = fingerprint_documents(
        docs_df, keep=["doc_id", "text", "words", "a.b `c`"], samples=4
    ).collect()
    assert row_multiset(row[:3] for row in result_rows) == row_multiset(
        (*row, "own words") for row in rows
    )
    assert len({(row.text, row.fingerprint) for row in result_rows}) == len(
        {text for _, text in rows}
    )
    assert {len(row.fingerprint) for row in result_rows} == {32}
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        fingerprint_documents(
            spark.range(9).selectExpr("id % 4 AS doc_id", "string(id) AS text")
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
