import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from riskframe.llm import jaccard_join, shingles
from riskframe.llm.components import connected_components
from riskframe.llm.jaccard_join import JaccardJoin, choose_prefix_length
from riskframe.sources.tables import create_small_df
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold):
    return {
        (id_a, id_b): len(a & b) / len(a | b)
        for (id_a, a), (id_b, b) in combinations(sorted(shingle_sets.items()), 2)
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_corpus():
    """Build a corpus with random IDs: star, tree and chain near-duplicates, boilerplate, short texts and edge cases."""
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 70)
    texts = [
        replace_random_words(base_text, seed, rng.randint(0, 4)) for seed in range(90)
    ]
    variants = [generate_text(3, 150)]
    for seed in range(120):
        variants.append(
            replace_random_words(rng.choice(variants), 1000 + seed, rng.randint(1, 4))
        )
    chain_words = generate_text(4, 400).split()
    texts += variants + [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)
    ]
    texts += [
        f"{boilerplate} {generate_text(100 + seed, rng.randint(1, 30))}"
        for seed in range(60)
    ]
    texts += [" ".join(rng.choices("abAB", k=rng.randint(1, 14))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text.upper(),
        base_text.replace(" ", " \n\t"),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, threshold, as_if_large", [(4, 0.85, True), (5, 0.8, False), (2, 0.5, False)]
)
def test_similar_pairs_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, as_if_large
):
    rows = make_near_duplicate_corpus()
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    similar_pairs = brute_force_similar_pairs(shingle_sets, threshold)
    roots = brute_force_components(shingle_sets, similar_pairs)
    canonical_ids = {
        doc_id: (
            min(k for k in shingle_sets if shingle_sets[k] == doc_shingles)
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingle_sets.items()
    }
    if as_if_large:
        monkeypatch.setattr(shingles, "_COMMON_HOLDERS", 30)
        monkeypatch.setattr(shingles, "_POLL_EVERY", 16)
        monkeypatch.setattr(jaccard_join, "_TILE", 4)
    with settings(spark, LARGE_DATA_SETTINGS if as_if_large else {}):
        join = JaccardJoin(documents(spark, rows), width, threshold)
        assert row_multiset(join.components()) == row_multiset(
            (doc_id, len(shingle_sets[doc_id]), roots[doc_id])
            for doc_id in shingle_sets
        )
        assert row_multiset(join.copies()) == row_multiset(canonical_ids.items())
        canonical_pairs = [
            (*pair, similarity)
            for pair, similarity in similar_pairs.items()
            if all(canonical_ids[doc_id] == doc_id for doc_id in pair)
        ]
        assert row_multiset(join.links()) == row_multiset(canonical_pairs)


def test_threshold_is_inclusive_regardless_of_document_length(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    doc_specs = [
        ("a", 20),
        ("a", 17),
        ("b", 200_000),
        ("b", 170_000),
        ("c", 200_000),
        ("c", 169_999),
    ]
    docs_df = documents(spark, enumerate(make_text(*spec) for spec in doc_specs))
    result_rows = sorted(JaccardJoin(docs_df, 4, 0.85).components().collect())
    assert [row.component_id for row in result_rows] == [0, 0, 2, 2, 4, 5]
    assert [row.n_shingles for row in result_rows] == [size for _, size in doc_specs]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    null_id_text = generate_text(3, 200)
    expected_rows = [
        (1, text),
        (5, other_text),
        (None, null_id_text),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    duplicate_rows = [
        (1, text),
        (2, replace_random_words(text, 1, 2)),
        (None, text),
        (5, text),
        (6, other_text.upper()),
        (None, null_id_text),
    ]
    column_names = "set_key", "component_id", "n_shingles", "count"
    result_df = JaccardJoin(
        with_conflicting_columns(
            documents(spark, expected_rows + duplicate_rows), *column_names
        )
    ).deduplicated()
    expected_df = with_conflicting_columns(
        documents(spark, expected_rows), *column_names
    )
    assert result_df.columns == expected_df.columns
    assert row_multiset(result_df) == row_multiset(expected_df)


def test_connects_large_near_duplicate_cluster_without_verifying_all_pairs(
    spark, monkeypatch
):
    base_text = generate_text(1, 300)
    candidate_dfs = []
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda self, pairs_df: candidate_dfs.append(pairs_df)
        or original_verify(self, pairs_df),
    )
    join = JaccardJoin(
        documents(
            spark,
            [
                (doc_id, replace_random_words(base_text, doc_id, 1))
                for doc_id in range(1500)
            ],
        )
    )
    assert join.components().select("component_id").distinct().collect() == [(0,)]
    assert sum(pairs_df.count() for pairs_df in candidate_dfs) <= 3 * 1500


def test_empty_input_returns_no_rows_or_pairs(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.deduplicated().count() == join.links().count() == 0


def test_prefix_includes_rare_tokens_and_excludes_frequent_tokens():
    weights = np.ones(40, int)
    assert (
        choose_prefix_length(np.array([2] * 3 + [5000] * 37), weights, least_overlap=38)
        == 3
    )
    assert (
        choose_prefix_length(np.array([2] * 6 + [5000] * 34), weights, least_overlap=38)
        == 6
    )


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_width_or_threshold(spark, width, threshold):
    with pytest.raises(ValueError, match="width"):
        JaccardJoin(documents(spark, []), width, threshold)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(1000, 1500)),
        (7777, 7777),
    ]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(350)
    ]
    roots = brute_force_components({node for edge in edges for node in edge}, edges)
    with settings(spark, LARGE_DATA_SETTINGS):
        components_df = connected_components(
            create_small_df(spark, edges, "one long, other long").repartition(8)
        )
        assert row_multiset(components_df) == row_multiset(
            (node, root) for node, root in roots.items() if node != root
        )
