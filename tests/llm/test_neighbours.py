import math
from collections import defaultdict

import numpy as np
import pytest

from riskframe.llm.kmeans_tree import KMeansTree
from riskframe.llm.neighbours import NeighbourIndex, assign_query_blocks
from riskframe.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)


def collect_neighbour_lists(result_df):
    neighbours_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.mark.parametrize("noise, most_visited", [(0.3, 0.25), (100, 0.9)])
def test_search_meets_recall_target_with_exact_scores(spark, noise, most_visited):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 24))[
        rng.integers(40, size=6000)
    ] + noise * rng.normal(size=(6000, 24))
    vectors = (
        (vectors * rng.uniform(0.5, 2, (6000, 1))).astype(np.float32).astype(float)
    )
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex(
        vectors_df, sample_size=3000, cell_rows=700, block_queries=200
    )
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbours_by_query = collect_neighbour_lists(index.search(queries_df, k=10))
    hits = 0
    assert sorted(neighbours_by_query) == list(range(0, 6000, 10))
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert [score for _, score in neighbours] == sorted(
            (scores[vec_id] for vec_id, _ in neighbours), reverse=True
        )
        assert len(neighbours) == 10
        hits += len(
            set(np.argsort(-scores)[:10]) & {vec_id for vec_id, _ in neighbours}
        )
    calibration = index.calibrate(queries_df, k=10)
    assert hits / 6000 >= 0.93 and calibration.recall >= 0.95
    assert calibration.visits < most_visited * index.tree.leaf_count


def test_duplicate_vectors_are_spread_across_cells_and_ties_break_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 16)) / 10
    vectors[::3] = np.linspace(0.1, 1, 16)
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = NeighbourIndex(vectors_df, cell_rows=50)
    assert max(row[1] for row in index._rows.groupBy("cell").count().collect()) < 100
    neighbours_by_query = collect_neighbour_lists(
        index.search(vectors_df.filter("vec_id IN (3, 600)"), k=4)
    )
    assert [
        [vec_id for vec_id, _ in neighbours_by_query[query_id]] for query_id in (3, 600)
    ] == [[0, 6, 9, 12], [0, 3, 6, 9]]


def test_cell_is_replicated_once_per_assigned_query_block(spark):
    probes_df = spark.range(1005).selectExpr("id AS query_id", "id div 1000 AS cell")
    vectors_df = spark.range(3).selectExpr("id AS vec_id", "id AS cell")
    probes_df, vectors_df = assign_query_blocks(
        probes_df, vectors_df, block_queries=100
    )
    block_sizes = {
        (cell, block): size
        for cell, block, size in probes_df.groupBy("cell", "block").count().collect()
    }
    assert (
        sorted(block_sizes) == [*((0, block) for block in range(10)), (1, 0)]
        and max(block_sizes.values()) < 150
    )
    assert sorted(map(tuple, vectors_df.select("cell", "block").collect())) == sorted(
        block_sizes
    )


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1.0, 2.0]),
        (2, [-3.0, 2.0]),
        (3, [2.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "leaf", "cell", "score", "query_id"
    )
    assert collect_neighbour_lists(
        NeighbourIndex(vectors_df, leaf_size=1).search(vectors_df)
    ) == {
        1: [(3, 2.0), (2, -1.0)],
        2: [(3, 2.0), (1, -1.0)],
        3: [(1, 2.0), (2, 2.0)],
    }


def test_search_returns_no_rows_without_vectors_candidates_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert NeighbourIndex(empty_df).search(single_row_df).count() == 0
    index = NeighbourIndex(single_row_df)
    assert index.search(single_row_df).count() == index.search(empty_df).count() == 0


def test_traversal_yields_each_leaf_once_in_best_bin_first_order():
    sample = np.random.default_rng(2).normal(size=(2000, 8))
    tree = KMeansTree(sample, branching=4, leaf_size=10, seed=0)
    leaf_ids = tree.leaves_of(sample)
    visit_order = list(tree.best_bins(sample[0]))
    assert sorted(visit_order) == list(range(tree.leaf_count))
    assert (
        visit_order.index(leaf_ids[np.argmax(sample @ sample[0])])
        < 0.05 * tree.leaf_count
    )
