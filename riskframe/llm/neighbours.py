"""Approximate nearest neighbour search by inner product, with empirically calibrated recall.

A k-means tree assigns every vector to a leaf, and each query probes leaves in best-bin-first order. The number of
leaves to probe is calibrated against the exact neighbours of a sample of the queries.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    inline,
    row_number,
)

from riskframe import SEED
from riskframe.llm.arrays import group_indices_by_key, lengths_to_offsets
from riskframe.llm.documents import hash_sample
from riskframe.llm.kmeans_tree import KMeansTree
from riskframe.llm.tasks import append_arrow_columns, map_partitions
from riskframe.operators.joins import lookup_join
from riskframe.sources.tables import create_small_df
from riskframe.sources.workspace import materialize

# Number of queries that a task scores at a time against its cell of vectors.
_QUERY_BATCH_SIZE = 256
_MATCH_SCHEMA = "query_id long, vec_id long, score double, leaf int"


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the resulting recall on the sample."""

    visits: int
    recall: float


class NeighbourIndex:
    """An index of all valid (`vec_id`, `embedding`) rows. The tree is fitted on `sample_size` of them.

    A row is excluded, both as a vector and as a query, if its id is null, or if its vector is null, is zero, has a
    null or non-finite component, or does not have the most common dimension. Rows are deduplicated by id, keeping
    the greatest vector. Other columns are ignored. An index with no valid vectors returns no matches.

    Adjacent leaves are packed into cells of about `cell_rows` vectors, and an oversized leaf, such as one full of
    duplicates, is split across several. The queries that probe a cell are processed in blocks of about `block_queries`.
    """

    def __init__(
        self,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 32,
        sample_size: int = 32_768,
        cell_rows: int = 8192,
        seed: int = SEED,
        block_queries: int = 8192,
    ):
        if cell_rows < 1 or block_queries < 1:
            raise ValueError("cell_rows and block_queries must be at least 1")
        self._spark = vectors.sparkSession
        self._seed = seed
        self._block_queries = block_queries
        valid_df = materialize(_filter_valid_vectors(vectors))
        length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
        most_common = length_counts_df.orderBy(desc("count"), "length").first()
        self.dimension = most_common.length if most_common else 0
        if not most_common:
            return
        valid_df = valid_df.filter(F.size("embedding") == self.dimension)
        sample = _to_matrix(
            hash_sample(valid_df, "vec_id", sample_size, seed).toArrow()["embedding"]
        )
        self.tree = KMeansTree(sample, branching, leaf_size, seed)
        tree_bc = self._spark.sparkContext.broadcast(self.tree)
        assigned_df = append_arrow_columns(
            valid_df,
            col("embedding"),
            lambda chunk: [tree_bc.value.leaves_of(_to_matrix(chunk))],
            "leaf int",
        )
        assigned_df = materialize(assigned_df)

        # Safe to collect: there is one entry per leaf, and there are fewer leaves than sampled vectors.
        leaf_counts = dict(assigned_df.groupBy("leaf").count().collect())
        sizes = [leaf_counts.get(leaf, 0) for leaf in range(self.tree.leaf_count)]
        starts = lengths_to_offsets(sizes).tolist()
        cells = [
            range(start // cell_rows, (start + size - 1) // cell_rows + 1)
            for start, size in zip(starts, sizes)
        ]
        self._layout = self._spark.sparkContext.broadcast((self.tree, sizes, cells))
        leaves_df = create_small_df(
            self._spark,
            zip(range(len(sizes)), starts, sizes),
            "leaf int, start long, size long",
        )
        cell_expr = f"(start + pmod(xxhash64(vec_id), size)) div {cell_rows} AS cell"
        self._rows = assigned_df.join(broadcast(leaves_df), "leaf").selectExpr(
            "vec_id", "embedding", "leaf", cell_expr
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        trial_queries: int = 256,
    ) -> DataFrame:
        """Return each query's approximate top `k` matches as `query_id`, `rank`, `vec_id` and exact `score`.

        Self-matches are excluded and ties go to the smaller id. A query always probes enough leaves to fill its top `k`.
        """
        if not self.dimension:
            return _rank_matches(
                create_small_df(self._spark, [], _MATCH_SCHEMA), k
            ).drop("leaf")
        queries = self._stored(queries)
        visits = self._calibrate(queries, k, recall, trial_queries).visits
        probes, vectors = assign_query_blocks(
            self._visitors(queries, visits, k), self._rows, self._block_queries
        )
        cogrouped = probes.groupBy("cell", "block").cogroup(
            vectors.groupBy("cell", "block")
        )
        return _rank_matches(
            cogrouped.applyInArrow(
                lambda query_block, cell: _search_cell(query_block, cell, k),
                _MATCH_SCHEMA,
            ),
            k,
        ).drop("leaf")

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        trial_queries: int = 256,
    ) -> Calibration:
        """Increase the number of leaves probed until a sample of `trial_queries` queries reaches the target `recall`.

        The ground truth comes from a full scan, and the target must be met with a margin of two standard errors.
        """
        if not self.dimension:
            return Calibration(0, 1.0)
        return self._calibrate(self._stored(queries), k, recall, trial_queries)

    def _stored(self, queries: DataFrame) -> DataFrame:
        return materialize(
            _filter_valid_vectors(queries).filter(F.size("embedding") == self.dimension)
        )

    def _visitors(self, queries: DataFrame, visits: int, k: int) -> DataFrame:
        """Return one row per query and probed `cell`, materializing before the explode to store each vector once."""
        num_partitions = max(
            math.ceil(queries.count() / self._block_queries),
            self._spark.sparkContext.defaultParallelism,
        )
        route_field = "stops array<struct<cell: long, leaves: array<int>>>"
        schema = (
            f"query_id long, query {dict(queries.dtypes)['embedding']}, {route_field}"
        )
        routes_df = map_partitions(
            queries.repartition(num_partitions, "vec_id"),
            partial(_route_queries, self._layout, visits, k),
            schema,
        )
        return materialize(routes_df).select("query_id", "query", inline("stops"))

    def _calibrate(
        self, queries: DataFrame, k: int, recall: float, trial_queries: int
    ) -> Calibration:
        if k < 1 or trial_queries < 1 or not 0 < recall <= 1:
            raise ValueError(
                "k and trial_queries must be at least 1, and recall above 0 and at most 1"
            )
        query_sample = (
            hash_sample(queries, "vec_id", trial_queries, self._seed + 1)
            .toDF("query_id", "query")
            .toArrow()
        )
        exact_search = partial(
            _brute_force_search, self._spark.sparkContext.broadcast(query_sample), k
        )
        ground_truth = _rank_matches(
            map_partitions(self._rows, exact_search, _MATCH_SCHEMA), k
        ).toArrow()
        query_vectors = dict(
            zip(query_sample["query_id"].to_pylist(), query_sample["query"].to_numpy())
        )
        leaves = ground_truth["leaf"].to_numpy()
        probe_ranks = []
        for query_id, indices in group_indices_by_key(
            ground_truth["query_id"].to_numpy()
        ):
            probe_ranks.append(
                np.argsort(
                    list(self.tree.best_bins(query_vectors[query_id].astype(float)))
                )[leaves[indices]]
            )
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks < visits) for ranks in probe_ranks] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                return Calibration(
                    min(visits, self.tree.leaf_count), float(recalls.mean())
                )
            visits = math.ceil(visits * 1.05)


def assign_query_blocks(
    probes: DataFrame, vectors: DataFrame, block_queries: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each `cell`'s queries into blocks, and replicate its vectors to every `block`.

    A cell is replicated only as often as its own query count requires, so pruning by the tree reduces the shuffle.
    """
    block_counts_df = materialize(
        probes.groupBy("cell").agg(ceil(count("*") / block_queries).alias("blocks"))
    )
    probes, vectors = (
        lookup_join(df, block_counts_df, "cell", "inner") for df in (probes, vectors)
    )
    return (
        probes.withColumn("block", expr("pmod(xxhash64(query_id), blocks)")).drop(
            "blocks"
        ),
        vectors.withColumn("block", expr("explode(sequence(0, blocks - 1))")).drop(
            "blocks"
        ),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < DOUBLE('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _route_queries(
    layout: Broadcast, visits: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """List the leaves that each query probes, grouped by cell."""
    tree, sizes, cells = layout.value
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            chunk = batch.slice(start, _QUERY_BATCH_SIZE)
            routes = []
            for query in _to_matrix(chunk["embedding"]):
                num_candidates, leaves_by_cell = 0, {}
                for probe_rank, leaf in enumerate(tree.best_bins(query)):
                    if probe_rank >= visits and num_candidates > k:
                        break
                    num_candidates += sizes[leaf]
                    for cell in cells[leaf]:
                        leaves_by_cell.setdefault(cell, []).append(leaf)
                routes.append(list(leaves_by_cell.items()))
            yield *chunk.columns, routes


def _search_cell(queries: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` matches from the leaves that it probes in this cell."""
    matches = [_build_match_table(queries, cell, [], [], [])]
    if len(cell):
        vectors = _to_matrix(cell["embedding"])
        rows_by_leaf = dict(group_indices_by_key(cell["leaf"].to_numpy()))
        for chunk in queries.to_batches(_QUERY_BATCH_SIZE):
            query_vectors = _to_matrix(chunk["query"])
            scores = np.full((len(chunk), len(cell)), -np.inf)
            query_rows = pc.list_parent_indices(chunk["leaves"]).to_numpy()
            for leaf, indices in group_indices_by_key(
                chunk["leaves"].flatten().to_numpy()
            ):
                if leaf in rows_by_leaf:
                    scores[np.ix_(query_rows[indices], rows_by_leaf[leaf])] = (
                        query_vectors[query_rows[indices]]
                        @ vectors[rows_by_leaf[leaf]].T
                    )
            matches.append(_select_top_k(chunk, cell, vectors, scores, k))
    return pa.concat_tables(matches)


def _brute_force_search(
    trial: Broadcast, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the exact top `k` matches in each batch for the sampled queries."""
    for batch in batches:
        vectors = _to_matrix(batch["embedding"])
        for chunk in filter(len, trial.value.to_batches(_QUERY_BATCH_SIZE)):
            top_k = _select_top_k(
                chunk, batch, vectors, _to_matrix(chunk["query"]) @ vectors.T, k
            )
            yield [column.combine_chunks() for column in top_k.columns]


def _select_top_k(
    queries: pa.RecordBatch,
    cell: pa.Table,
    vectors: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the `k` highest-scoring matches for each query.

    Floating-point rounding in a matrix product varies by position, so candidates near or above the cutoff are
    rescored with a left-to-right sum. This ensures that identical vectors tie.
    """
    query_vectors = _to_matrix(queries["query"])
    ids = cell["vec_id"].to_numpy()
    scores[queries["query_id"].to_numpy()[:, None] == ids] = -np.inf
    effective_k = min(k, len(ids))
    tolerance = (
        1e-10
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    rows, columns = np.nonzero(
        scores
        > (np.partition(scores, -effective_k, axis=1)[:, -effective_k] - tolerance)[
            :, None
        ]
    )
    exact_scores = np.zeros(len(rows))
    for left, right in zip(query_vectors.T, vectors.T):
        exact_scores += left[rows] * right[columns]
    order = np.lexsort((ids[columns], -exact_scores, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return _build_match_table(
        queries, cell, rows[order], columns[order], exact_scores[order]
    )


def _build_match_table(
    queries: pa.Table,
    cell: pa.Table,
    query_rows: np.ndarray,
    cell_rows: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    query_rows = pa.array(query_rows, pa.int64())
    cell_rows = pa.array(cell_rows, pa.int64())
    return pa.table(
        {
            "query_id": queries["query_id"].take(query_rows),
            "vec_id": cell["vec_id"].take(cell_rows),
            "score": pa.array(scores, pa.float64()),
            "leaf": cell["leaf"].take(cell_rows),
        }
    )
