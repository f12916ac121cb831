"""Feature binning and histogram-based split finding, shared by random forests and boosted trees.

During training, a tree is an array of `NODE_DTYPE`. `place` is the heap position: 1 for the root, and 2p and 2p + 1 for
the children of p. A row goes to index `left` if its bin for `feature` is at most `cut`, and to `left + 1` otherwise.
A leaf's `left` points to itself. `rows` is a node's training row count, and `total` is the sum of their targets.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from riskframe.sources.tables import write_table
from riskframe.sources.workspace import cached_records, materialize, unique_shared_path

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
NODE_DTYPE = np.dtype(
    [
        ("place", "i8"),
        ("left", "i4"),
        ("feature", "i2"),
        ("cut", "u1"),
        ("rows", "f8"),
        ("total", "f8"),
    ],
    align=True,
)
# Leaf values are summed in fixed point at this resolution, so identical rows get identical scores in any sum order.
VOTE_RESOLUTION = 2.0**-40
# Rows per block, chosen so that a block's working arrays fit in the CPU cache.
_BLOCK_ROWS = 2**16
# Bin edges are exact up to `_EXACT_ROWS` rows. Above that, each partition sketches a feature with `_RUNS` quantiles.
_EXACT_ROWS, _RUNS = 10_000, BINS**2


def bin_edges(rows: DataFrame, size: int, width: int) -> np.ndarray:
    """Compute the upper edges of roughly equal-frequency bins for each of the `width` elements of `features`."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            batch["features"].flatten().to_numpy() for batch in batches if len(batch)
        ]
        for feature in range(width) if chunks else ():
            values = np.sort(
                np.concatenate([chunk[feature::width] for chunk in chunks])
            )
            num_buckets = (
                len(values) if size <= _EXACT_ROWS else min(len(values), _RUNS)
            )
            starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            starts = (
                starts
                if len(starts) <= num_buckets
                else np.arange(num_buckets) * len(values) // num_buckets
            )
            counts = np.diff(starts, append=len(values))
            columns = (
                np.full(len(starts), feature),
                values[starts + counts // 2],
                counts,
            )
            yield pa.record_batch(list(columns), ["feature", "value", "count"])

    def compute_edges(sketches: pa.Table) -> pa.Table:
        values, value_indices = np.unique(
            sketches["value"].to_numpy(), return_inverse=True
        )
        counts = np.bincount(value_indices, sketches["count"].to_numpy())
        bin_starts = [0]
        midranks = np.cumsum(counts) - counts / 2
        for rank in np.arange(1, BINS) * counts.sum() / BINS:
            bin_starts.append(
                max(
                    bin_starts[-1] + 1,
                    (
                        np.searchsorted(midranks, rank, "right")
                        if len(values) > BINS
                        else 0
                    ),
                )
            )
        edges = [
            (values[start - 1] + values[start]) / 2
            for start in bin_starts[1:]
            if start < len(values)
        ]
        return pa.table(
            {
                "feature": sketches["feature"][:1],
                "edges": [edges + [np.inf] * (BINS - len(edges))],
            }
        )

    sketches_df = rows.select("features").mapInArrow(
        sketch_partition, "feature long, value double, count long"
    )
    edges_df = sketches_df.groupBy("feature").applyInArrow(
        compute_edges, "feature long, edges array<double>"
    )
    return np.array([edges for _, edges in sorted(edges_df.collect())])


def bin_batch(batch: pa.RecordBatch, edges: np.ndarray) -> np.ndarray:
    """Convert a batch to a matrix with one row of bin indices per feature and a final row of labels."""
    values = batch["features"].flatten().to_numpy().reshape(-1, len(edges)).T
    return np.array(
        [*map(np.searchsorted, edges, values), batch["label"].to_numpy()], np.uint8
    )


def build_binned_blocks(rows: DataFrame, edges: np.ndarray) -> RDD:
    """Convert `features` and `label` to `((partition, block), (bins, labels))` records, with feature-major `bins`."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.zeros((len(edges) + 1, 0), np.uint8)
        for batch in batches:
            buffer = np.hstack([buffer, bin_batch(batch, edges)])
            while buffer.shape[1] >= _BLOCK_ROWS:
                yield pa.record_batch({"cells": [buffer[:, :_BLOCK_ROWS].tobytes()]})
                buffer = buffer[:, _BLOCK_ROWS:]
        if buffer.size:
            yield pa.record_batch({"cells": [buffer.tobytes()]})

    def unpack_blocks(partition_index: int, blocks: Iterator[tuple]) -> Iterator[tuple]:
        for block_index, (cells,) in enumerate(blocks):
            matrix = np.frombuffer(cells, np.uint8).reshape(len(edges) + 1, -1)
            yield (partition_index, block_index), (matrix[:-1], matrix[-1])

    return (
        rows.select("features", "label")
        .mapInArrow(pack_blocks, "cells binary")
        .rdd.mapPartitionsWithIndex(unpack_blocks)
    )


def leaves(places: Sequence[int], start_index: int = 0) -> np.ndarray:
    """Create empty leaves with heap positions `places`, to be stored in the tree array from `start_index`."""
    nodes = np.zeros(len(places), NODE_DTYPE)
    nodes["place"], nodes["left"], nodes["cut"] = (
        places,
        start_index + np.arange(len(places)),
        BINS - 1,
    )
    return nodes


def get_tree_depth(tree: np.ndarray) -> int:
    return int(tree["place"].max()).bit_length() - 1


def traverse_tree(
    tree: np.ndarray,
    bins: np.ndarray,
    rows: np.ndarray,
    levels: int,
    nodes: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the node index that each of a block's `rows` reaches after descending `levels` levels from `nodes`."""
    left = tree["left"].astype(np.intp)
    cut = tree["cut"].copy()
    offsets = tree["feature"] * np.intp(bins.shape[1])
    for _ in range(levels):
        nodes = left.take(nodes) + (
            bins.take(offsets.take(nodes) + rows) > cut.take(nodes)
        )
    return nodes if np.ndim(nodes) else np.full(len(rows), nodes)


def split_nodes(
    tree: np.ndarray,
    nodes: np.ndarray,
    features: np.ndarray,
    counts: np.ndarray,
    target_sums: np.ndarray,
) -> np.ndarray:
    """Return a copy of the tree with each of `nodes` split into two leaves, if a split reduces the squared error.

    `counts` and `target_sums` are histograms indexed by node, candidate feature (from `features`) and bin. The split
    with the highest gain is chosen, the first on a tie. On a 0/1 target, the squared error is half the Gini impurity.
    """
    cum_counts = counts.cumsum(axis=2)
    cum_sums = target_sums.cumsum(axis=2)
    node_counts = cum_counts[:, 0, -1]
    node_sums = cum_sums[:, 0, -1]
    splits_per_node = features.shape[1] * BINS
    candidates = np.flatnonzero(
        (counts > 0) & (cum_counts < node_counts[:, None, None])
    )
    left_counts = cum_counts.take(candidates)
    left_sums = cum_sums.take(candidates)
    node_indices = candidates // splits_per_node
    right_counts = node_counts.take(node_indices) - left_counts
    right_sums = node_sums.take(node_indices) - left_sums
    gains = np.zeros((len(nodes), splits_per_node))
    gains.put(
        candidates,
        (left_sums / left_counts - right_sums / right_counts) ** 2
        * (left_counts * right_counts),
    )
    best = gains.argmax(axis=1) + splits_per_node * np.arange(len(nodes))
    is_split = gains.take(best) > 0
    best, parents = best[is_split], nodes[is_split]

    children = leaves((2 * tree["place"][parents, None] + [0, 1]).ravel(), len(tree))
    new_tree = np.concatenate([tree.view(np.uint8), children.view(np.uint8)]).view(
        NODE_DTYPE
    )
    left_indices = children["left"][::2]
    new_tree["left"][parents], new_tree["cut"][parents] = left_indices, best % BINS
    new_tree["feature"][parents] = features.take(best // BINS)
    for field, total, left in (
        ("rows", node_counts, cum_counts.take(best)),
        ("total", node_sums, cum_sums.take(best)),
    ):
        (
            new_tree[field][nodes],
            new_tree[field][left_indices],
            new_tree[field][left_indices + 1],
        ) = (total, left, total[is_split] - left)
    return new_tree


def node_values(tree: np.ndarray) -> np.ndarray:
    """Return the mean target value of each node."""
    return tree["total"] / np.maximum(tree["rows"], 1)


def build_node_table(
    trees: RDD, edges: np.ndarray, features: Sequence[str], model_name: str
) -> DataFrame:
    """Write `(zero-based index, tree)` pairs to a table with the `saved_tree_nodes` schema."""

    def explode_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in (row for batch in batches for row in batch.to_pylist()):
            tree = np.frombuffer(packed["nodes"], NODE_DTYPE)
            node_ids = (packed["tree_no"] << 32) + tree["place"] - 1
            is_leaf = tree["left"] == np.arange(len(tree))
            yield pa.record_batch(
                {
                    "node_id": node_ids,
                    "tree_no": np.full(len(tree), packed["tree_no"], np.int32),
                    "is_root": tree["place"] == 1,
                    "is_leaf": is_leaf,
                    "feature": pa.array(["", *features]).take(
                        np.where(is_leaf, 0, tree["feature"] + 1)
                    ),
                    "threshold": np.where(
                        is_leaf, 0, edges[tree["feature"], tree["cut"]]
                    ),
                    "left_id": node_ids[tree["left"]],
                    "right_id": node_ids[tree["left"] + ~is_leaf],
                    "leaf_value": np.where(is_leaf, node_values(tree), 0),
                    "train_rows": tree["rows"].astype(np.int64),
                }
            )

    schema = (
        "node_id long, tree_no int, is_root boolean, is_leaf boolean, feature string, threshold double,"
        " left_id long, right_id long, leaf_value double, train_rows long"
    )
    nodes_df = trees.map(lambda pair: (pair[0] + 1, pair[1].tobytes())).toDF(
        "tree_no int, nodes binary"
    )
    nodes_df = nodes_df.mapInArrow(explode_trees, schema)
    output_df = nodes_df.select(
        "node_id", lit(model_name).alias("model_name"), *nodes_df.columns[1:]
    )
    return write_table(output_df, unique_shared_path(nodes_df.sparkSession, "trees"))


@contextmanager
def tile_pairs(blocks: RDD, trees: RDD) -> Iterator[RDD]:
    """Yield the Cartesian product of the partitions of `blocks` and `trees`, as an RDD of pairs of record lists."""
    with cached_records(blocks.glom()) as row_tiles, cached_records(
        trees.glom()
    ) as tree_tiles:
        for tiles in (row_tiles, tree_tiles):
            tiles.count()
        yield row_tiles.cartesian(tree_tiles)


def sum_leaf_values(
    trees: RDD, blocks: RDD, submodels: Sequence[tuple[int, int]]
) -> DataFrame:
    """Sum the leaf values for each row and submodel, returning `part_no` (the submodel index), `label` and `total`.

    A submodel `(n, depth)` is the first n trees, truncated at that depth. Each partition of trees is paired with each
    partition of rows, so no process needs to hold the whole model.
    """

    def score_tile(pair: tuple) -> Iterator[tuple]:
        tile_blocks, tile_trees = pair
        for key, (bins, labels) in tile_blocks:
            row_indices = np.arange(len(labels))
            totals = np.zeros((len(submodels), len(labels)), np.int64)
            for tree_index, tree in tile_trees:
                nodes = 0
                current_depth = 0
                values = np.rint(node_values(tree) / VOTE_RESOLUTION).astype(np.int64)
                for depth, part_no in sorted(
                    (max_depth, i)
                    for i, (count, max_depth) in enumerate(submodels)
                    if tree_index < count
                ):
                    depth = min(depth, get_tree_depth(tree))
                    nodes = traverse_tree(
                        tree, bins, row_indices, depth - current_depth, nodes
                    )
                    current_depth = depth
                    totals[part_no] += values.take(nodes)
            yield key, (labels, totals)

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in (row for batch in batches for row in batch.to_pylist()):
            labels = np.frombuffer(packed["labels"], np.uint8).astype(float)
            for part_no, totals in enumerate(
                np.frombuffer(packed["totals"], np.int64).reshape(len(submodels), -1)
            ):
                part_numbers = np.full(len(labels), part_no, np.int32)
                yield pa.record_batch(
                    {
                        "part_no": part_numbers,
                        "label": labels,
                        "total": totals * VOTE_RESOLUTION,
                    }
                )

    with tile_pairs(blocks, trees) as pairs:
        partial_sums = pairs.flatMap(score_tile)
        sums = partial_sums.reduceByKey(
            lambda acc, x: (acc[0], acc[1] + x[1]), blocks.getNumPartitions()
        )
        packed_df = (
            sums.values()
            .map(lambda pair: [arr.tobytes() for arr in pair])
            .toDF("labels binary, totals binary")
        )
        return materialize(
            packed_df.mapInArrow(
                explode_blocks, "part_no int, label double, total double"
            )
        )
