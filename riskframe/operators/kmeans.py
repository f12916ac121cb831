"""K-means on a few numeric columns, with multiple initialisations sharing each scan.

MLlib's estimator runs one initialisation at a time and does not accept initial centroids. Ten runs for each of
several cluster counts would take hundreds of scans, so here each iteration is a single aggregation grouped by run
and cluster. Centroids are in the original column units; distances scale each column by its spread.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    expr,
    min_by,
    posexplode,
)

from riskframe.functions.sql import constant, double, quoted
from riskframe.operators.moments import Moments

MAX_ITERATIONS = 300
# A run has converged when the sum of its squared centroid shifts, in standardised units, is at most this value.
TOLERANCE = 1e-4
# Strict tolerance that allows only floating-point noise from summation order, i.e. no cluster assignment changed.
NO_MOVEMENT = 1e-24


class Clustering(NamedTuple):
    """Cluster `means`, `sizes` and sum of squared `error` from assigning each row to the nearest of `centres`."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    error: float

    def without_empty_clusters(self) -> "Clustering":
        non_empty = self.sizes > 0
        return Clustering(
            self.centres[non_empty],
            self.means[non_empty],
            self.sizes[non_empty],
            self.error,
        )


class FeatureSpace:
    """Feature columns and the scale factors (`spreads`) used to standardise them when computing distances."""

    def __init__(self, columns: Sequence[str], spreads: Sequence[float]):
        self.columns = [quoted(name) for name in columns]
        self.spreads = np.array(spreads, dtype=float)

    def distance_sql(self, centroid: Sequence[str]) -> str:
        """Build the SQL for the squared distance to a centroid whose coordinates are SQL expressions."""
        axes = zip(self.columns, centroid, self.spreads)
        return " + ".join(
            f"pow(({column} - {coord}) / {double(spread)}, 2)"
            for column, coord, spread in axes
        )

    def distances(self, centroids: Sequence[Sequence[float]]) -> Column:
        """Return an array column of each row's squared distances to `centroids`."""
        elements = ", ".join(
            self.distance_sql([double(value) for value in centroid])
            for centroid in centroids
        )
        return expr(f"CAST(array({elements}) AS ARRAY<DOUBLE>)")

    def nearest(self, centroids: Sequence[Sequence[float]]) -> Column:
        """Return the index of the nearest centroid (the first on a tie), or null if a coordinate is missing."""
        distances = self.distances(centroids)
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def assign_to_each(
        self, points: DataFrame, centroid_sets: Sequence[Sequence[Sequence[float]]]
    ) -> DataFrame:
        """Return each row once per centroid set, with `set_no`, the nearest centroid's `slot` and `squared_distance`."""
        num_features = len(self.columns)
        slots = range(max([1, *map(len, centroid_sets)]))
        # An array constant keeps the centroids out of the generated code, so it is compiled only once.
        flattened = constant(
            [np.ravel(centroids).tolist() for centroids in centroid_sets],
            "array<array<double>>",
        )
        distance_exprs = [
            self.distance_sql(
                [
                    f"get(centres, {slot * num_features + axis})"
                    for axis in range(num_features)
                ]
            )
            + f" AS to_{slot}"
            for slot in slots
        ]
        min_distance = f"least(NULL, {', '.join(f'to_{slot}' for slot in slots)})"
        slot = f"CASE {min_distance} {' '.join(f'WHEN to_{slot} THEN {slot}' for slot in slots)} END"
        return (
            points.select("*", posexplode(flattened).alias("set_no", "centres"))
            .selectExpr("*", *distance_exprs)
            .selectExpr(
                *map(quoted, points.columns),
                "set_no",
                f"{slot} AS slot",
                f"{min_distance} AS squared_distance",
            )
        )


def refine(
    points: DataFrame,
    space: FeatureSpace,
    starts: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm to convergence from each initialisation. Empty clusters keep their centroids."""
    results: dict[int, Clustering] = {}
    active_runs = dict(enumerate(starts))
    for _ in range(max_iterations):
        if not active_runs:
            break
        results.update(
            zip(
                active_runs,
                _run_lloyd_iterations(points, space, list(active_runs.values())),
            )
        )
        active_runs = {
            run: results[run].means
            for run, centroids in active_runs.items()
            if np.square((results[run].means - centroids) / space.spreads).sum()
            > tolerance
        }
    return list(results.values())


def fit_best_clusterings(
    points: DataFrame,
    key: str,
    moments: dict[str, Moments],
    cluster_counts: Sequence[int],
    starts: int,
    seed: int,
) -> dict[int, Clustering]:
    """Return the best of `starts` runs for each cluster count, fitted on the standardised columns in `moments`.

    A result has fewer clusters than requested only if there are too few distinct points.
    """
    space = FeatureSpace(list(moments), [stats.spread for stats in moments.values()])
    initial_centroids = sample_initial_centroids(
        points, key, space, max(cluster_counts), starts, seed
    )
    results = refine(
        points,
        space,
        [
            centroids[:count]
            for count in cluster_counts
            for centroids in initial_centroids
        ],
    )
    best = {}
    for index, count in enumerate(cluster_counts):
        candidates = results[index * starts : (index + 1) * starts]
        best[count] = _add_missing_centroids(
            points, space, min(candidates, key=lambda result: result.error), count
        )
    return best


def sample_initial_centroids(
    points: DataFrame, key: str, space: FeatureSpace, count: int, starts: int, seed: int
) -> list[np.ndarray]:
    """Sample up to `count` k-means++ centroids per run from all rows, using one scan per centroid.

    Each row gets an exponential variate derived from a hash of its `key`, divided by its squared distance to the
    nearest chosen centroid. Taking the minimum samples in proportion to that distance, regardless of partitioning.
    """
    centroid_sets: list[list] = [[] for _ in range(starts)]
    for index in range(count):
        uniform = f"(shiftrightunsigned(xxhash64({seed}L, {index}, set_no, {quoted(key)}), 12) + 0.5D) / {2**52}"
        priority = expr(f"-ln({uniform}) / ifnull(squared_distance, 1)")
        candidates = space.assign_to_each(points, centroid_sets).filter(
            "ifnull(squared_distance, 1) > 0"
        )
        for run, *centroid in (
            candidates.groupBy("set_no")
            .agg(*[min_by(name, priority) for name in space.columns])
            .collect()
        ):
            centroid_sets[run].append(centroid)
    return [np.array(centroids, dtype=float) for centroids in centroid_sets]


def _run_lloyd_iterations(
    points: DataFrame, space: FeatureSpace, starts: Sequence[np.ndarray]
) -> list[Clustering]:
    by_cluster = space.assign_to_each(points, starts).groupBy("set_no", "slot")
    cluster_stats = by_cluster.agg(
        F.count("*"), F.sum("squared_distance"), *[avg(name) for name in space.columns]
    )
    means = [centroids.copy() for centroids in starts]
    sizes = [np.zeros(len(centroids), dtype=np.int64) for centroids in starts]
    errors = [0.0] * len(starts)
    for run, slot, size, centroid_sse, *mean in sorted(cluster_stats.collect()):
        means[run][slot], sizes[run][slot] = mean, size
        errors[run] += (
            centroid_sse
            - size * np.square((mean - starts[run][slot]) / space.spreads).sum()
        )
    return [
        Clustering(*fields, max(0.0, float(error)))
        for *fields, error in zip(starts, means, sizes, errors)
    ]


def _add_missing_centroids(
    points: DataFrame, space: FeatureSpace, result: Clustering, count: int
) -> Clustering:
    """Add centroids at the farthest point to reach `count` clusters, e.g. after a cluster became empty."""
    result = result.without_empty_clusters()
    while len(result.sizes) < count:
        min_distance = array_min(space.distances(result.means))
        farthest = (
            points.select(space.columns)
            .orderBy(min_distance.desc(), *space.columns)
            .first()
        )
        (candidate,) = refine(
            points, space, [np.vstack([result.means, list(farthest)])]
        )
        if np.count_nonzero(candidate.sizes) <= len(result.sizes):
            break
        result = candidate
    return result
