"""Tree model explainability: individual conditional expectation (ICE) curves and exact Shapley values."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from riskframe.functions.sql import constant
from riskframe.models.trees import TreeEnsemble
from riskframe.schema import PROBABILITY
from riskframe.sources.workspace import materialize


def ice_curves(
    df: DataFrame, key: str, probability: Column, feature: str, grid: Sequence[float]
) -> DataFrame:
    """Return each row's probability at each grid value of `feature`, and the mean over rows (partial dependence)."""
    points = posexplode(constant(list(grid), "array<double>")).alias("index", feature)
    exploded_df = df.drop(feature).select("*", points)
    curves = materialize(
        exploded_df.select(
            key,
            "index",
            col(feature).alias("point_value"),
            probability.alias(PROBABILITY),
        )
    )
    means = [
        mean for _, mean in sorted(curves.groupBy("index").avg(PROBABILITY).collect())
    ]
    return curves.select(
        key,
        (col("index") + 1).alias("point_no"),
        "point_value",
        PROBABILITY,
        get(constant(means, "array<double>"), "index").alias("mean_probability"),
    )


def shapley_values(df: DataFrame, key: str, ensemble: TreeEnsemble) -> DataFrame:
    """Decompose each row's summed leaf values into a `base_value` and one exact `shapley_value` per `feature`.

    As in path-dependent TreeSHAP, a split on a feature outside the coalition follows both branches, weighted by their
    training row counts (cover). Shapley values are additive over leaves, and a leaf's contribution depends only on
    which features satisfy its path conditions. Each batch therefore computes a leaf's contributions once per match
    pattern and looks them up for each row.
    """
    groups = ensemble.groups

    def iter_leaf_paths(
        roots, feature, threshold, children, cover
    ) -> Iterator[tuple[int, dict]]:
        """Yield each leaf and its path as {feature: (lower bound, upper bound, cover fraction)}."""
        stack = [(root, {}) for root in roots]
        while stack:
            node, path = stack.pop()
            (left, right), feature_idx, cutoff = (
                children[node],
                int(feature[node]),
                threshold[node],
            )
            if left != node:
                lower, upper, fraction = path.get(feature_idx, (-np.inf, np.inf, 1.0))
                for child, interval in (
                    (left, (lower, min(upper, cutoff))),
                    (right, (max(lower, cutoff), upper)),
                ):
                    stack.append(
                        (
                            child,
                            {
                                **path,
                                feature_idx: (
                                    *interval,
                                    fraction * cover[child] / cover[node],
                                ),
                            },
                        )
                    )
            elif path:
                yield node, path

    def compute_path_shap(fractions: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Compute Shapley values for a leaf with value 1, indexed by feature and match pattern.

        A feature's value is its marginal contribution integrated over the probability t that each other feature is in
        the coalition (Owen, 1972). The integrand is a polynomial in t, so Gauss-Legendre quadrature is exact.
        """
        gains, (points, weights) = (
            matches - fractions[:, None],
            quadratures[(len(fractions) - 1) // 2],
        )
        factors = fractions[:, None, None] + gains[:, :, None] * (points + 1) / 2
        return gains * (factors.prod(axis=0) / factors @ weights / 2)

    quadratures = [
        np.polynomial.legendre.leggauss(count + 1)
        for count in range((len(ensemble.features) + 1) // 2)
    ]

    @arrow_udf("array<double>")
    def compute_shap(*columns: pa.Array) -> pa.Array:
        values = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        shap_values = np.zeros_like(values)
        for roots, _, feature, threshold, children, value, cover in (
            group.value for group in groups
        ):
            for leaf, path in iter_leaf_paths(
                roots, feature, threshold, children, cover
            ):
                pattern_ids = np.zeros(values.shape[1], np.intp)
                patterns = np.zeros((0, 1))
                for feature_idx, (lower, upper, _) in path.items():
                    pattern_ids = 2 * pattern_ids + (
                        (values[feature_idx] > lower) & (values[feature_idx] <= upper)
                    )
                    unique_ids = np.arange(2 * patterns.shape[1])
                    if len(unique_ids) > len(pattern_ids):
                        # Deep paths have more possible patterns than rows, so keep only the observed ones.
                        unique_ids, pattern_ids = np.unique(
                            pattern_ids, return_inverse=True
                        )
                    patterns = np.vstack([patterns[:, unique_ids // 2], unique_ids % 2])
                fractions = np.array([fraction for *_, fraction in path.values()])
                for feature_idx, shap_by_pattern in zip(
                    path, value[leaf] * compute_path_shap(fractions, patterns)
                ):
                    shap_values[feature_idx] += shap_by_pattern.take(pattern_ids)
        offsets = np.arange(0, shap_values.size + 1, len(columns), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, shap_values.T.ravel())

    return df.select(
        key,
        posexplode(compute_shap(*ensemble.inputs())).alias("index", "shapley_value"),
    ).select(
        key,
        get(constant(list(ensemble.features), "array<string>"), "index").alias(
            "feature"
        ),
        "shapley_value",
        lit(ensemble.base_value).alias("base_value"),
    )


def feature_importance(shap_df: DataFrame) -> DataFrame:
    """Aggregate `shapley_values` into each feature's mean absolute value, share of the total, and rank (`place`)."""
    importance = shap_df.groupBy("feature").agg(
        expr("avg(abs(shapley_value)) AS importance")
    )
    # The unpartitioned windows are safe because there is only one row per feature.
    return importance.withColumns(
        {
            "importance_share": try_divide(
                "importance", F.sum("importance").over(Window.partitionBy())
            ),
            "place": row_number().over(Window.orderBy(desc("importance"), "feature")),
        }
    )
