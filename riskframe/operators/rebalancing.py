"""Rebalancing of imbalanced binary classes by class weighting, undersampling or oversampling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from riskframe import SEED
from riskframe.operators.splits import deterministic_uniform, within_class_quota

# Replicate rows in blocks of this size so that arrays stay bounded regardless of the class imbalance.
_COPIES_PER_BLOCK = 10_000


def with_class_balancing(
    df: DataFrame,
    target: str,
    key: str,
    class_sizes: Mapping[int, int],
    seed: int = SEED,
) -> DataFrame:
    """Add `class_weight`, `under_copies` and `over_copies`, each of which sums to the same total for both classes.

    `class_sizes` maps each `target` value (0 and 1) to its row count. Undersampling reduces the majority class to
    exactly the minority class size. Oversampling replicates minority rows evenly, to within one copy. Rows are
    sampled by hashing their unique `key`. If there is only one class, all three columns are 1.
    """
    one = lit(1).cast("long")
    if len(class_sizes) < 2:
        return df.withColumns(
            {"class_weight": lit(1.0), "under_copies": one, "over_copies": one}
        )
    minority, majority = (1, 0) if class_sizes[1] <= class_sizes[0] else (0, 1)
    base_copies, remainder = divmod(class_sizes[majority], class_sizes[minority])
    is_sampled = within_class_quota(
        df,
        target,
        deterministic_uniform(key, seed),
        lambda _: {majority: class_sizes[minority], minority: remainder},
    )
    is_minority = col(target) == minority
    return df.withColumns(
        {
            "class_weight": sum(class_sizes.values())
            / 2
            / when(is_minority, class_sizes[minority]).otherwise(class_sizes[majority]),
            "under_copies": (is_minority | is_sampled).cast("long"),
            "over_copies": when(
                is_minority, is_sampled.cast("long") + base_copies
            ).otherwise(one),
        }
    )


def repeated(df: DataFrame, copies_col: str) -> DataFrame:
    """Replicate each row the number of times given in `copies_col`."""
    return (
        df.filter(col(copies_col) > 0)
        .selectExpr(
            "*",
            f"explode(sequence(0, {copies_col} - 1, {_COPIES_PER_BLOCK})) AS copies_made",
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least({copies_col} - copies_made, {_COPIES_PER_BLOCK}))) AS copy_no",
        )
        .drop("copies_made", "copy_no")
    )
