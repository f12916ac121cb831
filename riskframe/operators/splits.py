"""Training tables, plus stratified splits and folds that are independent of partitioning and row order."""

import math
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskframe import SEED
from riskframe.functions.sql import quoted
from riskframe.operators.customers import filter_known_customers
from riskframe.operators.quantiles import order_statistics
from riskframe.operators.ranking import with_positions
from riskframe.schema import CUSTOMER_ID, LABEL, ORDER, require_columns

SIDE, FOLD = "side", "fold_no"
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def training_table(
    features_df: DataFrame,
    labelled_df: DataFrame,
    key: str = CUSTOMER_ID,
    label: str = LABEL,
    order: str = ORDER,
) -> DataFrame:
    """Join each known customer's first feature row to their label, which is null for unlabelled customers.

    `feature_rows` and `labelled_rows` hold the customer's row count in each input.
    """
    non_key_struct = struct(
        *[quoted(name) for name in features_df.columns if name != key]
    )
    first_rows = filter_known_customers(features_df, key).groupBy(key)
    first_rows = first_rows.agg(
        min_by(non_key_struct, order).alias("first"), count("*").alias("feature_rows")
    )
    labels_df = labelled_df.groupBy(key).agg(
        min_by(label, order).alias(label), count("*").alias("labelled_rows")
    )
    return first_rows.join(labels_df, key, "left").select(
        key, "first.*", label, "feature_rows", "labelled_rows"
    )


def deterministic_uniform(key: str, seed: int = SEED) -> Column:
    """Hash `key` to a uniform pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def held_out_quotas(
    class_sizes: Mapping[Hashable, int], test_share: float
) -> dict[Hashable, int]:
    """Allocate ceil(test_share * n) test rows across classes using the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    total = sum(class_sizes.values())
    test_size = math.ceil(Fraction(str(test_share)) * total)
    if singleton_classes := sorted(
        label for label, size in class_sizes.items() if size == 1
    ):
        raise ValueError(
            f"cannot split by class: class {singleton_classes[0]} has only one row"
        )
    if min(test_size, total - test_size) < len(class_sizes):
        raise ValueError(
            f"cannot split by class: {total - test_size} training and {test_size} test rows"
            f" cannot each hold {len(class_sizes)} classes"
        )
    return class_quotas(class_sizes, test_size)


def class_quotas(
    class_sizes: Mapping[Hashable, int], places: int
) -> dict[Hashable, int]:
    """Allocate `places` rows in proportion to class size using the largest remainder method."""
    total = sum(class_sizes.values())
    quotas = {label: places * size // total for label, size in class_sizes.items()}
    labels_by_remainder = sorted(
        class_sizes, key=lambda label: (-(places * class_sizes[label] % total), label)
    )
    for label in labels_by_remainder[: places - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def within_class_quota(
    df: DataFrame,
    label: str,
    random_value: Column,
    get_quotas: Callable[[Mapping], Mapping],
) -> Column:
    """Build a predicate that selects the rows with the smallest `random_value` in each class, up to its quota.

    `get_quotas` takes the class sizes and returns the number of rows to select per class. Only each class's
    threshold value is looked up, so the predicate is a plain expression and no rows are shuffled.
    """

    def get_threshold_positions(
        class_sizes: Mapping[Hashable, int],
    ) -> dict[Hashable, list[int]]:
        return {
            class_value: [quota - 1]
            for class_value, quota in get_quotas(class_sizes).items()
            if quota
        }

    values_df = df.filter(col(label).isNotNull()).select(
        label, random_value.alias("value")
    )
    is_sampled = lit(False)
    for class_value, stats in order_statistics(
        values_df, get_threshold_positions, group=label
    ).items():
        for threshold in stats.at.values():
            is_sampled |= (col(label) == class_value) & (random_value <= threshold)
    return is_sampled


def with_train_test_split(
    df: DataFrame,
    label: str = LABEL,
    key: str = CUSTOMER_ID,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add `side`: `test` for each class's exact quota of rows, `train` for the rest, `unlabelled` for null labels.

    The test rows are those with the smallest 53-bit hashes of their unique `key`.
    """
    require_columns(df, [label, key])
    is_test = within_class_quota(
        df,
        label,
        deterministic_uniform(key, seed),
        partial(held_out_quotas, test_share=test_share),
    )
    return df.withColumn(
        SIDE, when(col(label).isNull(), UNLABELLED).when(is_test, TEST).otherwise(TRAIN)
    )


def filter_by_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(col(SIDE) == split_name)


def with_folds(
    df: DataFrame, label: str = LABEL, key: str = CUSTOMER_ID, num_folds: int = 5
) -> DataFrame:
    """Return the labelled rows with `fold_no`, splitting each class evenly into contiguous folds ordered by `key`."""
    indexed_df = with_positions(df.filter(col(label).isNotNull()), label, key)
    return indexed_df.select(
        *df.columns, expr(f"INT({num_folds} * position div group_size) AS {FOLD}")
    )
