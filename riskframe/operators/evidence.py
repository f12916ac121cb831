"""Weight of evidence (WoE) and information value (IV): how well a feature separates a binary target.

WoE here is good over bad and unsmoothed, following the convention of scorecard reports. The feature encoder
uses `functions.scores.smoothed_woe`, which has the opposite sign.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    try_divide,
    when,
)

from riskframe.functions.scores import divergence, log_ratio
from riskframe.operators.columns import unpivot_categorical
from riskframe.operators.quantiles import equal_frequency_cuts
from riskframe.sources.tables import create_small_df


def labelled(df: DataFrame, target: str) -> DataFrame:
    """Return the rows whose target is 0 or 1."""
    return df.filter(col(target).isin(0, 1))


def bin_columns(df: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column in `cuts` with its bin index: the number of cut points strictly below the value.

    Cut points must be distinct and ascending.
    """
    # Bucketizer's lower bounds are inclusive, so put each split just above its cut. A column without cuts has one bin.
    splits = [
        [-math.inf, *(math.nextafter(x, math.inf) for x in edges), math.inf]
        for edges in cuts.values()
        if edges
    ]
    input_columns = [name for name, edges in cuts.items() if edges]
    bucket_columns = [f"{name}_bucket" for name in input_columns]
    bin_exprs = {
        name: when(col(name).isNotNull(), 0)
        for name in cuts
        if name not in input_columns
    }
    if input_columns:
        df = Bucketizer(
            splitsArray=splits, inputCols=input_columns, outputCols=bucket_columns
        ).transform(df)
        bin_exprs.update(
            {
                name: col(bucket).cast("int")
                for name, bucket in zip(input_columns, bucket_columns)
            }
        )
    return df.withColumns(bin_exprs).drop(*bucket_columns)


def class_counts(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Count the rows where the target is 1 (bad) and 0 (good), per `feature` and non-null `category`."""
    unpivoted_df = unpivot_categorical(labelled(df, target), features, keep=[target])
    return unpivoted_df.groupBy(col("column_name").alias("feature"), "category").agg(
        count_if(col(target) == 1).alias("bad_count"),
        count_if(col(target) == 0).alias("good_count"),
    )


def compute_woe_table(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return `class_counts` with each category's share of goods and bads, its `woe` and its `iv` term."""
    counts_df = class_counts(df, features, target)
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("bad_count").alias("bads"), F.sum("good_count").alias("goods")
    )
    good_share = try_divide("good_count", "goods")
    bad_share = try_divide("bad_count", "bads")
    # The totals have one row per feature, so they are safe to broadcast.
    return counts_df.join(broadcast(totals_df), "feature").select(
        "feature",
        "category",
        (col("bad_count") + col("good_count")).alias("total_count"),
        "bad_count",
        "good_count",
        good_share.alias("good_share"),
        bad_share.alias("bad_share"),
        log_ratio(good_share, bad_share).alias("woe"),
        divergence(good_share, bad_share).alias("iv"),
    )


def information_values(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's number of `categories` and its `information_value`, which is 0 if a class is absent."""
    iv_terms_df = compute_woe_table(df, features, target).select(
        "feature", "category", "iv"
    )
    all_features_df = create_small_df(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    return (
        iv_terms_df.unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            count("category").alias("categories"),
            expr("ifnull(sum(iv), 0) AS information_value"),
        )
    )


def binned_information_values(
    df: DataFrame, features: Sequence[str], target: str, bins: int = 10
) -> DataFrame:
    """Compute `information_values` for numeric features over equal-frequency bins; equal values share a bin."""
    df = labelled(df, target)
    iv_df = information_values(
        bin_columns(df, equal_frequency_cuts(df, features, bins)), features, target
    )
    return iv_df.selectExpr("feature", "INT(categories) AS bins", "information_value")
