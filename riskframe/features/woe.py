"""Smoothed weight-of-evidence (WoE) encoding of categorical columns against a binary target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
)

from riskframe.features.base import Learner, Step
from riskframe.functions.scores import smoothed_woe
from riskframe.functions.sql import constant, quoted
from riskframe.operators.columns import value_counts, value_key
from riskframe.operators.joins import lookup_join
from riskframe.schema import CATEGORICAL_COLUMNS, FRAUD, require_columns
from riskframe.sources.workspace import materialize


@dataclass(eq=False)
class WoeEncoderModel(Step):
    """Replaces `columns` with their WoE weights. Missing values form their own category; unseen categories get 0.

    Low-cardinality columns store their [text, number, weight] entries in `listed` and are encoded with an
    expression. High-cardinality columns store theirs in `table` and are encoded with a join.
    """

    columns: Sequence[str]
    listed: dict[str, list[Sequence]]
    table: DataFrame | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        lookup_keys = {name: value_key(df.schema[name]) for name in self.columns}
        encoded_df = df.withColumns(
            {name: expr(key_expr) for name, (_, key_expr) in lookup_keys.items()}
        )
        weight_exprs = {}
        for name, (value_field, _) in lookup_keys.items():
            if name in self.listed:
                weight_exprs[name] = self._listed_weight(name, value_field)
            else:
                lookup_df = self.table.filter(col("column_name") == name).select(
                    col(value_field).alias(name), "weight"
                )
                encoded_df = (
                    lookup_join(encoded_df, lookup_df, name)
                    .withColumn(name, expr("ifnull(weight, 0)"))
                    .drop("weight")
                )
        return encoded_df.withColumns(weight_exprs)

    def _listed_weight(self, name: str, value_field: str) -> Column:
        weights = {
            text if value_field == "text" else number: weight
            for text, number, weight in self.listed[name]
        }
        null_weight = weights.pop(None, 0.0)
        categories = constant(
            list(weights), "array<string>" if value_field == "text" else "array<double>"
        )
        position = array_position(categories, col(quoted(name))).cast("int")
        return coalesce(
            get(constant([0.0, *weights.values()], "array<double>"), position),
            lit(null_weight),
        )


@dataclass(eq=False)
class WoeEncoder(Learner):
    """Fits WoE weights on the rows where `target` is 0 or 1. Categories with fewer than two such rows get 0."""

    columns: Sequence[str] = CATEGORICAL_COLUMNS
    target: str = FRAUD
    max_listed: int = 200

    def _fit(self, df: DataFrame) -> WoeEncoderModel:
        require_columns(df, [*self.columns, self.target])
        return self.fit_weights(self.weigh(value_counts(df, self.columns, self.target)))

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Compute and materialize each category's `row_count` and `weight` from `value_counts` output."""
        count_columns = ("row_count", "bad_count", "good_count")
        categories_df = (
            counts_df.filter(col("column_name").isin(*self.columns))
            .groupBy("column_name", "text", "number")
            .agg(*[F.sum(name).alias(name) for name in count_columns])
        )
        totals_df = categories_df.groupBy("column_name").agg(
            expr("count_if(row_count > 0) AS categories"),
            expr("sum(bad_count) AS bads"),
            expr("sum(good_count) AS goods"),
        )
        weight = smoothed_woe(*map(col, ("bad_count", "good_count", "bads", "goods")))
        # The totals have one row per encoded column, so they are safe to broadcast.
        weights_df = categories_df.join(broadcast(totals_df), "column_name").withColumn(
            "weight", weight
        )
        return materialize(
            weights_df.select(
                "column_name", "categories", "text", "number", "row_count", "weight"
            )
        )

    def fit_weights(self, weights_df: DataFrame) -> WoeEncoderModel:
        """Build the model from the output of `weigh`."""
        is_low_cardinality = col("categories") <= self.max_listed
        inline_weights: dict[str, list[Sequence]] = {}
        # Put frequent categories first, because the lookup is a linear search.
        for row in sorted(
            weights_df.filter(is_low_cardinality).collect(),
            key=lambda row: -row.row_count,
        ):
            inline_weights.setdefault(row.column_name, []).append(
                [row.text, row.number, row.weight]
            )
        lookup_df = weights_df.filter(~is_low_cardinality).select(
            "column_name", "text", "number", "weight"
        )
        return WoeEncoderModel(
            self.columns,
            inline_weights,
            lookup_df if len(inline_weights) < len(self.columns) else None,
        )
