"""Per-customer aggregate features, fitted on historical data and joined to new transactions."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from riskframe.features.base import Learner, Step
from riskframe.operators.customers import AMOUNT_STATISTICS, summarise_amounts
from riskframe.operators.joins import fits_broadcast, lookup_join
from riskframe.schema import CUSTOMER_ID, require_columns
from riskframe.sources.workspace import materialize


@dataclass(eq=False)
class CustomerStatsModel(Step):
    """Joins the four fitted customer statistics to each row. Null or unseen customers get zeros."""

    table: DataFrame
    key: str = CUSTOMER_ID

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.table)

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [self.key])
        return lookup_join(df, self.table, self.key, is_small=self._is_small).fillna(
            0, AMOUNT_STATISTICS
        )

    def narrowed_to(self, df: DataFrame) -> "CustomerStatsModel":
        """Return a model for the customers in `df`, pruning a large lookup table so a small batch need not shuffle it."""
        if self._is_small:
            return self
        keys_df = materialize(df.select(self.key).distinct())
        return CustomerStatsModel(
            materialize(lookup_join(self.table, keys_df, self.key, "left_semi")),
            self.key,
        )


@dataclass(eq=False)
class CustomerStats(Learner):
    """Computes per-customer amount statistics and materializes them so later source changes cannot affect them."""

    key: str = CUSTOMER_ID
    amount: str = "amount"

    def _fit(self, df: DataFrame) -> CustomerStatsModel:
        return CustomerStatsModel(
            materialize(summarise_amounts(df, self.key, self.amount)), self.key
        )
