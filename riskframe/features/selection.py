"""Transformers that select or drop columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskframe.features.base import Step
from riskframe.operators.columns import drop_id_columns, keep_columns
from riskframe.schema import TECHNICAL_IDS


@dataclass(eq=False)
class IdColumnDropper(Step):
    """Drops the technical id columns, if present."""

    ids: Sequence[str] = TECHNICAL_IDS

    def _transform(self, df: DataFrame) -> DataFrame:
        return drop_id_columns(df, self.ids)


@dataclass(eq=False)
class ColumnSelector(Step):
    """Selects `columns` in the given order, and fails if any is missing."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return keep_columns(df, self.columns)
