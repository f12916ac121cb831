"""Mix data sources to target weights using balanced sampling of whole documents."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskframe import SEED
from riskframe.functions.sql import quoted
from riskframe.llm import cube
from riskframe.llm.documents import row_key, word_count
from riskframe.llm.tasks import ship_package
from riskframe.operators.joins import lookup_join
from riskframe.operators.ranking import with_positions
from riskframe.sources.tables import create_small_df
from riskframe.sources.workspace import materialize


class SourceMixer:
    """Computes how many copies of each document to include so that every `source` contributes by its weight.

    The total target is `budget` times the corpus size. Each source is capped at `max_epochs` times its own size,
    and any shortfall is redistributed to the other sources by weight. Documents are repeated once per full epoch in
    their source's target, and the fractional epoch is sampled with the cube method, balancing both size and document
    count. A source then misses its target by less than one document, usually a short one. When a few documents
    dominate a small source, size is balanced at the expense of document count.

    `weights` maps sources to weights, or is a DataFrame of `source` and `weight`. A null source is treated like any
    other, and sources with no weight or zero size contribute nothing. `size` defaults to the word count, with null
    treated as 0. Rows with the same id, text and source get the same number of copies. The sample depends on `seed`
    and `block_rows` (documents per sampling block), but not on the physical layout of the rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | DataFrame,
        budget: float = 1.0,
        max_epochs: int = 3,
        size: Column | None = None,
        seed: int = SEED,
        block_rows: int = 2048,
    ):
        if budget < 0 or max_epochs < 1 or block_rows < 4:
            raise ValueError(
                "the budget must be at least 0, max_epochs at least 1 and block_rows at least 4"
            )
        if isinstance(weights, Mapping):
            weights = create_small_df(
                docs.sparkSession, weights.items(), "source string, weight double"
            )
        size = greatest((word_count() if size is None else size).cast("long"), lit(0))
        self._docs = docs
        rows = docs.select(row_key("source"), "doc_id", "source", size.alias("size"))
        units = materialize(
            rows.groupBy("row_key", "doc_id", "source").agg(
                F.max("size").alias("size"), count("*").alias("rows")
            )
        )
        totals = units.groupBy("source").agg(
            expr("sum(size * rows) AS source_size"), count("*").alias("units")
        )
        sources = materialize(
            lookup_join(materialize(totals), materialize(weights), "source")
        )
        n_blocks = ceil(col("units") / block_rows).alias("blocks")
        sources = sources.select(
            "source",
            "source_size",
            _compute_target_size(sources, budget, max_epochs),
            n_blocks,
        )

        epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
        block_id = pmod(xxhash64("row_key"), "blocks")
        units = lookup_join(units, sources, "source").withColumns(
            {
                "whole": floor(epochs),
                "chance": epochs - floor(epochs),
                "block": block_id,
            }
        )
        sampled = _draw_balanced_sample(
            units, sources.agg(F.max("blocks")).first()[0] or 1, block_rows // 2, seed
        )
        self._units = sampled.withColumn(
            "copies", col("whole") + col("chance").cast("long")
        )

    def plan(self) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        Columns are `doc_id`, `size`, the source's `source_size` and `target`, `taken`, `source` and `copies`.
        """
        rows = self._units.withColumn("row", expr("explode(sequence(1, rows))"))
        return rows.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def mixed(self) -> DataFrame:
        """Return the selected documents with all their columns, each repeated according to the plan."""
        keyed_docs = self._docs.select(
            row_key("source"), struct(*map(quoted, self._docs.columns)).alias("doc")
        )
        selected_docs = lookup_join(
            keyed_docs,
            self._units.filter("copies > 0").select("row_key", "copies"),
            "row_key",
            "inner",
        )
        return selected_docs.withColumn(
            "copy", expr("explode(sequence(1, copies))")
        ).select("doc.*")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `weights` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    sources = sources.select(
        "source", struct(isnull("source"), "source").alias("order"), lit(0).alias("all")
    )
    weight_index = (col("position") % len(weights)).cast("int")
    weight = get(lit([float(value) for value in weights]), weight_index)
    return with_positions(sources, "all", "order").select(
        "source", weight.alias("weight")
    )


def _compute_target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by water-filling: raise the size per unit of weight until no more sources reach their cap."""
    weight = greatest(col("weight"), lit(0.0))
    cap = col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        total_size, capped_size, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (next_scale := (budget * total_size - capped_size) / uncapped_weight)
            <= scale
        ):
            return least(weight * scale, cap).alias("target")
        scale = next_scale


def _draw_balanced_sample(
    units: DataFrame, n_blocks: int, fan_in: int, seed: int
) -> DataFrame:
    """Resolve every inclusion probability (`chance`) to 0 or 1.

    Each block leaves up to two units unresolved, which are merged across blocks until each source has one block.
    """
    ship_package(units.sparkSession)
    resolved_dfs = []
    while n_blocks > 1:
        flight_result = materialize(_sample_blocks(units, seed, is_last=False))
        resolved_dfs.append(flight_result.filter("chance IN (0, 1)"))
        units = flight_result.filter("chance NOT IN (0, 1)").withColumn(
            "block", expr(f"block div {fan_in}")
        )
        n_blocks = math.ceil(n_blocks / fan_in)
    return reduce(
        DataFrame.union,
        resolved_dfs,
        materialize(_sample_blocks(units, seed, is_last=True)),
    )


def _sample_blocks(units: DataFrame, seed: int, is_last: bool) -> DataFrame:
    run_phase = cube.land if is_last else cube.fly

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row_key")
        keys = "".join(block["row_key"].to_pylist()).encode()
        rng = np.random.default_rng([seed, is_last, xxhash.xxh3_64_intdigest(keys)])
        probs, sizes, row_counts = (
            block[name].to_numpy().astype(float) for name in ("chance", "size", "rows")
        )
        # Multi-block sources can skip this rounding, as only small residuals reach the landing phase.
        if block["blocks"][0].as_py() == 1:
            probs = cube.round_oversized_units(probs, sizes * row_counts, rng)
        probs = run_phase(probs, np.stack([sizes * row_counts, row_counts]), rng)
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(probs)
        )

    return units.groupBy("source", "block").applyInArrow(
        sample_block, units.schema.toNullable()
    )
