from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskframe.llm import cube
from riskframe.llm.mixing import SourceMixer, assign_cyclic_weights
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import settings

SOURCE_COLUMN_DDL = ", source string"


@pytest.mark.parametrize(
    "sizes",
    [np.ones(500), np.zeros(70), np.r_[1e6, np.ones(99)], 1.02 ** np.arange(700)],
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_units_undecided(sizes):
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(len(sizes))
    balancing_vars = np.stack([sizes, np.ones(len(sizes))])
    updated_probs = cube.fly(inclusion_probs, balancing_vars, rng)
    np.testing.assert_allclose(
        balancing_vars @ updated_probs, balancing_vars @ inclusion_probs, rtol=1e-6
    )
    assert (
        cube.is_undecided(updated_probs).sum() <= 2
        and updated_probs.min() >= 0
        and updated_probs.max() <= 1
    )


def test_landing_phase_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    inclusion_probs = np.linspace(0.1, 0.9, 8)
    balancing_vars = np.stack([[90, 1, 5, 40, 7, 7, 20, 3], np.ones(8)])
    samples = np.array(
        [cube.land(inclusion_probs, balancing_vars, rng) for _ in range(1500)]
    )
    assert set(samples.ravel()) == {0, 1}
    np.testing.assert_allclose(samples.mean(axis=0), inclusion_probs, atol=0.045)


def test_rounding_oversized_units_preserves_total_and_inclusion_probabilities():
    rng = np.random.default_rng(3)
    sizes = np.r_[600.0, np.arange(1, 60)]
    inclusion_probs = np.full(60, 0.4)
    rounded_probs = np.array(
        [cube.round_oversized_units(inclusion_probs, sizes, rng) for _ in range(1000)]
    )
    assert set(rounded_probs[:, 0]) == {0, 1}
    np.testing.assert_allclose(rounded_probs @ sizes, inclusion_probs @ sizes)
    np.testing.assert_allclose(rounded_probs.mean(axis=0), inclusion_probs, atol=0.045)


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = np.random.default_rng(2)
    sources = (
        ["big"] * 3000
        + ["mid"] * 900
        + ["small"] * 300
        + ["tiny"] * 20
        + ["unwanted"] * 50
    )
    sizes = np.exp(rng.normal(4, 1, len(sources))).astype(int).tolist()
    docs = documents(
        spark,
        [(i, "", *row) for i, row in enumerate(zip(sources, sizes))],
        f"{SOURCE_COLUMN_DDL}, tokens int",
    )
    weights = {"big": 1, "mid": 1, "small": 1, "tiny": 7, "absent": 9}
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = (
            SourceMixer(docs, weights, size=col("tokens"), block_rows=32)
            .plan()
            .toPandas()
        )
    repartitioned_plan = SourceMixer(
        docs.repartition(5, "tokens"), weights, size=col("tokens"), block_rows=32
    ).plan()
    assert row_multiset(repartitioned_plan) == row_multiset(
        plan.itertuples(index=False)
    )

    source_sizes = plan.groupby("source")["size"].sum()
    uncapped_target = (
        source_sizes.sum() - 3 * source_sizes["tiny"] - 3 * source_sizes["small"]
    ) / 2
    targets = {
        "big": uncapped_target,
        "mid": uncapped_target,
        "small": 3 * source_sizes["small"],
        "tiny": 3 * source_sizes["tiny"],
        "unwanted": 0,
    }
    for source, source_plan in plan.groupby("source"):
        epochs = targets[source] / source_sizes[source]
        assert source_plan.target.tolist() == pytest.approx(
            [targets[source]] * len(source_plan)
        )
        assert set(source_plan.copies) <= {np.floor(epochs), np.ceil(epochs)}
        assert abs(source_plan.taken.sum() - targets[source]) <= 0.005 * targets[source]
        assert abs(source_plan.copies.sum() - epochs * len(source_plan)) < 2


def test_mixer_handles_edge_case_rows_and_preserves_input_columns(spark):
    rows = [(i, text, ["a", None][i % 2]) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "a"),
        (20, "said twice", "b"),
        (20, "said twice", "b"),
        (20, "said twice", "a"),
    ]
    rows += [(21, "", "hollow"), (22, generate_text(1, 200_000), "c")]
    docs = with_conflicting_columns(
        documents(spark, rows, SOURCE_COLUMN_DDL), "size", "copies", "weight", "copy"
    )
    mixer = SourceMixer(docs, {"a": 1, None: 1, "b": 1, "c": 1, "hollow": 1}, budget=2)
    plan = mixer.plan().collect()
    assert row_multiset(
        (row.doc_id, row.size, row.source) for row in plan
    ) == row_multiset(
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    )
    assert {row.source: row.copies for row in plan} == {
        "a": 3,
        None: 3,
        "b": 3,
        "c": 2,
        "hollow": 0,
    }
    copies_by_source = {row.source: row.copies for row in plan}
    assert row_multiset(mixer.mixed()) == +Counter(
        {
            row: count * copies_by_source[row[2]]
            for row, count in row_multiset(docs).items()
        }
    )


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￿", "🧬", None]
    docs = documents(
        spark, [(1, "", source) for source in sources * 2], SOURCE_COLUMN_DDL
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], SOURCE_COLUMN_DDL)
    mixer = SourceMixer(docs, assign_cyclic_weights(docs, (1,)))
    assert mixer.plan().count() == mixer.mixed().count() == 0
