import numpy as np
import pandas as pd
import pytest

from riskframe.operators.columns import unpivot_numeric
from riskframe.operators.evidence import bin_columns
from riskframe.operators.outliers import (
    Fences,
    fit_sequential_fences,
    removal_report,
    remove_outliers,
)
from riskframe.operators.quantiles import equal_frequency_cuts, quantiles
from riskframe.sources.tables import create_small_df

QUANTILE_LEVELS = (0, 0.001, 0.25, 0.5, 0.75, 0.9, 1)


@pytest.fixture(scope="module")
def hard_columns():
    rng, size = np.random.default_rng(1), 20_002
    return pd.DataFrame(
        {
            "heavy_tails": rng.standard_cauchy(size) * 1e6,
            "crowded": 1e9 + rng.random(size) * 1e-3,
            "adjacent_doubles": 1 + rng.integers(0, 9, size) * np.finfo(float).eps,
            "many_magnitudes": rng.choice([-1, 1], size)
            * 10 ** rng.uniform(-300, 300, size),
            "dominated": np.where(
                rng.random(size) < 0.6, 5.0, rng.normal(5, 0.01, size)
            ),
            "gappy": np.where(rng.random(size) < 0.5, np.nan, rng.normal(size=size)),
            "constant": 0.1,
        }
    )


def test_quantiles_match_numpy(spark, hard_columns):
    actual = quantiles(
        unpivot_numeric(spark.createDataFrame(hard_columns), list(hard_columns)),
        QUANTILE_LEVELS,
    )
    for name, column in hard_columns.items():
        np.testing.assert_allclose(
            actual[name],
            np.nanquantile(column, QUANTILE_LEVELS),
            rtol=1e-14,
            err_msg=name,
        )


def test_weighted_quantiles_match_repeated_rows(spark):
    records = [
        ("x", float(value), weight)
        for value, weight in ((1, 5), (2, 1), (2.001, 1), (2.002, 3), (9, 2))
    ]
    df = create_small_df(
        spark, records, "column_name string, value double, weight long"
    )
    repeated_values = [value for _, value, weight in records for _ in range(weight)]
    assert quantiles(df, QUANTILE_LEVELS, "weight")["x"] == pytest.approx(
        np.quantile(repeated_values, QUANTILE_LEVELS)
    )


def test_equal_frequency_bins_match_rank_based_bins(spark, hard_columns):
    columns = ["heavy_tails", "dominated", "adjacent_doubles", "constant"]
    df = spark.createDataFrame(hard_columns[columns].reset_index())
    bins = (
        bin_columns(df, equal_frequency_cuts(df, columns))
        .toPandas()
        .sort_values("index")
    )
    for name in columns:
        rank_bins = (
            10 * (hard_columns[name].rank(method="min") - 1) // len(hard_columns)
        )
        assert list(bins[name]) == list(rank_bins.rank(method="dense") - 1)


def test_sequential_fences_fit_on_remaining_rows_and_keep_missing_values(spark):
    records = [
        (1.0, 1.0),
        (2.0, 1.0),
        (3.0, 1.0),
        (10.0, 50.0),
        (None, 1.0),
        (float("nan"), 50.0),
    ]
    df = create_small_df(spark, records, "amount double, transaction_value double")
    fences = fit_sequential_fences(df)
    assert fences == [
        Fences("amount", -2.75, 9.25),
        Fences("transaction_value", 1.0, 1.0),
    ]
    assert [row.amount for row in remove_outliers(df, fences).collect()] == [
        1.0,
        2.0,
        3.0,
        None,
    ]
    report_df = removal_report(df, fences).select(
        "rows_in", "rows_removed", "rows_left"
    )
    assert report_df.collect() == [(6, 1, 5), (5, 1, 4)]
