import numpy as np
import pandas as pd
import pytest

from riskframe.operators import kmeans
from riskframe.operators.customers import compute_rfm, with_rfm_score
from riskframe.operators.segments import fit_segmentation
from riskframe.plans import segments, segments_sql
from riskframe.plans.inputs import read_saved_segmentation
from riskframe.sources.tables import read_transactions, create_small_df
from tests import brute_force
from tests.made_up import append_parquet_file, make_transaction
from tests.support import read_report, run_sql

MEASURES = ["recency", "frequency", "monetary"]


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, medium_dir, odd_dir):
    return odd_dir if request.param == "odd" else medium_dir


@pytest.fixture
def rfm(data_dir):
    return (
        run_sql(segments_sql.CUSTOMER_RFM, data_dir)
        .to_pandas()
        .dropna()
        .set_index("customer_id")[MEASURES]
    )


def test_recency_counts_elapsed_days_and_ties_share_ranks(spark, tmp_path):
    transactions = [
        make_transaction(1, "A", 100.0, "2024-01-01 23:00:00"),
        make_transaction(2, "B", -50.0, "2024-01-02 01:00:00"),
        make_transaction(3, "C", 40.0, "2024-01-02 12:00:00"),
        make_transaction(4, "C", 60.0, "2024-01-03T04:00:00+03:00"),
    ]
    rfm_df, snapshot_time = compute_rfm(
        read_transactions(
            spark, append_parquet_file(tmp_path, "raw_transactions", transactions)
        )
    )
    assert snapshot_time == "2024-01-04 01:00:00"
    scored_df = with_rfm_score(rfm_df).select("customer_id", *MEASURES, "rfm_score")
    assert sorted(scored_df.collect()) == [
        ("A", 2, 1, 100, 5.5),
        ("B", 2, 1, 0, 4),
        ("C", 1, 2, 100, 8.5),
    ]


def test_recency_handles_max_date_sentinel(spark, tmp_path):
    transactions = [
        make_transaction(1, "A", 1.0, "9999-12-31 23:59:59"),
        make_transaction(2, "B", 1.0, "9999-12-01 00:00:00"),
    ]
    rfm_df, _ = compute_rfm(
        read_transactions(
            spark, append_parquet_file(tmp_path, "raw_transactions", transactions)
        )
    )
    assert sorted(rfm_df.select("customer_id", "recency").collect()) == [
        ("A", 1),
        ("B", 31),
    ]


def test_three_clusters_are_near_optimal_and_numbered_by_engagement(
    spark, data_dir, rfm
):
    result = (
        segments.kmeans_segments(spark, data_dir).toPandas().set_index("customer_id")
    )
    assert sorted(result.index) == sorted(rfm.index)
    points = brute_force.standardise(rfm.to_numpy(float))
    assignments = result.cluster_no[rfm.index].to_numpy()
    centroids = np.stack(
        [points[assignments == cluster].mean(axis=0) for cluster in range(3)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.995
    assert np.square(
        points - centroids[assignments]
    ).sum() <= 1.02 * brute_force.lowest_squared_error(points, 3)
    assert (
        result.groupby("cluster_no")[["frequency", "monetary"]]
        .mean()
        .sum(axis=1)
        .is_monotonic_increasing
    )
    assert (result.is_high_risk == (result.cluster_no == 0)).all()


def test_kmeans_refines_ten_distinct_initialisations_sampled_from_input(
    spark, medium_dir, monkeypatch
):
    original_refine, centroid_sets = kmeans.refine, []
    monkeypatch.setattr(
        kmeans,
        "refine",
        lambda *args: centroid_sets.extend(args[2]) or original_refine(*args),
    )
    rfm_df, _ = compute_rfm(read_transactions(spark, medium_dir))
    fit_segmentation(rfm_df)
    assert len({centroids.tobytes() for centroids in centroid_sets}) == 10
    assert {
        tuple(centroid) for centroids in centroid_sets for centroid in centroids
    } <= set(rfm_df.select(MEASURES).collect())


def test_initial_centroid_sampling_is_weighted_by_squared_distance(spark):
    points_df = create_small_df(
        spark, enumerate([0.0] * 198 + [1.0, 2.0]), "name long, x double"
    )
    space = kmeans.FeatureSpace(["x"], [1.0])
    centroids = np.array(
        kmeans.sample_initial_centroids(
            points_df, "name", space, count=2, starts=1000, seed=1
        )
    )[:, :, 0]
    assert (centroids[centroids[:, 0] == 0, 1] == 2).mean() == pytest.approx(
        4 / 5, abs=0.04
    )
    resampled = kmeans.sample_initial_centroids(
        points_df.repartition(5), "name", space, count=2, starts=1000, seed=1
    )
    np.testing.assert_array_equal(np.array(resampled)[:, :, 0], centroids)


def test_sweep_is_near_optimal_for_every_k(spark, data_dir, rfm, tmp_path):
    result = segments.cluster_count_sweep(spark, data_dir, str(tmp_path)).toPandas()
    points = pd.DataFrame(brute_force.standardise(rfm.to_numpy(float)), rfm.index)
    report = read_report(tmp_path, "cluster_counts")
    assert [entry["k"] for entry in report] == [2, 3, 4, 5] and len(result) == 4 * len(
        rfm
    )
    for entry in report:
        assignments = (
            result[result.k == entry["k"]].set_index("customer_id").loc[rfm.index]
        )
        squared_distances = np.square(
            points - points.groupby(assignments.cluster_no).transform("mean")
        ).sum(axis=1)
        np.testing.assert_allclose(
            assignments.squared_distance, squared_distances, atol=1e-9
        )
        assert entry["sizes"] == list(
            assignments.cluster_no.value_counts().sort_index()
        )
        assert entry["squared_error"] == pytest.approx(squared_distances.sum())
        assert squared_distances.sum() <= 1.05 * brute_force.lowest_squared_error(
            points.to_numpy(), entry["k"]
        )


def test_refit_matches_lloyds_algorithm_from_saved_centroids(
    spark, data_dir, rfm, tmp_path
):
    saved = pd.read_parquet(f"{data_dir}/saved_centroids.parquet").sort_values(
        "cluster_id"
    )
    initial_centroids = saved.iloc[:, 1:4].to_numpy()
    scales = saved.iloc[0, 4:].to_numpy()
    centroids, assignments = brute_force.lloyd_kmeans(
        rfm.to_numpy(float) / scales, initial_centroids / scales
    )
    result = segments.refit_saved_centroids(spark, data_dir, str(tmp_path)).toPandas()
    assert list(result.cluster_id) == list(saved.cluster_id)
    assert list(result.customers) == list(
        np.bincount(assignments, minlength=len(saved))
    )
    np.testing.assert_allclose(result.iloc[:, 2:], centroids * scales, rtol=1e-10)
    reloaded = read_saved_segmentation(spark, str(tmp_path))
    np.testing.assert_array_equal(
        [segment.centre for segment in reloaded.segments], result.iloc[:, 2:]
    )
    assert reloaded.spreads == tuple(scales)


@pytest.mark.parametrize(
    ("spent", "sizes"),
    [
        ([], []),
        ([0.1] * 7, [7]),
        ([0.1] * 7 + [5.0] * 3, [7, 3]),
        ([0.0] * 5 + [0.01] * 4 + [1e9], [5, 4, 1]),
    ],
)
def test_cluster_count_drops_only_with_too_few_distinct_points(spark, spent, sizes):
    records = [(f"c{i}", 3, 1, amount) for i, amount in enumerate(spent)] + [
        ("no time", None, 1, 9.0)
    ]
    customers_df = create_small_df(
        spark,
        records,
        "customer_id string, recency long, frequency long, monetary double",
    )
    segmentation = fit_segmentation(customers_df)
    assert [segment.customers for segment in segmentation.segments] == sizes
    labels = [row.is_high_risk for row in segmentation.label(customers_df).collect()]
    assert labels == [1] * sum(sizes[:1]) + [0] * sum(sizes[1:]) + [None]


def test_sweep_skips_k_above_distinct_point_count(spark, tmp_path):
    transactions = [
        make_transaction(i, f"c{i}", 10.0 * (i % 3), "2024-01-01 00:00:00")
        for i in range(9)
    ]
    result_df = segments.cluster_count_sweep(
        spark, append_parquet_file(tmp_path, "raw_transactions", transactions)
    )
    assert dict(result_df.groupBy("k").count().collect()) == {2: 9, 3: 9}
    assert (
        segments.cluster_count_sweep(
            spark, append_parquet_file(tmp_path / "none", "raw_transactions", [])
        ).collect()
        == []
    )
