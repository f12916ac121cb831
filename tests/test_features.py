import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel

from riskframe.features.aggregates import CustomerStats
from riskframe.features.calendar_fields import CALENDAR_FIELDS, CalendarFieldExtractor
from riskframe.features.engineering import FeatureBuilder, FeatureModel
from riskframe.features.imputer import ModeImputer
from riskframe.features.scaler import ScalerModel, Standardizer
from riskframe.features.selection import ColumnSelector, IdColumnDropper
from riskframe.features.woe import WoeEncoder, WoeEncoderModel
from riskframe.operators.evidence import information_values
from riskframe.plans.features import datetime_parts
from riskframe.schema import CUSTOMER_ID, FEATURES, ORDER, SchemaError
from riskframe.sources.tables import read_feed, read_transactions, create_small_df
from tests.support import assert_same_rows, settings


@pytest.fixture
def three_payments(spark):
    return create_small_df(
        spark,
        [
            ("C1", 100, "2025-12-16 10:00:00", 1, 0),
            ("C1", 200, "2025-12-16 12:00:00", 1, 1),
            ("C2", 300, "2025-12-16T02:18:00+03:00", 2, 0),
        ],
        "customer_id string, amount long, transaction_start_time string, currency_code long, fraud_result int",
    )


def test_feature_pipeline_matches_worked_example(three_payments):
    stages = [
        CustomerStats(),
        CalendarFieldExtractor(),
        WoeEncoder(["currency_code"]),
        Standardizer(["amount"]),
    ]
    actual = (
        Pipeline(stages=stages)
        .fit(three_payments)
        .transform(three_payments)
        .orderBy("amount")
        .collect()
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(
            (-1.224745, math.log(4 / 3), 0, 300, 150, 2, 70.710678, 10, 16, 12, 2025)
        ),
        pytest.approx(
            (0, math.log(4 / 3), 1, 300, 150, 2, 70.710678, 12, 16, 12, 2025)
        ),
        pytest.approx((1.224745, 0, 0, 300, 300, 1, 0, 2, 16, 12, 2025)),
    ]
    information_value = (
        information_values(three_payments, ["currency_code"], "fraud_result")
        .first()
        .information_value
    )
    assert information_value == pytest.approx(11.512925)


def test_fused_fit_matches_saved_pipeline_of_individual_stages(
    spark, odd_dir, tmp_path
):
    history_df = read_transactions(spark, odd_dir)
    feed_df = read_feed(spark, odd_dir)
    stages = [
        CustomerStats(),
        CalendarFieldExtractor(),
        IdColumnDropper(),
        ModeImputer(FEATURES),
        WoeEncoder(),
    ]
    stages += [Standardizer(FEATURES), ColumnSelector([ORDER, CUSTOMER_ID, *FEATURES])]
    Pipeline(stages=stages).fit(history_df).save(str(tmp_path / "steps"))
    expected_df = PipelineModel.load(str(tmp_path / "steps")).transform(feed_df)
    assert_same_rows(
        FeatureBuilder().fit(history_df).feature_table(feed_df), expected_df
    )


def test_high_cardinality_columns_are_encoded_by_join(spark, odd_dir, tmp_path):
    history_df = read_transactions(spark, odd_dir)
    feed_df = read_feed(spark, odd_dir)
    WoeEncoder(max_listed=3).fit(history_df).save(str(tmp_path / "encoder"))
    join_encoder = WoeEncoderModel.load(str(tmp_path / "encoder"))
    assert sorted(join_encoder.listed) == ["country_code", "currency_code"]
    assert_same_rows(
        join_encoder.transform(feed_df), WoeEncoder().fit(history_df).transform(feed_df)
    )


def test_large_customer_table_is_filtered_to_batch_keys(spark, medium_dir):
    batch_df = (
        read_feed(spark, medium_dir)
        .filter("day(arrived_at) = 2")
        .select(ORDER, CUSTOMER_ID)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        full_model = CustomerStats().fit(read_transactions(spark, medium_dir))
        filtered_model = full_model.narrowed_to(batch_df)
        assert (
            0
            < filtered_model.table.count()
            <= batch_df.count()
            < full_model.table.count()
        )
        assert_same_rows(
            filtered_model.transform(batch_df), full_model.transform(batch_df)
        )


def test_features_without_fitted_values_default_to_zero(spark, odd_dir):
    null_column_types = {
        "channel_id": "STRING",
        "amount": "DOUBLE",
        "transaction_start_time": "STRING",
    }
    history_df = read_transactions(spark, odd_dir).drop(*null_column_types)
    history_df = history_df.selectExpr(
        "*", *[f"{dtype}(NULL) AS {name}" for name, dtype in null_column_types.items()]
    )
    features_df = (
        FeatureBuilder().fit(history_df).feature_table(read_feed(spark, odd_dir))
    )
    unfitted_df = features_df.select(
        "channel_id", "amount", "country_code", "transaction_count", *CALENDAR_FIELDS
    )
    assert unfitted_df.distinct().collect() == [(0.0,) * 8]


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    records = [
        (100.0, "b", 2**60 + 1),
        (20.0, "B", 2**60 + 2),
        (math.nan, None, None),
        (math.nan, None, None),
    ]
    df = create_small_df(spark, records, "amount double, word string, wide long")
    assert ModeImputer(df.columns).fit(df).transform(df).collect()[-1] == (
        20.0,
        "B",
        2**60 + 1,
    )


def test_constant_column_is_centred_but_not_scaled(spark):
    scaler = Standardizer(exclude=["id"]).fit(
        spark.range(1001).selectExpr("id", "0.1D AS rate", "'a' AS word")
    )
    test_df = create_small_df(spark, [(7, 0.1), (8, 2.1)], "id long, rate double")
    assert scaler.transform(test_df).collect() == [(7, 0.0), (8, 2.0)]


def test_calendar_extractor_reads_timestamps_in_utc_and_ignores_missing_column(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        for literal in (
            "TIMESTAMP '2025-01-31 23:30:00Z'",
            "TIMESTAMP_NTZ '2025-01-31 23:30:00'",
        ):
            df = spark.sql(f"SELECT {literal} AS transaction_start_time")
            assert CalendarFieldExtractor().transform(df).collect() == [
                (23, 31, 1, 2025)
            ]
    assert CalendarFieldExtractor().transform(spark.range(1)).columns == ["id"]


def test_strict_parsing_raises_only_on_invalid_timestamp(
    spark, odd_dir, three_payments
):
    assert (
        len(CalendarFieldExtractor(strict=True).transform(three_payments).collect())
        == 3
    )
    with pytest.raises(PySparkException, match="unreadable transaction_start_time"):
        datetime_parts(spark, odd_dir, strict=True).collect()


def test_schema_error_lists_missing_columns(three_payments):
    with pytest.raises(SchemaError, match="lacks the column.*channel_id.*amount"):
        FeatureBuilder().fit(three_payments.drop("amount"))
    with pytest.raises(SchemaError, match="batch_id"):
        ColumnSelector(["amount", "batch_id"]).transform(
            IdColumnDropper().transform(three_payments)
        )


def test_load_raises_on_missing_model_or_wrong_type(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete FeatureModel"):
        FeatureModel.load(str(tmp_path))
    ScalerModel({"amount": (0.0, 1.0)}).save(str(tmp_path / "scaler"))
    with pytest.raises(TypeError, match="holds a ScalerModel"):
        FeatureModel.load(str(tmp_path / "scaler"))
