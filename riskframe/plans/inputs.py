"""Readers for the datasets and saved models shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.engineering import FeatureBuilder, FeatureModel
from riskframe.models.fitting import RiskModel
from riskframe.models.linear import LinearScorer
from riskframe.models.register import Register
from riskframe.models.trees import FOREST, TreeEnsemble
from riskframe.operators import requests
from riskframe.operators.evidence import labelled
from riskframe.operators.segments import Segmentation
from riskframe.schema import LABEL
from riskframe.sources.tables import repartition_if_small, read_table, read_transactions


def read_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(read_table(spark, data_dir, "training_customers"), LABEL)


def read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all logged requests, including redeliveries, with their typed fields and validation results."""
    return requests.validate(
        repartition_if_small(read_table(spark, data_dir, "scoring_requests"))
    )


def read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid requests, including redeliveries, as typed records."""
    return requests.accepted(read_validated_requests(spark, data_dir))


def read_saved_trees(
    spark: SparkSession, data_dir: str, model_name: str = FOREST
) -> TreeEnsemble:
    return TreeEnsemble.from_table(
        read_table(spark, data_dir, "saved_tree_nodes"), model_name
    )


def read_saved_logistic(spark: SparkSession, data_dir: str) -> LinearScorer:
    return LinearScorer.from_table(read_table(spark, data_dir, "saved_coefficients"))


def read_saved_segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    return Segmentation.from_table(read_table(spark, data_dir, "saved_centroids"))


def read_serving_model(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> RiskModel | TreeEnsemble:
    """Load the model at `model_path` (the production model if it is a registry), or the saved forest if unset."""
    if not model_path:
        return read_saved_trees(spark, data_dir)
    registry = Register(spark, model_path)
    return RiskModel.load(
        registry.in_production() if registry.table.version() else model_path
    )


def load_or_fit_feature_model(
    spark: SparkSession, data_dir: str, features_path: str | None
) -> FeatureModel:
    """Load the feature model from `features_path` if given, otherwise fit one on the full history."""
    if features_path:
        return FeatureModel.load(features_path)
    return FeatureBuilder().fit(read_transactions(spark, data_dir))
