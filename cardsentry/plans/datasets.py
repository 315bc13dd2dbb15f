"""Training and scoring data sets derived from the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import datasets as ds
from cardsentry.operators.features import FEATURE_COLUMNS
from cardsentry.plans.common import CUTOFF, staged_rows
from cardsentry.plans.features import feature_rows, published_features
from cardsentry.operators.scoring import empty_predictions
from cardsentry.session import configure, output_path
from cardsentry.sources import sinks
from cardsentry.sources.tables import card_txns


def training_split(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Labelled feature rows before the cutoff; raises when there are none.

    Every staged row has a feature row, so the staged rows tell whether there are any.
    """
    ds.require_rows(ds.training_split(staged_rows(spark, data_dir), cutoff), "training split")
    return ds.training_split(feature_rows(spark, data_dir), cutoff)


def scoring_split(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Feature rows from the cutoff on, label renamed; raises when none."""
    ds.require_rows(ds.scoring_split(staged_rows(spark, data_dir), cutoff), "scoring split")
    return ds.scoring_split(feature_rows(spark, data_dir), cutoff)


def feature_set_rows(spark: SparkSession, data_dir: str, feature_set: str = "full_features") -> DataFrame:
    return ds.feature_set_rows(training_split(spark, data_dir), feature_set)


def dataset_profile(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    configure(spark)
    loaded = card_txns(spark, data_dir).select(
        F.col("is_fraud"), F.col("trans_date_trans_time").alias("transaction_timestamp"))
    features = feature_rows(spark, data_dir)
    train = ds.training_split(features, cutoff)
    test = ds.scoring_split(features, cutoff)
    return (ds.dataset_profile(loaded, "loaded")
            .unionByName(ds.dataset_profile(train, "train"))
            .unionByName(ds.dataset_profile(test, "test", label="actual_fraud")))


def class_distribution(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    return ds.class_distribution(ds.training_split(feature_rows(spark, data_dir), cutoff))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature has moved from the training to the scoring period."""
    return ds.feature_drift(published_features(spark, data_dir), CUTOFF)


def feature_distribution_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.feature_distribution_by_label(feature_rows(spark, data_dir))


def empty_predictions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the predictions table with a typed, empty one."""
    empty = empty_predictions(feature_rows(spark, data_dir).select(*FEATURE_COLUMNS))
    return spark.read.parquet(sinks.publish(empty, output_path(spark, "fct_fraud_predictions")))
