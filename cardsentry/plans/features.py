"""Feature jobs over the raw transactions table.

``build_fraud_features`` is the flagship: it writes the feature table, then
publishes the feature mart as a copy of it.  The other jobs return one
feature family each, computed the same way.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import features as feat
from cardsentry.operators import profiles
from cardsentry.operators.staging import STAGED_COLUMNS
from cardsentry.plans.common import CUTOFF, staged_rows
from cardsentry.session import output_path
from cardsentry.sources import sinks
from cardsentry.sources.tables import table_path

FEATURES_TABLE = "fraud_features"
FEATURE_MART = "fct_fraud_features"
STAGED_VIEW = "stg_transactions"


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows, also published as the ``stg_transactions`` view."""
    staged = staged_rows(spark, data_dir, keep=()).select(*STAGED_COLUMNS)
    staged.createOrReplaceTempView(STAGED_VIEW)
    return staged


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan (not written)."""
    return feat.build_fraud_features(staged_rows(spark, data_dir))


def source_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, part of feature version names."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def published_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest published feature table built from ``data_dir`` when it is
    newer than the transactions table; otherwise build and publish it."""
    version = sinks.latest_version(spark, output_path(spark, FEATURES_TABLE), source_tag(data_dir))
    if version is not None:
        source = sinks.modified_millis(spark, table_path(data_dir, "card_txns"))
        if sinks.modified_millis(spark, version + "/_SUCCESS") > source:
            return spark.read.parquet(version)
    return build_fraud_features(spark, data_dir)


def build_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table and publish the feature mart over it.

    The mart is identical to the table, so it is published as a view over
    the written files rather than a second physical copy of every row.
    """
    version = sinks.publish(feature_rows(spark, data_dir), output_path(spark, FEATURES_TABLE),
                            tag=source_tag(data_dir))
    table = spark.read.parquet(version)
    table.createOrReplaceTempView(FEATURES_TABLE)
    table.createOrReplaceTempView(FEATURE_MART)
    return table


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customer_profile(staged_rows(spark, data_dir, keep=()))


def merchant_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.merchant_fraud_rate(staged_rows(spark, data_dir, keep=()))


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riskiest merchants by historical fraud rate (enough labelled rows)."""
    return profiles.merchant_risk_ranking(staged_rows(spark, data_dir, keep=()))


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.velocity_counts(staged_rows(spark, data_dir))


def extended_velocity_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.extended_velocity_horizons(staged_rows(spark, data_dir))


def acceleration_and_cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.acceleration_and_cross_features(staged_rows(spark, data_dir))


def previous_transaction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.previous_transaction_context(staged_rows(spark, data_dir))


def profile_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.profile_deviations(staged_rows(spark, data_dir, keep=()))


def time_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.time_flags(staged_rows(spark, data_dir, keep=()))


def distance_and_sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staged_rows(spark, data_dir,
                         keep=("ingested_at", "lat", "long", "merch_lat", "merch_long"))
    return feat.distance_and_sequence_features(staged)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.point_in_time_features(staged_rows(spark, data_dir), CUTOFF)
