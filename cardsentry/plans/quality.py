"""Data-quality jobs over staged transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators import quality as q
from cardsentry.plans.common import staged_rows
from cardsentry.session import output_path
from cardsentry.sources import sinks


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_rows(spark, data_dir, keep=())


def run_quality_gate(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    """The gate's one-row result, written as it was checked.  Repeated ids give a
    warning.  With ``enforce`` a run that may not go on stops here (raises
    ``QualityGateFailed``)."""
    gate = spark.read.parquet(sinks.publish(q.quality_gate(_staged(spark, data_dir)), output_path(spark, "quality_gate")))
    row = gate.first()
    q.warn_of_repeats(row)
    if enforce:
        q.enforce_gate(row)
    return gate


def quality_gate_approx(spark: SparkSession, data_dir: str, enforce: bool = False) -> DataFrame:
    gate = q.quality_gate_approx(_staged(spark, data_dir))
    if enforce:
        q.enforce_gate(gate.first().asDict())
    return gate


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column tests; failures are reported (and written), never raised."""
    results = q.data_tests(_staged(spark, data_dir))
    return spark.read.parquet(sinks.publish(results, output_path(spark, "data_test_results")))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_ids(_staged(spark, data_dir))


def null_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.null_column_report(_staged(spark, data_dir))


def invalid_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.invalid_labels(_staged(spark, data_dir))


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.negative_amounts(_staged(spark, data_dir))
