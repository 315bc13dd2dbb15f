"""Jobs over current transactions: one row per id, unusable rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import transactions as ops
from cardsentry.operators.evaluation import FULL_MODEL
from cardsentry.session import configure, output_path
from cardsentry.sources import sinks
from cardsentry.sources.tables import card_txns, model_scores, read_table

CHECKED_TABLE = "checked_transactions"
DASHBOARD_TABLE = "fraud_dashboard_facts"


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, usable transactions as a lazy plan (not written)."""
    configure(spark)
    return ops.merge_versions(card_txns(spark, data_dir)).where(ops.reject_reason().isNull())


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current transactions, and return the usable ones.

    The table has one folder of usable rows, ``status=clean``, and one of the
    others, ``status=quarantined``, with the ``reason``.
    """
    configure(spark)
    raw = card_txns(spark, data_dir)
    every = ops.merge_versions(raw).union(raw.where(F.col("trans_num").isNull())).withColumn("reason", ops.reject_reason())
    every = every.withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
    version = sinks.publish(every, output_path(spark, CHECKED_TABLE), partition_by="status")
    return spark.read.schema(every.schema).parquet(version).where(F.col("status") == "clean").select(raw.columns)


def category_sequence_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of every three-step category sequence, to find spending patterns that end in fraud."""
    return ops.category_sequence_rates(usable_rows(spark, data_dir))


def fraud_dashboard_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table behind a fraud dashboard."""
    flagged = model_scores(spark, data_dir).where((F.col("model_name") == FULL_MODEL) & (F.col("predicted_fraud") == 1))
    facts = ops.dashboard_facts(usable_rows(spark, data_dir), flagged, read_table(spark, data_dir, "alert_ledger"))
    return spark.read.parquet(sinks.publish(facts, output_path(spark, DASHBOARD_TABLE)))
