"""The predictions table: typed, tiered scores of the test period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions.risk import risk_category

PREDICTION_COLUMNS = [
    ("transaction_id", "string"), ("customer_id", "bigint"),
    ("transaction_timestamp", "timestamp_ntz"), ("transaction_amount", "double"),
    ("actual_fraud", "int"), ("predicted_fraud", "int"), ("fraud_probability", "double"),
    ("risk_category", "string"), ("alert_sent", "boolean"),
]


def empty_predictions(features: DataFrame) -> DataFrame:
    """The typed nine-column predictions table with no rows."""
    return features.where(F.lit(False)).select(
        *[F.lit(None).cast(t).alias(n) for n, t in PREDICTION_COLUMNS])


def predictions_table(scored: DataFrame) -> DataFrame:
    """Scored test rows with risk tiers, not yet alerted."""
    return scored.select(
        "transaction_id", "customer_id", "transaction_timestamp", "transaction_amount",
        "actual_fraud", F.col("predicted_fraud").cast("int").alias("predicted_fraud"),
        "fraud_probability", risk_category(F.col("fraud_probability")).alias("risk_category"),
        F.lit(False).alias("alert_sent"))


def alert_candidates(predictions: DataFrame, k: int = 10) -> DataFrame:
    """High-risk rows at 0.9 or more, riskiest first, ties by id, top ``k``."""
    p = F.col("fraud_probability")
    return (predictions.where((F.col("risk_category") == "high_risk") & (p >= 0.9))
            .orderBy(p.desc(), F.col("transaction_id").asc()).limit(k)
            .select("transaction_id", "customer_id", "transaction_timestamp",
                    "transaction_amount", "fraud_probability", "risk_category"))
