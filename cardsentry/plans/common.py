"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsentry.operators.staging import stage_transactions
from cardsentry.session import configure
from cardsentry.sources.tables import card_txns

# Train/test boundary of the project's temporal split.
CUTOFF = "2020-10-01 00:00:00"


def staged_rows(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    configure(spark)
    return stage_transactions(card_txns(spark, data_dir), keep=keep)
