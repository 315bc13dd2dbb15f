"""The quality gate's counts kept current over arriving raw rows.

Two queries over the same arriving rows:
* per micro-batch row, negative-amount and missing-card counts, written
  under the batch id (a replayed batch writes a new attempt; the newest counts);
* the ids never seen before, found with ``dropDuplicates`` on the id: the
  seen ids live in the streaming state store, partitioned by id across the
  cluster and saved with the checkpoint.  Each batch's count of new ids is
  written under its batch id.

The current gate sums both; distinct ids are counted once, when first seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.staging import stage_transactions
from cardsentry.streaming import common

NEW_IDS = "new_ids"
COUNTS = "counts"


def _count_rows(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(F.col("transaction_amount") < 0).alias("negative_amounts"),
            F.count_if(F.col("customer_id").isNull()).alias("null_customers"))
        common.write_batch(counts, root, COUNTS, batch_id)

    return handle


def _count_new_ids(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch.agg(F.count(F.lit(1)).alias("new_ids")), root, NEW_IDS, batch_id)

    return handle


def current_gate(spark: SparkSession, root: str) -> DataFrame:
    counts = common.read_batches(spark, root, COUNTS)
    ids = common.read_batches(spark, root, NEW_IDS)
    if counts is None:
        counts = spark.createDataFrame([], "total_rows bigint, negative_amounts bigint, null_customers bigint")
    if ids is None:
        ids = spark.createDataFrame([], "new_ids bigint")
    totals = counts.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("negative_amounts"), F.lit(0)).cast("bigint").alias("negative_amounts"),
        F.coalesce(F.sum("null_customers"), F.lit(0)).cast("bigint").alias("null_customers"))
    unique = ids.agg(F.coalesce(F.sum("new_ids"), F.lit(0)).cast("bigint").alias("unique_transactions"))
    return totals.crossJoin(unique).select(
        "total_rows", "unique_transactions", "negative_amounts", "null_customers",
        ((F.col("negative_amounts") == 0) & (F.col("null_customers") == 0)).alias("passed"))


def run(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    root = common.state_root(spark, "quality_gate", landing)
    raw = common.read_arrivals(spark, landing, schema, max_files_per_trigger)
    staged = stage_transactions(raw)
    rows = (staged.writeStream.foreachBatch(_count_rows(root))
            .option("checkpointLocation", common.checkpoint_location(spark, "quality_gate_rows", landing))
            .start())
    common.run_available(rows)
    ids = (staged.select("transaction_id").dropDuplicates(["transaction_id"])
           .writeStream.foreachBatch(_count_new_ids(root))
           .option("checkpointLocation", common.checkpoint_location(spark, "quality_gate_ids", landing))
           .start())
    common.run_available(ids)
    return current_gate(spark, root)
