"""Per-card trailing transaction counts kept current over arriving rows.

Each micro-batch appends its staged rows to the received table, then
recomputes the 24-hour and 7-day counts of every instant a new row can
affect: instants of the batch's cards from the batch's earliest time to 7
days after its latest.  The recomputation reads only those cards' rows in
that range plus 7 days of look-back.  The current count of an instant is the
one from the latest batch that recomputed it, so late arrivals update
earlier rows' counts and batch boundaries do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import timeline
from cardsentry.operators.features import VELOCITY_HORIZONS
from cardsentry.operators.staging import stage_transactions
from cardsentry.operators.timeline import CARD_KEY, CARD_NULL, MICROS
from cardsentry.streaming import common

RECEIVED = "received"
COUNTS = "counts"
LOOKBACK = max(VELOCITY_HORIZONS.values())


def _keyed(staged: DataFrame) -> DataFrame:
    return timeline.with_card_keys(staged, "customer_id", "transaction_timestamp")


def handle_batch(root: str):
    """The ``foreachBatch`` function of the velocity stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = stage_transactions(batch, keep=("ingested_at",))
        new = _keyed(spark.read.parquet(common.write_batch(staged, root, RECEIVED, batch_id)))
        bounds = new.agg(F.min(MICROS).alias("lo"), F.max(MICROS).alias("hi")).first()
        if bounds["lo"] is None:
            return
        lo, hi = bounds["lo"], bounds["hi"] + LOOKBACK
        cards = new.select(CARD_KEY, CARD_NULL).distinct()
        received = _keyed(common.read_batches(spark, root, RECEIVED).where(F.col(common.BATCH) <= batch_id))
        history = (received.where((F.col(MICROS) >= lo - LOOKBACK) & (F.col(MICROS) <= hi))
                   .join(cards, [CARD_KEY, CARD_NULL], "left_semi"))
        counts = timeline.trailing_counts(history, VELOCITY_HORIZONS)
        affected = counts.where((F.col(MICROS) >= lo) & (F.col(MICROS) <= hi))
        common.write_batch(affected, root, COUNTS, batch_id)

    return handle


def start(raw_stream: DataFrame, root: str, checkpoint: str):
    """Start the stream over ``raw_stream`` (raw transaction rows)."""
    return (raw_stream.writeStream.foreachBatch(handle_batch(root))
            .option("checkpointLocation", checkpoint).start())


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per received staged row with its current counts."""
    received = common.read_batches(spark, root, RECEIVED)
    versions = common.read_batches(spark, root, COUNTS)
    if received is None or versions is None:
        return spark.createDataFrame([], "transaction_id string, customer_id bigint, "
                                         "transaction_timestamp timestamp_ntz, "
                                         + ", ".join(f"{h} bigint" for h in VELOCITY_HORIZONS))
    received = _keyed(received)
    latest = versions.groupBy(CARD_KEY, CARD_NULL, MICROS).agg(
        F.max_by(F.struct(*VELOCITY_HORIZONS), F.col(common.BATCH)).alias("_c"))
    return (received.join(latest, [CARD_KEY, CARD_NULL, MICROS], "left")
            .select("transaction_id", "customer_id", "transaction_timestamp",
                    *[F.coalesce(F.col(f"_c.{h}"), F.lit(0).cast("bigint")).alias(h)
                      for h in VELOCITY_HORIZONS]))


def run(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over the files in ``landing`` until caught up and
    return the current counts."""
    root = common.state_root(spark, "velocity_counts", landing)
    stream = common.read_arrivals(spark, landing, schema, max_files_per_trigger)
    common.run_available(start(stream, root, common.checkpoint_location(spark, "velocity_counts", landing)))
    return current_counts(spark, root)
