"""Critical alerts raised once per transaction as scores arrive.

The full model's critical rows (probability at or above 0.9, so high risk) go to the
alert ledger that the batch alert run writes too, so no transaction is alerted twice,
whichever comes first.  Each micro-batch is appended under its own number: a batch
that is replayed after a stop adds nothing, and one that was cut off is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.functions.risk import CRITICAL_FROM, risk_category
from cardsentry.plans.risk import record_alerts
from cardsentry.sources.tables import read_table
from cardsentry.streaming import common

CHANNEL = "stream"
FULL_MODEL = "FRAUD_MODEL"


def critical_rows(scores: DataFrame) -> DataFrame:
    p = F.col("fraud_probability")
    return scores.where((F.col("model_name") == FULL_MODEL) & (p >= CRITICAL_FROM) & (risk_category(p) == "high_risk"))


def run(spark: SparkSession, landing: str, schema, data_dir: str, max_files_per_trigger: int | None = None, desk: str = "") -> DataFrame:
    """Alert on the scores that arrive in ``landing`` (until caught up).

    The ledger and the transactions' cards are those of ``data_dir``.  Returns every
    transaction alerted since the ledger was shipped, with its highest critical probability so far.
    """
    job = f"alerts{desk}"
    root = common.state_root(spark, job, landing)
    cards = read_table(spark, data_dir, "card_txns").select("trans_num", "cc_num", "ingested_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy("trans_num").agg(F.max("fraud_probability").alias("fraud_probability"))
        found = spark.read.parquet(common.write_batch(best, root, "candidates", batch_id))
        wanted = cards.join(found, "trans_num", "left_semi").groupBy("trans_num").agg(F.max_by("cc_num", "ingested_at").alias("cc_num"))
        record_alerts(spark, data_dir, found.join(wanted, "trans_num", "left"), CHANNEL, f"{CHANNEL}-{root.rsplit('/', 1)[-1]}-{batch_id}", desk)

    query = (critical_rows(common.read_arrivals(spark, landing, schema, max_files_per_trigger)).writeStream.foreachBatch(handle)
             .option("checkpointLocation", common.checkpoint_location(spark, job, landing)).start())
    common.run_available(query)
    candidates = common.read_batches(spark, root, "candidates")
    if candidates is None:
        return spark.createDataFrame([], "trans_num string, fraud_probability double")
    shipped = read_table(spark, data_dir, "alert_ledger").select("trans_num")
    return candidates.join(shipped, "trans_num", "left_anti").groupBy("trans_num").agg(F.max("fraud_probability").alias("fraud_probability"))
