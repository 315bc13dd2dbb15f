import collections
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cardsentry.operators import features as feat
from cardsentry.operators.staging import stage_transactions
from cardsentry.streaming import quality_gate, velocity
from cardsentry.operators import quality


def deliver(spark, df, parts):
    """Write ``df`` as ``parts`` arrival files into a new landing folder."""
    landing = tempfile.mkdtemp(prefix="landing-")
    for i in range(parts):
        df.where(F.abs(F.xxhash64("trans_num", "ingested_at")) % parts == i) \
          .coalesce(1).write.mode("append").parquet(landing)
    return landing


def test_stream_counts_equal_batch_counts(spark, odd):
    raw = spark.read.parquet(f"{odd}/card_txns.parquet")
    landing = deliver(spark, raw, 4)
    streamed = velocity.run(spark, landing, raw.schema, max_files_per_trigger=1)
    batch = feat.velocity_counts(stage_transactions(raw, keep=("ingested_at",)))
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
    # A rerun after the stream caught up changes nothing.
    again = velocity.run(spark, landing, raw.schema, max_files_per_trigger=1)
    assert again.exceptAll(streamed).isEmpty()


def test_stream_gate_equals_batch_gate(spark, odd):
    raw = spark.read.parquet(f"{odd}/card_txns.parquet")
    landing = deliver(spark, raw, 3)
    streamed = quality_gate.run(spark, landing, raw.schema, max_files_per_trigger=1).first()
    batch = quality.quality_gate(stage_transactions(raw)).first()
    assert streamed.asDict() == batch.asDict()


def deliver_by_arrival(spark, raw, cuts):
    """Write ``raw`` as arrival files, split at the times ``cuts`` of ``ingested_at``."""
    landing = tempfile.mkdtemp(prefix="landing-")
    for low, high in zip(["2000-01-01", *cuts], [*cuts, "2100-01-01"], strict=True):
        raw.where((F.col("ingested_at") >= low) & (F.col("ingested_at") < high)).coalesce(1).write.mode("append").parquet(landing)
    return landing


def plain_look_back(rows):
    """Counts, minutes and new-maximum flag of each row over the card's rows that arrived no later."""
    cards = collections.defaultdict(list)
    for row in rows:
        cards[row.cc_num].append(row)
    found = []
    first_null = lambda value: (value is not None, value)
    order = lambda r: tuple(map(first_null, (r.trans_date_trans_time, r.trans_num, r.amt, r.ingested_at, r.merchant, r.category, r.city, r.state,
                                             r.merch_lat, r.merch_long, r.dob, r.is_fraud)))
    for card in cards.values():
        card.sort(key=order)
        for i, row in enumerate(card):
            arrived = [r.ingested_at <= row.ingested_at for r in card]
            since = lambda days: sum(ok and 0 <= (row.trans_date_trans_time - r.trans_date_trans_time).total_seconds() <= days * 86400
                                     for r, ok in zip(card, arrived, strict=True)) - 1
            earlier = [r for r, ok in zip(card[:i], arrived, strict=False) if ok]
            minute = lambda r: int(r.trans_date_trans_time.timestamp() // 60)
            largest = max([r.amt for r in earlier if r.amt is not None], default=0)
            found.append((row.trans_num, row.ingested_at, since(1), since(7), minute(row) - minute(earlier[-1]) if earlier else None,
                          row.amt is not None and row.amt > largest))
    return sorted(found, key=str)


def test_streams_over_an_empty_landing_folder(spark, odd):
    raw = spark.read.parquet(f"{odd}/card_txns.parquet")
    landing = tempfile.mkdtemp(prefix="landing-empty-")
    assert velocity.run(spark, landing, raw.schema).count() == 0
    gate = quality_gate.run(spark, landing, raw.schema).first()
    assert (gate.total_rows, gate.unique_transactions, gate.passed) == (0, 0, True)
