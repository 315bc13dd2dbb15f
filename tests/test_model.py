import pytest

from cardsentry.operators import datasets as ds
from cardsentry.plans.common import CUTOFF
from cardsentry.plans.features import feature_rows


@pytest.fixture(scope="module")
def split(spark, sf001):
    features = spark.createDataFrame(feature_rows(spark, sf001).toPandas())
    return ds.training_split(features, CUTOFF), ds.scoring_split(features, CUTOFF)


def test_scheduled_run_scores_when_the_gate_passes(spark, odd, tmp_path):
    import shutil

    from pyspark.sql import functions as F

    from cardsentry.plans import modeling
    from cardsentry.session import output_path
    from cardsentry.sources import sinks

    # A copy of the odd transactions without the rows the gate rejects.
    clean = str(tmp_path / "data")
    raw = spark.read.parquet(f"{odd}/card_txns.parquet")
    raw.where(F.col("cc_num").isNotNull() & (F.coalesce(F.col("amt"), F.lit(0.0)) >= 0)) \
       .coalesce(1).write.parquet(f"{clean}/card_txns.parquet")
    for name in ("model_scores", "alert_ledger", "model_registry", "ml_experiments"):
        shutil.copy(f"{odd}/{name}.parquet", f"{clean}/{name}.parquet")
    modeling.full_model(spark, clean)
    alerts = modeling.scheduled_scoring_run(spark, clean).collect()
    predictions = sinks.read_latest(spark, output_path(spark, modeling.PREDICTIONS))
    assert predictions.count() > 0
    assert len(alerts) <= 10
    assert all(a.risk_category == "high_risk" and a.fraud_probability >= 0.9 for a in alerts)
    keys = [(-a.fraud_probability, a.transaction_id) for a in alerts]
    assert keys == sorted(keys)
    expected = (predictions.where("risk_category = 'high_risk' AND fraud_probability >= 0.9")
                .count())
    assert len(alerts) == min(10, expected)


def test_large_fits_run_one_by_one(spark, monkeypatch):
    import threading

    from cardsentry.plans import modeling

    threads = lambda: set(modeling._in_parallel(lambda _: threading.get_ident(), list(range(8)), spark.range(10)))
    monkeypatch.setattr(modeling, "ROWS_FIT_ALONE", 10)
    assert len(threads()) == 1
