"""Model registry, experiment log, retraining and the scheduled run, each per data folder."""

import datetime as dt
import shutil

import pytest

from cardsentry.operators.quality import QualityGateFailed
from cardsentry.plans import modeling, quality
from cardsentry.session import output_path

TABLES = ("card_txns", "model_scores", "alert_ledger", "model_registry", "ml_experiments")


@pytest.fixture
def folder(odd, tmp_path):
    """A data folder of its own."""
    for name in TABLES:
        shutil.copy(f"{odd}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def rows(frame):
    return sorted(map(str, frame.collect()))


@pytest.mark.parametrize(("log", "job"), [("model_registry", modeling.evaluate_and_register_model), ("ml_experiments", modeling.log_experiments)])
def test_each_folder_keeps_its_own_earlier_rows(spark, odd, folder, log, job):
    shipped = spark.read.parquet(f"{odd}/{log}.parquet")
    other = f"{folder}/other"
    for name in TABLES:
        spark.read.parquet(f"{folder}/{name}.parquet").limit(3 if name == log else 10**9).write.parquet(f"{other}/{name}.parquet")
    added = job(spark, folder, dt.datetime(2026, 1, 2)), job(spark, other, dt.datetime(2026, 1, 3))
    assert rows(modeling._log(spark, folder, log)) == sorted(rows(shipped) + rows(added[0]))
    assert modeling._log(spark, other, log).count() == 3 + added[1].count()


def last_status(spark):
    return spark.read.parquet(output_path(spark, "pipeline_runs")).orderBy("run_at", ascending=False).first().status


def test_scheduled_run_without_or_with_a_broken_model_fails_and_says_so(spark, folder):
    with pytest.raises(modeling.NoTrainedModel):
        modeling.scheduled_scoring_run(spark, folder)
    assert last_status(spark) == "failed"
    broken = modeling._model_path(spark, folder, "FRAUD_MODEL") + "/v=1"
    spark.range(1).write.parquet(broken)
    with pytest.raises(Exception, match="metadata"):
        modeling.scheduled_scoring_run(spark, folder)
    assert last_status(spark) == "failed"


def test_gate_warns_of_repeated_ids_and_can_stop_the_run(spark, odd):
    with pytest.warns(UserWarning, match="repeated transaction ids"):
        quality.run_quality_gate(spark, odd)
    with pytest.warns(UserWarning), pytest.raises(QualityGateFailed):
        quality.run_quality_gate(spark, odd, enforce=True)
