"""Evaluation jobs over the stored model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import evaluation as ev
from cardsentry.operators.staging import with_details
from cardsentry.session import configure, output_path
from cardsentry.sources import sinks
from cardsentry.sources.tables import card_txns, model_scores


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return model_scores(spark, data_dir)


def full_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir).where(F.col("model_name") == ev.FULL_MODEL)


def scores_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows joined to the latest version of their transaction."""
    return with_details(_scores(spark, data_dir), card_txns(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(_scores(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.evaluation_report(_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.compare_models(_scores(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.best_model(compare_models(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_scores(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    winner = best_model(spark, data_dir).where(F.col("criterion") == "f1")
    return ev.best_threshold(threshold_sweep(spark, data_dir), winner)


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's scored rows as its own table, compare the models,
    pick the winners and sweep cutoffs for the F1 winner."""
    scores = _scores(spark, data_dir)
    sinks.publish(scores.where(F.col("model_name").isin([name for name, _, _ in ev.MODELS]))
                  .select("model_name", "trans_num", "actual_fraud", "predicted_fraud", "fraud_probability"),
                  output_path(spark, "predictions_by_model"), partition_by="model_name")
    comparison = ev.compare_models(scores)
    winners = ev.best_model(comparison)
    f1_winner = winners.where(F.col("criterion") == "f1").select("model_name")
    winner_rows = scores.join(f1_winner, "model_name", "left_semi")
    cutoff = ev.best_threshold(ev.threshold_sweep(winner_rows), f1_winner)
    flags = winners.groupBy("model_name").agg(
        F.max(F.col("criterion") == "f1").alias("best_f1"),
        F.max(F.col("criterion") == "recall").alias("best_recall"))
    out = (comparison.join(flags, "model_name", "left")
           .join(cutoff.select("model_name", F.col("threshold").alias("best_threshold")),
                 "model_name", "left"))
    return out.select("model_name", "precision", "recall", "f1",
                      F.coalesce(F.col("best_f1"), F.lit(False)).alias("best_f1"),
                      F.coalesce(F.col("best_recall"), F.lit(False)).alias("best_recall"),
                      "best_threshold")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(_scores(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc_binned(_scores(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_distribution(full_model_scores(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.score_quantiles_approx(_scores(spark, data_dir))


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metrics_by_month(scores_with_details(spark, data_dir))


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metrics_by_category(scores_with_details(spark, data_dir))


def performance_drop_alerts(spark: SparkSession, data_dir: str, drop: float = 0.05) -> DataFrame:
    """Months where a model's F1 fell by more than ``drop``; one alert
    message per month is written to the outbox."""
    drops = ev.performance_drops(metrics_by_month(spark, data_dir), drop)
    messages = drops.select(
        "model_name", "month",
        F.to_json(F.struct(F.lit("performance_drop").alias("kind"), "model_name",
                           F.col("month").cast("string").alias("month"),
                           "f1", "f1_change")).alias("message"))
    sinks.append_parquet(messages, output_path(spark, "performance_alert_outbox"))
    return drops


def parse_prediction_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.parse_prediction_objects(_scores(spark, data_dir)).drop("actual_fraud")


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.label_outcomes(ev.parse_prediction_objects(_scores(spark, data_dir)))


def outcome_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` labelled outcomes (a preview; which rows is not fixed)."""
    return label_outcomes(spark, data_dir).limit(n)
