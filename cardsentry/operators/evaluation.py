"""Evaluation of stored model scores: confusion counts, metrics, threshold
sweeps, ROC AUC and score distributions.

Inputs are score rows with ``model_name``, ``actual_fraud``,
``predicted_fraud`` and ``fraud_probability``.  A row is positive when the
label is 1 and negative when it is 0; other labels and NULL predictions count
in no cell.  Every aggregate is a grouped aggregate with map-side partial
aggregation; nothing is expanded per threshold and no group is gathered in
one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.functions import metrics as m
from cardsentry.session import cut_lineage
from cardsentry.operators.ranking import exact_quantiles, exclusive_prefix, with_value_bucket

# The project's four models, in comparison order, with feature set and real
# predictor count.
MODELS = [
    ("FRAUD_MODEL_BASELINE", "baseline", 5),
    ("FRAUD_MODEL_EXP2", "with_velocity", 8),
    ("FRAUD_MODEL_EXP3", "with_customer_time", 12),
    ("FRAUD_MODEL", "full_features", 15),
]
FULL_MODEL = "FRAUD_MODEL"
SWEEP_THRESHOLDS = [k / 10 for k in range(1, 10)]


def model_list(spark: SparkSession) -> DataFrame:
    """The fixed four-row model list (position, name, feature set, count)."""
    schema = "position int, model_name string, feature_set string, num_features int"
    return spark.createDataFrame([(i, n, fs, k) for i, (n, fs, k) in enumerate(MODELS)], schema)


def confusion_matrix(scores: DataFrame, predicted: str = "predicted_fraud") -> DataFrame:
    return (scores.groupBy("model_name")
            .agg(*m.confusion_counts(F.col("actual_fraud"), F.col(predicted))))


def classification_metrics(scores: DataFrame) -> DataFrame:
    cm = confusion_matrix(scores)
    return cm.select("model_name", *[v.alias(k) for k, v in m.metric_columns().items()])


def evaluation_report(scores: DataFrame) -> DataFrame:
    cm = confusion_matrix(scores)
    mets = m.metric_columns(zero_on_undefined=True)
    return cm.select("model_name", "tp", "fp", "fn", "tn",
                     *[v.alias(k) for k, v in mets.items()],
                     m.grade(mets["precision"]).alias("precision_grade"),
                     m.grade(mets["recall"]).alias("recall_grade"))


def compare_models(scores: DataFrame) -> DataFrame:
    """Metrics of the four models side by side, 0 on zero denominators; a
    model without rows gets zero counts.  Ordered by comparison position."""
    models = F.broadcast(model_list(scores.sparkSession))  # fixed four rows
    cm = confusion_matrix(scores.join(models.select("model_name"), "model_name", "left_semi"))
    joined = models.join(cm, "model_name", "left").na.fill(0, ["tp", "fp", "fn", "tn"])
    mets = m.metric_columns(zero_on_undefined=True, names=("precision", "recall", "f1", "accuracy"))
    return (joined.select("position", "model_name", "feature_set", "num_features",
                          *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
                          *[v.alias(k) for k, v in mets.items()])
            .orderBy("position").drop("position"))


def best_model(comparison: DataFrame) -> DataFrame:
    """Best model by F1 and by recall; ties go to the earlier model."""
    pos = F.broadcast(model_list(comparison.sparkSession).select("model_name", "position"))
    ranked = comparison.join(pos, "model_name")
    rows = []
    for criterion in ("f1", "recall"):
        pick = F.max_by(F.struct(F.col("model_name"), F.col(criterion).alias("value")),
                        F.struct(F.col(criterion), -F.col("position")))
        rows.append(ranked.agg(pick.alias("_p")).select(
            F.lit(criterion).alias("criterion"), "_p.model_name", "_p.value"))
    return rows[0].unionByName(rows[1])


def threshold_sweep(scores: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Confusion counts and metrics per model and cutoff, flagging
    ``fraud_probability >= t``.

    One pass: each row is reduced to the number of cutoffs it reaches, counts
    are aggregated per (model, that number, label), and each cutoff's counts
    are sums over that small table.
    """
    thresholds = thresholds or SWEEP_THRESHOLDS
    p = F.col("fraud_probability")
    reached = sum((F.when(p >= F.lit(t), 1).otherwise(0) for t in thresholds), F.lit(0))
    # Rows without a probability reach no cutoff and count for nothing, but keep their model in the result.
    levels = (scores.groupBy("model_name", reached.alias("_k"))
              .agg(F.count_if(p.isNotNull() & (F.col("actual_fraud") == 1)).alias("_pos"),
                   F.count_if(p.isNotNull() & (F.col("actual_fraud") == 0)).alias("_neg")))
    spark = scores.sparkSession
    grid = F.broadcast(spark.createDataFrame(  # one row per cutoff, fixed size
        [(i + 1, float(t)) for i, t in enumerate(thresholds)], "_i int, threshold double"))
    swept = (levels.crossJoin(grid)
             .groupBy("model_name", "threshold")
             .agg(F.sum(F.when(F.col("_k") >= F.col("_i"), F.col("_pos")).otherwise(0)).alias("tp"),
                  F.sum(F.when(F.col("_k") >= F.col("_i"), F.col("_neg")).otherwise(0)).alias("fp"),
                  F.sum(F.when(F.col("_k") < F.col("_i"), F.col("_pos")).otherwise(0)).alias("fn")))
    mets = m.metric_columns(names=("precision", "recall", "f1"))
    return swept.select(
        "model_name", "threshold",
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn")],
        (F.col("tp") + F.col("fp")).cast("bigint").alias("flagged"),
        *[v.alias(k) for k, v in mets.items()]).orderBy("model_name", "threshold")


def best_threshold(sweep: DataFrame, model_name: str | DataFrame) -> DataFrame:
    """The cutoff with the highest F1 for a model (NULL F1 ranks last, ties
    to the lowest cutoff)."""
    rows = sweep.join(model_name.select("model_name"), "model_name", "left_semi") \
        if isinstance(model_name, DataFrame) else sweep.where(F.col("model_name") == model_name)
    w = Window.partitionBy("model_name").orderBy(F.col("f1").desc_nulls_last(), F.col("threshold"))
    return (rows.withColumn("_rk", F.row_number().over(w)).where("_rk = 1")
            .select("model_name", "threshold", "precision", "recall", "f1", "flagged"))


def _score_counts(scores: DataFrame) -> DataFrame:
    labelled = scores.where(F.col("fraud_probability").isNotNull()
                            & F.col("actual_fraud").isin(0, 1))
    return (labelled.groupBy("model_name", F.col("fraud_probability").alias("_p"))
            .agg(F.count_if(F.col("actual_fraud") == 1).alias("_pos"),
                 F.count_if(F.col("actual_fraud") == 0).alias("_neg")))


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact ROC AUC: the share of (positive, negative) pairs where the
    positive scores higher, ties counting one half."""
    counts = with_value_bucket(cut_lineage(_score_counts(scores)), "_p")
    return _auc(exclusive_prefix(counts, ["model_name"], "_p", "_bucket", ["_neg"]), scores)


def _auc(cum: DataFrame, scores: DataFrame) -> DataFrame:
    """AUC per model from class counts by rising score and the negatives below
    each; models without a usable row keep a row with zero counts."""
    wins = F.col("_pos") * F.col("_neg_before") + F.lit(0.5) * F.col("_pos") * F.col("_neg")
    parts = cum.select("model_name", "_pos", "_neg", wins.cast("double").alias("_wins"))
    every = scores.select("model_name").distinct().select("model_name", F.lit(0).alias("_pos"), F.lit(0).alias("_neg"),
                                                          F.lit(0.0).alias("_wins"))
    agg = parts.union(every).groupBy("model_name").agg(F.sum("_pos").cast("bigint").alias("n_pos"),
                                                       F.sum("_neg").cast("bigint").alias("n_neg"), F.sum("_wins").alias("_wins"))
    return agg.select("model_name", "n_pos", "n_neg",
                      m.ratio(F.col("_wins"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"))


def roc_auc_binned(scores: DataFrame, n_bins: int = 1000) -> DataFrame:
    """ROC AUC from probabilities grouped into about ``n_bins`` bins per model
    with equal numbers of rows (pairs in one bin count one half), so crowded
    scores are told apart.  The aggregate has at most models x bins rows per
    model, whatever the score table's size."""
    labelled = scores.where(F.col("fraud_probability").isNotNull()
                            & F.col("actual_fraud").isin(0, 1))
    shares = [i / n_bins for i in range(1, n_bins)]
    found = labelled.groupBy("model_name").agg(F.percentile_approx("fraud_probability", shares, 10 * n_bins).alias("_e")).collect()
    edges = sorted({edge for row in found for edge in row["_e"]})
    labelled = Bucketizer(splits=[-math.inf, *edges, math.inf] if edges else [-math.inf, 0.0, math.inf],
                          inputCol="fraud_probability", outputCol="_b").transform(labelled)
    bins = (labelled.groupBy("model_name", "_b")
            .agg(F.count_if(F.col("actual_fraud") == 1).alias("_pos"),
                 F.count_if(F.col("actual_fraud") == 0).alias("_neg")))
    w = Window.partitionBy("model_name").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return _auc(bins.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(w), F.lit(0))), scores)


def score_distribution(scores: DataFrame) -> DataFrame:
    """Per actual label: min, quartiles (continuous), max and mean of the
    probability."""
    p = F.col("fraud_probability")
    groups = scores.groupBy("actual_fraud").agg(F.min(p).alias("min_prob"),
                                                 F.max(p).alias("max_prob"),
                                                 F.avg(p).alias("avg_prob"))
    q = exact_quantiles(scores, ["actual_fraud"], "fraud_probability",
                        {"q1": 0.25, "median_prob": 0.5, "q3": 0.75})
    q = q.withColumnRenamed("actual_fraud", "_label")
    return (groups.join(q, F.col("actual_fraud").eqNullSafe(F.col("_label")), "left")
            .select("actual_fraud", "min_prob", "q1", "median_prob", "q3", "max_prob", "avg_prob")
            .orderBy("actual_fraud"))


def score_quantiles_approx(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per model and label (rank error about
    1/accuracy of the group size) with exact value counts."""
    p = F.col("fraud_probability")
    q = F.percentile_approx(p, [0.25, 0.5, 0.75], accuracy)
    return (scores.groupBy("model_name", "actual_fraud")
            .agg(F.count(p).alias("n_values"), q.alias("_q"))
            .select("model_name", "actual_fraud", "n_values",
                    F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median_prob"),
                    F.col("_q")[2].alias("q3")))


def metrics_by_month(scored: DataFrame) -> DataFrame:
    """Confusion counts and metrics per model and calendar month of the
    transaction time, with the F1 change from the model's previous month."""
    month = F.trunc(F.col("transaction_timestamp"), "month")
    cm = (scored.groupBy("model_name", month.alias("month"))
          .agg(*m.confusion_counts(F.col("actual_fraud"), F.col("predicted_fraud"))))
    mets = m.metric_columns(names=("precision", "recall", "f1"))
    out = cm.select("model_name", "month", "tp", "fp", "fn", "tn", *[v.alias(k) for k, v in mets.items()])
    # One row per model and month: a small table, ordered per model.
    w = Window.partitionBy("model_name").orderBy(F.col("month").asc_nulls_first())
    dated = F.col("month").isNotNull()
    prev_f1 = F.lag(F.when(dated, F.col("f1"))).over(w)
    return out.withColumn("f1_change", F.when(dated, F.col("f1") - prev_f1))


def metrics_by_category(scored: DataFrame) -> DataFrame:
    """Confusion counts and metrics per model and merchant category of the
    transaction (case and outer spaces folded; NULL when unknown), to find
    the segments where a model misses fraud or over-alerts."""
    category = F.lower(F.trim(F.col("merchant_category")))
    cm = (scored.groupBy("model_name", category.alias("merchant_category"))
          .agg(F.count(F.lit(1)).alias("n_rows"),
               *m.confusion_counts(F.col("actual_fraud"), F.col("predicted_fraud"))))
    mets = m.metric_columns(names=("precision", "recall", "f1"))
    return cm.select("model_name", "merchant_category", "n_rows", "tp", "fp", "fn", "tn",
                     *[v.alias(k) for k, v in mets.items()])


def performance_drops(monthly: DataFrame, drop: float = 0.05) -> DataFrame:
    return (monthly.where(F.col("f1_change") < -drop)
            .select("model_name", "month", "f1", "f1_change"))


def risk_category_summary(tiered: DataFrame) -> DataFrame:
    p = F.col("fraud_probability")
    total = F.count(F.lit(1))
    actual = F.count_if(F.col("actual_fraud") == 1)
    return (tiered.groupBy("risk_category")
            .agg(total.alias("total_transactions"), actual.alias("actual_frauds"),
                 F.count_if(F.col("predicted_fraud") == 1).alias("predicted_frauds"),
                 F.avg(p).alias("avg_probability"))
            .withColumn("actual_fraud_rate_pct",
                        F.round(F.col("actual_frauds") * 100.0 / F.col("total_transactions"), 2))
            .orderBy("risk_category"))


def label_outcomes(parsed: DataFrame) -> DataFrame:
    a, pc = F.col("actual_fraud"), F.col("predicted_class")
    outcome = (F.when((a == 1) & (pc == 1), "Correct - Caught Fraud")
               .when((a == 0) & (pc == 0), "Correct - Normal")
               .when((a == 1) & (pc == 0), "Missed Fraud")
               .when((a == 0) & (pc == 1), "False Alarm"))
    return parsed.select("trans_num", "model_name", "predicted_class", "actual_fraud",
                         outcome.alias("outcome"),
                         F.round(F.col("fraud_probability") * 100, 2).alias("probability_pct"))


PREDICTION_SCHEMA = T.StructType([
    T.StructField("class", T.StringType()),
    T.StructField("probability", T.MapType(T.StringType(), T.DoubleType())),
])


def parse_prediction_objects(scores: DataFrame) -> DataFrame:
    """Typed class and class-1 probability from the stored JSON object;
    NULL, invalid or incomplete objects give NULL."""
    obj = F.from_json(F.col("prediction"), PREDICTION_SCHEMA, {"mode": "PERMISSIVE"})
    return scores.select(
        "trans_num", "model_name",
        obj["class"].try_cast("int").alias("predicted_class"),
        obj["probability"]["1"].alias("fraud_probability"),
        "actual_fraud")
