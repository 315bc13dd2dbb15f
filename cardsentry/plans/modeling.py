"""Training, scoring, experiment and registry jobs.

Models are fitted on the written feature table (which also cuts the plan's
lineage) and saved under the output folder, keyed by the data folder they
were trained on.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators import datasets as ds
from cardsentry.operators import features as feat
from cardsentry.operators import evaluation as ev
from cardsentry.operators import model as mdl
from cardsentry.operators import quality, scoring
from cardsentry.operators.staging import stage_transactions
from cardsentry.operators.transactions import reject_reason
from cardsentry.plans import risk
from cardsentry.plans.common import CUTOFF, staged_rows
from cardsentry.plans.evaluation import full_model_scores
from cardsentry.plans.features import published_features, source_tag
from cardsentry.session import output_path
from cardsentry.sources import sinks
from cardsentry.sources.tables import card_txns, read_table, table_path

FULL_SET = "full_features"
SEED = 42
FOLD_CUTOFFS = ["2020-07-01", "2020-08-01", "2020-09-01", "2020-10-01"]
REGISTRY = "model_registry"
EXPERIMENTS = "ml_experiments"
SAVED_MODELS = "saved_models"
PREDICTIONS = "fct_fraud_predictions"


# Independent model fits submitted at once (like CrossValidator's
# parallelism); each fit is itself a distributed Spark ML job.
FIT_PARALLELISM = 4
# A forest keeps its training rows in memory while it grows, about 25 bytes each.  From
# this many rows on, one fit occupies the cluster and several would push each other's rows to disk.
ROWS_FIT_ALONE = 100_000_000


def _in_parallel(fn, items: list, features: DataFrame) -> list:
    """``[fn(x) for x in items]`` with up to FIT_PARALLELISM fits on written
    ``features`` at once; results keep the order of ``items``."""
    workers = FIT_PARALLELISM if features.count() < ROWS_FIT_ALONE else 1
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, f"models/{key}/{name}")


def _data_tag(spark: SparkSession, data_dir: str) -> str:
    """Tells the present transactions from earlier ones of the same folder."""
    return sinks.files_tag(spark, table_path(data_dir, "card_txns"))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_features(spark, data_dir)


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    features = _features(spark, data_dir)
    train = ds.require_rows(ds.training_split(features, CUTOFF), "training split")
    test = ds.require_rows(ds.scoring_split(features, CUTOFF), "scoring split")
    return train, test


def _fit_full(spark: SparkSession, data_dir: str, train: DataFrame) -> tuple[PipelineModel, str]:
    """The fitted full model and the folder that it was saved in."""
    model = mdl.train_classifier(train, FULL_SET, seed=SEED)
    return model, mdl.save(model, _model_path(spark, data_dir, "FRAUD_MODEL"), _data_tag(spark, data_dir))


def full_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved full model of this folder's present data, trained first if there is none."""
    path = sinks.latest_version(spark, _model_path(spark, data_dir, "FRAUD_MODEL"), _data_tag(spark, data_dir))
    if path is not None:
        return mdl.load(path)
    train, _ = _split(spark, data_dir)
    return _fit_full(spark, data_dir, train)[0]


def _log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An append-only log of this data folder: the rows shipped with it and all appended since."""
    return sinks.seeded_log(spark, _log_path(spark, data_dir, name), read_table(spark, data_dir, name))


def _log_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, f"{name}/{source_tag(data_dir)}")


def _append(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> None:
    _log(spark, data_dir, name)  # takes over the shipped rows first
    sinks.append_log(rows, _log_path(spark, data_dir, name))


def _registry_row(spark: SparkSession, train: DataFrame, test_scores: DataFrame,
                  clock: dt.datetime, model_name: str = "FRAUD_MODEL") -> DataFrame:
    """One registry row: training size and fraud rate, test metrics at 0.5."""
    size = train.agg(F.count(F.lit(1)).alias("training_data_size"),
                     F.try_divide(F.count_if(F.col("is_fraud") == 1).cast("double"),
                                  F.when(F.count(F.lit(1)) > 0, F.count(F.lit(1))))
                     .alias("fraud_rate"))
    report = ev.evaluation_report(test_scores.withColumn("model_name", F.lit(model_name)))
    return (report.crossJoin(size).select(
        F.lit(model_name).alias("model_name"),
        F.lit(clock.strftime("%Y%m%d_%H%M%S")).alias("model_version"),
        F.lit(clock).cast("timestamp_ntz").alias("training_date"),
        F.col("training_data_size").cast("bigint").alias("training_data_size"),
        "fraud_rate",
        F.col("precision").alias("precision_score"), F.col("recall").alias("recall_score"),
        F.col("f1").alias("f1_score"), F.lit(None).cast("double").alias("auc_roc"),
        F.lit(0.5).alias("threshold_used"), F.lit(None).cast("string").alias("notes")))


def train_fraud_model(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Fit the full model, save it, score the test rows and append a
    registry row.  The saved model's folder and a digest of its training rows are
    logged under the same version.  Returns transaction_id, fraud_probability,
    predicted_fraud."""
    clock = clock or _now()
    train, test = _split(spark, data_dir)
    model, folder = _fit_full(spark, data_dir, train)
    scored = mdl.score(model, test)
    path = sinks.publish(scored.select("transaction_id", "actual_fraud", "fraud_probability",
                                       "predicted_fraud"), output_path(spark, "full_model_test_scores"))
    scores = spark.read.parquet(path)
    row = _registry_row(spark, train, scores, clock)
    digest = ds.rows_digest(train, staged_rows(spark, data_dir, keep=()))
    sinks.append_parquet(row.select("model_name", "model_version", F.lit(folder).alias("folder"), F.lit(digest).alias("training_digest")),
                         _log_path(spark, data_dir, SAVED_MODELS))
    _append(spark, data_dir, REGISTRY, row)
    return scores.select("transaction_id", "fraud_probability", "predicted_fraud")


def _current_version(spark: SparkSession, data_dir: str):
    """The newest registered version of the full model whose saved model exists, or None."""
    saved = _log_path(spark, data_dir, SAVED_MODELS)
    if not sinks.table_exists(spark, saved):
        return None
    versions = _log(spark, data_dir, REGISTRY).where("model_name = 'FRAUD_MODEL'").join(spark.read.parquet(saved), ["model_name", "model_version"])
    newest = versions.orderBy(F.col("training_date").desc(), F.col("model_version").desc(), F.col("folder").desc()).toLocalIterator()
    return next((row for row in newest if sinks.path_exists(spark, row.folder)), None)


def retrain_fraud_model(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Train and register a new version of the full model if its training rows have changed.

    They are compared with those of the current version by a digest that ignores
    their order.  Returns the version that is current afterwards, as registered, with
    the test AUC of its saved model.  A second run on unchanged data trains nothing.
    """
    train, test = _split(spark, data_dir)
    current = _current_version(spark, data_dir)
    if current is None or current.training_digest != ds.rows_digest(train, staged_rows(spark, data_dir, keep=())):
        train_fraud_model(spark, data_dir, clock)
        current = _current_version(spark, data_dir)
    auc = mdl.auc(mdl.score(mdl.load(current.folder), test), "actual_fraud")
    return spark.createDataFrame(
        [(current.model_name, current.model_version, current.training_date, current.training_data_size, current.fraud_rate, auc)],
        "model_name string, model_version string, training_date timestamp_ntz, training_data_size bigint, fraud_rate double, test_auc double")


def leak_free_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """What feature leakage does to the model: the same learner on whole-history
    and on leak-free features, both measured on the same test rows."""
    rows = feat.with_leak_free_features(staged_rows(spark, data_dir), CUTOFF)
    rows = spark.read.parquet(sinks.publish(rows, output_path(spark, "leak_free_features")))

    def scores(basis):
        own = rows if basis == "whole_history" else rows.withColumns({name: F.col(f"leak_free_{name}") for name in feat.LEAKING})
        train, test = ds.labelled_binary(ds.training_split(own, CUTOFF)), ds.scoring_split(own, CUTOFF)
        scored = mdl.score(mdl.train_classifier(train, FULL_SET, seed=SEED), ds.labelled_binary(test, "actual_fraud"))
        scored = scored.select(F.lit(basis).alias("model_name"), "actual_fraud", "predicted_fraud", "fraud_probability")
        return spark.read.parquet(sinks.publish(scored, output_path(spark, f"leakage_scores_{basis}")))

    whole, leak_free = _in_parallel(scores, ["whole_history", "leak_free"], rows)
    both = whole.union(leak_free)
    n_train = F.lit(ds.labelled_binary(ds.training_split(rows, CUTOFF)).count())
    counts = ev.confusion_matrix(both).join(ev.roc_auc(both), "model_name")
    ratio = lambda part, whole: F.try_divide(part.cast("double"), whole)
    tp, fp, fn = (F.col(name) for name in ("tp", "fp", "fn"))
    return counts.select(F.col("model_name").alias("feature_basis"), n_train.cast("bigint").alias("train_rows"),
                         (F.col("n_pos") + F.col("n_neg")).alias("test_rows"), F.col("n_pos").alias("test_frauds"), "auc",
                         ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def train_feature_set_experiments(spark: SparkSession, data_dir: str,
                                  clock: dt.datetime | None = None) -> DataFrame:
    """One model per nested feature set on the same training rows, each
    saved, evaluated by test AUC and logged as an experiment."""
    clock = clock or _now()
    train, test = _split(spark, data_dir)
    labelled = ds.labelled_binary(train)
    stats = labelled.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("is_fraud") == 1).alias("pos")).first()

    def fit(item):
        feature_set, (model_name, _) = item
        model = mdl.train_classifier(train, feature_set, seed=SEED)
        mdl.save(model, _model_path(spark, data_dir, model_name))
        auc = mdl.auc(mdl.score(model, test), "actual_fraud")
        return (feature_set, model_name, len(ds.FEATURE_SETS[feature_set]),
                stats["n"], stats["pos"] / stats["n"] if stats["n"] else None, auc)

    rows = _in_parallel(fit, list(ds.EXPERIMENTS.items()), train)
    result = spark.createDataFrame(rows, "feature_set string, model_name string, num_features int, "
                                         "training_rows bigint, fraud_rate double, test_auc double")
    _append_experiments(spark, data_dir, clock, stats["n"],
                        stats["pos"] / stats["n"] if stats["n"] else None)
    return result


def _experiment_rows(spark: SparkSession, clock: dt.datetime, n: int, rate) -> DataFrame:
    stamp = clock.strftime("%Y%m%d_%H%M%S")
    run = uuid.uuid4().hex[:8]
    rows = [(f"exp_{stamp}_{run}_{fs}", clock, name, fs, count, n, rate, None)
            for fs, (name, count) in ds.EXPERIMENTS.items()]
    return spark.createDataFrame(rows, "experiment_id string, experiment_date timestamp_ntz, "
                                       "model_name string, feature_set string, num_features int, "
                                       "training_rows bigint, fraud_rate double, notes string")


def _append_experiments(spark: SparkSession, data_dir: str, clock: dt.datetime, n: int, rate) -> DataFrame:
    rows = _experiment_rows(spark, clock, n, rate)
    _append(spark, data_dir, EXPERIMENTS, rows)
    return rows


def log_experiments(spark: SparkSession, data_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Append one experiment record per feature set with the training size
    and fraud rate (rows labelled 0 or 1 before the cutoff)."""
    train = ds.require_rows(ds.training_split(_features(spark, data_dir), CUTOFF), "training split")
    stats = ds.labelled_binary(train).agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if(F.col("is_fraud") == 1).alias("pos")).first()
    rate = stats["pos"] / stats["n"] if stats["n"] else None
    return _append_experiments(spark, data_dir, clock or _now(), stats["n"], rate)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test rows with the full model into the predictions table."""
    _, test = _split(spark, data_dir)
    table = scoring.predictions_table(mdl.score(full_model(spark, data_dir), test))
    return spark.read.parquet(sinks.publish(table, output_path(spark, PREDICTIONS)))


def holdout_metrics(spark: SparkSession, data_dir: str, holdout: float = 0.2) -> DataFrame:
    """Per-class precision, recall and F1 of a full model fitted on part of
    the training rows and measured on the held-out rest, which a hash of the
    transaction id picks, so that reruns and copies of a row agree."""
    train, _ = _split(spark, data_dir)
    rows, is_held = ds.labelled_binary(train), F.pmod(F.xxhash64("transaction_id"), F.lit(1000)) < round(1000 * holdout)
    fit_rows, held = rows.where(~is_held), rows.where(is_held)
    model = mdl.train_classifier(fit_rows, FULL_SET, seed=SEED)
    return mdl.per_class_metrics(mdl.score(model, held), "is_fraud")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = mdl.feature_importance(full_model(spark, data_dir), ds.FEATURE_SETS[FULL_SET])
    return mdl.importance_frame(spark, pairs)


def rolling_fold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train before each monthly cutoff, test on the month after it."""
    features = _features(spark, data_dir)

    def fold(cutoff):
        start = dt.date.fromisoformat(cutoff)
        end = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
        train = ds.labelled_binary(ds.training_split(features, f"{cutoff} 00:00:00"))
        test = ds.labelled_binary(
            features.where((F.col("transaction_timestamp") >= F.lit(f"{cutoff} 00:00:00").cast("timestamp_ntz"))
                           & (F.col("transaction_timestamp") < F.lit(f"{end} 00:00:00").cast("timestamp_ntz"))))
        n_train = train.count()
        model = mdl.train_classifier(train, FULL_SET, seed=SEED)
        scored = mdl.score(model, test).withColumnRenamed("is_fraud", "actual_fraud")
        path = sinks.publish(scored.select("actual_fraud", "fraud_probability", "predicted_fraud"),
                             output_path(spark, f"fold_scores_{start:%Y%m}"))
        scored = spark.read.parquet(path).withColumn("model_name", F.lit("fold"))
        cm = ev.confusion_matrix(scored).first()
        aucs = ev.roc_auc(scored).first()
        tp, fp, fn = cm["tp"], cm["fp"], cm["fn"]
        precision = tp / (tp + fp) if tp + fp else None
        recall = tp / (tp + fn) if tp + fn else None
        f1 = (2 * precision * recall / (precision + recall)
              if precision is not None and recall is not None and precision + recall else None)
        return (start, n_train, tp + fp + fn + cm["tn"], tp + fn, aucs["auc"], precision, recall, f1)

    rows = _in_parallel(fold, FOLD_CUTOFFS, features)
    return spark.createDataFrame(rows, "fold_cutoff date, train_rows bigint, test_rows bigint, "
                                       "test_frauds bigint, auc double, precision double, "
                                       "recall double, f1 double")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of the full model retrained without each predictor."""
    train, test = _split(spark, data_dir)
    predictors = ds.FEATURE_SETS[FULL_SET]
    base = mdl.auc(mdl.score(mdl.train_classifier(train, FULL_SET, seed=SEED), test), "actual_fraud")

    def fit(dropped):
        kept = [p for p in predictors if p != dropped]
        model = mdl.train_classifier(train, predictors=kept, seed=SEED)
        auc = mdl.auc(mdl.score(model, test), "actual_fraud")
        return (dropped, auc, None if auc is None or base is None else auc - base)

    rows = _in_parallel(fit, predictors, train)
    return spark.createDataFrame(rows, "dropped_feature string, test_auc double, auc_change double")


def evaluate_and_register_model(spark: SparkSession, data_dir: str,
                                clock: dt.datetime | None = None) -> DataFrame:
    """Evaluate the full model's stored test scores and append a new
    registry version."""
    features = _features(spark, data_dir)
    train = ds.training_split(features, CUTOFF)
    row = _registry_row(spark, train, full_model_scores(spark, data_dir), clock or _now())
    written = spark.read.parquet(sinks.publish(row, output_path(spark, "registered_version")))
    _append(spark, data_dir, REGISTRY, written)
    return written


def latest_registered_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each registered model, newest first."""
    registry = read_table(spark, data_dir, REGISTRY).drop("notes").distinct()
    cols = [c for c in registry.columns if c != "model_name"]
    pick = F.max_by(F.struct(*cols), F.struct("training_date", "model_version", "f1_score"))
    return (registry.groupBy("model_name").agg(pick.alias("_r"))
            .select("model_name", *[F.col(f"_r.{c}").alias(c) for c in cols])
            .orderBy(F.col("training_date").desc(), "model_name"))


class NoTrainedModel(RuntimeError):
    """A run that only scores found no saved model."""


def _existing_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest saved full model, also when the data has changed since."""
    path = sinks.latest_version(spark, _model_path(spark, data_dir, "FRAUD_MODEL"))
    if path is None:
        raise NoTrainedModel(f"no saved model for {data_dir}; train one first")
    return mdl.load(path)


def scheduled_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled run: set unusable rows aside, build features, gate, score and alert.

    Rows without a card or with a negative amount go to a quarantine table.
    Column tests are reported and never stop the run; a failed gate stops it
    before scoring, with no output.  Repeated ids give a warning.  The run trains
    nothing and fails where no model was saved.  Returns the alert candidates; the digest of
    those not alerted before is queued.  ``pipeline_runs`` gets the status of
    every run, failed ones too.
    """
    status, checked = "failed", None
    try:
        model = _existing_model(spark, data_dir)
        raw = card_txns(spark, data_dir).where(F.col("trans_num").isNotNull()).withColumn("reason", reject_reason())
        sinks.publish(raw.where(F.col("reason").isNotNull()), output_path(spark, "quarantined_transactions"))
        staged = stage_transactions(raw.where(F.col("reason").isNull()), keep=("ingested_at",))
        features = spark.read.parquet(sinks.publish(feat.build_fraud_features(staged), output_path(spark, "scheduled_run_features")))
        sinks.publish(quality.data_tests(staged), output_path(spark, "data_test_results"))
        gate = quality.quality_gate(staged).first()
        checked = gate["total_rows"]
        quality.warn_of_repeats(gate)
        if not gate["passed"]:
            status = "gate_failed"
            return scoring.alert_candidates(scoring.empty_predictions(staged))
        table = scoring.predictions_table(mdl.score(model, ds.scoring_split(features, CUTOFF)))
        result = scoring.alert_candidates(spark.read.parquet(sinks.publish(table, output_path(spark, PREDICTIONS))))
        sent = risk.settled_ledger(spark, data_dir).select(F.col("trans_num").alias("transaction_id"))
        risk.send_digest(spark, data_dir, result.join(sent, "transaction_id", "left_anti").dropDuplicates(["transaction_id"]))
        status = "scored"
        return result
    finally:
        run = spark.createDataFrame([(_now(), status, checked)], "run_at timestamp_ntz, status string, rows_checked bigint")
        sinks.append_parquet(run, output_path(spark, "pipeline_runs"))
