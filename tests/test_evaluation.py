import pytest

from cardsentry.operators import evaluation as ev
from cardsentry.plans import evaluation as jobs
from cardsentry.plans import evaluation_sql
from compare import frames_match
from reference_db import duck

EVAL_QUERIES = [
    ("confusion_matrix", jobs, evaluation_sql.CONFUSION_MATRIX_SQL),
    ("classification_metrics", jobs, evaluation_sql.CLASSIFICATION_METRICS_SQL),
    ("evaluation_report", jobs, evaluation_sql.EVALUATION_REPORT_SQL),
    ("compare_models", jobs, evaluation_sql.COMPARE_MODELS_SQL),
    ("best_model", jobs, evaluation_sql.BEST_MODEL_SQL),
    ("threshold_sweep", jobs, evaluation_sql.THRESHOLD_SWEEP_SQL),
    ("best_threshold", jobs, evaluation_sql.BEST_THRESHOLD_SQL),
    ("model_comparison_job", jobs, evaluation_sql.MODEL_COMPARISON_JOB_SQL),
    ("roc_auc", jobs, evaluation_sql.ROC_AUC_SQL),
    ("score_distribution", jobs, evaluation_sql.SCORE_DISTRIBUTION_SQL),
    ("metrics_by_month", jobs, evaluation_sql.METRICS_BY_MONTH_SQL),
    ("metrics_by_category", jobs, evaluation_sql.METRICS_BY_CATEGORY_SQL),
    ("performance_drop_alerts", jobs, evaluation_sql.PERFORMANCE_DROP_ALERTS_SQL),
    ("parse_prediction_objects", jobs, evaluation_sql.PARSE_PREDICTION_OBJECTS_SQL),
    ("label_outcomes", jobs, evaluation_sql.LABEL_OUTCOMES_SQL),
]


@pytest.mark.parametrize("name,module,sql", EVAL_QUERIES, ids=[n for n, _, _ in EVAL_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_evaluation_jobs_match_sql_statement(spark, request, which, name, module, sql):
    data_dir = request.getfixturevalue(which)
    result = getattr(module, name)(spark, data_dir)
    assert frames_match(result, duck(data_dir).sql(sql).df()) == []


def test_binned_auc_close_to_exact(spark, odd):
    exact = {r.model_name: r for r in jobs.roc_auc(spark, odd).collect()}
    for r in jobs.roc_auc_binned(spark, odd).collect():
        e = exact[r.model_name]
        assert (r.n_pos, r.n_neg) == (e.n_pos, e.n_neg)
        assert abs(r.auc - e.auc) <= 0.005


def test_approx_quantiles_within_rank_tolerance(spark, odd):
    con = duck(odd)
    for r in jobs.score_quantiles_approx(spark, odd).collect():
        cond = "actual_fraud IS NULL" if r.actual_fraud is None else f"actual_fraud = {r.actual_fraud}"
        vals = [v for (v,) in con.sql(
            f"SELECT fraud_probability FROM model_scores WHERE model_name = '{r.model_name}' "
            f"AND {cond} AND fraud_probability IS NOT NULL ORDER BY 1").fetchall()]
        assert r.n_values == len(vals)
        for q, got in ((0.25, r.q1), (0.5, r.median_prob), (0.75, r.q3)):
            target = q * (len(vals) - 1)
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - target) for i in ranks) <= max(1, 0.01 * len(vals))


def test_recall_never_rises_with_cutoff(spark, sf001):
    rows = jobs.threshold_sweep(spark, sf001).orderBy("model_name", "threshold").collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model_name, []).append(r.recall)
    for recalls in by_model.values():
        vals = [v for v in recalls if v is not None]
        assert vals == sorted(vals, reverse=True)


def test_compare_models_lists_models_without_rows(spark):
    df = spark.createDataFrame([("FRAUD_MODEL", 1, 1, 0.9)],
                               "model_name string, actual_fraud int, predicted_fraud int, "
                               "fraud_probability double")
    rows = ev.compare_models(df).collect()
    assert [r.model_name for r in rows] == [m for m, _, _ in ev.MODELS]
    assert rows[0].tp == 0 and rows[0].precision == 0.0


DATASET_QUERIES = ["training_split", "scoring_split", "feature_set_rows", "dataset_profile",
                   "class_distribution", "feature_distribution_by_label", "empty_predictions_table"]


@pytest.mark.parametrize("name", DATASET_QUERIES)
def test_dataset_jobs_match_sql_statement(spark, odd, name):
    from cardsentry.plans import datasets, datasets_sql

    result = getattr(datasets, name)(spark, odd)
    sql = getattr(datasets_sql, name.upper() + "_SQL")
    assert frames_match(result, duck(odd).sql(sql).df()) == []


def test_latest_registered_models_match_sql_statement(spark, sf001):
    from cardsentry.plans import datasets_sql, modeling

    result = modeling.latest_registered_models(spark, sf001)
    assert frames_match(result, duck(sf001).sql(datasets_sql.LATEST_REGISTERED_MODELS_SQL).df()) == []


def made_up_scores(spark, rows):
    return spark.createDataFrame(rows, "model_name string, actual_fraud int, fraud_probability double")


def test_models_without_labels_stay_in_the_results(spark):
    scores = made_up_scores(spark, [("a", 1, 0.9), ("a", 0, 0.1), ("b", None, 0.4), ("c", 1, None)])
    for auc in (ev.roc_auc(scores), ev.roc_auc_binned(scores)):
        assert {(r.model_name, r.n_pos, r.n_neg, r.auc) for r in auc.collect()} == {("a", 1, 1, 1.0), ("b", 0, 0, None), ("c", 0, 0, None)}
    sweep = ev.threshold_sweep(scores, [0.5])
    assert [(r.model_name, r.tp, r.fp, r.fn) for r in sweep.collect()] == [("a", 1, 0, 0), ("b", 0, 0, 0), ("c", 0, 0, 0)]


def test_binned_auc_of_crowded_scores(spark):
    scores = made_up_scores(spark, [("a", int(i % 10 == 0), i * 1e-9 + 1e-6 * (i % 10 == 0)) for i in range(4000)])
    assert abs(ev.roc_auc(scores).first().auc - ev.roc_auc_binned(scores).first().auc) < 0.005
