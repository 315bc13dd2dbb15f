"""Independent SQL statements (DuckDB dialect) for the evaluation jobs; tests compare the
jobs with it.  Tables are views named as in the data folder."""

_COUNTS = """
  count(*) FILTER (WHERE actual_fraud = 1 AND predicted_fraud = 1) AS tp,
  count(*) FILTER (WHERE actual_fraud = 0 AND predicted_fraud = 1) AS fp,
  count(*) FILTER (WHERE actual_fraud = 1 AND predicted_fraud = 0) AS fn,
  count(*) FILTER (WHERE actual_fraud = 0 AND predicted_fraud = 0) AS tn
"""

CONFUSION_MATRIX_SQL = f"SELECT model_name, {_COUNTS} FROM model_scores GROUP BY model_name"

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (SELECT model_name, {_COUNTS} FROM model_scores GROUP BY model_name),
r AS (SELECT model_name, tp, fp, fn, tn,
        tp::DOUBLE / nullif(tp + fp, 0) AS p, tp::DOUBLE / nullif(tp + fn, 0) AS r,
        (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS a, tn::DOUBLE / nullif(tn + fp, 0) AS s
      FROM c)
SELECT model_name, round(p, 4) AS precision, round(r, 4) AS recall,
       round(2 * p * r / nullif(p + r, 0), 4) AS f1, round(a, 4) AS accuracy,
       round(s, 4) AS specificity
FROM r
"""

EVALUATION_REPORT_SQL = f"""
WITH c AS (SELECT model_name, {_COUNTS} FROM model_scores GROUP BY model_name),
r AS (SELECT model_name, tp, fp, fn, tn,
        tp::DOUBLE / nullif(tp + fp, 0) AS p, tp::DOUBLE / nullif(tp + fn, 0) AS r,
        (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS a, tn::DOUBLE / nullif(tn + fp, 0) AS s
      FROM c),
v AS (SELECT model_name, tp, fp, fn, tn, coalesce(round(p, 4), 0) AS precision,
        coalesce(round(r, 4), 0) AS recall, coalesce(round(2 * p * r / nullif(p + r, 0), 4), 0) AS f1,
        coalesce(round(a, 4), 0) AS accuracy, coalesce(round(s, 4), 0) AS specificity FROM r)
SELECT *, CASE WHEN precision > 0.8 THEN 'high' WHEN precision > 0.5 THEN 'moderate' ELSE 'low' END
            AS precision_grade,
          CASE WHEN recall > 0.8 THEN 'high' WHEN recall > 0.5 THEN 'moderate' ELSE 'low' END
            AS recall_grade
FROM v
"""

_MODELS = """
models(position, model_name, feature_set, num_features) AS (VALUES
  (0, 'FRAUD_MODEL_BASELINE', 'baseline', 5), (1, 'FRAUD_MODEL_EXP2', 'with_velocity', 8),
  (2, 'FRAUD_MODEL_EXP3', 'with_customer_time', 12), (3, 'FRAUD_MODEL', 'full_features', 15))
"""

_COMPARE_CTES = f"""
{_MODELS},
c AS (SELECT model_name, {_COUNTS} FROM model_scores GROUP BY model_name),
j AS (SELECT m.position, m.model_name, m.feature_set, CAST(m.num_features AS INTEGER) AS num_features,
        coalesce(c.tp, 0) AS tp, coalesce(c.fp, 0) AS fp, coalesce(c.fn, 0) AS fn,
        coalesce(c.tn, 0) AS tn
      FROM models m LEFT JOIN c USING (model_name)),
r AS (SELECT *, tp::DOUBLE / nullif(tp + fp, 0) AS p, tp::DOUBLE / nullif(tp + fn, 0) AS r,
        (tp + tn)::DOUBLE / nullif(tp + fp + fn + tn, 0) AS a FROM j),
cmp AS (SELECT position, model_name, feature_set, num_features, tp, fp, fn, tn,
          coalesce(round(p, 4), 0) AS precision, coalesce(round(r, 4), 0) AS recall,
          coalesce(round(2 * p * r / nullif(p + r, 0), 4), 0) AS f1, coalesce(round(a, 4), 0) AS accuracy
        FROM r)
"""

COMPARE_MODELS_SQL = f"""
WITH {_COMPARE_CTES}
SELECT model_name, feature_set, num_features, tp, fp, fn, tn, precision, recall, f1, accuracy
FROM cmp ORDER BY position
"""

_BEST_CTES = _COMPARE_CTES + """,
best AS (
  SELECT 'f1' AS criterion, model_name, f1 AS value FROM
    (SELECT * FROM cmp ORDER BY f1 DESC, position LIMIT 1)
  UNION ALL
  SELECT 'recall', model_name, recall FROM
    (SELECT * FROM cmp ORDER BY recall DESC, position LIMIT 1))
"""

BEST_MODEL_SQL = f"WITH {_BEST_CTES} SELECT criterion, model_name, value FROM best"

_SWEEP_CTES = """
grid(threshold) AS (SELECT (i / 10.0)::DOUBLE FROM range(1, 10) t(i)),
sw AS (
  SELECT s.model_name, g.threshold,
    count(*) FILTER (WHERE actual_fraud = 1 AND fraud_probability >= g.threshold) AS tp,
    count(*) FILTER (WHERE actual_fraud = 0 AND fraud_probability >= g.threshold) AS fp,
    count(*) FILTER (WHERE actual_fraud = 1 AND fraud_probability < g.threshold) AS fn
  FROM model_scores s CROSS JOIN grid g
  WHERE s.fraud_probability IS NOT NULL AND s.actual_fraud IN (0, 1)
  GROUP BY s.model_name, g.threshold),
swr AS (SELECT *, tp::DOUBLE / nullif(tp + fp, 0) AS p, tp::DOUBLE / nullif(tp + fn, 0) AS r FROM sw),
sweep AS (SELECT model_name, threshold, tp, fp, fn, tp + fp AS flagged, round(p, 4) AS precision,
            round(r, 4) AS recall, round(2 * p * r / nullif(p + r, 0), 4) AS f1 FROM swr)
"""

THRESHOLD_SWEEP_SQL = f"WITH {_SWEEP_CTES} SELECT * FROM sweep"

BEST_THRESHOLD_SQL = f"""
WITH {_BEST_CTES}, {_SWEEP_CTES}
SELECT s.model_name, s.threshold, s.precision, s.recall, s.f1, s.flagged
FROM sweep s JOIN best b ON b.criterion = 'f1' AND s.model_name = b.model_name
ORDER BY s.f1 DESC NULLS LAST, s.threshold LIMIT 1
"""

MODEL_COMPARISON_JOB_SQL = f"""
WITH {_BEST_CTES}, {_SWEEP_CTES},
bt AS (SELECT s.model_name, s.threshold FROM sweep s
       JOIN best b ON b.criterion = 'f1' AND s.model_name = b.model_name
       ORDER BY s.f1 DESC NULLS LAST, s.threshold LIMIT 1)
SELECT c.model_name, c.precision, c.recall, c.f1,
  coalesce(c.model_name = (SELECT model_name FROM best WHERE criterion = 'f1'), false) AS best_f1,
  coalesce(c.model_name = (SELECT model_name FROM best WHERE criterion = 'recall'), false) AS best_recall,
  bt.threshold AS best_threshold
FROM cmp c LEFT JOIN bt USING (model_name)
"""

ROC_AUC_SQL = """
WITH l AS (SELECT model_name, fraud_probability AS p, actual_fraud AS y FROM model_scores
           WHERE actual_fraud IN (0, 1) AND fraud_probability IS NOT NULL),
n AS (SELECT model_name, count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg
      FROM l GROUP BY 1),
w AS (SELECT a.model_name, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
      FROM l a JOIN l b ON a.model_name = b.model_name AND a.y = 1 AND b.y = 0 GROUP BY 1)
SELECT n.model_name, n.n_pos, n.n_neg,
       CASE WHEN n.n_pos = 0 OR n.n_neg = 0 THEN NULL ELSE coalesce(w.wins, 0) / (n.n_pos * n.n_neg) END AS auc
FROM n LEFT JOIN w USING (model_name)
"""

SCORE_DISTRIBUTION_SQL = """
SELECT actual_fraud, min(fraud_probability) AS min_prob,
  quantile_cont(fraud_probability, 0.25) AS q1, quantile_cont(fraud_probability, 0.5) AS median_prob,
  quantile_cont(fraud_probability, 0.75) AS q3, max(fraud_probability) AS max_prob,
  avg(fraud_probability) AS avg_prob
FROM model_scores WHERE model_name = 'FRAUD_MODEL' GROUP BY actual_fraud
"""

_DETAILS_CTE = """
details AS (
  SELECT trans_num, cc_num AS customer_id, trans_date_trans_time AS transaction_timestamp,
         amt AS transaction_amount, category AS merchant_category FROM (
    SELECT *, row_number() OVER (PARTITION BY trans_num
                                 ORDER BY ingested_at DESC, amt DESC NULLS LAST) AS rk
    FROM card_txns WHERE trans_num IS NOT NULL) WHERE rk = 1)
"""

METRICS_BY_MONTH_SQL = f"""
WITH {_DETAILS_CTE},
s AS (SELECT m.*, CAST(date_trunc('month', d.transaction_timestamp) AS DATE) AS month
      FROM model_scores m LEFT JOIN details d USING (trans_num)),
c AS (SELECT model_name, month, {_COUNTS} FROM s GROUP BY model_name, month),
r AS (SELECT *, tp::DOUBLE / nullif(tp + fp, 0) AS p, tp::DOUBLE / nullif(tp + fn, 0) AS r FROM c),
v AS (SELECT model_name, month, tp, fp, fn, tn, round(p, 4) AS precision, round(r, 4) AS recall,
        round(2 * p * r / nullif(p + r, 0), 4) AS f1 FROM r)
SELECT *, CASE WHEN month IS NOT NULL THEN f1 - lag(CASE WHEN month IS NOT NULL THEN f1 END)
            OVER (PARTITION BY model_name ORDER BY month NULLS FIRST) END AS f1_change
FROM v
"""

PERFORMANCE_DROP_ALERTS_SQL = f"""
WITH q AS ({METRICS_BY_MONTH_SQL})
SELECT model_name, month, f1, f1_change FROM q WHERE f1_change < -0.05
"""

RISK_CATEGORY_SUMMARY_SQL = """
WITH t AS (SELECT *, CASE WHEN fraud_probability > 0.8 THEN 'high_risk'
                          WHEN fraud_probability > 0.5 THEN 'medium_risk' ELSE 'low_risk' END AS risk_category
           FROM model_scores WHERE model_name = 'FRAUD_MODEL')
SELECT risk_category, count(*) AS total_transactions,
  count(*) FILTER (WHERE actual_fraud = 1) AS actual_frauds,
  count(*) FILTER (WHERE predicted_fraud = 1) AS predicted_frauds,
  avg(fraud_probability) AS avg_probability,
  round(count(*) FILTER (WHERE actual_fraud = 1) * 100.0 / count(*), 2) AS actual_fraud_rate_pct
FROM t GROUP BY risk_category
"""

PARSE_PREDICTION_OBJECTS_SQL = """
SELECT trans_num, model_name,
  TRY_CAST(json_extract_string(TRY_CAST(prediction AS JSON), '$.class') AS INTEGER) AS predicted_class,
  TRY_CAST(json_extract(TRY_CAST(prediction AS JSON), '$.probability."1"') AS DOUBLE) AS fraud_probability
FROM model_scores
"""

LABEL_OUTCOMES_SQL = f"""
WITH p AS (SELECT trans_num, model_name, actual_fraud,
  TRY_CAST(json_extract_string(TRY_CAST(prediction AS JSON), '$.class') AS INTEGER) AS predicted_class,
  TRY_CAST(json_extract(TRY_CAST(prediction AS JSON), '$.probability."1"') AS DOUBLE) AS fraud_probability
  FROM model_scores)
SELECT trans_num, model_name, predicted_class, actual_fraud,
  CASE WHEN actual_fraud = 1 AND predicted_class = 1 THEN 'Correct - Caught Fraud'
       WHEN actual_fraud = 0 AND predicted_class = 0 THEN 'Correct - Normal'
       WHEN actual_fraud = 1 AND predicted_class = 0 THEN 'Missed Fraud'
       WHEN actual_fraud = 0 AND predicted_class = 1 THEN 'False Alarm' END AS outcome,
  round(fraud_probability * 100, 2) AS probability_pct
FROM p
"""

METRICS_BY_CATEGORY_SQL = f"""
WITH {_DETAILS_CTE},
s AS (SELECT m.*, lower(trim(d.merchant_category)) AS merchant_category
      FROM model_scores m LEFT JOIN details d USING (trans_num)),
c AS (SELECT model_name, merchant_category, count(*) AS n_rows, {_COUNTS}
      FROM s GROUP BY model_name, merchant_category),
r AS (SELECT *, tp::DOUBLE / nullif(tp + fp, 0) AS p, tp::DOUBLE / nullif(tp + fn, 0) AS r FROM c)
SELECT model_name, merchant_category, n_rows, tp, fp, fn, tn, round(p, 4) AS precision,
       round(r, 4) AS recall, round(2 * p * r / nullif(p + r, 0), 4) AS f1
FROM r
"""
