"""Independent SQL statements (DuckDB dialect) for the risk and alert jobs; tests compare
the jobs with it."""

from cardsentry.plans.evaluation_sql import _DETAILS_CTE

RISK_CATEGORIES_SQL = """
SELECT trans_num AS transaction_id, actual_fraud, predicted_fraud, fraud_probability,
  CASE WHEN fraud_probability > 0.8 THEN 'high_risk' WHEN fraud_probability > 0.5 THEN 'medium_risk'
       ELSE 'low_risk' END AS risk_category, false AS alert_sent
FROM model_scores WHERE model_name = 'FRAUD_MODEL'
"""

_HIGH_RISK = f"""
WITH {_DETAILS_CTE}
SELECT s.trans_num AS transaction_id, d.customer_id, d.transaction_timestamp, d.transaction_amount,
  s.fraud_probability,
  CASE WHEN s.fraud_probability >= 0.9 THEN 'CRITICAL' WHEN s.fraud_probability >= 0.7 THEN 'HIGH'
       WHEN s.fraud_probability >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM model_scores s LEFT JOIN details d USING (trans_num)
WHERE s.model_name = 'FRAUD_MODEL' AND s.predicted_fraud = 1
"""

HIGH_RISK_TRANSACTIONS_SQL = _HIGH_RISK

RISK_LEVEL_EXPOSURE_SQL = f"""
WITH h AS ({_HIGH_RISK})
SELECT risk_level, count(*) AS n_transactions, round(avg(transaction_amount), 2) AS avg_amount,
  round(sum(transaction_amount), 2) AS total_at_risk
FROM h GROUP BY risk_level
"""

ALERT_CANDIDATES_SQL = f"""
WITH {_DETAILS_CTE}
SELECT s.trans_num AS transaction_id, d.customer_id, d.transaction_timestamp, d.transaction_amount,
  s.fraud_probability, 'high_risk' AS risk_category
FROM model_scores s LEFT JOIN details d USING (trans_num)
WHERE s.model_name = 'FRAUD_MODEL' AND s.fraud_probability > 0.8 AND s.fraud_probability >= 0.9
ORDER BY s.fraud_probability DESC, s.trans_num LIMIT 10
"""

BASELINE_SCORING_REPORT_SQL = f"""
WITH {_DETAILS_CTE},
p AS (SELECT trans_num,
  TRY_CAST(json_extract_string(TRY_CAST(prediction AS JSON), '$.class') AS INTEGER) AS predicted_class,
  TRY_CAST(json_extract(TRY_CAST(prediction AS JSON), '$.probability."1"') AS DOUBLE) AS fraud_probability
  FROM model_scores WHERE model_name = 'FRAUD_MODEL_BASELINE')
SELECT p.trans_num AS transaction_id, d.customer_id, d.transaction_timestamp, d.transaction_amount,
  p.fraud_probability,
  CASE WHEN p.fraud_probability >= 0.9 THEN 'CRITICAL' WHEN p.fraud_probability >= 0.7 THEN 'HIGH'
       WHEN p.fraud_probability >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM p LEFT JOIN details d USING (trans_num) WHERE p.predicted_class = 1
"""
