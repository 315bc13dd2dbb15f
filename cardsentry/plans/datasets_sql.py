"""Independent SQL statements (DuckDB dialect) for the data-set and registry jobs."""

from cardsentry.operators.datasets import DISTRIBUTION_FEATURES, FEATURE_SETS
from cardsentry.plans.feature_sql import BUILD_FRAUD_FEATURES_SQL

_FEATURES = f"features AS ({BUILD_FRAUD_FEATURES_SQL})"
_CUT = "TIMESTAMP '2020-10-01 00:00:00'"

TRAINING_SPLIT_SQL = f"""
WITH {_FEATURES}
SELECT * FROM features WHERE transaction_timestamp < {_CUT} AND is_fraud IS NOT NULL
"""

SCORING_SPLIT_SQL = f"""
WITH {_FEATURES}
SELECT * EXCLUDE (is_fraud), is_fraud AS actual_fraud FROM features
WHERE transaction_timestamp >= {_CUT}
"""

FEATURE_SET_ROWS_SQL = f"""
WITH {_FEATURES}
SELECT transaction_id, {", ".join(FEATURE_SETS["full_features"])}, is_fraud FROM features
WHERE transaction_timestamp < {_CUT} AND is_fraud IS NOT NULL
"""

DATASET_PROFILE_SQL = f"""
WITH {_FEATURES},
sets AS (
  SELECT 'loaded' AS dataset, is_fraud AS label, trans_date_trans_time AS ts FROM card_txns
  UNION ALL SELECT 'train', is_fraud, transaction_timestamp FROM features
    WHERE transaction_timestamp < {_CUT} AND is_fraud IS NOT NULL
  UNION ALL SELECT 'test', is_fraud, transaction_timestamp FROM features
    WHERE transaction_timestamp >= {_CUT})
SELECT dataset, count(*) AS n_rows, count(*) FILTER (WHERE label = 1) AS n_frauds,
  count(*) FILTER (WHERE label = 1)::DOUBLE / nullif(count(*), 0) AS fraud_rate,
  min(ts) AS earliest, max(ts) AS latest
FROM sets GROUP BY dataset
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {_FEATURES},
t AS (SELECT is_fraud FROM features WHERE transaction_timestamp < {_CUT} AND is_fraud IS NOT NULL)
SELECT is_fraud, count(*) AS n_rows, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM t GROUP BY is_fraud
"""

FEATURE_DISTRIBUTION_BY_LABEL_SQL = f"WITH {_FEATURES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feature, is_fraud, count(*) AS n_rows,
  count(*) FILTER (WHERE {f} IS NULL) AS null_count, avg({f}::DOUBLE) AS mean,
  stddev_samp({f}::DOUBLE) AS stddev, min({f}::DOUBLE) AS min_value, max({f}::DOUBLE) AS max_value
FROM features GROUP BY is_fraud""" for f in DISTRIBUTION_FEATURES)

LATEST_REGISTERED_MODELS_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (notes) FROM model_registry)
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name
                               ORDER BY training_date DESC, model_version DESC, f1_score DESC) AS rk
  FROM r) WHERE rk = 1
"""

EMPTY_PREDICTIONS_TABLE_SQL = """
SELECT CAST(NULL AS VARCHAR) AS transaction_id, CAST(NULL AS BIGINT) AS customer_id,
  CAST(NULL AS TIMESTAMP) AS transaction_timestamp, CAST(NULL AS DOUBLE) AS transaction_amount,
  CAST(NULL AS INTEGER) AS actual_fraud, CAST(NULL AS INTEGER) AS predicted_fraud,
  CAST(NULL AS DOUBLE) AS fraud_probability, CAST(NULL AS VARCHAR) AS risk_category,
  CAST(NULL AS BOOLEAN) AS alert_sent
FROM card_txns WHERE false
"""
