"""Independent SQL statements (DuckDB dialect) for the data-quality jobs."""

from cardsentry.plans.feature_sql import STAGED_CTE

RUN_QUALITY_GATE_SQL = "WITH " + STAGED_CTE + """
SELECT count(*) AS total_rows, count(DISTINCT transaction_id) AS unique_transactions,
  count(*) FILTER (WHERE transaction_amount < 0) AS negative_amounts,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
  count(*) FILTER (WHERE transaction_amount < 0) = 0 AND count(*) FILTER (WHERE customer_id IS NULL) = 0
    AS passed
FROM staged
"""

RUN_DATA_TESTS_SQL = "WITH " + STAGED_CTE + """,
t AS (
  SELECT 'transaction_id:unique' AS test_name,
         (SELECT count(*) FROM (SELECT transaction_id FROM staged GROUP BY 1 HAVING count(*) > 1))
           AS failures
  UNION ALL SELECT 'transaction_id:not_null', count(*) FILTER (WHERE transaction_id IS NULL) FROM staged
  UNION ALL SELECT 'customer_id:not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM staged
  UNION ALL SELECT 'transaction_amount:not_null', count(*) FILTER (WHERE transaction_amount IS NULL) FROM staged
  UNION ALL SELECT 'transaction_timestamp:not_null', count(*) FILTER (WHERE transaction_timestamp IS NULL) FROM staged
  UNION ALL SELECT 'is_fraud:not_null', count(*) FILTER (WHERE is_fraud IS NULL) FROM staged
  UNION ALL SELECT 'is_fraud:accepted_values', count(*) FILTER (WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1)) FROM staged
  UNION ALL SELECT 'transaction_amount:non_negative', count(*) FILTER (WHERE transaction_amount < 0) FROM staged)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
"""

DUPLICATE_TRANSACTION_IDS_SQL = "WITH " + STAGED_CTE + """
SELECT transaction_id, count(*) AS n_rows FROM staged GROUP BY 1 HAVING count(*) > 1
"""

NULL_COLUMN_REPORT_SQL = "WITH " + STAGED_CTE + """,
t AS (
  SELECT 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count FROM staged
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM staged
  UNION ALL SELECT 'transaction_amount', count(*) FILTER (WHERE transaction_amount IS NULL) FROM staged
  UNION ALL SELECT 'transaction_timestamp', count(*) FILTER (WHERE transaction_timestamp IS NULL) FROM staged
  UNION ALL SELECT 'is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM staged)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed FROM t
"""

INVALID_FRAUD_LABELS_SQL = "WITH " + STAGED_CTE + """
SELECT transaction_id, is_fraud FROM staged WHERE is_fraud IS NOT NULL AND is_fraud NOT IN (0, 1)
"""

NEGATIVE_AMOUNTS_SQL = "WITH " + STAGED_CTE + """
SELECT transaction_id, customer_id, transaction_amount FROM staged WHERE transaction_amount < 0
"""
