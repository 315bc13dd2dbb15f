"""SQL statements (DuckDB) of the jobs over current transactions."""

from cardsentry.sources.tables import RAW_COLUMNS

_LATEST = ",\n       ".join(f"arg_max({c}, {{'t': ingested_at, 'v': {c}}}) AS {c}" for c in RAW_COLUMNS[1:])

CLEAN_TRANSACTIONS_SQL = f"""
SELECT * FROM (
SELECT trans_num,
       {_LATEST},
       max(ingested_at) AS ingested_at
FROM card_txns WHERE trans_num IS NOT NULL GROUP BY trans_num)
WHERE cc_num IS NOT NULL AND (amt IS NULL OR amt >= 0)
"""

CATEGORY_SEQUENCE_FRAUD_RATES_SQL = f"""
WITH steps AS (
  SELECT lag(lower(trim(category)), 2) OVER card AS first_category, lag(lower(trim(category))) OVER card AS second_category,
         lower(trim(category)) AS third_category, is_fraud
  FROM ({CLEAN_TRANSACTIONS_SQL})
  WINDOW card AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, trans_num))
SELECT first_category, second_category, third_category, count(*) AS occurrences,
       count(*) FILTER (is_fraud IN (0, 1)) AS labelled, count(*) FILTER (is_fraud = 1) AS frauds,
       count(*) FILTER (is_fraud = 1) / nullif(count(*) FILTER (is_fraud IN (0, 1)), 0) AS fraud_rate
FROM steps
WHERE first_category IS NOT NULL AND second_category IS NOT NULL AND third_category IS NOT NULL
GROUP BY ALL
"""

FRAUD_DASHBOARD_FACTS_SQL = f"""
WITH marked AS (
  SELECT *, trans_num IN (SELECT trans_num FROM model_scores WHERE model_name = 'FRAUD_MODEL' AND predicted_fraud = 1) AS is_flagged,
         trans_num IN (SELECT trans_num FROM alert_ledger) AS is_alerted
  FROM ({CLEAN_TRANSACTIONS_SQL}))
SELECT CAST(trans_date_trans_time AS DATE) AS day, lower(trim(category)) AS category, state, count(*) AS transactions,
       coalesce(sum(amt), 0) AS total_amount, count(*) FILTER (is_fraud = 1) AS frauds,
       coalesce(sum(amt) FILTER (is_fraud = 1), 0) AS fraud_amount, count(*) FILTER (is_flagged) AS flagged,
       count(*) FILTER (is_flagged AND is_fraud = 1) AS caught, count(*) FILTER (is_alerted) AS alerted
FROM marked GROUP BY ALL
"""
