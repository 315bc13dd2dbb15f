"""Independent SQL statements (DuckDB dialect) for the staging and feature jobs, used by
the tests as an independent statement of each result.  Tables are views
named as in the data folder."""

STAGED_CTE = """
staged AS (
  SELECT trans_num AS transaction_id, trans_date_trans_time AS transaction_timestamp,
         cc_num AS customer_id, merchant AS merchant_name, category AS merchant_category,
         amt AS transaction_amount, gender AS customer_gender, city AS transaction_city,
         state AS transaction_state, lat AS transaction_lat, long AS transaction_long,
         city_pop AS city_population, job AS customer_job, dob AS customer_dob, is_fraud,
         ingested_at, lat, long, merch_lat, merch_long
  FROM card_txns WHERE trans_num IS NOT NULL)
"""

STAGE_TRANSACTIONS_SQL = "WITH " + STAGED_CTE + """
SELECT transaction_id, transaction_timestamp, customer_id, merchant_name, merchant_category,
       transaction_amount, customer_gender, transaction_city, transaction_state,
       transaction_lat, transaction_long, city_population, customer_job, customer_dob, is_fraud
FROM staged
"""

_PROFILE_CTES = """
cust AS (
  SELECT customer_id, avg(transaction_amount) AS customer_avg_amount,
         stddev_samp(transaction_amount) AS customer_stddev_amount,
         min(transaction_timestamp) AS first_transaction_date
  FROM staged WHERE customer_id IS NOT NULL GROUP BY customer_id),
city_counts AS (
  SELECT customer_id, transaction_city, count(*) AS n FROM staged
  WHERE customer_id IS NOT NULL AND transaction_city IS NOT NULL GROUP BY 1, 2),
home AS (
  SELECT customer_id, transaction_city AS customer_home_city FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, transaction_city) AS rk
    FROM city_counts) WHERE rk = 1),
profile AS (
  SELECT c.*, h.customer_home_city FROM cust c LEFT JOIN home h USING (customer_id)),
merchant AS (
  SELECT merchant_name, avg(is_fraud) AS merchant_fraud_rate FROM staged
  WHERE merchant_name IS NOT NULL GROUP BY 1)
"""

CUSTOMER_PROFILE_SQL = "WITH " + STAGED_CTE + "," + _PROFILE_CTES + """
SELECT customer_id, customer_avg_amount, customer_stddev_amount, customer_home_city,
       first_transaction_date FROM profile
"""

MERCHANT_FRAUD_RATE_SQL = "WITH " + STAGED_CTE + "," + _PROFILE_CTES + """
SELECT merchant_name, merchant_fraud_rate FROM merchant
"""

# Remaining staged columns ordering rows that tie on time, id, amount and
# arrival time.
_TIE_BREAK = ", ".join(f"{c} NULLS FIRST" for c in (
    "merchant_name", "merchant_category", "transaction_city", "transaction_state",
    "transaction_lat", "transaction_long", "customer_dob", "is_fraud"))

_WINDOWS_CTE = """
win AS (
  SELECT s.*,
    count(*) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
                   RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) - 1 AS txns_last_24h,
    count(*) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
                   RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) - 1 AS txns_last_7d,
    lag(transaction_timestamp) OVER hist AS previous_transaction_timestamp,
    max(transaction_amount) OVER (hist ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS previous_max_amount,
    lag(merchant_category) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp,
      transaction_id, transaction_amount NULLS FIRST, ingested_at NULLS FIRST, """ + _TIE_BREAK + """,
      merch_lat NULLS FIRST, merch_long NULLS FIRST) AS previous_category
  FROM staged s
  WINDOW hist AS (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id,
                  transaction_amount NULLS FIRST, ingested_at NULLS FIRST, """ + _TIE_BREAK + """))
"""

BUILD_FRAUD_FEATURES_SQL = "WITH " + STAGED_CTE + "," + _PROFILE_CTES + "," + _WINDOWS_CTE + """
SELECT w.transaction_id, w.customer_id, w.transaction_timestamp, w.transaction_amount,
  w.merchant_name, w.merchant_category, w.transaction_city, w.transaction_state,
  w.transaction_lat, w.transaction_long, w.customer_dob, w.is_fraud,
  p.customer_avg_amount, p.customer_stddev_amount, p.customer_home_city,
  p.first_transaction_date, m.merchant_fraud_rate,
  CAST(w.txns_last_24h AS BIGINT) AS txns_last_24h, CAST(w.txns_last_7d AS BIGINT) AS txns_last_7d,
  w.previous_transaction_timestamp, w.previous_max_amount,
  CASE WHEN coalesce(p.customer_stddev_amount, 0) = 0 THEN 0.0
       ELSE (w.transaction_amount - p.customer_avg_amount) / p.customer_stddev_amount END
    AS amount_z_score,
  date_diff('minute', w.previous_transaction_timestamp, w.transaction_timestamp) AS minutes_since_last_txn,
  CAST(hour(w.transaction_timestamp) AS INTEGER) AS hour_of_day,
  coalesce(dayofweek(w.transaction_timestamp) IN (0, 6), false) AS is_weekend,
  CAST(year(w.transaction_timestamp) - year(w.customer_dob) AS INTEGER) AS customer_age,
  coalesce(w.transaction_city <> p.customer_home_city, false) AS is_different_city,
  coalesce(w.transaction_amount > coalesce(w.previous_max_amount, 0), false) AS is_new_max_amount,
  coalesce(hour(w.transaction_timestamp) BETWEEN 2 AND 5, false) AS is_late_night,
  CAST(date_diff('day', p.first_transaction_date, w.transaction_timestamp) AS INTEGER) AS account_age_days
FROM win w
LEFT JOIN profile p ON w.customer_id = p.customer_id
LEFT JOIN merchant m ON w.merchant_name = m.merchant_name
"""

VELOCITY_COUNTS_SQL = "WITH " + STAGED_CTE + "," + _PROFILE_CTES + "," + _WINDOWS_CTE + """
SELECT transaction_id, customer_id, transaction_timestamp,
       CAST(txns_last_24h AS BIGINT) AS txns_last_24h, CAST(txns_last_7d AS BIGINT) AS txns_last_7d
FROM win
"""

EXTENDED_VELOCITY_HORIZONS_SQL = "WITH " + STAGED_CTE + """
SELECT transaction_id, customer_id, transaction_timestamp,
  CAST(count(*) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
       RANGE BETWEEN INTERVAL 6 HOURS PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS txns_last_6h,
  CAST(count(*) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
       RANGE BETWEEN INTERVAL 48 HOURS PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS txns_last_48h,
  CAST(count(*) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp
       RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND CURRENT ROW) - 1 AS BIGINT) AS txns_last_30d
FROM staged
"""

PREVIOUS_TRANSACTION_CONTEXT_SQL = "WITH " + STAGED_CTE + "," + _PROFILE_CTES + "," + _WINDOWS_CTE + """
SELECT transaction_id, customer_id, transaction_timestamp, previous_transaction_timestamp,
  previous_max_amount,
  date_diff('minute', previous_transaction_timestamp, transaction_timestamp) AS minutes_since_last_txn,
  coalesce(transaction_amount > coalesce(previous_max_amount, 0), false) AS is_new_max_amount
FROM win
"""

PROFILE_DEVIATIONS_SQL = "WITH " + STAGED_CTE + "," + _PROFILE_CTES + """
SELECT s.transaction_id, s.customer_id,
  CASE WHEN coalesce(p.customer_stddev_amount, 0) = 0 THEN 0.0
       ELSE (s.transaction_amount - p.customer_avg_amount) / p.customer_stddev_amount END
    AS amount_z_score,
  coalesce(s.transaction_city <> p.customer_home_city, false) AS is_different_city
FROM staged s LEFT JOIN profile p ON s.customer_id = p.customer_id
"""

TIME_FLAGS_SQL = "WITH " + STAGED_CTE + "," + _PROFILE_CTES + """
SELECT s.transaction_id,
  CAST(hour(s.transaction_timestamp) AS INTEGER) AS hour_of_day,
  coalesce(dayofweek(s.transaction_timestamp) IN (0, 6), false) AS is_weekend,
  coalesce(hour(s.transaction_timestamp) BETWEEN 2 AND 5, false) AS is_late_night,
  CAST(year(s.transaction_timestamp) - year(s.customer_dob) AS INTEGER) AS customer_age,
  CAST(date_diff('day', p.first_transaction_date, s.transaction_timestamp) AS INTEGER) AS account_age_days
FROM staged s LEFT JOIN profile p ON s.customer_id = p.customer_id
"""

DISTANCE_AND_SEQUENCE_FEATURES_SQL = "WITH " + STAGED_CTE + "," + _PROFILE_CTES + "," + _WINDOWS_CTE + """
SELECT transaction_id, customer_id,
  2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin(radians(merch_lat - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2))))
    AS distance_km,
  previous_category
FROM win
"""

POINT_IN_TIME_FEATURES_SQL = "WITH " + STAGED_CTE + """,
pit AS (
  SELECT s.*,
    avg(transaction_amount) OVER w AS pit_avg_amount,
    stddev_samp(transaction_amount) OVER w AS pit_stddev_amount
  FROM staged s
  WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_timestamp
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
rates AS (
  SELECT merchant_name, avg(is_fraud) AS train_merchant_fraud_rate FROM staged
  WHERE merchant_name IS NOT NULL AND transaction_timestamp < TIMESTAMP '2020-10-01 00:00:00'
  GROUP BY 1)
SELECT p.transaction_id, p.customer_id, p.pit_avg_amount, p.pit_stddev_amount,
  CASE WHEN coalesce(p.pit_stddev_amount, 0) = 0 THEN 0.0
       ELSE (p.transaction_amount - p.pit_avg_amount) / p.pit_stddev_amount END AS pit_amount_z_score,
  r.train_merchant_fraud_rate
FROM pit p LEFT JOIN rates r ON p.merchant_name = r.merchant_name
"""

MERCHANT_RISK_RANKING_SQL = "WITH " + STAGED_CTE + """,
m AS (SELECT merchant_name, count(*) AS n_rows,
        count(*) FILTER (WHERE is_fraud IN (0, 1)) AS n_labelled,
        count(*) FILTER (WHERE is_fraud = 1) AS n_frauds
      FROM staged WHERE merchant_name IS NOT NULL GROUP BY merchant_name)
SELECT merchant_name, n_rows, n_labelled, n_frauds, n_frauds::DOUBLE / n_labelled AS fraud_rate
FROM m WHERE n_labelled >= 30
ORDER BY fraud_rate DESC, n_frauds DESC, merchant_name LIMIT 20
"""

ACCELERATION_AND_CROSS_FEATURES_SQL = """
SELECT trans_num AS transaction_id, cc_num AS customer_id, trans_date_trans_time AS transaction_timestamp,
       2 * (count(*) OVER w24 - 1) - (count(*) OVER w48 - 1) AS txns_acceleration,
       CASE WHEN amt IS NULL OR isodow(trans_date_trans_time) >= 6 THEN amt ELSE 0 END AS weekend_amount
FROM card_txns WHERE trans_num IS NOT NULL
WINDOW w24 AS (PARTITION BY cc_num ORDER BY trans_date_trans_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW),
       w48 AS (PARTITION BY cc_num ORDER BY trans_date_trans_time RANGE BETWEEN INTERVAL 48 HOURS PRECEDING AND CURRENT ROW)
"""
