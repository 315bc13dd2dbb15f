import datetime as dt

import pytest
from pyspark.sql import functions as F
from cardsentry.operators import quality
from cardsentry.operators.staging import stage_transactions
from cardsentry.plans import quality as jobs
from cardsentry.plans import quality_sql
from compare import frames_match
from reference_db import duck
from test_features import raw_rows


def faulty(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [("ok", 1, t, 5.0, "X", "c"), ("dup", 1, t, 5.0, "X", "c"), ("dup", 1, t, 5.0, "X", "c"),
            ("nocard", None, t, 5.0, "X", "c"), ("neg", 2, t, -3.0, "X", "c"),
            (None, 3, t, 1.0, "X", "c")]
    df = raw_rows(spark, rows)
    df = df.withColumn("is_fraud", F.when(F.col("trans_num") == "ok", 2)
                       .when(F.col("trans_num") == "neg", None).otherwise(0))
    return stage_transactions(df)


def test_gate_counts_injected_faults(spark):
    g = quality.quality_gate(faulty(spark)).first()
    assert (g.total_rows, g.unique_transactions, g.negative_amounts, g.null_customers, g.passed) == \
        (5, 4, 1, 1, False)
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce_gate(g.asDict())


def test_empty_gate_passes(spark):
    g = quality.quality_gate(faulty(spark).where("false")).first()
    assert (g.total_rows, g.passed) == (0, True)


def test_declared_column_tests(spark):
    got = {r.test_name: r.failures for r in quality.data_tests(faulty(spark)).collect()}
    assert got == {"transaction_id:unique": 1, "transaction_id:not_null": 0,
                   "customer_id:not_null": 1, "transaction_amount:not_null": 0,
                   "transaction_timestamp:not_null": 0, "is_fraud:not_null": 1,
                   "is_fraud:accepted_values": 1, "transaction_amount:non_negative": 1}


def test_approx_gate_close(spark, odd):
    exact = jobs.run_quality_gate(spark, odd).first()
    approx = jobs.quality_gate_approx(spark, odd).first()
    assert abs(approx.approx_unique_transactions - exact.unique_transactions) <= 0.05 * exact.unique_transactions
    assert approx.approx_unique_transactions <= exact.total_rows


QUALITY_QUERIES = [
    ("run_quality_gate", quality_sql.RUN_QUALITY_GATE_SQL),
    ("run_data_tests", quality_sql.RUN_DATA_TESTS_SQL),
    ("duplicate_transaction_ids", quality_sql.DUPLICATE_TRANSACTION_IDS_SQL),
    ("null_column_report", quality_sql.NULL_COLUMN_REPORT_SQL),
    ("invalid_fraud_labels", quality_sql.INVALID_FRAUD_LABELS_SQL),
    ("negative_amounts", quality_sql.NEGATIVE_AMOUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", QUALITY_QUERIES, ids=[n for n, _ in QUALITY_QUERIES])
def test_quality_jobs_match_sql_statement(spark, odd, name, sql):
    assert frames_match(getattr(jobs, name)(spark, odd), duck(odd).sql(sql).df()) == []
