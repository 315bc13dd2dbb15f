import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardsentry.operators import transactions as ops
from cardsentry.plans import transactions as jobs
from cardsentry.plans import transactions_sql as sql
from compare import frames_match
from reference_db import duck
from test_features import raw_rows

STATEMENTS = [("clean_transactions", sql.CLEAN_TRANSACTIONS_SQL),
              ("category_sequence_fraud_rates", sql.CATEGORY_SEQUENCE_FRAUD_RATES_SQL),
              ("fraud_dashboard_facts", sql.FRAUD_DASHBOARD_FACTS_SQL)]


@pytest.mark.parametrize("name,statement", STATEMENTS, ids=[n for n, _ in STATEMENTS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql_statement(spark, request, which, name, statement):
    folder = request.getfixturevalue(which)
    assert frames_match(getattr(jobs, name)(spark, folder), duck(folder).sql(statement).df()) == []


def test_corrections_win_and_missing_fields_erase_nothing(spark):
    t = dt.datetime(2020, 1, 1)
    raw = raw_rows(spark, [("a", 1, t, 5.0, "X", "c"), ("a", 1, t, 7.0, None, "c"), ("a", None, t, None, None, "d"),
                           ("b", 1, t, -1.0, "X", "c"), ("b", 1, t, 1.0, "X", "c"), (None, 1, t, 1.0, "X", "c")])
    merged = ops.merge_versions(raw)
    assert {(r.trans_num, r.cc_num, r.amt, r.city, r.category) for r in merged.collect()} == {("a", 1, 7.0, "X", "d"), ("b", 1, 1.0, "X", "c")}
    assert ops.merge_versions(merged).exceptAll(merged).isEmpty()


def test_sequences_cross_time_buckets(spark):
    minutes = [0, 1, 200, 201, 202, 500, 900]
    rows = [(str(i), 1, dt.datetime(2020, 1, 1) + dt.timedelta(minutes=m), 1.0, "X", c) for i, (m, c) in
            enumerate(zip(minutes, ["a", " B", "c", None, "d", "e", "f"], strict=True))]
    got = ops.category_sequence_rates(raw_rows(spark, rows)).select(F.concat("first_category", "second_category", "third_category"))
    assert {r[0] for r in got.collect()} == {"abc", "def"}
