import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as ST

from cardsentry.operators import features as feat
from cardsentry.operators.staging import stage_transactions
from cardsentry.plans import feature_sql
from cardsentry.plans import features as jobs
from cardsentry.sources.tables import RAW_SCHEMA
from compare import frames_match
from reference_db import duck

T = dt.datetime


def raw_rows(spark, rows):
    """Raw transactions from (id, card, time, amount, city, category) tuples;
    other columns are filled with made-up constants."""
    full = []
    for i, (tid, card, ts, amt, city, cat) in enumerate(rows):
        full.append((tid, ts, card, "m1", cat, amt, "Ann", "Lee", "F", "1 Main St", city, "NY",
                     10001, 40.0, -73.0, 1000, "clerk", dt.date(2000, 12, 31), 1, 40.1, -73.1, 0,
                     ts + dt.timedelta(seconds=i)))
    schema = ST.StructType(RAW_SCHEMA.fields + [ST.StructField("ingested_at", ST.TimestampNTZType())])
    return spark.createDataFrame(full, schema)


EDGE = [
    ("a", 1, T(2020, 10, 2, 23, 59, 59), 10.0, "X", "c1"),
    ("b", 1, T(2020, 10, 3, 0, 0, 0), 30.0, "Y", "c2"),
    ("c", 1, T(2020, 10, 4, 0, 0, 0), 30.0, "X", "c3"),
    ("d", 1, T(2020, 10, 4, 0, 0, 0), 50.0, "Y", "c4"),
    ("e", 1, T(2020, 10, 12, 5, 59, 59), 30.0, "Z", "c5"),
    ("f", 2, T(2020, 10, 1, 6, 0, 0), 0.0, "X", "c6"),
]

# id: (24h, 7d, minutes, new max, z, account days, weekend, late night, other city)
EXPECTED = {
    "a": (0, 0, None, True, -1.4142, 0, False, False, False),
    "b": (1, 1, 1, True, 0.0, 1, True, False, True),
    "c": (2, 3, 1440, False, 0.0, 2, True, False, False),
    "d": (2, 3, 0, True, 1.4142, 2, True, False, True),
    "e": (0, 0, 11879, False, 0.0, 10, False, True, True),
    "f": (0, 0, None, False, 0.0, 0, False, False, False),
}


def test_edge_cases(spark):
    staged = stage_transactions(raw_rows(spark, EDGE), keep=("ingested_at",))
    out = {r["transaction_id"]: r for r in feat.build_fraud_features(staged).collect()}
    for tid, exp in EXPECTED.items():
        r = out[tid]
        got = (r["txns_last_24h"], r["txns_last_7d"], r["minutes_since_last_txn"],
               r["is_new_max_amount"], round(r["amount_z_score"], 4), r["account_age_days"],
               r["is_weekend"], r["is_late_night"], r["is_different_city"])
        assert got == exp, tid
        assert r["customer_age"] == 20


def test_null_card_is_one_card_for_windows_but_has_no_profile(spark):
    rows = [("n1", None, T(2020, 1, 1, 10), 5.0, "X", "c"),
            ("n2", None, T(2020, 1, 1, 11), 7.0, "X", "c")]
    staged = stage_transactions(raw_rows(spark, rows), keep=("ingested_at",))
    out = {r["transaction_id"]: r for r in feat.build_fraud_features(staged).collect()}
    assert out["n2"]["txns_last_24h"] == 1
    assert out["n2"]["previous_max_amount"] == 5.0
    assert out["n2"]["customer_avg_amount"] is None
    assert out["n2"]["account_age_days"] is None


def test_copies_count_each_other(spark):
    ts = T(2020, 5, 5, 5, 5, 5)
    rows = [("x", 9, ts, 1.0, "X", "c"), ("x", 9, ts, 1.0, "X", "c"), ("y", 9, ts, 2.0, "X", "c")]
    staged = stage_transactions(raw_rows(spark, rows), keep=("ingested_at",))
    counts = feat.velocity_counts(staged).collect()
    assert len(counts) == 3
    assert {r["txns_last_24h"] for r in counts} == {2}


def test_hot_card_spanning_many_buckets(spark):
    """A card whose rows span many hour buckets gets the same counts as a
    brute-force count over all pairs."""
    base = T(2020, 3, 1)
    rows = [(f"t{i}", 7, base + dt.timedelta(minutes=37 * i), float(i % 13), "X", "c")
            for i in range(600)]
    staged = stage_transactions(raw_rows(spark, rows), keep=("ingested_at",))
    got = {r["transaction_id"]: (r["txns_last_24h"], r["txns_last_7d"])
           for r in feat.velocity_counts(staged).collect()}
    times = {tid: ts for tid, _, ts, *_ in rows}
    for tid, ts in times.items():
        n24 = sum(1 for o, t in times.items() if o != tid and ts - dt.timedelta(hours=24) <= t <= ts)
        n7 = sum(1 for o, t in times.items() if o != tid and ts - dt.timedelta(days=7) <= t <= ts)
        assert got[tid] == (n24, n7)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    staged = jobs.staged_rows(spark, sf001)
    a = feat.build_fraud_features(staged)
    b = feat.build_fraud_features(staged.repartition(3, "merchant_name").orderBy(F.rand(7)))
    # Sums may add in another order; compare doubles to 9 decimals.
    doubles = [f.name for f in a.schema.fields if f.dataType.simpleString() == "double"]
    a, b = (x.withColumns({c: F.round(c, 9) for c in doubles}) for x in (a, b))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_velocity_law(spark, sf001):
    v = jobs.velocity_counts(spark, sf001)
    assert v.where("txns_last_24h < 0 OR txns_last_24h > txns_last_7d").isEmpty()


FEATURE_QUERIES = [
    ("stage_transactions", feature_sql.STAGE_TRANSACTIONS_SQL),
    ("customer_profile", feature_sql.CUSTOMER_PROFILE_SQL),
    ("merchant_fraud_rate", feature_sql.MERCHANT_FRAUD_RATE_SQL),
    ("velocity_counts", feature_sql.VELOCITY_COUNTS_SQL),
    ("extended_velocity_horizons", feature_sql.EXTENDED_VELOCITY_HORIZONS_SQL),
    ("previous_transaction_context", feature_sql.PREVIOUS_TRANSACTION_CONTEXT_SQL),
    ("profile_deviations", feature_sql.PROFILE_DEVIATIONS_SQL),
    ("time_flags", feature_sql.TIME_FLAGS_SQL),
    ("distance_and_sequence_features", feature_sql.DISTANCE_AND_SEQUENCE_FEATURES_SQL),
    ("point_in_time_features", feature_sql.POINT_IN_TIME_FEATURES_SQL),
    ("build_fraud_features", feature_sql.BUILD_FRAUD_FEATURES_SQL),
    ("merchant_risk_ranking", feature_sql.MERCHANT_RISK_RANKING_SQL),
    ("acceleration_and_cross_features", feature_sql.ACCELERATION_AND_CROSS_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", FEATURE_QUERIES, ids=[n for n, _ in FEATURE_QUERIES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feature_jobs_match_sql_statement(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    result = getattr(jobs, name)(spark, data_dir)
    assert frames_match(result, duck(data_dir).sql(sql).df()) == []


def test_bucket_width_does_not_change_results(spark, odd):
    from cardsentry.operators.timeline import BUCKET_MINUTES_KEY

    staged = jobs.staged_rows(spark, odd)
    hourly = feat.build_fraud_features(staged).collect()
    spark.conf.set(BUCKET_MINUTES_KEY, "7")
    try:
        fine = feat.build_fraud_features(staged).collect()
        pit_fine = feat.point_in_time_features(staged, "2020-10-01 00:00:00").collect()
    finally:
        spark.conf.unset(BUCKET_MINUTES_KEY)
    pit_hourly = feat.point_in_time_features(staged, "2020-10-01 00:00:00").collect()
    key = lambda r: repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    assert sorted(map(key, hourly)) == sorted(map(key, fine))
    assert sorted(map(key, pit_hourly)) == sorted(map(key, pit_fine))


def test_point_in_time_profile_is_exact_and_ignores_the_future(spark):
    import statistics

    amounts = [10.0, 10.01, 10.05, 12.0, 5_000_000.0, 11.0]
    rows = [(str(i), 1, T(2020, 1, 1 + i), a, "X", "c") for i, a in enumerate(amounts)]

    def deviations(n):
        staged = stage_transactions(raw_rows(spark, rows[:n]), keep=("ingested_at",))
        return {r.transaction_id: r.pit_stddev_amount for r in feat.point_in_time_features(staged, "2020-10-01 00:00:00").collect()}

    whole = deviations(6)
    for i in range(2, 6):
        assert whole[str(i)] == pytest.approx(statistics.stdev(amounts[:i]), rel=1e-6)
    assert deviations(4) == {key: whole[key] for key in "0123"}
