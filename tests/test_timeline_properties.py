"""Property checks of the bucketed card timeline against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardsentry.operators import features as feat
from cardsentry.operators.staging import stage_transactions
from cardsentry.operators.timeline import BUCKET_MINUTES_KEY
from test_features import raw_rows

BASE = dt.datetime(2020, 1, 1)

row = st.tuples(st.sampled_from([1, 2, None]),              # card, NULL included
                st.integers(min_value=0, max_value=60 * 24 * 20),  # minute offset
                st.sampled_from([0, 0, 30]),                 # seconds, ties likely
                st.one_of(st.none(), st.integers(-5, 50)))  # amount, NULL and negative


def brute(rows):
    out = {}
    for i, (card, ts, amt) in enumerate(rows):
        same = [(j, t, a) for j, (c, t, a) in enumerate(rows) if c == card]
        n24 = sum(1 for j, t, _ in same if j != i and ts - dt.timedelta(hours=24) <= t <= ts)
        n7 = sum(1 for j, t, _ in same if j != i and ts - dt.timedelta(days=7) <= t <= ts)
        earlier = [a for j, t, a in same if (t, f"t{j:04d}", a if a is not None else -1e9) <
                   (ts, f"t{i:04d}", amt if amt is not None else -1e9) and a is not None]
        out[f"t{i:04d}"] = (n24, n7, max(earlier) if earlier else None)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_counts_and_running_max_match_brute_force(spark, data):
    rows = [(card, BASE + dt.timedelta(minutes=m, seconds=s), None if a is None else float(a))
            for card, m, s, a in data]
    raw = raw_rows(spark, [(f"t{i:04d}", c, ts, a, "X", "k") for i, (c, ts, a) in enumerate(rows)])
    spark.conf.set(BUCKET_MINUTES_KEY, "90")
    try:
        got = {r.transaction_id: (r.txns_last_24h, r.txns_last_7d, r.previous_max_amount)
               for r in feat.build_fraud_features(stage_transactions(raw, keep=("ingested_at",))).collect()}
    finally:
        spark.conf.unset(BUCKET_MINUTES_KEY)
    assert got == brute(rows)
