"""Leak-free features and feature drift against plain computations."""

import collections
import math
import statistics

import pytest

from cardsentry.operators import datasets as ds
from cardsentry.operators.features import LEAKING, with_leak_free_features
from cardsentry.plans.common import CUTOFF, staged_rows
from cardsentry.plans.features import feature_rows


@pytest.fixture(scope="module")
def staged(spark, odd):
    return staged_rows(spark, odd)


@pytest.fixture(scope="module")
def leak_free(spark, staged):
    return with_leak_free_features(staged, CUTOFF).toPandas()


def test_leak_free_features_match_earlier_rows(leak_free):
    rows = leak_free.astype(object).where(leak_free.notna(), None).to_dict("records")
    cards, merchants = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        cards[row["customer_id"]].append(row)
        if str(row["transaction_timestamp"]) < CUTOFF and row["is_fraud"] is not None:
            merchants[row["merchant_name"]].append(row)
    for row in rows:
        earlier = [r for r in cards[row["customer_id"]] if r["transaction_timestamp"] < row["transaction_timestamp"]] if row["customer_id"] is not None else []
        amounts = [r["transaction_amount"] for r in earlier if r["transaction_amount"] is not None]
        cities = collections.Counter(r["transaction_city"] for r in earlier if r["transaction_city"] is not None)
        home = min(cities, key=lambda city: (-cities[city], city), default=None)
        labels = [r["is_fraud"] for r in merchants[row["merchant_name"]] if r["transaction_id"] != row["transaction_id"]] if row["merchant_name"] is not None else []
        assert row["leak_free_customer_avg_amount"] == (pytest.approx(statistics.fmean(amounts)) if amounts else None)
        deviation = statistics.stdev(amounts) if len(amounts) > 1 else 0
        if row["transaction_amount"] is not None and deviation > 1e-9:
            assert row["leak_free_amount_z_score"] == pytest.approx((row["transaction_amount"] - statistics.fmean(amounts)) / deviation, rel=1e-6, abs=1e-6)
        assert row["leak_free_is_different_city"] == (home is not None and row["transaction_city"] is not None and row["transaction_city"] != home)
        assert row["leak_free_merchant_fraud_rate"] == (pytest.approx(statistics.fmean(labels)) if labels else None)


def test_later_rows_change_no_leak_free_training_value(spark, staged, leak_free):
    from pyspark.sql import functions as F

    late = F.col("transaction_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz")
    changed = staged.withColumns({"transaction_amount": F.when(late, 1e6).otherwise(F.col("transaction_amount")),
                                  "transaction_city": F.when(late, "elsewhere").otherwise(F.col("transaction_city")),
                                  "is_fraud": F.when(late, 1).otherwise(F.col("is_fraud"))})
    columns = ["transaction_id", *[f"leak_free_{name}" for name in LEAKING]]
    training = lambda frame: sorted(map(str, frame[frame.transaction_timestamp < CUTOFF][columns].round(6).itertuples(index=False)))
    assert training(with_leak_free_features(changed, CUTOFF).toPandas()) == training(leak_free)


def test_leak_free_features_write_no_copy_of_the_rows(staged, monkeypatch):
    monkeypatch.setattr(type(staged), "checkpoint", lambda *args, **kwargs: pytest.fail("the rows were written on the way"))
    assert "leak_free_merchant_fraud_rate" in with_leak_free_features(staged, CUTOFF).columns


def plain_drift(base, new):
    """Population stability over deciles of ``base`` for numbers, over values for the rest."""
    number = any(isinstance(v, (int, float)) and not isinstance(v, bool) for v in [*base, *new])
    known = sorted(round(v, 6) for v in base if v is not None) if number else []
    edges = sorted({next(v for i, v in enumerate(known, 1) if 10 * i >= k * len(known)) for k in range(1, 10)}) if known else []
    place = lambda v: None if v is None else sum(edge < round(v, 6) for edge in edges) if number else v
    b, n = (collections.Counter(map(place, values)) for values in (base, new))
    shares = [(max(b[key] / len(base), 1e-4), max(n[key] / len(new), 1e-4)) for key in {*b, *n}]
    return b[None] / len(base), n[None] / len(new), sum((y - x) * math.log(y / x) for x, y in shares)


def test_feature_drift_matches_plain_computation(spark, odd):
    features = feature_rows(spark, odd).persist()
    base = ds.training_split(features, CUTOFF).collect()
    new = ds.scoring_split(features, CUTOFF).collect()
    found = {row.feature: row[1:] for row in ds.feature_drift(features, CUTOFF).collect()}
    assert set(found) == set(ds.FEATURE_SETS["full_features"])
    for feature, values in found.items():
        assert values == pytest.approx(plain_drift([row[feature] for row in base], [row[feature] for row in new]), abs=1e-6), feature
    features.unpersist()


def test_rows_digest_ignores_order_only(staged):
    rows = staged.drop("ingested_at")
    digest = ds.rows_digest(rows, staged)
    assert ds.rows_digest(rows.repartition(7), staged.repartition(5)) == digest
    assert ds.rows_digest(rows.union(rows.limit(1)), staged) != digest
    assert ds.rows_digest(rows.replace(1, 0, "is_fraud"), staged) != digest


def test_deciles_are_exact_with_crowded_values(spark):
    # Made-up numbers: half of them equal, the others all different.
    values = [5.0] * 500 + [i / 7 for i in range(500)]
    rows = spark.createDataFrame([(v, None) for v in values] + [(None, None)], "x double, nothing double")
    values.sort()
    assert ds._exact_deciles(rows, n_ranges=16) == {"x": sorted({values[k * 100 - 1] for k in range(1, 10)}), "nothing": []}
