"""Temporal splits, feature sets and data-set profiles."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.session import cut_lineage

# Predictors of the four nested feature sets, in model input order.
BASELINE_PREDICTORS = ["transaction_amount", "customer_avg_amount", "amount_z_score",
                       "hour_of_day", "merchant_category"]
VELOCITY_PREDICTORS = ["txns_last_24h", "txns_last_7d", "minutes_since_last_txn"]
CUSTOMER_TIME_PREDICTORS = ["is_weekend", "is_late_night", "customer_age", "account_age_days"]
FULL_PREDICTORS = ["is_different_city", "is_new_max_amount", "merchant_fraud_rate"]

FEATURE_SETS = {
    "baseline": BASELINE_PREDICTORS,
    "with_velocity": BASELINE_PREDICTORS + VELOCITY_PREDICTORS,
    "with_customer_time": BASELINE_PREDICTORS + VELOCITY_PREDICTORS + CUSTOMER_TIME_PREDICTORS,
    "full_features": (BASELINE_PREDICTORS + VELOCITY_PREDICTORS + CUSTOMER_TIME_PREDICTORS
                      + FULL_PREDICTORS),
}
# Feature-set name -> (model name, feature count as the experiment log
# records it: the first three counts include the label).
EXPERIMENTS = {
    "baseline": ("FRAUD_MODEL_BASELINE", 6),
    "with_velocity": ("FRAUD_MODEL_EXP2", 9),
    "with_customer_time": ("FRAUD_MODEL_EXP3", 13),
    "full_features": ("FRAUD_MODEL", 15),
}


class EmptySplit(ValueError):
    """A split selected no rows."""


def _ts_cutoff(cutoff: str):
    return F.lit(cutoff).cast("timestamp_ntz")


def training_split(features: DataFrame, cutoff: str) -> DataFrame:
    return features.where((F.col("transaction_timestamp") < _ts_cutoff(cutoff))
                          & F.col("is_fraud").isNotNull())


def scoring_split(features: DataFrame, cutoff: str) -> DataFrame:
    cols = [c for c in features.columns if c != "is_fraud"]
    return (features.where(F.col("transaction_timestamp") >= _ts_cutoff(cutoff))
            .select(*cols, F.col("is_fraud").alias("actual_fraud")))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise ``EmptySplit`` when ``df`` has no rows (a one-row probe)."""
    if df.isEmpty():
        raise EmptySplit(f"{what} selected no rows")
    return df


def feature_set_rows(train: DataFrame, feature_set: str = "full_features") -> DataFrame:
    return train.select("transaction_id", *FEATURE_SETS[feature_set], "is_fraud")


# Features made of floating-point sums, whose last digits depend on the order of the rows.
SUMMED_FEATURES = ["customer_avg_amount", "customer_stddev_amount", "amount_z_score"]


def rows_digest(rows: DataFrame, staged: DataFrame) -> str:
    """Digest of a set of feature rows that doesn't depend on their order.

    Repeated rows count.  Instead of the features that sum amounts up, the exact
    sums of the amounts of each card in ``rows`` enter, so that equal data always has an
    equal digest.  Rows and cards are hashed apart: only one row per card is exchanged.
    """
    amount = F.col("transaction_amount").cast("decimal(18,4)")
    sums = staged.groupBy("customer_id").agg(F.count(amount).alias("_n"), F.sum(amount).alias("_sum"), F.sum(amount * amount).alias("_squares"))
    cards = sums.join(rows.select("customer_id").distinct(), "customer_id", "left_semi")
    exact = [c for c in rows.columns if c not in SUMMED_FEATURES]

    def digest(frame: DataFrame, columns: list[str]) -> list:
        # A null is skipped by the hash, so each row's pattern of nulls enters too.
        hashed = [*columns, F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])]
        return list(frame.agg(F.count(F.lit(1)), *[F.sum(F.xxhash64(F.lit(seed), *hashed).cast("decimal(38,0)")) for seed in (1, 2)]).first())

    return ":".join(str(value) for value in digest(rows, exact) + digest(cards, cards.columns))


def _exact_deciles(rows: DataFrame, n_ranges: int = 1024) -> dict[str, list[float]]:
    """For each column the smallest values that at least 1, 2, ... 9 tenths of its non-NULL values don't exceed.

    Approximate quantiles cut each column into ranges.  Their counts tell which few
    ranges hold the deciles, and only the values in those are told apart.
    """
    shares = [i / n_ranges for i in range(1, n_ranges)]
    found = dict(zip(rows.columns, rows.approxQuantile(rows.columns, shares, 0.5 / n_ranges), strict=True))
    splits = [[-math.inf, *(sorted({e for e in found[c] if math.isfinite(e)}) or [0.0]), math.inf] for c in rows.columns]
    places = [f"_range_{c}" for c in rows.columns]
    placed = Bucketizer(splitsArray=splits, inputCols=rows.columns, outputCols=places, handleInvalid="keep").transform(rows)
    tall = placed.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(p).alias("range"), F.col(c).alias("value"))
                                            for c, p in zip(rows.columns, places, strict=True)]))).where("value IS NOT NULL")
    counts: dict[str, list] = {c: [] for c in rows.columns}
    for row in tall.groupBy("feature", "range").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[row.feature].append((row.range, row.n))
    wanted = []  # feature, range, how many of the range's smallest values the decile takes
    for feature, ranges in counts.items():
        size, before = sum(n for _, n in ranges), 0
        for place, n in sorted(ranges):
            wanted += [(feature, place, rank - before) for rank in (-(-k * size // 10) for k in range(1, 10)) if before < rank <= before + n]
            before += n
    targets = F.broadcast(rows.sparkSession.createDataFrame(wanted, "feature string, range double, rank long"))
    order = Window.partitionBy("feature", "range").orderBy("value")
    values = (tall.join(targets.select("feature", "range").distinct(), ["feature", "range"], "left_semi")
              .groupBy("feature", "range", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("upto", F.sum("n").over(order)))
    edges = values.join(targets, ["feature", "range"]).where("upto >= rank").groupBy("feature", "range", "rank").agg(F.min("value").alias("edge")).collect()
    return {c: sorted({row.edge for row in edges if row.feature == c}) for c in rows.columns}


def feature_drift(features: DataFrame, cutoff: str) -> DataFrame:
    """How far each predictor of the full set has moved between training and scoring rows.

    Numbers are binned at the exact deciles of the training rows, flags and categories
    by value, and NULL is a bin of its own.  ``drift`` is the population stability
    index over the bins.  Every pass reduces the rows to counts per feature and bin
    inside its tasks, so that the values themselves are hardly ever exchanged.
    """
    period = ((F.col("transaction_timestamp") < _ts_cutoff(cutoff)).cast("int"))
    types, predictors = dict(features.dtypes), FEATURE_SETS["full_features"]
    numbers = [f for f in predictors if types[f] not in ("string", "boolean")]
    rows = features.where((period == 0) | F.col("is_fraud").isNotNull()).select(
        period.alias("_old"), *[F.round(F.col(f).cast("double"), 6).alias(f) if f in numbers else F.col(f).cast("string").alias(f) for f in predictors])
    edges = _exact_deciles(rows.where("_old = 1").select(*numbers))
    below = lambda f: sum((F.when(F.col(f) > edge, 1).otherwise(0) for edge in edges[f]), F.lit(0))
    named = [F.struct(F.lit(f).alias("feature"), (F.when(F.col(f).isNotNull(), below(f).cast("string")) if f in numbers else F.col(f)).alias("bin"))
             for f in predictors]
    bins = cut_lineage(rows.select("_old", F.inline(F.array(*named))).groupBy("feature", "bin")
                       .agg(F.sum("_old").alias("base"), F.count_if(F.col("_old") == 0).alias("new")))
    totals = bins.groupBy("feature").agg(F.sum("base").alias("_base"), F.sum("new").alias("_new"))
    share = lambda part, total: F.try_divide(F.col(part).cast("double"), F.col(total))
    shares = bins.join(totals, "feature").select("feature", "bin", share("base", "_base").alias("b"), share("new", "_new").alias("n"))
    b, n = (F.when(F.col(c).isNotNull(), F.greatest(F.col(c), F.lit(0.0001))) for c in "bn")
    missing = lambda c: F.coalesce(F.max(F.when(F.col("bin").isNull(), F.col(c))), F.when(F.count(c) > 0, 0.0))
    return shares.groupBy("feature").agg(missing("b").alias("base_null_share"), missing("n").alias("new_null_share"),
                                         F.sum((n - b) * F.log(n / b)).alias("drift"))


def dataset_profile(df: DataFrame, name: str, label: str = "is_fraud",
                    ts: str = "transaction_timestamp") -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col(label) == 1).alias("n_frauds"),
                    F.min(ts).alias("earliest"), F.max(ts).alias("latest"))
    return counts.select(F.lit(name).alias("dataset"), "n_rows", "n_frauds",
                         F.try_divide(F.col("n_frauds").cast("double"),
                                      F.when(F.col("n_rows") > 0, F.col("n_rows"))).alias("fraud_rate"),
                         "earliest", "latest")


def class_distribution(train: DataFrame) -> DataFrame:
    """Count and percent share per label value; the total is a one-row
    aggregate joined to the per-label counts."""
    counts = train.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))  # one row
            .select("is_fraud", "n_rows", (F.col("n_rows") * 100.0 / F.col("_total")).alias("pct")))


def labelled_binary(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    return df.where(F.col(label).isin(0, 1))


# Model features compared between classes; flags enter as 1 or 0.
DISTRIBUTION_FEATURES = ["transaction_amount", "customer_avg_amount", "amount_z_score",
                         "hour_of_day", "txns_last_24h", "txns_last_7d",
                         "minutes_since_last_txn", "customer_age", "account_age_days",
                         "merchant_fraud_rate", "is_weekend", "is_late_night",
                         "is_different_city", "is_new_max_amount"]


def feature_distribution_by_label(features: DataFrame) -> DataFrame:
    """Per feature and label: rows, NULLs, mean, sample deviation, min, max.

    One aggregate pass per label over all features (no per-feature scan),
    then unpivoted to one row per feature and label.
    """
    aggs = []
    for f in DISTRIBUTION_FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.count_if(F.col(f).isNull()).alias(f"{f}__nulls"), F.avg(x).alias(f"{f}__mean"),
                 F.stddev_samp(x).alias(f"{f}__std"), F.min(x).alias(f"{f}__min"),
                 F.max(x).alias(f"{f}__max")]
    wide = features.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    per_feature = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__nulls").alias("null_count"),
                 F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__std").alias("stddev"),
                 F.col(f"{f}__min").alias("min_value"), F.col(f"{f}__max").alias("max_value"))
        for f in DISTRIBUTION_FEATURES]))
    return (wide.select("is_fraud", "n_rows", per_feature.alias("_f"))
            .select("_f.feature", "is_fraud", "n_rows", "_f.null_count", "_f.mean", "_f.stddev",
                    "_f.min_value", "_f.max_value"))
