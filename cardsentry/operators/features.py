"""The per-transaction fraud feature table and its building blocks.

Every function takes staged rows (see ``staging.stage_transactions``, with
``ingested_at`` kept) and returns one row per staged row.  Card-ordered
features go through ``timeline`` so that no card is processed by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.functions import features as ff
from cardsentry.functions import timefns as tf
from cardsentry.operators import profiles, timeline
from cardsentry.operators.timeline import BUCKET, CARD_KEY, CARD_NULL, MICROS

FEATURE_COLUMNS = [
    "transaction_id", "customer_id", "transaction_timestamp", "transaction_amount",
    "merchant_name", "merchant_category", "transaction_city", "transaction_state",
    "transaction_lat", "transaction_long", "customer_dob", "is_fraud",
    "customer_avg_amount", "customer_stddev_amount", "customer_home_city",
    "first_transaction_date", "merchant_fraud_rate", "txns_last_24h", "txns_last_7d",
    "previous_transaction_timestamp", "previous_max_amount", "amount_z_score",
    "minutes_since_last_txn", "hour_of_day", "is_weekend", "customer_age",
    "is_different_city", "is_new_max_amount", "is_late_night", "account_age_days",
]

VELOCITY_HORIZONS = {"txns_last_24h": 24 * tf.MICROS_PER_HOUR,
                     "txns_last_7d": 7 * tf.MICROS_PER_DAY}
EXTENDED_HORIZONS = {"txns_last_6h": 6 * tf.MICROS_PER_HOUR,
                     "txns_last_48h": 48 * tf.MICROS_PER_HOUR,
                     "txns_last_30d": 30 * tf.MICROS_PER_DAY}



# Order of a card's rows for "previous row" features: time, id, amount, then
# arrival time, each ascending with NULL first.
HISTORY_ORDER = [MICROS, "transaction_id", "transaction_amount", "ingested_at"]
# Rows equal in that order but not in other columns are further ordered by
# the remaining staged columns, so results are repeatable.
HISTORY_TIE_BREAK = ("merchant_name", "merchant_category", "transaction_city", "transaction_state",
                     "transaction_lat", "transaction_long", "customer_dob", "is_fraud")

_PRIVATE = [CARD_KEY, CARD_NULL, MICROS, BUCKET]


def _keyed(staged: DataFrame, bucket_micros: int | None = None) -> DataFrame:
    return timeline.with_card_keys(staged, "customer_id", "transaction_timestamp", bucket_micros)


def _with_counts(keyed: DataFrame, horizons: dict[str, int]) -> DataFrame:
    counts = timeline.trailing_counts(keyed, horizons)
    return keyed.join(counts, [CARD_KEY, CARD_NULL, MICROS], "left")


def velocity_counts(staged: DataFrame, horizons: dict[str, int] | None = None) -> DataFrame:
    """Other rows of the same card within each trailing horizon, ends inclusive."""
    horizons = horizons or VELOCITY_HORIZONS
    out = _with_counts(_keyed(staged), horizons)
    return out.select("transaction_id", "customer_id", "transaction_timestamp", *horizons)


def _with_history(keyed: DataFrame, carry: dict[str, str] | None = None,
                  tie_break: tuple[str, ...] = HISTORY_TIE_BREAK) -> DataFrame:
    return timeline.previous_row_context(keyed, HISTORY_ORDER + list(tie_break),
                                         "transaction_amount", carry)


def _prev_ts() -> F.Column:
    return tf.from_epoch_micros(F.col("_prev_us"))


def previous_transaction_context(staged: DataFrame) -> DataFrame:
    """Previous row time, earlier maximum amount, minutes since the previous
    row and the new-maximum flag, per row."""
    hist = _with_history(_keyed(staged))
    prev_ts = _prev_ts()
    return hist.select(
        "transaction_id", "customer_id", "transaction_timestamp",
        prev_ts.alias("previous_transaction_timestamp"),
        F.col("_prev_max").alias("previous_max_amount"),
        tf.minutes_since_last_txn(prev_ts, F.col("transaction_timestamp"))
        .alias("minutes_since_last_txn"),
        ff.is_new_max_amount(F.col("transaction_amount"), F.col("_prev_max"))
        .alias("is_new_max_amount"))


def _with_profile(staged: DataFrame) -> DataFrame:
    return staged.join(profiles.customer_profile(staged), "customer_id", "left")


def profile_deviations(staged: DataFrame) -> DataFrame:
    p = _with_profile(staged)
    return p.select(
        "transaction_id", "customer_id",
        ff.amount_z_score(F.col("transaction_amount"), F.col("customer_avg_amount"),
                          F.col("customer_stddev_amount")).alias("amount_z_score"),
        ff.is_different_city(F.col("transaction_city"), F.col("customer_home_city"))
        .alias("is_different_city"))


def time_flags(staged: DataFrame) -> DataFrame:
    first = (staged.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.min("transaction_timestamp").alias("_first_ts")))
    ts = F.col("transaction_timestamp")
    return staged.join(first, "customer_id", "left").select(
        "transaction_id",
        tf.hour_of_day(ts).alias("hour_of_day"),
        tf.is_weekend(ts).alias("is_weekend"),
        tf.is_late_night(ts).alias("is_late_night"),
        tf.customer_age(F.col("customer_dob"), ts).alias("customer_age"),
        tf.account_age_days(F.col("_first_ts"), ts).alias("account_age_days"))


def build_fraud_features(staged: DataFrame, profile: DataFrame | None = None,
                         merchants: DataFrame | None = None, instants: DataFrame | None = None,
                         extra: tuple[F.Column, ...] = ()) -> DataFrame:
    """The 30-column feature table: whole-history card and merchant profiles,
    trailing velocity counts, previous-row history and calendar flags.

    One row per staged row; no self-join: velocity counts are keyed by
    (card, instant) and history columns come from bucketed windows.
    ``profile`` and ``merchants`` replace the profiles computed from
    ``staged`` (for example static lookups when scoring arriving rows).
    ``instants`` has further values per card and instant, from which, with the
    staged columns, ``extra`` makes columns that follow the 30.
    """
    keyed = _keyed(staged)
    hist = _with_history(keyed)
    # Card profiles go onto the narrow per-instant counts first, so the wide
    # rows are shuffled once to meet both.
    profile = profile if profile is not None else profiles.customer_profile(staged)
    card_values = (timeline.trailing_counts(keyed, VELOCITY_HORIZONS)
                   .join(profile.select(F.col("customer_id").alias(CARD_KEY),
                                        F.lit(False).alias(CARD_NULL), *profile.columns[1:]),
                         [CARD_KEY, CARD_NULL], "left"))
    if instants is not None:
        card_values = card_values.join(instants, [CARD_KEY, CARD_NULL, MICROS], "left")
    merchants = merchants if merchants is not None else profiles.merchant_fraud_rate(staged)
    full = (hist.join(card_values, [CARD_KEY, CARD_NULL, MICROS], "left")
            .join(merchants, "merchant_name", "left"))
    ts = F.col("transaction_timestamp")
    prev_ts = _prev_ts()
    amount = F.col("transaction_amount")
    return full.select(
        "transaction_id", "customer_id", "transaction_timestamp", "transaction_amount",
        "merchant_name", "merchant_category", "transaction_city", "transaction_state",
        "transaction_lat", "transaction_long", "customer_dob", "is_fraud",
        "customer_avg_amount", "customer_stddev_amount", "customer_home_city",
        "first_transaction_date", "merchant_fraud_rate",
        F.coalesce(F.col("txns_last_24h"), F.lit(0).cast("bigint")).alias("txns_last_24h"),
        F.coalesce(F.col("txns_last_7d"), F.lit(0).cast("bigint")).alias("txns_last_7d"),
        prev_ts.alias("previous_transaction_timestamp"),
        F.col("_prev_max").alias("previous_max_amount"),
        ff.amount_z_score(amount, F.col("customer_avg_amount"),
                          F.col("customer_stddev_amount")).alias("amount_z_score"),
        tf.minutes_since_last_txn(prev_ts, ts).alias("minutes_since_last_txn"),
        tf.hour_of_day(ts).alias("hour_of_day"),
        tf.is_weekend(ts).alias("is_weekend"),
        tf.customer_age(F.col("customer_dob"), ts).alias("customer_age"),
        ff.is_different_city(F.col("transaction_city"), F.col("customer_home_city"))
        .alias("is_different_city"),
        ff.is_new_max_amount(amount, F.col("_prev_max")).alias("is_new_max_amount"),
        tf.is_late_night(ts).alias("is_late_night"),
        tf.account_age_days(F.col("first_transaction_date"), ts).alias("account_age_days"),
        *extra,
    )


def extended_velocity_horizons(staged: DataFrame) -> DataFrame:
    return velocity_counts(staged, EXTENDED_HORIZONS)


def acceleration_and_cross_features(staged: DataFrame) -> DataFrame:
    """Whether the card's use speeds up (rows of the last 24 hours less those of
    the 24 hours before), and the amount on weekends (0 on other days)."""
    horizons = {"_day": 24 * tf.MICROS_PER_HOUR, "_two_days": 48 * tf.MICROS_PER_HOUR}
    amount = F.col("transaction_amount")
    return _with_counts(_keyed(staged), horizons).select(
        "transaction_id", "customer_id", "transaction_timestamp",
        (2 * F.col("_day") - F.col("_two_days")).alias("txns_acceleration"),
        F.when(tf.is_weekend(F.col("transaction_timestamp")) | amount.isNull(), amount).otherwise(0.0).alias("weekend_amount"))


def distance_and_sequence_features(staged: DataFrame) -> DataFrame:
    """Home-to-merchant distance and the category of the card's previous row.

    ``staged`` must keep the raw ``lat``, ``long``, ``merch_lat`` and
    ``merch_long`` columns.
    """
    hist = _with_history(_keyed(staged), carry={"category": "merchant_category"},
                         tie_break=HISTORY_TIE_BREAK + ("merch_lat", "merch_long"))
    return hist.select(
        "transaction_id", "customer_id",
        ff.haversine_km(F.col("lat"), F.col("long"), F.col("merch_lat"), F.col("merch_long"))
        .alias("distance_km"),
        F.col("_prev_category").alias("previous_category"))


def _with_prior_amounts(keyed: DataFrame) -> DataFrame:
    """Add ``_avg`` and ``_std``: mean and sample deviation of the card's amounts at strictly earlier instants."""
    # Sums are taken around the card's first amount: it is never later than the
    # row, and where all earlier amounts are equal the deviation is exactly 0.
    amount = F.col("transaction_amount")
    first = (keyed.where(amount.isNotNull()).groupBy(CARD_KEY, CARD_NULL)
             .agg(F.min(F.struct(MICROS, "transaction_amount")).alias("_first"))
             .select(CARD_KEY, CARD_NULL, F.col("_first.transaction_amount").alias("_shift")))
    # The join leaves a card's rows together; deal them out by bucket again.
    keyed = (keyed.join(first, [CARD_KEY, CARD_NULL], "left").withColumn("_shift", F.coalesce("_shift", F.lit(0.0)))
             .repartition(CARD_KEY, CARD_NULL, BUCKET))
    moments = timeline.prior_amount_moments(keyed, "transaction_amount", "_shift")
    n, s, ss = F.col("_pn"), F.col("_ps"), F.col("_pss")
    mean = F.when(n > 0, F.col("_shift") + s / n)
    var = F.when(n > 1, F.greatest(F.lit(0.0), (ss - s * s / n) / (n - 1)))
    return moments.withColumns({"_avg": mean, "_std": F.sqrt(var)}).drop("_shift", "_pn", "_ps", "_pss")


def point_in_time_features(staged: DataFrame, cutoff: str) -> DataFrame:
    """Leak-free profiles: card amount mean and deviation over strictly
    earlier instants, and merchant fraud rates from rows before ``cutoff``."""
    rates = profiles.merchant_fraud_rate_before(staged, cutoff)
    return _with_prior_amounts(_keyed(staged)).join(rates, "merchant_name", "left").select(
        "transaction_id", "customer_id", F.col("_avg").alias("pit_avg_amount"), F.col("_std").alias("pit_stddev_amount"),
        ff.amount_z_score(F.col("transaction_amount"), F.col("_avg"), F.col("_std")).alias("pit_amount_z_score"),
        "train_merchant_fraud_rate")


# Predictors that see later rows or the row's own label.
LEAKING = ["customer_avg_amount", "amount_z_score", "is_different_city", "merchant_fraud_rate"]


def with_leak_free_features(staged: DataFrame, cutoff: str) -> DataFrame:
    """The feature table with a ``leak_free_`` twin of each predictor in ``LEAKING``.

    The card's mean, deviation and home city come from its rows at strictly earlier
    instants, the merchant's fraud rate from the training rows of other transactions.
    As in the whole-history profiles, rows without a card have no card values.
    """
    # The card's values are the same for all its rows of one instant, so only narrow rows are put in order for them.
    keyed = _keyed(staged).select(*_PRIVATE, "transaction_amount", "transaction_city")
    instants = (timeline.prior_mode(_with_prior_amounts(keyed), "transaction_city", "_city").where(F.col(MICROS).isNotNull())
                .groupBy(*_PRIVATE).agg(*[F.max(name).alias(name) for name in ("_avg", "_std", "_city")]).drop(BUCKET))
    has_card = F.col("customer_id").isNotNull()
    mean, deviation, city = (F.when(has_card, F.col(name)) for name in ("_avg", "_std", "_city"))
    twins = (mean.alias("leak_free_customer_avg_amount"),
             ff.amount_z_score(F.col("transaction_amount"), mean, deviation).alias("leak_free_amount_z_score"),
             ff.is_different_city(F.col("transaction_city"), city).alias("leak_free_is_different_city"))
    rows = build_fraud_features(staged, instants=instants, extra=twins)
    return profiles.with_other_rows_fraud_rate(rows, staged, cutoff, "leak_free_merchant_fraud_rate")
