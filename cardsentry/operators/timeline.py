"""Per-card ordered computations that do not put a whole card in one task.

A naive ``Window.partitionBy(card)`` sends every row of a card to one task; a
single card can hold a large share of all rows.  Here a card's timeline is cut
into fixed time buckets (one hour by default).  Row-level windows run per
(card, bucket), and a small per-(card, bucket) summary table, whose size is
bounded by the number of buckets the data spans, carries what earlier buckets
contribute (running counts and sums, the last row, the running maximum).

Cards are keyed by two plain columns, the card value with NULL mapped to 0 and
a NULL flag, so NULL cards form one card of their own and every join on the
card stays a plain equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.timefns import MICROS_PER_MINUTE, epoch_micros

# Session setting for the bucket width in minutes (default one hour).  A card
# holding an extreme share of rows is split finer with a smaller width; the
# per-card summary then has more rows (one per bucket of the data's span).
BUCKET_MINUTES_KEY = "spark.cardsentry.timeline.bucketMinutes"
DEFAULT_BUCKET_MINUTES = 60

CARD_KEY = "_ck"
CARD_NULL = "_cn"
BUCKET = "_bucket"
MICROS = "_us"


def bucket_width(spark) -> int:
    """Bucket width in microseconds from the session setting."""
    minutes = int(spark.conf.get(BUCKET_MINUTES_KEY, str(DEFAULT_BUCKET_MINUTES)))
    if minutes <= 0:
        raise ValueError(f"{BUCKET_MINUTES_KEY} must be positive")
    return minutes * MICROS_PER_MINUTE


def with_card_keys(df: DataFrame, card: str, ts: str,
                   bucket_micros: int | None = None) -> DataFrame:
    """Add the card key, NULL flag, epoch micros and time bucket columns."""
    bucket_micros = bucket_micros or bucket_width(df.sparkSession)
    us = epoch_micros(F.col(ts))
    return df.withColumns({
        CARD_KEY: F.coalesce(F.col(card), F.lit(0).cast(df.schema[card].dataType)),
        CARD_NULL: F.col(card).isNull(),
        MICROS: us,
        BUCKET: F.floor(us / F.lit(bucket_micros)),
    })


def _bucket_window() -> Window:
    return Window.partitionBy(CARD_KEY, CARD_NULL, BUCKET)


def _card_bucket_window() -> Window:
    return Window.partitionBy(CARD_KEY, CARD_NULL).orderBy(BUCKET)


def trailing_counts(keyed: DataFrame, horizons: dict[str, int],
                    bucket_micros: int | None = None) -> DataFrame:
    """For each distinct (card, instant) of ``keyed``, how many of the card's
    rows have a time in [instant - H, instant], minus one, for each horizon H
    (name -> microseconds).  Both ends are inclusive, so rows at the same
    instant count each other.

    count(t in [x - H, x]) = running(t <= x) - running(t < x - H).  Both
    running counts come from one sort of the card's rows together with one
    probe per row and horizon, ordered by the key 2*micros + (0 probe, 1 row):
    a probe at x sorts before rows at x, so the running sum at the probe
    counts rows strictly before x.  Running sums are per (card, bucket) plus
    the prefix of earlier buckets from the bucket summary.

    Returns columns _ck, _cn, _us and one bigint column per horizon.
    """
    bucket_micros = bucket_micros or bucket_width(keyed.sparkSession)
    rows = keyed.select(CARD_KEY, CARD_NULL, MICROS).where(F.col(MICROS).isNotNull())
    # One scan: each row becomes itself (kind 0) plus one probe per horizon.
    us, kind = F.col(MICROS), F.col("_kind")
    kinds = [F.struct((us * 2 + 1).alias("_key"), F.lit(0).alias("_kind"))]
    kinds += [F.struct(((us - F.lit(h_us)) * 2).alias("_key"), F.lit(i).alias("_kind")) for i, h_us in enumerate(horizons.values(), 1)]
    events = rows.select(CARD_KEY, CARD_NULL, F.inline(F.array(*kinds)))
    events = events.withColumn(BUCKET, F.floor(F.shiftright("_key", 1) / F.lit(bucket_micros)))
    is_row = F.when(kind == 0, 1)

    within = events.withColumn(
        "_within",
        F.count(is_row).over(_bucket_window().orderBy("_key")
                             .rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    prefix = (events.groupBy(CARD_KEY, CARD_NULL, BUCKET).agg(F.count(is_row).alias("_bn"))
              .withColumn("_prefix", F.coalesce(
                  F.sum("_bn").over(_card_bucket_window()
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .drop("_bn"))
    running = (within.join(prefix, [CARD_KEY, CARD_NULL, BUCKET], "inner")
               .withColumn("_cum", F.col("_prefix") + F.col("_within")))
    aggs = [F.max(F.when(kind == 0, F.col("_cum"))).alias("_le")]
    aggs += [F.max(F.when(kind == i, F.col("_cum"))).alias(f"_lt_{name}")
             for i, name in enumerate(horizons, 1)]
    # The instant that an event belongs to follows from its key and kind, so it isn't exchanged with it.
    instant = F.shiftright("_key", 1) + F.array(*[F.lit(h_us).cast("long") for h_us in (0, *horizons.values())])[kind]
    per_instant = (running.groupBy(CARD_KEY, CARD_NULL, instant.alias(MICROS))
                   .agg(*aggs))
    return per_instant.select(
        CARD_KEY, CARD_NULL, MICROS,
        *[(F.col("_le") - F.col(f"_lt_{name}") - 1).cast("bigint").alias(name)
          for name in horizons])


def previous_row_context(keyed: DataFrame, order: list[str], amount: str,
                         carry: dict[str, str] | None = None) -> DataFrame:
    """Add, for each row, values of the card's previous row in ``order``
    (column names, each ascending with NULL first, starting with the epoch
    micros) and the largest earlier amount.

    Adds ``_prev_us`` (micros of the previous row), ``_prev_max`` (largest
    non-NULL ``amount`` over all earlier rows) and ``_prev_<out>`` for each
    ``carry`` entry out -> column (that column's value on the previous row).
    The first row of a bucket takes the last row of the card's nearest
    earlier non-empty bucket from the bucket summary.
    """
    carry = carry or {}
    w = _bucket_window().orderBy(*order)
    first_in_bucket = F.lag(F.lit(1)).over(w).isNull()
    ordered = keyed.withColumns({
        "_first": first_in_bucket,
        "_prev_us_in": F.lag(MICROS).over(w),
        "_prev_max_in": F.max(amount).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        **{f"_prev_in_{out}": F.lag(col).over(w) for out, col in carry.items()},
    })
    # Struct comparison orders NULL fields first, like the window order.
    last_key = F.struct(*[F.col(c) for c in order])
    summary = (keyed.groupBy(CARD_KEY, CARD_NULL, BUCKET).agg(
        F.max(MICROS).alias("_last_us"),
        F.max(amount).alias("_max_amt"),
        *[F.max_by(F.col(col), last_key).alias(f"_last_{out}") for out, col in carry.items()]))
    wb = _card_bucket_window()
    summary = summary.select(
        CARD_KEY, CARD_NULL, BUCKET,
        F.lag("_last_us").over(wb).alias("_prev_bucket_us"),
        F.max("_max_amt").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_prior_max"),
        *[F.lag(f"_last_{out}").over(wb).alias(f"_prev_bucket_{out}") for out in carry])
    joined = ordered.join(summary, [CARD_KEY, CARD_NULL, BUCKET], "left")
    first = F.col("_first")
    out = joined.withColumns({
        "_prev_us": F.when(first, F.col("_prev_bucket_us")).otherwise(F.col("_prev_us_in")),
        "_prev_max": F.greatest(F.col("_prev_max_in"), F.col("_prior_max")),
        **{f"_prev_{o}": F.when(first, F.col(f"_prev_bucket_{o}"))
           .otherwise(F.col(f"_prev_in_{o}")) for o in carry},
    })
    drop = ["_first", "_prev_us_in", "_prev_max_in", "_prev_bucket_us", "_prior_max"]
    drop += [f"_prev_in_{o}" for o in carry] + [f"_prev_bucket_{o}" for o in carry]
    return out.drop(*drop)


def prior_mode(keyed: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the card's most frequent non-NULL ``value`` strictly before each
    row's instant (ties: the smallest value), or NULL.

    A value's running count only grows, so the most frequent value so far is the
    one with the largest running count seen so far: two running aggregates, each per
    bucket with what earlier buckets contribute.
    """
    w = Window.partitionBy(CARD_KEY, CARD_NULL, BUCKET, value).orderBy(MICROS).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(CARD_KEY, CARD_NULL, value).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = (keyed.where(F.col(value).isNotNull()).groupBy(CARD_KEY, CARD_NULL, BUCKET, value).agg(F.count(F.lit(1)).alias("_bn"))
              .select(CARD_KEY, CARD_NULL, BUCKET, value, F.sum("_bn").over(earlier).alias("_before")))
    counted = keyed.withColumn("_within", F.count(value).over(w)).join(before, [CARD_KEY, CARD_NULL, BUCKET, value], "left")
    reached = -(F.col("_within") + F.coalesce("_before", F.lit(0)))
    counted = counted.withColumn("_lead", F.when(F.col(value).isNotNull(), F.struct(reached.alias("n"), F.col(value).alias("value"))))

    summary = (counted.groupBy(CARD_KEY, CARD_NULL, BUCKET).agg(F.min("_lead").alias("_lead"))
               .select(CARD_KEY, CARD_NULL, BUCKET,
                       F.min("_lead").over(_card_bucket_window().rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier_lead")))
    within = F.min("_lead").over(_bucket_window().orderBy(MICROS).rangeBetween(Window.unboundedPreceding, -1))
    joined = counted.withColumn("_lead_in", within).join(summary, [CARD_KEY, CARD_NULL, BUCKET], "left")
    lead = F.least("_lead_in", "_earlier_lead")
    return joined.withColumn(name, lead["value"]).drop("_within", "_before", "_lead", "_lead_in", "_earlier_lead")


def prior_amount_moments(keyed: DataFrame, amount: str, shift: str) -> DataFrame:
    """Count, sum and sum of squares of the card's non-NULL amounts strictly
    before each row's instant (same-instant rows excluded).

    Sums are of ``amount - shift`` where ``shift`` is a per-card constant
    column (its first amount), which keeps the variance formula well conditioned.
    Adds ``_pn``, ``_ps``, ``_pss``.
    """
    centered = keyed.withColumn("_x", F.col(amount) - F.col(shift))
    w = (_bucket_window().orderBy(MICROS)
         .rangeBetween(Window.unboundedPreceding, -1))
    within = centered.withColumns({
        "_n_in": F.count("_x").over(w),
        "_s_in": F.sum("_x").over(w),
        "_ss_in": F.sum(F.col("_x") * F.col("_x")).over(w),
    })
    wb = _card_bucket_window().rowsBetween(Window.unboundedPreceding, -1)
    summary = (centered.groupBy(CARD_KEY, CARD_NULL, BUCKET).agg(
        F.count("_x").alias("_bn"), F.sum("_x").alias("_bs"),
        F.sum(F.col("_x") * F.col("_x")).alias("_bss"))
        .select(CARD_KEY, CARD_NULL, BUCKET,
                F.sum("_bn").over(wb).alias("_pbn"),
                F.sum("_bs").over(wb).alias("_pbs"),
                F.sum("_bss").over(wb).alias("_pbss")))
    joined = within.join(summary, [CARD_KEY, CARD_NULL, BUCKET], "left")
    return (joined.withColumns({
        "_pn": F.coalesce(F.col("_n_in"), F.lit(0)) + F.coalesce(F.col("_pbn"), F.lit(0)),
        "_ps": F.coalesce(F.col("_s_in"), F.lit(0.0)) + F.coalesce(F.col("_pbs"), F.lit(0.0)),
        "_pss": F.coalesce(F.col("_ss_in"), F.lit(0.0)) + F.coalesce(F.col("_pbss"), F.lit(0.0)),
    }).drop("_x", "_n_in", "_s_in", "_ss_in", "_pbn", "_pbs", "_pbss"))
