"""Current transactions from a raw table with re-sent and corrected rows, and reports on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.operators.timeline import BUCKET, CARD_KEY, CARD_NULL, MICROS, with_card_keys


def merge_versions(raw: DataFrame) -> DataFrame:
    """One row per ``trans_num``, in the columns of ``raw``.

    Each column takes its latest non-NULL value by ``ingested_at``, and the
    largest of values that arrived at the same time.  So copies vanish, a
    correction wins, and a field missing from a later row erases nothing.  Rows
    without a ``trans_num`` are left out.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("ingested_at", F.col(c).alias("value"))))["value"].alias(c)
              for c in raw.columns if c not in ("trans_num", "ingested_at")]
    return (raw.where(F.col("trans_num").isNotNull()).groupBy("trans_num")
            .agg(*latest, F.max("ingested_at").alias("ingested_at")).select(raw.columns))


def reject_reason() -> Column:
    """Why a transaction can't be used, NULL when it can."""
    return (F.when(F.col("trans_num").isNull(), "missing transaction id")
            .when(F.col("cc_num").isNull(), "missing card")
            .when(F.col("amt") < 0, "negative amount"))


def category_sequence_rates(transactions: DataFrame) -> DataFrame:
    """Fraud rate of every three categories that follow each other on a card.

    Windows run per card and time bucket.  The first two rows of a bucket take
    what precedes them from the last two rows of the card's earlier buckets.
    """
    category = F.lower(F.trim(F.col("category")))
    rows = with_card_keys(transactions, "cc_num", "trans_date_trans_time").withColumn("_category", category)
    keys, order = [CARD_KEY, CARD_NULL, BUCKET], [MICROS, "trans_num"]
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    ends = (rows.withColumn("_place", F.row_number().over(newest_first)).where("_place <= 2").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.max(F.when(F.col("_place") == 1, F.col("_category"))).alias("_last"),
                 F.max(F.when(F.col("_place") == 2, F.col("_category"))).alias("_last_but_one")))
    buckets = Window.partitionBy(CARD_KEY, CARD_NULL).orderBy(BUCKET)
    earlier = ends.select(
        *keys, F.lag("_last").over(buckets).alias("_before"),
        F.when(F.lag("_n").over(buckets) == 2, F.lag("_last_but_one").over(buckets))
        .otherwise(F.lag("_last", 2).over(buckets)).alias("_before_that"))

    w = Window.partitionBy(*keys).orderBy(*order)
    placed = rows.select(*keys, "is_fraud", "_category", F.row_number().over(w).alias("_place"),
                         F.lag("_category").over(w).alias("_one_back"), F.lag("_category", 2).over(w).alias("_two_back"))
    place = F.col("_place")
    triples = placed.join(earlier, keys).select(
        F.when(place > 2, F.col("_two_back")).when(place == 2, F.col("_before")).otherwise(F.col("_before_that"))
        .alias("first_category"),
        F.when(place > 1, F.col("_one_back")).otherwise(F.col("_before")).alias("second_category"),
        F.col("_category").alias("third_category"), "is_fraud")
    names = ["first_category", "second_category", "third_category"]
    return (triples.dropna(subset=names).groupBy(*names)
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_if(F.col("is_fraud").isin(0, 1)).alias("labelled"),
                 F.count_if(F.col("is_fraud") == 1).alias("frauds"))
            .withColumn("fraud_rate", F.when(F.col("labelled") > 0, F.col("frauds") / F.col("labelled"))))


def dashboard_facts(transactions: DataFrame, flagged: DataFrame, alerted: DataFrame) -> DataFrame:
    """Counts and money per day, category and state, which add up over any slice.

    ``flagged`` and ``alerted`` hold the ``trans_num`` of transactions that the
    model flagged and of those alerted; repeats count once.
    """
    marked = (transactions.join(flagged.select("trans_num").distinct().withColumn("_flagged", F.lit(True)), "trans_num", "left")
              .join(alerted.select("trans_num").distinct().withColumn("_alerted", F.lit(True)), "trans_num", "left"))
    fraud, flag = F.col("is_fraud") == 1, F.col("_flagged")
    amount = F.coalesce(F.col("amt").cast("decimal(28,10)"), F.lit(0))
    return (marked.groupBy(F.to_date("trans_date_trans_time").alias("day"), F.lower(F.trim(F.col("category"))).alias("category"), "state")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum(amount).cast("double").alias("total_amount"),
                 F.count_if(fraud).alias("frauds"), F.sum(F.when(fraud, amount).otherwise(0)).cast("double").alias("fraud_amount"),
                 F.count_if(flag).alias("flagged"), F.count_if(flag & fraud).alias("caught"),
                 F.count_if(F.col("_alerted")).alias("alerted")))
