"""Whole-history entity profiles: per card and per merchant.

Both are single grouped aggregates with map-side partial aggregation, so a
card or merchant holding many rows is reduced inside each task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_profile(staged: DataFrame) -> DataFrame:
    """Per non-NULL card: mean and sample standard deviation of its amounts,
    its most frequent city (ties to the smallest by code-point order) and its
    first transaction time.  Every row counts, copies included."""
    return (staged.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.avg("transaction_amount").alias("customer_avg_amount"),
                 F.stddev_samp("transaction_amount").alias("customer_stddev_amount"),
                 F.mode("transaction_city", deterministic=True).alias("customer_home_city"),
                 F.min("transaction_timestamp").alias("first_transaction_date")))


def merchant_fraud_rate(staged: DataFrame) -> DataFrame:
    """Mean label per merchant name over its rows with a label.  Names
    compare exactly (case, spaces and Unicode form included)."""
    return (staged.where(F.col("merchant_name").isNotNull())
            .groupBy("merchant_name")
            .agg(F.avg("is_fraud").alias("merchant_fraud_rate")))


def merchant_fraud_rate_before(staged: DataFrame, cutoff: str) -> DataFrame:
    """Merchant fraud rate from rows strictly before ``cutoff`` only."""
    rows = staged.where(F.col("transaction_timestamp")
                        < F.lit(cutoff).cast("timestamp_ntz"))
    return merchant_fraud_rate(rows).withColumnRenamed(
        "merchant_fraud_rate", "train_merchant_fraud_rate")


def with_other_rows_fraud_rate(rows: DataFrame, staged: DataFrame, cutoff: str, name: str) -> DataFrame:
    """Add ``name`` to ``rows``: the mean label of the merchant's training rows in ``staged`` that have another transaction id.

    Most ids stand on one row, which knows its own label; only the others are looked up.
    """
    keys = ["merchant_name", "transaction_id"]
    label = F.when(F.col("transaction_timestamp") < F.lit(cutoff).cast("timestamp_ntz"), F.col("is_fraud"))
    named = staged.where(F.col("merchant_name").isNotNull()).select(*keys, label.alias("_label"))
    every = named.groupBy("merchant_name").agg(F.count("_label").alias("_all_n"), F.sum("_label").alias("_all_sum"))
    repeated = (named.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.count("_label").alias("_own_n"), F.coalesce(F.sum("_label"), F.lit(0)).alias("_own_sum"))
                .where(F.col("_rows") > 1).drop("_rows").repartition("transaction_id"))  # dealt out anew, so that the join knows how few they are
    others = F.col("_all_n") - F.coalesce("_own_n", label.isNotNull().cast("long"))
    rate = F.when(others > 0, (F.col("_all_sum") - F.coalesce("_own_sum", label, F.lit(0))) / others)
    return (rows.join(repeated, keys, "left").join(every, "merchant_name", "left")
            .withColumn(name, rate).select(*rows.columns, name))


def merchant_risk_ranking(staged: DataFrame, min_labelled: int = 30, top: int = 20) -> DataFrame:
    """The ``top`` merchants by fraud rate among those with at least
    ``min_labelled`` rows labelled 0 or 1 (ties: more frauds, then name),
    with their row, labelled and fraud counts.  One grouped aggregate, then a
    top-k over the merchant rows."""
    label = F.col("is_fraud")
    per_merchant = (staged.where(F.col("merchant_name").isNotNull())
                    .groupBy("merchant_name")
                    .agg(F.count(F.lit(1)).alias("n_rows"),
                         F.count_if(label.isin(0, 1)).alias("n_labelled"),
                         F.count_if(label == 1).alias("n_frauds")))
    ranked = (per_merchant.where(F.col("n_labelled") >= min_labelled)
              .withColumn("fraud_rate", F.col("n_frauds") / F.col("n_labelled"))
              .orderBy(F.col("fraud_rate").desc(), F.col("n_frauds").desc(), "merchant_name")
              .limit(top))
    return ranked.select("merchant_name", "n_rows", "n_labelled", "n_frauds", "fraud_rate")
