"""Staging of raw transactions and the per-transaction detail lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw column -> staged column, in staged order.
STAGED_NAMES = [
    ("trans_num", "transaction_id"),
    ("trans_date_trans_time", "transaction_timestamp"),
    ("cc_num", "customer_id"),
    ("merchant", "merchant_name"),
    ("category", "merchant_category"),
    ("amt", "transaction_amount"),
    ("gender", "customer_gender"),
    ("city", "transaction_city"),
    ("state", "transaction_state"),
    ("lat", "transaction_lat"),
    ("long", "transaction_long"),
    ("city_pop", "city_population"),
    ("job", "customer_job"),
    ("dob", "customer_dob"),
    ("is_fraud", "is_fraud"),
]
STAGED_COLUMNS = [staged for _, staged in STAGED_NAMES]


def stage_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a transaction id, with the 15 feature columns renamed.

    No deduplication and no value cleaning: NULLs, case, spaces, negative
    amounts and out-of-range labels pass unchanged.  ``keep`` names extra raw
    columns to carry along under their raw names (for example ``ingested_at``
    as an ordering tie-break).
    """
    cols = [F.col(src).alias(dst) for src, dst in STAGED_NAMES]
    cols += [F.col(c) for c in keep]
    return raw.where(F.col("trans_num").isNotNull()).select(*cols)


def latest_details(raw: DataFrame) -> DataFrame:
    """One row per trans_num with the card, time, amount and category of its
    most recent version: latest ``ingested_at``, then the largest amount (NULL lowest).

    A partial aggregate: each task reduces its rows per id before the shuffle.
    """
    pick = F.max_by(
        F.struct(F.col("cc_num").alias("customer_id"),
                 F.col("trans_date_trans_time").alias("transaction_timestamp"),
                 F.col("amt").alias("transaction_amount"),
                 F.col("category").alias("merchant_category")),
        F.struct(F.col("ingested_at"), F.col("amt")))
    return (raw.where(F.col("trans_num").isNotNull())
            .groupBy("trans_num").agg(pick.alias("_d"))
            .select("trans_num", "_d.customer_id", "_d.transaction_timestamp",
                    "_d.transaction_amount", "_d.merchant_category"))


def with_details(scores: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows with a ``trans_num`` joined to the latest version of their transaction.

    Only transactions that ``scores`` names are reduced to their latest version,
    so filter ``scores`` first.
    """
    wanted = raw.join(scores.select("trans_num"), "trans_num", "left_semi")
    return scores.join(latest_details(wanted), "trans_num", "left")
