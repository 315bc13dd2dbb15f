"""Data-quality gate and declared column tests over staged transactions.

Each check is one aggregate pass (or one filter) over the staged rows;
counts are partial-aggregated per task before any shuffle.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns the project declares must be filled, in staged names.
NOT_NULL_COLUMNS = ["transaction_id", "customer_id", "transaction_amount",
                    "transaction_timestamp", "is_fraud"]
ACCEPTED_LABELS = (0, 1)


class QualityGateFailed(RuntimeError):
    """Raised by ``enforce_gate`` when the gate does not pass."""


def quality_gate(staged: DataFrame) -> DataFrame:
    """Rows, distinct ids, negative amounts and missing cards; passes when
    there are no negative amounts and no missing cards.  An empty input gives
    zero counts and passes."""
    counts = staged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("transaction_id").alias("unique_transactions"),
        F.count_if(F.col("transaction_amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"))
    return counts.withColumn("passed", (F.col("negative_amounts") == 0)
                             & (F.col("null_customers") == 0))


def quality_gate_approx(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The gate with a HyperLogLog++ estimate of distinct ids (relative
    standard deviation ``rsd``), clamped to [1, total_rows] when rows exist."""
    counts = staged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("transaction_id", rsd).alias("_approx"),
        F.count_if(F.col("transaction_amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"))
    approx = F.when(F.col("total_rows") == 0, F.lit(0).cast("bigint")).otherwise(
        F.least(F.greatest(F.col("_approx"), F.lit(1)), F.col("total_rows")))
    return counts.select(
        "total_rows", approx.cast("bigint").alias("approx_unique_transactions"),
        "negative_amounts", "null_customers",
        ((F.col("negative_amounts") == 0) & (F.col("null_customers") == 0)).alias("passed"))


def warn_of_repeats(gate_row) -> None:
    """Warn when transaction ids repeat, which doesn't fail the gate."""
    repeated = gate_row["total_rows"] - gate_row["unique_transactions"]
    if repeated:
        warnings.warn(f"{repeated} repeated transaction ids", stacklevel=2)


def enforce_gate(gate_row) -> None:
    """Stop the run when the gate failed."""
    if not gate_row["passed"]:
        raise QualityGateFailed(
            f"quality gate failed: {gate_row['negative_amounts']} negative amounts, "
            f"{gate_row['null_customers']} missing customers")


def duplicate_ids(staged: DataFrame, column: str = "transaction_id") -> DataFrame:
    return (staged.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))


def null_column_report(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count per column in one pass, unpivoted to one row per column."""
    columns = columns or NOT_NULL_COLUMNS
    wide = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = wide.unpivot([], columns, "column_name", "null_count")
    return long.withColumn("passed", F.col("null_count") == 0)


def invalid_labels(staged: DataFrame, column: str = "is_fraud",
                   accepted: tuple = ACCEPTED_LABELS) -> DataFrame:
    return (staged.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .select("transaction_id", column))


def negative_amounts(staged: DataFrame) -> DataFrame:
    return (staged.where(F.col("transaction_amount") < 0)
            .select("transaction_id", "customer_id", "transaction_amount"))


def data_tests(staged: DataFrame) -> DataFrame:
    """The declared column tests as one row per test with its failure count,
    all computed in one aggregate over the rows plus one over repeated ids."""
    dup = (duplicate_ids(staged).agg(F.count(F.lit(1)).alias("v"))
           .select(F.lit("transaction_id:unique").alias("test_name"), F.col("v").alias("failures")))
    tests = {f"{c}:not_null": F.col(c).isNull()
             for c in ["transaction_id", "customer_id", "transaction_amount",
                       "transaction_timestamp", "is_fraud"]}
    tests["is_fraud:accepted_values"] = (F.col("is_fraud").isNotNull()
                                         & ~F.col("is_fraud").isin(*ACCEPTED_LABELS))
    tests["transaction_amount:non_negative"] = F.col("transaction_amount") < 0
    wide = staged.agg(*[F.count_if(cond).alias(name) for name, cond in tests.items()])
    long = wide.unpivot([], list(tests), "test_name", "failures")
    return (dup.unionByName(long)
            .withColumn("failures", F.col("failures").cast("bigint"))
            .withColumn("passed", F.col("failures") == 0))
