"""Loading delivered CSV files into the raw transactions table, and the
inspection sample."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.operators.datasets import dataset_profile
from cardsentry.session import configure, output_path
from cardsentry.sources import csv_files, sinks
from cardsentry.sources.tables import card_txns, conform_raw, read_table

log = logging.getLogger(__name__)

RAW_TABLE = "transactions_raw"


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return csv_files.required_columns_report(read_table(spark, data_dir, "txn_files"))


def load_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files into a new version of the typed raw table.

    Files missing required columns are rejected and reported (written, and
    logged with the missing names sorted); the row count written is logged; a
    100-row sample of the loaded table is written as one CSV file.  A rerun
    after a stop publishes the same table again.
    """
    configure(spark)
    return load_lines(spark, read_table(spark, data_dir, "txn_files"))


def load_delivered_files(spark: SparkSession, files_path: str) -> DataFrame:
    """As ``load_transactions_csv``, for CSV files in storage (a folder or
    glob of delivered files)."""
    configure(spark)
    return load_lines(spark, csv_files.read_delivered_files(spark, files_path))


def load_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """The first load: one CSV file of any size becomes the raw transactions table.

    The header is checked first, so a file that lacks required columns raises
    ``ValueError`` and leaves the present table as it is.  Many tasks read the file, each a
    stretch of whole lines.  The rows, frauds and fraud rate loaded are logged.
    """
    configure(spark)
    lines = csv_files.read_delivered_files(spark, path)
    first = csv_files.header_lines(lines)
    missing = sorted({name for row in csv_files.required_columns_report(first).collect() for name in row.missing})
    if missing:
        raise ValueError(f"{path} lacks these columns: {', '.join(missing)}")
    table = spark.read.parquet(sinks.publish(csv_files.parse_transactions(lines, first), output_path(spark, RAW_TABLE)))
    found = dataset_profile(table, RAW_TABLE, ts="trans_date_trans_time").first()
    log.info("loaded %d rows with %d frauds (rate %s) from %s", found.n_rows, found.n_frauds, found.fraud_rate, path)
    return table


def load_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Load (file_name, line_no, line) rows into the raw table."""
    report_path = sinks.publish(csv_files.required_columns_report(lines),
                                output_path(spark, "csv_file_checks"))
    rejected = spark.read.parquet(report_path).where(~F.col("passed"))
    n_rejected = rejected.count()
    if n_rejected:
        log.warning("%d delivered files rejected for missing columns; full list in %s",
                    n_rejected, report_path)
        for row in rejected.orderBy("file_name").limit(20).collect():
            log.warning("rejected %s: missing %s", row["file_name"], ", ".join(row["missing"]))
    path = sinks.publish(csv_files.parse_transactions(lines), output_path(spark, RAW_TABLE))
    table = spark.read.parquet(path)
    log.info("loaded %d rows into %s", sinks.written_rows(spark, path), path)
    sinks.write_single_csv(sample_rows(table), output_path(spark, f"{RAW_TABLE}_sample_csv"))
    return table


def load_full_refresh(spark: SparkSession, df: DataFrame, name: str = RAW_TABLE) -> tuple[str, int]:
    """Conform ``df`` to the raw schema and publish it as the new version of
    the raw table; returns the version folder and the rows written."""
    version = sinks.publish(conform_raw(df), output_path(spark, name))
    return version, sinks.written_rows(spark, version)


def sample_rows(df: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` rows: rows ranked by a seeded
    hash of all their values (ties broken by the values), first ``n`` kept.
    A top-k per task, then one merge: no full sort."""
    cols = [F.col(c) for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    return df.orderBy(key, *cols).limit(n)


def sample_transactions(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Sample raw transaction rows and write them as one headered CSV."""
    configure(spark)
    sample = sample_rows(card_txns(spark, data_dir), n, seed)
    table = spark.read.parquet(sinks.publish(sample, output_path(spark, "card_txns_sample")))
    sinks.write_single_csv(table, output_path(spark, "card_txns_sample_csv"))
    return table
