"""Delivered CSV transaction files, stored one text line per row.

Parsing runs JVM-side: every line is split by ``from_csv`` into positional
string fields, and values are taken by the column names of the line's own
file header, so files may order, omit or add columns.  Malformed values
become NULL; rows are never dropped for bad values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.session import cut_lineage
from cardsentry.sources.tables import RAW_COLUMNS, RAW_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

# Fields split on commas outside double quotes; a doubled quote inside quotes
# is one quote; empty fields are NULL; values are not trimmed.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def clean_line(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def header_width(lines: DataFrame) -> int:
    """Fields of the widest header at most (its commas plus one)."""
    commas = F.length("line") - F.length(F.translate("line", ",", ""))
    return (lines.where("line_no = 1").agg(F.max(commas)).first()[0] or 0) + 1


def parse_line(line: Column, width: int) -> Column:
    """The line parsed into a struct of ``width`` positional string fields."""
    return F.from_csv(line, ", ".join(f"f{i} string" for i in range(width)), _CSV_OPTIONS)


def line_fields(line: Column, width: int) -> Column:
    """Positional fields of a line as an array (NULL for empty).

    The lambda names the parsed line, so that it is parsed once and not anew for every field.
    """
    return F.transform(F.array(parse_line(line, width)), lambda parsed: F.array(*[parsed[f"f{i}"] for i in range(width)]))[0]


def headers(lines: DataFrame, width: int) -> DataFrame:
    """One row per file: its header names (line 1, position preserved)."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", line_fields(clean_line(F.col("line")), width).alias("header")))


def required_columns_report(lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per file: required names its header lacks and extra names it has
    (both sorted), and whether it passes (nothing missing).  Names compare
    exactly."""
    required = required or RAW_COLUMNS
    req = F.array(*[F.lit(c) for c in required])
    names = F.filter(F.col("header"), lambda x: x.isNotNull() & (x != ""))
    return headers(lines, header_width(lines)).select(
        "file_name",
        F.array_sort(F.array_except(req, names)).alias("missing"),
        F.array_sort(F.array_except(names, req)).alias("extra"),
    ).withColumn("passed", F.size("missing") == 0)


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        return F.try_to_timestamp(value, F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")
    if isinstance(dtype, T.DateType):
        return F.to_date(F.try_to_timestamp(value, F.lit(DATE_FORMAT)))
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def header_lines(lines: DataFrame) -> DataFrame:
    """Line 1 of every file, written once so that checking and parsing don't look for it in all lines again."""
    return cut_lineage(lines.where("line_no = 1"))


def parse_transactions(lines: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Typed 22-column raw rows from the data lines of files whose header
    has every required column.  Empty lines are skipped; repeated lines give
    repeated rows.  ``first`` has the files' ``header_lines`` if they were read before."""
    first = lines if first is None else first
    report = required_columns_report(first).where("passed").select("file_name")
    width = header_width(first)
    heads = headers(first, width).join(report, "file_name", "left_semi")
    data = (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", clean_line(F.col("line")).alias("_line"))
            .where(F.col("_line") != ""))
    # Each file's header gives the places of the required columns.  Parsed fields are
    # bound by a lambda, so that a line is parsed once for all its columns.
    places = heads.select("file_name", F.array(*[F.array_position("header", F.lit(c)).cast("int") for c in RAW_COLUMNS]).alias("_places"))
    take = lambda fields: F.transform("_places", lambda place: F.element_at(fields, place))
    values = (data.join(places, "file_name", "inner")
              .select(F.transform(F.array(line_fields(F.col("_line"), width)), take)[0].alias("_values")))
    return values.select(*[_typed(F.col("_values")[i], field.dataType).alias(field.name) for i, field in enumerate(RAW_SCHEMA.fields)])


def read_delivered_files(spark, path: str) -> DataFrame:
    """Delivered CSV files in storage as (file_name, line_no, line) rows, named by their whole path.

    Large files are read in splits by many tasks.  A line's number is its place in
    its split plus the line counts of the splits before, so that only one row per
    split is exchanged, never the lines.  The result feeds ``required_columns_report``
    and ``parse_transactions`` like the stored line table does.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_order"), F.col("value").alias("line"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_order").alias("_first"))
              .select("file_name", "_split", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return (lines.join(F.broadcast(splits), ["file_name", "_split"])
            .select("file_name", (F.col("_order") + F.col("_shift")).cast("int").alias("line_no"), "line"))
