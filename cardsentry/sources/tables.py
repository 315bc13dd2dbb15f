"""Table locations and the raw transaction schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 22 columns of the raw transactions table, in table order, with their
# Spark types.  Staging, CSV loading and column checks all use this list.
RAW_SCHEMA = T.StructType([
    T.StructField("trans_num", T.StringType()),
    T.StructField("trans_date_trans_time", T.TimestampNTZType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("city_pop", T.IntegerType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder (column pruning and filter
    pushdown are left to the optimizer)."""
    return spark.read.parquet(table_path(data_dir, name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def require_columns(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Ingest guard: raise ``ValueError`` naming the missing required columns
    (sorted).  Extra columns and empty frames pass; returns ``df``."""
    required = required or RAW_COLUMNS
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"transactions lack these columns: {', '.join(missing)}")
    return df


def conform_raw(df: DataFrame) -> DataFrame:
    """The 22 raw columns in table order with their types, taken by name;
    extra columns are dropped and values that do not convert become NULL."""
    from pyspark.sql import functions as F

    require_columns(df)
    cols = []
    for field in RAW_SCHEMA.fields:
        source = F.col(field.name)
        if df.schema[field.name].dataType == field.dataType:
            cols.append(source.alias(field.name))
        elif isinstance(df.schema[field.name].dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)) \
                and isinstance(field.dataType, (T.TimestampNTZType, T.DateType)):
            cols.append(source.cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.try_to_timestamp(source.cast("string"), F.lit("yyyy-MM-dd HH:mm:ss"))
                        .cast("timestamp_ntz").alias(field.name))
        elif isinstance(field.dataType, T.DateType):
            cols.append(F.to_date(F.try_to_timestamp(source.cast("string"), F.lit("yyyy-MM-dd")))
                        .alias(field.name))
        else:
            cols.append(source.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
