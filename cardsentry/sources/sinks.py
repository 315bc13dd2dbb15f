"""Writers: versioned tables, append-only logs and CSV extracts.

Nothing is ever deleted.  "Replacing" a table writes a new version folder
``<table>/v=<UTC time>_<id>`` and readers take the latest complete version
(one with Spark's success marker), so a rerun after a stop leaves the same
current table and a failed write is never seen.  Old versions are left for
the storage's retention policy.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def new_version(path: str, tag: str = "") -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    suffix = f"_{tag}" if tag else ""
    return f"{path}/v={stamp}_{uuid.uuid4().hex[:8]}{suffix}"


def publish(df: DataFrame, path: str, tag: str = "", partition_by: str | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``path``;
    ``tag`` (for example the source it was built from) becomes part of the
    version name, and each value of ``partition_by`` gets a folder of its own.
    Returns the version folder."""
    version = new_version(path, tag)
    df.write.mode("errorifexists").parquet(version, partitionBy=partition_by)
    return version


def subfolders(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory()]


def latest_version(spark: SparkSession, path: str, tag: str = "") -> str | None:
    """The newest complete version folder of a table (with ``tag``, if
    given), or None."""
    done = [c for c in subfolders(spark, path)
            if c.rsplit("/", 1)[-1].startswith("v=") and (not tag or c.endswith(f"_{tag}"))
            and path_exists(spark, c + "/_SUCCESS")]
    return max(done, key=lambda c: c.rsplit("/", 1)[-1]) if done else None


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Add the success marker to a version folder whose writer doesn't, such as a saved model's."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker).close()


def modified_millis(spark: SparkSession, path: str) -> int:
    """Last modification time of a file or folder (epoch milliseconds)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(hpath).getModificationTime())


def files_tag(spark: SparkSession, path: str) -> str:
    """Short digest of a table's files: their names, sizes and times."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    files = sorted((st.getPath().getName(), st.getLen(), st.getModificationTime()) for st in found)
    return hashlib.sha1(repr(files).encode()).hexdigest()[:12]


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of {path}")
    return spark.read.parquet(version)


def written_rows(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet table (answered from the file footers)."""
    return spark.read.parquet(path).count()


def append_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def seeded_log(spark: SparkSession, path: str, seed: DataFrame) -> DataFrame:
    """An append-only log at ``path``: the existing log shipped with the data
    (``seed``, copied as a complete version the first time) and all rows
    appended since."""
    start = latest_version(spark, f"{path}/seed") or publish(seed, f"{path}/seed")
    log = spark.read.parquet(start)
    return log.unionByName(spark.read.parquet(f"{path}/rows")) if table_exists(spark, f"{path}/rows") else log


def append_log(df: DataFrame, path: str) -> None:
    """Add rows to the log at ``path``."""
    append_parquet(df, f"{path}/rows")


def append_once(df: DataFrame, path: str, batch: str) -> None:
    """Add a batch of rows to the log at ``path`` unless it already has that batch.

    A batch counts once its folder is complete, so a writer that stopped midway
    writes it again and one that repeats itself adds nothing.
    """
    if latest_version(df.sparkSession, f"{path}/batches/{batch}") is None:
        publish(df, f"{path}/batches/{batch}")


def read_once_log(spark: SparkSession, path: str, seed: DataFrame) -> DataFrame:
    """The log at ``path``: the rows shipped with the data (``seed``) and each batch appended since."""
    versions = [latest_version(spark, batch) for batch in subfolders(spark, f"{path}/batches")]
    start = latest_version(spark, f"{path}/seed") or publish(seed, f"{path}/seed")
    return spark.read.parquet(start, *filter(None, versions))


def write_single_csv(df: DataFrame, path: str) -> str:
    """One headered CSV file in a new version folder (for small extracts
    such as samples); returns the folder."""
    version = new_version(path)
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(version)
    return version


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
