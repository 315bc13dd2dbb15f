"""Session settings and the locations a job writes to.

Jobs never invent machine-local folders.  Tables written by the plans go under
``spark.cardsentry.output.dir`` when it is set, otherwise under the session's
``spark.sql.warehouse.dir``; multi-stage jobs cut lineage by writing a table
there and reading it back.  Streaming progress lives in the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.cardsentry.output.dir"

# Settings every job relies on: wall-clock timestamps in UTC and adaptive
# execution (runtime broadcast of small join sides, skew-join splitting and
# partition coalescing).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cardsentry") -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder under which plans write their tables."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cardsentry"


def output_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Raises when the session names none: a job must not pick a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write a frame to the cluster's shared checkpoint folder and continue from the copy."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)
