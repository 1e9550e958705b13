"""Spark session settings for running the jobs.

On a cluster the session comes from the platform and only the SQL settings
below matter; locally ``local_session`` builds one with the same settings.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# SQL settings the jobs are planned with: adaptive execution re-plans joins
# and partition counts from runtime sizes and splits skewed partitions.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Where a local session without spark.checkpoint.dir remembers its own folder.
LOCAL_ROOT = "tidewater.local.root"


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` to an existing session."""
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in SQL_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, exactly as configured.

    All executors must share it.  The path is the same in every session with
    the same setting, so stream state below it survives a restart.  Only a
    local session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.conf.set(LOCAL_ROOT, root)
    return root.rstrip("/")


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under :func:`shared_root`, for stream state and table versions."""
    return "/".join([shared_root(spark), *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where lost executors do not matter."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
