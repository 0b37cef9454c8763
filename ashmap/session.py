"""Session helpers: a configured SparkSession and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app_name: str = "ashmap",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_PRIVATE_DIRS: dict[str, str] = {}
_WRITTEN: set[str] = set()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written tables.

    Taken from ``spark.checkpoint.dir``, else from the directory set with
    ``SparkContext.setCheckpointDir``. Only a local session without either gets a private
    folder; on a cluster that is an error, because executors would each write to their own disk.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if configured:
        return configured
    if not (context.master == "local" or context.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = context.applicationId
    if key not in _PRIVATE_DIRS:
        _PRIVATE_DIRS[key] = tempfile.mkdtemp(prefix="ashmap-")
    return _PRIVATE_DIRS[key]


def sub_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the working folder."""
    return os.path.join(work_dir(spark), *parts)


def write_copy(spark: SparkSession, df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet under the working folder; return the written copy and its path.

    Used where a plan is read several times: it is computed once, stored on the shared file
    system, and its lineage is cut, so a lost executor re-reads files instead of recomputing
    upstream joins. ``drop_copy`` removes it once nothing reads it any more.
    """
    path = sub_dir(spark, "tables", uuid.uuid4().hex)
    df.write.mode("error").parquet(path)
    _WRITTEN.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``write_copy`` for results that stay readable until the session ends."""
    return write_copy(spark, df)[0]


def drop_copy(spark: SparkSession, path: str) -> None:
    """Remove a table that ``write_copy`` wrote in this process; any other path is refused."""
    if path not in _WRITTEN:
        raise ValueError(f"not written by this process: {path}")
    _WRITTEN.remove(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def drop_copies(spark: SparkSession) -> None:
    """Remove every table this process wrote with ``write_copy`` or ``materialize``.

    For the end of a job: DataFrames still built on those tables can't be read afterwards.
    """
    for path in sorted(_WRITTEN):
        drop_copy(spark, path)
