"""A stream's sink that keeps one current row per key and stays fast to read.

Every batch writes its rows to a folder of its own, so a batch that is repeated after a failure
replaces its own rows. Once many batches have gathered, the next batch first merges all earlier
ones into one folder. Readers use the newest finished merge and the batches after it: a merge
counts from the moment its success marker appears, and a crash before that leaves the old folders
in use. A batch only starts when the ones before are committed, so merged rows never change.

Merged folders are not removed here, since readers may still use them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_AFTER = 50


def _finished(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the finished folders in ``folder``, ascending."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", "_SUCCESS"))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName()) for f in found or ())


def _parts(spark: SparkSession, sink: str, before: int | None = None) -> tuple[int, list[str]]:
    """The folders that hold the rows of all batches (before number ``before``), and how many of them aren't merged."""
    wanted = lambda kind: [n for n in _finished(spark, os.path.join(sink, kind)) if before is None or n < before]
    merged = wanted("merged")[-1:]
    loose = [n for n in wanted("batches") if not merged or n > merged[0]]
    return len(loose), [os.path.join(sink, "merged", str(n)) for n in merged] + [os.path.join(sink, "batches", str(n)) for n in loose]


def _one_per_key(spark: SparkSession, paths: list[str], keys: list[str], least: Sequence[str]) -> DataFrame:
    rows = spark.read.parquet(*paths)
    values = F.struct(*least, *(c for c in rows.columns if c not in (*keys, *least)))
    return rows.groupBy(*keys).agg((F.min(values) if least else F.max_by(values, "batch_id")).alias("_kept")).select(*keys, "_kept.*")


def writer(sink: str, keys: list[str], least: Sequence[str] = (), merge_after: int = MERGE_AFTER) -> Callable[[DataFrame, int], None]:
    """For ``foreachBatch``: rows with unique ``keys`` that replace those of earlier batches.

    With ``least``, a row only replaces an earlier one that is greater in these columns.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        loose, paths = _parts(spark, sink, number)
        if loose >= merge_after:
            _one_per_key(spark, paths, keys, least).write.mode("overwrite").parquet(os.path.join(sink, "merged", str(number - 1)))
        batch.withColumn("batch_id", F.lit(number).cast("long")).write.mode("overwrite").parquet(os.path.join(sink, "batches", str(number)))

    return write


def current(spark: SparkSession, sink: str, keys: list[str], schema: str, least: Sequence[str] = ()) -> DataFrame:
    """The row that holds for every key, with the columns of ``schema``; empty if no batch has been written."""
    _, paths = _parts(spark, sink)
    return _one_per_key(spark, paths, keys, least).drop("batch_id") if paths else spark.createDataFrame([], schema)


def written(spark: SparkSession, sink: str, schema: str, before: int) -> DataFrame:
    """The rows of all batches before number ``before`` as they stand, for keys that never come again."""
    _, paths = _parts(spark, sink, before)
    return spark.read.parquet(*paths).drop("batch_id") if paths else spark.createDataFrame([], schema)
