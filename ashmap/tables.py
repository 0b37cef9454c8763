"""Reading the stored tables of a data folder: one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DETECTIONS = "fire_events"
INCIDENTS = "incident_reports"
FIRE_ARCHIVE = "fire_archive"
INCIDENT_CSV = "incident_csv"
SCORE_REQUESTS = "score_requests"
TILE_OBJECTS = "tile_objects"
MAP_REGIONS = "map_regions"
PLAYBACK_RUNS = "playback_runs"
SPEED_CHANGES = "speed_changes"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
