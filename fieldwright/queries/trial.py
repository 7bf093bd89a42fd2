"""Constants and helpers shared by the predefined queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from fieldwright.scratch import scratch_path
from fieldwright.sources.store import Store

# A fixed processing time makes runs reproducible.
PROCESSING_TIME = datetime(2019, 10, 1)
REPORTING_WEEK = (datetime(2019, 9, 5), datetime(2019, 9, 12))


def new_scratch_target_path(spark: SparkSession) -> str:
    return scratch_path(spark, "target")


def create_scratch_target(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch target that overlays the input directory."""
    return Store(spark, new_scratch_target_path(spark), base=data_dir)
