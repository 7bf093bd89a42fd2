"""Raw payload archive, stored as UTF-8 JSON Lines and partitioned by fetch day.

Each write adds a versioned `landing` subpartition to the days it covers, and readers use each
day's latest committed version. Rewriting a day therefore replaces it atomically without deleting
earlier versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldwright import files
from fieldwright.functions.times import truncate_to_day
from fieldwright.tables import PAYLOADS, Table

ARCHIVE = Table(
    "payload_archive", PAYLOADS.key, {**PAYLOADS.columns, "fetch_day": "date"}
)

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def archive_payloads(payloads: DataFrame, folder: str) -> None:
    """Write payloads as a new version that fully replaces each `fetch_day` partition they cover."""
    spark = payloads.sparkSession
    version = len(files.list_names(spark, f"{folder}/_started")) + 1
    files.publish_text(spark, f"{folder}/_started/{version}", "")
    (
        PAYLOADS.conform(payloads)
        .withColumns(
            {"fetch_day": truncate_to_day("fetched_at"), "landing": lit(version)}
        )
        .hint("rebalance", "fetch_day")
        .write.partitionBy("fetch_day", "landing")
        .options(ignoreNullFields=False, **_JSON_OPTIONS)
        .json(folder, mode="append")
    )
    files.publish_text(spark, f"{folder}/_completed/{version}", "")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived payloads with their `fetch_day`, which supports partition pruning."""
    committed_versions = {
        f"landing={name}" for name in files.list_names(spark, f"{folder}/_completed")
    }
    paths = []
    for day_dir in files.list_names(spark, folder):
        if day_versions := committed_versions.intersection(
            files.list_names(spark, f"{folder}/{day_dir}")
        ):
            latest_version = max(
                day_versions, key=lambda name: int(name.removeprefix("landing="))
            )
            paths.append(f"{folder}/{day_dir}/{latest_version}")
    if not paths:
        return ARCHIVE.empty(spark)
    reader = spark.read.schema(f"{ARCHIVE.ddl}, landing int")
    df = reader.options(basePath=folder, mode="FAILFAST", **_JSON_OPTIONS).json(paths)
    return df.drop("landing")
