"""Pipeline that turns raw documents into a sharded training mix.

Every stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Its
result is written to shared storage as Parquet and read back, so it survives executor loss.

All stages process texts of any length without truncation, preserve extra columns regardless of
name, and return empty output for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fieldwright import files
from fieldwright.llm.decontamination import drop_contaminated
from fieldwright.llm.mixing import assign_round_robin_weights, mix_sources, word_count
from fieldwright.llm.quality_rules import drop_low_quality, fit_line_model
from fieldwright.llm.queries import (
    MAX_BIT_DISTANCE,
    SHARDS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    NGRAM_SIZE,
    read_table,
)
from fieldwright.llm.sharding import assign_shards, write_shards
from fieldwright.llm.simhash import drop_near_duplicates
from fieldwright.scratch import scratch_path, scratch_scope
from fieldwright.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, fit_line_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates.

    Null ids sort last. Null and empty texts form one group, and exact duplicates are reduced to
    one row.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the `benchmark` table in `data_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), NGRAM_SIZE)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) to match the target source weights.

    Null is treated as a separate source. Null and empty texts are dropped, and duplicate rows are
    sampled the same number of times.
    """
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), word_count("text")
    )


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or replace the `shard` column. Rows with equal ids, including null, share a shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`.

    Each stage's output is committed atomically to `work_dir`, which defaults to a new directory
    under the shared checkpoint directory. Pass the `work_dir` of an interrupted run to resume it.

    The first stage drops null and empty texts, and the second removes duplicate rows. Nulls in
    other columns and any extra columns pass through. Empty input produces empty output.
    """
    work_dir = work_dir or scratch_path(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{work_dir}/{name}"
        if not files.exists(spark, output_path):
            temp_path = f"{work_dir}/draft-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(temp_path)
            files.move(spark, temp_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    parser.add_argument(
        "--work", help="where to keep each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    with scratch_scope(spark):
        write_shards(run(spark, args.input, args.work), args.output)


if __name__ == "__main__":
    main()
