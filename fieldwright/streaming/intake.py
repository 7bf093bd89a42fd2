"""Stateful intake that avoids scanning the full guid and payload history in every micro-batch.

Nearly every guid in a batch is new, and confirming that against the tables would mean scanning all
of them. Instead, the job's first run bootstraps keyed state from the stored guids, and every guid
listed afterwards is added to that state. A guid missing from the state can only be in the tables
if another job has written it since, so only those rows are searched.

Input payloads are also read only once, as a stream. Payloads that arrive before they are needed
are buffered in the target, partitioned by guid.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.streaming import StreamingQuery

from fieldwright import files
from fieldwright.operators.keyed import semi_join, lookup, union_by_name
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.scratch import materialize
from fieldwright.session import shared_property
from fieldwright.sources.changes import Change, Target, append_rows
from fieldwright.sources.store import VersionMarker, Store
from fieldwright.streaming.dedup import batch_timestamp, is_repeat
from fieldwright.streaming.runner import StreamJob, read_parquet_stream
from fieldwright.tables import PAYLOADS, Table

EARLY_PAYLOADS = Table(
    "early_payloads", PAYLOADS.key, PAYLOADS.columns, looked_up_by=("guid",)
)


@dataclass
class IntakeBatch:
    """A micro-batch with its `rows`, the `seen` guids already in state, and its new `payloads`.

    `marks` holds each table's version marker from when the state was bootstrapped.
    """

    rows: DataFrame
    seen: DataFrame
    payloads: DataFrame
    target: Store
    elsewhere: Target | None
    marks: Mapping[str, VersionMarker]

    def __post_init__(self) -> None:
        self._seen_among = cache(
            lambda guid_filter: guid_filter.leading_to(
                semi_join(guid_filter.keys, self.seen.select("guid"))
            )
        )

    @shared_property
    def repeats(self) -> DataFrame:
        """The guids seen in an earlier batch, materialized so that their size is known."""
        return materialize(self.seen.filter("is_repeat").select("guid", "is_repeat"))

    @property
    def unrepeated(self) -> DataFrame:
        """The rows whose guid did not appear in an earlier batch."""
        return lookup(self.rows, self.repeats, ["guid"], "left_anti")

    def recorded(self, table: Table, column: str, guid_filter: KeyFilter) -> DataFrame:
        """Return a superset of the stored row versions whose `column` matches the given batch guids."""
        if self.elsewhere is not None or table.name not in self.marks:
            return (self.elsewhere or self.target).read_matching(
                table, column, guid_filter, True
            )
        known_df = self.target.read_matching(
            table, column, self._seen_among(guid_filter), True
        )
        return known_df.union(
            self.target.read_foreign(table, self.marks[table.name], column, guid_filter)
        )

    def payloads_of(self, guid_filter: KeyFilter) -> DataFrame:
        """Return a superset of the payloads for the given guids, possibly with duplicates."""
        if PAYLOADS.name not in self.marks:
            return self.target.read_matching(PAYLOADS, "guid", guid_filter)
        buffered_df = self.target.read_matching(EARLY_PAYLOADS, "guid", guid_filter)
        added_df = self.target.read_foreign(
            PAYLOADS, self.marks[PAYLOADS.name], "guid", guid_filter
        )
        return self.payloads.union(buffered_df).union(added_df)

    def keep_early_payloads(self, processed_df: DataFrame) -> list[Change]:
        """Buffer new payloads, unless their guid was stored at bootstrap or is in `processed_df`."""
        if self.payloads.isEmpty():
            return []
        excluded_df = (
            self.seen.filter("is_stored")
            .select("guid")
            .union(processed_df.select("guid"))
            .distinct()
        )
        return [
            append_rows(
                EARLY_PAYLOADS,
                lookup(self.payloads, excluded_df, ["guid"], "left_anti"),
            )
        ]


def start_intake(
    stream: DataFrame,
    job: StreamJob,
    guid_columns: Mapping[Table, str],
    build_changes: Callable[..., Sequence[Change]],
    external_target: Target | None = None,
    **side_streams: DataFrame,
) -> StreamingQuery:
    """Commit `build_changes(batch, **side_batches)` for each batch of a stream with a `guid` column.

    The state is bootstrapped from the `guid_columns` of the job's target. If the tables are in an
    `external_target` database, its indexes are used instead. A payload's file must arrive before
    its listing.
    """
    spark = stream.sparkSession
    metadata = _load_or_create_start_metadata(
        spark, job, {} if external_target else guid_columns
    )
    stored_guids_df = read_parquet_stream(
        spark, f"{job.checkpoint_dir}/{metadata['guids']}", "guid string"
    )
    guid_streams = [
        stream.select("guid", batch_timestamp()),
        stored_guids_df.withColumn("is_stored", lit(True)),
    ]
    state = union_by_name(guid_streams).groupBy("guid")
    state = state.agg(is_repeat(), bool_or("is_stored").alias("is_stored"))
    markers = metadata["marks"]
    if metadata["payloads"]:
        side_streams["payloads"] = read_parquet_stream(
            spark, metadata["payloads"], PAYLOADS.ddl
        )
        if files.is_folder(spark, metadata["payloads"]):
            # The stream picks up new files in a folder, whereas a single file can only be replaced.
            markers[PAYLOADS.name][-1] = None

    def process_batch(
        batch_df: DataFrame, target: Store, seen: DataFrame, **side_batches: DataFrame
    ) -> Sequence:
        payloads_df = side_batches.pop("payloads", PAYLOADS.empty(spark))
        return build_changes(
            IntakeBatch(batch_df, seen, payloads_df, target, external_target, markers),
            **side_batches,
        )

    return job.start(
        stream,
        process_batch,
        seen=state.filter("is_repeat OR is_stored"),
        **side_streams,
    )


def _load_or_create_start_metadata(
    spark: SparkSession, job: StreamJob, guid_columns: Mapping[Table, str]
) -> dict:
    """Load the job's bootstrap metadata, creating it in the checkpoint directory on the first run."""
    metadata_path = f"{job.checkpoint_dir}/first-start.json"
    if not files.exists(spark, metadata_path):
        target = job.open_target(spark)
        guids_folder = f"stored-guids-{uuid4().hex}"
        guids_df = target.read(PAYLOADS).select("guid").limit(0)
        for table, column in guid_columns.items():
            guids_df = guids_df.union(
                target.read_all_versions(table).select(column).dropna()
            )
        guids_df.write.parquet(f"{job.checkpoint_dir}/{guids_folder}")
        # Payloads ingested by a job are already partitioned by guid and do not need to be streamed.
        payloads_path = target.input_path(PAYLOADS)
        tracked_tables = [*guid_columns, PAYLOADS] if payloads_path else guid_columns
        markers = {table.name: target.mark(table) for table in tracked_tables}
        metadata = {"guids": guids_folder, "payloads": payloads_path, "marks": markers}
        files.publish_text(spark, metadata_path, json.dumps(metadata))
    return json.loads(files.read_text(spark, metadata_path))
