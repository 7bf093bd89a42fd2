"""Deduplicate a stream by guid, keeping the first row regardless of how late duplicates arrive.

Nearly all duplicates arrive within minutes. Keyed state detects those, and a watermark evicts old
entries. Any guid missing from the state, because it is new, evicted or behind the watermark, is
looked up in a table of previously emitted guids. The state is therefore only an optimization.

The state is a streaming aggregation. `dropDuplicatesWithinWatermark` would keep an arbitrary row,
drop rows behind the watermark, and send every duplicate of a hot guid to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, timestamp_seconds, window
from pyspark.sql.streaming import StreamingQuery

from fieldwright.functions.times import format_duration, to_epoch_seconds
from fieldwright.operators.keyed import first_per_key, anti_join
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.scratch import materialize
from fieldwright.sources.changes import Change, append_rows
from fieldwright.sources.store import Store
from fieldwright.streaming.runner import StreamJob
from fieldwright.tables import Table


def get_emitted_guids_table(output_table: Table) -> Table:
    """Return the table that tracks the guids emitted by the job that writes `output_table`."""
    return Table(
        f"{output_table.name}_guids", key=("guid",), columns={"guid": "string"}
    )


def dedup_stream(
    stream: DataFrame,
    job: StreamJob,
    emitted_table: Table,
    build_changes: Callable[..., Sequence[Change]] = lambda deduped_df, target: [],
    order: str = "seq",
    time: str = "polled_at",
    **side_streams: DataFrame,
) -> StreamingQuery:
    """Append each guid's first row by `order` to `emitted_table` exactly once.

    The changes that `build_changes` returns for those rows are committed with them. The state
    retains guids for one to two `job.horizon` intervals of `time`. Rows with a null guid are
    dropped. See `StreamJob.start` for how `build_changes` and `side_streams` are used.
    """
    horizon = format_duration(job.horizon)
    duplicate_guids_df = (
        stream.select(
            "guid",
            timestamp_seconds(to_epoch_seconds(time)).alias("time"),
            batch_timestamp(),
        )
        .withWatermark("time", horizon)
        .groupBy("guid", window("time", horizon))
        .agg(is_repeat())
        .filter("is_repeat")
        .select("guid")
    )

    def dedup_batch(
        batch_df: DataFrame,
        target: Store,
        repeats: DataFrame,
        **side_batches: DataFrame,
    ) -> list:
        deduped_df = first_per_key(
            batch_df.filter(col("guid").isNotNull()), ["guid"], order
        )
        deduped_df = materialize(anti_join(deduped_df, repeats))
        if target.holds(emitted_table):
            emitted_df = target.read_matching(
                emitted_table, "guid", KeyFilter(deduped_df.select("guid"))
            )
            deduped_df = materialize(anti_join(deduped_df, emitted_df.select("guid")))
        return [
            append_rows(emitted_table, deduped_df),
            *build_changes(deduped_df, target, **side_batches),
        ]

    return job.start(stream, dedup_batch, repeats=duplicate_guids_df, **side_streams)


def batch_timestamp() -> Column:
    """Return the micro-batch timestamp, which stays the same when the batch is replayed."""
    return current_timestamp().alias("batch")


def is_repeat() -> Column:
    """Aggregate `batch_timestamp` to flag keys that have appeared in more than one batch."""
    return (F.min("batch") != F.max("batch")).alias("is_repeat")
