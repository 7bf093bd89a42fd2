"""Run streaming queries into a target folder, and replay stored history as a stream."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import partial
from threading import Event, Lock, Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fieldwright import files
from fieldwright.functions.columns import ColumnOrName, as_column
from fieldwright.functions.times import HOUR, format_duration
from fieldwright.operators.keyed import union_by_name
from fieldwright.scratch import materialize, scratch_path, scratch_scope
from fieldwright.session import run_concurrently
from fieldwright.settings import POLL_PERIOD
from fieldwright.sources.changes import Change, Target
from fieldwright.sources.store import Store
from fieldwright.tables import Table

Clock = Callable[[], datetime]

# Keep state on disk and checkpoint only its changelog. Eviction can wait for the next batch with data.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class BatchStopped(RuntimeError):
    """Raised when a batch cannot finish. Its partial `changes` are committed, and a restart retries it."""

    def __init__(self, reason: str, changes: Sequence[Change]) -> None:
        super().__init__(reason)
        self.changes = changes


@dataclass(frozen=True)
class StreamJob:
    """The input, target and checkpoint locations of a streaming job, and its run settings.

    The job triggers every `period` until stopped or, if `period` is None, stops once caught up.
    It deduplicates against streaming state within `horizon`, and against its tables after that.
    Every `compact_every` batches it compacts the tables it writes to, so later reads do not scan
    superseded rows; small files are merged regardless of this setting.
    """

    input_dir: str | None
    target_dir: str
    checkpoint_dir: str
    period: timedelta | None = POLL_PERIOD
    compact_every: int | None = None
    horizon: timedelta = HOUR
    turn: Lock = field(default_factory=Lock, repr=False, compare=False)

    def open_target(self, spark: SparkSession, writer: str = "") -> Store:
        return Store(spark, self.target_dir, self.input_dir, writer)

    def beside(self, name: str) -> StreamJob:
        """Return a job with its own checkpoint that shares this job's target and commit lock."""
        return replace(
            self, checkpoint_dir=f"{self.checkpoint_dir}/{name}", compact_every=None
        )

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[..., Sequence[Change]],
        paused: Event | None = None,
        is_paced: bool = False,
        compression: str | None = None,
        **extra_streams: DataFrame,
    ) -> StreamingQuery:
        """Commit `process_batch(batch, target, **extra_streams)` exactly once per micro-batch.

        The batch id is committed with the changes, so a batch that Spark retries after a failure
        is detected and skipped. Once `paused` is set, batches are discarded unread. Set `is_paced`
        if the source does its own rate limiting. `compression` is the codec of a batch's scratch copy.
        """
        spark = stream.sparkSession
        streams = {"rows": stream, **extra_streams}
        tables_to_compact: dict[Table, None] = {}

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            if paused is not None and paused.is_set():
                return
            with scratch_scope(spark):
                # Read even an already committed batch in full, because that advances the streaming state.
                combined_batch = materialize(batch, spark, compression)
                rows, *extra_batches = (
                    combined_batch.filter(f"stream = '{s}'").select(f"{s}.*")
                    for s in streams
                )
                with self.turn:
                    commit_once(
                        partial(
                            process_batch,
                            rows,
                            **dict(zip(extra_streams, extra_batches)),
                        ),
                        batch_id,
                    )

        def commit_once(
            build_changes: Callable[[Store], Sequence[Change]], batch_id: int
        ) -> None:
            query_id = json.loads(
                files.read_text(spark, f"{self.checkpoint_dir}/metadata")
            )["id"]
            target = self.open_target(spark, writer=query_id)
            if batch_id <= target.progress.get(query_id, -1):
                return
            try:
                changes = build_changes(target)
            except BatchStopped as exc:
                target.commit(exc.changes)
                raise
            target.commit(changes, {query_id: batch_id})
            tables_to_compact.update(dict.fromkeys(change.table for change in changes))
            if (
                self.compact_every
                and (batch_id + 1) % self.compact_every == 0
                and tables_to_compact
            ):
                target.rewrite(list(tables_to_compact))
                tables_to_compact.clear()

        tagged_streams = [
            s.selectExpr(f"'{n}' AS stream", f"struct(*) AS {n}")
            for n, s in streams.items()
        ]
        writer = (
            union_by_name(tagged_streams)
            .writeStream.outputMode("update")
            .foreachBatch(commit_batch)
        )
        if self.period is not None:
            writer = writer.trigger(processingTime=format_duration(self.period))
        elif not is_paced:
            writer = writer.trigger(availableNow=True)
        # The number of state partitions is fixed on the first run, so size it to the cluster.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with _temporary_conf_defaults(spark, _STATE_STORE_SETTINGS | shuffle_conf):
            query = writer.option("checkpointLocation", self.checkpoint_dir).start()
        if self.period is None and is_paced:
            # With `availableNow`, Spark would stop a Python source after its first batch.
            Thread(target=_stop_when_caught_up, args=[query], daemon=True).start()
        return query


@dataclass(frozen=True)
class QueryGroup:
    """The streaming queries of one job, controlled like a single `StreamingQuery`."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        """Wait for all queries. If one fails, the others catch up and stop before its error is raised."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        except StreamingQueryException:
            for query in self.queries:
                _stop_when_caught_up(query)
            raise

    def processAllAvailable(self) -> None:
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def redirect_changes(
    changes: Sequence[Change], external_target: Target | None
) -> Sequence[Change]:
    """Commit changes to `external_target`, if given, and return those left for the job's own target.

    The external target does not record the batch id, so the job must be idempotent on batch retries.
    """
    if external_target is None or not changes:
        return changes
    external_target.commit(changes)
    return []


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files under `folder` recursively, regardless of file age.

    `folder` may also be the path of a single file.
    """
    if files.exists(spark, folder) and not files.is_folder(spark, folder):
        # Spark cannot stream a single file path, so use a glob that matches only this file.
        folder = f"{folder[:-1]}[{folder[-1]}]"
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.schema(schema).parquet(folder)


@dataclass(frozen=True)
class ReplaySource:
    """Stored rows to replay in ascending order of an integer expression."""

    rows: DataFrame
    order: ColumnOrName


def replay(
    start_job: Callable[..., StreamingQuery | QueryGroup],
    input_dir: str,
    *sources: ReplaySource,
    batches: int = 3,
    spark: SparkSession | None = None,
) -> Store:
    """Replay `sources` through `start_job(*streams, job)` in several batches and return the target.

    The job stops after each batch and resumes from its checkpoint for the next. For a job that
    creates its own input stream, omit `sources` and pass `spark` instead.
    """
    spark = spark or sources[0].rows.sparkSession
    folder = scratch_path(spark, "replay")
    job = StreamJob(input_dir, f"{folder}/target", f"{folder}/checkpoint", period=None)
    sources_by_path = {
        f"{folder}/source-{i}": source for i, source in enumerate(sources)
    }
    run_concurrently(
        spark,
        [
            partial(_write_replay_batches, s, path, batches)
            for path, s in sources_by_path.items()
        ],
    )
    streams = [
        read_parquet_stream(spark, f"{path}/inbox", s.rows.schema)
        for path, s in sources_by_path.items()
    ]
    for batch_id in range(batches):
        for path in sources_by_path:
            if files.exists(spark, batch_path := f"{path}/slices/batch={batch_id}"):
                files.move(spark, batch_path, f"{path}/inbox/{batch_id}")
        start_job(*streams, job).awaitTermination()
    return job.open_target(spark)


def _stop_when_caught_up(query: StreamingQuery) -> None:
    """Process all available data, then stop the query. Failures surface in `awaitTermination`."""
    with suppress(StreamingQueryException):
        query.processAllAvailable()
    query.stop()


def _write_replay_batches(history: ReplaySource, folder: str, batches: int) -> None:
    order_col = as_column(history.order)
    low, high = (
        bound or 0
        for bound in history.rows.agg(F.min(order_col), F.max(order_col)).first()
    )
    boundaries = [
        min(low + (high - low) * i // batches, high - 1) for i in range(1, batches)
    ]
    batch_id = sum(
        ((order_col > boundary).cast("int") for boundary in boundaries), start=lit(0)
    )
    history.rows.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
        f"{folder}/slices"
    )
    files.make_folder(history.rows.sparkSession, f"{folder}/inbox")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
