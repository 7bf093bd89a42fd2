"""Spark data source for the service's activity list, with one row per raw page of each poll.

Each poll is identified by its time in epoch seconds, which is also its `response_id`. A failed poll
produces a single row with an `error`. The first row of every poll lists its failed attempts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import pairwise
from uuid import uuid4
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.datasource import Filter, InputPartition
from pyspark.sql.types import StructType

from fieldwright.functions.times import HOUR, MICROSECOND, SECOND
from fieldwright.session import register_pickle_by_value
from fieldwright.settings import LOOKBACK, POLL_PERIOD
from fieldwright.sources.service import FAILURES_DDL, FormService, Page, ServiceError
from fieldwright.tables import LIST_RESPONSES

_SCHEMA = f"{LIST_RESPONSES.ddl}, page int, error string, failures {FAILURES_DDL}"

# Offsets that convert a filter's timestamp to an inclusive lower or exclusive upper bound.
_LOWER_BOUND_OFFSETS = {
    datasource.GreaterThan: MICROSECOND,
    datasource.GreaterThanOrEqual: timedelta(),
    datasource.EqualTo: timedelta(),
}
_UPPER_BOUND_OFFSETS = {
    datasource.LessThan: timedelta(),
    datasource.LessThanOrEqual: MICROSECOND,
    datasource.EqualTo: MICROSECOND,
}

TimeWindow = tuple[datetime, datetime]


@dataclass(frozen=True)
class PollSchedule:
    """Schedules a poll at every multiple of `period` after `start`, until `end` or indefinitely.

    Each poll requests the preceding `lookback` window to pick up late-arriving activities. Times
    are wall-clock times in the service's `zone`. A stream processes a backlog in micro-batches of
    at most `polls_per_batch` polls, each split across up to `connections` tasks.
    """

    start: datetime
    end: datetime | None = None
    period: timedelta = POLL_PERIOD
    lookback: timedelta = LOOKBACK
    zone: str = "UTC"
    connections: int = 8
    polls_per_batch: int = 720

    def __post_init__(self) -> None:
        if self.period < SECOND or self.period % SECOND:
            raise ValueError("the poll period must be a whole number of seconds")
        if self.lookback < self.period:
            raise ValueError(
                "a lookback shorter than the poll period would skip activities"
            )
        if min(self.connections, self.polls_per_batch) < 1:
            raise ValueError("connections and polls_per_batch must be positive")

    def back_to_back(self) -> PollSchedule:
        """Return the same schedule with tumbling (contiguous, non-overlapping) windows."""
        return replace(self, lookback=self.period)

    def second_of(self, time: datetime) -> int:
        return int(time.replace(tzinfo=ZoneInfo(self.zone)).timestamp())

    def polls(self, after: int = 0, until: int | None = None) -> range:
        """Return the poll times in (`after`, `until`], in epoch seconds. `until` defaults to now."""
        step = self.period // SECOND
        until = int(datetime.now().timestamp()) if until is None else until
        if self.end is not None:
            until = min(until, self.second_of(self.end))
        return range(
            (max(after, self.second_of(self.start)) // step + 1) * step, until + 1, step
        )

    def window_at(self, poll_time: int) -> TimeWindow:
        """Return the time window that a poll requests, including any hour skipped by DST."""
        start, end = (
            datetime.fromtimestamp(poll_time - offset, ZoneInfo(self.zone)).replace(
                tzinfo=None
            )
            for offset in (self.lookback.total_seconds(), 0)
        )
        return min(start, end - self.lookback), end


def read_list_responses(
    spark: SparkSession, service: FormService, schedule: PollSchedule
) -> DataFrame:
    """Return a batch DataFrame of the responses to all scheduled polls that are due.

    Timestamp comparisons on `window_from` or `window_to` are pushed down, so the source makes only
    the matching requests. Tumbling windows are clipped to the bounds on `window_from`, so that
    exactly that range is requested. Every Spark action calls the service again. A query can apply
    only one set of filters to the result, so call this function once for each range it needs.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    responses_df = spark.read.format(
        _register_data_source(spark, service, schedule)
    ).load()
    # Always apply a filter: an unfiltered action would reuse the polls planned for the previous one.
    return responses_df.filter("response_id IS NOT NULL")


def stream_list_responses(
    spark: SparkSession, service: FormService, schedule: PollSchedule, after: int = 0
) -> DataFrame:
    """Return a streaming DataFrame of poll responses that skips no poll, however far it lags.

    Every run resumes `after` the given poll regardless of the checkpoint, because only the sink
    knows which polls landed successfully. `streaming.landing.start_service_polling` reads that
    position from the sink.
    """
    return spark.readStream.format(
        _register_data_source(spark, service, schedule, after)
    ).load()


class _ListStreamReader(datasource.DataSourceStreamReader):
    """Each offset holds its batch's full poll range, so a retried batch makes the same requests."""

    def __init__(
        self, service: FormService, schedule: PollSchedule, after: int
    ) -> None:
        self.service, self.schedule = service, schedule
        self._first = self._planned = {
            "run": uuid4().hex,
            "after": after,
            "until": after,
        }

    def initialOffset(self) -> dict:
        return self._first

    def latestOffset(self) -> dict:
        after = self._planned["until"]
        batch_polls = self.schedule.polls(after)[: self.schedule.polls_per_batch]
        return self._planned | (
            {"after": after, "until": batch_polls[-1]} if batch_polls else {}
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if end["run"] == self._planned["run"]:
            self._planned = end
        polls = self.schedule.polls(end["after"], end["until"])
        return _partition_polls(polls, self.schedule.connections)

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for poll_time in partition.value:
            rows, succeeded = _execute_poll(
                self.service, poll_time, self.schedule.window_at(poll_time)
            )
            yield from rows
            if not succeeded:
                # Stop early: later polls cannot land until this one succeeds.
                return


class _ListBatchReader(datasource.DataSourceReader):
    def __init__(self, service: FormService, schedule: PollSchedule) -> None:
        self.service, self.schedule = service, schedule
        self._lows = dict.fromkeys(["window_from", "window_to"], datetime.min)
        self._highs = dict.fromkeys(self._lows, datetime.max)

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        for predicate in filters:
            for bounds, offsets, tighten in [
                (self._lows, _LOWER_BOUND_OFFSETS, max),
                (self._highs, _UPPER_BOUND_OFFSETS, min),
            ]:
                if (
                    type(predicate) in offsets
                    and (column := predicate.attribute[0]) in bounds
                ):
                    bounds[column] = tighten(
                        bounds[column], predicate.value + offsets[type(predicate)]
                    )
        return filters

    def partitions(self) -> list[InputPartition]:
        """Prune the polls with a one-hour margin for DST shifts, then trim to the exact bounds."""
        schedule = self.schedule
        low = max(self._lows.values())
        high = min(self._highs.values())
        after = schedule.second_of(max(low, schedule.start) - HOUR)
        margin = schedule.lookback + HOUR
        until = None if high == datetime.max else schedule.second_of(high + margin)
        polls = schedule.polls(after, until)
        while polls and not self._window_at(polls[0]):
            polls = polls[1:]
        while polls and not self._window_at(polls[-1]):
            polls = polls[:-1]
        return _partition_polls(polls, schedule.connections)

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for poll_time in partition.value:
            if window := self._window_at(poll_time):
                yield from _execute_poll(self.service, poll_time, window)[0]

    def _window_at(self, poll_time: int) -> TimeWindow | None:
        """Apply the pushed filters to a poll's window. Return None if excluded or not yet due."""
        start, end = self.schedule.window_at(poll_time)
        if self.schedule.lookback == self.schedule.period:
            start = max(start, self._lows["window_from"])
            end = min(end, self._highs["window_from"])
        bounds = zip(self._lows.values(), (start, end), self._highs.values())
        matches_filters = start < end and all(
            low <= time < high for low, time, high in bounds
        )
        is_due = self.schedule.second_of(end) <= datetime.now().timestamp()
        return (start, end) if matches_filters and is_due else None


def _execute_poll(
    service: FormService, poll_time: int, window: TimeWindow
) -> tuple[list[tuple], bool]:
    """Run one poll and return its rows and whether it succeeded."""
    try:
        pages, error = service.list_activities(*window) or [Page("[]")], None
    except ServiceError as exc:
        pages, error = [Page(None)], str(exc)
    rows = [
        (
            poll_time,
            *(page.window or window),
            page.body,
            page_number,
            error,
            service.take_failures(),
        )
        for page_number, page in enumerate(pages)
    ]
    return rows, error is None


def _partition_polls(polls: range, connections: int) -> list[InputPartition]:
    num_partitions = max(min(connections, len(polls)), 1)
    boundaries = [len(polls) * i // num_partitions for i in range(num_partitions + 1)]
    return [InputPartition(polls[low:high]) for low, high in pairwise(boundaries)]


def _register_data_source(
    spark: SparkSession, service: FormService, schedule: PollSchedule, after: int = 0
) -> str:
    """Register a data source bound to one client, keeping credentials out of options and plans."""
    source_name = f"form_lists_{uuid4().hex}"

    class FormListDataSource(datasource.DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return _SCHEMA

        def reader(self, schema: StructType) -> _ListBatchReader:
            return _ListBatchReader(service, schedule)

        def streamReader(self, schema: StructType) -> _ListStreamReader:
            return _ListStreamReader(service, schedule, after)

    register_pickle_by_value()
    spark.dataSource.register(FormListDataSource)
    return source_name
