"""Replay recorded service traffic, including failed attempts, through the real pollers.

Only the transport is replaced, so logins, retries and the sources run as they do in production.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from math import inf
from operator import itemgetter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from fieldwright import files
from fieldwright.functions.times import MICROSECOND, truncate_to_day
from fieldwright.operators.keyed import union_by_name
from fieldwright.scratch import materialize, scratch_path
from fieldwright.sources.responses import LiveResponses, RecordedResponses
from fieldwright.sources.service import (
    DETAIL,
    LIST,
    LOGIN,
    RequestAttemptError,
    RequestPolicy,
    Page,
    ServiceClient,
)
from fieldwright.sources.store import Store
from fieldwright.tables import (
    LIST_RESPONSES,
    POLL_RESPONSES,
    RESPONSE_CODEC,
    SERVICE_FAULTS,
)

# Replays need no rate limit or retry limit, since every call eventually succeeds.
_UNTHROTTLED_POLICY = RequestPolicy(calls_per_second=inf, attempts=None, first_wait=0)


@dataclass
class ReplayTransport:
    """Replays one recorded call: raises each of the `faults` in turn, then returns the response."""

    faults: list[Mapping] = field(default_factory=list)
    pages: Sequence[Page] = ()

    def send(self, endpoint: str, fields: Mapping[str, str]) -> Sequence[Page]:
        for fault in self.faults:
            if fault["endpoint"] == endpoint:
                self.faults.remove(fault)
                raise RequestAttemptError(endpoint, fault["http_status"], fault["body"])
        return (
            [Page('{"AccessToken": "recorded"}')] if endpoint == LOGIN else self.pages
        )


@dataclass(kw_only=True)
class ReplayListClient(ServiceClient):
    """A client that serves list calls from a `folder` of recorded rows partitioned by day.

    A call returns the rows whose `time` equals the end of the requested range or, with `by_range`,
    falls within it. Each task makes its calls in time order, so only one day is cached at a time.
    """

    folder: str
    days: frozenset[date]
    by_range: bool
    _loaded: tuple[date | None, Sequence[dict]] = field(
        default=(None, ()), init=False, repr=False
    )

    def list_activities(self, start: datetime, end: datetime) -> Sequence[Page]:
        rows = (
            self._between(start, end)
            if self.by_range
            else self._between(end, end + MICROSECOND)
        )
        pages = [
            Page(
                row["body"], (row["time"], row["window_to"]) if self.by_range else None
            )
            for row in rows
            if row.get("endpoint") is None
        ]
        self.transport = ReplayTransport(
            [row for row in rows if row.get("endpoint")], pages
        )
        return super().list_activities(start, end)

    def _between(self, start: datetime, end: datetime) -> list[dict]:
        matching_rows = []
        for day_offset in range((end.date() - start.date()).days + 1):
            rows = self._rows_of(start.date() + timedelta(days=day_offset))
            low, high = (
                bisect_left(rows, time, key=itemgetter("time")) for time in (start, end)
            )
            matching_rows += rows[low:high]
        return matching_rows

    def _rows_of(self, day: date) -> Sequence[dict]:
        if day not in self.days:
            return ()
        if self._loaded[0] != day:
            rows = pq.read_table(
                f"{self.folder}/day={day}", partitioning=None
            ).to_pylist()
            self._loaded = day, sorted(rows, key=itemgetter("time", "id"))
        return self._loaded[1]


def build_poll_replay_client(
    recording: Store, policy: RequestPolicy = _UNTHROTTLED_POLICY
) -> ReplayListClient:
    """Build a client that replays `service_faults`, then `poll_responses`, for each sliding poll."""
    pages_df = recording.read(POLL_RESPONSES).withColumnRenamed("response_id", "id")
    faults_df = recording.read(SERVICE_FAULTS).filter(col("endpoint").isin(LOGIN, LIST))
    recorded_df = union_by_name(
        [pages_df, faults_df.withColumnRenamed("fault_id", "id")]
    )
    return _build_replay_client(
        recorded_df.withColumnRenamed("polled_at", "time"), policy, by_range=False
    )


def build_window_replay_client(recording: Store) -> ReplayListClient:
    """Build a client that replays the `list_responses` whose window starts in the requested range."""
    recorded_df = recording.read(LIST_RESPONSES).selectExpr(
        "window_from AS time", "response_id AS id", "window_to", "body"
    )
    return _build_replay_client(recorded_df, _UNTHROTTLED_POLICY, by_range=True)


def _build_replay_client(
    df: DataFrame, policy: RequestPolicy, by_range: bool
) -> ReplayListClient:
    folder = scratch_path(df.sparkSession, "recording")
    daily_df = df.dropna(subset="time").withColumn("day", truncate_to_day("time"))
    daily_df.write.parquet(folder, partitionBy="day", compression=RESPONSE_CODEC)
    names = files.list_names(df.sparkSession, folder)
    days = frozenset(
        date.fromisoformat(name[4:]) for name in names if name.startswith("day=")
    )
    return ReplayListClient(
        ReplayTransport(), "", "", policy, folder=folder, days=days, by_range=by_range
    )


@dataclass(frozen=True, kw_only=True)
class ReplayedResponses(LiveResponses):
    """Replays detail and site requests through a `ServiceClient`, joining each to its recording."""

    recording: Store

    def request_each(self, requests: DataFrame, endpoint: str) -> DataFrame:
        requests = materialize(requests)
        recorded = RecordedResponses(self.recording, self.connections)
        (key,) = requests.columns
        get_responses = (
            recorded.activity_details if endpoint == DETAIL else recorded.locations
        )
        sorted_faults = sort_array(collect_list(struct(*SERVICE_FAULTS.columns)))
        faults_df = self.recording.read(SERVICE_FAULTS).filter(
            col("endpoint") == endpoint
        )
        faults_df = faults_df.groupBy(col("subject").alias(key)).agg(
            sorted_faults.alias("faults")
        )
        # Join the payloads last so they stay in the partitions that make the calls, avoiding a shuffle.
        payloads_df = get_responses(requests).select(key, "payload").hint("merge")
        calls_df = requests.join(faults_df, key, "left").repartition(
            self.connections, key
        )
        return super().request_each(calls_df.join(payloads_df, key, "left"), endpoint)

    @staticmethod
    def prepare(service: ServiceClient, request: Mapping) -> None:
        service.transport = ReplayTransport(
            request["faults"] or [], [Page(request["payload"])]
        )
