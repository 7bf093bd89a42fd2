"""Fetch responses in bulk, from either the live form service or previously landed responses."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fieldwright.operators.forms import get_first_payloads
from fieldwright.operators.narrowing import KeyFilter, prune_by_keys
from fieldwright.session import register_pickle_by_value
from fieldwright.sources.service import (
    DETAIL,
    FAILURES_DDL,
    LOCATION,
    FormService,
    ServiceError,
)
from fieldwright.sources.store import Store
from fieldwright.tables import LOCATIONS, PAYLOADS


class ResponseSource(Protocol):
    """Takes a DataFrame of distinct keys and returns at most one row per key.

    Each row contains the key, a `found` flag, the `payload`, an `error` if retries were exhausted,
    and any failed attempts in `failures`.
    """

    def activity_details(self, guids: DataFrame) -> DataFrame:
        """Fetch the activity details for each `guid`."""

    def locations(self, location_guids: DataFrame) -> DataFrame:
        """Fetch the site details for each `location_guid`."""


@dataclass(frozen=True)
class RecordedResponses:
    """Serves each request from the first response landed for its key.

    Callers that later repartition the details by guid can set `partitions` to avoid a shuffle.
    """

    recording: Store
    partitions: int | None = None

    def activity_details(self, guids: DataFrame) -> DataFrame:
        payloads_df = KeyFilter(guids).sift(self.recording.read(PAYLOADS))
        if self.partitions:
            payloads_df = payloads_df.repartition(self.partitions, "guid")
        return _answer(guids, get_first_payloads(payloads_df))

    def locations(self, location_guids: DataFrame) -> DataFrame:
        return _answer(
            location_guids,
            prune_by_keys(self.recording.read(LOCATIONS), location_guids),
        )


@dataclass(frozen=True)
class LiveResponses:
    """Calls the service from the executors, with at most `connections` requests in flight."""

    service: FormService
    connections: int = 16

    def activity_details(self, guids: DataFrame) -> DataFrame:
        return self.request_each(guids, DETAIL)

    def locations(self, location_guids: DataFrame) -> DataFrame:
        return self.request_each(location_guids, LOCATION)

    def request_each(self, requests: DataFrame, endpoint: str) -> DataFrame:
        """Call `endpoint` once per row, using the first column as the key."""
        key = requests.columns[0]
        service = self.service
        prepare = self.prepare
        schema_ddl = f"{key} string, found boolean, payload string, error string, failures {FAILURES_DDL}"
        arrow_schema = to_arrow_schema(DataType.fromDDL(schema_ddl))

        def fetch_response(request: dict) -> dict:
            prepare(service, request)
            fetch = service.activity if endpoint == DETAIL else service.location
            try:
                result = {"payload": fetch(request[key])}
            except ServiceError as error:
                result = {"payload": None, "error": str(error)}
            result["found"] = result["payload"] is not None
            return result | {key: request[key], "failures": service.take_failures()}

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(map(fetch_response, batch.to_pylist())), arrow_schema
                )

        register_pickle_by_value()
        return requests.repartition(self.connections, key).mapInArrow(
            fetch_batches, schema_ddl
        )

    @staticmethod
    def prepare(service: FormService, request: Mapping) -> None:
        """Hook run in the task before each call, for subclasses whose requests have extra columns."""


def _answer(keys: DataFrame, responses: DataFrame) -> DataFrame:
    return responses.join(keys, keys.columns, "left_semi").selectExpr(
        *keys.columns,
        "true AS found",
        "payload",
        "string(NULL) AS error",
        f"CAST(array() AS {FAILURES_DDL}) AS failures",
    )
