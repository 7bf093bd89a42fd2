"""Test polling and fetching. The service, its URLs and the credentials are fake."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, isnotnull, size

from fieldwright.functions.times import in_range, timestamp_ntz_lit
from fieldwright.plans.fetching import (
    COST_CENTERS,
    fetch_unloaded_activities,
    refresh_cost_centers,
)
from fieldwright.plans.quarantine import (
    recheck_quarantine,
    refetch_quarantine,
    validate_feed,
)
from fieldwright.plans.staging import STAGING
from fieldwright.plans.sync import LEDGER
from fieldwright.sources.polling import (
    PollSchedule,
    stream_list_responses,
    read_list_responses,
)
from fieldwright.sources.recording import ReplayedResponses, build_poll_replay_client
from fieldwright.sources.responses import LiveResponses
from fieldwright.sources.service import RequestPolicy
from fieldwright.sources.store import Store
from fieldwright.streaming.landing import (
    FAILED_ATTEMPTS,
    POLLING_HALT,
    start_service_polling,
    skip_halted_poll,
    start_landing,
    start_live_staging,
    start_live_sync,
)
from fieldwright.streaming.runner import StreamJob, read_parquet_stream
from fieldwright.tables import (
    DOCUMENTS,
    FEED,
    ITEMS,
    LIST_RESPONSES,
    LOCATIONS,
    PAYLOADS,
    POLL_RESPONSES,
    SERVICE_FAULTS,
)
from tests.support.compare import values
from tests.support.service import ACTIVITIES, FakeService
from tests.support.world import (
    NOW,
    InputDataset,
    at,
    create_df,
    requisition,
    write_table,
)


@pytest.fixture
def service(tmp_path):
    return FakeService(str(tmp_path / "requests.log"))


@pytest.fixture
def job(tmp_path):
    """Return a stream job over an empty ERP with no service data in its input yet."""
    dataset = InputDataset()
    for table in (FEED, PAYLOADS, LOCATIONS, LIST_RESPONSES):
        del dataset.rows[table]
    input_dir = dataset.save(tmp_path / "erp")
    return StreamJob(
        input_dir, f"{tmp_path}/target", f"{tmp_path}/checkpoint", period=None
    )


def test_time_filter_pushdown_limits_list_calls(spark, service):
    responses_df = read_list_responses(spark, service, PollSchedule(at(-(10**6))))
    filtered_df = responses_df.filter(
        col("window_to").between(timestamp_ntz_lit(at(5)), timestamp_ntz_lit(at(6)))
    )
    expected = [(at(minute - 10), at(minute)) for minute in (5, 5.5, 6)]
    assert (
        values(filtered_df, "window_from", "window_to") == service.windows() == expected
    )


def test_pushed_filter_does_not_leak_into_next_action(spark, service):
    responses_df = read_list_responses(
        spark, service, PollSchedule(at(0), at(10), connections=1)
    )
    assert responses_df.filter(in_range("window_to", at(1), at(2))).count() == 2
    assert responses_df.count() == 20


def test_back_to_back_windows_are_clipped_to_filter_bounds(spark, service):
    responses_df = read_list_responses(
        spark, service, PollSchedule(at(-(10**6))).back_to_back()
    )
    responses_df.filter(in_range("window_from", at(0.25), at(1.25))).collect()
    assert service.windows() == [
        (at(0.25), at(0.5)),
        (at(0.5), at(1)),
        (at(1), at(1.25)),
    ]


def test_back_to_back_windows_have_no_gaps_or_overlaps(spark, service):
    schedule = PollSchedule(at(0), at(10.2), zone="Asia/Tokyo").back_to_back()
    responses_df = read_list_responses(spark, service, schedule)
    boundaries = [at(half_minutes / 2) for half_minutes in range(21)]
    assert values(responses_df, "window_from", "window_to") == list(
        zip(boundaries, boundaries[1:])
    )


def test_poll_lookback_spans_dst_gap():
    after_dst_start = datetime(2019, 4, 7, 3, 2)
    schedule = PollSchedule(after_dst_start, zone="America/Mexico_City")
    window = schedule.window_at(schedule.second_of(after_dst_start))
    assert window == (datetime(2019, 4, 7, 1, 52), after_dst_start)


def test_rejects_schedule_with_gaps_between_windows():
    with pytest.raises(ValueError, match="skip"):
        PollSchedule(at(0), period=timedelta(minutes=11))


@pytest.mark.parametrize("broken, minute", [(("down", at(7)), 7), ("req", 6)])
def test_polling_never_advances_past_failed_call(
    spark, service, job, tmp_path, broken, minute
):
    def poll_until(end_minute):
        schedule = PollSchedule(at(0), at(end_minute), connections=2)
        start_service_polling(spark, service, schedule, job).awaitTermination()

    poll_until(5)
    service.broken = (broken,)
    with pytest.raises(StreamingQueryException, match="call failed"):
        poll_until(20)
    polls_before_failure = [
        at(half_minutes / 2) for half_minutes in range(1, 2 * minute)
    ]
    assert (
        values(job.open_target(spark).read(LIST_RESPONSES), "window_to")
        == polls_before_failure
    )
    assert sorted(path.name for path in tmp_path.glob("checkpoint/commits/[0-9]*")) == [
        "0"
    ]

    service.broken = ()
    poll_until(20)
    target = job.open_target(spark)
    assert target.read(LIST_RESPONSES).count() == 40
    assert values(target.read(FEED), "guid") == ["req"] * 21 + ["use"] * 21
    assert values(target.read(PAYLOADS), "guid") == ["req", "use"]
    assert values(target.read(LOCATIONS), "location_guid") == ["site"]
    assert [key for key in service.requests() if key != "req"] == ["site", "use"]
    assert target.read(POLLING_HALT).isEmpty()


def test_batched_backlog_halts_at_malformed_response_and_resumes(spark, service, job):
    full_day_schedule = PollSchedule(
        at(0), at(1440), connections=2, polls_per_batch=1000
    )
    service.broken = (at(600),)
    start_service_polling(spark, service, full_day_schedule, job).awaitTermination()
    target = job.open_target(spark)
    assert target.version == 2 and target.read(LIST_RESPONSES).count() == 1199
    assert values(target.read(POLLING_HALT), "window_to") == [at(600)] * 2
    assert len(service.windows()) == 2000

    service.broken = ()
    start_service_polling(spark, service, full_day_schedule, job).awaitTermination()
    target = job.open_target(spark)
    assert values(target.read(LIST_RESPONSES), "window_to") == [
        at(n / 2) for n in range(1, 2881)
    ]
    assert target.version == 4 and target.read(POLLING_HALT).isEmpty()
    assert service.requests() == ["req", "site", "use"]


def test_persistently_failing_poll_can_be_skipped(spark, service, job):
    service.broken, schedule = (at(0.5),), PollSchedule(at(0), at(1), connections=1)
    for expected_guids in ([], ["use"]):
        skip_halted_poll(job.open_target(spark))
        start_service_polling(spark, service, schedule, job).awaitTermination()
        assert values(job.open_target(spark).read(FEED), "guid") == expected_guids


def test_deliveries_are_fully_consumed_while_polling_is_halted(
    spark, service, job, tmp_path
):
    dataset = (
        InputDataset()
        .add_document(1, "req")
        .add_document(2, source_document_id=1, created_on=at(5))
    )
    write_table(
        DOCUMENTS, dataset.rows[DOCUMENTS], f"{job.input_dir}/{DOCUMENTS.name}.parquet"
    )
    service.broken = (at(2),)
    for i, (delivery_rows, expected_guid) in enumerate(
        [([], None), (dataset.rows[DOCUMENTS], "use")]
    ):
        write_table(DOCUMENTS, delivery_rows, tmp_path / "booked" / f"{i}.parquet")
        deliveries_df = read_parquet_stream(spark, f"{tmp_path}/booked", DOCUMENTS.ddl)
        polling_args = (
            spark,
            service,
            PollSchedule(at(0), at(9), connections=2),
            job,
            start_live_sync,
        )
        start_service_polling(
            *polling_args, deliveries=deliveries_df
        ).awaitTermination()
        target = job.open_target(spark)
        guids = values(target.read(DOCUMENTS), "document_id", "activity_guid")
        assert guids == [(1, None), (2, expected_guid)]
        assert set(values(target.read(POLLING_HALT), "window_to")) == {at(2)}


def test_pending_report_expires_during_empty_polls(spark, service, job, tmp_path):
    polls = [(1, 0, '[{"GUID":"use"}]', "pending"), (2, 60, "[]", "expired")]
    for response_id, minute, body, expected_status in polls:
        response = {"response_id": response_id, "window_to": at(minute), "body": body}
        write_table(
            LIST_RESPONSES, [response], tmp_path / "inbox" / f"{response_id}.parquet"
        )
        responses_df = read_parquet_stream(
            spark, f"{tmp_path}/inbox", LIST_RESPONSES.ddl
        )
        start_live_sync(
            responses_df, job, LiveResponses(service, connections=1)
        ).awaitTermination()
        assert values(job.open_target(spark).read(LEDGER), "status") == [
            expected_status
        ]


@pytest.mark.parametrize("attempts, fails", [(2, True), (3, False), (None, False)])
def test_replayed_call_fails_until_recorded_faults_are_exhausted(
    spark, tmp_path, attempts, fails
):
    dataset = InputDataset().add_fetch("g", "{}")
    dataset.add(POLL_RESPONSES, response_id=9, polled_at=at(0), body="[]")
    for fault_id, endpoint in enumerate(["login", "list", "detail", "detail"]):
        fault_fields = {"endpoint": endpoint, "polled_at": at(0), "subject": "g"}
        dataset.add(SERVICE_FAULTS, fault_id=fault_id, **fault_fields, body="[]")
    recording = Store(spark, dataset.save(tmp_path))
    client = build_poll_replay_client(
        recording, RequestPolicy(attempts=attempts, first_wait=0)
    )
    responses_df = read_list_responses(spark, client, PollSchedule(at(-0.5), at(0)))
    polls = values(responses_df, "body", "failures.endpoint")
    assert polls == [(None if fails else "[]", ["login", "list"])]
    guids_df = create_df(spark, "guid string", [("g",), ("unknown",)])
    details_df = ReplayedResponses(client, 1, recording=recording).activity_details(
        guids_df
    )
    results = values(
        details_df, "guid", "payload", isnotnull("error"), size("failures")
    )
    assert results == [
        ("g", None if fails else "{}", fails, 2),
        ("unknown", None, False, 0),
    ]


def test_repeated_failures_are_retried_and_recorded_without_restart(
    spark, job, tmp_path
):
    dataset = InputDataset().add_fetch("g", requisition())
    dataset.add(POLL_RESPONSES, response_id=1, polled_at=at(0), body='[{"GUID":"g"}]')
    calls = [("login", None), ("list", None), ("detail", "g"), ("location", "site")]
    for fault_id, (endpoint, subject) in enumerate(calls * 12):
        fault_fields = {
            "endpoint": endpoint,
            "polled_at": at(0 if endpoint == "list" else 0.5),
        }
        dataset.add(
            SERVICE_FAULTS,
            fault_id=fault_id,
            **fault_fields,
            subject=subject,
            body="[]",
        )
    recording = Store(spark, dataset.save(tmp_path / "recording"))
    client = build_poll_replay_client(
        recording, RequestPolicy(calls_per_second=1000, first_wait=0)
    )
    source = ReplayedResponses(client, 1, recording=recording)
    schedule = PollSchedule(at(-1), at(1))
    start_service_polling(
        spark, client, schedule, job, source=source
    ).awaitTermination()
    target = job.open_target(spark)
    assert values(target.read(FEED), "guid", "location_guid") == [("g", "site")]
    failure_counts_df = (
        target.read(FAILED_ATTEMPTS).groupBy("endpoint", "subject").count()
    )
    assert values(failure_counts_df, *failure_counts_df.columns) == sorted(
        (*call, 12) for call in calls
    )


def test_live_sync_keeps_report_pending_until_requisition_is_polled(
    spark, service, job
):
    for minute, expected_statuses in [(5, ["pending"]), (8, ["applied", "applied"])]:
        responses_df = stream_list_responses(
            spark, service, PollSchedule(at(0), at(minute), connections=2)
        )
        start_live_sync(
            responses_df, job, LiveResponses(service, connections=2)
        ).awaitTermination()
        assert (
            values(job.open_target(spark).read(LEDGER), "status") == expected_statuses
        )
    assert values(job.open_target(spark).read(ITEMS), "qty_requested", "qty_used") == [
        (5, 2)
    ]


def test_activity_on_window_boundary_is_staged_once(
    spark, service, tmp_path, target_dir
):
    job = StreamJob(None, target_dir, f"{tmp_path}/checkpoint", period=None)
    for minute, expected_guids in [(1, []), (7, ["req", "use"])]:
        responses_df = stream_list_responses(
            spark, service, PollSchedule(at(0), at(minute)).back_to_back()
        )
        start_live_staging(
            responses_df, job, LiveResponses(service, connections=2)
        ).awaitTermination()
        assert values(job.open_target(spark).read(STAGING), "guid") == expected_guids


def test_only_missing_details_are_requested(spark, service, tmp_path, target_dir):
    dataset = InputDataset().add_document(1, activity_guid="registered")
    for guid in ["req", "req", "use", "registered", "unknown", None]:
        dataset.add_listing(guid)
    input_store = Store(spark, dataset.save(tmp_path / "in"))

    def fetch_statuses():
        input_dfs = map(input_store.read, (FEED, DOCUMENTS))
        source = LiveResponses(service, connections=2)
        fetched_df = fetch_unloaded_activities(
            *input_dfs, source, Store(spark, target_dir), NOW
        )
        return dict(values(fetched_df, "guid", "status"))

    service.broken = ("use",)
    assert fetch_statuses() == {"req": "ok", "use": "failed", "unknown": "not_found"}
    service.broken = ()
    assert fetch_statuses() == {"req": "ok", "use": "ok", "unknown": "not_found"}
    assert service.requests() == ["req", "unknown", "unknown", "use", "use"]


def test_quarantined_activity_is_released_after_refetch(
    spark, service, tmp_path, target_dir
):
    dataset = (
        InputDataset()
        .submit("req", "<html>busy</html>")
        .submit("use", ACTIVITIES["use"][1])
    )
    target = Store(spark, target_dir, base=dataset.save(tmp_path / "in"))
    validate_feed(target)
    refetch_quarantine(target, LiveResponses(service, connections=2), NOW)
    assert values(recheck_quarantine(target), "guid", "status") == [("req", "released")]
    assert service.requests() == ["req"]


def test_each_location_is_requested_once(spark, service, tmp_path, target_dir):
    dataset = InputDataset()
    for i, location_guid in enumerate(["site", "site", "down", "nowhere"]):
        dataset.add_fetch(f"g{i}", requisition(LocationGUID=location_guid))
    target = Store(spark, target_dir, base=dataset.save(tmp_path / "in"))
    service.broken = ("down",)
    refresh_cost_centers(
        target.read(PAYLOADS), LiveResponses(service, connections=2), target
    )
    assert values(target.read(COST_CENTERS), *COST_CENTERS.columns) == [
        ("down", 1, "failed", None),
        ("nowhere", 1, "unknown", None),
        ("site", 2, "ok", "CC-7"),
    ]
    assert service.requests() == ["down", "nowhere", "site"]
