"""Tests for shuffles and writes in live jobs on large batches. All responses are synthetic."""

import json
from random import Random

import pytest

from fieldwright.operators.narrowing import KeyFilter
from fieldwright.plans.staging import STAGING_QUARANTINE
from fieldwright.plans.sync import SyncRun
from fieldwright.sources.changes import append_rows
from fieldwright.sources.parts import PARTITION_SETTING
from fieldwright.sources.recording import ReplayedResponses, build_poll_replay_client
from fieldwright.sources.store import Store
from fieldwright.streaming import landing
from fieldwright.streaming.staging import stage_listed_activities
from fieldwright.tables import LIST_RESPONSES, PAYLOADS, POLL_RESPONSES, SERVICE_FAULTS
from tests.support.compare import values
from tests.support.fixtures import configured
from tests.support.plans import get_shuffled_columns, capture_shuffles
from tests.support.world import NOW, at, create_df, write_table

PAGE, FETCH = (table.ddl.replace("`", "") for table in (LIST_RESPONSES, PAYLOADS))
FETCHES = [
    (2, "a", NOW, "edited"),
    (1, "a", NOW, "first"),
    (3, "unlisted", NOW, "other"),
]


@pytest.mark.parametrize("scrambled", [False, True])
def test_assigns_positions_across_pages_without_shuffling_entries(
    spark, monkeypatch, scrambled
):
    pages, expected = [], []
    for poll in (1, 2, 3):
        position = 0
        for page, size in [(0, 2), (1, 0), (2, 3), (3, 1), (5, 2), (6, 0), (7, poll)]:
            page_entries = [
                (poll, position + n + 1, f"{poll}/{page}/{n}") for n in range(size)
            ]
            body = json.dumps([{"GUID": guid} for *_, guid in page_entries])
            pages.append((poll, at(0), at(poll), body, page, None))
            expected += page_entries
            position += size
    if scrambled:
        Random(1).shuffle(pages)
    shuffled_columns = capture_shuffles(monkeypatch, "fieldwright.streaming.landing")
    pages_df = create_df(spark, f"{PAGE}, page int, error string", pages).coalesce(2)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        entries_df = landing._assign_entry_positions(pages_df).filter(
            "status = 'entry'"
        )
    assert values(entries_df, "response_id", "position", "guid") == expected
    assert not {"body", "entries", "guid"} & {
        *shuffled_columns,
        *get_shuffled_columns(entries_df),
    }


def test_large_key_set_prefilters_table_without_shuffling_it(spark, as_if_large):
    df = spark.range(50_000).selectExpr("id", "string(id) AS guid")
    filtered_df = KeyFilter(df.filter("id % 10 = 0").select("guid")).sift(df)
    filtered_ids = set(values(filtered_df, "id"))
    assert filtered_ids >= set(range(0, 50_000, 10)) and len(filtered_ids) < 5050
    assert "id" not in get_shuffled_columns(filtered_df)


def test_recorded_details_are_shuffled_once(spark, tmp_path, as_if_large):
    for table, rows in {
        PAYLOADS: FETCHES,
        POLL_RESPONSES: [],
        SERVICE_FAULTS: [],
    }.items():
        records = [dict(zip(table.columns, row)) for row in rows]
        write_table(table, records, tmp_path / f"{table.name}.parquet")
    recording = Store(spark, str(tmp_path))
    responses = ReplayedResponses(
        build_poll_replay_client(recording), 3, recording=recording
    )
    details_df = responses.activity_details(
        create_df(spark, "guid string", [("a",), ("b",)])
    )
    shuffled_columns = get_shuffled_columns(details_df)
    assert (
        shuffled_columns.count("payload") == 1
        and "valueWithExtremumOrdering" not in shuffled_columns
    )
    assert values(details_df, "guid", "payload") == [("a", "first"), ("b", None)]


def test_large_batch_of_list_responses_is_written_once(spark, tmp_path):
    pages_df = create_df(spark, PAGE, [(n, at(0), at(n), "[]") for n in range(1, 9)])
    store = Store(spark, str(tmp_path), writer="stream")
    with configured(spark, {PARTITION_SETTING: 1000}):
        store.commit([append_rows(LIST_RESPONSES, pages_df)])
    assert len(list((tmp_path / LIST_RESPONSES.name).iterdir())) == 1
    assert values(store.read(LIST_RESPONSES), "response_id") == list(range(1, 9))


def test_staging_shuffles_only_first_payloads(spark, monkeypatch, as_if_large):
    schema = f"{PAGE}, status string, guid string"
    entries_df = create_df(
        spark, schema, [(1, at(0), at(1), None, "entry", guid) for guid in "aab"]
    )
    shuffled_columns = capture_shuffles(monkeypatch, "fieldwright.plans.staging")
    payloads_df = create_df(spark, FETCH, FETCHES)
    changes, _ = stage_listed_activities(
        entries_df, lambda _: payloads_df, lambda table, *_: table.empty(spark)
    )
    (rejected_df,) = (
        change.rows for change in changes if change.table is STAGING_QUARANTINE
    )
    assert values(rejected_df, "guid", "payload") == [("a", "first"), ("b", None)]
    assert "guid" in shuffled_columns and "payload" not in shuffled_columns


def test_sync_filters_stored_rows_without_shuffling_them(spark, messy_dir, as_if_large):
    input_store = Store(spark, messy_dir)
    run = SyncRun.over(input_store, input_store, NOW)
    matched_df = input_store.read_matching(PAYLOADS, "guid", run.listed)
    assert "payload" not in get_shuffled_columns(matched_df)
    assert "payload" not in get_shuffled_columns(run._with_payloads(run.listings))
    listed_df = run.listed.select(input_store.read(PAYLOADS))
    assert (
        set(values(matched_df, "fetch_id"))
        >= set(values(listed_df, "fetch_id"))
        != set()
    )
