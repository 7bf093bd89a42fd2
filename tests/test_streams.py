"""Tests for restarts, batch retries, side outputs and late data in the streaming jobs."""

from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from fieldwright.duckdb_sql import build_sql
from fieldwright.plans.sync import LEDGER, UNMATCHED_REPORTS
from fieldwright.sources.parts import TableFiles
from fieldwright.sources.store import Store
from fieldwright.streaming import feed, stamps, usage, waits
from fieldwright.streaming.runner import (
    ReplaySource,
    StreamJob,
    replay,
    read_parquet_stream,
)
from fieldwright.streaming.sync import NO_DELIVERY, start_sync
from fieldwright.tables import DOCUMENTS, FEED, ITEMS, LIST_RESPONSES, PAYLOADS
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.feeder import MicroBatchFeeder
from tests.support.world import (
    InputDataset,
    at,
    line,
    make_usage_report,
    requisition,
    write_table,
)


@pytest.fixture
def feeder(spark, tmp_path):
    return partial(MicroBatchFeeder, spark, folder=tmp_path)


@pytest.fixture
def early_reports():
    """Build reports arriving 11 and exactly 10 minutes before their requisitions, plus an orphan."""
    dataset = InputDataset().submit(
        "too early", make_usage_report("1", line("A", "1")), minute=0
    )
    dataset.submit("early", make_usage_report("2", line("A", "2")), minute=1)
    dataset.submit("alone", make_usage_report("3"), minute=1)
    dataset.submit("one", requisition(line("A", "9")), minute=11, folio="1")
    dataset.submit("two", requisition(line("A", "9")), minute=11, folio="2")
    return dataset.add_listing(None, minute=11.5)


def test_pending_reports_persist_in_ledger_across_restarts(feeder, early_reports):
    stream = feeder(early_reports, start=start_sync)

    def get_statuses(erp):
        return dict(values(erp.read(LEDGER).filter("kind = 'usage'"), "guid", "status"))

    assert set(get_statuses(stream.send(3)).values()) == {"pending"}
    expected = {"too early": "expired", "early": "applied", "alone": "pending"}
    assert get_statuses(stream.send(2)) == expected
    erp = stream.send(1)
    assert get_statuses(erp) == {
        "too early": "expired",
        "early": "applied",
        "alone": "expired",
    }
    assert values(erp.read(UNMATCHED_REPORTS), "guid") == ["alone", "too early"]
    assert values(erp.read(ITEMS), "document_id", "qty_used") == [(1, None), (2, 2)]


def test_sync_sets_report_guid_on_deliveries_within_lookback(spark, feeder, tmp_path):
    dataset = InputDataset().add_product("A")
    for parent_id, minute in [(1, 5), (2, 10), (3, 11)]:
        dataset.add_document(parent_id, str(parent_id), items=[("A", 9)])
        dataset.add_document(
            10 + parent_id, source_document_id=parent_id, created_on=at(minute)
        )
        dataset.submit(
            f"use {parent_id}", make_usage_report(str(parent_id), line("A", "2"))
        )
    write_table(DOCUMENTS, [], tmp_path / "booked" / "1.parquet")
    deliveries_df = read_parquet_stream(spark, f"{tmp_path}/booked", DOCUMENTS.ddl)
    stream = feeder(dataset, start=partial(start_sync, deliveries=deliveries_df))

    erp = stream.send(3)
    assert values(erp.read(ITEMS), "qty_used") == [2, 2, 2]
    assert (
        values(erp.read(LEDGER), "status", "reason") == [("applied", NO_DELIVERY)] * 3
    )

    write_table(DOCUMENTS, dataset.rows[DOCUMENTS], tmp_path / "booked" / "2.parquet")
    erp = stream.send(0)
    stamped_df = erp.read(DOCUMENTS).filter("activity_guid IS NOT NULL")
    assert values(stamped_df, "document_id", "activity_guid") == [
        (11, "use 1"),
        (12, "use 2"),
    ]
    assert values(erp.read(LEDGER).filter("reason IS NOT NULL"), "guid") == ["use 3"]


def test_job_compacts_tables_between_batches(spark, feeder):
    stream = feeder(
        InputDataset().add_listing("a").add_listing("b"),
        start=feed.start_first_listings,
    )
    stream.job = replace(stream.job, compact_every=2)
    stream.send(1)
    listings_df = stream.send(1).read(feed.FIRST_LISTINGS)
    assert (
        values(listings_df, "guid") == ["a", "b"] and len(listings_df.inputFiles()) == 1
    )


def test_expired_reports_are_written_to_side_output(feeder, early_reports):
    stream = feeder(early_reports, start=waits.start_report_waits)
    assert stream.send(3).read(waits.EXPIRED_REPORTS).isEmpty()
    assert values(stream.send(2).read(waits.EXPIRED_REPORTS), "guid") == ["too early"]
    assert values(stream.send(1).read(waits.EXPIRED_REPORTS), "guid") == [
        "alone",
        "too early",
    ]


@pytest.mark.parametrize(
    "start, table",
    [(start_sync, UNMATCHED_REPORTS), (waits.start_report_waits, waits.REPORT_WAITS)],
)
def test_batch_scans_only_reports_that_may_be_pending(
    feeder, monkeypatch, start, table
):
    dataset = (
        InputDataset()
        .submit("old", make_usage_report("1"))
        .submit("before a gap", make_usage_report("2"), minute=500)
    )
    stream = feeder(
        dataset.submit("new", make_usage_report("3"), minute=900), start=start
    )
    original_scan = TableFiles.scan
    scanned_guids = set()

    def spy_scan(table_files, parts, wanted=None):
        df = original_scan(table_files, parts, wanted)
        if table_files.table is table:
            scanned_guids.update(values(df, "guid"))
        return df

    stream.send(2)
    with monkeypatch.context() as patch:
        patch.setattr(TableFiles, "scan", spy_scan)
        target = stream.send(1)
    assert scanned_guids == {"before a gap"}
    statuses = dict(values(target.read(table), "guid", "status"))
    assert statuses == {"old": "expired", "before a gap": "expired", "new": "pending"}


@pytest.mark.parametrize("dies", ["before its commit", "after its commit"])
def test_failed_batch_is_counted_exactly_once(feeder, monkeypatch, dies):
    dataset = InputDataset()
    for guid in "abab":
        dataset.add_listing(guid, created_on=at(0))
    stream = feeder(dataset, start=feed.start_window_counts)
    original_commit = Store.commit

    def failing_commit(store, *args):
        if dies == "after its commit":
            original_commit(store, *args)
        raise OSError("lost")

    stream.send(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Store, "commit", failing_commit)
        stream.send(1)
    assert values(stream.send(2).read(feed.WINDOW_COUNTS), "activities") == [2] * 20


def test_late_activity_merges_two_visit_sessions(feeder):
    dataset = InputDataset()
    for guid, minute in [("a", 0), ("b", 60), ("far", 500), ("late", 30)]:
        dataset.add_listing(guid, location_guid="site", created_on=at(minute))
    stream = feeder(dataset, start=feed.start_site_visits)
    assert stream.send(3).read(feed.SITE_VISITS).count() == 3
    visits_df = stream.send(1).read(feed.SITE_VISITS)
    assert values(visits_df, "visit_end", "activities") == [(at(60), 3), (at(500), 1)]


def test_new_report_replaces_rows_for_its_folio(feeder):
    dataset = InputDataset().submit(
        "first", make_usage_report("1", line("A", "1"), line("B", "1"))
    )
    dataset.submit(
        "second", make_usage_report("1", line("B", "2"), line("C", "3"))
    ).add_listing("first")
    stream = feeder(
        dataset.submit("empty", make_usage_report("1")), start=usage.start_current_usage
    )
    for batch_size, expected in [
        (1, [("A", 1), ("B", 1)]),
        (2, [("B", 2), ("C", 3)]),
        (1, []),
    ]:
        usage_df = stream.send(batch_size).read(usage.CURRENT_USAGE)
        assert values(usage_df, "product_name", "qty_used") == expected


def test_job_with_trigger_interval_keeps_running(spark, tmp_path, target_dir):
    rows = InputDataset().add_listing("a").add_listing("a").add_listing("b").rows[FEED]
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    job = StreamJob(
        None, target_dir, f"{tmp_path}/checkpoint", timedelta(milliseconds=100)
    )
    query = feed.start_first_listings(
        read_parquet_stream(spark, str(source_dir), FEED.ddl), job
    )
    try:
        for row in rows:
            write_table(FEED, [row], tmp_path / "next.parquet")
            Path(tmp_path / "next.parquet").rename(source_dir / f"{row['seq']}.parquet")
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(job.open_target(spark).read(feed.FIRST_LISTINGS), "seq") == [1, 3]


def make_replay_source(spark, folder, table, backwards=False):
    key = col(table.key[0])
    return ReplaySource(Store(spark, folder).read(table), -key if backwards else key)


def test_fetches_match_listings_regardless_of_arrival_order(spark, messy_dir):
    sources = make_replay_source(spark, messy_dir, FEED), make_replay_source(
        spark, messy_dir, PAYLOADS, backwards=True
    )
    matches_df = replay(feed.start_fetch_matching, messy_dir, *sources).read(
        feed.FETCH_MATCHES
    )
    assert_same_rows(
        matches_df, run_sql(messy_dir, build_sql("stream_listing_fetch_match"))
    )


def test_deliveries_get_report_guids_regardless_of_arrival_order(
    spark, messy, messy_dir
):
    sources = make_replay_source(spark, messy_dir, FEED), make_replay_source(
        spark, messy_dir, DOCUMENTS, backwards=True
    )
    target = replay(stamps.start_delivery_stamps, messy_dir, *sources)
    deliveries = run_sql(messy_dir, build_sql("stream_late_deliveries"))
    report_guids = {
        delivery["document_id"]: delivery["report_guid"] for delivery in deliveries
    }
    expected = [
        row
        | {
            "activity_guid": report_guids.get(row["document_id"])
            or row["activity_guid"]
        }
        for row in messy.rows[DOCUMENTS]
    ]
    assert any(report_guids.values())
    assert_same_rows(target.read(DOCUMENTS), expected)
