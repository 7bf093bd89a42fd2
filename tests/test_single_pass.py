"""Test that jobs compute intermediate results once and reuse them. All test data is synthetic."""

import json
from functools import partial

import pytest
from pyspark.sql.functions import col, expr, when

from fieldwright.plans.sync import LEDGER
from fieldwright.sources.responses import RecordedResponses
from fieldwright.sources.store import Store
from fieldwright.streaming import landing
from fieldwright.streaming.runner import ReplaySource, replay
from fieldwright.streaming.sync import SyncBatch, start_sync
from fieldwright.tables import FEED, LIST_RESPONSES
from tests.support.compare import values
from tests.support.world import NOW, InputDataset, at, create_df, requisition


@pytest.fixture
def batches(monkeypatch):
    """Record each sync batch's GUIDs, its poll times, and whether either rescans the feed."""
    recorded, original_changes = [], SyncBatch.changes

    def spy_changes(batch):
        input_files = {*batch.listed.keys.inputFiles(), *batch.polls.inputFiles()}
        rescans_feed = not input_files.isdisjoint(batch.feed.inputFiles())
        recorded.append((sorted(batch.listed.values), batch.poll_times, rescans_feed))
        return original_changes(batch)

    monkeypatch.setattr(SyncBatch, "changes", spy_changes)
    return recorded


def lists(spark, *polls):
    """Build a DataFrame with one list response per (minute, guids) pair."""
    rows = [
        (
            response_id,
            at(minute - 10),
            at(minute),
            json.dumps([{"GUID": guid} for guid in guids]),
        )
        for response_id, (minute, guids) in enumerate(polls, start=1)
    ]
    return create_df(spark, LIST_RESPONSES.ddl.replace("`", ""), rows)


def test_live_batch_computes_guids_and_poll_times_in_one_pass(spark, tmp_path, batches):
    recording_dir = (
        InputDataset().add_fetch("a", requisition()).save(tmp_path / "service")
    )
    start_query = partial(
        landing.start_live_sync, source=RecordedResponses(Store(spark, recording_dir))
    )
    # Poll times are out of order, one GUID is null, and the first and last polls are empty.
    responses_df = lists(
        spark, (1, []), (3, ["a", "a", None]), (2, ["b", "a"]), (4, [])
    )
    target = replay(
        start_query,
        InputDataset().save(tmp_path / "in"),
        ReplaySource(responses_df, "response_id"),
        batches=1,
    )

    assert values(target.read(LEDGER), "guid", "listings") == [("a", 3), ("b", 1)]
    feed_entries = set(values(target.read(FEED), "guid", "visible_at"))
    assert feed_entries == {("a", at(2)), ("b", at(2)), (None, None)}
    assert batches == [(["a", "b"], (at(1), at(4)), False)]


def test_poll_times_exclude_failed_and_subsequent_polls(spark, tmp_path, target_dir):
    class FailingResponses(RecordedResponses):
        def activity_details(self, guids):
            error = when(col("guid") == "b", "timed out")
            return super().activity_details(guids).withColumn("error", error)

    dataset = InputDataset().add_fetch("a", requisition()).add_fetch("b", requisition())
    source = FailingResponses(Store(spark, dataset.save(tmp_path / "service")))
    responses_df = lists(spark, (3, ["a"]), (2, ["a", "b"]), (4, []))
    responses_df = responses_df.withColumns(
        {c: expr(sql) for c, sql in landing._OPTIONAL_COLUMN_DEFAULTS.items()}
    )
    poll_batch = landing._PollBatch(
        responses_df, at(0), source, Store(spark, target_dir), NOW
    )

    (feed_df,) = (
        change.rows for change in poll_batch.changes() if change.table is FEED
    )
    assert values(feed_df, "guid", "visible_at") == [("a", at(3))]
    assert set(values(poll_batch.times, "polled_at")) == {at(3)}


def test_streaming_batch_computes_guids_and_poll_times_in_one_pass(
    spark, tmp_path, batches
):
    dataset = (
        InputDataset()
        .add_listing(None, 0)
        .submit("a", requisition(), 1)
        .add_listing("a", 2)
    )
    dataset.submit("b", requisition(), 3).add_listing("b", 4).add_listing("a", 5)
    dataset.rows[FEED].append(dataset.rows[FEED][3])
    input_dir = dataset.save(tmp_path)
    feed_source = ReplaySource(Store(spark, input_dir).read(FEED), "seq")
    target = replay(start_sync, input_dir, feed_source, batches=2)

    ledger_rows = values(target.read(LEDGER), "guid", "seq", "listings", "status")
    assert ledger_rows == [("a", 2, 2, "applied"), ("b", 4, 3, "applied")]
    assert batches == [(["a"], (at(0), at(2)), False), (["b"], (at(3), at(5)), False)]
