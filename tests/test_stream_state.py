"""Tests for streaming job state and the file reads it lets a micro-batch skip."""

from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from fieldwright.functions.text import collated_name
from fieldwright.plans.staging import STAGING
from fieldwright.plans.sync import LEDGER, run_sync
from fieldwright.sources.parts import MERGE_FROM
from fieldwright.sources.store import Store
from fieldwright.streaming.feed import FIRST_LISTINGS, start_first_listings
from fieldwright.streaming.intake import EARLY_PAYLOADS
from fieldwright.streaming.runner import StreamJob, read_parquet_stream
from fieldwright.streaming.staging import start_staging
from fieldwright.streaming.sync import start_sync
from fieldwright.tables import (
    DOCUMENTS,
    FEED,
    ITEMS,
    LIST_RESPONSES,
    LOCATIONS,
    PAYLOADS,
    PRODUCTS,
)
from tests.support.compare import values
from tests.support.feeder import MicroBatchFeeder
from tests.support.world import (
    NOW,
    InputDataset,
    at,
    line,
    make_usage_report,
    requisition,
    write_table,
)


@pytest.fixture
def opened(spark, monkeypatch):
    """Record every path passed to the batch Parquet reader."""
    paths, reader_cls = [], type(spark.read)
    original_parquet = reader_cls.parquet

    def spy_parquet(self, *input_paths, **options):
        paths.extend(input_paths)
        return original_parquet(self, *input_paths, **options)

    monkeypatch.setattr(reader_cls, "parquet", spy_parquet)
    return paths


def get_table_names_in_paths(paths, *tables):
    names = {Path(name).stem for path in paths for name in Path(path).parts}
    return [table.name for table in tables if table.name in names]


def test_sync_batch_skips_ledger_and_input_payload_reads_for_new_and_duplicate_guids(
    spark, tmp_path, opened
):
    dataset = (
        InputDataset()
        .add_document(1, activity_guid="old")
        .submit("a", requisition(line("A")))
    )
    dataset.add_listing("a").submit("b", requisition(line("B"))).submit(
        "old", requisition()
    )
    stream = MicroBatchFeeder(spark, dataset, tmp_path, start_sync)
    assert values(stream.send(1).read(EARLY_PAYLOADS), "guid") == ["b"]
    opened.clear()
    stream.send(2)
    assert get_table_names_in_paths(opened, LEDGER, PAYLOADS, EARLY_PAYLOADS) == [
        EARLY_PAYLOADS.name
    ]
    outcomes = values(stream.send(1).read(LEDGER), "guid", "status", "document_id")
    assert outcomes == [
        ("a", "applied", 2),
        ("b", "applied", 3),
        ("old", "registered", 1),
    ]


def test_external_writes_after_first_start_are_not_duplicated(spark, tmp_path):
    dataset = (
        InputDataset().submit("first", requisition()).submit("by batch", requisition())
    )
    dataset.submit("by hand", requisition()).add_listing("fetched later")
    stream = MicroBatchFeeder(spark, dataset, tmp_path, start_sync)
    erp = stream.send(1)
    run_sync(
        spark,
        stream.job.input_dir,
        erp.folder,
        NOW,
        feed=erp.read(FEED).filter("seq = 2"),
    )
    dataset.add_document(7, activity_guid="by hand").add_fetch(
        "fetched later", requisition()
    )
    dataset.save(tmp_path / "in")
    guids = values(stream.send(3).read(DOCUMENTS), "document_id", "activity_guid")
    assert guids == [
        (1, "first"),
        (2, "by batch"),
        (7, "by hand"),
        (8, "fetched later"),
    ]


def test_sync_batch_reads_only_new_erp_files(spark, tmp_path, opened):
    dataset = InputDataset().add_product("A")
    for i in range(1, MERGE_FROM + 1):
        dataset.add_document(i, f"F{i}", [("A", "5")]).add_site(f"site {i}", "CC-2")
    dataset.submit("first", requisition(line("A"))).submit(
        "use", make_usage_report("F3", line("A", "2"))
    )
    dataset.submit("by hand", requisition()).submit("last", requisition(line("A")))
    rows_by_table = {
        table: dataset.rows.pop(table) for table in (DOCUMENTS, ITEMS, LOCATIONS)
    }
    stream = MicroBatchFeeder(spark, dataset, tmp_path, start_sync)
    for table, rows in rows_by_table.items():
        for i, row in enumerate(rows):
            write_table(table, [row], f"{tmp_path}/in/{table.name}.parquet/{i}.parquet")
    stream.send(1)

    new_file = f"{tmp_path}/in/{DOCUMENTS.name}.parquet/booked.parquet"
    write_table(DOCUMENTS, [{"document_id": 50, "activity_guid": "by hand"}], new_file)
    opened.clear()
    erp = stream.send(3)
    input_paths = [
        path
        for path in opened
        if "/in/" in path and get_table_names_in_paths([path], *rows_by_table)
    ]
    assert set(input_paths) == {f"file:{new_file}"}
    assert values(erp.read(LEDGER), "seq", "status", "document_id") == [
        (1, "applied", MERGE_FROM + 1),
        (2, "applied", 3),
        (3, "registered", 50),
        (4, "applied", 51),
    ]
    assert values(erp.read(ITEMS).filter("document_id = 3"), "quantity") == [2]
    assert erp.read(DOCUMENTS).count() == MERGE_FROM + 3


def test_staging_ingests_new_payload_files_without_rescanning(spark, tmp_path, opened):
    job = StreamJob(
        f"{tmp_path}/in", f"{tmp_path}/target", f"{tmp_path}/checkpoint", period=None
    )
    fetches = (
        InputDataset()
        .add_fetch("a", requisition())
        .add_fetch("b", requisition())
        .rows[PAYLOADS]
    )
    for poll, fetch in enumerate(fetches):
        write_table(
            PAYLOADS, [fetch], f"{job.input_dir}/{PAYLOADS.name}.parquet/{poll}.parquet"
        )
        body = f'[{{"GUID":"{fetch["guid"]}"}},{{"GUID":"never fetched {poll}"}}]'
        page = {
            "response_id": poll,
            "window_from": at(0),
            "window_to": at(1),
            "body": body,
        }
        write_table(LIST_RESPONSES, [page], tmp_path / "inbox" / f"{poll}.parquet")
        opened.clear()
        responses_df = read_parquet_stream(
            spark, f"{tmp_path}/inbox", LIST_RESPONSES.ddl
        )
        start_staging(responses_df, job).awaitTermination()
    assert get_table_names_in_paths(opened, STAGING, PAYLOADS) == []
    assert values(Store(spark, job.target_dir).read(STAGING), "guid") == ["a", "b"]


def test_stream_matches_collated_names_across_batches(spark, tmp_path):
    dataset = InputDataset().submit(
        "first", requisition(line("Tubo ", "9")), folio="f-1"
    )
    dataset.submit("second", requisition(line("TUBO")))
    dataset.submit("use", make_usage_report("F-1 ", line("tubo", "2")))
    stream = MicroBatchFeeder(
        spark, dataset, tmp_path, partial(start_sync, matching=collated_name)
    )
    stream.send(1)
    erp = stream.send(2)
    assert values(erp.read(PRODUCTS), "product_name") == ["Tubo "]
    assert values(erp.read(ITEMS), "description", "qty_used") == [
        ("TUBO", None),
        ("Tubo ", 2),
    ]


def test_deduplication_is_exact_with_bounded_state(spark, tmp_path):
    dataset, state_row_counts = InputDataset(), []
    for day in range(5):
        for i in range(10):
            dataset.add_listing(f"{day}-{i}", minute=day * 1440)
    dataset.add_listing("0-0", minute=5 * 1440).add_listing(
        "behind the watermark", minute=0
    )

    def start_query(feed_df, job):
        query = start_first_listings(
            feed_df, replace(job, horizon=timedelta(minutes=30))
        )
        query.awaitTermination()
        state_row_counts.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
        return query

    stream = MicroBatchFeeder(spark, dataset, tmp_path, start_query)
    for batch_size in (20, 10, 10, 10, 2):
        first_listings_df = stream.send(batch_size).read(FIRST_LISTINGS)
    assert values(first_listings_df, "seq") == [*range(1, 51), 52]
    assert max(state_row_counts) == 20
