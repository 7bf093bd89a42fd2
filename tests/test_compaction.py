"""Tests for target compaction and data skipping on compacted tables."""

from decimal import Decimal
from hashlib import md5

import pytest

from fieldwright.operators.narrowing import KeyFilter
from fieldwright.plans.compaction import compact_target
from fieldwright.plans.repairs import remove_surplus_requisitions
from fieldwright.plans.sync import LEDGER, run_sync
from fieldwright.queries.sync import compact_sync_target
from fieldwright.sources.parts import TableFiles
from fieldwright.sources.store import Store
from fieldwright.tables import (
    DOCUMENT_TABLES,
    DOCUMENTS,
    FEED,
    ITEMS,
    PAYLOADS,
    PRODUCTS,
)
from tests.support.compare import values
from tests.support.world import (
    NOW,
    InputDataset,
    create_df,
    line,
    make_usage_report,
    requisition,
)


def collect_all_rows(target):
    tables = (*DOCUMENT_TABLES, PRODUCTS, LEDGER)
    return [values(target.read(table), *table.columns) for table in tables]


def test_compaction_does_not_affect_reads_or_later_syncs(
    spark, tmp_path, target_dir, monkeypatch
):
    dataset = InputDataset().add_document(
        1, "100", [("A", 5)], activity_guid="twice", comments=""
    )
    dataset.add_document(
        2, document_type_id=41, source_document_id=1, activity_guid="overwritten"
    )
    dataset.add_document(9, "100", [("A", 5)], activity_guid="twice")
    dataset.submit("use", make_usage_report("100", line("A", "2")))
    dataset.submit("overwritten", make_usage_report("100", line("A", "3")), 60).submit(
        "new", requisition(), 60
    )
    input_dir = dataset.save(tmp_path / "in")
    first_poll_df = Store(spark, input_dir).read(FEED).filter("seq = 1")
    target = run_sync(
        spark, input_dir, target_dir, NOW, feed=first_poll_df, kinds=["usage"]
    )
    remove_surplus_requisitions(target)
    rows_before = collect_all_rows(target)
    original_write = TableFiles.write

    def fail_on_items(table_files, *args):
        if table_files.table is ITEMS:
            raise OSError("lost")
        return original_write(table_files, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(TableFiles, "write", fail_on_items)
        compact_target(spark, target_dir)
    assert Store(spark, target_dir).version == target.version

    target = compact_target(spark, target_dir)
    assert collect_all_rows(target) == rows_before
    assert all(len(target.read(table).inputFiles()) == 1 for table in DOCUMENT_TABLES)
    assert (
        run_sync(spark, input_dir, target_dir, NOW, feed=first_poll_df).version
        == target.version
    )
    ledger_df = run_sync(spark, input_dir, target_dir, NOW).read(LEDGER)
    outcomes = values(ledger_df, "status", "document_id")
    assert outcomes == [("applied", 1), ("applied", 10), ("registered", 2)]


def test_compact_sync_target_returns_inserted_repriced_and_unchanged_items(
    spark, tmp_path
):
    dataset = (
        InputDataset()
        .add_product("A", Decimal(2))
        .submit("g", requisition(line("B", "3")), folio="9")
    )
    for document_id in (1, 2):
        dataset.add_document(document_id, "7", activity_guid="twice")
    for parent_id in (1, 2, 3):
        dataset.add(
            ITEMS,
            document_id=parent_id,
            line_number=1,
            catalog_product_id=1,
            description="",
        )
    items_df = compact_sync_target(spark, dataset.save(tmp_path))
    assert values(items_df, *items_df.columns) == [
        (1, 1, "", None, 2, 1, "7", None, None, "A"),
        (3, 1, "", None, None, 1, None, None, None, "A"),
        (4, 1, "B", 3, 0, 2, "9", "CC-1", "3.3", "B"),
    ]


def count_scanned_rows(df):
    """Execute a DataFrame with no joins and return the number of rows its file scan read."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_on_compacted_table_scans_at_most_one_page_per_match(
    spark, tmp_path, target_dir
):
    dataset = InputDataset()
    guids = [md5(b"%d" % i).hexdigest() for i in range(40_000)]
    for i, guid in enumerate(guids):
        dataset.add_product(guid).add_fetch(guid, "{}")
        dataset.add_document(i, f"{i:06}", [(guid, 1)], activity_guid=guid)
    target = compact_target(
        spark, target_dir, dataset.save(tmp_path / "in"), with_inputs=True
    )
    for table, column, keys, expected_count in [
        (PAYLOADS, "guid", guids[:2], 2),
        (PRODUCTS, "product_name", guids[:2], 2),
        (DOCUMENTS, "activity_guid", ["7 is new", "8 is new"], 0),
        (DOCUMENTS, "folio", ["000123", "039000"], 2),
        (ITEMS, "document_id", [123, 39_000], 2),
    ]:
        key_filter = KeyFilter(
            create_df(spark, f"key {table.columns[column]}", zip(keys))
        )
        matched_df = target.read_matching(table, column, key_filter)
        assert (
            matched_df.count() == expected_count
            and count_scanned_rows(matched_df) <= 1100 * expected_count
        ), column
