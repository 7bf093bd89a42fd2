"""Tests for scans and shuffles in weekly loads, repairs and compaction. All data is synthetic."""

import pytest

from fieldwright.plans.increments import RUN_LOG, catch_up_weekly
from fieldwright.plans.repairs import (
    remove_surplus_requisitions,
    get_removed_rows_table,
)
from fieldwright.plans.sync import SyncRun
from fieldwright.sources.changes import append_rows, delete_rows, upsert_rows
from fieldwright.sources.parts import TableFiles
from fieldwright.sources.store import Store
from fieldwright.tables import FEED, ITEMS, Table
from tests.support.compare import values
from tests.support.plans import get_shuffled_columns
from tests.support.world import (
    NOW,
    InputDataset,
    create_df,
    line,
    requisition,
    write_table,
)

STOCK = Table("stock", key=("id",), columns={"id": "bigint", "amount": "bigint"})
MINUTES_PER_WEEK = 7 * 24 * 60


def reads_from(df, folder):
    return any(folder in path for path in df.inputFiles())


def test_weekly_runs_avoid_full_feed_scans(spark, tmp_path, target_dir, monkeypatch):
    dataset = (
        InputDataset()
        .submit("b", requisition(), MINUTES_PER_WEEK)
        .submit("a", requisition(line("A")))
    )
    dataset.add_listing(None).add_listing("a", MINUTES_PER_WEEK)
    dataset.rows[FEED] *= 2
    input_dir = dataset.save(tmp_path / "in")
    scanned_input = []
    original_changes = SyncRun.changes

    def spy_changes(run):
        scanned_input.extend(
            reads_from(df, input_dir) for df in (run.feed, run.listed.keys)
        )
        return original_changes(run)

    monkeypatch.setattr(SyncRun, "changes", spy_changes)
    run_log_df = catch_up_weekly(spark, input_dir, target_dir, NOW).read(RUN_LOG)
    assert values(run_log_df, "listed", "already_loaded", "documents_added") == [
        (1, 0, 1),
        (2, 1, 1),
    ]
    assert scanned_input == [False] * 4


def test_removing_duplicate_requisitions_does_not_rescan_input(
    spark, tmp_path, target_dir, monkeypatch
):
    dataset = InputDataset()
    for document_id, guid in enumerate(["twice", "twice", None, None]):
        dataset.add_document(document_id, items=[("A", 1)], activity_guid=guid)
    dataset.rows[ITEMS] *= 2
    input_dir = dataset.save(tmp_path / "in")
    scanned_input = []
    original_write = Store.write_part

    def spy_write_part(store, change, part_number):
        if change.action != "update":
            scanned_input.append(reads_from(change.rows, input_dir))
        return original_write(store, change, part_number)

    monkeypatch.setattr(Store, "write_part", spy_write_part)
    erp = Store(spark, target_dir, base=input_dir)
    remove_surplus_requisitions(erp)
    assert values(erp.read(ITEMS), "document_id") == [0, 0, 2, 2, 3, 3]
    assert values(erp.read(get_removed_rows_table(ITEMS)), "document_id") == [1, 1]
    assert scanned_input == [False] * 8


@pytest.mark.parametrize("changed_in_base", [False, True])
def test_compaction_preserves_each_row_version_once(
    spark, tmp_path, monkeypatch, changed_in_base
):
    def make_stock_df(*rows):
        return create_df(spark, "id bigint, amount bigint", rows)

    def collect_current_and_history():
        dfs = (store.read(STOCK), store.read_all_versions(STOCK))
        return [sorted(df.collect(), key=str) for df in dfs]

    def spy_write_partitioned(table_files, df, *args):
        shuffled_columns.extend(get_shuffled_columns(df))
        return original_write(table_files, df, *args)

    input_rows = [{"id": key, "amount": 0} for key in (None, 1, 1, 2, 2, 3, 3)]
    write_table(STOCK, input_rows, f"{tmp_path}/in/stock.parquet")
    store = Store(spark, f"{tmp_path}/lower", base=f"{tmp_path}/in")
    upserts_df = make_stock_df((None, 5), (1, 0))
    deletes_df = make_stock_df((2, 0), (9, 0))
    store.commit([upsert_rows(STOCK, upserts_df), delete_rows(STOCK, deletes_df)])
    if changed_in_base:
        store = Store(spark, f"{tmp_path}/upper", base=store.folder)
    shuffled_columns = []
    original_write = TableFiles.write_partitioned
    monkeypatch.setattr(TableFiles, "write_partitioned", spy_write_partitioned)
    for change in (
        append_rows(STOCK, make_stock_df((2, None))),
        delete_rows(STOCK, make_stock_df((1, 0))),
    ):
        store.commit([change])
        rows_before = collect_current_and_history()
        store.rewrite([STOCK])
        assert collect_current_and_history() == rows_before
    assert changed_in_base or "amount" not in shuffled_columns
