"""Tests for the output and idempotency of the staging, merge and repair jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldwright.duckdb_sql import build_sql
from fieldwright.operators.forms import get_first_payloads
from fieldwright.operators.staging import build_staging_rows
from fieldwright.plans import repairs
from fieldwright.plans.fetching import (
    FAILED_LISTS,
    extract_list_entries,
)
from fieldwright.plans.quarantine import validate_feed
from fieldwright.plans.staging import (
    STAGING,
    STAGING_QUARANTINE,
    clear_staging,
    export_sorted,
    stage_window,
)
from fieldwright.plans.sync import QUARANTINE
from fieldwright.sources.store import Store
from fieldwright.tables import (
    DOCUMENT_TABLES,
    DOCUMENTS,
    ITEMS,
    LIST_RESPONSES,
    PAYLOADS,
    PRODUCTS,
)
from tests.support.compare import assert_same_rows, collect_records, run_sql, values
from tests.support.world import at


@pytest.fixture
def target(spark, messy_dir, target_dir):
    return Store(spark, target_dir, base=messy_dir)


def test_overlapping_windows_do_not_stage_duplicates(spark, messy_dir, target_dir):
    for start, end in [(0, 300), (0, 300), (200, 500)]:
        target = stage_window(spark, messy_dir, target_dir, at(start), at(end))
    validated_rows = run_sql(messy_dir, build_sql("staging_verdicts"))
    valid_rows = [
        row
        for row in validated_rows
        if row["reason"] is None and at(0) <= row["created_on"] <= at(500)
    ]
    assert_same_rows(target.read(STAGING), valid_rows)
    rejected_rows = [row for row in validated_rows if row["reason"]]
    assert_same_rows(target.read(STAGING_QUARANTINE).drop("payload"), rejected_rows)

    clear_staging(target)
    cleared_df = Store(spark, target_dir).read(STAGING)
    assert cleared_df.isEmpty() and len(cleared_df.columns) == 16


def test_export_is_globally_sorted_in_filename_order(target, tmp_path, as_if_large):
    staged_df = build_staging_rows(get_first_payloads(target.read(PAYLOADS)))
    export_sorted(staged_df, f"{tmp_path}/export")
    paths = sorted(Path(tmp_path, "export").glob("*.parquet"))
    rows = [row for path in paths for row in pq.read_table(path).to_pylist()]
    assert len(paths) > 1 and set(STAGING.columns) < set(rows[0])
    assert [row["position"] for row in rows] == list(range(1, staged_df.count() + 1))
    assert rows == sorted(
        rows, key=lambda row: (row["fecha"], row["hora"], row["guid"])
    )


def test_validation_quarantines_each_rejected_record_once(target):
    for _ in range(2):
        rejected_df = validate_feed(target).filter("status = 'rejected'")
        assert_same_rows(
            target.read(QUARANTINE).drop("payload"), collect_records(rejected_df)
        )


def test_failed_list_responses_are_stored_unmodified(messy, target):
    entries_df = extract_list_entries(target.read(LIST_RESPONSES), target)
    failed_ids = set(values(entries_df.filter("status = 'failed'"), "response_id"))
    expected = [
        row for row in messy.rows[LIST_RESPONSES] if row["response_id"] in failed_ids
    ]
    assert failed_ids
    assert_same_rows(target.read(FAILED_LISTS), expected)


def test_duplicate_documents_are_archived_and_references_remapped(messy, target):
    duplicates_df = repairs.remove_surplus_requisitions(target)
    survivor_ids = dict(values(duplicates_df, "document_id", "kept_document_id"))
    assert any(
        row["source_document_id"] in survivor_ids for row in messy.rows[DOCUMENTS]
    )
    for table in DOCUMENT_TABLES:
        removed = [
            row for row in messy.rows[table] if row["document_id"] in survivor_ids
        ]
        assert_same_rows(target.read(repairs.get_removed_rows_table(table)), removed)
        remaining = [
            dict(row)
            for row in messy.rows[table]
            if row["document_id"] not in survivor_ids
        ]
        for row in remaining:
            source_id = row.get("source_document_id")
            row["source_document_id"] = survivor_ids.get(source_id, source_id)
        assert_same_rows(target.read(table), remaining)
    assert repairs.remove_surplus_requisitions(target).isEmpty()


def test_missing_items_are_inserted_once_with_their_products(messy, target):
    inserted = collect_records(repairs.insert_missing_items(target))
    assert_same_rows(target.read(ITEMS), messy.rows[ITEMS] + inserted)
    names = dict(values(target.read(PRODUCTS), "product_id", "product_name"))
    assert len(names) > len(messy.rows[PRODUCTS])
    assert all(
        names[item["catalog_product_id"]] == item["description"] for item in inserted
    )
    assert repairs.insert_missing_items(target).isEmpty() and target.version == 1


def test_repricing_updates_only_cost_price(messy, target):
    repriced = values(
        repairs.reprice_items(target), "document_id", "line_number", "cost_price"
    )
    prices = {
        (document_id, line_number): price
        for document_id, line_number, price in repriced
    }
    expected = [
        row
        | {
            "cost_price": prices.get(
                tuple(row[key] for key in ITEMS.key), row["cost_price"]
            )
        }
        for row in messy.rows[ITEMS]
    ]
    assert_same_rows(target.read(ITEMS), expected)
    assert repairs.reprice_items(target).isEmpty() and target.version == 1


def test_merge_products_remaps_items_to_surviving_product(messy, target):
    merged = collect_records(repairs.merge_products(target))
    survivor_ids = {row["product_id"]: row["survivor_id"] for row in merged}
    prices = {row["survivor_id"]: row["survivor_price"] for row in merged}
    expected_products = [
        row | {"price_list": prices.get(row["product_id"], row["price_list"])}
        for row in messy.rows[PRODUCTS]
        if row["product_id"] not in survivor_ids
    ]
    assert_same_rows(target.read(PRODUCTS), expected_products)
    column = "catalog_product_id"
    expected_items = [
        row | {column: survivor_ids.get(row[column], row[column])}
        for row in messy.rows[ITEMS]
    ]
    assert_same_rows(target.read(ITEMS), expected_items)
