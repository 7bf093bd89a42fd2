"""Tests for the batch sync business rules, using hand-written forms."""

import json
import os
from decimal import Decimal

import pytest

from fieldwright import files
from fieldwright.plans.increments import RUN_LOG, load_range
from fieldwright.plans.quarantine import RELEASED, recheck_quarantine, sync_released
from fieldwright.plans.sync import (
    LEDGER,
    QUARANTINE,
    UNMATCHED_REPORTS,
    run_sync,
    run_sync_with_settings,
)
from fieldwright.settings import REQUISITION, USAGE, SettingsError
from fieldwright.sources.store import Store
from fieldwright.tables import (
    CONTACTS,
    DOCUMENT_EXT,
    DOCUMENT_FISCAL,
    DOCUMENTS,
    ITEMS,
    PRODUCTS,
)
from tests.support.compare import collect_records, values
from tests.support.world import (
    NOW,
    InputDataset,
    at,
    line,
    make_usage_report,
    requisition,
)


def workshop():
    """Build an ERP dataset with requisition 10, its delivery, and activities for every outcome."""
    dataset = (
        InputDataset()
        .add_product("A", Decimal("2.5"))
        .add_product("B")
        .add_product("Spare")
    )
    dataset.add(CONTACTS, contact_id=7, contact_name="Ana")
    dataset.add_document(10, "100", items=[("A", 5), ("B", 3), ("A", 1), ("Gone", 4)])
    dataset.add_document(
        11, document_type_id=41, source_document_id=10, activity_guid="stamped"
    )
    dataset.add(DOCUMENT_FISCAL, document_id=20)

    lines = [
        line("O'Ring ñ", "2", "caja"),
        line("A", " 0.5 "),
        line("O'Ring ñ", "3", "pieza"),
    ]
    usage_lines = [
        line("A", "1"),
        line("A", "2"),
        line("Gone", "4"),
        line("Spare", "9"),
    ]
    dataset.submit("stamped", make_usage_report("100", line("B", "99")))
    dataset.submit("early", make_usage_report("200", line("O'Ring ñ", "1")))
    dataset.submit(
        "urgent", requisition(*lines, service_type="Emergencia"), folio="200"
    )
    dataset.submit("urgent", requisition(line("Edited later")), folio="999")
    dataset.submit("bare", requisition(technician="Nadie"), folio="201")
    dataset.submit("bad", requisition(line("Never"), line("A", "1/2")), folio="202")
    dataset.submit("checklist", requisition(FormGUID="frm-chk-01"))
    dataset.submit("used", make_usage_report("100", *usage_lines))
    return dataset.submit("orphan", make_usage_report("0100"))


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory):
    return workshop().save(tmp_path_factory.mktemp("workshop"))


@pytest.fixture(scope="module")
def erp(spark, input_dir, tmp_path_factory):
    return run_sync(spark, input_dir, str(tmp_path_factory.mktemp("erp")), NOW)


def collect_all_rows(store):
    tables = (
        DOCUMENTS,
        DOCUMENT_EXT,
        DOCUMENT_FISCAL,
        ITEMS,
        PRODUCTS,
        LEDGER,
        QUARANTINE,
    )
    return [values(store.read(table), *table.columns) for table in tables]


def test_ledger_records_one_outcome_per_activity(erp):
    assert values(erp.read(LEDGER), "guid", "status", "document_id") == [
        ("bad", "rejected", None),
        ("bare", "applied", 22),
        ("checklist", "ignored", None),
        ("early", "applied", 21),
        ("orphan", "orphan", None),
        ("stamped", "registered", 11),
        ("urgent", "applied", 21),
        ("used", "applied", 10),
    ]
    assert values(erp.read(UNMATCHED_REPORTS), "guid", "parent_folio") == [
        ("orphan", "0100")
    ]


def test_requisition_writes_a_row_to_each_header_table(erp):
    headers_df = erp.read(DOCUMENTS).join(erp.read(DOCUMENT_EXT), "document_id")
    headers_df = headers_df.join(erp.read(DOCUMENT_FISCAL), "document_id")
    assert values(
        headers_df, "folio", "contact_id", "is_emergency", "cost_center", "created_on"
    ) == [
        ("200", 7, 1, "CC-1", NOW),
        ("201", 0, 0, "CC-1", NOW),
    ]


def test_new_item_has_default_erp_codes(erp):
    (item,) = collect_records(erp.read_appended(ITEMS).filter("line_number = 2"))
    assert item == {
        **dict.fromkeys(["product_id", "discount_perc", "unit_price", "total"], 0),
        **dict.fromkeys(["quantity", "qty_requested"], Decimal("0.5")),
        "document_id": 21,
        "line_number": 2,
        "must_be_delivered": 1,
        "description": "A",
        "pay_type": "pieza",
        "tax_type_id": 5,
        "tax_perc": Decimal("0.16"),
        "cost_price": Decimal("2.5"),
        "catalog_product_id": 1,
        "qty_used": None,
    }


def test_new_product_is_inserted_once_with_its_first_unit(erp):
    new_products_df = erp.read(PRODUCTS).filter("product_id > 3")
    assert values(new_products_df, "product_id", "product_name", "unit_sale") == [
        (4, "O'Ring ñ", "caja")
    ]


def test_rejected_form_is_quarantined_with_its_payload(erp):
    (quarantined,) = collect_records(erp.read(QUARANTINE))
    assert (quarantined["guid"], quarantined["reason"]) == ("bad", "bad_quantity")
    assert "1/2" in quarantined["payload"]


def test_report_applies_last_line_per_catalog_product_and_zeroes_other_items(erp):
    items_df = erp.read(ITEMS).filter("document_id = 10")
    assert values(items_df, "line_number", "qty_requested", "quantity", "qty_used") == [
        (1, 5, 2, 2),
        (2, 3, 0, 0),
        (3, 1, 2, 2),
        (4, 4, 0, 0),
    ]
    assert values(erp.read(DOCUMENTS).filter("document_id = 11"), "activity_guid") == [
        "used"
    ]


def test_rerun_commits_nothing(spark, erp, input_dir):
    assert run_sync(spark, input_dir, erp.folder, NOW).version == erp.version == 1


def test_separate_load_and_reconcile_runs_match_single_run(
    spark, erp, input_dir, target_dir
):
    for kind in (REQUISITION, REQUISITION, USAGE, USAGE):
        incremental_erp = run_sync(spark, input_dir, target_dir, NOW, kinds=[kind])
    assert incremental_erp.version == 2
    assert collect_all_rows(incremental_erp) == collect_all_rows(erp)


def test_uncommitted_writes_from_failed_run_are_not_visible(
    spark, erp, input_dir, target_dir, monkeypatch
):
    def failing_publish(*_):
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(files, "publish_text", failing_publish)
        run_sync(spark, input_dir, target_dir, NOW)
    assert ITEMS.name in os.listdir(target_dir)
    assert collect_all_rows(
        Store(spark, target_dir, base=input_dir)
    ) == collect_all_rows(Store(spark, input_dir))
    assert collect_all_rows(
        run_sync(spark, input_dir, target_dir, NOW)
    ) == collect_all_rows(erp)


def test_empty_report_zeroes_items_but_keeps_previous_activity_guid(
    spark, tmp_path, target_dir
):
    dataset_dir = (
        workshop().submit("nothing", make_usage_report("100")).save(tmp_path / "in")
    )
    erp = run_sync(spark, dataset_dir, target_dir, NOW, kinds=[USAGE])
    assert values(erp.read(ITEMS), "qty_used") == [0, 0, 0, 0]
    assert values(erp.read(DOCUMENTS), "activity_guid") == [None, "used"]


def test_released_activities_sync_without_overwriting_newer_reports(
    spark, tmp_path, target_dir
):
    dataset = InputDataset().add_product("A").add_document(1, "100", items=[("A", 5)])
    # The truncated payloads are synthetic test data.
    dataset.submit("older", '{"GUID"').submit(
        "newer", make_usage_report("100", line("A", "2"))
    )
    dataset.submit("mended", None, folio="200").submit("hopeless", "[]")
    dataset.add_fetch("older", make_usage_report("100", line("A", "9"))).add_fetch(
        "mended", requisition()
    )
    dataset_dir = dataset.save(tmp_path / "in")
    recheck_quarantine(run_sync(spark, dataset_dir, target_dir, NOW))
    erp = sync_released(spark, dataset_dir, target_dir, NOW)
    assert values(erp.read(LEDGER), "status") == ["applied"] * 3 + ["rejected"]
    assert values(erp.read(DOCUMENTS), "folio") == ["100", "200"]
    assert values(erp.read(ITEMS), "qty_used") == [2]
    assert values(erp.read(QUARANTINE), "guid") == ["hopeless"]
    assert erp.read(RELEASED).isEmpty()


def test_orphan_report_can_be_reprocessed_after_parent_arrives(
    spark, tmp_path, target_dir
):
    dataset = InputDataset().submit("early", make_usage_report("200", line("A", "2")))
    run_sync(spark, dataset.save(tmp_path / "in"), target_dir, NOW, kinds=[USAGE])
    dataset_dir = dataset.submit("late", requisition(line("A", "5")), folio="200").save(
        tmp_path / "in"
    )
    erp = run_sync(spark, dataset_dir, target_dir, NOW, revisit=["orphan"])
    assert values(erp.read(LEDGER), "status") == ["applied", "applied"]
    assert values(erp.read(ITEMS), "qty_used") == [2]
    assert erp.read(UNMATCHED_REPORTS).isEmpty()


def test_load_range_is_idempotent(spark, input_dir, target_dir):
    for _ in range(2):
        erp = load_range(spark, input_dir, target_dir, at(0), at(1), NOW)
    assert erp.version == 1
    assert values(erp.read(RUN_LOG), "listed", "documents_added", "items_added") == [
        (8, 2, 3)
    ]


def test_range_without_new_activities_is_still_logged(spark, tmp_path, target_dir):
    dataset_dir = (
        InputDataset()
        .submit("g", requisition(line("A")))
        .add_listing("g", 1)
        .save(tmp_path / "in")
    )
    for minute in (0, 1):
        erp = load_range(
            spark, dataset_dir, target_dir, at(minute), at(minute + 1), NOW
        )
    columns = (
        "already_loaded",
        "documents_added",
        "last_document_id",
        "last_product_id",
    )
    assert values(erp.read(RUN_LOG), *columns) == [(0, 1, 1, 1), (1, 0, 1, 1)]


REQUISITION_FORM = {"form_guid": "frm-req-01", "kind": "requisition", "items_slot": 17}


def write_settings_file(tmp_path, input_dir, target_dir, **settings):
    path = tmp_path / "sync.json"
    path.write_text(json.dumps({"input": input_dir, "target": target_dir, **settings}))
    return str(path)


def test_settings_override_forms_and_codes(spark, tmp_path, input_dir, target_dir):
    codes = {ITEMS.name: {"tax_perc": "0.08"}}
    path = write_settings_file(
        tmp_path, input_dir, target_dir, forms=[REQUISITION_FORM], codes=codes
    )
    items_df = (
        run_sync_with_settings(spark, path, NOW).read(ITEMS).filter("document_id = 21")
    )
    assert set(values(items_df, "tax_perc", "pay_type", "qty_used")) == {
        (Decimal("0.08"), None, None)
    }


@pytest.mark.parametrize(
    "settings",
    [
        {"forms": [REQUISITION_FORM, REQUISITION_FORM]},
        {"forms": [REQUISITION_FORM | {"kind": "invoice"}]},
        {"forms": [REQUISITION_FORM | {"items_slot": -1}]},
        {"forms": [REQUISITION_FORM], "codes": {ITEMS.name: {"colour": 1}}},
        {"froms": [REQUISITION_FORM]},
    ],
)
def test_invalid_settings_raise_before_writing(
    spark, tmp_path, input_dir, target_dir, settings
):
    path = write_settings_file(tmp_path, input_dir, target_dir, **settings)
    with pytest.raises(SettingsError):
        run_sync_with_settings(spark, path, NOW)
    assert not os.path.exists(target_dir)


def test_validation_uses_raw_payload_text(spark, tmp_path, target_dir):
    template = json.dumps(requisition(line("A", "QUANTITY")))
    dataset = InputDataset()
    for guid, payload in {
        "decimal": template.replace('"QUANTITY"', "2.50"),
        "exponent": template.replace('"QUANTITY"', "1e3"),
        "five places": template.replace('"QUANTITY"', "0.75000"),
        "key after": template.replace("QUANTITY", "1") + ',"x":1',
        "markup after": template.replace("QUANTITY", "1") + ',"closed":true}<html>',
        "repeated key": template.replace("QUANTITY", "1").replace(
            '"q0"', '"q0","k":1,"k":2'
        ),
    }.items():
        dataset.submit(guid, payload)
    erp = run_sync(
        spark, dataset.save(tmp_path / "in"), target_dir, NOW, kinds=[REQUISITION]
    )
    assert values(erp.read(LEDGER), "guid", "reason") == [
        ("decimal", None),
        ("exponent", "bad_quantity"),
        ("five places", "bad_quantity"),
        ("key after", "malformed_json"),
        ("markup after", "malformed_json"),
        ("repeated key", None),
    ]
    assert values(erp.read(ITEMS), "quantity") == [1, 2.5]
