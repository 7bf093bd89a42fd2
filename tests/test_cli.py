"""Tests that CLI commands run the corresponding jobs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldwright.cli import main
from fieldwright.plans.staging import STAGING
from fieldwright.sources.archive import read_archive
from fieldwright.sources.store import Store
from fieldwright.tables import DOCUMENTS, FEED, SERVICE_EVENTS
from tests.support.compare import values
from tests.support.world import START_TIME, InputDataset, line, requisition, write_table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def input_dir(tmp_path):
    dataset = (
        InputDataset().add_product("A", 10).submit("g", requisition(line("A", "3")))
    )
    dataset.add(
        SERVICE_EVENTS, event_id=1, site_name="Añil", date_doc_delivery=START_TIME
    )
    return dataset.save(tmp_path / "in")


@pytest.fixture
def service_file(tmp_path):
    """Write a dummy service config whose URLs point to canned response files; return its path."""
    responses = {
        "login_url": {"AccessToken": "token"},
        "list_url": [{"GUID": "polled", "Consecutive": "7"}],
        "activity_url": requisition(line("A", "3")),
        "location_url": {"Values": [{"Value": "CC-1"}]},
    }
    settings = {"user": "ana", "password": "secret"}
    for name, response in responses.items():
        (tmp_path / name).write_text(json.dumps(response))
        settings[name] = (tmp_path / name).as_uri()
    (tmp_path / "service.json").write_text(json.dumps(settings))
    return f"{tmp_path}/service.json"


def test_retry_refetches_and_syncs_rejected_record(
    spark, service_file, tmp_path, target_dir
):
    dataset = InputDataset().submit("g", None)
    write_table(FEED, dataset.rows[FEED], tmp_path / "inbox" / "1.parquet")
    path_args = f"--input {dataset.save(tmp_path / 'in')} --target {target_dir}"
    stream_args = f"--source {tmp_path}/inbox --checkpoint {tmp_path}/checkpoint --once"
    main(f"follow-feed {path_args} {stream_args}".split())
    assert Store(spark, target_dir).read(DOCUMENTS).isEmpty()
    main(f"retry-rejected {path_args} --service {service_file}".split())
    assert values(Store(spark, target_dir).read(DOCUMENTS), "activity_guid") == ["g"]


def test_archive_writes_selected_day(spark, input_dir, target_dir):
    date_args = ["--start", "2019-09-05", "--end", "2019-09-05"]
    main(["archive", "--input", input_dir, "--output", target_dir, *date_args])
    assert values(read_archive(spark, target_dir), "guid") == ["g"]


def test_query_can_read_sync_target(input_dir, target_dir, tmp_path, capsys):
    main(
        ["sync", "--input", input_dir, "--target", target_dir, "--kinds", "requisition"]
    )
    assert "applied" in capsys.readouterr().out
    main(
        [
            "query",
            "requisition_valuation",
            "--input",
            target_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(tmp_path / "out")["net_cost"].to_pylist() == [30]


def test_stage_loads_selected_window(spark, input_dir, target_dir):
    window_args = ["--start", "2019-09-05", "--end", START_TIME.isoformat()]
    main(
        ["stage", "--input", input_dir, "--target", target_dir, "--clear", *window_args]
    )
    assert values(Store(spark, target_dir).read(STAGING), "guid") == ["g"]


def test_report_events_writes_text_file(input_dir, target_dir):
    report_args = ["--delivered-at", START_TIME.isoformat(), "--columns", "5", "3", "1"]
    main(["report-events", "--input", input_dir, "--output", target_dir, *report_args])
    (text_file,) = Path(target_dir).glob("*.txt")
    assert text_file.read_text(encoding="utf-8") == "Añil - null - 1\n"


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert (
        "folio_gaps: Runs of the service's running numbers" in capsys.readouterr().out
    )
