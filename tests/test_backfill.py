"""Tests for backfilling a historical time range from the service."""

from datetime import timedelta

import pytest

from fieldwright.plans.backfill import FAILED_WINDOWS, backfill
from fieldwright.plans.sync import LEDGER, run_sync
from fieldwright.sources.polling import PollSchedule
from fieldwright.sources.service import ServiceError
from fieldwright.sources.store import Store
from fieldwright.tables import FEED, ITEMS, POSITION_BITS
from tests.support.compare import values
from tests.support.service import FakeService
from tests.support.world import NOW, InputDataset, at, line, make_usage_report

BACKFILL_CHUNK_DURATION = timedelta(minutes=4)


@pytest.fixture
def service(tmp_path):
    return FakeService(str(tmp_path / "requests.log"))


def test_requests_only_given_range_and_missing_details(
    spark, service, tmp_path, target_dir
):
    input_dir = (
        InputDataset().add_document(1, activity_guid="use").save(tmp_path / "in")
    )
    target = Store(spark, target_dir, base=input_dir)
    backfill(service, target, at(0.5), at(9), NOW, BACKFILL_CHUNK_DURATION)
    assert service.windows() == [(at(0.5), at(4)), (at(4), at(8)), (at(8), at(9))]
    outcomes = values(target.read(LEDGER), "guid", "status")
    assert outcomes == [("req", "applied"), ("use", "registered")]

    backfill(service, target, at(0.5), at(9), NOW)
    assert target.version == 1 and service.requests() == ["req", "site"]


def test_failed_window_is_recorded_until_retry_succeeds(
    spark, service, tmp_path, target_dir
):
    target = Store(spark, target_dir, base=InputDataset().save(tmp_path / "in"))
    service.broken = (at(4), "site")
    with pytest.raises(ServiceError, match="site"):
        backfill(service, target, at(0), at(8), NOW, BACKFILL_CHUNK_DURATION)
    assert target.version == 0
    for service.broken, failed_windows, qty_used in [
        ((at(4),), [at(0)], None),
        ((), [], 2),
    ]:
        backfill(service, target, at(0), at(8), NOW, BACKFILL_CHUNK_DURATION)
        assert values(target.read(FAILED_WINDOWS), "window_from") == failed_windows
        assert values(target.read(ITEMS), "qty_used") == [qty_used]


def test_backfill_does_not_overwrite_newer_live_report(
    spark, service, tmp_path, target_dir
):
    dataset = InputDataset().add_product("A").add_document(1, "req", items=[("A", 5)])
    dataset.submit("later", make_usage_report("req", line("A", "3")), minute=60)
    poll_second = PollSchedule(at(0), zone="Asia/Tokyo").second_of(at(60))
    dataset.rows[FEED][0]["seq"] = (poll_second << POSITION_BITS) + 1
    target = run_sync(spark, dataset.save(tmp_path / "in"), target_dir, NOW)
    backfill(service, target, at(0), at(2), NOW, zone="Asia/Tokyo")
    outcomes = values(target.read(LEDGER), "guid", "status")
    assert outcomes == [("later", "applied"), ("use", "applied")]
    assert values(target.read(ITEMS), "qty_used") == [3]
