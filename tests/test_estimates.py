"""Tests that approximate counts and quantiles stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import partial

import pytest

from fieldwright.duckdb_sql import build_sql
from fieldwright.queries.streams import approx_frequent_products
from fieldwright.reports.feed import approx_upload_delay
from fieldwright.sources.store import Store
from fieldwright.streaming.payloads import FREQUENT_PRODUCTS, start_frequent_products
from fieldwright.streaming.runner import ReplaySource, replay
from fieldwright.tables import FEED, PAYLOADS
from tests.support.compare import run_sql
from tests.support.world import InputDataset, line, requisition


@pytest.fixture(params=["sample", "messy"])
def folder(request, tables_at, messy_dir):
    return tables_at("sf0.1") if request.param == "sample" else messy_dir


def test_delay_percentiles(spark, folder):
    delays_by_scope = defaultdict(list)
    for row in run_sql(folder, build_sql("first_listings")):
        if row["created_on"] and row["visible_at"]:
            for scope in (str(row["created_on"].date()), "all"):
                delays_by_scope[scope].append(
                    (row["visible_at"] - row["created_on"]).total_seconds()
                )

    rows = approx_upload_delay(spark, folder).collect()
    assert Counter(row.scope for row in rows) == dict.fromkeys(delays_by_scope, 4)
    for row in rows:
        delays = sorted(delays_by_scope[row.scope])
        assert (row.activities, row.over_lookback) == (
            len(delays),
            sum(d > 600 for d in delays),
        )
        delay = row.delay_seconds
        ranks = range(bisect_left(delays, delay), bisect_right(delays, delay))
        expected_rank = row.percentile / 100 * len(delays)
        assert (
            min(abs(rank + 1 - expected_rank) for rank in ranks)
            <= 0.005 * len(delays) + 1
        )


def assert_frequent_products(actual_df, folder, min_share):
    counts = Counter(
        row["product_name"] for row in run_sql(folder, build_sql("payload_lines"))
    )
    del counts[None]
    total, rows = counts.total(), actual_df.collect()
    heavy_hitters = {
        name for name, count in counts.items() if count >= min_share * total
    }
    assert heavy_hitters and heavy_hitters <= {row.product_name for row in rows}
    for row in rows:
        assert row.total_mentions == total
        assert counts[row.product_name] >= min_share / 2 * total
        assert abs(row.mentions - counts[row.product_name]) <= min_share / 4 * total


def test_frequent_products(spark, folder):
    assert_frequent_products(
        approx_frequent_products(spark, folder), folder, min_share=0.002
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    dataset = InputDataset()
    for n in range(600):
        rare_lines = [line(f"rare {n} {k}") for k in range(18)]
        dataset.add_fetch(
            "g", requisition(*rare_lines, line("always"), line(f"often {n % 3}"))
        )
    folder = dataset.save(tmp_path)
    payload_source = ReplaySource(Store(spark, folder).read(PAYLOADS), "fetch_id")
    target = replay(
        partial(start_frequent_products, min_share=0.05), folder, payload_source
    )
    assert_frequent_products(target.read(FREQUENT_PRODUCTS), folder, min_share=0.05)
