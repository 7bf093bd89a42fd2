"""Tests for store commits, the scratch directory and the payload archive."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import raise_error

from fieldwright.operators.narrowing import KeyFilter
from fieldwright.scratch import materialize, scratch_path, scratch_scope
from fieldwright.sources.archive import archive_payloads, read_archive
from fieldwright.sources.changes import (
    append_rows,
    delete_rows,
    replace_rows,
    update_rows,
    upsert_rows,
)
from fieldwright.sources.parts import MERGE_FROM
from fieldwright.sources.store import ConcurrentCommitError, Store
from fieldwright.tables import FEED, PAYLOADS, Table
from tests.support.compare import values
from tests.support.world import at, create_df, write_table

STOCK = Table("stock", key=("id",), columns={"id": "bigint", "amount": "bigint"})


@pytest.fixture
def input_dir(tmp_path):
    write_table(
        STOCK,
        [{"id": n, "amount": 0} for n in range(4)],
        f"{tmp_path}/in/stock.parquet",
    )
    return f"{tmp_path}/in"


@pytest.fixture
def stock(spark):
    return lambda amounts: create_df(spark, "id bigint, amount bigint", amounts.items())


def content(store):
    return values(store.read(STOCK), "id", "amount")


def test_changes_apply_in_order_across_compactions(spark, stock, input_dir, target_dir):
    rng, expected = random.Random(3), dict.fromkeys(range(4), 0)
    for step in range(1, 9):
        deletes, upserts = (
            dict.fromkeys(rng.sample(range(9), 2), step) for _ in range(2)
        )
        expected = {
            key: amount for key, amount in expected.items() if key not in deletes
        }
        appends = {min(deletes): -step}
        expected |= appends | upserts
        changes = [delete_rows, append_rows, upsert_rows]
        changes = [
            op(STOCK, stock(rows))
            for op, rows in zip(changes, (deletes, appends, upserts))
        ]
        if step == 5:
            changes, expected = [replace_rows(STOCK, stock({1: 1}))], {1: 1}
        Store(spark, target_dir, base=input_dir).commit(changes)
        if step % 3 == 0:
            Store(spark, target_dir).rewrite([STOCK])
        assert content(Store(spark, target_dir)) == sorted(expected.items())
    assert content(Store(spark, input_dir)) == [(n, 0) for n in range(4)]


def test_empty_changes_add_no_files_to_later_reads(spark, stock, input_dir, target_dir):
    store = Store(spark, target_dir, base=input_dir)
    store.commit([append_rows(STOCK, stock({7: 1}))])
    files_before = sorted(store.read(STOCK).inputFiles())
    empty_df = stock({7: 2}).filter("id < 0")
    changes = [op(STOCK, empty_df) for op in (append_rows, upsert_rows, delete_rows)]
    store.commit(changes, {"q": 3})
    store = Store(spark, target_dir)
    assert sorted(
        store.read(STOCK).inputFiles()
    ) == files_before and store.progress == {"q": 3}

    store.commit([delete_rows(STOCK, empty_df), upsert_rows(STOCK, stock({7: 5}))])
    assert content(store) == [*((n, 0) for n in range(4)), (7, 5)]
    store.commit([replace_rows(STOCK, empty_df)])
    assert content(store) == []


def test_read_results_are_independent_of_commit_count_and_compaction(
    spark, stock, target_dir
):
    store = Store(spark, target_dir)
    store.commit(
        [append_rows(STOCK, stock({100: 0})), delete_rows(STOCK, stock({100: 0}))]
    )
    for step in range(50):
        store.commit([append_rows(STOCK, stock({step: step}))])
    for max_files in (2 * MERGE_FROM, 1, 1):
        store = Store(spark, target_dir)
        assert store.highest_id("id", STOCK) == 100
        assert values(store.read_all_versions(STOCK), "id") == [*range(50), 100]
        assert values(store.read_appended(STOCK, after_version=11), "id") == [
            *range(10, 50)
        ]
        assert content(store) == [(step, step) for step in range(50)]
        assert len(store.read(STOCK).inputFiles()) <= max_files
        store.rewrite([STOCK])


def test_highest_id_tracks_new_commits_to_target_and_base(spark, stock, tmp_path):
    base_dir = f"{tmp_path}/lower"
    overlay_dir = f"{tmp_path}/upper"
    Store(spark, base_dir).commit([append_rows(STOCK, stock({3: 0}))])
    store = Store(spark, overlay_dir, base=base_dir)
    assert store.highest_id("id", STOCK) == 3
    store.commit([append_rows(STOCK, stock({7: 0}))])
    assert Store(spark, overlay_dir).highest_id("id", STOCK) == 7
    Store(spark, base_dir).commit([append_rows(STOCK, stock({9: 0}))])
    store = Store(spark, overlay_dir)
    assert store.highest_id("id", STOCK) == 9
    store.commit(
        [append_rows(STOCK, stock({12: 0})), delete_rows(STOCK, stock({12: 0}))]
    )
    store.rewrite([STOCK])
    assert Store(spark, overlay_dir).highest_id("id", STOCK) == 12


def test_read_matching_returns_current_rows_for_any_column(
    spark, stock, input_dir, target_dir
):
    store = Store(spark, target_dir, base=input_dir)
    store.commit(
        [
            update_rows(STOCK, stock({0: 5}), ["amount"]),
            delete_rows(STOCK, stock({1: 0})),
        ]
    )
    key_filter = KeyFilter(spark.range(2))
    assert values(store.read_matching(STOCK, "id", key_filter), "id", "amount") == [
        (0, 5)
    ]
    assert values(store.read_matching(STOCK, "amount", key_filter), "id") == [2, 3]
    versions_df = store.read_matching(STOCK, "amount", key_filter, all_versions=True)
    assert values(versions_df, "id") == [0, 1, 2, 3]


def test_commit_is_atomic_when_a_change_fails(spark, stock, input_dir, target_dir):
    failing_df = stock({9: 9}).repartition(2).withColumn("amount", raise_error("stop"))
    with pytest.raises(Exception, match="stop"):
        changes = [append_rows(STOCK, stock({8: 8})), append_rows(STOCK, failing_df)]
        Store(spark, target_dir, base=input_dir).commit(changes)
    assert len(content(Store(spark, target_dir, base=input_dir))) == 4


def test_stale_store_keeps_its_snapshot_and_cannot_commit(spark, stock, target_dir):
    store = Store(spark, target_dir)
    stale_store = Store(spark, target_dir)
    store.commit([append_rows(STOCK, stock({1: 1}))])
    assert content(stale_store) == []
    with pytest.raises(ConcurrentCommitError):
        stale_store.commit([append_rows(STOCK, stock({2: 2}))])
    assert content(Store(spark, target_dir)) == [(1, 1)]


def test_target_can_be_the_base_of_another_store(
    spark, stock, input_dir, target_dir, tmp_path
):
    Store(spark, target_dir, base=input_dir).commit([upsert_rows(STOCK, stock({0: 5}))])
    overlay_store = Store(spark, f"{tmp_path}/upper", base=target_dir)
    overlay_store.commit([delete_rows(STOCK, stock({1: 0, 2: 0}))])
    assert content(overlay_store) == [(0, 5), (3, 0)]
    assert overlay_store.read_all_versions(STOCK).count() == 5


def test_invalid_directories_and_missing_tables_raise(
    spark, stock, input_dir, target_dir
):
    Store(spark, target_dir, base=input_dir).commit([append_rows(STOCK, stock({}))])
    with pytest.raises(ValueError, match="was built on"):
        Store(spark, target_dir, base=f"{input_dir}-other")
    with pytest.raises(ValueError, match="both input and target"):
        Store(spark, input_dir, base=input_dir)
    with pytest.raises(FileNotFoundError, match=FEED.name):
        Store(spark, target_dir).read(FEED)


def test_scratch_scope_removes_only_its_own_data(spark, stock):
    outer_df = materialize(stock({1: 1}))
    with scratch_scope(spark):
        paths = [
            Path(urlparse(uri).path) for uri in materialize(stock({2: 2})).inputFiles()
        ]
        assert all(path.exists() for path in paths)
    assert paths and not any(path.exists() for path in paths)
    assert outer_df.count() == 1


def test_scratch_path_is_under_the_shared_checkpoint_dir(spark):
    path = scratch_path(spark, "rows")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_rearchiving_a_day_overwrites_only_that_partition(spark, target_dir):
    ddl = "fetch_id bigint, guid string, fetched_at timestamp_ntz, payload string"
    fetched_at = at(0).replace(microsecond=1)
    first_day_rows = [
        (1, "a", fetched_at, ""),
        (2, "a", fetched_at, None),
        (3, "b", fetched_at, 'ñ\n"\\u0041\u2028'),
    ]
    replacement_rows = [(5, "d", at(1440), "{}")]
    assert read_archive(spark, target_dir).isEmpty()
    archive_payloads(
        create_df(spark, ddl, [*first_day_rows, (4, "c", at(1440), "{")]), target_dir
    )
    archive_payloads(create_df(spark, ddl, replacement_rows), target_dir)
    assert (
        values(read_archive(spark, target_dir), *PAYLOADS.columns)
        == first_day_rows + replacement_rows
    )
    assert len(list(Path(target_dir).glob("fetch_day=*"))) == 2
