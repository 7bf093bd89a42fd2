"""Test small-file compaction, partition pruning and rewrites of a target whose base changes."""

import random
from collections import Counter

import pytest

from fieldwright.operators.narrowing import KeyFilter
from fieldwright.sources import parts
from fieldwright.sources.changes import (
    append_rows,
    delete_rows,
    update_rows,
    upsert_rows,
)
from fieldwright.sources.parts import MAX_MERGE_SETTING, MERGE_FROM, PARTITION_SETTING
from fieldwright.sources.store import Store
from fieldwright.tables import TIME, Table
from tests.support.compare import values
from tests.support.fixtures import configured
from tests.support.world import at, create_df, write_table

BINS = Table(
    "bins", ("id",), {"id": "bigint", "label": "string"}, looked_up_by=("id", "label")
)
LABELS = Table("labels", ("label",), BINS.columns)


@pytest.fixture
def bins(spark):
    return lambda labels: create_df(
        spark, "id bigint, label string", labels.items()
    ).coalesce(1)


def create_labeled_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", "concat('ñ', id) AS label"
    )


def matching(store, table, column, *keys, **options):
    key_filter = KeyFilter(
        create_df(store.spark, f"key {table.columns[column]}", zip(keys))
    )
    return store.read_matching(table, column, key_filter, **options)


@pytest.mark.parametrize("partition_bytes", [2**26, 4000])
def test_compaction_preserves_query_results(
    spark, bins, tmp_path, target_dir, monkeypatch, partition_bytes
):
    monkeypatch.setattr(parts, "MERGE_FROM", 5)
    rng, expected = random.Random(5), {None: "a", 0: "a", 1: "b", 2: "c"}
    rows = [{"id": key, "label": label} for key, label in expected.items()]
    write_table(BINS, rows, tmp_path / "in" / "bins.parquet")
    with configured(spark, {PARTITION_SETTING: partition_bytes}):
        for step in range(1, 7):
            deleted_id, upserted_id = rng.sample([None, *range(5)], 2)
            expected.pop(deleted_id, None)
            updated_id = rng.choice([*expected])
            new_labels = [
                {key: rng.choice("abc")} for key in (updated_id, upserted_id, 9 + step)
            ]
            changes = [
                update_rows(BINS, bins(new_labels[0]), ["label"]),
                upsert_rows(BINS, bins(new_labels[1])),
            ]
            changes += [
                append_rows(BINS, bins(new_labels[2])),
                delete_rows(BINS, bins({deleted_id: None})),
            ]
            Store(spark, target_dir, base=f"{tmp_path}/in").commit(changes)
            expected |= new_labels[0] | new_labels[1] | new_labels[2]

            store = Store(spark, target_dir)
            for rows, predicate in [
                (store.read(BINS), lambda row: True),
                (
                    matching(store, BINS, "id", 1, 2, 11),
                    lambda row: row[0] in (1, 2, 11),
                ),
                (matching(store, BINS, "label", "a"), lambda row: row[1] == "a"),
            ]:
                actual = values(rows, "id", "label")
                assert Counter(actual) == Counter(filter(predicate, expected.items()))
        assert values(store.read_appended(BINS, after_version=2), "id") == [
            12,
            13,
            14,
            15,
        ]
        assert store.read_all_versions(BINS).count() == 4 + 3 * 6


def test_key_lookup_prunes_hash_partitions(spark, target_dir):
    with configured(spark, {PARTITION_SETTING: 10_000}):
        store = Store(spark, target_dir, writer="stream")
        store.commit([append_rows(LABELS, create_labeled_range_df(spark, 0, 10_000))])
    assert len(store.read(LABELS).inputFiles()) >= 8
    matched_df = matching(store, LABELS, "label", "ñ77", "unknown")
    assert values(matched_df, "id") == [77] and len(matched_df.inputFiles()) <= 2


def test_full_parts_are_not_compacted_or_scanned_for_newer_ids(spark, target_dir):
    store = Store(spark, target_dir)
    with configured(spark, {PARTITION_SETTING: 50_000, MAX_MERGE_SETTING: 100_000}):
        store.commit([append_rows(BINS, create_labeled_range_df(spark, 0, 20_000))])
        old_files = set(store.read(BINS).inputFiles())
        for start_id in range(20_000, 20_000 + 3 * MERGE_FROM, MERGE_FROM):
            single_row_dfs = (
                create_labeled_range_df(spark, n, n + 1)
                for n in range(start_id, start_id + MERGE_FROM)
            )
            store.commit([append_rows(BINS, df) for df in single_row_dfs])
    files = set(store.read(BINS).inputFiles())
    assert old_files < files and len(files) == 2 + MERGE_FROM
    recent_df = matching(store, BINS, "id", 20_001)
    assert values(recent_df, "label") == ["ñ20001"] and not old_files & set(
        recent_df.inputFiles()
    )


def test_time_range_read_prunes_earlier_parts(spark, target_dir):
    ticks_table = Table("ticks", ("time",), {"time": TIME})
    store = Store(spark, target_dir)
    with configured(spark, {PARTITION_SETTING: 1}):
        for minutes in ([0, 1.01], [2, 3]):
            store.commit(
                [
                    append_rows(
                        ticks_table,
                        create_df(spark, f"time {TIME}", zip(map(at, minutes))),
                    )
                ]
            )
    assert values(store.read_from(ticks_table, "time", at(1.01)), "time") == [
        at(1.01),
        at(2),
        at(3),
    ]
    recent_df = store.read_from(ticks_table, "time", at(2))
    assert 2 * len(recent_df.inputFiles()) == len(store.read(ticks_table).inputFiles())


def test_read_foreign_returns_rows_from_other_writers_since_mark(
    spark, bins, target_dir
):
    Store(spark, target_dir).commit([append_rows(BINS, bins({1: "before"}))])
    mark = Store(spark, target_dir).mark(BINS)
    key_filter = KeyFilter(spark.range(9))
    stream_store = Store(spark, target_dir, writer="stream")
    stream_store.commit([append_rows(BINS, bins({2: "own"}))])
    stream_store.rewrite([BINS])
    assert not stream_store.read_foreign(BINS, mark, "id", key_filter).inputFiles()
    Store(spark, target_dir).commit([append_rows(BINS, bins({3: "other"}))])
    stream_store = Store(spark, target_dir, writer="stream")
    assert values(stream_store.read_foreign(BINS, mark, "id", key_filter), "label") == [
        "other"
    ]


@pytest.mark.parametrize("base_kind", ["input folder", "target"])
def test_rewrite_preserves_query_results_as_base_changes(
    spark, bins, tmp_path, base_kind
):
    base_dir = f"{tmp_path}/base"

    def write_to_base(labels):
        if base_kind == "target":
            Store(spark, base_dir).commit([upsert_rows(BINS, bins(labels))])
        else:
            bins(labels).write.mode("append").parquet(f"{base_dir}/bins.parquet")

    def query_target(name):
        store = Store(spark, f"{tmp_path}/{name}")
        matched_df = matching(store, BINS, "label", "b")
        dfs = store.read(BINS), store.read_all_versions(BINS), matched_df
        return store.highest_id("id", BINS), [values(df, "id", "label") for df in dfs]

    write_to_base({1: "a", 2: "b", 3: "b"})
    for name in ("plain", "rewritten"):
        changes = [
            update_rows(BINS, bins({1: "b"}), ["label"]),
            delete_rows(BINS, bins({2: None})),
        ]
        Store(spark, f"{tmp_path}/{name}", base=base_dir).commit(changes)
    for max_id, labels in [(4, {4: "b"}), (5, {2: "b", 3: "c", 5: "a"})]:
        Store(spark, f"{tmp_path}/rewritten").rewrite([BINS])
        assert query_target("rewritten") == query_target("plain")
        write_to_base(labels)
        assert (
            query_target("rewritten") == query_target("plain")
            and query_target("plain")[0] == max_id
        )
