"""Tests that incremental ingestion copies each input file once without changing read results."""

import os
import random
from collections import Counter

import pytest

from fieldwright import files
from fieldwright.operators.narrowing import KeyFilter
from fieldwright.sources import parts
from fieldwright.sources.changes import (
    append_rows,
    delete_rows,
    replace_rows,
    update_rows,
)
from fieldwright.sources.parts import MERGE_FROM, PARTITION_SETTING
from fieldwright.sources.store import Store
from fieldwright.tables import Table
from tests.support.compare import values
from tests.support.fixtures import configured
from tests.support.world import create_df, write_table

BINS = Table(
    "bins", ("id",), {"id": "bigint", "label": "string"}, looked_up_by=("id", "label")
)


class IncrementalInput:
    """An input table with one file per row, and a target store that uses it as its base."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.files = []

    def add(self, *ids, label="new"):
        for key in ids:
            self.files.append(
                f"{self.folder}/in/bins.parquet/row [{len(self.files)}].parquet"
            )
            write_table(BINS, [{"id": key, "label": label}], self.files[-1])
            os.utime(self.files[-1], (len(self.files),) * 2)

    def target(self):
        return Store(self.spark, f"{self.folder}/target", base=f"{self.folder}/in")

    def rows(self, *rows):
        return create_df(self.spark, "id bigint, label string", rows).coalesce(1)

    def matching(self, column, *keys):
        key_filter = KeyFilter(
            create_df(self.spark, f"key {BINS.columns[column]}", zip(keys))
        )
        return self.target().read_matching(BINS, column, key_filter)


@pytest.fixture
def bins(spark, tmp_path):
    return IncrementalInput(spark, tmp_path)


def count_input_files(df):
    return sum("/in/" in path for path in df.inputFiles())


def test_files_are_ingested_at_threshold_and_newer_files_are_read_in_place(bins):
    bins.add(*range(1, MERGE_FROM))
    bins.target().take_in([BINS])
    assert bins.target().version == 0
    bins.add(0)
    watermark = bins.target().mark(BINS)
    bins.target().take_in([BINS])
    assert bins.target().mark(BINS) == watermark
    bins.add(99)
    df = bins.target().read(BINS)
    assert values(df, "id") == [*range(MERGE_FROM), 99] and count_input_files(df) == 1


def test_large_input_file_is_partitioned_for_lookups(bins, tmp_path):
    rows = [{"id": key, "label": f"bin {key}"} for key in range(10_000)]
    write_table(BINS, rows, tmp_path / "in" / "bins.parquet")
    with configured(bins.spark, {PARTITION_SETTING: 15_000}):
        bins.target().take_in([BINS])
    matched_df = bins.matching("id", 77)
    assert len(bins.target().read(BINS).inputFiles()) >= 5
    assert (
        values(matched_df, "label") == ["bin 77"] and len(matched_df.inputFiles()) == 1
    )


def test_ingestion_merges_and_compaction_preserve_read_results(bins, monkeypatch):
    monkeypatch.setattr(parts, "MERGE_FROM", 3)
    rng, input_ids, overrides = random.Random(3), [], {}
    for step in range(4):
        # Updated or deleted IDs reappear in the input; those input rows must stay masked.
        batch_ids = [None, *overrides, *rng.choices(range(12), k=MERGE_FROM)]
        bins.add(*batch_ids)
        bins.target().take_in([BINS])
        bins.add(20 + step)
        input_ids += [*batch_ids, 20 + step]

        expected = [(key, "new") for key in input_ids if key not in overrides]
        expected += [(key, label) for key, label in overrides.items() if label]
        assert Counter(values(bins.target().read(BINS), "id", "label")) == Counter(
            expected
        )
        matched_counts = Counter(values(bins.matching("label", "new"), "id", "label"))
        assert matched_counts == Counter(row for row in expected if row[1] == "new")

        updated_id, deleted_id = rng.sample(
            sorted(set(input_ids) - {None, *overrides}), 2
        )
        overrides |= {updated_id: "updated", deleted_id: None}
        update = update_rows(BINS, bins.rows((updated_id, "updated")), ["label"])
        bins.target().commit([update, delete_rows(BINS, bins.rows((deleted_id, None)))])
        if step == 1:
            bins.target().rewrite([BINS])
    assert bins.target().read_all_versions(BINS).count() == len(input_ids) + 4


def test_tombstone_masks_row_ingested_after_compaction(bins):
    bins.add(1)
    bins.target().commit([delete_rows(BINS, bins.rows((1, None)))])
    bins.target().rewrite([BINS])
    bins.add(*range(1, MERGE_FROM + 1))
    bins.target().take_in([BINS])
    df = bins.target().read(BINS)
    assert (
        values(df, "id") == [*range(2, MERGE_FROM + 1)] and count_input_files(df) == 0
    )


@pytest.mark.parametrize("event", ["replaced", "removed", "backdated"])
def test_non_append_input_change_invalidates_ingested_copy(bins, event, caplog):
    bins.add(*range(MERGE_FROM))
    target = bins.target()
    target.highest_id("id", BINS)
    target.take_in([BINS])
    if event == "replaced":
        write_table(BINS, [{"id": 99, "label": "new"}], bins.files[0])
    elif event == "removed":
        bins.add(99)
        os.remove(bins.files[0])
    else:
        bins.add(99)
        os.utime(bins.files[-1], (0, 0))
    bins.target().take_in([BINS])
    assert "compact to copy it again" in caplog.text
    first_id = 0 if event == "backdated" else 1
    assert values(bins.target().read(BINS), "id") == [*range(first_id, MERGE_FROM), 99]
    assert bins.target().highest_id("id", BINS) == 99


def test_file_added_during_compaction_is_read_once(bins):
    bins.add(1)
    target = bins.target()
    target.mark(BINS)
    bins.add(2)
    target.rewrite([BINS])
    assert values(bins.target().read(BINS), "id") == [1, 2]


def test_overwritten_table_does_not_ingest_input_files(bins):
    bins.add(*range(MERGE_FROM))
    bins.target().commit([replace_rows(BINS, bins.rows((99, "only")))])
    bins.target().take_in([BINS])
    assert values(bins.target().read(BINS), "id") == [99]


def test_incremental_read_skips_files_before_watermark(bins):
    bins.add(*range(MERGE_FROM), label="old")
    watermark = bins.target().mark(BINS)
    key_filter = KeyFilter(bins.spark.range(50, 52))
    bins.add(50)
    assert (
        count_input_files(bins.target().read_foreign(BINS, watermark, "id", key_filter))
        == 1
    )
    bins.target().take_in([BINS])
    bins.add(51)
    new_rows_df = bins.target().read_foreign(BINS, watermark, "id", key_filter)
    assert values(new_rows_df, "id") == [50, 51] and count_input_files(new_rows_df) == 1


def test_skips_file_listing_when_reader_tracks_input_itself(bins, monkeypatch):
    bins.add(1)
    watermark = [*bins.target().mark(BINS)[:-1], None]
    bins.add(2)
    bins.target().commit([append_rows(BINS, bins.rows((3, "by a job")))])
    monkeypatch.delattr(files, "data_files")
    stream_store = Store(bins.spark, bins.target().folder, writer="stream")
    new_rows_df = stream_store.read_foreign(
        BINS, watermark, "id", KeyFilter(bins.spark.range(9))
    )
    assert values(new_rows_df, "id") == [3]


def test_supports_initially_empty_partitioned_input(bins, tmp_path):
    folder = tmp_path / "in" / "bins.parquet"
    folder.mkdir(parents=True)
    bins.target().rewrite([BINS])
    rows = [(key, "new") for key in range(MERGE_FROM + 1)]
    bins.rows(*rows[1:]).write.parquet(str(folder), "append", partitionBy="id")
    bins.target().take_in([BINS])
    bins.rows(rows[0]).write.parquet(str(folder), "append", partitionBy="id")
    df = bins.target().read(BINS)
    assert values(df, "id", "label") == rows and count_input_files(df) == 1
