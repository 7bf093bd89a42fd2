"""Tests for the queries and the corpus pipeline on sample tables and edge-case input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from random import Random

import duckdb
import pytest
from pyspark.sql.functions import avg, col, create_map, lit
from xxhash import xxh64_hexdigest

import corpus_pipeline
from fieldwright.duckdb_sql import build_sql
from fieldwright.llm import queries
from fieldwright.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    save_corpus,
)
from tests.support.compare import assert_same_rows, collect_records, values

QUERIES = [
    queries.license_report,
    queries.shard_placement,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.secret_report,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.document_tokens,
    queries.source_mix,
    queries.tokenizer_alignment,
    queries.common_line_removal,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """alignment bits copies count deduped draw fingerprint groups key labels length licenses
    links marks mix overlap quality rank row score secrets shard size statistics support target
    tokens toxic toxicity weight words""".split()


def run_queries(spark, folder, query_fns):
    with ThreadPoolExecutor(max_workers=6) as pool:
        return list(
            pool.map(lambda query: collect_records(query(spark, folder)), query_fns)
        )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.common_line_removal, "common_line_removal"),
        (queries.license_report, "base_notice_places"),
        (queries.quality_verdicts, "repetition_counts"),
        (queries.secret_report, "secret_pattern_counts"),
        (queries.source_mix, "source_targets"),
    ],
)
def test_query_matches_duckdb_reference(spark, tables_at, query, sql):
    folder = tables_at("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = connection.sql(build_sql(sql))
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, folder).select(*expected[0]), expected)


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, tables_at, query, label):
    folder = tables_at("sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")
    held_out_df = query(spark, folder).filter("held_out").join(labels_df, "doc_id")
    accuracy = avg((col("predicted") == col(label)).cast("int")).alias("right")
    assert min(values(held_out_df.groupBy(label).agg(accuracy), "right")) >= 0.9


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, tables_at, tmp_path, query):
    folder = tables_at("sf0.001")
    docs, labels = (
        collect_records(queries.read_table(spark, folder, t))
        for t in ("documents", "labels")
    )
    scores = collect_records(query(spark, folder))
    held_out_ids = {row["doc_id"] for row in scores if row["held_out"]}
    label_overrides = {"quality": 0, "toxic": 1}
    corrupted_labels = [
        row | label_overrides if row["doc_id"] in held_out_ids else row
        for row in labels
    ]
    assert_same_rows(
        query(spark, save_corpus(tmp_path, docs, corrupted_labels)), scores
    )


def test_secret_report_lists_and_hashes_spans(spark, tmp_path):
    # These credentials are made up for the test.
    text = f'😀 Token = "{"0a" * 16}" AKIAAAAAAAAAAAAA secret: short'
    (row,) = collect_records(
        queries.secret_report(spark, save_corpus(tmp_path, [{"text": text}]))
    )
    expected_spans = "assign:2:43,hex:11:43,access:45:61"
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 1, 1)
    assert row["base_sha256"] == sha256(expected_spans.encode()).hexdigest()
    assert (
        ",".join(span for span in row["spans"].split(",") if "random" not in span)
        == expected_spans
    )


def test_assignment_spans_start_and_sort_at_key_offset(spark, tmp_path):
    # These credentials are made up for the test.
    expected = {
        "é api_key: 'abcdefgh'": "assign:2:20",
        "token=AKIAAAAAAAAAAAAA": "assign:0:22,access:6:22",
        "AKIAAAAAAAAATOKEN=abcdefgh secret=short passwd=12345678": (
            "access:0:17,assign:12:26,assign:40:55"
        ),
        "token=token: abcdefgh": "",
    }
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(expected)]
    report_df = queries.secret_report(spark, save_corpus(tmp_path, docs))
    digests = [sha256(spans.encode()).hexdigest() for spans in expected.values()]
    assert values(report_df, "doc_id", "base_sha256") == list(enumerate(digests))


def test_fingerprints_are_sixteen_hex_digits(spark, tmp_path):
    words = [f"word{number}" for number in range(60)]
    docs = [
        {"doc_id": n, "text": text}
        for n, text in enumerate([None, *map(str.upper, words)])
    ]
    groups_df = queries.near_duplicate_groups(spark, save_corpus(tmp_path, docs))
    expected = ["0" * 16, *(xxh64_hexdigest(word.encode(), seed=42) for word in words)]
    assert {digest[0] for digest in expected[1:]} >= {"0", "f"}
    assert values(groups_df, "doc_id", "fingerprint") == list(enumerate(expected))


def test_empty_tables_return_no_rows(spark, tmp_path):
    query_fns = [*QUERIES, corpus_pipeline.run]
    assert run_queries(spark, save_corpus(tmp_path), query_fns) == [[]] * len(query_fns)


def test_queries_return_one_row_per_document_with_nulls_duplicates_and_column_conflicts(
    spark, tmp_path
):
    docs = [
        {"doc_id": n, "text": text, "source": "a"}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs += [{}, {"text": "no id"}, docs[4]]
    labels = [
        {"doc_id": 3, "quality": 1, "toxic": 0},
        {"doc_id": 4},
        {"quality": 0, "toxic": 1},
    ]
    folder = save_corpus(
        tmp_path, docs, labels * 2, [{}, {"item_id": 1, "text": "two words"}]
    )
    wide_df = queries.read_table(spark, folder, "documents")
    wide_df = wide_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    wide_df.write.parquet(f"{folder}/wide/documents.parquet")
    for table in ("labels", "benchmark"):
        queries.read_table(spark, folder, table).write.parquet(
            f"{folder}/wide/{table}.parquet"
        )

    nullable_columns = {"doc_id", "first_word", "last_word", "component_id"}
    for rows in run_queries(spark, f"{folder}/wide", QUERIES):
        assert Counter(row["doc_id"] for row in rows) == Counter(
            doc.get("doc_id") for doc in docs
        )
        assert all(
            row[c] not in (None, "extra")
            for row in rows
            for c in row.keys() - nullable_columns
        )


def test_pipeline_applies_each_stage_and_preserves_extra_columns(spark, tmp_path):
    rng = Random(16)
    texts = [generate_text(rng, 60) for _ in range(12)]
    benchmark_text = generate_text(rng, 12)
    docs = [
        {"doc_id": n, "text": texts[n], "source": "a" if n < 9 else None}
        for n in range(12)
    ]
    docs += [
        {"doc_id": 20},
        {"doc_id": 21, "text": "Too short."},
        {"doc_id": 22, "text": texts[0].replace(" ", "### ")},
        {"doc_id": 23, "text": texts[1].replace(" ", "  ")},
        {"doc_id": None, "text": texts[2]},
        docs[3],
        {"doc_id": 24, "text": f"{EDGE_CASE_TEXTS[-1]} {benchmark_text}"},
    ]
    folder = save_corpus(
        tmp_path, docs, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )
    df = queries.read_table(spark, folder, "documents")
    df = df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, folder))
        assert df.columns == [*DOCUMENT_SCHEMA.names, *CONFLICTING_COLUMN_NAMES]
        ids_by_stage.append(values(df, "doc_id"))

    assert ids_by_stage[0] == [None, *sorted([*range(12), 3, 23, 24])]
    assert ids_by_stage[1:3] == [[*range(12), 24], [*range(12)]]
    assert (
        len([n for n in ids_by_stage[3] if n < 9])
        == len(set(ids_by_stage[3]) - {9, 10, 11})
        == 4
    )
    assert (
        sorted(ids_by_stage[3].count(n) for n in (9, 10, 11)) == [2, 3, 3]
        and ids_by_stage[4] == ids_by_stage[3]
    )
    for row in collect_records(df):
        assert row.pop("shard") in queries.SHARDS
        assert {row[name] for name in row.keys() & CONFLICTING_COLUMN_NAMES} == {
            "extra"
        }
    assert values(corpus_pipeline.run(spark, folder), "doc_id") == ids_by_stage[4]


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    clean_text = generate_text(Random(17), 60)
    long_text = EDGE_CASE_TEXTS[-1]
    docs = [
        {"doc_id": n, "text": text}
        for n, text in enumerate([None, "", clean_text, long_text])
    ]
    folder = save_corpus(
        tmp_path, [*docs, docs[2], {}], benchmark=[{"text": long_text[-200:]}]
    )
    extra_columns = {
        "a.b c": create_map(lit(1), lit(2)),
        "KEY": lit(1),
        "row": lit(None),
    }
    df = queries.read_table(spark, folder, "documents").withColumns(extra_columns)
    with ThreadPoolExecutor(max_workers=5) as pool:
        results = pool.map(
            lambda stage: stage[1](spark, df, folder), corpus_pipeline.STAGES
        )
        ids_by_stage = [values(result, "doc_id") for result in results]
    all_ids = [None, 0, 1, 2, 2, 3]
    assert ids_by_stage == [[2, 2, 3], [0, 2, 3], all_ids[:-1], [2, 2, 3], all_ids]


def test_cli_resumes_after_completed_stages(spark, tmp_path):
    *completed_stages, _ = corpus_pipeline.STAGES
    for name, _ in completed_stages:
        documents(spark, ["mixed"] * 5).write.parquet(f"{tmp_path}/work/{name}")
    cli_args = f"--input {save_corpus(tmp_path)} --work {tmp_path}/work --output {tmp_path}/shards"
    corpus_pipeline.main(cli_args.split())
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert shards_df.columns == ["doc_id", "text", "shard"] and values(
        shards_df, "doc_id"
    ) == [*range(5)]
