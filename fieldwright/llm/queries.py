"""Queries that run each corpus operator with production settings on an input directory.

The input tables are `documents` (doc_id, text, source, ...), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label). Every query returns one row
per document or vector.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from fieldwright.llm.alignment import align_tokens, count_links, score_links
from fieldwright.llm.decontamination import find_benchmark_overlap
from fieldwright.llm.licenses import scan_licenses
from fieldwright.llm.line_dedup import build_line_index, drop_common_lines
from fieldwright.llm.mixing import assign_round_robin_weights, plan_mix, word_count
from fieldwright.llm.quality_classifier import (
    compute_document_statistics,
    fit_quality_model,
    score_quality,
)
from fieldwright.llm.quality_rules import apply_quality_rules, fit_line_model
from fieldwright.llm.secrets import (
    PATTERN_RULES,
    fit_randomness_model,
    generate_training_samples,
    scan_secrets,
)
from fieldwright.llm.sharding import assign_shards
from fieldwright.llm.simhash import group_near_duplicates
from fieldwright.llm.token_counts import count_tokens, load_vocabulary
from fieldwright.llm.toxicity import fit_toxicity_model, score_toxicity
from fieldwright.llm.training import is_held_out
from fieldwright.llm.vector_codes import encode_vectors, fit_codebooks
from fieldwright.operators.keyed import lookup
from fieldwright.scratch import materialize

# Licence notices whose word positions are included in the licence report.
BASE_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")
SHARDS = range(64)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
NGRAM_SIZE = 10
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
COMMON_LINE_MIN_DOCUMENTS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, base notice positions and restriction score."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses.*"
    )
    base_matches = F.filter(
        "matches", lambda match: match["phrase"].isin(*BASE_NOTICES)
    )
    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        _format_sorted_labels(col("base.label")).alias("base_labels"),
        _format_sorted_labels(concat("base.label", "labels")).alias("labels"),
        col("restriction").alias("score"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment."""
    return assign_shards(read_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id", "shard"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    scored_df = score_toxicity(docs, model).select("doc_id", "toxicity.*")
    return scored_df.select(
        *_prediction_columns(TOXIC_FROM), "n_clauses", "strongest_clause"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's minimum ID."""
    docs = read_table(spark, data_dir, "documents")
    groups_df = group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    stats_df = materialize(
        docs.select("doc_id", compute_document_statistics("text").alias("statistics"))
    )
    labels_df = _read_training_labels(spark, data_dir).select("doc_id", "quality")
    model = fit_quality_model(lookup(stats_df, labels_df, ["doc_id"]))
    return score_quality(stats_df, model).select(*_prediction_columns(GOOD_FROM))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as kind:start:end, plus pattern-rule counts and a digest.

    Spans cover the full match, so the span of an assignment starts at the key name.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned_df = scan_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    )
    kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def to_sortable_span(span: Column) -> Column:
        rank = array_position(lit([*kinds, "random"]), span["kind"])
        text = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(
            span["match_start"].alias("start"), rank.alias("rank"), text.alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_span))["text"], ",")

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs = read_table(spark, data_dir, "documents")
    quality_df = apply_quality_rules(docs, fit_line_model(docs)).select(
        "doc_id", "quality.*"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, plus a count and digest of matched items."""
    docs, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap_df = find_benchmark_overlap(docs, benchmark_df, NGRAM_SIZE).select(
        "doc_id", "overlap.*"
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end_word - span.first_word) AS n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's unigram token count. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    vocabulary = load_vocabulary(_get_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))
    token_counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts_df.select("doc_id", "tokens.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a corpus-sized data mix, including repeats."""
    docs = read_table(spark, data_dir, "documents")
    word_counts_df = materialize(
        docs.select("doc_id", "source", word_count("text").alias("words"))
    )
    mix_df = plan_mix(
        word_counts_df,
        assign_round_robin_weights(word_counts_df, SOURCE_WEIGHTS),
        "words",
    )
    return mix_df.selectExpr(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        "mix.size * mix.copies AS taken",
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency.

    `tokenizer_dir` defaults to $TOKENIZER_DIR.
    """
    tokenizer_paths = (
        _get_tokenizer_path(name, tokenizer_dir) for name in ALIGNMENT_TOKENIZER_FILES
    )
    aligned_df = align_tokens(
        read_table(spark, data_dir, "documents"), *tokenizer_paths
    )
    summary_df = materialize(
        aligned_df.select("doc_id", "alignment.*").selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            "bigint(size(a_ids)) AS n_a",
            "bigint(size(b_ids)) AS n_b",
            "n_groups",
            "bigint(size(links)) AS n_links",
            "if(groups = '', '', sha2(groups, 256)) AS groups_sha256",
            "links",
        )
    )
    scores_df = score_links(
        summary_df, count_links(summary_df, "links"), key="row", links="links"
    )
    metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return summary_df.join(scores_df.hint("merge"), "row").select(
        "doc_id", *metric_cols, "groups_sha256"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10+ documents; return line counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents")
    line_index = build_line_index(docs, COMMON_LINE_MIN_DOCUMENTS)
    return drop_common_lines(docs, line_index, COMMON_LINE_MIN_DOCUMENTS).selectExpr(
        "doc_id",
        "deduped.n_lines",
        "deduped.n_dropped",
        "sha2(deduped.text, 256) AS kept_sha256",
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 4-byte hex code, error, per-label total error and codebook digest."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors_df)
    encoded_df = encode_vectors(vectors_df, codebooks)
    # Wrap the label in a struct to make the join key null-safe.
    encoded_df = materialize(
        encoded_df.select("vec_id", struct("label").alias("label"), "encoded.*")
    )
    label_errors_df = encoded_df.groupBy("label").agg(
        F.sum("error").alias("label_error")
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    hex_codes = transform("codes", lambda code: lpad(lower(F.hex(code)), 2, "0"))
    return lookup(encoded_df, label_errors_df, ["label"]).select(
        "vec_id",
        array_join(hex_codes, "").alias("code"),
        "error",
        "label_error",
        lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def _get_tokenizer_path(filename: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        is_held_out("doc_id").alias("held_out"),
        col("score"),
        predicted,
    ]


def _format_sorted_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
