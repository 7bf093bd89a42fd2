"""Test tokenizer alignment against a reference that encodes full texts and compares byte ranges."""

import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldwright.llm import alignment
from fieldwright.llm.alignment import align_tokens, count_links, score_links
from fieldwright.llm.queries import (
    ALIGNMENT_TOKENIZER_FILES,
    read_table,
    tokenizer_alignment,
)
from fieldwright.llm.token_spans import ByteLevelSpanTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_column,
    get_explain_output,
)
from tests.support.compare import assert_same_rows, collect_records, values

FRAGMENTS = [
    *(
        " ",
        "  ",
        " " * 20,
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x7f",
        "\x85",
    ),
    *(
        "\xa0",
        "\u1680",
        "\u2003",
        "\u2028",
        "\u3000",
        "\ufeff",
        "\ufffd",
        "©",
        "…",
        "。",
        "ạ",
    ),
    *(
        "the",
        "Straße",
        "é",
        "e\u0301",
        "'s",
        "'",
        "12",
        ";",
        ".",
        "日本語",
        "😀",
        "𝔘",
        "ࠀ",
    ),
    *("<s>", "</s>", "<unk>", "<0x41>", "<|endoftext|>", "Ġ", " a"),
]


def get_tokenizer_paths():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNMENT_TOKENIZER_FILES
    ]


@cache
def plain_tokenizers():
    """Return two reference encoders, each mapping a text to its (id, bytes) tokens."""
    path_a, path_b = get_tokenizer_paths()
    tokenizer_a = Tokenizer.from_file(path_a)
    tokenizer_b = SentencePieceProcessor(model_file=path_b)
    tokenizer_a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(n): n for n in printable} | {
        chr(256 + i): n for i, n in enumerate(non_printable)
    }

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def encode_a(text):
        ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        return [
            (n, bytes(char_to_byte[char] for char in tokenizer_a.id_to_token(n)))
            for n in ids
        ]

    return encode_a, lambda text: [
        (n, piece_to_bytes(n)) for n in tokenizer_b.encode(text)
    ]


def align_by_hand(text):
    encodings = [encode(text) if text else [] for encode in plain_tokenizers()]
    if any(
        b"".join(data for _, data in tokens) != f" {text}".encode()
        for tokens in encodings
    ):
        encodings = [[], []]
    a_ids, b_ids = ([token_id for token_id, _ in tokens] for tokens in encodings)
    a_ends, b_ends = (
        list(accumulate(len(data) for _, data in tokens)) for tokens in encodings
    )
    byte_to_token = (
        [i for i, (_, data) in enumerate(tokens) for _ in data] for tokens in encodings
    )
    overlapping_pairs = sorted(set(zip(*byte_to_token)))
    groups, a_start, b_start = [], 0, 0
    for a, b in overlapping_pairs:
        if a_ends[a] == b_ends[b]:
            group_ids = a_ids[a_start : a + 1], b_ids[b_start : b + 1]
            groups.append("|".join(",".join(map(str, ids)) for ids in group_ids))
            a_start, b_start = a + 1, b + 1
    return {
        **{"a_ids": a_ids, "a_ends": a_ends, "b_ids": b_ids, "b_ends": b_ends},
        "links": [a_ids[a] * 2**32 + b_ids[b] for a, b in overlapping_pairs],
        "n_groups": len(groups),
        "groups": ";".join(groups),
    }


def generate_random_texts(count):
    rng = Random(11)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(count)]


def test_per_word_alignment_matches_full_text_reference(spark, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        "▁",
        "spelled ▁ wrongly",
        "wrongly▁ spelled",
        *generate_random_texts(4000),
    ]
    aligned_df = align_tokens(documents(spark, texts), *get_tokenizer_paths())
    results = collect_ordered_column(aligned_df, "alignment")
    for text, result in zip(texts, results):
        assert result == align_by_hand(text), text[:100]
    untokenized = [text for text, result in zip(texts, results) if not result["links"]]
    assert untokenized == [text for text in texts if not text or "▁" in text]
    assert "Exchange" not in get_explain_output(aligned_df, capsys)


@pytest.mark.parametrize("room", [0, 20_000, 1 << 30])
def test_word_cache_size_does_not_affect_results(monkeypatch, room):
    monkeypatch.setattr(alignment, "_REMEMBERED_BYTES", room)
    with open(get_tokenizer_paths()[0], "rb") as file_a, open(
        get_tokenizer_paths()[1], "rb"
    ) as file_b:
        aligner = alignment._Aligner(file_a.read(), file_b.read())
    texts = generate_random_texts(300) * 2
    for start in range(0, len(texts), 30):
        batch = texts[start : start + 30]
        assert aligner.align(pa.array(batch)).to_pylist() == list(
            map(align_by_hand, batch)
        )


def test_rejects_tokenizer_that_alters_text():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb"
    ) as file:
        with pytest.raises(ValueError, match="byte-level"):
            ByteLevelSpanTokenizer(file.read())


@pytest.mark.parametrize("max_broadcast_links", [100, 0])
def test_tied_links_are_all_best_and_unknown_links_score_zero(
    spark, max_broadcast_links
):
    tied_1, tied_2, rare, other = (
        a * 2**32 + b for a, b in [(1, 7), (2, 7), (3, 7), (3, 8)]
    )
    corpus = [
        (0, [tied_1, tied_2, rare]),
        (1, [tied_1, tied_2, other]),
        (1, [tied_1, tied_2, other]),
        (2, None),
    ]
    ddl = "doc_id bigint, link array<bigint>"
    counts_df = count_links(spark.createDataFrame(corpus, ddl), "link")
    expected_counts = [
        (1, 7, 3, True),
        (2, 7, 3, True),
        (3, 7, 1, False),
        (3, 8, 2, True),
    ]
    assert values(counts_df, "a_id", "b_id", "count", "is_best") == expected_counts

    links_df = spark.createDataFrame(
        [*corpus, (3, []), (None, [5, rare, rare, 2**40])], ddl
    )
    scored_df = score_links(
        links_df, counts_df, "doc_id", max_broadcast_links, links="link"
    )
    expected_scores = [(None, 0, 2), (0, 2, 7), (1, 6, 16), (2, 0, 0), (3, 0, 0)]
    assert values(scored_df, "doc_id", "n_best", "count_sum") == expected_scores


def test_alignment_query_matches_reference(spark, tables_at):
    folder = tables_at("sf0.001")
    docs = collect_records(read_table(spark, folder, "documents"))
    references = {doc["doc_id"]: align_by_hand(doc["text"]) for doc in docs}
    counts = Counter(link for ref in references.values() for link in ref["links"])
    max_counts = {link % 2**32: count for link, count in reversed(counts.most_common())}
    expected = [
        {
            "doc_id": doc_id,
            "n_a": len(ref["a_ids"]),
            "n_b": len(ref["b_ids"]),
            "n_groups": ref["n_groups"],
            "n_links": len(ref["links"]),
            "n_best": sum(
                counts[link] == max_counts[link % 2**32] for link in ref["links"]
            ),
            "count_sum": sum(counts[link] for link in ref["links"]),
            "groups_sha256": ref["groups"]
            and sha256(ref["groups"].encode()).hexdigest(),
        }
        for doc_id, ref in references.items()
    ]
    result_df = tokenizer_alignment(spark, folder)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
