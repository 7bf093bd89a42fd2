"""Tests for unigram token counts against brute-force segmentation and third-party tokenizers."""

import os
from random import Random

import pyarrow as pa
import pytest
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from fieldwright.llm import unigram_trie
from fieldwright.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    load_vocabulary,
)
from fieldwright.llm.unigram_trie import COST_UNIT, PretokenTrie, build_piece_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_ordered_column,
    generate_text,
)

TOKEN_SCORES = {
    b"a": -2.0,
    b"b": -3.0,
    b"ab": -5.0,
    b"ba": -4.0,
    b"aab": -6.0,
    b"abba": -3.0,
}
ENGLISH_TEXT = (
    "The quick brown fox doesn't jump over 1,024 lazy dogs, because they're sleeping.\n"
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def enumerate_segmentations(word):
    """Return (cost, token count) for every segmentation. An out-of-vocabulary byte costs 16."""
    if not word:
        return [(0.0, 0)]
    prefixes = [
        word[:n] for n in range(1, len(word) + 1) if n == 1 or word[:n] in TOKEN_SCORES
    ]
    return [
        (cost - TOKEN_SCORES.get(prefix, -16.0), n_tokens + 1)
        for prefix in prefixes
        for cost, n_tokens in enumerate_segmentations(word[len(prefix) :])
    ]


def find_best_segmentation(word):
    """Return the minimum of `enumerate_segmentations` via Viterbi, for words too long to brute-force."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        suffixes = [
            word[end - 1 : end],
            *(piece for piece in TOKEN_SCORES if word.endswith(piece, 0, end)),
        ]
        candidates = [
            (*best[-len(suffix)], TOKEN_SCORES.get(suffix, -16.0))
            for suffix in suffixes
        ]
        best.append(
            min(
                (cost - log_prob, n_tokens + 1)
                for cost, n_tokens, log_prob in candidates
            )
        )
    return best[-1]


@pytest.mark.parametrize("bytes_per_trie", [5, 100_000])
def test_token_counts_match_optimal_segmentation(spark, bytes_per_trie):
    rng = Random(14)
    texts = ["".join(rng.choices("aaabbé ", k=rng.randrange(18))) for _ in range(200)]
    vocabulary = UnigramVocabulary(TOKEN_SCORES, r"\S+")
    counts_df = count_tokens(documents(spark, texts), vocabulary, bytes_per_trie)
    for text, actual in zip(texts, collect_ordered_column(counts_df, "tokens")):
        best = [min(enumerate_segmentations(word.encode())) for word in text.split()]
        assert (actual["n_pretokens"], actual["n_tokens"]) == (
            len(best),
            sum(n for _, n in best),
        )
        assert actual["log_prob"] == pytest.approx(-sum(cost for cost, _ in best))


def test_shared_prefix_is_scored_once():
    trie = PretokenTrie(pa.array(["abba", "b", "abb", "abbab"]))
    assert trie.depth.tolist() == [0, 1, 1, 2, 3, 4, 5]
    assert trie.best_tallies(build_piece_table(TOKEN_SCORES)).imag.tolist() == [
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("narrow_level", [0, 10**6], ids=["by level", "by match"])
def test_long_pretokens_are_segmented_optimally_in_either_traversal_order(
    monkeypatch, narrow_level
):
    monkeypatch.setattr(unigram_trie, "_NARROW_LEVEL", narrow_level)
    monkeypatch.setattr(unigram_trie, "_NODES_PER_STEP", 997)
    prefix, *suffixes = (
        "".join(Random(seed).choices("aaabbé", k=4000)) for seed in range(3)
    )
    words = ["ab", prefix, *(prefix + suffix for suffix in suffixes)]
    packed_scores = PretokenTrie(pa.array(words)).best_tallies(
        build_piece_table(TOKEN_SCORES)
    )
    actual = [(round(score.real * COST_UNIT), score.imag) for score in packed_scores]
    assert actual == [find_best_segmentation(word.encode()) for word in words]


def test_tiktoken_vocabulary_counts_match_tokenizers_library(spark):
    vocabulary = load_vocabulary(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    reference_tokenizer = Unigram(
        [(p.decode("latin-1"), score) for p, score in vocabulary.log_probs.items()]
    )
    texts = [
        ENGLISH_TEXT,
        *(generate_text(Random(seed), 200) for seed in range(20)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "".join(Random(seed).choices("  \n\t\xa0\u2003aé's1.", k=300))
        for seed in range(50)
    ]
    pretokens_by_text = [regex.findall(vocabulary.split, text or "") for text in texts]
    assert collect_ordered_column(
        count_tokens(documents(spark, texts), vocabulary), "tokens.n_tokens"
    ) == [
        sum(
            len(reference_tokenizer.tokenize(p.encode().decode("latin-1")))
            for p in pretokens
        )
        for pretokens in pretokens_by_text
    ]


def test_sentencepiece_vocabulary_counts_approximate_native_tokenizer(spark):
    path = get_tokenizer_path("piece_bpe_32k.model")
    counts_df = count_tokens(
        documents(spark, [ENGLISH_TEXT * 5, ""]), load_vocabulary(path)
    )
    exact_count = len(SentencePieceProcessor(model_file=path).encode(ENGLISH_TEXT * 5))
    assert collect_ordered_column(counts_df, "tokens.n_tokens") == [
        pytest.approx(exact_count, rel=0.05),
        0,
    ]
