"""Vectorized Viterbi scoring of unigram segmentations, using an array-backed trie of pre-tokens.

A *score* is a complex number: the real part is the segmentation cost in integer millionths of a
nat, and the imaginary part is the token count. Scores add exactly, and NumPy orders them by cost
and then by token count, so the minimum is the most likely segmentation, with ties broken by fewest
tokens.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from fieldwright.llm.texts import flatten_to_bytes, prefix_sums

COST_UNIT = 1e-6
# Extra cost, in nats, of an out-of-vocabulary byte relative to the rarest piece.
_FALLBACK_PENALTY = 10.0
# Number of nodes matched against pieces per batch, which bounds the memory used by the matches.
_NODES_PER_STEP = 100_000
# Vectorization does not pay off below this many matches per level, e.g. in a very long pre-token.
_NARROW_LEVEL = 16
# A score packed into one integer holds the token count in this many low bits, below the cost.
_TOKEN_BITS = 32

PieceTable = tuple[np.ndarray, np.ndarray]


def build_piece_table(log_probs: Mapping[bytes, float]) -> PieceTable:
    """Build a trie of the reversed pieces, rooted at state -1, as `(edges, scores)` arrays.

    `edges[s]` is the edge into state s, encoded as `256 * parent_state + byte`. `scores[s]` is the
    score of the state's piece, or 0 if the state is only a suffix of a piece.
    """
    fallback_log_prob = min(log_probs.values(), default=0.0) - _FALLBACK_PENALTY
    pieces = {bytes([byte]): fallback_log_prob for byte in range(256)} | dict(log_probs)
    transitions: dict[int, int] = {}
    final_states = []
    for piece in pieces:
        state = -1
        for byte in reversed(piece):
            state = transitions.setdefault(256 * state + byte, len(transitions))
        final_states.append(state)
    scores = np.zeros(len(transitions), complex)
    scores[final_states] = (
        np.round(np.fromiter(pieces.values(), float) / -COST_UNIT) + 1j
    )
    return np.fromiter(transitions, np.int64), scores


class PretokenTrie:
    """A trie of distinct, non-empty pre-tokens, with one node per prefix. Node 0 is the root.

    Nodes are numbered in order of `depth`, and each stores its last `byte` and its `parent`.
    `terminals` holds the node at which each pre-token ends.
    """

    def __init__(self, pretokens: pa.Array) -> None:
        sort_order = pc.sort_indices(pretokens).to_numpy()
        pretoken_bytes, offsets = flatten_to_bytes(pretokens.take(sort_order))
        data = np.frombuffer(pretoken_bytes, np.uint8)
        lengths = np.diff(offsets)
        starts = np.repeat(offsets[:-1], lengths)
        positions = np.arange(len(data))

        # In sorted order, a pre-token adds one node per byte past its common prefix with the last.
        prev_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (positions - starts >= prev_lengths) | (
            data != data[positions - prev_lengths]
        )
        mismatch_counts = prefix_sums(is_mismatch)
        node_positions = positions[mismatch_counts[1:] > mismatch_counts[starts]]

        # A node's parent is then the most recently added node one level up.
        depth_stride = len(data) + 1
        keys = np.append(
            0,
            np.sort(
                (node_positions - starts[node_positions] + 1) * depth_stride
                + node_positions
            ),
        )
        self.depth = keys // depth_stride
        self.byte = np.append(0, data[keys[1:] % depth_stride])
        self.parent = np.searchsorted(keys, keys - depth_stride, "right") - 1
        self.terminals = np.empty(len(sort_order), np.int64)
        self.terminals[sort_order] = np.searchsorted(
            keys, lengths * depth_stride + offsets[1:] - 1
        )

    def best_tallies(self, piece_table: PieceTable) -> np.ndarray:
        """Return the score of each pre-token's best segmentation.

        A node's forward score is the minimum, over all pieces ending at that node, of the piece's
        score plus the forward score of the ancestor where it starts. It is computed once per node,
        regardless of how many pre-tokens share the prefix.
        """
        edges = pd.Index(piece_table[0])
        piece_scores = piece_table[1]
        forward_scores = np.zeros(len(self.depth), complex)
        for batch_start in range(1, len(forward_scores), _NODES_PER_STEP):
            nodes = np.arange(
                batch_start, min(batch_start + _NODES_PER_STEP, len(forward_scores))
            )
            ends, ancestors, states = self._match(nodes, edges, piece_scores != 0)
            level_offsets = np.flatnonzero(
                np.diff(self.depth[nodes], prepend=0, append=0)
            )
            if len(ends) < _NARROW_LEVEL * len(level_offsets):
                _score_sequentially(
                    forward_scores, ends, ancestors, piece_scores[states]
                )
                continue
            match_offsets = np.searchsorted(ends, np.append(nodes, len(forward_scores)))
            for lo, hi in pairwise(level_offsets.tolist()):
                matches = slice(match_offsets[lo], match_offsets[hi])
                candidates = (
                    forward_scores[ancestors[matches]] + piece_scores[states[matches]]
                )
                forward_scores[batch_start + lo : batch_start + hi] = (
                    np.minimum.reduceat(
                        candidates, match_offsets[lo:hi] - match_offsets[lo]
                    )
                )
        return forward_scores[self.terminals]

    def _match(
        self, nodes: np.ndarray, edges: pd.Index, is_piece: np.ndarray
    ) -> np.ndarray:
        """Return the end node, ancestor and state of every piece ending at `nodes`, in node order."""
        frontier = np.stack([nodes, nodes, np.full(len(nodes), -1)])
        match_chunks = []
        while frontier.size:
            ends, current_nodes, states = frontier
            states = edges.get_indexer(256 * states + self.byte[current_nodes])
            frontier = np.stack([ends, self.parent[current_nodes], states]).compress(
                states >= 0, axis=1
            )
            match_chunks.append(frontier.compress(is_piece[frontier[2]], axis=1))
            frontier = frontier.compress(frontier[1] > 0, axis=1)
        matches = np.hstack(match_chunks)
        return matches.take(np.argsort(matches[0], kind="stable"), axis=1)


def _score_sequentially(
    forward_scores: np.ndarray,
    ends: np.ndarray,
    ancestors: np.ndarray,
    piece_scores: np.ndarray,
) -> None:
    """Update consecutive nodes' forward scores in place, match by match instead of level by level."""
    batch_start, batch_end = ends[0], ends[-1] + 1
    scored_ancestors = np.unique(ancestors[ancestors < batch_start])
    index_offset = len(scored_ancestors) - batch_start
    starts = np.where(
        ancestors < batch_start,
        np.searchsorted(scored_ancestors, ancestors),
        ancestors + index_offset,
    )
    scores = _pack_scores(forward_scores[scored_ancestors]) + [inf] * int(
        batch_end - batch_start
    )
    for end, start, piece_score in zip(
        (ends + index_offset).tolist(), starts.tolist(), _pack_scores(piece_scores)
    ):
        score = scores[start] + piece_score
        if score < scores[end]:
            scores[end] = score
    best_scores = np.array(scores[len(scored_ancestors) :], object)
    forward_scores.real[batch_start:batch_end] = best_scores >> _TOKEN_BITS
    forward_scores.imag[batch_start:batch_end] = best_scores & ((1 << _TOKEN_BITS) - 1)


def _pack_scores(scores: np.ndarray) -> list[int]:
    costs, token_counts = (
        part.astype(np.int64).astype(object) for part in (scores.real, scores.imag)
    )
    return ((costs << _TOKEN_BITS) + token_counts).tolist()
