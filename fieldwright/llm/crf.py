"""A linear-chain conditional random field with binary labels (Lafferty et al., ICML 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fieldwright.llm.training import minimize_bfgs

UNLABELLED = -1


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF that scores a label sequence by applying `weights` to the features of each item
    labelled 1 and adding `transitions[a][b]` for each transition from label a to label b.
    """

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely labels for one sequence using Viterbi. Ties resolve to label 1."""
        return self.decode_scores(self.score(features)).tolist()

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return each item's emission score for label 1."""
        return features @ np.array(self.weights)

    def decode_scores(self, scores: np.ndarray) -> np.ndarray:
        """Run `decode` on precomputed emission scores, using three bytes of memory per item."""
        if not len(scores):
            return np.zeros(0, bool)
        (trans_00, trans_01), (trans_10, trans_11) = np.array(self.transitions).tolist()
        score_0 = 0.0
        score_1 = float(scores[0])
        backpointers = (bytearray(), bytearray())
        for emission in memoryview(scores[1:]):
            candidates_0 = (score_0 + trans_00, score_1 + trans_10)
            candidates_1 = (score_0 + trans_01, score_1 + trans_11)
            backpointers[0].append(candidates_0[1] >= candidates_0[0])
            backpointers[1].append(candidates_1[1] >= candidates_1[0])
            score_0 = max(candidates_0)
            score_1 = max(candidates_1) + emission
        labels = bytearray([score_1 >= score_0])
        for step in reversed(range(len(scores) - 1)):
            labels.append(backpointers[labels[-1]][step])
        return np.frombuffer(labels, bool)[::-1]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: Sequence[int],
    prior: LinearChainCRF,
    prior_strength: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood, with L2 regularization towards `prior`.

    `features` and `labels` hold concatenated sequences with the given positive `lengths`.
    The likelihood marginalizes over both labels for items marked `UNLABELLED`.
    """
    if not len(lengths):
        return prior
    mask = np.arange(max(lengths)) < np.asarray(lengths)[:, None]
    is_disallowed = np.zeros((*mask.shape, 2), bool)
    is_disallowed[mask] = labels[:, None] == (1, 0)
    prior_params = np.append(prior.weights, prior.transitions)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.zeros(is_disallowed.shape)
        scores[mask, 1] = features @ params[:-4]
        transitions = params[-4:].reshape(2, 2)
        delta = params - prior_params
        unconstrained = _forward_backward(scores, transitions, mask)
        constrained = _forward_backward(
            np.where(is_disallowed, -np.inf, scores), transitions, mask
        )
        nll, emission_grad, transition_grad = (
            a - b for a, b in zip(unconstrained, constrained)
        )
        gradient = (
            np.append(emission_grad @ features, transition_grad)
            + prior_strength * delta
        )
        return nll + prior_strength * (delta @ delta) / 2, gradient

    *weights, trans_00, trans_01, trans_10, trans_11 = minimize_bfgs(
        loss, prior_params
    ).tolist()
    return LinearChainCRF(tuple(weights), ((trans_00, trans_01), (trans_10, trans_11)))


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log normalizers, each item's marginal probability of label 1, and the
    expected transition counts for a batch of padded sequences."""
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for step in range(1, scores.shape[1]):
        path_scores = forward[:, step - 1, :, None] + transitions
        forward[:, step] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for step in range(scores.shape[1] - 1, 0, -1):
        path_scores = transitions + (scores[:, step] + backward[:, step])[:, None]
        log_beta = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
        backward[:, step - 1] = np.where(mask[:, step, None], log_beta, 0)
    log_normalizers = np.logaddexp(*(forward[:, 0] + backward[:, 0]).T)
    forward -= log_normalizers[:, None, None]
    prefix_scores = forward[:, :-1][mask[:, 1:]]
    suffix_scores = (scores + backward)[:, 1:][mask[:, 1:]]
    transition_counts = np.exp(
        prefix_scores[:, :, None] + transitions + suffix_scores[:, None]
    ).sum(axis=0)
    return (
        log_normalizers.sum(),
        np.exp((forward + backward)[mask, 1]),
        transition_counts,
    )
