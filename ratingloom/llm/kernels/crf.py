"""Linear-chain conditional random field (CRF) for BIO tagging (Lafferty et al., 2001).

Sequences are concatenated and delimited by ``offsets``. Each feature template assigns one id to every token.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
# Added to the transition scores so a span cannot start with INSIDE. The start and end states are both OUTSIDE.
_TRANSITION_MASK = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


@dataclass(frozen=True)
class Crf:
    """CRF parameters: one (feature id, tag) weight table per template, and the tag transition scores."""

    weights: list[np.ndarray]
    transitions: np.ndarray

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        return sum(
            table.take(ids, axis=0) for table, ids in zip(self.weights, features)
        )

    def decode(self, features: Sequence[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return the most likely tags for all sequences using Viterbi decoding.

        If a token's emission margin for OUTSIDE exceeds the most its neighbors could gain, it must be OUTSIDE
        on the best path. Sequences are split at these tokens, and only the segments between them are decoded.
        """
        emissions = self.emissions(features)
        outside_margin = emissions[:, OUTSIDE] - np.maximum(
            emissions[:, BEGIN], emissions[:, INSIDE]
        )
        # Retagging a token as OUTSIDE changes at most three transitions and turns a following INSIDE into BEGIN.
        next_token_cost = np.roll(
            np.maximum(emissions[:, INSIDE] - emissions[:, BEGIN], 0), -1
        )
        is_candidate = outside_margin <= 3 * np.ptp(self.transitions) + next_token_cost

        continues = np.concatenate(
            [[False], is_candidate[:-1] & is_candidate[1:], [False]]
        )[: len(is_candidate) + 1]
        continues[offsets] = False
        starts = np.flatnonzero(is_candidate & ~continues[:-1])
        lasts = np.flatnonzero(is_candidate & ~continues[1:])
        return _viterbi(
            emissions, self.transitions + _TRANSITION_MASK, starts, lasts + 1
        )


def fit_crf(
    features: Sequence[np.ndarray],
    sizes: Sequence[int],
    tags: np.ndarray,
    offsets: np.ndarray,
    iterations: int,
    l2_penalty: float,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of the tags with Adam."""
    crf = Crf(
        [np.zeros((size, 3), dtype=np.float32) for size in sizes], np.zeros((3, 3))
    )
    starts = offsets[:-1][np.diff(offsets) > 0]
    ends = offsets[1:][np.diff(offsets) > 0]
    prev_tags = np.roll(tags, 1)
    prev_tags[starts] = OUTSIDE
    observed_counts = np.bincount(
        np.concatenate([prev_tags * 3 + tags, tags[ends - 1] * 3]), minlength=9
    ).reshape(3, 3)

    params = [*crf.weights, crf.transitions]
    moments1 = [np.zeros(param.shape) for param in params]
    moments2 = [np.zeros(param.shape) for param in params]
    for step in range(1, iterations + 1):
        errors, expected_counts = _forward_backward(
            crf.emissions(features), crf.transitions + _TRANSITION_MASK, starts, ends
        )
        errors[np.arange(len(tags)), tags] -= 1
        gradients = [
            np.column_stack([np.bincount(ids, error, size) for error in errors.T])
            for ids, size in zip(features, sizes)
        ]
        for param, gradient, m, v in zip(
            params, [*gradients, expected_counts - observed_counts], moments1, moments2
        ):
            gradient = gradient + l2_penalty * param
            m += 0.2 * (gradient - m)
            v += 0.2 * (gradient**2 - v)
            param -= 0.5 * (1 - step / (iterations + 1)) * m / (np.sqrt(v) + 1e-6)
    return crf


def _indices_by_time_step(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step: entry ``t`` holds token ``t`` of every sequence that is long enough."""
    steps = []
    while len(starts):
        steps.append(starts)
        has_next = starts + 1 < ends
        starts = starts[has_next] + 1
        ends = ends[has_next]
    return steps


def _viterbi(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    best_scores = np.empty(emissions.shape)
    best_scores[starts] = transitions[OUTSIDE] + emissions[starts]
    later_steps = _indices_by_time_step(starts, ends)[1:]
    for indices in later_steps:
        best_scores[indices] = (best_scores[indices - 1, :, None] + transitions).max(
            axis=1
        ) + emissions[indices]

    tags = np.full(len(emissions), OUTSIDE, dtype=np.int8)
    tags[ends - 1] = (best_scores[ends - 1] + transitions[:, OUTSIDE]).argmax(axis=1)
    for indices in reversed(later_steps):
        tags[indices - 1] = (
            best_scores[indices - 1] + transitions.T[tags[indices]]
        ).argmax(axis=1)
    return tags


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    exp_emit = np.exp((emissions - emissions[:, [OUTSIDE]]).astype(np.float64))
    exp_trans = np.exp(transitions)
    forward = np.empty(exp_emit.shape)
    backward = np.empty(exp_emit.shape)
    forward[starts], backward[ends - 1] = np.eye(3)[OUTSIDE], exp_trans[:, OUTSIDE]
    later_steps = _indices_by_time_step(starts, ends)[1:]
    for indices in later_steps:
        forward[indices] = _normalized(
            forward[indices - 1] @ exp_trans * exp_emit[indices - 1]
        )
    for indices in reversed(later_steps):
        backward[indices - 1] = _normalized(
            (backward[indices] * exp_emit[indices]) @ exp_trans.T
        )

    weighted_backward = exp_emit * backward
    joint = forward @ exp_trans * weighted_backward
    expected_counts = exp_trans * (
        forward.T @ (weighted_backward / (joint @ np.ones((3, 1))))
    )
    marginals = _normalized(joint)
    expected_counts[:, OUTSIDE] += marginals[ends - 1].sum(axis=0)
    return marginals, expected_counts


def _normalized(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((3, 1)))
