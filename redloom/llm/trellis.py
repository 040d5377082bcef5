"""The scaled forward-backward algorithm for hidden Markov models (Rabiner 1989), vectorized across sequences.

Sequences are sorted by descending length and packed in time-major order: all first tokens, then all second tokens,
and so on. Each recursion step is then a single matrix product over the sequences that are still active.

``transitions`` has a row of next-state probabilities for each state, plus a last row with the initial distribution.
``emissions`` has a row for each token code, with its emission probability in each state.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from redloom.llm.texts import (
    iter_block_bounds,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

TOKENS_AT_ONCE = 2**19


@dataclass(frozen=True)
class _Trellis:
    """A packed batch. The tokens at position t are ``codes[steps[t]:steps[t + 1]]`` and belong to a prefix of ``sequences``."""

    sequences: np.ndarray
    steps: np.ndarray
    lanes: np.ndarray
    codes: np.ndarray

    def forward(self, transitions: np.ndarray, alpha: np.ndarray) -> np.ndarray:
        """Turn each token's emission probabilities into its state's distribution given the tokens so far, in place.

        Gives the scales: the probability of each token after those before it.
        """
        scales = np.empty(len(alpha))
        ones = np.ones(alpha.shape[1])
        state_transitions = transitions[:-1]
        previous = None
        for start, end in pairwise(self.steps.tolist()):
            current = alpha[start:end]
            current *= (
                transitions[-1]
                if previous is None
                else previous[: end - start].dot(state_transitions)
            )
            current /= current.dot(ones, scales[start:end])[:, None]
            previous = current
        return scales

    def backward(self, transitions: np.ndarray, evidence: np.ndarray) -> None:
        """Multiply each token's scaled emission probabilities by its backward probabilities, in place."""
        transposed = np.ascontiguousarray(transitions[:-1].T)
        following = evidence[:0]
        for end, start in pairwise(self.steps[::-1].tolist()):
            current = evidence[start:end]
            current[: len(following)] *= following.dot(transposed)
            following = current


def log10_likelihoods(
    codes: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalized over all state paths. Sequences must be non-empty."""
    log_likelihoods = np.empty(len(offsets) - 1)
    for trellis in _iter_trellises(codes, offsets):
        scales = trellis.forward(transitions, emissions.take(trellis.codes, axis=0))
        log_likelihoods[trellis.sequences] = np.bincount(
            trellis.lanes, np.log10(scales)
        )
    return log_likelihoods


def expected_counts(
    codes: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    emissions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected count of each entry of ``transitions`` and ``emissions`` (the Baum-Welch E-step)."""
    transition_counts = np.zeros_like(transitions)
    emission_counts = np.zeros(emissions.shape[::-1])
    for trellis in _iter_trellises(codes, offsets):
        evidence = emissions.take(trellis.codes, axis=0)
        alpha = evidence.copy()
        evidence /= trellis.forward(transitions, alpha)[:, None]
        trellis.backward(transitions, evidence)

        active_counts = np.diff(trellis.steps)
        first_step = evidence[: active_counts[0]]
        later_steps = evidence[active_counts[0] :]
        alpha = alpha.take(concat_ranges(trellis.steps[:-2], active_counts[1:]), axis=0)
        transition_counts += transitions * np.vstack(
            [alpha.T @ later_steps, first_step.sum(axis=0)]
        )
        first_step *= transitions[-1]
        later_steps *= alpha @ transitions[:-1]
        for counts, posterior in zip(emission_counts, evidence.T):
            counts += np.bincount(trellis.codes, posterior, len(counts))
    return transition_counts, emission_counts.T


def _iter_trellises(codes: np.ndarray, offsets: np.ndarray) -> Iterator[_Trellis]:
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    for start, end in iter_block_bounds(lengths[order], TOKENS_AT_ONCE):
        sequences = order[start:end]
        active_counts = np.searchsorted(
            -lengths[sequences], -np.arange(lengths[sequences[0]])
        )
        lanes = concat_ranges(np.zeros_like(active_counts), active_counts)
        yield _Trellis(
            sequences,
            sizes_to_offsets(active_counts),
            lanes,
            codes[offsets[sequences][lanes] + sizes_to_segment_ids(active_counts)],
        )
