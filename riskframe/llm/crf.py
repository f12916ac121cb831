"""A linear-chain conditional random field (CRF) that tags words as inside or outside a span.

With two tags, a tag sequence's score is the sum of the emission scores of its inside words, plus `coupling` for
each pair of adjacent inside words. All other transition weights are absorbed into the bias.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import hash_strings, lookup_sorted, run_offsets
from riskframe.llm.words import TokenizedTexts

OUTSIDE, INSIDE, UNLABELLED = 0, 1, -1
# Lengths of the character prefixes and suffixes used as features, in addition to the whole word.
PREFIXES, SUFFIXES = (3, 4, 5, 6, 7), (4,)
_MAX_LOG_ODDS = 40.0
# Forward-backward runs on chunks of about this many words, split at text boundaries, to bound memory usage.
_CHUNK_WORDS = 2**17


@dataclass(frozen=True, eq=False)
class SpanTagger:
    """A CRF tagger with `weights` for sorted feature hashes, a shared `bias` and a transition weight, `coupling`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        words: TokenizedTexts,
        tags: np.ndarray,
        penalty: float = 0.05,
        steps: int = 30,
    ) -> "SpanTagger":
        """Maximise the likelihood of `tags` with an L2 penalty, marginalising over unlabelled words.

        Uses Rprop: each weight has its own step size, which grows while the sign of its gradient is unchanged.
        """
        features, feature_ids = np.unique(
            extract_word_features(words.forms), return_inverse=True
        )
        has_prev = _has_previous_word(words)
        # A word labelled OUTSIDE splits the chain, so the label-constrained pass can skip it.
        candidates = np.flatnonzero(tags != OUTSIDE)
        has_prev_candidate = has_prev[candidates] & (
            np.diff(candidates, prepend=-2) == 1
        )
        # Parameter layout: feature weights, then the bias, then the coupling.
        weights = np.append(
            np.zeros(len(features)),
            [np.log(((tags == INSIDE).sum() + 0.01) / (len(tags) + 1)), 0],
        )
        penalties = np.append(np.full(len(features), penalty), [0, 1])
        step_sizes = np.full(len(weights), 0.4)
        prev_direction = np.zeros(len(weights))
        for _ in range(steps):
            emissions = (weights[feature_ids].sum(axis=0) + weights[-2])[words.codes]
            constrained_emissions = np.where(
                tags[candidates] == INSIDE, _MAX_LOG_ODDS, emissions[candidates]
            )
            expected, expected_pairs = forward_backward(
                emissions, weights[-1] * has_prev
            )
            observed, observed_pairs = forward_backward(
                constrained_emissions, weights[-1] * has_prev_candidate
            )
            expected[candidates] -= observed
            form_grad = -np.bincount(words.codes, expected, len(words.forms))
            feature_grad = np.bincount(
                feature_ids.ravel(), np.tile(form_grad, len(feature_ids)), len(features)
            )
            coupling_grad = (
                observed_pairs[has_prev_candidate].sum()
                - expected_pairs[has_prev].sum()
            )
            gradient = np.append(feature_grad, [form_grad.sum(), coupling_grad])
            direction = np.sign(gradient - penalties * weights)
            agreement = direction * prev_direction
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
            )
            prev_direction = np.where(agreement < 0, 0, direction)
            weights += step_sizes * prev_direction
        keep_mask = np.abs(weights[:-2]) > 0.01
        return cls(
            features[keep_mask], weights[:-2][keep_mask], weights[-2], weights[-1]
        )

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the probability that each word is inside a span."""
        emissions = (
            lookup_sorted(
                self.features, self.weights, extract_word_features(words.forms)
            ).sum(axis=0)
            + self.bias
        )
        return forward_backward(
            emissions[words.codes], self.coupling * _has_previous_word(words)
        )[0]


def extract_word_features(forms: pa.Array) -> np.ndarray:
    """Return one row of hashes per feature type: the whole word, its prefixes, then its suffixes."""
    slice_bounds = [
        (0, None),
        *((0, length) for length in PREFIXES),
        *((-length, None) for length in SUFFIXES),
    ]
    rows = []
    for feature_type, (start, stop) in enumerate(slice_bounds):
        substrings = pc.utf8_slice_codeunits(forms, start, stop).dictionary_encode()
        rows.append(
            (hash_strings(substrings.dictionary) + np.uint64(feature_type))[
                substrings.indices.to_numpy()
            ]
        )
    return np.stack(rows)


def forward_backward(
    emissions: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability that each word is inside a span, and that both it and the previous word are.

    `couplings[i]` is the transition weight between words i - 1 and i. It is 0 at the start of a text, so multiple
    texts can be processed as one chain.
    """
    starts = np.flatnonzero(couplings == 0)
    marginals, pair_probs = np.empty((2, len(emissions)))
    for start, end in pairwise(
        [*starts[run_offsets(starts // _CHUNK_WORDS)[:-1]], len(emissions)]
    ):
        marginals[start:end], pair_probs[start:end] = _forward_backward_chunk(
            emissions[start:end], couplings[start:end]
        )
    return marginals, pair_probs


def _forward_backward_chunk(
    emissions: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    odds = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    gains = np.expm1(couplings)
    next_gains = np.roll(gains, -1)
    prev_forward = np.roll(_forward_pass(odds, gains), 1)
    next_backward = np.roll(_forward_pass(odds[::-1], next_gains[::-1])[::-1], -1)
    forward_message = 1 + gains * prev_forward
    odds = odds * forward_message * (1 + next_gains * next_backward)
    marginals = odds / (1 + odds)
    return marginals, marginals * prev_forward * (1 + gains) / forward_message


def _forward_pass(
    odds: np.ndarray, gains: np.ndarray, block_size: int = 64
) -> np.ndarray:
    """Return the probability that each word is inside a span, given the words up to and including it.

    The chain is split into blocks to vectorise the scan. A first pass from both initial tags finds how each block
    maps its start state to its end state. A short sequential pass then computes the actual start states, and the
    blocks are rerun from those.
    """
    n_words = len(odds)
    odds, gains = (
        np.pad(arr, (0, -n_words % block_size)).reshape(-1, block_size).T.copy()
        for arr in (odds, gains)
    )
    end_probs, ratios = np.array([[0.0], [1.0]]), 1.0
    for step_odds, gain in zip(odds, gains):
        forward_odds = step_odds * (1 + gain * end_probs)
        end_probs = forward_odds / (1 + forward_odds)
        ratios = ratios * (1 + forward_odds[1]) / (1 + forward_odds[0])
    start_probs = [0.0]
    for end_if_outside, end_if_inside, ratio in zip(
        *end_probs.tolist(), ratios.tolist()
    ):
        outside = 1 - start_probs[-1]
        inside = start_probs[-1] * ratio
        start_probs.append(
            (outside * end_if_outside + inside * end_if_inside) / (outside + inside)
        )
    inside_probs = np.array(start_probs[:-1])
    for step_odds, gain in zip(odds, gains):
        forward_odds = step_odds * (1 + gain * inside_probs)
        step_odds[:] = inside_probs = forward_odds / (1 + forward_odds)
    return odds.T.ravel()[:n_words]


def _has_previous_word(words: TokenizedTexts) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) == 0
