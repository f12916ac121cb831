"""Weak supervision that infers word labels from document labels, for corpora without span annotations."""

import numpy as np

from riskframe.llm.arrays import mix64
from riskframe.llm.crf import INSIDE, OUTSIDE, UNLABELLED, extract_word_features
from riskframe.llm.words import TokenizedTexts

# Assumed factor by which a cue multiplies the odds that its document is flagged.
_ODDS_RATIO = 100
# Accepted probability of selecting any false-positive cue among words of a given frequency.
_SIGNIFICANCE_LEVEL = 0.01
# Each selected cue word halves the weight of flagged documents containing it. A new cue must cover this much weight.
_MIN_CUE_GAIN = 0.25


def infer_word_tags(tokens: TokenizedTexts, is_flagged: np.ndarray) -> np.ndarray:
    """Infer a tag for each word from the document-level flags.

    Cues are words and affixes significantly associated with flagged documents after multiple-testing correction.
    Near-duplicates count as one document, and cues are selected greedily to skip words that merely co-occur with a
    stronger cue. Cue words in flagged documents are tagged `INSIDE`. Other words are `OUTSIDE` if they appear in any
    unflagged document, and `UNLABELLED` otherwise.
    """
    vocab_size = len(tokens.forms)
    cluster_ids = _find_near_duplicate_representatives(tokens, is_flagged)[
        tokens.owners
    ]
    doc_ids, word_ids = np.divmod(
        np.unique(cluster_ids * vocab_size + tokens.codes, return_counts=True)[0],
        max(vocab_size, 1),
    )
    in_flagged = is_flagged[doc_ids]
    neg_counts = np.bincount(word_ids[~in_flagged], minlength=vocab_size)
    is_cue = np.zeros(vocab_size, bool)
    if in_flagged.any() and not in_flagged.all():
        is_cue = _select_cues(
            extract_word_features(tokens.forms),
            doc_ids[in_flagged],
            word_ids[in_flagged],
            neg_counts,
        )
    tags = np.where(neg_counts > 0, OUTSIDE, UNLABELLED)[tokens.codes]
    return np.where(
        is_cue[tokens.codes] & is_flagged[tokens.owners], INSIDE, tags
    ).astype(np.int8)


def _find_near_duplicate_representatives(
    tokens: TokenizedTexts, is_flagged: np.ndarray
) -> np.ndarray:
    """Map each document to the first with the same flag and word 4-gram MinHash, which near-duplicates often share."""
    hashes = np.zeros(len(tokens.codes), np.uint64)
    for shift in range(4):
        hashes = mix64(hashes + np.roll(tokens.codes, shift).astype(np.uint64) + 1)
    min_hashes = np.full(len(is_flagged), np.iinfo(np.uint64).max)
    np.minimum.at(min_hashes, tokens.owners, hashes)
    _, first_idx, cluster_ids = np.unique(
        min_hashes ^ is_flagged, return_index=True, return_inverse=True
    )
    return first_idx[cluster_ids]


def _select_cues(
    features: np.ndarray,
    doc_ids: np.ndarray,
    word_ids: np.ndarray,
    neg_counts: np.ndarray,
) -> np.ndarray:
    """Greedily select cues and return a mask of the vocabulary words that contain one.

    `doc_ids` and `word_ids` are the (document, word) pairs from flagged documents. `neg_counts` is each word's
    document frequency among unflagged documents.
    """
    vocab_size = len(neg_counts)
    pos_counts = np.bincount(word_ids, minlength=vocab_size)
    base_rate = pos_counts.sum() / (pos_counts.sum() + neg_counts.sum())
    cue_rate = _ODDS_RATIO * base_rate / (_ODDS_RATIO * base_rate + 1 - base_rate)
    word_llr = pos_counts * np.log(cue_rate / base_rate) + neg_counts * np.log(
        (1 - cue_rate) / (1 - base_rate)
    )

    cues, cue_words = np.unique(features.ravel(), return_inverse=True)[1], np.tile(
        np.arange(vocab_size), len(features)
    )
    cue_counts = np.bincount(cues, (pos_counts + neg_counts)[cue_words])
    # Bonferroni-correct each cue's log-likelihood ratio (LLR) threshold by the number of cues at least as frequent.
    thresholds = np.log(
        (len(cue_counts) - np.searchsorted(np.sort(cue_counts), cue_counts))
        / _SIGNIFICANCE_LEVEL
    )
    is_candidate = (np.bincount(cues, word_llr[cue_words]) > thresholds)[cues]
    candidates, cues = np.unique(cues[is_candidate], return_inverse=True)
    thresholds, cue_words = thresholds[candidates], cue_words[is_candidate]
    has_candidate = np.isin(word_ids, cue_words)
    doc_ids = doc_ids[has_candidate]
    word_ids = word_ids[has_candidate]

    is_cue = np.zeros(vocab_size, bool)
    while len(cue_words):
        word_gains = np.bincount(
            word_ids,
            (0.5 ** np.bincount(doc_ids, is_cue[word_ids]))[doc_ids],
            vocab_size,
        )
        cue_llr, gains, support = (
            np.bincount(cues, values[cue_words], len(thresholds))
            for values in (word_llr, word_gains, pos_counts)
        )
        scores = (
            (cue_llr - thresholds)
            * (gains >= _MIN_CUE_GAIN)
            * gains
            / np.maximum(support, 1)
        )
        if scores.max() <= 0:
            break
        is_cue[cue_words[cues == scores.argmax()]] = True
        cues, cue_words = cues[~is_cue[cue_words]], cue_words[~is_cue[cue_words]]
    return is_cue
