"""Corpus vocabulary for a language model, mapping each word to an id or, for rare words, a count."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import hash_strings, lookup_sorted, lengths_to_offsets
from riskframe.llm.tasks import map_partitions, text_chunks
from riskframe.llm.words import split_words
from riskframe.sources.workspace import materialize

RARE_WORD_ID = 0


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Vocabulary lookup table keyed by the sorted 64-bit `hashes` of all corpus words.

    `entries` holds each word's id (starting at 1), or its negated count if the word is rare. `id_uses` holds the
    count per id. The count for `RARE_WORD_ID` includes `unseen_uses`, a pseudo-count reserved for out-of-vocabulary
    (OOV) words. It is distributed among them according to `spelling`, a table of byte bigram log-probabilities.
    """

    hashes: np.ndarray
    entries: np.ndarray
    id_uses: np.ndarray
    unseen_uses: int
    spelling: np.ndarray

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hash, id and log-probability conditional on that id."""
        hashes = hash_strings(words)
        # Look up hashes in sorted order for CPU cache locality.
        order = np.argsort(hashes)
        entries = np.empty(len(hashes), np.int32)
        entries[order] = lookup_sorted(self.hashes, self.entries, hashes[order])
        oov_indices = np.flatnonzero(entries == 0)
        log_probs = np.log(
            np.where(entries < 0, -entries, self.unseen_uses)
            / self.id_uses[RARE_WORD_ID]
        )
        log_probs[oov_indices] += self._spelled(words.take(oov_indices))
        return (
            hashes,
            np.maximum(entries, RARE_WORD_ID),
            np.where(entries > 0, 0, log_probs),
        )

    def _spelled(self, words: pa.Array) -> np.ndarray:
        starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)[:-1]
        return np.add.reduceat(self.spelling[_byte_pairs(words)], starts)


def build_lexicon(texts: DataFrame, coverage: float) -> Lexicon:
    """Count the words in `text` and assign ids to the most frequent, until they reach `coverage` of all occurrences.

    Words with equal counts are included or excluded together. Singletons get no id, since a model could only
    memorize their one context. The number of singletons estimates how often new text contains an unseen word.
    """
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be above 0 and at most 1")
    partial_counts = map_partitions(texts, _count_words, "word string, uses long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    table = map_partitions(word_counts, _hash_words, "hash long, uses long").toArrow()
    hashes = table["hash"].to_numpy().view(np.uint64)
    counts = table["uses"].to_numpy()
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    frequent_indices = np.flatnonzero(
        counts >= _min_count_for_coverage(counts, coverage)
    )
    frequent_indices = frequent_indices[
        np.argsort(-counts[frequent_indices], kind="stable")
    ]
    entries = -counts
    entries[frequent_indices] = np.arange(1, len(frequent_indices) + 1)
    oov_count = int(np.count_nonzero(counts == 1)) + 1
    id_counts = np.append(
        counts[entries < 0].sum() + oov_count, counts[frequent_indices]
    )
    return Lexicon(
        hashes,
        entries.astype(np.int32),
        id_counts,
        oov_count,
        _fit_byte_bigram_model(word_counts),
    )


def _min_count_for_coverage(counts: np.ndarray, coverage: float) -> int:
    """Return the highest minimum word count that still achieves `coverage`, with a lower bound of 2."""
    unique_counts, words_per_count = np.unique(counts, return_counts=True)
    cumulative_counts = lengths_to_offsets(unique_counts * words_per_count)
    return int(
        unique_counts[
            cumulative_counts[:-1] <= (1 - coverage) * cumulative_counts[-1]
        ].max(initial=2)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"], with_spans=False)
        yield words.forms, np.bincount(words.codes, minlength=len(words.forms))


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        (hash_strings(batch["word"]).view(np.int64), batch["uses"]) for batch in batches
    )


def _byte_pairs(words: pa.Array) -> np.ndarray:
    """Encode each byte bigram as `first * 256 + second`, with a zero byte before and after every word."""
    data = np.frombuffer(
        b"\0".join([b"", *words.cast(pa.binary()).to_numpy(False), b""]), np.uint8
    )
    return data[:-1].astype(np.int32) * 256 + data[1:]


def _fit_byte_bigram_model(word_counts: DataFrame) -> np.ndarray:
    """Fit a byte bigram model on the distinct words, as a proxy for the spelling of unseen words."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            np.unique(_byte_pairs(batch["word"]), return_counts=True)
            for batch in batches
        )

    pairs = (
        map_partitions(word_counts.select("word"), count_pairs, "pair int, uses long")
        .groupBy("pair")
        .sum("uses")
    )
    bigram_counts = np.full((256, 256), 0.01)
    for pair, count in pairs.collect():
        bigram_counts.flat[pair] += count
    return np.log(bigram_counts / bigram_counts.sum(axis=1, keepdims=True)).ravel()
