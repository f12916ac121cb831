"""Compute the shingle sets of a corpus and compress them for a similarity join.

Shingles, and sets of equal size, are compared by 64-bit hashes. A shingle that occurs in only one set contributes
to no overlap, and shingles that occur in exactly the same sets always match together. Each set is therefore
represented by its *shared tokens*: a token groups all shingles with the same posting list, weighted by their count.
Overlaps stay exact, while most documents are pruned and a near-duplicate of a long text reduces to a few tokens.

A corpus has as many shingles as words, so they are shuffled as packed arrays instead of one row per shingle.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from riskframe.llm import arrays
from riskframe.llm.documents import row_key, sanitized_text
from riskframe.llm.tasks import map_partitions, text_chunks
from riskframe.sources.workspace import materialize

_BUCKET_SHINGLES = 3_000_000
# A shingle is common if it occurs in at least this many sets and makes up at least this fraction of all shingles.
# The fraction bounds both the broadcast list of common shingles and the length of a posting list in one task.
_COMMON_HOLDERS, _COMMON_SHARE = 1000, 2**-20
# Common shingles are detected from a 1-in-N sample of each set's shingles. Sampling error only affects load balance.
_POLL_EVERY = 128

_PARCEL = "bucket int, set_keys binary, lengths binary, entries binary"
_SET_KEY = np.dtype([("digest", "<u8"), ("size", "<u4")])
_TOKEN = np.dtype([("token", "<i8"), ("holders", "<u4"), ("weight", "<u4")])


class SharedTokens(NamedTuple):
    """A set's key, its shingle count, and its `token`, `holders` (set frequency) and `weight` records, rarest first."""

    set_key: bytes
    size: int
    tokens: np.ndarray


class ShingleSets:
    """The distinct `width`-word shingles of every document.

    `members` contains each row's `row_key`, `doc_id`, `n_shingles` and `set_key`. Identical sets have the same
    `set_key`, which is null for the empty set.
    """

    def __init__(self, docs: DataFrame, width: int):
        self._docs, self._width = docs, width
        schema = "row_key string, doc_id long, n_shingles long, set_key binary, polled array<long>"
        keyed_df = docs.select(row_key(), "doc_id", sanitized_text())
        self._census = materialize(
            map_partitions(keyed_df, partial(_summarise_and_sample_sets, width), schema)
        )
        self.members = self._census.drop("polled")

    def map_shared(
        self, share: Fraction, describe: Callable[[SharedTokens], tuple], schema: str
    ) -> DataFrame:
        """Map each distinct set to a row with `describe`, if at least `share` of its shingles occur in other sets."""
        spark = self._docs.sparkSession
        total = self._census.agg(F.sum("n_shingles")).first()[0] or 0
        buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(total / _BUCKET_SHINGLES),
        )
        common_bc = spark.sparkContext.broadcast(self._common_shingles(total))
        df = self._docs.select(sanitized_text())
        for stage in (partial(_partition_shingles, self._width), _merge_shingles):
            df = map_partitions(df, partial(stage, common_bc, buckets), _PARCEL)
            df = df.repartitionById(buckets, "bucket")
        return map_partitions(df, partial(_describe_sets, share, describe), schema)

    def _common_shingles(self, total: int) -> tuple[np.ndarray, np.ndarray]:
        grouped_sample = self._census.select(
            explode("polled").alias("shingle")
        ).groupBy("shingle")
        frequencies_df = grouped_sample.agg(
            (F.count("*") * _POLL_EVERY).alias("holders")
        )
        common = frequencies_df.filter(
            col("holders") >= max(_COMMON_HOLDERS, total * _COMMON_SHARE)
        ).toArrow()
        return tuple(column.to_numpy() for column in common.sort_by("shingle").columns)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, splitting on whitespace and lowercasing A-Z."""
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    word_counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    words = word_lists.flatten().dictionary_encode()
    # Zero-pad each text so that one with fewer than `width` words produces a single padded shingle.
    padded = np.zeros(len(words) + width * (len(word_counts) + 1), np.uint64)
    positions = np.arange(len(words)) + width * arrays.lengths_to_segment_ids(
        word_counts
    )
    padded[positions] = arrays.hash_strings(words.dictionary)[words.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = arrays.mix64(hashes + padded[shift : shift - width])

    sets = []
    for start, count in zip(
        arrays.lengths_to_offsets(word_counts + width).tolist(), word_counts.tolist()
    ):
        shingles = np.sort(
            hashes.view(np.int64)[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def _set_key(shingles: np.ndarray) -> bytes | None:
    return (
        xxhash.xxh3_64_digest(shingles) + len(shingles).to_bytes(4, "little")
        if len(shingles)
        else None
    )


def _summarise_and_sample_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Compute each row's set size and key, and sample its shingles by hashing them with the row key."""
    for chunk in text_chunks(batches):
        sets = compute_shingle_sets(chunk["text"], width)
        sizes = [len(shingle_set) for shingle_set in sets]
        shingles = np.concatenate(sets)
        sampling_hashes = arrays.mix64(
            shingles.view(np.uint64)
            + np.repeat(arrays.hash_strings(chunk["row_key"]), sizes)
        )
        indices = np.flatnonzero(sampling_hashes < 2**64 // _POLL_EVERY)
        sampled = arrays.to_list_array(
            np.searchsorted(indices, arrays.lengths_to_offsets(sizes)),
            shingles[indices],
        )
        yield chunk["row_key"], chunk["doc_id"], sizes, [
            _set_key(shingle_set) for shingle_set in sets
        ], sampled


def _partition_shingles(
    width: int, common: Broadcast, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Hash-partition (set, shingle) pairs by shingle, salting common shingles to avoid skew."""
    for chunk in text_chunks(batches):
        if sets := {
            _set_key(shingle_set): shingle_set
            for shingle_set in compute_shingle_sets(chunk["text"], width)
            if len(shingle_set)
        }:
            keys = np.frombuffer(b"".join(sets), _SET_KEY)
            shingles = np.concatenate(list(sets.values()))
            set_ids = arrays.lengths_to_segment_ids(keys["size"])
            salt = np.where(
                arrays.lookup_sorted(*common.value, shingles),
                keys["digest"][set_ids],
                0,
            )
            yield _pack_buckets(
                keys, set_ids, shingles, (shingles.view(np.uint64) + salt) % buckets
            )


def _merge_shingles(
    common: Broadcast, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Merge a bucket's shared shingles into tokens, and partition the tokens by set.

    A token is the sum of the digests of the sets that contain it. A common shingle is salted across buckets, so no
    task sees all of its sets, and its own hash is used as the token.
    """
    keys, set_ids, shingles = _unpack_buckets(
        batches, np.dtype("<i8"), once_per_set=True
    )
    if not len(shingles):
        return
    order = np.argsort(shingles)
    shingles = shingles[order]
    # Most shingles occur once, so dropping them first keeps the working arrays small.
    may_be_shared = np.pad(shingles[1:] == shingles[:-1], 1)
    may_be_shared[np.searchsorted(shingles, common.value[0])] = True
    may_be_shared = may_be_shared[:-1] | may_be_shared[1:]
    set_ids = set_ids[order[may_be_shared]]
    shingles = shingles[may_be_shared]
    run_offsets = arrays.run_offsets(shingles)
    distinct_shingles = shingles[run_offsets[:-1]]
    local_counts = np.diff(run_offsets)
    estimated_counts = arrays.lookup_sorted(*common.value, distinct_shingles)
    frequencies = np.where(estimated_counts, estimated_counts, local_counts)
    tokens = np.where(
        estimated_counts,
        distinct_shingles,
        np.add.reduceat(keys["digest"][set_ids], run_offsets[:-1]).view(np.int64),
    )

    shared_indices = np.flatnonzero(frequencies > 1)
    tokens, first_indices, weights = np.unique(
        tokens[shared_indices], return_index=True, return_counts=True
    )
    if len(representatives := shared_indices[first_indices]):
        records = np.rec.fromarrays(
            [tokens, np.minimum(frequencies[representatives], 2**32 - 1), weights],
            _TOKEN,
        )
        set_ids = (
            arrays.to_list_array(run_offsets, set_ids)
            .take(representatives)
            .flatten()
            .to_numpy()
        )
        order = np.argsort(set_ids)
        set_ids = set_ids[order]
        records = np.repeat(records, local_counts[representatives])[order]
        yield _pack_buckets(keys, set_ids, records, keys["digest"][set_ids] % buckets)


def _describe_sets(
    share: Fraction,
    describe: Callable[[SharedTokens], tuple],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple]:
    """Sum partial token weights across buckets and apply `describe`, for each set that meets the `share` threshold."""
    keys, set_ids, partials = _unpack_buckets(batches, _TOKEN)
    shared_counts = np.bincount(set_ids, partials["weight"], len(keys))
    meets_threshold = (
        shared_counts * share.denominator >= keys["size"] * float(share.numerator)
    )[set_ids]
    if not meets_threshold.any():
        return
    set_ids = set_ids[meets_threshold]
    partials = partials[meets_threshold]
    order = np.lexsort((partials["token"], partials["holders"], set_ids))
    set_ids = set_ids[order]
    partials = partials[order]
    starts = arrays.run_offsets(set_ids, partials["token"])[:-1]
    keys = keys[np.unique(set_ids)]
    set_ids = set_ids[starts]
    tokens = partials[starts]
    tokens["weight"] = np.add.reduceat(partials["weight"], starts)
    sets = zip(keys, arrays.run_slices(set_ids))
    yield tuple(
        zip(
            *(
                describe(SharedTokens(key.tobytes(), int(key["size"]), tokens[span]))
                for key, span in sets
            )
        )
    )


def _pack_buckets(
    keys: np.ndarray, set_ids: np.ndarray, entries: np.ndarray, buckets: np.ndarray
) -> tuple:
    """Pack entries, ordered by `set_ids`, into one row per bucket with run-length encoded set keys."""
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    buckets, set_ids = buckets[order], set_ids[order]
    bucket_offsets = arrays.run_offsets(buckets)
    run_offsets = arrays.run_offsets(buckets, set_ids)
    first_runs = np.searchsorted(run_offsets, bucket_offsets)
    return (
        buckets[bucket_offsets[:-1]],
        arrays.to_binary_array(first_runs, keys[set_ids[run_offsets[:-1]]]),
        arrays.to_binary_array(first_runs, np.diff(run_offsets).astype("<u4")),
        arrays.to_binary_array(bucket_offsets, entries[order]),
    )


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch], kind: np.dtype, once_per_set: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into distinct set keys, per-entry key indices and entries, optionally deduplicating sets."""
    buffers = {name: bytearray() for name in ("set_keys", "lengths", "entries")}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += b"".join(batch[name].to_pylist())
    lengths = np.frombuffer(buffers["lengths"], "<u4")
    entries = np.frombuffer(buffers["entries"], kind)
    run_keys = np.frombuffer(buffers["set_keys"], f"S{_SET_KEY.itemsize}")
    keys, first_indices, set_ids = np.unique(
        run_keys, return_index=True, return_inverse=True
    )
    if once_per_set:
        is_first = first_indices[set_ids] == np.arange(len(set_ids))
        entries = entries[np.repeat(is_first, lengths)]
        lengths = lengths * is_first
    return keys.view(_SET_KEY), np.repeat(set_ids.astype(np.int32), lengths), entries
