"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Working arrays are some tens of times as large as the text they come from, so texts are taken in small chunks.
CHUNK_SIZE = 2 * 2**20


def chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Cut texts or lists into slices of about `size` bytes or items. No value is split."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return run_slices(
        lengths_to_offsets(measure(values).fill_null(0).to_numpy())[:-1] // size
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Prefix sums from 0: where each of several stretches starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """For each item of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    is_edge = np.ones(len(columns[0]) + 1, bool)
    is_edge[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_edge)


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """The slice of each run of equal values."""
    return (slice(start, end) for start, end in pairwise(run_offsets(values).tolist()))


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the ascending positions that hold it."""
    order = np.argsort(keys, kind="stable")
    return (
        (int(keys[order[run.start]]), order[run]) for run in run_slices(keys[order])
    )


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """The value of each wanted key among the sorted `keys`, or 0 if it is absent."""
    if not len(keys):
        return np.zeros(wanted.shape, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], 0)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit values. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_list_array(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive stretches of `items` as one list each."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_binary_array(offsets: np.ndarray, items: np.ndarray) -> pa.BinaryArray:
    """Consecutive stretches of `items` as one binary value each."""
    buffers = [
        None,
        pa.array(offsets * items.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(items.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
