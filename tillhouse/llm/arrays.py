"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row i is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.bounds])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        sums = np.zeros(len(self), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of 64-bit integers to an Arrow array matching Spark's `array<bigint>`."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.view(np.int64)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Serialize rows of 64-bit integers as `binary`, which Spark copies in bulk, not per value.

        Each row is byte-shuffled: the first bytes of all values, then the second bytes, and so on.
        The high bytes of small or sorted values then form runs that Spark compresses well.
        """
        byte_matrix = self.values.view(np.uint8).reshape(-1, 8)
        rows = (
            byte_matrix[start:end].T.copy()
            for start, end in pairwise(self.bounds.tolist())
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    @classmethod
    def from_binary(cls, rows: pa.Array) -> RaggedArray:
        """Deserialize the output of `to_binary` into rows of signed integers."""
        byte_planes = [
            np.frombuffer(row, np.uint8).reshape(8, -1) for row in rows.to_pylist()
        ]
        byte_matrix = np.column_stack(
            list(np.hstack([np.zeros((8, 0), np.uint8), *byte_planes]))
        )
        return cls(
            byte_matrix.ravel().view(np.int64),
            lengths_to_offsets([row.shape[1] for row in byte_planes]),
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each value, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of unsigned 64-bit hashes at about the cost of a plain sort.

    Each hash's index is packed into its low bits before sorting. A second sort corrects the order
    of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    approx_order = (packed & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up `query_keys` in a table sorted by key, returning zeros for missing keys."""
    result = np.zeros((len(query_keys), *values.shape[1:]), values.dtype)
    if len(keys):
        positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        matched = np.flatnonzero(keys[positions] == query_keys)
        result[matched] = values[positions[matched]]
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_chunk_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each covering at most `max_bytes` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return _iter_run_slices(lengths_to_offsets(sizes)[:-1] // max_bytes)


def chunk_text_batches(batches: Batches, max_bytes: int = 1 << 19) -> Batches:
    """Split batches by the byte size of their `text` column to bound memory usage."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], max_bytes)
    )


def stream_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Group batches by a sorted integer column, yielding each key value and its batch slices."""
    slices = (
        batch[run]
        for batch in batches
        for run in _iter_run_slices(batch[key].to_numpy())
    )
    return groupby(slices, lambda batch_slice: batch_slice[key][0].as_py())


def _iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    boundaries = [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(boundaries))
