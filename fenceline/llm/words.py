"""Vectorised word splitting and 64-bit hashing for batches of texts, using NumPy. This runs on the executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

Texts = pa.Array | pa.ChunkedArray

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `origins[t]` and at word `bounds[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, lower: bool = False) -> "Words":
        """Split `texts` into words, optionally lowercasing A-Z. Null texts have no words."""
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # The padding lets `hashes` load eight bytes from anywhere in a word.
        joined = b" ".join([b"", *encoded, b" " * 8])
        data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        is_space = _is_whitespace(data)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = (
            lengths_to_offsets(
                np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
            )
            + 1
        )
        return cls(
            data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` by text. Each sum is independent of the other texts in the batch."""
        sums = np.zeros(len(self.counts))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return sums

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sums = (
            mix(uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word_indexes = np.repeat(long_words, n_extra_chunks)
        offsets = (indexes_within_runs(n_extra_chunks) + 1) * 8
        chunks = (
            uint64_view[self.starts[word_indexes] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indexes] - offsets, 8)]
        )
        sums[long_words] += np.add.reduceat(
            mix(chunks + offsets.view(np.uint64) * _GOLDEN_RATIO_64),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return mix(sums)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return binary_array(
            self.data[~_is_whitespace(self.data)],
            lengths_to_offsets(self.ends - self.starts),
        )


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one. The result depends on their order."""
    return mix(first * _GOLDEN_RATIO_64 + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position, zero-padding past the end."""
    windows = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        windows = combine(windows[:-step], windows[step:])
        current_width = current_width + step
    return windows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def indexes_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes this is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def lookup_indexes(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `table`, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element `i` holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_array(
    blobs: Texts, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `binary_array` into values and offsets. Nulls are treated as empty."""
    parts = [blob or b"" for blob in blobs.to_pylist()]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.frombuffer(b"".join(parts), dtype), lengths_to_offsets(
        lengths // np.dtype(dtype).itemsize
    )


def chunk_texts(texts: Texts, chunk_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Yield consecutive chunks of whole texts, each of about `chunk_bytes`, to bound memory use per batch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    chunk_starts = np.flatnonzero(
        run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    )
    for start, end in pairwise([0, *chunk_starts[1:], len(texts)]):
        yield texts[start:end]
