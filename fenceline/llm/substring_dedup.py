"""Substring deduplication: remove long repeated passages, found using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a complete block.

1. The blocks form an index, which is probed with every block-sized rolling window. A block that matches at any
   other position is an anchor.
2. Each anchor is extended left and right to every full window that contains it. Extensions are compared as a
   group rather than pairwise, so the cost per duplicate is constant however many duplicates there are.
3. Overlapping matched extensions are merged into maximal repeats and removed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fenceline.llm.shards import SHARD_BYTES, Entries, Shards, truncate_hashes
from fenceline.llm.words import (
    Words,
    binary_array,
    combine,
    lengths_to_offsets,
    indexes_within_runs,
    lookup_indexes,
    run_starts,
    window_hashes,
)

_CLEANED_SCHEMA = "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"

# Bit flags for probe entries.
_IS_BLOCK, _SEEN_TWICE = 1, 2


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs at another position, in the same text or another.

    Returns one row per input row: `doc_id`, the remaining `text` with its whitespace preserved, `n_words`,
    `n_removed`, and the removed `repeats` as end-exclusive word offsets. Duplicates are detected on the original input
    and all occurrences are removed. Extensions are matched on a 64-bit hash within a bucket of bounded size, for a
    false positive rate of about one in 10^13.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Identical rows count as
    duplicates of each other. Ids are only passed through, so they may be null or non-unique. Other columns are
    ignored. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    shards = Shards.of(docs, shard_bytes)
    search = _DuplicateSearch(window, shards.count)
    anchors = shards.ask(search.probes, _find_matching_blocks, np.uint8)
    matches = shards.ask(
        search.extensions, _find_matching_extensions, np.uint32, given=anchors
    )
    return shards.apply(search.cut, _CLEANED_SCHEMA, given=matches)


@dataclass(frozen=True)
class _DuplicateSearch:
    """Per-shard logic for the three steps: probe, extend and remove."""

    window: int
    n_shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, texts: pa.Table) -> Entries:
        _, hashes, positions, remaining = self._read(texts)
        keys = truncate_hashes(hashes, self.n_shards)
        in_bounds = remaining >= self.block
        sorted_keys = np.sort(keys[in_bounds])
        run_offsets = np.flatnonzero(run_starts(sorted_keys))
        probe_keys = sorted_keys[run_offsets]
        flags = (np.diff(run_offsets, append=len(sorted_keys)) > 1) * np.uint8(
            _SEEN_TWICE
        )
        flags[
            np.searchsorted(
                probe_keys, np.sort(keys[in_bounds & (positions % self.block == 0)])
            )
        ] |= _IS_BLOCK
        return Entries(probe_keys, flags)

    def extensions(self, texts: pa.Table, anchors: pa.Table) -> Entries:
        _, hashes, positions, remaining = self._read(texts)
        block_starts = np.flatnonzero(
            (remaining >= self.block) & (positions % self.block == 0)
        )
        anchor_starts = block_starts[
            lookup_indexes(
                truncate_hashes(hashes[block_starts], self.n_shards),
                Entries.of(anchors, np.uint8).keys,
            )
            >= 0
        ]
        lookback = np.minimum(positions[anchor_starts], self.window - self.block)
        starts = np.flatnonzero(
            _coverage_mask(anchor_starts - lookback, anchor_starts + 1, len(hashes))
            & (remaining >= self.window)
        )
        keys, checksums = self._windows(hashes, starts)
        order = np.lexsort((checksums, keys))
        keys, checksums = keys[order], checksums[order]
        # Two entries are enough to detect a duplicate, so avoid shuffling any more.
        keep_mask = np.ones(len(keys), bool)
        keep_mask[2:] = (keys[2:] != keys[:-2]) | (checksums[2:] != checksums[:-2])
        return Entries(keys[keep_mask], checksums[keep_mask])

    def cut(self, texts: pa.Table, matches: pa.Table) -> pa.Table:
        words, hashes, positions, remaining = self._read(texts)
        starts = np.flatnonzero(remaining >= self.window)
        matched_hashes = combine(*Entries.of(matches, np.uint32))
        starts = starts[
            lookup_indexes(combine(*self._windows(hashes, starts)), matched_hashes) >= 0
        ]
        removed = _coverage_mask(starts, starts + self.window, len(hashes))
        first_indexes = np.flatnonzero(
            removed & (~np.roll(removed, 1) | (positions == 0))
        )
        last_indexes = np.flatnonzero(
            removed & (~np.roll(removed, -1) | (remaining == 1))
        )
        repeats = pa.StructArray.from_arrays(
            [positions[first_indexes], positions[last_indexes] + 1], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "text": _remove_word_ranges(words, first_indexes, last_indexes),
                "n_words": words.counts,
                "n_removed": words.sum_by_text(removed).astype(np.int64),
                "repeats": pa.ListArray.from_arrays(
                    np.searchsorted(first_indexes, words.bounds).astype(np.int32),
                    repeats,
                ),
            }
        )

    def _read(
        self, texts: pa.Table
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Split the texts into words and return them with three per-word arrays.

        These hold the hash of the block-sized window starting at the word, the word's position in its text, and the
        number of words remaining in that text, including the word itself.
        """
        words = Words.of(texts["text"])
        positions = indexes_within_runs(words.counts)
        return (
            words,
            window_hashes(words.hashes(), self.block),
            positions,
            np.repeat(words.counts, words.counts) - positions,
        )

    def _windows(self, hashes: np.ndarray, starts: np.ndarray) -> Entries:
        head = hashes[starts]
        tail = hashes[starts + self.window - self.block]
        return Entries(
            truncate_hashes(combine(head, tail), self.n_shards),
            combine(~tail, head).astype(np.uint32),
        )


def _find_matching_blocks(probes: Entries) -> tuple[np.ndarray, np.ndarray]:
    has_match = _is_duplicated(probes.keys) | (probes.values & _SEEN_TWICE > 0)
    return has_match & (probes.values & _IS_BLOCK > 0), probes.values


def _find_matching_extensions(extensions: Entries) -> tuple[np.ndarray, np.ndarray]:
    return (
        _is_duplicated(
            extensions.keys.astype(np.uint64) << np.uint64(32) | extensions.values
        ),
        extensions.values,
    )


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return lookup_indexes(keys, sorted_keys[~run_starts(sorted_keys)]) >= 0


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size `length` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def _remove_word_ranges(
    words: Words, first_indexes: np.ndarray, last_indexes: np.ndarray
) -> pa.Array:
    """Return the texts with the given inclusive word ranges, and the whitespace after each, removed."""
    text_ids = np.searchsorted(words.bounds, first_indexes, side="right") - 1
    text_ends = words.origins[1:] - 1
    starts = words.starts[first_indexes]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[last_indexes + 1], text_ends[text_ids]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.origins - 1] = False
    for start, end in zip(starts, ends):
        keep_mask[start:end] = False
    lengths = text_ends - words.origins[:-1]
    np.subtract.at(lengths, text_ids, ends - starts)
    return binary_array(words.data[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )
