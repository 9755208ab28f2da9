"""An inverted index over one block of sets, with DivideSkip search (Li, Lu and Lu, ICDE 2008).

As in compressed bitmap indexes, a posting list has one entry per *page* of consecutive sets, with one bit per set.
Merging and probing advance page by page, so each step handles many sets when near-duplicates fill the lists.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from fenceline.llm.words import run_starts

PAGE_SETS = 256

# The paper's coefficient for choosing how many lists count as long.
_MU = 0.0085
_UNPACKED_ENTRIES = 1 << 14


class InvertedLists:
    """Inverted index from each token to the sets containing it. Set `i` is `tokens[offsets[i]:offsets[i + 1]]`."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, page_sets: int = PAGE_SETS
    ) -> None:
        n_sets = len(offsets) - 1
        self.page_sets = min(page_sets, n_sets)
        self._n_pages = math.ceil(n_sets / self.page_sets)
        order = np.argsort(tokens[: offsets[-1]], kind="stable")
        pages, bits = np.divmod(
            np.repeat(np.arange(n_sets), np.diff(offsets))[order], self.page_sets
        )
        is_list_start = run_starts(tokens[order])
        self._tokens = tokens[order[is_list_start]]
        # Encode each entry as list_id * n_pages + page, so all posting lists are contiguous in one sorted array.
        entries = (np.cumsum(is_list_start) - 1) * self._n_pages + pages
        is_entry_start = run_starts(entries)
        self._entries = entries[is_entry_start]
        self._pages = memoryview(pages[is_entry_start])
        self._firsts = np.append(
            np.flatnonzero(is_list_start[is_entry_start]), len(self._entries)
        )
        width = math.ceil(self.page_sets / 8)
        bitmaps = np.zeros(len(self._entries) * width, np.uint8)
        np.add.at(
            bitmaps,
            (np.cumsum(is_entry_start) - 1) * width + bits // 8,
            (128 >> bits % 8).astype(np.uint8),
        )
        self._bitmaps = bitmaps.reshape(-1, width)

    def lists_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the posting list ids for `tokens`, skipping tokens that are not indexed."""
        return _binary_search(self._tokens, tokens)

    def probe(self, list_ids: np.ndarray, page: int) -> np.ndarray:
        """Count how many of the given posting lists contain each set on `page`, using one binary search per list."""
        return self._count(
            _binary_search(self._entries, list_ids * self._n_pages + page)
        )

    def search(
        self, tokens: np.ndarray, min_overlaps: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Find the sets `i < len(min_overlaps)` that contain at least `min_overlaps[i] >= 1` of `tokens`.

        Yields each matching page and the positions within it. The longest lists are too few to produce a match on
        their own, so only the short lists are merged to generate candidates, which are then probed in the long lists.
        """
        list_ids = self.lists_of(tokens)
        threshold = int(min_overlaps.min())
        if len(list_ids) < threshold:
            return
        lengths = self._firsts[list_ids + 1] - self._firsts[list_ids]
        n_long = min(
            threshold - 1, int(threshold / (_MU * math.log2(lengths.max()) + 1))
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths, kind="stable")], [len(list_ids) - n_long]
        )
        for page, entries in self._merge_skip(short_lists, threshold - n_long):
            remaining = min_overlaps[
                page * self.page_sets : (page + 1) * self.page_sets
            ]
            if not len(remaining):
                return
            remaining = remaining - self._count(entries)[: len(remaining)]
            if remaining.min() <= n_long:
                positions = np.flatnonzero(
                    self.probe(long_lists, page)[: len(remaining)] >= remaining
                )
                if len(positions):
                    yield page, positions

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, list[int]]]:
        """Heap-merge posting lists, yielding each page found in at least `threshold` of them, with its entries."""
        pages = self._pages
        starts = self._firsts[list_ids].tolist()
        ends = self._firsts[list_ids + 1].tolist()
        heap = [(pages[entry], entry, end) for entry, end in zip(starts, ends)]
        heapq.heapify(heap)
        while len(heap) >= threshold:
            page, popped = heap[0][0], []
            while heap and heap[0][0] == page:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                yield page, [entry for _, entry, _ in popped]
                next_page = page + 1
            else:
                # After popping threshold - 1 lists, no page before the new heap top can occur in enough lists.
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                next_page = heap[0][0]
            if next_page == self._n_pages:
                return
            for _, entry, end in popped:
                if (entry := bisect_left(pages, next_page, entry, end)) < end:
                    heapq.heappush(heap, (pages[entry], entry, end))

    def _count(self, entries: np.ndarray | list[int]) -> np.ndarray:
        counts = np.zeros(self.page_sets, np.int64)
        for start in range(0, len(entries), _UNPACKED_ENTRIES):
            bitmaps = self._bitmaps[entries[start : start + _UNPACKED_ENTRIES]]
            counts += np.unpackbits(bitmaps, axis=1, count=self.page_sets).sum(
                axis=0, dtype=np.uint16
            )
        return counts


def _binary_search(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the positions of `targets` in `sorted_values`, omitting those that are not found."""
    positions = np.searchsorted(sorted_values, targets)
    return (
        positions[sorted_values.take(positions, mode="clip") == targets]
        if len(sorted_values)
        else positions[:0]
    )
