"""Per-task approximate matching for decontamination: q-gram counting in diagonal bands, then banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countylens.llm.batches import (
    byte_view,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    chunk_by_size,
)

_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(0x10000)] + [True])
_FILTER_BITS = 22
_HITS_AT_ONCE = 200_000
_WINDOWS_PER_CHUNK = 4_000


@dataclass(frozen=True)
class MatchTolerance:
    """Match criteria: ``window`` characters of a benchmark item must occur with at most ``edits`` edits.

    A window starts at every character. A shorter item is a single window with a proportionally smaller edit budget.
    Items shorter than ``min_chars`` would match by chance and are skipped. Q-grams are counted per group of ``stride``
    consecutive windows, which saves work without missing any match.
    """

    window: int = 80
    edits: int = 6
    stride: int = 10
    q: int = 9
    min_chars: int = 20

    def __post_init__(self):
        if self.window < self.q * (self.edits + 1) or self.min_chars < self.q:
            raise ValueError("With so long a q, a match need not share any q-gram")


class WindowMatches(NamedTuple):
    """Matched windows as parallel arrays: text index, item index, span within the text, and edit distance."""

    text: np.ndarray
    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray


class NormalizedTexts:
    """Texts concatenated as lowercase code points, with every word followed by a single space."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(texts.cast(pa.string())), "", " "
        )
        codes = np.frombuffer(
            byte_view(terminated)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_word = _IS_WORD_CHAR.take(codes, mode="clip")
        keep_mask = is_word.copy()
        keep_mask[1:] |= is_word[:-1]
        self._origins = np.flatnonzero(keep_mask)
        self._origin_offsets = lengths_to_offsets(pc.utf8_length(terminated).to_numpy())
        self.codes = np.where(is_word, codes, np.uint32(0x20)).take(self._origins)
        self.offsets = np.searchsorted(self._origins, self._origin_offsets)

    def qgrams(self, q: int) -> np.ndarray:
        """Hash the q-gram at each position. Collisions only add false positives to the filter."""
        hashes = np.zeros(max(len(self.codes) - q + 1, 0), np.uint32)
        for i in range(q):
            hashes += self.codes[i : i + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def origin(self, text: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Map normalized positions, clipped to the bounds of their text, to offsets in the original text."""
        position = np.clip(position, self.offsets[text], self.offsets[text + 1] - 2)
        return self._origins[position] - self._origin_offsets[text]


class QGramIndex:
    """Index of the window groups and q-grams in a block of benchmark items."""

    def __init__(self, items: pa.Array, tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.items = NormalizedTexts(items)
        window, q = tolerance.window, tolerance.q
        # Band j starts at diagonal j * step and overlaps the next band by ``edits`` diagonals.
        self.step = tolerance.edits + 1

        lengths = np.diff(self.items.offsets) - 1
        window_counts = np.where(
            lengths >= tolerance.min_chars, np.maximum(lengths - window, 0) + 1, 0
        )
        group_counts = -(-window_counts // tolerance.stride)
        self.item = offsets_to_segment_ids(lengths_to_offsets(group_counts))
        group_offsets = (
            concat_ranges(np.zeros_like(group_counts), group_counts) * tolerance.stride
        )
        self.windows = np.minimum(
            window_counts[self.item] - group_offsets, tolerance.stride
        )
        self.start, self.length = (
            self.items.offsets[self.item] + group_offsets,
            np.minimum(lengths, window)[self.item],
        )
        self.budget = np.minimum(
            self.length * tolerance.edits // window, self.length // q - 1
        )
        self.needed = self.length + 1 - q * (self.budget + 1)

        hashes = self.items.qgrams(q)
        self.positions = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.positions]
        self.may_occur = np.zeros(1 << _FILTER_BITS, bool)
        self.may_occur[hashes >> (32 - _FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> Iterator[WindowMatches]:
        """Yield all windows that occur in ``texts`` within their edit budget. Results may contain duplicates."""
        if not len(self.start):
            return
        normalized = NormalizedTexts(texts)
        hashes = normalized.qgrams(self.tolerance.q)
        max_span = self.tolerance.window + self.tolerance.edits
        positions = _filter_dense_positions(
            np.flatnonzero(self.may_occur.take(hashes >> (32 - _FILTER_BITS))),
            self.needed.min(),
            max_span,
        )
        first_hit = np.searchsorted(self.hashes, hashes[positions])
        hit_counts = (
            np.searchsorted(self.hashes, hashes[positions], "right") - first_hit
        )
        for chunk in chunk_by_size(hit_counts, _HITS_AT_ONCE):
            # Chunks overlap by one window, so every match is fully contained in at least one chunk.
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + max_span),
            )
            text_pos = np.repeat(positions[chunk], hit_counts[chunk])
            item_pos = self.positions[
                concat_ranges(first_hit[chunk], hit_counts[chunk])
            ]
            text, group, band = self._full_bands(normalized, text_pos, item_pos)
            for band_slice in chunk_by_size(self.windows[group], _WINDOWS_PER_CHUNK):
                yield self._matches(
                    normalized, text[band_slice], group[band_slice], band[band_slice]
                )

    def _full_bands(
        self, normalized: NormalizedTexts, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the texts, groups and bands whose shared q-gram count meets the q-gram lemma threshold.

        A group contains the q-grams of all its windows, so it meets the threshold whenever one of them does.
        """
        first_group = np.searchsorted(
            self.start + self.windows - 1 + self.length, item_pos + self.tolerance.q
        )
        group_counts = np.maximum(
            np.searchsorted(self.start, item_pos, "right") - first_group, 0
        )
        group = concat_ranges(first_group, group_counts)
        text = np.repeat(
            np.searchsorted(normalized.offsets, text_pos, "right") - 1, group_counts
        )
        # The diagonal is the group's implied start in the text, shifted to keep band indices non-negative.
        diagonal = (
            np.repeat(text_pos - item_pos, group_counts)
            + self.start[group]
            + self._lead
        )
        shape = (
            len(normalized.offsets),
            len(self.start),
            (len(normalized.codes) + self._lead) // self.step + 1,
        )
        band_keys = np.ravel_multi_index((text, group, diagonal // self.step), shape)
        previous_band_keys = band_keys[diagonal % self.step < self.tolerance.edits] - 1
        unique_keys, hit_counts = np.unique(
            np.concatenate([band_keys, previous_band_keys]), return_counts=True
        )
        text, group, band = np.unravel_index(unique_keys, shape)
        meets_threshold = hit_counts >= self.needed[group]
        return text[meets_threshold], group[meets_threshold], band[meets_threshold]

    @property
    def _lead(self) -> int:
        return self.tolerance.window + self.tolerance.stride + self.step

    def _matches(
        self,
        normalized: NormalizedTexts,
        text: np.ndarray,
        group: np.ndarray,
        band: np.ndarray,
    ) -> WindowMatches:
        """Align each window of the given groups within its group's band, and keep those within the edit budget."""
        window_counts = self.windows[group]
        window_offset = concat_ranges(np.zeros_like(window_counts), window_counts)
        text, group, band = (
            np.repeat(values, window_counts) for values in (text, group, band)
        )
        band_start = band * self.step - self._lead + window_offset
        length = self.length[group]
        edits, end = self._align(
            normalized, text, band_start, self.start[group] + window_offset, length
        )
        is_match = edits <= self.budget[group]
        text, end = text[is_match], end[is_match]
        start = normalized.origin(text, end - length[is_match])
        return WindowMatches(
            text,
            self.item[group[is_match]],
            start,
            normalized.origin(text, end - 1) + 1,
            edits[is_match],
        )

    def _align(
        self,
        normalized: NormalizedTexts,
        text: np.ndarray,
        band_start: np.ndarray,
        start: np.ndarray,
        length: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return each window's banded edit distance and alignment end position, vectorized across windows.

        ``start`` is the window's position in the items; ``band_start`` is its band's first diagonal in the texts.
        """
        band_width = self.step + self.tolerance.edits
        text_start = normalized.offsets[text]
        text_end = normalized.offsets[text + 1] - 1
        text_codes = np.zeros(
            (self.tolerance.window + band_width, len(start)), np.uint32
        )
        for i in range(len(text_codes)):
            in_bounds = (band_start + i >= text_start) & (band_start + i < text_end)
            text_codes[i] = (
                normalized.codes.take(band_start + i, mode="clip") * in_bounds
            )

        cost = np.zeros((band_width, len(start)), np.int32)
        for row in range(length.max(initial=0)):
            item_codes = self.items.codes.take(start + row, mode="clip")
            next_cost = cost + (text_codes[row : row + band_width] != item_codes)
            np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
            for diagonal in range(1, band_width):
                np.minimum(
                    next_cost[diagonal],
                    next_cost[diagonal - 1] + 1,
                    out=next_cost[diagonal],
                )
            np.copyto(cost, next_cost, where=row < length)
        return (
            cost.min(axis=0).astype(np.int64),
            band_start + cost.argmin(axis=0) + length,
        )


def _filter_dense_positions(
    positions: np.ndarray, count: int, max_span: int
) -> np.ndarray:
    """Keep sorted positions in a cluster of ``count`` within ``max_span``. No others can help a band meet its threshold."""
    starts = np.flatnonzero(
        positions[count - 1 :] - positions[: max(len(positions) - count + 1, 0)]
        <= max_span
    )
    coverage_delta = np.zeros(len(positions) + 1, np.int32)
    coverage_delta[starts] += 1
    coverage_delta[starts + count] -= 1
    return positions[np.cumsum(coverage_delta[:-1]) > 0]
