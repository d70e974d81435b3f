"""Multi-pattern matching on word sequences, based on Wu and Manber (1994).

Matching operates on words rather than characters. A cursor hashes the last block of words in a
candidate window, and a shift table gives how far it can advance without missing a match. On a zero
shift, the block hash selects a bucket of patterns to verify by direct comparison. Texts are split
into lanes, whose cursors advance together in vectorized operations.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from pledgecast.llm.hashing import SpanHasher, combine_hashes

_SPACE = ord(" ")
_WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()
_LANE_WORDS = 128
_MAX_BLOCK_WORDS = 3
_SHIFT_SLOTS_PER_PATTERN = 8


class TokenizedTexts:
    """Concatenated texts split into words: runs of a-z, digits and non-ASCII characters."""

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b""]).translate(_WORD_BYTES)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).astype(np.int32)
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spell(self, start: int, length: int) -> bytes:
        """Return the ``length`` words beginning at ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def block_hashes(
        self, hasher: SpanHasher, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Hash the block of ``length`` words beginning at each word position in ``starts``."""
        positions = (starts + offset for offset in range(length))
        return combine_hashes(
            hasher(self.starts[idx], self.ends[idx]) for idx in positions
        )


class Matcher:
    """Matches every ``window``-word n-gram of the given items. Shorter items must match in full."""

    def __init__(self, items: Sequence[bytes], window: int):
        self._words = words = TokenizedTexts(items)
        starts = np.arange(len(words.starts), dtype=np.int32)
        item_idx = words.text_of(starts)
        lengths = np.minimum(np.diff(words.bounds), window)[item_idx]
        in_bounds = starts + lengths <= words.bounds[item_idx + 1]
        # Build separate tables per length, or one short item would cap the shift for all patterns.
        self._tables = [
            _PatternTables(words, starts[in_bounds & (lengths == length)], length)
            for length in np.unique(lengths).tolist()
        ]

    def search(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, np.ndarray, set[int]]]:
        """Yield each text's word count, matched word positions and matched item indices."""
        words = TokenizedTexts(texts)
        is_matched = np.zeros(len(words.starts), bool)
        matches_by_text = [set() for _ in texts]
        items_by_ngram: dict[bytes, set[int]] = {}
        for tables in self._tables:
            for text_idx, position, patterns in tables.candidates(words):
                ngram = words.spell(position, tables.length)
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._items_spelling(
                        ngram, patterns, tables.length
                    )
                if items_by_ngram[ngram]:
                    is_matched[position : position + tables.length] = True
                    matches_by_text[text_idx].add(ngram)
        for start, end, matches in zip(words.bounds, words.bounds[1:], matches_by_text):
            items = set().union(*(items_by_ngram[ngram] for ngram in matches))
            yield end - start, np.flatnonzero(is_matched[start:end]), items

    def _items_spelling(
        self, ngram: bytes, patterns: np.ndarray, length: int
    ) -> set[int]:
        matches = [
            start for start in patterns if self._words.spell(start, length) == ngram
        ]
        return set(self._words.text_of(matches).tolist())


class _PatternTables:
    """Shift table and hash buckets for the equal-length patterns at word positions ``starts``."""

    def __init__(self, words: TokenizedTexts, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        self._last = length - self._block
        hasher = SpanHasher(words.data)
        max_shift = self._last + 1
        n_slots = _SHIFT_SLOTS_PER_PATTERN * len(starts) + (1 << 16)
        self._shifts = np.full(n_slots, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            hashes = words.block_hashes(hasher, starts + offset, self._block)
            self._shifts[hashes % n_slots] = self._last - offset
        keys = self._bucket_keys(words, hasher, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = starts[order]

    def candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index, word position and patterns to verify for each candidate match."""
        hasher = SpanHasher(words.data)
        starts = self._stops(words, hasher)
        keys = self._bucket_keys(words, hasher, starts)
        low, high = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        text_idx = words.text_of(starts)
        is_candidate = (low < high) & (
            starts + self.length <= words.bounds[text_idx + 1]
        )
        for i in np.flatnonzero(is_candidate):
            yield text_idx[i], starts[i], self._patterns[low[i] : high[i]]

    def _stops(self, words: TokenizedTexts, hasher: SpanHasher) -> np.ndarray:
        """Scan all lanes and return the cursor positions with a zero shift."""
        n_positions = len(words.starts) - self.length + 1
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        ends = np.minimum(cursors + _LANE_WORDS, n_positions)
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            hashes = words.block_hashes(hasher, cursors + self._last, self._block)
            shifts = self._shifts[hashes % len(self._shifts)]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(zero_shift_positions)

    def _bucket_keys(
        self, words: TokenizedTexts, hasher: SpanHasher, starts: np.ndarray
    ) -> np.ndarray:
        """Build keys that bucket by suffix block hash and sort each bucket by prefix block hash."""
        suffix = words.block_hashes(hasher, starts + self._last, self._block)
        prefix = words.block_hashes(hasher, starts, self._block)
        return suffix << 32 | prefix >> 32
