"""Fast vectorized 64-bit word hashing, for callers that tolerate or check for collisions."""

from collections.abc import Iterable
from functools import reduce

import numpy as np

# The odd number nearest to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class SpanHasher:
    """Hashes spans of a buffer by their length and their first and last eight bytes."""

    def __init__(self, data: bytes):
        self._eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = ends - starts
        masks = _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        prefix = self._eights[starts] & masks
        suffix = self._eights[np.maximum(starts, ends - 8)] & masks
        return combine_hashes([prefix, suffix + lengths.astype(np.uint64)])


def combine_hashes(parts: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine each sequence of hashes into one, where ``parts[k][i]`` is item k of sequence i."""
    return reduce(lambda acc, part: _mix_bits(acc ^ part), parts, np.uint64(seed))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _MULTIPLIER
    return values ^ (values >> 32)
