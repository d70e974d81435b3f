"""Convert text to sparse feature vectors of hashed word n-grams."""

import string
from typing import NamedTuple

import numpy as np

from pledgecast.llm.hashing import SpanHasher, combine_hashes
from pledgecast.llm.texts import split_passages


def _build_byte_class_table(*char_classes: str) -> bytes:
    """Build a translation table mapping each byte to its zero-based character class index.

    Later classes take precedence. Unclassified bytes map to ``len(char_classes)``.
    """
    class_by_byte = {
        ord(char): index for index, chars in enumerate(char_classes) for char in chars
    }
    return bytes(class_by_byte.get(byte, len(char_classes)) for byte in range(256))


_TOKEN_KINDS = _build_byte_class_table(string.whitespace, string.punctuation)
_CHARACTER_CLASSES = _build_byte_class_table(
    string.ascii_uppercase, string.digits, string.punctuation, ".,;:?'\""
)


class SparseVector(NamedTuple):
    """The non-zero ``values`` of a vector and their distinct ``indices``."""

    indices: np.ndarray
    values: np.ndarray


def featurize(text: bytes, order: int, n_features: int) -> SparseVector:
    """Hash all n-grams of 1 to ``order`` tokens in ``text`` into ``n_features`` buckets.

    Tokens are lowercased words and runs of punctuation. Each n-gram is also hashed by token shape
    and by repetition pattern, so a model can detect all-caps text and repeated tokens even for
    out-of-vocabulary words. Each value is the square root of the bucket's relative frequency,
    which gives the vector unit L2 norm.
    """
    passage_counts = (
        np.unique(_hash_ngrams(passage, order) % n_features, return_counts=True)
        for passage in split_passages(text)
    )
    indices, counts = next(passage_counts)
    for next_indices, next_counts in passage_counts:
        indices, inverse = np.unique(
            np.concatenate([indices, next_indices]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, next_counts]))
    frequencies = counts / max(counts.sum(), 1)
    return SparseVector(
        indices.astype(np.int32), np.sqrt(frequencies, dtype=np.float32)
    )


def _hash_ngrams(passage: bytes, order: int) -> np.ndarray:
    ngram_hashes = []
    for feature_type, tokens in enumerate(_tokens(passage)):
        ngram_hashes.append(combine_hashes([tokens], seed=feature_type << 32))
        for offset in range(1, order):
            ngram_hashes.append(
                combine_hashes([ngram_hashes[-1][:-1] ^ tokens[offset:]])
            )
    return np.concatenate(ngram_hashes)


def _tokens(passage: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash, its shape, and whether it repeats the previous token.

    The shape encodes the character classes of the token's first and last characters.
    """
    token_kinds = np.frombuffer(b"\0%b\0" % passage.translate(_TOKEN_KINDS), np.uint8)
    boundaries = np.flatnonzero(token_kinds[1:] != token_kinds[:-1])
    is_token = token_kinds[boundaries[:-1] + 1] != 0
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    token_hashes = SpanHasher(passage.lower())(starts, ends)
    char_classes = np.frombuffer(passage.translate(_CHARACTER_CLASSES), np.uint8)
    shapes = (char_classes[starts] << 3 | char_classes[ends - 1]).astype(np.uint64)
    is_repeat = np.zeros_like(token_hashes)
    is_repeat[1:] = token_hashes[1:] == token_hashes[:-1]
    return token_hashes, shapes, is_repeat
