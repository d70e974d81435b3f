"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pledgecast.llm.texts import blocks

_WORDS_PER_CALL = 500
_REMEMBERED_WORDS = 1 << 20
_REMEMBERED_BYTES = 16 << 20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_PROBE_TEXT = "One  line,\n and it's\tanother. "


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer and the end-of-text token id that it appends to each text."""

    definition: str
    end_id: int
    by_word: bool
    id_type: np.dtype

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Encoder":
        """Load a tokenizer from a local file. Executors do not need access to the file.

        ``by_word`` caches each word's tokens per task, which gives the same ids several times
        faster. It requires a tokenizer that drops whitespace and encodes each word and its
        trailing punctuation independently.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        text_ids, *ids_per_word = _encode(
            tokenizer, [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        if by_word and text_ids != list(chain(*ids_per_word)):
            raise ValueError(
                f"{path} does not encode words independently of each other"
            )
        max_id = max([end_id, *tokenizer.get_vocab().values()])
        return cls(
            definition, end_id, by_word, np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list]]:
        """Encode batches of ``id`` and non-null ``text`` as blocks of row ids and token arrays."""
        encoder_cls = _CachedWordEncoder if self.by_word else _TextEncoder
        encoder = encoder_cls(_load_tokenizer(self.definition), self.id_type)
        end_token = np.array([self.end_id], self.id_type)
        for batch in batches:
            offset = 0
            for block in blocks(batch["text"], encoder.block_bytes):
                encoded = [
                    np.concatenate([ids, end_token]) for ids in encoder.encode(block)
                ]
                yield batch["id"][offset : offset + len(block)], encoded
                offset += len(block)
        # Python workers are reused across tasks, and Arrow would otherwise retain unused memory.
        pa.default_memory_pool().release_unused()


class _TextEncoder:
    block_bytes = 1 << 20

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        self._tokenizer = tokenizer
        self._id_type = id_type

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(ids, self._id_type)
            for ids in _encode(self._tokenizer, texts.to_pylist())
        ]


class _CachedWordEncoder:
    """Caches the tokens of the first million distinct words, enough to cover all common ones."""

    block_bytes = 4 << 20

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._spelling = _build_letter_normalization_map(tokenizer)
        self._plain_letters = "".join(map(chr, self._spelling))
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(
            _separate_punctuation(texts.cast(pa.string()))
        )
        words = word_lists.flatten().dictionary_encode()
        tokens = self._look_up(words.dictionary).take(words.indices)
        offsets = tokens.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        return np.split(tokens.values.to_numpy(), offsets[1:-1])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct ``words``, encoding any cache misses."""
        indices = pc.index_in(self._words, value_set=words)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        remainders = pc.utf8_ltrim(words.take(misses), self._plain_letters)
        is_plain = pc.binary_length(remainders).to_numpy() == 0
        plain, mixed = misses[is_plain], misses[~is_plain]
        new_tokens = [
            *map(self._encode_plain_words, _batch_words(words.take(plain))),
            *map(self._encode_words, _batch_words(words.take(mixed))),
        ]
        tokens = pa.concat_arrays(
            [self._tokens.filter(indices.is_valid()), *new_tokens]
        )
        if (
            len(self._words) < _REMEMBERED_WORDS
            and self._words.nbytes < _REMEMBERED_BYTES
        ):
            self._words = pa.concat_arrays(
                [self._words, words.take(plain), words.take(mixed)]
            )
            self._tokens = pa.concat_arrays([self._tokens, *new_tokens])
        return tokens.take(np.argsort(np.concatenate([hits, plain, mixed])))

    def _encode_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Encode letter-only words directly with the model, as they need no pre-tokenization."""
        normalized = " ".join(words.to_pylist()).translate(self._spelling).split(" ")
        ids, offsets = [], [0]
        for tokens in map(self._tokenizer.model.tokenize, normalized):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, self._id_type)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in a single call, then map tokens back to words by character offset."""
        encoding = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        word_starts = np.concatenate(
            [[0], np.cumsum(pc.utf8_length(words).to_numpy() + 1)]
        )
        offsets = np.searchsorted(token_starts, word_starts).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, self._id_type))


def _batch_words(words: pa.Array) -> Iterator[pa.Array]:
    return (
        words[i : i + _WORDS_PER_CALL] for i in range(0, len(words), _WORDS_PER_CALL)
    )


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map position-independent Latin letters that never split a word to their normalized forms."""

    def pre_tokenize(word: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(word) if tokenizer.normalizer else word
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    normalized_forms = {
        letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS
    }
    return {
        ord(letter): form
        for letter, form in normalized_forms.items()
        if pre_tokenize(f"{letter}a{letter * 2}") == [f"{form}a{form * 2}"]
    }


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a-z and a following comma or period, for 25% fewer distinct words."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][: len(texts) + 1]
    chars = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    punct_idx = np.flatnonzero((chars == ord(",")) | (chars == ord(".")))
    insert_idx = punct_idx[
        (chars[punct_idx - 1] >= ord("a")) & (chars[punct_idx - 1] <= ord("z"))
    ]
    offsets = offsets - offsets[0]
    offsets += np.searchsorted(insert_idx, offsets).astype(np.int32)
    spaced = np.insert(chars, insert_idx, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    return (tokenizer.encode(text, add_special_tokens=False).ids for text in texts)
