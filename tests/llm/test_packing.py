"""Test sequence packing with exact round trips and a brute-force sum-of-squares reference."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pledgecast.llm import packing, queries
from pledgecast.llm.tokenizing import Encoder


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def expected_pieces(
    documents, tokenizer_file=queries.TOKENIZER_FILE, capacity=4096, eos_id=1
):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    for doc_id, text in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_gapless_sequences(chunks, capacity=4096):
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == sequence_lengths[chunk.sequence_id]
            <= capacity - chunk.length
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    return len(sequence_lengths)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="independently"):
        Encoder.from_file(tokenizer_path("byte_bpe_50k.json"), 1, by_word=True)


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimises_the_sum_of_squares(seed):
    lengths = np.random.default_rng(seed).integers(1, 21, 300)
    gaps, min_bins = [], math.ceil(lengths.sum() / 20)

    def placement_cost(bin_index, length):
        new_gaps = [
            gap - length * (i == bin_index) for i, gap in enumerate([*gaps, 20])
        ]
        return sum(count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 20)

    for length, chosen_bin in zip(
        lengths, packing.pack_sum_of_squares(lengths, 20)[0].tolist()
    ):
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        if len(gaps) < min_bins or not candidates:
            candidates.append(len(gaps))
        assert chosen_bin in candidates
        assert placement_cost(chosen_bin, length) == min(
            placement_cost(i, length) for i in candidates
        )
        gaps += [20] * (chosen_bin == len(gaps))
        gaps[chosen_bin] -= length
