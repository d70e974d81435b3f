"""Pack tokenized documents into fixed-length training sequences with little padding.

Uses the sum-of-squares bin packing algorithm (Csirik et al., 2006). Let ``N(g)`` be the number of
open sequences with a gap (remaining capacity) of ``g`` tokens. Each piece is placed to minimize
the sum of all ``N(g)²``. This keeps many gap sizes available, so most sequences fill exactly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.llm.tokenizing import Encoder

SEQUENCE_TOKENS = 4096

_PIECES_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_POOL_TEXT_BYTES = 32 << 20
_SEQUENCE_BITS = 36


def pack_documents(
    documents_df: DataFrame,
    encoder: Encoder,
    key_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    docs_per_pool: int = 4096,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-length pieces plus a remainder.
    Returns one row per piece: ``key_col``, the zero-based ``piece`` index, ``start`` within the
    document, ``length``, ``ids`` as little-endian uint32 values, ``sequence_id``, and ``offset``
    within the sequence.

    Pieces are hash-partitioned into pools of about ``docs_per_pool`` and packed in parallel. Each
    pool adds about one sequence of padding. Null or empty text produces only the end token.
    Duplicate rows and null keys are packed normally, other columns are ignored, and empty input
    returns no rows.
    """
    valid_text = F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit("")))
    texts_df = documents_df.select(F.col(key_col).alias("id"), valid_text.alias("text"))
    stats = documents_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(text_col)))
    ).first()
    n_pools = math.ceil(max(stats[0] / docs_per_pool, stats[1] / _POOL_TEXT_BYTES, 1))
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, {_PIECES_SCHEMA}"
    id_type = encoder.id_type

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(keys, tokens, capacity)
            for keys, tokens in encoder.encode(batches)
        )

    def pack_pool(
        pool_key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_sequence_id = pool_key[0].as_py() << _SEQUENCE_BITS
        for pieces in _batches_to_tables(batches, 4 * docs_per_pool):
            packed = _pack_pieces(pieces, capacity, next_sequence_id)
            next_sequence_id = pc.max(packed["sequence_id"]).as_py() + 1
            yield from (_widen_ids(batch, id_type) for batch in packed.to_batches(1024))

    return (
        texts_df.mapInArrow(tokenize_and_split, schema)
        .groupBy(F.pmod(F.xxhash64("id", "piece", "ids"), n_pools).alias("pool"))
        .applyInArrow(pack_pool, f"{schema}, sequence_id bigint, offset bigint")
        .withColumnRenamed("id", key_col)
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    parts = F.col("parts")
    return (
        pieces_df.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            parts["offset"].alias("offsets"),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return their zero-based sequence IDs and offsets.

    Ties are broken by the smallest gap. Once the sequence count reaches the lower bound for the
    total length, a new sequence is opened only if the piece fits in no existing one.
    """
    min_sequences = math.ceil(lengths.sum() / capacity)
    n_sequences = 0
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths.tolist()):
        gap = _find_best_gap(gap_counts, length, may_open=n_sequences < min_sequences)
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids[i], offsets[i] = sequence_id, capacity - gap
    return sequence_ids, offsets


def _find_best_gap(gap_counts: np.ndarray, length: int, may_open: bool) -> int:
    """Return the gap that minimizes the sum of squares, or the capacity to open a new sequence."""
    capacity = len(gap_counts) - 1
    residual_gaps = np.flatnonzero(gap_counts[length:] > 0)
    if not len(residual_gaps):
        return capacity
    added_costs = 2 * gap_counts[residual_gaps] + (residual_gaps > 0)
    cost_deltas = added_costs - (2 * gap_counts[residual_gaps + length] - 1)
    best_idx = cost_deltas.argmin()
    if may_open and 2 * gap_counts[capacity - length] + 1 < cost_deltas[best_idx]:
        return capacity
    return int(residual_gaps[best_idx]) + length


def _split_into_pieces(
    keys: pa.Array, tokens: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    splits = [
        (row, start)
        for row, ids in enumerate(tokens)
        for start in range(0, len(ids), capacity)
    ]
    pieces = [tokens[row][start : start + capacity] for row, start in splits]
    rows, starts = np.array(splits, np.int64).T
    return pa.record_batch(
        {
            "id": keys.take(rows),
            "piece": (starts // capacity).astype(np.int32),
            "start": starts,
            "length": [len(piece) for piece in pieces],
            "ids": [piece.tobytes() for piece in pieces],
        }
    )


def _batches_to_tables(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a pool's batches into one table, or several if duplicate rows have skewed it."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_pieces(pieces: pa.Table, capacity: int, first_sequence_id: int) -> pa.Table:
    """Pack pieces in descending length order so that short pieces fill the remaining gaps."""
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in ("id", "piece", "ids")),
    ]
    pieces = pieces.sort_by(sort_keys)
    sequence_ids, offsets = pack_sum_of_squares(pieces["length"].to_numpy(), capacity)
    pieces = pieces.append_column("sequence_id", [sequence_ids + first_sequence_id])
    return pieces.append_column("offset", [offsets])


def _widen_ids(pieces: pa.RecordBatch, id_type: np.dtype) -> pa.RecordBatch:
    """Cast token IDs to uint32. They are shuffled in the smallest type that fits the vocabulary."""
    narrow_ids = (np.frombuffer(ids, id_type) for ids in pieces["ids"].to_pylist())
    wide_ids = [ids.astype("<u4").tobytes() for ids in narrow_ids]
    return pieces.set_column(
        pieces.schema.get_field_index("ids"), "ids", pa.array(wide_ids)
    )
