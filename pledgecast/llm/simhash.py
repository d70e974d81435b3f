"""Near-duplicate text detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance ``r`` differ by at most ``r // m`` bits in one of their
``m`` segments (Norouzi, Punjani and Fleet, 2012). The distinct fingerprints are indexed in one
table per segment. Probing every value within that radius of a segment finds all neighbours, and
candidates are then verified against the full distance. With two segments, a probe matches an
unrelated fingerprint with a probability of about one in four billion.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pledgecast.llm.components import UnionFind, connected_components
from pledgecast.llm.frames import unique_column_name, join_lookup
from pledgecast.llm.texts import map_blocks, split_passages
from pledgecast.llm.tiles import compare_in_tiles
from pledgecast.operators.lookup import LookupTable
from pledgecast.workspace import materialize, get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS = 64


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long: the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has a fingerprint of zero.
    """
    return map_blocks(
        text, lambda texts: [_simhash(t, shingle_words) for t in texts], "bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and near-duplicate group (``component_id``).

    Texts are connected if their fingerprints differ in at most ``max_distance`` bits, and a group's
    ID is its smallest key. Null and blank texts form one group. The integer key must identify a
    single text. Duplicate rows are preserved with identical results, and rows with a null key
    belong to no group. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = documents.select(
        F.col(key).cast("bigint").alias("id"),
        fingerprint(F.col(text), shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(
        materialize(fingerprints), max_distance
    ).withColumnRenamed("id", key)


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest key is kept, and its duplicates are dropped. Rows with a null key are
    all kept. Different texts that share a key are kept or dropped together.
    """
    groups = find_near_duplicate_groups(
        documents, key, text, shingle_words, max_distance
    )
    is_min_key = F.bool_or(F.col(key) == F.col("component_id"))
    duplicate_keys = LookupTable.build(
        groups.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("id"))
        .agg(is_min_key.alias("is_first"), F.count("*").alias("count"))
        .filter(~F.col("is_first") | (F.col("count") > 1)),
        "id",
        "count",
    )
    temp_col = unique_column_name(documents)
    joined = join_lookup(
        documents, F.col(key).cast("bigint"), duplicate_keys, ["is_first"], temp_col
    )
    is_first = F.col(temp_col)["is_first"]
    unmatched = joined.filter(is_first.isNull()).drop(temp_col)
    if duplicate_keys.table.filter("is_first").isEmpty():
        return unmatched
    return unmatched.union(
        joined.filter(is_first).drop(temp_col).dropDuplicates([key, text])
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
    chunk_rows: int = 1 << 16,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search. ``n_segments`` and ``chunk_rows`` only affect
    performance: more segments suit larger distances, and a task holds at most about two chunks.
    """
    if n_segments not in (2, 4, 8):
        raise ValueError("a fingerprint can be cut into 2, 4 or 8 segments")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), F.count("*").alias("n_rows")
        )
    )
    # Keep cells small enough that a chunk also fits the probes replicated from other cells.
    n_cells = max(
        16 * distinct.count() / chunk_rows,
        get_shuffle_partitions(fingerprints.sparkSession),
    )
    width = _BITS // n_segments
    index = _MultiIndex(max_distance, width, min(math.ceil(math.log2(n_cells)), width))
    bucketed = distinct.filter(F.col("id").isNotNull()).select(
        "id", "fingerprint", F.inline(index.cells_around(F.col("fingerprint")))
    )
    edges = compare_in_tiles(
        bucketed, index.search, "node bigint, other bigint", chunk_rows
    )
    grouped = (
        distinct.join(connected_components(edges), F.col("id") == F.col("node"), "left")
        .filter(F.col("node").isNotNull() | (F.col("n_rows") > 1))
        .select(
            "fingerprint",
            "n_rows",
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    labelled = LookupTable.build(grouped, "fingerprint", "n_rows").attach(
        fingerprints, ["component_id"], keep_unknown=True, unknown_are_rare=True
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return labelled.withColumn("component_id", component)


@dataclass(frozen=True)
class _MultiIndex:
    """Per-segment tables, each partitioned into cells by the lowest ``cell_bits`` of its values."""

    max_distance: int
    width: int
    cell_bits: int

    def ball(self, n_bits: int) -> list[int]:
        """Return all XOR masks over the lowest ``n_bits`` within the per-segment Hamming radius."""
        radius = self.max_distance // (_BITS // self.width)
        flips = (
            bits for n in range(radius + 1) for bits in combinations(range(n_bits), n)
        )
        return [sum(1 << bit for bit in bits) for bits in flips]

    def cells_around(self, bits: Column) -> Column:
        """Return a fingerprint's home cell in each table and the lower-numbered cells to probe.

        Outside its home cell it is only a probe. All probe-only rows share one ``kin`` value.
        """

        def get_segment_cells(segment: int) -> Column:
            cell = F.shiftright(bits, segment * self.width).bitwiseAND(
                (1 << self.cell_bits) - 1
            )
            home_bucket = cell + (segment << self.cell_bits)
            neighbours = F.transform(
                F.lit(self.ball(self.cell_bits)), lambda m: home_bucket.bitwiseXOR(m)
            )
            return F.transform(
                F.filter(neighbours, lambda bucket: bucket <= home_bucket),
                lambda b: F.struct(
                    b.alias("bucket"), F.when(b != home_bucket, 0).alias("kin")
                ),
            )

        return F.concat(*map(get_segment_cells, range(_BITS // self.width)))

    def search(self, bucket: int, left: pa.Table, right: pa.Table) -> pa.Table:
        """Link probes in ``right`` to near duplicates in ``left`` that are indexed in this cell."""
        entries = left.filter(left["kin"].is_null())
        entry_bits, probe_bits = (
            side["fingerprint"].to_numpy().view(np.uint64) for side in (entries, right)
        )
        entry_ids = entries["id"].to_numpy()
        probe_ids = right["id"].to_numpy()
        groups = UnionFind(entry_ids, probe_ids)
        entry_nodes = groups.positions(entry_ids)
        probe_nodes = groups.positions(probe_ids)
        for entry, probe in self._matches(bucket, entry_bits, probe_bits):
            is_match = (
                np.bitwise_count(entry_bits[entry] ^ probe_bits[probe])
                <= self.max_distance
            )
            groups.link(entry_nodes[entry[is_match]], probe_nodes[probe[is_match]])
        edges = pa.table({"node": groups.ids, "other": groups.smallest()})
        return edges.filter(groups.ids != groups.smallest())

    def _matches(
        self, bucket: int, entry_bits: np.ndarray, probe_bits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield entry and probe indices within the segment radius, one entry per probe at a time."""
        segment, cell = divmod(bucket, 1 << self.cell_bits)
        entry_segments, probe_segments = (
            (bits >> segment * self.width) & ((1 << self.width) - 1)
            for bits in (entry_bits, probe_bits)
        )
        order = np.argsort(entry_segments)
        sorted_segments = entry_segments[order]
        for mask in self.ball(self.width):
            targets = probe_segments ^ mask
            probe = np.flatnonzero(targets & ((1 << self.cell_bits) - 1) == cell)
            cursor = np.searchsorted(sorted_segments, targets[probe], "left")
            end = np.searchsorted(sorted_segments, targets[probe], "right")
            while (has_next := cursor < end).any():
                probe = probe[has_next]
                cursor = cursor[has_next]
                end = end[has_next]
                yield order[cursor], probe
                cursor += 1


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, _BITS).sum(0, np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one passage at a time to avoid holding all of a long text's words in memory."""
    words, n_words = [], 0
    for passage in split_passages(text):
        passage_words = passage.lower().split()
        n_words += len(passage_words)
        words = words[max(len(words) - size + 1, 0) :] + passage_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
    if 0 < n_words < size:
        yield iter([b" ".join(words)])
