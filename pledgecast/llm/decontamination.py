"""Detect documents that overlap with a benchmark, to keep evaluation data out of training sets."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.llm.frames import unique_column_name, join_lookup, with_hot_keys
from pledgecast.llm.texts import map_blocks, to_utf8_bytes
from pledgecast.llm.wu_manber import Matcher
from pledgecast.operators.lookup import (
    LookupTable,
    get_broadcast_limit,
    estimate_row_bytes,
)
from pledgecast.workspace import materialize

WINDOW_WORDS = 13
WORDS_PER_HIT = 20

_TABLE_BYTES_PER_TEXT_BYTE = 8
_MATCHES_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Search each document's full text for n-grams from ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window`` consecutive words of an item; shorter non-empty items are matched whole.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds the
    following columns, overwriting any with the same name:

    - ``n_words``: the word count, or 0 for a null text.
    - ``hit_words``: the zero-based positions of words covered by a matching n-gram.
    - ``item_ids``: the distinct IDs of matched items, sorted as strings. An item with a null ID
      contributes to ``hit_words`` but is not listed.
    - ``contaminated``: true if there is a match and at least one word in ``words_per_hit`` matches.

    Duplicate documents get the same result, duplicate items count once, and an empty benchmark
    matches nothing.
    """
    matches_name = unique_column_name(documents)
    matches = F.col(matches_name)
    columns = {name: matches[name] for name in ("n_words", "hit_words", "item_ids")}
    return (
        _with_matches(documents, benchmark, F.col(text), window, matches_name)
        .withColumns(
            columns | {"contaminated": _is_contaminated(matches, words_per_hit)}
        )
        .drop(matches_name)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    matches_name = unique_column_name(documents)
    matched = _with_matches(documents, benchmark, F.col(text), window, matches_name)
    return matched.filter(~_is_contaminated(F.col(matches_name), words_per_hit)).drop(
        matches_name
    )


def _is_contaminated(matches: Column, words_per_hit: int) -> Column:
    n_hit_words = F.size(matches["hit_words"]).cast("bigint")
    return (n_hit_words > 0) & (n_hit_words * words_per_hit >= matches["n_words"])


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, text: Column, window: int, output: str
) -> DataFrame:
    """Add benchmark matches as the struct column ``output``.

    No join is needed if the matcher's tables fit within the broadcast limit. A larger benchmark is
    split into shards that fit. Each additional shard costs another scan of the documents, from
    which only the hits are materialized and joined back.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes(F.col("text")).alias("text")
    ).distinct()
    n_bytes = items.agg(F.zeroifnull(F.sum(estimate_row_bytes(items)))).first()[0]
    broadcast_limit = max(get_broadcast_limit(documents.sparkSession), 1)
    n_shards = max(math.ceil(n_bytes * _TABLE_BYTES_PER_TEXT_BYTE / broadcast_limit), 1)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), n_shards)
    shard_matches = (
        _find_matches(text, items.filter(shard_id == i), window)
        for i in range(n_shards)
    )
    matched = documents.withColumn(output, next(shard_matches))
    if n_shards == 1:
        return matched

    digest = F.sha2(to_utf8_bytes(text), 256)
    array_cols = ["hit_words", "item_ids"]
    hits = reduce(
        DataFrame.union,
        (_materialize_hits(documents, digest, matches) for matches in shard_matches),
    )
    merged_hits = hits.groupBy("digest").agg(
        F.max("count").alias("count"),
        *(F.flatten(F.collect_list(name)).alias(name) for name in array_cols)
    )
    lookup = with_hot_keys(
        LookupTable.build(merged_hits, "digest", "count"), documents, digest
    )
    temp_name = unique_column_name(matched)
    first_matches = F.col(output)
    extra_matches = F.col(temp_name)
    merged_arrays = (
        F.sort_array(
            F.array_union(
                first_matches[name], F.coalesce(extra_matches[name], F.array())
            )
        ).alias(name)
        for name in array_cols
    )
    return (
        join_lookup(matched, digest, lookup, array_cols, temp_name)
        .withColumn(
            output, F.struct(first_matches["n_words"].alias("n_words"), *merged_arrays)
        )
        .drop(temp_name)
    )


def _materialize_hits(
    documents: DataFrame, digest: Column, matches: Column
) -> DataFrame:
    return materialize(
        documents.select(digest.alias("digest"), F.inline(F.array(matches)))
        .filter(F.size("hit_words") > 0)
        .groupBy("digest", "hit_words", "item_ids")
        .count()
    )


def _find_matches(text: Column, items: DataFrame, window: int) -> Column:
    shard = items.toArrow()
    item_ids = shard["item_id"].to_pylist()
    matcher = Matcher(shard["text"].to_pylist(), window)

    def search_batch(texts: list[bytes]) -> list[tuple]:
        return [
            (
                n_words,
                hit_words,
                sorted({item_ids[index] for index in item_indices} - {None}),
            )
            for n_words, hit_words, item_indices in matcher.search(texts)
        ]

    return map_blocks(text, search_batch, _MATCHES_SCHEMA)
