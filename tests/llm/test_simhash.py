"""Test SimHash grouping against an all-pairs comparison."""

import random

import pytest

from pledgecast.llm import simhash
from pledgecast.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.support.compare import assert_same_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("max_distance", "n_segments"), [(3, 2), (5, 2), (6, 4)])
def test_index_finds_all_neighbours_with_skewed_buckets(
    spark, max_distance, n_segments
):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(0, max_distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [rng.getrandbits(24) << 40 for _ in range(300)]
    signed = {key: bits - (bits >> 63 << 64) for key, bits in enumerate(fingerprints)}
    df = create_small_dataframe(spark, "id bigint, fingerprint bigint", signed.items())
    grouped_df = simhash.group_fingerprints(
        df, max_distance, n_segments, chunk_rows=128
    )
    expected = brute_force.fingerprint_groups(signed, max_distance)
    assert dict(grouped_df.select("id", "component_id").collect()) == expected


def test_deduplication_keeps_one_row_per_group_and_null_key_rows(spark):
    rows = [(3, "a b c"), (1, "A b  c"), (1, "A b  c"), (None, "a b c")]
    rows += [(4, None), (5, ""), (6, "x"), (6, "a b c")]
    deduped_df = simhash.drop_near_duplicates(
        create_small_dataframe(spark, "doc_id int, text string", rows)
    )
    assert_same_rows(
        deduped_df.collect(), [(1, "A b  c"), (None, "a b c"), (4, None), *rows[-2:]]
    )
