"""Test projection forest deduplication against an all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest
from pledgecast.llm.embedding_dedup import find_near_duplicate_vectors
from pledgecast.llm.projection_forest import Forest, ForestSettings, l2_normalize
from pledgecast.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def sample_vectors_at_cosine(centres, cosine, rng):
    noise = rng.standard_normal(centres.shape)
    orthogonal = l2_normalize(noise - (noise * centres).sum(1, keepdims=True) * centres)
    return cosine * centres + math.sqrt(1 - cosine**2) * orthogonal


def search(spark, matrix, **settings):
    vectors = dict(enumerate(matrix.tolist()))
    df = create_small_dataframe(spark, SCHEMA, vectors.items())
    rows = find_near_duplicate_vectors(
        df, settings=ForestSettings(**settings)
    ).collect()
    return {
        row.vec_id: row[1:3] for row in rows
    }, brute_force.compute_similarity_components(vectors)


@pytest.mark.parametrize("offset", [0, 1])
def test_finds_pairs_just_above_threshold_and_none_below(spark, offset):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.standard_normal((2000, 64)) + offset)
    above = sample_vectors_at_cosine(originals[:1000], 0.950001, rng)
    below = sample_vectors_at_cosine(originals[1000:], 0.949999, rng)
    actual, expected = search(spark, np.vstack([originals, above, below]), leaf_size=64)
    assert all(actual[key][0] <= expected[key][0] for key in expected)
    assert (
        sum(n for n, _ in actual.values())
        >= 0.99 * sum(n for n, _ in expected.values())
        >= 1980
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("pass_bytes", [1, 1 << 30])
def test_dense_duplicate_clusters_match_brute_force(spark, pass_bytes):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.standard_normal((500, 32)))
    tight, loose, duplicates = (
        np.repeat(background[[row]], 300, 0) for row in (0, 0, 1)
    )
    clusters = [
        sample_vectors_at_cosine(tight, 0.997, rng),
        sample_vectors_at_cosine(loose[:150], 0.968, rng),
        duplicates,
    ]
    matrix = np.vstack([background, *clusters, clusters[1][:20]])
    actual, expected = search(spark, matrix, leaf_size=64, pass_bytes=pass_bytes)
    assert actual == expected


def test_dense_cluster_is_not_replicated_to_every_branch():
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.standard_normal((2000, 64)) + 0.5)
    cluster = sample_vectors_at_cosine(np.repeat(background[:1], 2000, 0), 0.999, rng)
    forest = Forest.grow(
        np.vstack([background, cluster]), 100_000, 0.95, ForestSettings()
    )
    assert (forest.crowd_of(cluster) == 0).all() and (
        forest.crowd_of(background[1:]) == -1
    ).all()
    assert len(forest.leaves(cluster)[0]) < 4 * len(forest.trees) * len(cluster)
    assert max(Counter(forest.leaves(background)[1].tolist()).values()) < 100


def test_row_with_null_key_has_no_matches(spark):
    df = create_small_dataframe(
        spark, SCHEMA, [(None, [1.0, 0.0]), (1, [1e300, 0.0]), (2, [1e-300, 0.0])]
    )
    expected = [(None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False)]
    assert_same_rows(find_near_duplicate_vectors(df).collect(), expected)
