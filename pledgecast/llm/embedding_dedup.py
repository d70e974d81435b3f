"""Detect near-duplicate embeddings within the leaves of a random-projection forest.

Candidate pairs are verified within a task and never shuffled. Each pair is counted only in the
first leaf containing both vectors, so tasks emit just a count per vector and enough edges to keep
components connected. Identical vectors are deduplicated before the search, and pairs within a
dense cluster need no verification.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.llm.components import UnionFind, connected_components
from pledgecast.llm.frames import hash_sample
from pledgecast.llm.projection_forest import Forest, ForestSettings, l2_normalize
from pledgecast.llm.tiles import compare_in_tiles
from pledgecast.operators.lookup import LookupTable
from pledgecast.sources.tables import create_small_dataframe
from pledgecast.workspace import materialize

COSINE_THRESHOLD = 0.95

_EDGES_SCHEMA = "node bigint, other bigint, n_links bigint"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = COSINE_THRESHOLD,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    For each input row, returns its integer ``key``, ``n_links`` (the number of other rows linked to
    it), ``component_id`` (the minimum key in its connected component) and ``kept`` (whether its key
    is that minimum). There are no false positives; ``settings`` bounds the false negative rate.

    Rows are never linked if the key is null or the vector is null, empty, all zeros, or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Each key must
    identify one vector; repeated rows are treated as ordinary duplicates and get the same result.
    Other columns are ignored, and empty input produces empty output.
    """
    df = embeddings.select(
        F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    df = df.withColumn(
        "digest", F.when(F.col("id").isNotNull(), _hash_vector(F.col("vector")))
    )
    distinct_vectors = materialize(
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_rows"))
    )
    vector_dim = F.size("vector")
    edges_per_dim = (
        _find_similarity_edges(
            distinct_vectors.filter(vector_dim == dim).drop("digest"),
            n_vectors,
            threshold,
            settings,
        )
        for dim, n_vectors in distinct_vectors.groupBy(vector_dim)
        .count()
        .filter("count > 1")
        .collect()
    )
    empty_edges = create_small_dataframe(embeddings.sparkSession, _EDGES_SCHEMA, [])
    edges = materialize(reduce(DataFrame.unionByName, edges_per_dim, empty_edges))
    linked_nodes = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(edges), "node", "left")
    )
    duplicates = (
        distinct_vectors.join(linked_nodes, F.col("id") == F.col("node"), "left")
        .select(
            "digest",
            "n_rows",
            (F.zeroifnull("n_links") + F.col("n_rows") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    joined = LookupTable.build(duplicates, "digest", "n_rows").attach(
        df.drop("vector"),
        ["n_links", "component_id"],
        keep_unknown=True,
        unknown_are_rare=True,
    )
    component_id = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(key),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for an invalid vector."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (1, 2)
    )
    return F.when(
        is_finite & F.exists(vector, lambda x: x != 0), F.unhex(F.concat(*hex_hashes))
    )


def _find_similarity_edges(
    vectors: DataFrame, n_vectors: int, threshold: float, settings: ForestSettings
) -> DataFrame:
    """Find similarity edges among distinct vectors of the same dimension."""
    sample = hash_sample(vectors, "vector", settings.sample_size, n_vectors).toArrow()
    forest = Forest.grow(_to_unit_matrix(sample), n_vectors, threshold, settings)
    routed = materialize(
        vectors.mapInArrow(
            partial(_route_to_leaves, forest),
            f"{vectors.schema.toDDL()}, kin int, leaves array<bigint>",
        )
    )
    bucketed = routed.withColumn("bucket", F.explode("leaves")).drop("leaves")
    n_passes = _count_passes(forest, sample, n_vectors, settings.pass_bytes)
    edges = _link_dense_clusters(routed)
    for pass_index in range(n_passes):
        shard = bucketed.filter(F.pmod(F.xxhash64("bucket"), n_passes) == pass_index)
        shard_edges = compare_in_tiles(
            shard,
            partial(_verify_candidate_pairs, forest),
            _EDGES_SCHEMA,
            2 * settings.leaf_size,
        )
        edges = edges.unionByName(materialize(shard_edges))
    return edges


def _count_passes(
    forest: Forest, sample: pa.Table, n_vectors: int, pass_bytes: int
) -> int:
    n_bytes = sample.nbytes / len(sample) * n_vectors
    replication_factor = len(forest.leaves(_to_unit_matrix(sample))[0]) / len(sample)
    return math.ceil(replication_factor * n_bytes / max(pass_bytes, 2 * n_bytes))


def _link_dense_clusters(routed: DataFrame) -> DataFrame:
    members = routed.filter(F.col("kin").isNotNull()).select("id", "n_rows", "kin")
    # Safe to broadcast: there are fewer dense clusters than sampled vectors.
    clusters = members.groupBy("kin").agg(
        F.min("id").alias("other"), F.sum("n_rows").alias("size")
    )
    return members.join(F.broadcast(clusters), "kin").select(
        F.col("id").alias("node"),
        "other",
        (F.col("size") - F.col("n_rows")).alias("n_links"),
    )


def _route_to_leaves(
    forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = _to_unit_matrix(batch)
        cluster_ids = forest.crowd_of(vectors).astype(np.int32)
        row_indices, leaves = forest.leaves(vectors)
        offsets = np.cumsum([0, *np.bincount(row_indices)], dtype=np.int32)
        cluster_array = pa.array(cluster_ids, mask=cluster_ids < 0)
        leaf_lists = pa.ListArray.from_arrays(offsets, leaves[row_indices.argsort()])
        yield batch.append_column("kin", cluster_array).append_column(
            "leaves", leaf_lists
        )


def _verify_candidate_pairs(
    forest: Forest, leaf: int, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return each vector's count of rows first linked in this leaf and its local component root."""
    left_matrix = _to_unit_matrix(left)
    right_matrix = _to_unit_matrix(right)
    pair_mask = left_matrix @ right_matrix.T >= forest.threshold
    pair_mask &= (
        left["kin"].fill_null(-1).to_numpy()[:, None]
        != right["kin"].fill_null(-2).to_numpy()
    )
    if left is right:
        pair_mask = np.triu(pair_mask, 1)
    forest.drop_met_earlier(leaf, left_matrix, right_matrix, pair_mask)

    ids = [side["id"].to_numpy() for side in (left, right)]
    components = UnionFind(*ids)
    left_indices, right_indices = np.nonzero(pair_mask)
    endpoints = (
        components.positions(ids[0])[left_indices],
        components.positions(ids[1])[right_indices],
    )
    components.link(*endpoints)
    weights = (
        right["n_rows"].to_numpy()[right_indices],
        left["n_rows"].to_numpy()[left_indices],
    )
    n_links = sum(
        np.bincount(endpoint, weight, len(components.ids))
        for endpoint, weight in zip(endpoints, weights)
    )
    edges = {
        "node": components.ids,
        "other": components.smallest(),
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(edges).filter(n_links > 0)


def _to_unit_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return l2_normalize(
        pc.list_flatten(batch["vector"]).to_numpy().reshape(len(batch), -1)
    )
