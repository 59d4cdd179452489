"""Tests for NN-descent against a brute-force all-pairs reference."""

import numpy as np
from pyspark.sql import functions as F

from lakeloom.llm import neighbours
from lakeloom.llm.neighbours import NNDescentConfig, cluster_embeddings
from tests.llm.corpus import reference_components
from tests.support import assert_rows, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("inf")],
    [1.0, float("inf")],
]


def make_clustered_vectors() -> np.ndarray:
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(300, 24))
    angles = np.arange(12) * 0.25
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 22)])
    near_threshold = base_vectors[:60] + 0.32 * rng.normal(size=(60, 24))
    tight_cluster, loose_cluster = (
        base_vectors[index] + noise * rng.normal(size=(70, 24))
        for index, noise in ((70, 0.05), (71, 0.22))
    )
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                chain,
                near_threshold,
                tight_cluster,
                loose_cluster,
                *[tight_cluster[:1]] * 40,
                3 * chain[:1],
            ]
        )
    )


def test_neighbour_counts_and_components_match_brute_force(spark, as_if_large):
    vectors = make_clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(INVALID_VECTORS, 1000)
    ]
    expected += [
        (2000, 3, 2000, True),
        (2000, 3, 2000, True),
        (2001, 3, 2000, False),
        (None, 3, 2000, False),
    ]

    low_dim_rows = [
        (2000, [1.0, 0.0]),
        (2000, [1.0, 0.0]),
        (2001, [1e300, 1e298]),
        (None, [1e-300, 0.0]),
    ]
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        *enumerate(vectors.tolist()),
        *enumerate(INVALID_VECTORS, 1000),
        *low_dim_rows
    )
    clusters_df = cluster_embeddings(
        embeddings_df.withColumns({"vector": F.lit(1), "node": F.lit("x")}),
        NNDescentConfig(tile_size=32, target_recall=1),
    )
    assert_rows(clusters_df, [(*row, 1.0) for row in expected])


def test_audit_without_edges_reports_null_recall_and_builds_all_trees(
    spark, monkeypatch
):
    built_forests = []
    original_leaves = neighbours._leaves
    monkeypatch.setattr(
        neighbours,
        "_leaves",
        lambda *args: built_forests.append(args[2]) or original_leaves(*args),
    )
    # At this threshold, a depth-3 tree rarely puts two neighbours in the same leaf, so 21 trees are needed.
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, *enumerate(np.eye(20).tolist()))
    clusters_df = cluster_embeddings(
        embeddings_df, NNDescentConfig(threshold=0.5, tile_size=4)
    )
    assert_rows(clusters_df, [(vec_id, 0, vec_id, True, None) for vec_id in range(20)])
    assert built_forests == [0, 1]


def test_audit_sample_scales_with_table_size(spark):
    nodes_df = table(
        spark,
        "node long, vector array<double>",
        *[(node, [1.0, node / 1e4]) for node in range(600)]
    )
    vectors_df = nodes_df.withColumn(
        "digest", F.struct(F.xxhash64("node").alias("high"), F.col("node").alias("low"))
    )
    ground_truth = dict(
        neighbours._build_audit_sample(
            vectors_df, 600, NNDescentConfig(audit_size=2)
        ).collect()
    )
    assert list(ground_truth.values()) == [599] * 6


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, EMBEDDINGS_SCHEMA)).isEmpty()
