"""Cluster near-duplicate embeddings with NN-descent (Dong, Charikar and Li).

Every vector has a nearest-neighbour list, initialised from the leaves of random hyperplane trees. Each
round runs a local join over a vector's neighbours and reverse neighbours, comparing the pairs in which
at least one is new. A link is a pair that meets the cosine threshold. A list filled with links is
saturated: it grows beyond its size limit to accept every further link. When a round finds no new link,
an audit measures recall against a brute-force search, and the descent restarts from additional trees
until the target recall is reached.
"""

import warnings
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import acos, ceil, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.frames import create_empty_df, union_all
from lakeloom.llm.tables import with_component_min
from lakeloom.llm.tiles import TileSpec, map_tiles
from lakeloom.llm.words import splitmix64, concat_ranges
from lakeloom.operators.graphs import connected_components
from lakeloom.operators.joins import lookup
from lakeloom.storage.scratch import materialize, materialize_with_metrics

_OFFERS = "node long, neighbour long, cosine double"
_GRAPH = f"{_OFFERS}, is_new boolean, rank int, floor double, is_saturated boolean, hub long, has_news boolean"
_AUDIT_BLOCK = 512
# The recall audit samples at least 1 / _AUDIT_STRIDE of the vectors.
_AUDIT_STRIDE = 100
# Maximum trees per forest. Additional trees are searched sequentially as separate forests.
_TREES_AT_ONCE = 16


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    Attributes:
        threshold: the minimum cosine similarity for a link.
        neighbours: the size of a neighbour list until it is saturated.
        tile_size: the leaf size of the trees, and the size of the tiles that larger neighbourhoods are split into.
        audit_size: the number of vectors compared with all others in one audit pass. The audit runs
            enough passes to cover 1% of the vectors.
        target_recall: the required mean link recall over the audited vectors.
        max_forests: the number of forests after which the search stops with a warning, provided all
            planned trees have been used.
    """

    threshold: float = 0.95
    neighbours: int = 6
    tile_size: int = 256
    audit_size: int = 2000
    target_recall: float = 0.99
    max_forests: int = 32


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length in double precision. Scaling first keeps the squares from overflowing."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pad_and_normalise(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as L2-normalised rows, zero-padded to the longest, and their original dimensions."""
    dimensions = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions.max(initial=1)))
    matrix.ravel()[
        concat_ranges(matrix.shape[1] * np.arange(len(vectors)), dimensions)
    ] = vectors.flatten().to_numpy()
    return _l2_normalise(matrix), dimensions


def _plan_trees(count: int, descent: NNDescentConfig) -> tuple[int, int]:
    """Return the tree depth and the number of trees needed for a linked pair to share about six leaves."""
    depth = ceil(log2(max(count / descent.tile_size, 1)))
    return depth, ceil(6 / (1 - acos(descent.threshold) / pi) ** depth)


def _leaves(
    vectors: DataFrame, count: int, forest: int, descent: NNDescentConfig
) -> DataFrame:
    """Assign each vector to a leaf in every tree of one forest, returning ``(group, node, is_probe)``."""
    depth, n_trees = _plan_trees(count, descent)
    n_trees = min(n_trees, _TREES_AT_ONCE)

    @F.arrow_udf("array<long>")
    def assign_leaves(column: pa.Array) -> pa.Array:
        matrix, dimensions = _pad_and_normalise(column)
        planes = np.random.default_rng(forest).standard_normal(
            (matrix.shape[1], n_trees * depth)
        )
        paths = (matrix @ planes > 0).reshape(len(matrix), n_trees, depth) @ (
            1 << np.arange(depth)
        )
        keys = (
            splitmix64(dimensions.astype(np.uint64)).view(np.int64)[:, None]
            + paths * n_trees
            + np.arange(n_trees)
        )
        return pa.ListArray.from_arrays(
            n_trees * np.arange(len(matrix) + 1), keys.ravel()
        )

    return vectors.select(
        F.explode_outer(assign_leaves("vector")).alias("group"),
        "node",
        F.lit(True).alias("is_probe"),
    )


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Group each vector with its neighbours and reverse neighbours, returning ``(group, node, is_probe)``.

    New members are marked as probes. The saturated vectors of a cluster have long, nearly identical
    neighbour lists. These lists are merged under their minimum node id (the hub), so that a cluster is
    compared once rather than once per member.
    """
    node, neighbour, hub, is_saturated = map(
        F.col, ("node", "neighbour", "hub", "is_saturated")
    )

    def to_structs(*pairs: tuple) -> Column:
        return F.array(
            *[
                F.struct(group.alias("group"), member.alias("node"))
                for group, member in pairs
            ]
        )

    by_hub = to_structs((hub, node), (hub, neighbour))
    by_node = to_structs((node, node), (node, neighbour), (neighbour, node))
    is_new = F.col("is_new") | is_saturated & F.col("has_news")
    members = graph.select(
        F.inline(F.when(is_saturated, by_hub).otherwise(by_node)),
        is_new.alias("is_probe"),
    )
    return members.groupBy("group", "node").agg(F.bool_or("is_probe").alias("is_probe"))


def _propose_neighbours(
    batch: pa.RecordBatch, tiles: list[TileSpec], descent: NNDescentConfig
) -> pa.RecordBatch:
    """Return candidate edges for each probe's nearest members, or for all its links if it is saturated.

    An edge is emitted for each endpoint whose neighbour list it can improve.
    """
    matrix, _ = _pad_and_normalise(batch["vector"])
    nodes, min_cosines, is_saturated = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("node", "floor", "is_saturated")
    )
    candidates = []
    for rows, probes, members in tiles:
        probes = probes + rows.start
        members = members + rows.start
        cosines = matrix[probes] @ matrix[members].T
        cutoffs = np.full(len(probes), -np.inf)
        # Take one more than the neighbour list size, since a probe may match itself.
        if len(members) > (top_k := descent.neighbours + 1):
            cutoffs = np.partition(cosines, -top_k, axis=1)[:, -top_k]
        probe, member = (
            cosines
            >= np.where(is_saturated[probes], descent.threshold, cutoffs)[:, None]
        ).nonzero()
        candidates.append((probes[probe], members[member], cosines[probe, member]))
    probes, members, cosines = map(np.concatenate, zip(*candidates))
    src = np.append(probes, members)
    dst = np.append(members, probes)
    cosines = np.tile(cosines, 2)
    is_improvement = (src != dst) & (
        (cosines > min_cosines[src]) | (cosines >= descent.threshold)
    )
    return pa.record_batch(
        {"node": nodes[src], "neighbour": nodes[dst], "cosine": cosines}
    ).filter(is_improvement)


def _refine_graph(
    graph: DataFrame, members: DataFrame, vectors: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, int]:
    """Run a local join within each group, and return the updated graph and its number of new links."""
    members = materialize(members, "neighbourhoods")
    sizes = members.groupBy("group").agg(
        F.count("*").alias("members"), F.count_if("is_probe").alias("probes")
    )
    tile_input = (
        lookup(members, sizes.where("members > 1 and probes > 0"), ["group"], "inner")
        .join(vectors.select("node", "vector"), "node")
        .join(
            graph.where("rank = 1").select("node", "floor", "is_saturated"),
            "node",
            "left",
        )
        .fillna({"floor": -2.0, "is_saturated": False})
    )
    candidates = map_tiles(
        tile_input,
        partial(_propose_neighbours, descent=descent),
        _OFFERS,
        descent.tile_size,
    )

    cosine = F.col("cosine")
    rank = F.col("rank")
    k = descent.neighbours
    is_link = cosine >= descent.threshold
    rank_window = Window.partitionBy("node").orderBy(cosine.desc(), "neighbour")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    node_stats = {
        "floor": F.min(F.when(rank == k, cosine)).over(full_window),
        "is_saturated": F.bool_or(is_link & (rank == k)).over(full_window),
        "hub": F.least("node", F.min("neighbour").over(full_window)),
        "has_news": F.bool_or("is_new").over(full_window),
    }
    merged = (
        graph.select("node", "neighbour", cosine, F.lit(False).alias("is_new"))
        .unionByName(candidates.withColumn("is_new", F.lit(True)))
        .groupBy("node", "neighbour")
        .agg(F.max(cosine).alias("cosine"), F.bool_and("is_new").alias("is_new"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(is_link | (rank <= k))
        .withColumns(node_stats)
    )
    return materialize_with_metrics(
        merged, "graph", F.count_if(is_link & F.col("is_new"))
    )


def _count_exact_links(
    vectors: DataFrame, sample: pa.Table, descent: NNDescentConfig
) -> DataFrame:
    """Count links by brute force, returning ``(node, links)`` for the sampled vectors that have at least one."""
    nodes = sample["node"].to_numpy()
    threshold = descent.threshold
    queries, query_dimensions = _pad_and_normalise(sample["vector"].combine_chunks())

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(nodes), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BLOCK):
                block = batch[start : start + _AUDIT_BLOCK]
                matrix, dimensions = _pad_and_normalise(block["vector"])
                width = min(matrix.shape[1], queries.shape[1])
                query, row = (
                    queries[:, :width] @ matrix[:, :width].T >= threshold
                ).nonzero()
                is_link = (query_dimensions[query] == dimensions[row]) & (
                    nodes[query] != block["node"].to_numpy()[row]
                )
                link_counts += np.bincount(query[is_link], minlength=len(nodes))
        yield pa.record_batch({"node": nodes, "links": link_counts}).filter(
            link_counts > 0
        )

    partial_counts = vectors.select("node", "vector").mapInArrow(
        count_links, "node long, links long"
    )
    return materialize(
        partial_counts.groupBy("node").agg(F.sum("links").alias("links")), "audit"
    )


def _build_audit_sample(
    vectors: DataFrame, count: int, descent: NNDescentConfig
) -> DataFrame:
    """Run ``_count_exact_links`` on the vectors with the smallest digests. The sample size scales with the table."""
    link_counts, remaining = [], vectors
    for _ in range(max(ceil(count / (_AUDIT_STRIDE * descent.audit_size)), 1)):
        sample = (
            remaining.orderBy("digest")
            .limit(descent.audit_size)
            .select("digest", "node", "vector")
            .toArrow()
        )
        link_counts.append(_count_exact_links(vectors, sample, descent))
        for last_digest in sample["digest"][-1:].to_pylist():
            cursor = F.struct(
                *[
                    F.lit(value).cast("long").alias(name)
                    for name, value in last_digest.items()
                ]
            )
            remaining = vectors.where(F.col("digest") > cursor)
    return union_all(link_counts)


def _find_links(
    vectors: DataFrame, count: int, descent: NNDescentConfig
) -> tuple[DataFrame, float | None]:
    """Return the links found, as ``(node, neighbour)`` in both directions, and the audited recall, if measured."""
    ground_truth = _build_audit_sample(vectors, count, descent)
    audited_count = ground_truth.count()
    min_forests = ceil(_plan_trees(count, descent)[1] / _TREES_AT_ONCE)
    graph = create_empty_df(vectors.sparkSession, StructType.fromDDL(_GRAPH))
    for forest in range(max(descent.max_forests, min_forests)):
        graph, _ = _refine_graph(
            graph, _leaves(vectors, count, forest, descent), vectors, descent
        )
        new_links = True
        while new_links:
            graph, new_links = _refine_graph(
                graph, _build_neighbourhoods(graph), vectors, descent
            )

        links = graph.where(F.col("cosine") >= descent.threshold).select(
            "node", "neighbour"
        )
        if forest + 1 < min_forests:
            continue
        recall_sum = (
            links.join(F.broadcast(ground_truth), "node")
            .agg(F.zeroifnull(F.sum(1 / F.col("links"))))
            .first()[0]
        )
        recall = round(recall_sum / audited_count, 9) if audited_count else None
        if recall is None or recall >= descent.target_recall:
            return links, recall
    warnings.warn(
        f"The audited recall is {recall:.3f}, below the target of {descent.target_recall}.",
        stacklevel=3,
    )
    return links, recall


def cluster_embeddings(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept, audit_recall)`` for every ``(vec_id, embedding)`` row.

    Cosine similarities are exact in double precision, so there are no false positives. Each connected
    component is labelled with its minimum id, and that vector is kept. Identical vectors, including
    duplicate rows, are searched once and count as linked to each other. A vector that is null, empty or
    zero, or has a null or non-finite element, is never linked; nor are vectors of different dimensions.
    A component's label is null only if all its ids are null. ``audit_recall`` is null if no audited vector
    is linked to a non-identical one, since recall cannot be measured in that case. Other columns are
    ignored, and empty input gives an empty result.
    """
    vec_id = F.col("vec_id")
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )
    digest = F.struct(
        F.xxhash64(F.lit(1), vector).alias("high"),
        F.xxhash64(F.lit(2), vector).alias("low"),
    )
    hashed = embeddings.select(
        vec_id.cast("long"),
        vector.alias("vector"),
        F.when(is_valid, digest).alias("digest"),
    )
    deduplicated = (
        hashed.where(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.first("vector").alias("vector"),
            F.min(vec_id).alias("first_id"),
            F.count("*").alias("copies"),
        )
    )
    # The generated node ids depend on row order, so they must be materialized before use.
    vectors, count = materialize_with_metrics(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        "vectors",
        F.count("*"),
    )
    links, recall = _find_links(vectors, count, descent)

    weights = vectors.select(F.col("node").alias("neighbour"), "copies")
    degrees = (
        lookup(links, weights, ["neighbour"], "inner")
        .groupBy("node")
        .agg(F.sum("copies").alias("linked"))
    )
    components = connected_components(
        links.where("node < neighbour").toDF("src", "dst")
    )
    members = materialize(
        components.join(vectors.select("node", "first_id"), "node"), "components"
    )
    clusters = (
        vectors.join(
            with_component_min(members, "first_id").select("node", "least"),
            "node",
            "left",
        )
        .join(degrees, "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.zeroifnull("linked")).alias("n_links"),
            F.coalesce("least", "first_id").alias("least"),
        )
    )
    component = F.coalesce("least", vec_id)
    return lookup(hashed.drop("vector"), clusters, ["digest"]).select(
        vec_id,
        F.zeroifnull("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(vec_id).alias("kept"),
        F.lit(recall).cast("double").alias("audit_recall"),
    )
