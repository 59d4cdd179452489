"""Cluster documents with similar shingle sets, using LSH banding of min-max signatures.

Identical sets are deduplicated first. Buckets are never expanded into all their pairs, and their size is
not capped. Instead, candidate links are generated in three rounds, each verified on the full sets:

1. Every document is compared with the bucket leaders (minimum ids) it shares the most buckets with.
   This connects a large cluster of near-duplicates in linear time.
2. In buckets that still span several components, documents outside the largest component are compared
   with their closest signature matches.
3. They are then compared with every other sufficiently close match, so no link between components is missed.

Rounds 2 and 3 prune pairs using an exact upper bound on their similarity, so documents that merely
share a long passage do not become candidates.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.frames import union_all
from lakeloom.llm.batches import apply_in_chunks
from lakeloom.llm.min_max_hash import SIGNATURE_SCHEMA, MinMaxHasher
from lakeloom.llm.tables import sparse_lookup, with_component_min
from lakeloom.llm.tiles import TileSpec, map_tiles
from lakeloom.llm.words import build_shingle_sets
from lakeloom.operators.graphs import connected_components
from lakeloom.operators.joins import lookup
from lakeloom.operators.key_filter import narrow
from lakeloom.storage.scratch import materialize, materialize_with_metrics

_PAIR_COLUMNS = ["src", "dst"]
_MAX_INITIAL_CANDIDATES = 2


def _top_candidates_per_source(pairs: DataFrame) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("src").orderBy(F.desc("likeness"), "dst")
    )
    return pairs.withColumn("rank", rank).where(
        F.col("rank") <= _MAX_INITIAL_CANDIDATES
    )


def _with_component(
    df: DataFrame, labels: DataFrame, node_col: str, out_col: str
) -> DataFrame:
    """Add each node's component label as ``out_col``, defaulting to the node's own id if it has no links."""
    return lookup(df, labels.toDF(node_col, out_col), [node_col]).withColumn(
        out_col, F.coalesce(out_col, node_col)
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch,
    tiles: list[TileSpec],
    similarity: Fraction,
    least_agreement: int,
    closest_only: bool,
) -> pa.RecordBatch:
    """Return the cross-component pairs that pass the signature, size and parity filters."""
    nodes, components, sizes = (
        batch[name].to_numpy() for name in ("node", "component", "n_shingles")
    )
    sketches, parities = (
        np.frombuffer(b"".join(batch[name].to_pylist()), dtype).reshape(len(batch), -1)
        for name, dtype in (("sketch", np.uint8), ("parities", np.uint64))
    )
    candidates = []
    for rows, probes, members in tiles:
        probes = probes[:, None] + rows.start
        members = members + rows.start
        match_counts = (
            (sketches[probes] == sketches[members])
            .view(np.uint8)
            .sum(axis=2, dtype=np.uint16)
        )
        row, column = (
            (match_counts >= least_agreement)
            & (components[probes] != components[members])
        ).nonzero()
        src, dst = probes[row, 0], members[column]
        hamming_distance = np.bitwise_count(parities[src] ^ parities[dst]).sum(
            axis=1, dtype=np.int64
        )
        min_diff = np.maximum(hamming_distance, np.abs(sizes[src] - sizes[dst]))
        size_sum = sizes[src] + sizes[dst]
        is_candidate = (size_sum - min_diff) * similarity.denominator >= (
            size_sum + min_diff
        ) * similarity.numerator
        pairs = np.stack([nodes[src], nodes[dst], match_counts[row, column]])[
            :, is_candidate
        ]
        if closest_only:
            pairs = pairs[:, np.argsort(-pairs[2], kind="stable")]
            pairs = pairs[:, np.unique(pairs[0], return_index=True)[1]]
        candidates.append(pairs)
    return pa.record_batch(list(np.hstack(candidates)), [*_PAIR_COLUMNS, "likeness"])


@dataclass(frozen=True)
class _LinkSearch:
    """Runs the three search rounds over stored inputs. A node is the minimum id of the documents with the same set.

    Attributes:
        sets: ``node``, ``n_shingles``, ``sketch`` and ``parities`` of each distinct shingle set.
        members: ``(group, node, leader)`` for the buckets that contain more than one node.
    """

    texts: DataFrame
    sets: DataFrame
    members: DataFrame
    hasher: MinMaxHasher
    similarity: Fraction
    tile_size: int

    def components(self) -> DataFrame:
        """Return ``(node, component)`` for every node with at least one link."""
        labels = self.sets.select("node", F.col("node").alias("component")).limit(0)
        seen = labels.toDF(*_PAIR_COLUMNS)
        for find_pairs in (
            self._leaders,
            partial(self._screened, closest_only=True),
            self._screened,
        ):
            ordered = find_pairs(labels).select(
                F.least(*_PAIR_COLUMNS).alias("src"),
                F.greatest(*_PAIR_COLUMNS).alias("dst"),
            )
            pairs, count = materialize_with_metrics(
                ordered.distinct().join(seen, _PAIR_COLUMNS, "left_anti"),
                "pairs",
                F.count("*"),
            )
            if count:
                labels = self._merged(labels, self._confirmed(pairs))
                seen = seen.union(pairs)
        return labels

    def _leaders(self, _: DataFrame) -> DataFrame:
        pairs = self.members.select(
            F.col("node").alias("src"), F.col("leader").alias("dst")
        ).where("src != dst")
        # A single shared bucket usually means only a shared passage. Later rounds filter such pairs cheaply.
        return _top_candidates_per_source(
            pairs.groupBy(*_PAIR_COLUMNS)
            .agg(F.count("*").alias("likeness"))
            .where("likeness > 2")
        )

    def _screened(self, labels: DataFrame, closest_only: bool = False) -> DataFrame:
        members = _with_component(
            self.members.drop("leader"), labels, "node", "component"
        )
        multi_component_buckets = (
            members.groupBy("group", "component")
            .count()
            .groupBy("group")
            .agg(
                F.sum("count").alias("members"),
                (F.sum("count") - F.max("count")).alias("probes"),
                F.max(F.struct("count", "component"))["component"].alias("largest"),
            )
            .where(F.col("probes") > 0)
        )
        tile_input = (
            lookup(
                members, multi_component_buckets, ["group"], "inner", like=self.members
            )
            .withColumn("is_probe", F.col("component") != F.col("largest"))
            .drop("largest")
            .join(self.sets.select("node", "n_shingles", "sketch", "parities"), "node")
        )
        find_pairs = partial(
            _find_candidate_pairs,
            similarity=self.similarity,
            least_agreement=self.hasher.least_agreement(self.similarity),
            closest_only=closest_only,
        )
        pairs = map_tiles(
            tile_input, find_pairs, "src long, dst long, likeness long", self.tile_size
        )
        return _top_candidates_per_source(pairs.distinct()) if closest_only else pairs

    def _are_alike(self, left_col: str, right_col: str) -> Column:
        width, (numerator, denominator) = (
            self.hasher.width,
            self.similarity.as_integer_ratio(),
        )

        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
            encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
            shingle_sets = build_shingle_sets(encoded.dictionary, width)
            pairs = [
                (shingle_sets[i], shingle_sets[j])
                for i, j in encoded.indices.to_numpy().reshape(2, -1).T
            ]
            intersection_sizes = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            union_sizes = (
                np.array([len(left) + len(right) for left, right in pairs])
                - intersection_sizes
            )
            return (intersection_sizes > 0) & (
                intersection_sizes * denominator >= union_sizes * numerator
            )

        @F.arrow_udf("boolean")
        def is_similar_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return apply_in_chunks(is_similar, left_texts, right_texts)

        return is_similar_udf(left_col, right_col)

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        doc_ids = pairs.select(F.explode(F.array(*_PAIR_COLUMNS)).alias("doc_id"))
        texts = materialize(narrow(self.texts, doc_ids, ["doc_id"]), "texts")
        text_pairs = pairs
        for id_col in _PAIR_COLUMNS:
            text_pairs = lookup(
                text_pairs,
                texts.toDF(id_col, f"{id_col}_text"),
                [id_col],
                "inner",
                like=pairs,
            )
        return materialize(
            text_pairs.where(self._are_alike("src_text", "dst_text")).select(
                *_PAIR_COLUMNS
            ),
            "links",
        )

    def _merged(self, labels: DataFrame, links: DataFrame) -> DataFrame:
        if links.isEmpty():
            return labels
        for id_col in _PAIR_COLUMNS:
            links = (
                _with_component(links, labels, id_col, "component")
                .drop(id_col)
                .withColumnRenamed("component", id_col)
            )
        merges = connected_components(links)
        relabelled = _with_component(labels, merges, "component", "merged").select(
            "node", "merged"
        )
        return materialize(merges.union(relabelled).distinct(), "labels")


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.75,
    hasher: MinMaxHasher = MinMaxHasher(),
    tile_size: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every ``(doc_id, text)`` row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    Each connected component is labelled with its minimum id, and that document is kept. A text shorter
    than the shingle width forms a single shingle. Rows with a null or blank text or a null id are never
    linked and always kept. Ids should be unique: duplicate rows produce duplicate results, and different
    texts with the same id may share their links. Other columns are ignored, and empty input gives an
    empty result.
    """
    doc_id = F.col("doc_id")
    texts = documents.select(doc_id.cast("long"), F.col("text").cast("string"))
    signatures = materialize(
        texts.mapInArrow(hasher.sign, SIGNATURE_SCHEMA), "signatures"
    )
    can_link = (F.col("n_shingles") > 0) & doc_id.isNotNull()
    set_aggs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "buckets", "sketch", "parities")
    ]
    sets = materialize(
        signatures.where(can_link)
        .groupBy("digest")
        .agg(F.min(doc_id).alias("node"), *set_aggs),
        "sets",
    )

    banded = sets.select(F.explode("buckets").alias("group"), "node")
    buckets = banded.groupBy("group").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    collisions = materialize(
        buckets.where(F.col("members") > 1).drop("members"), "buckets"
    )
    members = materialize(
        lookup(
            narrow(banded, collisions, ["group"]),
            collisions,
            ["group"],
            "inner",
            like=banded,
        ),
        "members",
    )

    search = _LinkSearch(
        texts,
        sets,
        members,
        hasher,
        Fraction(similarity).limit_denominator(),
        tile_size,
    )
    labels = with_component_min(search.components(), "node")
    clusters = sets.join(labels, "node", "left").select(
        "digest", F.coalesce("least", "node").alias("least")
    )
    component = F.when(can_link, F.col("least")).otherwise(doc_id)
    return lookup(
        signatures.select(doc_id, "n_shingles", "digest"), clusters, ["digest"]
    ).select(
        doc_id,
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.75,
    hasher: MinMaxHasher = MinMaxHasher(),
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, with all their columns. Duplicate rows appear once."""
    duplicates = (
        cluster_near_duplicates(documents, similarity, hasher)
        .groupBy(
            F.col("doc_id").cast(documents.schema["doc_id"].dataType).alias("doc_id")
        )
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where(~F.col("kept") | (F.col("rows") > 1))
    )
    duplicates, kept_duplicate_count = materialize_with_metrics(
        duplicates, "verdicts", F.count_if("kept")
    )
    parts = [
        sparse_lookup(documents, duplicates.select("doc_id"), ["doc_id"], "left_anti")
    ]
    if kept_duplicate_count:
        ids = duplicates.where("kept").select("doc_id")
        parts.append(
            lookup(
                narrow(documents, ids, ["doc_id"]), ids, ["doc_id"], "left_semi"
            ).dropDuplicates(["doc_id", "text"])
        )
    return union_all(parts).to(documents.schema)
