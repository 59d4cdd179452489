"""Graph algorithms implemented as iterative joins. Each iteration is materialized to shared storage."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.frames import union_all
from lakeloom.operators.joins import lookup, skew_join
from lakeloom.storage.scratch import materialize, materialize_with_metrics

_EDGE_COLUMNS = ("src", "dst")

# Per hop gained, a path-doubling iteration may join up to this multiple of the rows in a single-hop step.
_POINTER_JUMP_COST = 4

# Number of recent iterations that PageRank extrapolates from.
_EXTRAPOLATION_WINDOW = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected ``(src, dst)`` edges.

    ``component`` is a representative node of the component. Each iteration randomises node priorities and
    merges every node into its highest-priority neighbour, which contracts the graph by a constant factor
    regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    mappings = []
    edges = materialize(edges.select("src", "dst"), "edges")
    remaining_edges = True
    while remaining_edges:
        ranked_endpoints = [
            F.struct(
                F.xxhash64(F.lit(len(mappings)), endpoint),
                F.col(endpoint).alias("node"),
            )
            for endpoint in _EDGE_COLUMNS
        ]
        representatives = (
            edges.select(
                F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
                F.least(*ranked_endpoints).alias("best"),
            )
            .groupBy("node")
            .agg(F.min("best")["node"].alias("component"))
        )
        mappings.append(materialize(representatives, "leaders"))

        contracted = edges
        for endpoint in _EDGE_COLUMNS:
            joined = lookup(
                contracted,
                mappings[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                "inner",
                like=edges,
            )
            contracted = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        cross_edges = contracted.where(F.col("src") != F.col("dst"))
        canonical_edges = cross_edges.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        edges, remaining_edges = materialize_with_metrics(
            canonical_edges.distinct(), "edges", F.count("*")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        components = lookup(mapping, final_mapping, ["component"]).select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links, one per node, to ``(node, root, steps)`` by pointer jumping.

    A root is a parent with no link of its own. ``root`` and ``steps`` are null for nodes in, or leading
    into, a cycle. Each iteration doubles the distance covered and resolves the unresolved node nearest
    to its root, so once an iteration resolves no nodes, only cycles remain.
    """
    paths = parent_links.select(
        "node",
        F.col("parent").alias("reached"),
        F.lit(1).cast("long").alias("steps"),
        F.lit(False).alias("done"),
    )
    unresolved_metric = F.count_if(~F.col("done"))
    paths, unresolved_count = materialize_with_metrics(
        paths, "walks", unresolved_metric
    )
    prev_unresolved_count = None
    while unresolved_count and unresolved_count != prev_unresolved_count:
        ancestor_paths = paths.select(
            F.col("node").alias("reached"),
            F.struct("reached", "steps", "done").alias("onward"),
        )
        extended_paths = lookup(
            paths.where(~F.col("done")), ancestor_paths, ["reached"]
        ).select(
            "node",
            F.coalesce("onward.reached", "reached").alias("reached"),
            (F.col("steps") + F.zeroifnull("onward.steps")).alias("steps"),
            F.coalesce("onward.done", F.lit(True)).alias("done"),
        )
        prev_unresolved_count = unresolved_count
        paths, unresolved_count = materialize_with_metrics(
            extended_paths.unionByName(paths.where("done")), "walks", unresolved_metric
        )
    resolved_root = F.when(
        F.col("done"), F.struct(F.col("reached").alias("root"), "steps")
    )
    return paths.withColumn("ending", resolved_root).select("node", "ending.*")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, hops, first_hop)`` for every pair of distinct nodes connected by a directed path.

    Runs a breadth-first search from all nodes at once. When there are few paths relative to their length,
    as in a chain, an iteration appends whole known paths instead of single edges, doubling the search
    depth. Ties between shortest paths are broken by the smallest ``first_hop``. The edges must be
    distinct and contain no self-loops.
    """
    hops = F.col("hops")
    direct_paths = edges.select(
        "src", "dst", F.lit(1).alias("hops"), F.col("dst").alias("first_hop")
    )
    direct_paths, edge_count = materialize_with_metrics(
        direct_paths, "paths", F.count("*")
    )
    levels = [direct_paths]
    path_count = edge_count
    depth = 1
    while True:
        known_paths = union_all(levels)
        extensions, stride = (
            (known_paths, depth)
            if path_count <= _POINTER_JUMP_COST * depth * edge_count
            else (direct_paths, 1)
        )
        extended_paths = skew_join(
            levels[-1]
            .where(hops == depth)
            .select("src", F.col("dst").alias("via"), "first_hop"),
            extensions.select(
                F.col("src").alias("via"), "dst", (hops + depth).alias("hops")
            ),
            ["via"],
        )
        new_paths = (
            extended_paths.where(F.col("src") != F.col("dst"))
            .groupBy(*_EDGE_COLUMNS)
            .agg(F.min(F.struct(hops, "first_hop")).alias("best"))
            .select(*_EDGE_COLUMNS, "best.*")
            .join(known_paths, list(_EDGE_COLUMNS), "left_anti")
        )
        depth += stride
        level, new_path_count, frontier_size = materialize_with_metrics(
            new_paths, "paths", F.count("*"), F.count_if(hops == depth)
        )
        levels.append(level)
        path_count += new_path_count
        if not frontier_size:
            return union_all(levels)


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights summing to 1 that give the minimum-norm combination of the vectors with this Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    weights = np.linalg.solve(
        gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms)), 1 / norms
    )
    return (weights / norms / (weights / norms).sum()).tolist()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank over ``(src, dst, weight)`` edges by power iteration, returning ``(node, score)``.

    Each iteration joins the scores to the edges and sums the contributions per node, with map-side partial
    aggregation. The next iteration starts from the combination of recent results that minimises the
    residual (Anderson acceleration), which saves about two thirds of the iterations.

    Args:
        edges: scanned twice, so it should be materialized.
        tolerance: stop once the L1 change in the scores, which sum to 1, falls below this value.
    """
    weight = F.col("weight")
    nodes = (
        edges.select(F.posexplode(F.array(*_EDGE_COLUMNS)).alias("end", "node"), weight)
        .groupBy("node")
        .agg(F.sum(F.when(F.col("end") == 0, weight)).alias("outflow"))
    )
    nodes, node_count, dangling_count = materialize_with_metrics(
        nodes, "nodes", F.count("*"), F.count_if(F.isnull("outflow"))
    )
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))
    out_edges = lookup(edges.withColumnRenamed("src", "node"), nodes, ["node"])
    transitions = materialize(
        out_edges.select(
            "node", "dst", (damping * weight / F.col("outflow")).alias("chance")
        ),
        "moves",
    )

    # Total score of dangling nodes for each retained iteration. Its result and change are columns of ``nodes``.
    dangling_history: dict[int, float] = {}
    score_expr = f"{1 / node_count!r}D"
    dangling_mass = dangling_count / node_count
    gram_matrix = np.zeros((0, 0))
    for iteration in count():
        history_cols = [
            f"{prefix}_{i}" for i in dangling_history for prefix in ("result", "change")
        ]
        scores = nodes.selectExpr(
            "node", "outflow", *history_cols, f"{score_expr} AS score"
        )
        contributions = lookup(
            transitions, scores.select("node", "score"), ["node"], "inner"
        )
        result_expr = f"zeroifnull(sum(flow)) + {(1 - damping + damping * dangling_mass) / node_count!r}D"
        agg_exprs = [
            f"{result_expr} AS result_{iteration}",
            f"{result_expr} - sum(score) AS change_{iteration}",
        ]
        agg_exprs += [f"sum({name}) AS {name}" for name in ("outflow", *history_cols)]
        combined = union_all(
            [scores, contributions.selectExpr("dst AS node", "score * chance AS flow")]
        )
        metric_exprs = [
            f"sum(abs(change_{iteration}))",
            f"sum(if(outflow IS NULL, result_{iteration}, 0))",
        ]
        metric_exprs += [
            f"sum(change_{iteration} * change_{i})"
            for i in (*dangling_history, iteration)
        ]
        nodes, l1_change, dangling_history[iteration], *dot_products = (
            materialize_with_metrics(
                combined.groupBy("node").agg(*map(F.expr, agg_exprs)),
                "scores",
                *map(F.expr, metric_exprs),
            )
        )
        if l1_change < tolerance:
            return nodes.selectExpr("node", f"result_{iteration} AS score")

        # Plain power iteration is guaranteed to converge at this rate, so fall back to it if extrapolation is slower.
        window_size = (
            _EXTRAPOLATION_WINDOW if l1_change <= 2 * damping**iteration else 1
        )
        gram_matrix = np.pad(gram_matrix, (0, 1))
        gram_matrix[-1] = gram_matrix[:, -1] = dot_products
        dangling_history, gram_matrix = (
            dict(list(dangling_history.items())[-window_size:]),
            gram_matrix[-window_size:, -window_size:],
        )
        coefficients = dict(
            zip(dangling_history, _solve_extrapolation_weights(gram_matrix))
        )
        score_expr = " + ".join(
            f"{coefficient!r}D * result_{i}" for i, coefficient in coefficients.items()
        )
        dangling_mass = sum(
            coefficient * dangling_history[i] for i, coefficient in coefficients.items()
        )
