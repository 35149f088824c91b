"""Connected components and shortest paths for *nodes* that are linked by a shared *hub*.

The input ``links`` is a bipartite edge list with the string columns ``node`` and ``hub``. A hub's
nodes are never joined pairwise, so its cost stays linear in its degree, even for very large hubs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from slidetally.operators.skew import lookup_join
from slidetally.sources.scratch import AppendOnlyTable, Workspace, materialize


def _shared_links(links: DataFrame) -> DataFrame:
    """Return distinct links to multi-node hubs, with each hub's minimum node as ``anchor``."""
    hubs = links.groupBy("hub").agg(
        F.min("node").alias("anchor"), F.max("node").alias("_other")
    )
    return lookup_join(
        links, hubs.filter("anchor != _other").drop("_other"), "hub"
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node of its ``component``."""
    anchor_edges = _shared_links(links.select("node", "hub")).select("node", "anchor")
    with Workspace(links.sparkSession, "components") as workspace:
        return materialize(components_of_pairs(anchor_edges, workspace), "components")


def components_of_pairs(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-isolated ``node`` of a two-column edge list with its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves a chain.
    """
    oriented = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "high", "low"
    )
    edges = workspace.store(oriented.filter("high != low").distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = workspace.store(_small_star(_large_star(edges)))
        workspace.release(previous_edges)
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")


def _min_lower_neighbor(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(name, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = lookup_join(edges, _min_lower_neighbor(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    child = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, _min_lower_neighbor(edges, "high"), "high")
    return joined.select(child, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one neighbor."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node").groupBy("node")
    not_converged = (count("*") > 1) & bool_or(col("side") == "high")
    return endpoints.agg(not_converged.alias("unsettled")).filter("unsettled").isEmpty()


def nearest_source(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and the ``hops`` to it for each reachable, linked ``node``.

    Runs a multi-source shortest-path search over the hubs, breaking ties by the smallest source.
    Each iteration joins only the frontier (hubs whose label just improved) and writes only improved
    labels. Shortcuts of 2, 4, 8, ... steps are precomputed, so a chain of length n takes O(log n)
    iterations. ``distance`` counts node-to-hub edges, two per hop.
    """
    with Workspace(links.sparkSession, "search") as workspace:
        source_nodes = sources.select("node", col("node").alias("own"))
        shared = workspace.store(
            lookup_join(
                _shared_links(links).drop("anchor"), source_nodes, "node", "left"
            )
        )
        edge_table = AppendOnlyTable(workspace)
        labels = AppendOnlyTable(workspace)
        _add_shortcuts(
            edge_table.append(_build_hub_edges(shared)), edge_table, workspace
        )

        source_hubs = shared.filter(isnotnull("own")).select(
            _hub_key(col("hub")), lit(1), "own"
        )
        frontier = labels.append(_min_label_per_node(source_hubs))
        while not frontier.isEmpty():
            outgoing = lookup_join(edge_table.read(), frontier, "at")
            candidates = workspace.store(
                _min_label_per_node(
                    outgoing.selectExpr("to", "distance + length", "source")
                )
            )
            frontier = labels.append(_improvements(candidates, labels.read()))
            workspace.release(candidates)

        keyed_links = shared.withColumn("at", _hub_key(col("hub")))
        reached = lookup_join(keyed_links, _min_label_per_node(labels.read()), "at")
        hops = "if(own IS NULL, int((distance + 1) div 2), 0)"
        nearest = _min_label_per_node(
            reached.selectExpr("node", hops, "coalesce(own, source)")
        )
        return materialize(
            nearest.selectExpr("at node", "source", "distance hops"), "nearest"
        )


def _hub_key(name: Column) -> Column:
    return concat(lit("hub:"), name)


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    """Reduce (vertex, distance, source) rows to the minimum label per vertex, keyed by ``at``."""
    by_vertex = labels.toDF("at", "distance", "source").groupBy("at")
    return by_vertex.agg(F.min(struct("distance", "source")).alias("min")).select(
        "at", "min.*"
    )


def _improvements(offers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the candidates in ``offers`` that are smaller than all labels of their vertex."""
    joined = labels.toDF("at", "known_distance", "known_source").join(offers, "at")
    not_improved = "known_distance < distance OR known_distance = distance AND known_source <= source"
    return offers.join(joined.filter(not_improved).select("at"), "at", "left_anti")


def _build_hub_edges(shared: DataFrame) -> DataFrame:
    """Build weighted edges (``at``, ``to``, ``length``) between hubs, in both directions.

    A node with one hub is dropped, and a node with two becomes a direct edge between them. A node
    with more remains a vertex with an edge to each hub.
    """
    nodes = shared.groupBy("node").agg(count("*"), F.min("hub"), F.max("hub"))
    nodes = nodes.toDF("node", "hubs", "low", "high")
    direct_edges = nodes.filter("hubs = 2").select(
        _hub_key(col("low")), _hub_key(col("high")), lit(2)
    )
    node_edges = lookup_join(shared, nodes.filter("hubs > 2"), "node", "left_semi")
    node_edges = node_edges.select(
        concat(lit("node:"), "node"), _hub_key(col("hub")), lit(1)
    )
    edges = direct_edges.distinct().union(node_edges).toDF("a", "b", "length")
    return edges.selectExpr("stack(2, a, b, b, a) AS (at, to)", "length")


def _add_shortcuts(
    base_edges: DataFrame, edge_table: AppendOnlyTable, workspace: Workspace
) -> None:
    """Add shortcuts by doubling paths through degree-2 vertices until they end or form a cycle.

    To prevent backtracking, each path tracks the vertex after its start (``first``) and before its
    end (``last``). To detect cycles, it tracks its minimum vertex, excluding the end (``least``).
    """
    chain_vertices = base_edges.groupBy("at").count().filter("count = 2")
    paths = lookup_join(base_edges, chain_vertices, "at", "left_semi")
    paths = workspace.store(
        paths.selectExpr("*", "to AS first", "at AS last", "at AS least")
    )
    while True:
        next_paths = paths.select(col("at").alias("to"), struct("*").alias("next"))
        joined = lookup_join(paths, next_paths, "to")
        doubled = joined.filter(
            "next.first != last AND next.least != least"
        ).selectExpr(
            "at",
            "next.to",
            "length + next.length",
            "first",
            "next.last",
            "least(least, next.least)",
        )
        previous_paths = paths
        paths = workspace.store(doubled.toDF(*paths.columns))
        workspace.release(previous_paths)
        if paths.isEmpty():
            return
        edge_table.append(paths.select(base_edges.columns))
