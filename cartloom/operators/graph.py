"""Graph algorithms built on iterative joins, periodically materialized to limit recomputation after executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.operators.joins import lookup
from cartloom.operators.rows import create_literal_df, explode_tuples
from cartloom.storage.scratch import materialize

# Iterations in the same query plan reuse one shuffle of the edges, but a long plan is slow to optimize.
ITERATIONS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest reachable node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star rooted at its smallest node. Paths
    shrink by a constant factor in each iteration, and no adjacency lists are ever collected.
    """
    node_cols = edges.columns
    links = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    ).filter("high > low")
    while True:
        links = materialize(_small_star(materialize(_large_star(links))))
        if _is_star_forest(links):
            break
    roots = links.select("low", "low").distinct()
    return links.union(roots).toDF("node", "component")


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute ``score`` and ``incoming`` weight per ``node`` from distinct ``source``, ``target``, ``weight`` edges.

    Scores start uniform and always sum to 1. Rank that is not propagated along an edge, because of
    damping or dangling nodes, is redistributed uniformly across all nodes.

    This base score is stored on a virtual node with a null ID. Every node's score includes it, so the
    virtual node's transitions are the sum of all other nodes' transitions. Each iteration then needs
    one join and one aggregation, with no global total to collect in between.
    """
    edges = materialize(edges)
    weight = F.col("weight")
    outgoing = F.col("outgoing")
    zero = F.lit(0).cast("bigint")
    endpoints = explode_tuples(
        ("node", "outgoing", "incoming"),
        [(F.col("source"), weight, zero), (F.col("target"), zero, weight)],
    )
    nodes = materialize(
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum(outgoing).alias("outgoing"), F.sum("incoming").alias("incoming"))
    )
    node_count = max(nodes.count(), 1)
    edge_transitions = lookup(
        edges.withColumnRenamed("source", "node"), nodes, "node"
    ).select("node", "target", (damping * weight / outgoing).alias("share"))
    teleports = nodes.select(
        "node", F.lit(None), F.when(outgoing > 0, 1 - damping).otherwise(1) / node_count
    )
    transitions = edge_transitions.union(teleports)
    virtual_transitions = transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    transitions = materialize(
        transitions.unionByName(virtual_transitions, allowMissingColumns=True)
    )

    ranks = create_literal_df(
        edges.sparkSession,
        ("node", "value"),
        [(F.lit(None).cast("bigint"), 1 / node_count)],
    )
    for remaining in reversed(range(iterations)):
        contributions = lookup(transitions, ranks, "node", "inner").groupBy(
            F.col("target").alias("node")
        )
        ranks = contributions.agg(F.sum(F.col("share") * F.col("value")).alias("value"))
        if remaining % ITERATIONS_PER_PLAN == 0:
            ranks = materialize(ranks)
    base_score = ranks.filter(F.col("node").isNull()).select("value").scalar()
    score = F.zeroifnull("value") + base_score
    return nodes.join(ranks, "node", "left").select(
        "node", score.alias("score"), "incoming"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return (
        lookup(edges, min_neighbours, "low")
        .select("high", F.coalesce("smallest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, min_neighbours, "high")
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        explode_tuples(
            ("node", "is_high"), [(F.col("high"), True), (F.col("low"), False)]
        )
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_high") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
