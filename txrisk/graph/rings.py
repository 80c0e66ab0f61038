"""Detect fraud rings: groups of accounts connected by confirmed fraudulent transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, xxhash64

from txrisk.operators.joins import HotKeys, find_hot_keys, salted_join
from txrisk.sources.schemas import DESTINATION, LABEL, ORIGIN
from txrisk.sources.scratch import materialize


def find_fraud_rings(history: DataFrame) -> DataFrame:
    """Assign each account that sent or received fraud to a `ring`, identified by the ring's smallest account ID.

    A ring is a connected component of the undirected graph whose edges are frauds between two different accounts.
    """
    frauds = history.filter((col(LABEL) == 1) & (col(ORIGIN) != col(DESTINATION)))
    undirected_sql = f"stack(2, {ORIGIN}, {DESTINATION}, 0, {DESTINATION}, {ORIGIN}, 1) AS (node, neighbour, received)"
    edges = materialize(
        frauds.selectExpr(undirected_sql)
        .groupBy("node", "neighbour")
        .agg(F.sum("received").alias("received")),
        "links",
    )
    received_counts = edges.groupBy("node").agg(
        F.sum("received").alias("frauds_received")
    )
    members = materialize(
        received_counts.join(connected_components(edges), "node"), "ring-members"
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring"),
        count("*").alias("ring_accounts"),
        F.sum("frauds_received").alias("ring_frauds"),
    )
    hot_components = find_hot_keys(members, [["component"]], spread_by="node")
    return salted_join(members, rings, ["component"], hot=hot_components).selectExpr(
        "node AS account", "ring", "ring_accounts", "ring_frauds", "frauds_received"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`. The input must list every edge (`node`, `neighbour`) in both directions.

    Each iteration draws a new pseudo-random ordering and merges nodes that select the same leader within two hops
    (Lacki, Mirrokni and Wlodarczyk, "Connected components at scale via local contractions", 2018). The graph shrinks
    geometrically, so even a very long path takes a logarithmic number of iterations, and a star takes one. Every join
    is salted to handle skew from high-degree nodes and very large components.
    """
    contractions = []
    while not contractions or not edges.isEmpty():
        hot_nodes = find_hot_keys(edges, [["node"]], spread_by="neighbour")
        leaders = materialize(
            _select_leaders(edges, hot_nodes, seed=len(contractions)), "leaders"
        )
        contractions.append(leaders)
        edges = materialize(_contract_edges(edges, leaders, hot_nodes), "merged-edges")

    labels = contractions.pop()
    for leaders in reversed(contractions):
        roots = labels.selectExpr("node AS leader", "leader AS final")
        hot_keys = find_hot_keys(leaders, [["leader"]], spread_by="node")
        labels = salted_join(leaders, roots, ["leader"], hot=hot_keys).selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    return labels.withColumnRenamed("leader", "component")


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace each endpoint with its leader, then drop the resulting self-loops and duplicate edges."""
    with_leader = salted_join(edges, leaders, ["node"], hot=hot_nodes)
    swapped = with_leader.selectExpr(
        "neighbour AS node", "node AS neighbour", "leader AS other"
    )
    contracted = salted_join(swapped, leaders, ["node"], hot=hot_nodes).selectExpr(
        "leader AS node", "other AS neighbour"
    )
    return contracted.filter("node <> neighbour").distinct()


def _select_leaders(edges: DataFrame, hot_nodes: HotKeys, seed: int) -> DataFrame:
    """Select each node's leader: the node within two hops that has the smallest hash under `seed`."""

    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("order"), col(endpoint).alias("leader")
        )

    one_hop_min = edges.groupBy("node").agg(
        F.min(least(sort_key("node"), sort_key("neighbour"))).alias("first")
    )
    two_hop_groups = salted_join(edges, one_hop_min, ["node"], hot=hot_nodes).groupBy(
        col("neighbour").alias("node")
    )
    return two_hop_groups.agg(F.min("first")["leader"].alias("leader"))
