"""Community detection that splits the fund-flow graph into clusters small enough to investigate.

High-degree services connect almost every node, so connected components are uninformative and
plain label propagation merges those services' neighbours into one community. Modularity corrects
for the edges a hub is expected to have by chance.
"""

from functools import reduce

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.graph.algorithms import index_nodes
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lineage import (
    IterationCheckpointer,
    keep_and_measure,
    materialize,
)
from ledgersift.rules.features import filter_payments


def flow_communities(transactions: DataFrame, chain_hops: DataFrame) -> DataFrame:
    """Assign each user and address that has an edge to one connected community.

    A community's id is its smallest address. Each payer-payee pair counts as one edge regardless
    of amount, so high-value accounts do not dominate the result.
    """
    withdrawals = filter_payments(transactions).selectExpr(
        "concat('user:', user_id) AS src", "concat('address:', to_address) AS dst"
    )
    hops = chain_hops.where("from_address != to_address").selectExpr(
        "concat('address:', from_address) AS src",
        "concat('address:', to_address) AS dst",
    )
    nodes, edges = index_nodes(withdrawals.union(hops).distinct())
    members = materialize(
        modularity_communities(edges.selectExpr("*", "1L AS weight"))
        .join(nodes, "node")
        .selectExpr("community", "split(name, ':', 2) AS parts")
        .selectExpr("community", "parts[0] AS node_type", "parts[1] AS node_id")
    )
    communities = members.groupBy("community").agg(
        *named_exprs(
            community_id="min(node_id) FILTER (WHERE node_type = 'address')",
            community_users="count_if(node_type = 'user')",
            community_addresses="count_if(node_type = 'address')",
        )
    )
    return skew_join(members, communities, ["community"]).drop("community")


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of an undirected, weighted graph a ``community`` by greedy merging.

    In each iteration all communities pick a neighbour in parallel, until no merge would increase
    modularity. Merged communities are contracted into a single node. A community with no positive
    gain can never gain later, so it is removed from the graph, which keeps late iterations cheap.
    """
    checkpointer = IterationCheckpointer()
    graph, total_weight = keep_and_measure(
        _sum_edge_weights(
            edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
        ),
        "coalesce(sum(weight), 1)",
        checkpointer,
    )
    move_history = [
        materialize(graph.selectExpr("src AS mover", "src AS target").distinct())
    ]
    while True:
        moves, n_moves = keep_and_measure(_select_best_moves(graph, total_weight))
        if not n_moves:
            break
        move_history.append(moves)
        remapped = skew_join(graph, moves.toDF("src", "new_src"), ["src"])
        remapped = skew_join(remapped, moves.toDF("dst", "new_dst"), ["dst"], "left")
        # An edge to a finalized community becomes a self-loop, as it still counts towards volume.
        remapped = remapped.selectExpr(
            "new_src AS src", "coalesce(new_dst, new_src) AS dst", "weight"
        )
        graph = checkpointer(_sum_edge_weights(remapped))
    return reduce(_compose_moves, reversed(move_history)).toDF("node", "community")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(*named_exprs(weight="sum(weight)"))


def _select_best_moves(graph: DataFrame, total_weight: int) -> DataFrame:
    """Return the ``target`` of each community (``mover``) that has a positive modularity gain.

    The target is its best neighbour if that neighbour is larger and does not propose a move of its
    own. Otherwise it is the community itself.
    """
    volumes = graph.groupBy("src").agg(*named_exprs(volume="sum(weight)"))
    candidates = skew_join(graph.where("src != dst"), volumes, ["src"])
    candidates = skew_join(
        candidates, volumes.toDF("dst", "dst_volume"), ["dst"]
    ).select(
        "src",
        "dst",
        *named_exprs(
            gain=f"weight - double(volume) * dst_volume / {total_weight}",
            is_larger="dst_volume > volume OR dst_volume = volume AND dst > src",
        ),
    )
    proposals = (
        candidates.where("gain > 0")
        .groupBy("src")
        .agg(*named_exprs(best="max(struct(gain, dst, is_larger))"))
        .selectExpr("src AS mover", "IF(best.is_larger, best.dst, src) AS wish")
    )
    return skew_join(
        proposals, proposals.toDF("wish", "its_wish"), ["wish"]
    ).selectExpr("mover", "IF(its_wish = wish, wish, mover) AS target")


def _compose_moves(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two consecutive ``mover -> target`` mappings into one."""
    joined = skew_join(earlier, later.toDF("target", "further"), ["target"], "left")
    return joined.selectExpr("mover", "coalesce(further, target) AS target")
