"""Analyses of the bipartite graph of users and the addresses they pay."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.graph.algorithms import propagate_min_labels
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lanes import HotKeyStrategy, bucketed
from ledgersift.operators.lineage import (
    IterationCheckpointer,
    keep_and_measure,
    materialize,
)
from ledgersift.rules.features import get_address_payers
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds

CHECKPOINT_INTERVAL = 2


def user_rings(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group payers of shared addresses into connected components, labelled by minimum user ID.

    Each payer is linked only to the address's anchor, the payer with the lowest ID. This yields
    the same components as linking all pairs.
    """
    payers = materialize(
        _get_shared_address_payers(transactions, thresholds.shared_min_users)
    )
    anchors = payers.groupBy("to_address").agg(*named_exprs(anchor="min(user_id)"))
    edges = skew_join(payers, anchors, ["to_address"]).selectExpr(
        "anchor AS src", "user_id AS dst"
    )
    members = propagate_min_labels(materialize(edges), symmetric=True).toDF(
        "user_id", "ring_id"
    )
    addresses = skew_join(
        anchors, members.withColumnRenamed("user_id", "anchor"), ["anchor"]
    )
    ring_sizes = (
        union_all([members, addresses])
        .groupBy("ring_id")
        .agg(
            *named_exprs(
                ring_users="count(user_id)", ring_addresses="count(to_address)"
            )
        )
    )
    return skew_join(members, ring_sizes, ["ring_id"])


def ring_cores(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_addresses: int = 2,
) -> DataFrame:
    """Compute the bipartite k-core in which every user pays ``min_addresses`` shared addresses.

    The edge table is rewritten only while a peeling pass removes at least 10% of it. The long tail
    of small passes is computed incrementally from the removed nodes, and applied in one batch.
    """
    checkpointer = IterationCheckpointer()
    strategy = HotKeyStrategy()
    min_users = thresholds.shared_min_users
    meets_min_degree = (
        f"user_degree >= {min_addresses} AND address_degree >= {min_users}"
    )
    edges = materialize(_get_shared_address_payers(transactions, min_users))
    while True:
        edges = edges.select("user_id", "to_address")
        edges = strategy.totals(edges, ["user_id"], user_degree="count(*)")
        edges, (n_edges, n_retained) = keep_and_measure(
            strategy.totals(edges, ["to_address"], address_degree="count(*)"),
            f"struct(count(*), count_if({meets_min_degree}))",
            checkpointer,
        )
        if n_retained == n_edges:
            return edges
        if n_retained <= 0.9 * n_edges:
            edges = edges.where(meets_min_degree)
            continue
        peeled_nodes = _find_peeled_nodes(edges, min_addresses, min_users)
        for column, node_filter in (
            ("user_id", "is_user"),
            ("to_address", "NOT is_user"),
        ):
            removed_keys = peeled_nodes.where(node_filter).selectExpr(
                f"node AS {column}"
            )
            edges = skew_join(edges, removed_keys, [column], "left_anti")


def risk_propagation(
    transactions: DataFrame, scores: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Compute ``network_score`` by propagating risk through addresses with two or more payers.

    In each iteration, an address's score is the mean of its payers' scores. A user's score is then
    half their own risk score plus half the mean score of their addresses.
    """
    payers = _get_shared_address_payers(transactions, 2)
    scored_payers = skew_join(
        payers, scores.select("user_id", "risk_score"), ["user_id"], "left"
    )
    edges = materialize(scored_payers.fillna({"risk_score": 0}))
    user_scores = edges.groupBy("user_id", "risk_score").agg(
        *named_exprs(network_score="double(risk_score)")
    )
    with bucketed(edges, "user_id") as join_on_user, bucketed(
        edges, "to_address"
    ) as join_on_address:
        for iteration in range(1, n_iterations + 1):
            address_scores = (
                join_on_user(user_scores.drop("risk_score"))
                .groupBy("to_address")
                .agg(*named_exprs(exposure="avg(network_score)"))
            )
            user_scores = (
                join_on_address(address_scores)
                .groupBy("user_id", "risk_score")
                .agg(*named_exprs(network_score="(risk_score + avg(exposure)) / 2"))
            )
            if (n_iterations - iteration) % CHECKPOINT_INTERVAL == 0:
                user_scores = materialize(user_scores)
    return user_scores


def _find_peeled_nodes(
    edges: DataFrame, min_addresses: int, min_users: int
) -> DataFrame:
    """Find every ``node`` that k-core peeling removes, writing state only for affected nodes.

    A node's ``slack`` is how many neighbours it can lose and still meet its minimum degree.
    """
    user_fields = f"true, user_id, user_degree, user_degree - {min_addresses}"
    address_fields = f"false, to_address, address_degree, address_degree - {min_users}"
    node_columns = ["is_user", "node", "degree", "slack"]
    adjacency = edges.selectExpr(
        f"stack(2, {user_fields}, to_address, {address_fields}, user_id) AS ({', '.join(node_columns)}, neighbour)"
    )
    is_pending_removal = "n_lost > slack AND NOT has_fallen"

    def peel_layer(node_state: DataFrame, max_removals: int) -> DataFrame:
        removals = node_state.where(is_pending_removal).selectExpr(
            "NOT is_user AS is_user", "node AS neighbour"
        )
        affected_nodes = skew_join(
            adjacency,
            broadcast_if_small(removals, max_removals),
            ["is_user", "neighbour"],
        )
        return (
            node_state.selectExpr(
                *node_columns, "n_lost", "n_lost > slack AS has_fallen"
            )
            .union(affected_nodes.selectExpr(*node_columns, "1", "false"))
            .groupBy(*node_columns)
            .agg(*named_exprs(n_lost="sum(n_lost)", has_fallen="bool_or(has_fallen)"))
        )

    below_min_degree = adjacency.where("slack < 0").select(*node_columns).distinct()
    node_state = below_min_degree.select(
        "*", *named_exprs(n_lost="0L", has_fallen="false")
    )
    checkpointer = IterationCheckpointer()
    while True:
        # This edge count is an upper bound on the nodes removed in each of the next two layers.
        node_state, n_edges = keep_and_measure(
            node_state, f"sum(IF({is_pending_removal}, degree, 0))", checkpointer
        )
        if not n_edges:
            return node_state.where("n_lost > slack")
        node_state = peel_layer(peel_layer(node_state, n_edges), n_edges)


def _get_shared_address_payers(transactions: DataFrame, min_users: int) -> DataFrame:
    return (
        get_address_payers(transactions)
        .where(f"n_users >= {min_users}")
        .drop("n_users")
    )
