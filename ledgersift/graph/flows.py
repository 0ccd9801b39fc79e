"""Fund-flow graph construction, cycle detection and address ranking."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs, sum_amount
from ledgersift.graph.algorithms import (
    index_nodes,
    page_rank,
    strongly_connected_components,
)
from ledgersift.operators.joins import skew_join, union_all
from ledgersift.operators.lineage import materialize
from ledgersift.rules.features import filter_payments

IS_VALID_HOP = "from_address != to_address AND amount_usd > 0"


def fund_flow_edges(transactions: DataFrame, chain_hops: DataFrame) -> DataFrame:
    """Deduplicate transfers and aggregate them by payer and payee.

    ``kind`` is ``withdrawal`` for user-to-address edges and ``hop`` for address-to-address edges.
    """
    withdrawals = filter_payments(transactions).select(
        *named_exprs(
            kind="'withdrawal'", move_id="tx_id", payer="user_id", payee="to_address"
        ),
        "amount_usd",
        "ts",
    )
    hops = chain_hops.dropna(subset=["from_address", "to_address"]).select(
        *named_exprs(
            kind="'hop'", move_id="hop_id", payer="from_address", payee="to_address"
        ),
        "amount_usd",
        "ts",
    )
    transfers = withdrawals.unionByName(hops).distinct()
    return transfers.groupBy("kind", "payer", "payee").agg(
        *named_exprs(
            n_moves="count(*)",
            total_usd=sum_amount("amount_usd"),
            first_ts="min(ts)",
            last_ts="max(ts)",
        )
    )


def fund_flow_nodes(edges: DataFrame) -> DataFrame:
    """Compute the total inflow and outflow of each user and address in ``fund_flow_edges``."""
    endpoints = edges.selectExpr(
        "total_usd",
        """stack(2, IF(kind = 'hop', 'address', 'user'), payer, false, 'address', payee, true)
            AS (node_type, node_id, receives)""",
    )
    return endpoints.groupBy("node_type", "node_id").agg(
        *named_exprs(
            inflow_usd=sum_amount("total_usd", "receives"),
            outflow_usd=sum_amount("total_usd", "NOT receives"),
        )
    )


def circular_flows(chain_hops: DataFrame) -> DataFrame:
    """Find strongly connected groups of addresses, each identified by its smallest address."""
    nodes, edges = index_nodes(_build_weighted_edges(chain_hops))
    members = materialize(
        strongly_connected_components(edges.select("src", "dst")).join(nodes, "node")
    )
    internal_edges = skew_join(
        edges, members.selectExpr("node AS src", "component"), ["src"]
    )
    internal_edges = skew_join(
        internal_edges,
        members.selectExpr("node AS dst", "component"),
        ["dst", "component"],
    )
    metrics = named_exprs(
        group_id="min(name)",
        group_size="count(name)",
        internal_usd=sum_amount("weight"),
    )
    groups = (
        union_all([members, internal_edges])
        .groupBy("component")
        .agg(*metrics)
        .where("group_size > 1")
    )
    return skew_join(members, groups, ["component"]).selectExpr(
        "name AS address", "group_id", "group_size", "internal_usd"
    )


def address_rank(chain_hops: DataFrame) -> DataFrame:
    """Rank addresses by USD-weighted PageRank, accurate to 1% and normalized to a mean of 1."""
    nodes, edges = index_nodes(_build_weighted_edges(chain_hops))
    ranks = page_rank(nodes, edges).join(nodes, "node")
    return ranks.selectExpr("name AS address", "rank AS flow_rank")


def _build_weighted_edges(chain_hops: DataFrame) -> DataFrame:
    hops = chain_hops.where(IS_VALID_HOP).selectExpr(
        "hop_id", "from_address AS src", "to_address AS dst", "amount_usd"
    )
    return (
        hops.distinct()
        .groupBy("src", "dst")
        .agg(*named_exprs(weight="sum(amount_usd)"))
    )
