"""Entry points that run the graph analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.graph import (
    communities,
    exposure,
    flows,
    parties,
    relays,
    returns,
    rings,
    scatter_gather,
    similarity,
    trails,
)
from ledgersift.operators.joins import skew_join
from ledgersift.rules.queries import all_flags
from ledgersift.rules.scoring import risk_scores
from ledgersift.session import new_checkpoint_path
from ledgersift.sources.tables import (
    write_and_read_table,
    read_table,
    read_transfers,
    write_table,
)


def fund_flow_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the edge and node tables of the fund-flow graph, and return the edges."""
    output_dir = output_dir or new_checkpoint_path(spark, "network")
    edges = flows.fund_flow_edges(
        read_transfers(spark, data_dir), _read_chain_hops(spark, data_dir)
    )
    edges = write_and_read_table(edges, f"{output_dir}/edges")
    write_table(flows.fund_flow_nodes(edges), f"{output_dir}/nodes")
    return edges


def user_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users connected through shared addresses, so each ring is reviewed as one case."""
    return rings.user_rings(read_transfers(spark, data_dir))


def ring_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune occasional payers, leaving the users who jointly fund several shared addresses."""
    return rings.ring_cores(read_transfers(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores through common destinations to find users close to high-risk users."""
    scores = risk_scores(all_flags(spark, data_dir))
    return rings.risk_propagation(read_transfers(spark, data_dir), scores)


def linked_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair accounts that pay several of the same addresses, each below the alert threshold."""
    return similarity.linked_user_pairs(read_transfers(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's nearest neighbour by destinations, with Jaccard similarity >= 0.5."""
    return similarity.similar_users(read_transfers(spark, data_dir))


def watchlist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from each user's withdrawals to a watched address."""
    watchlist = read_table(spark, data_dir, "watched_addresses")
    transfers = read_transfers(spark, data_dir)
    return trails.watchlist_distance(
        transfers, _read_chain_hops(spark, data_dir), watchlist
    )


def trace_watched_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds forward in time from watched addresses, flagging customer deposit addresses."""
    watchlist = read_table(spark, data_dir, "watched_addresses")
    accounts = read_table(spark, data_dir, "accounts")
    return trails.trace_watched_funds(
        _read_chain_hops(spark, data_dir), watchlist, accounts
    )


def watched_funds_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each customer's on-chain inflow that comes from watched addresses."""
    watchlist = read_table(spark, data_dir, "watched_addresses")
    accounts = read_table(spark, data_dir, "accounts")
    return exposure.watched_funds_share(
        _read_chain_hops(spark, data_dir), watchlist, accounts
    )


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals that external addresses relay back to the same user."""
    accounts = read_table(spark, data_dir, "accounts")
    return returns.round_trips(
        read_transfers(spark, data_dir), _read_chain_hops(spark, data_dir), accounts
    )


def relay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of single-use addresses that quickly forward funds, as in a peel chain."""
    return relays.relay_chains(_read_chain_hops(spark, data_dir))


def circular_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components of addresses, where funds can return to their origin."""
    return flows.circular_flows(_read_chain_hops(spark, data_dir))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank addresses by how strongly funds converge on them, to find collection points."""
    return flows.address_rank(_read_chain_hops(spark, data_dir))


def flow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the graph of users and addresses."""
    return communities.flow_communities(
        read_transfers(spark, data_dir), _read_chain_hops(spark, data_dir)
    )


def scatter_gather_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that fan out from one address to intermediaries and fan in to another."""
    return scatter_gather.scatter_gather_flows(_read_chain_hops(spark, data_dir))


def linked_account_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Screen linked accounts as one customer to detect patterns that span several accounts."""
    output_dir = output_dir or new_checkpoint_path(spark, "parties")
    transfers = read_transfers(spark, data_dir)
    members = write_and_read_table(
        parties.party_members(transfers), f"{output_dir}/members"
    )
    alerts = write_and_read_table(
        parties.party_alerts(transfers, members), f"{output_dir}/alerts"
    )
    scores = write_and_read_table(risk_scores(alerts), f"{output_dir}/risk_scores")
    return skew_join(alerts, scores, ["user_id"]).selectExpr(
        "user_id AS party_id",
        "rule",
        "severity",
        "detail",
        "evidence",
        "n_accounts",
        "risk_score AS party_score",
        "only_jointly",
    )


def _read_chain_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chain_hops")
