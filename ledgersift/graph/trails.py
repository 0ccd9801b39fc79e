"""Traces on-chain funds to and from watched addresses."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.graph.algorithms import RelaxationState, relax_until_converged
from ledgersift.graph.flows import IS_VALID_HOP
from ledgersift.graph.shortcuts import Shortcuts, to_temporal_edges
from ledgersift.operators.joins import union_all
from ledgersift.operators.lanes import salted_join
from ledgersift.operators.lineage import materialize
from ledgersift.rules.features import filter_payments
from ledgersift.rules.watchlist import join_active_listings


def watchlist_distance(
    transactions: DataFrame, chain_hops: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Compute the minimum ``hops`` from any address that a user pays to any watched address."""
    edges = chain_hops.where("from_address != to_address").groupBy(
        "from_address", "to_address"
    )
    edges = materialize(edges.agg(*named_exprs(amount_usd="max(amount_usd)")))
    distances = _propagate_min_value(
        watchlist.selectExpr("address", "struct(0 AS hops, address AS target)"),
        to_temporal_edges(edges, "to_address", "from_address"),
        offer="struct(best.hops + n_links AS hops, best.target)",
    )
    payments = filter_payments(transactions).selectExpr(
        "user_id", "to_address AS address"
    )
    distances_by_user = salted_join(payments, distances, "address").groupBy("user_id")
    return distances_by_user.agg(
        *named_exprs(hops="min(best).hops", nearest_address="min(best).target")
    )


def trace_watched_funds(
    chain_hops: DataFrame, watchlist: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the earliest time that funds from a listed address could have reached each address.

    Funds leave an address no earlier than they arrive, so only the earliest arrival matters.
    """
    hops = filter_timestamped_hops(chain_hops)
    earliest_arrivals = _propagate_min_value(
        join_active_listings(hops, watchlist, "from_address").select(
            "to_address", "ts"
        ),
        to_temporal_edges(hops, "from_address", "to_address", "ts"),
        offer="last_ts",
        usable="first_ts >= best",
    ).withColumnRenamed("best", "reached_at")
    deposit_addresses = accounts.selectExpr(
        "deposit_address AS address", "true AS is_deposit_address"
    )
    return earliest_arrivals.join(
        deposit_addresses.distinct(), "address", "left"
    ).fillna({"is_deposit_address": False})


def filter_timestamped_hops(chain_hops: DataFrame) -> DataFrame:
    """Return the valid hops that have a non-null timestamp."""
    hops = chain_hops.where(f"{IS_VALID_HOP} AND ts IS NOT NULL")
    return hops.select("from_address", "to_address", "ts", "amount_usd")


def _propagate_min_value(
    seeds: DataFrame, edges: DataFrame, offer: str, usable: str = "true"
) -> DataFrame:
    """Propagate values from ``seeds`` and return the minimum per ``address`` as ``best``.

    ``offer`` computes the candidate value for an edge's destination, and ``usable`` filters the
    edges. Both are SQL expressions over an edge and the ``best`` value of its source.
    """
    shortcuts = Shortcuts(edges)

    def generate_candidates(state: RelaxationState) -> DataFrame:
        outgoing_edges = union_all(
            [state.across(edges, "src"), *shortcuts.leaps(state.best)]
        )
        return outgoing_edges.where(usable).selectExpr("dst AS src", f"{offer} AS best")

    return relax_until_converged(
        seeds.toDF("src", "best"), ["src"], ["best"], generate_candidates
    ).toDF("address", "best")
