"""Detects chains of single-use addresses that obscure the link between a source and a sink."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import hours_interval, named_exprs, safe_divide
from ledgersift.graph.algorithms import propagate_min_labels
from ledgersift.graph.flows import IS_VALID_HOP
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lineage import materialize
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds, with_limits


def relay_chains(
    chain_hops: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_relays: int = 3,
) -> DataFrame:
    """Summarize each chain of ``min_relays`` or more relays (at least two), from source to sink.

    A relay is paid exactly once, and its largest payment forwards that amount within the
    pass-through rule's thresholds. The amount peeled off along the chain is the difference between
    ``in_usd`` and ``out_usd``.
    """
    relays = materialize(_find_relay_nodes(chain_hops, thresholds))
    relay_edges = skew_join(
        relays.selectExpr("node AS src", "went.party AS dst"),
        relays.selectExpr("node AS dst"),
        ["dst"],
        "left_semi",
    )
    members = propagate_min_labels(materialize(relay_edges), symmetric=True).join(
        relays, "node"
    )
    first_hop = "min_by(came, came.ts)"
    last_hop = "max_by(went, went.ts)"
    chains = members.groupBy("label").agg(
        *named_exprs(
            first_relay="min_by(node, came.ts)",
            n_relays="count(*)",
            source_address=f"{first_hop}.party",
            sink_address=f"{last_hop}.party",
            started_at=f"{first_hop}.ts",
            ended_at=f"{last_hop}.ts",
            in_usd=f"{first_hop}.amount_usd",
            out_usd=f"{last_hop}.amount_usd",
        )
    )
    return chains.where(f"n_relays >= {min_relays}").drop("label")


def _find_relay_nodes(chain_hops: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return each relay ``node`` with its inbound (``came``) and largest outbound (``went``) hop."""
    endpoints = chain_hops.where(f"{IS_VALID_HOP} AND ts IS NOT NULL").selectExpr(
        "*",
        """stack(2, to_address, from_address, true, from_address, to_address, false)
            AS (node, party, receives)""",
    )
    largest_hop = "max(struct(amount_usd, ts, party))"
    addresses = endpoints.groupBy("node").agg(
        *named_exprs(
            is_paid_once="min(IF(receives, hop_id, NULL)) = max(IF(receives, hop_id, NULL))",
            came=f"{largest_hop} FILTER (WHERE receives)",
            went=f"{largest_hop} FILTER (WHERE NOT receives)",
        )
    )
    is_pass_through = f"""went.ts > came.ts AND went.ts <= came.ts + {hours_interval("forward_hours")}
        AND {safe_divide("went.amount_usd", "came.amount_usd")}
            BETWEEN forward_ratio_low AND forward_ratio_high"""
    relays = with_limits(addresses, thresholds).where(
        f"is_paid_once AND {is_pass_through}"
    )
    return relays.select("node", "came", "went")
