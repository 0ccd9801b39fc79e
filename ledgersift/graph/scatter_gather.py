"""Detects funds that fan out from one address to intermediaries and fan in to another."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs, sum_amount
from ledgersift.graph.flows import IS_VALID_HOP
from ledgersift.operators.joins import skew_join, union_all
from ledgersift.operators.lanes import KeyStrategy, find_hot_keys, apply_per_key
from ledgersift.operators.lineage import materialize
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds

PAIR_KEYS = ["source_address", "collector_address"]


def scatter_gather_flows(
    chain_hops: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_intermediaries: int = 2,
) -> DataFrame:
    """Aggregate source-to-collector paths through ``min_intermediaries`` or more intermediaries.

    A path is a hop to an address with too few payers to count as shared, followed by a hop from
    that address within 24 hours. Each hop counts once per pair, even if it is on several paths.
    """
    edges = materialize(
        chain_hops.where(f"{IS_VALID_HOP} AND ts IS NOT NULL")
        .drop("asset")
        .distinct()
        .groupBy("from_address", "to_address", "ts")
        .agg(*named_exprs(usd="sum(amount_usd)"))
    )
    arrivals = edges.toDF("source_address", "via", "ts", "usd")
    payers = arrivals.select("source_address", "via").distinct()
    low_fan_in = (
        payers.groupBy("via").count().where(f"count < {thresholds.shared_min_users}")
    )
    departures = skew_join(
        edges.toDF("via", "collector_address", "left_at", "sent_usd"),
        skew_join(payers, low_fan_in, ["via"], "left_semi"),
        ["via"],
    ).where("source_address != collector_address")
    probes = apply_per_key(
        departures, "via", _build_boundary_probes, find_hot_keys(edges, "from_address")
    )
    events = union_all([skew_join(arrivals, low_fan_in, ["via"], "left_semi"), probes])
    completes_path = "sign = 1 AND last_in >= left_at - INTERVAL 24 HOURS"
    return (
        apply_per_key(materialize(events), "via", _with_arrival_totals)
        .where("sign IS NOT NULL")
        .groupBy(*PAIR_KEYS)
        .agg(
            *named_exprs(
                n_between=f"count(DISTINCT IF({completes_path}, via, NULL))",
                scattered_usd=sum_amount("IF(sign = 1, received, -received)"),
                gathered_usd=sum_amount("sent_usd", completes_path),
                first_ts="min(next_in) FILTER (WHERE next_in < left_at)",
                last_ts=f"max(left_at) FILTER (WHERE {completes_path})",
            )
        )
        .where(f"n_between >= {min_intermediaries}")
    )


def _build_boundary_probes(departures: DataFrame, lane: KeyStrategy) -> DataFrame:
    """Emit start and end probe rows for the interval of arrivals each departure matches first.

    The inflow during an interval is the difference of two running totals, which avoids a self-join
    of the hops.
    """
    moments_expr = "stack(2, left_at, NULL, left_at + INTERVAL 1 MICROSECOND, left_at) AS (moment, past)"
    timeline = departures.selectExpr("*", moments_expr)
    timeline = lane.running(
        timeline, ["via", *PAIR_KEYS], ["moment"], True, previous=("max", "past")
    )
    interval_start = "greatest(previous, left_at - INTERVAL 24 HOURS)"
    intervals = timeline.where("past IS NULL").select(
        *departures.columns, *named_exprs(since=interval_start)
    )
    return intervals.selectExpr("*", "stack(2, -1, since, 1, left_at) AS (sign, edge)")


def _with_arrival_totals(events: DataFrame, lane: KeyStrategy) -> DataFrame:
    """Add the source's running total before each probe, and the previous and next arrival times."""
    partition_keys = ["via", "source_address"]
    events = events.selectExpr(
        "*",
        "coalesce(ts, edge - INTERVAL 1 MICROSECOND) AS forwards",
        "TIMESTAMP_NTZ '1970-01-01' - coalesce(ts, edge) AS backwards",
    )
    running_aggs = {"received": ("sum", "usd"), "last_in": ("max", "ts")}
    events = lane.running(events, partition_keys, ["forwards"], **running_aggs)
    return lane.running(events, partition_keys, ["backwards"], next_in=("min", "ts"))
