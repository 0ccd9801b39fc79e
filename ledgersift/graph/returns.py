"""Finds withdrawals that are relayed back to the same user's deposit address.

The search first runs backwards from its *targets* (the ``goal`` column), initially the deposit
addresses, and records each path *segment* from a departure to a target. An address through which
many targets are reached, such as an external exchange's hot wallet, is a *hub*. Expanding past a
hub would cross join its targets with its arrivals, so the search stops there, and each arrival at
the hub becomes a new target. Withdrawals are then propagated from hub to hub along those segments,
and matched by address and day to the segments that end at their own deposit address.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import DAY, named_exprs
from ledgersift.graph.algorithms import RelaxationState, relax_until_converged
from ledgersift.graph.shortcuts import Shortcuts, to_temporal_edges
from ledgersift.graph.trails import filter_timestamped_hops
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lanes import (
    RunningAggregate,
    KeyStrategy,
    find_hot_keys,
    apply_per_key,
    salted_join,
)
from ledgersift.operators.lineage import checkpoint, keep_and_measure, materialize
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.rules.features import compute_address_fan_in, filter_timed_withdrawals
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds

# An address that reaches more targets than this is a hub. Affects performance only, not results.
HUB_GOALS = 16

# A target is an address (``goal``), plus an arrival time (``due``) if it is an arrival at a hub.
TARGET_KEYS = ["goal", "due"]
MIN_HOPS_AND_RETURN_AGGS = {
    "hops": ("min", "hops"),
    "returned_at": ("min", "returned_at"),
}


def round_trips(
    transactions: DataFrame,
    chain_hops: DataFrame,
    accounts: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each round-trip withdrawal with its minimum ``hops`` and earliest ``returned_at``.

    Each hop must follow the previous transfer within 24 hours. Hops out of shared addresses are
    excluded because funds are commingled there. The two minimums may come from different paths.
    """
    shared_addresses = compute_address_fan_in(transactions).where(
        f"n_users >= {thresholds.shared_min_users}"
    )
    excluded_senders = shared_addresses.selectExpr("to_address AS from_address")
    hops = skew_join(
        filter_timestamped_hops(chain_hops).distinct(),
        excluded_senders,
        ["from_address"],
        "left_anti",
    )
    hops = materialize(hops)
    deposit_addresses = accounts.selectExpr(
        "user_id", "deposit_address AS goal"
    ).dropna()
    relays = hops.selectExpr("from_address AS to_address").distinct()
    withdrawals = filter_timed_withdrawals(transactions).select(
        "tx_id", "user_id", "to_address", "ts"
    )
    withdrawals = salted_join(
        withdrawals.dropna(subset="to_address"), relays, "to_address", "left_semi"
    )
    withdrawals = materialize(
        skew_join(withdrawals.distinct(), deposit_addresses, ["user_id"])
    )
    endpoints = union_all([hops, withdrawals]).selectExpr(
        "explode(array(from_address, to_address)) AS via"
    )
    hot_keys = find_hot_keys(endpoints, "via")

    segments = _compute_path_segments(
        hops, withdrawals.select("goal").distinct(), hot_keys
    )
    deposit_segments = segments.where("due IS NULL")
    hub_segments = segments.where("due IS NOT NULL")
    arrivals = withdrawals.selectExpr(
        "tx_id", "user_id", "goal", "to_address AS via", "ts", "0 AS so_far"
    )
    if not hub_segments.isEmpty():
        deadlines = deposit_segments.groupBy("goal").agg(
            *named_exprs(last_chance="max(ts)")
        )
        arrivals = _propagate_across_hubs(
            skew_join(arrivals, deadlines, ["goal"]), hub_segments, hot_keys
        )
    trips = _aggregate_next_day_departures(
        arrivals, deposit_segments, ["goal"], hot_keys, **MIN_HOPS_AND_RETURN_AGGS
    )
    return trips.groupBy("tx_id", "user_id").agg(
        *named_exprs(hops="min(so_far + hops)", returned_at="min(returned_at)")
    )


def _compute_path_segments(
    hops: DataFrame, deposit_addresses: DataFrame, hot_keys: list
) -> DataFrame:
    """Compute the minimum ``hops`` and ``returned_at`` per target and departure from ``via``."""
    shortcuts = Shortcuts(_build_main_relay_edges(hops))
    arrivals = hops.selectExpr(
        "from_address", "to_address AS via", "ts", f"{DAY} AS day"
    )
    last_hops = hops.selectExpr(
        "to_address AS goal",
        "from_address AS via",
        "ts",
        "1 AS hops",
        "ts AS returned_at",
    )

    def expand_backward(state: RelaxationState) -> DataFrame:
        target_counts = state.best.groupBy("via").agg(
            *named_exprs(n="count(DISTINCT struct(goal, due))")
        )
        hubs, n_hubs = keep_and_measure(
            target_counts.where(f"n > {HUB_GOALS}").drop("n"), keep=checkpoint
        )
        frontier, best, hub_seeds = state.fresh, state.best, []
        if n_hubs:
            hubs = broadcast_if_small(hubs, n_hubs)
            frontier, best = (
                skew_join(df, hubs, ["via"], "left_anti") for df in (frontier, best)
            )
            hops_into_hubs = skew_join(
                last_hops, hubs.toDF("goal"), ["goal"], "left_semi"
            )
            hub_seeds.append(hops_into_hubs.selectExpr("*", "ts AS due"))
        candidate_days = broadcast_if_small(
            _get_candidate_arrival_days(frontier, TARGET_KEYS), 2 * state.n_fresh
        )
        candidate_arrivals = skew_join(arrivals, candidate_days, ["via", "day"]).drop(
            "day"
        )
        one_hop = _aggregate_next_day_departures(
            candidate_arrivals,
            frontier,
            TARGET_KEYS,
            hot_keys,
            **MIN_HOPS_AND_RETURN_AGGS,
        ).selectExpr("*", "struct(from_address AS via, ts) AS dst", "1 AS n_links")
        shortcut_paths = shortcuts.leaps(best.selectExpr("*", "struct(via, ts) AS src"))
        extended_segments = union_all([one_hop, *shortcut_paths]).selectExpr(
            *TARGET_KEYS, "dst.via", "dst.ts", "hops + n_links AS hops", "returned_at"
        )
        return union_all([extended_segments, *hub_seeds])

    deposit_hops = skew_join(last_hops, deposit_addresses, ["goal"], "left_semi")
    seeds = deposit_hops.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS due")
    return relax_until_converged(
        seeds,
        [*TARGET_KEYS, "via", "ts"],
        list(MIN_HOPS_AND_RETURN_AGGS),
        expand_backward,
    )


def _propagate_across_hubs(
    arrivals: DataFrame, segments: DataFrame, hot_keys: list
) -> DataFrame:
    """Add each withdrawal's arrivals at the hubs it reaches before its ``last_chance`` deadline.

    Two same-day arrivals at a hub together match every departure that an arrival between them
    would. So each *route* (the segments with the same hub, arrival day and hop count) adds only its
    first and last arrival. These are pruned if they lie between two known arrivals with equal or
    lower hop counts.
    """
    route_keys = ["hub", "hub_day", "length"]
    trip_keys = ["tx_id", "user_id", "goal", "last_chance", "via"]
    departures = segments.selectExpr(
        "via", "ts", "due", "goal AS hub", "date(due) AS hub_day", "hops AS length"
    )
    candidate_days = materialize(_get_candidate_arrival_days(departures, route_keys))
    improvement_conditions = (
        f"""coalesce(so_far < min(so_far) OVER (
            PARTITION BY {", ".join(trip_keys)}, {DAY} ORDER BY ts {direction}, so_far, is_offer
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""
        for direction in ("ASC", "DESC")
    )
    is_useful = f"is_offer AND ({' OR '.join(improvement_conditions)}) AS is_useful"

    def expand_forward(state: RelaxationState) -> DataFrame:
        frontier = state.fresh.selectExpr("*", f"{DAY} AS day")
        route_arrivals = skew_join(frontier, candidate_days, ["via", "day"])
        arrival_range_aggs = {"soonest": ("min", "due"), "latest": ("max", "due")}
        candidates = _aggregate_next_day_departures(
            route_arrivals.drop("day"),
            departures,
            route_keys,
            hot_keys,
            **arrival_range_aggs,
        ).selectExpr(
            *trip_keys[:-1],
            "hub AS via",
            "explode(array(soonest, latest)) AS ts",
            "so_far + length AS so_far",
            "true AS is_offer",
        )
        combined = union_all([state.best, candidates.where("ts < last_chance")])
        return combined.selectExpr("*", is_useful).where("is_useful")

    return relax_until_converged(
        arrivals, [*trip_keys, "ts"], ["so_far"], expand_forward
    )


def _build_main_relay_edges(hops: DataFrame) -> DataFrame:
    """Build edges from each address's largest departure to its arrivals in the prior 24 hours."""
    largest_departures = top_n_per_group(
        hops, ["from_address"], "amount_usd DESC, ts", 1
    )
    next_hops = largest_departures.selectExpr(
        "from_address AS to_address", "ts AS onward_ts"
    )
    is_within_window = "onward_ts > ts AND onward_ts <= ts + INTERVAL 24 HOURS"
    return to_temporal_edges(
        skew_join(hops, next_hops, ["to_address"], "inner", is_within_window),
        "struct(to_address AS via, onward_ts AS ts)",
        "struct(from_address AS via, ts)",
    )


def _get_candidate_arrival_days(
    departures: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the days on which an arrival can match a departure: that day and the previous one."""
    day_expr = f"explode(array({DAY}, {DAY} - 1)) AS day"
    return departures.selectExpr(*keys, "via", day_expr).distinct()


def _aggregate_next_day_departures(
    arrivals: DataFrame,
    departures: DataFrame,
    keys: Sequence[str],
    hot_keys: list,
    **aggs: RunningAggregate,
) -> DataFrame:
    """For each arrival, aggregate the next 24 hours' departures with the same ``via`` and ``keys``.

    The window is split into the rest of the arrival's day and the next day up to the same time.
    Each part is a running aggregate, which avoids a range join of arrivals and departures. An
    arrival yields one row for each part that contains a departure.
    """
    time_of_day = f"(ts - CAST({DAY} AS TIMESTAMP_NTZ))"
    window_columns = "(day, is_next_day, position)"
    events = union_all(
        [
            departures.selectExpr(
                *keys,
                "via",
                *(f"{value} AS onward_{name}" for name, (_, value) in aggs.items()),
                f"""stack(2, {DAY}, false, INTERVAL '0.000001' SECOND - {time_of_day},
                    {DAY} - 1, true, {time_of_day}) AS {window_columns}""",
            ),
            arrivals.selectExpr(
                "*",
                f"stack(2, {DAY}, false, -{time_of_day}, {DAY}, true, {time_of_day}) AS {window_columns}",
            ),
        ]
    )

    def add_running_aggregates(df: DataFrame, strategy: KeyStrategy) -> DataFrame:
        departure_aggs = {
            name: (agg_func, f"onward_{name}") for name, (agg_func, _) in aggs.items()
        }
        return strategy.running(
            df, ["via", *keys, "day", "is_next_day"], ["position"], **departure_aggs
        )

    return apply_per_key(events, "via", add_running_aggregates, hot_keys).dropna(
        subset=["ts", *aggs]
    )
