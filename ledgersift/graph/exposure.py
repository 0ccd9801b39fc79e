"""Taint analysis: estimates the share of an address's inflow that came from watchlisted addresses.

Every address pays out tainted and clean funds pro rata. This appears to need a sequential pass
over all hops, but balances do not depend on the source of funds, so it splits into three phases:

1. Running totals give every balance, and from it the weight of each receipt in each later payment.
2. A payment funded by a single receipt only inherits that receipt's share. Pointer jumping skips
   these pass-through hops and links each hop to a *root*: a direct hop, or one paid from a
   commingled balance.
3. Shares propagate through one commingled balance per iteration. The unresolved (``open``) share
   is tracked alongside them, which bounds the error and provides the stopping criterion.

Only the watchlist may be broadcast. All other tables scale with the number of hops or accounts.
"""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs, safe_divide, sum_amount
from ledgersift.graph.flows import IS_VALID_HOP
from ledgersift.operators.joins import force_shuffle_join, skew_join, union_all
from ledgersift.operators.lanes import KeyStrategy, find_hot_keys, apply_per_key
from ledgersift.operators.lineage import (
    IterationCheckpointer,
    keep_and_measure,
    materialize,
)
from ledgersift.rules.watchlist import join_active_listings

ORDER = ["ts", "hop_id"]
# Each receipt dilutes the existing balance; ``fade`` is the cumulative log of the dilution factors.
# To avoid overflow, weights are relative to the start of an epoch (``era``) spanning this much
# ``fade``. Funds count in their own epoch and the next, after which they are less than 10^-21 of
# the balance.
EPOCH_SIZE = 50
POOL_KEYS = ["address", "era"]


def watched_funds_share(
    chain_hops: DataFrame,
    watched: DataFrame,
    accounts: DataFrame,
    tolerance: float = 0.0005,
) -> DataFrame:
    """Compute the ``watched_share`` of inflow for each user whose deposit address receives funds.

    Hops are deduplicated and ordered by timestamp and id. They count only if they have a timestamp
    and move a positive amount between two different addresses. Balances start at zero, and any
    shortfall is treated as clean funds without making the balance negative. A hop from an address
    that is watchlisted at the time is direct and fully tainted.

    ``inflow_usd`` and ``direct_usd`` are exact. The share is underestimated by at most
    ``tolerance``, so it is 0 if no tainted funds arrive. Users who share an address each get that
    address's metrics.
    """
    if tolerance < 0:
        raise ValueError("the tolerance cannot be negative")
    hops = materialize(_flag_direct_hops(chain_hops, watched))
    entries = hops.selectExpr(
        *ORDER,
        "is_direct",
        "stack(2, from_address, -amount_usd, to_address, amount_usd) AS (address, change)",
    )
    hot_keys = find_hot_keys(entries, "address")
    entries = materialize(apply_per_key(entries, "address", _with_balances, hot_keys))
    hop_roots = _trace_hop_roots(entries)
    root_shares = _compute_root_shares(entries, hop_roots, hot_keys, tolerance)
    hop_shares = skew_join(hop_roots, force_shuffle_join(root_shares), ["root"])

    deposit_addresses = force_shuffle_join(
        accounts.selectExpr("user_id", "deposit_address AS to_address")
    )
    deposits = skew_join(hops, deposit_addresses, ["to_address"], "left_semi")
    deposits = deposits.join(force_shuffle_join(hop_shares), "hop_id", "left")
    watched_usd = "coalesce(sum(amount_usd * factor * watched), 0)"
    inflows = deposits.groupBy("to_address").agg(
        *named_exprs(
            inflow_usd=sum_amount("amount_usd"),
            direct_usd=sum_amount("amount_usd", "is_direct"),
            watched_share=f"least({safe_divide(watched_usd, 'sum(amount_usd)')}, 1)",
        )
    )
    return skew_join(deposit_addresses, inflows, ["to_address"]).drop("to_address")


def _flag_direct_hops(chain_hops: DataFrame, watched: DataFrame) -> DataFrame:
    listings = watched.selectExpr(
        "address", "listed_at", "delisted_at", "true AS is_listed"
    )
    hops = join_active_listings(
        chain_hops.where(IS_VALID_HOP), listings, "from_address", "left"
    )
    return hops.selectExpr(
        *ORDER,
        "from_address",
        "to_address",
        "amount_usd",
        "is_listed IS TRUE AS is_direct",
    ).distinct()


def _with_balances(entries: DataFrame, lane: KeyStrategy) -> DataFrame:
    """Add each entry's prior balance (``held``), log dilution (``fade``) and latest ``receipt``.

    A balance floored at zero equals the cumulative net flow minus its running minimum. A receipt
    into an empty address advances ``fade`` by two epochs, so earlier receipts no longer contribute.
    """
    prior_balance = "net - change - lowest"
    log_dilution = (
        f"coalesce(log1p({safe_divide('change', prior_balance)}), {2 * EPOCH_SIZE})"
    )
    window_passes = (
        {"net": ("sum", "change")},
        {"lowest": ("min", "net - change")},
        {
            "fade": (
                "sum",
                f"CAST(IF(change > 0, {log_dilution}, 0) AS DECIMAL(28, 18))",
            ),
            "receipt": (
                "max",
                f"IF(change > 0, struct(ts, hop_id, {prior_balance} > 0 AS mixes), NULL)",
            ),
        },
    )
    for aggregations in window_passes:
        entries = lane.running(
            entries, ["address"], ORDER, few_ties=True, **aggregations
        )
    return entries.select("*", *named_exprs(held=prior_balance)).drop("net", "lowest")


def _filter_funded_payments(entries: DataFrame) -> DataFrame:
    """Keep payments that can carry tainted funds, with the fraction ``covered`` by the balance."""
    return entries.where("change < 0 AND (is_direct OR held > 0)").select(
        "*", *named_exprs(covered=f"least({safe_divide('held', '-change')}, 1)")
    )


def _trace_hop_roots(entries: DataFrame) -> DataFrame:
    """Map each hop to the ``root`` whose share it inherits, scaled by ``factor``.

    Hops that do not trace back to a root are clean and are omitted.
    """
    is_root = "is_direct OR receipt.mixes"
    hop_roots = _filter_funded_payments(entries).select(
        "hop_id",
        *named_exprs(
            root=f"IF({is_root}, hop_id, receipt.hop_id)",
            factor=f"IF({is_root}, 1, covered)",
            is_settled=is_root,
        ),
    )
    checkpointer = IterationCheckpointer()
    while True:
        hop_roots, n_unresolved = keep_and_measure(
            hop_roots, "count_if(NOT is_settled)", checkpointer
        )
        if not n_unresolved:
            return hop_roots.drop("is_settled")
        unresolved = hop_roots.where("NOT is_settled").drop("is_settled")
        parents = hop_roots.toDF("root", "further", "further_factor", "is_settled")
        hop_roots = hop_roots.where("is_settled").union(
            skew_join(unresolved, force_shuffle_join(parents), ["root"]).selectExpr(
                "hop_id", "further", "factor * further_factor", "is_settled"
            )
        )


def _compute_root_shares(
    entries: DataFrame, hop_roots: DataFrame, hot_keys: list, tolerance: float
) -> DataFrame:
    """Sum each ``root``'s ``watched`` share over paths through 0, 1, 2... commingled balances.

    A root drops out of the frontier as soon as its unresolved (``open``) share is zero.
    """
    roots = _filter_funded_payments(entries).where("is_direct OR receipt.mixes")
    frontier = roots.select(
        "address",
        *ORDER,
        *named_exprs(
            era=f"fade div {EPOCH_SIZE}",
            weight=f"covered * exp(-(fade % {EPOCH_SIZE}))",
            watched="double(is_direct)",
            open="double(NOT is_direct)",
        ),
    )
    receipts = materialize(
        _get_pooled_receipts(entries, hop_roots, frontier.where("open > 0"))
    )
    contributions = []
    while True:
        frontier, max_unresolved = keep_and_measure(frontier, "coalesce(max(open), 0)")
        shares = frontier.selectExpr("hop_id AS root", "watched", "open")
        contributions.append(shares.where("watched > 0"))
        if max_unresolved <= tolerance:
            return (
                union_all(contributions)
                .groupBy("root")
                .agg(*named_exprs(watched="sum(watched)"))
            )
        inflows = skew_join(receipts, force_shuffle_join(shares), ["root"]).select(
            *POOL_KEYS,
            *ORDER,
            *named_exprs(watched_in="watched * weight", open_in="open * weight"),
        )
        payments = frontier.where("open > 0").drop("watched", "open")
        frontier = apply_per_key(
            union_all([payments, inflows]), "address", _allocate_to_payments, hot_keys
        )


def _get_pooled_receipts(
    entries: DataFrame, hop_roots: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the receipts that may fund ``payments``, with the ``weight`` of their root."""
    receipts = entries.where("change > 0").selectExpr(
        "*", f"explode(array(fade div {EPOCH_SIZE}, fade div {EPOCH_SIZE} + 1)) AS era"
    )
    pools = force_shuffle_join(payments.select(*POOL_KEYS).distinct())
    funding_receipts = skew_join(receipts, pools, POOL_KEYS, "left_semi")
    with_roots = funding_receipts.join(force_shuffle_join(hop_roots), "hop_id")
    weight = f"factor * {safe_divide('change', 'held + change')} * exp(fade - era * {EPOCH_SIZE})"
    return with_roots.select(*POOL_KEYS, *ORDER, "root", *named_exprs(weight=weight))


def _allocate_to_payments(rows: DataFrame, lane: KeyStrategy) -> DataFrame:
    """Allocate to each payment its pro rata share of the earlier inflows to its pool."""
    running_sums = {name: ("sum", f"{name}_in") for name in ("watched", "open")}
    pooled = lane.running(rows, POOL_KEYS, ORDER, few_ties=True, **running_sums)
    return pooled.where("weight IS NOT NULL AND watched + open > 0").select(
        *POOL_KEYS,
        *ORDER,
        "weight",
        *named_exprs(watched="watched * weight", open="open * weight"),
    )
