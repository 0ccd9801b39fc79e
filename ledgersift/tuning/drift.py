"""Week-over-week drift in amounts, which signals when to retune thresholds and refit models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import WEEK_START, named_exprs

# Histogram bin edges in USD; each is the inclusive lower bound of a bin.
BIN_EDGES = (100, 1_000, 10_000, 90_000, 100_000)


def amount_drift(
    transactions: DataFrame, bin_edges: Sequence[int] = BIN_EDGES
) -> DataFrame:
    """Compute the population stability index (PSI) per asset and week against the prior week.

    Bin counts use additive smoothing of 0.5 so that the logarithm is defined for empty bins.
    """
    bins = range(len(bin_edges) + 1)
    count_exprs = ", ".join(f"count_if(bin = {i})" for i in bins)
    weekly_histograms = (
        transactions.dropna(subset=["asset", "amount_usd", "ts"])
        .select(
            "*",
            *named_exprs(
                bin=" + ".join(f"int(amount_usd >= {edge})" for edge in bin_edges)
            ),
        )
        .groupBy("asset", *named_exprs(week_start=WEEK_START))
        .agg(*named_exprs(n_transfers="count(*)", counts=f"array({count_exprs})"))
        .select(
            "*",
            *named_exprs(
                shares=f"transform(counts, n -> (n + 0.5D) / (n_transfers + {len(bins) / 2}D))"
            ),
        )
    )
    previous_week = """lag(struct(week_start, n_transfers, shares))
        OVER (PARTITION BY asset ORDER BY week_start)"""
    psi_terms = "zip_with(shares, previous.shares, (p, q) -> (p - q) * ln(p / q))"
    return (
        weekly_histograms.select("*", *named_exprs(previous=previous_week))
        .where("previous.week_start = date_sub(week_start, 7)")
        .selectExpr(
            "asset",
            "week_start",
            "n_transfers",
            "previous.n_transfers AS n_previous",
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS drift",
        )
    )
