"""Reproducible stratified sampling of unflagged users for quality review."""

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import HAS_USER, named_exprs, quote_literal
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lineage import materialize

# Digests are uniform, so their first four hex digits split any segment into 65,536 even ranges.
RANGE_DIGITS = 4


def unflagged_review_sample(
    transactions: DataFrame,
    alerts: DataFrame,
    accounts: DataFrame,
    sampling_interval: int = 50,
    seed: str = "review:",
) -> DataFrame:
    """Sample one in ``sampling_interval`` unflagged users per customer segment, rounding up.

    Users are ordered by the SHA-256 digest of ``seed`` and their id, so an auditor can reproduce
    the sample. To avoid sorting a whole segment, row counts per digest range give each range's
    offset in that order, and only the ranges that overlap the sample are ranked.
    """
    users = transactions.where(HAS_USER).select("user_id").distinct()
    population = materialize(
        users.join(alerts.select("user_id").distinct(), "user_id", "left_anti")
        .join(accounts, "user_id", "left")
        .select(
            "user_id",
            *named_exprs(
                segment="coalesce(segment, 'unknown')",
                digest=f"sha2(concat({quote_literal(seed)}, user_id), 256)",
            ),
        )
        .select("*", *named_exprs(digest_range=f"left(digest, {RANGE_DIGITS})"))
    )
    sample_size = f"(stratum_size + {sampling_interval - 1}) div {sampling_interval}"
    leading_ranges = (
        population.groupBy("segment", "digest_range")
        .count()
        .selectExpr(
            "segment",
            "digest_range",
            "sum(count) OVER (PARTITION BY segment) AS stratum_size",
            "sum(count) OVER (PARTITION BY segment ORDER BY digest_range) - count AS n_before",
        )
        .where(f"n_before < {sample_size}")
    )
    rank_in_range = (
        "row_number() OVER (PARTITION BY segment, digest_range ORDER BY digest)"
    )
    return (
        skew_join(population, leading_ranges, ["segment", "digest_range"])
        .selectExpr(
            "user_id",
            "segment",
            "stratum_size",
            f"n_before + {rank_in_range} AS draw_no",
        )
        .where(f"draw_no <= {sample_size}")
    )
