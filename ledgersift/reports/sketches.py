"""Ledger-wide statistics computed from compact sketches to avoid shuffling raw rows."""

import datetime

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import (
    DAY,
    IS_WITHDRAWAL,
    IS_TRANSFER,
    WEEK_START,
    named_exprs,
)
from ledgersift.operators.joins import skew_join
from ledgersift.operators.lineage import materialize
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds

# 2^14 HyperLogLog registers: 16 kB per sketch and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL quantile sketch of this size places 99% of estimates within 0.04% of the target rank.
KLL_SIZE = 8192
# Quantile sketches are first merged in this many groups, so no task receives one per input split.
MERGE_GROUPS = 256
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
ADDRESS_BUCKETS = 8192


def daily_sketches(transactions: DataFrame) -> DataFrame:
    """Aggregate each day into a row count and mergeable HLL sketches of users and destinations."""

    def hll_sketch_sql(column: str, condition: str) -> str:
        # HLL sketches ignore empty strings, so hash the values first.
        value = f"IF({condition} AND {column} IS NOT NULL, xxhash64({column}), NULL)"
        return f"hll_sketch_agg({value}, {HLL_LOG_REGISTERS})"

    grouped_by_day = transactions.where("ts IS NOT NULL").groupBy(*named_exprs(day=DAY))
    return grouped_by_day.agg(
        *named_exprs(
            n_transfers="count(*)",
            users=hll_sketch_sql("user_id", "true"),
            addresses=hll_sketch_sql("to_address", IS_WITHDRAWAL),
        )
    )


def estimate_active_in_range(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Estimate distinct users and destinations in an inclusive date range from daily sketches."""
    in_range = sketches.where(f"day BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
    return in_range.agg(
        *named_exprs(
            n_users=_hll_estimate_sql("users"),
            n_addresses=_hll_estimate_sql("addresses"),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and destinations for each day and its trailing seven-day window."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(*named_exprs(day="date_add(day, age)"))
        .agg(
            *named_exprs(
                n_transfers="max(IF(age = 0, n_transfers, NULL))",
                users_day=_hll_estimate_sql("IF(age = 0, users, NULL)"),
                addresses_day=_hll_estimate_sql("IF(age = 0, addresses, NULL)"),
                users_week=_hll_estimate_sql("users"),
                addresses_week=_hll_estimate_sql("addresses"),
            )
        )
        .where("n_transfers IS NOT NULL")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Estimate the ``QUANTILES`` per asset and direction; each estimate is an observed amount."""
    transfers = transactions.where(
        f"asset IS NOT NULL AND amount_usd IS NOT NULL AND {IS_TRANSFER}"
    )
    partial_sketches = (
        transfers.select(
            "*", *named_exprs(merge_group=f"spark_partition_id() % {MERGE_GROUPS}")
        )
        .groupBy("asset", "direction", "merge_group")
        .agg(
            *named_exprs(
                n_transfers="count(*)",
                n_large=f"count_if(amount_usd >= {thresholds.as_sql()['large_amount']})",
                cents=f"kll_sketch_agg_bigint(CAST(amount_usd * 100 AS BIGINT), {KLL_SIZE})",
            )
        )
    )
    quantile_exprs = {
        name: f"""CAST(0.01 * kll_sketch_get_quantile_bigint(
            kll_merge_agg_bigint(cents, {KLL_SIZE}), {quantile}D) AS DECIMAL(18, 2))"""
        for name, quantile in QUANTILES.items()
    }
    return partial_sketches.groupBy("asset", "direction").agg(
        *named_exprs(
            n_transfers="sum(n_transfers)", n_large="sum(n_large)", **quantile_exprs
        )
    )


def find_heavy_hitter_addresses(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Count withdrawals for each destination with at least ``min_share`` of a week's withdrawals.

    The first pass counts withdrawals per address hash bucket. A heavy hitter's bucket always meets
    the threshold, and at most ``1 / min_share`` buckets per week can. The second pass counts only
    the addresses in those buckets, so the result is exact without shuffling the long tail.
    """
    withdrawals = transactions.where(
        f"{IS_WITHDRAWAL} AND to_address IS NOT NULL AND ts IS NOT NULL"
    ).select(
        "to_address",
        *named_exprs(
            week_start=WEEK_START,
            bucket=f"pmod(xxhash64(to_address), {ADDRESS_BUCKETS})",
        ),
    )
    is_heavy_hitter = f"count >= week_total * {min_share}"
    candidate_buckets = (
        withdrawals.groupBy("week_start", "bucket")
        .count()
        .selectExpr("*", "sum(count) OVER (PARTITION BY week_start) AS week_total")
        .where(is_heavy_hitter)
    )
    return (
        skew_join(
            withdrawals,
            materialize(candidate_buckets.drop("count")),
            ["week_start", "bucket"],
        )
        .groupBy("week_start", "to_address", "week_total")
        .count()
        .where(is_heavy_hitter)
        .withColumnRenamed("count", "est_withdrawals")
    )


def _hll_estimate_sql(sketch_expr: str) -> str:
    # The estimate of a sketch that was never merged depends on the order of its input. Merging
    # it with itself switches to the estimator that reads only the registers.
    merged = f"hll_union_agg({sketch_expr})"
    return f"hll_sketch_estimate(hll_union({merged}, {merged}))"
