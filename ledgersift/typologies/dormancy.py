"""Detect dormant accounts that suddenly move large amounts, as after an account sale or takeover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.expressions import (
    DAY,
    IS_TRANSFER,
    HAS_USER_AND_TS,
    named_exprs,
    sum_amount,
)
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds


def dormant_reactivations(
    transactions: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_dormant_days: int = 10,
) -> DataFrame:
    """Find days when a user moved a material amount after ``min_dormant_days`` without a transfer.

    ``earlier_peak_usd`` is the user's highest previous daily total. The window runs over daily
    totals, so even the busiest account has only one row per date in its partition.
    """
    daily_totals = (
        transactions.where(f"{HAS_USER_AND_TS} AND {IS_TRANSFER} AND amount_usd > 0")
        .groupBy("user_id", *named_exprs(day=DAY))
        .agg(*named_exprs(n_transfers="count(*)", moved_usd=sum_amount("amount_usd")))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    prior_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_totals.withColumn(
            "silent_days", F.datediff("day", F.lag("day").over(user_window)) - 1
        )
        .withColumn("earlier_peak_usd", F.max("moved_usd").over(prior_days_window))
        .where(F.col("silent_days") >= min_dormant_days)
        .where(F.col("moved_usd") >= thresholds.forward_min_deposit)
    )
