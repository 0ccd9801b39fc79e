"""Join and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Assumes narrow rows of a few ids and numbers, so a broadcast is at most tens of megabytes.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``n_rows`` is at most ``BROADCAST_ROWS``."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, so that neither side is broadcast through the driver.

    Spark estimates a table by its compressed size, and in a loop would collect it every iteration.
    """
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join on ``keys`` and ``condition`` so that adaptive query execution can split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. A plain join to a table that was just
    grouped by the same key meets neither requirement, so a single task processes the whole key.
    Null-safe equality makes Spark partition by derived expressions, which meets both. It also
    gives Spark the actual size of ``right``, which it then broadcasts if it is small enough.

    Null keys match each other. The result has the key columns of ``left``.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    join_expr = F.expr(f"{key_condition} AND ({condition})")
    return left.join(right.withColumnsRenamed(right_aliases), join_expr, how).drop(
        *right_aliases.values()
    )
