"""Sorting and top-N-per-group helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: str, n: int
) -> DataFrame:
    """Return each group's first ``n`` rows by the SQL ``order``, numbered from 1 in ``place``.

    Spark also applies the row number filter before the shuffle, so a group of any size shuffles
    at most ``n`` rows from each input partition.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS place"
    )
    return df.selectExpr("*", rank_expr).where(f"place <= {n}")


def collect_in_rank_order(value_expr: str) -> str:
    """Return SQL that collects ``value_expr`` over ``top_n_per_group`` output in rank order."""
    return f"array_sort(collect_list(named_struct('place', place, 'value', {value_expr}))).value"


def sort_with_salt(
    df: DataFrame, *order: Column | str, n_parts: int | None = None
) -> DataFrame:
    """Sort a file-backed DataFrame, allowing a skewed sort key to span several partitions.

    Ties are broken by each row's input split, which is deterministic across task retries. Spark
    chooses the number of partitions unless ``n_parts`` is given.
    """
    salted_df = df.selectExpr("*", "spark_partition_id() AS _split")
    if n_parts is None:
        return salted_df.orderBy(*order, "_split").drop("_split")
    partitioned_df = salted_df.repartitionByRange(n_parts, *order, "_split")
    return partitioned_df.drop("_split").sortWithinPartitions(*order)
