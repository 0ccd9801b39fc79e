"""Skew-aware running aggregates, group aggregates and medians per key.

A window partitioned by account is the cheapest way to process regular accounts: a single shuffle
serves any number of windows and aggregates. It becomes a bottleneck when an omnibus account or a
service address holds a third of the table. ``apply_per_key`` therefore runs the same computation
with two strategies. Regular keys stay in one partition and use plain windows. Hot keys are
pre-aggregated and split into slices across the cluster. Both strategies are exact, so the choice
only affects performance.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.expressions import epoch_minutes, named_exprs
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lineage import is_small, materialize
from ledgersift.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.ledgersift.busyKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
# Expected sample count for a key at the hot-key threshold, which estimates its size to about 6%.
HOT_KEY_SAMPLE_HITS = 250

# The aggregate function ("sum", "min" or "max") and the SQL expression it is applied to.
RunningAggregate = tuple[str, str]

# Sum of the two middle values, given each value's cumulative count and the group size.
_TWICE_MEDIAN = (
    "min(IF(2 * _rank >= _size, {value}, NULL)) {over}"
    " + min(IF(2 * _rank > _size, {value}, NULL)) {over}"
)


class KeyStrategy(Protocol):
    """Adds per-group aggregates to every row. ``keys`` must include the ``apply_per_key`` key."""

    splits_keys: bool

    def running(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        few_ties: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running ``aggregates`` ordered by ``order``, including rows tied with the current row.

        ``few_ties`` saves a shuffle and a join. Set it only if no large group of rows ties and, when
        ordering by a single timestamp, no minute has many more rows than distinct timestamps.
        """

    def totals(
        self, df: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add SQL ``aggregates`` computed over the row's entire group."""

    def twice_median(
        self, df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Add the sum of the group's two middle values, which stays an integer for integer input."""


class RegularKeyStrategy:
    """Window-based strategy for keys whose rows fit in a single task."""

    splits_keys = False

    def running(self, df, keys, order, few_ties=False, **aggregates):
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                name: F.expr(f"{func}({expr})").over(window)
                for name, (func, expr) in aggregates.items()
            }
        )

    def totals(self, df, keys, **aggregates):
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: F.expr(sql).over(window) for name, sql in aggregates.items()}
        )

    def twice_median(self, df, keys, value_col, output_col):
        ranked_df = self.running(df, keys, [value_col], _rank=("sum", "1"))
        ranked_df = self.totals(ranked_df, keys, _size="count(*)")
        median_expr = _TWICE_MEDIAN.format(
            value=value_col, over=f"OVER (PARTITION BY {', '.join(keys)})"
        )
        return ranked_df.select(*df.columns, *named_exprs(**{output_col: median_expr}))


class HotKeyStrategy:
    """Strategy for keys of any size. ``n_keys`` is the number of distinct keys, if known."""

    splits_keys = True

    def __init__(self, n_keys: int | None = None) -> None:
        self._n_keys = n_keys

    def running(self, df, keys, order, few_ties=False, **aggregates):
        if few_ties:
            steps_df = df.select(
                "*",
                *named_exprs(**{name: expr for name, (_, expr) in aggregates.items()}),
            )
            return _compute_running_aggregates(steps_df, keys, order, aggregates)
        steps_df = df.groupBy(*keys, *order).agg(
            *named_exprs(
                **{name: f"{func}({expr})" for name, (func, expr) in aggregates.items()}
            )
        )
        return skew_join(
            df,
            _compute_running_aggregates(steps_df, keys, order, aggregates),
            [*keys, *order],
        )

    def totals(self, df, keys, **aggregates):
        return self._attach(df, df.groupBy(*keys).agg(*named_exprs(**aggregates)), keys)

    def twice_median(self, df, keys, value_col, output_col):
        counts_df = df.groupBy(*keys, value_col).agg(*named_exprs(_count="count(*)"))
        counts_df = self.totals(counts_df, keys, _size="sum(_count)")
        ranked_df = self.running(
            counts_df, keys, [value_col], few_ties=True, _rank=("sum", "_count")
        )
        median_expr = _TWICE_MEDIAN.format(value=value_col, over="")
        medians_df = materialize(
            ranked_df.groupBy(*keys).agg(*named_exprs(**{output_col: median_expr}))
        )
        return self._attach(df, medians_df, keys)

    def _attach(
        self, df: DataFrame, agg_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        if self._n_keys is not None and len(keys) == 1:
            agg_df = broadcast_if_small(agg_df, self._n_keys)
        return skew_join(df, agg_df, keys)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate from a sample which values of ``key`` have too many rows for a single task.

    A hot key must also fill more than half of an average shuffle partition, so there are at most
    two per partition, and in practice only a few.
    """
    spark, keys_df = df.sparkSession, df.select(key)
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    if is_small(keys_df, max_rows=threshold):
        return []
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / threshold)
    # The largest count is the rollup's grand total, which has a null key.
    counts_df = keys_df.sample(fraction=fraction, seed=0).rollup(key).count()
    max_keys = 2 * get_shuffle_partitions(spark)
    top_counts = (
        counts_df.where(f"count >= {threshold * fraction}")
        .orderBy(F.desc("count"))
        .take(max_keys)
    )
    return [
        value
        for value, count in top_counts
        if value is not None and count * max_keys > top_counts[0][1]
    ]


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, KeyStrategy], DataFrame],
    hot_keys: list | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each value of ``key`` independently, to ``df``.

    Unless ``hot_keys`` is given, hot keys are detected eagerly by scanning the key column.
    """
    hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return transform(df.repartition(key), RegularKeyStrategy())
    is_hot = F.col(key).isNotNull() & F.col(key).isin(hot_keys)
    regular_df = transform(df.where(~is_hot).repartition(key), RegularKeyStrategy())
    return regular_df.unionByName(
        transform(df.where(is_hot), HotKeyStrategy(len(hot_keys)))
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a file-backed ledger to ``lookup_df``, which has one row per ``key``, salting hot keys.

    The lookup row for a hot key is replicated once per shuffle partition, and each input split sends
    that key's rows to a single replica. The salt is deterministic across task retries.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return skew_join(df, lookup_df, [key], how)
    n_salts = F.when(
        F.col(key).isin(hot_keys), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return skew_join(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


@contextmanager
def bucketed(links: DataFrame, key: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition, sort and cache materialized ``links`` once, for repeated joins on ``key``.

    Yields a function that joins a lookup table with one row per key, shuffling only that table.
    Hot keys are salted. Lost partitions are recomputed from the materialized links.
    """
    n_partitions = get_shuffle_partitions(links.sparkSession)
    n_salts = F.when(
        F.col(key).isin(find_hot_keys(links, key)), n_partitions
    ).otherwise(1)
    salted_df = links.withColumn("_salt", F.pmod(F.hash(*links.columns), n_salts))
    bucketed_df = (
        salted_df.repartition(n_partitions, key, "_salt")
        .sortWithinPartitions(key, "_salt")
        .cache()
    )

    def join(lookup_df: DataFrame) -> DataFrame:
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return bucketed_df.join(replicated_df, [key, "_salt"]).drop("_salt")

    try:
        yield join
    finally:
        bucketed_df.unpersist()


def _compute_running_aggregates(
    steps_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Split the ordered rows into slices and seed each with the aggregate of the preceding slices.

    Only one summary row per group and slice goes through the window over the entire group.
    """
    agg_exprs = {name: f"{func}({name})" for name, (func, _) in aggregates.items()}
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def add_seed_rows(sliced_df: DataFrame) -> DataFrame:
        seeds_df = (
            sliced_df.groupBy(*keys, "_slice")
            .agg(*named_exprs(**agg_exprs, _is_step="false"))
            .withColumns(
                {name: F.expr(sql).over(preceding) for name, sql in agg_exprs.items()}
            )
        )
        return union_all([sliced_df.selectExpr("*", "true AS _is_step"), seeds_df])

    if [dict(steps_df.dtypes)[column] for column in order] == ["timestamp_ntz"]:
        # Slice by minute: there is about one row per timestamp, so the slice size is bounded.
        seeded_df = add_seed_rows(
            steps_df.select("*", *named_exprs(_slice=epoch_minutes(order[0])))
        )
    else:
        # Spark samples range boundaries randomly, so materialize the slices before reading twice.
        n_slices = get_shuffle_partitions(steps_df.sparkSession)
        partitioned_df = steps_df.repartitionByRange(n_slices, *keys, *order)
        sliced_df = materialize(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
        )
        seeded_df = add_seed_rows(sliced_df).repartitionById(n_slices, "_slice")
    cumulative_df = RegularKeyStrategy().running(
        seeded_df,
        ["_slice", *keys],
        ["_is_step", *order],
        **{name: (func, name) for name, (func, _) in aggregates.items()},
    )
    return cumulative_df.where("_is_step").drop("_slice", "_is_step")
