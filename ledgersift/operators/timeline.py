"""Rolling window sums that scale to dense data, and helpers for filtering a table by time."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import DAY, named_exprs
from ledgersift.operators.lanes import KeyStrategy


def add_rolling_sum(
    df: DataFrame,
    strategy: KeyStrategy,
    keys: Sequence[str],
    *,
    at: str,
    value: str,
    span: str,
    name: str,
    few_ties: bool = False,
) -> DataFrame:
    """Add column ``name``, the sum of ``value`` over the group's rows in ``(at - span, at]``.

    ``at``, ``value`` and ``span`` are SQL expressions, and ``span`` is constant within a group.
    A row with a null value receives the sum without contributing to it. The sum is null until the
    first non-null value.

    Spark recomputes a bounded RANGE frame for every row, which is quadratic on a high-volume
    account. Instead, each value is added when it enters the window and subtracted when it leaves,
    so one running sum is enough. Values must be decimals or integers so that they cancel exactly.
    """
    events = (
        df.selectExpr("*", "explode(array(false, true)) AS _leaves")
        .where(f"NOT _leaves OR ({value}) IS NOT NULL")
        .select("*", *named_exprs(_moment=f"IF(_leaves, ({at}) + {span}, {at})"))
    )
    signed_sum = ("sum", f"IF(_leaves, -({value}), {value})")
    summed = strategy.running(events, keys, ["_moment"], few_ties, **{name: signed_sum})
    return summed.where("NOT _leaves").drop("_leaves", "_moment")


@dataclass(frozen=True)
class Days:
    """A set of dates that builds SQL predicates for file skipping and partition pruning."""

    literals: list[str]

    @classmethod
    def around(cls, df: DataFrame, before: int, after: int) -> "Days":
        """Collect the dates of ``ts`` in ``df``, padded by ``before`` and ``after`` days."""
        days = (
            df.select(*named_exprs(day=f"unix_date({DAY})"))
            .dropna()
            .distinct()
            .collect()
        )
        padded_days = {
            row.day + offset for row in days for offset in range(-before, after + 1)
        }
        return cls([f"date_from_unix_date({day})" for day in sorted(padded_days)])

    def include(self, day_col: str) -> str:
        """Return a predicate that is true when ``day_col`` is one of the dates."""
        return _is_in(day_col, self.literals)

    def touch_week(self, week_start_col: str) -> str:
        """Return a predicate that is true when the week of ``week_start_col`` contains any date."""
        return _is_in(
            week_start_col, [f"trunc({day}, 'week')" for day in self.literals]
        )


def compute_time_boundaries(
    df: DataFrame, column: str, num_batches: int
) -> list[datetime.datetime]:
    """Return increasing upper bounds that split all rows into ``num_batches`` of similar size."""
    fractions = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    quantiles, max_ts = df.selectExpr(
        f"percentile_approx({column}, array({fractions}), 100)", f"max({column})"
    ).first()
    boundaries = [max_ts or datetime.datetime(1970, 1, 1)]
    for quantile in reversed((quantiles or boundaries * num_batches)[:-1]):
        boundaries.insert(
            0, min(quantile, boundaries[0] - datetime.timedelta(microseconds=1))
        )
    return boundaries


def filter_time_range(
    df: DataFrame,
    column: str,
    after: datetime.datetime | None,
    until: datetime.datetime,
) -> DataFrame:
    """Keep rows with ``column`` in ``(after, until]``; ``after=None`` means no lower bound."""
    df = df.where(f"{column} <= TIMESTAMP_NTZ '{until}'")
    return df if after is None else df.where(f"{column} > TIMESTAMP_NTZ '{after}'")


def _is_in(column: str, values: list[str]) -> str:
    return f"{column} IN ({', '.join(values)})" if values else "false"
