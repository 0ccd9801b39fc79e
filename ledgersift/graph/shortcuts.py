"""Pointer jumping to speed up graph searches along long address chains, such as peel chains.

A search advances one edge per iteration, so a chain of thousands of edges would take thousands of
iterations. Here each node selects one main incoming edge, and these are repeatedly doubled into
longer shortcuts. Each shortcut represents a real path, so it can only speed up convergence and
never changes the result.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from ledgersift.operators.joins import skew_join
from ledgersift.operators.lineage import (
    IterationCheckpointer,
    keep_and_measure,
    materialize,
)
from ledgersift.operators.ranking import top_n_per_group

# Most searches converge within this many iterations and avoid the cost of building shortcuts.
STEPS_BEFORE_SHORTCUTS = 16
# Shortcuts around a cycle could double forever. Restarting also covers chains that are found late.
MAX_DOUBLINGS = 16

EDGE_COLUMNS = ["src", "dst", "n_links", "first_ts", "last_ts"]


def to_temporal_edges(df: DataFrame, src: str, dst: str, ts: str = "0") -> DataFrame:
    """Convert rows with an ``amount_usd`` to edges; ``ts`` must be non-decreasing along a path."""
    exprs = [src, dst, "1", ts, ts]
    columns = (f"{expr} AS {name}" for expr, name in zip(exprs, EDGE_COLUMNS))
    return df.selectExpr(*columns, "amount_usd")


class Shortcuts:
    """Shortcuts for one search over ``to_temporal_edges``: at most one into each node per step."""

    def __init__(self, edges: DataFrame) -> None:
        self._steps = 0
        self._jumps = _generate_shortcuts(edges)

    def leaps(self, node_values: DataFrame) -> list[DataFrame]:
        """Advance one step and join its shortcuts, if any, to ``node_values`` on ``src``."""
        self._steps += 1
        if self._steps <= STEPS_BEFORE_SHORTCUTS:
            return []
        return [skew_join(next(self._jumps), node_values, ["src"])]


def _generate_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    largest_inbound = top_n_per_group(
        edges.where("src != dst"), ["dst"], "amount_usd DESC, src, first_ts", 1
    )
    main_edges = materialize(largest_inbound.select(*EDGE_COLUMNS))
    checkpointer = IterationCheckpointer()
    while True:
        shortcuts = main_edges
        for _ in range(MAX_DOUBLINGS):
            shortcuts, n_shortcuts = keep_and_measure(
                _double_shortcuts(shortcuts), keep=checkpointer
            )
            yield shortcuts
            if not n_shortcuts:
                break


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    predecessors = shortcuts.selectExpr("dst AS src", "struct(*) AS before")
    return skew_join(
        shortcuts, predecessors, ["src"], "inner", "before.last_ts <= first_ts"
    ).selectExpr(
        "before.src",
        "dst",
        "before.n_links + n_links AS n_links",
        "before.first_ts",
        "last_ts",
    )
