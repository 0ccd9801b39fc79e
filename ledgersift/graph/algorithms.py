"""Iterative graph algorithms on DataFrames.

Each algorithm runs to convergence rather than for a fixed number of iterations, and checkpoints
its state to the shared directory after every iteration. To handle skew from high-degree nodes,
messages are combined before the shuffle and joins are either broadcast or splittable.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import named_exprs
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lanes import bucketed
from ledgersift.operators.lineage import (
    Keep,
    IterationCheckpointer,
    checkpoint,
    keep_and_measure,
    materialize,
)


@dataclass(frozen=True)
class RelaxationState:
    """The ``best`` values so far, and the frontier of ``n_fresh`` rows the last iteration lowered.

    ``fresh`` holds the frontier, including each previous value as ``former_<name>``.
    """

    best: DataFrame
    fresh: DataFrame
    n_fresh: int

    def across(self, edges: DataFrame, key: str) -> DataFrame:
        """Join ``edges`` to the frontier, broadcasting a small frontier to avoid a shuffle."""
        return skew_join(edges, broadcast_if_small(self.fresh, self.n_fresh), [key])


def relax_until_converged(
    start: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    build_messages: Callable[[RelaxationState], DataFrame],
    keep: Keep = checkpoint,
) -> DataFrame:
    """Lower each key's ``value_cols`` to the minimum from ``build_messages`` until none changes."""
    min_exprs = {name: f"min({name})" for name in value_cols}
    previous_exprs = {
        f"former_{name}": f"min({name}) FILTER (WHERE is_known)" for name in value_cols
    }
    is_updated = " OR ".join(f"NOT {name} <=> former_{name}" for name in value_cols)
    candidates = start.selectExpr(*keys, *value_cols, "false AS is_known")
    while True:
        merged = candidates.groupBy(*keys).agg(
            *named_exprs(**min_exprs, **previous_exprs)
        )
        state, n_updated = keep_and_measure(merged, f"count_if({is_updated})", keep)
        best = state.select(*keys, *value_cols)
        if not n_updated:
            return best
        messages = build_messages(
            RelaxationState(best, state.where(is_updated), n_updated)
        )
        candidates = best.selectExpr("*", "true AS is_known").union(
            messages.selectExpr(*keys, *value_cols, "false")
        )


def propagate_min_labels(edges: DataFrame, symmetric: bool = False) -> DataFrame:
    """Label each ``node`` with the smallest node that can reach it along ``src -> dst`` edges.

    Label propagation is combined with pointer jumping (a node adopts its label's label), so long
    chains converge in a logarithmic number of iterations. With ``symmetric``, edges are undirected
    and labels identify connected components; a node also sends an improved label to the node that
    was its previous label.
    """
    if symmetric:
        edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    out_edges = edges.withColumnRenamed("src", "node")

    def build_messages(state: RelaxationState) -> DataFrame:
        parent_labels = state.best.selectExpr("node AS label", "label AS further")
        messages = [
            state.across(out_edges, "node").selectExpr("dst AS node", "label"),
            skew_join(state.best, parent_labels, ["label"])
            .where("further < label")
            .selectExpr("node", "further AS label"),
        ]
        if symmetric:
            messages.append(
                state.fresh.selectExpr("former_label AS node", "label").dropna()
            )
        return union_all(messages)

    start = edges.selectExpr(
        "stack(2, src, src, dst, least(src, dst)) AS (node, label)"
    )
    # A checkpoint inherits its plan's size estimate, which a self-join squares on every iteration.
    return relax_until_converged(
        start, ["node"], ["label"], build_messages, keep=IterationCheckpointer()
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to every node on a cycle, and to some others. Ids must be integers.

    Nodes in a component share the same minimum ancestor and minimum descendant. If the two are the
    same node, the component is resolved. An edge whose endpoints differ in either value cannot be
    on a cycle. Such edges and the resolved components are removed, and the rest is relabelled.
    """
    components = [edges.selectExpr("src AS node", "src AS component").limit(0)]
    checkpointer = IterationCheckpointer()
    while True:
        edges, n_edges = keep_and_measure(_prune_dead_ends(edges), keep=checkpointer)
        if not n_edges:
            return union_all(components)
        # Even ids encode the graph and odd ids its reverse, so a single run labels both.
        forward_and_reverse = edges.selectExpr(
            "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
        )
        labels = (
            propagate_min_labels(forward_and_reverse)
            .groupBy(*named_exprs(node="node div 2"))
            .agg(
                *named_exprs(
                    ancestor="min(label div 2) FILTER (WHERE label % 2 = 0)",
                    descendant="min(label div 2) FILTER (WHERE label % 2 = 1)",
                )
            )
        )
        resolved = labels.where("ancestor = descendant")
        components.append(resolved.selectExpr("node", "ancestor AS component"))
        unresolved = labels.where("ancestor != descendant")
        edges = skew_join(edges, unresolved.withColumnRenamed("node", "src"), ["src"])
        edges = skew_join(
            edges,
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "ancestor", "descendant"],
        ).select("src", "dst")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.009,
    steps_per_block: int = 6,
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` as ``rank``, normalized to a mean of 1.

    Dangling nodes distribute their rank uniformly, as teleportation does. Ranks are therefore
    proportional to the visit counts of random walks that start at every node and end at dangling
    nodes. Visits are accumulated in blocks of steps. Once a block adds at most ``tolerance`` times
    each node's first-block visits, all later blocks combined add less than that fraction to any
    node, which bounds the relative error of every rank.
    """
    out_weights = edges.groupBy("src").agg(*named_exprs(total="sum(weight)"))
    transitions = materialize(
        skew_join(edges, out_weights, ["src"]).selectExpr(
            "src AS node",
            "dst",
            f"{damping}D * double(weight) / double(total) AS share",
        )
    )
    initial_visits = nodes.selectExpr("node", "1D AS visits")

    def propagate(visits: DataFrame, steps: int, *extra_visits: DataFrame) -> DataFrame:
        for _ in range(steps):
            contributions = join_transitions(visits).selectExpr(
                "dst AS node", "visits * share AS visits"
            )
            visits = _sum_visits([contributions, *extra_visits])
        return visits

    with bucketed(transitions, "node") as join_transitions:
        first_block = materialize(
            propagate(initial_visits, steps_per_block - 1, initial_visits)
        )
        baseline = first_block.withColumnRenamed("visits", "first_visits")
        blocks, max_growth = [first_block], 1.0
        while max_growth > tolerance:
            block, max_growth = keep_and_measure(
                propagate(blocks[-1], steps_per_block).join(baseline, "node"),
                "coalesce(max(visits / first_visits), 0)",
            )
            blocks.append(block.drop("first_visits"))
    visits, mean_visits = keep_and_measure(
        _sum_visits(blocks), "coalesce(avg(visits), 1)"
    )
    return visits.selectExpr("node", f"visits / {mean_visits}D AS rank")


def index_nodes(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace the names in ``src`` and ``dst`` with integer ids, which are far cheaper to process.

    Returns the ``name`` to ``node`` mapping and the indexed edges. High-degree nodes get the lowest
    ids because their labels propagate fastest. Nodes of similar degree are ordered by hash, since
    pointer jumping relies on a pseudo-random order.
    """
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS name").groupBy("name").count()
    )
    nodes = materialize(
        degrees.sortWithinPartitions(F.xxhash64("name"), "name").selectExpr(
            "name",
            "shiftleft(63 - floor(log2(count)), 55) + monotonically_increasing_id() AS node",
        )
    )
    for endpoint in ("src", "dst"):
        indexed = skew_join(
            edges, nodes.withColumnRenamed("name", endpoint), [endpoint]
        )
        edges = indexed.drop(endpoint).withColumnRenamed("node", endpoint)
    return nodes, materialize(edges)


def _sum_visits(visits: Sequence[DataFrame]) -> DataFrame:
    return union_all(visits).groupBy("node").agg(*named_exprs(visits="sum(visits)"))


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    with_in_edges = edges.selectExpr("dst AS src").distinct()
    with_out_edges = edges.selectExpr("src AS dst").distinct()
    return skew_join(
        skew_join(edges, with_in_edges, ["src"], "left_semi"),
        with_out_edges,
        ["dst"],
        "left_semi",
    )
