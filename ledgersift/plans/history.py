"""State for incremental and streaming screening, so that a batch need not rescan the ledger.

Batches arrive with their limits as columns (see ``with_limits``) and an increasing version number.
Each version builds on the state just before it, so replaying the latest version is idempotent.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import DAY, WEEK_START, named_exprs, sum_amount
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lanes import KeyStrategy, find_hot_keys, apply_per_key
from ledgersift.operators.lineage import IterationCheckpointer, keep_and_measure
from ledgersift.operators.timeline import Days
from ledgersift.rules import findings
from ledgersift.rules.features import select_movements
from ledgersift.rules.thresholds import Thresholds, with_limits
from ledgersift.sources.stored import StoredTable

USER_DAY_KEYS = ["user_id", "day"]

# Fields of a notable day. Each is null unless the day triggered the corresponding rule.
DAILY_HIGHLIGHT_TYPES = {
    "busiest": "struct<rank: bigint, day: date, n: bigint>",
    "peak": "struct<rank: decimal(38,2), ts: timestamp_ntz, usd: decimal(38,2)>",
    "first_breach_at": "timestamp_ntz",
    "forwarded": """struct<rank: double, ts: timestamp_ntz, tx_id: bigint, usd: decimal(18,2),
        sent_usd: decimal(38,2), ratio: double>""",
}


@dataclass(frozen=True)
class AggregateSpec:
    """Per-user state ``columns``, and the aggregate expressions that ``merge`` updates into them."""

    columns: str
    merge: dict[str, str]


# Updated from ``findings.amount_totals``.
AMOUNT_AGGREGATES = AggregateSpec(
    columns="""n_large bigint, max_large_usd decimal(18,2), large_usd decimal(38,2), n_band bigint,
        first_band array<struct<
            undated: boolean, ts: timestamp_ntz, tx_id: bigint, usd: decimal(18,2)>>""",
    merge={
        "n_large": "sum(n_large)",
        "max_large_usd": "max(max_large_usd)",
        "large_usd": "sum(large_usd)",
        "n_band": "sum(n_band)",
        "first_band": f"""slice(
            array_sort(flatten(collect_list(first_band))), 1, {findings.BAND_AMOUNTS_SHOWN})""",
    },
)

# Updated from ``outflow_totals`` and ``outflow_news``, whose days overwrite the stored ones.
# Only velocity alerts report ``outflow_usd``, so it is null until the user's first breach.
OUTFLOW_AGGREGATES = AggregateSpec(
    columns=f"""outflow_usd decimal(38,2), was_notable boolean, notable_days array<struct<
        day: date, {", ".join(f"{name}: {dtype}" for name, dtype in DAILY_HIGHLIGHT_TYPES.items())}>>""",
    merge={
        "outflow_usd": "sum(outflow_usd)",
        "was_notable": "size(flatten(collect_list(notable_days))) > 0",
        "notable_days": """concat(
            filter(flatten(collect_list(notable_days)),
                   stored -> NOT array_contains(collect_list(day), stored.day)),
            collect_list(notable_day))""",
    },
)


class AccountStateTable:
    """Stores the given aggregates, with one row for each user who has received an update."""

    def __init__(self, spark: SparkSession, path: str, *specs: AggregateSpec) -> None:
        schema = ", ".join(["user_id string", *(spec.columns for spec in specs)])
        self._table = StoredTable(spark, path, schema, ["user_id"])
        self._merge = {name: sql for spec in specs for name, sql in spec.merge.items()}
        self._keep = IterationCheckpointer()

    def add(self, version: int, *updates: DataFrame) -> DataFrame:
        """Merge ``updates`` into the per-user state and return the updated rows."""
        changes = self._keep(union_all(updates))
        stored = self._table.lookup(changes.select("user_id"), version)
        grouped = union_all([stored, changes]).repartition("user_id").groupBy("user_id")
        self._table.commit(version, grouped.agg(*named_exprs(**self._merge)))
        return self._table.written(version)

    def followed(self, version: int, keys_df: DataFrame) -> DataFrame:
        """Return users with an ``outflow_usd`` before ``version``; ``keys_df`` prunes the scan."""
        stored = self._table.read(version, near=keys_df)
        return stored.where("outflow_usd IS NOT NULL").select("user_id")


@dataclass(frozen=True)
class RecomputedBatch:
    """A batch's ``logged`` movements, the ``stale`` user-days, and their recomputed ``facts``."""

    logged: DataFrame
    stale: DataFrame
    facts: DataFrame


class MovementLog:
    """All withdrawals and material deposits, partitioned by week, to handle arbitrarily late data."""

    SCHEMA = """tx_id bigint, user_id string, ts timestamp_ntz, amount_usd decimal(18,2),
        outgoing boolean, day date, week_start date"""

    def __init__(self, spark: SparkSession, path: str, thresholds: Thresholds) -> None:
        self._table = StoredTable(
            spark, path, self.SCHEMA, partition_by=["week_start"], filed_by="user_id"
        )
        self._thresholds = thresholds
        self._after = math.ceil(thresholds.velocity_hours / 24)
        self._before = math.ceil(thresholds.forward_hours / 24)
        self._keep = defaultdict(IterationCheckpointer)

    def add(
        self,
        version: int,
        batch_df: DataFrame,
        compute_facts: Callable[[DataFrame, KeyStrategy], DataFrame],
    ) -> RecomputedBatch:
        """Append a batch and run ``compute_facts`` on nearby movements via ``apply_per_key``.

        A movement affects the trailing windows of later days and the forwarding windows of earlier
        days. Affected days that may trigger a rule are marked ``is_stale`` and recomputed. Only the
        days that their windows overlap are read.
        """
        movements = select_movements(batch_df).select(
            "*", *named_exprs(day=DAY, week_start=WEEK_START)
        )
        self._table.commit(version, movements)
        logged = self._table.written(version)
        previous = self._table.read(version, near=logged)
        if version > 0:
            padding_days = self._before + self._after
            days = Days.around(logged, padding_days, padding_days)
            previous = previous.where(
                f"{days.include('day')} AND {days.touch_week('week_start')}"
            )

        def recompute_facts(moves: DataFrame, lane: KeyStrategy) -> DataFrame:
            return compute_facts(with_limits(moves, self._thresholds), lane)

        candidates = self._near_suspects(
            union_all([logged.selectExpr("*", "true AS is_new"), previous])
        )
        window_moves = self._near_stale(candidates)
        stale = window_moves.where("is_stale").select(*USER_DAY_KEYS).distinct()
        facts = self._keep["facts"](
            apply_per_key(window_moves, "user_id", recompute_facts)
        )
        return RecomputedBatch(logged, stale, facts)

    def outflow_totals(
        self, version: int, batch: RecomputedBatch, accounts: AccountStateTable
    ) -> DataFrame:
        """Return the ``outflow_usd`` increment for each user who ever breached the velocity limit.

        ``batch.facts`` must come from ``outflow_news``. A user's history is read only once, at
        their first breach.
        """
        tracked_users = accounts.followed(version, batch.logged).selectExpr(
            "*", "false AS is_first"
        )
        breaches = batch.facts.where("notable_day.peak IS NOT NULL")
        users, n_users = keep_and_measure(
            tracked_users.union(breaches.selectExpr("user_id", "true AS is_first"))
            .groupBy("user_id")
            .agg(*named_exprs(is_first="bool_and(is_first)")),
            keep=self._keep["users"],
        )
        previous = self._table.read(version, near=users.where("is_first"))
        moves = union_all([batch.logged.selectExpr("*", "true AS is_new"), previous])
        users = broadcast_if_small(users, n_users)
        uncounted = skew_join(moves, users, ["user_id"], "inner", "is_new OR is_first")
        return uncounted.groupBy("user_id").agg(
            *named_exprs(outflow_usd=sum_amount("amount_usd", "outgoing"))
        )

    def _near_suspects(self, moves: DataFrame) -> DataFrame:
        """Keep the movements in the windows of each day that may trigger a rule (``is_suspect``).

        Such a day has too many withdrawals or a material deposit, or its trailing windows overlap a
        day with at least an equal share of the velocity limit. Reversals are ignored here, so a day
        stays suspect and a retracted alert is always detected. Volumes are summed as doubles for
        speed, so the share is lowered by a margin well above the floating-point error.
        """
        daily_totals = moves.groupBy(*USER_DAY_KEYS).agg(
            *named_exprs(
                n_withdrawals="count_if(outgoing)",
                has_deposit="bool_or(NOT outgoing)",
                volume="sum(IF(outgoing, greatest(double(amount_usd), 0), 0))",
            )
        )
        is_high_volume = f"volume * {self._after + 1} >= 0.999D * velocity_amount"
        day_offsets = f"explode(sequence({-self._after}, n_later + {self._before}))"
        days = (
            with_limits(daily_totals, self._thresholds)
            .where(f"{findings.EXCEEDS_DAILY_LIMIT} OR has_deposit OR {is_high_volume}")
            .select(
                *USER_DAY_KEYS,
                *named_exprs(n_later=f"IF({is_high_volume}, {self._after}, 0)"),
            )
            .select("*", *named_exprs(shift=day_offsets))
            .groupBy("user_id", *named_exprs(day="date_add(day, shift)"))
            .agg(*named_exprs(is_suspect="bool_or(shift BETWEEN 0 AND n_later)"))
        )
        return self._on_days(moves, days, "suspect")

    def _near_stale(self, moves: DataFrame) -> DataFrame:
        """Keep the movements in the windows of each suspect day affected by a new movement."""

        def over_clause(preceding: int, following: int) -> str:
            frame = f"RANGE BETWEEN {preceding} PRECEDING AND {following} FOLLOWING"
            return f"OVER (PARTITION BY user_id ORDER BY day {frame})"

        is_changed = f"bool_or(has_new) {over_clause(self._after, self._before)}"
        days = (
            moves.groupBy(*USER_DAY_KEYS, "is_suspect")
            .agg(*named_exprs(has_new="bool_or(is_new IS TRUE)"))
            .select(
                *USER_DAY_KEYS, *named_exprs(is_stale=f"is_suspect AND {is_changed}")
            )
            .select(
                "*",
                *named_exprs(
                    is_read=f"bool_or(is_stale) {over_clause(self._before, self._after)}"
                ),
            )
            .where("is_read")
        )
        return self._on_days(
            moves.drop("is_new", "is_suspect"), days.drop("is_read"), "stale"
        )

    def _on_days(self, moves: DataFrame, days: DataFrame, label: str) -> DataFrame:
        days, n_days = keep_and_measure(days, keep=self._keep[f"{label} days"])
        matched = skew_join(moves, broadcast_if_small(days, n_days), USER_DAY_KEYS)
        return self._keep[f"{label} moves"](matched)


def outflow_news(moves: DataFrame, lane: KeyStrategy) -> DataFrame:
    """Return ``notable_day`` for each stale user-day, or null if the day triggered no rule."""
    withdrawal_filter = "outgoing AND window_hours = velocity_hours"
    windows = findings.compute_rule_windows(
        findings.compact_movements(moves, lane), lane
    ).where("is_stale")
    days = windows.groupBy(*USER_DAY_KEYS).agg(
        *named_exprs(
            **findings.WINDOW_HIGHLIGHTS,
            n_withdrawals=f"sum(n_moves) FILTER (WHERE {withdrawal_filter})",
            daily_withdrawal_limit="max(daily_withdrawal_limit)",
        )
    )
    is_notable = " OR ".join(f"{name} IS NOT NULL" for name in DAILY_HIGHLIGHT_TYPES)
    return days.select("*", *named_exprs(busiest=findings.RAPID_FIRE_DAY)).select(
        *USER_DAY_KEYS,
        *named_exprs(
            notable_day=f"IF({is_notable}, struct(day, {', '.join(DAILY_HIGHLIGHT_TYPES)}), NULL)"
        ),
    )


def with_highlights(accounts: DataFrame) -> DataFrame:
    """Add all-time highlight columns to rows that have the ``OUTFLOW_AGGREGATES`` columns."""
    highlight_exprs = {
        name: f"array_min(notable_days.{name})" for name in DAILY_HIGHLIGHT_TYPES
    }
    return accounts.select("*", *named_exprs(**highlight_exprs))
