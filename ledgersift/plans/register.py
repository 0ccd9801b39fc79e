"""A persistent register that tracks whether weekly alerts are new, recurring or closed."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.plans.weekly import require_monday
from ledgersift.sources.stored import StoredTable

REGISTER_KEYS = ["user_id", "rule"]
SCHEMA = """user_id string, rule string, first_week date, last_week date, n_weeks bigint,
    n_alerts bigint, longest_streak bigint, status string, last_streak bigint"""

_NEXT_STREAK = "IF(week = date_add(run.last, 7), run.streak + 1, 1L)"
# Fold over an entry's new weeks in order, using its stored streaks as the initial state.
_STREAKS = f"""aggregate(
    weeks,
    named_struct('last', last_week, 'streak', last_streak, 'longest', longest_streak),
    (run, week) -> named_struct(
        'last', week,
        'streak', {_NEXT_STREAK},
        'longest', greatest(run.longest, {_NEXT_STREAK})))"""


class AlertRegister:
    """Stores one entry per user and rule, open if the rule fired in the last week merged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._entries = StoredTable(spark, path, SCHEMA, REGISTER_KEYS)

    def fold(self, weekly_alerts: DataFrame, end_week: datetime.date) -> None:
        """Merge the alerts of all unregistered weeks, through the week starting on ``end_week``.

        The date ordinal of ``end_week`` is the table version, so no week can be counted twice.
        """
        require_monday(end_week)
        version = end_week.toordinal()
        stored_version = self._entries.latest_version()
        if version <= stored_version:
            return
        days_back = f"datediff(DATE '{end_week}', week_start)"
        new_alerts = (
            weekly_alerts.where(
                f"{days_back} >= 0 AND {days_back} < {version - stored_version}"
            )
            .groupBy(*REGISTER_KEYS)
            .agg(
                *named_exprs(
                    weeks="array_sort(collect_set(week_start))", n_fresh="count(*)"
                )
            )
        )
        changed_entries = (
            self._entries.read()
            .join(new_alerts, REGISTER_KEYS, "full")
            .where("weeks IS NOT NULL OR status = 'open'")
            .selectExpr("* EXCEPT (weeks)", "coalesce(weeks, array()) AS weeks")
            .select("*", *named_exprs(run=_STREAKS))
        )
        update_exprs = named_exprs(
            first_week="coalesce(first_week, array_min(weeks))",
            last_week="run.last",
            n_weeks="coalesce(n_weeks, 0) + size(weeks)",
            n_alerts="coalesce(n_alerts, 0) + coalesce(n_fresh, 0)",
            longest_streak="run.longest",
            status=f"IF(run.last = DATE '{end_week}', 'open', 'closed')",
            last_streak="run.streak",
        )
        self._entries.commit(
            version, changed_entries.select(*REGISTER_KEYS, *update_exprs)
        )

    def entries(self) -> DataFrame:
        """Return the current register entries."""
        return self._entries.read().drop("last_streak")
