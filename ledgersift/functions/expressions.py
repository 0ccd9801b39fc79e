"""SQL expressions shared across jobs.

Expressions are passed to DataFrame methods as SQL strings. Spark parses a whole expression in one
JVM call, whereas ``Column`` arithmetic makes several calls per operator.

Timestamps are ``timestamp_ntz`` values in UTC. They are never converted to time-zone-aware
timestamps here, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

IS_WITHDRAWAL = "direction = 'withdrawal'"
IS_DEPOSIT = "direction = 'deposit'"
IS_TRANSFER = "direction IN ('withdrawal', 'deposit')"
HAS_USER = "user_id IS NOT NULL"
HAS_USER_AND_TS = "user_id IS NOT NULL AND ts IS NOT NULL"

DAY = "CAST(ts AS DATE)"
WEEK_START = f"trunc({DAY}, 'week')"


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg`` from ``name="SQL"`` pairs."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cast_total(amount: str) -> str:
    """Cast a monetary sum to the decimal type of all reported totals, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(38, 2))"


def sum_amount(amount: str, condition: str | None = None) -> str:
    """Sum ``amount`` into an exact total, optionally only over rows matching ``condition``."""
    return cast_total(
        f"sum({amount}) FILTER (WHERE {condition})" if condition else f"sum({amount})"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when ``denominator`` is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def hours_interval(hours: str | int) -> str:
    """Return an interval of ``hours`` hours, given as a number or a SQL expression."""
    return f"make_dt_interval(0, {hours})"


def epoch_minutes(timestamp: str) -> str:
    """Return whole minutes since the Unix epoch; ``timestampdiff`` would apply a time zone."""
    return f"({timestamp} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MINUTE"
