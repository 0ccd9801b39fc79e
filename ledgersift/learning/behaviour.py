"""Per-user behavioural features and their standardization. IDs and names are never features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.reports.profiles import user_activity_profile


def _log1p_expr(column: str) -> str:
    return f"log1p(double(greatest({column}, 0)))"


# Counts and USD amounts span many orders of magnitude, so they are log-transformed.
SIZE_FEATURES = {
    name: _log1p_expr(name)
    for name in (
        "n_transfers",
        "n_addresses",
        "outflow_usd",
        "inflow_usd",
        "max_amount_usd",
    )
}
HABIT_FEATURES = {
    "transfers_per_active_day": _log1p_expr("n_transfers / greatest(n_active_days, 1)"),
    "new_address_share": "n_addresses / (n_withdrawals + 1)",
    "night_share": "n_at_night / (n_transfers + 1)",
    "amount_variability": "sqrt(greatest(log_amount_variance, 0))",
}
FEATURES = SIZE_FEATURES | HABIT_FEATURES


def build_size_features(transactions: DataFrame) -> DataFrame:
    """Compute the ``SIZE_FEATURES`` for each user."""
    return user_activity_profile(transactions).select(
        "user_id", *named_exprs(**SIZE_FEATURES)
    )


def build_behaviour_features(transactions: DataFrame) -> DataFrame:
    """Compute all ``FEATURES`` for each user. Values are never null or infinite."""
    # Use fixed-point log amounts (integer thousandths) so the sums do not depend on row order.
    log_amount = "bigint(1000 * ln(amount_usd))"
    profiles = user_activity_profile(
        transactions,
        n_at_night="IF(hour(ts) < 6, 1, 0)",
        n_sized="IF(amount_usd > 0, 1, NULL)",
        sizes=log_amount,
        squares=f"{log_amount} * {log_amount}",
    )
    variance = "(squares / n_sized - pow(sizes / n_sized, 2)) / 1e6"
    profiles = profiles.select("*", *named_exprs(log_amount_variance=variance))
    return profiles.select("user_id", *named_exprs(**FEATURES))


@dataclass(frozen=True)
class Scaling:
    """Z-score parameters: the fitted mean and population standard deviation of each feature."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute the mean and standard deviation of each feature in a single pass."""
        stddev_exprs = (
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0)" for name in features
        )
        moments = df.selectExpr(
            f"array({', '.join(f'coalesce(avg({name}), 0)' for name in features)})",
            f"array({', '.join(stddev_exprs)})",
        ).first()
        return cls(*(dict(zip(features, map(steady, values))) for values in moments))

    def as_sql(self) -> dict[str, str]:
        """Return a z-score SQL expression for each feature; constant features map to 0."""
        return {
            name: f"({name} - {self.means[name]}D) / {stddev}D" if stddev else "0D"
            for name, stddev in self.deviations.items()
        }

    def as_array(self) -> str:
        """Return a SQL array expression of all standardized features."""
        return f"array({', '.join(self.as_sql().values())})"


def steady(number: float) -> float:
    """Round to 10 significant digits, as floating-point sums vary with task completion order."""
    return float(f"{number:.10g}")
