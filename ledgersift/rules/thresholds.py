"""Rule thresholds, which a compliance programme tunes to its risk appetite."""

import logging
import math
from dataclasses import dataclass, fields
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.sources.filesystem import claim_directory
from ledgersift.sources.tables import write_and_read_table

log = logging.getLogger(__name__)

_SQL_TYPES = {Decimal: "DECIMAL(18, 2)", int: "INT", float: "DOUBLE"}


@dataclass(frozen=True)
class Thresholds:
    """Threshold values for all rules. Amounts are in USD; values must be finite and positive."""

    # A single transfer of this amount or more is reportable.
    large_amount: Decimal = Decimal(100_000)
    # Structuring: at least band_min_count transfers with amounts in [band_low, band_high).
    band_low: Decimal = Decimal(90_000)
    band_high: Decimal = Decimal(100_000)
    band_min_count: int = 2
    # Maximum number of withdrawals allowed per calendar day.
    daily_withdrawal_limit: int = 5
    # High velocity: outflow of at least velocity_amount in a trailing window of velocity_hours.
    velocity_amount: Decimal = Decimal(1_000_000)
    velocity_hours: int = 24
    # Minimum number of distinct payers for an address to count as shared.
    shared_min_users: int = 5
    # Pass-through: a deposit of at least forward_min_deposit, with an outflow-to-deposit ratio
    # between the two bounds over the following forward_hours.
    forward_hours: int = 24
    forward_min_deposit: Decimal = Decimal(50_000)
    forward_ratio_low: float = 0.8
    forward_ratio_high: float = 1.5

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            is_number = isinstance(value, int | float | Decimal) and not isinstance(
                value, bool
            )
            if not (is_number and math.isfinite(value) and value > 0):
                raise ValueError(
                    f"{field.name} must be a finite positive number, not {value!r}"
                )
            if field.type is int and not isinstance(value, int):
                raise ValueError(f"{field.name} must be a whole number, not {value!r}")

    def as_sql(self) -> dict[str, str]:
        """Return each limit as a typed SQL literal."""
        return {
            field.name: f"CAST('{getattr(self, field.name)}' AS {_SQL_TYPES[field.type]})"
            for field in fields(self)
        }


DEFAULT_THRESHOLDS = Thresholds()
LIMIT_NAMES = [field.name for field in fields(Thresholds)]


def with_limits(
    df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add one constant column per limit.

    Rules read their limits from columns so that limits can also vary per account.
    Spark folds constant columns back into literals and pushes the predicates down to the scan.
    """
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in thresholds.as_sql().items())
    )


def pin_thresholds(spark: SparkSession, path: str, thresholds: Thresholds) -> None:
    """Raise ``ValueError`` if the state under ``path`` was built with other thresholds."""
    limits = [float(getattr(thresholds, name)) for name in LIMIT_NAMES]
    if not claim_directory(spark, path, str(limits)):
        raise ValueError(
            f"{path} was screened with other thresholds; start over in a new folder"
        )


def validate_threshold_sets(threshold_sets_df: DataFrame) -> DataFrame:
    """Add ``bad_limits``: the names of the set's limits that are null, infinite or not positive."""
    checks_sql = ", ".join(
        f"IF({name} > 0 AND {name} < double('inf'), NULL, '{name}')"
        for name in LIMIT_NAMES
    )
    return threshold_sets_df.select(
        "*", *named_exprs(bad_limits=f"array_compact(array({checks_sql}))")
    )


def filter_valid_threshold_sets(threshold_sets_df: DataFrame) -> DataFrame:
    """Return the threshold sets whose limits are all valid."""
    return (
        validate_threshold_sets(threshold_sets_df)
        .where("size(bad_limits) = 0")
        .select("set_name", *LIMIT_NAMES)
    )


def report_invalid_threshold_sets(threshold_sets_df: DataFrame, path: str) -> DataFrame:
    """Write the invalid threshold sets to ``path`` and log a warning if there are any."""
    observation = Observation()
    validated_df = validate_threshold_sets(threshold_sets_df).select(
        "set_name", "bad_limits"
    )
    invalid_df = validated_df.where("size(bad_limits) > 0").observe(
        observation, *named_exprs(n_sets="count(*)")
    )
    report_df = write_and_read_table(invalid_df, path)
    if observation.get["n_sets"]:
        log.warning(
            "%d threshold set(s) cannot be applied; see %s",
            observation.get["n_sets"],
            path,
        )
    return report_df
