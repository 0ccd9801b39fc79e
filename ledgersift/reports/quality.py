"""Data quality checks on the ledger, and the missed or spurious alerts that bad data causes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.expressions import (
    HAS_USER,
    IS_DEPOSIT,
    IS_WITHDRAWAL,
    IS_TRANSFER,
    WEEK_START,
    named_exprs,
    quote_literal,
    safe_divide,
)
from ledgersift.operators.joins import broadcast_if_small, skew_join, union_all
from ledgersift.operators.lanes import salted_join
from ledgersift.operators.lineage import keep_and_measure, materialize
from ledgersift.rules.catalog import ACCOUNT_RULES, SHARED_ADDRESS
from ledgersift.rules.scoring import WEIGHT
from ledgersift.rules.screening import SCREENED_COLUMNS, screen
from ledgersift.rules.thresholds import DEFAULT_THRESHOLDS, Thresholds
from ledgersift.sources.tables import write_and_read_table

# A valid address is T followed by 33 characters from A-Z (excluding I and O) and 1-9.
ADDRESS_PATTERN = r"\AT[A-HJ-NP-Z1-9]{33}\z"

# Maps each check name to the SQL predicate that matches failing rows.
QUALITY_CHECKS = {
    "null_user": "user_id IS NULL",
    "null_amount": "amount_usd IS NULL",
    "null_ts": "ts IS NULL",
    "odd_direction": f"direction IS NULL OR NOT {IS_TRANSFER}",
    "nonpositive_amount": "amount_usd <= 0",
    "missing_address": f"{IS_WITHDRAWAL} AND to_address IS NULL",
    "deposit_with_address": f"{IS_DEPOSIT} AND to_address IS NOT NULL",
    "malformed_address": f"to_address NOT RLIKE {quote_literal(ADDRESS_PATTERN)}",
    "repeated_row": "n_copies > 1",
    "booked_late": "booked_at > ts + INTERVAL 24 HOURS",
}

_WHITESPACE_CHARS = r"' \t\r\n'"
# Normalization expression for each string column that the rules compare.
NORMALIZED_COLUMNS = {
    "user_id": f"upper(btrim(user_id, {_WHITESPACE_CHARS}))",
    "direction": f"lower(btrim(direction, {_WHITESPACE_CHARS}))",
    "to_address": f"nullif(upper(btrim(to_address, {_WHITESPACE_CHARS})), '')",
}


def failing_rows(transfers: DataFrame) -> DataFrame:
    """Return the distinct rows that fail a quality check, with ``n_copies`` and ``failed_checks``.

    Duplicates are first detected on ``tx_id`` alone, so only candidate rows are shuffled in full.
    """
    duplicate_counts = (
        transfers.groupBy("tx_id")
        .agg(*named_exprs(n_copies="count(*)"))
        .where("n_copies > 1")
    )
    duplicate_ids = broadcast_if_small(*keep_and_measure(duplicate_counts))
    fails_any_check = " OR ".join(
        f"({condition})" for condition in QUALITY_CHECKS.values()
    )
    candidates = skew_join(transfers, duplicate_ids, ["tx_id"], "left").where(
        fails_any_check
    )
    failing_df = (
        candidates.groupBy(*transfers.columns)
        .agg(*named_exprs(n_copies="count(*)"))
        .where(fails_any_check)
    )
    check_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in QUALITY_CHECKS.items()
    )
    return failing_df.select(
        "*", *named_exprs(failed_checks=f"array_compact(array({check_exprs}))")
    )


def input_quality_report(transfers: DataFrame, failing_rows_path: str) -> DataFrame:
    """Write the failing rows to ``failing_rows_path`` and count the rows that fail each check."""
    failing_df = write_and_read_table(failing_rows(transfers), failing_rows_path)
    # The first occurrence of a transaction does not count as a duplicate.
    failure_counts = failing_df.selectExpr(
        "n_copies", "explode(failed_checks) AS check_name"
    ).selectExpr("check_name", "n_copies - IF(check_name = 'repeated_row', 1, 0) AS n")
    stack_args = ", ".join(
        f"'{name}', sum(n) FILTER (WHERE check_name = '{name}')"
        for name in QUALITY_CHECKS
    )
    return (
        failure_counts.selectExpr(
            f"stack({len(QUALITY_CHECKS)}, {stack_args}) AS (check_name, n_rows)"
        )
        .fillna({"n_rows": 0})
        .select("*", *named_exprs(share=safe_divide("n_rows", str(transfers.count()))))
    )


def late_row_restatement(
    transfers: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find weekly alert counts that change once rows booked after the week's end are included."""
    booked_on_time = "booked_at < CAST(date_add(week_start, 7) AS TIMESTAMP_NTZ)"
    scenarios = (
        transfers.where("ts IS NOT NULL")
        .select("*", *named_exprs(week_start=WEEK_START))
        .selectExpr("*", "explode(array(false, true)) AS is_final")
        .where(f"is_final OR {booked_on_time}")
    )
    return (
        screen(scenarios, thresholds, by=["week_start", "is_final"])
        .groupBy("week_start", "user_id", "rule")
        .agg(
            *named_exprs(
                n_on_time="count_if(NOT is_final)", n_final="count_if(is_final)"
            )
        )
        .where("n_on_time != n_final")
    )


def repeat_row_impact(
    transfers: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find alerts that duplicate rows cause (``spurious``) or suppress (``hidden``).

    Only users with duplicates are screened both before and after deduplication. Duplicates cannot
    change who pays an address, so the shared-address rule runs once and counts towards both scores.
    """
    df = transfers.where(HAS_USER).select(*SCREENED_COLUMNS)
    users_with_duplicates = (
        df.groupBy("user_id", "tx_id").count().where("count > 1").select("user_id")
    )
    delivered_df = materialize(
        salted_join(df, users_with_duplicates.distinct(), "user_id", "left_semi")
    )
    scenarios = union_all(
        [
            delivered_df.selectExpr("*", "'delivered' AS view"),
            materialize(delivered_df.distinct()).selectExpr("*", "'distinct' AS view"),
        ]
    )
    alerts = union_all(
        [
            screen(scenarios, thresholds, ACCOUNT_RULES, by=["view"]),
            screen(df, thresholds, [SHARED_ADDRESS]).selectExpr("*", "'both' AS view"),
        ]
    )
    rule_points = alerts.groupBy("user_id", "rule").agg(
        *named_exprs(
            as_delivered=f"sum(IF(view = 'distinct', 0, {WEIGHT}))",
            as_distinct=f"sum(IF(view = 'delivered', 0, {WEIGHT}))",
        )
    )
    return rule_points.select(
        "user_id",
        "rule",
        *named_exprs(
            effect="""CASE WHEN as_distinct = 0 THEN 'spurious'
                WHEN as_delivered = 0 THEN 'hidden' END""",
            delivered_score="sum(as_delivered) OVER (PARTITION BY user_id)",
            distinct_score="sum(as_distinct) OVER (PARTITION BY user_id)",
        ),
    ).where("effect IS NOT NULL")


def spelling_variant_impact(
    transfers: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find alert counts per user and rule that change when whitespace and case are normalized.

    The rules compare strings exactly, so a variant is treated as a separate user or address. Both
    counts are reported under the normalized user id.
    """
    scenarios = transfers.selectExpr(
        "*", "explode(array(false, true)) AS is_tidied"
    ).withColumns(
        {
            name: F.expr(f"IF(is_tidied, {normalized_expr}, {name})")
            for name, normalized_expr in NORMALIZED_COLUMNS.items()
        }
    )
    return (
        screen(scenarios, thresholds, by=["is_tidied"])
        .groupBy(*named_exprs(user_id=NORMALIZED_COLUMNS["user_id"]), "rule")
        .agg(
            *named_exprs(
                n_as_spelled="count_if(NOT is_tidied)", n_tidied="count_if(is_tidied)"
            )
        )
        .where("n_as_spelled != n_tidied")
    )
