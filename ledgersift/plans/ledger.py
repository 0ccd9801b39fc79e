"""The stored ledger that screening reads, updated from deliveries and corrections."""

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.operators.lineage import materialize
from ledgersift.operators.ranking import top_n_per_group
from ledgersift.session import run_concurrently
from ledgersift.sources.deliveries import get_latest_versions
from ledgersift.sources.stored import StoredTable
from ledgersift.sources.tables import (
    TABLE_SCHEMAS,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
)

# A delivered transaction must match the ledger on these columns. The holder's name is excluded
# because its spelling may vary.
COMPARED_COLUMNS = ["user_id", "direction", "asset", "amount_usd", "to_address", "ts"]
IS_APPLICABLE = "fix_kind IS NOT NULL AND fix_kind IN ('amend', 'cancel')"

_COMPARED_TYPE = ", ".join(
    f"{name}: {TRANSACTION_TYPES[name]}" for name in COMPARED_COLUMNS
)
CONFLICT_SCHEMA = f"""tx_id bigint, line_id bigint, differing string,
    booked struct<{_COMPARED_TYPE}>, delivered struct<{_COMPARED_TYPE}>"""


class Ledger:
    """Stores one row per transaction in ``rows``; ``fix_id`` identifies its latest amendment.

    Every operation is idempotent, so an interrupted one can be resumed by rerunning it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        fix_schema = TABLE_SCHEMAS["transfer_fixes"]
        row_schema = f"{TRANSACTION_SCHEMA}, fix_id bigint"
        self.rows = StoredTable(spark, f"{path}/transactions", row_schema, ["tx_id"])
        self.conflicts = StoredTable(
            spark, f"{path}/conflicts", CONFLICT_SCHEMA, ["line_id"]
        )
        self.unusable_fixes = StoredTable(
            spark, f"{path}/unusable_fixes", fix_schema, ["fix_id"]
        )
        self._winning_fixes = StoredTable(
            spark, f"{path}/winning_fixes", fix_schema, ["tx_id"]
        )

    def start_from(self, transfers: DataFrame) -> None:
        """Initialize the ledger with deduplicated transfers. Does nothing if it already exists."""
        if self.rows.latest_version() < 0:
            deduplicated = transfers.select(*TRANSACTION_COLUMNS).distinct()
            self.rows.upsert(deduplicated.selectExpr("*", "NULL AS fix_id"))

    def merge_delivery(self, accepted: DataFrame) -> DataFrame:
        """Insert new transactions from a delivery, without updating existing ones.

        Returns each transaction's ``status``: ``added``, ``same`` or ``conflict``. Conflicts are
        also written to ``conflicts``, with both versions.
        """
        delivered = get_latest_versions(accepted).selectExpr(
            "*", f"{_compared_columns_sql()} AS delivered"
        )
        booked = self.rows.lookup(accepted.select("tx_id")).selectExpr(
            "tx_id", f"{_compared_columns_sql()} AS booked"
        )
        diff_exprs = ", ".join(
            f"IF(booked.{name} <=> delivered.{name}, NULL, '{name}')"
            for name in COMPARED_COLUMNS
        )
        compared = materialize(
            delivered.join(booked, "tx_id", "left").select(
                "*",
                *named_exprs(
                    status="""CASE WHEN booked IS NULL THEN 'added'
                        WHEN booked = delivered THEN 'same' ELSE 'conflict' END""",
                    differing=f"IF(booked != delivered, concat_ws(',', {diff_exprs}), NULL)",
                    fix_id="CAST(NULL AS BIGINT)",
                ),
            )
        )
        run_concurrently(
            compared.sparkSession,
            lambda: self.rows.upsert(compared.where("status = 'added'")),
            lambda: self.conflicts.upsert(compared.where("status = 'conflict'")),
        )
        return compared.select("tx_id", "line_id", "status", "differing")

    def apply_fixes(self, fixes: DataFrame) -> None:
        """Upsert amendments and delete cancellations; write other fixes to ``unusable_fixes``.

        The latest fix per transaction is applied, with ties broken by the highest ``fix_id``.
        Applied fixes are stored, so an older fix arriving in a later batch cannot overwrite them.
        """

        def apply_latest_fixes() -> None:
            applicable = fixes.where(IS_APPLICABLE)
            candidates = self._winning_fixes.lookup(
                applicable.select("tx_id")
            ).unionByName(applicable)
            latest = top_n_per_group(
                candidates, ["tx_id"], "fixed_at DESC, fix_id DESC", 1
            )
            stored_fixes = self._winning_fixes.written(
                self._winning_fixes.upsert(latest)
            )
            self.rows.upsert(
                stored_fixes.where("fix_kind = 'amend'"),
                replacing=stored_fixes.where("fix_kind = 'cancel'"),
            )

        run_concurrently(
            fixes.sparkSession,
            apply_latest_fixes,
            lambda: self.unusable_fixes.upsert(
                fixes.where(f"NOT ({IS_APPLICABLE})").distinct()
            ),
        )


def _compared_columns_sql() -> str:
    """Build a struct of the compared columns, treating empty strings as null.

    CSV cannot distinguish the two, so the comparison must not either.
    """
    fields = [
        f"nullif({name}, '') AS {name}" if TRANSACTION_TYPES[name] == "string" else name
        for name in COMPARED_COLUMNS
    ]
    return f"struct({', '.join(fields)})"
