"""Schemas of the transaction monitoring tables, with Parquet read and write helpers."""

from pyspark.sql import DataFrame, SparkSession

TRANSACTION_TYPES = {
    "tx_id": "bigint",
    "user_id": "string",
    "user_name": "string",
    "direction": "string",
    "asset": "string",
    "amount_usd": "decimal(18,2)",
    "to_address": "string",
    "ts": "timestamp_ntz",
}
TRANSACTION_COLUMNS = list(TRANSACTION_TYPES)
TRANSACTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSACTION_TYPES.items()
)

TABLE_SCHEMAS = {
    "transfers": f"{TRANSACTION_SCHEMA}, booked_at timestamp_ntz",
    "transfer_lines": """
        line_id bigint, file_name string, received_at timestamp_ntz, raw_line string""",
    "transfer_fixes": f"""
        fix_id bigint, fix_kind string, fixed_at timestamp_ntz, {TRANSACTION_SCHEMA}""",
    "accounts": "user_id string, segment string, set_name string, deposit_address string",
    "chain_hops": """
        hop_id bigint, from_address string, to_address string, asset string,
        amount_usd decimal(18,2), ts timestamp_ntz""",
    "outside_flags": """
        user_id string, rule_code string, severity string, detail string, evidence string""",
    "case_reviews": "review_id bigint, user_id string, closed_at timestamp_ntz, suspicious boolean",
    "threshold_sets": """
        set_name string, large_amount decimal(18,2), band_low decimal(18,2),
        band_high decimal(18,2), band_min_count int, daily_withdrawal_limit int,
        velocity_amount decimal(18,2), velocity_hours int, shared_min_users int,
        forward_hours int, forward_min_deposit decimal(18,2), forward_ratio_low double,
        forward_ratio_high double""",
    "watched_addresses": """
        entry_id bigint, address string, category string, listed_at timestamp_ntz,
        delisted_at timestamp_ntz""",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger of deposits and withdrawals."""
    return read_table(spark, data_dir, "transfers")


def read_external_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read alerts raised by external systems and staff, using the internal alert schema."""
    return read_table(spark, data_dir, "outside_flags").withColumnRenamed(
        "rule_code", "rule"
    )


def write_table(df: DataFrame, path: str, *partition_by: str, **options: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, overwriting all existing partitions.

    A ``_SUCCESS`` marker is always written, even on clusters that disable it by default.
    """
    (
        df.write.options(partitionOverwriteMode="static", **options)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, mode="overwrite", partitionBy=list(partition_by))
    )


def write_and_read_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` with ``write_table`` and read it back."""
    write_table(df, path, *partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
