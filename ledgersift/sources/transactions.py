"""Conform DataFrames, CSV files and Parquet files to the transaction schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.expressions import named_exprs, quote_literal
from ledgersift.operators.lineage import materialize
from ledgersift.operators.ranking import sort_with_salt
from ledgersift.sources.csv_files import read_csv, read_csv_text, write_csv
from ledgersift.sources.tables import (
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    TRANSACTION_TYPES,
)

# Maps canonical column names to their aliases in source files.
SOURCE_COLUMN_NAMES = {"user_name": "name", "ts": "timestamp"}
# Optional because no rule depends on them.
OPTIONAL_COLUMNS = {"user_name", "asset"}
# Matches a time followed by a UTC offset or time zone name.
ZONED_TIMESTAMP_PATTERN = r":[\d.]+\s*[-+A-Za-z]"


def conform(df: DataFrame) -> DataFrame:
    """Select and cast the transaction columns; invalid values such as NaN become null.

    Timestamps with a time zone are converted to UTC; those without one are assumed to be UTC.
    Raises ``ValueError`` if a required column is missing.
    """
    source_types = dict(df.dtypes)
    column_exprs, missing_columns = {}, []
    for name, dtype in TRANSACTION_TYPES.items():
        source_col = name if name in source_types else SOURCE_COLUMN_NAMES.get(name)
        if source_col not in source_types:
            if name not in OPTIONAL_COLUMNS:
                missing_columns.append(name)
            column_exprs[name] = f"CAST(NULL AS {dtype})"
        elif source_types[source_col] == "timestamp":
            column_exprs[name] = _to_utc_ntz_sql(f"`{source_col}`")
        elif source_types[source_col] == "string" and dtype == "timestamp_ntz":
            zoned_expr = _to_utc_ntz_sql(f"try_cast(`{source_col}` AS TIMESTAMP_LTZ)")
            naive_expr = f"try_cast(`{source_col}` AS {dtype})"
            column_exprs[name] = (
                f"IF(`{source_col}` RLIKE {quote_literal(ZONED_TIMESTAMP_PATTERN)}, {zoned_expr}, {naive_expr})"
            )
        else:
            column_exprs[name] = f"try_cast(`{source_col}` AS {dtype})"
    if missing_columns:
        raise ValueError(f"transactions lack the columns: {', '.join(missing_columns)}")
    return df.select(*named_exprs(**column_exprs))


def infer_file_format(path: str) -> str:
    """Return ``"csv"`` if the path has a CSV extension, otherwise ``"parquet"``."""
    return (
        "csv" if path.rstrip("/").lower().endswith((".csv", ".csv.gz")) else "parquet"
    )


def read_transactions(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read ``"csv"`` or ``"parquet"`` transactions; the format defaults to the file extension.

    CSV input is eagerly parsed and validated in full, once. See ``read_csv_text`` for
    ``multiline``.
    """
    file_format = file_format or infer_file_format(path)
    if file_format == "csv":
        return materialize(conform(read_csv_text(spark, path, multiline)))
    if file_format == "parquet":
        return conform(spark.read.parquet(path))
    raise ValueError(f"unknown file format {file_format!r}; use 'csv' or 'parquet'")


def export_transactions(transactions: DataFrame, path: str) -> DataFrame:
    """Write all transactions as CSV sorted by timestamp, nulls last, and read them back."""
    export_df = transactions.select(*TRANSACTION_COLUMNS)
    write_csv(sort_with_salt(export_df, F.asc_nulls_last("ts"), "tx_id"), path)
    return read_csv(transactions.sparkSession, path, TRANSACTION_SCHEMA)


def _to_utc_ntz_sql(ts_expr: str) -> str:
    """Build SQL converting to UTC ``TIMESTAMP_NTZ``; a cast would use the session time zone."""
    return f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros({ts_expr})"
