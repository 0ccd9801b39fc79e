"""Test helpers for building small DataFrames and comparing results."""

import csv
import datetime
import uuid
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.operators.lineage import IterationCheckpointer
from ledgersift.sources.stored import StoredTable
from ledgersift.sources.tables import TABLE_SCHEMAS, table_path

MONDAY = datetime.datetime(2026, 3, 2)


def at(hours=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from ``MONDAY``."""
    return MONDAY + datetime.timedelta(hours=hours, **timedelta_kwargs)


def withdrawal(user_id, amount, ts, to_address=None, **overrides):
    amount_usd = None if amount is None else Decimal(str(amount))
    row = {
        "user_id": user_id,
        "amount_usd": amount_usd,
        "ts": ts,
        "to_address": to_address,
    }
    return {"direction": "withdrawal", **row, **overrides}


def deposit(user_id, amount, ts, **overrides):
    return withdrawal(user_id, amount, ts, direction="deposit", **overrides)


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples. Missing dict keys become nulls."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    rows = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def ledger(spark, rows, first_id=1):
    """Create a transfers DataFrame, assigning sequential ids to rows without a ``tx_id``."""
    rows_with_ids = [
        {"tx_id": n, "booked_at": MONDAY} | row for n, row in enumerate(rows, first_id)
    ]
    return make_df(spark, rows_with_ids, "transfers")


def row_multiset(df, *columns):
    """Collect a DataFrame's rows into a Counter of tuples for order-insensitive comparison."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def read_csv_rows(directory):
    """Read all CSV files in a directory in file name order, without Spark."""
    rows = []
    for part_path in sorted(directory.glob("*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def run_duckdb_query(data_dir, sql):
    """Run DuckDB SQL over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` matches the DuckDB query and return the row count.

    Row order is ignored, and doubles are compared with a relative tolerance.
    """
    expected = run_duckdb_query(data_dir, sql)
    assert sorted(result.columns) == sorted(expected.column_names)
    double_columns = [name for name, dtype in result.dtypes if dtype == "double"]
    exact_columns = [name for name in result.columns if name not in double_columns]

    def normalize(table):
        rows = sorted(
            table.to_pylist(),
            key=lambda row: repr([row[name] for name in exact_columns]),
        )
        doubles = [row[name] for row in rows for name in double_columns]
        return (
            [[row[name] for name in exact_columns] for row in rows],
            {index: value for index, value in enumerate(doubles) if value is not None},
        )

    actual = result.toArrow()
    actual_rows, actual_doubles = normalize(actual)
    expected_rows, expected_doubles = normalize(
        expected.select(result.columns).cast(actual.schema)
    )
    assert actual_rows == expected_rows
    assert actual_doubles == pytest.approx(expected_doubles, rel=1e-9)
    return len(actual_rows)


def job_name(value):
    """Return the job's function name as the id of a parametrized test case."""
    return getattr(value, "__name__", "sql")


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def kept_sizes():
    """Record the row count of every DataFrame checkpointed inside the block."""
    row_counts = []

    def with_row_count(checkpoint):
        def checkpoint_and_count(*args):
            checkpointed = checkpoint(*args)
            row_counts.append(checkpointed.count())
            return checkpointed

        return checkpoint_and_count

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            IterationCheckpointer,
            "__call__",
            with_row_count(IterationCheckpointer.__call__),
        )
        patch.setattr(DataFrame, "checkpoint", with_row_count(DataFrame.checkpoint))
        yield row_counts


@contextmanager
def shuffled_bytes(spark):
    """Record the shuffle write bytes of each stage in the block. The list is populated on exit."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    stage_bytes = []
    context.addJobTag(tag)
    try:
        yield stage_bytes
    finally:
        context.removeJobTag(tag)
    scala_context = context._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        scala_context.statusTracker().getJobIdsForTag(tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_bytes.append(
            scala_context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        )


@contextmanager
def stopped_before(table, version):
    """Inject a failure just before ``table`` commits ``version``, and expect the block to raise."""
    original_commit = StoredTable.commit

    def commit_or_fail(self, commit_version, *changes, **options):
        if self.path.endswith(f"/{table}") and commit_version == version:
            raise RuntimeError("stopped by the test")
        original_commit(self, commit_version, *changes, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "commit", commit_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
