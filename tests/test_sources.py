"""Tests for reading, validating, exporting, storing and generating transactions."""

import datetime
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from ledgersift import conform, read_transactions, screen
from ledgersift.reports.quality import ADDRESS_PATTERN
from ledgersift.rules.catalog import RULE_CODES
from ledgersift.sources import queries, sql, stored
from ledgersift.sources.deliveries import HEADER, validate_lines, load_delivery
from ledgersift.sources.stored import StoredTable
from ledgersift.sources.synthetic import generate_users, generate_transactions
from ledgersift.sources.tables import TRANSACTION_TYPES, read_table, read_transfers
from ledgersift.sources.transactions import export_transactions
from tests.helpers import (
    assert_matches_sql,
    at,
    row_multiset,
    read_csv_rows,
    deposit,
    make_df,
    job_name,
    ledger,
    settings,
)


def run_line_checks(spark, lines):
    rows = [(n, "desk.csv", at(0), line) for n, line in enumerate(lines)]
    return (
        validate_lines(make_df(spark, rows, "transfer_lines"))
        .orderBy("line_id")
        .collect()
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.load_transactions, sql.LOAD_TRANSACTIONS),
        (queries.export_transactions_csv, sql.EXPORT_TRANSACTIONS_CSV),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_validate_lines_assigns_status_and_reason(spark):
    # Synthetic input lines, most of them intentionally malformed.
    expected_by_line = {
        None: ("skipped", None),
        "": ("skipped", None),
        HEADER: ("skipped", None),
        "1,,,,,,,": ("accepted", None),
        '"007",U,"a,""b""\n\\",,,,,""': ("accepted", None),
        " ": ("rejected", "expected 8 fields, found 1"),
        "1,,,,,,,,": ("rejected", "expected 8 fields, found 9"),
        '1,U,a"b,,,,,': ("rejected", "misplaced or unclosed quote"),
        '1,U,"a"b,,,,,': ("rejected", "misplaced or unclosed quote"),
        '1,,,,,,,,"': ("rejected", "misplaced or unclosed quote"),
        ",,,,,,,": ("rejected", "tx_id is not 1 to 18 digits"),
        "1\n,,,,,,,": ("rejected", "tx_id is not 1 to 18 digits"),
        "٣,,,,,,,": ("rejected", "tx_id is not 1 to 18 digits"),
        f"{'1' * 19},,,,,,,": ("rejected", "tx_id is not 1 to 18 digits"),
    }
    rows = run_line_checks(spark, expected_by_line)
    assert [(row.status, row.reason) for row in rows] == list(expected_by_line.values())
    assert (rows[4].tx_id, rows[4].user_name, rows[4].ts) == (7, 'a,"b"\n\\', None)


def test_amounts_and_timestamps_are_parsed_strictly(spark):
    valid_amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999": "1.00",
        "9" * 15 + ".999": "1e15",
    }
    invalid_amounts = ["NaN", "inf", "$1", "1e3", "+1", "1.", ".5", " 1", "9" * 16]
    rows = run_line_checks(
        spark, [f"1,,,,,{text},," for text in [*valid_amounts, *invalid_amounts]]
    )
    expected_amounts = [
        *map(Decimal, valid_amounts.values()),
        *[None] * len(invalid_amounts),
    ]
    assert [row.amount_usd for row in rows] == expected_amounts

    valid_timestamps = {
        "2026-03-08 02:30:00": at(146.5),
        "2026-03-02 00:00:00.5": at(seconds=0.5),
    }
    invalid_timestamps = [
        "2026-02-29 00:00:00",
        "2026-03-02 23:59:60",
        "2026-03-02T00:00:00",
        "2026-03-02",
    ]
    rows = run_line_checks(
        spark, [f"1,,,,,,,{text}" for text in [*valid_timestamps, *invalid_timestamps]]
    )
    assert [row.ts for row in rows] == [
        *valid_timestamps.values(),
        *[None] * len(invalid_timestamps),
    ]


def test_long_line_is_parsed_without_truncation(spark):
    (row,) = run_line_checks(spark, ['1,U,"' + 'x""' * 200_000 + '",,,,,'])
    assert row.user_name == 'x"' * 200_000


def test_delivery_counts_reconcile_with_input_lines(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "transfer_lines")
    delivery = load_delivery(lines, f"{tmp_path}/lines")
    assert sum(delivery.counts.values()) == lines.count()
    assert delivery.accepted.count() == delivery.counts["accepted"]
    quarantined = row_multiset(
        delivery.rejected.where("reason IS NOT NULL"), *lines.columns
    )
    assert quarantined.total() == delivery.counts["rejected"] > 0
    assert quarantined < row_multiset(lines)


def test_export_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(2)
    tokens = [*'",\\\n\r\t #\0', "\N{BYTE ORDER MARK}", "null", "é", "\U0001d4b0"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(600)]
    timestamps = [
        at(0, microseconds=1),
        datetime.datetime.min,
        datetime.datetime.max,
        None,
    ]
    rows = [
        deposit(text, "-0.01", rng.choice(timestamps), user_name=text * 9)
        for text in texts
    ]
    transfers = ledger(spark, rows).drop("booked_at")
    exported = export_transactions(transfers, f"{tmp_path}/export")
    assert (
        exported.exceptAll(transfers).union(transfers.exceptAll(exported)).count() == 0
    )


def test_export_is_sorted_by_timestamp_and_overwrites_previous_output(
    spark, odd_dir, tmp_path
):
    transfers = read_transfers(spark, odd_dir)
    for df in (transfers.union(transfers), transfers):
        export_transactions(df, f"{tmp_path}/export")
    sort_keys = [
        (not row["ts"], row["ts"], int(row["tx_id"]))
        for row in read_csv_rows(tmp_path / "export")
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == transfers.count()


def test_conform_casts_input_to_transaction_schema(spark):
    raw_df = spark.sql(
        """SELECT 1 AS tx_id, 7 AS user_id, 'deposit' AS direction, double('nan') AS amount_usd,
           NULL AS to_address, TIMESTAMP '2026-03-02 10:00:00Z' AS timestamp, 'N' AS name"""
    )
    assert conform(raw_df).dtypes == list(TRANSACTION_TYPES.items())
    assert row_multiset(conform(raw_df)) == {
        (1, "7", "N", "deposit", None, None, None, at(10)): 1
    }
    with pytest.raises(ValueError, match="direction, ts"):
        conform(raw_df.drop("direction", "timestamp"))
    with pytest.raises(ValueError, match="unknown file format"):
        read_transactions(spark, "ledger.xml", "xml")


def test_timestamps_with_time_zone_are_converted_to_utc(spark, tmp_path):
    timestamps = {
        "2026-03-01T21:30:00-05:00": at(2.5),
        "2026-03-02 03:00:00.5Z": at(3, seconds=0.5),
        "2026-03-02 05:00:00 Europe/Paris": at(4),
        "2026-03-08 02:30:00": at(146.5),
        "2026-03-02": at(0),
    }
    lines = [
        HEADER,
        *(f"{n},U,,deposit,,1,,{text}" for n, text in enumerate(timestamps)),
    ]
    (tmp_path / "zones.csv").write_text("\n".join(lines))
    result = read_transactions(spark, f"{tmp_path}/zones.csv")
    assert row_multiset(result, "tx_id", "ts") == Counter(
        enumerate(timestamps.values())
    )


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "line", ["1,U,,withdrawal,,150,000.00,X,2026-03-02", "1,U,,deposit"]
)
def test_line_with_wrong_field_count_is_rejected(spark, tmp_path, line, multiline):
    (tmp_path / "ragged.csv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_transactions(spark, f"{tmp_path}/ragged.csv", multiline=multiline)


def test_stored_table_preserves_upserts_and_deletes_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "RUN_LENGTH", 2)
    schema = "key int, value int"
    table = StoredTable(spark, str(tmp_path), schema, ["key"])
    rng, snapshots = random.Random(3), [{}]
    for version in range(10):
        keys = rng.sample([None, *range(6)], 4)
        upserts = {key: version for key in keys[:2]}
        deletes_df = make_df(spark, [(key, None) for key in keys[1:]], schema)
        assert (
            table.upsert(make_df(spark, upserts.items(), schema), replacing=deletes_df)
            == version
        )
        snapshots.append(
            {key: v for key, v in snapshots[-1].items() if key not in keys} | upserts
        )
        assert row_multiset(table.read()) == Counter(snapshots[-1].items())
    assert row_multiset(table.read(before=5)) == Counter(snapshots[5].items())


def test_append_only_table_compacts_commits_into_few_directories(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "id bigint, parity int", partition_by=["parity"]
    )
    for version in range(100):
        table.commit(
            version, spark.sql(f"SELECT {version} AS id, {version % 2} AS parity")
        )
    assert row_multiset(table.read()) == Counter((n, n % 2) for n in range(100))
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 6 + 4
    assert (table.latest_version(), table.read(before=40).count()) == (99, 40)


def test_small_lookup_scans_only_matching_parquet_pages(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint, note string", ["id"])
    table.commit(
        0, spark.range(500_000, numPartitions=2).selectExpr("id", "string(id) AS note")
    )
    table.commit(
        1, spark.sql("SELECT 7 AS id, 'new' AS note"), replacing=spark.range(8, 9)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = table.lookup(spark.range(6, 9).selectExpr("int(id) AS id"))
        assert sorted(result.collect()) == [(6, "6"), (7, "new")]
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 20_000


def test_stored_table_ignores_failed_commit_and_retries_idempotently(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.commit(0, spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.commit(
            1,
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) AS id"),
        )
    assert (table.latest_version(), table.read().count()) == (0, 2)
    for _ in range(2):
        table.commit(1, spark.range(9))
    assert table.read().count() == 11
    with pytest.raises(ValueError, match="already past"):
        table.commit(0, spark.range(2))


def test_synthetic_ledger_has_expected_schema_and_distribution(spark):
    rows = generate_transactions(generate_users(spark, 4000))
    assert rows.dtypes == list(TRANSACTION_TYPES.items())
    pandas_df = rows.toArrow().to_pandas()
    tx_counts = pandas_df.groupby("user_id").size()
    withdrawals = pandas_df[pandas_df.direction == "withdrawal"]
    assert pandas_df.tx_id.is_unique and (
        tx_counts.min(),
        tx_counts.max(),
        len(tx_counts),
    ) == (1, 44, 4000)
    assert (tx_counts <= 7).mean() == pytest.approx(0.82, abs=0.02)
    assert len(withdrawals) / len(pandas_df) == pytest.approx(0.7, abs=0.02)
    assert pandas_df.amount_usd.astype(float).between(20, 4_000_000).all()
    assert pandas_df.ts.dt.date.nunique() == 14 and pandas_df.to_address.count() == len(
        withdrawals
    )
    assert (withdrawals.groupby("to_address").user_id.nunique() > 1).sum() == 3
    assert rows.where(~rows.to_address.rlike(ADDRESS_PATTERN)).isEmpty()
    assert {rule for (rule,) in row_multiset(screen(rows), "rule")} == set(RULE_CODES)


def test_synthetic_ledger_is_deterministic_given_users_and_seed(spark, sample_dir):
    users = read_table(spark, sample_dir, "accounts")
    baseline = row_multiset(generate_transactions(users.repartition(7)))
    assert (
        baseline
        == row_multiset(generate_transactions(users))
        != row_multiset(generate_transactions(users, seed=1))
    )
