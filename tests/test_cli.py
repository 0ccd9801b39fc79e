"""Tests for the CLI and for behaviour shared by all jobs."""

import re
from pathlib import Path

import pytest

from ledgersift.cli import jobs, main
from ledgersift.plans.incremental import IncrementalScreener
from ledgersift.rules.sql import RISK_SCORES
from ledgersift.sources import transactions
from ledgersift.sources.deliveries import HEADER
from ledgersift.sources.tables import read_transfers
from tests.helpers import assert_matches_sql, row_multiset, read_csv_rows, settings

# Expected row counts for jobs that always report a fixed set of metrics.
FIXED_ROW_COUNTS = {
    "kpis": 1,
    "input_quality_report": 10,
    "rule_overlap": 15,
    "rule_backtest": 6,
}
# Output schema of each job: the ordered column names and types that downstream consumers rely on.
RESULT_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.mark.usefixtures("spark")
def test_screens_generated_ledger_with_custom_thresholds(tmp_path, capsys):
    main(["generate", str(tmp_path), "--users", "60"])
    main(
        [
            "screen",
            f"{tmp_path}/transactions.csv",
            f"{tmp_path}/run",
            "--large-amount",
            "7500.00",
        ]
    )
    assert "transactions of 60 users" in capsys.readouterr().out
    assert any(
        row["detail"].endswith(">= $7,500")
        for row in read_csv_rows(tmp_path / "run/flags")
    )


@pytest.mark.parametrize(
    ("flags", "is_split"), [([], False), (["--single-line"], True)]
)
def test_single_line_flag_splits_csv_into_partitions(
    spark, tmp_path, monkeypatch, flags, is_split
):
    lines = [HEADER, *(f"{n},U,,deposit,,1,,2026-03-02 00:00:00" for n in range(999))]
    (tmp_path / "ledger.csv").write_text("\n".join(lines))
    parsed_dfs = []
    monkeypatch.setattr(
        transactions, "materialize", lambda df: parsed_dfs.append(df) or df
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        main(["screen", f"{tmp_path}/ledger.csv", f"{tmp_path}/run", *flags])
        assert (
            len(row_multiset(parsed_dfs[0].selectExpr("spark_partition_id() AS task")))
            > 1
        ) == is_split
    assert len(read_csv_rows(tmp_path / "run/transactions")) == 999


@pytest.mark.usefixtures("spark")
def test_weekly_writes_only_requested_partition(odd_dir, tmp_path):
    main(
        [
            "weekly",
            f"{odd_dir}/transfers.parquet",
            str(tmp_path),
            "--week",
            "2026-03-09",
        ]
    )
    assert [path.name for path in (tmp_path / "alerts").iterdir()] == [
        "week_start=2026-03-09"
    ]


def test_batch_load_and_streaming_produce_same_scores(spark, odd_dir, tmp_path):
    read_transfers(spark, odd_dir).write.parquet(f"{tmp_path}/inbox")
    main(["load", odd_dir, f"{tmp_path}/loaded", "2027-01-01"])
    main(["live", f"{tmp_path}/inbox", f"{tmp_path}/live"])
    for state_dir in ("loaded", "live"):
        assert_matches_sql(
            IncrementalScreener(spark, f"{tmp_path}/{state_dir}").scores(),
            odd_dir,
            RISK_SCORES,
        )
    with pytest.raises(ValueError, match="other thresholds"):
        main(
            ["live", f"{tmp_path}/inbox", f"{tmp_path}/live", "--velocity-hours", "48"]
        )


def test_documented_jobs_match_registered_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(jobs())


def test_lists_and_runs_job_by_name(spark, odd_dir, tmp_path, capsys):
    main(["jobs"])
    assert "input_quality_report" in capsys.readouterr().out
    main(["run", "input_quality_report", odd_dir, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10
    assert (tmp_path / "files/failing_rows").exists()


@pytest.mark.parametrize("name", jobs())
def test_job_handles_empty_tables_and_preserves_schema(spark, empty_dir, name):
    result_df = jobs()[name](spark, empty_dir)
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)
    if name in RESULT_COLUMNS:
        assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_COLUMNS[name]


def test_expected_schemas_refer_to_registered_jobs():
    assert set(RESULT_COLUMNS) <= set(jobs())
