"""Screens a ledger once, weekly, load by load or live, or runs any job on a folder of tables."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.incremental import IncrementalLoader
from ledgersift.plans.screening_run import run_screening
from ledgersift.plans.weekly import WeeklyScreeningJob
from ledgersift.rules.thresholds import LIMIT_NAMES, Thresholds
from ledgersift.session import get_spark_session
from ledgersift.sources.synthetic import generate_users, generate_transactions
from ledgersift.sources.tables import write_and_read_table, read_transfers
from ledgersift.sources.transactions import export_transactions, read_transactions
from ledgersift.streaming.feeds import read_feed
from ledgersift.streaming.scores import RiskScores

JOB_PACKAGES = (
    "rules",
    "sources",
    "plans",
    "reports",
    "tuning",
    "typologies",
    "streaming",
    "graph",
    "learning",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"ledgersift.{package}.queries") for package in JOB_PACKAGES
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    options.run(options)


def _screen(options: argparse.Namespace) -> None:
    read_options = {"file_format": options.format, "multiline": options.multiline}
    thresholds = _thresholds(options)
    _, summary = run_screening(
        _spark(), options.input, options.output, thresholds, **read_options
    )
    print(summary)


def _weekly(options: argparse.Namespace) -> None:
    job = WeeklyScreeningJob(_spark(), options.output, _thresholds(options))
    transactions = read_transactions(
        job.spark, options.input, options.format, options.multiline
    )
    if options.week is None:
        job.run_all(transactions)
    else:
        job.rerun(transactions, options.week)


def _load(options: argparse.Namespace) -> None:
    loader = IncrementalLoader(_spark(), options.output, _thresholds(options))
    loader.load_until(read_transfers(_spark(), options.data_dir), options.until)


def _live(options: argparse.Namespace) -> None:
    job = RiskScores(_spark(), options.output, _thresholds(options))
    stream = read_feed(job.spark, options.inbox, "transfers", options.files_per_batch)
    if options.every is None:
        job.catch_up(stream)
    else:
        job.start(stream, processingTime=options.every).awaitTermination()


def _generate(options: argparse.Namespace) -> None:
    users = generate_users(_spark(), options.users)
    transactions = generate_transactions(users, options.days, seed=options.seed)
    export_transactions(transactions, f"{options.output}/transactions.csv")


def _run_job(options: argparse.Namespace) -> None:
    job = jobs()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    kwargs = {"output_dir": f"{options.output}/files"} if accepts_output_dir else {}
    write_and_read_table(
        job(_spark(), options.data_dir, **kwargs), f"{options.output}/result"
    ).show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or get_spark_session("ledgersift")


def _thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(**{name: getattr(options, name) for name in LIMIT_NAMES})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    threshold_args = argparse.ArgumentParser(add_help=False)
    for field in fields(Thresholds):
        flag = f"--{field.name.replace('_', '-')}"
        arg_type = int if field.type is int else float
        threshold_args.add_argument(
            flag, type=arg_type, default=field.default, help="%(default)s"
        )

    ledger_args = argparse.ArgumentParser(add_help=False, parents=[threshold_args])
    ledger_args.add_argument(
        "input", help="CSV or Parquet transactions, as a file or a folder"
    )
    ledger_args.add_argument("output", help="the folder for the results")
    ledger_args.add_argument(
        "--format", choices=["csv", "parquet"], help="default: by the ending"
    )
    ledger_args.add_argument(
        "--single-line",
        dest="multiline",
        action="store_false",
        help="no CSV value spans lines, so many tasks can read one large file",
    )

    add_command(
        "screen", _screen, "raise alerts, score users and print a summary", ledger_args
    )

    weekly = add_command(
        "weekly",
        _weekly,
        "screen each week alone and store the weeks apart",
        ledger_args,
    )
    weekly.add_argument(
        "--week", type=datetime.date.fromisoformat, help="rerun this Monday's week"
    )

    load = add_command(
        "load",
        _load,
        "add newly booked rows to the stored alerts and scores",
        threshold_args,
    )
    load.add_argument("data_dir", help="the folder with transfers.parquet")
    load.add_argument("output", help="the folder of the stored tables")
    load.add_argument(
        "until", type=datetime.datetime.fromisoformat, help="last booking time, UTC"
    )

    live = add_command(
        "live", _live, "keep alerts and scores current as files arrive", threshold_args
    )
    live.add_argument(
        "inbox", help="the folder in which Parquet files of transfers appear"
    )
    live.add_argument(
        "output", help="the folder of the checkpoint and the stored tables"
    )
    live.add_argument(
        "--every", help="such as '5 minutes'; default: catch up once and stop"
    )
    live.add_argument("--files-per-batch", type=int)

    generate = add_command(
        "generate", _generate, "make up a ledger to try the rules on"
    )
    generate.add_argument(
        "output", help="the folder in which to write transactions.csv"
    )
    generate.add_argument("--users", type=int, default=120)
    generate.add_argument("--days", type=int, default=14)
    generate.add_argument("--seed", type=int, default=42)

    run = add_command("run", _run_job, "run one job on a folder of Parquet tables")
    run.add_argument(
        "name", choices=jobs(), metavar="name", help="see the command 'jobs'"
    )
    run.add_argument(
        "data_dir", help="the folder with transfers.parquet and the other tables"
    )
    run.add_argument(
        "output", help="the folder for the result and for the job's own files"
    )

    add_command("jobs", _list_jobs, "list the jobs and what they do")
    return parser
