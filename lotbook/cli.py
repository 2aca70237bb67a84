"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from lotbook.jobs import JOBS
from lotbook.plans.batch import STAGES, DailyBatch
from lotbook.session import build_session
from lotbook.settings import DEFAULTS, Settings


def _parse_header_mapping(given: str) -> tuple[str, str]:
    header, column = given.rsplit("=", 1)
    return header, column


def _add_settings_arguments(
    parser: argparse.ArgumentParser, *, keeps_tables: bool
) -> None:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "--output-dir", required=keeps_tables, help="shared folder for the tables kept"
    )
    parser.add_argument(
        "--warehouse-dir",
        help="where the batch loads the three tables and jobs read them",
    )
    parser.add_argument(
        "--account", default=DEFAULTS.account, help="account of single-account reports"
    )
    parser.add_argument(
        "--benchmark", default=DEFAULTS.benchmark, help="symbol to compare with"
    )
    parser.add_argument(
        "--benchmark-start",
        default=DEFAULTS.benchmark_start,
        help="its first day",
        **date_kwargs,
    )
    parser.add_argument(
        "--feed-end", help="collect only bars before this day", **date_kwargs
    )
    parser.add_argument(
        "--valuation-date", default=date.today(), help="default: today", **date_kwargs
    )
    parser.add_argument(
        "--database", default=DEFAULTS.database, help="database of tables and views"
    )
    parser.add_argument(
        "--trigger-interval", help="keep a stream running, such as every '1 minute'"
    )
    parser.add_argument(
        "--live-views",
        action="store_true",
        help="age views to the day on which they are read",
    )
    header_kwargs = {
        "dest": "headers",
        "type": _parse_header_mapping,
        "action": "append",
        "default": [],
        "metavar": "HEADER=COLUMN",
    }
    parser.add_argument(
        "--header",
        help="bind a header of exported tabs to a column; may be repeated",
        **header_kwargs,
    )
    parser.add_argument(
        "--number-rows",
        action="store_true",
        help="number the rows of exports without sheet_row",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULTS.buckets,
        help="partitions of tables that take merges",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotbook", description="Tax-lot accounting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    batch_parser = subparsers.add_parser("batch", help="run the daily batch")
    _add_settings_arguments(batch_parser, keeps_tables=True)
    batch_parser.add_argument(
        "--first", choices=STAGES, default=STAGES[0], help="stage to start or resume at"
    )
    batch_parser.add_argument(
        "--last", choices=STAGES, default=STAGES[-1], help="stage to stop after"
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    _add_settings_arguments(run_parser, keeps_tables=False)
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder, not the screen",
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a nonzero exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lotbook").setLevel(logging.INFO)
    settings = Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
    spark = build_session()
    if args.command == "batch":
        DailyBatch(spark, args.data_dir, settings).run(args.first, args.last)
        return
    result_df = JOBS[args.job](spark, args.data_dir, settings)
    if args.save:
        result_df.write.save(args.save, format=args.format, header=True)
    else:
        result_df.show(truncate=False)
