"""Command-line interface to profile CSV files, run the full study on them, or run one job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from cohortstats.heart import HEART
from cohortstats.plans.catalog import jobs
from cohortstats.plans.dashboard.export import profile_csv, run_study
from cohortstats.session import build_session
from cohortstats.sources.report_folder import summarize_report
from cohortstats.sources.workspace import releasing, store

# Profiles have only a few rows per column, so they are safe to show in full.
_ALL_ROWS = 2**30


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortstats", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if the environment does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="list the jobs")

    profile_parser = subparsers.add_parser(
        "profile", help="show the schema, profile and top values of CSV files"
    )
    study_parser = subparsers.add_parser(
        "study", help="load, profile, clean, analyse and export CSV files"
    )
    for subparser in (profile_parser, study_parser):
        subparser.add_argument(
            "source", help="a headed CSV file or a folder of them, as a path or URI"
        )
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks inside quoted fields",
        )
    study_parser.add_argument("output", help="the folder for the dashboard tables")

    run_parser = subparsers.add_parser(
        "run", help="run one job and show its first rows"
    )
    run_parser.add_argument("job", choices=jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    run_parser.add_argument(
        "--output", help="where a job that writes should put its tables and models"
    )
    run_parser.add_argument(
        "--save", help="also store the job's result here, as Parquet"
    )
    return parser


@releasing
def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "profile":
        tables = profile_csv(
            build_session(args.master), args.source, HEART.categories, args.multi_line
        )
        for table_df in tables.values():
            table_df.show(_ALL_ROWS, truncate=False)
    elif args.command == "study":
        spark = build_session(args.master)
        run_study(
            spark, args.source, args.output, HEART, args.multi_line
        ).fill_means.show()
        summarize_report(spark, args.output).select("table_name", "row_count").show(
            truncate=False
        )
    else:
        job = jobs()[args.job]
        if args.output and "output" not in inspect.signature(job).parameters:
            parser.error(
                f"{args.job} writes nothing itself; use --save to store its result"
            )
        spark = build_session(args.master)
        result_df = job(
            spark, args.data_dir, **({"output": args.output} if args.output else {})
        )
        (store(result_df, args.save) if args.save else result_df).show(50)
