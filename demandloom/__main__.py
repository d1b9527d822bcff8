"""Run the jobs from the command line or under ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from demandloom.catalog import find_jobs
from demandloom.functions.parsing import DATE_FORMATS, ISO_FORMAT
from demandloom.plans.preparation.cleaning import get_cleaned_table
from demandloom.plans.preparation.end_to_end import prepare
from demandloom.session import build_session
from demandloom.sources.store import StoredTable
from demandloom.spec import INFERRED_LAYOUT, CleaningRules


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="demandloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    prepare_parser = subparsers.add_parser(
        "prepare", help="clean, audit and featurize raw CSV files"
    )
    prepare_parser.add_argument("raw_folder")
    prepare_parser.add_argument("output")
    date_formats = ", ".join(
        [f"{ISO_FORMAT} (the default)", *DATE_FORMATS, INFERRED_LAYOUT]
    )
    prepare_parser.add_argument(
        "--date-layout",
        action="append",
        help=f"{date_formats}, or a Spark pattern such as MM-dd-yyyy; may be repeated",
    )
    prepare_parser.add_argument(
        "--column-type",
        action="append",
        nargs=2,
        metavar=("NAME", "TYPE"),
        help="the SQL type of a further column; may be repeated",
    )
    prepare_parser.set_defaults(command=_prepare_data)

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="the folder for the job's tables and its result"
    )
    run_parser.set_defaults(command=_run_job)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("demandloom").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in find_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _prepare_data(options: argparse.Namespace) -> None:
    spark = build_session()
    formats = options.date_layout or [ISO_FORMAT]
    rules = CleaningRules(
        formats if len(formats) > 1 else formats[0],
        column_types=dict(options.column_type or []),
    )
    prepare(spark, options.raw_folder, options.output, rules)
    findings = StoredTable(spark, f"{options.output}/audit").read()
    findings.orderBy("region", "service_type", "column_name", "metric").show(50)
    cleaned_table = get_cleaned_table(spark, options.output)
    print(f"Cleaned CSV files: {cleaned_table.folders()[0]}")
    for folder in cleaned_table.obsolete_folders():
        print(f"Obsolete, safe to delete: {folder}")


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session()
    job = find_jobs()[options.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(spark, options.data_dir, *([options.output] if accepts_output else []))
    if options.output:
        result = StoredTable(spark, f"{options.output}/result").replace(result)
    result.show()


if __name__ == "__main__":
    main()
