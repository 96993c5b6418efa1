"""Command-line interface with one subcommand per job, built from the job's signature."""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from decimal import Decimal
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from weekbook.jobs import JOBS, Job
from weekbook.rules import Rules, load_rules
from weekbook.session import build_session
from weekbook.sinks.tables import StoredTable, save_csv, save_table


def show_table(spark: SparkSession, path: str) -> DataFrame:
    """Return the current rows of a table saved by a job."""
    return StoredTable(spark, path).read()


def compact_table(spark: SparkSession, path: str) -> DataFrame:
    """Compact a stored table's changes into one full snapshot that any Parquet reader can use."""
    return StoredTable(spark, path).compact().read()


COMMANDS = JOBS | {"show_table": show_table, "compact_table": compact_table}


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="weekbook", description="Run a job and show its result."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--master", help="where Spark runs, if not started by spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result as a Parquet table"
        )
        subparser.add_argument(
            "--save-csv", metavar="PATH", help="store the result as CSV"
        )
        subparser.add_argument(
            "--show", type=int, default=30, metavar="ROWS", help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = COMMANDS) -> None:
    """Parse ``argv`` and run the selected command."""
    args = vars(build_parser(jobs).parse_args(argv))
    command, master, table_path, csv_path, num_rows = (
        args.pop(name) for name in ("command", "master", "save", "save_csv", "show")
    )
    spark = SparkSession.getActiveSession() or build_session(master)
    result_df = jobs[command](spark, **args)
    if table_path:
        result_df = save_table(result_df, table_path)
    if csv_path:
        result_df = save_csv(result_df, csv_path)
    if num_rows:
        result_df.show(num_rows, truncate=70)


def amount(text: str) -> Decimal:
    """Parse an option value as a ``Decimal``."""
    try:
        return Decimal(text)
    except ArithmeticError as error:
        raise ValueError(text) from error


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in inspect.signature(job).parameters.values():
        param_type = parameter.annotation
        if param_type is Rules:
            help_text = "a TOML file of changes to the current rules"
            parser.add_argument(
                "--rules", type=load_rules, default=parameter.default, help=help_text
            )
        if isinstance(param_type, UnionType):
            param_type = get_args(param_type)[0]
        if get_origin(param_type) is Sequence:
            kwargs = {"nargs": "+" if parameter.default is parameter.empty else "*"}
        elif param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif param_type in (str, int, Decimal):
            kwargs = {"type": amount if param_type is Decimal else param_type}
        else:
            continue
        required = parameter.default is parameter.empty
        option = f"--{parameter.name.replace('_', '-')}"
        if required and parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name, **kwargs)
        elif required:
            parser.add_argument(option, required=True, **kwargs)
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                option, default=parameter.default, help=help_text, **kwargs
            )
