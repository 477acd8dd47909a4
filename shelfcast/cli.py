"""Command-line interface with one subcommand per job and one option per keyword-only parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import JOBS
from shelfcast.session import build_session
from shelfcast.sources.outputs import OutputFolder

Jobs = Mapping[str, Callable[..., DataFrame]]


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session(f"shelfcast {args.job}", args.master, dict(args.conf))
    try:
        run_job(spark, args).show(args.show)
    finally:
        spark.stop()


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("shelfcast", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=job)
        _add_common_options(subparser, stores_its_own=_writes_own_output(job))
        for parameter in _job_parameters(job):
            _add_job_option(subparser, parameter)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. Unless it writes its own output, save the result under the job name."""
    job, arg_values = args.function, vars(args)
    options = {}
    for parameter in _job_parameters(job):
        if is_dataclass(parameter.default):
            settings = {name: arg_values[name] for name in asdict(parameter.default)}
            options[parameter.name] = replace(parameter.default, **settings)
        else:
            options[parameter.name] = arg_values[parameter.name]
    if _writes_own_output(job):
        return job(spark, args.input, args.output, **options)
    result_df = job(spark, args.input, **options)
    outputs = OutputFolder(spark, args.output)
    if args.format == "csv":
        outputs.write_csv(args.job, result_df)
        return outputs.read_csv(args.job, result_df.schema)
    return outputs.write(args.job, result_df)


def _writes_own_output(job: Callable[..., DataFrame]) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_common_options(
    subparser: argparse.ArgumentParser, stores_its_own: bool
) -> None:
    add = subparser.add_argument
    add("--input", required=True, metavar="FOLDER", help="where the input tables are")
    add("--output", required=True, metavar="FOLDER", help="where to store the results")
    if not stores_its_own:
        add(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of the stored result",
        )
    add(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="result rows to print (default: 10)",
    )
    add("--master", help="Spark master, unless spark-submit names it")
    add(
        "--conf",
        action="append",
        default=[],
        type=_parse_conf_entry,
        metavar="KEY=VALUE",
        help="for Spark",
    )


def _add_job_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add an option for the parameter, or one per field if its default is a dataclass."""
    if is_dataclass(parameter.default):
        defaults = asdict(parameter.default)
    else:
        defaults = {parameter.name: parameter.default}
    for name, default in defaults.items():
        subparser.add_argument(
            "--" + name.replace("_", "-"),
            default=default,
            type=_parse_literal,
            nargs="+" if parameter.annotation.startswith("Sequence") else None,
            help="default: %(default)s",
        )


def _parse_literal(text: str) -> object:
    """Parse a JSON value such as a number, ``null`` or a list, falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
