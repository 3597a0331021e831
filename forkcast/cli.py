"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from forkcast.catalogue import get_jobs
from forkcast.plans.csv_loading import load_csv_files, split_csv_files
from forkcast.session import build_session
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import LOGGED_ROWS, Outputs
from forkcast.sources.scratch import passing_tables

# These jobs take CSV file paths instead of an input directory.
CSV_JOBS = {job.__name__: job for job in (load_csv_files, split_csv_files)}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    common.add_argument(
        "--output-dir",
        help="the folder to write to (default: a new one in the scratch folder)",
    )
    common.add_argument(
        "--save-as",
        metavar="TABLE",
        help="also write the job's result to this output table",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )

    parser = argparse.ArgumentParser(
        prog="forkcast", description="Review mining on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in get_jobs().items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            parents=[common],
            help=docstring.splitlines()[0],
            description=docstring,
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "data_dir", "output_dir"):
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_argument_options(parameter),
                )

    for name, job in CSV_JOBS.items():
        docstring = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forkcast").setLevel(logging.INFO)
    if args.job in CSV_JOBS:
        spark = build_session(args.master)
        job_kwargs = {
            name: value
            for name, value in vars(args).items()
            if name not in ("job", "master")
        }
        with passing_tables(spark):
            CSV_JOBS[args.job](spark, **job_kwargs).show(LOGGED_ROWS)
        return
    if args.save_as and not args.output_dir:
        parser.error("--save-as needs --output-dir")

    spark = build_session(args.master)
    job = get_jobs()[args.job]
    inputs = Inputs(spark, args.data_dir)
    inputs.require(*inputs.present())
    parameters = inspect.signature(job).parameters
    with passing_tables(spark):
        result = job(
            spark,
            **{name: value for name, value in vars(args).items() if name in parameters},
        )
        if args.save_as:
            result = Outputs(spark, args.output_dir).write(args.save_as, result)
        if args.show:
            result.show(args.show)


def _build_argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        return {"required": True}
    param_type = parameter.annotation
    options = {"default": parameter.default, "help": "default: %(default)s"}
    if isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    if param_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    if typing.get_origin(param_type) is Sequence:
        return {
            **options,
            "nargs": "+",
            "type": _get_type_parser(typing.get_args(param_type)[0]),
        }
    return {**options, "type": _get_type_parser(param_type)}


def _get_type_parser(param_type: type) -> Callable[[str], object]:
    """Return an argparse type converter. Dataclasses are parsed from comma-separated values of their leading fields."""
    if not dataclasses.is_dataclass(param_type):
        return param_type

    def settings(raw: str) -> object:
        return param_type(
            *(
                field.type(value)
                for field, value in zip(dataclasses.fields(param_type), raw.split(","))
            )
        )

    return settings
