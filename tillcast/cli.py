"""Command-line interface: `python -m tillcast JOB INPUT OUTPUT [options]`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from tillcast.catalog import JOBS, Job
from tillcast.errors import TillcastError
from tillcast.models.trees import SIZES, TreeSizes
from tillcast.session import build_session
from tillcast.sources.deliveries import Folders
from tillcast.sources.storage import write_table
from tillcast.streaming.runner import TriggerConfig

# Job parameters injected by the CLI; all others are exposed as options.
INJECTED_PARAMS = ("spark", "input_dir", "output_dir", "strict", "pace", "sizes")


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(name, help=summary, description=description)
    parameters = inspect.signature(job).parameters
    multiple_inputs = parameters["input_dir"].annotation == Folders
    subparser.add_argument(
        "input_dir", nargs="+" if multiple_inputs else None, help="folder to read"
    )
    subparser.add_argument("output_dir", help="folder for the job's tables and models")
    if "pace" in parameters:
        subparser.add_argument(
            "--interval", help='keep running; poll this often, as in "1 minute"'
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most files to read at a time"
        )
    if "sizes" in parameters:
        for field, default in asdict(SIZES).items():
            flag = f"--{field.replace('_', '-')}"
            subparser.add_argument(
                flag, type=int, default=default, help=f"default: {default}"
            )
    for parameter in parameters.values():
        if parameter.name not in INJECTED_PARAMS:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=(
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                ),
                required=required,
                default=parameter.default,
                help=None if required else f"default: {parameter.default}",
            )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tillcast", description="Run one Spark job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job. If it takes no `output_dir`, write its result to `OUTPUT/JOB`."""
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)

    name = args["job"]
    parameters = inspect.signature(jobs[name]).parameters
    args |= {
        "spark": build_session(f"tillcast {name}"),
        "strict": True,
        "pace": TriggerConfig(args.get("interval"), args.get("files_per_batch")),
        "sizes": TreeSizes(
            **{field: args[field] for field in asdict(SIZES) if field in args}
        ),
    }
    try:
        result = jobs[name](**{parameter: args[parameter] for parameter in parameters})
        if "output_dir" not in parameters:
            result = write_table(result, f"{args['output_dir']}/{name}")
    except TillcastError as exc:
        print(f"tillcast: {exc}", file=sys.stderr)
        return 1
    result.show()
    return 0
