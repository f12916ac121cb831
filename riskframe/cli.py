"""Run a job from the command line: `python -m riskframe JOB --data FOLDER [--output FOLDER]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskframe.models.tuning import Grid
from riskframe.plans import (
    datasets,
    evaluation,
    exploration,
    features,
    ingest,
    profiling,
    scoring,
    segments,
    training,
    workflow,
)
from riskframe.session import build_session
from riskframe.sources.outputs import JobOutput
from riskframe.streaming import requests, transactions
from riskframe.streaming.runner import Pace

_BATCH_JOB_MODULES = (
    ingest,
    profiling,
    exploration,
    workflow,
    features,
    segments,
    datasets,
    training,
    evaluation,
    scoring,
)
_STREAMING_JOB_MODULES = (requests, transactions)
# Job parameters of these types are exposed as CLI options. Lists are comma-separated and grids are JSON.
_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    Sequence[str]: lambda text: text.split(","),
    Grid | None: json.loads,
    Mapping[str, Grid] | None: json.loads,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (*_BATCH_JOB_MODULES, *_STREAMING_JOB_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk jobs over payment transactions."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", help="the folder for the job's outputs and its result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in inspect.signature(job).parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.name == "pace":
                subparser.add_argument(
                    "--every",
                    help="keep running, and look for new files at this interval",
                )
            elif parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            elif parameter.annotation in _OPTION_TYPES and not parameter.name.endswith(
                "_dir"
            ):
                subparser.add_argument(
                    flag,
                    type=_OPTION_TYPES[parameter.annotation],
                    default=parameter.default,
                )
        subparser.set_defaults(job=job, every=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result. With `--output`, also write the result there."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    spark = build_session(args.master)
    candidate_kwargs = {
        **vars(args),
        "output_dir": args.output,
        "pace": Pace(every=args.every),
    }
    job_params = inspect.signature(args.job).parameters
    result_df = args.job(
        spark,
        args.data,
        **{
            name: value
            for name, value in candidate_kwargs.items()
            if name in job_params
        },
    )
    if args.output:
        result_df = JobOutput(spark, args.name, args.output).table("result", result_df)
    result_df.show()
