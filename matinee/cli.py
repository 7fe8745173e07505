"""Command-line interface: `python -m matinee <job> --input <location> --output <location>`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matinee.jobs import (
    audits,
    campaign,
    estimates,
    exports,
    ingest,
    mailing,
    merges,
    network,
    profiling,
    questions,
    recommendations,
    reports,
    stages,
)
from matinee.models import categorizer, lapse, segments, tastes
from matinee.plans.dialects import DIALECTS
from matinee.session import build_session
from matinee.sources.store import Store
from matinee.streaming import insights, intake
from matinee.streaming.feed import Feed

_MODULES = (
    *(
        ingest,
        profiling,
        campaign,
        stages,
        questions,
        mailing,
        merges,
        audits,
        reports,
        exports,
    ),
    *(
        recommendations,
        network,
        estimates,
        tastes,
        segments,
        lapse,
        categorizer,
        intake,
        insights,
    ),
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}

# Each option is exposed only for jobs that have a parameter of the same name.
_CLI_OPTIONS = {
    "dialect": {
        "choices": list(DIALECTS),
        "help": "whose rounding, casing and null order to use",
    },
    "brand": {"help": "the company's name in the emails"},
    "cutoff": {"help": "the ISO date that divides the known past from the future"},
    "stop_after": {
        "type": int,
        "help": "the number of the last stage to store in this run",
    },
    "months": {"nargs": "+", "metavar": "YYYY-MM", "help": "replace only these months"},
    "batch_starts": {
        "nargs": "+",
        "metavar": "DATE",
        "help": "where each later batch begins",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        run(spark, args).show(args.show, truncate=60)
    finally:
        spark.stop()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matinee", description="Run one job of the library."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--input", required=True, help="where the source tables or files are"
        )
        subparser.add_argument(
            "--output", required=True, help="where to publish tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for option in filter(parameters.__contains__, _CLI_OPTIONS):
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **_CLI_OPTIONS[option]
            )
        if "feed" in parameters:
            subparser.add_argument(
                "--feed", help="where rental files land; default: replay history"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=Feed.files_per_batch
            )
            subparser.add_argument(
                "--interval", help='follow --feed for good, such as "1 minute"'
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it has no `output` parameter, publish its result under the job name."""
    job = JOBS[args.job]
    job_kwargs = {
        name: value
        for name in _CLI_OPTIONS
        if (value := getattr(args, name, None)) is not None
    }
    if "dialect" in job_kwargs:
        job_kwargs["dialect"] = DIALECTS[job_kwargs["dialect"]]
    if getattr(args, "feed", None):
        job_kwargs["feed"] = Feed(args.feed, args.files_per_batch, args.interval)
    if "output" in inspect.signature(job).parameters:
        return job(spark, args.input, args.output, **job_kwargs)
    return Store(spark, args.output)[args.job].replace(
        job(spark, args.input, **job_kwargs)
    )
