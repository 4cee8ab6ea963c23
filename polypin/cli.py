"""The command line: geocode a polygon layer, run any job by name, or list the jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from polypin.catalog import JOBS
from polypin.plans.geocode import geocode_saved_layer, geocode_shapefiles
from polypin.registry import Job
from polypin.session import local_session, submitted_session
from polypin.sources.tsv import DIALECTS

# A job parameter is exposed as a CLI option if it has a default and one of these type annotations.
_OPTION_PARSERS = {int: int, float: float, str: str, str | None: str}

_GEOCODERS = {"shapefile": geocode_shapefiles, "parquet": geocode_saved_layer}

_DATABASE_HELP = "a catalog database, or a folder of Parquet tables"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("polypin").setLevel(logging.INFO)
    arguments.command(arguments)


def _run_geocode(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments, "geocode")
    paths = arguments.layer, arguments.output, arguments.database
    _GEOCODERS[arguments.format](spark, *paths, DIALECTS[arguments.dialect])


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    result = job(
        _create_session(arguments, arguments.job), arguments.database, **options
    )
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")


def _create_session(arguments: argparse.Namespace, name: str) -> SparkSession:
    return (
        local_session(arguments.local) if arguments.local else submitted_session(name)
    )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.default is not parameter.empty
        and parameter.annotation in _OPTION_PARSERS
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="polypin", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    geocode_parser = subparsers.add_parser(
        "geocode", help="match coordinates to a polygon layer"
    )
    geocode_parser.add_argument("layer", help="the folder that holds the layer")
    geocode_parser.add_argument(
        "output", help="the TSV folder to write; an earlier one is replaced"
    )
    geocode_parser.add_argument("database", help=_DATABASE_HELP)
    geocode_parser.add_argument(
        "--format", choices=_GEOCODERS, default="shapefile", help="default: %(default)s"
    )
    geocode_parser.add_argument(
        "--dialect",
        choices=DIALECTS,
        default="escaped",
        help="of the TSV; default: %(default)s",
    )
    geocode_parser.set_defaults(command=_run_geocode)

    run_parser = subparsers.add_parser("run", help="run a job by name")
    run_parser.set_defaults(command=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_arguments(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("database", help=_DATABASE_HELP)
    parser.add_argument(
        "--result",
        metavar="FOLDER",
        help="save the returned rows in this new Parquet folder",
    )
    for option in _get_job_options(job):
        parser.add_argument(
            f"--{option.name.replace('_', '-')}",
            type=_OPTION_PARSERS[option.annotation],
            default=option.default,
            help="default: %(default)s",
        )
