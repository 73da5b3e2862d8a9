"""Run a job from the command line. Each job's keyword arguments are exposed as CLI options."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from likemind.plans import (
    articles,
    books,
    images,
    jokes,
    labelled_tables,
    movie_evaluation,
    movie_factors,
    movie_neighbours,
    movie_ratings,
    movie_requests,
    neighbour_serving,
    profiles,
    rating_files,
    saved_models,
    scores,
    screening_models,
    screening_neighbours,
    screening_tuning,
    screenings,
)
from likemind.session import build_session
from likemind.streaming import jobs as streams

_MODULES = (
    movie_ratings,
    movie_neighbours,
    movie_requests,
    neighbour_serving,
    movie_evaluation,
    movie_factors,
    jokes,
    books,
    rating_files,
    articles,
    saved_models,
    profiles,
    screenings,
    screening_neighbours,
    screening_models,
    screening_tuning,
    labelled_tables,
    scores,
    images,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Callable]:
    """Return the public functions in ``modules`` that take a ``spark`` parameter, excluding ``read_*`` helpers."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="likemind", description="Option values are JSON, or else plain text."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.set_defaults(job=job)
        _, source, *options = inspect.signature(job).parameters.values()
        job_parser.add_argument(source.name)
        for option in options:
            is_required = option.default is option.empty
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_get_option_converter(option),
                required=is_required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if is_required
                    else f"default: {getattr(option.default, '__name__', option.default)}"
                ),
            )
        job_parser.add_argument(
            "--result",
            help="write the result here as Parquet instead of showing its first rows",
        )
        job_parser.add_argument(
            "--master", help="Spark master, for runs without spark-submit"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Parse the arguments, run the job, and write or show its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")
    master = options.pop("master")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("likemind").setLevel(logging.INFO)
    result_df = job(build_session(master), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)


def _get_option_converter(option: inspect.Parameter) -> Callable[[str], object]:
    def parse_option(text: str) -> object:
        if dataclasses.is_dataclass(option.default):
            return dataclasses.replace(option.default, **json.loads(text))
        try:
            return text if option.name.endswith("_dir") else json.loads(text)
        except json.JSONDecodeError:
            return text

    return parse_option
