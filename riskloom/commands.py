"""Expose jobs (functions that take a Spark session and named options) as CLI subcommands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from riskloom.session import build_session

_PRIMITIVE_OPTION_KWARGS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
}


def summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def add_command(
    subparsers,
    job: Callable,
    option_help: Mapping[str, str],
    option_kwargs: Mapping | None = None,
) -> None:
    """Add a subcommand with an option for each job parameter after the Spark session.

    ``option_kwargs`` maps a parameter name or type to ``add_argument`` keyword arguments. Options
    with no matching entry, here or in the primitive type defaults, are parsed as strings.
    """
    option_kwargs = {**_PRIMITIVE_OPTION_KWARGS, **(option_kwargs or {})}
    name = job.__name__.replace("_", "-")
    subparser = subparsers.add_parser(
        name, help=summary(job), description=inspect.getdoc(job)
    )
    subparser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            help=option_help.get(parameter.name),
            **option_kwargs.get(
                parameter.name, option_kwargs.get(parameter.annotation, {})
            ),
        )


def run_command(job: Callable, **options) -> None:
    """Run a parsed command. A stream with a trigger interval runs until it fails or is stopped."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    job(spark, **options)
    if options.get("every"):
        spark.streams.awaitAnyTermination()
