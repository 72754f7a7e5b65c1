"""Command-line interface to list jobs, run a job, or run SQL against a ledger."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerwright import plans
from ledgerwright.job_options import add_options, option_names
from ledgerwright.ledger import YEARS_CONF_KEY
from ledgerwright.plans.exchange import sql_query
from ledgerwright.session import build_session


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``plans`` modules, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerwright", description="General-ledger jobs on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="a folder of Parquet tables, or a warehouse")
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result here, as Parquet"
    )
    common.add_argument(
        "--rows", type=int, default=50, help="rows to print without --save"
    )
    common.add_argument(
        "--years", metavar="FIRST-LAST", help="the span of the calendar"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job; 'run JOB --help' lists its options"
    )
    job_subparsers = run_parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs().items():
        add_options(
            job_subparsers.add_parser(name, parents=[common], description=job.__doc__),
            job,
        )
    sql_parser = subparsers.add_parser(
        "sql", parents=[common], help="run a statement over the warehouse tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "parameters", nargs="*", help="values for the statement's ? marks"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command == "list":
        print(
            "\n".join(
                f"{name:32}{job.__doc__.splitlines()[0]}"
                for name, job in jobs().items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerwright").setLevel(logging.INFO)
    job = sql_query if options.command == "sql" else jobs()[options.job]
    job_kwargs = {
        name: getattr(options, name) for name in option_names(job) if name in options
    }

    spark = build_session()
    if options.years:
        spark.conf.set(YEARS_CONF_KEY, options.years)
    result = job(spark, options.data_dir, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
