"""Generate command-line options from the keyword parameters in a job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Collection
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from ledgerwright import tables
from ledgerwright.sources.jdbc import Database
from ledgerwright.tables import Table


def option_names(job: Callable) -> list[str]:
    """Return the job's parameter names, excluding the leading session and data directory."""
    return list(inspect.signature(job).parameters)[2:]


def add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a flag for each job option, e.g. ``--max-rejected`` for ``max_rejected``.

    Omitted options fall back to the job's defaults.
    """
    hints = get_type_hints(job)
    for name in option_names(job):
        param_type = (
            get_args(hints[name])[0]
            if isinstance(hints[name], UnionType)
            else hints[name]
        )
        is_collection = issubclass(get_origin(param_type) or object, Collection)
        converter, metavar = _OPTION_PARSERS[
            get_args(param_type)[0] if is_collection else param_type
        ]
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=converter,
            nargs="+" if is_collection else None,
            metavar=metavar,
            default=argparse.SUPPRESS,
        )


def _parse_table_arg(name: str) -> Table:
    for table in vars(tables).values():
        if isinstance(table, Table) and table.name == name:
            return table
    raise argparse.ArgumentTypeError(f"there is no table {name}")


def _load_database_config(path: str) -> Database:
    """Load connection settings from a JSON file, keeping passwords out of the process list."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


_OPTION_PARSERS = {
    str: (str, "TEXT"),
    Any: (str, "VALUE"),
    int: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Table: (_parse_table_arg, "TABLE"),
    Database: (_load_database_config, "SETTINGS.json"),
}
