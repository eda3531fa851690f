"""Command-line interface: ``loanscape <job> <tables_dir> [options]``.

Every public function with the signature ``(spark, tables_dir, ...)`` in the modules below becomes
a subcommand, and its remaining parameters become that subcommand's options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanscape.analytics import queries as analytics
from loanscape.errors import LedgerError
from loanscape.filters import ReportFilter
from loanscape.ledger import Ledger
from loanscape.models import cancellation, drawdown, rates, segments
from loanscape.plans import (
    exports,
    fetching,
    loading,
    maintenance,
    publishing,
    refreshing,
    restating,
    sharing,
    staging,
    withdrawing,
)
from loanscape.quality import queries as quality
from loanscape.reports import queries as reports
from loanscape.session import get_session
from loanscape.sources.csv_export import NULL_STYLES
from loanscape.sources.store import TableStore
from loanscape.streaming import landing, loan_state, records

_JOB_MODULES = (
    *(
        fetching,
        staging,
        exports,
        loading,
        refreshing,
        restating,
        maintenance,
        withdrawing,
    ),
    *(publishing, sharing, reports, quality, analytics),
    *(cancellation, drawdown, rates, segments),
    *(landing, loan_state, records),
)
_FILTER_OPTIONS = {
    "year_from": {"type": int},
    "year_to": {"type": int},
    "region": {},
    "country": {},
    "statuses": {"nargs": "+"},
    "loan_types": {"nargs": "+"},
}
_MAPPING_PARAMS = ("codes", "aliases", "folders")
_PAIR_OPTION = {"nargs": 2, "action": "append", "metavar": ("OLD", "NEW")}
_OPTIONS_BY_NAME = {
    "source": {"choices": staging.SOURCES},
    "null_style": {"choices": list(NULL_STYLES)},
    "aliases": _PAIR_OPTION,
    "codes": {**_PAIR_OPTION, "required": True},
    "folders": {**_PAIR_OPTION, "metavar": ("TABLE", "FOLDER")},
    "destinations": {
        "nargs": 3,
        "action": "append",
        "metavar": ("NAME", "FOLDER", "NULL_STYLE"),
    },
}
_OPTIONS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "bool": {"action": "store_true"},
}


def sql(spark: SparkSession, tables_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the six stored tables."""
    Ledger.open(spark, tables_dir).create_views()
    return spark.sql(statement)


def show_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Show any table in a directory, such as loans, a quarantine table or a published report."""
    return Ledger.open(spark, tables_dir)[table]


def stage_export(
    spark: SparkSession, tables_dir: str, export_dir: str, null_style: str
) -> DataFrame:
    """Overwrite a directory's staging table with an already cleaned CSV export."""
    return staging.stage_export(TableStore(spark, tables_dir), export_dir, null_style)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all report, check and job functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    n_rows = options.pop("show")
    filter_args = {
        name: options.pop(name) for name in _FILTER_OPTIONS if name in options
    }
    if filter_args:
        options["filters"] = ReportFilter(**filter_args)
    options |= {
        name: dict(options[name]) for name in _MAPPING_PARAMS if name in options
    }

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("loanscape").setLevel(logging.INFO)
    try:
        job(get_session(master), **options).show(n_rows, truncate=False)
    except LedgerError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loanscape", description="Loan-ledger jobs and reports."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in (*get_jobs().values(), stage_export, sql, show_table):
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        command.add_argument(
            "tables_dir", help="a warehouse or a folder of Parquet tables"
        )
        command.add_argument(
            "--master", help="the Spark master, if not set by spark-submit"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            for option, settings in _options_for(parameter).items():
                flag = f"--{option.replace('_', '-')}"
                command.add_argument(flag, default=argparse.SUPPRESS, **settings)
    return parser


def _options_for(parameter: inspect.Parameter) -> dict[str, dict]:
    """Return the argparse options for a job parameter.

    Database parameters get no option, because passwords belong in the session config.
    """
    if parameter.name == "filters":
        return _FILTER_OPTIONS
    type_settings = _OPTIONS_BY_TYPE.get(parameter.annotation.removesuffix(" | None"))
    settings = _OPTIONS_BY_NAME.get(parameter.name, type_settings)
    if settings is None:
        return {}
    return {
        parameter.name: {"required": parameter.default is parameter.empty, **settings}
    }
