"""Writing the tables that dashboards and analysts read."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanscape.filters import ReportFilter
from loanscape.ledger import Ledger, Snapshot, StoredLedger
from loanscape.operators.assembly import assemble
from loanscape.plans.loading import load_batch
from loanscape.plans.staging import check_source, stage
from loanscape.quality.dashboard import dashboard_problems, open_dashboard
from loanscape.quality.integrity import (
    find_dimension_key_violations,
    find_satellite_key_violations,
)
from loanscape.reports import PAGES
from loanscape.reports.countries import exposure_by_region
from loanscape.runtime import Scratch, run_concurrently, create_small_df
from loanscape.schema import LOAN_KEY, PERIOD
from loanscape.sources.store import Part, TableStore
from loanscape.sources.warehouse import open_warehouse

_MANIFEST_SCHEMA = "report string, page string, end_of_period date, n_rows bigint"


def publish_reports(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    filters: ReportFilter | None = None,
    period: date | None = None,
) -> DataFrame:
    """Write every dashboard report as a table, all pinned to one period; return the manifest.

    The period is the latest unless one is given. The manifest is written last, and one commit
    then replaces the whole earlier edition.
    """
    snapshot = Ledger.open(spark, tables_dir).snapshot(filters, period)
    store = TableStore.for_job(spark, output_dir, "reports")

    def write(page: str, report: Callable[[Snapshot], DataFrame]) -> tuple[Part, tuple]:
        part = store.write(report.__name__, report(snapshot))
        return part, (part.table, page, snapshot.period, store.read_part(part).count())

    writes = {
        report.__name__: partial(write, page, report)
        for page, reports in PAGES.items()
        for report in reports
    }
    parts, lines = zip(*run_concurrently(spark, writes).values())
    manifest = store.write(
        "manifest", create_small_df(spark, lines, _MANIFEST_SCHEMA).coalesce(1)
    )
    store.commit(replace=[*parts, manifest])
    return store.read("manifest")


def audit_dashboard(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    dashboard_dir: str,
    filters: ReportFilter | None = None,
    period: date | None = None,
) -> DataFrame:
    """List each value on a dashboard that is wrong or stale, and each row missing or extra.

    ``dashboard_dir`` holds what :func:`publish_reports` wrote, or a ``<report>.parquet`` for each
    report, and is only read. It is held against the stored tables at their latest period, unless
    the ``period`` and ``filters`` of another view are given. A missing report or column raises.
    The reports are checked side by side, and the findings replace the table ``dashboard_problems``.
    """
    snapshot = Ledger.open(spark, tables_dir).snapshot(filters, period)
    problems = dashboard_problems(open_dashboard(spark, dashboard_dir), snapshot)
    store = TableStore.for_job(spark, output_dir, "audit")
    table = "dashboard_problems"
    writes = {
        report: partial(store.write, table, rows) for report, rows in problems.items()
    }
    first, *others = run_concurrently(spark, writes).values()
    store.commit(replace=[first], append=others)
    return store.read(table)


def assemble_fact(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the six tables into the wide table ``loan_fact``, partitioned by period; return it.

    The loans and satellite rows that found no match are listed in ``unmatched_rows``. From bucketed
    tables the wide rows are written where they are joined, as a file for each bucket and period.
    """
    ledger = Ledger.open(spark, tables_dir)
    store = TableStore.for_job(spark, output_dir, "fact")
    fact = assemble(ledger).drop("is_guarantor")
    if not ledger.is_bucketed:
        fact = fact.hint("rebalance", PERIOD)
    written = run_concurrently(
        spark,
        {
            "fact": lambda: store.write("loan_fact", fact, by_period=True),
            "unmatched": lambda: _write_unmatched(store, ledger),
        },
    )
    store.commit(replace=written.values())
    return store.read("loan_fact")


def refresh_and_report(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    source: str = "csv",
    input_dir: str | None = None,
    warehouse_dir: str | None = None,
    strict: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """From end to end: clean a delivery, load it, and write and return exposure by region.

    ``source`` and ``input_dir`` (by default ``tables_dir``) name the delivery as for
    :func:`~loanscape.plans.staging.stage`. A new warehouse starts as a copy of the stored tables
    in ``tables_dir``. Every step can be repeated, so a stopped run is simply started again.
    """
    check_source(source)
    warehouse = open_warehouse(spark, tables_dir, warehouse_dir)
    load_batch(
        warehouse, stage(warehouse, source, input_dir or tables_dir, strict, aliases)
    )

    snapshot = StoredLedger(warehouse).snapshot()
    report = exposure_by_region(snapshot).select(snapshot.day.alias("latest_eop"), "*")
    reports = TableStore.for_job(spark, output_dir, "reports")
    reports.commit(replace=[reports.write("exposure_by_region", report)])
    return reports.read("exposure_by_region")


def _write_unmatched(store: TableStore, ledger: Ledger) -> Part:
    with Scratch(store.spark) as scratch:
        without_dimension = (
            find_dimension_key_violations(ledger, scratch)
            .filter("column_name != 'guarantor_country_code'")
            .selectExpr(
                "if(column_name = 'project_id', 'projects', 'countries')",
                *LOAN_KEY,
                "'missing_dimension'",
            )
        )
        unmatched = find_satellite_key_violations(ledger).union(without_dimension)
        return store.write("unmatched_rows", unmatched)
