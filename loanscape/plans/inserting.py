"""Shared write path for all loads: split accepted rows across the six tables.

All six tables are written concurrently. Loans are committed last, atomically with their projects
and countries. Since ``loans`` determines the latest period, reports never see a partial
snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from loanscape.ledger import Ledger
from loanscape.operators.dimensions import (
    SINGLE_BATCH_ORDER,
    upsert_countries,
    find_new_projects,
)
from loanscape.operators.periods import filter_periods
from loanscape.schema import LOAN_KEY, SATELLITES, STORED_TABLES, TABLES
from loanscape.sources.partitions import write_history
from loanscape.sources.store import Part, TableStore
from loanscape.sources.warehouse import commit_tables


def build_table_writes(
    store: TableStore,
    ledger: Ledger,
    accepted: DataFrame,
    periods: list[date],
    order_expr: str = SINGLE_BATCH_ORDER,
) -> dict[str, Callable[[], Part]]:
    """Build a write action per table for staging rows with unique keys not in the ledger's loans.

    ``periods`` must cover the rows; no other history periods are read. ``order_expr`` determines
    which row supplies the name of a new project or country. Pass materialized rows, clustered by
    period if they span many periods, so that one shuffle partitions all four history tables.
    """

    def write_satellite(table: str) -> Part:
        existing = filter_periods(ledger[table], periods)
        new_rows = accepted.selectExpr(*TABLES[table].names).join(
            existing, LOAN_KEY, "left_anti"
        )
        return write_history(store, table, new_rows)

    def write_projects() -> Part:
        new_projects = find_new_projects(ledger["projects"], accepted, order_expr)
        return store.write("projects", new_projects.sortWithinPartitions("project_id"))

    def write_countries() -> Part:
        return store.write(
            "countries", upsert_countries(ledger["countries"], accepted, order_expr)
        )

    return {
        **{table: partial(write_satellite, table) for table in SATELLITES},
        "projects": write_projects,
        "countries": write_countries,
        "loans": lambda: write_history(
            store, "loans", accepted.selectExpr(*TABLES["loans"].names)
        ),
    }


def commit_loans(
    store: TableStore,
    parts: Mapping[str, Part],
    *,
    append: Iterable[Part] = (),
    replace: Iterable[Part] = (),
    notes: Mapping[str, object] | None = None,
    reset: bool = False,
) -> None:
    """Finalize a load by committing its pending table writes together with its metadata."""
    to_append = [
        parts[name] for name in STORED_TABLES if name != "countries" and parts[name]
    ]
    commit_tables(
        store,
        append=[*to_append, *append],
        replace=[parts["countries"], *replace],
        notes=notes,
        reset=reset,
    )
