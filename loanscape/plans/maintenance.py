"""Update and delete keys while preserving referential integrity.

Each job atomically commits all the tables it changes, together with a table of its outcomes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, explode, expr

from loanscape.ledger import Ledger, StoredLedger
from loanscape.operators.periods import (
    cluster_by_period,
    filter_periods,
    collect_periods,
)
from loanscape.operators.rekeying import (
    apply_rekeys,
    classify_cascade_rekeys,
    classify_deletes,
    get_project_rekey_requests,
    classify_restricted_rekeys,
)
from loanscape.quality.integrity import find_satellite_key_violations, table_inventory
from loanscape.runtime import Scratch, run_concurrently, create_small_df
from loanscape.schema import LOAN_KEY, PERIOD, SATELLITES, STORED_TABLES
from loanscape.sources.partitions import without_periods, write_history
from loanscape.sources.store import Part, TableStore, read_table
from loanscape.sources.warehouse import commit_tables, open_warehouse

EXAMPLE_COUNTRY_CODES = MappingProxyType({"EC": "XE", "NA": "XN"})

_DIMENSION_KEYS = {"projects": "project_id", "countries": "country_code"}
_PURGED_TABLES = (*SATELLITES, *_DIMENSION_KEYS)


def rekey_countries_cascade(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    codes: Mapping[str, str] = EXAMPLE_COUNTRY_CODES,
) -> DataFrame:
    """Update country codes in ``countries`` and in all loan history; return the changed loans.

    A pair is rejected if its old code is unknown or its new code exists; see ``country_rekeys``.
    """
    store = open_warehouse(spark, tables_dir, output_dir)
    rows = [
        (change_id, old, new)
        for change_id, (old, new) in enumerate(codes.items(), start=1)
    ]
    requests = create_small_df(
        spark, rows, "change_id bigint, old_key string, new_key string"
    )
    with Scratch(spark) as scratch:
        outcomes = classify_cascade_rekeys(
            requests, store.read("countries"), "country_code", scratch
        )
        outcomes_part = store.write("country_rekeys", outcomes)
    loans = _cascade_rekeys(
        store, outcomes_part, "countries", ["country_code", "guarantor_country_code"]
    )
    changed = loans.filter(
        "old_country_code IS NOT NULL OR old_guarantor_country_code IS NOT NULL"
    )
    return changed.selectExpr(
        *LOAN_KEY,
        "nvl(old_country_code, country_code) AS old_country_code",
        "country_code",
        "nvl(old_guarantor_country_code, guarantor_country_code) AS old_guarantor_code",
        "guarantor_country_code",
    )


def rekey_projects_cascade(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply project rekey requests and cascade them to all loan history; return the changed loans.

    Every request is written to ``project_rekeys`` with its outcome, including any rejection reason.
    """
    store = open_warehouse(spark, tables_dir, output_dir)
    requests = get_project_rekey_requests(
        read_table(spark, tables_dir, "project_changes")
    )
    projects = store.read("projects")
    with Scratch(spark) as scratch:
        outcomes = classify_cascade_rekeys(requests, projects, "project_id", scratch)
        names = projects.withColumnRenamed("project_id", "old_key")
        outcomes_part = store.write(
            "project_rekeys", outcomes.join(names, "old_key", "left")
        )
    loans = _cascade_rekeys(store, outcomes_part, "projects", ["project_id"])
    applied = store.read("project_rekeys").filter("outcome = 'applied'")
    changed = loans.join(applied, expr("old_project_id = old_key"))
    return changed.select(
        *LOAN_KEY, "change_id", "old_project_id", "project_id", "project_name"
    )


def rekey_projects_restrict(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rekey only projects that no loan references; return every request with its outcome."""
    store = open_warehouse(spark, tables_dir, output_dir)
    requests = get_project_rekey_requests(
        read_table(spark, tables_dir, "project_changes")
    )
    projects = store.read("projects")
    loans = store.read("loans")
    with Scratch(spark) as scratch:
        outcomes = classify_restricted_rekeys(
            requests, projects, "project_id", loans, scratch
        )
        outcomes_part = store.write("project_rekeys", outcomes)
    rekeyed = apply_rekeys(projects, "project_id", store.read_part(outcomes_part))
    commit_tables(store, replace=[outcomes_part, store.write("projects", rekeyed)])
    return store.read_part(outcomes_part).selectExpr(
        "change_id",
        "old_key AS old_project_id",
        "new_key AS new_project_id",
        "n_references",
        "outcome",
    )


def delete_projects_guarded(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested projects that no loan references; return each project's outcome."""
    store = open_warehouse(spark, tables_dir, output_dir)
    changes = read_table(spark, tables_dir, "project_changes")
    projects = store.read("projects")
    loans = store.read("loans")
    outcomes_part = store.write(
        "project_deletes", classify_deletes(changes, projects, loans)
    )
    outcomes = store.read_part(outcomes_part)
    retained = projects.join(
        outcomes.filter("outcome = 'deleted'"), "project_id", "left_anti"
    )
    commit_tables(store, replace=[outcomes_part, store.write("projects", retained)])
    return outcomes


def purge_unreferenced_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete satellite and dimension rows that no loan references; return the counts per table.

    This rolls back an interrupted load. Deleted keys are written to ``purged_keys``, and only the
    affected periods are rewritten.
    """
    store = open_warehouse(spark, tables_dir, output_dir)
    before = Ledger.open(spark, store.root)
    purged_part = store.write("purged_keys", _find_unreferenced_keys(before))
    purged = store.read_part(purged_part)
    periods = dict(purged.groupBy("table_name").agg(collect_set(PERIOD)).collect())

    def purge_table(table: str) -> Part:
        to_delete = purged.filter(f"table_name = '{table}'")
        if table in _DIMENSION_KEYS:
            keys = to_delete.selectExpr(f"key_value AS {_DIMENSION_KEYS[table]}")
            return store.write(
                table, before[table].join(keys, _DIMENSION_KEYS[table], "left_anti")
            )
        keys = to_delete.selectExpr(PERIOD, "key_value AS loan_number")
        retained = filter_periods(before[table], periods[table]).join(
            keys, LOAN_KEY, "left_anti"
        )
        return write_history(store, table, cluster_by_period(retained))

    parts = run_concurrently(
        spark, {table: partial(purge_table, table) for table in periods}
    )
    satellites = [table for table in parts if table in SATELLITES]
    unchanged = {
        name: partial(without_periods, store, name, periods[name])
        for name in satellites
    }
    commit_tables(
        store,
        replace=[purged_part, *(parts | run_concurrently(spark, unchanged)).values()],
        append=[parts[table] for table in satellites],
    )
    return _purge_counts(before, purged, StoredLedger(store))


def compact_warehouse(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact each table into one directory of sorted, well-sized files; return an inventory.

    Every load adds a directory per table, and compaction limits that growth. It also removes a
    copied warehouse's dependency on its source files.
    """
    store = open_warehouse(spark, tables_dir, output_dir)

    def compact_table(table: str) -> Part:
        rows = store.read(table)
        if table in _DIMENSION_KEYS:
            return store.write(table, rows.orderBy(_DIMENSION_KEYS[table]))
        clustered = cluster_by_period(rows).sortWithinPartitions(*LOAN_KEY)
        return write_history(store, table, clustered)

    parts = run_concurrently(
        spark, {name: partial(compact_table, name) for name in STORED_TABLES}
    )
    commit_tables(store, replace=parts.values())
    return table_inventory(StoredLedger(store))


def _cascade_rekeys(
    store: TableStore, outcomes_part: Part, dimension: str, columns: list[str]
) -> DataFrame:
    """Rekey a dimension and the loan foreign keys that reference it; return the written loans.

    Only periods in which a loan references a changed key are rewritten.
    """
    outcomes = store.read_part(outcomes_part)
    history = store.read("loans")
    applied = outcomes.filter("outcome = 'applied'")
    writes, periods = {}, []
    if not applied.isEmpty():
        rekeyed = apply_rekeys(
            store.read(dimension), _DIMENSION_KEYS[dimension], outcomes
        )
        writes[dimension] = partial(store.write, dimension, rekeyed)
        key_refs = history.select(
            PERIOD, explode(array(*columns)).alias("old_key")
        ).distinct()
        periods = collect_periods(key_refs.join(applied, "old_key", "left_semi"))

    loans = filter_periods(history, periods)
    for column in columns:
        loans = apply_rekeys(loans, column, outcomes)
    if periods:
        writes["standing"] = partial(without_periods, store, "loans", periods)
        writes["loans"] = partial(write_history, store, "loans", loans)
    parts = run_concurrently(store.spark, writes)
    loans_part = parts.pop("loans", Part("loans", loans.schema))
    commit_tables(store, replace=[outcomes_part, *parts.values()], append=[loans_part])
    return store.read_part(loans_part)


def _find_unreferenced_keys(ledger: Ledger) -> DataFrame:
    loans = ledger["loans"]
    orphans = find_satellite_key_violations(ledger).filter("problem = 'missing_loan'")
    referenced = {
        "projects": loans.select("project_id"),
        "countries": loans.selectExpr(
            "explode(array(country_code, guarantor_country_code)) AS country_code"
        ),
    }
    unreferenced = [
        ledger[table]
        .join(referenced[table].distinct(), key, "left_anti")
        .selectExpr(f"'{table}'", "NULL", key)
        for table, key in _DIMENSION_KEYS.items()
    ]
    orphan_keys = orphans.selectExpr("table_name", PERIOD, "loan_number AS key_value")
    return reduce(DataFrame.union, unreferenced, orphan_keys)


def _purge_counts(before: Ledger, purged: DataFrame, after: Ledger) -> DataFrame:
    placeholders = [(table, None) for table in _PURGED_TABLES]
    dfs = [
        create_small_df(
            purged.sparkSession, placeholders, "table_name string, state string"
        )
    ]
    dfs.append(purged.selectExpr("table_name", "'deleted'"))
    for state, ledger in (("before", before), ("kept", after)):
        dfs += [
            ledger[table].selectExpr(f"'{table}'", f"'{state}'")
            for table in _PURGED_TABLES
        ]
    count_exprs = [
        expr(f"count_if(state = '{state}') AS rows_{state}")
        for state in ("before", "deleted", "kept")
    ]
    return reduce(DataFrame.union, dfs).groupBy("table_name").agg(*count_exprs)
