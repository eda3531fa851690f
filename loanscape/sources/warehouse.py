"""The warehouse: a table store that holds the six stored tables and optionally publishes them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict

from pyspark.sql import SparkSession

from loanscape.schema import STORED_TABLES, TABLES
from loanscape.sources.publication import Publication, sync_publication
from loanscape.sources.store import Part, TableStore

# Commit metadata key for the publication settings.
_PUBLICATION_KEY = "publication"


def create_warehouse(
    spark: SparkSession, warehouse_dir: str | None = None
) -> TableStore:
    """Create or reset a warehouse, leaving only the six empty tables with their declared schemas.

    After a reset, refreshes and streams start from the beginning.
    """
    store = TableStore.for_job(spark, warehouse_dir, "warehouse")
    commit_tables(
        store, replace=[Part(name, TABLES[name]) for name in STORED_TABLES], reset=True
    )
    return store


def open_warehouse(
    spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None
) -> TableStore:
    """Open the warehouse at ``warehouse_dir``, shallow-cloning missing tables from ``tables_dir``.

    Clones reference the source files, which are never modified and must stay in place. If the
    previous job stopped before its published tables were up to date, they are synced now.
    """
    store = TableStore.for_job(spark, warehouse_dir, "warehouse")
    missing_tables = [table for table in STORED_TABLES if table not in store]
    if missing_tables:
        source_store = TableStore(spark, tables_dir)
        store.commit(replace=[source_store.link(table) for table in missing_tables])
    if publication := get_publication(store):
        sync_publication(store, publication)
    return store


def get_publication(store: TableStore) -> Publication | None:
    """Return the warehouse's publication settings, or None if it is not published."""
    settings = store.notes.get(_PUBLICATION_KEY)
    return settings and Publication(**settings)


def commit_tables(
    store: TableStore,
    *,
    replace: Iterable[Part] = (),
    append: Iterable[Part] = (),
    notes: Mapping[str, object] | None = None,
    reset: bool = False,
    publication: Publication | None = None,
) -> None:
    """Commit changes to the stored tables, then sync the published tables.

    The ``publication`` settings persist for all later commits, even across a reset.
    """
    publication = publication or get_publication(store)
    if publication:
        notes = {**(notes or {}), _PUBLICATION_KEY: asdict(publication)}
    store.commit(replace=replace, append=append, notes=notes, reset=reset)
    if publication:
        sync_publication(store, publication)
