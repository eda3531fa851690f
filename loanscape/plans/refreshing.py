"""Incremental loads of API fetches into the warehouse, and full backfills from the archive.

Multiple fetches are loaded in a single pass with the same result as loading them sequentially:
deduplication orders by fetch to keep the first row, and per-fetch counts come from the kept rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest, lit

from loanscape.ledger import Ledger, StoredLedger
from loanscape.operators.admission import deduplicate_api_rows
from loanscape.operators.cleaning import API_IDS, parse_api_rows
from loanscape.operators.periods import cluster_by_period, filter_periods
from loanscape.plans.fetch_memory import (
    JOURNAL,
    QUARANTINE,
    remember,
    filter_unprocessed_rows,
)
from loanscape.plans.inserting import commit_loans, build_table_writes
from loanscape.runtime import (
    Scratch,
    run_concurrently,
    create_empty_df,
    session_settings,
)
from loanscape.schema import DATE, LOAN_KEY, PERIOD, TABLES
from loanscape.sources.store import Part, TableStore, read_table
from loanscape.sources.warehouse import open_warehouse

# Commit metadata key for the latest fetch ID covered by a backfill.
_BACKFILLED = "backfilled_fetch_id"
_COUNTS = (
    "n_rows",
    "n_rejected",
    "n_skipped",
    "n_inserted",
    "new_projects",
    "new_countries",
)
# Each task writes one file per period in its input. Only above this many full periods do the
# files get small enough to justify a second shuffle of full rows.
_MAX_MIXED_PERIODS = 24
# Rows expand to several times their Parquet size when sorted; this partition size avoids spills.
_SMALL_PARTITION_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


def incremental_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    fetches_per_commit: int = 24,
) -> DataFrame:
    """Clean and load new API fetches in order, and return load metrics for every fetch.

    Completed fetches are recorded in ``fetch_journal`` in the same commit as their loans, so a
    later run resumes from the first incomplete fetch. ``fetches_per_commit`` trades off the work
    lost on interruption against the number of passes.
    """
    store = open_warehouse(spark, tables_dir, output_dir)
    parsed = parse_api_rows(read_table(spark, tables_dir, "api_rows"))
    load_new_fetches(store, parsed, fetches_per_commit=fetches_per_commit)
    return (
        store.read(JOURNAL)
        .select("fetch_id", *_COUNTS, "latest_eop")
        .orderBy("fetch_id")
    )


def backfill_warehouse(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all six tables from the full API archive and return countries with usage counts.

    New projects and countries are named as if the periods had been loaded chronologically,
    regardless of fetch order. Each table is registered as a view of the same name, and a later
    refresh resumes from the next fetch. Existing tables stay visible until the rebuild commits.
    """
    parsed = parse_api_rows(read_table(spark, tables_dir, "api_rows"))
    store = TableStore.for_job(spark, output_dir, "warehouse")
    archive = [store.link("api_rows")] if "api_rows" in store else []
    empty_ledger = Ledger(lambda table: create_empty_df(spark, TABLES[table]))
    with Scratch(spark) as scratch:
        classified = _classify_rows(
            parsed, parsed, empty_ledger["loans"], ["row_id"], scratch
        )
        max_fetch_df = classified.arrived.selectExpr("max(fetch_id)")
        actions = {
            **_build_writes(store, empty_ledger, classified, PERIOD),
            "newest": lambda: max_fetch_df.first()[0],
        }
        results = run_concurrently(spark, actions)
    notes = {_BACKFILLED: results["newest"]}
    commit_loans(
        store, results, replace=[results[QUARANTINE], *archive], notes=notes, reset=True
    )

    ledger = StoredLedger(store)
    ledger.create_views()
    usage_counts = (
        ledger["loans"]
        .groupBy("country_code")
        .agg(
            expr("count(*) AS n_loan_rows"),
            expr("count(DISTINCT project_id) AS n_projects"),
        )
    )
    countries = ledger["countries"].join(usage_counts, "country_code", "left")
    return countries.fillna(0, ["n_loan_rows", "n_projects"])


def load_new_fetches(
    store: TableStore,
    parsed: DataFrame,
    *,
    whole: bool = True,
    fetches_per_commit: int = 24,
) -> None:
    """Load parsed API rows not yet recorded in the journal, in ascending fetch order.

    If ``whole`` is false, the input may contain duplicate rows and partial fetches. Each fetch
    still ends up with a single journal entry that counts each of its rows once.
    """
    fetches = parsed.select("fetch_id").distinct()
    if store.notes.get(_BACKFILLED) is not None:
        fetches = fetches.filter(col("fetch_id") > store.notes[_BACKFILLED])
    if JOURNAL in store:
        fetches = fetches.join(
            store.read(JOURNAL).filter("is_whole"), "fetch_id", "left_anti"
        )
    for fetch_ids in batched(
        sorted(row.fetch_id for row in fetches.collect()), fetches_per_commit
    ):
        _load_fetches(store, parsed, set(fetch_ids), whole)
    if JOURNAL not in store:
        # No fetch has been journaled yet; an empty load creates the journal with its schema.
        _load_fetches(store, parsed, set(), whole)


def _load_fetches(
    store: TableStore, parsed: DataFrame, fetch_ids: set[int], whole: bool
) -> None:
    """Insert the first valid, complete row from these fetches for each key not yet in ``loans``.

    Late-arriving rows are inserted; restated values are skipped. Rejected rows and journal updates
    are committed atomically with the loans.
    """
    in_batch = col("fetch_id").isin(*fetch_ids)
    existing = StoredLedger(store)
    with Scratch(store.spark) as scratch:
        unprocessed = filter_unprocessed_rows(
            store, parsed.filter(in_batch), fetch_ids, scratch
        )
        rows_to_count = (
            unprocessed
            if whole
            else unprocessed.select(*API_IDS, PERIOD).dropDuplicates(list(API_IDS))
        )
        classified = _classify_rows(
            unprocessed, rows_to_count, existing["loans"], API_IDS, scratch
        )
        if not whole and JOURNAL in store and classified.arrived.isEmpty():
            return
        actions = _build_writes(store, existing, classified, "fetch_id")
        actions["memory"] = partial(remember, store, rows_to_count, fetch_ids, whole)
        results = run_concurrently(
            store.spark, {**actions, "latest": lambda: existing.latest_period}
        )
        projects, countries = (
            store.read_part(results[name]) for name in ("projects", "countries")
        )
        entries = store.with_stored(
            JOURNAL,
            _build_journal_entries(classified, projects, countries, results["latest"]),
        )
        journal = store.write(
            JOURNAL, _merge_journal_entries(entries, now_whole=in_batch & lit(whole))
        )
    state_update = results["memory"]
    commit_loans(
        store,
        results,
        append=[results[QUARANTINE], *state_update.append],
        replace=[journal, *state_update.replace],
        notes=state_update.notes,
    )


@dataclass(frozen=True)
class _ClassifiedRows:
    """Accepted and rejected rows, with input row counts per fetch and period."""

    arrived: DataFrame
    periods: list[date]
    accepted: DataFrame
    rejected: DataFrame


def _classify_rows(
    parsed: DataFrame,
    rows_to_count: DataFrame,
    loans: DataFrame,
    order: Sequence[str],
    scratch: Scratch,
) -> _ClassifiedRows:
    """Accept the first valid row, by ``order``, for each key that is not in ``loans``.

    Duplicate rows share a key, so the same step removes them. Input counts are computed from
    ``rows_to_count``, which only needs the ID and period columns.
    """
    agg_exprs = (
        "count(*) AS n_rows",
        "min(row_id) AS first_row_id",
        "max(row_id) AS last_row_id",
    )
    input_counts = scratch.table(
        rows_to_count.groupBy("fetch_id", PERIOD).agg(*map(expr, agg_exprs))
    )
    period_counts = dict(input_counts.groupBy(PERIOD).sum("n_rows").dropna().collect())
    periods = sorted(period_counts)
    new_rows = deduplicate_api_rows(parsed, order).join(
        filter_periods(loans, periods), LOAN_KEY, "left_anti"
    )
    if sum(period_counts.values()) > _MAX_MIXED_PERIODS * max(
        period_counts.values(), default=0
    ):
        new_rows = cluster_by_period(new_rows)
    with session_settings(parsed.sparkSession, _SMALL_PARTITION_SETTINGS):
        staged = scratch.table(new_rows)
    rejected = staged.filter("reason IS NOT NULL").selectExpr(
        *API_IDS, "reason", "record"
    )
    return _ClassifiedRows(
        input_counts, periods, staged.filter("reason IS NULL"), rejected
    )


def _build_writes(
    store: TableStore,
    existing: Ledger,
    classified: _ClassifiedRows,
    load_order_col: str,
) -> dict[str, Callable[[], Part]]:
    return {
        **build_table_writes(
            store, existing, classified.accepted, classified.periods, load_order_col
        ),
        QUARANTINE: lambda: store.write(QUARANTINE, classified.rejected),
    }


def _build_journal_entries(
    classified: _ClassifiedRows,
    projects: DataFrame,
    countries: DataFrame,
    previous_latest_period: date | None,
) -> DataFrame:
    """Build one journal entry per fetch, computing all counts in a single aggregation."""
    metric_dfs = [
        classified.arrived.drop(PERIOD),
        classified.rejected.selectExpr("fetch_id", "1 AS n_rejected"),
        classified.accepted.selectExpr("fetch_id", "1 AS n_inserted", PERIOD),
        projects.selectExpr("turn AS fetch_id", "1 AS new_projects"),
        countries.filter("turn IS NOT NULL").selectExpr(
            "turn AS fetch_id", "1 AS new_countries"
        ),
    ]
    count_cols = ("n_rows", "n_rejected", "n_inserted", "new_projects", "new_countries")
    count_exprs = [expr(f"nvl(sum({name}), 0) AS {name}") for name in count_cols]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    entries = unioned.groupBy("fetch_id").agg(
        *count_exprs, *_row_id_range_aggregates(), F.max(PERIOD).alias("newest")
    )
    running_max_period = F.max("newest").over(Window.orderBy("fetch_id"))
    return entries.select(
        "fetch_id",
        "n_rows",
        "n_rejected",
        expr("n_rows - n_rejected - n_inserted AS n_skipped"),
        "n_inserted",
        "new_projects",
        "new_countries",
        greatest(running_max_period, lit(previous_latest_period).cast(DATE)).alias(
            "latest_eop"
        ),
        "first_row_id",
        "last_row_id",
        lit(False).alias("is_whole"),
    )


def _merge_journal_entries(entries: DataFrame, now_whole: Column) -> DataFrame:
    """Merge entries from any number of loads into one journal entry per fetch."""
    return entries.groupBy("fetch_id").agg(
        *(F.sum(name).alias(name) for name in _COUNTS),
        F.max("latest_eop").alias("latest_eop"),
        *_row_id_range_aggregates(),
        bool_or(col("is_whole") | now_whole).alias("is_whole"),
    )


def _row_id_range_aggregates() -> list[Column]:
    return [
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
    ]
