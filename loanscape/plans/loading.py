"""Load the staged batch into the six stored tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from loanscape.ledger import Ledger
from loanscape.operators.admission import (
    STRICT_RULES,
    classify_keys,
    get_rejected_rows,
    find_strict_violations,
)
from loanscape.operators.assembly import assemble
from loanscape.operators.dimensions import upsert_countries, find_new_projects
from loanscape.operators.keys import PRESENCE_FLAGS, get_key_presence
from loanscape.operators.periods import cluster_by_period, filter_periods
from loanscape.plans.inserting import commit_loans, build_table_writes
from loanscape.runtime import (
    Scratch,
    run_concurrently,
    observe_metrics,
    create_small_df,
)
from loanscape.schema import HISTORY_TABLES, PERIOD, SATELLITES, STAGING_COLUMNS
from loanscape.sources.store import Part, TableStore, read_table
from loanscape.sources.warehouse import commit_tables, open_warehouse

logger = logging.getLogger(__name__)

# These metrics are observed while the classified keys are written, avoiding an extra Spark job.
_ADMISSION_METRICS = (
    "count_if(verdict = 'accepted') AS accepted",
    "nvl(sum(if(verdict = 'accepted', n_rows - 1, 0)), 0) AS repeated",
    "nvl(sum(if(verdict = 'skipped', n_rows, 0)), 0) AS skipped",
)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts by load outcome; the four counts sum to the batch size."""

    accepted: int
    repeated: int
    skipped: int
    quarantined: int


@dataclass(frozen=True)
class LoadResult:
    """A completed load's row counts and the written tables, filtered to the inserted loans."""

    counts: LoadCounts
    added: Ledger


def load_snapshot(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load the staged batch; return the accepted rows read from the warehouse."""
    store = open_warehouse(spark, tables_dir, output_dir)
    return assemble(
        load_batch(store, read_table(spark, tables_dir, "import_data")).added
    )


def load_snapshot_strict(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staged batch only if all constraints pass; return the violation count per rule.

    Violations are written to ``load_violations``. All six tables are committed atomically, so an
    interrupted load leaves no partial data that a retry would mistake for existing keys.
    """
    store = open_warehouse(spark, tables_dir, output_dir)
    batch = read_table(spark, tables_dir, "import_data")
    with Scratch(spark) as scratch:
        violations = find_strict_violations(batch, Ledger(store.read), scratch)
        store.commit(replace=[store.write("load_violations", violations)])
    violation_counts = dict(
        store.read("load_violations").groupBy("rule").count().collect()
    )
    if not violation_counts:
        load_batch(store, batch, in_one_commit=True)
    results = [
        (rule, violation_counts.get(rule, 0), not violation_counts)
        for rule in STRICT_RULES
    ]
    return create_small_df(spark, results, "rule string, n_rows bigint, loaded boolean")


def merge_projects(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the staged batch's new projects; return the full table with an ``is_new`` flag."""
    store = open_warehouse(spark, tables_dir, output_dir)
    existing = store.read("projects")
    new_rows = find_new_projects(
        existing, read_table(spark, tables_dir, "import_data")
    ).drop("turn")
    part = store.write("projects", new_rows.sortWithinPartitions("project_id"))
    commit_tables(store, append=[part])
    inserted = store.read_part(part).withColumn("is_new", lit(True))
    return existing.withColumn("is_new", lit(False)).unionByName(inserted)


def merge_countries(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the staged batch's new countries and flag its guarantors; return the full table."""
    store = open_warehouse(spark, tables_dir, output_dir)
    merged = upsert_countries(
        store.read("countries"), read_table(spark, tables_dir, "import_data")
    )
    part = store.write("countries", merged.drop("turn"))
    commit_tables(store, replace=[part])
    return store.read_part(part)


def load_batch(
    store: TableStore, batch: DataFrame, in_one_commit: bool = False
) -> LoadResult:
    """Load staging rows into a warehouse idempotently, so reruns and retries add no duplicates.

    Incomplete rows and conflicting rows for the same key go to ``load_quarantine``. Identical rows
    are deduplicated, and keys already in ``loans`` are skipped. Unless ``in_one_commit`` is set,
    each satellite is committed once written, so an interrupted load keeps that progress.
    """

    def write_and_commit(write: Callable[[], Part]) -> None:
        store.commit(append=[write()])

    batch = batch.selectExpr(*STAGING_COLUMNS)
    ledger = Ledger(store.read)
    rows_per_period = dict(batch.groupBy(PERIOD).count().collect())
    periods = sorted(filter(None, rows_per_period))
    with Scratch(store.spark) as scratch:
        classified = classify_keys(
            batch, filter_periods(ledger["loans"], periods), scratch
        )
        observed, metrics = observe_metrics(
            cluster_by_period(classified), *_ADMISSION_METRICS
        )
        outcomes = scratch.table(observed)
        writes = build_table_writes(
            store, ledger, outcomes.filter("verdict = 'accepted'"), periods
        )
        if not in_one_commit:
            writes |= {
                table: partial(write_and_commit, writes[table]) for table in SATELLITES
            }
        writes["quarantine"] = lambda: store.write(
            "load_quarantine", get_rejected_rows(batch, outcomes)
        )
        parts = run_concurrently(store.spark, writes)
    n_rejected = sum(rows_per_period.values()) - sum(metrics.get.values())
    counts = LoadCounts(**metrics.get, quarantined=n_rejected)
    commit_loans(
        store, parts, replace=[parts["quarantine"]], notes={"last_load": asdict(counts)}
    )
    logger.info("loaded into %s: %s", store.root, counts)

    def read_inserted(table: str) -> DataFrame:
        rows = (
            store.read_part(parts["loans"]) if table == "loans" else store.read(table)
        )
        return filter_periods(rows, periods) if table in SATELLITES else rows

    return LoadResult(counts, Ledger(read_inserted))


def load_progress(before: Ledger, after: Ledger) -> DataFrame:
    """Count rows before and after a load, and remaining orphans, per history table and period."""
    dfs = [
        before[name].selectExpr(f"'{name}' AS table_name", PERIOD)
        for name in HISTORY_TABLES
    ]
    counts_before = reduce(DataFrame.union, dfs).groupBy("table_name", PERIOD).count()
    stack_args = ", ".join(
        f"'{table}', {flag}" for table, flag in PRESENCE_FLAGS.items()
    )
    counts_after = (
        get_key_presence(after)
        .selectExpr(PERIOD, "in_loans", f"stack(4, {stack_args}) AS (table_name, held)")
        .filter("held")
        .groupBy("table_name", PERIOD)
        .agg(expr("count(*) AS rows_after"), expr("count_if(NOT in_loans) AS orphans"))
    )
    return counts_after.join(counts_before, ["table_name", PERIOD], "left").selectExpr(
        "table_name",
        PERIOD,
        "nvl(count, 0) AS rows_before",
        "rows_after - nvl(count, 0) AS rows_added",
        "rows_after",
        "orphans AS rows_without_loan",
    )
