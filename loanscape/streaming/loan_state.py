"""Incremental tables built from cleaned API rows: period totals, current loans and status changes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, lit

from loanscape.functions.measures import (
    AMOUNTS,
    HEADLINE_MEASURES,
    grand_totals,
    totals,
)
from loanscape.functions.text import lowercase_column
from loanscape.operators.cleaning import (
    filter_clean_rows,
    filter_complete_rows,
    parse_api_rows,
)
from loanscape.operators.periods import (
    cluster_by_period,
    filter_periods,
    exclude_periods,
    collect_periods,
)
from loanscape.operators.picking import first_per_key, last_per_key
from loanscape.runtime import Scratch, run_concurrently
from loanscape.schema import LOAN_KEY, PERIOD
from loanscape.sources.partitions import without_periods, write_history
from loanscape.sources.store import Part, TableStore
from loanscape.streaming.runner import (
    process_available_batches,
    stage_and_finalize_batches,
    read_landing_stream,
)


def stream_period_kpis(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain totals per period and country, counting only the first row of each loan key."""
    store = TableStore.for_job(spark, output_dir, "streams")
    api_rows = read_landing_stream(spark, tables_dir, "api_rows", files_per_batch)
    process_available_batches(api_rows, store, "period_totals", _add_to_totals)
    return store.read("period_totals")


def stream_current_loans(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each loan's latest state, applying corrections and ignoring stale snapshots."""
    store = TableStore.for_job(spark, output_dir, "streams")
    api_rows = read_landing_stream(spark, tables_dir, "api_rows", files_per_batch)
    stage_and_finalize_batches(
        api_rows, store, "current_loans", _get_latest_states, _upsert_current
    )
    return store.read("current_loans")


def stream_status_changes(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an event whenever a newer snapshot changes a loan's status.

    If a row arrives out of order in a later run, the events for its loan are recomputed.
    """
    store = TableStore.for_job(spark, output_dir, "streams")
    api_rows = read_landing_stream(spark, tables_dir, "api_rows", files_per_batch)
    stage_and_finalize_batches(
        api_rows, store, "status_changes", _get_first_statuses, _record_status_changes
    )
    return store.read("status_changes")


def _add_to_totals(
    store: TableStore, api_rows: DataFrame, notes: Mapping[str, object]
) -> None:
    """Append the batch's new loan keys to ``counted_rows`` and add their sums to the totals.

    A late-arriving row replaces an already counted row with the same key and a higher id. Only
    the periods affected by such a replacement are re-aggregated.
    """
    amounts = [AMOUNTS[name] for name in HEADLINE_MEASURES]
    valid_rows = _parse_valid_rows(api_rows).selectExpr(
        *LOAN_KEY, "row_id", "country_code", *amounts
    )
    stored = store.with_stored("counted_rows", valid_rows.filter("false"))
    with Scratch(store.spark) as scratch:
        deduplicated = scratch.table(first_per_key(valid_rows, LOAN_KEY, ["row_id"]))
        stored_keys = filter_periods(stored, collect_periods(deduplicated)).selectExpr(
            *LOAN_KEY, "row_id AS rival"
        )
        upserts = scratch.table(
            deduplicated.join(stored_keys, LOAN_KEY, "left").filter(
                "rival IS NULL OR row_id < rival"
            )
        )
        corrected_periods = collect_periods(upserts.filter("rival IS NOT NULL"))
        unchanged_rows = filter_periods(stored, corrected_periods).join(
            upserts, LOAN_KEY, "left_anti"
        )
        rows_to_count = cluster_by_period(
            unchanged_rows.unionByName(upserts.drop("rival"))
        )
        counted_part = write_history(store, "counted_rows", rows_to_count)

    group_keys = [PERIOD, "country_code"]
    batch_totals = (
        store.read_part(counted_part)
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS total_loans"),
            *totals(*HEADLINE_MEASURES),
            lit(True).alias("is_new"),
        )
    )
    updated_totals = (
        store.with_stored("period_totals", batch_totals)
        .filter(col("is_new") | ~col(PERIOD).isin(corrected_periods))
        .groupBy(*group_keys)
        .agg(expr("sum(total_loans) AS total_loans"), *grand_totals(*HEADLINE_MEASURES))
    )
    retained_parts = (
        [without_periods(store, "counted_rows", corrected_periods)]
        if corrected_periods
        else []
    )
    replacement_parts = [*retained_parts, store.write("period_totals", updated_totals)]
    store.commit(replace=replacement_parts, append=[counted_part], notes=notes)


def _get_latest_states(api_rows: DataFrame) -> DataFrame:
    states = _parse_valid_rows(api_rows).selectExpr(
        "loan_number",
        "row_id",
        PERIOD,
        "country_code",
        "project_id",
        "loan_status",
        "disbursed_amount",
        "borrowers_obligation",
    )
    return _get_latest_per_loan(states)


def _upsert_current(store: TableStore, states: DataFrame) -> None:
    """Upsert the states into ``current_loans``, skipping the write if all are duplicates or stale."""
    if "current_loans" in store:
        current = store.read("current_loans")
        version_expr = f"struct({PERIOD}, row_id)"
        stored_versions = current.selectExpr(
            "loan_number AS known", f"{version_expr} AS reached"
        )
        is_outdated = expr(f"loan_number = known AND {version_expr} <= reached")
        if states.join(stored_versions, is_outdated, "left_anti").isEmpty():
            return
    latest_states = _get_latest_per_loan(store.with_stored("current_loans", states))
    store.commit(replace=[store.write("current_loans", latest_states)])


def _get_latest_per_loan(states: DataFrame) -> DataFrame:
    return last_per_key(states, ["loan_number"], [PERIOD, "row_id"])


def _get_first_statuses(api_rows: DataFrame) -> DataFrame:
    """Return the first status per loan key, as only it can advance the loan to a new period."""
    valid_rows = _parse_valid_rows(api_rows).filter("loan_status IS NOT NULL")
    statuses = valid_rows.select(*LOAN_KEY, "row_id", lowercase_column("loan_status"))
    return first_per_key(statuses, LOAN_KEY, ["row_id"])


def _record_status_changes(store: TableStore, arrived: DataFrame) -> None:
    """Append events for the incoming statuses to ``status_changes`` and update ``last_statuses``.

    Rows that cannot advance their loan to a later period, such as redelivered rows, are dropped
    first; if none remain, nothing is written. ``status_history`` retains every row that has
    advanced a loan, so that events can be recomputed when rows arrive out of order.
    """
    empty_df = arrived.filter("false")
    last, history = (
        store.with_stored(t, empty_df) for t in ("last_statuses", "status_history")
    )
    with Scratch(store.spark) as scratch:
        candidates = _filter_candidate_advances(arrived, last, history, scratch)
        if "status_changes" in store and candidates.isEmpty():
            return
        late_loans = scratch.table(
            candidates.filter("is_late").select("loan_number").distinct()
        )
        in_order = late_loans.isEmpty()
        stored_rows = (
            last
            if in_order
            else last.unionByName(history.join(late_loans, "loan_number", "semi"))
        )
        new_rows = candidates.drop("is_late").withColumn("is_new", lit(True))
        advances = scratch.table(
            _find_period_advances(
                new_rows.unionByName(stored_rows, allowMissingColumns=True)
            )
        )
        events = advances.filter("old_status != loan_status").selectExpr(
            "row_id",
            "loan_number",
            "previous_period",
            PERIOD,
            "old_status",
            "loan_status AS new_status",
        )
        retained_parts = []
        if not in_order:
            events, rewritten_periods = _compute_late_corrections(
                events, store.read("status_changes"), late_loans
            )
            retained_parts = [
                without_periods(store, "status_changes", rewritten_periods)
            ]

        def write_advances(table: str, flag_column: str) -> Part:
            return store.write(
                table, advances.filter(flag_column).select(arrived.columns)
            )

        writes = {
            "events": partial(
                write_history, store, "status_changes", cluster_by_period(events)
            ),
            "history": partial(write_advances, "status_history", "is_new"),
            "last": partial(write_advances, "last_statuses", "is_last"),
        }
        *appended_parts, last_statuses_part = run_concurrently(
            store.spark, writes
        ).values()
    store.commit(replace=[*retained_parts, last_statuses_part], append=appended_parts)


def _filter_candidate_advances(
    arrived: DataFrame, last: DataFrame, history: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the incoming rows not preceded by a stored row with the same or a later period.

    Checking the loan's last stored row is enough unless the incoming row has a lower id
    (``is_late``). The history is read only for those late rows.
    """

    def select_known_keys(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "loan_number AS known", "row_id AS known_id", f"{PERIOD} AS reached"
        )

    same_loan = expr("loan_number = known")
    is_superseded = expr(f"known_id <= row_id AND reached >= {PERIOD}")
    candidates = scratch.table(
        arrived.join(select_known_keys(last), same_loan, "left")
        .filter(col("known").isNull() | ~is_superseded)
        .selectExpr(*arrived.columns, "nvl(row_id < known_id, false) AS is_late")
    )
    if candidates.filter("is_late").isEmpty():
        return candidates
    late_candidates = candidates.filter("is_late").join(
        select_known_keys(history), same_loan & is_superseded, "left_anti"
    )
    return scratch.table(candidates.filter("NOT is_late").union(late_candidates))


def _compute_late_corrections(
    events: DataFrame, stored_events: DataFrame, late_loans: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return the events to write and the periods to overwrite, given all events of ``late_loans``.

    Only periods containing an invalidated event are overwritten; the others are appended to.
    """
    previous_events = stored_events.join(late_loans, "loan_number", "left_semi").select(
        events.columns
    )
    rewritten_periods = collect_periods(previous_events.subtract(events))
    unaffected_events = filter_periods(stored_events, rewritten_periods).join(
        late_loans, "loan_number", "left_anti"
    )
    return (
        events.subtract(
            exclude_periods(previous_events, rewritten_periods)
        ).unionByName(unaffected_events),
        rewritten_periods,
    )


def _find_period_advances(statuses: DataFrame) -> DataFrame:
    """Return the rows that advance a loan's latest period, with the previous period and status.

    Rows are deduplicated by loan key first, so the window sees one row per period.
    """
    arrival_window = Window.partitionBy("loan_number").orderBy("row_id")
    max_prior_period = F.max(PERIOD).over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_per_key(statuses, LOAN_KEY, ["row_id", "is_new"])
        .withColumn("previous_period", max_prior_period)
        .filter(f"previous_period IS NULL OR {PERIOD} > previous_period")
        .withColumns(
            {
                "old_status": lag("loan_status").over(arrival_window),
                "is_last": lead(PERIOD).over(arrival_window).isNull(),
            }
        )
    )


def _parse_valid_rows(api_rows: DataFrame) -> DataFrame:
    return filter_complete_rows(filter_clean_rows(parse_api_rows(api_rows)))
