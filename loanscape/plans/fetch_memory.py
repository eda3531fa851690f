"""Deduplication state for streamed fetches, so that no row is counted twice.

A stream cannot tell when a fetch is complete, and any file may be redelivered. The latest fetch's
row ids are therefore retained until a later fetch is committed. The earlier fetch is then closed,
leaving only its journal entry with its row id range. This bounds the state to one fetch, however
many have been processed. Late-arriving rows of a closed fetch are still loaded.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from loanscape.operators.cleaning import API_IDS, reject_incomplete
from loanscape.operators.periods import filter_periods, collect_periods
from loanscape.runtime import Scratch
from loanscape.schema import LOAN_KEY
from loanscape.sources.store import Part, TableStore

JOURNAL = "fetch_journal"
QUARANTINE = "fetch_quarantine"
OPEN_ROWS = "open_fetch_rows"
_LATEST_FETCH_ID_KEY = "newest_fetch_id"


@dataclass(frozen=True)
class FetchStateUpdate:
    """Deduplication state changes that a load must commit atomically with its rows."""

    replace: list[Part] = field(default_factory=list)
    append: list[Part] = field(default_factory=list)
    notes: dict[str, int] = field(default_factory=dict)


def filter_unprocessed_rows(
    store: TableStore, parsed: DataFrame, fetch_ids: Collection[int], scratch: Scratch
) -> DataFrame:
    """Return the parsed rows of the given fetches that the journal has not yet counted.

    A row of a closed fetch is new if it is outside that fetch's row id range, and already processed
    if it is in a range without gaps. In a range with gaps, it is new if it adds a loan key or a
    rejection, so the journal can only miss late-arriving rows that would have been skipped anyway.
    """
    if JOURNAL not in store:
        return parsed
    entries = store.read(JOURNAL).filter(col("fetch_id").isin(*fetch_ids)).collect()
    closed = [
        entry
        for entry in entries
        if entry.fetch_id != store.notes.get(_LATEST_FETCH_ID_KEY)
    ]
    with_gaps = [
        entry
        for entry in closed
        if entry.n_rows <= entry.last_row_id - entry.first_row_id
    ]

    rows = parsed.filter(~_within_spans(closed))
    if len(closed) < len(entries):
        rows = rows.join(store.read(OPEN_ROWS), list(API_IDS), "left_anti")
    if with_gaps:
        candidates = scratch.table(
            reject_incomplete(parsed.filter(_within_spans(with_gaps)))
        )
        valid = candidates.filter("reason IS NULL")
        rejected = candidates.filter("reason IS NOT NULL")
        loans = filter_periods(store.read("loans"), collect_periods(valid))
        rows = rows.unionByName(valid.join(loans, LOAN_KEY, "left_anti"))
        rows = rows.unionByName(
            rejected.join(store.read(QUARANTINE), list(API_IDS), "left_anti")
        )
    return rows


def remember(
    store: TableStore, counted: DataFrame, fetch_ids: Collection[int], whole: bool
) -> FetchStateUpdate:
    """Build a state update that keeps the latest fetch's ``counted`` ids and evicts older ones."""
    previous_id = store.notes.get(_LATEST_FETCH_ID_KEY)
    if not fetch_ids or previous_id is not None and max(fetch_ids) < previous_id:
        return FetchStateUpdate()
    latest_id = max(fetch_ids)
    ids = counted.filter(col("fetch_id") == latest_id).select(*API_IDS)
    if whole:
        return FetchStateUpdate(
            replace=[Part(OPEN_ROWS, ids.schema)],
            notes={_LATEST_FETCH_ID_KEY: latest_id},
        )
    if latest_id == previous_id:
        return FetchStateUpdate(append=[store.write(OPEN_ROWS, ids)])
    return FetchStateUpdate(
        replace=[store.write(OPEN_ROWS, ids)], notes={_LATEST_FETCH_ID_KEY: latest_id}
    )


def _within_spans(entries: Iterable[Row]) -> Column:
    fetch_id = col("fetch_id")
    row_id = col("row_id")
    predicates = (
        (fetch_id == entry.fetch_id)
        & row_id.between(entry.first_row_id, entry.last_row_id)
        for entry in entries
    )
    return reduce(or_, predicates, lit(False))
