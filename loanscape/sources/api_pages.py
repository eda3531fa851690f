"""Read the ledger from a paginated CSV endpoint, distributing requests across executors."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType

from loanscape.errors import FetchError
from loanscape.operators.ordered import add_running_totals
from loanscape.runtime import Scratch, materialize, observe_metrics
from loanscape.schema import API_COLUMNS, build_schema
from loanscape.sources import page_fetcher

cloudpickle.register_pickle_by_value(page_fetcher)

logger = logging.getLogger(__name__)

Saved = TypeVar("Saved")

# A batch requests one new page per this many already fetched, so few requests go past the end.
_BATCH_GROWTH_FACTOR = 4
# Limits the work lost when a fetch is killed, and the page numbers stored in its offset.
_MAX_PAGES_PER_BATCH = 20_000


@dataclass(frozen=True)
class PageRead:
    """The rows read, with counts of fetched rows dropped and pages skipped due to the row limit."""

    rows: DataFrame
    n_cut_off: int = 0
    n_pages_unread: int = 0


def read_pages(
    pages: DataFrame,
    url_template: str,
    *,
    limit: int | None = None,
    connections: int | None = None,
    timeout: float = 60,
) -> PageRead:
    """Fetch every listed page once.

    ``pages`` has one row per page, whose columns fill the placeholders in ``url_template``, as in
    ``https://host/ledger.csv?page={page_no}``. The result has those columns, ``record_no``
    within the page and the 33 fields as strings under their API names; empty fields are null.
    The read fails if a page is missing or has an unexpected header.

    ``connections`` is the maximum number of concurrent requests. ``limit`` keeps the first rows in
    page order and logs a warning on truncation. Fetching stops once the limit is exceeded.
    """
    page_cols, pages = pages.columns, pages.distinct()
    connections = connections or pages.sparkSession.sparkContext.defaultParallelism
    fetch_options = {
        "url_template": url_template,
        "header": API_COLUMNS,
        "timeout": timeout,
    }
    page_types = {column.name: column.dataType for column in pages.schema}
    api_types = dict.fromkeys(API_COLUMNS, StringType())
    schema = build_schema(**page_types, record_no=LongType(), **api_types)

    def fetch_records(page_batch: DataFrame) -> DataFrame:
        repartitioned = page_batch.select(page_cols).repartition(connections)
        return repartitioned.mapInArrow(
            partial(page_fetcher.fetch_pages, **fetch_options), schema
        )

    if limit is None:
        return PageRead(fetch_records(pages))
    with Scratch(pages.sparkSession) as scratch:
        numbered_pages = scratch.table(
            add_running_totals(pages, page_cols, {"n": "1"}, scratch)
        )
        n_pages, n_requested, n_rows, batches = numbered_pages.count(), 0, 0, []
        while not batches or n_requested < n_pages and n_rows <= limit:
            # Estimate the pages needed to exceed the limit from the average page size so far.
            batch_size = (
                math.ceil((limit + 1 - n_rows) * n_requested / n_rows)
                if n_rows
                else n_requested + 1
            )
            batch = numbered_pages.filter(
                col("running_n").between(n_requested + 1, n_requested + batch_size)
            )
            batches.append(scratch.table(fetch_records(batch)))
            n_requested, n_rows = (
                min(n_requested + batch_size, n_pages),
                n_rows + batches[-1].count(),
            )
        df = materialize(
            take_first_records(
                reduce(DataFrame.union, batches), page_cols, limit, scratch
            )
        )
    skipped_counts = max(n_rows - limit, 0), n_pages - n_requested
    if n_rows > limit:
        logger.warning(
            "the limit of %d rows cut off %d more and %d unread pages",
            limit,
            *skipped_counts,
        )
    return PageRead(df, *skipped_counts)


def take_first_records(
    df: DataFrame, page_cols: list[str], limit: int, scratch: Scratch
) -> DataFrame:
    """Return the first ``limit`` rows by page order, using page offsets to avoid a global sort."""
    running_counts = add_running_totals(
        df.groupBy(*page_cols).count(), page_cols, {"n": "count"}, scratch
    )
    page_limits = running_counts.selectExpr(
        *page_cols, f"{limit:d} - (running_n - count) AS room"
    ).filter("room > 0")
    return (
        df.join(scratch.table(page_limits), page_cols)
        .filter("record_no <= room")
        .drop("room")
    )


@dataclass(frozen=True)
class Endpoint:
    """Configuration for a paginated endpoint.

    The URL template must use ``{page_no}`` (1-based) or ``{offset}``, and may use ``{page_size}``.
    """

    url_template: str
    page_size: int
    connections: int
    timeout: float = 60

    def __post_init__(self) -> None:
        is_paginated = "{page_no" in self.url_template or "{offset" in self.url_template
        if self.page_size < 1 or not is_paginated:
            raise ValueError(
                "paging needs a page size, and {page_no} or {offset} in the URL"
            )


@dataclass(frozen=True)
class PageOffset:
    """Pagination state: the first ``n_asked`` pages are fetched, except those in ``missing``.

    ``last_page`` is the first page that is not full, once found, and has ``last_size`` records.
    """

    n_asked: int = 0
    missing: list[int] = field(default_factory=list)
    last_page: int | None = None
    last_size: int = 0
    last_filled: int = 0

    def next_pages(self, connections: int) -> list[int]:
        """Return the page numbers to request next, or an empty list when done.

        One page past the last is requested to confirm the end of the data.
        """
        if self.last_page:
            n_new_pages = int(self.last_page == self.n_asked)
        elif self.missing:
            n_new_pages = 0
        else:
            n_new_pages = min(
                max(connections, self.n_asked // _BATCH_GROWTH_FACTOR),
                _MAX_PAGES_PER_BATCH,
            )
        return [*self.missing, *range(self.n_asked + 1, self.n_asked + n_new_pages + 1)]


def fetch_page_batch(
    spark: SparkSession,
    endpoint: Endpoint,
    offset: PageOffset,
    save: Callable[[DataFrame], Saved],
) -> tuple[Saved, PageOffset, str | None]:
    """Fetch and ``save`` the next batch; return the save result, the new offset and any failure.

    Page statuses are collected as observed metrics during the write. Failures past the last page
    are ignored. Raises ``FetchError`` if a page exceeds the page size, or if records follow a
    page that is not full.
    """
    spark.dataSource.register(page_fetcher.PagedCsvDataSource)
    pages = offset.next_pages(endpoint.connections)
    options = {
        "header": ",".join(API_COLUMNS),
        "pages": ",".join(map(str, pages)),
    } | vars(endpoint)
    is_irregular = f"record_no IS NULL AND NOT n_records <=> {endpoint.page_size:d}"
    irregular_status = f"if({is_irregular}, struct(page_no, n_records, failure), NULL)"
    df, observation = observe_metrics(
        spark.read.load(format=page_fetcher.PagedCsvDataSource.name(), **options),
        f"to_json(collect_set({irregular_status})) AS odd",
        "nvl(max(if(n_records > 0, page_no, NULL)), 0) AS last_filled",
    )
    save_result = save(df.filter("record_no IS NOT NULL").drop("n_records", "failure"))

    irregular_pages = sorted(
        json.loads(observation.get["odd"]), key=lambda page: page["page_no"]
    )
    failures = {
        page["page_no"]: page["failure"]
        for page in irregular_pages
        if "failure" in page
    }
    page_sizes = {
        page["page_no"]: page["n_records"]
        for page in irregular_pages
        if "n_records" in page
    }
    if offset.last_page:
        page_sizes[offset.last_page] = offset.last_size
    last_nonempty_page = max(offset.last_filled, observation.get["last_filled"])
    for page_no, n_records in page_sizes.items():
        if n_records > endpoint.page_size or page_no < last_nonempty_page:
            raise FetchError(
                f"page {page_no} has {n_records} records, not {endpoint.page_size}"
            )
    last_page, last_size = min(page_sizes.items(), default=(None, 0))
    missing = [page_no for page_no in failures if not last_page or page_no < last_page]
    failure = f"page {missing[0]}: {failures[missing[0]]}" if missing else None
    n_requested = max(offset.n_asked, *pages)
    return (
        save_result,
        PageOffset(n_requested, missing, last_page, last_size, last_nonempty_page),
        failure,
    )
