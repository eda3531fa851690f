"""Ingest the ledger from the publisher's API into the raw archive.

Pages are fetched in batches of increasing size. Each batch is committed to a working table along
with the page offset, so a failed or killed fetch requests only the missing pages on restart. The
final commit reassigns the working table's directories to the archive without rewriting them.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from loanscape.errors import FetchError, MissingTableError
from loanscape.schema import API_COLUMNS, TABLES
from loanscape.sources.api_pages import Endpoint, PageOffset, fetch_page_batch
from loanscape.sources.store import Part, TableStore

_ARCHIVE = "api_rows"
# Names both the working table and the commit note that checkpoints an unfinished fetch.
_UNFINISHED_FETCH = "unfinished_fetch"


def fetch_ledger(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    url_template: str,
    page_size: int = 10_000,
    connections: int | None = None,
    resume_within_hours: int = 12,
) -> DataFrame:
    """Ingest all of an endpoint's pages into ``api_rows`` as a new fetch; return the written rows.

    ``url_template`` uses ``{page_no}`` (1-based) or ``{offset}``, and may use ``{page_size}``.
    Pagination stops at the first short page. The archive in ``output_dir`` starts as a copy of the
    one in ``tables_dir``, if any, and the fetch is appended to it atomically.

    An unfinished fetch of the same endpoint is resumed within ``resume_within_hours`` of its start;
    after that, the publisher may have changed the ledger. Inconsistent pages are discarded.
    """
    connections = connections or spark.sparkContext.defaultParallelism
    endpoint = Endpoint(url_template, page_size, connections)
    store = TableStore.for_job(spark, output_dir, "archive")
    archive = _get_archive(
        store if _ARCHIVE in store else TableStore(spark, tables_dir)
    )
    max_ids = store.read_part(archive).selectExpr(
        "nvl(max(fetch_id), 0)", "nvl(max(row_id), 0)"
    )
    max_fetch_id, max_row_id = max_ids.first()

    # The URL may contain credentials, so the checkpoint stores only a hash of it.
    fingerprint = hashlib.sha256(
        f"{url_template} {page_size} {max_fetch_id} {max_row_id}".encode()
    )
    checkpoint = store.notes.get(_UNFINISHED_FETCH)
    is_recent = (
        checkpoint and time.time() - checkpoint["began"] < 3600 * resume_within_hours
    )
    if not is_recent or checkpoint["identity"] != fingerprint.hexdigest():
        checkpoint = {
            "identity": fingerprint.hexdigest(),
            "began": int(time.time()),
            "offset": {},
        }

    def write_batch(records: DataFrame) -> Part:
        rows = records.selectExpr(
            f"{max_row_id}L + (page_no - 1L) * {page_size:d} + record_no AS row_id",
            f"{max_fetch_id + 1}L AS fetch_id",
            f"timestamp_seconds({checkpoint['began']}) AS fetched_at",
            "page_no",
            "record_no",
            *API_COLUMNS,
        )
        # Raw text is retained indefinitely and rarely read, so it uses stronger compression.
        return replace(
            store.write(_ARCHIVE, rows, compression="zstd"), table=_UNFINISHED_FETCH
        )

    _fetch_missing_pages(store, endpoint, checkpoint, write_batch)
    fetched_part = store.link(_UNFINISHED_FETCH)
    store.commit(
        replace=[archive, replace(fetched_part, folders=())],
        append=[replace(fetched_part, table=_ARCHIVE)],
        notes={_UNFINISHED_FETCH: None},
    )
    fetched = store.read_part(fetched_part)
    return fetched.select("fetch_id", "page_no", "record_no", "row_id", *API_COLUMNS)


def _fetch_missing_pages(
    store: TableStore,
    endpoint: Endpoint,
    checkpoint: dict,
    write: Callable[[DataFrame], Part],
) -> None:
    offset = PageOffset(**checkpoint["offset"])
    while offset.next_pages(endpoint.connections):
        committed_folders = (
            store.link(_UNFINISHED_FETCH).folders if offset.n_asked else ()
        )
        try:
            batch_part, offset, failure = fetch_page_batch(
                store.spark, endpoint, offset, write
            )
        except FetchError:
            store.commit(notes={_UNFINISHED_FETCH: None})
            raise
        part = replace(batch_part, folders=(*committed_folders, *batch_part.folders))
        store.commit(
            replace=[part],
            notes={_UNFINISHED_FETCH: {**checkpoint, "offset": asdict(offset)}},
        )
        if failure:
            raise FetchError(f"the fetch stopped at {failure}")


def _get_archive(store: TableStore) -> Part:
    try:
        return store.link(_ARCHIVE)
    except MissingTableError:
        return Part(_ARCHIVE, TABLES[_ARCHIVE])
