"""Executor-side code for fetching pages from a paginated CSV endpoint.

This module is pickled by value for the executors and imports nothing else from the package.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from http.client import HTTPException

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_ATTEMPTS = 4
_RETRYABLE_STATUSES = (429, 500, 502, 503, 504)


def fetch_pages(
    batches: Iterator[pa.RecordBatch],
    url_template: str,
    header: list[str],
    timeout: float,
) -> Iterator[pa.RecordBatch]:
    """Fetch each page and yield batches of its input columns, record numbers and CSV fields."""
    for pages in batches:
        column_names = [*pages.schema.names, "record_no", *header]
        for index, page in enumerate(pages.to_pylist()):
            n_records = 0
            for batch in _read_page_batches(
                url_template.format(**page), header, timeout
            ):
                page_columns = [
                    pa.repeat(column[index], len(batch)) for column in pages.columns
                ]
                record_numbers = pa.array(
                    np.arange(n_records + 1, n_records + len(batch) + 1, dtype=np.int64)
                )
                yield pa.RecordBatch.from_arrays(
                    [*page_columns, record_numbers, *batch.columns], column_names
                )
                n_records += len(batch)


class PagedCsvDataSource(DataSource):
    """Spark data source for a paginated CSV endpoint, assigning pages round-robin to connections.

    The options are ``url_template``, ``header`` (comma-separated), ``page_size``, ``pages``
    (1-based, comma-separated), ``connections`` and ``timeout`` in seconds. Rows contain
    ``page_no``, ``record_no`` within the page and the CSV fields as strings.

    A page may be out of range, so a failed page does not fail the task. Instead, each page ends
    with a status row that has a null ``record_no`` and either ``n_records`` or ``failure``. Records
    are emitted only for pages that were read completely and do not exceed ``page_size``.
    """

    @classmethod
    def name(cls) -> str:
        return "ledger_pages"

    def schema(self) -> str:
        fields = ", ".join(
            f"`{name}` string" for name in self.options["header"].split(",")
        )
        return f"page_no int, record_no long, {fields}, n_records long, failure string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(dict(self.options), to_arrow_schema(schema))


class _PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self._options, self._schema = options, schema
        self._page_size = int(options["page_size"])

    def partitions(self) -> list[InputPartition]:
        pages = [int(page) for page in self._options["pages"].split(",")]
        n_tasks = min(int(self._options.get("connections", 8)), len(pages))
        return [
            InputPartition(pages[task_index::n_tasks]) for task_index in range(n_tasks)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for page_no in partition.value:
            try:
                batches, n_records = self._page(page_no)
                status = {"n_records": n_records}
            except (OSError, ValueError, HTTPException) as error:
                batches, status = [], {"failure": str(error)}
            yield from batches
            yield pa.RecordBatch.from_pylist(
                [{"page_no": page_no, **status}], self._schema
            )

    def _page(self, page_no: int) -> tuple[list[pa.RecordBatch], int]:
        page_size = self._page_size
        options = self._options
        params = {
            "page_no": page_no,
            "offset": (page_no - 1) * page_size,
            "page_size": page_size,
        }
        url = options["url_template"].format(**params)
        header = options["header"].split(",")
        batches, n_records = [], 0
        for batch in _read_page_batches(url, header, float(options.get("timeout", 60))):
            record_numbers = n_records + np.arange(1, len(batch) + 1)
            n_records += len(batch)
            if n_records <= page_size:
                null_columns = [
                    pa.nulls(len(batch), dtype) for dtype in self._schema.types[-2:]
                ]
                columns = [
                    np.full(len(batch), page_no, np.int32),
                    record_numbers,
                    *batch.columns,
                    *null_columns,
                ]
                batches.append(pa.record_batch(columns, self._schema.names))
        return batches if n_records <= page_size else [], n_records


def _read_page_batches(
    url: str, header: list[str], timeout: float
) -> Iterator[pa.RecordBatch]:
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(header, pa.string()),
        strings_can_be_null=True,
        null_values=[""],
    )
    with open_page(url, timeout) as response:
        reader = csv.open_csv(
            response,
            read_options=csv.ReadOptions(use_threads=False),
            parse_options=csv.ParseOptions(newlines_in_values=True),
            convert_options=convert_options,
        )
        if reader.schema.names != header:
            raise ValueError(f"page {url} has another header: {reader.schema.names}")
        yield from reader
        if getattr(response, "length", None):
            raise OSError(f"page {url} ended before its announced length")


def open_page(url: str, timeout: float):
    """Open a URL, retrying transient HTTP errors with exponential backoff."""
    for attempt in range(1, _MAX_ATTEMPTS + 1):
        try:
            return urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.URLError as error:
            if (
                attempt == _MAX_ATTEMPTS
                or getattr(error, "code", None) not in _RETRYABLE_STATUSES
            ):
                raise OSError(f"page {url} cannot be fetched: {error}") from error
            time.sleep(2**attempt)
