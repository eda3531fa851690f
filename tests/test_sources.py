"""Tests for CSV exports, API pages and the database. All rows and credentials are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
import random
import re
import urllib.error
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanscape import TableStore
from loanscape.errors import FetchError, LedgerError
from loanscape.plans.fetching import fetch_ledger
from loanscape.runtime import create_small_df
from loanscape.schema import API_COLUMNS
from loanscape.sources import database as jdbc
from loanscape.sources import page_fetcher
from loanscape.sources.api_pages import take_first_records, read_pages
from loanscape.sources.database import (
    Database,
    get_approval_date_range,
    read_staging,
    write_staging,
)
from loanscape.sources.store import read_table
from loanscape.streaming.loan_state import stream_current_loans
from tests.awkward_ledger import format_csv_line
from tests.small_ledger import make_api_row, make_loan_row
from tests.support import (
    InjectedFailure,
    make_table_df,
    stop_at_write,
    tuples,
    unordered,
)

EDGE_CASE_NAMES = [
    "NA",
    " a ",
    "a,b",
    '"',
    'a ""b',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#",
    "河𝟙",
]


@pytest.fixture
def hard_rows(spark):
    rows = [
        make_loan_row(
            f"LN{n}", project_name=name, board_approval_date=date(2000 + n, 1, 1)
        )
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    rows += [
        rows[0],
        {},
        make_loan_row(
            "LN", interest_rate=Decimal("0.000001"), loans_held=Decimal("-0.1")
        ),
    ]
    return make_table_df(spark, "import_data", rows)


@pytest.fixture
def endpoint(tmp_path) -> str:
    """Return a URL template for three pages with 2, 0 and 3 records."""
    for page, size in enumerate((2, 0, 3)):
        records = [
            [None, f"{page}-{n}", ' "NA"\n', "NA", *[""] * 29] for n in range(size)
        ]
        csv_text = "".join(
            f"{format_csv_line(fields)}\n" for fields in [API_COLUMNS, *records]
        )
        (tmp_path / f"{page}.csv").write_text(csv_text)
    (tmp_path / "7.csv").write_text("error\ntry again later\n")
    return tmp_path.as_uri() + "/{page}.csv"


def make_pages_df(spark, *page_numbers: int):
    return create_small_df(spark, [(page,) for page in page_numbers], "page int")


def test_read_pages_reads_each_page_once_and_preserves_raw_text(spark, endpoint):
    result = read_pages(make_pages_df(spark, 0, 1, 2, 2), endpoint)
    assert result.n_cut_off == 0
    assert unordered(result.rows.select(*API_COLUMNS[:5])) == [
        (None, loan_number, ' "NA"\n', "NA", None)
        for loan_number in ("0-0", "0-1", "2-0", "2-1", "2-2")
    ]


def test_row_limit_reports_truncated_row_count(spark, endpoint, caplog):
    result = read_pages(make_pages_df(spark, 2, 1, 0), endpoint, limit=3)
    assert unordered(result.rows.select("loan_number")) == [
        ("0-0",),
        ("0-1",),
        ("2-0",),
    ]
    assert result.n_cut_off == 2 and "cut off 2" in caplog.text
    assert read_pages(make_pages_df(spark, 0), endpoint, limit=2).n_cut_off == 0


def test_row_limit_skips_fetching_later_pages(spark, endpoint, caplog):
    result = read_pages(make_pages_df(spark, 0, 2, 5, 7), endpoint, limit=3)
    assert (result.rows.count(), result.n_cut_off, result.n_pages_unread) == (3, 2, 2)
    assert "2 unread pages" in caplog.text


@pytest.mark.parametrize(
    "page, message", [(5, "cannot be fetched"), (7, "another header")]
)
def test_missing_page_or_unexpected_header_raises(spark, endpoint, page, message):
    with pytest.raises(Exception, match=message):
        read_pages(make_pages_df(spark, 0, page), endpoint).rows.collect()


def test_row_limit_keeps_rows_distributed_across_partitions(spark, scratch):
    df = spark.range(0, 400, 1, 4).selectExpr(
        "id DIV 50 AS page", "id % 50 + 1 AS record_no"
    )
    limited_df = take_first_records(df, ["page"], 320, scratch).selectExpr(
        "page", "spark_partition_id()"
    )
    actual = tuples(limited_df)
    assert (
        len(actual) == 320
        and max(actual)[0] == 6
        and len({partition_id for _, partition_id in actual}) == 4
    )


def write_pages(folder: Path, *sizes: int | None) -> str:
    """Write pages of the given sizes, named by offset for a page size of 2; None skips a page."""
    folder.mkdir(exist_ok=True)
    for page, size in enumerate(sizes):
        if size is not None:
            rows = [make_api_row(2 * page + n) for n in range(size)]
            records = [
                API_COLUMNS,
                *([row[name] for name in API_COLUMNS] for row in rows),
            ]
            (folder / f"{2 * page}.csv").write_text(
                "".join(f"{format_csv_line(r)}\n" for r in records)
            )
    return folder.as_uri() + "/{offset}.csv"


def test_fetch_reads_all_pages_and_archives_atomically(spark, tmp_path):
    archive = str(tmp_path / "archive")
    state_path = str(tmp_path / "state")

    def fetch(url: str):
        return fetch_ledger(
            spark, archive, archive, url_template=url, page_size=2, connections=2
        )

    fetch(write_pages(tmp_path / "first", 2, 0))
    assert stream_current_loans(spark, archive, state_path).count() == 2
    second_url = write_pages(tmp_path / "second", 2, 2, 2, 2, 1)
    with stop_at_write("api_rows"), pytest.raises(InjectedFailure):
        fetch(second_url)
    actual = unordered(
        fetch(second_url).select("row_id", "fetch_id", "page_no", "loan_number")
    )
    assert actual == [(n + 3, 2, n // 2 + 1, f"LN{n}") for n in range(9)]
    assert read_table(spark, archive, "api_rows").count() == 11
    assert len(TableStore(spark, archive).superseded_folders()) == 1
    assert stream_current_loans(spark, archive, state_path).count() == 9


def test_fetch_archive_uses_zstd_compression(spark, tmp_path):
    archive = tmp_path / "archive"
    url = write_pages(tmp_path / "pages", 2, 1)
    fetch_ledger(
        spark, str(archive), str(archive), url_template=url, page_size=2, connections=2
    )
    footers = map(pq.read_metadata, archive.rglob("*.parquet"))
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_resumed_fetch_requests_only_missing_pages(spark, tmp_path):
    archive = str(tmp_path / "archive")
    pages_path = tmp_path / "pages"
    url = write_pages(pages_path, 2, 2, None, 2, 1)
    fetch = partial(
        fetch_ledger, spark, archive, archive, url_template=url, page_size=2
    )
    with pytest.raises(FetchError, match="stopped at page 3"):
        fetch(connections=2)
    assert "api_rows" not in TableStore(spark, archive)

    write_pages(pages_path, None, None, 2)
    for offset in (0, 2, 6):
        (pages_path / f"{offset}.csv").write_text("asked for twice\n")
    actual = unordered(fetch().select("row_id", "loan_number"))
    assert actual == [(n + 1, f"LN{n}") for n in range(9)]
    assert (
        read_table(spark, archive, "api_rows").select("fetched_at").distinct().count()
        == 1
    )


def test_fetch_restarts_after_resume_window_expires(spark, tmp_path):
    archive = str(tmp_path / "archive")
    url = write_pages(tmp_path / "pages", 2, 2)
    fetch = partial(
        fetch_ledger, spark, archive, archive, url_template=url, page_size=2
    )
    with pytest.raises(FetchError):
        fetch()
    write_pages(tmp_path / "pages", 1, 0)
    assert fetch(resume_within_hours=0).count() == 1


@pytest.mark.parametrize(
    "sizes, message",
    [
        ((2, 2), "cannot be fetched"),
        ((2, None, 1), "cannot be fetched"),
        ((2, 1, 2), "page 2 has 1 records"),
        ((3, 1), "page 1 has 3 records"),
    ],
)
def test_inconsistent_pagination_fails_without_archiving(
    spark, tmp_path, sizes, message
):
    archive = str(tmp_path / "archive")
    url = write_pages(tmp_path / "pages", *sizes)
    with pytest.raises(FetchError, match=message):
        fetch_ledger(
            spark, archive, archive, url_template=url, page_size=2, connections=2
        )
    assert "api_rows" not in TableStore(spark, archive)


def test_transient_http_errors_are_retried_with_backoff(monkeypatch):
    status_codes, delays = [503, 429], []

    def fake_urlopen(url, timeout):
        if status_codes:
            raise urllib.error.HTTPError(url, status_codes.pop(), "busy", {}, None)
        return io.BytesIO(b"page")

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setattr("time.sleep", delays.append)
    assert page_fetcher.open_page("https://ledger.example/1.csv", 1).read() == b"page"
    assert delays == [2, 4]


def test_staging_table_is_overwritten_and_round_trips(spark, hard_rows):
    database = Database.from_session(spark)
    for _ in range(2):
        write_staging(hard_rows, database, "staged")
    actual_df = read_staging(
        spark, database, "staged", get_approval_date_range(hard_rows)
    )
    assert actual_df.rdd.getNumPartitions() == database.connections
    assert actual_df.dtypes == hard_rows.dtypes
    assert unordered(actual_df) == unordered(hard_rows)


def test_task_retry_rewrites_only_affected_slice(spark, hard_rows, monkeypatch):
    database = Database.from_session(spark)
    original_insert = jdbc._insert
    slices_written = []

    def insert_with_task_retry(sliced_df, *args) -> None:
        slices_written.append(
            {slice_no for (slice_no,) in tuples(sliced_df.select("slice_no"))}
        )
        original_insert(sliced_df, *args)
        if len(slices_written) == 1:
            original_insert(sliced_df.filter("slice_no = 0"), *args)

    monkeypatch.setattr(jdbc, "_insert", insert_with_task_retry)
    write_staging(hard_rows.coalesce(1), database, "retried")
    assert slices_written == [set(range(database.connections)), {0}]
    assert unordered(read_staging(spark, database, "retried")) == unordered(hard_rows)


def test_failed_write_keeps_existing_table_and_drops_temp_tables(
    spark, hard_rows, monkeypatch
):
    database = Database.from_session(spark)
    original_insert = jdbc._insert
    write_staging(hard_rows, database, "guarded")
    monkeypatch.setattr(
        jdbc, "_insert", lambda df, *args: original_insert(df.union(df), *args)
    )
    with pytest.raises(LedgerError, match="never held"):
        write_staging(hard_rows.limit(1), database, "guarded")
    assert unordered(read_staging(spark, database, "guarded")) == unordered(hard_rows)
    tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tablename LIKE 'GUARDED%') listed"
    )
    assert tuples(read_staging(spark, database, tables_query)) == [("GUARDED",)]


def test_partial_table_swap_is_rolled_back_when_ddl_autocommits(
    spark, hard_rows, monkeypatch
):
    database = Database.from_session(spark)
    original_execute = jdbc._JdbcClient.execute
    for _ in range(2):
        write_staging(hard_rows, database, "swapped")

    def autocommit_and_fail_mid_swap(client, *statements: str) -> None:
        for statement in statements:
            if re.fullmatch("RENAME TABLE swapped_[0-9a-f]+ TO swapped", statement):
                raise InjectedFailure(statement)
            original_execute(client, statement)

    monkeypatch.setattr(jdbc._JdbcClient, "execute", autocommit_and_fail_mid_swap)
    with pytest.raises(InjectedFailure):
        write_staging(hard_rows.limit(1), database, "swapped")
    assert unordered(read_staging(spark, database, "swapped")) == unordered(hard_rows)
    tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tablename LIKE 'SWAPPED%') listed"
    )
    assert tuples(read_staging(spark, database, tables_query)) == [("SWAPPED",)]


@pytest.mark.parametrize(
    "kind, statements",
    [
        ("mysql", ["RENAME TABLE s.t TO s.old, s.new TO s.t"]),
        ("sqlserver", ["EXEC sp_rename 's.t', 'old'", "EXEC sp_rename 's.new', 't'"]),
        (
            "postgresql",
            ["ALTER TABLE s.t RENAME TO old", "ALTER TABLE s.new RENAME TO t"],
        ),
    ],
)
def test_table_swap_uses_dialect_specific_sql(kind, statements):
    assert (
        Database(f"jdbc:{kind}://db.example").swapping("s.t", "s.new", "s.old")
        == statements
    )


def test_database_is_configured_from_spark_conf(spark, setting):
    setting("spark.loanscape.database.url", "jdbc:mysql://db.example/ledger")
    setting("spark.loanscape.database.password", "made-up-password")
    database = Database.from_session(spark)
    assert database.jdbc_options("staged")["password"] == "made-up-password"
    assert "made-up-password" not in repr(database)
    assert (
        "country_code VARCHAR(2)"
        in database.column_type_options()["createTableColumnTypes"]
    )
    assert (
        database.renaming("ledger.new", "ledger.old")
        == "RENAME TABLE ledger.new TO ledger.old"
    )
