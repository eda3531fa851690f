"""Tests for reading maximum dates from Parquet footers, including misleading or missing statistics."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from loanscape import Ledger
from loanscape.plans.maintenance import compact_warehouse
from loanscape.reports.queries import loans_year_to_date
from loanscape.schema import TABLES
from loanscape.sources.footers import read_with_aggregate_pushdown
from tests.small_ledger import APRIL, MAY, make_loan_row
from tests.support import (
    make_arrow_table,
    count_started_jobs,
    get_query_plan,
    tuples,
    write_tables,
)

MAX_DATE = date(2024, 2, 1)
ROWS = [
    make_loan_row(
        "gone",
        APRIL,
        board_approval_date=MAX_DATE,
        agreement_signing_date=date(1990, 1, 1),
    ),
    make_loan_row("A", MAY, board_approval_date=date(2023, 1, 1)),
]


def test_max_is_pushed_down_without_changing_caller_session(spark, awkward, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    df = read_with_aggregate_pushdown(
        spark, [f"{awkward}/loan_dates.parquet"], TABLES["loan_dates"]
    )
    plan = get_query_plan(df.selectExpr("max(board_approval_date)"))
    assert "PushedAggregation: [MAX(board_approval_date)]" in plan
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_latest_period_of_single_parquet_file_takes_one_job(spark, awkward):
    n_jobs = count_started_jobs(spark)
    assert Ledger.open(spark, awkward).latest_period == MAY
    assert count_started_jobs(spark) == n_jobs + 1


def test_latest_approval_year_reads_only_footers_of_other_partitions(spark, tmp_path):
    warehouse_dir = str(tmp_path / "out")
    compact_warehouse(
        spark, write_tables(tmp_path / "in", loans=ROWS, loan_dates=ROWS), warehouse_dir
    )
    files = Ledger.open(spark, warehouse_dir)["loan_dates"].inputFiles()
    (april_path,) = [Path(urlparse(file).path) for file in files if str(APRIL) in file]
    # Deliberately corrupt the file by overwriting everything except its footer.
    content = april_path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(april_path))
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path, True
    )
    stream.write(bytearray(b"\xff" * footer_offset + content[footer_offset:]))
    stream.close()

    assert tuples(loans_year_to_date(spark, warehouse_dir)) == [(1, 2024, 0, 1)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Ledger.open(spark, warehouse_dir)["loan_dates"].collect()


@pytest.mark.parametrize(
    "in_its_place, options",
    [
        ("last_repayment_date", {}),
        ("agreement_signing_date", {}),
        ("loan_number", {}),
        ("board_approval_date", {"write_statistics": False}),
    ],
)
def test_max_is_correct_for_externally_written_files(
    spark, tmp_path, in_its_place, options
):
    swapped = {"board_approval_date": in_its_place, in_its_place: "board_approval_date"}
    column_order = [swapped.get(name, name) for name in TABLES["loan_dates"].names]
    table = make_arrow_table("loan_dates", ROWS).select(column_order)
    pq.write_table(table, tmp_path / "loan_dates.parquet", **options)
    assert (
        Ledger.open(spark, str(tmp_path)).greatest("loan_dates", "board_approval_date")
        == MAX_DATE
    )


def test_reads_externally_written_partitioned_dataset(spark, tmp_path):
    for table in ("loans", "loan_dates"):
        table_dir = tmp_path / f"{table}.parquet"
        pq.write_to_dataset(
            make_arrow_table(table, ROWS), table_dir, partition_cols=["end_of_period"]
        )
    assert Ledger.open(spark, str(tmp_path)).periods == [APRIL, MAY]
    assert tuples(loans_year_to_date(spark, str(tmp_path))) == [(1, 2024, 0, 1)]
