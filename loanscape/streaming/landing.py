"""Streaming ingestion of API fetches and monitoring of their delivery."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loanscape.functions.measures import totals
from loanscape.functions.parsing import API_DATES, try_parse_date
from loanscape.operators.cleaning import parse_api_rows
from loanscape.plans.refreshing import load_new_fetches
from loanscape.schema import LOAN_KEY, PERIOD
from loanscape.sources.store import TableStore
from loanscape.sources.warehouse import open_warehouse
from loanscape.streaming.runner import (
    process_available_batches,
    stage_and_finalize_batches,
    read_landing_stream,
)

# Baseline table: the warehouse's loan count per period when the landing stream first started.
_INITIAL_LOANS_KEY = "loans_before_landing"


def stream_landing_refresh(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load each landed API fetch into the warehouse exactly once and return totals per period.

    Files are cleaned on read and loaded in row order. ``n_added`` counts the loans added since
    the stream first started, across restarts.
    """
    store = open_warehouse(spark, tables_dir, output_dir)
    if _INITIAL_LOANS_KEY not in store:
        store.commit(
            replace=[
                store.write(
                    _INITIAL_LOANS_KEY, store.read("loans").groupBy(PERIOD).count()
                )
            ]
        )
    fetches = read_landing_stream(spark, tables_dir, "api_rows", files_per_batch)
    load_fetches = partial(load_new_fetches, whole=False)
    stage_and_finalize_batches(fetches, store, "landing", parse_api_rows, load_fetches)

    return (
        store.read("loans")
        .join(store.read("loan_money"), LOAN_KEY, "left")
        .groupBy(PERIOD)
        .agg(expr("count(*) AS n_loans"), *totals("total_disbursed", "total_due"))
        .join(store.read(_INITIAL_LOANS_KEY), PERIOD, "left")
        .selectExpr(
            PERIOD,
            "n_loans",
            "n_loans - nvl(count, 0) AS n_added",
            "total_disbursed",
            "total_due",
        )
    )


def stream_delivery_monitor(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    late_after_days: int = 40,
) -> DataFrame:
    """Maintain a table of delivered, late and undated row counts per UTC day.

    The state is only one row per day, so this uses Spark's built-in streaming aggregation.
    """
    deliveries = read_landing_stream(
        spark, tables_dir, "api_rows", files_per_batch
    ).selectExpr(
        "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400))) AS fetch_day",
        f"{try_parse_date(PERIOD, API_DATES)} AS period",
    )
    daily_stats = deliveries.groupBy("fetch_day").agg(
        expr("count(*) AS n_rows"),
        expr("count_if(period IS NULL) AS n_undated"),
        expr(f"count_if(datediff(fetch_day, period) > {late_after_days:d}) AS n_late"),
        expr("min(period) AS oldest_period"),
        expr("max(period) AS newest_period"),
    )
    store = TableStore.for_job(spark, output_dir, "streams")
    process_available_batches(
        daily_stats,
        store,
        "daily_deliveries",
        _overwrite_daily_deliveries,
        output_mode="complete",
    )
    return store.read("daily_deliveries")


def _overwrite_daily_deliveries(
    store: TableStore, days: DataFrame, notes: Mapping[str, object]
) -> None:
    store.commit(replace=[store.write("daily_deliveries", days)], notes=notes)
