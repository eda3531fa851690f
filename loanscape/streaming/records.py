"""Emit each loan record once its rows have arrived in three independently loaded tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscape.functions.measures import AMOUNTS, PRINCIPAL_DUE
from loanscape.schema import LOAN_KEY
from loanscape.sources.store import TableStore
from loanscape.streaming.runner import process_available_batches, read_landing_stream

# The columns each source table contributes to a record.
_COLUMNS_BY_TABLE = {
    "loans": ("country_code", "loan_status"),
    "loan_money": ("disbursed_amount", "repaid_to_bank", "due_to_bank"),
    "loan_thirdparty": ("repaid_third_party", "due_third_party"),
}
_RECORD_COLUMNS = [
    *LOAN_KEY,
    *_COLUMNS_BY_TABLE["loans"],
    "disbursed_amount",
    "total_repaid",
    "total_due",
]


def stream_complete_records(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the three source tables and append each record once it is complete.

    A stream-stream join without a watermark would keep every row in state indefinitely. Keys are
    unique within each table, so this job evicts a key once its record is complete and carries
    only ``waiting_records`` between batches.
    """
    streams = [
        read_landing_stream(spark, tables_dir, table, files_per_batch).selectExpr(
            *LOAN_KEY, *columns, f"true AS in_{table}"
        )
        for table, columns in _COLUMNS_BY_TABLE.items()
    ]
    partial_records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    store = TableStore.for_job(spark, output_dir, "streams")
    process_available_batches(
        partial_records, store, "complete_records", append_complete
    )
    return store.read("complete_records")


def append_complete(
    store: TableStore, pieces: DataFrame, notes: Mapping[str, object]
) -> None:
    """Merge new and pending partial records, append the complete ones and keep the rest pending."""
    # Each column comes from a single table, so max() returns its only non-null value.
    merge_exprs = [
        F.max(name).alias(name) for name in pieces.columns if name not in LOAN_KEY
    ]
    is_complete = " AND ".join(f"in_{table}" for table in _COLUMNS_BY_TABLE)
    records = (
        store.with_stored("waiting_records", pieces)
        .groupBy(*LOAN_KEY)
        .agg(*merge_exprs)
        .selectExpr(
            "*",
            f"{AMOUNTS['total_repaid']} AS total_repaid",
            f"{PRINCIPAL_DUE} AS total_due",
            f"if({is_complete}, 'complete_records', 'waiting_records') AS target",
        )
    )
    columns_by_target = {
        "complete_records": _RECORD_COLUMNS,
        "waiting_records": pieces.columns,
    }
    complete_part, pending_part = store.write_split(
        records, "target", columns_by_target
    )
    store.commit(append=[complete_part], replace=[pending_part], notes=notes)
