"""Audit trail of amounts that changed between deliveries of the same loan and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, expr, lag, max_by, min_by, struct

from loanscape.operators.cleaning import (
    API_IDS,
    filter_clean_rows,
    filter_complete_rows,
    parse_api_rows,
)
from loanscape.runtime import Scratch
from loanscape.schema import AMOUNT, LEDGER_TYPES, LOAN_KEY

AMOUNT_COLUMNS = [name for name, dtype in LEDGER_TYPES.items() if dtype == AMOUNT]


def find_restated_amounts(
    api_rows: DataFrame, scratch: Scratch, bucket_size: int = 1 << 20
) -> DataFrame:
    """Return one row per amount that changed between consecutive valid API rows of a loan key.

    An aggregation first finds the few keys with any restatement. To avoid sending all rows of a
    hot key to one task, rows are then compared within buckets of ``bucket_size`` row ids and
    across bucket boundaries.
    """
    valid_df = filter_complete_rows(filter_clean_rows(parse_api_rows(api_rows)))
    df = scratch.table(
        valid_df.select(*API_IDS, *LOAN_KEY, struct(*AMOUNT_COLUMNS).alias("new"))
    )
    restated_keys = (
        df.groupBy(*LOAN_KEY)
        .agg(
            min_by("new", struct(*API_IDS)).alias("first"),
            expr("min(new) != max(new) AS differs"),
        )
        .filter("differs")
    )
    df = scratch.table(
        df.join(scratch.table(restated_keys), LOAN_KEY).withColumn(
            "stretch", expr(f"struct(fetch_id, row_id DIV {bucket_size:d})")
        )
    )

    bucket_key = [*LOAN_KEY, "stretch"]
    last_per_bucket = df.groupBy(*bucket_key).agg(max_by("new", "row_id").alias("last"))
    prev_bucket_amounts = lag("last").over(
        Window.partitionBy(*LOAN_KEY).orderBy("stretch")
    )
    prev_row_amounts = lag("new").over(
        Window.partitionBy(*bucket_key).orderBy("row_id")
    )
    stack_args = ", ".join(
        f"'{c}', first.{c}, old.{c}, new.{c}" for c in AMOUNT_COLUMNS
    )
    return (
        df.join(last_per_bucket.withColumn("carried", prev_bucket_amounts), bucket_key)
        .withColumn("old", coalesce(prev_row_amounts, "carried"))
        .filter("old != new")
        .selectExpr(
            "row_id",
            "fetch_id",
            *LOAN_KEY,
            f"stack({len(AMOUNT_COLUMNS)}, {stack_args})"
            " AS (column_name, first_amount, old_amount, new_amount)",
        )
        .filter("NOT old_amount <=> new_amount")
    )
