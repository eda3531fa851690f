"""Running totals and percentiles for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from loanscape.runtime import Scratch


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, str],
    scratch: Scratch,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each named amount expression.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned by
    ``order``, which must have no ties. Each partition is summed independently and then offset by
    the subtotals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*within, *order).withColumn(
        "range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the partition IDs before reading them twice.
    partitioned = scratch.table(partitioned)
    range_key = [*within, "range"]
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    subtotals = partitioned.groupBy(*range_key).agg(
        *(expr(f"sum({amount}) AS {name}") for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        *range_key,
        *(
            F.sum(name).over(preceding_window).alias(f"before_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"overall_{name}") for name in amounts),
    )
    running_totals = {
        f"running_{name}": expr(f"nvl(before_{name}, 0)")
        + expr(f"sum({amount})").over(running_window)
        for name, amount in amounts.items()
    }
    temp_cols = ["range", *(f"before_{name}" for name in amounts)]
    # The window shuffles by this key anyway. Without the hint, Spark may broadcast all the rows.
    return (
        partitioned.join(offsets.hint("shuffle_hash"), range_key)
        .withColumns(running_totals)
        .drop(*temp_cols)
    )


def cumulative_histogram(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative and total counts to (group, value, ``count``) rows for :func:`percentile`.

    The window holds one row per distinct value, so values must have bounded cardinality, such
    as whole days. Null values are excluded from the counts.
    """
    group_window = Window.partitionBy(*group_cols)
    non_null_count = F.sum(expr(f"if({value_col} IS NULL, 0, count)"))
    return counts.withColumns(
        {
            "n_so_far": non_null_count.over(group_window.orderBy(value_col)),
            "n_in_group": non_null_count.over(group_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Build a nearest-rank percentile aggregate over a :func:`cumulative_histogram`."""
    return expr(
        f"min(if(100 * n_so_far >= {percent:d} * n_in_group, {value_col}, NULL))"
    )
