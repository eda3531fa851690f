"""Single-pass reports for all saved filter sets, and a cube over the filter dimensions.

Loans are matched to filter sets with an equi-join. Each set is exploded into patterns over
region, country, status and type, with null as a wildcard. Each group of loans then joins on the
patterns it satisfies, at most 16. The cost scales with the number of matches rather than with
the cross product of loans and filter sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lower, year

from loanscape.functions.arithmetic import fraction
from loanscape.functions.measures import HEADLINE_MEASURES, grand_totals, totals
from loanscape.functions.text import lowercase_column
from loanscape.ledger import Snapshot

# SQL for the values that a filter set accepts in each string dimension; null is a wildcard.
_ACCEPTED_VALUES = {
    "region": "if(region IS NULL, NULL, array(region))",
    "country": "if(country IS NULL, NULL, array(country))",
    "loan_status": "statuses",
    "loan_type": "loan_types",
}
_PATTERN = f"struct({', '.join(f'wanted_{name}' for name in _ACCEPTED_VALUES)})"
# Pre-aggregation key: loans with equal values in these columns match the same filter sets.
_CELL_KEY = ("country_code", "loan_status", "loan_type", "year_approval")
# Cube dimensions and the bit that each sets in ``rolled_up`` when it is rolled up.
_CUBE_DIMENSION_BITS = {
    "year_approval": 8,
    "region": 4,
    "loan_type": 2,
    "loan_status": 1,
}


def kpis_per_filter(snapshot: Snapshot, filter_sets: DataFrame) -> DataFrame:
    """Return the KPIs for each filter set, including sets that match no loans.

    Amounts are aggregated before the join to the filter sets; only the distinct project count
    needs a loan-level join.
    """
    loans = _add_approval_year(snapshot)
    cells = (
        loans.join(snapshot.rows("loan_money"), "loan_number", "left")
        .groupBy(*_CELL_KEY)
        .agg(expr("count(*) AS total_loans"), *totals(*HEADLINE_MEASURES))
    )
    filter_totals = (
        _join_filter_sets(snapshot, cells, filter_sets)
        .groupBy("filter_id")
        .agg(*_cell_totals())
    )
    loans_by_filter = _join_filter_sets(snapshot, loans, filter_sets).groupBy(
        "filter_id"
    )
    return (
        filter_sets.select("filter_id")
        .join(filter_totals, "filter_id", "left")
        .join(
            loans_by_filter.agg(count_distinct("project_id").alias("projects")),
            "filter_id",
            "left",
        )
        .selectExpr(
            "filter_id",
            "nvl(total_loans, 0) AS total_loans",
            "nvl(projects, 0) AS count_projects",
            *HEADLINE_MEASURES,
        )
        .withColumn("pct_due", fraction("total_due", "total_disbursed"))
    )


def status_shares_per_filter(snapshot: Snapshot, filter_sets: DataFrame) -> DataFrame:
    """Count loans per filter set and lowercased status, with shares of the filtered total."""
    cells = _add_approval_year(snapshot).groupBy(*_CELL_KEY).count()
    counts = (
        _join_filter_sets(snapshot, cells, filter_sets)
        .groupBy("filter_id", lowercase_column("loan_status"))
        .agg(F.sum("count").alias("count_loans"))
        .withColumn(
            "passing", F.sum("count_loans").over(Window.partitionBy("filter_id"))
        )
    )
    return counts.withColumn("pct_of_total", fraction("count_loans", "passing")).drop(
        "passing"
    )


def dashboard_cube(snapshot: Snapshot) -> DataFrame:
    """Return counts and totals for all 16 grouping sets of approval year, region, type and status.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1 respectively), which
    distinguishes a subtotal row from one whose dimension value is null.

    Amounts roll up from the finest grain. Distinct project counts are not additive, and ``cube``
    would shuffle each project sixteen times, so cells are repartitioned by project once instead.
    """
    loans = (
        snapshot.rows("loans", "loan_dates", "loan_money")
        .join(snapshot.ledger["countries"], "country_code")
        .withColumn("year_approval", year("board_approval_date"))
        .withColumns(
            {name: lower(name) for name in ("region", "loan_type", "loan_status")}
        )
    )
    cells = loans.groupBy(*_CUBE_DIMENSION_BITS).agg(
        expr("count(*) AS total_loans"), *totals(*HEADLINE_MEASURES)
    )
    project_cells = (
        loans.select("project_id", *_CUBE_DIMENSION_BITS)
        .distinct()
        .repartition("project_id")
    )
    project_counts = (
        _expand_grouping_sets(project_cells)
        .distinct()
        .groupBy("rolled_up", *_CUBE_DIMENSION_BITS)
        .count()
    )
    loan_count, *amount_totals = _cell_totals()
    return (
        _expand_grouping_sets(cells)
        .unionByName(project_counts, allowMissingColumns=True)
        .groupBy("rolled_up", *_CUBE_DIMENSION_BITS)
        .agg(loan_count, expr("sum(count) AS count_projects"), *amount_totals)
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, with the rolled-up dimensions set to null."""
    masked_dimensions = {
        name: expr(f"if((rolled_up & {bit}) = 0, {name}, NULL)")
        for name, bit in _CUBE_DIMENSION_BITS.items()
    }
    grouping_ids = expr(f"explode(sequence(0, {sum(_CUBE_DIMENSION_BITS.values())}))")
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_dimensions)


def _cell_totals() -> list[Column]:
    return [expr("sum(total_loans) AS total_loans"), *grand_totals(*HEADLINE_MEASURES)]


def _add_approval_year(snapshot: Snapshot) -> DataFrame:
    """Return all loans with their approval year.

    A loan with no ``loan_dates`` row gets a null year, which excludes it only from filter sets
    with a year bound.
    """
    approval_years = snapshot.rows("loan_dates").selectExpr(
        "loan_number", "year(board_approval_date) AS year_approval"
    )
    return snapshot.rows("loans").join(approval_years, "loan_number", "left")


def _join_filter_sets(
    snapshot: Snapshot, loans: DataFrame, filter_sets: DataFrame
) -> DataFrame:
    """Join each row of ``loans`` to every filter set that it matches."""
    exploded_loans = loans.join(snapshot.ledger["countries"], "country_code", "left")
    exploded_filters = filter_sets
    for name, accepted in _ACCEPTED_VALUES.items():
        wildcard = "array(string(NULL))"
        loan_values = f"if({name} IS NULL, {wildcard}, array(NULL, lower({name})))"
        filter_values = f"array_distinct(transform(array_compact({accepted}), value -> lower(value)))"
        exploded_loans = exploded_loans.selectExpr(
            "*", f"explode({loan_values}) AS wanted_{name}"
        )
        exploded_filters = exploded_filters.selectExpr(
            "*", f"explode(nvl({filter_values}, {wildcard})) AS wanted_{name}"
        )
    patterns = exploded_filters.selectExpr(
        "filter_id", "year_from", "year_to", f"{_PATTERN} AS pattern"
    )
    return (
        exploded_loans.selectExpr("*", f"{_PATTERN} AS pattern")
        .join(patterns, "pattern")
        .filter("year_from IS NULL OR year_approval >= year_from")
        .filter("year_to IS NULL OR year_approval <= year_to")
    )
