"""Report entry points. Each runs on the latest period of the tables in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscape.filters import ReportFilter
from loanscape.ledger import Snapshot
from loanscape.reports import countries, details, kpis, loans, saved_filters

# Default for the drill-down report; sets all five filter dimensions.
EXAMPLE_FILTER = ReportFilter(
    year_from=2004,
    year_to=2024,
    region="Latin america and caribbean",
    country="Ecuador",
    statuses=("Signed", "Effective", "Repaying"),
    loan_types=("FSL", "SCL"),
)


def latest_period(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return the latest snapshot date and its number of distinct approval years."""
    return kpis.latest_period(Snapshot.open(spark, tables_dir, filters))


def portfolio_kpis(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return the ten portfolio KPIs."""
    return kpis.portfolio_kpis(Snapshot.open(spark, tables_dir, filters))


def loans_year_to_date(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Count loans overall, in the latest approval year and in the year before."""
    return loans.loans_year_to_date(Snapshot.open(spark, tables_dir, filters))


def loans_change_per_year(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Count loans per approval year, with the change from the nearest earlier year with loans."""
    return loans.loans_change_per_year(Snapshot.open(spark, tables_dir, filters))


def loans_running_total(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Count loans per approval year, with a running total."""
    return loans.loans_running_total(Snapshot.open(spark, tables_dir, filters))


def loans_by_type(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return the count and share of loans per loan type."""
    return loans.loans_by_type(Snapshot.open(spark, tables_dir, filters))


def loans_by_status_group(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return the count and share of finished and ongoing loans."""
    return loans.loans_by_status_group(Snapshot.open(spark, tables_dir, filters))


def loans_by_status(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return the count and share of loans per status."""
    return loans.loans_by_status(Snapshot.open(spark, tables_dir, filters))


def loans_by_country(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Count loans per borrowing country."""
    return countries.loans_by_country(Snapshot.open(spark, tables_dir, filters))


def countries_per_year(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Count the distinct countries granted loans in each approval year."""
    return countries.countries_per_year(Snapshot.open(spark, tables_dir, filters))


def exposure_by_region(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return disbursed, repaid and outstanding amounts per region."""
    return countries.exposure_by_region(Snapshot.open(spark, tables_dir, filters))


def exposure_by_country(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return disbursed, repaid and outstanding amounts per borrowing country."""
    return countries.exposure_by_country(Snapshot.open(spark, tables_dir, filters))


def recent_approvals(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return loans approved in the three months up to the latest period."""
    return details.recent_approvals(Snapshot.open(spark, tables_dir, filters))


def recent_disbursements(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return loans last disbursed in the month up to the latest period."""
    return details.recent_disbursements(Snapshot.open(spark, tables_dir, filters))


def upcoming_maturities(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return loans that mature in the three months after the latest period."""
    return details.upcoming_maturities(Snapshot.open(spark, tables_dir, filters))


def filtered_loans(
    spark: SparkSession, tables_dir: str, filters: ReportFilter = EXAMPLE_FILTER
) -> DataFrame:
    """Return one row per loan that matches the report filters."""
    return details.loan_list(Snapshot.open(spark, tables_dir, filters))


def kpis_per_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the KPIs for each saved filter set."""
    snapshot = Snapshot.open(spark, tables_dir)
    return saved_filters.kpis_per_filter(snapshot, snapshot.ledger["report_filters"])


def status_shares_per_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the status breakdown for each saved filter set."""
    snapshot = Snapshot.open(spark, tables_dir)
    return saved_filters.status_shares_per_filter(
        snapshot, snapshot.ledger["report_filters"]
    )


def dashboard_cube(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return counts and totals for every combination of approval year, region, type and status."""
    return saved_filters.dashboard_cube(Snapshot.open(spark, tables_dir, filters))
