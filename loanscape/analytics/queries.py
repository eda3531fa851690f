"""Entry points for the analytics queries. Each runs on the tables in a directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanscape.analytics import (
    borrowers,
    exposure,
    history,
    lineage,
    networks,
    schedules,
    sketches,
)
from loanscape.filters import ReportFilter
from loanscape.ledger import Ledger, Snapshot
from loanscape.runtime import Scratch, materialize
from loanscape.sources.store import TableStore, read_table

# Default as-of date; it does not have to match a stored period.
EXAMPLE_DAY = date(2023, 10, 31)


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the KPIs of each snapshot, with month-over-month and year-over-year changes."""
    return history.kpi_history(Ledger.open(spark, tables_dir))


def period_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the amounts disbursed, repaid and cancelled between snapshots, per country."""
    return history.period_flows(Ledger.open(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the frequency of each loan status transition between snapshots."""
    return history.status_transitions(Ledger.open(spark, tables_dir))


def status_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each loan's status history, with validity dates."""
    return history.status_spells(Ledger.open(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the loans added, removed or changed between the last two snapshots."""
    return history.snapshot_changes(
        *Ledger.open(spark, tables_dir).last_two_snapshots()
    )


def exposure_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each country's change in exposure between the last two snapshots by cause."""
    return history.exposure_bridge(*Ledger.open(spark, tables_dir).last_two_snapshots())


def vintage_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return disbursement and cancellation curves by approval year and loan age."""
    return history.vintage_curves(Ledger.open(spark, tables_dir))


def portfolio_as_of(
    spark: SparkSession, tables_dir: str, *, day: date = EXAMPLE_DAY
) -> DataFrame:
    """Return the last known state of each loan as of a date, even one without a snapshot."""
    return history.portfolio_as_of(Ledger.open(spark, tables_dir), day)


def stalled_loans(
    spark: SparkSession,
    tables_dir: str,
    filters: ReportFilter | None = None,
    *,
    months: int = 12,
) -> DataFrame:
    """Find loans with undisbursed funds whose disbursed amount is unchanged for N months."""
    return history.stalled_loans(Snapshot.open(spark, tables_dir, filters), months)


def guarantor_exposure(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return each country's domestic and cross-border exposure as a guarantor."""
    return exposure.guarantor_exposure(Snapshot.open(spark, tables_dir, filters))


def top_loans_per_country(
    spark: SparkSession,
    tables_dir: str,
    filters: ReportFilter | None = None,
    *,
    places: int = 5,
) -> DataFrame:
    """Return each country's largest open loans, with their share of its exposure."""
    return exposure.top_loans_per_country(
        Snapshot.open(spark, tables_dir, filters), places
    )


def exposure_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure exposure concentration by loan and by country for each snapshot."""
    with Scratch(spark) as scratch:
        return materialize(
            exposure.exposure_concentration(Ledger.open(spark, tables_dir), scratch)
        )


def project_summary(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Summarize each project's loans, countries, approval dates, amounts and completion status."""
    return exposure.project_summary(Snapshot.open(spark, tables_dir, filters))


def audit_sample(
    spark: SparkSession,
    tables_dir: str,
    filters: ReportFilter | None = None,
    *,
    size: int = 200,
) -> DataFrame:
    """Draw a reproducible sample of loans for manual audit, weighted by the amount owed."""
    with Scratch(spark) as scratch:
        return materialize(
            exposure.audit_sample(
                Snapshot.open(spark, tables_dir, filters), size, scratch
            )
        )


def maturity_ladder(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Return the amount due and weighted average interest rate by currency and maturity year."""
    return schedules.maturity_ladder(Snapshot.open(spark, tables_dir, filters))


def repayment_projection(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Project repayments per country and year, assuming equal semi-annual instalments."""
    return schedules.repayment_projection(Snapshot.open(spark, tables_dir, filters))


def signing_lags(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Summarize the lag between loan approval and signing, per approval year."""
    return schedules.signing_lags(Snapshot.open(spark, tables_dir, filters))


def resolve_project_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each renumbered project to its final ID and report requests that form a cycle."""
    with Scratch(spark) as scratch:
        return materialize(
            networks.project_chains(Ledger.open(spark, tables_dir), scratch)
        )


def connected_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of projects that share borrowers, with the exposure of each."""
    with Scratch(spark) as scratch:
        return materialize(
            networks.connected_borrowers(Ledger.open(spark, tables_dir), scratch)
        )


def guarantee_reach(
    spark: SparkSession, tables_dir: str, filters: ReportFilter | None = None
) -> DataFrame:
    """Find every country that a borrower's default could reach through guarantee chains."""
    with Scratch(spark) as scratch:
        return materialize(
            networks.guarantee_reach(Snapshot.open(spark, tables_dir, filters), scratch)
        )


def approx_distinct_projects(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct project and loan counts per country and snapshot, with rollups.

    Estimates use only the persisted ``id_sketches`` table, which supports other groupings too.
    """
    store = TableStore.for_job(spark, output_dir, "sketches")
    sketches_df = sketches.id_sketches(read_table(spark, tables_dir, "loans"))
    store.commit(replace=[store.write("id_sketches", sketches_df)])
    return sketches.distinct_estimates(store.read("id_sketches"))


def approx_commitment_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of loan size per snapshot and loan type."""
    return sketches.commitment_quantiles(Ledger.open(spark, tables_dir))


def borrower_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-match borrower names within each country to find likely misspellings."""
    with Scratch(spark) as scratch:
        return materialize(
            borrowers.find_name_matches(read_table(spark, tables_dir, "loans"), scratch)
        )


def borrower_master(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve free-text borrower names into a master list of institutions with their exposure.

    The ``borrower_aliases`` table maps each spelling to its institution, with the match reason.
    """
    snapshot = Snapshot.open(spark, tables_dir)
    store = TableStore.for_job(spark, output_dir, "borrowers")
    with Scratch(spark) as scratch:
        resolved_df = borrowers.resolve_borrowers(snapshot.ledger["loans"], scratch)
        aliases_part = store.write("borrower_aliases", resolved_df)
    institutions_df = borrowers.institution_exposure(
        snapshot, store.read_part(aliases_part)
    )
    store.commit(replace=[aliases_part, store.write("institutions", institutions_df)])
    return store.read("institutions")


def borrower_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace borrower renames, mergers and splits from the archive to the latest snapshot."""
    with Scratch(spark) as scratch:
        return materialize(
            lineage.trace_lineage(Ledger.open(spark, tables_dir), scratch).successions
        )


def loan_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return loans transferred to another borrower, excluding renames, mergers and splits."""
    with Scratch(spark) as scratch:
        return materialize(
            lineage.trace_lineage(Ledger.open(spark, tables_dir), scratch).transfers
        )
