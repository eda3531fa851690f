"""Entry points that run each data quality check on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscape.ledger import Ledger
from loanscape.operators.cleaning import find_domain_violations
from loanscape.operators.keys import count_conflict_versions
from loanscape.quality import batches, deliveries, integrity, restatements
from loanscape.runtime import Scratch, materialize
from loanscape.schema import PERIOD
from loanscape.sources.store import TableStore, read_table


def check_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect schema drift between each downloaded file's header and the staging columns."""
    return deliveries.detect_header_drift(read_table(spark, tables_dir, "csv_records"))


def shape_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return row and column counts for each file and fetch, before and after cleaning."""
    ledger = Ledger.open(spark, tables_dir)
    with Scratch(spark) as scratch:
        return materialize(
            deliveries.compute_delivery_shapes(
                ledger["csv_records"], ledger["api_rows"], scratch
            )
        )


def profile_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile missing values, distinct values and lengths for each raw column, per fetch."""
    return deliveries.profile_columns(read_table(spark, tables_dir, "api_rows"))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find raw API values that are invalid for their staging type."""
    return find_domain_violations(read_table(spark, tables_dir, "api_rows"))


def reconcile_sources(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare CSV and API data by loan key and return match status counts per common period.

    Keys that differ or appear in only one source are written to ``source_differences``.
    """
    ledger = Ledger.open(spark, tables_dir)
    store = TableStore.for_job(spark, output_dir, "reconciliation")
    with Scratch(spark) as scratch:
        key_statuses = scratch.table(
            deliveries.compare_sources(
                ledger["csv_records"], ledger["api_rows"], scratch
            )
        )
        counts_part = store.write(
            "source_agreement", deliveries.count_match_statuses(key_statuses)
        )
        mismatches = key_statuses.filter("agreement != 'equal'")
        differences = mismatches.join(store.read_part(counts_part), PERIOD, "left_semi")
        store.commit(
            replace=[counts_part, store.write("source_differences", differences)]
        )
    return store.read_part(counts_part)


def restated_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find amounts the publisher restated after first delivery, which incremental loads skip."""
    api_rows = read_table(spark, tables_dir, "api_rows")
    with Scratch(spark) as scratch:
        return materialize(restatements.find_restated_amounts(api_rows, scratch))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report staged rows with nulls in required columns."""
    return batches.count_missing_values(read_table(spark, tables_dir, "import_data"))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find staged loan keys that are duplicated within the batch or already stored."""
    ledger = Ledger.open(spark, tables_dir)
    with Scratch(spark) as scratch:
        return materialize(
            count_conflict_versions(ledger["import_data"], ledger, scratch)
        )


def check_dimension_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find projects and countries whose names conflict within the batch or with the stored name."""
    ledger = Ledger.open(spark, tables_dir)
    return batches.find_name_conflicts(ledger["import_data"], ledger)


def check_satellite_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find loans with a missing satellite row, and orphaned satellite rows."""
    return integrity.find_satellite_key_violations(Ledger.open(spark, tables_dir))


def check_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find loans whose project, borrowing country or guarantor has no dimension row."""
    with Scratch(spark) as scratch:
        return materialize(
            integrity.find_dimension_key_violations(
                Ledger.open(spark, tables_dir), scratch
            )
        )


def check_obligation_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find obligations that do not equal the two amounts due plus the exchange adjustment."""
    return integrity.obligation_mismatches(Ledger.open(spark, tables_dir))


def check_commitment_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find commitments that differ from the sum of cancelled, undisbursed and disbursed amounts."""
    return integrity.find_commitment_mismatches(Ledger.open(spark, tables_dir))


def check_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find loans with out-of-order dates, such as a signing date before the approval date."""
    return integrity.find_misordered_dates(Ledger.open(spark, tables_dir))


def check_snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find loans missing from later snapshots, for example because of a truncated extract."""
    return integrity.find_snapshot_gaps(Ledger.open(spark, tables_dir))


def check_balance_spikes(
    spark: SparkSession, tables_dir: str, *, factor: int = 5
) -> DataFrame:
    """Find single-snapshot spikes or dips in a loan's obligation that suggest a unit error."""
    return integrity.find_balance_spikes(Ledger.open(spark, tables_dir), factor)


def reconcile_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each snapshot's headline totals match its country breakdown totals."""
    return integrity.report_reconciliation(Ledger.open(spark, tables_dir))
