"""Infer borrower lineage from the names recorded on each loan over time.

No table maps names to institutions, but loan numbers are stable across name changes. Once
misspellings are corrected, each change of a loan's borrower name is a *transition*. It is a
*closing* transition if the old name never appears from then on, on any loan in the country.
A name is classified by its closing transitions:

* *renamed*: they lead to one new name, which has no other predecessor;
* *merged*: they lead to a new name that has another predecessor, or a majority of them, and at
  least two, lead to a name already in use;
* *split*: they lead to several new names.

Every other transition is a single-loan *transfer*, including when one loan diverges from others
that move together. A loan may be missing from some statements or have no name in them. Windows are
partitioned by loan, with one row per period; everything else uses joins and aggregations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lag, lead, lower

from loanscape.analytics.borrowers import (
    CHARACTERS_PER_EDIT,
    resolve_canonical_names,
    resolve_link_targets,
    with_normalized_name,
)
from loanscape.ledger import Ledger
from loanscape.operators.periods import exclude_periods
from loanscape.operators.picking import last_per_key
from loanscape.runtime import Scratch
from loanscape.schema import LOAN_KEY, PERIOD

_LOAN_COUNTRY_KEY = ["loan_number", "country_code"]
_NAME_KEY = ["country_code", "name"]
_OLD_NAME_KEY = ["country_code", "old"]
_NEW_NAME_KEY = ["country_code", "new"]
_DATE_RANGE_AGGS = ("min(first_seen) AS first_seen", "max(last_seen) AS last_seen")


class Lineage(NamedTuple):
    """Successions and loan transfers, both with ``country_code``, ``old_name`` and ``new_name``.

    The change happened after ``last_seen`` and no later than ``changed_by``. Successions also have
    the ``change`` type, the supporting loan count ``n_loans``, and the ``final_name`` after any
    later renames and mergers. Transfers also have a ``loan_number``.
    """

    successions: DataFrame
    transfers: DataFrame


def trace_lineage(ledger: Ledger, scratch: Scratch) -> Lineage:
    """Trace each loan's borrower through ``borrower_archive`` and the stored history.

    Archive entries are deduplicated by loan key, keeping the latest with a non-blank name, and are
    ignored for stored periods. A loan that changes country starts a separate history there.
    """
    spells = scratch.table(_build_name_spells(_get_borrower_observations(ledger)))
    spells = scratch.table(_drop_truncated_names(_canonicalize_names(spells, scratch)))
    transitions = scratch.table(_find_name_changes(spells, scratch))
    successions = scratch.table(
        _aggregate_successions(transitions.filter("is_closing"), scratch)
    )

    renames_and_mergers = successions.filter("change != 'split'")
    links = renames_and_mergers.selectExpr(
        "country_code", "old AS name", "new AS target"
    )
    new_names = (
        transitions.select(*_NEW_NAME_KEY).distinct().withColumn("target", col("new"))
    )
    final_names = scratch.table(
        resolve_link_targets(new_names, links, scratch).withColumnRenamed(
            "target", "final"
        )
    )
    successions = successions.join(final_names, _NEW_NAME_KEY)

    # A loan that skipped statements may reappear under a later name than the direct successor.
    succession_keys = successions.selectExpr(
        *_OLD_NAME_KEY, "final", "true AS is_closing"
    )
    transfers = transitions.join(final_names, _NEW_NAME_KEY).join(
        succession_keys, succession_keys.columns, "left_anti"
    )
    common_columns = [
        "country_code",
        "old AS old_name",
        "new AS new_name",
        "last_seen",
        "changed_by",
    ]
    return Lineage(
        successions.selectExpr(
            *common_columns, "change", "n_loans", "final AS final_name"
        ),
        transfers.selectExpr("loan_number", *common_columns),
    )


def _get_borrower_observations(ledger: Ledger) -> DataFrame:
    """Return one borrower record per loan key from the archive and the stored history."""
    columns = [*LOAN_KEY, "country_code", "borrower"]
    entries = exclude_periods(ledger["borrower_archive"], ledger.periods)
    latest_entries = last_per_key(
        entries.filter("trim(borrower) != ''"), LOAN_KEY, ["entry_id"]
    )
    return latest_entries.select(columns).union(ledger["loans"].select(columns))


def _build_name_spells(observations: DataFrame) -> DataFrame:
    """Collapse each loan's consecutive rows with identical borrower text into one spell."""
    loan_window = Window.partitionBy(*_LOAN_COUNTRY_KEY).orderBy(PERIOD)
    return with_normalized_name(
        observations.filter("trim(borrower) != ''")
        .withColumn("changes", col("borrower") != lag("borrower").over(loan_window))
        .withColumn("spell", count_if("changes").over(loan_window))
        .groupBy(*_LOAN_COUNTRY_KEY, "spell", "borrower")
        .agg(F.min(PERIOD).alias("first_seen"), F.max(PERIOD).alias("last_seen"))
    )


def _canonicalize_names(spells: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each spell's ``name`` with the display form of its canonical spelling."""
    spellings = resolve_canonical_names(spells, scratch)
    display_names = spellings.selectExpr("country_code", "name AS proper", "shown")
    name_mapping = spellings.select(*_NAME_KEY, "proper").join(
        display_names, ["country_code", "proper"]
    )
    return spells.join(scratch.table(name_mapping), _NAME_KEY).selectExpr(
        *_LOAN_COUNTRY_KEY, "shown AS name", "first_seen", "last_seen"
    )


def _drop_truncated_names(spells: DataFrame) -> DataFrame:
    """Drop names that are an exact or fuzzy prefix of another name on the same loan.

    Canonicalisation misses truncated names that match several institutions or also contain a typo.
    As a side effect, a rename that only extends or shortens a name counts as a spelling variant.
    """
    names = collect_set(lower("name")).over(Window.partitionBy(*_LOAN_COUNTRY_KEY))
    edit_distance_sql = "levenshtein(lower(name), left(other, length(name)))"
    is_truncated = f"""exists(names, other -> length(other) > length(name)
        AND {edit_distance_sql} <= least(2, length(name) DIV {CHARACTERS_PER_EDIT}))"""
    return spells.withColumn("names", names).filter(f"NOT {is_truncated}").drop("names")


def _find_name_changes(spells: DataFrame, scratch: Scratch) -> DataFrame:
    """Return name transitions with ``is_closing``, the old name's end and the new name's start."""
    name_ranges = scratch.table(
        spells.groupBy(*_NAME_KEY).agg(*map(expr, _DATE_RANGE_AGGS))
    )
    loan_window = Window.partitionBy(*_LOAN_COUNTRY_KEY).orderBy("first_seen")
    transitions = spells.select(
        *_LOAN_COUNTRY_KEY,
        col("name").alias("old"),
        "last_seen",
        lead("name").over(loan_window).alias("new"),
        lead("first_seen").over(loan_window).alias("changed_by"),
    ).filter("old != new")
    return (
        transitions.join(
            name_ranges.selectExpr("country_code", "name AS old", "last_seen AS ended"),
            _OLD_NAME_KEY,
        )
        .join(
            name_ranges.selectExpr(
                "country_code", "name AS new", "first_seen AS debut"
            ),
            _NEW_NAME_KEY,
        )
        .withColumn("is_closing", expr("changed_by > ended"))
    )


def _aggregate_successions(
    closing_transitions: DataFrame, scratch: Scratch
) -> DataFrame:
    """Aggregate closing transitions by old and new name to identify renames, mergers and splits."""
    flows = scratch.table(
        closing_transitions.groupBy(*_OLD_NAME_KEY, "new", "ended", "debut").agg(
            expr("count(*) AS n_loans"), expr("min(changed_by) AS changed_by")
        )
    )
    old_name_stats = flows.groupBy(*_OLD_NAME_KEY).agg(
        expr("sum(n_loans) AS n_closing"),
        expr("max(n_loans) AS n_most"),
        expr("min(if(debut > ended, debut, NULL)) AS first_debut"),
    )
    is_new_successor = "debut = first_debut AND n_loans >= least(2, n_most)"
    is_existing_successor = (
        "debut <= ended AND n_loans >= 2 AND 2 * n_loans > n_closing"
    )
    flows = flows.join(scratch.table(old_name_stats), _OLD_NAME_KEY)
    successors = scratch.table(
        flows.filter(f"({is_new_successor}) OR ({is_existing_successor})")
    )
    successor_counts = successors.groupBy(*_OLD_NAME_KEY).agg(
        expr("count(*) AS n_heirs")
    )
    predecessor_counts = successors.groupBy(*_NEW_NAME_KEY).agg(
        expr("count_if(debut > ended) AS n_founders")
    )
    change_type_sql = """CASE WHEN n_heirs > 1 THEN 'split'
        WHEN n_founders > 1 OR debut <= ended THEN 'merged' ELSE 'renamed' END AS change"""
    return (
        successors.join(successor_counts, _OLD_NAME_KEY)
        .join(predecessor_counts, _NEW_NAME_KEY)
        .selectExpr(
            *_OLD_NAME_KEY,
            "new",
            "ended AS last_seen",
            "changed_by",
            change_type_sql,
            "n_loans",
        )
    )
