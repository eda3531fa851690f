"""Entity resolution: map free-text borrower names to institutions within each country.

Case and whitespace are normalised first. Each remaining spelling then links to at most one
preferred spelling, and the links are resolved transitively. Unlike similarity clustering,
this cannot merge two established names through a typo that is close to both.

* A *typo* is one or two edits from a better established name, and has the same digits.
* A *department* is another name followed by a comma and a longer qualifier.
* A *truncated* name (``cut_off``) is a prefix of exactly one established name.
* A *former name* went out of use when all its loans moved to a single new name. If the target name
  was already in use, or only some loans moved, they count as transfers and no names are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead

from loanscape.functions.arithmetic import sum_or_zero
from loanscape.ledger import Snapshot
from loanscape.operators.graphs import follow_chains
from loanscape.operators.picking import last_per_key
from loanscape.operators.spelling import find_prefix_matches, find_fuzzy_matches
from loanscape.runtime import Scratch
from loanscape.schema import PERIOD

_CLEAN_BORROWER_SQL = "trim(regexp_replace(borrower, ' +', ' '))"
_NAME_KEY = ["country_code", "name"]

# Minimum characters per edit for a typo match; short names differ by design.
CHARACTERS_PER_EDIT = 7
# Minimum characters kept and removed by a truncation, which must remove more than a typo could.
_LEAST_KEPT, _LEAST_LOST = 12, 3
# A suffix up to this length, like ", Ltd.", is part of the name and not a department.
_MAX_LEGAL_SUFFIX_LENGTH = 8


def find_name_matches(loans: DataFrame, scratch: Scratch) -> DataFrame:
    """Return all pairs of normalised borrower names in a country with edit distance 1 or 2."""
    names = with_normalized_name(loans.select("country_code", "borrower").distinct())
    return find_fuzzy_matches(
        names.select(*_NAME_KEY).distinct(), "country_code", scratch
    )


def resolve_borrowers(loans: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``institution``, ``link`` type and date range per country and normalised ``name``."""
    name_ranges = scratch.table(
        with_normalized_name(
            loans.groupBy("loan_number", "country_code", "borrower").agg(
                F.min(PERIOD).alias("first_seen"), F.max(PERIOD).alias("last_seen")
            )
        )
    )
    canonical_names = resolve_canonical_names(name_ranges, scratch).withColumn(
        "target", col("proper")
    )
    canonical_ranges = name_ranges.join(
        canonical_names.select(*_NAME_KEY, "proper"), _NAME_KEY
    )
    rename_links = _find_rename_links(
        canonical_ranges.withColumn("name", col("proper"))
    )
    display_names = canonical_names.selectExpr(
        "country_code", "name AS target", "shown AS institution"
    )
    return (
        resolve_link_targets(canonical_names, rename_links, scratch)
        .join(display_names, ["country_code", "target"])
        .selectExpr(
            *_NAME_KEY,
            "institution",
            "coalesce(link, if(proper = target, 'same', 'former_name')) AS link",
            "first_seen",
            "last_seen",
        )
    )


def resolve_canonical_names(name_ranges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map names to a canonical spelling (``proper``), any ``link`` and a display form (``shown``).

    ``name_ranges`` holds each loan's first and last seen dates per ``borrower`` and ``name``.
    """
    spellings = scratch.table(_get_spelling_stats(name_ranges, scratch))
    typo_links = scratch.table(_find_typo_links(spellings, scratch))
    valid_spellings = spellings.join(typo_links, _NAME_KEY, "left_anti")
    variant_links = scratch.table(
        typo_links.union(_find_prefix_links(valid_spellings, scratch))
    )
    resolved = resolve_link_targets(
        spellings.withColumn("target", col("name")), variant_links, scratch
    )
    return scratch.table(
        resolved.withColumnRenamed("target", "proper").join(
            variant_links.drop("target"), _NAME_KEY, "left"
        )
    )


def institution_exposure(snapshot: Snapshot, aliases: DataFrame) -> DataFrame:
    """Summarise each institution's historical spellings and its loans and debt at the snapshot."""
    borrower_totals = (
        snapshot.rows("loans")
        .join(snapshot.rows("loan_money"), "loan_number", "left")
        .groupBy("country_code", "borrower")
        .agg(expr("count(*) AS n_loans"), expr("sum(borrowers_obligation) AS due"))
    )
    return (
        aliases.join(with_normalized_name(borrower_totals), _NAME_KEY, "left")
        .groupBy("country_code", "institution")
        .agg(
            expr("count(DISTINCT name) AS n_spellings"),
            expr("min(first_seen) AS first_seen"),
            expr("max(last_seen) AS last_seen"),
            expr("nvl(sum(n_loans), 0) AS n_loans"),
            sum_or_zero("due").alias("total_due"),
        )
    )


def with_normalized_name(df: DataFrame) -> DataFrame:
    """Add the normalised borrower ``name`` and drop rows where it is null or blank."""
    return df.withColumn("name", expr(f"lower({_CLEAN_BORROWER_SQL})")).filter(
        "name != ''"
    )


def _get_spelling_stats(name_ranges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each name with its display form and its ranking key, ``standing``.

    Names rank by loan count, with ties broken by the frequency of the name's words across the
    whole ledger, which favours "water" over "watre".
    """
    date_range_aggs = [
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    ]
    names = (
        name_ranges.groupBy(*_NAME_KEY, expr(f"{_CLEAN_BORROWER_SQL} AS written"))
        .agg(expr("count(*) AS n_loans"), *date_range_aggs)
        .groupBy(*_NAME_KEY)
        .agg(
            expr(
                "max_by(written, struct(written != upper(written), n_loans, written)) AS shown"
            ),
            expr("sum(n_loans) AS n_loans"),
            *date_range_aggs,
        )
    )
    words = (
        name_ranges.select(*_NAME_KEY)
        .distinct()
        .selectExpr("*", "explode(split(name, ' ')) AS word")
    )
    frequency_scores = (
        words.join(scratch.table(words.groupBy("word").count()), "word")
        .groupBy(*_NAME_KEY)
        .agg(expr("sum(count - 1) AS familiarity"))
    )
    rank_key = expr("struct(n_loans, familiarity, name)")
    return names.join(frequency_scores, _NAME_KEY).withColumn("standing", rank_key)


def _find_typo_links(spellings: DataFrame, scratch: Scratch) -> DataFrame:
    rank_keys = spellings.select(*_NAME_KEY, "standing")
    digits_sql = r"regexp_replace({}, r'\D', '')".format
    pairs = (
        find_fuzzy_matches(spellings, "country_code", scratch)
        .filter(
            f"least(length(name_a), length(name_b)) >= {CHARACTERS_PER_EDIT} * distance"
        )
        .filter(f"{digits_sql('name_a')} = {digits_sql('name_b')}")
        .join(rank_keys.toDF("country_code", "name_a", "a"), ["country_code", "name_a"])
        .join(rank_keys.toDF("country_code", "name_b", "b"), ["country_code", "name_b"])
        .selectExpr(
            "country_code",
            "least(a, b) AS worse",
            "greatest(a, b) AS better",
            "distance",
        )
        .selectExpr("country_code", "worse.name", "better", "distance")
    )
    best_matches = last_per_key(pairs, _NAME_KEY, ["-distance", "better"])
    return best_matches.selectExpr(
        *_NAME_KEY, "better.name AS target", "'typo' AS link"
    )


def _find_prefix_links(spellings: DataFrame, scratch: Scratch) -> DataFrame:
    """Find department and truncation links, where one name is a prefix of the other."""
    pairs = scratch.table(
        find_prefix_matches(spellings, "country_code", _LEAST_KEPT, _LEAST_LOST)
    )
    departments = (
        pairs.filter("startswith(full_name, concat(name, ', '))")
        .filter(f"length(full_name) - length(name) > {_MAX_LEGAL_SUFFIX_LENGTH}")
        .groupBy("country_code", "full_name")
        .agg(F.max("name").alias("target"))
    )
    remaining_pairs = pairs.join(
        departments, ["country_code", "full_name"], "left_anti"
    )
    return _find_truncation_links(remaining_pairs, spellings).union(
        departments.selectExpr("*", "'department'")
    )


def _find_truncation_links(pairs: DataFrame, spellings: DataFrame) -> DataFrame:
    """Link each truncated name to its only matching full name.

    A prefix ending at a word boundary may be a complete name, so it is linked only if it has no
    more loans than the full name.
    """
    loan_counts = spellings.select(*_NAME_KEY, "n_loans")
    full_names = loan_counts.join(pairs, _NAME_KEY, "left_anti").toDF(
        "country_code", "full_name", "full_loans"
    )
    return (
        pairs.join(full_names, ["country_code", "full_name"])
        .groupBy(*_NAME_KEY)
        .agg(expr("count(*) AS n"), expr("min(struct(full_name, full_loans)) AS only"))
        .join(loan_counts, _NAME_KEY)
        .filter("n = 1")
        .filter(
            "NOT startswith(only.full_name, concat(name, ' ')) OR n_loans <= only.full_loans"
        )
        .selectExpr(*_NAME_KEY, "only.full_name AS target", "'cut_off' AS link")
    )


def _find_rename_links(name_ranges: DataFrame) -> DataFrame:
    loan_window = Window.partitionBy("loan_number", "country_code").orderBy(
        "first_seen"
    )
    transitions = name_ranges.withColumn("next_name", lead("name").over(loan_window))
    last_periods = transitions.groupBy(*_NAME_KEY, "last_seen").agg(
        expr("min(next_name) AS target"),
        expr(
            "count(next_name) = count(*) AND min(next_name) = max(next_name) AS all_moved"
        ),
    )
    first_periods = name_ranges.groupBy(*_NAME_KEY).agg(
        F.min("first_seen").alias("debut")
    )
    return (
        last_per_key(last_periods, _NAME_KEY, ["last_seen"])
        .filter("all_moved")
        .join(
            first_periods.withColumnRenamed("name", "target"),
            ["country_code", "target"],
        )
        .filter("debut > last_seen")
    )


def resolve_link_targets(
    df: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Resolve each row's ``target`` transitively through the links from ``name`` to ``target``."""
    node_sql = "named_struct('country_code', country_code, 'name', {})".format
    edges = links.selectExpr(
        f"{node_sql('name')} AS node", f"{node_sql('target')} AS target"
    )
    final_targets = follow_chains(edges, scratch).selectExpr(
        "node.country_code", "node.name AS target", "end.name AS end"
    )
    joined = df.join(final_targets, ["country_code", "target"], "left")
    return joined.withColumn("target", coalesce("end", "target")).drop("end")
