"""Detect file licences by TF-IDF cosine similarity to templates and by folder inheritance.

Matching runs map-side, so only paths and match results are shuffled. A file that declares no
licence inherits from the nearest enclosing folder with a licence file, via a join on ancestors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    nvl,
    regexp_replace,
    split,
)

from loanscape.llm.broadcasts import broadcast_with_classes
from loanscape.llm.columns import make_row_udf
from loanscape.llm.license_matching import LicenseMatcher
from loanscape.llm.license_templates import (
    RIGHTS_RESERVED,
    UNKNOWN,
    Template,
    standard_templates,
)
from loanscape.runtime import Scratch, materialize

# Limit on the total length of the template texts, because they are broadcast.
MAX_TEMPLATE_CHARS = 10_000_000

_LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-._][^/]*)?$"
_SOURCE_FILE = r"(?i)\.(?:c|cc|cpp|cs|go|h|java|js|php|py|rb|rs|sh|ts)$"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.55
) -> DataFrame:
    """Detect the licence of each row in ``files`` (``doc_id``, ``repository``, ``path``, ``text``).

    Returns the first three columns, the ``license``, its cosine ``similarity``, and ``granted_in``,
    the path of the declaring file; the last three are null if no licence applies. ``templates`` has
    columns ``license``, ``text`` and optionally ``name``, the part of the text that a match must
    contain. It defaults to the built-in templates for common licences.

    The full text is searched. Overlapping matches are merged into one header, which is assigned the
    licence with the highest term overlap. The header with the highest similarity is selected, with
    ties going to the licence name that sorts last, except that any licence takes precedence over a
    plain "all rights reserved". The same rules apply to multiple licence files in one folder. A
    licence file, SPDX tag or declaration that matches no template is reported as ``UNKNOWN`` with a
    null similarity, and does not inherit a licence.

    Null or blank text declares no licence. A file with a null repository or path neither inherits
    nor propagates a licence. The output has one row per input row, so empty input gives empty
    output. Extra columns are ignored. Time and memory are linear in the text length.
    """
    if min_similarity <= 0:
        raise ValueError("min_similarity must be above zero")
    spark = files.sparkSession
    template_rows = (
        standard_templates() if templates is None else _collect_templates(templates)
    )
    matcher = broadcast_with_classes(
        spark, LicenseMatcher(template_rows, min_similarity)
    )
    detect_license_udf = make_row_udf(
        lambda *args: matcher.value.stated_license(*args),
        "license string, similarity double",
    )
    path = nvl("path", lit(""))
    is_license_file = path.rlike(_LICENSE_FILE) & ~path.rlike(_SOURCE_FILE)
    grant_expr = f"""if(stated IS NULL, NULL, struct(
        decode(stated.license, '{UNKNOWN}', 0, '{RIGHTS_RESERVED}', 1, 2) AS precedence,
        stated.similarity, stated.license, path AS granted_in))"""
    with Scratch(spark) as scratch:
        files = scratch.table(
            files.select(
                *("doc_id", "repository", "path"),
                _folder(col("path")).alias("folder"),
                is_license_file.alias("is_license_file"),
                detect_license_udf("text", is_license_file).alias("stated"),
            )
        ).withColumn("grant", expr(grant_expr))
        matcher.destroy()
        folder_licenses = scratch.table(_resolve_folder_licenses(files, scratch))
        return materialize(
            files.join(folder_licenses, ["repository", "folder"], "left")
            .withColumn("grant", coalesce("grant", "inherited"))
            .select("doc_id", "repository", "path", "grant.*")
            .select(
                "doc_id", "repository", "path", "license", "similarity", "granted_in"
            )
        )


def _collect_templates(templates: DataFrame) -> list[Template]:
    name_expr = "name" if "name" in templates.columns else "string(NULL) AS name"
    valid_df = templates.selectExpr("license", "text", name_expr).dropna(
        subset=["license", "text"]
    )
    if (
        valid_df.selectExpr("nvl(sum(length(text) + 1), 0)").first()[0]
        > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(f"the templates have over {MAX_TEMPLATE_CHARS} characters")
    return [Template(*row) for row in valid_df.distinct().collect()]


def _folder(path: Column) -> Column:
    """Return the parent folder without empty or ``.`` segments; the root is the empty string."""
    segments = split(regexp_replace(path, r"(?:^|/)[^/]*+$", ""), "/")
    return array_join(F.filter(segments, lambda segment: ~segment.isin("", ".")), "/")


def _resolve_folder_licenses(files: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each folder's ``inherited`` grant from itself or its nearest licensed ancestor."""
    licensed_folders = scratch.table(
        files.filter("is_license_file AND stated IS NOT NULL")
        .groupBy("repository", col("folder").alias("ancestor"))
        .agg(F.max("grant").alias("grant"))
    )
    return (
        files.select("repository", "folder")
        .distinct()
        .selectExpr("*", "explode(sequence(0, size(split(folder, '/')))) AS depth")
        .withColumn("ancestor", expr("substring_index(folder, '/', depth)"))
        .join(licensed_folders, ["repository", "ancestor"])
        .groupBy("repository", "folder")
        .agg(max_by("grant", "depth").alias("inherited"))
    )
