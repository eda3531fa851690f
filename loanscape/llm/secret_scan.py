"""Detect credentials in text and classify them by how widely they occur in the corpus.

Regex patterns find candidates, then distinct repositories and owners are counted for each value's
hash across the corpus: a value with many owners is a copied example, while a random-looking value
with a single owner is probably live. Only hashes and positions are shuffled or written, never the
values, and everything runs in the JVM.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loanscape.llm.columns import unique_column_name
from loanscape.runtime import Scratch, materialize

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class Detector:
    """A Java regex whose ``value_group`` captures the secret and must end where the match ends.

    Matches are leftmost and non-overlapping; values shorter than ``min_length`` are dropped.
    A ``tentative`` detector's matches are reported only if they are classified as live or shared
    and no other secret covers them. ``hints`` are substrings used as a prefilter: if given, every
    match must contain one, and the much slower regex is skipped for texts that contain none.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    tentative: bool = False
    hints: Sequence[str] = ()

    def matches(self, text: Column) -> Column:
        has_match = text.rlike(self.pattern)
        return (
            reduce(operator.or_, map(text.contains, self.hints)) & has_match
            if self.hints
            else has_match
        )


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=1,
        min_length=6,
        hints=(":", "="),
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "provider",
        r"(?<![\w-])(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
        tentative=True,
        hints=("_", "glpat-", "xox", "AIza"),
    ),
    Detector(
        "web_token",
        r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}",
        tentative=True,
        hints=("eyJ",),
    ),
    Detector(
        "url_password",
        r"://[^\s:/@]++:([^\s:/@]++)(?=@)",
        value_group=1,
        tentative=True,
        hints=("://",),
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:[^-]++|-(?!----))++"
        r"-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----",
        tentative=True,
        hints=("-----BEGIN ",),
    ),
    # A long mixed-case token with several runs of digits and no word-like lowercase run.
    Detector(
        "random",
        r"(?<![\w/-])(?=\w{24,}+(?![\w/-]))(?=\w*[A-Z])(?=\w*[a-z])"
        r"(?=(?:[A-Za-z_]*+\d++){3})(?!\w*[a-z]{7})\w+",
        tentative=True,
        hints=tuple(string.digits),
    ),
)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|xxxxx|123456"
)
_DOCUMENT_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SecretPolicy:
    """Detectors, ownership columns and thresholds for classifying a value as a copied example.

    ``repository`` and ``owner`` are column names; nulls in either count as one unknown value.
    """

    repository: str = "repository"
    owner: str = "owner"
    detectors: Sequence[Detector] = DETECTORS
    example_owners: int = 5
    example_repositories: int = 10


def scan_secrets(
    docs: DataFrame, policy: SecretPolicy, output: str = "secrets"
) -> DataFrame:
    """Scan each document's full ``text`` and add its secrets as the array column ``output``.

    Each secret has its value's ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``verdict``, the value's ``n_repositories``, ``n_owners`` and ``sha256``, ``covered_to`` (the
    maximum end offset of the preceding secrets) and ``match_start`` (the start of the full match,
    such as the name in an assignment). Secrets are sorted by start, then by detector order. The
    verdict is ``example`` for a widely copied value, ``placeholder`` for one that does not look
    random, ``live`` for one with a single owner and ``shared`` otherwise.

    Null or empty text has no secrets. All rows and columns are preserved, including duplicate rows
    and those with a null ``doc_id``, but an existing ``output`` column is replaced. Empty input
    produces empty output.
    """
    return _join_secrets(docs, _find_secrets_by_document(docs, policy), output)


def redact_secrets(docs: DataFrame, policy: SecretPolicy) -> DataFrame:
    """Mask each secret that :func:`scan_secrets` finds in ``text``, leaving the rest unchanged.

    Live and shared values become ``<SECRET>``, examples and placeholders become ``<EXAMPLE>``, and
    overlapping secrets are merged into one mask. Only documents that match a pattern are joined.
    """
    match_conditions = [detector.matches(col("text")) for detector in policy.detectors]
    has_match = greatest(lit(False), *match_conditions)
    secrets_col = unique_column_name(docs, "secrets")
    characters_col = unique_column_name(docs, "characters")
    redacted = (
        _join_secrets(
            docs.filter(has_match), _find_secrets_by_document(docs, policy), secrets_col
        )
        .withColumn(characters_col, split("text", ""))
        .withColumn("text", _mask_secrets(col(characters_col), col(secrets_col)))
        .drop(secrets_col, characters_col)
    )
    return docs.filter(~has_match).union(redacted)


def _join_secrets(docs: DataFrame, secrets_by_doc: DataFrame, output: str) -> DataFrame:
    """Left-join secrets onto documents. The text hash distinguishes rows that share an id."""
    with_output = docs.withColumn(output, lit(0))
    findings_col = unique_column_name(with_output, "found")
    hash_col = unique_column_name(with_output, "text_hash")
    findings = col(findings_col)
    join_condition = findings["doc_id"].eqNullSafe(col("doc_id")) & (
        findings["text_hash"] == col(hash_col)
    )
    return (
        docs.withColumn(hash_col, xxhash64("text"))
        .join(
            secrets_by_doc.select(struct("*").alias(findings_col)),
            join_condition,
            "left",
        )
        .withColumn(output, coalesce(findings["secrets"], array()))
        .drop(findings_col, hash_col)
    )


def _find_secrets_by_document(docs: DataFrame, policy: SecretPolicy) -> DataFrame:
    detectors = policy.detectors

    def get_detector_field(field: str) -> Column:
        return lit([getattr(detector, field) for detector in detectors])[
            col("detector")
        ]

    detector_window = Window.partitionBy(*_DOCUMENT_KEY, "detector").orderBy("number")
    document_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "detector")
    covered_to = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    secret = struct(
        *("start", "end", get_detector_field("kind").alias("kind"), "verdict"),
        *("n_repositories", "n_owners", "sha256", "covered_to"),
        (col("end") - col("matched")).alias("match_start"),
    )
    sorted_secrets = array_sort(
        collect_list(struct("start", "detector", secret.alias("secret")))
    )

    with Scratch(docs.sparkSession) as scratch:
        matches = scratch.table(_extract_matches(docs, policy))
        ownership_counts = scratch.table(_count_owners_and_repositories(matches))
        return materialize(
            matches.drop("repository", "owner")
            .distinct()
            .withColumn("end", F.sum("advance").over(detector_window))
            .filter(col("length") >= get_detector_field("min_length"))
            .join(ownership_counts, "sha256")
            .withColumns(
                {
                    "start": col("end") - col("length"),
                    "verdict": _classify_secret(policy),
                }
            )
            .filter(
                ~get_detector_field("tentative") | col("verdict").isin(LIVE, SHARED)
            )
            .withColumn("covered_to", coalesce(covered_to, lit(0)))
            .filter(~get_detector_field("tentative") | (col("end") > col("covered_to")))
            .groupBy(*_DOCUMENT_KEY)
            .agg(sorted_secrets["secret"].alias("secrets"))
        )


def _extract_matches(docs: DataFrame, policy: SecretPolicy) -> DataFrame:
    """Return one row per match, indexed by ``detector`` and ``number``.

    ``advance`` is the distance from the end of the previous match to the end of this one.
    """
    text, value = col("text"), col("match.value")

    def find_matches(detector: Detector) -> Column:
        pattern = lit(detector.pattern)
        matches = arrays_zip(
            transform(split(text, pattern), F.length).alias("skipped"),
            transform(regexp_extract_all(text, pattern, 0), F.length).alias("matched"),
            regexp_extract_all(text, pattern, detector.value_group).alias("value"),
        )
        return when(detector.matches(text), matches)

    key_cols = [*_DOCUMENT_KEY, "repository", "owner", "detector"]
    return (
        docs.select(
            "doc_id",
            xxhash64(text).alias("text_hash"),
            xxhash64(policy.owner, policy.repository).alias("repository"),
            xxhash64(policy.owner).alias("owner"),
            text,
        )
        .select(
            "*",
            posexplode(array(*map(find_matches, policy.detectors))).alias(
                "detector", "all"
            ),
        )
        .select(*key_cols, posexplode("all").alias("number", "match"))
        .filter(value.isNotNull())
        .select(
            *key_cols,
            "number",
            expr("match.skipped + match.matched AS advance"),
            "match.matched",
            F.length(value).alias("length"),
            sha2(value, 256).alias("sha256"),
            _looks_random(value).alias("looks_random"),
        )
    )


def _looks_random(value: Column) -> Column:
    """Check that a value has 8+ characters (6+ distinct) and is not a plain word or placeholder."""
    has_varied_chars = size(array_distinct(split(value, ""))) >= 6
    is_plain_word = value.rlike(r"^(?:[A-Z]?[a-z_.-]++|[A-Z_.-]++|[$<{%].*)$")
    return (
        (F.length(value) >= 8)
        & has_varied_chars
        & ~is_plain_word
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _count_owners_and_repositories(matches: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each value hash.

    Spark first shuffles by both the hash and the counted column, so common values cause no skew.
    """
    return matches.groupBy("sha256").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )


def _classify_secret(policy: SecretPolicy) -> Column:
    has_many_owners = col("n_owners") >= policy.example_owners
    has_many_repositories = col("n_repositories") >= policy.example_repositories
    return (
        when(has_many_owners & has_many_repositories, EXAMPLE)
        .when(~col("looks_random"), PLACEHOLDER)
        .when(col("n_owners") == 1, LIVE)
        .otherwise(SHARED)
    )


def _mask_secrets(characters: Column, secrets: Column) -> Column:
    """Rebuild the text with its secrets masked.

    Slicing a character array keeps the running time linear regardless of the number of secrets.
    """

    def slice_text(start: Column, end: Column) -> Column:
        position = (start + 1).cast("int")
        length = (end - start).cast("int")
        return array_join(F.slice(characters, position, length), "")

    def build_masked_segment(secret: Column) -> Column:
        mask = when(secret["verdict"].isin(LIVE, SHARED), "<SECRET>").otherwise(
            "<EXAMPLE>"
        )
        starts_new_span = secret["start"] >= secret["covered_to"]
        return when(
            starts_new_span,
            concat(slice_text(secret["covered_to"], secret["start"]), mask),
        )

    suffix = slice_text(coalesce(array_max(secrets["end"]), lit(0)), size(characters))
    return concat(array_join(transform(secrets, build_masked_segment), ""), suffix)
