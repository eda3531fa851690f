"""Helpers for parsing raw CSV records and normalizing their headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from loanscape.schema import API_COLUMN_ALIASES

# Replacements that turn a lowercased header into a column name; "3rd" becomes "third".
HEADER_REPLACEMENTS = {" ": "_", "(": "", ")": "", "'": "", "3": "thi"}

# Matches a comma and the next field: an optional quoted section, then anything up to a comma.
_FIELD = r',((?:"(?:[^"]++|"")*+"?)?+[^,]*+)'


def _normalize_header(header: str) -> str:
    return header.lower().translate(str.maketrans(HEADER_REPLACEMENTS))


_ALIASES = {
    _normalize_header(alias): name
    for name, alias in API_COLUMN_ALIASES.items()
    if _normalize_header(alias) != name
}


def to_staging_name(header: str) -> str:
    """Map a CSV or API header to its staging column name."""
    name = _normalize_header(header)
    return _ALIASES.get(name, name)


def to_staging_names(headers_col: str) -> Column:
    """Apply the :func:`to_staging_name` mapping to each element of an array column."""
    name_expr = "lower(header)"
    for old, new in HEADER_REPLACEMENTS.items():
        name_expr = f"replace({name_expr}, chr({ord(old)}), '{new}')"
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{target}'" for alias, target in _ALIASES.items()
    )
    normalized = f"transform({headers_col}, header -> {name_expr})"
    return expr(
        f"transform({normalized}, name -> CASE name {alias_cases} ELSE name END)"
    )


def csv_fields(record_col: str) -> Column:
    """Split a CSV record into an array of unquoted strings.

    ``from_csv`` needs the field count in advance, but it varies between files. Most records
    contain no quotes and take the fast path, a plain ``split``.
    """
    unquoted = r"""replace(regexp_replace(field, r'\A"|"\z', ''), '""', '"')"""
    return expr(f"""if(
            contains({record_col}, '"'),
            transform(
                regexp_extract_all(concat(',', {record_col}), r'{_FIELD}'),
                field -> if(startswith(field, '"'), {unquoted}, field)),
            split({record_col}, ','))""")
