"""Data quality checks on the staged batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loanscape.ledger import Ledger
from loanscape.schema import LOAN_KEY, REQUIRED_COLUMNS


def count_missing_values(batch: DataFrame) -> DataFrame:
    """Count nulls in the staged batch per required column and loan key."""
    null_checks = ", ".join(f"'{name}', {name} IS NULL" for name in REQUIRED_COLUMNS)
    return (
        batch.filter(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))
        .selectExpr(
            *LOAN_KEY,
            f"stack({len(REQUIRED_COLUMNS)}, {null_checks}) AS (column_name, lacking)",
        )
        .filter("lacking")
        .groupBy("column_name", *LOAN_KEY)
        .agg(expr("count(*) AS n_rows"))
    )


def find_name_conflicts(batch: DataFrame, ledger: Ledger) -> DataFrame:
    """Find projects and countries whose names conflict within the batch or with the stored name."""
    candidate_names = batch.selectExpr("""stack(3,
            'project', project_id, project_name,
            'country', country_code, country,
            'country', guarantor_country_code, guarantor
        ) AS (dimension, key_value, name)""")
    join_keys = ["dimension", "key_value"]
    names_agg = expr("array_sort(collect_list(name)) AS batch_names")
    batch_names = candidate_names.dropna().distinct().groupBy(*join_keys).agg(names_agg)
    stored_names = (
        ledger["projects"]
        .selectExpr("'project'", "project_id", "true", "project_name")
        .union(
            ledger["countries"].selectExpr(
                "'country'", "country_code", "true", "country"
            )
        )
        .toDF(*join_keys, "is_stored", "stored_name")
    )
    return (
        batch_names.join(stored_names, join_keys, "left")
        .filter(
            "size(batch_names) > 1 OR is_stored AND NOT stored_name <=> batch_names[0]"
        )
        .selectExpr(
            *join_keys,
            "nvl(is_stored, false) AS is_stored",
            "stored_name",
            "batch_names",
        )
    )
