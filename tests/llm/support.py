"""Small corpora and helpers for the LLM operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanscape.runtime import create_small_df
from tests.support import get_sample_tables_dir

SMALL_SCALE = "sf0.001"


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with an operator's."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string"), *conflicting_columns
    )


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    return rows.select("*", *(lit("extra").alias(name) for name in names))


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def sample(table: str, scale: str = SMALL_SCALE) -> list[dict]:
    return pq.read_table(f"{get_sample_tables_dir(scale)}/{table}.parquet").to_pylist()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate a sentence of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    words = (
        (
            rng.choice(["the", "of", "and", "to", "in"])
            if rng.random() < 0.35
            else "".join(rng.choices("aeioulmnrstg", k=rng.randint(3, 8)))
        )
        for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
