"""From raw documents to packed training sequences, in five stages.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
regardless of their names. Null and blank texts are dropped in the first stage and treated as empty
in the others. Other nulls pass through, texts are never truncated, and empty input produces empty
output. Duplicate rows are removed in the second stage; the others treat them like any other row.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from loanscape import get_session
from loanscape.llm import queries
from loanscape.llm.columns import unique_column_name
from loanscape.llm.decontamination import find_benchmark_overlap, is_contaminated
from loanscape.llm.quality import score_quality
from loanscape.llm.secret_scan import redact_secrets
from loanscape.llm.simhash import drop_near_duplicates
from loanscape.runtime import Scratch, make_unique_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score; without labels, keep all documents that contain words."""
    score_col = unique_column_name(docs, "score")
    scored = score_quality(
        docs, queries.fit_quality_model(docs, sf_dir), output=score_col
    )
    return scored.filter(col(score_col) >= queries.MIN_QUALITY).drop(score_col)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    overlap_col = unique_column_name(docs, "overlap")
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    scanned = find_benchmark_overlap(docs, benchmark, output=overlap_col)
    return scanned.filter(~is_contaminated(col(overlap_col))).drop(overlap_col)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` without dropping any documents."""
    masked = redact_secrets(docs, queries.SECRET_POLICY)
    return masked.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, preserving all token ids."""
    return queries.training_sequences(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from a folder's ``documents``, writing to the shared folder."""
    return write_training_data(spark, sf_dir, make_unique_path(spark, "corpus"))


def write_training_data(
    spark: SparkSession, tables_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages, materialising each result, and return the training sequences.

    The last two results stay in ``output_dir``, as ``documents.parquet`` and ``sequences.parquet``.
    """
    *filter_stages, mask_stage, pack_stage = (stage for _, stage in STAGES)
    docs = queries.read_table(spark, tables_dir, "documents")
    with Scratch(spark) as scratch:
        for stage in filter_stages:
            docs = scratch.replace_all(stage(spark, docs, tables_dir))
        mask_stage(spark, docs, tables_dir).write.parquet(
            f"{output_dir}/documents.parquet"
        )
    cleaned = queries.read_table(spark, output_dir, "documents")
    pack_stage(spark, cleaned, tables_dir).write.parquet(
        f"{output_dir}/sequences.parquet"
    )
    return queries.read_table(spark, output_dir, "sequences")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables_dir", help="a folder with documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the cleaned documents and sequences"
    )
    args = parser.parse_args()
    write_training_data(get_session(), args.tables_dir, args.output_dir)


if __name__ == "__main__":
    main()
