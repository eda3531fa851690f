"""Queries that run the corpus operators on a directory of tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding, label) and ``conversations`` (conv_id, turn, role, text). Large outputs are reduced to
hash digests so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    flatten,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from loanscape.llm import chat, vector_search
from loanscape.llm.collocations import mine_collocations
from loanscape.llm.decontamination import find_benchmark_overlap, is_contaminated
from loanscape.llm.hard_negatives import mine_hard_negatives
from loanscape.llm.html_text import extract_main_text
from loanscape.llm.language_model import score_documents
from loanscape.llm.packing import assemble_sequences, pack_pieces
from loanscape.llm.quality import RuleEnsemble, fit_rule_ensemble, score_quality
from loanscape.llm.secret_scan import EXAMPLE, LIVE, SecretPolicy, scan_secrets
from loanscape.llm.simhash import near_duplicate_groups
from loanscape.llm.tokenizing import ID_TYPE, tokenize_into_chunks
from loanscape.llm.toxicity import fit_toxicity, score_toxicity
from loanscape.runtime import Scratch, session_settings

SEQUENCE_TOKENS = 2048
MIN_QUALITY = 0.5
MIN_TOXICITY = 0.5
# Treat each document as its own repository, and its source (the publisher) as the owner.
SECRET_POLICY = SecretPolicy(repository="doc_id", owner="source")

# Token ids are larger than the source text and stay on disk while the packing is computed.
_LOW_DISK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then hash the turns and loss text parsed from the result.

    A digest cannot be partially aggregated, so each conversation's segments are collected into
    one row.
    """
    turns = conversations.withColumn("parts", chat.text_parts("text"))
    segment = struct(
        "segment",
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_span_text(col("loss_spans"), col("text")).alias("trained"),
    )
    transcript_sql = (
        "array_join(transform(turns, t -> t.role || '\\n' || t.text || '\\n'), '')"
    )
    return (
        chat.format_conversations(turns.repartition("conv_id"))
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(segment)).alias("segments"),
            F.sum(length("text")).alias("formatted_chars"),
            F.sum("attachment_tokens").alias("attachment_tokens"),
        )
        .withColumn("turns", flatten("segments.turns"))
        .withColumn("trained", array_join(flatten("segments.trained"), ""))
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2({transcript_sql}, 256) AS turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "formatted_chars",
            "attachment_tokens",
        )
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return packing_plan(read_table(spark, tables_dir, "documents"))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with a checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    chunks = _pieces(docs, tokenizer_dir)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences from :func:`packing_plan`, each with its token ``ids`` and ``n_tokens``.

    ``offsets``, ``doc_ids`` and ``starts`` locate each chunk in the sequence and source document.
    """
    with session_settings(docs.sparkSession, _LOW_DISK_CONF):
        packed = pack_pieces(_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)
    sequences = assemble_sequences(packed, "doc_id", "start")
    return sequences.withColumn("n_tokens", expr(f"length(ids) DIV {ID_TYPE.itemsize}"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vector = vector_search.to_fixed_point(col("embedding")).alias("vector")
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", vector)
    with Scratch(spark) as scratch:
        index = vector_search.build_index(vectors, scratch)
        queries = index.rows.filter("vec_id % 100 = 0").selectExpr(
            "vec_id AS query_id", "vector"
        )
        return vector_search.top_k(index, queries, k=10)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the size and location of each document's overlap with the benchmark."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated(col("overlap")).alias("contaminated"),
        expr(
            "array_join(transform(overlap.spans, s -> s.start || ':' || s.end), ',') AS spans"
        ),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality_model(docs, tables_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def fit_quality_model(docs: DataFrame, tables_dir: str) -> RuleEnsemble:
    """Fit a rule ensemble on the quality labels, holding out a third for evaluation."""
    labels = read_table(docs.sparkSession, tables_dir, "labels").filter(~_is_held_out())
    return fit_rule_ensemble(docs, labels.selectExpr("doc_id", "quality AS label"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts by kind and verdict.

    A span covers the full match, so for an assignment it runs from the name to the value's end.
    """
    secrets = col("secrets")
    base_kinds = ("assign", "access", "hex")
    kinds = lit([detector.kind for detector in SECRET_POLICY.detectors])

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter(secrets, lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        text = concat_ws(":", kind, start, secret["end"])
        return struct(start, array_position(kinds, kind), text.alias("text"))

    def format_spans(selected_secrets: Column) -> Column:
        return array_join(
            sort_array(transform(selected_secrets, to_sortable_span))["text"], ","
        )

    return scan_secrets(
        read_table(spark, tables_dir, "documents"), SECRET_POLICY
    ).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in base_kinds),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a trigram model of the same corpus."""
    return score_documents(read_table(spark, tables_dir, "documents"))


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine the top five positives, with ten hard negatives each, for every hundredth embedding."""
    vector = vector_search.to_fixed_point(col("embedding"), scale=256).alias("vector")
    vectors = embeddings.select("vec_id", "label", vector)
    return mine_hard_negatives(vectors, is_anchor=col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        docs, labels.filter(~is_held_out).selectExpr("doc_id", "toxic AS label")
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_TOXICITY).cast("int").alias("predicted"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated two- or three-word phrases in each language."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))


def _pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return tokenize_into_chunks(
        docs, tokenizer_path, max_length=SEQUENCE_TOKENS, word_by_word=True
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
