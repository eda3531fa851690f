"""Stupid Backoff language model scoring, implemented as count tables, a join and a sum.

Following Brants et al., "Large language models in machine translation" (2007), a word's score is
the relative frequency of the longest known n-gram ending in it, multiplied by a fixed backoff
factor for each context word dropped.

All n-grams are counted, with no frequency pruning. The count table is hash-partitioned, and each
partition is aggregated and joined to the texts' n-grams in the same task. The counts are then
joined back to the texts, each text's own occurrences are subtracted, and its log scores are summed,
always in word order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from loanscape.llm import ngram_tasks as tasks
from loanscape.runtime import Scratch, materialize, session_settings

_SPARK_CONF = {
    # Delete shuffle files after each pass instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each is copied several times in transfer to Python, then exploded.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}
# Parquet would otherwise buffer hundreds of these large, already compressed rows at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class StupidBackoff:
    """Model hyperparameters, plus four settings that affect only the execution plan.

    An n-gram of up to ``order`` words is known if it occurs in the corpus at least ``min_count``
    times (once by default). An out-of-vocabulary word is treated as having a count of one.

    N-grams are counted and looked up in ``hash_slices`` passes to reduce peak disk usage. Each
    pass hash-partitions its tables into buckets of about ``bucket_ngrams`` occurrences. Texts are
    exploded and scored whole, in chunks of about ``chunk_words`` words. Each task writes to at
    most ``fan_out`` buckets, so the number of blocks a task reads does not grow with the corpus.
    """

    order: int = 3
    backoff: float = 0.4
    min_count: int = 1
    hash_slices: int = 4
    bucket_ngrams: int = 2_000_000
    chunk_words: int = 500_000
    fan_out: int = 512

    def buckets_per_turn(self, n_words: int) -> int:
        return max(
            math.ceil(n_words * self.order / self.hash_slices / self.bucket_ngrams), 1
        )


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    model: StupidBackoff = StupidBackoff(),
) -> DataFrame:
    """Score each document using n-gram counts from ``corpus``, or by default the other ``docs``.

    Without a ``corpus``, scoring is leave-one-out: occurrences from a text and its duplicates (rows
    with the same word sequence) are subtracted from every count and from the corpus length. An
    explicit ``corpus`` is used as is.

    Returns ``doc_id``, ``n_words``, ``log_score`` (natural log, summed over the words) and
    ``perplexity``. Words are lowercased runs of letters and digits; a text's first words use a
    shorter context with no backoff penalty. A null or wordless text scores 0 with null perplexity.
    Every input row is counted and produces one output row, including duplicates and rows with a
    null id. An empty corpus has an empty vocabulary and is treated as one word long. Columns other
    than ``doc_id`` and ``text`` are ignored.

    This temporarily reduces the session's Arrow batch size and enables eager shuffle file cleanup,
    which also affects concurrent jobs.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch, session_settings(spark, _SPARK_CONF):
        texts = training = _build_hashed_chunks(docs, model, scratch)
        total_words = corpus_words = _count_words(texts)
        if corpus is not None:
            training = _build_hashed_chunks(
                corpus.select(lit(0).alias("doc_id"), "text"), model, scratch
            )
            corpus_words = _count_words(training)
            total_words += corpus_words
        lookup_counts = partial(
            _lookup_ngram_counts, texts, training, total_words, model, scratch
        )
        totals_df = scratch.table(
            *map(lookup_counts, range(model.hash_slices)), **_LARGE_ROW_WRITE_OPTIONS
        )

        score_chunk = partial(
            tasks.chunk_scores,
            order=model.order,
            backoff=model.backoff,
            min_count=max(model.min_count, 1),
            corpus_words=corpus_words,
            in_corpus=corpus is None,
        )
        schema = f"doc_id {_get_doc_id_type(docs)}, n_words long, log_score double"
        scores_df = (
            texts.groupBy("chunk")
            .cogroup(totals_df.groupBy("chunk"))
            .applyInArrow(lambda chunk, totals: score_chunk(chunk, totals), schema)
        )
        return materialize(
            scores_df.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))
        )


def _get_doc_id_type(docs: DataFrame) -> str:
    return docs.select("doc_id").dtypes[0][1]


def _build_hashed_chunks(
    docs: DataFrame, model: StupidBackoff, scratch: Scratch
) -> DataFrame:
    """Encode texts as hashed ``words``, packing many texts per row under a unique ``chunk`` id."""
    chunks = docs.select("doc_id", "text").mapInArrow(
        partial(tasks.chunks, chunk_words=model.chunk_words),
        f"doc_ids array<{_get_doc_id_type(docs)}>, lengths array<long>, words binary",
    )
    return scratch.table(
        chunks.withColumn("chunk", monotonically_increasing_id()),
        **_LARGE_ROW_WRITE_OPTIONS,
    )


def _count_words(chunks: DataFrame) -> int:
    return (
        chunks.select(explode("lengths").alias("length"))
        .agg(F.sum("length"))
        .first()[0]
        or 0
    )


def _lookup_ngram_counts(
    texts: DataFrame,
    training: DataFrame,
    n_words: int,
    model: StupidBackoff,
    scratch: Scratch,
    turn: int,
) -> DataFrame:
    """Look up ``training`` counts for the n-grams of ``texts`` in the buckets of pass ``turn``."""
    required_buckets = model.buckets_per_turn(n_words)
    buckets_per_pass = min(required_buckets, model.fan_out)
    count_ngrams = partial(
        tasks.counted_blocks,
        order=model.order,
        n_buckets=buckets_per_pass * model.hash_slices,
        wanted=range(turn * buckets_per_pass, (turn + 1) * buckets_per_pass),
    )

    def build_blocks(chunks: DataFrame) -> DataFrame:
        flags = {
            "is_scored": lit(chunks is texts),
            "is_corpus": lit(chunks is training),
        }
        return (
            chunks.drop("doc_ids")
            .mapInArrow(count_ngrams, tasks.BLOCKS_SCHEMA)
            .withColumns(flags)
        )

    blocks = (
        build_blocks(texts)
        if training is texts
        else build_blocks(texts).union(build_blocks(training))
    )
    n_relays = math.ceil(required_buckets / buckets_per_pass)
    return _answered(
        blocks, buckets_per_pass * model.hash_slices, n_relays, model.fan_out, scratch
    )


def _answered(
    blocks: DataFrame, n_buckets: int, n_relays: int, fan_out: int, scratch: Scratch
) -> DataFrame:
    """Compute n-gram totals for ``blocks``, recursively repartitioning oversized buckets.

    Each input bucket holds enough n-grams for ``n_relays`` tasks.
    """
    if n_relays == 1:
        return blocks.groupBy("bucket").applyInArrow(
            tasks.bucket_totals, tasks.TOTALS_SCHEMA
        )
    salted_key = col("bucket") * n_relays + pmod(xxhash64("chunk"), lit(n_relays))
    salted_groups = scratch.table(
        blocks.withColumn("relay", salted_key), **_LARGE_ROW_WRITE_OPTIONS
    ).groupBy("relay")
    n_splits = min(n_relays, max(fan_out, 2))
    rebucketed_df = salted_groups.applyInArrow(
        lambda group: tasks.rebucket_blocks(group, n_buckets * n_splits),
        tasks.BLOCKS_SCHEMA,
    ).selectExpr("*", "true AS is_scored", "true AS is_corpus")
    remaining_relays = math.ceil(n_relays / n_splits)
    totals_df = _answered(
        rebucketed_df, n_buckets * n_splits, remaining_relays, fan_out, scratch
    )
    return salted_groups.cogroup(totals_df.groupBy("chunk")).applyInArrow(
        tasks.relayed_totals, tasks.TOTALS_SCHEMA
    )
