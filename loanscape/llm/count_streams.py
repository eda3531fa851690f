"""Exact n-gram counts as sorted streams, and merge joins between n-grams of different lengths.

The layout follows Heafield et al., "Scalable modified Kneser-Ney language model estimation"
(2013): counts are sorted and scanned sequentially rather than looked up in a table. Streams are
range-partitioned on sampled keys, so the n-grams of a common word are spread over many tasks.

An n-gram's ``key`` is its group and its words, each followed by a space. In bytewise order, an
n-gram sorts immediately before all of its extensions.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    spark_partition_id,
    substring,
    xxhash64,
)

from loanscape.llm.ngram_runs import Run
from loanscape.llm.words import split_words, iter_text_chunks
from loanscape.runtime import Scratch, with_session_settings

Batches = Iterator[pa.RecordBatch]

_RUN_SCHEMA = "span long, size long, marks array<binary>, records binary"
_STREAM_SCHEMA = "key binary, count long, parts array<long>, extension long"
_MARKS_PER_RANGE, _LONGEST_MARK = 256, 200
# Together with _LONGEST_MARK, this caps every broadcast or collected boundary list at 20 MB.
_MAX_BROADCAST_BOUNDARIES = 100_000
_TEXT_BYTES_PER_RECORD = 8
_ROWS_PER_BATCH = 10_000
# Runs are large and already compressed, so Parquet and Arrow must buffer only a few at a time.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


@dataclass(frozen=True)
class StreamLayout:
    """Tuning parameters that affect the execution plan but not the result.

    A task sorts about ``run_records`` records at a time. Each pass splits a sorted run into at most
    ``fan_out`` blocks to keep blocks large; longer streams need additional passes.
    """

    run_records: int = 1_000_000
    fan_out: int = 512

    def __post_init__(self) -> None:
        if self.run_records < 1 or self.fan_out < 2:
            raise ValueError(
                "a run needs at least one record and a pass at least two blocks"
            )


def count_frequent_ngrams(
    texts: DataFrame,
    translation: bytes,
    order: int,
    min_count: int,
    layout: StreamLayout,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return frequent n-grams (``key``, ``count``) and total word counts (``group``, ``n``).

    ``texts`` has a ``group`` without spaces and a ``text``, which is mapped through ``translation``
    and tokenized by :func:`~loanscape.llm.words.split_words`. N-grams never cross a line break.
    """
    texts = with_session_settings(texts, _SMALL_BATCH_CONF)
    build_runs = partial(
        _build_initial_runs, translation=translation, order=order, layout=layout
    )
    with Scratch(texts.sparkSession) as sort_scratch:
        runs = _write_runs(texts.mapInArrow(build_runs, _RUN_SCHEMA), sort_scratch)
        n_records = runs.selectExpr("nvl(sum(size), 1)").first()[0]
        n_spans, runs_per_span = 1, math.ceil(n_records / layout.run_records)
        while runs_per_span > layout.fan_out:
            blocks = _range_partition_runs(
                runs, n_spans, runs_per_span, layout.fan_out, sort_scratch
            )
            n_spans *= layout.fan_out
            runs_per_span = math.ceil(runs_per_span / layout.fan_out)
            salted = blocks.withColumn(
                "share", pmod(xxhash64("run"), lit(runs_per_span))
            )
            merged = salted.groupBy("span", "share").applyInArrow(
                lambda table: _serialize_run(
                    table["span"][0].as_py(), _merge_blocks(table), layout
                ),
                _RUN_SCHEMA,
            )
            runs = _write_runs(merged, sort_scratch)
        counts = scratch.table(
            _range_partition_runs(
                runs, n_spans, runs_per_span, runs_per_span, sort_scratch
            )
            .groupBy("span")
            .applyInArrow(
                lambda blocks: pa.concat_tables(
                    _merge_blocks(blocks).ngrams(min_count)
                ),
                "key binary, count long, at_edge boolean, length int",
            )
        )
    groups = counts.filter("length = 0").groupBy(
        expr("rtrim(string(key))").alias("group")
    )
    ngrams = counts.filter("length > 0")
    boundary_counts = (
        ngrams.filter("at_edge").groupBy("key").agg(F.sum("count").alias("count"))
    )
    total_counts = (
        ngrams.filter("NOT at_edge").select("key", "count").union(boundary_counts)
    )
    return total_counts.filter(col("count") >= min_count), groups.agg(
        F.sum("count").alias("n")
    )


def join_prefixes(
    stream: DataFrame, layout: StreamLayout, scratch: Scratch
) -> DataFrame:
    """Merge-join each n-gram with its prefixes and its one-word extensions.

    ``stream`` has ``key``, ``count``, ``parts`` and ``extension``, and must contain every prefix of
    its n-grams. Prefix counts are appended to ``parts``, shortest first, and ``extension`` is
    raised to the highest count of any extension. A prefix whose extensions span several range
    partitions is replicated to each, and the replicas are merged afterwards.
    """
    cuts = stream.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(stream, layout)
    )
    routed = stream.select("key", "count", "parts", "extension").mapInArrow(
        partial(_route_to_ranges, cuts=cuts),
        f"{_STREAM_SCHEMA}, is_shared boolean, range int",
    )
    partitioned = routed.repartitionById(
        len(cuts.value) + 1, "range"
    ).sortWithinPartitions("key")
    joined = partitioned.drop("range").mapInArrow(
        _merge_join_range, f"{_STREAM_SCHEMA}, is_shared boolean"
    )
    joined = scratch.table(joined)
    cuts.destroy()
    shared = (
        joined.filter("is_shared")
        .groupBy("key", "count", "parts")
        .agg(F.max("extension"))
    )
    return joined.filter("NOT is_shared").drop("is_shared").union(shared)


def _write_runs(runs: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.table(
        runs.withColumn("run", monotonically_increasing_id()),
        **_LARGE_ROW_WRITE_OPTIONS,
    )


def _build_initial_runs(
    texts: Batches, translation: bytes, order: int, layout: StreamLayout
) -> Batches:
    for chunk in iter_text_chunks(texts, layout.run_records * _TEXT_BYTES_PER_RECORD):
        words = split_words(chunk["text"], translation)
        if len(words.ids):
            run = Run.of_texts(words, chunk["group"].combine_chunks(), order)
            yield from _serialize_run(0, run, layout).to_batches()


def _serialize_run(span: int, run: Run, layout: StreamLayout) -> pa.Table:
    sample_keys = run.marks(
        math.ceil(layout.run_records / _MARKS_PER_RANGE), _LONGEST_MARK
    )
    sample_keys = pa.array([sample_keys], pa.list_(pa.binary()))
    return pa.table(
        {
            "span": [span],
            "size": [len(run)],
            "marks": sample_keys,
            "records": [run.packed()],
        }
    )


def _merge_blocks(blocks: pa.Table) -> Run:
    return Run.merged([Run.unpacked(block) for block in blocks["records"]])


def _range_partition_runs(
    runs: DataFrame, n_spans: int, runs_per_span: int, n_parts: int, scratch: Scratch
) -> DataFrame:
    """Divide each key range (span) into ``n_parts`` balanced ranges and split its runs to match."""
    quantiles = f"transform(sequence(0, {n_parts - 1}), i -> marks[int(i * size(marks) / {n_parts})])"
    cuts = scratch.table(
        runs.select("span", explode("marks").alias("mark"))
        .sample(n_parts / runs_per_span, seed=0)
        .groupBy("span")
        .agg(sort_array(collect_list("mark")).alias("marks"))
        .selectExpr("span", f"slice({quantiles}, 2, {n_parts}) AS cuts")
    )
    if n_spans * n_parts <= _MAX_BROADCAST_BOUNDARIES:
        cuts = broadcast(cuts)
    runs_with_cuts = runs.join(cuts, "span", "left").select(
        "span", "run", "records", "cuts"
    )
    split_runs = partial(_split_runs, n_parts=n_parts)
    return runs_with_cuts.mapInArrow(split_runs, "span long, run long, records binary")


def _split_runs(runs: Batches, n_parts: int) -> Batches:
    for span, run_id, records, cuts in (
        row for batch in runs for row in zip(*batch.columns)
    ):
        blocks = Run.unpacked(records).cut(cuts.as_py() or [])
        spans, packed = zip(
            *((span.as_py() * n_parts + i, block.packed()) for i, block in blocks)
        )
        yield pa.record_batch(
            {"span": spans, "run": pa.repeat(run_id, len(spans)), "records": packed}
        )


def _sample_range_boundaries(stream: DataFrame, layout: StreamLayout) -> list[bytes]:
    n_rows = stream.count()
    n_cores = stream.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        max(n_rows // layout.run_records, n_cores), _MAX_BROADCAST_BOUNDARIES
    )
    keys = stream.select(substring("key", 1, _LONGEST_MARK).alias("mark"))
    keys = keys.sample(min(_MARKS_PER_RANGE * n_ranges / max(n_rows, 1), 1.0), seed=0)
    ranges = keys.repartitionByRange(n_ranges, "mark").withColumn(
        "range", spark_partition_id()
    )
    return sorted(
        bytes(min_key)
        for _, min_key in ranges.groupBy("range").agg(F.min("mark")).collect()
    )


def _route_to_ranges(stream: Batches, cuts: Broadcast[list[bytes]]) -> Batches:
    """Route each n-gram to its own range and to every later range whose start key extends it."""
    boundaries = cuts.value
    for batch in stream:
        row_indices, range_ids, is_shared = [], [], []
        for row_index, key in enumerate(batch["key"].to_pylist()):
            first = last = bisect_right(boundaries, key)
            while last < len(boundaries) and boundaries[last].startswith(key):
                last += 1
            for range_id in range(first, last + 1):
                row_indices.append(row_index)
                range_ids.append(range_id)
                is_shared.append(first < last)
        replicated = batch.take(row_indices).append_column(
            "is_shared", pa.array(is_shared, pa.bool_())
        )
        yield replicated.append_column("range", pa.array(range_ids, pa.int32()))


@dataclass
class _Ngram:
    key: bytes
    count: int
    parts: list[int]
    extension: int
    is_shared: bool


def _merge_join_range(stream: Batches) -> Batches:
    """Merge-join one sorted range, keeping the current n-gram's prefixes on a stack."""

    def iter_joined_ngrams() -> Iterator[_Ngram]:
        prefix_stack: list[_Ngram] = []
        for batch in stream:
            for ngram in map(_Ngram, *(column.to_pylist() for column in batch.columns)):
                while prefix_stack and not ngram.key.startswith(prefix_stack[-1].key):
                    yield prefix_stack.pop()
                if prefix_stack:
                    ngram.parts += [prefix.count for prefix in prefix_stack]
                    prefix_stack[-1].extension = max(
                        prefix_stack[-1].extension, ngram.count
                    )
                prefix_stack.append(ngram)
        yield from prefix_stack

    field_types = [
        pa.binary(),
        pa.int64(),
        pa.list_(pa.int64()),
        pa.int64(),
        pa.bool_(),
    ]
    schema = pa.schema(
        zip(["key", "count", "parts", "extension", "is_shared"], field_types)
    )
    for ngrams in batched(iter_joined_ngrams(), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(map(vars, ngrams)), schema)
