"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Only fingerprints are shuffled, and they are deduplicated first. Fingerprints that share a key are
compared in tiles of bounded size, and each tile emits only enough edges to connect its matches.
Hot keys are split into chunks across many tasks. Most of their pairs are never compared, because
a first pass within each chunk already places them in the same connected component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    isnull,
    max_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from loanscape.llm.columns import make_row_udf, unique_column_name
from loanscape.llm.golay import MAX_DISTANCE, generate_fuzzy_keys
from loanscape.operators.graphs import connected_components
from loanscape.runtime import Scratch, materialize

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
# Fingerprints expand into many keys, so the input's size on disk must not set the task count.
_FINGERPRINTS_PER_TASK = 25_000


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_side: int = 1024,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``.

    Documents are connected when their fingerprints are within Hamming distance ``max_distance``,
    and no such pair is missed. The component id is the smallest ``doc_id`` in the connected
    component. ``tile_side`` is roughly how many fingerprints per key are compared at once; it does
    not affect the result.

    Null and blank texts have fingerprint zero and are matched like any other. Each input row
    produces one output row, including duplicates and rows with a null id; a component with only
    null ids has a null component id. Columns other than ``doc_id`` and ``text`` are ignored, and
    empty input produces empty output. A task needs memory of about ten times its longest text.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    fingerprint_udf = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_fingerprints = scratch.table(
            docs.select("doc_id", fingerprint_udf("text").alias("fingerprint"))
        )
        unique_fingerprints = scratch.table(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        chunks = scratch.table(
            _build_candidate_chunks(
                unique_fingerprints.select("fingerprint"), tile_side, scratch
            )
        )
        components = _find_components(chunks, max_distance, tile_side, scratch)

        members = scratch.table(
            unique_fingerprints.join(components, "fingerprint", "left").withColumn(
                "component", coalesce("component", "fingerprint")
            )
        )
        component_ids = members.groupBy("component").agg(
            F.min("first").alias("component_id")
        )
        assignments = members.join(scratch.table(component_ids), "component")
        groups = doc_fingerprints.join(assignments, "fingerprint")
        return materialize(groups.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group, preserving all its columns.

    ``options`` are passed to :func:`near_duplicate_groups`. Rows with the same id but different
    text are separate documents. A row with a null id is kept only if its group has no non-null id.
    Duplicate rows are kept once, and empty input produces empty output.
    """
    doc_key = struct(isnull("doc_id"), "doc_id", xxhash64("text").alias("text_hash"))
    groups = near_duplicate_groups(
        docs.select(doc_key.alias("doc_id"), "text"), **options
    )
    # Non-null numeric key columns let the join and the window share one shuffle.
    *key_cols, row_number_col = (
        unique_column_name(docs, name) for name in ("id_hash", "text_hash", "copy")
    )
    representatives = groups.filter("doc_id = component_id")
    representatives = representatives.select(
        xxhash64("doc_id.doc_id"), "doc_id.text_hash"
    ).toDF(*key_cols)
    keyed = docs.withColumns(dict(zip(key_cols, map(xxhash64, ("doc_id", "text")))))
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy("doc_id"))
    ranked = keyed.join(representatives, key_cols, "left_semi").withColumn(
        row_number_col, row_number
    )
    return ranked.filter(f"{row_number_col} = 1").drop(*key_cols, row_number_col)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count each
    time, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = (text or "").encode().lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted_words = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _build_candidate_chunks(
    fingerprints: DataFrame, tile_side: int, scratch: Scratch
) -> DataFrame:
    """Group fingerprints that share a ``key`` into ``n_chunks`` arrays of ``members``."""
    repartitioned = fingerprints.repartition(
        fingerprints.count() // _FINGERPRINTS_PER_TASK + 1
    )
    keyed = repartitioned.mapInArrow(
        _generate_key_batches, "key long, fingerprint long"
    )
    hot_key_counts = keyed.groupBy("key").count().filter(col("count") > tile_side)
    hot_keys = scratch.table(
        hot_key_counts.select("key", ceil(col("count") / tile_side).alias("n_chunks"))
    )
    chunks = _split_into_chunks(
        keyed.join(hot_keys, "key", "left").fillna(1, ["n_chunks"]), "n_chunks"
    )
    return chunks.filter("size(members) > 1 OR n_chunks > 1")


def _split_into_chunks(keyed: DataFrame, chunk_count_col: str) -> DataFrame:
    """Hash-partition each key's fingerprints into the number of arrays in ``chunk_count_col``."""
    return (
        keyed.withColumn("chunk", pmod(xxhash64("fingerprint"), col(chunk_count_col)))
        .repartition("key", "chunk")
        .groupBy("key", "n_chunks", "chunk")
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
    )


def _find_components(
    chunks: DataFrame, max_distance: int, tile_side: int, scratch: Scratch
) -> DataFrame:
    """Return the connected ``component`` of each ``fingerprint`` that has a near duplicate."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        return tiles.mapInArrow(
            partial(_generate_edge_batches, max_distance=max_distance), "a long, b long"
        )

    def assign_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges, scratch).toDF("fingerprint", "component")

    # Similar fingerprints share many keys, so deduplicate the chunks to compare each only once.
    intra_chunk_tiles = (
        chunks.select("members").distinct().withColumn("others", col("members"))
    )
    components = assign_components(find_edges(intra_chunk_tiles))
    hot_chunks = chunks.filter("n_chunks > 1")
    if hot_chunks.isEmpty():
        return components
    components = scratch.table(components)
    return assign_components(
        find_edges(
            _build_cross_component_tiles(hot_chunks, components, tile_side, scratch)
        ).union(components)
    )


def _build_cross_component_tiles(
    hot_chunks: DataFrame, components: DataFrame, tile_side: int, scratch: Scratch
) -> DataFrame:
    """Pair each chunk of a key with ``others``, the key's members outside its largest component.

    Any edge that is still missing has at least one endpoint among those members.
    """
    members = scratch.table(
        hot_chunks.selectExpr("key", "n_chunks", "explode(members) AS fingerprint")
        .join(components, "fingerprint", "left")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_sizes = members.groupBy("key", "component").count()
    largest_components = component_sizes.groupBy("key").agg(
        max_by("component", "count").alias("largest"),
        ceil((F.sum("count") - F.max("count")) / tile_side).alias("n_parts"),
    )
    other_members = members.join(scratch.table(largest_components), "key").filter(
        "component != largest"
    )
    others_by_chunk = _split_into_chunks(other_members, "n_parts").selectExpr(
        "key", "explode(sequence(0, n_chunks - 1)) AS chunk", "members AS others"
    )
    return hot_chunks.join(others_by_chunk.hint("merge"), ["key", "chunk"]).select(
        "members", "others"
    )


def _generate_key_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, fingerprints in generate_fuzzy_keys(batch["fingerprint"].to_numpy()):
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints})


def _generate_edge_batches(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(
            _iter_unsigned_arrays(batch["members"]),
            _iter_unsigned_arrays(batch["others"]),
        )
        tile_edges = [
            _find_spanning_edges(members, others, max_distance)
            for members, others in tiles
        ]
        if tile_edges := [edges for edges in tile_edges if edges is not None]:
            a, b = np.unique(np.hstack(tile_edges), axis=1).astype(np.int64)
            yield pa.record_batch({"a": a, "b": b})


def _iter_unsigned_arrays(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values = lists.values.to_numpy().view(np.uint64)
    offsets = lists.offsets.to_numpy().tolist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def _find_spanning_edges(
    members: np.ndarray, others: np.ndarray, max_distance: int
) -> np.ndarray | None:
    """Connect each fingerprint to the smallest one in its component within the tile.

    Return the edges as a 2 x N array, or None if the tile has no near duplicates.
    """
    distances = np.bitwise_count(members[:, None] ^ others)
    is_match = (distances <= max_distance) & (distances > 0)
    if not is_match.any():
        return None
    nodes = np.union1d(members[is_match.any(axis=1)], others[is_match.any(axis=0)])
    adjacency = np.bitwise_count(nodes[:, None] ^ nodes) <= max_distance
    labels = np.arange(len(nodes), dtype=np.int32)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        min_labels = np.where(adjacency, labels, len(nodes)).min(axis=1)
        labels, previous_labels = min_labels[min_labels], labels
    return np.stack([nodes[labels], nodes])[:, nodes[labels] != nodes]
