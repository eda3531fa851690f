"""Hard negative mining for contrastive training: other-label rows scoring just below a positive.

Finding an anchor's positives and finding each positive's negatives are both top-k searches within
a score band. One-bit codes give guaranteed lower and upper bounds on every pair's score. Exact
integer scores are computed only for pairs whose bounds overlap the part of a band that can still
reach the top k, so the result matches a brute-force search.

The index is never shuffled. Anchors are broadcast in blocks of bounded size, each task maintains
a running top k per band, and only those partial results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import broadcast, col, desc, row_number

from loanscape.llm.bit_codes import Codes, QueryPlanes, Rotations, random_rotations
from loanscape.llm.broadcasts import broadcast_with_classes
from loanscape.llm.integer_vectors import INT64_INFO, as_matrix, pair_products
from loanscape.operators.picking import last_per_key
from loanscape.runtime import Scratch, create_small_df

Batches = Iterator[pa.RecordBatch]

_RESULT_SCHEMA = """anchor_id long, positive_id long, rank int, negative_id long,
    positive_score long, negative_score long"""
_INDEX_SCHEMA = """vec_id long, label long, vector array<long>,
    bits array<long>, alignments array<double>, residual double"""
# Score bounds are computed in square tiles of this many anchors and index rows.
_TILE_SIZE = 256
# Number of vector components a task rotates and encodes per batch.
_ENCODE_BATCH_COMPONENTS = 1 << 19


@dataclass(frozen=True)
class MiningRules:
    """Positive and negative counts, and the negative score band in percent of a positive's score."""

    n_positives: int = 5
    n_negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive minimum and maximum integer score for a negative."""
        lower = -(-self.least_percent * positive_score // 100)
        upper = self.most_percent * positive_score // 100
        return tuple(
            min(max(bound, INT64_INFO.min), INT64_INFO.max) for bound in (lower, upper)
        )


@dataclass(frozen=True)
class Anchors:
    """A block of anchors, each with the same number of ``bands`` as (min, max) score pairs."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    bands: np.ndarray

    def __getitem__(self, key: slice) -> Anchors:
        return Anchors(
            self.ids[key], self.labels[key], self.vectors[key], self.bands[key]
        )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    rules: MiningRules = MiningRules(),
    *,
    n_codes: int = 4,
    block_components: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from ``vec_id``, ``label`` and integer ``vector``.

    Rows are scored by their inner product with the anchor and ranked by descending score, then
    ascending id. Positives are the top rows with the anchor's label and a different id. Each
    positive's negatives are the top rows with a different label within its score band, which is
    empty if the positive scores below zero. Returns ``anchor_id``, ``positive_id``, 1-based
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Scores are clamped to the
    int64 range.

    Rows with a null id, label, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate rows remain candidates, but anchors are deduplicated by id, keeping the
    greatest (label, vector). Other columns are used only to evaluate ``is_anchor``. Empty input
    produces an empty result.

    ``n_codes`` (codes per vector) and ``seed`` affect only how many pairs are scored. Each anchor
    block holds at most ``block_components`` values and requires two index scans. Apart from these
    blocks, only the rotations are broadcast, each about the size of five vectors.
    """
    spark = rows.sparkSession
    long_cols = [col(name).cast("long") for name in ("vec_id", "label")]
    valid_df = rows.select(
        *long_cols, col("vector").cast("array<long>"), is_anchor.alias("is_anchor")
    )
    valid_df = valid_df.dropna(subset=["vec_id", "label"]).filter(
        "NOT exists(vector, x -> x IS NULL)"
    )
    with Scratch(spark) as scratch:
        valid_df = scratch.table(valid_df)
        dimensions = valid_df.selectExpr("max(size(vector))").first()[0] or 1
        rotations = broadcast_with_classes(
            spark, random_rotations(dimensions, n_codes, seed)
        )
        encode = partial(_encode_vectors, dimensions=dimensions, rotations=rotations)
        encoded_df = valid_df.drop("is_anchor").mapInArrow(encode, _INDEX_SCHEMA)
        search = partial(_top_k_per_band, scratch.table(encoded_df), rotations, scratch)

        anchors_df = valid_df.filter("is_anchor").drop("is_anchor")
        anchors_df = scratch.table(
            last_per_key(anchors_df, ["vec_id"], ["label", "vector"])
        )
        values_per_anchor = max(dimensions, rules.n_positives * rules.n_negatives)
        block_size = max(block_components // values_per_anchor, 1)
        anchor_rows = anchors_df.repartition(
            anchors_df.count() // block_size + 1
        ).toLocalIterator()

        triplet_dfs = [create_small_df(spark, [], _RESULT_SCHEMA)]
        for batch in batched(anchor_rows, block_size):
            block = _build_unbounded_anchors(batch, dimensions)
            positives = search(block, rules.n_positives, same_label=True).collect()
            banded_anchors, band_rows = _build_score_bands(block, positives, rules)
            band_schema = (
                "band long, anchor_id long, positive_id long, positive_score long"
            )
            triplet_dfs.append(
                search(banded_anchors, rules.n_negatives, same_label=False)
                .withColumnsRenamed(
                    {"vec_id": "negative_id", "score": "negative_score"}
                )
                .join(
                    broadcast(
                        scratch.table(create_small_df(spark, band_rows, band_schema))
                    ),
                    "band",
                )
                .select(triplet_dfs[0].columns)
            )
        rotations.destroy()
        # Write blocks sequentially: a union would broadcast all their band lookup tables at once.
        return Scratch(spark, "result").table(*triplet_dfs)


def _build_unbounded_anchors(rows: Sequence[Row], dimensions: int) -> Anchors:
    ids, labels, vectors = zip(*rows)
    matrix = as_matrix(pa.array(vectors, pa.list_(pa.int64())), dimensions)
    bands = np.tile([INT64_INFO.min, INT64_INFO.max], (len(rows), 1, 1))
    return Anchors(np.array(ids), np.array(labels), matrix, bands)


def _build_score_bands(
    block: Anchors, positives: Sequence[Row], rules: MiningRules
) -> tuple[Anchors, list[tuple]]:
    """Return the anchors with one score band per positive, and a lookup row for each band.

    Lookup rows are ``(band, anchor_id, positive_id, positive_score)`` tuples.
    """
    bands = np.tile(
        [INT64_INFO.max, INT64_INFO.min], (len(block.ids), rules.n_positives, 1)
    )
    band_rows = []
    for anchor_idx, positive_id, score, rank in positives:
        bands[anchor_idx, rank - 1] = rules.band(score)
        band_id = anchor_idx * rules.n_positives + rank - 1
        band_rows.append((band_id, int(block.ids[anchor_idx]), positive_id, score))
    return Anchors(block.ids, block.labels, block.vectors, bands), band_rows


def _top_k_per_band(
    index: DataFrame,
    rotations: Broadcast[Rotations],
    scratch: Scratch,
    anchors: Anchors,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` rows per ``band`` (numbered across the block) with their ``rank``."""
    block = broadcast_with_classes(index.sparkSession, anchors)
    scan = partial(
        _search_partition, block=block, rotations=rotations, k=k, same_label=same_label
    )
    rank = row_number().over(
        Window.partitionBy("band").orderBy(desc("score"), "vec_id")
    )
    ranked_df = index.mapInArrow(scan, "band long, vec_id long, score long").withColumn(
        "rank", rank
    )
    top_k_df = scratch.table(ranked_df.filter(col("rank") <= k))
    block.destroy()
    return top_k_df


def _split_batches(rows: Batches, size: int) -> Batches:
    return (
        batch[start : start + size]
        for batch in rows
        for start in range(0, len(batch), size)
    )


def _encode_vectors(
    rows: Batches, dimensions: int, rotations: Broadcast[Rotations]
) -> Batches:
    def to_list_array(values: np.ndarray) -> pa.ListArray:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values[0].size
        return pa.ListArray.from_arrays(offsets, values.ravel())

    for batch in _split_batches(rows, max(_ENCODE_BATCH_COMPONENTS // dimensions, 1)):
        codes = Codes.of(as_matrix(batch["vector"], dimensions), rotations.value)
        yield (
            batch.append_column("bits", to_list_array(codes.bits.view(np.int64)))
            .append_column("alignments", to_list_array(codes.alignments))
            .append_column("residual", pa.array(codes.residuals))
        )


def _search_partition(
    index: Batches,
    block: Broadcast[Anchors],
    rotations: Broadcast[Rotations],
    k: int,
    same_label: bool,
) -> Batches:
    """Yield one index partition's top ``k`` rows for every band in an anchor block."""
    anchors = block.value
    searches = {
        start: BandSearch(
            anchors[start : start + _TILE_SIZE], rotations.value, k, same_label
        )
        for start in range(0, len(anchors.ids), _TILE_SIZE)
    }
    for tile in _split_batches(index, _TILE_SIZE):
        alignments = tile["alignments"].flatten().to_numpy().reshape(len(tile), -1)
        bits = (
            tile["bits"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(*alignments.shape, -1)
        )
        codes = Codes(bits, alignments, tile["residual"].to_numpy())
        for search in searches.values():
            search.add(
                tile["vec_id"].to_numpy(),
                tile["label"].to_numpy(),
                codes,
                tile["vector"],
            )
    for start, search in searches.items():
        bands, ids, scores = search.best
        bands = bands + start * anchors.bands.shape[1]
        yield pa.record_batch({"band": bands, "vec_id": ids, "score": scores})


class BandSearch:
    """Running top k per band for a tile of anchors; ``best`` holds band, id and score arrays."""

    def __init__(
        self, anchors: Anchors, rotations: Rotations, k: int, same_label: bool
    ):
        self._anchors = anchors
        self._k = k
        self._same_label = same_label
        self._planes = QueryPlanes(anchors.vectors, rotations)
        # Once a band has k rows, its lower bound is raised to the k-th best score.
        self._floors = anchors.bands[..., 0].copy()
        self._ceilings = anchors.bands[..., 1]
        self.best = np.empty((3, 0), np.int64)

    def add(
        self, ids: np.ndarray, labels: np.ndarray, codes: Codes, vectors: pa.ListArray
    ) -> None:
        """Merge rows into the top k, unpacking and scoring only vectors that pass pruning."""
        anchor_idx, row_idx = np.nonzero(self._survivors(ids, labels, codes))
        unique_idx, inverse_idx = np.unique(row_idx, return_inverse=True)
        matrix = as_matrix(vectors.take(unique_idx), self._anchors.vectors.shape[1])
        scores = pair_products(self._anchors.vectors, anchor_idx, matrix, inverse_idx)[
            :, None
        ]

        in_band = (self._floors[anchor_idx] <= scores) & (
            scores <= self._ceilings[anchor_idx]
        )
        pairs, slots = np.nonzero(in_band)
        matches = [
            anchor_idx[pairs] * in_band.shape[1] + slots,
            ids[row_idx[pairs]],
            scores[pairs, 0],
        ]
        merged = np.concatenate([self.best, matches], axis=1)
        bands, _, scores = merged = merged[
            :, np.lexsort((merged[1], ~merged[2], merged[0]))
        ]
        ranks = np.arange(len(bands)) - np.searchsorted(bands, bands) + 1
        self._floors.flat[bands[ranks == self._k]] = scores[ranks == self._k]
        self.best = merged[:, ranks <= self._k]

    def _survivors(
        self, ids: np.ndarray, labels: np.ndarray, codes: Codes
    ) -> np.ndarray:
        low, high = np.clip(
            self._planes.intervals(codes), INT64_INFO.min, INT64_INFO.max
        )
        overlaps_band = np.zeros(low.shape, bool)
        for floor, ceiling in zip(
            self._floors.T[..., None], self._ceilings.T[..., None]
        ):
            overlaps_band |= (floor <= ceiling) & (floor <= high) & (low <= ceiling)
        labels_match = self._anchors.labels[:, None] == labels
        return (
            overlaps_band
            & (labels_match == self._same_label)
            & (self._anchors.ids[:, None] != ids)
        )
