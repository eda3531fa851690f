"""Exact top-k inner-product search with a vector-approximation file (VA-file).

Based on Weber, Schek and Blott, "A quantitative analysis and performance study for
similarity-search methods in high-dimensional spaces" (1998). Each dimension is quantized into
equal-frequency cells, and a vector is approximated by its cell ids, one byte each. The
approximations are stored in a separate table, which is scanned to bound every score. Exact vectors
are fetched only if their upper bound reaches the query's kth largest lower bound across all
partitions. They are scored in descending upper-bound order until none can enter the top k.

Queries are broadcast in blocks of bounded size. Vectors are deduplicated before indexing, so
duplicates add no query cost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dense_rank,
    desc,
    expr,
    floor,
    forall,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    transform,
    when,
)

from loanscape.llm.broadcasts import broadcast_with_classes
from loanscape.llm.integer_vectors import INT64_INFO, as_matrix, pair_products
from loanscape.runtime import Scratch, materialize, create_small_df

Batches = Iterator[pa.RecordBatch]

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_BOUNDS_BATCH_SIZE = 1 << 20
# Cells are widened by this relative margin, which far exceeds floating-point summation error.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index: the cell edges and three tables that identify distinct vectors by ``key``.

    ``rows`` holds every ``vec_id`` with its vector, and ``vectors`` the deduplicated vectors.
    ``cells`` holds their approximations and ``only_id``, which is set if a vector has just one id.
    """

    rows: DataFrame
    vectors: DataFrame
    cells: DataFrame
    edges: np.ndarray


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries sorted by ascending id, with their search parameters."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int
    skip_own_id: bool


def to_fixed_point(vector: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def build_index(
    vectors: DataFrame, scratch: Scratch, n_cells: int = 256
) -> ApproximationFile:
    """Build an index in ``scratch`` from rows of ``vec_id`` and an integer ``vector``.

    Rows with a null id, vector or component are dropped, and duplicate rows are kept. Shorter
    vectors are treated as zero-padded. Other columns are ignored.
    """
    if not 2 <= n_cells <= 256:
        raise ValueError("n_cells must be between 2 and 256")
    key = expr("unhex(md5(string(vector)))")
    rows_df = scratch.table(
        _filter_valid_vectors(vectors, "vec_id").withColumn("key", key)
    )
    only_id = expr("if(min(vec_id) = max(vec_id), min(vec_id), NULL) AS only_id")
    distinct_df = scratch.table(rows_df.groupBy("key", "vector").agg(only_id))

    inner_edges = percentile_approx(
        "x", [cell / n_cells for cell in range(1, n_cells)], n_cells
    )
    min_edge = expr("array(least(min(x), 0))")
    max_edge = expr("array(greatest(max(x), 0))")
    edges_df = (
        distinct_df.select(posexplode("vector").alias("dimension", "x"))
        .groupBy("dimension")
        .agg(concat(min_edge, inner_edges, max_edge))
    )
    edges = np.array([edges for _, edges in sorted(edges_df.collect())], np.float64)
    edges = edges.reshape(-1, n_cells + 1)
    quantize = partial(_quantize_vectors, edges=edges)
    cells_df = distinct_df.mapInArrow(
        quantize, "key binary, only_id long, cells binary"
    )
    return ApproximationFile(rows_df, distinct_df, scratch.table(cells_df), edges)


def top_k(
    index: ApproximationFile,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return the ``k`` highest inner products per query, breaking ties by ascending ``vec_id``.

    ``queries`` has ``query_id`` and an integer ``vector``; the result has ``query_id``, a one-based
    ``rank``, ``vec_id`` and ``score``. ``skip_own_id`` excludes rows with the query's own id.
    Queries with a null id, vector or component are dropped, and the rest are deduplicated by id,
    keeping the greatest vector. Scores are clamped to the int64 range. An empty index returns no
    rows.

    Each query block holds at most ``block_components`` values and scans the cells table once.
    """
    spark = queries.sparkSession
    n_dims = len(index.edges)
    block_size = max(block_components // max(n_dims, k), 1)
    with Scratch(spark) as scratch:
        vector = F.slice(F.max("vector"), 1, n_dims).alias("vector")
        deduped_df = scratch.table(
            _filter_valid_vectors(queries, "query_id").groupBy("query_id").agg(vector)
        )
        partitioned_df = deduped_df.repartition(deduped_df.count() // block_size + 1)
        score_dfs = []
        for query_rows in batched(partitioned_df.toLocalIterator(), block_size):
            ids, vectors = zip(*sorted(query_rows))
            matrix = as_matrix(pa.array(vectors, pa.list_(pa.int64())), n_dims)
            block = broadcast_with_classes(
                spark, QueryBlock(np.array(ids), matrix, k, skip_own_id)
            )
            candidates_df = find_candidates(index, block, scratch).join(
                index.vectors, "key"
            )
            sorted_df = candidates_df.hint(
                "rebalance", "query_id"
            ).sortWithinPartitions("query_id", desc("high"))
            refine = partial(_refine_candidates, block=block)
            scores_df = sorted_df.mapInArrow(
                refine, "query_id long, key binary, score long"
            )
            score_dfs.append(scratch.table(scores_df))
            block.destroy()
        if not score_dfs:
            return create_small_df(spark, [], _RESULT_SCHEMA)
        scores_df = reduce(DataFrame.union, score_dfs)
        return materialize(
            _rank_vector_ids(scores_df, index.rows, k, skip_own_id, scratch)
        )


def find_candidates(
    index: ApproximationFile, block: Broadcast[QueryBlock], scratch: Scratch
) -> DataFrame:
    """Return ``query_id``, ``key`` and upper bound ``high`` for candidates left after pruning."""
    scan = partial(_scan_cells, block=block, edges=index.edges)
    bounds_df = index.cells.mapInArrow(
        scan, "query_id long, key binary, low double, high double"
    )
    bounds_df = scratch.table(bounds_df)
    rank = row_number().over(Window.partitionBy("query_id").orderBy(desc("low")))
    kth_bound_df = bounds_df.withColumn("rank", rank).filter(
        col("rank") == block.value.k
    )
    thresholds_df = scratch.table(kth_bound_df.selectExpr("query_id", "low AS assured"))
    candidates_df = bounds_df.join(thresholds_df, "query_id", "left").filter(
        "high >= nvl(assured, high)"
    )
    return scratch.table(candidates_df.select("query_id", "key", "high"))


def _rank_vector_ids(
    scores_df: DataFrame,
    rows_df: DataFrame,
    k: int,
    skip_own_id: bool,
    scratch: Scratch,
) -> DataFrame:
    """Join scored vectors back to their ids and return the top ``k`` per query.

    Only a vector's first k + 1 ids can qualify, so each task drops the rest before the shuffle.
    """
    id_rank = dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    ids_df = rows_df.select("key", "vec_id", id_rank.alias("place")).filter(
        col("place") <= k + 1
    )
    matches_df = scores_df.join(scratch.table(ids_df), "key")
    if skip_own_id:
        matches_df = matches_df.filter("vec_id != query_id")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    typed_df = vectors.select(
        col(id_column).cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.dropna().filter("NOT exists(vector, x -> x IS NULL)")


def _quantize_vectors(batches: Batches, edges: np.ndarray) -> Batches:
    for batch in batches:
        matrix = as_matrix(batch["vector"], len(edges))
        cells = np.empty(matrix.shape, np.uint8)
        for dim, dim_edges in enumerate(edges):
            cells[:, dim] = np.searchsorted(dim_edges[1:-1], matrix[:, dim])
        cells = pa.array(map(bytes, cells), pa.binary())
        yield batch.select(["key", "only_id"]).append_column("cells", cells)


def _scan_cells(
    batches: Batches, block: Broadcast[QueryBlock], edges: np.ndarray
) -> Batches:
    """Yield score bounds, pruned by each query's running kth best lower bound in this partition."""
    query_block = block.value
    dim_indices = np.arange(len(edges))
    top_lower_bounds = np.full(
        (len(query_block.ids), query_block.k), float(INT64_INFO.min)
    )
    for batch in batches:
        cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8)
        cells = cells.reshape(len(batch), len(edges))
        left = edges[:, :-1][dim_indices, cells]
        right = edges[:, 1:][dim_indices, cells]
        centres = (left + right) / 2
        radii = (right - left) / 2 + _ROUNDING_MARGIN * (np.abs(left) + np.abs(right))
        only_ids = batch["only_id"].fill_null(0).to_numpy()
        is_skippable = np.asarray(batch["only_id"].is_valid()) & query_block.skip_own_id

        slice_size = max(_BOUNDS_BATCH_SIZE // len(batch), 1)
        for query_slice in (
            slice(start, start + slice_size)
            for start in range(0, len(query_block.ids), slice_size)
        ):
            queries = query_block.vectors[query_slice].astype(np.float64)
            estimate = queries @ centres.T
            max_error = np.abs(queries) @ radii.T
            bounds = np.clip(
                [estimate - max_error, estimate + max_error],
                INT64_INFO.min,
                INT64_INFO.max,
            )
            bounds[
                :, is_skippable & (query_block.ids[query_slice, None] == only_ids)
            ] = -math.inf
            lower_bounds = np.hstack([top_lower_bounds[query_slice], bounds[0]])
            top_lower_bounds[query_slice] = np.partition(
                lower_bounds, -query_block.k, axis=1
            )[:, -query_block.k :]
            query_indices, row_indices = np.nonzero(
                bounds[1] >= top_lower_bounds[query_slice, :1]
            )
            columns = [
                query_block.ids[query_slice][query_indices],
                batch["key"].take(row_indices),
                *bounds[:, query_indices, row_indices],
            ]
            yield pa.record_batch(columns, ["query_id", "key", "low", "high"])


def _refine_candidates(batches: Batches, block: Broadcast[QueryBlock]) -> Batches:
    """Compute exact scores for candidates that can still enter the top k.

    Input must be grouped by query and sorted by descending upper bound.
    """
    query_block = block.value
    current_query_id = None
    score_heap = []
    for batch in batches:
        scored_rows, scores = [], []
        bounds = zip(batch["query_id"].to_pylist(), batch["high"].to_pylist())
        for row, (query_id, upper_bound) in enumerate(bounds):
            if query_id != current_query_id:
                current_query_id = query_id
                score_heap = [INT64_INFO.min] * query_block.k
                query = query_block.vectors[
                    None, np.searchsorted(query_block.ids, query_id)
                ]
            if upper_bound >= score_heap[0]:
                candidate = as_matrix(batch["vector"][row : row + 1], query.shape[1])
                scored_rows.append(row)
                scores.append(pair_products(query, [0], candidate, [0]).item())
                heapq.heappushpop(score_heap, scores[-1])
        scored_batch = batch.select(["query_id", "key"]).take(
            np.array(scored_rows, np.int64)
        )
        yield scored_batch.append_column("score", pa.array(scores, pa.int64()))
