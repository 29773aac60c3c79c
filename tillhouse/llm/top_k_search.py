"""Exact top-k inner-product search with the threshold algorithm.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001). Candidates
are hash-partitioned into shards, and each shard keeps one sorted list per dimension. A block of
queries scans each list from its highest-scoring end and scores every vector it encounters. The
values at the current depth give an upper bound on the score of all unseen vectors, and a query
stops once its kth result exceeds that threshold. The per-shard results are then merged.

Queries terminate early when a few dimensions dominate the score. On dense, isotropic vectors the
threshold decreases slowly, and a query scores nearly every vector in the shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from tillhouse.llm.arrays import get_ragged_indices, is_run_start
from tillhouse.llm.frames import checkpoint_to_disk
from tillhouse.plans.ordered import top_n_per_group

_QUERY_BATCH_SIZE = 128
_SENTINEL_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null or not finite."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as query_id, rank, vec_id and score.

    Both inputs have `vec_id` and an integer `vector`. The score is the inner product, and ties go
    to the smaller vec_id. With `skip_own_id`, the candidate with the query's own id is excluded.
    A task holds one shard of about `shard_rows` rows and one block of about `block_queries` queries.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the smallest vector,
    and shorter vectors are zero-padded. Components large enough to overflow a 64-bit score raise
    an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _clean_vectors(queries)
    candidates = _clean_vectors(candidates)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    n_shards = max(math.ceil(candidates.count() / shard_rows), 1)

    def partition_and_replicate(
        rows: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        replicated = rows.select(
            "*",
            pmod(F.hash("vec_id"), lit(n_buckets)).alias(bucket_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        )
        return replicated.groupBy("block", "shard")

    shard_results = (
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(
            partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks)
        )
        .applyInArrow(
            lambda query_block, shard: _search_shard(
                query_block, shard, k, skip_own_id
            ),
            "query_id long, vec_id long, score long",
        )
    )
    ranked = top_n_per_group(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class SortedLists:
    """An index of vectors with, for each dimension (column), row indices in ascending value order."""

    vectors: np.ndarray
    lists: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> SortedLists:
        return cls(vectors, np.argsort(vectors, axis=0))

    def top_k(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top-k row indices and scores, and the number of vectors scanned.

        Query n ignores row `excluded_rows[n]`. Ties go to the lower row, and empty slots hold row -1.
        All queries scan in lockstep, doubling the depth each round, so they share fetched vectors.
        """
        size, dimensions = self.vectors.shape
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), _SENTINEL_SCORE)
        active = np.arange(len(queries))
        seen = np.zeros(size, bool)
        depth = 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            start, depth = depth, min(max(2 * depth, k), size)
            highest = self.lists[::-1][start:depth]
            lowest = self.lists[start:depth]
            is_candidate = np.zeros(size, bool)
            is_candidate[highest[:, (active_queries > 0).any(axis=0)]] = True
            is_candidate[lowest[:, (active_queries < 0).any(axis=0)]] = True
            # An all-zero query scans no list, so the final round scores all remaining vectors.
            new_rows = np.flatnonzero((is_candidate | (depth == size)) & ~seen)
            seen[new_rows] = True

            new_scores = (active_queries @ self.vectors[new_rows].T).astype(np.int64)
            new_scores[excluded_rows[active, None] == new_rows] = _SENTINEL_SCORE
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new_rows, new_scores
            )

            high, low = self.vectors[[highest[-1], lowest[-1]], np.arange(dimensions)]
            threshold = (active_queries * np.where(active_queries > 0, high, low)).sum(
                axis=1
            )
            # Continue on equality, because an unseen vector could still win the tie-break.
            active = active[scores[active, -1] <= threshold]
        return rows, scores, int(seen.sum())


def _clean_vectors(rows: DataFrame) -> DataFrame:
    """Drop rows with nulls and deduplicate by id. Rows are sharded by id, so duplicates cause skew."""
    typed = rows.selectExpr(
        "cast(vec_id AS long) vec_id", "cast(vector AS array<long>) vector"
    )
    is_complete = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return checkpoint_to_disk(
        typed.where(is_complete).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.zeros((0, 3), np.int64)]
    if len(queries) and len(shard):
        (query_ids, query_vectors), (ids, vectors) = _to_matrices(queries, shard)
        own_row = np.searchsorted(ids, query_ids)
        excluded_rows = np.where(
            skip_own_id & (ids.take(own_row, mode="clip") == query_ids), own_row, -1
        )
        index = SortedLists.of(vectors)
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows, scores, _ = index.top_k(
                query_vectors[batch], min(k, len(ids)), excluded_rows[batch]
            )
            is_match = rows >= 0
            matched_query_ids = query_ids[batch][np.nonzero(is_match)[0]]
            results.append(
                np.column_stack(
                    [matched_query_ids, ids[rows[is_match]], scores[is_match]]
                )
            )
    return pa.table(
        dict(zip(["query_id", "vec_id", "score"], np.concatenate(results).T))
    )


def _to_matrices(*tables: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each table's sorted ids and vector matrix, in a dtype that keeps inner products exact."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    dimensions = max(1, *(int(length.max()) for length in lengths))
    max_abs_score, results = dimensions, []
    for table, column, length in zip(tables, columns, lengths):
        ids, matrix = table["vec_id"].to_numpy(), np.zeros(
            (len(table), dimensions), np.int64
        )
        matrix[get_ragged_indices(length)] = column.flatten().to_numpy()
        sort_order = np.argsort(ids)
        results.append((ids[sort_order], matrix[sort_order]))
        max_abs_score *= max(int(matrix.max()), -int(matrix.min()))
    if max_abs_score >= 2**63 - 1:
        raise OverflowError("Vector components are too large for 64-bit inner products")
    exact_dtype = np.float64 if max_abs_score < 2**53 else np.int64
    return [(ids, matrix.astype(exact_dtype)) for ids, matrix in results]


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's current top k."""
    k = rows.shape[1]
    rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    scores = np.hstack([scores, new_scores])
    is_candidate = scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    query_indices = np.nonzero(is_candidate)[0]
    rows = rows[is_candidate]
    scores = scores[is_candidate]
    sort_order = np.lexsort([rows, -scores, query_indices])
    top_indices = sort_order[
        np.flatnonzero(is_run_start(query_indices))[:, None] + np.arange(k)
    ]
    return rows[top_indices], scores[top_indices]
