import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.support import run_duckdb_query, table, with_extra_columns
from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse.llm import queries, top_k_search
from tillhouse.llm.top_k_search import SortedLists, quantize, search_top_k
from tillhouse.plain_sql import get_plain_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidates, k):
    for query_id, query in query_rows:
        others = (row for row in candidates if row[0] != query_id)
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_search_stops_early_when_upper_bound_cannot_exceed_kth_score():
    rng = np.random.default_rng(8)
    vectors = rng.integers(-1000, 1000, (20_000, 2))
    query_vectors = rng.integers(-9, 10, (20, 2)) | 1
    top_indices, _, vectors_read = SortedLists.of(vectors).top_k(
        query_vectors, 5, np.full(20, -1)
    )
    assert (
        top_indices
        == np.argsort(-(query_vectors @ vectors.T), axis=1, kind="stable")[:, :5]
    ).all()
    assert vectors_read < len(vectors) / 5


def test_sharded_search_matches_brute_force_with_ties_duplicates_and_edge_cases(spark):
    rng = random.Random(8)
    vectors = [[rng.randint(-2, 2) for _ in range(3)] for _ in range(200)]
    vectors += [[2, 2, 1]] * 100 + [
        [0, 0, 0],
        [],
        [3],
        [1, 0, 0, 9],
        [2**30 + 1, 1, -(2**29)],
    ]
    rows = list(zip(rng.sample(range(-400, 400), len(vectors)), vectors))
    query_rows = rows[::9] + rows[-5:]
    ignored_rows = [
        (None, [9, 9, 9]),
        (900, None),
        (901, [9, None, 9]),
        rows[0],
        (rows[0][0], [9]),
    ]
    result_df = search_top_k(
        with_extra_columns(
            table(spark, VECTORS_SCHEMA, query_rows + ignored_rows), "block", "score"
        ),
        with_extra_columns(
            table(spark, VECTORS_SCHEMA, rows + ignored_rows), "shard", "rank"
        ),
        k=5,
        shard_rows=80,
        block_queries=16,
    )
    assert_same_rows(result_df, brute_force_top_k(query_rows, rows, 5))


def test_duplicate_ids_do_not_cause_task_skew(spark, monkeypatch):
    original_search_shard = top_k_search._search_shard

    def search_with_size_limit(query_block, shard, *args):
        if max(len(query_block), len(shard)) > 40:
            raise MemoryError
        return original_search_shard(query_block, shard, *args)

    monkeypatch.setattr(top_k_search, "_search_shard", search_with_size_limit)
    rows = [(n, [n % 7 - 3, n % 5]) for n in range(60)]
    vectors_df = table(spark, VECTORS_SCHEMA, rows + [(0, [n, 0]) for n in range(500)])
    result_df = search_top_k(
        vectors_df, vectors_df, k=2, shard_rows=20, block_queries=20
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows, 2))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    rows = [(n, [n - 1, 1]) for n in range(size)]
    vectors_df = table(spark, VECTORS_SCHEMA, rows)
    assert_same_rows(
        search_top_k(vectors_df, vectors_df, k=5), brute_force_top_k(rows, rows, 5)
    )


def test_raises_when_scores_overflow_int64(spark):
    vectors_df = table(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="too large"):
        search_top_k(vectors_df, vectors_df, k=1).collect()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.999, -0.001], None, [0.5, None], [math.nan], [-math.inf], []]
    embeddings_df = table(
        spark, "embedding array<float>", [(vector,) for vector in embeddings]
    )
    quantized = [
        vector
        for (vector,) in collect_tuples(
            embeddings_df.select(quantize(col("embedding")))
        )
    ]
    assert quantized == [[255, -1], None, None, None, None, []]


def test_nearest_embeddings_matches_reference_sql(spark, medium_data):
    query = queries.nearest_embeddings
    expected = run_duckdb_query(medium_data, "embeddings", get_plain_sql(query))
    assert_same_rows(query(spark, medium_data), expected)
