import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    generate_text,
    replace_words,
    run_duckdb_query,
    split_words,
    table,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.hamming_index import HammingIndex, find_candidate_groups
from tillhouse.llm.linking import merge_stars
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    compute_minhash_signatures,
    compute_shingle_sets,
)
from tillhouse.plain_sql import get_plain_sql


def shingles(text, shingle_size):
    words = split_words(text)
    return {
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def brute_force_components(items, is_linked):
    """Map each key of `items` to the minimum key in its connected component, checking all pairs."""
    roots = {key: key for key in items}
    for a, b in combinations(items, 2):
        if roots[a] != roots[b] and is_linked(items[a], items[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = {key: low if root == high else root for key, root in roots.items()}
    return roots


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = {
        doc_id: shingles(text, shingle_size)
        for doc_id, text in rows
        if doc_id is not None
    }
    roots = brute_force_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= 80 * len(a | b)
    )
    return [
        (
            doc_id,
            len(shingles(text, shingle_size)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x00\xa0", max_size=40)),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_sizes_and_intersections(texts, shingle_size):
    hashed_sets = compute_shingle_sets(pa.array(texts, pa.string()), shingle_size)
    reference_sets = [shingles(text, shingle_size) for text in texts]
    assert hashed_sets.lengths.tolist() == list(map(len, reference_sets))
    for a, b in combinations(range(len(texts)), 2):
        assert len(np.intersect1d(hashed_sets[a], hashed_sets[b])) == len(
            reference_sets[a] & reference_sets[b]
        )


def test_minhash_bytes_differ_independently_at_jaccard_distance_rate():
    def build_text(pair_id, start):
        return " ".join(f"{pair_id}_{n}" for n in range(start, start + 90))

    texts = [build_text(pair_id, start) for pair_id in range(2000) for start in (0, 10)]
    signatures = compute_minhash_signatures(
        compute_shingle_sets(pa.array(texts), 1), 144
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(144 * 0.2, abs=0.5)
    assert distances.std() == pytest.approx((144 * 0.2 * 0.8) ** 0.5, abs=0.3)


def test_hamming_join_finds_all_pairs_within_max_distance(spark):
    index = HammingIndex(chunks=3, chunk_length=8, chunk_errors=2)
    rng = np.random.default_rng(1)
    signatures = np.repeat(
        rng.integers(0, 256, (60, index.length), np.uint8), 2, axis=0
    )
    for pair_id, signature in enumerate(signatures[1::2]):
        # Spread the errors as evenly as possible, so that at most one chunk can match the pair.
        errors_per_chunk = rng.permutation([3, 3, 2 + pair_id % 2])
        for chunk, count in enumerate(errors_per_chunk):
            signature[8 * chunk + rng.choice(8, count, replace=False)] ^= 0x81
    signature_table = pa.table(
        {"id": np.arange(120), "signature": index.pack(signatures)}
    )
    candidates_df = find_candidate_groups(
        spark.createDataFrame(signature_table), index, block_rows=100
    )
    assert index.max_distance == 8
    assert_same_rows(candidates_df, [(n - n % 2, n) for n in range(120) if n % 4 < 2])


@pytest.mark.parametrize("max_bridges_in_a_task", [0, 1000])
def test_overlapping_stars_merge_into_connected_components(
    spark, max_bridges_in_a_task
):
    rng = random.Random(4)
    edges = [tuple(sorted(rng.sample(range(60), 2), reverse=True)) for _ in range(30)]
    roots = brute_force_components(
        {n: n for n in range(60)}, lambda a, b: (b, a) in edges
    )
    components_df = merge_stars(
        table(spark, "id long, root long", edges * 2), max_bridges_in_a_task
    )
    assert_same_rows(
        components_df, [pair for pair in roots.items() if pair[0] != pair[1]]
    )


def test_matches_brute_force_with_edge_case_rows_and_multi_block_groups(spark):
    rng = random.Random(2)
    frequent_text = generate_text(rng, 120)
    long_text = generate_text(rng, 30_000)
    chain = [generate_text(rng, 100)]
    for step in range(12):
        chain.append(replace_words(chain[-1], range(8 * step, 8 * step + 8), rng))
    near_threshold_texts = [
        replace_words(frequent_text, rng.sample(range(120), rng.randint(1, 11)), rng)
        for _ in range(150)
    ]
    texts = [
        *near_threshold_texts,
        *[frequent_text] * 90,
        *chain,
        *(
            long_text,
            replace_words(long_text, range(0, 30_000, 100), rng),
            long_text[: len(long_text) // 2],
        ),
        *("a b c d e", "a b c d e f", "p q r s", "p q r s t"),
        *("One", "one ", "Élan", "élan", None, None, "", " \n", " \n"),
        *(generate_text(rng, 50) for _ in range(30)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [rows[0], rows[-1], (None, frequent_text), (2**40, frequent_text.upper())]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "id", "group", "signature", "kept"
    )
    actual_df = find_near_duplicates(
        docs, SimilarityConfig(2, block_rows=16, block_bytes=100_000)
    )
    expected = brute_force_near_duplicates(rows, 2)
    assert_same_rows(actual_df, expected)

    component_by_text = {text: row[2] for text, row in zip(texts, expected)}
    assert component_by_text["a b c d e"] == component_by_text["a b c d e f"]
    assert component_by_text["p q r s"] != component_by_text["p q r s t"]
    assert component_by_text[chain[0]] == component_by_text[chain[-1]]
    assert 10 < len({component_by_text[text] for text in near_threshold_texts}) < 140


def test_sample_corpus_matches_reference_sql(spark, small_data):
    query = queries.near_duplicate_groups
    actual = collect_tuples(query(spark, small_data))
    assert_same_rows(
        actual, run_duckdb_query(small_data, "documents", get_plain_sql(query))
    )
    assert not all(is_kept for *_, is_kept in actual)


def test_rejects_threshold_too_low_for_index():
    with pytest.raises(ValueError, match="would miss pairs"):
        SimilarityConfig(threshold=0.6)
    assert (
        SimilarityConfig(threshold=0.6, index=HammingIndex(48, 3, 1)).index.max_distance
        == 95
    )
