import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_parquet_rows,
    split_words,
    with_extra_columns,
)
from tests.support.tables import collect_tuples
from tillhouse.llm import ngram_scores, queries
from tillhouse.llm.ngram_scores import (
    ShardingConfig,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)


def ngrams(text, order):
    words = split_words(text)
    spans = (
        (end - n, end)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )
    return Counter(tuple(words[start:end]) for start, end in spans)


def brute_force_scores(rows, order):
    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(ngrams(text, order))
    for doc_id, text in rows:
        doc_counts = ngrams(text, order)
        words = split_words(text)
        backoffs = 0
        log_score = 0.0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, backoffs = ngram[1:], backoffs + 1
            count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            log_score += math.log10(
                count / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
        log_score += backoffs * math.log10(0.4)
        yield doc_id, len(words), backoffs, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def assert_same_scores(scores_df, expected):
    def sort_key(row):
        return row[0] is None, row[0]

    expected_rows = [pytest.approx(row) for row in sorted(expected, key=sort_key)]
    assert sorted(collect_tuples(scores_df), key=sort_key) == expected_rows


def test_scores_against_separate_corpus_match_hand_computed_values(spark):
    counts = count_ngrams(
        create_documents_df(spark, [(1, "a b c"), (2, "a b d"), (3, "B c")])
    )
    scores_df = score_documents(create_documents_df(spark, [(7, "a b c a z")]), counts)
    # P(a), P(b | a), P(c | a b), then backoff to the unigram a and the out-of-vocabulary z.
    log_score = math.log10(2 / 8 * 2 / 2 * 1 / 2 * (0.4**2 * 2 / 8) * (0.4**3 / 8))
    assert counts.total_words == 8
    assert_same_scores(scores_df, [(7, 5, 5, log_score, 10 ** (-log_score / 5))])


def test_edge_case_rows_match_brute_force_across_shards_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    rng = random.Random(6)
    texts = [" ".join(rng.choices("aAbcdé", k=rng.randint(1, 30))) for _ in range(60)]
    rows = [
        *enumerate(
            [*texts, generate_text(rng, 20_000), "only here only here", None, "", " \t"]
        )
    ]
    rows += [rows[0], (None, "a b c")]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "batch", "shard", "n_words"
    )
    sharding = ShardingConfig(shard_bytes=20_000, batch_bytes=4_000, passes=2)
    assert_same_scores(
        score_leave_one_out(docs, 4, sharding=sharding), brute_force_scores(rows, 4)
    )


def test_duplicate_rows_and_empty_texts_do_not_skew_batches(spark, monkeypatch):
    batched_dfs = []
    original_assign_batches = ngram_scores._deal_into_batches

    def spy_assign_batches(*args):
        batched_dfs.append(original_assign_batches(*args))
        return batched_dfs[-1]

    monkeypatch.setattr(ngram_scores, "_deal_into_batches", spy_assign_batches)
    rows = [(None, "a b")] * 600 + [(n, None) for n in range(600)] + [(600, "a b c")]
    scores_df = score_leave_one_out(
        create_documents_df(spark, rows), sharding=ShardingConfig(batch_bytes=1_000)
    )
    assert_same_scores(scores_df, brute_force_scores(rows, 3))
    assert max(Counter(collect_tuples(batched_dfs[0], "batch")).values()) < 100


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_handles_empty_and_single_document_corpora(spark, rows):
    assert_same_scores(
        score_leave_one_out(create_documents_df(spark, rows)),
        brute_force_scores(rows, 3),
    )


def test_sample_corpus_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(small_data, "documents")
    ]
    assert_same_scores(
        queries.document_fluency(spark, small_data), brute_force_scores(rows, 3)
    )
