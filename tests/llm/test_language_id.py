import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support.tables import collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.language_id import identify_languages, train_language_model

NGRAM_ORDER = 3
RNG = random.Random(3)
TRAINING_DOCS = [
    (n, generate_text(RNG, 40, language), language)
    for language in SYLLABLES
    for n in range(8)
]


def get_byte_contexts(text):
    """Return a (context, byte) pair for each byte of the normalised text."""
    words = re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()).split()
    data = b" " * NGRAM_ORDER + b" ".join(words) + b" "
    return [(data[n - NGRAM_ORDER : n], data[n]) for n in range(NGRAM_ORDER, len(data))]


def brute_force_bits(training_texts, text):
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for context, byte in get_byte_contexts(training_text):
            for start in range(NGRAM_ORDER + 1):
                counts_by_context[context[start:]][byte] += 1

    def compute_probability(context, byte):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (counts_by_context[context[n:]] for n in range(NGRAM_ORDER + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*pair)) for pair in get_byte_contexts(text)
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (1, None, "aa"),
        (2, "", "dd"),
        (3, "12 !", "dd"),
        (4, "unlabelled", None),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, TRAINING_DOCS + ignored_rows), "gram", "count"
    )
    return train_language_model(docs, NGRAM_ORDER)


def test_code_lengths_match_bytewise_reference_coder(model):
    texts = [generate_text(RNG, 15, language) for language in SYLLABLES] + [
        "Q",
        "KALO, 語 öl… 7 schx",
    ]
    bits, _ = model.code_lengths(pa.array(texts))
    assert list(model.trees) == list(SYLLABLES)
    for column, language in enumerate(model.trees):
        training_texts = [text for _, text, label in TRAINING_DOCS if label == language]
        assert bits[:, column] == pytest.approx(
            [brute_force_bits(training_texts, text) for text in texts]
        )


def test_probabilities_sum_to_one_for_each_context(model):
    for tree in model.trees.values():
        for context in (b"kal", b"sch", b"zzk", b"???"):
            ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [1, NGRAM_ORDER, 6])
def test_in_memory_and_join_based_predictions_match(spark, monkeypatch, order):
    monkeypatch.setattr("tillhouse.llm.language_id._MAX_BATCH_BYTES", 500)
    rng = random.Random(5)
    texts = [generate_text(rng, 15, language) for language in [*SYLLABLES] * 3]
    texts += [None, "", "12 … ?", "Q", "KALO, 語 öl… 7 schx"]
    docs = with_extra_columns(
        create_documents_df(spark, [*enumerate(texts)] * 2),
        "digest",
        "batch",
        "score",
        "row",
    )
    training_df = create_documents_df(spark, TRAINING_DOCS)
    in_memory_df = identify_languages(docs, train_language_model(training_df, order))
    joined_df = identify_languages(
        docs, train_language_model(training_df, order, max_nodes=150)
    )
    assert joined_df.dtypes == in_memory_df.dtypes
    assert Counter(joined_df.collect()) == Counter(in_memory_df.collect())


def test_keeps_unlabelled_rare_word_documents_when_model_exceeds_million_nodes(spark):
    # Words of random letters give a small corpus a very large number of distinct contexts.
    rng = random.Random(7)
    words = ["".join(rng.choices(string.ascii_lowercase, k=20)) for _ in range(50_100)]
    rare_words = words[:100]
    common_words = words[100:]
    rows = [
        (0, " ".join(doc_words), "aa")
        for doc_words in (common_words, common_words, rare_words)
    ]
    held_out = [(n, " ".join(rng.sample(rare_words, 30)), None) for n in (1, 2, 3)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_documents_df(spark, rows + held_out), ""
    )
    assert sorted(collect_tuples(filtered_df, "doc_id", "lang")) == [
        (n, "aa") for n in (0, 0, 0, 1, 2, 3)
    ]


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_language_text = (
        generate_text(RNG, 2_000, "aa") + " " + generate_text(RNG, 50_000, "bb")
    )
    expected = {
        None: "und",
        "": "und",
        "12 … ?": "und",
        "ЩЕРЫ": "cc",
        mixed_language_text: "bb",
    }
    rows = [(None, text, "aa") for text in expected] * 2
    predictions_df = identify_languages(
        with_extra_columns(create_documents_df(spark, rows), "score", "row"), model
    )
    predictions = predictions_df.collect()
    assert predictions_df.columns[5:] == [
        "row",
        "a.b`c",
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    assert [row.lang_pred for row in predictions] == [*expected.values()] * 2
    assert [round(row.score) for row in predictions[:5]] == [0, 0, 0, 1, 1]
    assert predictions[0].bits_per_byte is None and predictions[0].row == "extra"


def test_breaks_ties_alphabetically_by_language(spark):
    docs = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")]
    )
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    predictions_df = identify_languages(
        create_documents_df(spark, [(1, "kalo")]), empty_model
    )
    assert collect_tuples(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_held_out_accuracy_on_sample_corpus(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(medium_data, "documents")
    }
    predictions = queries.document_languages(spark, medium_data).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
