import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    generate_text,
    replace_words,
    table,
    with_extra_columns,
)
from tillhouse.llm.frames import checkpoint_to_disk
from tillhouse.llm.tables import read_corpus_table

RNG = random.Random(11)
CLEAN_DOCS = [
    (
        n,
        generate_text(RNG, 120, language),
        language,
        "small" if n % 10 == 0 else "large",
    )
    for n, language in enumerate(["aa", "bb"] * 20)
]
ITEM = generate_text(RNG, 30)
LETTER = generate_text(RNG, 60)
# The email address and the gibberish text are synthetic.
EDGE_CASE_DOCS = [
    (100, None, "aa", "large"),
    (101, "", None, None),
    (102, "1234 ???", "bb", "large"),
    (103, "qwx vyj 語語語 zzq", None, "large"),
    (110, CLEAN_DOCS[1][1], "bb", "large"),
    (111, replace_words(CLEAN_DOCS[2][1], [60], RNG), "aa", "large"),
    CLEAN_DOCS[3],
    (
        120,
        f"{generate_text(RNG, 40)} {replace_words(ITEM, [5, 12, 20], RNG)}",
        "aa",
        "large",
    ),
    (130, f"{LETTER} ana@example.com", "aa", "small"),
    (131, generate_text(RNG, 20_000), None, None),
    (None, generate_text(RNG, 50), "aa", "large"),
]


def write_corpus(spark, corpus_dir, docs):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = table(spark, "item_id long, text string", [(1, ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Output rows of each stage, keyed by stage name, plus the original rows under "input"."""
    docs = with_extra_columns(
        create_documents_df(spark, CLEAN_DOCS + EDGE_CASE_DOCS),
        "row",
        "score",
        "kept",
        "spans",
        "epoch",
    )
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), docs)
    docs = read_corpus_table(spark, corpus_dir, "documents")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = checkpoint_to_disk(stage(spark, docs, corpus_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    "before, stage, dropped",
    [
        ("input", "language_id", [100, 101, 102, 103]),
        ("language_id", "near_duplicates", [3, 110, 111]),
        ("near_duplicates", "decontamination", [120]),
        ("decontamination", "personal_data", []),
    ],
)
def test_stage_drops_expected_rows_and_preserves_columns(after, before, stage, dropped):
    input_ids, output_ids = (
        Counter(row.doc_id for row in after[name]) for name in (before, stage)
    )
    assert input_ids == output_ids + Counter(dropped)
    assert list(after[stage][0].asDict()) == list(after["input"][0].asDict())
    assert {row[5:] for row in after[stage]} == {("extra",) * 6}


def test_only_pii_and_null_languages_are_modified(after):
    expected_texts = {row.doc_id: row.text for row in after["input"]} | {
        130: f"{LETTER} [EMAIL]"
    }
    for row in after["personal_data"]:
        assert (row.text, row.n_chars) == (
            expected_texts[row.doc_id],
            len(expected_texts[row.doc_id]),
        )
        assert row.lang == "aa" or row.doc_id != 131


def test_mixing_upsamples_small_source_and_downsamples_largest(after):
    tokens_by_source = Counter()
    for sample in after["mixing"]:
        tokens_by_source[sample.source] += sample.used_tokens
    assert (
        tokens_by_source["small"] > 2 * (4 * 120 + 61)
        and tokens_by_source[None] < 20_000
    )
    assert {sample.text for sample in after["mixing"]} <= {
        row.text for row in after["personal_data"]
    }


def test_empty_corpus_yields_empty_mixture(spark, tmp_path):
    mixture_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, create_documents_df(spark, []))
    )
    assert mixture_df.collect() == [] and "position" in mixture_df.columns
