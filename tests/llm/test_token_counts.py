import random

import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.token_counts import count_tokens, resolve_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def reference_token_counts(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        tokens = tokenizer.encode(text or "", add_special_tokens=False)
        yield doc_id, len((text or "").encode()), len(tokens)


def test_counts_match_reference_tokenizer_for_common_and_rare_pre_tokens(
    spark, vocabulary
):
    rng = random.Random(9)
    control_and_space_chars = "\x00\x1c\x85\xa0\u2003"
    recent_unicode_letters = "\u0558\ua7ce\u1e9e"
    fragments = [
        *"  \n\t\r'sdx7!é語😀",
        *control_and_space_chars,
        *recent_unicode_letters,
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(400)]
    texts += [
        None,
        "",
        " ",
        "<|endoftext",
        generate_text(rng, 50_000, "cc"),
        "a" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "same id, other text")]
    docs_df = with_extra_columns(
        create_documents_df(spark, rows + rows[:3]), "pre_token", "n_bytes", "times"
    )
    counts_df = count_tokens(docs_df, vocabulary, max_common=500)
    assert_same_rows(counts_df, reference_token_counts(vocabulary, rows))


def test_empty_input_returns_no_counts(spark, vocabulary):
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_tokenizer_that_is_not_byte_level_bpe(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_sample_corpus_matches_reference_tokenizer(spark, small_data, vocabulary):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(small_data, "documents")
    ]
    expected = [
        (*counts, counts[-1] > 512)
        for counts in reference_token_counts(vocabulary, rows)
    ]
    assert_same_rows(queries.document_token_counts(spark, small_data), expected)
