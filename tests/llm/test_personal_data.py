"""All addresses, numbers and identifiers in these tests are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_no_python_udfs,
    create_documents_df,
    read_parquet_rows,
    table,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.personal_data import (
    FORMAT_RULES,
    BootstrapConfig,
    discover_identifiers,
    mask_personal_data,
)
from tillhouse.llm.spans import as_text, merge_sorted_spans, mask_spans


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + n % 2) for n, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(x // 10 + x % 10 for x in luhn_terms) % 10 == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )


def find_format_spans(spark, texts):
    spans = merge_sorted_spans(*(rule.spans(col("text")) for rule in FORMAT_RULES))
    return [
        row[0]
        for row in create_documents_df(spark, enumerate(texts))
        .select(as_text(spans))
        .collect()
    ]


def test_format_rules_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        *"..@@ -+_(é😀\n1a",
        "255",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-0000", "000000", "4111111111111112"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "999.1.2.3.4", "1.2.3.4.5.6.7.8"]
    assert find_format_spans(spark, texts) == list(map(brute_force, texts))


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = ["a" * 300_000, "1" * 300_000, "1 " * 100_000, "a@b" + ".c" * 50_000]
    texts.append("é a@b.c" * 30_000)
    expected_email_spans = ",".join(
        f"email:{7 * n + 2}:{7 * n + 7}" for n in range(30_000)
    )
    assert find_format_spans(spark, texts) == [
        "",
        "",
        "",
        "email:0:100003",
        expected_email_spans,
    ]


def test_overlapping_and_adjacent_spans_are_fully_masked(spark):
    spans = [("a", 1, 6), ("b", 2, 3), ("c", 4, 7), ("d", 7, 8), ("e", 9, 10)]
    ddl = "text string, spans array<struct<kind: string, start: int, end: int>>"
    df = table(spark, ddl, [("😀123456789é", spans), ("plain", []), (None, [])])
    actual = collect_tuples(df.select(mask_spans(col("text"), col("spans"))))
    assert actual == [("😀[A][D]8[E]é",), ("plain",), (None,)]


@pytest.fixture(scope="module")
def corpus():
    """Corpus where seed matches bootstrap the "reach me" pattern, whose new identifiers bootstrap "badge"."""
    texts = [f"Reach me: user{n}@example.com" for n in range(30)]
    texts += [
        f"{prefix} QX-{n}0417" for prefix in ("Reach me:", "Badge") for n in range(6)
    ]
    texts += ["Badge ZZ99/1234.", "😀 Lost ZZ99/1234 today"]
    texts += [f"See the 10.0.0.{n}" for n in range(9)] + [
        "See the 2024-01-02",
        "see the " * 50,
    ]
    texts += (
        [f"Order A-{n}55501" for n in range(9)]
        + ["Once 10.1.1.1"] * 9
        + ["Once B-777777"]
    )
    return list(enumerate(texts))


def test_bootstrapping_propagates_only_through_specific_patterns(spark, corpus):
    rows = [
        *corpus,
        corpus[43],
        (None, corpus[43][1]),
        (43, "Same id"),
        (900, None),
        (901, ""),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "spans", "row", "text_hash"
    )
    masked_df = mask_personal_data(docs)

    def build_expected_text(text):
        for pattern, label in ((r"\S+@\S+", "EMAIL"), (r"10(\.\d){3}", "IP")):
            text = re.sub(pattern, f"[{label}]", text)
        return re.sub(r"QX-\d+|ZZ99/1234", "[IDENTIFIER]", text)

    assert masked_df.columns == docs.columns
    assert_no_python_udfs(masked_df)
    expected = [
        (doc_id, text and build_expected_text(text), "extra") for doc_id, text in rows
    ]
    assert_same_rows(collect_tuples(masked_df, "doc_id", "text", "spans"), expected)


def test_single_iteration_learns_only_seed_patterns(spark, corpus):
    result = discover_identifiers(
        create_documents_df(spark, corpus), BootstrapConfig(iterations=1)
    )
    assert_same_rows(
        result.patterns, [("me _", 30, 30 / 37), ("reach me _", 30, 30 / 37)]
    )
    assert sorted(collect_tuples(result.mentions, "doc_id")) == [
        (n,) for n in range(30, 42)
    ]


def test_sample_corpus_matches_reference_regexes(spark, medium_data):
    def build_expected_row(row):
        spans = brute_force(row["text"])
        counts = (spans.count(f"{kind}:") for kind in REFERENCE_FORMATS)
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
            0,
        )

    actual_df = queries.personal_data_spans(spark, medium_data)
    assert_same_rows(
        actual_df, map(build_expected_row, read_parquet_rows(medium_data, "documents"))
    )
