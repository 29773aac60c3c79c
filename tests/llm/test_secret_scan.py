"""All keys, tokens and passwords in these tests are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    assert_no_python_udfs,
    create_documents_df,
    read_parquet_rows,
    table,
    with_extra_columns,
)
from tests.support.tables import collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import (
    find_secrets,
    generate_labelled_samples,
    train_randomness_model,
)
from tillhouse.llm.spans import as_text

SAMPLES_SCHEMA = "value string, is_random boolean"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_FORMATS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
}
REFERENCE_FORMATS["hex"] = ("[0-9a-f]+", 0, 24)
NON_SECRET_STRINGS = """getElementsByClassName AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS
    calculate_monthly_revenue internationalization counterrevolutionaries usr/share/doc/packages
    how-to-repair-a-bicycle-2024 NullPointerExceptionHandler shipping_address_line_2
    Donaudampfschifffahrtsgesellschaft 12345678901234567890123 ------------------------""".split()


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    )


def scan_texts(spark, texts, model):
    secrets_df = find_secrets(
        with_extra_columns(create_documents_df(spark, enumerate(texts)), "spans"), model
    )
    assert_no_python_udfs(secrets_df)
    return [row[0] for row in secrets_df.select(as_text(col("spans"))).collect()]


def test_untrained_model_detects_only_fixed_formats(spark):
    rng = random.Random(10)
    fragments = [
        *" =:\"'é😀\nſ",
        "Token",
        "token: ",
        "API_KEY",
        "apikey=",
        "passwd",
        "ecret",
        "abcde",
    ]
    fragments += ["AKIA", "EXAMPLE0", "0123456789ab", "f"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        None,
        "",
        "",
        "token: token: abcdef",
        "a" * 200_000,
        "é secret=abcdef" * 10_000,
    ]
    untrained_model = train_randomness_model(table(spark, SAMPLES_SCHEMA, []))
    assert scan_texts(spark, texts, untrained_model) == list(map(brute_force, texts))
    assert scan_texts(spark, [], untrained_model) == []


def test_likelihood_ratio_reflects_character_order_in_labelled_samples(spark):
    samples = [
        ("abab" * 50, True),
        ("aabb" * 50, False),
        (None, True),
        ("", False),
        ("aa", None),
    ]
    model = train_randomness_model(table(spark, SAMPLES_SCHEMA, samples))
    tokens_df = table(spark, SAMPLES_SCHEMA, [("abababab",), ("aabbaabb",), ("",)])
    (alternating_bits,), (paired_bits,), (empty_bits,) = collect_tuples(
        tokens_df.select(model.bits(col("value")))
    )
    assert (
        alternating_bits == pytest.approx(7, abs=1.5)
        and paired_bits < -5
        and empty_bits == 0
    )


def test_detects_unseen_keys_and_ignores_unseen_identifiers(spark):
    rng = random.Random(10)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(40)
    ]
    model = train_randomness_model(
        generate_labelled_samples(create_documents_df(spark, [(1, None), (2, "")]))
    )
    spans = scan_texts(
        spark, [f"é {token}." for token in keys + NON_SECRET_STRINGS], model
    )
    assert spans[: len(keys)].count("random:2:34") >= 0.97 * len(keys)
    assert spans[len(keys) :] == [""] * len(NON_SECRET_STRINGS)


def test_sample_corpus_matches_brute_force_without_false_positives(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(medium_data, "documents")
    }
    results = queries.secret_spans(spark, medium_data).collect()
    assert len(results) == len(texts)
    for row in results:
        expected_spans = brute_force(texts[row.doc_id])
        assert row[1:4] == tuple(
            expected_spans.count(kind) for kind in REFERENCE_FORMATS
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row.n_random == len(re.findall("(?i)[0-9a-f]{40}", texts[row.doc_id]))
