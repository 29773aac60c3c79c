import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.support import (
    create_documents_df,
    read_parquet_rows,
    split_words,
    with_extra_columns,
)
from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.mixing import MixingTarget, mix_sources

SIZES = np.array([900, 90, 10])
ONCE = np.ones(3, int)


def weights(sizes, exponent):
    return sizes**exponent / (sizes**exponent).sum()


def entropy(probabilities):
    return -(probabilities * np.log2(probabilities)).sum()


def test_exponent_meets_target_entropy_or_is_clamped():
    exponent = MixingTarget(entropy_bits=1.2, max_epochs=100).exponent(SIZES, ONCE)
    assert entropy(weights(SIZES, exponent)) == pytest.approx(1.2)
    assert MixingTarget(entropy_bits=0.1).exponent(SIZES, ONCE) == 1
    assert MixingTarget(entropy_bits=9, max_epochs=100).exponent(SIZES, ONCE) == 0


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = MixingTarget(budget=500, entropy_bits=1.5, max_epochs=2).exponent(
        SIZES, ONCE
    )
    assert (weights(SIZES, exponent) * 500 / SIZES).max() == pytest.approx(2)
    with pytest.raises(ValueError, match="cannot make"):
        MixingTarget(budget=2001, max_epochs=2).exponent(SIZES, ONCE)


def test_equal_sized_sources_are_counted_separately():
    expected = MixingTarget().exponent(np.array([900, 50, 50]), ONCE)
    assert MixingTarget().exponent(
        np.array([900, 50]), np.array([1, 2])
    ) == pytest.approx(expected)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = ["web"] * 300 + ["books"] * 40 + [None] * 15
    rows = [
        (n, "word " * rng.randint(1, 30), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (900, "long " * 5000, None, "web"),
        (901, None, None, "void"),
        (902, "", None, "web"),
    ]
    return [*rows, rows[300], (None, "no id", None, "books")]


def test_quotas_are_met_exactly_by_full_epochs_plus_remainder(
    spark, corpus, small_slices
):
    docs = with_extra_columns(
        create_documents_df(spark, corpus), "epoch", "block", "row"
    )
    samples_by_source = defaultdict(list)
    for sample in mix_sources(docs, block_tokens=50).orderBy("position").collect():
        samples_by_source[sample.source].append(sample)

    assert set(samples_by_source) == {"web", "books", None}
    non_empty_rows = {
        source: [row for row in corpus if row[3] == source and row[1]]
        for source in samples_by_source
    }
    sizes = np.array(
        [sum(len(row[1].split()) for row in rows) for rows in non_empty_rows.values()]
    )
    source_weights = weights(sizes, MixingTarget().exponent(sizes, ONCE))
    for (source, samples), weight in zip(samples_by_source.items(), source_weights):
        *offsets, quota = accumulate(
            (sample.used_tokens for sample in samples), initial=0
        )
        assert quota == int(weight * sizes.sum() + 1e-9)
        assert [sample.position for sample in samples] == pytest.approx(
            np.divide(offsets, quota)
        )
        assert all(
            sample.used_tokens == len(sample.text.split()) for sample in samples[:-1]
        )
        assert (samples[0].weight, samples[0].block) == (pytest.approx(weight), "extra")
        all_ids = Counter(row[0] for row in non_empty_rows[source])
        for epoch in range(samples[-1].epoch + 1):
            epoch_ids = Counter(
                sample.doc_id for sample in samples if sample.epoch == epoch
            )
            assert epoch_ids == all_ids or (
                epoch == samples[-1].epoch and epoch_ids < all_ids
            )
    first_epoch, second_epoch = (
        [sample.doc_id for sample in samples_by_source["books"] if sample.epoch == n]
        for n in (0, 1)
    )
    assert (
        first_epoch != second_epoch
        and samples_by_source["web"][-1].epoch == 0
        and samples_by_source[None][-1].epoch == 3
    )


def test_mixture_depends_on_seed_but_not_partitioning(spark, corpus):
    def collect_mixture(docs, seed):
        mixture_df = mix_sources(
            docs, MixingTarget(budget=9000), length("text"), 500, seed
        )
        return collect_tuples(mixture_df, "doc_id", "epoch", "position", "used_tokens")

    docs = create_documents_df(spark, corpus)
    baseline = collect_mixture(docs, seed=1)
    assert_same_rows(collect_mixture(docs.repartition(5), seed=1), baseline)
    assert set(collect_mixture(docs, seed=2)) != set(baseline)
    assert 9000 - 3 <= sum(used_tokens for *_, used_tokens in baseline) <= 9000


def test_unused_columns_are_pruned(spark, small_data, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    queries.source_mixture(spark, small_data).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string,source:string>" in plan
    assert not re.search(r"text#\d+ AS", plan)


def test_sample_mixture_preserves_token_count_and_increases_entropy(spark, small_data):
    corpus_tokens = Counter()
    mixture_tokens = Counter()
    for row in read_parquet_rows(small_data, "documents"):
        corpus_tokens[row["source"]] += len(split_words(row["text"]))
    for sample in queries.source_mixture(spark, small_data).collect():
        mixture_tokens[sample.source] += sample.used_tokens
    corpus_entropy, mixture_entropy = (
        entropy(weights(np.array([*c.values()]), 1))
        for c in (corpus_tokens, mixture_tokens)
    )
    assert 0 <= corpus_tokens.total() - mixture_tokens.total() < len(corpus_tokens)
    assert mixture_entropy == pytest.approx(
        0.25 * corpus_entropy + 0.75 * np.log2(len(corpus_tokens)), abs=1e-3
    )
