"""Queries that run the corpus operators on the full Parquet tables in `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    length,
    lit,
    min_by,
    sha2,
    size,
    struct,
)

from tillhouse.llm import personal_data, secret_scan
from tillhouse.llm.decontamination import find_overlaps
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tillhouse.llm.ngram_scores import score_leave_one_out
from tillhouse.llm.spans import SpanRule, as_text, filter_spans_by_kind
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.token_counts import count_tokens, resolve_tokenizer_path
from tillhouse.llm.top_k_search import quantize, search_top_k
from tillhouse.plans.joins import lookup

CONTEXT_TOKENS = 512


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at its original size with more even source weights, one row per sample."""
    mixture_df = mix_sources(read_corpus_table(spark, data_dir, "documents"))
    return mixture_df.select(
        "doc_id", "source", "weight", "epoch", "position", "n_tokens", "used_tokens"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and offsets of personal data spans in each document."""
    spans_df = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _build_span_report(
        spans_df, personal_data.FORMAT_RULES, personal_data.DISCOVERED_KIND
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from model training."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share 80% of their two-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=2, threshold=0.8))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all the other documents."""
    return score_leave_one_out(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and its longest overlap."""
    docs = read_corpus_table(spark, data_dir, "documents")
    overlaps_df = find_overlaps(docs, read_corpus_table(spark, data_dir, "benchmark"))
    overlap_stats_df = overlaps_df.groupBy("doc_id").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("matched_words").alias("matched_words"),
        min_by("item_id", struct(-col("matched_words"), "item_id")).alias("top_item"),
    )
    return lookup(
        docs.select("doc_id"), overlap_stats_df, "doc_id", match_nulls=True
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("matched_words", lit(0)).alias("matched_words"),
        "top_item",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by inner product for every 50th vector, excluding itself."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return search_top_k(vectors_df.where(col("vec_id") % 50 == 0), vectors_df, k=5)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and offsets of secret spans in each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )
    spans_df = secret_scan.find_secrets(docs, model)
    return _build_span_report(
        spans_df, secret_scan.SECRET_FORMAT_RULES, secret_scan.RANDOM_KIND
    )


def _build_span_report(
    spans_df: DataFrame, format_rules: Sequence[SpanRule], learned_kind: str
) -> DataFrame:
    """Summarize the spans of each document.

    `base_sha256` covers only the fixed-format spans, so it is stable when the corpus changes.
    """
    spans = col("spans")
    format_kinds = [rule.kind for rule in format_rules]
    *format_counts, learned_count = (
        size(filter_spans_by_kind(spans, [kind])).cast("bigint").alias(f"n_{kind}")
        for kind in (*format_kinds, learned_kind)
    )
    return spans_df.select(
        "doc_id",
        *format_counts,
        sha2(as_text(filter_spans_by_kind(spans, format_kinds)), 256).alias(
            "base_sha256"
        ),
        as_text(spans).alias("spans"),
        learned_count,
    )
