"""Exact token counts, computed by tokenizing each distinct pre-token once without storing token ids.

A byte-level BPE tokenizer first splits a text into pre-tokens (words, numbers, runs of punctuation
or whitespace) and never merges across these boundaries. A document's token count is therefore the
sum, over its pre-tokens, of their frequency in the document times their number of BPE tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, when
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.arrays import Batches, chunk_text_batches
from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key_columns,
    checkpoint_to_disk,
    broadcast_with_code,
)
from tillhouse.plans.joins import lookup

# The regex that byte-level BPE tokenizers use to split text into pre-tokens.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PARTIAL_COUNTS_SCHEMA = "doc_id long, text_hash long, pre_token string, times long, tokens long, n_bytes long"
_MAX_COMMON_BYTES = 32


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the tokenizers' folder or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = 1_000_000
) -> DataFrame:
    """Return doc_id, n_bytes (UTF-8) and n_tokens for each document in `docs` (doc_id, text).

    `tokenizer_path` is the JSON file of a byte-level BPE tokenizer. It is read once, on the driver.
    Counts match the `tokenizers` library with no special tokens added; a special token that appears
    in a text counts as one token.

    Short pre-tokens that make up at least 1 / `max_common` of all occurrences are broadcast, so the
    broadcast holds at most `max_common` entries. Only the rare pre-tokens need a shuffle join.

    A null text is treated as empty, a null doc_id is preserved, and duplicate rows give one result.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    special_tokens = _get_special_tokens(json.loads(definition))
    definition_broadcast = broadcast_with_code(docs.sparkSession, definition)
    vocabulary = checkpoint_to_disk(
        docs.select("text")
        .mapInArrow(
            partial(_count_pre_token_occurrences, special_tokens),
            "pre_token string, uses long",
        )
        .groupBy("pre_token")
        .agg(F.sum("uses").alias("uses"))
        .mapInArrow(
            partial(_count_bpe_tokens, definition_broadcast, special_tokens),
            "pre_token string, uses long, pieces long",
        )
    )
    total_occurrences = vocabulary.agg(F.sum("uses")).first()[0] or 0
    is_short = octet_length("pre_token") <= _MAX_COMMON_BYTES
    is_common = is_short & (col("uses") >= total_occurrences / max_common)
    common, rare = (
        vocabulary.where(condition).drop("uses")
        for condition in (is_common, ~is_common)
    )
    common_pieces = broadcast_with_code(
        docs.sparkSession, dict(zip(*common.toArrow().to_pydict().values()))
    )

    partial_counts = docs.select(*document_key_columns(), "text").mapInArrow(
        partial(_join_common_pre_tokens, special_tokens, common_pieces),
        _PARTIAL_COUNTS_SCHEMA,
    )
    # The subtotal rows for common pre-tokens have a null join key. Salt them to avoid skew.
    salt = when(col("pre_token").isNull(), col("text_hash")).otherwise(0)
    salted = partial_counts.withColumn("salt", salt)
    # Each duplicate row adds its tokens again plus one non-null n_bytes, so divide by that count.
    n_tokens = expr("sum(coalesce(tokens, times * pieces)) div count(n_bytes)")
    return (
        lookup(salted, rare.withColumn("salt", lit(0)), ["pre_token", "salt"])
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("n_bytes").alias("n_bytes"), n_tokens.alias("n_tokens"))
        .drop("text_hash")
    )


def _get_special_tokens(definition: dict) -> list[str]:
    """Return the added tokens, longest first. The tokenizer must split by `PRE_TOKEN_PATTERN` only."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE without a normalizer or prefix space is supported"
        )
    return sorted((token["content"] for token in added_tokens), key=len, reverse=True)


def _count_pre_token_occurrences(
    special_tokens: list[str], batches: Batches
) -> Batches:
    pre_tokenize = _build_pre_tokenizer(special_tokens)
    for docs in chunk_text_batches(batches, 4 << 20):
        counts = Counter(
            chain.from_iterable(map(pre_tokenize, docs["text"].to_pylist()))
        )
        if counts:
            yield pa.record_batch(
                {"pre_token": list(counts), "uses": list(counts.values())}
            )


def _join_common_pre_tokens(
    special_tokens: list[str], common_pieces: Broadcast, batches: Batches
) -> Batches:
    """For each document, emit a `tokens` subtotal row for common pre-tokens and a row per rare one."""
    pre_tokenize = _build_pre_tokenizer(special_tokens)
    common_token_counts = common_pieces.value
    for docs in chunk_text_batches(batches):
        rows = []
        for doc_index, text in enumerate(docs["text"].fill_null("").to_pylist()):
            subtotal = 0
            for pre_token, frequency in Counter(pre_tokenize(text)).items():
                if token_count := common_token_counts.get(pre_token):
                    subtotal += frequency * token_count
                else:
                    rows.append((doc_index, pre_token, frequency, None, None))
            rows.append((doc_index, None, None, subtotal, len(text.encode())))
        doc_indices, pre_tokens, *count_columns = zip(*rows)
        keys = docs.select(list(DOCUMENT_KEY)).take(list(doc_indices)).columns
        yield pa.record_batch(
            [
                *keys,
                pa.array(pre_tokens, pa.string()),
                *(pa.array(c, pa.int64()) for c in count_columns),
            ],
            [*DOCUMENT_KEY, "pre_token", "times", "tokens", "n_bytes"],
        )


def _build_pre_tokenizer(
    special_tokens: list[str],
) -> Callable[[str | None], list[str]]:
    """Return a function that splits a text into pre-tokens, in no particular order."""
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )
    pattern = regex.compile(PRE_TOKEN_PATTERN)
    fallback = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def pre_tokenize(text: str | None) -> list[str]:
        parts = special_pattern.split(text or "")
        pre_tokens = parts[1::2]
        for part in parts[::2]:
            if part.isascii() or not any(map(_is_recent_unicode_letter, set(part))):
                pre_tokens += pattern.findall(part, concurrent=False)
            else:
                pre_tokens += (
                    part[start:end]
                    for _, (start, end) in fallback.pre_tokenize_str(part)
                )
        return pre_tokens

    return pre_tokenize


def _is_recent_unicode_letter(char: str) -> bool:
    """Check whether `char` is a letter or number added after Unicode 3.2, or is still unassigned.

    Libraries built on different Unicode versions classify these differently, so text containing
    them falls back to the tokenizer's own, slower pre-tokenizer.
    """
    is_recent = unicodedata.ucd_3_2_0.category(char) == "Cn"
    return is_recent and regex.match(r"[\p{L}\p{N}\p{Cn}]", char) is not None


def _count_bpe_tokens(
    definition: Broadcast, special_tokens: list[str], batches: Batches
) -> Batches:
    model = Tokenizer.from_str(definition.value).model
    byte_encoder = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def count_subwords(pre_token: str) -> int:
        if pre_token in special_tokens:
            return 1
        return sum(
            len(model.tokenize(encoded))
            for encoded, _ in byte_encoder.pre_tokenize_str(pre_token)
        )

    for batch in batches:
        counts = [
            count_subwords(pre_token) for pre_token in batch["pre_token"].to_pylist()
        ]
        yield batch.append_column("pieces", pa.array(counts, pa.int64()))
