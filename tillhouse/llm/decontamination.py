"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0
positions, as in Ma, Tromp and Li, "PatternHunter" (2002). Document seeds are joined to benchmark
item seeds, and each hit is then verified by comparing the surrounding words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    get_ragged_indices,
    is_run_start,
    chunk_text_batches,
)
from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    pack_passthrough_columns,
    document_key_columns,
    checkpoint_to_disk,
    broadcast_with_code,
    total_text_bytes,
)
from tillhouse.llm.words import HASH_MULTIPLIER, hash_alphanumeric_words
from tillhouse.plans.joins import union_all, anti_join

_HITS_PER_CHUNK = 50_000
_OVERLAP_SCHEMA = (
    "doc_id long, text_hash long, item_id long, item_words long, matched_words long, "
    "first_word long, last_word long"
)


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: at least `min_matches` of `window` consecutive words match by position.

    An item shorter than `min_matches` words must match in full. An item shorter than
    `min_item_words` is ignored because it could match by chance. The default `masks` give full
    recall: whichever 4 of 16 words differ, at least one mask samples only from the other 12.
    """

    window: int = 16
    min_matches: int = 12
    min_item_words: int = 8
    masks: tuple[str, ...] = ("11111", "101000111", "11000100101")

    def __post_init__(self) -> None:
        if not 0 < self.min_item_words <= self.min_matches <= self.window:
            raise ValueError("Need 0 < min_item_words <= min_matches <= window")
        if not all(
            mask.startswith("1") and len(mask) <= self.window for mask in self.masks
        ):
            raise ValueError("A mask must start with 1 and fit the window")


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return one row per overlapping pair from `docs` (doc_id, text) and `benchmark` (item_id, text).

    The output columns are doc_id, text_hash, item_id, item_words, matched_words (the number of
    document words in an overlap), and first_word and last_word (the zero-based positions of the
    first and last matched word). Words are alphanumeric runs, compared case-insensitively.

    The benchmark is broadcast in blocks of about `block_bytes` of text, each as a seed index about
    ten times that size. `docs` is scanned once per block and never shuffled. Null and empty texts
    never match, null ids are passed through, and benchmark items are deduplicated.
    """
    items_df = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"), "text"
    ).distinct()
    num_blocks = max(math.ceil(total_text_bytes(items_df) / block_bytes), 1)
    item_block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    texts_df = docs.select(*document_key_columns(), "text")

    def search_block(block_id: int) -> DataFrame:
        index = _SeedIndex.of(items_df.where(item_block_id == block_id).toArrow(), rule)
        broadcast_index = broadcast_with_code(docs.sparkSession, index)
        overlaps_df = checkpoint_to_disk(
            texts_df.mapInArrow(
                lambda batches: broadcast_index.value.search(batches), _OVERLAP_SCHEMA
            )
        )
        broadcast_index.destroy()
        return overlaps_df

    return union_all(map(search_block, range(num_blocks)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that overlap a benchmark item according to `find_overlaps`."""
    overlaps_df = find_overlaps(docs, benchmark, rule)
    keyed_df = docs.select(pack_passthrough_columns(docs), *document_key_columns())
    return anti_join(keyed_df, overlaps_df, DOCUMENT_KEY, match_nulls=True).select(
        "row.*"
    )


@dataclass(frozen=True)
class _PaddedWordArray:
    """Concatenated word hashes of many texts, with a window of non-matching padding around each.

    Text n begins at `starts[n]` and has `lengths[n]` words.
    """

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray, window: int, filler: int) -> _PaddedWordArray:
        starts = texts.bounds + window * np.arange(1, len(texts) + 2)
        text_indices, word_offsets = get_ragged_indices(texts.lengths)
        words = np.full(starts[-1] + window, filler, np.uint64)
        words[starts[text_indices] + word_offsets] = texts.values
        return cls(words, starts[:-1], texts.lengths)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def seeds(self, mask: str) -> np.ndarray:
        """Compute the spaced seed hash starting at each position."""
        num_seeds = len(self.words) - len(mask) + 1
        seeds = np.zeros(num_seeds, np.uint64)
        for offset, bit in enumerate(mask):
            if bit == "1":
                seeds = (
                    seeds * HASH_MULTIPLIER + self.words[offset : offset + num_seeds]
                )
        return seeds


@dataclass(frozen=True)
class _SeedIndex:
    """Index of a block of benchmark items, with sorted seeds and their start positions per mask."""

    rule: OverlapRule
    item_ids: pa.Array
    items: _PaddedWordArray
    tables: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, benchmark: pa.Table, rule: OverlapRule) -> _SeedIndex:
        words = hash_alphanumeric_words(benchmark["text"].combine_chunks())
        meets_min_length = np.repeat(
            words.lengths >= rule.min_item_words, words.lengths
        )
        items = _PaddedWordArray.of(
            words.where(meets_min_length), rule.window, filler=1
        )
        tables = [
            (np.sort(seeds), np.argsort(seeds))
            for seeds in map(items.seeds, rule.masks)
        ]
        return cls(rule, benchmark["item_id"].combine_chunks(), items, tables)

    def search(self, batches: Batches) -> Batches:
        for batch in chunk_text_batches(batches):
            padded_docs = _PaddedWordArray.of(
                hash_alphanumeric_words(batch["text"]), self.rule.window, filler=0
            )
            matches = np.zeros(0, np.int64)
            for doc_positions, item_positions in self._hits(padded_docs):
                matches = np.union1d(
                    matches, self._verify(padded_docs, doc_positions, item_positions)
                )
            if len(matches):
                yield self._summarize(
                    batch, padded_docs, *np.divmod(matches, len(padded_docs.words))
                )

    def _hits(
        self, padded_docs: _PaddedWordArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (document, item) position pairs with equal seeds, in chunks of bounded size."""
        for mask, (item_seeds, item_positions) in zip(self.rule.masks, self.tables):
            doc_seeds = padded_docs.seeds(mask)
            left = np.searchsorted(item_seeds, doc_seeds)
            matched = np.flatnonzero(item_seeds.take(left, mode="clip") == doc_seeds)
            offsets = lengths_to_offsets(
                np.searchsorted(item_seeds, doc_seeds[matched], "right") - left[matched]
            )
            for start in range(0, offsets[-1], _HITS_PER_CHUNK):
                hits = np.arange(start, min(start + _HITS_PER_CHUNK, offsets[-1]))
                seed_indices = np.searchsorted(offsets, hits, "right") - 1
                yield matched[seed_indices], item_positions[
                    left[matched[seed_indices]] + hits - offsets[seed_indices]
                ]

    def _verify(
        self,
        padded_docs: _PaddedWordArray,
        doc_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Return the matching words in each window around a hit that meets the match threshold.

        Each match is encoded as `item_index * len(padded_docs.words) + position`.
        """
        window = self.rule.window
        offsets = np.arange(1 - window, window)
        positions = doc_positions[:, None] + offsets
        is_match = (
            padded_docs.words[positions]
            == self.items.words[item_positions[:, None] + offsets]
        )
        item_indices = self.items.text_at(item_positions)
        thresholds = np.minimum(self.items.lengths[item_indices], self.rule.min_matches)
        meets_threshold = (
            sliding_window_view(is_match, window, axis=1).sum(axis=2)
            >= thresholds[:, None]
        )
        is_covered = np.zeros_like(is_match)
        for start in range(window):
            is_covered[:, start : start + window] |= meets_threshold[:, [start]]
        return (item_indices[:, None] * len(padded_docs.words) + positions)[
            is_match & is_covered
        ]

    def _summarize(
        self,
        batch: pa.RecordBatch,
        padded_docs: _PaddedWordArray,
        item_indices: np.ndarray,
        positions: np.ndarray,
    ) -> pa.RecordBatch:
        doc_indices = padded_docs.text_at(positions)
        word_offsets = positions - padded_docs.starts[doc_indices]
        group_starts = np.flatnonzero(
            is_run_start(item_indices) | is_run_start(doc_indices)
        )
        group_ends = np.append(group_starts[1:], len(item_indices))
        return pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices[group_starts])
                    for name in DOCUMENT_KEY
                },
                "item_id": self.item_ids.take(item_indices[group_starts]),
                "item_words": self.items.lengths[item_indices[group_starts]],
                "matched_words": group_ends - group_starts,
                "first_word": word_offsets[group_starts],
                "last_word": word_offsets[group_ends - 1],
            }
        )
