"""Score documents with an n-gram language model and stupid backoff.

Based on Brants et al., "Large Language Models in Machine Translation" (2007). The model is a table
of n-gram counts, sharded by n-gram hash; it is never collected or broadcast. Documents are exploded
into n-grams, joined to that table shard by shard, and aggregated into scores.

N-grams are deduplicated and shuffled as one packed row per document batch and shard. A frequent
word therefore costs one entry per batch however often it occurs, and entries carry no document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    lookup_sorted,
    get_ragged_indices,
    stable_argsort,
    is_run_start,
    stream_groups,
    chunk_text_batches,
)
from tillhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key_columns,
    checkpoint_to_disk,
    total_text_bytes,
)
from tillhouse.llm.words import iter_ngram_hashes, hash_whitespace_words
from tillhouse.plans.joins import lookup, semi_join, union_all, anti_join

# Sentinel for the zero-length n-gram. It is counted once per word, so its count is the corpus size.
_EMPTY_NGRAM = 0
_MERGE_AFTER_ENTRIES = 2_000_000
# Per-row overhead in bytes, so that empty texts also count towards the batch size.
_ROW_BYTES = 16
_SCORES_SCHEMA = (
    "doc_id long, text_hash long, n_words long, n_backoffs long, log10_score double"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They do not affect the scores.

    There is one shard per `shard_bytes` of text and one batch per `batch_bytes` of documents.
    Shards are processed in several `passes` over the texts; more passes reduce peak disk usage.
    """

    shard_bytes: int = 4 << 20
    batch_bytes: int = 2 << 20
    passes: int = 3


@dataclass(frozen=True)
class NgramCounts:
    """A `table` of shard, gram (a 64-bit hash) and count, for n-grams of 1 to `order` words."""

    table: DataFrame
    order: int
    shards: int
    total_words: int


def count_ngrams(
    docs: DataFrame,
    order: int = 3,
    min_count: int = 1,
    sharding: ShardingConfig = ShardingConfig(),
) -> NgramCounts:
    """Count the n-grams of every `text`, and keep those seen at least `min_count` times.

    Texts are split on ASCII whitespace, and A to Z are lowercased. N-grams never cross document
    boundaries. Null texts are ignored, and duplicate rows are each counted.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    num_shards = max(math.ceil(total_text_bytes(docs) / sharding.shard_bytes), 1)
    counts_df = union_all(
        checkpoint_to_disk(
            docs.select("text")
            .mapInArrow(
                partial(_compute_partial_counts, order, part),
                "shard long, grams binary, counts binary",
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_merge_partial_counts, min_count),
                "shard long, gram long, count long",
            )
        )
        for part in _plan_shard_passes(num_shards, sharding)
    )
    total_row = counts_df.where(
        (col("shard") == 0) & (col("gram") == _EMPTY_NGRAM)
    ).first()
    return NgramCounts(
        counts_df, order, num_shards, total_row["count"] if total_row else 0
    )


def score_documents(
    docs: DataFrame,
    counts: NgramCounts,
    backoff: float = 0.4,
    leave_out_self: bool = False,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return doc_id, n_words, n_backoffs, log10_score and perplexity for each row of `docs`.

    A word's score is count(n-gram) / count(context) for the longest counted n-gram ending at that
    word, multiplied by `backoff` for each context word dropped. An out-of-vocabulary word backs off
    once more, to a corpus count of 1. Words at the start of a text use the available context.
    `log10_score` is the sum over all words, and `perplexity` is 10 ** (-log10_score / n_words).

    `leave_out_self` subtracts each document's own n-grams, and assumes `counts` includes them.
    A text that is null or has no words scores 0 with a null perplexity. doc_id is passed through.
    Duplicate rows are scored once and all receive that score.
    """
    row_size = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    rows = checkpoint_to_disk(
        docs.select(*document_key_columns(), row_size.alias("size"))
    )
    batches = _deal_into_batches(docs, rows, sharding.batch_bytes)
    joined_df = union_all(
        checkpoint_to_disk(_join_counts(batches, counts, part))
        for part in _plan_shard_passes(counts.shards, sharding)
    )
    scorer = _Scorer(counts.order, counts.total_words, backoff, leave_out_self)
    scores_df = (
        batches.groupBy("batch")
        .cogroup(joined_df.groupBy("batch"))
        .applyInArrow(
            lambda texts, batch_counts: scorer.score(texts, batch_counts),
            _SCORES_SCHEMA,
        )
    )
    scored_df = lookup(rows, scores_df, DOCUMENT_KEY, match_nulls=True).drop(
        "text_hash", "size"
    )
    mean_log_score = try_divide("log10_score", "n_words")
    return scored_df.withColumn("perplexity", F.pow(lit(10), -mean_log_score))


def score_leave_one_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Run `score_documents` on each row of `docs` using the counts of all the other rows."""
    # An n-gram seen once occurs in no other document, so pruning it does not affect the scores.
    counts = count_ngrams(docs, order, min_count=2, sharding=sharding)
    return score_documents(
        docs, counts, backoff, leave_out_self=True, sharding=sharding
    )


@dataclass(frozen=True)
class _ShardRange:
    """The shard range [`start`, `end`), with the hash space split into `shards` equal ranges."""

    start: int
    end: int
    shards: int

    def select(self, words: RaggedArray, order: int) -> np.ndarray:
        """Return every n-gram occurrence whose hash falls in this shard range."""
        low, high = (
            -(-(shard << 32) // self.shards) << 32 for shard in (self.start, self.end)
        )
        return np.concatenate(
            [
                grams.compress(is_complete & (grams >= low) & (grams <= high - 1))
                for grams, is_complete in _ngrams_by_order(words, order)
            ]
        )

    def split(self, grams: np.ndarray, **extra_columns: np.ndarray) -> pa.RecordBatch:
        """Pack sorted n-grams and any aligned arrays into one row per non-empty shard."""
        shard_ids = (
            (grams >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)
        ).view("i8")
        bounds = np.append(np.flatnonzero(is_run_start(shard_ids)), len(grams))
        columns = {"grams": grams, **extra_columns}
        packed = {
            name: RaggedArray(values, bounds).to_binary()
            for name, values in columns.items()
        }
        return pa.record_batch({"shard": shard_ids[bounds[:-1]], **packed})


def _plan_shard_passes(num_shards: int, sharding: ShardingConfig) -> list[_ShardRange]:
    boundaries = sorted(
        {num_shards * i // sharding.passes for i in range(sharding.passes + 1)}
    )
    return [_ShardRange(start, end, num_shards) for start, end in pairwise(boundaries)]


def _ngrams_by_order(
    words: RaggedArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the n-gram hash ending at each word and a mask of the complete n-grams."""
    is_complete = np.ones(len(words.values), bool)
    for n, grams in enumerate(iter_ngram_hashes(words, order)):
        yield grams, is_complete.copy()
        is_complete[words.bounds[:-1][words.lengths > n] + n] = False


def _unpack_column(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return RaggedArray.from_binary(rows[name]).values


def _compute_partial_counts(order: int, part: _ShardRange, batches: Batches) -> Batches:
    for docs in chunk_text_batches(batches, 4 << 20):
        word_chunks = [
            hash_whitespace_words(chunk["text"]) for chunk in chunk_text_batches([docs])
        ]
        occurrences = np.concatenate(
            [part.select(chunk, order) for chunk in word_chunks]
        )
        grams, counts = np.unique(occurrences, return_counts=True)
        if part.start == 0:
            n_words = sum(len(chunk.values) for chunk in word_chunks)
            grams = np.insert(grams, 0, _EMPTY_NGRAM)
            counts = np.insert(counts, 0, n_words)
        yield part.split(grams, counts=counts)


def _merge_partial_counts(min_count: int, batches: Batches) -> Batches:
    for shard, chunks in stream_groups(batches, "shard"):
        partial_counts, num_unmerged = [], 0
        for chunk in chunks:
            partial_counts.append(
                (_unpack_column(chunk, "grams"), _unpack_column(chunk, "counts"))
            )
            num_unmerged += len(partial_counts[-1][0])
            if num_unmerged > _MERGE_AFTER_ENTRIES:
                partial_counts = [_sum_by_ngram(partial_counts)]
                num_unmerged = 0
        grams, counts = _sum_by_ngram(partial_counts)
        keep_mask = (counts >= min_count) | (grams == _EMPTY_NGRAM)
        shard_ids = np.full(keep_mask.sum(), shard)
        yield pa.record_batch(
            {"shard": shard_ids, "gram": grams[keep_mask], "count": counts[keep_mask]}
        )


def _sum_by_ngram(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(grams)
    grams = grams[sort_indices]
    run_starts = np.flatnonzero(is_run_start(grams))
    return grams[run_starts], np.add.reduceat(counts[sort_indices], run_starts)


def _deal_into_batches(docs: DataFrame, rows: DataFrame, batch_bytes: int) -> DataFrame:
    """Hash-partition the distinct documents, returning each one's key, text and `batch`.

    `rows` holds the key and `size` of every input row. Duplicate rows would all hash to the same
    batch and cause skew, so they are deduplicated first.
    """
    texts_df = docs.select(*document_key_columns(), "text")
    duplicate_keys_df = checkpoint_to_disk(
        rows.groupBy(*DOCUMENT_KEY).count().where("count > 1")
    )
    if not duplicate_keys_df.isEmpty():
        deduped_df = checkpoint_to_disk(
            semi_join(
                texts_df, duplicate_keys_df, DOCUMENT_KEY, match_nulls=True
            ).distinct()
        )
        texts_df = anti_join(
            texts_df, duplicate_keys_df, DOCUMENT_KEY, match_nulls=True
        ).unionByName(deduped_df)
    num_batches = math.ceil((rows.agg(F.sum("size")).first()[0] or 1) / batch_bytes)
    return texts_df.withColumn("batch", pmod(xxhash64(*DOCUMENT_KEY), lit(num_batches)))


def _join_counts(
    batches: DataFrame, counts: NgramCounts, part: _ShardRange
) -> DataFrame:
    """Return the counts of each batch's distinct n-grams in hash order, one row per batch and shard.

    Each shard's counts row sorts before its lookup requests, so the requests can be streamed.
    """
    order = counts.order

    def extract_distinct_ngrams(docs: pa.Table) -> pa.Table:
        word_chunks = (
            hash_whitespace_words(chunk["text"])
            for chunk in chunk_text_batches(docs.to_batches())
        )
        grams = np.sort(
            np.concatenate([part.select(chunk, order) for chunk in word_chunks])
        )
        rows = pa.table(part.split(grams[is_run_start(grams)]))
        return rows.append_column("batch", pa.repeat(docs["batch"][0], len(rows)))

    requests_df = (
        batches.select("batch", "text")
        .groupBy("batch")
        .applyInArrow(extract_distinct_ngrams, "shard long, grams binary, batch long")
    )
    shard_counts_df = (
        counts.table.where(col("shard").between(part.start, part.end - 1))
        .groupBy("shard")
        .agg(collect_list("gram").alias("gram"), collect_list("count").alias("count"))
    )
    return (
        union_all([shard_counts_df, requests_df])
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_first("batch"))
        .mapInArrow(_lookup_ngram_counts, "batch long, shard long, counts binary")
    )


def _lookup_ngram_counts(batches: Batches) -> Batches:
    for _, chunks in stream_groups(batches, "shard"):
        grams = counts = np.zeros(0, np.int64)
        for chunk in chunks:
            if not chunk["batch"][0].is_valid:
                counts_row, chunk = chunk[:1], chunk[1:]
                shard_counts = tuple(
                    counts_row[name].flatten().to_numpy() for name in ("gram", "count")
                )
                grams, counts = _sum_by_ngram([shard_counts])
            requested_grams = RaggedArray.from_binary(chunk["grams"])
            matched_counts = RaggedArray(
                lookup_sorted(grams, counts, requested_grams.values),
                requested_grams.bounds,
            )
            yield chunk.select(["batch", "shard"]).append_column(
                "counts", matched_counts.to_binary()
            )


@dataclass(frozen=True)
class _Scorer:
    order: int
    total_words: int
    backoff: float
    leave_out_self: bool

    def score(self, docs: pa.Table, batch_counts: pa.Table) -> pa.Table:
        words = hash_whitespace_words(docs["text"])
        doc_indices, positions = get_ragged_indices(words.lengths)
        corpus_words = self.total_words - self.leave_out_self * words.lengths
        context_count = np.maximum(corpus_words, 1)[doc_indices]
        relative_freq = 1 / context_count
        matched_order = np.zeros(len(doc_indices), np.int64)
        for n, count in enumerate(self._counts_by_order(words, batch_counts), start=1):
            is_seen = count > 0
            np.divide(count, context_count, out=relative_freq, where=is_seen)
            matched_order[is_seen] = n
            context_count = np.roll(count, 1)
        backoffs = RaggedArray(
            np.minimum(positions + 1, self.order) - matched_order, words.bounds
        ).sums()
        log_freq_sums = RaggedArray(np.log10(relative_freq), words.bounds).sums()
        return pa.table(
            {
                **{name: docs[name] for name in DOCUMENT_KEY},
                "n_words": words.lengths,
                "n_backoffs": backoffs,
                "log10_score": log_freq_sums + backoffs * math.log10(self.backoff),
            }
        )

    def _counts_by_order(
        self, words: RaggedArray, batch_counts: pa.Table
    ) -> np.ndarray:
        """For each n, return the count of the n-gram ending at each word, or 0 if there is none."""
        hashes, is_complete = map(
            np.concatenate, zip(*_ngrams_by_order(words, self.order))
        )
        sorted_indices = np.flatnonzero(is_complete)[
            stable_argsort(hashes[is_complete])
        ]
        is_first = is_run_start(hashes[sorted_indices])
        totals = _unpack_column(batch_counts.sort_by("shard"), "counts")[
            np.cumsum(is_first) - 1
        ]
        if self.leave_out_self:
            # The sort is stable, so an n-gram's occurrences within one document are contiguous.
            doc_indices = np.repeat(
                np.arange(len(words), dtype=np.int32), words.lengths
            )
            run_starts = np.flatnonzero(
                is_first
                | is_run_start(np.tile(doc_indices, self.order)[sorted_indices])
            )
            in_doc_counts = np.diff(run_starts, append=len(sorted_indices))
            totals -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(len(hashes), np.int64)
        counts[sorted_indices] = np.maximum(totals, 0)
        return counts.reshape(self.order, -1)
