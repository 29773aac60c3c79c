"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte
is encoded in the longest context where it was observed, and each longer context costs an escape.
The predicted language is the one that encodes the text in the fewest bits. Counts are not updated
during scoring.

Escapes follow method C with exclusion, from Moffat, "Implementing the PPM Data Compression Scheme"
(1990). An n-gram is packed into one integer with its last byte least significant: `gram >> 8` is
its context, and masking off the most significant byte shortens that context.

Counts are never pruned. A small model is broadcast. A large one remains a DataFrame and is joined
to the distinct n-grams of each batch of texts. Both strategies produce identical results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    shiftright,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    lookup_sorted,
    iter_chunk_slices,
    is_run_start,
    stream_groups,
    chunk_text_batches,
)
from tillhouse.llm.frames import (
    pack_passthrough_columns,
    checkpoint_to_disk,
    broadcast_with_code,
    total_text_bytes,
)
from tillhouse.llm.words import encode_utf8
from tillhouse.plans.joins import lookup, union_all

UNDETERMINED = "und"

_CHUNK_BYTES = 3 << 20
# Divided by the number of languages, since a batch holds n-gram code lengths for every language.
_BATCH_BYTES = 128 << 20
_MAX_BATCH_BYTES = 32 << 20
# Contexts are sharded by a suffix of this many bytes. Shorter ones are replicated to all shards.
_SHARD_DEPTH = 2
_SHARD_MULTIPLIER = 2_654_435_761
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)


@dataclass(frozen=True)
class _ContextLevel:
    """N-gram counts and statistics for all contexts of one length.

    `statistics` has three columns per context: the total count of following bytes, the number of
    distinct following bytes, and the total count of those same bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    statistics: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """Immutable PPM statistics for one language. `levels[n]` holds the contexts of n bytes."""

    levels: tuple[_ContextLevel, ...]

    @classmethod
    def of(cls, nodes: pa.Table, order: int) -> ContextTree:
        """Build a tree from (depth, gram, count) rows, which must include every n-gram's suffixes."""
        levels = []
        parent_grams = np.zeros(1, np.int64)
        parent_counts = np.ones(1, np.int64)
        for depth in range(order + 1):
            level = nodes.filter(pc.equal(nodes["depth"], depth)).sort_by("gram")
            grams = level["gram"].to_numpy()
            counts = level["count"].to_numpy()
            suffix_counts = lookup_sorted(
                parent_grams, parent_counts, grams & _byte_mask(depth)
            )
            starts = np.flatnonzero(is_run_start(grams >> 8))
            gram_stats = np.column_stack([counts, np.ones_like(counts), suffix_counts])
            statistics = np.add.reduceat(gram_stats, starts)
            levels.append(_ContextLevel(grams, counts, grams[starts] >> 8, statistics))
            parent_grams, parent_counts = grams, counts
        return cls(tuple(levels))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = grams[pending] & _byte_mask(depth + 1)
            count = lookup_sorted(level.grams, level.counts, suffixes)
            total, n_distinct, suffix_counts = lookup_sorted(
                level.contexts, level.statistics, suffixes >> 8
            ).T
            is_escape = count == 0
            # Escaping an unseen context costs zero bits: numerator and denominator are clamped to 1.
            weight = np.maximum(np.where(is_escape, n_distinct, count), 1)
            bits[pending] += np.log2(
                np.maximum(total - excluded + n_distinct, 1) / weight
            )
            pending = pending[is_escape]
            excluded = suffix_counts[is_escape]
        bits[pending] += np.log2(256 - excluded)
        return bits


@dataclass(frozen=True)
class _NgramBitsLookup:
    """A `ContextTree` substitute with precomputed code lengths for one batch's sorted `grams`."""

    grams: np.ndarray
    bits: np.ndarray

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        return self.bits[np.searchsorted(self.grams, grams)]


@dataclass(frozen=True)
class ShardedModel:
    """A DataFrame of `nodes` (lang, depth, gram, count), read in at least `shards` partitions."""

    order: int
    languages: list[str]
    nodes: DataFrame
    shards: int


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree | _NgramBitsLookup]

    @classmethod
    def of(cls, nodes: pa.Table, order: int) -> LanguageModel:
        """Build a model from (lang, depth, gram, count) rows."""
        trees = {
            language: ContextTree.of(
                nodes.filter(pc.equal(nodes["lang"], language)), order
            )
            for language in sorted(nodes["lang"].unique().to_pylist())
        }
        return cls(order, trees)

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of code lengths in bits, and the bytes encoded per text."""
        grams = _extract_byte_ngrams(texts, self.order)
        encoded = pa.array(grams.values).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        bits = [
            RaggedArray(tree.code_lengths(distinct_grams)[indices], grams.bounds).sums()
            for tree in self.trees.values()
        ]
        return np.column_stack(bits), grams.lengths


def train_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int = 1_000_000
) -> LanguageModel | ShardedModel:
    """Train a PPM model on `docs` (text, lang) by counting contexts of up to `order` bytes.

    Rows with a null lang or a text without letters are ignored; duplicate rows count each time.
    Counts are never pruned. A model of up to `max_nodes` nodes (at most 48 bytes each) is held in
    memory, and a larger one remains a DataFrame. Predictions do not depend on `max_nodes`.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    labelled = docs.select("text", "lang").dropna()
    max_order_counts = labelled.mapInArrow(
        lambda batches: _count_byte_ngrams(batches, order),
        "lang string, gram long, count long",
    )
    masks = lit([_byte_mask(depth + 1) for depth in range(order + 1)]).cast(
        "array<bigint>"
    )
    nodes = checkpoint_to_disk(
        max_order_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("*", posexplode(masks).alias("depth", "mask"))
        .groupBy("lang", "depth", col("gram").bitwiseAND(col("mask")).alias("gram"))
        .agg(F.sum("count").alias("count"))
    )
    n_nodes, languages = nodes.agg(F.count("*"), collect_set("lang")).first()
    if n_nodes > max_nodes:
        return ShardedModel(
            order, sorted(languages), nodes, math.ceil(n_nodes / max(max_nodes, 1))
        )
    return LanguageModel.of(nodes.toArrow(), order)


def identify_languages(
    docs: DataFrame, model: LanguageModel | ShardedModel
) -> DataFrame:
    """Add lang_pred, score and bits_per_byte to `docs`, based only on each row's full `text`.

    `score` is the posterior probability of `lang_pred` under a uniform prior over the model's
    languages. `bits_per_byte` measures how well that language fits: prose is typically 2 to 3.
    Ties are broken by language name. Case, digits and ASCII punctuation are ignored.

    A text that is null or has no letters gets `und`, score 0 and null `bits_per_byte`, as does
    every text if the model has no languages.
    """
    passthrough = pack_passthrough_columns(docs, "lang_pred", "score", "bits_per_byte")
    if isinstance(model, ShardedModel):
        scored = lookup(
            docs.select(passthrough, _text_digest()),
            _predict_by_join(docs, model),
            "digest",
        )
        return scored.select("row.*", "prediction.*")
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_predict(texts[chunk], broadcast_model.value) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so it runs only once, even if a downstream filter uses its result.
    prediction = predict.asNondeterministic()("text").alias("prediction")
    return docs.select(passthrough, prediction).select("row.*", "prediction.*")


def _text_digest() -> Column:
    """Return the SHA-256 join key for a text's prediction. Null is hashed as the empty string."""
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def _predict_by_join(docs: DataFrame, model: ShardedModel) -> DataFrame:
    """Return the digest and prediction of each distinct text, using a sharded model.

    N-grams are shuffled as one packed request row per batch and shard. Within a shard, model nodes
    sort before the requests, so the model is loaded first and the requests can be streamed.
    """
    order, languages = model.order, model.languages
    n_shards = max(model.shards, docs.sparkSession.sparkContext.defaultParallelism)
    batch_bytes = min(_BATCH_BYTES / len(languages), _MAX_BATCH_BYTES)
    n_batches = max(math.ceil(total_text_bytes(docs) / batch_bytes), 1)
    texts = (
        docs.select("text")
        .mapInArrow(_deduplicate_texts, "text string")
        .withColumn("batch", pmod(xxhash64(coalesce("text", lit(""))), lit(n_batches)))
    )
    requests = texts.groupBy("batch").applyInArrow(
        lambda batch: _build_lookup_requests(batch, order, n_shards),
        "shard long, grams binary, batch long",
    )
    ngram_bits = checkpoint_to_disk(
        union_all([_assign_node_shards(model.nodes, n_shards), requests])
        .repartition(n_shards, "shard")
        .sortWithinPartitions("shard", asc_nulls_first("batch"))
        .mapInArrow(
            partial(_lookup_ngram_bits, order), "batch long, grams binary, bits binary"
        )
    )
    return checkpoint_to_disk(
        texts.select("*", _text_digest())
        .groupBy("batch")
        .cogroup(ngram_bits.groupBy("batch"))
        .applyInArrow(
            lambda batch, batch_bits: _predict_batch(
                batch, batch_bits, order, languages
            ),
            f"digest binary, prediction struct<{_PREDICTION_SCHEMA}>",
        )
        .distinct()
    )


def _deduplicate_texts(batches: Batches) -> Batches:
    """Deduplicate each Arrow batch before the shuffle, since copies of a text would skew one task."""
    return (pa.record_batch({"text": batch["text"].unique()}) for batch in batches)


def _assign_node_shards(nodes: DataFrame, n_shards: int) -> DataFrame:
    """Add `shard` so that an n-gram's shard in `_build_lookup_requests` holds all of its contexts."""
    context_suffix = shiftright("gram", 8).bitwiseAND(_byte_mask(_SHARD_DEPTH))
    hashed_shard = array(shiftright(context_suffix * _SHARD_MULTIPLIER, 16) % n_shards)
    all_shards = sequence(lit(0), lit(n_shards - 1)).cast("array<bigint>")
    return nodes.withColumn(
        "shard",
        explode(when(col("depth") < _SHARD_DEPTH, all_shards).otherwise(hashed_shard)),
    )


def _build_lookup_requests(batch: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Partition a batch's distinct n-grams by shard, returning one packed row per non-empty shard."""
    chunk_grams = [
        pc.unique(_extract_byte_ngrams(texts, order).values)
        for texts in _iter_text_chunks(batch)
    ]
    grams = pa.chunked_array(chunk_grams).unique().to_numpy()
    shard_ids = (
        (grams >> 8 & _byte_mask(_SHARD_DEPTH)) * _SHARD_MULTIPLIER >> 16
    ) % n_shards
    sort_indices = np.lexsort((grams, shard_ids))
    distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
    packed = RaggedArray(grams[sort_indices], lengths_to_offsets(sizes)).to_binary()
    requests = pa.table({"shard": distinct_shards, "grams": packed})
    return requests.append_column("batch", pa.repeat(batch["batch"][0], len(requests)))


def _lookup_ngram_bits(order: int, batches: Batches) -> Batches:
    """Yield each request with the code lengths of its n-grams, packed in language-major order."""
    for _, shard_batches in stream_groups(batches, "shard"):
        nodes, model = [], None
        for chunk in shard_batches:
            n_nodes = chunk["batch"].null_count
            if n_nodes:
                nodes.append(chunk[:n_nodes].select(["lang", "depth", "gram", "count"]))
            for i in range(n_nodes, len(chunk)):
                model = model or LanguageModel.of(pa.Table.from_batches(nodes), order)
                request = chunk[i : i + 1].select(["batch", "grams"])
                grams = RaggedArray.from_binary(request["grams"]).values
                bits = np.stack(
                    [tree.code_lengths(grams) for tree in model.trees.values()]
                )
                yield request.append_column(
                    "bits", pa.array([bits.tobytes()], pa.binary())
                )


def _predict_batch(
    batch: pa.Table, batch_bits: pa.Table, order: int, languages: list[str]
) -> pa.Table:
    grams = RaggedArray.from_binary(batch_bits["grams"]).values
    sort_indices = np.argsort(grams)
    grams = grams[sort_indices]
    shard_bits = (
        np.frombuffer(row.as_py()).reshape(len(languages), -1)
        for row in batch_bits["bits"]
    )
    lookups = (
        _NgramBitsLookup(grams, bits[sort_indices])
        for bits in np.hstack(list(shard_bits))
    )
    model = LanguageModel(order, dict(zip(languages, lookups)))
    predictions = pa.concat_arrays(
        [_predict(texts, model) for texts in _iter_text_chunks(batch)]
    )
    return pa.table({"digest": batch["digest"], "prediction": predictions})


def _iter_text_chunks(batch: pa.Table) -> Iterable[pa.Array]:
    return (
        chunk["text"] for chunk in chunk_text_batches(batch.to_batches(), _CHUNK_BYTES)
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.full(len(texts), np.nan)
    has_letter = _has_letter(texts)
    if model.trees and has_letter.any():
        bits, n_bytes = model.code_lengths(texts.filter(has_letter))
        min_bits = bits.min(axis=1)
        languages[has_letter] = np.array(list(model.trees), object)[bits.argmin(axis=1)]
        scores[has_letter] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[has_letter] = min_bits / n_bytes
    return pa.StructArray.from_arrays(
        [
            pa.array(languages, pa.string()),
            scores,
            pa.array(bits_per_byte, from_pandas=True),
        ],
        ["lang_pred", "score", "bits_per_byte"],
    )


def _count_byte_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        has_letter = _has_letter(batch["text"])
        for language in batch["lang"].unique():
            texts = batch["text"].filter(
                pc.and_(pc.equal(batch["lang"], language), has_letter)
            )
            for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
                all_grams = _extract_byte_ngrams(texts[chunk], order).values
                grams, counts = np.unique(all_grams, return_counts=True)
                labels = pa.repeat(language, len(grams))
                yield pa.record_batch({"lang": labels, "gram": grams, "count": counts})


def _extract_byte_ngrams(texts: pa.Array, order: int) -> RaggedArray:
    """Return one n-gram per byte of each text: the byte and the `order` bytes before it.

    Texts are first normalised to lowercase words, each followed by a single space.
    """
    rows = []
    for text in encode_utf8(pc.utf8_lower(texts)):
        normalised = b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split()) + b" "
        rows.append(
            np.ndarray(len(normalised), ">i8", b" " * 7 + normalised, strides=(1,))
        )
    grams = np.concatenate(rows, dtype=np.int64)
    grams &= _byte_mask(order + 1)
    return RaggedArray(grams, lengths_to_offsets([len(row) for row in rows]))


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _byte_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1
