"""Near-duplicate document detection using 8-bit MinHash signatures and a Hamming join.

1. Compute each text's set of word shingles, a fingerprint of that set and a MinHash signature.
2. Deduplicate documents with identical sets, keeping one representative.
3. Use the Hamming join to collect representatives with similar signatures into candidate groups.
4. Within each candidate group, verify links by exact Jaccard similarity on the full sets.

For two sets with Jaccard similarity J, each signature byte differs with probability just under
1 - J. The default index finds all pairs that differ in up to 47 of 144 bytes. The probability of
exceeding that distance is 1 in 9,000 for a pair at exactly 0.8, and 1 in 30 million at 0.85. There
are no false positives, barring collisions of 64-bit shingle hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    first,
    greatest,
    lit,
    octet_length,
    when,
)

from tillhouse.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    get_ragged_indices,
    splitmix64,
    is_run_start,
    chunk_text_batches,
)
from tillhouse.llm.frames import checkpoint_to_disk
from tillhouse.llm.hamming_index import HammingIndex, find_candidate_groups
from tillhouse.llm.linking import (
    MAX_BLOCK_LOAD,
    LinkPredicate,
    link_within_groups,
    merge_stars,
)
from tillhouse.llm.words import (
    HASH_MULTIPLIER,
    iter_ngram_hashes,
    hash_whitespace_words,
)
from tillhouse.plans.joins import lookup

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, signature array<long>"
)
# Broadcast up to this many (group, id) rows. Above the limit, the join shuffles the texts.
_MAX_BROADCAST_MEMBERS = 2_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria for linking two documents, and limits on how many a task compares at once.

    A `threshold` below 0.8 requires an `index` with shorter chunks or more errors per chunk.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index: HammingIndex = HammingIndex()
    block_rows: int = 1024
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("Need shingle_words >= 1 and 0 < threshold <= 1")
        expected_distance = self.index.length * (1 - self.threshold)
        if (
            expected_distance + 3 * (expected_distance * self.threshold) ** 0.5
            > self.index.max_distance
        ):
            raise ValueError(
                f"{self.index} would miss pairs of similarity {self.threshold}"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    size yields a single shingle of all its words. `component_id` is the smallest doc_id in the
    connected component, and that document is marked `kept`. The similarity threshold is inclusive.

    A text that is null or has no words is never linked. A row with a null doc_id is excluded from
    matching and kept with a null component. Duplicate rows get the same result.
    """
    texts = docs.select(col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = checkpoint_to_disk(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    representatives = checkpoint_to_disk(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), first("signature").alias("signature"))
    )
    block_fraction = greatest(
        octet_length("text") / similarity.block_bytes, lit(1 / similarity.block_rows)
    )
    candidates = checkpoint_to_disk(
        find_candidate_groups(representatives, similarity.index, similarity.block_rows)
    )
    if candidates.count() <= _MAX_BROADCAST_MEMBERS:
        candidates = broadcast(candidates)
    members = checkpoint_to_disk(
        candidates.join(texts.toDF("id", "text"), "id").withColumn(
            "load", ceil(block_fraction * MAX_BLOCK_LOAD)
        )
    )
    predicate_factory = partial(_build_similarity_predicate, similarity)
    components = merge_stars(
        link_within_groups(members, members.drop("load"), predicate_factory)
    )

    with_representative = lookup(
        sketches.drop("signature"), representatives.drop("signature"), "fingerprint"
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("lowest", "id", "doc_id"))
    return lookup(with_representative, components, "id").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`, plus all rows with a null doc_id."""
    kept_ids = find_near_duplicates(docs, similarity).where("kept").select("doc_id")
    deduplicated = docs.join(kept_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.where(col("doc_id").isNull()).unionByName(deduplicated)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text."""
    words = hash_whitespace_words(texts)
    *_, ngram_hashes = iter_ngram_hashes(words, shingle_words)
    text_indices, positions = get_ragged_indices(words.lengths)
    is_complete = (
        positions >= np.minimum(words.lengths, shingle_words)[text_indices] - 1
    )
    shingles = RaggedArray(splitmix64(ngram_hashes), words.bounds).where(is_complete)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first_occurrence = is_run_start(shingles.values)
    is_first_occurrence[shingles.bounds[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first_occurrence)


def compute_minhash_signatures(shingle_sets: RaggedArray, length: int) -> np.ndarray:
    """Return a signature per set: an 8-bit hash of its minimum under each of `length` permutations."""
    non_empty = shingle_sets.lengths > 0
    starts = shingle_sets.bounds[:-1][non_empty]
    elements = shingle_sets.values.astype(np.uint32) | 1
    multipliers = (
        splitmix64(np.arange(1, length + 1, dtype=np.uint64) * HASH_MULTIPLIER).astype(
            np.uint32
        )
        | 1
    )
    minima = np.zeros((len(shingle_sets), length), np.uint64)
    minima[non_empty] = np.transpose(
        [np.minimum.reduceat(elements * m, starts) for m in multipliers]
    )
    return splitmix64(minima).astype(np.uint8)


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    index = similarity.index
    for docs in chunk_text_batches(batches):
        shingles = compute_shingle_sets(docs["text"], similarity.shingle_words)
        digests = [
            hashlib.blake2b(shingles[row], digest_size=16).digest()
            for row in range(len(shingles))
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": shingles.lengths,
                "fingerprint": digests,
                "signature": index.pack(
                    compute_minhash_signatures(shingles, index.length)
                ),
            }
        )


def _build_similarity_predicate(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> LinkPredicate:
    shingles = compute_shingle_sets(tile["text"], similarity.shingle_words)
    encoded = pa.array(shingles.values).dictionary_encode()
    shingle_ids = np.split(encoded.indices.to_numpy(), shingles.bounds[1:-1])
    sizes = shingles.lengths
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)

    def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        in_row = np.zeros(len(encoded.dictionary), bool)
        in_row[shingle_ids[row]] = True
        in_both = in_row[
            np.concatenate(
                [shingle_ids[candidate] for candidate in candidates.tolist()]
            )
        ]
        intersection = RaggedArray(
            in_both, lengths_to_offsets(sizes[candidates])
        ).sums()
        union = sizes[row] + sizes[candidates] - intersection
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )

    return is_similar
