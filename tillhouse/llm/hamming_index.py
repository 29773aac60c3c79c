"""Hamming-distance similarity join on byte signatures using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, posexplode, xxhash64

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.frames import checkpoint_to_disk
from tillhouse.llm.linking import (
    MAX_BLOCK_LOAD,
    LinkPredicate,
    coalesce_stars,
    link_within_groups,
)
from tillhouse.plans.joins import lookup


@dataclass(frozen=True)
class HammingIndex:
    """Index for signatures of `chunks * chunk_length` bytes, compared by bytewise Hamming distance.

    By the pigeonhole principle, two signatures within `max_distance` have a chunk with at most
    `chunk_errors` differences. Each chunk is hashed into one bucket for every way of masking out
    that many bytes, so such a pair is guaranteed to share a bucket.
    """

    chunks: int = 24
    chunk_length: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.chunk_errors < self.chunk_length <= 8:
            raise ValueError(
                "Need chunks >= 1 and 0 <= chunk_errors < chunk_length <= 8"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def pack(self, signatures: np.ndarray) -> pa.ListArray:
        """Pack rows of `length` bytes into a `signature` column with one bigint per chunk."""
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_length] = signatures.reshape(
            -1, self.chunks, self.chunk_length
        )
        offsets = np.arange(len(signatures) + 1) * self.chunks
        return RaggedArray(padded.ravel().view("<i8"), offsets).to_arrow()

    def within_distance(self, batch: pa.RecordBatch) -> LinkPredicate:
        """Build a predicate that checks whether signatures in `batch` are within `max_distance`."""
        signatures = (
            batch["signature"]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(len(batch), -1)
        )
        max_distance = self.max_distance
        return (
            lambda row, candidates: (signatures[candidates] != signatures[row]).sum(
                axis=1
            )
            <= max_distance
        )


def find_candidate_groups(
    signatures_df: DataFrame, index: HammingIndex, block_rows: int
) -> DataFrame:
    """Return (group, id) rows such that any two ids within `max_distance` share a group.

    Ids with no near neighbor are omitted, and an id may belong to several groups.
    """
    bucketed_df = _assign_buckets(signatures_df, index)
    shared_buckets_df = (
        bucketed_df.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    members_df = checkpoint_to_disk(
        lookup(bucketed_df, shared_buckets_df, "bucket", "left_semi")
    ).select(
        col("bucket").alias("group"),
        "id",
        lit(MAX_BLOCK_LOAD // block_rows).alias("load"),
    )
    payload_df = signatures_df.select("id", "signature")
    stars_df = link_within_groups(
        members_df, payload_df, index.within_distance, adopt_strays=True
    )
    return coalesce_stars(stars_df)


def _assign_buckets(signatures_df: DataFrame, index: HammingIndex) -> DataFrame:
    """Return an (id, bucket) row for every bucket that a signature hashes to."""
    masks = [
        int.from_bytes(
            bytes(255 * (n not in masked_positions) for n in range(8)),
            "little",
            signed=True,
        )
        for masked_positions in combinations(
            range(index.chunk_length), index.chunk_errors
        )
    ]
    masked_chunk = col("chunk").bitwiseAND(col("mask"))
    return (
        signatures_df.select("id", posexplode("signature").alias("place", "chunk"))
        .withColumn("mask", explode(lit(masks).cast("array<bigint>")))
        .select("id", xxhash64("place", "mask", masked_chunk).alias("bucket"))
    )
