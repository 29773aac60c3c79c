"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import pack_passthrough_columns, checkpoint_to_disk
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillhouse.llm.personal_data import mask_personal_data
from tillhouse.llm.tables import read_corpus_table
from tillhouse.plans.scratch import create_scratch_folder, scratch_scope

MIN_LANGUAGE_SCORE = 0.9
MAX_BITS_PER_BYTE = 5.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the `lang` column of `docs`.

    Drops texts that are null, contain no letters, are ambiguous between languages or match none
    well. If no document is labelled, all rows are dropped. A document with a null `lang` is scored
    like any other and assigned its predicted language. Duplicate rows are kept or dropped together.
    """
    predictions_df = identify_languages(
        docs.select(pack_passthrough_columns(docs), "text"), train_language_model(docs)
    )
    confident_df = predictions_df.where(
        (col("score") >= MIN_LANGUAGE_SCORE)
        & (col("bits_per_byte") <= MAX_BITS_PER_BYTE)
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return confident_df.select(labelled_row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are reduced to one. Rows with a null id or no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as `[EMAIL]` and recompute `n_chars`.

    No rows are dropped. A null text remains null and gets a null length.
    """
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    Returns one row per sampled occurrence of a document, with the columns added by `mix_sources`.
    A null source is treated as a separate source, and texts with no words are dropped.
    """
    return mix_sources(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("personal_data", hide_personal_data),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. An empty table yields an empty mixture.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read back. The
    stage's intermediate tables are deleted as soon as the checkpoint completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        checkpoint_dir = create_scratch_folder(spark)
        with scratch_scope():
            docs = checkpoint_to_disk(stage(spark, docs, sf_dir), checkpoint_dir)
    return docs
