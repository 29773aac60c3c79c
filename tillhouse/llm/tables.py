"""Read the Parquet tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.filesystem import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables from `<data_dir>/<name>.parquet`:

    - `documents`: doc_id, text, lang, source, n_chars
    - `benchmark`: item_id, text
    - `pages`: page_id, url, html
    - `embeddings`: vec_id, embedding
    """
    return spark.read.parquet(
        escape_glob(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    )
