"""Test corpus builders and shared assertions. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi nu ta ri so pe".split(),
    "bb": "sch ein ung ber keit ach tz öl".split(),
    "cc": "ка ло ми ну ще ры зо пе".split(),
}


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame coalesced to two partitions. Omitted trailing columns are null."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema))
    ).coalesce(2)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs escaping, all set to "extra"."""
    return df.select("*", *(lit("extra").alias(name) for name in (*names, "a.b`c")))


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], rng: random.Random) -> str:
    words = text.split()
    for position in positions:
        words[position] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, table_name: str, query: str) -> list[tuple]:
    """Run a query in DuckDB with one corpus table registered as a view."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
    )
    return connection.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))
