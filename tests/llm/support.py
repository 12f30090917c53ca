"""Synthetic data and helpers for the corpus operator tests."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staffmart.definitions import get_definition
from staffmart.runtime import create_local_df
from tests.support import assert_same_rows

EDGE_TEXTS = [None, "", " \t\n", "x", "naïve ß 日本語 🙂\x00", "no\u00a0break"]


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words that are very unlikely to collide across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=7)) for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_df(spark, rows, schema).repartition(2)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str, source_table: str
) -> None:
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.register(
            source_table, pq.read_table(f"{data_dir}/{source_table}.parquet")
        )
        expected = pa.table(connection.sql(get_definition(f"llm.{query_name}")))
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
