"""Small synthetic datasets and shared helpers for the LLM tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, data_dir
from tillhouse.plain_sql import render_plain_sql
from tillhouse.storage.frames import create_small_df

SYLLABLES = "ba ke li mo nu ra se ti vo zu an er il on us".split()
# Covers null, empty and whitespace-only text, unusual whitespace and casing, four-byte characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t a\x0b\x0cB \r\n",
    "É É é İ ß ΟΔΟΣ",
    "a b c\x1cd\x85e　 f\x00g",
    "😀 日本語 😀😀 it's 12345",
    "<|endoftext|> x<|startoftext|>",
]
TEMP_COLUMN_NAMES = "document line lines position size row key count start end bucket cell place copy _0 _salt".split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names collide with temporary columns and ``output_cols``, plus one with a dot in its name."""
    return df.withColumns(
        {name: lit("mine") for name in (*TEMP_COLUMN_NAMES, "a.b", *output_cols)}
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(
        row[name] == "mine" for row in rows for name in (*TEMP_COLUMN_NAMES, "a.b")
    )


def read_table_rows(scale_factor: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir(scale_factor)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def assert_query_matches_sql(spark: SparkSession, query, table: str) -> None:
    sf_dir = data_dir("sf0.01")
    connection = duckdb.connect()
    connection.sql(f"create view {table} as from '{sf_dir}/{table}.parquet'")
    result_df = query(spark, sf_dir)
    expected = connection.sql(render_plain_sql(query))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())
