"""Shared helpers for document operators.

Documents are rows with an integer ``doc_id`` and a ``text``. Both are nullable, and duplicate rows are allowed. An
operator returns its input rows with its output columns added, replacing any existing columns of the same name.

Results are computed on narrow rows that carry a document key instead of the text, then joined back with
``join_document_results``, so the text is shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tillhouse.operators.joins import fits_broadcast


def document_key() -> Column:
    """Build a join key that distinguishes documents even when ids are duplicated or null.

    Rows with the same id and text share a key. The key is cast to the exact type it has when read back from Parquet;
    otherwise a join would add its own cast and trigger another shuffle.
    """
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, otherwise a shuffle hash join, to avoid sorting the texts."""
    return broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``documents`` to ``results``, which must have at most one row per ``document`` key."""
    result_columns = [column for column in results.columns if column != "document"]
    join_key = unused_column_name(documents, "document")
    results = hint_hash_join(results.withColumnRenamed("document", join_key))
    return (
        documents.drop(*result_columns)
        .join(results, document_key() == col(join_key), "left")
        .drop(join_key)
    )
