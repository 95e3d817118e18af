"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the directory of input tables. All but the last
preserve the input columns, regardless of their names. Every stage processes texts without truncation, handles nulls
and duplicate rows as documented by its operator, and returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillhouse.llm.documents import unused_column_name
from tillhouse.llm.line_dedup import drop_shared_lines
from tillhouse.llm.pii import fit_pii_tagger, label_by_rules, redact_pii
from tillhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packed_layout,
    read_table,
    read_training_labels,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity
from tillhouse.storage.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    score_col = unused_column_name(docs, "score")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)), score_col
    )
    return scored_df.filter(col(score_col) < TOXICITY_THRESHOLD).drop(score_col)


def without_shared_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each shared line only in the first document containing it. Rows are kept even if their text becomes empty."""
    return _apply_text_rewrite(
        docs, drop_shared_lines, ["n_lines", "dropped_lines"], size("dropped_lines") > 0
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    tagger = fit_pii_tagger(label_by_rules(docs))
    return _apply_text_rewrite(
        docs, lambda df: redact_pii(df, tagger), ["n_redacted"], col("n_redacted") > 0
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences. Null text is treated as empty."""
    return build_packed_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_shared_lines),
    ("simhash_dedup", without_near_duplicates),
    ("pii", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_text_rewrite(
    docs: DataFrame,
    rewrite: Callable[[DataFrame], DataFrame],
    added_cols: list[str],
    is_changed: Column,
) -> DataFrame:
    """Apply an operator that rewrites ``text``, and recompute ``n_chars`` for rows where ``is_changed`` is true.

    The operator's ``added_cols`` are dropped, while columns of ``docs`` with the same names are preserved.
    """
    temp_names = {
        name: unused_column_name(docs, name.lower())
        for name in docs.columns
        if name.lower() in added_cols
    }
    result_df = rewrite(docs.withColumnsRenamed(temp_names))
    if "n_chars" in docs.columns:
        result_df = result_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return result_df.drop(*added_cols).toDF(*docs.columns)
