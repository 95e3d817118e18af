"""Line-level deduplication across documents, to remove boilerplate such as menus, footers and licence notices."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    expr,
    get,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from tillhouse.functions.sql import named_columns
from tillhouse.llm.documents import (
    join_document_results,
    document_key,
    unused_column_name,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.storage.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_shared_lines(
    documents: DataFrame, min_length: int = 10, min_documents: int = 2
) -> DataFrame:
    """Deduplicate lines across documents, keeping them only in the first document that contains them.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, then compared by a 128-bit hash. A line
    whose normalized form has at least ``min_length`` code points and appears under at least ``min_documents`` ids is
    kept only under the smallest of those ids.

    ``text`` is replaced with the remaining lines. ``n_lines`` is the original line count, and ``dropped_lines`` lists
    the 0-based positions of the removed lines. Null or empty text counts as one empty line and is left unchanged. Rows
    with the same id count as one document, as do all rows with a null id, which sort last. Text is never truncated,
    empty input gives empty output, and existing columns with the output names are replaced.
    """
    lines = materialize(_explode_hashed_lines(documents, min_length))
    shared_lines = materialize(
        lines.select("line_hash", "document.doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(*named_columns(holders="count(*)", first_holder="min(doc_id)"))
        .filter(col("holders") >= min_documents)
        .drop("holders")
    )
    duplicates = skew_aware_join(
        lines,
        shared_lines,
        "line_hash",
        ["document"],
        condition="not (document.doc_id <=> first_holder)",
    )
    dropped_lines = duplicates.groupBy("document").agg(
        *named_columns(dropped_lines="sort_array(collect_set(position))")
    )
    return _reassemble_text(
        join_document_results(documents, materialize(dropped_lines))
    )


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _explode_hashed_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return the document key, position and hash of each normalized line of at least ``min_length`` code points.

    The key is computed before the explode. In the same select, the full text would be hashed once per line.
    """
    keyed_documents = documents.select(document_key().alias("document"), "text")
    lines = keyed_documents.select(
        "document", posexplode(_lines()).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    normalized = translate(stripped, ascii_uppercase, ascii_lowercase)
    return lines.filter(length(stripped) >= min_length).select(
        "document", "position", unhex(md5(normalized)).alias("line_hash")
    )


def _reassemble_text(df: DataFrame) -> DataFrame:
    lines_col = unused_column_name(df, "lines")
    split_df = df.withColumns(
        {lines_col: _lines(), "dropped_lines": expr("coalesce(dropped_lines, array())")}
    )
    positions = array_except(sequence(lit(0), size(lines_col) - 1), "dropped_lines")
    remaining_text = array_join(
        transform(positions, lambda position: get(lines_col, position)), "\n"
    )
    text = when(size("dropped_lines") > 0, remaining_text).otherwise(col("text"))
    return split_df.withColumns(
        {"text": text, "n_lines": size(lines_col).cast("long")}
    ).drop(lines_col)
