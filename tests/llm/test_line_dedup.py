from __future__ import annotations

from random import Random

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_query_matches_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings
from tillhouse.llm.line_dedup import drop_shared_lines
from tillhouse.llm.queries import line_dedup


def brute_force_line_dedup(rows, min_length, min_documents):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)

    def should_drop(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) >= min_length
            and len(doc_ids) >= min_documents
            and doc_id != min(doc_ids - {None}, default=None)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        deduped_text = text and "\n".join(
            line for line in lines if not should_drop(line, doc_id)
        )
        yield doc_id, deduped_text, len(lines), [
            index for index, line in enumerate(lines) if should_drop(line, doc_id)
        ]


def test_keeps_short_lines_and_all_occurrences_in_first_document(spark):
    rows = [
        (2, "Terms of use\nnine char\nTerms of use"),
        (5, "\tTERMS OF USE \r\nnine char\nown words\nÉcrit par moi"),
        (7, "écrit par moi"),
    ]
    actual = {
        row.doc_id: row for row in drop_shared_lines(documents(spark, rows)).collect()
    }
    assert [actual[2].text, actual[7].text] == [rows[0][1], rows[2][1]]
    assert (actual[5].text, actual[5].n_lines, actual[5].dropped_lines) == (
        "nine char\nown words\nÉcrit par moi",
        4,
        [0],
    )


@pytest.mark.parametrize(("min_documents", "broadcast_bytes"), [(2, "-1"), (3, "10m")])
def test_edge_case_rows_match_brute_force(spark, min_documents, broadcast_bytes):
    rng = Random(1)
    line_pool = [random_text(rng, rng.randint(1, 4)) for _ in range(60)] + [
        "😀" * 9,
        "😀" * 10,
    ]
    rows = [(n, "\n".join(rng.choices(line_pool, k=4))) for n in range(40)] + list(
        enumerate(EDGE_CASE_TEXTS * 2, 50)
    )
    rows += [rows[3], (3, rows[9][1]), (None, rows[1][1]), (None, "a line of its own")]
    rows.append((99, "\n".join(rng.choices(line_pool, k=30_000))))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        input_df = with_conflicting_columns(
            documents(spark, rows), "n_lines", "dropped_lines"
        )
        actual = drop_shared_lines(input_df, min_documents=min_documents).collect()
    assert_conflicting_columns_preserved(actual)
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.dropped_lines) for row in actual],
        brute_force_line_dedup(rows, 10, min_documents),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, line_dedup, "documents")
