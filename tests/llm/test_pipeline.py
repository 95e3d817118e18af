from __future__ import annotations

from random import Random

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.scratch import materialize


def write_labels(spark, output_dir, rows):
    create_small_df(spark, rows, "doc_id bigint, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )


def test_each_stage_handles_target_cases_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_texts = {n: random_text(rng, 80) for n in range(100)} | {
        100: random_text(rng, 20_000)
    }
    # The toxic term and the email address are synthetic.
    toxic_texts = {
        n: f"{random_text(rng, 40)} grubwhack {random_text(rng, 40)}"
        for n in range(200, 240)
    }
    unique_texts = [random_text(rng, 60) for _ in range(3)]
    footer = "All rights are reserved"
    cases = [
        (300, f"{unique_texts[0]}\n{footer}"),
        (301, f"{unique_texts[1]}\n{footer}"),
        (302, clean_texts[100] + " more"),
    ]
    cases += [
        (303, f"{unique_texts[2]} mo@ra.example"),
        (304, None),
        (305, ""),
        (7, clean_texts[7]),
        (None, clean_texts[8]),
    ]
    write_labels(
        spark,
        tmp_path,
        [(n, int(n in toxic_texts)) for n in [*range(80), *range(200, 230)]],
    )
    docs = documents(
        spark, [*clean_texts.items(), *toxic_texts.items(), *cases]
    ).withColumn("n_chars", length("text"))
    docs = input_df = with_conflicting_columns(
        docs, "score", "n_lines", "dropped_lines", "n_redacted"
    )

    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows = docs.collect()
        texts_by_stage[name] = {row.doc_id: row.text for row in rows}
        assert (
            docs.dtypes == input_df.dtypes
            and clean_texts.items() <= texts_by_stage[name].items()
        )
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
        assert_conflicting_columns_preserved(rows)

    assert set(texts_by_stage["toxicity"]) == set(clean_texts) | set(dict(cases))
    assert [texts_by_stage["line_dedup"][n] for n in (300, 301, None)] == [
        cases[0][1],
        unique_texts[1],
        "",
    ]
    assert set(texts_by_stage["simhash_dedup"]) == set(clean_texts) | {
        300,
        301,
        303,
        304,
    } and len(rows) == len(texts_by_stage["pii"])
    assert texts_by_stage["pii"] == texts_by_stage["simhash_dedup"] | {
        303: f"{unique_texts[2]} [EMAIL]"
    }
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == sorted(
        texts_by_stage["pii"]
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_labels(spark, tmp_path, [])
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
