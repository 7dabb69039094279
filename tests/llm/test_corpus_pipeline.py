"""Test that each stage's changes propagate to the packed output. All text, toxic terms and credentials are synthetic."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(700, 70)


def write_corpus(spark, data_dir, rows, labels) -> str:
    docs_df = spark.createDataFrame(
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )
    with_conflicting_columns(docs_df, "secrets").drop("row").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_removes_duplicates_toxic_text_and_secrets_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(60)]
    toxic_rows = [
        (doc_id, generate_text(doc_id, 100) + " blarg snerk" * 3)
        for doc_id in range(100, 130)
    ]
    dirty_rows = [
        (200, clean_rows[0][1]),
        (201, f"{clean_rows[1][1]} more"),
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 200)} {PASSAGE} {generate_text(doc_id + 50, 200)}",
            )
            for doc_id in (202, 203)
        ),
        (204, f"{generate_text(204, 50)} password=madeup123 end"),
    ]
    labels = (
        [(doc_id, 1, 0) for doc_id, _ in clean_rows[:40]]
        + [(doc_id, doc_id % 2, 1) for doc_id, _ in toxic_rows[:20]]
        + [(5, None, None)]
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *dirty_rows, *EDGE_CASE_ROWS],
        labels,
    )
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.schema == spark.createDataFrame([], SCHEMA).schema
        for stage_df in stage_dfs
    )
    final_rows = stage_dfs[-1].collect()
    text_by_id = {row.doc_id: row.text for row in final_rows}
    assert text_by_id.keys() == {
        *range(60),
        202,
        203,
        204,
        9001,
        9004,
        9005,
        9006,
        9007,
        9010,
        None,
    }
    assert (
        len(final_rows) == len(text_by_id) + 1
    ), "only the id with two different texts is there twice"
    assert dict(clean_rows).items() <= text_by_id.items()
    assert PASSAGE in text_by_id[202] and PASSAGE[150:250] not in text_by_id[203]
    assert text_by_id[204] == f"{generate_text(204, 50)} [REDACTED] end"
    assert all(row.n_chars == (row.text and len(row.text)) for row in final_rows)
    assert packed_df.filter("start = 0").count() == len(final_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
