"""Test the pipeline end to end on a synthetic corpus that contains rows for each stage to remove."""

import random

import corpus_pipeline
from payrisk.runtime import create_local_df, store_rows
from tests.llm.support import make_documents, make_random_text, with_conflicting_columns


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [
        f"{make_random_text(rng, 40)}\n{make_random_text(rng, 40)}"
        + "\nAll rights reserved" * (n < 20)
        for n in range(60)
    ]
    low_quality_texts = [
        make_random_text(rng, 40).upper().replace(" ", "!! ") for _ in range(30)
    ]
    rewrapped_text = "".join(
        word + " \n"[n % 9 == 0] for n, word in enumerate(clean_texts[31].split())
    )
    texts = [
        *clean_texts,
        *low_quality_texts,
        None,
        make_random_text(rng, 8),
        clean_texts[30],
        rewrapped_text,
    ]
    labels_df = create_local_df(
        spark, [(n, int(n < 60)) for n in range(5, 85)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    input_df = with_conflicting_columns(
        make_documents(spark, texts).selectExpr("*", "bigint(length(text)) AS n_chars"),
        "score",
        "kept",
    )

    docs_df = input_df
    remaining_ids = set(range(len(texts)))
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store_rows(stage(spark, docs_df, str(tmp_path)))
        rows = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes
        assert all(
            (row.score, row.kept, row.n_chars or 0)
            == ("mine", "mine", len(row.text or ""))
            for row in rows
        )
        removed_by_stage.append(remaining_ids - {row.doc_id for row in rows})
        remaining_ids -= removed_by_stage[-1]

    assert removed_by_stage[0] - {90} == set(range(60, 90))
    assert removed_by_stage[1] | {90} == {90, 91}
    assert removed_by_stage[2:] == [{92}, {93}]
    assert [row.doc_id for row in rows if "rights" in row.text] == [0]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert sorted(row.doc_id for row in packed_df.collect()) == list(range(60))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
