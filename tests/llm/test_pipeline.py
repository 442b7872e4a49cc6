import pytest

import corpus_pipeline
from tests.helpers import sort_rows, rows
from tests.llm.made_up import (
    DOCS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    replace_words,
    add_conflicting_columns,
    write_corpus,
)

BENCHMARK_ITEM = generate_text("benchmark item", 30)
DOCUMENTS = [
    (1, generate_text("copied", 100)),
    (2, generate_text("copied", 100).replace("k", "K")),
    (3, generate_text("edited", 200)),
    (4, replace_words(generate_text("edited", 200), [50, 150])),
    (5, f"{generate_text('leaky', 100)} {replace_words(BENCHMARK_ITEM, [5, 15, 25])}"),
    (6, generate_text("clean", 100)),
    *make_edge_case_rows(),
]
# Document IDs that each stage should drop, with one entry per dropped row.
DROPPED_IDS_BY_STAGE = {
    "language_id": [9001, 9002, 9003, None, 2**63 - 1],
    "exact_dedup": [1, 9004],
    "jaccard_join": [4],
    "decontamination": [5],
}


def test_stages_drop_expected_rows_after_executor_loss_and_restart(
    spark, tmp_path, monkeypatch, lose_executors
):
    labelled = [(*row, "xx" if i % 2 else None) for i, row in enumerate(DOCUMENTS)]
    input_dir = write_corpus(
        tmp_path, documents=labelled, benchmark=[(1, BENCHMARK_ITEM), (2, None)]
    )
    output_dir = tmp_path / "output"
    *filter_stages, final_stage = corpus_pipeline.STAGES
    lose_executors()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filter_stages, ("packing", lambda *_: 1 / 0)]
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, pytest.fail) for name, _ in filter_stages), final_stage],
    )
    packed_df = corpus_pipeline.run(spark, input_dir, str(output_dir))

    remaining_ids = [doc_id for doc_id, _ in DOCUMENTS]
    for name, dropped_ids in DROPPED_IDS_BY_STAGE.items():
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(output_dir / name))
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert rows(stage_df.select("doc_id")) == sort_rows(zip(remaining_ids))
    assert rows(packed_df.filter("piece = 0").select("doc_id")) == sort_rows(
        zip(remaining_ids)
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_empty_input_with_extra_columns_returns_no_rows(spark, tmp_path, name, stage):
    docs = add_conflicting_columns(
        spark.createDataFrame([], f"{DOCS_SCHEMA}, lang string").coalesce(1)
    )
    result = stage(spark, docs, write_corpus(tmp_path))
    assert result.collect() == [] and (
        name == "packing" or result.columns == docs.columns
    )
