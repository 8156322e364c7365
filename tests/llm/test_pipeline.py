import pytest

import corpus_pipeline
from tablewright.runtime import store
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_affects_only_its_target_rows(spark, medium_dir):
    original_text = generate_text("original", 200)
    benchmark_text = load_table(spark, medium_dir, "benchmark").first().text
    # The insults and the password are synthetic test data.
    target_row_by_stage = {
        "toxicity": (
            5001,
            f"{generate_text(1, 40)} idiot {generate_text(2, 20)} stupid moron {generate_text(3, 40)}",
        ),
        "near_duplicates": (5003, apply_random_edits(original_text, 0, 2)),
        "decontamination": (
            5004,
            f"{generate_text(4, 40)} {benchmark_text} {generate_text(5, 40)}",
        ),
        "secrets": (5005, "the password=correct-horse-battery here"),
    }
    expected = [*target_row_by_stage.values(), (5002, original_text), *EDGE_CASE_ROWS]
    rows = [
        (doc_id, text, None, "planted", text and len(text) or None)
        for doc_id, text in expected
    ]
    docs = create_documents_df(
        spark,
        [*load_table(spark, medium_dir, "documents").collect(), *rows],
        DOCUMENTS_SCHEMA,
    )

    *filter_stages, (_, plan_batches) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes = docs.dtypes
        docs = store(stage(spark, docs, medium_dir))
        expected.remove(target_row_by_stage[name])
        if name == "near_duplicates":
            expected = list(set(expected))
        if name == "secrets":
            expected.append((5005, "the [SECRET] here"))
        assert docs.dtypes == input_dtypes
        assert_same_rows(
            docs.filter("source = 'planted'").select("doc_id", "text").collect(),
            expected,
        )
    assert docs.filter("n_chars != length(text)").isEmpty()
    plan_df = plan_batches(spark, docs, medium_dir)
    assert_same_rows(
        plan_df.filter("token_start = 0").select("doc_id").collect(),
        docs.select("doc_id").collect(),
    )


@pytest.mark.parametrize("rows", [0, 200])
def test_pipeline_runs_end_to_end(spark, small_dir, tmp_path, rows):
    for table in ("documents", "labels", "benchmark"):
        load_table(spark, small_dir, table).limit(rows).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    num_output_docs = (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count()
    )
    assert 0.6 * rows <= num_output_docs <= 0.95 * rows
