"""Tests that results are unchanged when tasks fail midway and are retried. All failures are simulated."""

import pytest
from pyspark import TaskContext

from tablewright.llm.near_duplicates import NearDuplicates
from tablewright.llm.packing import LengthBuckets
from tablewright.llm.queries import word_vocabulary
from tablewright.llm.repeats import RepeatedPassages
from tablewright.llm.token_files import TokenFileWriter, read_token_files
from tablewright.llm.warc_reader import read_warc
from tablewright.llm.warc_writer import WarcWriter
from tablewright.runtime import store
from tests.compare import assert_same_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, apply_random_edits, generate_text


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (
            doc_id,
            apply_random_edits(generate_text(doc_id % 12, 300), doc_id, doc_id % 3),
        )
        for doc_id in range(48)
    ]
    return store(spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2))


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt halfway through its first batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("lost")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(NearDuplicates().classify, id="near duplicates"),
        pytest.param(
            lambda docs: RepeatedPassages().remove(docs).drop("removed"), id="repeats"
        ),
        pytest.param(
            lambda docs: LengthBuckets().plan(
                docs.selectExpr("*", "length(text) n_tokens")
            ),
            id="packing",
        ),
    ],
)
def test_task_retries_do_not_change_results(docs, job):
    assert_same_rows(job(inject_task_failures(docs)).collect(), job(docs).collect())


def test_warc_files_from_failed_attempts_are_ignored(spark, docs, tmp_path):
    class FlakyWarcWriter(WarcWriter):
        def _write_file(self, records, uri, file_index, date):
            if file_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            return super()._write_file(records, uri, file_index, date)

    pages = docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
    output_dir = tmp_path / "archives"
    manifest_df = FlakyWarcWriter(segment_bytes=500, file_bytes=3000).write(
        pages, str(output_dir)
    )
    assert len(list(output_dir.glob("*.warc.gz"))) > manifest_df.count()
    assert_same_rows(
        read_warc(spark, str(output_dir))
        .selectExpr("page_id", "string(payload)")
        .collect(),
        docs.collect(),
    )


def test_token_shards_from_failed_attempts_are_ignored(spark, docs, tmp_path):
    class FlakyTokenFileWriter(TokenFileWriter):
        def _write_shard(self, frames, uri, shard_index, width):
            if shard_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            return super()._write_shard(frames, uri, shard_index, width)

    retried_dir = tmp_path / "retried"
    baseline_dir = tmp_path / "plain"
    manifest_df = FlakyTokenFileWriter(word_vocabulary(), 2, shard_bytes=3000).write(
        docs, str(retried_dir)
    )
    TokenFileWriter(word_vocabulary(), 2).write(docs, str(baseline_dir))
    assert len(list(retried_dir.glob("*.tokens.zst"))) > manifest_df.count()
    assert_same_rows(
        *(
            read_token_files(spark, str(path), packed=True).collect()
            for path in (retried_dir, baseline_dir)
        )
    )
