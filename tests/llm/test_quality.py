import random
import re
from collections import Counter

import pytest

from tablewright.cli import main
from tablewright.llm import queries
from tablewright.llm.__main__ import REPORTS
from tablewright.llm.quality import Threshold, assess_quality, drop_low_quality
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_quality_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_sentences(template="{}", count=10):
    return "\n".join(
        template.format(
            f"The {generate_text(n, 6)} afterwards with {generate_text(-n - 1, 3)}"
        )
        for n in range(count)
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é𝒳", "#", "<|", " ", " ", " ", "\n", "\r\n", "\t", " "]
    rows = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(250)),
        (-1, "a a a a"),
        (-2, "a a a"),
        *EDGE_CASE_ROWS,
    ]
    counts_df = assess_quality(create_documents_df(spark, rows)).select(COUNT_COLUMNS)
    assert_same_rows(
        counts_df.collect(), [brute_force_quality_counts(*row) for row in rows]
    )


def test_each_rule_rejects_only_its_target_text(spark):
    text_by_signal = {
        "word_count": generate_sentences(count=4),
        "mean_word_length": generate_sentences() + " " + "z" * 2000,
        "symbols_per_word": generate_sentences("{}##"),
        "alphabetic_word_share": generate_sentences()
        + "".join(f" {number}" for number in range(100, 140)),
        "stop_word_share": generate_text("nouns", 80).replace(" ", "x "),
        "repeated_word_share": generate_sentences()
        + " "
        + generate_sentences().replace("\n", " "),
        "duplicate_line_share": generate_sentences("{}\nmenu"),
        "bullet_line_share": generate_sentences(" • {}"),
        "ellipsis_line_share": generate_sentences("{}..."),
    }
    docs = create_documents_df(
        spark, [*enumerate(text_by_signal.values()), (99, generate_sentences())]
    )
    results = assess_quality(docs).orderBy("doc_id").collect()
    assert [row.failed for row in results] == [
        *([signal] for signal in text_by_signal),
        [],
    ]
    assert drop_low_quality(docs).collect() == docs.filter("doc_id = 99").collect()


def test_thresholds_are_inclusive_and_configurable(spark):
    docs = create_documents_df(spark, [(count, "w " * count) for count in range(5)])
    passed_df = assess_quality(docs, [Threshold("word_count", 1, 3)]).filter("kept")
    assert sorted(row.doc_id for row in passed_df.collect()) == [1, 2, 3]
    assert drop_low_quality(docs, []).count() == 5
    assert assess_quality(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="signal"):
        Threshold("beauty")


def test_runs_in_single_pass_without_shuffle_or_python_udfs(spark, small_dir, capsys):
    assess_quality(load_table(spark, small_dir, "documents")).filter("kept").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "struct<doc_id:bigint,text:string>" in plan and plan.count("sort_array") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_report_matches_brute_force_on_sample_data(spark, medium_dir):
    expected = [
        brute_force_quality_counts(row.doc_id, row.text)
        for row in load_table(spark, medium_dir, "documents").collect()
    ]
    report_df = queries.quality_verdicts(spark, medium_dir)
    rows = report_df.select(*COUNT_COLUMNS, "base_failed").collect()
    assert_same_rows(
        rows, [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in expected]
    )
    high_quality_df = report_df.join(
        load_table(spark, medium_dir, "labels"), "doc_id"
    ).filter("quality = 1 AND NOT base_failed")
    assert high_quality_df.filter("kept").count() > 0.95 * high_quality_df.count()


def test_report_runs_from_cli(spark, small_dir, tmp_path):
    main(
        [
            "quality-verdicts",
            "--data-dir",
            small_dir,
            "--result",
            str(tmp_path / "report"),
        ],
        REPORTS,
    )
    assert (
        spark.read.parquet(str(tmp_path / "report")).count()
        == load_table(spark, small_dir, "documents").count()
    )
