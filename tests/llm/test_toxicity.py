"""Tests for toxicity scoring. The insults in this file are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.segments import ExtremeValueModel, find_maximal_segments
from tablewright.llm.toxicity import Toxicity
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def brute_force_maximal_segments(scores, start, end):
    """Find the highest-scoring positive segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *brute_force_maximal_segments(scores, start, a),
            (a, b, score),
            *brute_force_maximal_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    segments = find_maximal_segments(
        [(position, score) for position, score in enumerate(scores) if score > 0], -2
    )
    assert [
        (segment.start, segment.end, segment.score) for segment in segments
    ] == brute_force_maximal_segments(scores, 0, len(scores))


def test_p_values_are_calibrated_across_text_lengths():
    rng = np.random.default_rng(0)

    def sample_segment_scores(length):
        positions = np.flatnonzero(rng.random(length) < 0.002)
        return [
            segment.score
            for segment in find_maximal_segments(
                zip(positions, 1 + rng.exponential(2, len(positions))), -0.5
            )
        ]

    extreme_value_model = ExtremeValueModel.fit(
        np.array(sample_segment_scores(2_000_000)), 1, 2_000_000
    )
    for length in (300, 6000):
        max_scores = np.array(
            [max(sample_segment_scores(length), default=-99) for _ in range(2000)]
        )
        assert np.mean(
            extreme_value_model.surprise(max_scores, np.full(2000, length))
            >= -np.log(0.05)
        ) == pytest.approx(0.05, abs=0.02)


@pytest.fixture(scope="module")
def model(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(400):
        words = generate_text(doc_id, 120).split()
        for _ in range(3 * (doc_id % 8 == 0)):
            words.insert(
                rng.randrange(120),
                rng.choice(["blörgish", "blörgers", "blörged", "snarf"]),
            )
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(doc_id % 8 == 0)))
    rows += [
        (1000 + i, apply_random_edits(f"{rows[0][1]} bystander", i, 1))
        for i in range(60)
    ]
    labels += [(1000 + i, 1) for i in range(60)]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (9001, 0),
        (9002, 1),
        (9006, 0),
        (9007, 0),
        (77777, 1),
    ]
    return Toxicity().fit(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]),
        create_documents_df(spark, labels, LABELS_SCHEMA),
    )


def test_finds_toxic_passages_anywhere_in_long_text(spark, model):
    text = f"É𝒳 {generate_text('start', 30_000)} “Snarf, you BLÖRGING snarf!” {generate_text('middle', 30_000)} snarf blörged"
    (row,) = (
        model.score(create_documents_df(spark, [(1, "café"), (2, text)]).coalesce(1))
        .filter("doc_id = 2")
        .collect()
    )
    assert row.score > 0.9
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "Snarf, you BLÖRGING snarf",
        "snarf blörged",
    ]


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(spark, model):
    assert (
        model.score(create_documents_df(spark, [(1, "a bystander met a bystander")]))
        .first()
        .score
        < 0.1
    )


def test_edge_case_rows_score_low_and_are_not_dropped(spark, model):
    scores = model.score(create_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.1 and not row.passages for row in scores
    )
    docs_df = create_documents_df(
        spark, [(9007, "snarf off, blörgers"), *EDGE_CASE_ROWS]
    )
    filtered_df = model.drop_toxic(docs_df, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), EDGE_CASE_ROWS)
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_model_fit_without_labels_drops_no_rows(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    assert Toxicity().fit(
        docs_df, create_documents_df(spark, [], LABELS_SCHEMA)
    ).drop_toxic(docs_df, 0.3).count() == len(EDGE_CASE_ROWS)


def test_class_downsampling_does_not_inflate_scores(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(1000)]
    )
    labels_df = create_documents_df(
        spark, [(doc_id, int(doc_id < 100)) for doc_id in range(1000)], LABELS_SCHEMA
    )
    scored_df = Toxicity(max_rows_per_class=100).fit(docs_df, labels_df).score(docs_df)
    assert scored_df.first().score == pytest.approx(0.1, abs=0.01)


def test_held_out_f1_score_on_sample_tables(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    rows = scored_df.join(load_table(spark, medium_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) >= 0.8
