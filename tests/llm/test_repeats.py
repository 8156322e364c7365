import random
from collections import Counter

import pytest

from tablewright.llm import queries
from tablewright.llm.repeats import RepeatedPassages
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def brute_force_remove_repeats(rows, window_size):
    words_per_doc = [split_words(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            w for i, w in enumerate(words) if i not in removed_positions
        ), sorted(removed_positions)


def outcome(result_df):
    for row in result_df.collect():
        removed_positions = [
            position for span in row.removed for position in range(span.start, span.end)
        ]
        yield row.doc_id, row.n_words, row.n_removed, " ".join(
            split_words(row.text)
        ), removed_positions


def test_injected_repeats_and_edge_cases_match_brute_force(spark, many_partitions):
    passage = generate_text("passage", 50)
    base_text = generate_text("base", 300)
    texts = [
        f"{generate_text(seed, seed)}\n{passage} {generate_text(-seed - 100, 40 - seed)}"
        for seed in range(41)
    ]
    texts += [apply_random_edits(base_text, seed, 4) for seed in range(12)]
    texts += [
        f"a {generate_text('just enough', 35)} b",
        f"c {generate_text('just enough', 35)} d",
        generate_text("just enough", 35).upper(),
    ]
    texts += [
        f"a {generate_text('too short', 34)} b",
        generate_text("too short", 34),
        generate_text("too short", 34),
    ]
    texts += [
        f"{generate_text('echo', 40)} and {generate_text('echo', 40)}",
        "la " * 36,
        "lo " * 35,
        "tick tock " * 19,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert_same_rows(
        outcome(RepeatedPassages(35).remove(create_documents_df(spark, rows))),
        brute_force_remove_repeats(rows, 35),
    )


@pytest.mark.parametrize("window, minimizer_words", [(1, 8), (11, 3)])
def test_highly_branching_graph_matches_brute_force(spark, window, minimizer_words):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(50))))
        for doc_id in range(60)
    ]
    result_df = RepeatedPassages(window, minimizer_words).remove(
        create_documents_df(spark, rows)
    )
    assert_same_rows(outcome(result_df), brute_force_remove_repeats(rows, window))


def test_edge_hash_collisions_cause_no_false_positives(spark):
    class CollidingRepeatedPassages(RepeatedPassages):
        def _steps(self, chunk):
            steps = super()._steps(chunk)
            return steps | {"edge": steps["edge"] % 500}

    rows = [
        (seed, apply_random_edits(generate_text("base", 200), seed, 12))
        for seed in range(8)
    ]
    assert_same_rows(
        outcome(CollidingRepeatedPassages(20).remove(create_documents_df(spark, rows))),
        brute_force_remove_repeats(rows, 20),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " Grüße,\n\nx y  z\tdann  weiter\n"),
        (2, "zu Ende: x y z "),
        (3, "ganz\n anders "),
    ]
    result_df = (
        RepeatedPassages(3).remove(create_documents_df(spark, rows)).orderBy("doc_id")
    )
    assert [row.text for row in result_df.collect()] == [
        " Grüße,\n\ndann  weiter\n",
        "zu Ende: ",
        "ganz\n anders ",
    ]


def test_empty_table(spark):
    assert RepeatedPassages().remove(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_dir),
        queries.REPEATED_PASSAGES_SQL,
        medium_dir,
    )
