"""Tests for benchmark decontamination. All questions in this file are synthetic."""

import re

from tablewright.llm import queries
from tablewright.llm.decontamination import Decontamination
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the market and meets {1} there. Then {2} lends {3} a basket with {5} pears in it. "
    "How far has the basket travelled when both get home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "Bob", "3", "12", "miles"
)
SHARED_PREFIX = "please read the passage with care and then choose the best of the listed answers about"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "name the largest moon of neptune"),
    (3, "too short"),
    (4, f"{SHARED_PREFIX} rivers and their deltas in the spring"),
    (5, f"{SHARED_PREFIX} glaciers"),
    (6, "Compute 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"),
    (None, generate_text("anonymous item", 20)),
    (7, None),
    (8, ""),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_documents_df(spark, items, "item_id bigint, text string")


def inspect(spark, texts, items=BENCHMARK_ITEMS):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {text} {generate_text(-doc_id - 99, 30)}",
        )
        for doc_id, text in enumerate(texts)
    ]
    return (
        Decontamination()
        .inspect(create_documents_df(spark, rows), create_benchmark_df(spark, items))
        .orderBy("doc_id")
        .collect()
    )


def test_detects_reformatted_edited_and_reparameterised_copies(spark):
    texts = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        ORIGINAL_QUESTION.lower().replace(".", ""),
        ORIGINAL_QUESTION.replace("lends", "kindly hands"),
        QUESTION_TEMPLATE.format(
            "Chiara", "Dmitri", "Chiara", "Dmitri", "4.5", "seven", "km"
        ),
    ]
    results = inspect(spark, texts)
    assert [(row.contaminated, row["items"]) for row in results] == [(True, [1])] * 5
    assert [row.reparameterised for row in results] == [False] * 4 + [True]
    assert (
        results[0].matched_tokens
        == results[4].matched_tokens
        == len(ORIGINAL_QUESTION.split())
    )


def test_inconsistent_slots_and_small_overlaps_are_not_contamination(spark):
    texts = [
        QUESTION_TEMPLATE.format(
            "Chiara", "Dmitri", "Elif", "Farid", "4", "7", "km"
        ).split("How")[0],
        QUESTION_TEMPLATE.format(
            "Chiara", "Chiara", "Chiara", "Chiara", "4", "4", "km"
        ).split("How")[0],
        "How far has the basket travelled when both get home?",
        "Sales 21 22 23 24 25 26 27 28 29 30 31 32 33 34 35",
        "name the largest moon of Saturn, too short",
    ]
    assert [row.contaminated for row in inspect(spark, texts)] == [False] * 5


def test_detects_short_items_and_shared_prefixes(spark):
    texts = [
        "Name the largest moon of Neptune!",
        BENCHMARK_ITEMS[4][1],
        BENCHMARK_ITEMS[5][1],
        BENCHMARK_ITEMS[6][1],
        BENCHMARK_ITEMS[7][1],
    ]
    results = inspect(spark, texts)
    assert all(row.contaminated for row in results)
    assert [row["items"] for row in results] == [[2], [4, 5], [4, 5], [6], []]


def test_reports_all_matching_items_that_share_a_template(spark):
    template = "{} gives {} {} apples and then {} gives {} {} pears at the fair"
    items = [
        (1, template.format("Ann", "Bob", 3, "Bob", "Ann", 3)),
        (2, template.format("Cara", "Dan", 4, "Eve", "Finn", 7)),
        (3, template.format("Kim", "Lev", 6, "Mia", "Ned", 8)),
    ]
    texts = [
        template.format("Gus", "Hal", 5, *rest)
        for rest in [("Ida", "Jon", 9), ("Hal", "Gus", 5)]
    ] + [items[2][1]]
    results = [
        (row["items"], row.matched_tokens, row.reparameterised)
        for row in inspect(spark, texts, items)
    ]
    assert results == [([2, 3], 15, True), ([1], 15, True), ([2, 3], 15, False)]


def test_common_phrase_items_are_reported_only_if_no_single_item_covers_the_match(
    spark,
):
    common_phrase = generate_text("stock phrase", 9)
    other_phrase = generate_text("other phrase", 9)
    items = [
        (item_id, f"{common_phrase} {generate_text(f'item {item_id}', 12)}")
        for item_id in range(3)
    ]
    items.append((3, f"{other_phrase} {generate_text('last item', 12)}"))
    results = inspect(
        spark, [common_phrase, items[2][1], f"{common_phrase} {other_phrase}"], items
    )
    assert [row["items"] for row in results] == [[], [2], [0, 1, 2, 3]]


def test_slot_heavy_windows_extend_but_do_not_seed_or_invalidate_matches(spark):
    mean_template = "Find the mean of {} kg, {} kg, {} kg, {} kg and {} kg"
    scores_template = "{} asks the whole class to sort all of the marks that {} wrote down on the board {}"
    items = [
        (1, mean_template.format(12, 15, 18, 21, 30)),
        (2, scores_template.format("Ann", "Bob", "1 2 3 4 5 5 5 5 5 5 5 5 5 5")),
    ]
    texts = [
        mean_template.format(2, 3, 5, 7, 11),
        "stock 2 kg, 3 kg, 5 kg, 7 kg and 11 kg",
        "totals 6 7 8 9 3 3 3 3 3 3 3 3 3 3",
        scores_template.format("Cara", "Dan", " ".join(map(str, range(20, 34)))),
    ]
    results = [
        (row["items"], row.matched_tokens, row.reparameterised)
        for row in inspect(spark, texts, items)
    ]
    assert results == [([1], 15, True), ([], 0, False), ([], 0, False), ([2], 22, True)]


def test_edge_case_rows_are_evaluated_independently(spark):
    leaked_rows = [
        (9007, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, f"{generate_text(0, 50_000)} {ORIGINAL_QUESTION}"),
    ]
    docs = create_documents_df(spark, [*leaked_rows, *EDGE_CASE_ROWS])
    expected = [(row[0], row in leaked_rows) for row in [*leaked_rows, *EDGE_CASE_ROWS]]
    inspected_df = Decontamination().inspect(docs, create_benchmark_df(spark))
    assert_same_rows(inspected_df.select("doc_id", "contaminated").collect(), expected)
    clean_df = Decontamination().clean(docs, create_benchmark_df(spark))
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text").collect(), EDGE_CASE_ROWS)


def test_empty_tables(spark):
    assert (
        Decontamination()
        .inspect(create_documents_df(spark, []), create_benchmark_df(spark))
        .collect()
        == []
    )
    assert (
        Decontamination()
        .clean(
            create_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
            create_benchmark_df(spark, []),
        )
        .count()
        == 1
    )


def test_report_matches_brute_force_ngram_overlap(spark, medium_dir, capsys):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(row.text)
            for row in load_table(spark, medium_dir, "benchmark").collect()
        )
    )
    docs = load_table(spark, medium_dir, "documents").collect()
    expected = [
        (row.doc_id, bool(benchmark_ngrams & extract_ngrams(row.text))) for row in docs
    ]
    report_df = queries.benchmark_contamination(spark, medium_dir)
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(report_df.select("doc_id", "contaminated").collect(), expected)
    report_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)
