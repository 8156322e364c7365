import re
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import queries
from tablewright.llm.near_duplicates import NearDuplicates
from tablewright.llm.sketches import (
    EMPTY,
    compute_lsh_buckets,
    compute_similarity_sketches,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    split_words,
)


def brute_force_near_duplicates(rows, shingle_size):
    def extract_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }

    shingle_sets = [extract_shingles(text) for _, text in rows]
    components = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        num_shared = len(shingle_sets[a] & shingle_sets[b])
        if num_shared and 100 * num_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - num_shared
        ):
            components = [
                components[a] if label == components[b] else label
                for label in components
            ]
    doc_ids = [doc_id for doc_id, _ in rows]
    min_ids = [
        min(
            (i for i, c in zip(doc_ids, components) if c == label and i is not None),
            default=None,
        )
        for label in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(doc_ids, shingle_sets, min_ids)
    ]


def make_overlapping_pairs(num_pairs, num_shared, num_unique):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    return list(hashes[:, num_unique:]), list(hashes[:, :-num_unique])


@pytest.mark.parametrize("shared, own", [(2, 1), (40, 20), (2000, 1000)])
def test_sketches_are_dense_and_estimate_jaccard_with_low_variance(shared, own):
    left, right = (
        compute_similarity_sketches(sets, 128)
        for sets in make_overlapping_pairs(300, shared, own)
    )
    assert (left != EMPTY).all()
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.1 * (0.25 / 128) ** 0.5


@pytest.mark.parametrize("shared, own", [(8, 1), (160, 20)])
def test_pairs_at_similarity_threshold_share_an_lsh_bucket(shared, own):
    left, right = (
        compute_lsh_buckets(sets, 32, 4)
        for sets in make_overlapping_pairs(5000, shared, own)
    )
    assert (left == right).any(axis=1).all()


def test_clusters_match_brute_force(spark, many_partitions):
    base_text = generate_text("base", 150)
    chain_words = generate_text("chain", 400).split()
    passage = generate_text("passage", 70)
    texts = [apply_random_edits(base_text, seed, seed % 8) for seed in range(150)]
    texts += [apply_random_edits(texts[7], seed, 3) for seed in range(200, 206)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [f"{passage} {generate_text(seed, 5 + seed % 30)}" for seed in range(90)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "x y",
        "X\n Y ",
        "É y",
        "é y",
        generate_text("no id", 60),
    ]
    rows = [*enumerate(reversed(texts)), *EDGE_CASE_ROWS]
    assert_same_rows(
        NearDuplicates(4).classify(create_documents_df(spark, rows)).collect(),
        brute_force_near_duplicates(rows, 4),
    )


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirm = NearDuplicates._confirm

    def confirm_spy(self, pairs, sets):
        pair_counts.append(pairs.count())
        return original_confirm(self, pairs, sets)

    monkeypatch.setattr(NearDuplicates, "_confirm", confirm_spy)
    base_text = generate_text("base", 200)
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(base_text, seed, seed % 9) for seed in range(2000)]
    texts += [f"{passage} {generate_text(seed, 40)}" for seed in range(2000)]
    clusters_df = NearDuplicates().classify(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert clusters_df.filter("component_id = 0").count() > 1000
    assert sum(pair_counts) < 5 * len(texts)


def test_deduplicate_keeps_one_row_per_cluster(spark):
    text = generate_text("kept", 120)
    docs = create_documents_df(
        spark,
        [(5, text), (3, apply_random_edits(text, 0, 1)), (None, text), *EDGE_CASE_ROWS],
    )
    deduplicated_df = NearDuplicates().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        {(3, apply_random_edits(text, 0, 1)), *EDGE_CASE_ROWS},
    )


def test_empty_table(spark):
    assert NearDuplicates().classify(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium_dir):
    report_df = queries.near_duplicate_classes(spark, medium_dir)
    assert_matches_sql(report_df, queries.NEAR_DUPLICATE_CLASSES_SQL, medium_dir)
