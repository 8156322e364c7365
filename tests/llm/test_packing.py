from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.packing import LengthBuckets, find_optimal_boundaries
from tablewright.llm.tokenizing import tokenize
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df

LENGTHS_SCHEMA = "doc_id bigint, length bigint"


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def min_padded_tokens(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    return min(
        count_padded_tokens(histogram, [*boundaries, max_length])
        for boundaries in candidates
    )


def create_lengths_df(spark, rows):
    df = create_documents_df(spark, rows, LENGTHS_SCHEMA)
    return df.withColumn("n_tokens", df["length"])


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=12),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, num_buckets):
    boundaries = find_optimal_boundaries(
        *np.array(sorted(histogram.items())).T, num_buckets
    )
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min_padded_tokens(
        histogram, num_buckets
    )


def test_plan_packs_all_tokens_into_full_batches_within_budget(spark, many_partitions):
    rows = [(n, 7 if n % 3 == 0 else n * n % 29) for n in range(600)]
    rows += [
        (700, 10_000),
        (701, 60),
        (702, None),
        (703, 0),
        (704, 9),
        (704, 9),
        (None, 45),
    ]
    packer = LengthBuckets(max_length=30, buckets=4, token_budget=100)
    plan = packer.plan(create_lengths_df(spark, rows)).collect()

    expected_chunks = [
        (doc_id, start, min(30, (n or 0) - start))
        for doc_id, n in rows
        for start in range(0, n or 1, 30)
    ]
    assert_same_rows([row[:3] for row in plan], expected_chunks)
    histogram = Counter(max(row.n_tokens, 1) for row in plan)
    assert sum(row.padded_length for row in plan) == min_padded_tokens(histogram, 4)

    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        (padded_length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert (
            max(row.n_tokens for row in batch_rows) <= padded_length
            and len(batch_rows) * padded_length <= 100
        )
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length != padded_length
        )
        assert is_last_in_bucket or len(batch_rows) == 100 // padded_length
    assert_same_rows(
        packer.plan(create_lengths_df(spark, rows[::-1]).repartition(3)).collect(), plan
    )


def test_batches_contain_padded_token_ids(spark):
    rows = [(1, [1, 2, 3, 4, 5, 6]), (2, [7, 7]), (3, None), (4, [8, 9, 10, 11])]
    tokens_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>")
    batches_df = (
        LengthBuckets(max_length=4, buckets=2, token_budget=8)
        .batches(tokens_df, pad_id=-1)
        .orderBy("batch_id")
    )
    assert [
        sorted(zip(row.doc_ids, row.lengths, row.input_ids))
        for row in batches_df.collect()
    ] == [
        [(1, 2, [5, 6]), (2, 2, [7, 7]), (3, 0, [-1, -1])],
        [(1, 4, [1, 2, 3, 4]), (4, 4, [8, 9, 10, 11])],
    ]


def test_empty_table_and_invalid_token_budget(spark):
    assert LengthBuckets().plan(create_lengths_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_length"):
        LengthBuckets(max_length=10, token_budget=9)


def test_report_covers_all_tokens_in_sample_data(spark, small_dir):
    tokens_df = tokenize(
        load_table(spark, small_dir, "documents"), queries.word_vocabulary()
    )
    token_counts_df = (
        queries.batch_plan(spark, small_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert_same_rows(
        token_counts_df.collect(),
        [(row.doc_id, len(row.ids)) for row in tokens_df.collect()],
    )
