"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.secret_scan import (
    GENERIC_RULES,
    RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
    build_trigram_index,
)
from tablewright.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, trigram_query
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_scan(text):
    text = text or ""
    assignments = [
        m
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 12
    ]
    access_keys = [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    hex_strings = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    matches_by_kind = {"assign": assignments, "access": access_keys, "hex": hex_strings}
    return sorted(
        (
            (kind, *m.span())
            for kind, matches in matches_by_kind.items()
            for m in matches
        ),
        key=lambda span: span[1],
    )


def satisfies(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        satisfies(text, subquery) for subquery in query.parts
    )


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        ("ab[cd]e", AnyOf((AllOf(("abc", "bce")), AllOf(("abd", "bde"))))),
        ("key.*(one|two)+", AllOf(("key", AnyOf(("one", "two"))))),
        ("[0-9a-f]{16,}", MATCH_ALL),
        ("(abc)?d|long", MATCH_ALL),
        (r"\p{Alpha}key", MATCH_ALL),
        ("[a[bc]]de", MATCH_ALL),
    ],
)
def test_converts_regex_to_trigram_query(pattern, query):
    assert trigram_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "bca", "[ab]", "[^a]", ".", r"\d", "é", ""]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4}"])
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=200, derandomize=True)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert satisfies(
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBé01")),
        trigram_query(pattern),
    )


@pytest.mark.parametrize("stored_index", [False, True])
def test_trigram_index_has_no_false_negatives(spark, stored_index):
    rng = random.Random(1)
    fragments = "password Token API_KEY apikey paſſwd secret = : ' \" AKIA AKIAZZ9 QRSTUVW 0123abcd beef é𝒳 İ".split()
    texts = [
        "".join(rng.choices([*fragments, " ", "\n", "="], k=30)) for _ in range(400)
    ]
    texts += [
        "token=secret: abcdefghijklmnop",
        "é 0123456789abcdef " * 5000,
        "apikey=" + "a" * 11,
        "AKIA" + "B" * 14,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[-1]),
        (0, texts[-1]),
        (0, texts[-1]),
        *EDGE_CASE_ROWS,
    ]
    docs = create_documents_df(spark, rows)
    results = find_secrets(
        docs, GENERIC_RULES, build_trigram_index(docs) if stored_index else None
    ).collect()
    assert_same_rows(
        [(row.doc_id, str(list(map(tuple, row.spans)))) for row in results],
        [(doc_id, str(brute_force_scan(text))) for doc_id, text in rows],
    )


def test_only_candidates_are_verified_unless_a_rule_has_no_trigram(spark):
    docs = create_documents_df(spark, [(1, "key-12345")])
    rules = [SecretRule("indexed", r"key-\d+"), SecretRule("scanned", r"\d+")]
    (row,) = find_secrets(
        docs, rules, build_trigram_index(docs).filter("trigram != 'ey-'")
    ).collect()
    assert [span.kind for span in row.spans] == ["scanned"]
    assert find_secrets(docs, rules[1:]).first().spans == row.spans


def test_detects_and_redacts_known_secret_formats(spark):
    samples = {
        "assign": "Password = '0123456789abcdef0123",
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "Z" * 36,
        "slack_token": "xoxb-" + "Z" * 12,
        "google_key": "AIza" + "Z" * 35,
        "stripe_key": "sk_live_" + "Z" * 24,
        "web_token": "eyJZZZZZZZZZ.eyJZZZZZZZZZ.ZZZZZZZZZ",
        "url_login": "://user:hunter2@",
    }
    docs = create_documents_df(
        spark,
        [
            (1, "é𝒳 " + " ü ".join(samples.values()) + " ß"),
            (2, samples["assign"]),
            *EDGE_CASE_ROWS,
        ],
    )
    assert {
        span.kind for span in find_secrets(docs).filter("doc_id = 1").first().spans
    } == {"hex", *samples}
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (1, "é𝒳 " + " ü ".join(["[SECRET]"] * len(samples)) + " ß"),
        (2, "[SECRET]"),
        *EDGE_CASE_ROWS,
    ]
    assert_same_rows(redacted_df.select("doc_id", "text").collect(), expected)


def test_empty_table_and_no_python_udfs_in_plan(spark, small_dir, capsys):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    queries.secret_findings(spark, small_dir).explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_report_matches_brute_force_on_sample_data(spark, medium_dir):
    expected = []
    for row in load_table(spark, medium_dir, "documents").collect():
        spans = brute_force_scan(row.text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
                serialised_spans,
            )
        )
    assert_same_rows(queries.secret_findings(spark, medium_dir).collect(), expected)
