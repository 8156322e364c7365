"""Tests for HTML main-content extraction. All pages in this file are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.bilstm import UNLABELLED, BiLstm
from tablewright.llm.html_blocks import parse_page
from tablewright.llm.html_extraction import BlockLabeller
from tablewright.sources.parquet import load_table
from tests.compare import assert_same_rows
from tests.llm.corpora import create_documents_df, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{section}'>{section}</a></li>"
        for section in ("Start", "World", "Sport", "Shop")
    )
    + "</ul>"
)
# Layouts that the labeller has not been trained on.
LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1><nav>{links}</nav></header>
        <div role=dialog>{other} <button>OK</button></div>
        <main><article><h1>{title}</h1>{body}<aside>{other}</aside><footer>{links}</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{other}</p></article></section></main>
        <footer>{other}</footer>""",
    "named": """<body class='has-sidebar'><div id=siteHeader>{links}</div><div class='layout with-sidebar'>
        <div class=post-body><h1>{title}</h1><div class=ad-slot>{other}</div>{body}</div>
        <div class=sidebar>{links}</div>
        <div class=comment-list><div class=content><p>{other}</p></div></div></div><form><label>Mail</label></form>""",
    "anonymous": """<div class=a1>{links}</div><div class=b2>We use cookies. <a href=#>Accept</a></div>
        <div class=c3><div class=d4><h1>{title}</h1>{body}</div><div class=e5><h3>Related</h3>{links}</div></div>
        <div class=f6><h3>2 comments</h3><div><b>kim</b><p>{other}</p></div></div><div class=g7>© The Daily</div>""",
}


@pytest.mark.parametrize(
    "source, leaves",
    [
        ("<p>a <b>b</b>c<p>d\n\t e</P>f", ["a bc", "d e", "f"]),
        (
            "<title>t</title><script>'</p><p>x'</script><STYLE>p{}</STYLE>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<a title='1 > 0' href=x>&lt;p&gt; &amp;amp; &#233;&nbsp;&copy</a> 1 < 2",
            ["<p> &amp; é © 1 < 2"],
        ),
        ("a<br>b<br/> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<p>a<span hidden>b</span>c</p><div style='display: none'><p>d</div>e",
            ["ac", "e"],
        ),
        ("</div><ul><li>a<li>b</ul><svg/>c<script>never closed", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_parse_page_extracts_leaf_text(source, leaves):
    assert [leaf.text for leaf in parse_page(source).leaves] == leaves


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>='\"&#x ",
                *"</ <p <li> </p> <td <a href hidden <!-- --> <script <br>".split(),
            ]
        )
    )
)
def test_parse_page_handles_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert page.elements[0].chars == sum(len(leaf.text) for leaf in page.leaves)


def make_small_network():
    rng = np.random.default_rng(0)
    weights = BiLstm.untrained(4, 5, 3, rng).weights
    return (
        BiLstm(
            {
                name: values + rng.normal(0, 0.1, values.shape)
                for name, values in weights.items()
            }
        ),
        rng,
    )


def test_gradients_match_finite_differences():
    network, rng = make_small_network()
    features = rng.normal(size=(9, 4))
    lengths = np.array([2, 0, 6, 1])
    labels = rng.integers(UNLABELLED, 2, 9)

    def compute_loss():
        probs = network.probabilities(features, lengths)
        return -np.log(np.where(labels == 1, probs, 1 - probs))[
            labels != UNLABELLED
        ].mean()

    for name, gradient in network.gradients(features, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_context_is_bidirectional_and_isolated_per_sequence():
    network, rng = make_small_network()
    features = rng.normal(size=(9, 4))
    lengths = np.array([2, 5, 2])
    base_probs = network.probabilities(features, lengths)
    features[4] *= -3
    assert (network.probabilities(features, lengths) != base_probs).tolist() == [
        False
    ] * 2 + [True] * 5 + [False] * 2


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return BlockLabeller().fit(load_table(spark, small_dir, "pages"))


def test_extracts_articles_from_held_out_pages(spark, medium_dir, model):
    def extract_article(source):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = load_table(spark, medium_dir, "pages")
    expected = [
        (
            row.page_id,
            row.url,
            extract_article(row.html),
            len(extract_article(row.html)),
        )
        for row in pages.collect()
    ]
    assert_same_rows(model.extract(pages).collect(), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalises_to_unseen_layouts(model, layout):
    sources, expected = [], []
    for seed in range(100):
        title, *body = (
            f"{generate_text(f'{seed} {i}', 5 + i * (seed + 11) % 70)}."
            for i in range(2 + seed % 9)
        )
        paragraphs = "".join(f"<p>{text}</p>" for text in body)
        sources.append(
            LAYOUTS[layout].format(
                title=title,
                body=paragraphs,
                links=LINKS,
                other=f"{generate_text(seed, 15)}.",
            )
        )
        expected.append("\n".join([title, *body]))
    assert (
        sum(
            actual_text == expected_text
            for actual_text, expected_text in zip(model.main_texts(sources), expected)
        )
        >= 95
    )


def test_extract_handles_edge_case_pages(spark, model):
    paragraphs = [f"{generate_text(seed, 20)}." for seed in range(5000)]
    template = "<nav>" + LINKS + "</nav><article>{}</article>"
    rows = [
        (1, None, None, ""),
        (2, "u", "", ""),
        (3, "u", f"<nav>{LINKS}</nav>", ""),
        (
            None,
            "u",
            template.format("<p>Ünï 𝒳 stays in the text.</p>"),
            "Ünï 𝒳 stays in the text.",
        ),
        *[(4, "u", template.format(f"<p>{paragraphs[0]}"), paragraphs[0])] * 2,
        (
            5,
            "u",
            "<div>" * 20_000 + template.format("<p>".join(["", *paragraphs])),
            "\n".join(paragraphs),
        ),
    ]
    extracted_df = model.extract(
        create_documents_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    )
    assert_same_rows(
        extracted_df.collect(),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )


def test_empty_table(spark):
    pages = create_documents_df(spark, [], PAGES_SCHEMA)
    assert BlockLabeller(layouts=20, steps=2).fit(pages).extract(pages).collect() == []
