"""Test min-cut optimality and main text extraction from HTML boilerplate. All pages are synthetic."""

import html
import random
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from pawledger.llm import queries
from pawledger.llm.html_blocks import parse_blocks
from pawledger.llm.main_text import extract_main_text, fit_block_weights
from pawledger.llm.min_cut import source_side
from pawledger.sources.tables import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_prose,
    stored_rows,
    with_conflicting_columns,
)

FIRST_PARAGRAPH = "The shelter took in forty dogs last week, more than in any other week of the year so far."
SECOND_PARAGRAPH = "Volunteers say that most of them were found near the river after the holidays had ended."
NON_ARTICLE_TEXT = "This sentence is just as long and as well formed, but it is no part of the article at all."
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "News", "Sport", "About us")
)
BODY = (
    f"<h1>Forty dogs</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
ARTICLE = f"Forty dogs {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
HTML_FRAGMENTS = "<p> </p> <li> <td> <tr> <a> </a> <svg> </svg> <div/> </div> <article> <h1> <br> <![ <!-- & < x".split()

PAGES = [
    (
        f"<html><head><title>{NON_ARTICLE_TEXT}</title><style>p{{margin:0}}</style><script>var p='</p><p>x';</script></head>"
        f"<body><header><h1>Daily Paw</h1><p>{NON_ARTICLE_TEXT}</p></header><nav><ul>{MENU}</ul></nav><!-- <p>{NON_ARTICLE_TEXT}</p> -->"
        f'<div id="cookieNotice">{NON_ARTICLE_TEXT}</div><main><article>{BODY}</article>'
        f'<section class="comments"><h2>Replies</h2><article><p>{NON_ARTICLE_TEXT * 9}</p></article></section></main>'
        f"<aside><p>{NON_ARTICLE_TEXT}</p></aside><form><label>{NON_ARTICLE_TEXT}</label><textarea>x</textarea></form><footer>{NON_ARTICLE_TEXT}",
        ARTICLE,
    ),
    (
        f'<body class="has-sidebar"><div class="with-sidebar"><div class="top-menu"><ul>{MENU}</ul></div>'
        f'<div class="post">{BODY}</div><div class="sidebar">{NON_ARTICLE_TEXT}</div></div><div>© 2025 Daily Paw</div>',
        ARTICLE,
    ),
    (
        f"<table><tr><td><ul>{MENU}</ul><td>{BODY}<tr><td><a href=/>Imprint</a> | All rights reserved.</table>",
        ARTICLE,
    ),
    (f"<form><ul>{MENU}</ul><div>{BODY}</div></form>", ARTICLE),
    (
        f'<article><header><h1>Forty dogs</h1><div>By our staff</div></header><p>{FIRST_PARAGRAPH}<div class="ad">{NON_ARTICLE_TEXT}</div>'
        f'<p>Yes.<button>Like</button><p hidden>{NON_ARTICLE_TEXT}<p>{SECOND_PARAGRAPH}<span style="display: none">x</span></article>'
        f"<div><p>{NON_ARTICLE_TEXT}</p></div>",
        ARTICLE,
    ),
    (
        f"<div><div><p>{NON_ARTICLE_TEXT}</div><div>{BODY}</div><div><div><p>{NON_ARTICLE_TEXT}</div><div><p>{NON_ARTICLE_TEXT}</div></div>",
        ARTICLE,
    ),
    (
        f"<main><article>{BODY}<article>{NON_ARTICLE_TEXT}</article></article><p>{NON_ARTICLE_TEXT}<article>{NON_ARTICLE_TEXT}</main>",
        ARTICLE,
    ),
    ("<article><p>a&amp;b &lt;p&gt; &#233;&#x1F415;&nbsp;c\n\t d", "a&b <p> é🐕 c d"),
    ("<article><p>still<br>un<b>bro</b>ken</p></i></div>", "still unbroken"),
    (
        '<article><pre>x = 1 <span class="comment"># one</span></pre></article>',
        "x = 1 # one",
    ),
    ("<article><p>&#" + "9" * 5_000 + ";<![odd]>", "\ufffd"),
    ("<div>" * 20_000 + f"<p>{FIRST_PARAGRAPH}", FIRST_PARAGRAPH),
    ("<article>" + "<p><b>Short one." * 20_000, " ".join(["Short one."] * 20_000)),
    (FIRST_PARAGRAPH, FIRST_PARAGRAPH),
    (f"<nav>{MENU}</nav>", ""),
    ("", ""),
    (None, ""),
]


def pages(spark, html_pages):
    return literal_table(
        spark, list(enumerate(html_pages)), "page_id long, html string"
    )


def extract_texts(pages_df, **options):
    return [
        text
        for _, text in sorted(
            extract_main_text(pages_df, **options).select("page_id", "text").collect()
        )
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), st.lists(st.integers(-9, 9), min_size=2, max_size=7))
def test_min_cut_matches_brute_force_optimum(data, gains):
    node_ids = st.integers(0, len(gains) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_ids, node_ids, st.integers(0, 6)).filter(
                lambda edge: edge[0] != edge[1]
            )
        )
    )

    def score_labels(labels):
        cut_cost = sum(weight for u, v, weight in edges if labels[u] != labels[v])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_cost, -sum(labels)

    assert score_labels(source_side(gains, edges)) == max(
        map(score_labels, product([False, True], repeat=len(gains)))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_malformed_html(fragments):
    assert all(
        block["text"] and block["distance"] >= 0
        for block in parse_blocks("".join(fragments))
    )


def test_extracts_main_text_across_layouts_and_edge_cases(spark):
    pages_df = with_conflicting_columns(pages(spark, [page for page, _ in PAGES]))
    assert extract_texts(pages_df.withColumn("text", pages_df.page_id)) == [
        text for _, text in PAGES
    ]
    assert_conflicting_columns_preserved(extract_main_text(pages_df.limit(1)).first())
    assert extract_texts(pages(spark, [])) == []


def test_smoothing_overrides_low_confidence_block_labels(spark):
    page_df = pages(
        spark,
        [
            f"<div><p>{FIRST_PARAGRAPH}<div>Day two</div><p>{SECOND_PARAGRAPH}<ul>{MENU}<li>{NON_ARTICLE_TEXT}{MENU}</ul></div>"
        ],
    )
    assert extract_texts(page_df) == [f"{FIRST_PARAGRAPH} Day two {SECOND_PARAGRAPH}"]
    assert extract_texts(page_df, smoothness=0) == [
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {NON_ARTICLE_TEXT}"
    ]


def test_fitted_weights_extract_link_only_content(spark):
    rng = random.Random(1)
    titles = [generate_prose(rng, 1) for _ in range(60)]
    rows = [
        (
            f"<div>{generate_prose(rng, 2)}</div><div><p><a href=/>{title}</a></div>",
            title,
        )
        for title in titles
    ]
    weights = fit_block_weights(
        literal_table(spark, rows[:40], "html string, main_text string")
    )
    assert (
        extract_texts(pages(spark, [page for page, _ in rows[40:]]), weights=weights)
        == titles[40:]
    )


def test_html_extraction_query_returns_article_text(spark, small_data):
    expected = []
    for page_id, url, page in stored_rows(
        small_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.html_extraction(spark, small_data).collect()) == sorted(
        expected
    )
