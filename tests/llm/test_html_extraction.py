"""Tests for HTML extraction. All pages, comments and notices are synthetic; some markup is intentionally malformed."""

import itertools
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.html_extraction import (
    PRIOR_WEIGHTS,
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from shelfcast.llm.min_cut import label_by_min_cut
from shelfcast.llm.page_blocks import parse_page
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    PAGES_SCHEMA,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

LINES = [
    "A headline",
    random_text(1, 50) + ".",
    "Yes",
    random_text(2, 70) + ".",
    "All rights reserved.",
    random_text(3, 40) + ".",
    "Ok.",
]
H1_TITLE = f"<h1>{LINES[0]}</h1>"
H2_TITLE = f"<h2>{LINES[0]}</h2>"
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 4)}</a>' for n in range(10, 16))
    + "</ul>"
)
BLURB = f"<p>{random_text(4, 30)}.</p>"
USER_COMMENTS = "".join(
    f"<div><div>reader{n}</div><p>{random_text(n, 45)}.</p></div>"
    for n in range(20, 26)
)
LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1>{BLURB}</header><nav>{LINKS}</nav><main><article><header>{H1_TITLE}<p>By A</p>"
    f"</header>{BODY}<footer>{BLURB}</footer></article><article>{BLURB}</article></main><aside>{BLURB}</aside>",
    "class names": f'<div class="cookieBanner">{BLURB}</div><div class="post has-sidebar tag-social">{H1_TITLE}'
    f'<div class="entry-content">{BODY}</div></div><div id=comments>{USER_COMMENTS}</div><p class="site_footer">© Us',
    "plain divs": f"<div>{LINKS}</div><div>We use cookies.</div><div><div>{H1_TITLE}{BODY}</div><div>{LINKS}{BLURB}</div>"
    f"</div><div>{USER_COMMENTS}</div><div>© Us. All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{H1_TITLE}{'<br><br>'.join(LINES[1:])}<tr><td>Terms of use | © Us</table>",
    "in a form": f'<form><div class="content-sidebar-wrap"><nav>{LINKS}</nav><div>{H1_TITLE}{BODY}</div></div></form>',
    "interruptions": f'<article>{H1_TITLE}<div class="ad">{BLURB}</div><form>{BLURB}</form>{LINKS}{BODY}'
    f'<div hidden>{BLURB}</div><section class="comments"><article>{USER_COMMENTS}</article></section></article>',
    "unmarked comments": f'<main><div class="k1">{H1_TITLE}{BODY}</div><div class="k2">{USER_COMMENTS * 3}</div></main>',
    "parts": f'<div><div class="k1">{H1_TITLE}<p>{"<p>".join(LINES[1:4])}</div><div class="k2">{LINKS}</div>'
    f'<div class="k1"><p>{"<p>".join(LINES[4:])}</div></div><div class="k3">{LINKS}</div>',
    "misleading class": f'<article class="comments-open">{H1_TITLE}{BODY}</article><div>{USER_COMMENTS}</div>',
    "no wrapper": f"<body>{LINKS}{H1_TITLE}{BODY.replace('</p>', '')}{LINKS}",
    "announced furniture": f"<article>{H1_TITLE}<div><span>Advertisement</span><p>{random_text(5, 12)}.</div>{BODY}"
    f"<div><h3>Related articles</h3>{LINKS}</div><div><div><h3>6 comments</h3></div>{USER_COMMENTS}</div></article>",
    "label before the body": f"<article>{H1_TITLE}<div><div>Advertisement</div>{BODY}</div></article>",
    "link to the comments": f'<article>{H1_TITLE}<div><h4><a href="#c">3 comments</a></h4>{BODY}</div></article>',
    "site name as h1": f"<div><h1>Site</h1>{LINKS}</div><div>{H1_TITLE}{BODY}</div>",
    "h2 and many comments": f"<div>{H2_TITLE}{BODY}</div><div><h2>Comments (18)</h2>{USER_COMMENTS * 3}</div>",
    "h2 in a form": f"<form>{LINKS}<div>{H2_TITLE}{BODY}</div></form>",
    "h2 in a layout name": f'<div class="layout-sidebar"><article>{H2_TITLE}{BODY}</article>'
    f"<aside>{BLURB}</aside></div>",
    "h2 after a sidebar": f'<div class="sidebar"><h2>About</h2>{BLURB}</div><div>{H2_TITLE}{BODY}</div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == LINES


@pytest.mark.parametrize(
    ("part", "lines"),
    [
        ('<h2 id="side-effects">Side effects</h2>', ["Side effects"]),
        (
            '<section id="social-impact"><h2>Social impact</h2><p>Small.</section>',
            ["Social impact", "Small."],
        ),
        ('<section id="newsletter"><h2>Newsletter</h2><p>Join us.</section>', []),
        ('<h2 class="section-header">Part two</h2>', ["Part two"]),
        (
            '<table><tr class="header"><th>Comments<tr><td>none</table>',
            ["Comments", "none"],
        ),
        (
            '<p>Before <span class="ad">Buy now</span> after.<a aria-hidden="true">#</a></p>',
            ["Before after."],
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', ["x = 1 # one"]),
    ],
)
def test_class_and_id_hints_remove_only_boilerplate_within_article(part, lines):
    assert extract_page_text(f"<article>{H1_TITLE}{part}{BODY}</article>").split(
        "\n"
    ) == [LINES[0], *lines, *LINES[1:]]


def test_smoothing_keeps_block_rejected_by_classifier():
    page = f'<article>{BLURB}<p><a href="/x">the source</a></p>{BLURB}</article>'
    assert "the source" in extract_page_text(
        page
    ) and "the source" not in extract_page_text(page, BlockClassifier(smoothness=0))


@given(st.lists(st.integers(-9, 9), min_size=2, max_size=7), st.data())
def test_min_cut_matches_brute_force_optimum(gains, data):
    pairs = data.draw(
        st.lists(
            st.sampled_from([*itertools.permutations(range(len(gains)), 2)]),
            max_size=14,
        )
    )
    edges = [(*pair, data.draw(st.integers(0, 6))) for pair in pairs]

    def objective(labels):
        cut_cost = sum(
            weight for src, dst, weight in edges if labels[src] != labels[dst]
        )
        return sum(itertools.compress(gains, labels)) - cut_cost, -sum(labels)

    assert tuple(label_by_min_cut(gains, edges)) == max(
        itertools.product([False, True], repeat=len(gains)), key=objective
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a&amp;lt;b &#233;&#x4E2D; &nbsp;\n c</p>", ["a&lt;b é中 c"]),
        (
            "<P>un<B>bro</b>ken <i>and</i> <i>spaced</i><br>next",
            ["unbroken and spaced", "next"],
        ),
        (
            '<script>"</p><p>no"</SCRIPT><!-- <p>no --><style>p{}</style><title>no</title>yes',
            ["yes"],
        ),
        (
            '<p title="a>b">1 < 2 > 0</span></p><svg/>seen<svg><text>no</text></svg>',
            ["1 < 2 > 0", "seen"],
        ),
        ('<p style="display: none">no<p>yes <a href="never closed', ["yes"]),
        pytest.param("a&#" + "1" * 5000 + ";", ["a�"], id="huge reference"),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@pytest.mark.parametrize(
    "part",
    [
        "<div>text ",
        "<b>",
        "</i>x",
        "<a ",
        "<!--",
        '<p a="',
        "<p>word<li><a href=x>y</a>",
        "<div><h3>Comments",
    ],
)
def test_pathological_markup_takes_linear_time(part):
    start_time = time.process_time()
    extract_page_text(part * 30_000)
    assert time.process_time() - start_time < 10


def test_classifier_learns_from_semantic_markup_and_generalizes(spark):
    training_pages = [
        (
            n,
            None,
            f"<article>{random_text(n, 9)}.</article><footer>{random_text(n, 9)}</footer>",
        )
        for n in range(200)
    ]
    classifier = fit_block_classifier(
        create_small_df(spark, training_pages, PAGES_SCHEMA), max_blocks=1000
    )
    weights = dict(zip(PRIOR_WEIGHTS, classifier.weights))
    assert weights["ends_as_sentence"] > PRIOR_WEIGHTS["ends_as_sentence"] + 0.1
    assert all(
        extract_page_text(page, classifier).split("\n") == LINES
        for page in LAYOUTS.values()
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        (None, None, f"<p>{LONG_TEXT}"),
        (1, "u", None),
        (2, None, ""),
        *[(3, "u", f"<nav>{LINKS}</nav>")] * 2,
    ]
    pages = with_conflicting_columns(create_small_df(spark, rows, PAGES_SCHEMA))
    actual = collect_sorted_tuples(
        extract_main_text(pages, fit_block_classifier(pages))
    )
    assert actual == [
        (None, None, LONG_TEXT),
        (1, "u", ""),
        (2, None, ""),
        (3, "u", ""),
        (3, "u", ""),
    ]
    assert (
        fit_block_classifier(pages.limit(0)) == BlockClassifier()
        and extract_main_text(pages.limit(0)).isEmpty()
    )
