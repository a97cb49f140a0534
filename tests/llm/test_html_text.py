"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tidegauge.llm import queries
from tidegauge.llm.html_text import (
    LineBlockConfig,
    extract_main_text,
    extract_page_text,
    find_dense_region,
)
from tidegauge.sources.inputs import literal_rows

FIRST, SECOND, THIRD = (generate_text(seed, 40).replace("\n", " ") for seed in range(3))
BODY = f"<h1>Headline</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}<p>End."
ARTICLE = f"Headline\n{FIRST}\nShort.\n{SECOND}\nEnd."
LINKS = "<ul>" + "<li><a href='/x'>Another section of the site</a>" * 12 + "</ul>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><aside>{THIRD}</aside>",
    "named boxes": f"""<div id="cookieNotice">{THIRD}</div><div class="page has-sidebar"><div class="post">{BODY}</div>
        <div class="comment-list"><p>{THIRD}</p><p>{THIRD}</p></div></div><div class="site-footer">Imprint</div>""",
    "bare boxes": f"<div>{LINKS}</div><div>We use cookies.</div><div>{BODY}</div><div>© Site</div><div>{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}</td><td>{BODY}</td></tr><tr><td>© Someone</td></tr></table>",
    "comments in the article": f"<article>{BODY}<section id=comments><article><p>{THIRD}</article></section></article>",
    "teasers": f"<main><article>{BODY}</article><article><h2><a href=/>Read this next</a></h2>Teaser</article></main>",
    "wrapped in a form": f"<form action=/><nav>{LINKS}</nav><div>{BODY}</div><form><label>Name</label></form></form>",
    "misleading wrapper": f"<div class=sidebar-layout><article>{BODY}</article><div class=sidebar>{THIRD}</div></div>",
    "own header": f"<article><header><h1>Headline</h1></header>{BODY[17:]}<footer>Tags</footer></article>",
    "advert within": f"<div>{BODY.replace('<p>Short', '<div class=ad><div><p>Buy now</p></div></div><p>Short')}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>x="</p><p>"</script></head>"""
    assert (
        extract_page_text(
            f"{head}<body class='sidebar-left'>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t b&nbsp;<b>c</b>d &amp;lt; &#x1F600; &eacute; </p>",
            "a b cd &lt; 😀 é",
        ),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<p title='a > b'>one<br>two<!-- <p>no</p> --></P><p hidden>no", "one\ntwo"),
        ("<p>kept<script>never closed", "kept"),
        ("<p>kept<a href='cut", "kept"),
        ("<nav>only a menu</nav>", ""),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize("box", ["<div class=content>", "<div>"])
@pytest.mark.parametrize(
    "card",
    [
        "<div><article><h2>Read next</h2></article></div>",
        "<div class=post-card><h2>Read next</h2></div>",
        f"<article><a href=/><p>{THIRD}</p></a></article>" * 5,
    ],
    ids=["article", "named box", "linked summaries"],
)
def test_teaser_with_content_markup_does_not_replace_main_text(box, card):
    assert (
        extract_page_text(f"{box}{BODY}</div>{card}")
        == extract_page_text(f"{card}{box}{BODY}</div>")
        == ARTICLE
    )


def test_keeps_main_text_next_to_longer_teaser_in_article_tag():
    page = f"<div><h1>Headline</h1><p>{FIRST}</p></div><article><p>{SECOND} {THIRD}</p></article>"
    assert extract_page_text(page).startswith(f"Headline\n{FIRST}")


def test_keeps_headline_above_article_tag():
    page = (
        f"<main><header><h1>Headline</h1></header><article>{BODY[17:]}</article></main>"
    )
    assert extract_page_text(page) == ARTICLE


def test_keeps_links_inside_article_tag_and_drops_surrounding_text():
    page = f"<div><p>{THIRD}</p></div><article>{BODY}<p><a href=/>Source</a></article><div><p>{THIRD}</p></div>"
    assert extract_page_text(page) == f"{ARTICLE}\nSource"


@pytest.mark.parametrize("box", ["section", "div"])
@pytest.mark.parametrize(
    ("container", "sizes"),
    [("main", (50, 330, 80)), ("div", (50, 3000, 80)), ("main", (3, 330, 2))],
)
def test_keeps_all_sections_of_uneven_length(container, sizes, box):
    texts = [
        generate_text(seed, size).replace("\n", " ") for seed, size in enumerate(sizes)
    ]
    sections = f"</{box}><{box}>".join(f"<p>{text}</p>" for text in texts)
    page = f"<div>{LINKS}</div><{container}><{box}><h1>Headline</h1>{sections}</{box}></{container}><div>© Site</div>"
    assert extract_page_text(page) == "\n".join(["Headline", *texts])


def test_excludes_teaser_next_to_long_article():
    article_text = generate_text(0, 600).replace("\n", " ")
    page = f"<main><article><h1>Headline</h1><p>{article_text}</article><article><h2>Next</h2><p>{THIRD}</article></main>"
    assert extract_page_text(page) == f"Headline\n{article_text}"


def test_dense_region_spans_first_density_rise_to_last_drop():
    lengths = np.array([9, 0, 0, 0, 5, 200, 0, 3, 0, 0, 0, 150, 2, 0, 0, 0, 20])
    assert lengths[find_dense_region(lengths, LineBlockConfig())].tolist() == [
        5,
        200,
        0,
        3,
        0,
        0,
        0,
        150,
        2,
    ]


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<", "<a b='", "<!--", "<b></i>", "&", "<p>x", "<a b= "]
)
def test_adversarial_markup_takes_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000)
    assert time.process_time() - start_time < 5


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<article>",
                "<a>",
                "<form>",
                "<",
                ">",
                "x",
                " ",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(parts):
    text = extract_page_text("".join(parts))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_query_returns_each_sample_article(spark, data_root):
    result = collect_by_id(queries.page_texts(spark, data_root / "sf0.01"))
    for page in read_parquet_rows(data_root / "sf0.01", "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert tuple(result[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_rows_and_empty_table(spark):
    long_page = f"<p>{FIRST}</p>" * 12_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<p>😀"),
        (2, "u", "<p>😀"),
        (3, "u", long_page),
    ]
    pages = with_conflicting_columns(
        literal_rows(spark, queries.SCHEMAS["pages"], rows)
    ).selectExpr("*", "7 AS text")
    result = extract_main_text(pages).collect()
    assert [row.n_chars for row in result] == [
        0,
        0,
        1,
        1,
        12_000 * (len(FIRST) + 1) - 1,
    ]
    assert (result[0].text, result[0].kept) == ("", "mine")
    assert extract_main_text(pages.limit(0)).collect() == []
