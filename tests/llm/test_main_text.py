import html
import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from storyatlas.llm import main_text as extraction
from storyatlas.llm import queries
from storyatlas.llm.main_text import (
    cluster_threshold,
    find_dense_lines,
    extract_main_text,
    extract_page_text,
    smooth,
)
from storyatlas.llm.page_lines import parse_lines
from tests.llm.support import read_table_rows
from tests.support import data_folder, make_df, rows_of

# Synthetic pages, ads and reader comments.
TITLE = "Harbour reopens"
PARAGRAPHS = [
    "The harbour opened again on Monday after three weeks of repairs to the outer wall and the lock gates.",
    "Short.",
    "Fishing crews said that the closure had cost them most of the season, and asked the council for help.",
    "Yes.",
]
STORY = " ".join([TITLE, *PARAGRAPHS])
HEADLINE = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
MENU = "<ul>" + '<li><a href="/x">Another section</a></li>' * 6 + "</ul>"
NOISE = "This sentence has nothing to do with the story, although it is about as long as a paragraph of it."


def wrap_in_tag(tag: str, texts: list[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in texts)


LAYOUTS = {
    "landmarks": f"""<header><h1>The Gazette</h1></header><nav>{MENU}</nav><main><article><header>{HEADLINE}</header>
        {BODY}<footer>{NOISE}</footer></article></main><aside><p>{NOISE * 9}</p></aside><footer>{NOISE}</footer>""",
    "named divisions": f"""<div id="cookieNotice">{NOISE}</div><div class="layout has-sidebar"><div>{HEADLINE}{BODY}
        <div class="ad-slot">{NOISE}</div></div></div><form><label>{NOISE}</label></form>""",
    "nameless divisions": f"""<div><div>{NOISE}</div></div><div>{MENU}</div><div class="b">{HEADLINE}{BODY}</div>
        <div class="c">{f"<div><b>reader</b><p>{NOISE}</p></div>" * 8}</div><div>{MENU}<p>Small print</p></div>""",
    "long comments": f"""<article>{HEADLINE}{BODY}<section id="comments">
        {f"<article><p>{NOISE * 5}</p></article>" * 9}</section></article>""",
    "table": f"""<table><tr><td>{MENU}{NOISE}<br>{NOISE}<td>{HEADLINE}{"<br><br>".join(PARAGRAPHS)}
        <tr><td>Small print</table>""",
    "paragraphs as divisions": f"{MENU}<div>{HEADLINE}{wrap_in_tag('div', PARAGRAPHS)}</div>{MENU}",
    "split body": f"""{MENU}<div>{HEADLINE}<div class="part">{wrap_in_tag("p", PARAGRAPHS[:2])}</div><div>{MENU}</div>
        <div class="part">{wrap_in_tag("p", PARAGRAPHS[2:])}</div></div>""",
    "no names at all": f"""<div><div><h1>The Gazette</h1>{MENU}</div><div>{HEADLINE}{BODY}</div>
        <div>{wrap_in_tag("p", [NOISE] * 20)}</div><div>{wrap_in_tag("p", [NOISE] * 2)}</div></div>""",
    "no container": f"<div>{NOISE}</div>{MENU}{HEADLINE}{BODY}<div>{NOISE}</div><div><p>{NOISE}</p></div>",
    "advert in the text": f"""<div>{HEADLINE}{wrap_in_tag("p", PARAGRAPHS[:2])}<div>{NOISE} <a href="/">Buy</a></div>
        {wrap_in_tag("p", PARAGRAPHS[2:])}</div>""",
    "sections": f"""{MENU}<main>{HEADLINE}<section class="a">{wrap_in_tag("p", PARAGRAPHS[:2])}</section>
        <section class="b"><blockquote>{PARAGRAPHS[2]}</blockquote><ul><li>{PARAGRAPHS[3]}</ul></section></main>""",
    "headline apart": f'{MENU}<div class="entry-header">{HEADLINE}</div><div>{MENU}<div>{BODY}</div></div>',
    "modified names": f'<div class="page page-with-sidebar"><h2>{TITLE}</h2>{BODY}<aside>{NOISE}</aside></div>',
    "header never closed": f"<header>{MENU}<div>{HEADLINE}{BODY}</div>",
    "one form around all": f"<form>{MENU}<div><h2>{TITLE}</h2>{BODY}</div></form>",
    "no end tags": f"<body>{MENU}<div>{HEADLINE}<p>{'<p>'.join(PARAGRAPHS)}",
    "unseen parts": f"""<title>{NOISE}</title><div>{HEADLINE}<script>x = "</p><p>{NOISE}"</script><!-- {NOISE} -->
        <p hidden>{NOISE}</p>{BODY}<style>p {{}}</style><div style="display: none">{NOISE}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == STORY


# Article content that looks like boilerplate because of its ids, class names or links.
LINK = '<a href="/x">the full report of the harbour board</a>'
CONTENT_SECTIONS = [
    f'<section id="discussion"><h2>Discussion</h2><p>{PARAGRAPHS[2]}</p></section>',
    '<section id="side-effects"><h2>Side effects</h2><p>None.</p></section>',
    f'<h2 id="social-policy">Social policy</h2><h2 id="menu">Menu</h2><p>{PARAGRAPHS[0]}</p>',
    '<p>It closed at <span class="share-price">41.20</span>, as the <i class="ad">advert</i> said.</p>',
    f"<ul><li>Wall<li>See {LINK}<li>Gates</ul>",
    f"<ul><li>{LINK}</ul>",
    f"<table><tr><td>Source<td>{LINK}<tr><td>Year<td>2024</table>",
    '<table><tr><td class="share">41%<td><span class="side">North</span></table>',
    f"<p>{LINK}.</p>",
    f'<blockquote class="editors-comment">{PARAGRAPHS[0]}</blockquote>',
    f'<div class="ad-hoc-statement"><p>{PARAGRAPHS[0] * 3}</p></div>',
]
# Boilerplate in the middle or at the end of an article.
BOILERPLATE_ELEMENTS = [
    f'<div class="google-ad">{NOISE}</div>',
    f'<div class="share-buttons"><p>{NOISE}</p></div>',
    f'<span class="sponsored">{NOISE}</span>',
    f'<p class="notice">{NOISE}</p>',
    f'<section id="related"><h2>More to read</h2>{MENU}</section>',
    f'<section id="discussion"><div class="comment"><p>{NOISE * 30}</p></div></section>',
    f'<ol class="comment-list"><li>{NOISE}<li>{NOISE}</ol>',
]


@pytest.mark.parametrize(
    "container",
    ["article", 'article class="post comments-open"', 'div class="sidebar-layout"'],
)
@pytest.mark.parametrize("after", ["", BODY], ids=["at the end", "in the middle"])
def test_keeps_boilerplate_like_content_and_removes_embedded_boilerplate(
    container, after
):
    def strip_tags(markup: str) -> str:
        return " ".join(
            re.sub(
                "<[^>]*>", " ", re.sub("</?(?:a|i|span)(?: [^>]*)?>", "", markup)
            ).split()
        )

    for fragment in CONTENT_SECTIONS + BOILERPLATE_ELEMENTS:
        page = (
            MENU + wrap_in_tag(container, [HEADLINE + BODY + fragment + after]) + MENU
        )
        assert extract_page_text(page) == strip_tags(
            HEADLINE + BODY + fragment * (fragment in CONTENT_SECTIONS) + after
        )


# Pages without landmarks, headings, ids or class names, each paired with the extraction step it requires.
PLAIN_STORY = f"<div>{wrap_in_tag('p', PARAGRAPHS[::2] * 4)}</div>"
BARE_PAGES = {
    "a long listing of tagged scraps": (
        "cluster_threshold",
        f"<div>{'<div><b>Tide</b> <i>low</i> <b>at</b> <i>noon</i></div>' * 60}</div>{PLAIN_STORY}",
    ),
    "teasers that stand alone among links": (
        "smooth",
        f"<div>{f'{MENU}<p>{NOISE}</p>' * 12}{MENU}</div>{PLAIN_STORY}",
    ),
}
ABLATION_STUBS = {
    "smooth": lambda values, sigma: values,
    "cluster_threshold": lambda values: 1e-9,
}


@pytest.mark.parametrize("page", BARE_PAGES)
def test_bare_page_extraction_requires_smoothing_and_clustering(page, monkeypatch):
    step, markup = BARE_PAGES[page]
    assert extract_page_text(markup) == " ".join(PARAGRAPHS[::2] * 4)
    monkeypatch.setattr(extraction, step, ABLATION_STUBS[step])
    assert PARAGRAPHS[0] not in extract_page_text(markup)


def test_keeps_unnamed_div_in_article_only_if_text_is_dense(monkeypatch):
    text = wrap_in_tag("p", PARAGRAPHS[::2])
    sparse_markup = "<div><b>Buy</b> <i>now</i></div>" * 6
    page = f"<div>{text}<div>{wrap_in_tag('p', PARAGRAPHS[:3])}</div>{text}<div>{sparse_markup}</div>{text}</div>"
    expected = " ".join(PARAGRAPHS[::2] + PARAGRAPHS[:3] + PARAGRAPHS[::2] * 2)
    assert extract_page_text(page) == expected
    for step, stub in ABLATION_STUBS.items():
        with monkeypatch.context() as patch:
            patch.setattr(extraction, step, stub)
            assert extract_page_text(page) != expected


@pytest.mark.parametrize("seed", range(20))
def test_dense_lines_match_reference_implementation(seed):
    rng = random.Random(seed)
    line_specs = [
        (rng.choice([0, 3, 20, 400]) + (i == 0), rng.randint(2, 6)) for i in range(40)
    ]
    page = "".join(
        f"<p>{'<img>' * (n_tags - 2)}{'x' * length}<a href='/'>y</a></p>"
        for length, n_tags in line_specs
    )
    ratios = [math.log(1 + length / n_tags) for length, n_tags in line_specs]
    gaussian_kernel = {
        offset: math.exp(-offset * offset / 2) for offset in range(-3, 4)
    }
    smoothed = [
        (
            sum(gaussian_kernel.get(i - j, 0) * ratio for j, ratio in enumerate(ratios))
            / sum(gaussian_kernel.values())
            if line_ratio
            else 0
        )
        for i, line_ratio in enumerate(ratios)
    ]
    dense_lines, centroid = set(), max(smoothed)
    while dense_lines != (
        assigned_lines := {
            i for i, value in enumerate(smoothed) if abs(value - centroid) <= value
        }
    ):
        dense_lines, centroid = assigned_lines, sum(
            smoothed[i] for i in assigned_lines
        ) / len(assigned_lines)
    assert find_dense_lines(parse_lines(page))[0] == dense_lines


def test_normalizes_html_entities_inline_markup_and_whitespace():
    page = "<p> Caf&eacute; &amp;lt; t<b>e</b>a&#x21;\n\t<a href='/'>Read</a>&nbsp;on,<br>dear reader.</p><p>Next</p>"
    assert extract_page_text(page) == "Café &lt; tea! Read on, dear reader. Next"


def test_selects_first_region_on_tie():
    assert (
        extract_page_text(
            f"<article><p>A {NOISE}</p></article><article><p>B {NOISE}</p></article>"
        )
        == f"A {NOISE}"
    )


def test_smoothing_keeps_short_line_in_dense_region_and_drops_isolated_line():
    smoothed = smooth(np.array([0, 0, 2, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0.0]), 1)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


_FUZZ_TAGS = "p div a li td tr table article h1 nav b br script svg main form".split()
_HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in _FUZZ_TAGS for slash in ("", "/")] + [
    "<p hidden>",
    "<!--",
    "<![x[",
    "<",
    "&#x110000;",
]


@settings(deadline=None, max_examples=500)
@given(
    strategies.lists(
        strategies.sampled_from([*_HTML_FRAGMENTS, "word ", NOISE, "&#" + "9" * 5_000]),
        max_size=40,
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{NOISE}</footer>": "",
        f"<header><h1>The Gazette</h1>{MENU}</header>": "",
        "no markup": "no markup",
        f"<p>{NOISE}</p>" * 20_000: " ".join([NOISE] * 20_000),
        "<div>" * 20_000 + NOISE: NOISE,
        "<blockquote>nested" * 20_000: " ".join(["nested"] * 20_000),
        NOISE + "<a " * 100_000: NOISE,
    }
    pages = make_df(
        spark, "page_id bigint, html string", [*enumerate(cases)] * 2
    ).withColumn("text", lit(1))
    assert rows_of(extract_main_text(pages), "page_id", "text") == sorted(
        [*enumerate(cases.values())] * 2
    )
    assert extract_main_text(pages.filter("page_id < 0")).collect() == []


def test_query_returns_article_text_for_each_page(spark):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in read_table_rows("pages")
    ]
    assert rows_of(queries.page_texts(spark, data_folder("sf0.01"))) == sorted(expected)
