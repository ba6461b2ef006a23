"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import create_df, collect_values
from tests.llm.corpus import make_prose
from touchline.llm import html_tree, main_text, queries
from touchline.llm.main_text import page_text

BLOCKS = [
    "The headline",
    make_prose(1, 60),
    "Short.",
    make_prose(2, 90),
    make_prose(3, 40),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
TITLE = f"<h2>{BLOCKS[0]}</h2>"
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_prose(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<article><p>{make_prose(n, 150)}</p></article>" for n in range(10, 14)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>
        {HEADLINE}</header><div>{PARAGRAPHS[0]}<div class="ad-slot">Buy now</div>{PARAGRAPHS[1]}
        </div><div>{LINKS}</div><section>{"".join(PARAGRAPHS[2:])}</section></article>
        <section id="readerComments">{COMMENTS_HTML}</section></main><aside>{make_prose(5, 300)}</aside>
        <footer>{make_prose(6)}</footer>""",
    "classes": f"""<div class="cookie-notice">{make_prose(5, 300)}</div><div class="page has-sidebar">
        <div id="post">{HEADLINE}<div>{BODY}</div></div><div class="sidebar">{make_prose(6)}</div></div>
        <form><label>Your address</label><input><button>Send</button></form>
        <div hidden>{make_prose(7, 300)}</div>""",
    "no hints": f"""<div>{LINKS}</div><div><div>{HEADLINE}{BODY}</div><div>{LINKS}</div></div>
        <div>{make_prose(5, 9)} <a href="/terms">Terms</a></div><div><p>{make_prose(6, 12)}</p></div>""",
    "split": f"""<div>{LINKS}</div><div>{HEADLINE}{"".join(PARAGRAPHS[:2])}</div><div>{LINKS}</div>
        <div>{"".join(PARAGRAPHS[2:])}</div><div>{LINKS}</div>""",
    "table in a form": f"""<FORM><table><tr><td>{LINKS}<td>{HEADLINE}
        {"<br> <br>".join(BLOCKS[1:])}<tr><td><a href="/">Home</a></table></FORM>""",
    "bare": f"{HEADLINE}{BODY.replace('</p>', '')}",
    "deep": f"<div>{LINKS}</div>{'<div>' * 5000}{HEADLINE}{BODY}{'</span>' * 5000}",
    "open comments": f'{LINKS}<article class="post comments-open">{TITLE}{BODY}</article>',
    "all in a form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div><div>{LINKS}</div></form>",
    "sidebar wrapper": f"""{LINKS}{HEADLINE}<div class="content-sidebar-wrap"><div>{BODY}</div>
        <div class="sidebar">{make_prose(5, 60)}</div></div>""",
    "widget": f'{LINKS}<div class="widget">{TITLE}<div class="widget-content">{BODY}</div></div>',
    "post header": f"""<div><header><h1>Site</h1>{LINKS}</header><div><header>{HEADLINE}</header>
        <div>{BODY}</div></div></div>""",
    "telling ids": f"""{LINKS}<article>{HEADLINE}<section id="related-work">{PARAGRAPHS[0]}
        </section><section id="social-history">{PARAGRAPHS[1]}</section><section>{PARAGRAPHS[2]}
        </section><section id="cookie-recipes">{PARAGRAPHS[3]}</section></article>""",
    "classed heading": f"""{LINKS}<div>{HEADLINE}{PARAGRAPHS[0]}
        <h2 class="section-header">{BLOCKS[2]}</h2>{"".join(PARAGRAPHS[2:])}</div>""",
    "small parts": f"""{LINKS}<div>{HEADLINE}<blockquote>{BLOCKS[1]}</blockquote><h2>{BLOCKS[2]}
        </h2><div class="a">{PARAGRAPHS[2]}</div><div class="b">{PARAGRAPHS[3]}</div></div>""",
    "linked advert": f"""<article>{HEADLINE}{PARAGRAPHS[0]}<div class="x9">Try <a href="/buy">the
        best soap in town</a></div>{"".join(PARAGRAPHS[1:])}</article>""",
    "neutral comments": f"""{LINKS}<article>{HEADLINE}{BODY}<div class="c1">{COMMENTS_HTML}</div>
        </article><article class="c2"><p>{make_prose(8, 600)}</p></article>""",
    "entries only": f"""{LINKS}<article><header>{HEADLINE}</header><article>{PARAGRAPHS[0]}
        </article><article>{"".join(PARAGRAPHS[1:])}</article>
        <section class="comments">{COMMENTS_HTML}</section></article>{COMMENTS_HTML}""",
    "lead and named entries": f"""{LINKS}<article>{HEADLINE}{PARAGRAPHS[0]}<div class="live-feed">
        <article>{"</article><article>".join(PARAGRAPHS[1:])}</article></div>
        <div class="c1">{COMMENTS_HTML}</div></article>""",
    "lead and a marked entry": f"""<article class="liveblog">{HEADLINE}{PARAGRAPHS[0]}<article
        itemprop="liveBlogUpdate">{"".join(PARAGRAPHS[1:])}</article>{COMMENTS_HTML}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p {}</style><script>w("</p><p>x")</script></head>'
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}<!-- <p>note</p> --></body></html>"
    assert page_text(page).split("\n\n") == BLOCKS


def test_includes_lead_and_trailing_blocks_around_densest_subtree():
    lead, *middle, between, last = (make_prose(n, 30) for n in range(11))
    page = f"""<div><h1><a href="/">Site</a></h1>{LINKS}</div><div>{HEADLINE}<p>{lead}</p>
        <div class="k7"><p>{"<p>".join(middle)}</div><div class="z2">{between}</div>
        <div class="q4"><p>{last}</div></div>"""
    assert page_text(page).split("\n\n") == [BLOCKS[0], lead, *middle, between, last]


def test_density_finds_article_without_markup_hints(monkeypatch):
    assert page_text(LAYOUTS["no hints"]).split("\n\n") == BLOCKS
    monkeypatch.setattr(main_text, "composite_density", lambda element, body: 1.0)
    assert page_text(LAYOUTS["no hints"]).split("\n\n") != BLOCKS


# A tree is either a list of subtrees or a paragraph given as (plain, link) character counts.
TREES = st.recursive(
    st.tuples(st.integers(1, 400), st.sampled_from([0, 0, 9, 300])),
    lambda subtrees: st.lists(subtrees, min_size=1, max_size=4),
)


@given(st.lists(TREES, min_size=1, max_size=4))
def test_main_subtree_and_threshold_match_exhaustive_search(page):
    def render_html(tree) -> str:
        if isinstance(tree, list):
            return f"<div>{''.join(map(render_html, tree))}</div>"
        link = f"<a href=/>{'y' * tree[1]}</a>" if tree[1] else ""
        return f"<p>{'x' * tree[0]}{link}</p>"

    def compute_density(tree) -> float:
        tree_html = render_html(tree)
        page_html = render_html(page)
        chars = tree_html.count("x") + tree_html.count("y")
        link_chars = tree_html.count("y")
        tags = tree_html.count("</") - 1
        page_link_ratio = max(page_html.count("y"), 1) / (
            page_html.count("x") + page_html.count("y")
        )
        base = math.log(
            chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
        )
        inverse_link_ratio = (
            chars / max(link_chars, 1) * max(tags, 1) / max(tree_html.count("<a"), 1)
        )
        return chars / max(tags, 1) * math.log(inverse_link_ratio) / math.log(base)

    def iter_density_sums(tree, min_density: float):
        min_density = min(min_density, compute_density(tree))
        yield sum(map(compute_density, tree)), min_density
        for subtree in tree:
            yield from (
                iter_density_sums(subtree, min_density)
                if isinstance(subtree, list)
                else ()
            )

    actual = main_text.Page("".join(map(render_html, page)))
    candidates = list(iter_density_sums(page, math.inf))
    assert actual.sum[actual.main] == pytest.approx(max(candidates)[0])
    assert pytest.approx((actual.sum[actual.main], actual.threshold)) in candidates


def test_density_sum_tie_selects_first_subtree():
    page = "".join(f"<article><p>{word * 50}<p>{word * 50}</article>" for word in "ab")
    assert page_text(page) == f"{'a' * 50}\n\n{'a' * 50}"


def test_composite_density_matches_hand_computed_values():
    body = html_tree.parse(
        f'<div><p>{"x" * 80}</p><p><a href="/">{"y" * 20}</a></p></div>'
    )
    (container,) = body.elements
    base = math.log(100 / 80 * 20 + 20 / 100 * 100 + math.e)
    assert main_text.composite_density(container, body) == pytest.approx(
        100 / 3 * math.log(15, base)
    )
    assert main_text.composite_density(container.elements[1], body) == 0


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;lt;\n\t&#x1F600;&eacute; <b>bo</b>ld<br>next <a href=x>link</a></p><p>1 < 2"
    assert page_text(page) == "a&lt; 😀é bold next link\n\n1 < 2"


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a~href=x> </a> <div> <li> <br> <![x < &# x <h1>".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = page_text("".join(fragments).replace("~", " "))
    assert (
        all(block == block.strip() != "" for block in text.split("\n\n")) or text == ""
    )


def test_handles_missing_and_very_long_articles(spark):
    pages = [None, "", "<nav>Home</nav><script>x</script>", "x", "😀 y", BODY * 2000]
    result = main_text.extract_main_text(
        create_df(spark, "n int, html string", enumerate(pages))
    )
    texts = ["", "", "", "x", "😀 y", "\n\n".join(BLOCKS[1:] * 2000)]
    expected = [(n, text, len(text)) for n, text in enumerate(texts)]
    assert collect_values(result, "n", "text", "n_chars") == expected


def test_matches_regex_extraction_on_sample_data(spark, sample):
    def extract_article(page: str) -> str:
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in texts if words)

    pages = collect_values(
        queries.read_corpus_table(spark, sample, "pages"), "page_id", "html"
    )
    actual = collect_values(queries.page_main_texts(spark, sample), "page_id", "text")
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]
