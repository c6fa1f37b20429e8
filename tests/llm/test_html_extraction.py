"""Tests for main text extraction on synthetic pages with known article text."""

import html
import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmatch.llm import html_extraction, queries
from shelfmatch.llm.html_extraction import (
    Page,
    composite_density,
    extract_main_text,
    main_text,
)
from shelfmatch.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.frames import make_df
from tests.llm.samples import random_prose, with_conflicting_columns

TEXT_BLOCKS = [
    "A title",
    *(
        " ".join(random_prose(n_words, n_words).split())
        for n_words in (60, 2, 90, 45, 3)
    ),
]
TITLE = f"<h1>{TEXT_BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in TEXT_BLOCKS[1:])
ARTICLE_PARTS = [
    "".join(f"<p>{block}</p>" for block in blocks)
    for blocks in (TEXT_BLOCKS[1:4], TEXT_BLOCKS[4:])
]
NAV_LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(8))
    + "</ul>"
)
HTML_FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<a href>|</b>|<li>|<td>|<tr>|<svg>|<![x|<!--|<|&#|x| ".split(
        "|"
    )
)
COMMENT = f'<div><a href="/user">A reader</a><p>{random_prose(7, 50)}</p></div>'
BOILERPLATE_TEXT = random_prose(9, 400)
INNER_PARAGRAPHS = "".join(f"<p>{block}</p>" for block in TEXT_BLOCKS[1:5])
NESTED_ARTICLE = f"<article>{COMMENT}</article>"
SUBTITLE = TITLE.replace("h1", "h2")
ADVERT = '<div><a href="/buy">Buy two and get one free</a></div>'
TEASER = '<p><a href="/other">Another story that you may like</a> today</p>'

PAGE_LAYOUTS = {
    "elements": f"<header>Site{NAV_LINKS}</header><article>{TITLE}{BODY}</article><aside>{BOILERPLATE_TEXT}</aside><footer>c</footer>",
    "no names": f"<div>{NAV_LINKS}</div><div><div>{TITLE}{BODY}</div><div>More{NAV_LINKS}</div></div><div>Imprint</div>",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{TITLE}{BODY}<tr><td>Imprint</table>",
    "title apart": f"{NAV_LINKS}<div>{TITLE}<div>{BODY}</div></div>",
    "in parts": f'{NAV_LINKS}<div class="part">{TITLE}{ARTICLE_PARTS[0]}</div>{NAV_LINKS}<div class="part">{ARTICLE_PARTS[1]}</div><p>Imprint',
    "line breaks": f"{NAV_LINKS}<div>{'<br><br>'.join(TEXT_BLOCKS)}</div><div>Imprint</div>",
    "long comments": f'<div>{TITLE}{BODY}</div><div id="readerComments"><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div>',
    "unnamed comments": f"{NAV_LINKS}<div>{TITLE}{BODY}</div><div>{COMMENT * 8}</div><div>{random_prose(8, 25)}</div>",
    "article header": f"<main><article><header>{TITLE}</header><div>{BODY}</div><footer>Tags</footer></article></main>",
    "wrapping form": f'<form><div class="layout-sidebar">{NAV_LINKS}<div>{TITLE}{BODY}</div></div></form>',
    "state in a name": f'<nav>{NAV_LINKS}</nav><article class="post comments-open">{SUBTITLE}{BODY}</article><footer>c',
    "named wrapper": f'<header><h1>Site</h1></header><div class="sidebar-right"><div>{SUBTITLE}{BODY}</div></div>',
    "named body": f'<main>{TITLE}<div class="text-widget">{BODY}</div></main>',
    "topic in an id": f'<article>{TITLE}{ARTICLE_PARTS[0]}<section id="social-history">{ARTICLE_PARTS[1]}</section></article>',
    "header in main": f"{NAV_LINKS}<main><header>{TITLE}</header>{BODY}</main>",
    "header in a division": f"{NAV_LINKS}<div><header>{TITLE}</header>{BODY}</div>",
    "nested comments": f"<article>{TITLE}{BODY}<section><h2>Replies</h2>{NESTED_ARTICLE * 9}</section>",
    "named inside": f'<article>{TITLE}{BODY}<div class="share-this">Share</div><div id="comments">{COMMENT * 9}</div>',
    "advert inside": f"<article>{TITLE}{ARTICLE_PARTS[0]}{ADVERT}{ARTICLE_PARTS[1]}</article>",
    "advert between": f"{NAV_LINKS}<section>{TITLE}{ARTICLE_PARTS[0]}</section>{ADVERT}<section>{ARTICLE_PARTS[1]}</section>",
    "short ends": f"{NAV_LINKS}<main>{TITLE}<section>{INNER_PARAGRAPHS}</section><p>{TEXT_BLOCKS[5]}</p><div>{COMMENT * 2}</div></main>",
    "long quotation": f"{NAV_LINKS}<div>{SUBTITLE}<blockquote>{INNER_PARAGRAPHS}</blockquote><p>{TEXT_BLOCKS[5]}</p></div><div>Imprint",
    "linked title": f'{NAV_LINKS}<article><div><h2><a href="/">{TEXT_BLOCKS[0]}</a></h2></div>{BODY}</article>',
    "many teasers": f"<div>{TEASER * 60}</div><div>{SUBTITLE}{BODY}</div>",
    "interrupted": (
        f'<div class="cookie-notice">{BOILERPLATE_TEXT}</div><div>{TITLE}<div class="ad">Buy</div>{NAV_LINKS}<script>"</p>"</script>'
        f"<form>Sign up<button>Go</button></form><p hidden>No</p><style>p {{}}</style><!-- <p>No -->{BODY}</div>"
    ),
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_full_article(layout):
    assert main_text(
        f"<html><head><title>Site</title></head><body>{PAGE_LAYOUTS[layout]}"
    ) == "\n\n".join(TEXT_BLOCKS)


def test_density_is_required_to_distinguish_article_from_teasers(monkeypatch):
    monkeypatch.setattr(html_extraction, "composite_density", lambda *_counts: 1.0)
    assert TEXT_BLOCKS[1] not in main_text(PAGE_LAYOUTS["many teasers"])


def random_tree(rng: random.Random, depth: int) -> tuple:
    """Return a random ``(tag, children)`` tree in which each child is a subtree or a string."""
    if depth == 0 or rng.random() < 0.3:
        text = random_prose(rng.randrange(999), rng.choice([1, 4, 30])).strip()
        return "p", rng.choice([[text], [("a", [text])], [text, ("a", ["more"])]])
    return "div", [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 5))]


def markup(tree: tuple | str) -> str:
    return (
        tree
        if isinstance(tree, str)
        else f"<{tree[0]} href>{''.join(map(markup, tree[1]))}</{tree[0]}>"
    )


def counts(tree: tuple | str, in_link: bool = False) -> list[int]:
    """Count the characters, tags, link characters and link tags in a tree."""
    if isinstance(tree, str):
        return [len(tree), 0, len(tree) * in_link, 0]
    child_counts = (counts(child, tree[0] == "a") for child in tree[1])
    return [sum(column) for column in zip([0, 1, 0, tree[0] == "a"], *child_counts)]


def reference_density_selection(
    tree: tuple, link_ratio: float, min_density: float = math.inf
) -> tuple[float, float]:
    """Return the maximum density sum in a tree and the minimum density on the path to its container."""

    def density(node: tuple | str) -> float:
        chars, tags, link_chars, link_tags = counts(node)
        return composite_density(chars, tags - 1, link_chars, link_tags, link_ratio)

    min_density = min(min_density, density(tree))
    child_results = [
        reference_density_selection(child, link_ratio, min_density)
        for child in tree[1]
        if child[0] == "div"
    ]
    return max(
        [(sum(map(density, tree[1])), min_density), *child_results],
        key=lambda result: result[0],
    )


def test_selection_matches_recursive_reference_on_random_layouts():
    for rng in map(random.Random, range(200)):
        body = ("body", [random_tree(rng, 3) for _ in range(3)])
        page, (chars, _, link_chars, _) = Page(markup(body)), counts(body)
        expected = reference_density_selection(body, max(link_chars, 1) / chars)
        assert (page.sums[page.best], page.threshold) == pytest.approx(expected)
        assert any(
            node_index <= page.best < page.nodes[node_index].end
            for node_index in page.selected()
        )


def test_keeps_links_in_article_content():
    sources = (
        "<ul>"
        + "".join(f'<li><a href="/{name}">{name}</a></li>' for name in "abc")
        + "</ul>"
    )
    note = '<p>See the <a class="related-link" href="/">report</a> for <span class="ad">more</span>.</p>'
    expected = "\n\n".join([*TEXT_BLOCKS, "See the report for more.", *"abc"])
    for tag in ("article", "div"):
        assert (
            main_text(f"{NAV_LINKS}<{tag}>{TITLE}{BODY}{note}\n{sources}</{tag}>")
            == expected
        )


def test_keeps_block_with_boilerplate_class_if_it_is_the_only_body_text():
    page = '<main><h1>A rather long title for this</h1><div class="notice">Closed</div></main>'
    assert main_text(page) == "A rather long title for this\n\nClosed"
    assert main_text('<div class="ad">Buy it</div><article></article>') == ""


def test_composite_density_matches_published_formula():
    base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.25) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2, base)
    )
    assert (
        composite_density(30, 3, 30, 3, 0.25)
        == composite_density(0, 0, 0, 0, 0.25)
        == 0
    )


def test_ignores_leading_zeros_in_numeric_character_references():
    assert (
        main_text(f"<p>&#000000065;&#{'0' * 5000}66;&#x000000043;&#000;") == "ABC\ufffd"
    )


def test_handles_character_references_whitespace_and_inline_markup():
    page = "<p> A&amp;B &lt;i&gt;\n\t caf&#233; un<b>bro</b>ken <a href=/>link</a><br>on <p><b>open<br><p>&amp;lt;</p>"
    assert main_text(page) == "A&B <i> café unbroken link on\n\nopen\n\n&lt;"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert "  " not in main_text("".join(fragments))


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        f"<nav>{NAV_LINKS}</nav><footer>Imprint</footer>": "",
        '<div id="page-sidebar"><h2>Small title</h2><p>Text</p><footer>Imprint</footer></div>': "Small title\n\nText",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>&#{'9' * 5000};": "\ufffd",
        BODY * 2000: "\n\n".join(TEXT_BLOCKS[1:] * 2000),
    }
    pages = with_conflicting_columns(
        make_df(spark, "html string, page_id long, text int", zip([*cases, ""]))
    )
    expected = [(None, text, "extra") for text in [*cases.values(), ""]]
    assert_same_rows(
        extract_main_text(pages).select("page_id", "text", "row"), expected
    )
    assert extract_main_text(pages.limit(0)).count() == 0


def test_query_extracts_article_from_every_sample_page(spark, tables):
    expected = []
    for page in read_table(spark, tables, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in article.split("<p>")
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, tables), expected)
