"""Tests for main text extraction. All pages, including their ads and reader comments, are synthetic."""

import random
import re
import time
from collections import Counter
from html import escape, unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import lit

from sitetally.llm import queries
from sitetally.llm.extraction import BOILERPLATE_NAMES, _extract_main_text, extract_text
from sitetally.llm.markup import Page
from tests.llm.corpus import CONFLICTING_COLUMNS, assert_keeps_columns, generate_text
from tests.support import create_df, collect_sorted_rows

PAGE_SECTIONS = (
    "header",
    "nav",
    "notice",
    "article",
    "ad",
    "comments",
    "comment",
    "sidebar",
    "footer",
)
TAGS = {"sidebar": "aside", "notice": "dialog"} | {
    tag: tag for tag in ("header", "nav", "article", "footer")
}

HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<td>",
    "<h1>",
    "<a href>",
    "<!--",
    "-->",
    "w.",
    *'<>"=&; ',
]

# Opening and closing tags of a page section in each layout. Only the first two layouts use semantic markup.
LAYOUTS = {
    "tags": lambda name: (
        (f"<{TAGS[name]}>", f"</{TAGS[name]}>")
        if name in TAGS
        else (f"<div id={name}>", "</div>")
    ),
    "classes": lambda name: (f"<DIV CLASS='site-{name} wide'>", "</DIV>"),
    "scrambled": lambda name: (
        f'<div class="x{"qwrtzpsdf"[PAGE_SECTIONS.index(name)]}">',
        "</div>",
    ),
    "bare": lambda name: ("<div>", "</div>"),
    "table": lambda name: ("<table><tr><td>", "</table>"),
}


def extract_main_text(
    html: str, boilerplate_names: frozenset = BOILERPLATE_NAMES
) -> str:
    return _extract_main_text(Page(html), 0.5, boilerplate_names)


def generate_page(seed: int, layout: str) -> tuple[str, str]:
    """Return an HTML page containing every kind of boilerplate, and its expected article text."""
    rng = random.Random(seed)

    def make_words(min_count: int, max_count: int) -> str:
        return generate_text(rng.random(), rng.randint(min_count, max_count))

    def make_sentences(min_count: int, max_count: int) -> str:
        return " ".join(
            f"{make_words(3, 8)}, {make_words(3, 9)}."
            for _ in range(rng.randint(min_count, max_count))
        )

    def make_section(name: str, content: str) -> str:
        return content.join(LAYOUTS[layout](name))

    def make_links() -> str:
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{n}">{make_words(1, 5)}</a>'
                for n in range(rng.randint(3, 9))
            )
            + "</ul>"
        )

    blocks = [("h1", make_words(4, 9))] + [
        ("p", make_sentences(1, 6)) for _ in range(rng.randint(2, 9))
    ]
    blocks += [
        ("h2", make_words(1, 4)),
        ("p", f"{make_sentences(2, 5)} <3 & more"),
        ("ul><li", make_words(2, 5)),
        ("pre", "x = 1"),
    ]
    article = [f"<{tag}>{escape(text)}</{tag.split('>')[0]}>" for tag, text in blocks]
    article.insert(
        3,
        make_section(
            "ad", f'{make_words(3, 6)}! <a href="/buy">{make_words(2, 3)}</a>'
        ),
    )
    comments = (
        f"<p>{make_words(1, 2)}</p><p>{make_sentences(1, 3)}</p><a href=#>Reply</a>"
        for _ in range(rng.randint(0, 9))
    )
    body = [
        make_section(
            "header", f"<p>{make_words(2, 3)}</p>{make_section('nav', make_links())}"
        ),
        make_section("notice", f"<p>{make_sentences(1, 2)}</p><button>Agree</button>"),
        make_section("article", "\n".join(article)),
        make_section(
            "comments",
            "<h3>Comments</h3>"
            + "".join(make_section("comment", comment) for comment in comments),
        ),
        make_section(
            "sidebar",
            f"<h3>{make_words(1, 2)}</h3><p>{make_sentences(1, 3)}</p>{make_links()}",
        ),
        make_section("footer", f"<p>&copy; {make_sentences(1, 1)}</p>{make_links()}"),
    ]
    return f"<title>{blocks[0][1]} | Site</title><body>{''.join(body)}", "\n".join(
        text for _, text in blocks
    )


@pytest.mark.parametrize("layout", ["tags", "classes"])
def test_extracts_exact_article_from_semantic_markup(layout):
    for html, article in (generate_page(seed, layout) for seed in range(100)):
        assert extract_main_text(html) == article


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate_names(layout):
    num_extra = num_expected = 0
    for html, article in (generate_page(seed, layout) for seed in range(100)):
        actual = Counter(extract_main_text(html, frozenset()).split())
        expected = Counter(article.split())
        assert expected <= actual
        num_extra = num_extra + (actual - expected).total()
        num_expected = num_expected + expected.total()
    assert num_extra / num_expected < 0.01


def test_prefers_long_punctuated_text_when_page_has_no_heading():
    paragraphs = [
        f"{generate_text(n, 30)}, {generate_text(-n, 20)}." for n in range(1, 4)
    ]
    short_blocks = "".join(f"<p>{generate_text(n, 4)}</p>" for n in range(60))
    html = f"<div class=a>{short_blocks}</div><div class=b><p>{'<p>'.join(paragraphs)}</div><div class=c>{generate_text(9, 25)}.</div>"
    assert extract_main_text(html) == "\n".join(paragraphs)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain  text\n", "plain text"),
        (
            "<p>a <b>b</b>c&nbsp;&amp;lt; &#233;&#x1F994;&euro; &xyz; 1 < 2",
            "a bc &lt; é🦔€ &xyz; 1 < 2",
        ),
        ("\ufeff<p>first<p>second<br/>third", "first\nsecond\nthird"),
        (
            "<p title='a > b'>kept<!-- <p>no --><script>'</p>'</SCRIPT ><style>p{}</style> too",
            "kept too",
        ),
        (
            "<main><p>open <a href=x>link</p><p>It has ended.</div></b><p>cut <i cl",
            "open link\nIt has ended.\ncut",
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1><p>In a form.</form><footer>End",
            "Title\nIn a form.",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h2>Own</h2></header><p>Some words.",
            "Own\nSome words.",
        ),
        (
            "<p>shown<div hidden>no</div><p style='display: none'>no<p><svg/>also<script>never closed",
            "shown\nalso",
        ),
        (
            "<h1>T</h1><table><tr><th>a<td class=n>1<tr><th>b<td class=n>2</table>",
            "T\na\n1\nb\n2",
        ),
        (
            "<nav><a href=/>Home</a></nav><p><a href=/x>Only a link</a><footer>All rights reserved.</footer>",
            "",
        ),
    ],
)
def test_handles_malformed_and_unusual_markup(html, text):
    assert extract_main_text(html) == text


@hypothesis_settings(deadline=None)
@given(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece", ["<div>a.", "<a b='", "<!--", "<button>x", "</td>", "<h2>a", "<p x=y "]
)
def test_handles_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 40_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_very_long_page(spark):
    lines = [f"{generate_text(n % 50, 40)}." for n in range(9000)]
    long_html = f"<nav>Menu</nav><article><p>{'<p>'.join(lines)}"
    rows = [(1, None), (2, ""), (None, "<p>🦔 é"), (None, "<p>🦔 é"), (3, long_html)]
    pages_df = create_df(spark, rows, "page_id long, html string").withColumn(
        "text", lit(0)
    )
    result_df = extract_text(
        pages_df.select(
            "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
        )
    )
    article = "\n".join(lines)
    expected = [
        *[(None, "🦔 é", 3)] * 2,
        (1, "", 0),
        (2, "", 0),
        (3, article, len(article)),
    ]
    assert collect_sorted_rows(result_df, "page_id", "text", "n_chars") == expected
    assert_keeps_columns(result_df)
    assert collect_sorted_rows(extract_text(pages_df.limit(0))) == []


def test_extracted_text_matches_article_element_on_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, html in collect_sorted_rows(
        pq.read_table(data_dir / "sf0.01/pages.parquet")
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block).split())
                    for block in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert (
        collect_sorted_rows(queries.main_texts(spark, str(data_dir / "sf0.01")))
        == expected
    )
