"""The main text of web pages, by tag-path ratios (Wu et al. 2013 and 2016).

The blocks of an article share a few paths from the root, and are long and well punctuated. Menus
and the like have paths of their own, with short, linked and unpunctuated blocks. Per page:

1. *Aggregate* the blocks, their length outside links and their punctuation per tag path.
2. *Smooth* along the tree. Paths that end in the same *box*, an element that lays out the page,
   pool their figures, so that a subheading or list fares like the paragraphs around it. A box also
   gets a little from the boxes in it, and passes some of its length on to them.
3. *Fuse* the length and the ratios of length and punctuation to blocks into one score per path.
4. *Threshold*: keep the blocks of all paths that come near the best score.

Every page is judged by itself, so nothing is shuffled and a host with most of the pages is no hot key.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from sitetally.llm.markup import HEADINGS, Block, Element, Page

# The tags, and the words in classes, ids and roles, by which a page declares a part not to be its article.
BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar search "
    "header masthead banner footer contentinfo copyright aside sidebar complementary related share social "
    "notice cookie cookies consent gdpr dialog modal popup ad ads advert adverts advertisement promo sponsor sponsored "
    "form newsletter subscribe signup login comment comments reply replies hidden".split()
)

# A header is the article's own if it lies in the main element, or in or under one of these names.
_ARTICLE_NAMES = frozenset("article post entry story".split())
_LAYOUT_TAGS = frozenset("div article main nav aside footer form dialog".split())

_PUNCTUATION = re.compile("[.,;:!?…。、，；：！？،؛؟।]")
_NAME_WORD = re.compile("[a-z][a-z0-9]*")
_NUMBER = re.compile("[0-9]+")

# The figures per block at which a ratio is worth one half, and the punctuation that any block is credited with.
_USUAL_CHARS = 50
_USUAL_MARKS = 1
_LEAST_MARKS = 0.25
# A path loses by its links only if less than this share of its text lies outside them.
_UNLINKED_TEXT_RATIO = 0.7
# The shares of a box's figures that reach the box around it, and of its length that reach those in it.
_OUTWARDS, _INWARDS = 0.15, 0.55
# The boxes of the headline and of the first paragraph after it count so many times their whole length.
_LEADING, _PARAGRAPH_CHARS = 9, 80


@dataclass(eq=False, slots=True)
class _Figures:
    """Of a path, or of a box with all paths that end in it. `box` is the one that it lies in."""

    box: "_Figures | None"
    blocks: float = 0
    chars: float = 0
    marks: float = 0
    all_chars: float = 0
    length: float = 0

    def add(self, other: "_Figures", share: float = 1) -> None:
        self.blocks += share * other.blocks
        self.chars += share * other.chars
        self.marks += share * other.marks

    def fused(self) -> float:
        text_ratio = self.chars / self.blocks
        punctuation_ratio = self.marks / self.blocks + _LEAST_MARKS
        evened = (
            text_ratio
            / (text_ratio + _USUAL_CHARS)
            * punctuation_ratio
            / (punctuation_ratio + _USUAL_MARKS)
        )
        return math.sqrt(self.length) * evened


def extract_text(
    pages: DataFrame,
    *,
    threshold: float = 0.5,
    furniture: frozenset[str] = BOILERPLATE_NAMES
) -> DataFrame:
    """`pages` with `text`, the main text of the whole column `html`, and `n_chars`, its code points.

    A path is kept if its score is at least `threshold` times the page's best, and the headline always
    is. Text below a tag or name in `furniture` adds no length to its path, as if it were a link; with
    an empty set the ratios decide alone. Kept blocks are joined by line feeds, in page order and uncut.

    A page that is null, empty or has nothing but links and furniture gives an empty text. Only `html`
    decides, so other columns may be null and repeated rows fare alike. No rows give no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def extract(htmls: pa.Array) -> pa.Array:
        decoded = (
            (html or b"").decode(errors="replace")
            for html in htmls.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(
            [_extract_main_text(Page(html), threshold, furniture) for html in decoded],
            pa.string(),
        )

    # Unmarked, the function would be copied into a filter on its result and run twice.
    text = arrow_udf(extract, "string").asNondeterministic()("html")
    return pages.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _extract_main_text(page: Page, threshold: float, furniture: frozenset[str]) -> str:
    aside = _find_boilerplate(page, furniture)
    path_of, boxes = _build_tag_paths(page)
    for element, text, link_chars in page.blocks:
        path = path_of[element]
        path.blocks += 1
        path.all_chars += len(text)
        if element not in aside:
            path.chars += len(text) - link_chars
            path.marks += len(_PUNCTUATION.findall(text))

    paths = dict.fromkeys(path_of[block.element] for block in page.blocks)
    opening = _find_headline_and_lead(
        [block for block in page.blocks if block.element not in aside], page.title
    )
    _smooth_path_stats(paths, boxes, {path_of[block.element].box for block in opening})
    scores = {
        path: path.box.fused()
        * min(1, path.chars / path.all_chars / _UNLINKED_TEXT_RATIO)
        for path in paths
    }
    least = threshold * max(scores.values(), default=0)
    kept = {path for path, score in scores.items() if score >= least > 0}
    return "\n".join(
        block.text
        for block in page.blocks
        if path_of[block.element] in kept or block in opening[:1]
    )


def _build_tag_paths(page: Page) -> tuple[dict[Element, _Figures], list[_Figures]]:
    """The path of each element, and the boxes from the outside in.

    A step of a path is a tag with its names, numbers aside. Nameless boxes of several blocks go by their place.
    """
    held = _sum_subtrees(page, Counter(block.element for block in page.blocks))
    root = page.elements[0]
    boxes = [_Figures(None)]
    known = {}
    path_of = {root: _Figures(boxes[0])}
    held_by_box = {root: held[root]}
    for element in page.elements[1:]:
        above = path_of[element.parent]
        in_box = held_by_box[element.parent]
        # A mere wrapper of all that its box holds lays nothing out.
        is_box = (
            _is_layout_element(element, held[element]) and 0 < held[element] < in_box
        )
        place = element if is_box and not element.names and held[element] > 1 else None
        step = above, element.tag, _NUMBER.sub("", element.names), is_box, place
        if step not in known:
            boxes += [_Figures(above.box)] * is_box
            known[step] = _Figures(boxes[-1] if is_box else above.box)
        path_of[element], held_by_box[element] = known[step], (
            held[element] if is_box else in_box
        )
    return path_of, boxes


def _is_layout_element(element: Element, blocks: int) -> bool:
    """A table of data has several cells of one block each, and a nameless section only divides a text."""
    by_use = {"section": bool(element.names), "table": blocks == 1, "td": blocks > 1}
    return by_use.get(element.tag, element.tag in _LAYOUT_TAGS)


def _smooth_path_stats(
    paths: dict[_Figures, None], boxes: list[_Figures], leading: set[_Figures]
) -> None:
    """Pool the figures of the paths in their boxes, and give each box its smoothed `length`."""
    for path in paths:
        path.box.add(path)
        path.box.all_chars += path.chars
    for inner in reversed(boxes[1:]):
        inner.box.add(inner, _OUTWARDS)
        inner.box.all_chars += inner.all_chars
    for box in boxes:
        own = _LEADING * box.all_chars if box in leading else box.chars
        box.length = max(own, _INWARDS * box.box.length if box.box else 0)


def _find_boilerplate(page: Page, furniture: frozenset[str]) -> set[Element]:
    """The elements in furniture. One with a top heading and most of the text is none, such as a form around all."""
    chars = Counter()
    for element, text, link_chars in page.blocks:
        chars[element] += len(text) - link_chars
    chars = _sum_subtrees(page, chars)
    headed = _sum_subtrees(
        page, Counter(element for element in page.elements if element.tag == "h1")
    )
    aside, in_article = set(), set()
    for element in page.elements[1:]:
        words = {element.tag, *_NAME_WORD.findall(element.names)}
        if (
            element.parent in in_article
            or words & _ARTICLE_NAMES
            or element.tag == "main"
        ):
            in_article.add(element)
            words.discard("header")
        holds_article = headed[element] and 2 * chars[element] > chars[page.elements[0]]
        if element.parent in aside or (words & furniture and not holds_article):
            aside.add(element)
    return aside


def _find_headline_and_lead(blocks: list[Block], title: str) -> list[Block]:
    """The headline, which is the heading that gives most of the title or else the first h1, and the next paragraph."""

    def claim(block: Block) -> tuple[int, bool]:
        in_title = block.element.tag in HEADINGS and (
            block.text in title or block.text.startswith(title)
        )
        return min(len(block.text), len(title)) * in_title, block.element.tag == "h1"

    headline = max(blocks, key=claim, default=None)
    if headline is None or not any(claim(headline)):
        return []
    later = blocks[blocks.index(headline) + 1 :]
    return [
        headline,
        *[
            block
            for block in later
            if len(block.text) - block.link_chars >= _PARAGRAPH_CHARS
        ][:1],
    ]


def _sum_subtrees(page: Page, amounts: Counter) -> Counter:
    for element in reversed(page.elements[1:]):
        amounts[element.parent] += amounts[element]
    return amounts
