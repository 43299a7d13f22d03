"""A single-pass HTML parser that splits a page into text blocks and tolerates malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset(f"h{level}" for level in range(1, 7))

# Elements that start a new text block. All other tags are stripped in place.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset(("br", "hr", "body"))

# Elements whose content is excluded from the text. If unclosed, only the first two extend to the end of the page.
_SKIPPED_TAGS = "script style title textarea select button noscript template iframe object svg canvas audio video".split()
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}

# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}} | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)
_IMPLIED_END_TAGS |= dict.fromkeys(("dt", "dd"), {"dt", "dd"})

# Matches a comment, a tag (groups: slash, name, attributes) or a declaration, even if truncated at the end of the page.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds its lowercased class, id and role, plus "hidden" if it is not visible."""

    tag: str
    names: str = ""
    parent: "Element | None" = None


class Block(NamedTuple):
    """A text block with entities decoded and whitespace normalized. `link_chars` counts characters inside links."""

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed page: its `title`, block-level `elements` (parents before children) and `blocks` in document order."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.elements = [Element("body")]
        self.blocks = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._never_closed = set()
        self._pieces = []
        self._link_chars = 0
        self._link_depth = 0
        pos = int(html.startswith("\ufeff"))
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos, (closing_slash, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
                self._end_block()
                if closing_slash:
                    self._close(tag)
                elif tag in _BLOCK_TAGS:
                    self._begin(tag, attributes)
            elif tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
            elif (
                tag in _SKIPPED_TAG_END_PATTERNS
                and not closing_slash
                and not attributes.endswith("/")
            ):
                pos = self._skip(tag, html, pos)
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, raw: str) -> None:
        if raw:
            self._pieces.append(text := unescape(raw))
            if self._link_depth:
                self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(self._open[-1], text, self._link_chars))
        self._pieces, self._link_chars = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        while (
            (current_tag := self._open[-1].tag) == "p"
            or current_tag in HEADINGS
            or current_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close(current_tag)
        element = Element(
            tag,
            _parse_element_names(attributes.lower()) if attributes else "",
            self._open[-1],
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost `tag` element and everything still open inside it, including any link."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0

    def _skip(self, tag: str, html: str, pos: int) -> int:
        if tag in self._never_closed or not (
            end_tag := _SKIPPED_TAG_END_PATTERNS[tag].search(html, pos)
        ):
            self._never_closed.add(tag)
            return len(html) if tag in _SKIPPED_TAGS[:2] else pos
        if tag == "title" and not self.title:
            self.title = " ".join(unescape(html[pos : end_tag.start()]).split())
        return end_tag.end()


def _parse_element_names(attributes: str) -> str:
    values = {name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    return (
        f"{names} hidden"
        if "hidden" in values or _INVISIBLE.search(values.get("style", ""))
        else names
    )
