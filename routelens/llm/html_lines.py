"""Convert a stream of HTML parser events into lines, one per block of visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from string import digits
from typing import NamedTuple

# HTML tags by category: text blocks contain text, containers contain text blocks, and all other tags are inline.
HEADING_TAGS = {*"h1 h2 h3 h4 h5 h6".split()}
_TEXT_BLOCK_TAGS = HEADING_TAGS | {
    *"address blockquote dd dl dt figcaption figure li ol p pre section summary ul".split()
}
_TABLE_TAGS = {*"caption table tbody td tfoot th thead tr".split()}
_CONTAINER_TAGS = {
    *"article aside body center details dialog div fieldset footer form header main menu nav".split()
}
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | _TABLE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_IGNORED_TAGS = {
    *"audio button canvas iframe noscript object script select style svg template textarea title video".split()
}
_IMPLIED_END_TAGS = {
    tag: group for group in (["a"], ["li"], ["dd", "dt"], ["td", "th"]) for tag in group
}

# Boilerplate indicators. Tags and roles are definitive; words in a class or id are only hints.
_BOILERPLATE_TAGS_AND_ROLES = {
    *"alert aside banner complementary contentinfo dialog footer header menu nav navigation".split()
}
_BOILERPLATE_HINTS = set(
    """ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright discussion footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Comment section headings in English, German, French and Spanish, with an optional comment count.
_COMMENT_HEADING_PATTERN = re.compile(
    r"[\W\d]*((reader|user)s?\W{1,2})?(comments?|replies|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# Minimum length for a line to count as prose rather than a caption, byline or tagline.
PROSE_CHARS = 200


@dataclass(eq=False, slots=True)
class Element:
    """An element with its `kind` (class and id), nearest block, container and suspected boilerplate, and outermost article."""

    tag: str
    kind: str = ""
    parent: Element | None = None
    depth: int = 0
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None
    suspect: Element | None = None
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False
    in_title_area: bool = False
    discussion_has_begun: bool = False


class Line(NamedTuple):
    """A block's text, link character count, tag count since the previous line, and whether it is in a comment section."""

    text: str
    link_chars: int
    tags: int
    block: Element
    in_discussion: bool


def parse_lines(html: str) -> list[Line]:
    """Return the page's lines in order, with character references decoded and whitespace collapsed. Accepts any text."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._current = Element("body")
        self._current.block = self._current.container = self._current
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._texts = []
        self._link_chars = 0
        self._tags = 0
        self._chars_since_title = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._current.is_unseen and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            self.end_line()
            if tag != "br" and (
                self._current.block.tag == "p"
                or self._current.block.tag in HEADING_TAGS
            ):
                self._leave(self._current.block)
        for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if (
                self._open[end_tag]
                and self._open[end_tag][-1].block is self._current.block
            ):
                self._leave(self._open[end_tag][-1])
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._current = _create_child_element(self._current, tag, dict(attrs))
            self._open[tag].append(self._current)
        if tag == "article" and self._current.article is not self._current:
            self._begin_discussion(self._current)
        elif tag == "article":
            self._chars_since_title = 0

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open[tag]:
            element = self._open[tag][-1]
            if (
                tag in _BLOCK_TAGS
                or tag == "a"
                or element.is_unseen
                or element.block is self._current.block
            ):
                self._leave(element)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if self._current.is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse a marked section as a comment, as browsers do, since HTML does not support marked sections."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            block = self._current.block
            link_chars = min(self._link_chars, len(text))
            if block.tag == "h1":
                self._chars_since_title = 0
            elif block.tag in HEADING_TAGS and _COMMENT_HEADING_PATTERN.fullmatch(text):
                self._begin_discussion(block, block.parent)
            else:
                self._chars_since_title += len(text) - link_chars
            self.lines.append(
                Line(text, link_chars, self._tags, block, block.discussion_has_begun)
            )
            self._tags = 0
        self._texts, self._link_chars = [], 0

    def _begin_discussion(self, *elements: Element) -> None:
        """Mark the rest of each element as a comment section, but only if enough article text precedes it."""
        for element in elements:
            element.discussion_has_begun |= self._chars_since_title >= PROSE_CHARS

    def _leave(self, element: Element) -> None:
        if element.parent.block is not self._current.block:
            self.end_line()
        while self._current.depth >= element.depth:
            self._open[self._current.tag].pop()
            self._current = self._current.parent


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    class_and_id = (
        f"{attributes.get('class') or ''} {(attributes.get('id') or '').rstrip(digits)}"
    )
    tokens = (
        {token.lower() for token in _NAME_TOKEN_PATTERN.findall(class_and_id)}
        if tag not in HEADING_TAGS
        else set()
    )
    has_boilerplate_hint = (
        tag == "form"
        or bool(tokens & _BOILERPLATE_HINTS)
        or tokens - {"page", "site"} == {"header"}
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
    is_title_area = tag == "header" and (
        parent.article is not None or parent.container.tag == "main"
    )

    child = Element(tag, class_and_id, parent, parent.depth + 1)
    child.is_unseen = parent.is_unseen or is_hidden or tag in _IGNORED_TAGS
    child.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    child.in_title_area = parent.in_title_area or is_title_area
    child.discussion_has_begun = parent.discussion_has_begun
    child.is_furniture = parent.is_furniture or (
        not is_title_area
        and bool({tag, attributes.get("role")} & _BOILERPLATE_TAGS_AND_ROLES)
    )
    child.block = child if tag in _BLOCK_TAGS and not child.is_unseen else parent.block
    child.suspect = (
        child
        if has_boilerplate_hint and tag not in ("html", "body")
        else parent.suspect
    )
    child.article = parent.article or (child if tag == "article" else None)
    if tag == "main":
        child.suspect = None
    # Treat a table cell that contains text blocks as a page layout column.
    in_layout_cell = tag in _TEXT_BLOCK_TAGS and parent.block.tag == "td"
    enclosing_container = parent.block if in_layout_cell else parent.container
    child.container = child.article or (
        child if tag in _CONTAINER_TAGS else enclosing_container
    )
    return child
