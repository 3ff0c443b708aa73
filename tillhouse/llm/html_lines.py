"""Split an HTML page into lines of text using the standard library's event-based HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Standard HTML elements, grouped by how they affect text layout.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _name_set(
    "article aside body center details dialog div footer form header main nav "
    "section td"
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _name_set(
        "address blockquote br caption dd dl dt fieldset figcaption figure hgroup hr legend li menu "
        "ol p pre summary table tbody tfoot th thead tr ul"
    )
)
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_RENDERED_TAGS = _name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script "
    "select style svg template textarea title video"
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tag names, ARIA roles, and words in the class or id attribute.
BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu "
    "menubar navigation search toolbar"
)
BOILERPLATE_WORDS = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)

_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?:^|\s)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from `start` (inclusive) to `end` (exclusive)."""

    tag: str
    parent: Element | None = None
    container: Element | None = None
    classes: str = ""
    start: int = 0
    end: int = 0
    is_furniture: bool = False
    is_unseen: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, with the tag count since the previous line and its link character count."""

    text: str
    tags: int
    link_chars: int
    element: Element
    container: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and block elements in document order. Accepts any string."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff")))
    parser.close()
    return parser.lines, parser.elements


@lru_cache(maxsize=4096)
def _is_boilerplate_label(label: str) -> bool:
    words = _WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", label))
    return any(word.lower() in BOILERPLATE_WORDS for word in words)


class _LineParser(HTMLParser):
    """HTML parser that tracks open blocks on a stack and ends a line at each block boundary."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("body")]
        self._top = self.elements[0]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in ("html", "head", "body"):
            self._tags = 0
            return
        attrs_by_name = {name: value or "" for name, value in attrs}
        if tag == "a":
            self._in_link = "href" in attrs_by_name
        if tag in BLOCK_TAGS:
            self._end_line()
            tags_to_close = () if tag == "br" else ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while self._top.tag in tags_to_close:
                self._pop()
        if tag not in VOID_TAGS:
            self._push(tag, attrs_by_name)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._in_link = False
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._top.is_unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base method raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line and column tracking to avoid its overhead."""
        return j

    def close(self) -> None:
        # Discard an incomplete tag or comment at the end of a truncated page; it is not text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        while self._top.parent:
            self._pop()
        self._end_line()
        self._top.end = len(self.lines)

    def _container(self) -> Element:
        return self._top if self._top.tag in CONTAINER_TAGS else self._top.container

    def _push(self, tag: str, attrs: dict[str, str]) -> None:
        classes = attrs.get("class", "")
        is_boilerplate = tag in BOILERPLATE_TAGS
        is_hidden = self._top.is_unseen or tag in NON_RENDERED_TAGS
        if attrs:
            is_boilerplate |= attrs.get("role") in BOILERPLATE_ROLES
            # Skip headings, whose ids are generated from their text.
            is_boilerplate |= tag not in HEADING_TAGS and _is_boilerplate_label(
                f"{classes} {attrs.get('id', '')}"
            )
            is_hidden |= "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
            # Hide inline boilerplate, since it has no line of its own to filter out. Inside <pre>,
            # classes such as "comment" are for syntax highlighting, so that text is kept.
            is_hidden |= (
                is_boilerplate and tag not in BLOCK_TAGS and not self._open["pre"]
            )
        if tag in BLOCK_TAGS or is_hidden:
            element_args = (self._top, self._container(), classes, len(self.lines))
            self._top = Element(
                tag, *element_args, is_furniture=is_boilerplate, is_unseen=is_hidden
            )
            self._open[tag] += 1
            self.elements.append(self._top)

    def _pop(self) -> str:
        element = self._top
        if element.tag in BLOCK_TAGS:
            self._end_line()
            self._in_link = False
        element.end = len(self.lines)
        self._open[element.tag] -= 1
        self._top = element.parent
        return element.tag

    def _end_line(self) -> None:
        if self._top.is_unseen or not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            enclosing_elements = self._top, self._container()
            self.lines.append(
                Line(text, self._tags, self._link_chars, *enclosing_elements)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0
