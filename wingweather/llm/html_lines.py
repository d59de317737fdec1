"""Split a web page into lines of text using the standard library's event-based HTML parser.

Every block-level tag ends a line, so minified and indented markup produce the same lines.
No DOM tree is built; each line only references its enclosing elements.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS) | set(
    "address br details dl fieldset figure hgroup hr html ol summary table th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
}

# Keywords that commonly identify boilerplate in class, id and role attributes.
_BOILERPLATE_KEYWORDS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget
    """.split())
# Modifier classes like `has-sidebar` or `tag-cookies` do not identify an element as boilerplate.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?:^|[-_])(?:and|category|has|no|tag|with|without)[-_]"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element.

    `block`, `container` and `article` refer to the nearest ancestor of that kind, or to this
    element if it is one.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    is_furniture: bool = False
    is_unseen: bool = False
    in_link: bool = False
    in_main: bool = False
    block: Element | None = None
    container: Element | None = None
    article: Element | None = None
    lines: range = range(0)

    @property
    def is_page(self) -> bool:
        return self.tag in ("", "body")


@dataclass
class Line:
    """A line of visible text.

    `tags` is the number of start tags since the previous line, and `linked` is the number of
    characters inside links.
    """

    text: str = ""
    tags: int = 0
    linked: int = 0
    element: Element | None = None
    pieces: list[str] = field(default_factory=list)


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the lines with visible text, and all elements in document order."""
    parser = _LineParser()
    # The parser raises on a malformed `<![` section, which browsers treat as a comment.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.block = root.container = root
        self.elements = [root]
        self.lines: list[Line] = []
        self._current = root
        self._open: Counter[str] = Counter()
        self._line = Line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self._close(self._current.block.tag)
            if not self._current.is_unseen:
                self._end_line()
        self._line.tags += 1
        if tag not in _VOID_TAGS:
            self._current = self._opened(tag, dict(attrs))
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)
        elif tag in _BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self._line.pieces.append(data)
            self._line.element = self._current.block
            self._line.linked += len(data.strip()) * self._current.in_link

    def close(self) -> None:
        # Drop a truncated trailing tag or comment, which would otherwise be emitted as text.
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close("")

    def _opened(self, tag: str, attrs: dict[str, str | None]) -> Element:
        parent = self._current
        element = Element(tag, parent, attrs.get("class") or "")
        element.lines = range(len(self.lines), len(self.lines))
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        is_container = tag in _CONTAINER_TAGS and (
            tag != "section" or parent.container.is_page
        )
        element.container = element if is_container else parent.container
        is_article = "article" in (tag, attrs.get("role"))
        element.article = element if is_article else parent.article
        element.in_main = (
            parent.in_main or is_article or "main" in (tag, attrs.get("role"))
        )

        boilerplate_markers = {tag} & _BOILERPLATE_TAGS
        if attrs and tag not in ("html", "body", "main"):
            boilerplate_markers |= _find_boilerplate_keywords(
                attrs, with_id=tag not in HEADING_TAGS
            )
        if parent.article:
            boilerplate_markers.discard("header")
        in_code = self._open["pre"] or self._open["code"]
        element.is_furniture = bool(boilerplate_markers) and not in_code
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
        )
        is_inline_boilerplate = element.is_furniture and tag not in _BLOCK_TAGS
        element.is_unseen = (
            parent.is_unseen
            or tag in _NON_TEXT_TAGS
            or is_hidden
            or is_inline_boilerplate
        )
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with the given tag, and any unclosed descendants."""
        while True:
            element = self._current
            if element.block is element and not element.is_unseen:
                self._end_line()
            element.lines = range(element.lines.start, len(self.lines))
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        line = self._line
        line.text = " ".join("".join(line.pieces).split())
        line.pieces.clear()
        if line.text:
            self.lines.append(line)
            self._line = Line()


def _find_boilerplate_keywords(attrs: dict[str, str | None], with_id: bool) -> set[str]:
    keys = ("class", "role", "id") if with_id else ("class", "role")
    names = " ".join(attrs.get(key) or "" for key in keys).split()
    parts = _NAME_PART_PATTERN.findall(
        " ".join(name for name in names if not _MODIFIER_CLASS_PATTERN.search(name))
    )
    return {part.lower() for part in parts} & _BOILERPLATE_KEYWORDS
