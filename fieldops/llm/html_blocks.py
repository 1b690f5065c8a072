"""Parse HTML into a sequence of leaf blocks: the runs of visible text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

# Elements that the HTML standard renders as blocks, list items or table components.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that contain code, metadata, controls or fallback content rather than page text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords that identify a page section in tag names, classes, IDs and roles.
_KEYWORDS_BY_SECTION = {
    "content": "article content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "header": "banner header masthead topbar",
    "footer": "contentinfo copyright foot footer",
    "sidebar": "aside complementary recommended related share side sidebar social tags widget",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup subscribe",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "form": "form login search signup",
    "comments": "comment comments discussion replies reply respond",
}
_SECTION_BY_KEYWORD = {
    word: section
    for section, words in _KEYWORDS_BY_SECTION.items()
    for word in words.split()
}
# Classes such as "has-sidebar" or "tag-cookies" describe an element's context, not its own role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_UNFINISHED_MARKUP = re.compile("<[a-zA-Z/!?]")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node spanning the block indices from ``first`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    parts: frozenset[str]
    parent: "Element | None"
    hidden: bool
    first: int
    stop: int = 0


@dataclass(slots=True)
class Block:
    """Whitespace-normalized text with its link character count and innermost block element."""

    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A parsed page. ``elements`` lists the block-level elements, with parents before children."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string into leaf blocks, tolerating unclosed and unmatched tags as browsers do."""
    parser = _BlockParser()
    html = _LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.feed(html)
    parser.close()
    return parser.page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("", frozenset(), None, False, 0)
        self.page = Page(elements=[root])
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._text, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._open_blocks[-1].tag in tags_to_close
                and not self._in_hidden_inline()
            ):
                self.handle_endtag(self._open_blocks[-1].tag)
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        hidden = (
            self._open[-1].hidden or tag in _SKIPPED_TAGS or _is_invisible(attributes)
        )
        if not (tag in _BLOCK_TAGS or hidden or tag == "a"):
            return
        element = Element(
            tag, frozenset(), self._open_blocks[-1], hidden, len(self.page.blocks)
        )
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            element.parts = _detect_sections(
                tag, *(attributes.get(name, "") for name in ("class", "id", "role"))
            )
            self._open_blocks.append(element)
            self.page.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost().tag != tag:
                pass
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0
        elif self._open[-1].tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        if _UNFINISHED_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()
        while self._open:
            self._close_innermost()

    def _in_hidden_inline(self) -> bool:
        return self._open[-1].hidden and not self._open_blocks[-1].hidden

    def _close_innermost(self) -> Element:
        element = self._open[-1]
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop().stop = len(self.page.blocks)
        self._open_tags[element.tag] -= 1
        return self._open.pop()

    def _end_block(self) -> None:
        if not self._text or self._open[-1].hidden:
            return
        if text := " ".join("".join(self._text).split()):
            self.page.blocks.append(
                Block(text, self._link_chars, self._open_blocks[-1])
            )
        self._text, self._link_chars = [], 0


def _is_invisible(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


@lru_cache(maxsize=4096)
def _detect_sections(*names: str) -> frozenset[str]:
    words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", " ".join(names)))
    return frozenset(
        filter(None, (_SECTION_BY_KEYWORD.get(word.lower()) for word in words))
    )
