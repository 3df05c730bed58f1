"""Segment an HTML page into text blocks annotated with features of their DOM context."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

BLOCK_TYPE = (
    "struct<text string, tag string, link_share double, in_article boolean, beside_article boolean, "
    "in_content_box boolean, beside_main_box boolean, in_furniture boolean, parent int, distance int>"
)

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_HEADINGS | _BOILERPLATE_TAGS) - {"button"} | set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup hr html "
    "legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tokens in a class, id or role that indicate boilerplate or a content container.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{9,})")


@dataclass(eq=False)
class _Element:
    tag: str
    number: int = 0
    parent: _Element | None = None
    depth: int = 0
    marks: set[str] = field(default_factory=set)
    is_article: bool = False
    is_content_box: bool = False
    # Aggregated from descendants.
    characters: int = 0
    has_title: bool = False
    has_article: bool = False
    # Inherited from ancestors.
    in_article: bool = False
    in_content_box: bool = False
    in_main_box: bool = False
    in_furniture: bool = False
    in_article_header: bool = False


class _Block(NamedTuple):
    text: str
    link_share: float
    element: _Element
    distance: int


def parse_blocks(html: str) -> list[dict]:
    """Return the page's visible text blocks in document order, with the fields of `BLOCK_TYPE`.

    Character references are decoded and whitespace is collapsed. `parent` is the index of the block
    element's parent, and `distance` is the path length in the DOM tree from the previous block.
    """
    parser = _BlockParser()
    # Truncate to avoid Python's integer string conversion limit. Eight digits already exceed the Unicode range.
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(
            lambda match: "&#" + (match[1].lstrip("0")[:8] or "0"), html
        )
    )
    parser.close()
    _propagate_region_flags(parser.elements)
    _mark_main_container(parser.elements, parser.blocks)
    page_has_article = any(
        element.in_article and not element.in_furniture
        for _, _, element, _ in parser.blocks
    )
    return [
        {
            "text": text,
            "tag": element.tag,
            "link_share": link_density,
            "in_article": element.in_article,
            "beside_article": page_has_article and not element.in_article,
            "in_content_box": element.in_content_box,
            "beside_main_box": not (element.in_main_box or page_has_article),
            "in_furniture": element.in_furniture
            or (element.in_article_header and element.tag not in _HEADINGS),
            "parent": element.parent.number if element.parent else -1,
            "distance": distance,
        }
        for text, link_density, element, distance in parser.blocks
    ]


def _propagate_region_flags(elements: list[_Element]) -> None:
    """Propagate region flags to descendants, ignoring markers such as `with-sidebar` on article wrappers.

    An article containing the page title is the main article. Others are then treated as teasers or comments.
    """
    root, *descendants = elements
    titled_articles = set()
    for element in reversed(descendants):
        if element.is_article and element.has_title and not element.has_article:
            titled_articles.add(element)
        element.has_article |= element.tag == "main" or element in titled_articles
        element.parent.characters += element.characters
        element.parent.has_title |= element.has_title
        element.parent.has_article |= element.has_article
    for element in descendants:
        parent = element.parent
        if titled_articles and element.is_article and element not in titled_articles:
            element.is_article = False
            element.marks |= {element.tag} & {"article"}
        has_main_content = (
            element.has_title and 2 * element.characters > root.characters
        )
        is_header = element.marks == {"header"}
        is_boilerplate = (
            bool(element.marks)
            and not element.has_article
            and (is_header or not has_main_content)
        )
        element.in_article = parent.in_article or element.is_article
        element.in_content_box = parent.in_content_box or element.is_content_box
        element.in_article_header = parent.in_article_header or (
            is_header and parent.in_article
        )
        element.in_furniture = parent.in_furniture or (
            is_boilerplate and not (is_header and parent.in_article)
        )


def _mark_main_container(elements: list[_Element], blocks: list[_Block]) -> None:
    """Flag the element whose child blocks have the most non-link text, moving up the tree to include the title.

    On pages without semantic markup, this is what separates the article from the surrounding text.
    """
    text_scores = Counter({elements[0]: 0})
    has_title = False
    for text, link_density, element, _ in blocks:
        if not element.in_furniture:
            text_scores[element.parent or element] += len(text) * (1 - link_density)
            has_title |= element.tag == "h1"
    container = max(text_scores, key=text_scores.get)
    while has_title and not container.has_title:
        container = container.parent
    container.in_main_box = True
    for element in elements[container.number + 1 :]:
        element.in_main_box = element.parent.in_main_box


class _BlockParser(HTMLParser):
    """Stack-based parser that tolerates missing and unmatched end tags. Only block boundaries create elements."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("")]
        self.blocks: list[_Block] = []
        self._current = self.elements[0]
        self._stack: list[tuple[str, bool]] = []
        self._open = Counter()
        self._unseen = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._unseen:
            self._end_implied_by(tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        element = None if self._unseen else self._element_for(tag, dict(attrs))
        if element:
            self._end_block()
            self.elements.append(element)
            self._current = element
        self._stack.append((tag, element is not None))
        self._open[tag] += 1
        self._unseen += tag in _INVISIBLE_TAGS

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._open[tag] - 1
        if target_open_count < 0 and tag in ("br", "p"):
            self.handle_data(" ")
        while 0 <= target_open_count < self._open[tag]:
            closed_tag, has_element = self._stack.pop()
            self._open[closed_tag] -= 1
            self._unseen -= closed_tag in _INVISIBLE_TAGS
            if has_element:
                self._end_block()
                self._current = self._current.parent
                self._least_depth = min(self._least_depth, self._current.depth)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._open["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do. Some versions of the base class raise an error on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_implied_by(self, tag: str) -> None:
        if tag == "a":
            self.handle_endtag("a")
        if tag in _BLOCK_TAGS and self._open["p"]:
            self.handle_endtag("p")
        while (
            tag in _IMPLIED_END_TAGS
            and self._current.tag in _IMPLIED_END_TAGS[tag].split()
        ):
            self.handle_endtag(self._current.tag)

    def _element_for(self, tag: str, attrs: dict[str, str | None]) -> _Element | None:
        markers, tokens = {tag} & _BOILERPLATE_TAGS, set()
        # Skip page-level classes, which describe layout, and those in code blocks, which highlight syntax.
        if (
            attrs
            and tag not in ("html", "body")
            and not self._open["pre"]
            and not self._open["code"]
        ):
            # Ignore heading ids, which are generated from the heading text.
            attr_names = (
                ("class", "role")
                if tag in _HEADINGS
                else ("class", "role", "id", "itemprop")
            )
            tokens = {
                token.lower()
                for name in attr_names
                for token in _NAME_PART.findall(attrs.get(name) or "")
            }
            markers |= tokens & _BOILERPLATE_WORDS
            hidden_by_style = _HIDDEN_STYLE.search(attrs.get("style") or "")
            if (
                hidden_by_style
                or "hidden" in attrs
                or attrs.get("aria-hidden") == "true"
            ):
                markers.add("hidden")
        if tag not in _BLOCK_TAGS and not markers:
            return None
        is_article = (
            tag in ("article", "main")
            or attrs.get("role") == "main"
            or attrs.get("itemprop") == "articleBody"
        )
        is_container = bool(tokens & _CONTENT_WORDS)
        parent = self._current
        return _Element(
            tag,
            len(self.elements),
            parent,
            parent.depth + 1,
            markers,
            is_article,
            is_container,
            has_title=tag == "h1",
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._current
            element.characters += len(text)
            distance = self._last_depth + element.depth - 2 * self._least_depth
            self.blocks.append(
                _Block(text, min(self._linked / len(text), 1.0), element, distance)
            )
            self._last_depth = self._least_depth = element.depth
        self._pieces, self._linked = [], 0
