"""Parse a web page into a sequence of leaf blocks: text runs with their enclosing elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser


def _to_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
HEADINGS = _to_name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADINGS | _to_name_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search"
    " section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _to_name_set(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video"
)
_IMPLIED_TAGS = _to_name_set("html head body")
# Maps a start tag to the open elements it implicitly closes and the containers that limit its scope.
_AUTO_CLOSE_RULES = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Common markers of article content and boilerplate: tag names, and words in a class, id or role
# attribute.
ARTICLE_TAGS = _to_name_set("article main")
ARTICLE_WORDS = _to_name_set("article content entry main post story")
BOILERPLATE_TAGS = _to_name_set("aside dialog footer form header menu nav search")
BOILERPLATE_WORDS = _to_name_set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion foot footer gdpr header hidden login masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply share"
    " sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHARREF_PATTERN = re.compile(r"&#(\d{9,})")


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """A DOM element that contains blocks. ``chars`` and ``holds`` cover its whole subtree."""

    tag: str
    words: frozenset[str]
    parent: Element | None
    depth: int = 0
    chars: int = 0
    holds: frozenset[str] = frozenset()
    in_article: bool = False
    in_furniture: bool = False


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_share: float


@dataclass
class Page:
    """A parsed page: its elements, parents before children, and its blocks in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse any string into a page, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Python rejects very long integer strings. References with nine or more significant digits
    # all decode the same way, so truncating them is safe.
    parser.feed(
        _LONG_CHARREF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:9] or 0}", html
        )
    )
    parser.close()
    _annotate_elements(parser.page.elements)
    return parser.page


def _annotate_elements(elements: list[Element]) -> None:
    """Aggregate subtree statistics, then flag elements as article or boilerplate from markup."""
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.holds |= element.holds | {element.tag} & {"h1", "main"}
    for element in elements[1:]:
        parent, tag = element.parent, element.tag
        # A form or a "with-sidebar" div may wrap the whole article.
        wraps_article = (
            "main" in element.holds
            or "h1" in element.holds
            and (
                tag not in BOILERPLATE_TAGS - {"form"}
                and 2 * element.chars > elements[0].chars
            )
        )
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
            element.words
        )
        is_article = tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(element.words)
        is_headline = (
            tag == "h1" and parent.in_article and not parent.parent.in_furniture
        )
        element.in_furniture = not is_headline and (
            parent.in_furniture or is_boilerplate and not wraps_article
        )
        element.in_article = (
            parent.in_article or is_article and not element.in_furniture
        )


class _BlockParser(HTMLParser):
    """Tracks tag nesting and implicitly closes elements whose end tags are optional in HTML."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea", "title")

    def __init__(self):
        super().__init__()
        root = Element("body", frozenset(), None)
        self.page = Page([root], [])
        self._open: list[tuple[str, Element]] = [("body", root)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._unseen = 0
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag, attrs):
        if tag in _IMPLIED_TAGS:
            return
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        elif tag in _BLOCK_TAGS and not self._unseen:
            self._end_block()
            self._close_before(tag)
        if tag in _VOID_TAGS:
            return
        element = self._open[-1][1]
        words = _tokenize_attributes(dict(attrs)) if attrs else frozenset()
        if not self._unseen and (
            tag in _BLOCK_TAGS or not BOILERPLATE_WORDS.isdisjoint(words)
        ):
            self._end_block()
            element = Element(tag, words, element, element.depth + 1)
            self.page.elements.append(element)
        self._unseen += tag in _IGNORED_TAGS
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element))

    def handle_endtag(self, tag):
        depth = self._innermost(HEADINGS if tag in HEADINGS else [tag])
        if depth and (
            tag in _BLOCK_TAGS
            or tag in _IGNORED_TAGS
            or self._open[depth][1] is self._open[-1][1]
        ):
            self._close(depth)
        elif tag == "p" and not self._unseen:
            self._end_block()

    def handle_data(self, data):
        if not self._unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._depths["a"] else 0

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def close(self):
        # If the page is truncated inside a tag or comment, the remaining input is markup, not text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _close_before(self, tag: str) -> None:
        if depth := self._innermost(["p"]):
            self._close(depth)
        if tag in HEADINGS and self._open[-1][0] in HEADINGS:
            self._close(len(self._open) - 1)
        if tag in _AUTO_CLOSE_RULES:
            depth, scope_depth = map(self._innermost, _AUTO_CLOSE_RULES[tag])
            if depth > scope_depth:
                self._close(depth)

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, depth: int) -> None:
        if self._open[depth - 1][1] is not self._open[-1][1]:
            self._end_block()
        while len(self._open) > depth:
            tag, _ = self._open.pop()
            self._depths[tag].pop()
            self._unseen -= tag in _IGNORED_TAGS

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1][1]
            element.chars += len(text)
            self.page.blocks.append(
                Block(element, text, min(self._linked / len(text), 1.0))
            )
        self._pieces, self._linked = [], 0


def _tokenize_attributes(attributes: dict[str, str | None]) -> frozenset[str]:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        names += " hidden"
    return frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(names))
