"""Parse HTML into text blocks, each annotated with its structural context in the page."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from html import unescape
from itertools import count
from typing import NamedTuple

# HTML tags grouped by role.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Keywords in a class, id or role that identify boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer
    disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_LAYOUT_NAMES = frozenset("category has no tag with without".split())

# Boilerplate markers that also appear on page-level wrappers, e.g. class="sidebar-left".
_WRAPPER_MARKERS = frozenset(
    "footer form header menu nav navbar side sidebar widget".split()
)

_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}

# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_truncate_numeric_char_refs = partial(re.compile(r"&#0*(\d{1,8})\d*").sub, r"&#\1")


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    `furniture` holds the boilerplate markers (menus, adverts, etc.) of those elements.
    `article` is 3 inside <article>, 2 inside <main>, 1 inside an element with an article-like
    name, and 0 otherwise. `wrapper` is the start tag of the outermost boilerplate element,
    if its markers might only describe the page layout.
    """

    tag: str = ""
    unseen: bool = False
    furniture: frozenset[str] = frozenset()
    link: bool = False
    heading: str = ""
    article: int = 0
    wrapper: str = ""


@dataclass(frozen=True)
class TextBlock:
    """The text between two block boundaries, with whitespace collapsed.

    Blocks with the same `parent` id are siblings; id 0 is the page root.
    """

    text: str
    link_density: float
    place: ElementContext
    parent: int


def _build_child_context(
    parent: ElementContext, tag: str, raw_attributes: str, unmarked: str
) -> ElementContext:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(raw_attributes)
    }
    names: set[str] = set()
    if attributes and tag not in ("html", "body") and tag not in _HEADING_TAGS:
        for key in ("class", "id", "role", "itemprop"):
            for name in attributes.get(key, "").split():
                words = {word.lower() for word in _NAME_WORD_RE.findall(name)}
                if words.isdisjoint(_LAYOUT_NAMES):
                    names |= words
    has_article_name = not names.isdisjoint(_ARTICLE_NAMES)
    article_level = max(
        parent.article, {"article": 3, "main": 2}.get(tag, int(has_article_name))
    )
    markers = (names & _BOILERPLATE_NAMES) | ({tag} & _BOILERPLATE_TAGS)
    if parent.article == 3 or has_article_name:
        markers.discard("header")
    if tag + raw_attributes == unmarked:
        markers.clear()
    may_be_wrapper = (
        markers
        and markers <= _WRAPPER_MARKERS
        and tag in ("article", "div", "form", "section")
    )
    wrapper = (
        parent.wrapper
        if parent.furniture
        else tag + raw_attributes if may_be_wrapper else ""
    )
    # Some pages wrap everything in a form, or in an element named after a part of their layout.
    inherited_markers = (
        parent.furniture - {"form"} if tag == "article" else parent.furniture
    )
    boilerplate_markers = frozenset() if tag == "main" else inherited_markers | markers
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )
    return ElementContext(
        tag,
        parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        boilerplate_markers,
        parent.link or tag == "a" and "href" in attributes,
        tag if tag in _HEADING_TAGS else parent.heading,
        article_level,
        wrapper if boilerplate_markers else "",
    )


class _PageParser:
    """Tracks the stack of open elements and collects text blocks while a page is parsed."""

    def __init__(self, unmarked: str):
        self.blocks: list[TextBlock] = []
        self._unmarked = unmarked
        self._open = [ElementContext()]
        self._open_blocks = [0]
        self._numbers = [0, 0]
        self._next_number = count(1)
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._place, self._parent = ElementContext(), 0
        self._places: dict[tuple, ElementContext] = {}

    def text(self, raw_text: str) -> None:
        context = self._open[-1]
        if context.unseen or not self._parts and raw_text.isspace():
            return
        if self._parts and context.furniture != self._place.furniture:
            self.end_block()
        if not self._parts:
            self._place, self._parent = context, self._numbers[-2]
        text = (
            unescape(_truncate_numeric_char_refs(raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if context.link:
            self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                TextBlock(text, self._link_chars / len(text), self._place, self._parent)
            )
        self._parts, self._link_chars = [], 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            innermost_tag = self._open[self._open_blocks[-1]].tag
            if (
                innermost_tag == "p"
                or innermost_tag == tag
                and tag in _SIBLING_CLOSED_TAGS
            ):
                self.end(innermost_tag)
        elif tag == "a":
            self.end("a")
        elif tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or tag in _HIDDEN_TAGS and raw_attributes.endswith("/"):
            return
        cache_key = (self._open[-1], tag, raw_attributes)
        if cache_key not in self._places:
            self._places[cache_key] = _build_child_context(*cache_key, self._unmarked)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(len(self._open))
            self._numbers.append(
                0 if tag in ("html", "body") else next(self._next_number)
            )
        self._open.append(self._places[cache_key])
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close an element and its unclosed descendants. An unmatched end tag closes no element."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._open_blocks.pop()
                self._numbers.pop()
                self.end_block()


def parse_blocks(html: str, unmarked: str = "") -> list[TextBlock]:
    """Return the visible text blocks in page order, tolerating malformed and truncated markup.

    The start tag `unmarked`, taken from `ElementContext.wrapper`, is not treated as boilerplate.
    """
    parser = _PageParser(unmarked)
    pos = int(html.startswith("\ufeff"))
    while match := _MARKUP_RE.search(html, pos):
        if match.start() > pos:
            parser.text(html[pos : match.start()])
        pos = match.end()
        closing_slash, tag, raw_attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_END:
            if not raw_attributes.endswith("/"):
                pos = _RAW_TEXT_END[tag].search(html, pos).start()
        elif tag:
            parser.start(tag, raw_attributes)
    parser.text(html[pos:])
    parser.end_block()
    return parser.blocks
