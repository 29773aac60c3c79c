"""Segment an HTML page into text blocks annotated with their markup context."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BLOCK_TAGS = frozenset(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption
    figure header hgroup hr html legend li main ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
).union(_HEADING_TAGS, _BOILERPLATE_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion footer
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe""".split()
)
# Modifier classes such as `has-sidebar` or `tag-cookies` do not identify an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")


class ElementContext(NamedTuple):
    """Flags that a text node inherits from its ancestor elements."""

    unseen: bool = False
    furniture: bool = False
    header: bool = False
    main: bool = False
    article: bool = False
    link: bool = False
    code: bool = False


@dataclass(frozen=True)
class Block:
    """Text between two block-level tags, enclosed by a `tag` element at nesting level `depth`.

    `shared_depth` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_density: float
    tag: str
    depth: int
    shared_depth: int
    place: ElementContext

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS

    @property
    def is_furniture(self) -> bool:
        """Whether the block is boilerplate. Headers are, except for article or main headings."""
        is_content_heading = self.is_heading and (self.place.article or self.place.main)
        return self.place.furniture or (self.place.header and not is_content_heading)


def split_into_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    # If the page is truncated inside a tag or comment, close() would emit that markup as text.
    if not _MARKUP_START_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    tag: str
    place: ElementContext
    block_depth: int


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", ElementContext(), 0)]
        self._depths_of: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._link_chars = 0
        self._shared_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while self._open[self._open[-1].block_depth].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(self._open[-1].block_depth)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            parent, depth = self._open[-1], len(self._open)
            context = _derive_child_context(parent.place, tag, dict(attrs))
            self._open.append(
                _Element(tag, context, depth if is_block else parent.block_depth)
            )
            self._depths_of[tag].append(depth)

    def handle_endtag(self, tag: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
        depths = self._depths_of[tag]
        # A misnested inline end tag must not close its enclosing block.
        if depths and (
            is_block
            or tag in _INVISIBLE_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        context = self._open[-1].place
        if not context.unseen:
            self._text.append(data)
            if context.link:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            depth = self._open[-1].block_depth
            tag, context, _ = self._open[depth]
            link_density = self._link_chars / sum(map(len, words))
            shared_depth = min(self._shared_depth, depth)
            self.blocks.append(
                Block(" ".join(words), link_density, tag, depth, shared_depth, context)
            )
            self._shared_depth = depth
        self._text, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths_of[self._open.pop().tag].pop()
        self._shared_depth = min(self._shared_depth, depth - 1)


def _derive_child_context(
    parent: ElementContext, tag: str, attributes: dict[str, str | None]
) -> ElementContext:
    overrides = {}
    is_main = tag == "main" or attributes.get("role") == "main"
    tokens = (
        set()
        if parent.code or is_main or tag in ("html", "body")
        else _tokenize_attribute_names(attributes)
    )
    if tag == "a" and "href" in attributes:
        overrides["link"] = True
    elif tag in ("code", "pre"):
        overrides["code"] = True
    elif is_main:
        # Some sites wrap the whole page in a form or in a container named after its sidebar.
        overrides |= {"main": True, "furniture": False, "header": False}
    elif tag == "article" or attributes.get("itemprop") == "articleBody":
        overrides["article"] = True
    elif tag == "header" or "header" in tokens:
        overrides["header"] = True
    # By HTML convention, a nested article is a user comment.
    if (
        tag in _BOILERPLATE_TAGS
        or tokens & _BOILERPLATE_WORDS
        or (tag == "article" and parent.article)
    ):
        overrides["furniture" if tag in _BLOCK_TAGS else "unseen"] = True
    if tag in _INVISIBLE_TAGS or (attributes and _is_hidden(attributes)):
        overrides["unseen"] = True
    return parent._replace(**overrides) if overrides else parent


def _tokenize_attribute_names(attributes: dict[str, str | None]) -> set[str]:
    if not attributes:
        return set()
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", attribute_text)
        )
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
