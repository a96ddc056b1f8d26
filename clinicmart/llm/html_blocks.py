"""Split an HTML page into text blocks and classify each block from its markup."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select".split()
)
BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
HEADER_KEYWORDS = frozenset(["banner", "header", "masthead"])
WRAPPER_TAGS = frozenset(["article", "div", "form", "section"])
# Minimum fraction of the page's text that an element needs to be treated as the article.
MIN_ARTICLE_TEXT_RATIO = 0.25

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in HIDDEN_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "p": BLOCK_TAGS - {"br"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})
_PAGE, _MAIN, _ARTICLE = range(3)


class Zone(IntEnum):
    """The page region a block belongs to according to the markup. ``FURNITURE`` means boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


class Block(NamedTuple):
    """A text block. ``slot`` hashes its DOM path (tags and classes), which is shared by pages with the same template."""

    text: str
    slot: int
    zone: Zone


class _TagProperties(NamedTuple):
    name: bytes
    depth: int
    hidden: bool
    furniture: bool
    header: bool


@dataclass(slots=True, eq=False)
class _Element:
    """A parsed HTML element. ``furniture`` is the nearest ancestor-or-self marked as boilerplate.

    The element spans the page's blocks from ``first`` to ``end``, or to the last block if it is never closed.
    """

    tag: str
    parent: _Element | None = None
    slot: int = 0
    depth: int = _PAGE
    hidden: bool = False
    furniture: _Element | None = None
    may_wrap: bool = False
    first: int = 0
    end: int | None = None

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


class _RawBlock(NamedTuple):
    text: str
    element: _Element
    only_links: bool


def split_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    blocks = _parse_blocks(html)
    wrappers = _find_content_wrappers(blocks)
    sizes = [len(text) * (element.furniture in wrappers) for text, element, _ in blocks]
    titles = [
        element
        for (_, element, _), size in zip(blocks, sizes, strict=True)
        if size and element.tag == "h1"
    ]

    for depth in (_ARTICLE, _MAIN):
        content_sizes = [
            size * (block.element.depth >= depth)
            for block, size in zip(blocks, sizes, strict=True)
        ]
        if any(title.depth >= depth for title in titles) or sum(
            content_sizes
        ) > MIN_ARTICLE_TEXT_RATIO * sum(sizes):
            zones = [Zone.ARTICLE if size else Zone.FURNITURE for size in content_sizes]
            if titles and not any(title.depth >= depth for title in titles):
                zones[titles[-1].first] = Zone.UNMARKED
            break
    else:
        non_link_sizes = [
            size * (not block.only_links)
            for block, size in zip(blocks, sizes, strict=True)
        ]
        slots = _infer_article_slots(
            blocks, non_link_sizes, titles[-1] if titles else _Element("")
        )
        content_mask = (
            size and block.element.slot in slots
            for block, size in zip(blocks, non_link_sizes, strict=True)
        )
        zones = [
            Zone.UNMARKED if is_content else Zone.FURNITURE
            for is_content in content_mask
        ]
    return [
        Block(block.text, block.element.slot, zone)
        for block, zone in zip(blocks, zones, strict=True)
    ]


def _find_content_wrappers(blocks: Sequence[_RawBlock]) -> set[_Element | None]:
    """Find elements that look like boilerplate but wrap the title and most of the text.

    Examples are a form or a "with-sidebar" element. The result always includes ``None``, which matches
    blocks outside any boilerplate element.
    """
    sizes = Counter()
    for text, element, _ in blocks:
        sizes[element.furniture] += len(text)
    wrapper = next(
        (element.furniture for _, element, _ in blocks if element.tag == "h1"), None
    )
    return (
        {None, *wrapper.lineage()}
        if wrapper and wrapper.may_wrap and sizes[wrapper] > sizes[None]
        else {None}
    )


def _infer_article_slots(
    blocks: Sequence[_RawBlock], sizes: Sequence[int], title: _Element
) -> set[int]:
    """Return the slots in the smallest element containing the title and ``MIN_ARTICLE_TEXT_RATIO`` of the other text.

    This is the fallback for pages whose markup does not identify an article.
    """
    prefix_sums = [0, *accumulate(sizes)]

    def get_text_size(element: _Element) -> int:
        return (
            prefix_sums[-1 if element.end is None else element.end]
            - prefix_sums[element.first]
        )

    min_size = get_text_size(title) + MIN_ARTICLE_TEXT_RATIO * (
        prefix_sums[-1] - get_text_size(title)
    )
    article = next(
        element for element in title.lineage() if get_text_size(element) >= min_size
    )
    return {block.element.slot for block in blocks[article.first : article.end]}


def _parse_blocks(html: str) -> list[_RawBlock]:
    blocks, stack, open_tags = [], [_Element("")], Counter()
    fragments, in_link, has_non_link_text, position = [], False, False, 0

    def flush_block() -> None:
        nonlocal has_non_link_text
        if fragments and (text := " ".join("".join(fragments).split())):
            blocks.append(_RawBlock(text, stack[-1], not has_non_link_text))
        fragments.clear()
        has_non_link_text = False

    def close_element(tag: str) -> None:
        while True:
            closed = stack.pop()
            closed.end = len(blocks)
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    while position < len(html):
        markup = _MARKUP_PATTERN.search(html, position)
        text = html[position : markup.start() if markup else None]
        if text and not stack[-1].hidden:
            fragments.append(text := unescape(text))
            has_non_link_text = (
                has_non_link_text or not in_link and bool(text.strip(" \t\r\n|/·•»>-,"))
            )
        if not markup:
            break
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCK_TAGS:
            flush_block()
            in_link = in_link and not closing
        elif tag == "a":
            in_link = not closing

        if closing:
            if open_tags[tag]:
                close_element(tag)
        elif tag in HIDDEN_TAGS:
            if not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[tag].search(html, position).end()
        elif tag not in VOID_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
                close_element(stack[-1].tag)
            if element := _open_element(tag, attributes, stack[-1]):
                element.first = len(blocks)
                stack.append(element)
                open_tags[tag] += 1
    flush_block()
    return blocks


def _open_element(tag: str, attributes: str, parent: _Element) -> _Element | None:
    """Create the element for a start tag. Inline tags return ``None`` unless their text is hidden or boilerplate."""
    properties = _parse_tag_properties(tag, attributes)
    if tag not in BLOCK_TAGS:
        is_hidden = parent.hidden or properties.hidden or properties.furniture
        return (
            _Element(tag, parent, parent.slot, parent.depth, True, parent.furniture)
            if is_hidden
            else None
        )
    slot = zlib.crc32(properties.name, parent.slot)
    depth = max(parent.depth, properties.depth)
    element = _Element(tag, parent, slot, depth, parent.hidden or properties.hidden)
    if properties.furniture or properties.header and depth == _PAGE:
        element.furniture, element.may_wrap = (
            element,
            tag in WRAPPER_TAGS and not properties.header,
        )
    elif tag != "main":
        element.furniture = parent.furniture
    return element


@lru_cache(maxsize=4096)
def _parse_tag_properties(tag: str, attributes: str) -> _TagProperties:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    if tag in ("html", "body", "main"):
        words = set()
    is_article = (
        tag == "article"
        or values.get("role") == "article"
        or values.get("itemprop") == "articleBody"
    )
    return _TagProperties(
        name=" ".join(
            [tag, *re.findall("[A-Za-z]+", values.get("class", ""))[: 2 * bool(words)]]
        ).encode(),
        depth=(
            _ARTICLE
            if is_article
            else _MAIN if "main" in (tag, values.get("role")) else _PAGE
        ),
        hidden="hidden" in values
        or bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", ""))),
        furniture=tag in BOILERPLATE_TAGS or not words.isdisjoint(BOILERPLATE_KEYWORDS),
        header=tag == "header" or not words.isdisjoint(HEADER_KEYWORDS),
    )
