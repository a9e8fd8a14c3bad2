"""A lenient HTML parser that splits a page into text blocks annotated with markup metadata."""

import html
import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

# Elements that start and end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Block elements that only group other content.
_CONTAINER_TAGS = frozenset("article body center div html main section".split())
# Elements that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Elements whose content is markup, but not body text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Class, id, role or itemprop keywords that indicate article content.
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
# Class name prefixes that describe a state or a topic, as in `has-sidebar`.
_MODIFIERS = frozenset("category has is no tag with without".split())
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "a": ("a",),
}
_IMPLICITLY_CLOSED_TAGS |= {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(_RAW_TAGS)})(?=[\s>]).*?(?:</\1(?=[\s>])[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?"""
    r"|[!?/][^>]*>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
# Python refuses to parse integers with thousands of digits. No valid code point is that large.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class PageRegion(IntEnum):
    """The page region a block belongs to, as inferred from the markup."""

    UNMARKED, ARTICLE, ARTICLE_HEADER, CHROME, HIDDEN = range(5)


class BlockKind(IntEnum):
    """The role of the innermost block element that contains the text."""

    CONTAINER, PROSE, TITLE = range(3)


_KIND_BY_TAG = {"h1": BlockKind.TITLE} | dict.fromkeys(
    _CONTAINER_TAGS, BlockKind.CONTAINER
)


class Block(NamedTuple):
    """A block of text with normalised whitespace.

    `path` is a hash of the enclosing block elements and their classes. `parent` is the same hash
    without the innermost element.
    """

    text: str
    path: int
    parent: int
    zone: PageRegion
    kind: BlockKind
    is_links: bool


class _Element(NamedTuple):
    tag: str
    path: int
    parent: int
    zone: PageRegion
    kind: BlockKind
    in_link: bool


def parse_blocks(page: str) -> list[Block]:
    """Parse the visible text of a page into blocks. A `<br>` also ends a block.

    Unclosed elements are closed with their parents, unmatched end tags are ignored, and an
    unclosed comment or script consumes the rest of the page.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [
            _Element("", 0, 0, PageRegion.UNMARKED, BlockKind.CONTAINER, False)
        ]
        self._open = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def add_text(self, text: str) -> None:
        if self._stack[-1].zone != PageRegion.HIDDEN:
            if "&" in text:
                text = html.unescape(
                    _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
            self._pieces.append((text, self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if tag != "br" and self._open["p"]:
                self.close("p")
        while self._stack[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self.close(self._stack[-1].tag)
        if tag in _VOID_TAGS or (tag in _HIDDEN_TAGS and attributes.endswith("/")):
            return
        _, path, parent, region, kind, in_link = self._stack[-1]
        segment, region = _classify_element(tag, attributes, region)
        if is_block:
            path, parent, kind = (
                crc32(segment, path),
                path,
                _KIND_BY_TAG.get(tag, BlockKind.PROSE),
            )
        self._stack.append(
            _Element(tag, path, parent, region, kind, in_link or tag == "a")
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self._pieces:
            return
        pieces, self._pieces = self._pieces, []
        if text := " ".join("".join([piece for piece, _ in pieces]).split()):
            link_chars = sum(
                [len(piece.strip()) for piece, element in pieces if element.in_link]
            )
            _, path, parent, region, kind, _ = pieces[0][1]
            self.blocks.append(
                Block(text, path, parent, region, kind, 2 * link_chars > len(text))
            )


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, attributes: str, around: PageRegion
) -> tuple[bytes, PageRegion]:
    """Return an element's path segment and page region, given the enclosing region `around`."""
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    segment = f"{tag}.{attrs.get('class', '')}".encode()
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if around == PageRegion.HIDDEN or tag in _HIDDEN_TAGS or is_hidden:
        return segment, PageRegion.HIDDEN
    if tag == "main":
        return segment, PageRegion.ARTICLE
    if tag in ("html", "body") or tag not in _BLOCK_TAGS:
        return segment, around
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))
    tokenized = (re.findall("[a-z]+", label) for label in labels.split())
    words = {
        word
        for label in tokenized
        if label and label[0] not in _MODIFIERS
        for word in label
    }
    if boilerplate_markers := words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS:
        is_article_header = around == PageRegion.ARTICLE and boilerplate_markers == {
            "header"
        }
        return segment, (
            PageRegion.ARTICLE_HEADER if is_article_header else PageRegion.CHROME
        )
    if around == PageRegion.ARTICLE_HEADER and tag == "h1":
        return segment, PageRegion.ARTICLE
    if around == PageRegion.UNMARKED and (tag == "article" or words & _ARTICLE_WORDS):
        return segment, PageRegion.ARTICLE
    return segment, around
