"""Parse possibly malformed HTML into blocks of visible text and label each with its zone."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from tankbook.llm.html_zones import (
    HEADING_TAGS,
    Block,
    Section,
    Zone,
    assign_zones,
    resolve_section,
)
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

# Block-level elements end a text block; void elements have no end tag.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>/]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?)""",
    re.DOTALL | re.IGNORECASE,
)


class Line(NamedTuple):
    text: str
    zone: Zone
    element: str
    only_links: bool


def extract_visible_lines(html: str) -> list[Line]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
    parser.text(html[position:])
    parser.end_block()
    assign_zones(parser.parts, parser.blocks)
    return [
        Line(b.text, _get_block_zone(b), b.element, b.only_links) for b in parser.blocks
    ]


def _get_block_zone(block: Block) -> Zone:
    """Return the block's zone. Headers are boilerplate, except main or article headings and paragraphs."""
    zone = block.part.zone
    is_prose = block.element == "p" or block.element in HEADING_TAGS
    return (
        Zone.FURNITURE
        if block.in_header and not (is_prose and zone > Zone.UNMARKED)
        else zone
    )


class _Element(NamedTuple):
    """An open element's tag and section, plus the tag and section of its enclosing block."""

    name: str
    part: Section
    block: str
    block_part: Section


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.parts = [root := Section()]
        self._open = [_Element("", root, "", root)]
        self._depth: Counter[str] = Counter()
        self._texts: list[str] = []
        self._words_in_links: set[bool] = set()

    def text(self, raw_text: str) -> None:
        current = self._open[-1]
        if current.part.region is current.block_part.region:
            self._texts.append(text := unescape(raw_text))
            if any(map(str.isalnum, text)):
                self._words_in_links.add(self._depth["a"] > 0)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
            if self._open[-1].block == tag and tag in ("li", "dd", "dt", "td", "th"):
                self.close(tag)
        if tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        parent = self._open[-1]
        attribute_map = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if (
            section := resolve_section(tag, attribute_map, parent.part)
        ) is not parent.part:
            self.parts.append(section)
        block = (
            (tag, section) if tag in _BLOCK_TAGS else (parent.block, parent.block_part)
        )
        self._open.append(_Element(tag, section, *block))
        self._depth[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._depth[tag]:
            if self._open[-1].name in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().name
            self._depth[closed_tag] -= 1
            if closed_tag == tag:
                break

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            _, _, block_tag, section = self._open[-1]
            only_links = self._words_in_links == {True}
            in_header = self._depth["header"] > 0
            self.blocks.append(Block(text, section, block_tag, only_links, in_header))
        self._texts, self._words_in_links = [], set()
