"""Classify the sections of a page as article content or boilerplate based on its markup.

Some elements are always boilerplate. Forms, nested articles and elements with boilerplate-like
names are flagged ``doubtful``: they count as boilerplate unless they contain the page's main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain no article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Keywords that indicate boilerplate, layout only, and main content, respectively.
_BOILERPLATE_WORD = (
    "ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    "|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo"
    "|related|share|sidebar|social|sponsor[a-z]*|subscribe|widget"
)
_LAYOUT_WORD = (
    "area|bar|block|bottom|box|buttons?|container|left|links|list|main|page|posts|primary|right"
    "|secondary|section|site|slot|top|wrap|wrapper"
)
_CONTENT_NAME = re.compile("content|main|article|entry|story")

# One keyword marks a class or role as boilerplate, unless it has a prefix such as "has-". An id is
# often a section title, as in "market-share", so it must contain only boilerplate or layout words.
_BOILERPLATE_NAME = re.compile(
    f"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:{_BOILERPLATE_WORD})(?![a-z])"
)
_LAYOUT_ID = re.compile(f"(?:(?:{_BOILERPLATE_WORD}|{_LAYOUT_WORD})(?![a-z])|[^a-z])*+")

# Multiplier applied to the text length for each main-content signal.
_SIGNAL_WEIGHT = 4


class Zone(IntEnum):
    """Markup-based label for a line, ordered from least to most likely to be article content."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


@dataclass(eq=False)
class Section:
    """The page root, or an element that declares a zone (``claims``), is ``doubtful``, or both.

    ``region`` is the nearest enclosing doubtful section, defaulting to the root, or None inside
    boilerplate. ``article`` is the nearest enclosing article.
    """

    outer: Section | None = None
    claims: Zone = Zone.UNMARKED
    doubtful: bool = False
    may_wrap: bool = False
    zone: Zone = Zone.UNMARKED

    def __post_init__(self):
        parent = self.outer
        self.page = parent.page if parent else self
        self.article = (
            self if self.claims == Zone.ARTICLE else parent and parent.article
        )
        if parent is None or self.claims == Zone.MAIN:
            self.region = self.page
        elif parent.region is None or self.claims == Zone.FURNITURE:
            self.region = None
        else:
            self.region = self if self.doubtful else parent.region


class Block(NamedTuple):
    text: str
    part: Section
    element: str
    only_links: bool
    in_header: bool


def resolve_section(
    tag: str, attributes: Mapping[str, str], parent: Section
) -> Section:
    """Return a new section for the element, or ``parent`` if its markup has no content hints."""
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return Section(parent, Zone.FURNITURE)
    if tag == "main" or attributes.get("role") == "main":
        return Section(parent, Zone.MAIN)
    if tag in _BOILERPLATE_TAGS:
        return Section(parent, Zone.FURNITURE)

    hints = ""
    if attributes and tag not in ("html", "body"):
        hints = f"{attributes.get('class', '')} {attributes.get('role', '')}"
        if tag not in HEADING_TAGS and _LAYOUT_ID.fullmatch(
            element_id := attributes.get("id", "")
        ):
            hints += f" {element_id}"
    is_doubtful = tag == "form" or bool(_BOILERPLATE_NAME.search(hints))
    if tag == "article":
        # A nested article is usually a comment on the enclosing one.
        return Section(parent, Zone.ARTICLE, is_doubtful or parent.article is not None)
    if is_doubtful:
        may_wrap = tag == "form" or bool(_CONTENT_NAME.search(hints))
        return Section(parent, doubtful=True, may_wrap=may_wrap)
    return parent


def assign_zones(sections: Sequence[Section], blocks: Sequence[Block]) -> None:
    """Set each section's ``zone`` in place. Sections must be in document order."""
    prose_blocks = [
        block for block in blocks if block.part.region and not block.only_links
    ]
    main_ancestors, section = set(), _find_main_region(sections, prose_blocks)
    while section:
        main_ancestors.add(section)
        section = section.outer

    def propagate_zones(teasers: set[Section]) -> None:
        for section in sections[1:]:
            if section.claims == Zone.MAIN:
                section.zone = max(section.outer.zone, Zone.MAIN)
            elif not (section.claims and section.outer.zone) or (
                section.doubtful and section not in main_ancestors
            ):
                section.zone = Zone.FURNITURE
            else:
                section.zone = max(
                    section.outer.zone,
                    Zone.UNMARKED if section in teasers else section.claims,
                )

    propagate_zones(set())
    if teasers := _find_teasers([block for block in prose_blocks if block.part.zone]):
        propagate_zones(teasers)


def _find_main_region(
    sections: Sequence[Section], prose_blocks: Sequence[Block]
) -> Section:
    """Return the region with the main text. A doubtful region needs a signal, such as a headline."""
    root, text_lengths = sections[0], Counter()
    for block in prose_blocks:
        text_lengths[block.part.region] += len(block.text)
    with_headline = {
        block.part.region for block in prose_blocks if block.element == "h1"
    }
    with_content_tag = {
        section.region
        for section in sections
        if section.region and section.claims > Zone.UNMARKED
    }
    wrappers = {
        b.part.region
        for b in prose_blocks
        if b.element == "p" and b.part.region.may_wrap
    }

    def score_region(region: Section) -> tuple[bool, int]:
        n_signals = (region in with_headline) + (region in with_content_tag)
        return n_signals == 2, text_lengths[region] * _SIGNAL_WEIGHT ** (
            n_signals + (region is root)
        )

    candidates = with_headline | (with_content_tag or wrappers)
    return max(
        [root, *(region for region in text_lengths if region in candidates)],
        key=score_region,
    )


def _find_teasers(prose_blocks: Sequence[Block]) -> set[Section]:
    """Find articles with no headline that are shorter than a headlined one or the surrounding text."""
    article_lengths = Counter()
    zone_lengths = Counter()
    for block in prose_blocks:
        if block.part.zone == Zone.ARTICLE:
            article_lengths[block.part.article] += len(block.text)
        else:
            zone_lengths[block.part.zone] += len(block.text)
    with_headline = {
        block.part.article for block in prose_blocks if block.element == "h1"
    }
    thresholds = [
        zone_lengths[Zone.MAIN],
        zone_lengths[Zone.UNMARKED] / _SIGNAL_WEIGHT,
        *(article_lengths[a] for a in with_headline),
    ]
    return {
        article
        for article in article_lengths.keys() - with_headline
        if article_lengths[article] < max(thresholds)
    }
