"""Segmentation of web pages into DOM leaf blocks, with features based on each block's ancestors and text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise
from typing import NamedTuple

from classwright.llm.html_marks import (
    CONTENT,
    MarkedElement,
    ElementCues,
    resolve_cues,
    extract_element_cues,
)

# Matches a comment, raw text element, tag or declaration. Each may be truncated by the end of input, so malformed
# HTML is parsed in linear time. The standard library parser is slower and raises on some malformed input.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea)(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Eight digits already exceed the maximum code point, and Python raises on integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Block-level elements, which end a text run. Other elements are treated as inline unless marked as boilerplate.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Media and control elements, whose content is not page text.
_TEXTLESS_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Inline emphasis and link elements. Within a paragraph, they are dropped only if hidden or marked as an advert.
_PHRASE_TAGS = frozenset("a abbr b cite code em i mark q strong".split())
# Visible captions that introduce boilerplate sections.
_BOILERPLATE_CAPTION = re.compile(
    r"""((\d+|no|all|reader|readers'?|user)\ )?(comments?|replies)(\ \(\d+\))?:?
    | (leave|add|post|write)\ a\ (comment|reply):?
    | (advertisement|sponsored)(\ content|\ links)?:?
    | (related|recommended|more|popular)\ (articles|posts|stories):?
    | share\ this(\ \w+)?:?""",
    re.IGNORECASE | re.VERBOSE,
)
_LAYOUT_CUES = frozenset({"menu", "header", "footer", "sidebar"})

_MAX_CONTAINERS = 7


class Ancestry(NamedTuple):
    """A block's tag, the tags and cues of its element and all ancestors, and the nearest marked element's cues.

    ``doubts`` describes an ancestor whose class name or id is ambiguous and may indicate boilerplate.
    """

    tag: str
    tags: frozenset[str]
    cues: frozenset[str]
    nearest_cues: frozenset[str]
    doubts: tuple[str, ...]

    @property
    def is_plain(self) -> bool:
        """Whether the block has no boilerplate cues, definite or ambiguous."""
        return self.cues <= {CONTENT} and not self.doubts

    @property
    def may_be_title(self) -> bool:
        """Whether this is an ``h1`` that is not just the site name in the page header."""
        return self.tag == "h1" and (self.is_plain or self.cues == {CONTENT, "header"})

    @property
    def heads_content(self) -> bool:
        """Whether this is a heading or table header cell inside a header that belongs to the content."""
        is_heading = self.tag[-1].isdigit() and bool(
            self.tags & {"article", "main", "section"}
        )
        return (is_heading or self.tag == "th") and self.cues == {CONTENT, "header"}


class Block(NamedTuple):
    """A text run. ``containers`` holds the ids of its element and that element's nearest ancestors."""

    text: str
    link_share: float
    ancestry: Ancestry
    containers: tuple[int, ...]


def extract_leaf_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed."""
    html = (html or "").removeprefix("\ufeff")
    parser, position = _PageParser(html), 0
    for token in _MARKUP.finditer(html):
        parser.add_text(html[position : token.start()])
        position = token.end()
        is_end_tag, tag, attributes = token.group("end", "tag", "attributes")
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, position)
    parser.add_text(html[position:])
    return parser.blocks()


def describe(blocks: list[Block]) -> list[tuple[Ancestry, tuple[str, ...]]]:
    """Return each block's ancestry along with its text and position features."""
    captioned = _find_captioned_boilerplate(blocks)
    plain_blocks = [
        block
        for index, block in enumerate(blocks)
        if block.ancestry.is_plain and index not in captioned
    ]
    text_scores: Counter[int] = Counter()
    for block in plain_blocks:
        for weight, container in zip((1.0, 1.1, 0.6), block.containers, strict=False):
            text_scores[container] += weight * len(block.text) * (1 - block.link_share)
    densest = max(text_scores, key=text_scores.get, default=None)
    content_tag = next(
        (
            tag
            for tag in ("article", "main")
            if any(tag in block.ancestry.tags for block in plain_blocks)
        ),
        None,
    )
    has_content_cues = any(block.ancestry.cues for block in plain_blocks)
    has_layout_cues = any(block.ancestry.cues & _LAYOUT_CUES for block in blocks)
    page_type = (
        "marked"
        if content_tag
        else "named" if has_content_cues else "framed" if has_layout_cues else "bare"
    )
    title_index = _find_title_index(blocks, densest)
    title_container = (
        _find_shared_container(blocks[title_index], plain_blocks)
        if title_index >= 0
        else None
    )

    def build_features(index: int, block: Block) -> tuple[str, ...]:
        text, ancestry = block.text, block.ancestry
        in_content = (
            content_tag in ancestry.tags if content_tag else CONTENT in ancestry.cues
        )
        in_main_region = (
            in_content
            if content_tag or has_content_cues
            else densest in block.containers
        )
        # Text features matter most when the markup is least informative, so each page type gets its own weights.
        return (
            f"{page_type} inside={in_content}",
            f"{page_type} inside={in_content} title={index == title_index}",
            f"{page_type} densest={densest in block.containers}",
            f"{page_type} densest={densest in block.containers} tag={ancestry.tag}",
            f"{page_type} before_title={index < title_index}",
            f"{page_type} with_title={title_container in block.containers if title_index >= 0 else None}",
            f"{page_type} length={min(len(text).bit_length(), 10)}",
            f"{page_type} links={round(3 * block.link_share)}",
            f"{page_type} sentence={text[-1] in '.!?'}",
            f"{page_type} copyright={'©' in text}",
            f"alone={len(plain_blocks) == 1 and ancestry.is_plain}",
            f"title={index == title_index} in_content={CONTENT in ancestry.cues}",
            f"title={index == title_index} h1={ancestry.tag == 'h1'} plain={ancestry.is_plain}",
            *["announced"] * (index in captioned),
            *(
                f"doubt amid={in_main_region} {ambiguity}"
                for ambiguity in ancestry.doubts
            ),
        )

    return [
        (block.ancestry, build_features(index, block))
        for index, block in enumerate(blocks)
    ]


def _find_title_index(blocks: list[Block], densest: int | None) -> int:
    """Return the article title's index, or -1. An ``h1`` in a header qualifies if the densest text directly follows."""
    candidates = [
        index for index, block in enumerate(blocks) if block.ancestry.may_be_title
    ] or [
        index
        for index, (block, next_block) in enumerate(pairwise(blocks))
        if (block.ancestry.tag, block.ancestry.cues, next_block.ancestry.tag)
        == ("h1", {"header"}, "p")
        and "header" not in block.ancestry.tags
        and densest in next_block.containers
    ]
    return max(candidates, default=-1)


def _find_shared_container(title: Block, blocks: list[Block]) -> int | None:
    """Return the title's nearest ancestor that contains another block, skipping wrappers around the title alone."""
    other_containers = {
        container
        for block in blocks
        if block is not title
        for container in block.containers
    }
    return next(
        (
            container
            for container in title.containers[1:]
            if container in other_containers
        ),
        None,
    )


def _find_captioned_boilerplate(blocks: list[Block]) -> set[int]:
    """Return the indices of boilerplate captions.

    A heading caption also covers the rest of its container, up to the next heading of the same or higher rank.
    """
    indices, heading = set(), None
    for index, block in enumerate(blocks):
        tag = block.ancestry.tag
        if heading and (
            heading.containers[1] not in block.containers
            or "h1" <= tag <= heading.ancestry.tag
        ):
            heading = None
        if heading or (
            tag in ("h2", "h3", "h4", "h5", "h6", "div", "p")
            and _BOILERPLATE_CAPTION.fullmatch(block.text)
        ):
            indices.add(index)
            heading = heading or (block if tag[-1].isdigit() else None)
    return indices


def ancestry_features(ancestry: Ancestry) -> list[str]:
    """Return the feature names derived from a block's position in the DOM."""
    groups = {
        "in": ancestry.tags,
        "cue": ancestry.cues,
        "nearest": ancestry.nearest_cues,
    }
    features = [
        f"{group}={value}"
        for group, values in groups.items()
        for value in sorted(values)
    ]
    return [f"tag={ancestry.tag}", f"plain={ancestry.cues <= {CONTENT}}", *features]


def are_siblings(previous: Block, block: Block) -> bool:
    """Return whether two blocks have the same parent container and the same cues."""
    return (
        previous.containers[1] == block.containers[1]
        and previous.ancestry.cues == block.ancestry.cues
    )


@dataclass(eq=False)
class _Element:
    """An element with its own text buffer. A marked inline element inherits the ``tag`` of its enclosing block."""

    tag: str
    tags: frozenset[str]
    containers: tuple[int, ...]
    mark: MarkedElement
    is_in_content: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class _OpenTag(NamedTuple):
    """A start tag, its end offset in the HTML, and the element that buffers the text after it, if any."""

    tag: str
    position: int
    element: _Element | None


class _PageParser:
    """Tracks open elements, tolerating missing or unmatched end tags. Closing an element closes its descendants."""

    def __init__(self, html: str) -> None:
        self._html = html
        self._unclosed = None
        self._namings = {}
        self._marks = [MarkedElement(None, "body", extract_element_cues("body", ""))]
        self._open = [
            _OpenTag(
                "body",
                0,
                _Element(
                    "body", frozenset(), (0,) * _MAX_CONTAINERS, self._marks[0], False
                ),
            )
        ]
        self._depths: Counter[str] = Counter()
        self._titled: MarkedElement | None = None
        self._gathering: list[_Element] = []
        self._leaves: list[tuple[str, int, _Element]] = []

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCK_TAGS:
            self._make_way(tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a" == self._open[-1].tag:
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or tag in ("br", "html", "body")
            or (attributes[-1:] == "/" and tag in _TEXTLESS_TAGS)
        ):
            return
        parent = self._open[-1].element
        element = (
            None
            if parent is None or tag in _TEXTLESS_TAGS
            else self._element(parent, tag, attributes, position)
        )
        # Track a plain inline element only if its end tag could be mistaken for another element's.
        if element is not parent or tag == "a" or self._depths[tag]:
            self._open.append(_OpenTag(tag, position, element))
            self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "p" and self._open[-1].element:
            self._end_blocks()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            closed = self._open.pop()
            self._depths[closed.tag] -= 1
            if closed.element and closed.tag in _BLOCK_TAGS:
                self._end_blocks()
            elif (
                self._gathering
                and self._gathering[-1] is closed.element is not self._open[-1].element
            ):
                self._end_block(self._gathering.pop())

    def add_text(self, text: str) -> None:
        if text and (element := self._open[-1].element):
            if not element.parts:
                self._gathering.append(element)
            element.parts.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
            )
            element.linked += len(element.parts[-1].strip()) if self._depths["a"] else 0

    def blocks(self) -> list[Block]:
        self._end_blocks()
        resolved_cues = resolve_cues(self._marks)
        blocks = []
        for text, link_chars, element in self._leaves:
            cues, *rest = resolved_cues[element.mark]
            ancestry = Ancestry(
                element.tag,
                element.tags,
                cues | {CONTENT} if element.is_in_content else cues,
                *rest,
            )
            if ancestry.heads_content:
                ancestry = ancestry._replace(
                    cues=frozenset({CONTENT}), nearest_cues=frozenset()
                )
            blocks.append(
                Block(text, link_chars / len(text), ancestry, element.containers)
            )
        return blocks

    def _make_way(self, tag: str) -> None:
        """Close the elements that a block start tag implicitly ends, including unclosed inline elements and controls."""
        while self._open[-1].tag not in _BLOCK_TAGS and self._is_unclosed(
            self._open[-1].position
        ):
            self.close(self._open[-1].tag)
        while (parent := self._open[-1].element) and (
            parent.tag == "p" or parent.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.close(parent.tag)
        if parent:
            self._end_blocks()

    def _is_unclosed(self, position: int) -> bool:
        if self._unclosed is None:
            stacks_by_tag = defaultdict(list)
            for token in _MARKUP.finditer(self._html):
                stack = stacks_by_tag[(token["tag"] or "").lower()]
                if token["end"]:
                    del stack[-1:]
                else:
                    stack.append(token.end())
            self._unclosed = set().union(*stacks_by_tag.values())
        return position in self._unclosed

    def _element(
        self, parent: _Element, tag: str, attributes: str, position: int
    ) -> _Element:
        """Return the element opened by a start tag, or ``parent`` if the tag is only inline formatting."""
        is_block = tag in _BLOCK_TAGS
        # Inside code blocks, class names such as "comment" come from syntax highlighting.
        if not is_block and (not (attributes or "-" in tag) or "pre" in parent.tags):
            return parent
        if (tag, attributes) not in self._namings:
            self._namings[tag, attributes] = extract_element_cues(tag, attributes)
        element_cues: ElementCues = self._namings[tag, attributes]
        is_phrase = (
            tag in _PHRASE_TAGS
            and parent.tag == "p"
            and not element_cues.cues & {"advert", "hidden"}
        )
        if is_phrase or (not is_block and element_cues.is_vague):
            return parent
        mark = parent.mark
        if element_cues.cues:
            self._marks.append(mark := MarkedElement(mark, tag, element_cues))
        if tag in ("article", "main"):
            mark.signs.add(tag)
            mark.articles += tag == "article"
        if element_cues.is_content and attributes:
            mark.signs.add(CONTENT)
        tag = tag if is_block else parent.tag
        containers = (position, *parent.containers[:-1])
        return _Element(
            tag,
            parent.tags | {tag},
            containers,
            mark,
            parent.is_in_content or element_cues.is_content,
        )

    def _end_blocks(self) -> None:
        for element in self._gathering:
            self._end_block(element)
        self._gathering.clear()

    def _end_block(self, element: _Element) -> None:
        if text := " ".join("".join(element.parts).split()):
            self._leaves.append((text, min(element.linked, len(text)), element))
            element.mark.add(element.tag, *self._leaves[-1][:2])
            self._follow_title(element)
        element.parts, element.linked = [], 0

    def _follow_title(self, element: _Element) -> None:
        """Attribute an ``h1`` to its marked element, or to a child content element that starts directly after it."""
        mark, title_mark, self._titled = element.mark, self._titled, None
        if element.tag == "h1":
            self._titled = (
                mark.parent
                if element.is_in_content and mark.naming.cues == {"header"}
                else mark
            )
            self._titled.signs.add("h1")
        elif title_mark and mark.parent is title_mark and mark.signs:
            title_mark.signs.remove("h1")
            mark.signs.add("h1")
