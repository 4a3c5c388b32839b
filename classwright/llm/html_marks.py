"""Extract boilerplate cues from HTML tags and attributes, and estimate how reliable they are.

A *marked element* is one that looks like boilerplate. Names cause two kinds of false positives. On a wrapper around
the main content, a name only describes layout or state, as in "sidebar-left" or "comments-closed". Many cue words are
also common words that name article sections. Neither case assigns a cue to the element's blocks; they get features
for the model to weight instead.
"""

from __future__ import annotations

import math
import operator
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import filterfalse
from typing import NamedTuple

CONTENT = "content"

# Keywords that indicate an element's purpose, matched against its tag, class, id and role.
_CUE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pager pagination toolbar topbar",
    "header": "header masthead banner",
    "footer": "footer contentinfo copyright colophon",
    "sidebar": "aside sidebar complementary",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup disclaimer paywall",
    "advert": "ad ads adsbygoogle adv advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form newsletter subscribe signup login",
    "comments": "comment comments disqus reply replies respond",
    CONTENT: "article main content post entry story prose",
}
# Ambiguous keywords that are as likely to name a topic as boilerplate.
_WEAK_CUE_WORDS = {
    "footer": "foot legal",
    "sidebar": "side rail related recommended trending share sharing social widget widgets",
    "advert": "promotion",
    "form": "search",
    "comments": "responses discussion feedback",
}
_CUES, _VAGUE_CUES = (
    {word: cue for cue, words in table.items() for word in words.split()}
    for table in (_CUE_WORDS, _WEAK_CUE_WORDS)
)
# Generic position and container words that get concatenated with cue words, as in "adbox" or "usercomments".
_FILLER_WORDS = """area bar block body bottom box container inner left links list outer page panel reader right section site
    slot text thread top unit user wrap wrapper zone""".split()
_COMPOUND = re.compile(
    "({0})({0})({0})?".format("|".join([*_CUES, *_VAGUE_CUES, *_FILLER_WORDS]))
)
# Maps each naming attribute to the source (tag, class or id) with equivalent reliability.
_ATTRIBUTE_SOURCES = {"role": "tag", "id": "id", "aria-label": "id"} | dict.fromkeys(
    ["class", "itemprop", "data-testid", "data-component", "data-module", "data-role"],
    "class",
)
_MAX_LABEL_WORDS = 3
# On these elements, "header" refers to a section or table header, not the page header.
_HEAD_TAGS = frozenset("h2 h3 h4 h5 h6 caption th thead".split())
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes like "has-sidebar" or "tag-social" describe an element without identifying its purpose.
_QUALIFIED = re.compile(r"(?:^|[-_])(?:has|with|no|is|category|tag)[-_]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Treat a name part as auto-generated if a letter follows a digit, except in dimensions such as "300x250".
_GENERATED_NAME = re.compile(r"\d(?!x\d)[A-Za-z]")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Multipliers applied to an element's own prose length, one per content signal, when detecting the main content.
_CONTENT_WEIGHTS = {"h1": 6, "article": 6, "main": 3, CONTENT: 2}
# Without a content signal, a layout wrapper may only have these cues and needs at least this many prose characters.
_LAYOUT_CUES = frozenset({"menu", "header", "sidebar", "form"})
_LAYOUT_PROSE = 120
_UNMARKED_BONUS = 20
_APPENDAGE = 0.2


class ElementCues(NamedTuple):
    """An element's boilerplate ``cues``, their ``source`` (tag, class or id), and whether it is named as content.

    ``classes`` holds the class names that produced a cue.
    """

    cues: frozenset[str]
    source: str
    is_vague: bool
    is_content: bool
    classes: frozenset[str]


def extract_element_cues(tag: str, attributes: str) -> ElementCues:
    """Extract cues from an element's tag and attributes, falling back to weak cues if there are no strong ones."""
    strong_sources = {}
    weak_sources = {}
    is_content = False
    classes = set()
    for source, name in _names(tag, attributes):
        words = _words(name)
        cues, weak_cues = (
            {table[word] for word in words if word in table}
            for table in (_CUES, _VAGUE_CUES)
        )
        is_content |= cues == {CONTENT} and not weak_cues
        cues -= {CONTENT, "header"} if tag in _HEAD_TAGS else {CONTENT}
        strong_sources = (
            dict.fromkeys(
                {name} if (source, name) == ("tag", "hidden") else cues, source
            )
            | strong_sources
        )
        weak_sources = dict.fromkeys(weak_cues, source) | weak_sources
        if source == "class" and (cues or weak_cues):
            classes.add(name)
    cue_sources = strong_sources or weak_sources
    source = min(cue_sources.values(), key=("tag", "class", "id").index, default="")
    return ElementCues(
        frozenset(cue_sources),
        source,
        not strong_sources and source != "tag",
        is_content,
        frozenset(classes),
    )


def _names(tag: str, attributes: str) -> Iterator[tuple[str, str]]:
    """Yield ``(source, name)`` pairs from an element's tag and attributes."""
    yield "class" if "-" in tag else "tag", tag
    for attribute, value in _ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        if attribute == "hidden" or (
            attribute == "style" and _HIDING_STYLE.search(value)
        ):
            yield "tag", "hidden"
        elif f"{attribute}-".startswith("data-ad-"):
            yield "class", "ad"
        # Skip heading ids, which repeat the heading text, and long labels, which are descriptions rather than names.
        elif (source := _ATTRIBUTE_SOURCES.get(attribute)) and not (
            source == "id" and tag[-1].isdigit()
        ):
            names = value.strip("\"'").split()
            if attribute == "aria-label":
                names = ["-".join(names)] if len(names) <= _MAX_LABEL_WORDS else []
            yield from ((source, name) for name in names if not _QUALIFIED.search(name))


def _words(name: str) -> list[str]:
    """Tokenize a name into lowercase words, splitting known compounds."""
    words = []
    for part in filterfalse(_GENERATED_NAME.search, name.replace("_", "-").split("-")):
        for word in map(str.lower, _NAME_WORD.findall(part)):
            compound = word not in _CUES and _COMPOUND.fullmatch(word)
            words += filter(None, compound.groups()) if compound else [word]
    return words


@dataclass(eq=False)
class MarkedElement:
    """A marked element or the page root, with statistics on its text, excluding that of nested marked elements."""

    parent: MarkedElement | None
    tag: str
    naming: ElementCues
    signs: set[str] = field(default_factory=set)
    block_tags: set[str] = field(default_factory=set)
    heading: str = ""
    articles: int = 0
    prose: int = 0
    linked: int = 0

    @property
    def kind(self) -> tuple[str, ElementCues]:
        """Grouping key for similar elements: the tag and cues, ignoring class names."""
        return self.tag, self.naming._replace(classes=frozenset())

    def add(self, tag: str, text: str, link_chars: int) -> None:
        """Update the element's statistics with a text block."""
        is_heading = tag[-1].isdigit()
        self.heading = text if is_heading and not self.block_tags else self.heading
        self.block_tags.add(tag)
        self.prose += 0 if is_heading else len(text) - link_chars
        self.linked += link_chars

    def merit(self) -> float:
        """Return the main-content score: the element's own prose length weighted by its content signals.

        An element next to other text is penalized as likely supplementary if it has no ``h1`` and either lists
        several articles or starts with a heading.
        """
        parent_has_text = self.parent and (
            self.parent.prose or "h1" in self.parent.signs
        )
        is_supplementary = (
            parent_has_text
            and "h1" not in self.signs
            and (self.articles > 1 or self.heading)
        )
        return (
            self.prose
            * math.prod(_CONTENT_WEIGHTS[signal] for signal in self.signs)
            * (_APPENDAGE if is_supplementary else 1)
        )

    def is_doubtful(self) -> bool:
        """Return whether the cues are weak, or come from a section id that merely matches the section's heading."""
        cues, source, is_vague, *_ = self.naming
        heading_cues = {
            _CUES.get(word.lower()) for word in _NAME_WORD.findall(self.heading)
        } - {"comments"}
        return is_vague or (
            self.tag == "section" and source == "id" and cues <= heading_cues
        )


class ResolvedCues(NamedTuple):
    """The cues that apply to an element once its ancestors are taken into account.

    ``cues`` holds its own and inherited cues, ``nearest`` those of the innermost element that has any, and ``doubts``
    the ambiguity features.
    """

    cues: frozenset[str] = frozenset()
    nearest: frozenset[str] = frozenset()
    doubts: tuple[str, ...] = ()


def resolve_cues(elements: list[MarkedElement]) -> dict[MarkedElement, ResolvedCues]:
    """Resolve the cues of each marked element. ``elements`` must be in document order, with the page root first."""
    main_content = _find_main_content(elements)
    resolved, ancestor = {}, main_content
    while ancestor:
        resolved[ancestor], ancestor = ResolvedCues(), ancestor.parent
    for element in elements:
        if element in resolved:
            continue
        inherited = resolved[element.parent]
        # Page builders apply the same ambiguous class to every part of an article.
        if (
            element.naming.is_vague
            and element.parent is main_content.parent
            and element.naming.classes & main_content.naming.classes
        ):
            resolved[element] = inherited
        elif element.is_doubtful():
            resolved[element] = inherited._replace(
                doubts=inherited.doubts or _ambiguity_features(element)
            )
        else:
            resolved[element] = ResolvedCues(
                inherited.cues | element.naming.cues, element.naming.cues
            )
    return resolved


def _find_main_content(elements: list[MarkedElement]) -> MarkedElement:
    """Return the element whose own text is most likely the main content. Enclosing cues lower an element's score."""
    root = elements[0]
    kind_counts = Counter(element.kind for element in elements)
    confidence = {root: 1.0}
    cues = {root: frozenset()}
    scores = {root: root.merit() + _UNMARKED_BONUS}
    for element in elements[1:]:
        prior = (
            0.5
            if element.naming.is_vague or element.tag == "form"
            else 0.01 if element.naming.source == "tag" else 0.15
        )
        # Layout wrappers nest unrelated cues, whereas a repeated cue (a comment inside comments) confirms the outer one.
        combine = operator.mul if element.naming.cues & cues[element.parent] else min
        confidence[element] = combine(
            confidence[element.parent], prior / kind_counts[element.kind]
        )
        cues[element] = cues[element.parent] | element.naming.cues
        if element.signs or (
            cues[element] <= _LAYOUT_CUES and element.prose >= _LAYOUT_PROSE
        ):
            scores[element] = element.merit() * confidence[element]
        # All of an article's prose may be inside ambiguously named sections.
        if "h1" in element.parent.signs and element.is_doubtful():
            scores[element.parent] += element.prose * confidence[element.parent]
    return max(scores, key=scores.get)


def _ambiguity_features(element: MarkedElement) -> tuple[str, ...]:
    """Return features that describe how closely an element resembles an article section."""
    anchor_feature = f"section={element.tag in ('section', 'p')} by_id={element.naming.source == 'id'}"
    text_feature = f"paragraphs={'div' not in element.block_tags} linked={2 * element.linked > element.prose}"
    # A section contains paragraphs, whereas a list of comments or teasers contains nested articles.
    content_feature = f"holds_content={bool(element.signs - {'h1'})}"
    return (
        "any",
        anchor_feature,
        text_feature,
        content_feature,
        f"headed={bool(element.heading)}",
        f"{anchor_feature} {text_feature}",
    )
