"""Synthetic labelled pages that train the CRF on layouts, boilerplate and misleading names a crawl may lack."""

from __future__ import annotations

import random
from collections.abc import Callable

# Maps each boilerplate kind to its semantic HTML tag, if any, and its common class names.
_BOILERPLATE = {
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "header": ("header", ["header", "masthead", "site-header"]),
    "footer": ("footer", ["footer", "site-footer", "copyright", "entry-footer"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget", "share"]),
    "notice": (None, ["cookie-banner", "notice", "consent"]),
    "advert": (None, ["ad", "advert", "sponsored-content", "promo"]),
    "form": ("form", ["newsletter", "login", "search"]),
    "comments": (None, ["comments", "discussion", "post-comments"]),
    "hidden": (None, []),
}
# Class names and ids that look like boilerplate but that sites use for whole layouts and article sections.
_LAYOUT_NAMES = [
    "page sidebar-left",
    "fixed-header",
    "comments-closed",
    "ad-free",
    "menu-collapsed",
    "social news",
]
_SECTION_NAMES = [
    "related-work",
    "legal-status",
    "immune-responses",
    "market-share",
    "search-strategy",
    "rail-links",
]
_CAPTIONS = [
    "Comments",
    "12 comments",
    "Leave a reply",
    "Related posts",
    "Advertisement",
]
# Templates that wrap the top, middle and bottom of a page, with their sampling weights.
_LAYOUT_TEMPLATES = {
    "{}{}{}": 5,
    "<div>{}{}{}</div>": 3,
    "<table><tr><td>{}</td><td>{}</td></tr><tr><td>{}</td></tr></table>": 2,
}


def composed_page(seed: int) -> tuple[str, list[str]]:
    """Generate a synthetic page and return its HTML and main text blocks."""
    generator = _PageGenerator(seed)
    return generator.page(), generator.main_blocks


class _PageGenerator:
    """Generates a page with semantic tags, descriptive class names, or neither. Some pages mark only boilerplate."""

    def __init__(self, seed: int):
        self.main_blocks: list[str] = []
        self._random = random.Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self._names_content = self._style != "bare" and self._chance(0.8)

    def page(self) -> str:
        if self._chance(0.08):
            block = self._content(
                self._random.choice(["body", "p", "div"]), self._prose(8)
            )
            block = (
                f"<a href='/'>{block}</a>"
                if self._style == "semantic" and self._chance(0.3)
                else block
            )
            return self._some(0.3, "menu") + (
                f"<main>{block}</main>" if self._style == "semantic" else block
            )
        top = self._some(0.6, "notice", "header", "menu", "advert") + self._some(
            0.25, "sidebar", "form", "hidden"
        )
        middle = self._article() + self._some(0.5, "comments")
        if self._style != "bare" and self._chance(0.2):
            middle += self._section(lambda tag, text: f"<{tag}>{text}</{tag}>")
        if self._chance(0.5):
            aside = self._stray() + self._some(0.3, "sidebar", "form")
            middle = self._wrap_content("main", ["main", "content"], middle + aside)
        bottom = self._some(0.35, "sidebar", "advert", "form", "notice") + self._some(
            0.9, "footer"
        )
        template = self._random.choices(
            list(_LAYOUT_TEMPLATES), _LAYOUT_TEMPLATES.values()
        )[0]
        body = template.format(top + self._stray(), middle, self._stray() + bottom)
        wrappers = [
            "{}",
            "<form>{}</form>",
            f"<div class='{self._random.choice(_LAYOUT_NAMES)}'>{{}}</div>",
        ]
        return f"<html><body>{self._random.choices(wrappers, [18, 1, 1])[0].format(body)}</body></html>"

    def _article(self) -> str:
        parts = [self._content("h1", self._words(1, 12))] if self._chance(0.85) else []
        if parts and self._names_content and self._chance(0.25):
            byline = f"<p>{self._words(2, 6)}</p>" * self._chance(0.5)
            parts = [self._wrap("header", ["entry-header"], parts[0] + byline)]
        outer_title = parts.pop() if parts and self._chance(0.1) else ""
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        body = [
            self._body_part(paragraph_tag)
            for _ in range(self._random.choice([1, 1, 2, 4, 7, 12]))
        ]
        text = "".join(body)
        if (
            parts
            and self._style == "named"
            and not self._names_content
            and text.startswith("<p>")
        ):
            outer_title = (
                f"<div class='page-header'>{parts.pop()}</div>"
                if self._chance(0.5)
                else ""
            )
        parts.append(
            self._wrap_content("section", ["entry-content"], text)
            if self._chance(0.3)
            else text
        )
        parts.append(self._captioned() * self._chance(0.1))
        tag = self._random.choice(["article", "article", "main"])
        if self._names_content and self._chance(0.08):
            return f"{outer_title}<{tag} class='post {self._random.choice(_LAYOUT_NAMES)}'>{''.join(parts)}</{tag}>"
        return outer_title + self._wrap_content(tag, ["post", "story"], "".join(parts))

    def _body_part(self, paragraph_tag: str) -> str:
        kind_weights = {
            "text": 14,
            "section": 2,
            "heading": 2,
            "list": 2,
            "quote": 1,
            "table": 1,
            "code": 1,
        }
        kind = self._random.choices(list(kind_weights), kind_weights.values())[0]
        if kind == "section":
            return self._section(self._content)
        if kind == "heading":
            return self._content(
                self._random.choice(["h2", "h3", "h4"]), self._words(1, 8)
            )
        if kind == "list":
            tag = self._random.choice(["ul", "ol"])
            return f"<{tag}>{''.join(self._content('li', self._words(1, 15)) for _ in range(3))}</{tag}>"
        if kind == "quote":
            return f"<blockquote>{self._content('p', self._prose(40))}</blockquote>"
        if kind == "table":
            return f"<table><tr>{''.join(self._content('td', self._words(1, 4)) for _ in range(3))}</tr></table>"
        if kind == "code":
            return self._content("pre", self._words(3, 30))
        marked = self._some(
            0.03,
            "advert",
            "sidebar",
            "form",
            "notice",
            "hidden",
            "comments",
            "footer",
            "menu",
        )
        unmarked = f"<div>{self._links()}</div>" * self._chance(0.04)
        unmarked += f"<{paragraph_tag}>Advertisement</{paragraph_tag}>" * self._chance(
            0.03
        )
        return (
            self._content(paragraph_tag, self._prose(200))
            + unmarked
            + (marked if self._style != "bare" else "")
        )

    def _section(self, render_block: Callable[[str, str], str]) -> str:
        """Generate an ambiguously named section, which is content inside the article and boilerplate outside it."""
        tag, attr = self._random.choice(
            [("section", "id"), ("section", "id"), ("section", "class"), ("div", "id")]
        )
        inner = render_block("h2", self._words(1, 4)) if self._chance(0.7) else ""
        inner += "".join(
            render_block("p", self._prose(120))
            for _ in range(self._random.randint(1, 3))
        )
        return f"<{tag} {attr}='{self._random.choice(_SECTION_NAMES)}'>{inner}</{tag}>"

    def _content(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        first, _, rest = text.partition(" ")
        if self._style != "bare" and self._chance(0.04):
            class_name = self._random.choice(
                ["promo", "reply", "newsletter", "consent"]
            )
            return f"<{tag}>{first} <small class='{class_name}'>{self._prose(20)}</small> {rest}</{tag}>"
        return (
            f"<{tag}><a href='/'>{first}</a> {rest}</{tag}>"
            if self._chance(0.2)
            else f"<{tag}>{text}</{tag}>"
        )

    def _some(self, probability: float, *kinds: str) -> str:
        return "".join(
            self._boilerplate(kind) for kind in kinds if self._chance(probability)
        )

    def _boilerplate(self, kind: str) -> str:
        heading_tag = self._random.choice(["h2", "h3", "h4"])
        heading = f"<{heading_tag}>{self._words(1, 4)}</{heading_tag}>" * self._chance(
            0.5
        )
        prose = f"<p>{self._prose(60)}</p>" if self._chance(0.6) else self._prose(30)
        if kind == "hidden":
            return f"<div hidden>{prose}</div>"
        if kind == "menu":
            inner = self._links()
        elif kind == "header":
            tag = self._random.choice(["h1", "div", "p"])
            inner = f"<{tag}>{self._words(1, 4)}</{tag}>" + self._random.choice(
                ["", prose, self._links()]
            )
        elif kind == "footer":
            inner = self._random.choice(
                [f"© {self._prose(20)}", prose, self._links() + prose]
            )
        elif kind == "sidebar":
            links = self._links()
            teaser = self._wrap("article", ["post"], heading + prose)
            inner = heading + self._random.choice([links, prose, teaser])
        elif kind == "comments":
            comments = (
                f"<div>{self._words(1, 3)}</div><p>{self._prose(90)}</p>"
                for _ in range(3)
            )
            tag = self._random.choice(["article", "li", None])
            inner = heading + "".join(
                self._wrap(tag, ["comment", "item", "content"], comment)
                for comment in comments
            )
        else:
            inner = prose + f"<a href='/'>{self._words(1, 3)}</a>" * self._chance(0.4)
        return self._wrap(*_BOILERPLATE[kind], inner)

    def _captioned(self) -> str:
        """Generate boilerplate that is identifiable only by its heading."""
        tag = self._random.choice(["section", "div"])
        heading_tag = self._random.choice(["h2", "h3"])
        paragraphs = "".join(
            f"<p>{self._prose(90)}</p>" for _ in range(self._random.randint(1, 3))
        )
        return f"<{tag}><{heading_tag}>{self._random.choice(_CAPTIONS)}</{heading_tag}>{paragraphs}</{tag}>"

    def _stray(self) -> str:
        """Generate boilerplate with no identifying tag, class or id."""
        candidates = [
            self._links(),
            self._prose(25),
            f"© {self._prose(8)}",
            f"<p>{self._prose(50)}</p>",
        ]
        inner = self._random.choice(candidates)
        is_unwrapped = not inner.startswith("<p>") and self._chance(0.4)
        return (inner if is_unwrapped else f"<div>{inner}</div>") * self._chance(0.3)

    def _links(self) -> str:
        links = [
            f"<a href='/'>{self._words(1, 4)}</a>"
            for _ in range(self._random.randint(2, 5))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _wrap_content(self, tag: str, names: list[str], inner: str) -> str:
        return (
            self._wrap(tag, names, inner)
            if self._names_content
            else f"<div class='box'>{inner}</div>"
        )

    def _wrap(self, tag: str | None, names: list[str], inner: str) -> str:
        if self._style == "semantic" and tag:
            return f"<{tag}>{inner}</{tag}>"
        tag = self._random.choice(["div", "div", "div", "section"])
        name = "box" if self._style == "bare" else self._random.choice(names)
        return (
            f"<{tag} {'id' if self._chance(0.25) else 'class'}='{name}'>{inner}</{tag}>"
        )

    def _prose(self, max_words: int) -> str:
        count = (
            self._random.randint(1, 8)
            if self._chance(0.2)
            else self._random.randint(max_words // 8, max_words)
        )
        return self._words(count, count) + "." * self._chance(0.85)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self._random.getrandbits(20):x}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
