"""Made-up web pages with known main text, to train the extraction of real ones.

Every page is put together from an article and the parts that surround articles. Parts
appear under semantic tags or as plain containers with telling class names, in changing
order, nesting and length. Some articles have no container of their own, or one whose tag
and name say nothing.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

# Part of a page -> semantic tags it may have, and class or id names it may carry.
PARTS = {
    "main": (("article", "main", "section", "div"), ("content", "article", "post", "entry", "story", "main", "body", "text", "page-content", "article-body", "post-content", "entry-content")),
    "menu": (("nav", "div", "ul", "header"), ("menu", "nav", "navbar", "navigation", "topbar", "breadcrumb", "breadcrumbs", "tabs", "toc", "pagination", "pager")),
    "header": (("header", "div"), ("header", "masthead", "banner", "site-header", "branding", "logo", "top", "search")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "legal", "bottom", "colophon", "imprint")),
    "sidebar": (("aside", "div", "section"), ("sidebar", "aside", "widget", "related", "recommended", "popular", "trending", "more", "side", "rail", "complementary")),
    "notice": (("div", "section", "aside"), ("cookie", "consent", "notice", "alert", "gdpr", "popup", "modal", "overlay", "paywall", "message", "banner-notice")),
    "advert": (("div", "aside", "section", "span"), ("ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion", "adbox", "dfp", "teaser")),
    "form": (("form", "div"), ("form", "newsletter", "subscribe", "signup", "login", "contact", "subscription", "search-form")),
    "comments": (("section", "div", "ol"), ("comments", "comment", "replies", "reply", "discussion", "disqus", "respond", "comment-list")),
    "share": (("div", "ul"), ("share", "social", "sharing", "follow", "buttons", "tags", "author-links", "toolbar")),
}
# Containers that tell nothing about the article in them.
PLAIN_CONTAINERS = ("{}", "<div>{}</div>", "<div><div>{}</div></div>", "<table><tr><td>{}</td></tr></table>", '<div id="{name}">{}</div>', '<div class="{name}">{}</div>')
_INSIDE_MAIN = ("advert", "share", "sidebar", "form", "notice")
_BEFORE, _AFTER = ("notice", "header", "menu", "advert", "sidebar", "form"), ("comments", "sidebar", "share", "advert", "form", "menu", "footer")


class _Writer:
    """Writes one page; words are numbered so that every block of text is unique."""

    def __init__(self, rng: random.Random):
        self.rng, self.blocks, self.main = rng, 0, set()

    def words(self, low: int, high: int, sentences: bool) -> str:
        self.blocks += 1
        own = ["".join(self.rng.choices("abdeghilmnorstu", k=self.rng.randint(1, 9))) for _ in range(self.rng.randint(low, high))]
        text = " ".join(w + ("." if sentences and self.rng.random() < 0.12 else "") for w in [f"b{self.blocks}", *own])
        return text + "." if sentences else text

    def opening(self, part: str) -> tuple[str, str]:
        tags, names = PARTS[part]
        semantic = self.rng.random() < 0.5
        tag = tags[0] if semantic else self.rng.choice(tags)
        named = not semantic or self.rng.random() < 0.4 or tag in ("div", "span", "section")
        attribute = self.rng.choice(("class", "class", "id", "role"))
        return tag, f' {attribute}="{" ".join(self.rng.sample(names, self.rng.choice((1, 1, 2))))}"' if named else ""

    def links(self, n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{self.words(0, 3, self.rng.random() < 0.2)}</a></li>' for i in range(n)) + "</ul>"

    def surrounding(self, part: str) -> str:
        rng, (tag, attributes) = self.rng, self.opening(part)
        if part == "menu" or part in ("sidebar", "share", "header") and rng.random() < 0.5:
            inside = self.links(rng.randint(2, 9))
        elif part == "form":
            inside = f"<label>{self.words(1, 5, False)}</label><input name=q><button>{self.words(0, 2, False)}</button>"
        elif part == "comments":
            inside = "".join(f"<div class=\"{rng.choice(('comment', 'reply', 'item'))}\"><p>{self.words(3, 60, True)}</p></div>" for _ in range(rng.randint(1, 5)))
        else:
            inside = "".join(rng.choice(("<p>{}</p>", "{}", "<div>{}</div>", "<h3>{}</h3>")).format(self.words(1, rng.choice((8, 25, 60)), rng.random() < 0.7)) for _ in range(rng.choice((1, 1, 2, 3))))
        return f"<{tag}{attributes}>{inside}</{tag}>"

    def article(self) -> str:
        rng, parts = self.rng, []
        (tag, attributes), wrapped = self.opening("main"), rng.random() < 0.3

        def own(low: int, high: int, sentences: bool = True) -> str:
            text = self.words(low, high, sentences)
            self.main.add(text)
            return text

        if rng.random() < 0.8:
            heading = f"<h1>{own(2, 12, False)}</h1>"
            parts.append(f"<header>{heading}</header>" if rng.random() < 0.1 else heading)
        for _ in range(rng.choice((1, 2, 4, 8, 15))):
            kind = rng.random()
            if kind < 0.75:
                text = own(0, rng.choice((0, 4, 40, 40, 120, 120)), rng.random() < 0.9)
                parts.append(f"<p>{f'<a href=/>{text}</a>' if text.count(' ') > 4 and rng.random() < 0.08 else text}" + "</p>" * (rng.random() < 0.9))
            elif kind < 0.8:
                parts.append(f"<h2>{own(1, 8, False)}</h2>")
            elif kind < 0.85:
                parts.append("<ul>" + "".join(f"<li>{own(1, 15)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
            elif kind < 0.88:
                parts.append(f"<blockquote><p>{own(5, 40)}</p></blockquote>")
            elif kind < 0.91:
                parts.append(f"<table><tr><td>{own(1, 4, False)}</td><td>{own(1, 4, False)}</td></tr></table>")
            elif kind < 0.94:
                parts.append(f"<div>{own(5, 60)}</div>")
            else:
                parts.append(self.surrounding(rng.choice(_INSIDE_MAIN)))
        inside = "".join(parts)
        if rng.random() < 0.35:
            return rng.choice(PLAIN_CONTAINERS).format(inside, name="".join(rng.choices("abdegiklmnoprstuwxyz", k=rng.randint(2, 8))))
        return f"<{tag}{attributes}>{f'<div>{inside}</div>' if wrapped else inside}</{tag}>"


def labelled_pages(count: int, seed: int) -> Iterator[tuple[str, set[str]]]:
    """`count` pages as (html, texts of the main blocks)."""
    rng = random.Random(seed)
    for _ in range(count):
        page = _Writer(rng)
        before = [page.surrounding(p) for p in _BEFORE if rng.random() < 0.45]
        after = [page.surrounding(p) for p in _AFTER if rng.random() < 0.45]
        middle = page.article()
        if rng.random() < 0.4:
            side = page.surrounding("sidebar")
            middle = f"<div class=\"{rng.choice(('container', 'wrapper', 'row', 'layout', 'site'))}\">{middle + side if rng.random() < 0.6 else side + middle}</div>"
        yield f"<!DOCTYPE html><html><head><title>{page.words(2, 8, False)}</title></head><body>{''.join(before)}{middle}{''.join(after)}</body></html>", page.main
