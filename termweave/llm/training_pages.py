"""Generated web pages with known main text, for training the block labeller.

The words are invented; only the layouts resemble real pages.
"""

from __future__ import annotations

import numpy as np

SYLLABLES = "an be ca do er fi ga he in jo ka lo me no or pa qu re sa ti un ve wi xa yo zu é ö ñ ß å ст ка 中 の".split()
MAIN_WRAPPERS = ["article", "article class=post", "main", 'div class="content"', 'div id="content"', 'div class="article-body"',
                 'div class="post entry"', 'div id="main"', 'section class="story text"', 'div class="main-content"',
                 "main id=page", 'div itemprop="articleBody" class="body"', "div"]
ASIDE_WRAPPERS = {
    "menu": ["nav", 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumb"', 'div class="topbar"'],
    "header": ["header", 'div class="header"', 'div id="header"', 'div class="masthead logo"'],
    "footer": ["footer", 'div class="footer"', 'div id="footer"', 'div class="copyright legal"'],
    "sidebar": ["aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="related"',
                'div class="recommended more"'],
    "notice": ['div class="cookie"', 'div id="cookie-banner"', 'div class="consent notice"', 'div class="notice"',
               'div class="popup modal"', 'div role="alert"', 'div class="newsletter subscribe"'],
    "advert": ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="banner promo"',
               'div class="sponsored"', 'div id="ad"'],
    "form": ["form", 'form class="search"', 'form id="login"'],
    "comments": ['div class="comments"', 'section id="comments"', 'div id="disqus comment"', 'ol class="comment-list"',
                 'div class="comment reply"'],
    "sharing": ['div class="share social"', 'ul class="social"', 'div class="tags meta"'],
}
BEFORE, INSIDE, AFTER = "menu header notice advert form", "advert notice sharing comments form sidebar", \
    "sidebar comments advert footer notice form sharing menu"


def generated_page(rng: np.random.Generator) -> tuple[str, set[str]]:
    """A page and the texts of its main blocks."""
    main: set[str] = set()

    def words(least: int, most: int) -> str:
        count = int(rng.integers(least, most + 1))
        picks = rng.integers(0, len(SYLLABLES), (count, 3))
        sizes = rng.integers(1, 4, count)
        return " ".join("".join(SYLLABLES[s] for s in row[:n]) for row, n in zip(picks.tolist(), sizes.tolist()))

    def pick(options: list[str]) -> str:
        return options[int(rng.integers(len(options)))]

    def wrapped(wrapper: str, inner: str) -> str:
        return f"<{wrapper}>{inner}</{wrapper.split()[0]}>"

    def main_block() -> str:
        text = words(1, 12) if rng.random() < 0.3 else words(8, 60)
        main.add(text)
        if rng.random() < 0.3:
            first, _, rest = text.partition(" ")
            text = f"<{(t := pick(['b', 'i', 'a href=x', 'span', 'em']))}>{first}</{t.split()[0]}> {rest}"
        tag = pick(["p"] * 8 + ["h2", "h3", "blockquote", "div", "pre", "figcaption"])
        end = "" if tag == "p" and rng.random() < 0.2 else f"</{tag}>"
        return f"<{tag}>{text}{end}"

    def main_list() -> str:
        items = [words(2, 15) for _ in range(int(rng.integers(2, 5)))]
        main.update(items)
        if rng.random() < 0.3:
            return "<table>" + "".join(f"<tr><td>{i}</td></tr>" for i in items) + "</table>"
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>"

    def aside(kind: str) -> str:
        wrapper, count = pick(ASIDE_WRAPPERS[kind]), int(rng.integers(1, 6))
        if kind in ("menu", "sharing") or kind in ("sidebar", "footer") and rng.random() < 0.4:
            inner = "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(count))
            inner = inner if wrapper.startswith(("ul", "ol")) else f"<ul>{inner}</ul>"
        elif kind == "form":
            inner = f"<label>{words(1, 3)}</label><input name=x><button>{words(1, 2)}</button>"
            inner += f"<p>{words(3, 15)}</p>" if rng.random() < 0.3 else ""
        elif rng.random() < 0.4:
            inner = words(2, 25)
        else:
            inner = "".join(wrapped(pick(["p", "p", "div", "h3", "span"]), words(2, 40 if kind == "comments" else 20))
                            for _ in range(count))
        return wrapped(wrapper, inner)

    def some(kinds: str, most: int) -> str:
        return "".join(aside(pick(kinds.split())) for _ in range(int(rng.integers(0, most + 1))))

    title = words(3, 10)
    parts = []
    if rng.random() < 0.9:
        main.add(title)
        parts.append(f"<h1>{title}</h1>")
    for _ in range(int(rng.integers(1, 10))):
        parts.append(main_list() if rng.random() < 0.1 else main_block())
        if rng.random() < 0.08:
            parts.append(aside(pick(INSIDE.split())))
    if rng.random() < 0.15:
        parts.append(aside("comments"))
    body = wrapped(pick(MAIN_WRAPPERS), "".join(parts))
    if rng.random() < 0.3:
        body = wrapped(pick(['div class="wrapper"', 'div id="page"', "div", 'div class="container row"']), body)
    head = f"<head><title>{title if rng.random() < 0.5 else words(2, 10)} - x</title></head>"
    return f"<html>{head}<body>{some(BEFORE, 4)}{body}{some(AFTER, 4)}</body></html>", main
