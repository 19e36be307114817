"""Labelled pages that the main-text model learns from by default.

Pages are put together from common layouts: a main text among menus, headers, footers, sidebars, notices,
adverts, forms and reader comments. ``data-main="1"`` marks an element that begins main text and
``data-main="0"`` one that ends it; both hold for everything inside. Users can label pages of their own
the same way.
"""

from __future__ import annotations

import random

MAIN = (
    "<article{m}>", "<main{m}>", "<main{m} class='main'>", "<div{m} class='content'>", "<div{m} class='post'>",
    "<div{m} class='entry-content'>", "<div{m} class='article-body'>", "<section{m} class='story text'>",
    "<div{m} id='main-content'>", "<article{m} class='post article'>", "<div{m}>", "<section{m}>",
)
LINKS = (
    "<nav>", "<nav class='navbar'>", "<ul class='menu'>", "<div class='breadcrumb breadcrumbs'>", "<div id='nav'>",
    "<div class='pagination pager'>", "<div class='related'>", "<div class='tags'>", "<div class='share social'>",
)
ASIDES = (
    "<header>", "<div class='header masthead'>", "<div id='header'>", "<footer>", "<div class='footer'>",
    "<div id='footer' class='copyright'>", "<aside>", "<div class='sidebar'>", "<aside class='sidebar widget'>",
    "<div class='ad'>", "<div class='ads advert'>", "<div class='advertisement banner'>", "<div class='sponsored promo'>",
    "<div class='cookie notice'>", "<div id='cookie-banner' class='consent'>", "<div class='alert popup modal'>",
    "<div class='newsletter subscribe signup'>", "<form>", "<form class='search'>", "<div class='login form'>",
    "<section class='comments'>", "<div id='comments'>", "<div class='comment reply'>", "<ol class='commentlist comment-list'>",
    "<section id='respond' class='reader discussion responses'>", "<div class='disclaimer legal'>",
)
WRAPPERS = ("", "<div class='container'>", "<div id='page' class='wrapper'>", "<div class='row'><div class='col'>", "<div>")


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))


def _closed(opening: str, inside: str) -> str:
    names = [part.split()[0].rstrip(">") for part in opening.split("<")[1:]]
    return opening + inside + "".join(f"</{name}>" for name in reversed(names))


def _text(rng: random.Random, low: int, high: int) -> str:
    form = rng.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "{}", "<h3>{}</h3>", "<div>{}</div>", "<ul><li>{}</li></ul>"))
    return form.format(_words(rng, low, high))


def _aside(rng: random.Random, mark: str = "") -> str:
    if rng.random() < 0.4:
        items = "".join(f"<li><a href='/x'>{_words(rng, 1, 4)}</a></li>" for _ in range(rng.randint(2, 8)))
        return _closed(rng.choice(LINKS).replace(">", mark + ">", 1), f"<ul>{items}</ul>")
    inside = "".join(_text(rng, 1, rng.choice((12, 40, 150))) for _ in range(rng.randint(1, 3)))
    return _closed(rng.choice(ASIDES).replace(">", mark + ">", 1), inside)


def _main(rng: random.Random) -> str:
    blocks = [f"<h1>{_words(rng, 3, 10)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 9)):
        blocks.append(rng.choice((
            f"<p>{_words(rng, 1, 90)}</p>", f"<p>{_words(rng, 20, 90)}</p>", f"<p>{_words(rng, 10, 60)}",
            f"<h2>{_words(rng, 2, 8)}</h2>", f"<ul><li>{_words(rng, 2, 20)}</li><li>{_words(rng, 2, 20)}</li></ul>",
            f"<blockquote><p>{_words(rng, 5, 40)}</p></blockquote>", f"<pre>{_words(rng, 3, 20)}</pre>",
            f"<table><tr><td>{_words(rng, 1, 5)}</td><td>{_words(rng, 1, 5)}</td></tr></table>",
            f"<div>{_words(rng, 10, 60)}</div>", f"<figure><figcaption>{_words(rng, 3, 12)}</figcaption></figure>",
        )))
        if rng.random() < 0.12:
            blocks.append(_aside(rng, " data-main='0'"))
    return _closed(rng.choice(MAIN).format(m=" data-main='1'"), "".join(blocks))


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before = "".join(_aside(rng) for _ in range(rng.randint(1, 4)))
        after = "".join(_aside(rng) for _ in range(rng.randint(1, 4)))
        body = _closed(rng.choice(WRAPPERS), before + _main(rng) + after)
        pages.append(f"<html><head><title>{_words(rng, 2, 6)}</title></head><body>{body}</body></html>")
    return pages
