"""Labelled pages to train the main-text model on.

Pages are assembled from the parts below in the ways that sites do it, so the
label of each block is known.  Their words are made up; only the markup and
the shape of the texts carry over to real pages.
"""

from __future__ import annotations

import random

# Markup around {}, in which the article's blocks go.
ARTICLES = (
    "<article>{}</article>", "<main><article>{}</article></main>", "<main>{}</main>",
    "<div class='content'>{}</div>", "<div id='content'><div class='post'>{}</div></div>",
    "<div class='article-body'>{}</div>", "<section class='story'>{}</section>", "<div class='entry text'>{}</div>",
    "<div>{}</div>", "<article class='post'><div class='body'>{}</div></article>",
)
# Blocks of an article: markup, least and most words, and whether they end like a sentence.
TEXTS = (
    ("<p>{}</p>", 8, 80, True), ("<p>{}</p>", 8, 80, True), ("<p>{}</p>", 1, 8, True), ("<p>{}</p>", 1, 6, False),
    ("<h2>{}</h2>", 1, 8, False), ("<blockquote>{}</blockquote>", 5, 40, True), ("<ul><li>{}</li></ul>", 2, 20, False),
    ("<p><b>{}</b></p>", 2, 20, True), ("<p><a href='/'>{}</a></p>", 2, 9, True), ("<pre>{}</pre>", 2, 20, False),
    ("<table><tr><td>{}</td></tr></table>", 1, 6, False), ("<div>{}</div>", 5, 60, True),
    ("<figure><figcaption>{}</figcaption></figure>", 3, 15, True),
)
TITLES = ("<h1>{}</h1>", "<header><h1>{}</h1></header>", "<h1 class='title'>{}</h1>")
_LINKS = "<ul>" + "<li><a href='/'>{}</a></li>" * 4 + "</ul>"
# What stands before, after or inside articles without being part of them.
BEFORE = (
    f"<nav>{_LINKS}</nav>", f"<div class='menu'>{_LINKS}</div>", "<header><div class='logo'>{}</div></header>",
    f"<header class='site-header'><a href='/'>{{}}</a><nav>{_LINKS}</nav></header>", f"<div id='navigation'>{_LINKS}</div>",
    "<div class='cookie-notice'><p>{}</p><button>{}</button></div>", "<div class='banner notice'>{}</div>",
    "<div class='breadcrumbs'><a href='/'>{}</a></div>", "<form class='search'><label>{}</label></form>",
    "<div role='alert' class='alert'>{}</div>", "<div id='header'><p>{}</p></div>", "<div class='consent popup'><p>{}</p></div>",
)
ANYWHERE = (
    "<div class='ad'>{}</div>", "<div class='ads'><p>{}</p></div>", "<aside>{}</aside>", "<aside class='sidebar'><p>{}</p></aside>",
    "<div class='advert'><a href='/'>{}</a></div>", "<div class='advertisement'>{}</div>", "<div class='promo'><p>{}</p></div>",
    "<div class='sponsored'><p>{}</p></div>", "<div class='share social'><a href='/'>{}</a></div>",
    "<form><label>{}</label><button>{}</button></form>", "<div class='newsletter'><form><p>{}</p></form></div>",
    "<div class='sidebar widget'><h3>{}</h3><p>{}</p></div>", f"<div class='related'><h3>{{}}</h3>{_LINKS}</div>",
)
AFTER = (
    "<footer>{}</footer>", "<footer><p>{}</p><p>{}</p></footer>", "<div class='footer'><p>{}</p></div>", "<div id='footer'>{}</div>",
    "<section class='comments'><h2>{}</h2><div class='comment'><p>{}</p></div><div class='comment'><p>{}</p></div></section>",
    "<div id='comments'><ul><li class='comment'><p>{}</p></li><li class='comment'><p>{}</p></li></ul></div>",
    "<div class='comment-list'><article class='comment'><p>{}</p></article><article class='comment'><p>{}</p></article></div>",
    "<div class='replies discussion'><p>{}</p></div>", "<div class='copyright legal'>{}</div>",
)


# Names that sites give to whole pages.
BODIES = ("<body>", "<body>", "<body class='single comments-open'>", "<body class='with-ads footer-dark'>", "<body id='sidebar-page'>")


def _words(rng: random.Random, low: int, high: int, sentence: bool) -> str:
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + "." * sentence


def labelled_pages(count: int = 250, seed: int = 7) -> list[tuple[str, list[bool]]]:
    """``count`` pages, each with a label for every block: is it main text?"""
    rng, pages = random.Random(seed), []

    def other(part: str) -> tuple[str, list[bool]]:
        n = part.count("{}")
        # Adverts and comments read like articles, so their texts are as long at times.
        return part.format(*(_words(rng, 1, rng.choice((4, 40)), rng.random() < 0.5) for _ in range(n))), [False] * n

    for _ in range(count):
        inside = [(rng.choice(TITLES).format(_words(rng, 2, 12, rng.random() < 0.5)), [True])]
        for _ in range(rng.randint(1, 12)):
            markup, low, high, sentence = rng.choice(TEXTS)
            inside.append((markup.format(_words(rng, low, high, sentence)), [True]))
            if rng.random() < 0.06:
                inside.append(other(rng.choice(ANYWHERE)))
        if rng.random() < 0.1:
            inside.append(other(rng.choice(AFTER)))
        body = rng.choice(ARTICLES).format("".join(x for x, _ in inside)), [y for _, ys in inside for y in ys]
        parts = [*map(other, rng.sample(BEFORE, rng.randint(0, 3))), *map(other, rng.sample(ANYWHERE, rng.randint(0, 2))), body,
                 *map(other, rng.sample(ANYWHERE, rng.randint(0, 1))), *map(other, rng.sample(AFTER, rng.randint(0, 3)))]
        pages.append((f"<html>{BODIES[len(pages) % len(BODIES)]}{''.join(x for x, _ in parts)}</body></html>", [y for _, ys in parts for y in ys]))
    return pages
