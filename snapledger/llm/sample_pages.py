"""Labelled pages to learn article extraction from.

Each page is put together at random from parts as web sites have them. Parts
of the article are labelled 1; menus, headers, footers, sidebars, notices,
adverts, forms and reader comments are labelled 0. The words are random, so
only markup and the shape of a text can be learned.
"""

from __future__ import annotations

import random

# Parts around an article: opening markup and what it holds. L: links, S: short text, P: sentences.
OTHER = {
    "top": ['<header class="site-header"> S L', '<nav> L', '<nav class="menu"> L', '<div id="navigation"> L', '<div class="top-bar"> S L',
            '<div class="breadcrumbs"> L', '<div role="banner"> S', '<div class="cookie-notice"> P S', '<div id="consent-banner"> P',
            '<div class="alert notice"> P', '<div class="ad"> S', '<div class="advertisement"> P', '<form class="search"> S', '<div class="login-form"> S S',
            '<header> S', '<div class="popup modal"> P S'],
    "inside": ['<aside> P L', '<div class="ad-slot"> S', '<div class="share-buttons"> L', '<div class="social"> S L', '<div class="newsletter-signup"> P S',
               '<form> S P', '<nav class="toc"> L', '<div class="sponsored promo"> P', '<div class="related"> S L', '<aside class="advert"> P'],
    "after": ['<section class="comments"> S C C C', '<div id="comments"> C C', '<div class="comment-list"> C C C C', '<ol class="discussion comments"> C C',
              '<section id="respond"> S C', '<div class="related-posts"> L P', '<form class="subscribe"> P S'],
    "bottom": ['<footer> S', '<footer class="site-footer"> L P', '<div id="footer"> S L', '<aside class="sidebar"> S L P', '<div class="sidebar widget"> P L',
               '<div class="copyright"> S', '<div class="cookie-banner"> P', '<div class="ads"> P', '<div id="right-column" class="sidebar"> P P'],
}
ARTICLE = ['<article>', '<article class="post">', '<main>', '<main><article>', '<div class="content">', '<div class="post-body">', '<div id="article">',
           '<div class="entry-content">', '<section class="story">', '<div role="main">', '<div id="main-content">', '<div class="text">', '<div>', '<td>']


class PageMaker:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.labels: list[int] = []

    def words(self, low: int, high: int) -> str:
        letters = "aeiounrstlmd"
        return " ".join("".join(self.random.choices(letters, k=self.random.randint(1, 9))) for _ in range(self.random.randint(low, high)))

    def sentences(self, most: int) -> str:
        return " ".join(self.words(3, 25).capitalize() + self.random.choice(".......!?") for _ in range(self.random.randint(1, most)))

    def block(self, markup: str, text: str, label: int) -> str:
        self.labels.append(label)
        return f"<{markup}>{text}</{markup.split()[0]}>"

    def part(self, template: str) -> str:
        opening, *content = template.split("> ")
        if content in (["S"], ["P"]) and self.random.random() < 0.5:  # text without an element of its own
            mark = self.random.choice(["", "", "&copy; "])
            return self.block(opening[1:], mark + (self.sentences(3) if content == ["P"] else self.words(1, 12)), 0)
        out = [opening + ">"]
        for kind in (content[0] if content else "").split():
            tag = self.random.choice(["p", "div", "p"])
            if kind == "L":
                out.append("<ul>" + "".join(self.block("li", f"<a href='/x'>{self.words(1, 5)}</a>", 0)
                                            for _ in range(self.random.randint(2, 7))) + "</ul>")
            elif kind == "C":
                out.append("<div class='comment'>" + self.block("div class='author'", self.words(1, 3), 0)
                           + self.block("p", self.sentences(6), 0) + "</div>")
            else:
                out.append(self.block(tag, self.sentences(4) if kind == "P" else self.words(1, 8), 0))
        return "".join(out) + f"</{opening[1:].split()[0]}>"

    def some(self, place: str, most: int) -> str:
        return "".join(self.part(t) for t in self.random.sample(OTHER[place], self.random.randint(0, most)))

    def article(self) -> str:
        opening = self.random.choice(ARTICLE)
        out = [opening]
        if self.random.random() < 0.8:
            out.append(self.block(self.random.choice(["h1", "h1", "h2"]), self.words(1, 12), 1))
        for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 12])):
            kind = self.random.random()
            if kind < 0.8:
                out.append(self.block("p", self.sentences(self.random.choice([1, 1, 3, 8])), 1))
            elif kind < 0.87:
                out.append(self.block(self.random.choice(["h2", "h3", "blockquote", "pre", "figcaption"]), self.words(1, 9), 1))
            elif kind < 0.94:
                link = self.random.choice(["{}", "{}", "<a href='/x'>{}</a>"])
                out.append("<ul>" + "".join(self.block("li", link.format(self.words(1, 14)), 1)
                                            for _ in range(self.random.randint(2, 5))) + "</ul>")
            else:
                out.append(self.some("inside", 1))
        out.append(self.some("after", 1) if self.random.random() < 0.3 else "")
        return "".join(out) + "".join(f"</{t.split('>')[0].split()[0]}>" for t in reversed(opening.split("<")[1:]))

    def page(self) -> tuple[str, list[int]]:
        self.labels = []
        body = self.some("top", 3) + self.article() + self.some("after", 1) + self.some("bottom", 3)
        return f"<html><head><title>x</title></head><body>{body}</body></html>", self.labels


def labelled_pages(count: int = 400, seed: int = 4) -> list[tuple[str, list[int]]]:
    """Pages and the label of each of their blocks."""
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
