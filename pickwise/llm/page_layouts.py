"""Made-up page layouts with known main text, to train the main-text model on."""

from __future__ import annotations

import random

_MENUS = ["menu", "navbar", "main-nav", "breadcrumbs", "topbar", "site-menu", "pagination", "tabs"]
_SIDES = ["sidebar", "widget", "related-posts", "right-column", "trending", "recommended", "most-read"]
_NOTICES = ["cookie-notice", "notice", "alert", "consent", "gdpr-banner", "paywall", "newsletter", "subscribe-box", "popup"]
_ADVERTS = ["ad", "ads", "advert", "ad-slot", "sponsored", "promo", "banner-ad", "advertisement"]
_COMMENTS = ["comments", "comment-list", "comment", "responses", "disqus", "discussion", "replies"]
_HEADS, _FEET = ["site-header", "masthead", "header", "page-head"], ["site-footer", "footer", "copyright", "legal", "colophon"]
_SHARES = ["share", "social-links", "share-buttons", "author-box", "tags"]
_FRAMES = ["container", "row", "col-8", "wrapper", "inner", "page", "site", "layout", "grid", "flex", "columns", "center", "x7k", "mt-4 p-2", "", "", ""]
_ROLES = {"nav": ["navigation", "menubar"], "side": ["complementary", "search"], "notice": ["alert", "dialog", "alertdialog"],
          "head": ["banner"], "foot": ["contentinfo"]}
_BODIES = ["content", "article-body", "post-content", "entry-content", "story", "main-text", "post", "article", "text", "", ""]


def random_page(rng: random.Random) -> str:
    """A page whose boilerplate elements carry the attribute ``data-drop``."""
    def words(least: int, most: int) -> str:
        """Made-up words; many of them are set in sentences."""
        said = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
        if len(said) < 8:
            return " ".join(said)
        return " ".join(word + rng.choices(["", ",", "."], [85, 7, 8])[0] for word in said) + "."

    named = lambda names: rng.choice([' class="{}"', ' id="{}"', ' class="x1 {}"', ' class="{} wide"']).format(rng.choice(names))
    link = lambda: f'<a href="/{words(1, 1)}">{words(1, 3)}</a>'
    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 9))) + "</ul>"
    prose = lambda: "".join(f"<p>{words(2, 40)}</p>" for _ in range(rng.randint(1, 4)))
    role = lambda kind: f' role="{rng.choice(_ROLES[kind])}"'

    def framed(inner: str, most: int) -> str:
        """``inner`` in up to ``most`` elements that only serve the layout."""
        for _ in range(rng.randint(0, most)):
            tag, name = rng.choice(["div", "div", "div", "section"]), rng.choice(_FRAMES)
            inner = f"<{tag}{f' class="{name}"' if name else ''}>{inner}</{tag}>"
        return inner

    def share() -> str:
        """A few links that share, like or print the page, or a word on who wrote it."""
        if rng.random() < 0.2:
            return f"<div data-drop{named(['author-box', 'about-author', 'byline'])}>{rng.choice([prose(), words(3, 15)])}</div>"
        if rng.random() < 0.4:
            return f"<ul data-drop{named(_SHARES)}>{''.join(f'<li>{link()}</li>' for _ in range(rng.randint(1, 5)))}</ul>"
        return f"<div data-drop{named(_SHARES)}>{' '.join(link() for _ in range(rng.randint(1, 5)))}</div>"

    def boilerplate() -> str:
        kind = rng.randrange(11)
        if kind == 9:
            where = rng.choice(list(_ROLES))
            return f"<div data-drop{role(where)}>{words(4, 30) if where == 'notice' else rng.choice([links, prose])()}</div>"
        if kind == 10:
            return share()
        if kind == 0:
            return f"<nav data-drop{rng.choice(['', named(_MENUS)])}>{links()}</nav>"
        if kind == 1:
            return f"<div data-drop{named(_MENUS)}>{rng.choice([links, lambda: ' '.join(link() for _ in range(5))])()}</div>"
        if kind == 2:
            return f"<aside data-drop{rng.choice(['', named(_SIDES)])}>{rng.choice([links, prose])()}</aside>"
        if kind == 3:
            return f"<{(t := rng.choice(['div', 'section']))} data-drop{named(_SIDES + _SHARES)}>{rng.choice([links, prose])()}</{t}>"
        if kind == 4:
            return f"<{(t := rng.choice(['div', 'p', 'section']))} data-drop{named(_NOTICES)}>{words(2, 30)}{rng.choice(['', '<button>ok</button>'])}</{t}>"
        if kind in (5, 6):
            return f"<{(t := rng.choice(['div', 'div', 'p', 'section', 'span']))} data-drop{named(_ADVERTS)}>{words(1, 30)}</{t}>"
        if kind == 7:
            return f"<form data-drop{rng.choice(['', ' class=search'])}><label>{words(1, 4)}</label><input><button>{words(1, 2)}</button></form>"
        posts = "".join(f"<{t}{rng.choice(['', named(_COMMENTS)])}><b>{words(1, 2)}</b><p>{words(3, 40)}</p></{t}>"
                        for t in [rng.choice(["div", "li", "article"])] for _ in range(rng.randint(1, 5)))
        return f"<{(t := rng.choice(['div', 'section', 'ol']))} data-drop{named(_COMMENTS)}>{posts}</{t}>"

    def block(plain: str) -> str:
        text = words(1, rng.choice([5, 15, 60]))
        kind = rng.random()
        if kind < 0.1:
            return f"<{(t := rng.choice(['h2', 'h2', 'h3']))}>{words(1, 7)}</{t}>"
        if kind < 0.17:
            return f"<{(t := rng.choice(['ul', 'ol']))}>{''.join(f'<li>{words(1, 15)}</li>' for _ in range(rng.randint(2, 6)))}</{t}>"
        if kind < 0.21:
            return f"<blockquote>{rng.choice([text, f'<p>{text}</p>'])}</blockquote>"
        if kind < 0.24:
            return f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>"
        if kind < 0.27:
            return rng.choice([f"<pre>{words(1, 20)}</pre>", f"<figure><img src=x><figcaption>{words(2, 12)}</figcaption></figure>"])
        if kind < 0.3:
            return f'<{plain}><a href="/x">{words(3, 15)}</a></{plain}>'
        if kind < 0.42:
            return f"<{plain}>{text} {rng.choice([link(), f'<b>{words(1, 3)}</b>', f'<em>{words(1, 3)}</em>', '<br>'])} {words(0, 20)}</{plain}>"
        return f"<{plain}>{text}</{plain}>"

    some = lambda most: "".join(boilerplate() for _ in range(rng.randint(0, most)))
    plain = rng.choice(["p", "p", "p", "div"])  # what holds a paragraph
    body = "".join(block(plain) + (rng.choice([boilerplate, share])() if rng.random() < 0.07 else "")
                   for _ in range(rng.choice([0, 1, 1, rng.randint(2, 14)])))
    if body and rng.random() < 0.15:  # in sections
        body = "".join(f"<section><h2>{words(1, 5)}</h2>{part}{block(plain)}</section>" for part in (body, block(plain)))
    if rng.random() < 0.3:
        body = f"<div{rng.choice(['', named(_BODIES), named(_FRAMES)])}>{body}</div>"
    title = rng.choice(["" if body else f"<p>{words(1, 12)}</p>", f"<h1>{words(2, 9)}</h1>", f"<header><h1>{words(2, 9)}</h1></header>"])
    tag = rng.choice(["article", "article", "main", "div", "div", "section"])
    attribute = rng.choice([named(_BODIES), named(_BODIES), named(_FRAMES), ' role="main"', ""]) if tag in ("div", "section") or rng.random() < 0.3 else ""
    main = f"<{tag}{attribute}>{some(1)}{title}{body}{some(1)}</{tag}>"
    if rng.random() < 0.1:  # a bare page
        return f"<html><body>{framed(rng.choice([title, '']) + body + block(plain), rng.choice([0, 3]))}</body></html>"
    if rng.random() < 0.4:
        main = f"<{(t := rng.choice(['div', 'main']))}>{some(1)}{main}{some(2)}</{t}>"
    if rng.random() < 0.3:  # beside a column of other things
        side = f"<div data-drop{named(_SIDES)}>{rng.choice([links, prose])()}</div>"
        main = framed(framed(main, 1) + rng.choice([side, f'<div data-drop class="col-4">{side}</div>']), 2)
    main = framed(main, rng.choice([0, 0, 3]))
    head = rng.choice(["", f"<header data-drop><a href=/>{words(1, 3)}</a>{links()}</header>", f"<div data-drop{rng.choice([named(_HEADS), role('head')])}>{words(1, 6)}</div>"])
    foot = rng.choice(["", f"<footer data-drop>{words(1, 12)}</footer>", f"<footer data-drop>{links()}</footer>", f"<div data-drop{rng.choice([named(_FEET), role('foot')])}>{rng.choice([words(2, 12), prose()])}</div>"])
    return f"<html><head><title>{words(1, 5)}</title></head><body>{head}{some(3)}{main}{some(3)}{foot}</body></html>"
