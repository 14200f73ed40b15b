"""Labelled web pages to train the main-text model on, made up for this purpose.

Pages are put together from random parts, so that the model meets an article with any
tag or class around it, and menus, adverts, forms, notices and comments both beside
and inside it. ``{main}`` stands for a paragraph of the article, ``{short}`` for a few
words of it (a heading, a list item), and ``{side}``, ``{menu}`` and ``{talk}`` for text
around it: notices and adverts, links, reader comments. ``data-main`` marks the element
around the article; inside it, an element without a main or short slot is not part of it.
"""

from __future__ import annotations

import random

#: Elements that hold an article, its parts, and what is no part of it; ``*`` stands for the content.
ARTICLES = """<article data-main>*</article> <article class="post" data-main>*</article> <main data-main>*</main> <main id="content" data-main>*</main>
<div class="content" data-main>*</div> <div class="article-body" data-main>*</div> <div id="main" class="entry" data-main>*</div> <div role="main" data-main>*</div>
<section class="story" data-main>*</section> <div class="text" data-main>*</div> <div data-main>*</div>""".replace("\n", " ").split("> <")
PARTS = [
    "<p>{main}</p>", "<p>{main}</p>", "<p>{main}</p>", "<p>{main}</p>", "<p>{short}</p>", "<h2>{short}</h2>", "<h3>{short}</h3>", "{main}", "<div>{main}</div>",
    "<p>{main} <a href='/z'>{short}</a> {main}</p>", "<p><a href='/z'>{main}</a></p>", "<p><a href='/z'>{short}</a></p>", "<p><b>{main}<br><p>{main}</p>",
    "<ul><li>{short}</li><li>{main}</li></ul>", "<ol><li>{main}</li><li>{short}</li><li>{short}</li></ol>", "<ul><li><a href='/z'>{short}</a></li><li>{main}</li></ul>",
    "<blockquote>{main}</blockquote>", "<blockquote><p>{main}</p></blockquote>", "<pre>{main}</pre>", "<section><h2>{short}</h2><p>{main}</p><p>{main}</p></section>",
    "<figure><img src='i'><figcaption>{short}</figcaption></figure>", "<table><tr><th>{short}</th><th>{short}</th></tr><tr><td>{short}</td><td>{main}</td></tr></table>",
    "<dl><dt>{short}</dt><dd>{main}</dd></dl>", "<div class='section'><p>{main}</p><p>{short}</p></div>",
]
TITLES = ["<h1>{short}</h1>", "<h1>{short}</h1>", "<header><h1>{short}</h1></header>", "<h2>{short}</h2>", "<h1><a href='/'>{short}</a></h1>", ""]
LINKS = ["<ul><li><a href='/a'>{menu}</a></li><li><a href='/b'>{menu}</a></li><li><a href='/c'>{menu}</a></li></ul>", "<a href='/a'>{menu}</a> <a href='/b'>{menu}</a>", "<p><a href='/a'>{menu}</a></p>"]
NOTES = ["{side}", "<p>{side}</p>", "<p>{side}</p><p>{side}</p>", "<h3>{menu}</h3><p>{side}</p>", "<p><a href='/a'>{side}</a></p>", "<div>{side}</div>"]
TALK = ["<p>{talk}</p>", "<div class='comment'><p>{talk}</p></div>", "<article class='comment'><p>{talk}</p></article>", "<li class='comment'><span>{menu}</span><p>{talk}</p></li>", "<div><h4>{menu}</h4><p>{talk}</p></div>"]
FIELDS = ["<p>{side}</p><input>", "<label>{side}</label><input><button>{menu}</button>", "<p>{side}</p><p>{side}</p><select><option>{menu}</option></select>", "<h3>{menu}</h3><input>", "{side}<input>"]
#: What stands around an article or inside it: tags, words in class names, and contents.
AROUND = {
    "menu": (["nav", "div", "ul"], ["menu", "nav", "navigation", "breadcrumb", "links", "tags"], LINKS),
    "advert": (["div", "aside", "section", "p"], ["ad", "ads", "advert", "advertisement", "promo", "sponsored", "sponsor", "banner"], NOTES),
    "sidebar": (["aside", "div", "section"], ["sidebar", "side", "widget", "related", "more", "recommended"], LINKS + NOTES),
    "notice": (["div", "section", "p"], ["notice", "cookie", "cookies", "consent", "alert", "warning", "banner", "popup"], NOTES),
    "form": (["form"], ["newsletter", "subscribe", "signup", "search", "contact", "login"], FIELDS),
    "comments": (["section", "div", "ol"], ["comments", "comment", "discussion", "replies", "responses", "disqus"], TALK),
    "share": (["div", "ul"], ["share", "social", "follow", "tools"], LINKS),
    "header": (["header", "div"], ["header", "masthead", "top", "site"], LINKS + NOTES),
    "footer": (["footer", "div"], ["footer", "copyright", "bottom", "legal"], LINKS + NOTES),
}
#: Tags that say by themselves what an element is; others get a class name.
TELLING = {"nav", "aside", "form", "header", "footer"}
INSIDE = ["advert", "advert", "sidebar", "notice", "form", "form", "comments", "comments", "share", "menu", "footer"]


def around(kind: str, chosen: random.Random) -> str:
    """An element of a kind that is no part of the article."""
    tags, names, contents = AROUND[kind]
    tag = chosen.choice(tags)
    name = "" if tag in TELLING and chosen.random() < 0.6 else f" {chosen.choice(['class', 'class', 'id'])}='{chosen.choice(names)}'"
    inner = "".join(chosen.choice(contents) for _ in range(chosen.randint(1, 4 if kind == "comments" else 2)))
    heading = "<h3>{menu}</h3>" if kind == "comments" and chosen.random() < 0.5 else ""
    return f"<{tag}{name}>{heading}{inner}</{tag}>"


def random_layout(chosen: random.Random) -> str:
    """A page with one article, which has other things inside it every other time."""
    parts = [chosen.choice(PARTS) for _ in range(chosen.choice([1, 2, 2, 3, 4, 6, 9]))]
    for kind in chosen.sample(INSIDE, chosen.choice([0, 0, 0, 1, 1, 2])):
        parts.insert(len(parts) if kind in ("comments", "footer") else chosen.randint(0, len(parts)), around(kind, chosen))
    article = f"<{chosen.choice(ARTICLES).strip('<>')}>".replace("*", chosen.choice(TITLES) + "".join(parts))
    before = [around(kind, chosen) for kind in chosen.sample(["header", "menu", "notice", "advert", "sidebar"], chosen.randint(0, 4))]
    after = [around(kind, chosen) for kind in chosen.sample(["comments", "sidebar", "form", "advert", "share", "footer"], chosen.randint(0, 4))]
    body = "".join([*before, article, *after])
    return f"<body><div class='{chosen.choice(['wrapper', 'page', 'container'])}'>{body}</div></body>" if chosen.random() < 0.3 else f"<body>{body}</body>"


#: Number of words that a slot may be filled with when layouts become training pages.
SLOT_WORDS = {"main": (8, 80), "short": (1, 9), "side": (3, 30), "menu": (1, 3), "talk": (5, 50)}
MAIN_SLOTS = {"main", "short"}
