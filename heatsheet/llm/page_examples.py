"""Annotated example pages that teach the main-text model how pages are laid out.

Each page is made up from the layouts below: a main part in one of its usual containers,
among menus, notices and the other parts that surround an article. ``data-main`` marks what is
main text ("1") and what isn't ("0"). The words mean nothing; only structure and names are learned.
"""

from __future__ import annotations

import random

MAIN = (
    "article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'section class="entry-content"',
    'div class="article-text"', 'div class="story"', 'div role="main"', "div", 'td class="text"',
)
MENUS = ("nav", 'div class="menu"', 'ul id="navigation"', 'div class="breadcrumbs"', 'div class="related-links"', 'div class="share social"', 'div class="tags"', 'div class="pagination"', "div")
ASIDES = (
    "header", "footer", "aside", 'div class="header"', 'div id="footer"', 'div class="sidebar"', 'div class="ad"', 'div class="advert banner"', 'div class="sponsored promo"',
    'div class="cookie-notice"', 'div class="notice"', 'div class="newsletter subscribe"', 'div class="copyright"', 'div class="widget"', 'div class="popup modal"',
)
COMMENTS = ('div class="comments"', 'section id="comments"', 'ol class="comment-list"', 'div id="disqus_thread"', 'div class="reader-replies"')


def example_page(seed: int) -> str:
    """The example page with this number."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        out = ["".join(draw.choices("abcdefghilmnoprstuvw", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
        return " ".join(out).capitalize() + draw.choice([".", ".", ".", "", "?"])

    def wrap(container: str, inner: str, main: int) -> str:
        return f'<{container} data-main="{main}">{inner}</{container.split()[0]}>'

    def links() -> str:
        return "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(draw.randint(2, 9)))

    def paragraph(most: int = 90) -> str:
        inner = words(1, most) + draw.choice(["", "", f' <a href="/y">{words(1, 3)}</a> {words(2, 20)}', f"<b>{words(1, 8)}</b>", f"<br>{words(1, 30)}"])
        return draw.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>"]).format(inner)

    def beside() -> str:
        kind = draw.random()
        if kind < 0.3:
            return wrap(draw.choice(MENUS), f"<ul>{links()}</ul>", 0)
        if kind < 0.4:
            return wrap(draw.choice(("form", 'form class="search"', 'div class="login form"')), f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button><p>{words(2, 15)}</p>", 0)
        if kind < 0.5:
            return wrap(draw.choice(COMMENTS), "".join(f'<div class="comment"><h4>{words(1, 3)}</h4>{paragraph()}</div>' for _ in range(draw.randint(1, 5))), 0)
        return wrap(draw.choice(ASIDES), draw.choice([words(1, 40), paragraph(40), f"<h3>{words(1, 4)}</h3>{paragraph(40)}", f"&copy; {words(1, 20)}"]), 0)

    parts = [f"<h1>{words(2, 12)}</h1>"] if draw.random() < 0.8 else []
    for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 12])):
        kind = draw.random()
        if kind < 0.06:
            parts.append("<ul>" + "".join(f"<li>{words(2, 25)}</li>" for _ in range(draw.randint(2, 6))) + "</ul>")
        elif kind < 0.12:
            parts.append(draw.choice([f"<blockquote>{paragraph()}</blockquote>", f"<h2>{words(1, 8)}</h2>", f"<pre>{words(3, 40)}</pre>", f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>"]))
        elif kind < 0.2:
            parts.append(beside())
        else:
            parts.append(paragraph())
    main = wrap(draw.choice(MAIN), "".join(parts), 1)
    around = [[beside() for _ in range(draw.randint(0, 4))] for _ in range(2)]
    page = "".join(around[0]) + main + "".join(around[1])
    return f"<html><head><title>{words(1, 8)}</title></head><body>{draw.choice(['{}', '{}', '<div id=page>{}</div>']).format(page)}" + draw.choice(["</body></html>", ""])
