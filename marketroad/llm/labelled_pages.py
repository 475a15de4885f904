"""Labelled web pages for fitting the main-text model.

The pages are composed from the building blocks that web sites use, under the
names that authors commonly give them, with filler text. Elements carry the
attribute ``data-main``, ``yes`` or ``no``; others take their parent's label.
"""

from __future__ import annotations

import random

#: Common class and id names of page parts outside the main text, and of the main text.
ASIDE_NAMES = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs topbar tabs links toc pagination pager skip",
    "header": "header masthead branding logo top site-header page-header toolbar",
    "footer": "footer copyright colophon bottom legal site-footer credits disclaimer",
    "sidebar": "sidebar aside widget related recommended popular trending more tags archive rail secondary teaser",
    "notice": "notice cookie cookies consent alert popup modal gdpr message warning banner overlay privacy",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion adsense outbrain",
    "comments": "comments comment respond discussion replies reply responses reader-comments disqus feedback reviews",
    "share": "share sharing social follow buttons tools actions print rating",
    "form": "form search login subscribe signup newsletter register contact poll",
}
MAIN_NAMES = "article content main post entry story text body article-body post-content entry-content page-content blog".split()
#: Words before or after which the names of the main text stand, though they also occur in names of other parts.
MAIN_PREFIXES = "page site top legal more news full blog primary".split()
ASIDE_TAGS = {
    "menu": ("nav", "div", "ul", "nav"), "header": ("header", "div", "header"), "footer": ("footer", "div", "footer"),
    "sidebar": ("aside", "div", "section"), "notice": ("div", "p", "section", "dialog"), "advert": ("div", "aside", "ins", "p"),
    "comments": ("section", "div", "ol"), "share": ("div", "ul"), "form": ("form", "form", "div"),
}
ROLES = {"menu": "navigation", "header": "banner", "footer": "contentinfo", "sidebar": "complementary", "form": "search"}


def labelled_pages(count: int = 350, seed: int = 5) -> list[str]:
    """``count`` pages; the same for the same ``seed``."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        out = " ".join("".join(rng.choice("aeinorstldmu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
        return out.capitalize() + rng.choice((".", ".", "", "!"))

    def links(low: int, high: int) -> str:
        return "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(rng.randint(low, high)))

    def named(kind: str) -> str:
        name = rng.choice(ASIDE_NAMES[kind].split())
        role = f' role="{ROLES[kind]}"' if kind in ROLES and rng.random() < 0.2 else ""
        return rng.choice((f' class="{name}"', f' id="{name}"', f' class="{name} box"')) + role

    def aside(kind: str) -> str:
        tag = rng.choice(ASIDE_TAGS[kind])
        bare = tag in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        if kind == "header" and rng.random() < 0.5:
            name = words(1, 4)
            inner = rng.choice((f"<h1>{name}</h1>", f'<h1><a href="/">{name}</a></h1>', f'<a href="/">{name}</a>', name))
            inner += rng.choice(("", f"<p>{words(2, 8)}</p>", f"<nav><ul>{links(2, 6)}</ul></nav>"))
        elif kind == "share" and rng.random() < 0.5:
            inner = f"{words(1, 3)} {links(2, 4)}" if tag == "ul" else f"<p>{words(1, 3)}</p><ul>{links(2, 4)}</ul>"
        elif kind in ("menu", "share"):
            inner = links(2, 9) if tag == "ul" else f"<ul>{links(2, 9)}</ul>"
        elif kind == "comments":
            inner = f"<h3>{words(1, 2)}</h3>" + "".join(
                f'<div class="{rng.choice(("comment", "reply", "item"))}"><p>{words(3, 60)}</p></div>' for _ in range(rng.randint(1, 5))
            )
        elif kind == "form":
            inner = f"<label>{words(1, 3)}</label><input><button>{words(1, 2)}</button>"
        elif tag == "p":
            inner = words(2, 20)
        else:
            inner = rng.choice((words(2, 25), f"<p>{words(2, 30)}</p>", f"<h3>{words(1, 4)}</h3><ul>{links(2, 6)}</ul>", f"<h2>{words(2, 5)}</h2><p>{words(5, 40)}</p>"))
        return f'<{tag}{"" if bare else named(kind)} data-main="no">{inner}</{tag}>'

    def part(terse: bool) -> str:
        pick = rng.random()
        if pick < 0.72:
            return f"<p>{words(1, 6) if terse or rng.random() < 0.2 else words(8, 90)}</p>"
        if pick < 0.8:
            return f"<h2>{words(1, 7)}</h2>"
        if pick < 0.86:
            return "<ul>" + "".join(f"<li>{words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>"
        if pick < 0.9:
            return f"<blockquote><p>{words(5, 40)}</p></blockquote>"
        if pick < 0.94:
            return f"<figure><figcaption>{words(3, 12)}</figcaption></figure>"
        if pick < 0.97:
            return "<table>" + "".join(f"<tr><td>{words(1, 3)}</td><td>{words(1, 5)}</td></tr>" for _ in range(3)) + "</table>"
        return f"<div>{words(10, 60)}</div>"

    def main() -> str:
        terse = rng.random() < 0.35
        body = [part(terse) for _ in range(rng.randint(1, rng.choice((3, 50, 250)) if terse else 14))]
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            body.insert(rng.randint(0, len(body)), aside(rng.choice(("advert", "share", "notice", "sidebar", "comments", "form"))))
        title = f"<h1>{words(2, 10)}</h1>" if rng.random() < 0.7 else ""
        if rng.random() < 0.15:  # no element of its own
            return "".join(b if "data-main" in b else b.replace(">", ' data-main="yes">', 1) for b in (title, *body) if b)
        head = f"<header>{title}</header>" if rng.random() < 0.15 else title
        inner = head + "".join(body)
        if rng.random() < 0.25:
            inner = f"<section>{inner}</section>" if rng.random() < 0.5 else f"<div>{inner}</div>"
        tag = rng.choice(("article", "article", "main", "div", "div", "section"))
        name = rng.choice(MAIN_NAMES)
        if rng.random() < 0.4:
            name = f"{rng.choice(MAIN_PREFIXES)}-{rng.choice((name, 'page', 'area', 'column'))}"
        name = f' {rng.choice(("class", "id"))}="{name}"' if rng.random() < (0.8 if tag in ("div", "section") else 0.3) else ""
        return f'<{tag}{name} data-main="yes">{inner}</{tag}>'

    pages = []
    for _ in range(count):
        before = [aside(k) for k in ("header", "menu", "notice", "advert", "form") if rng.random() < 0.5]
        after = [aside(k) for k in ("sidebar", "comments", "share", "advert", "notice", "footer", "form") if rng.random() < 0.4]
        rng.shuffle(before)
        inner = "".join([*before, main(), *after])
        if rng.random() < 0.3:
            inner = f'<div {rng.choice(("id", "class"))}="{rng.choice(("wrapper", "page", "container", "site"))}">{inner}</div>'
        pages.append(f"<html><head><title>{words(2, 8)}</title></head><body>{inner}</body></html>")
    return pages
