"""Text blocks of an HTML page with the elements they stand in, and made-up layouts.

The layouts train the block labeller: pages put together at random from the containers
and phrases that web sites commonly use, with known main text.
"""

from __future__ import annotations

import html
import random
import re

# Markup in order of trial: comments, elements whose content is no text, tags, other declarations.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|template|noscript|title|textarea|select|svg|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<(?P<loose_end>/?)(?P<loose>[a-z][a-z0-9:-]*)[^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr link meta param source track".split())
# Elements that a new one of the same group ends.
ENDS = {t: g for g in ({"p"}, {"li"}, {"td", "th"}, {"tr"}, {"dt", "dd"}, {"option"}) for t in g}

Block = tuple[tuple[str, ...], str, float]


def read_blocks(page: str | None) -> list[Block]:
    """(names, text, share of linked characters) of each block that has text, in page order.

    ``names`` are the different element names around the block, outermost first, with the words of
    their class, id and role. References are decoded and white space is made single.
    """
    page = page or ""
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = [("", ())]
    parts: list[str] = []
    at = linked = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            text = " ".join(html.unescape(raw).split())
            if text:
                blocks.append((open_[-1][1], text, min(1.0, linked / len(raw))))
            parts.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag, ends = (m["tag"] or m["loose"] or "").lower(), m["end"] or m["loose_end"]
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not ends
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        if tag in VOID:
            continue
        if ends:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == tag:
                    del open_[depth:]
                    break
            continue
        if tag in ENDS and open_[-1][0] in ENDS[tag]:
            open_.pop()
        names = [tag]
        if m["attrs"]:
            for values in NAMED.findall(m["attrs"]):
                names += NAME_PART.findall("".join(values).lower())
        open_.append((tag, tuple(dict.fromkeys(open_[-1][1] + tuple(names)))))
    parts.append(page[at:])
    close_block()
    return blocks


# Class and id names of what surrounds an article.
AROUND = """nav menu navbar navigation breadcrumb header masthead topbar banner logo footer copyright legal
sidebar side widget related recommended trending ad ads advert advertisement sponsor sponsored promo
cookie consent notice alert popup modal newsletter subscribe signup share social follow comment comments
reply respond disqus discussion login search form pagination pager tags author bio skip""".split()
# Class and id names of what holds an article.
WITHIN = """article content main post entry story body text page wrapper container column row
section inner single blog news""".split()
PHRASES = """Home|About us|Contact|Log in|Sign up|Menu|Search|Privacy policy|Terms of use|All rights reserved|Share this
|We use cookies to improve your visit|Accept all|Subscribe to our newsletter|Related articles|Read more|Reply|Leave a comment
|Posted by a reader|Advertisement|Follow us|Next page|Previous|Great post, thanks|I do not agree with this""".replace(
    "\n", "").split("|")

PHRASE_WORDS = sorted({w for p in PHRASES for w in p.lower().split()})


def _prose(draw: random.Random, most: int) -> str:
    words = ["".join(draw.choices("abcdefghiklmnoprstuvwé", k=draw.randint(1, 9)))
             for _ in range(draw.randint(1, most))]
    # Any text may hold the words of common phrases; only their company tells.
    common = draw.choice([0, 0.2, 0.5])
    words = [draw.choice(PHRASE_WORDS) if draw.random() < common else w for w in words]
    if draw.random() < 0.1:
        words = words[:3] * draw.randint(1, most)
    return " ".join(words).capitalize() + draw.choice([".", ".", "", "!"])


def made_up_page(seed: int) -> tuple[str, set[str]]:
    """(HTML, texts of the blocks that are main text) of one random layout."""
    draw, kept = random.Random(seed), set()

    def named(tag: str, names: list[str], inner: str) -> str:
        kind, name = draw.choice(["class", "id"]), draw.choice(names)
        if draw.random() < 0.3:
            name += draw.choice(["-", "_", " "]) + draw.choice(["box", "wrap", "list", "item", "x1", "area"])
        return f'<{tag} {kind}="{name}">{inner}</{tag}>'

    def other() -> str:
        """Something that is no main text."""
        said = lambda: draw.choice(PHRASES) if draw.random() < 0.4 else _prose(draw, draw.choice([3, 12, 40]))
        kind = draw.random()
        if kind < 0.3:
            inner = "<ul>" + "".join(f'<li><a href="/{n}">{said()}</a></li>' for n in range(draw.randint(2, 8))) + "</ul>"
        elif kind < 0.7:
            inner = "".join(f"<p>{said()}</p>" for _ in range(draw.randint(1, 4)))
        else:
            inner = said()
        if draw.random() < 0.45:
            tag = draw.choice(["nav", "header", "footer", "aside", "form"])
            return f"<{tag}>{inner}</{tag}>"
        return named(draw.choice(["div", "div", "section", "ul", "p"]), AROUND, inner)

    def main() -> str:
        text = _prose(draw, draw.choice([4, 25, 80, 300] if draw.random() < 0.2 else [2, 4, 25, 80]))
        kept.add(text)
        tag = draw.choice(["p"] * 8 + ["h2", "h3", "li", "blockquote", "div", "td", "pre"])
        return f"<ul><li>{text}</li></ul>" if tag == "li" else f"<{tag}>{text}</{tag}>"

    title = _prose(draw, 9)
    kept.add(title)
    inner = [f"<h1>{title}</h1>" if draw.random() < 0.8 else f"<header><h1>{title}</h1></header>"]
    # Some articles say the same line many times in a row.
    again = 0.15 if draw.random() < 0.3 else 0
    for _ in range(draw.randint(1, 150 if draw.random() < 0.1 else 14)):
        inner.append(other() if draw.random() < 0.12 else main() * (draw.randint(2, 30) if draw.random() < again else 1))
    tag = draw.choice(["article", "article", "main", ""])
    held = "".join(inner)
    body = f"<{tag}>{held}</{tag}>" if tag else named("div", WITHIN, held)
    for _ in range(draw.randint(0, 2)):
        body = named("div", WITHIN, body + "".join(other() for _ in range(draw.randint(0, 1))))
    before = "".join(other() for _ in range(draw.randint(0, 3)))
    after = "".join(other() for _ in range(draw.randint(0, 4)))
    return f"<html><body>{before}{body}{after}</body></html>", kept
