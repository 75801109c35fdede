"""Extract the main text of web pages.

A page is a tree of block elements and text blocks, and every node is either
content or not. How likely a node is content follows from its tag, the words
in its class and id, its length and its share of link text; a child also tends
to be what its parent is. Both kinds of potentials are counted on labelled
pages. Sum-product messages from the leaves to the root and back combine them
into each node's exact marginal, and text blocks that are more likely content
than not make up the text.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCKS = frozenset((
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
).split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
UNSEEN = frozenset("head title script style noscript template textarea select button svg iframe object".split())
#: An opening tag of these ends an open element of the same kind (a paragraph ends at any block).
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
#: Blocks that stand beside the main text, those that divide a page, and those that hold text themselves.
SIDE, PARTS = frozenset("aside footer form header nav".split()), frozenset("article body div html main section".split())
PROSE = frozenset("#text blockquote h1 h2 h3 h4 h5 h6 p pre".split())
GOOD_NAME = re.compile(r"article|content|entry|main|post|story|body", re.I)
BAD_NAME = re.compile(
    r"\bads?\b|advert|banner|breadcrumb|comment|cookie|consent|footer|form|header|login|menu|\bnav|newsletter|notice|popup"
    r"|promo|related|repl(?:y|ies)|share|sidebar|social|sponsor|subscribe|toolbar|widget", re.I)
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("parent", "tag", "name", "text", "link_chars", "features")

    def __init__(self, parent: int, tag: str, name: str = "", text: str = "", link_chars: int = 0):
        self.parent, self.tag, self.name, self.text, self.link_chars = parent, tag, name, text, link_chars
        name_kind = "bad" if BAD_NAME.search(name) else "good" if GOOD_NAME.search(name) else ""
        size = min(len(text) // 40, 3) if text else -1
        self.features = ((("tag", tag), ("name", name_kind)) if tag != "#text" else
                         (("size", size), ("links", 2 * link_chars > len(text))))


def bonds_of(nodes: list[Node]) -> list[str]:
    """What ties each node to its parent; every kind has potentials of its own."""
    beside, bonds = [], []
    for i, node in enumerate(nodes):
        parent = nodes[node.parent]
        bonds.append("side" if i and beside[node.parent] else "prose" if node.tag in PROSE and parent.tag in PARTS else "part")
        beside.append(bonds[i] == "side" or node.tag in SIDE or ("name", "bad") in node.features)
    return bonds


class PageTree(HTMLParser):
    """Nodes of a page in page order; a parent always comes before its children."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node(-1, "html")]
        self.open: list[tuple[str, int]] = [("html", 0)]  # tag and node; inline elements have their block's node
        self.words: list[str] = []
        self.link_chars = self.unseen = self.links = 0
        cut = html.rfind("<")  # a page may break off inside a tag
        self.feed(html[:cut] if cut >= 0 and ">" not in html[cut:] and re.match(r"<[a-zA-Z/!?]", html[cut:]) else html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.words)).strip()
        if text:
            self.nodes.append(Node(self.open[-1][1], "#text", "", text, self.link_chars))
        self.words, self.link_chars = [], 0

    def pop_to(self, depth: int) -> None:
        if any(tag in BLOCKS for tag, _ in self.open[depth:]):
            self.end_block()
        self.unseen -= sum(tag in UNSEEN for tag, _ in self.open[depth:])
        self.links -= sum(tag == "a" for tag, _ in self.open[depth:])
        del self.open[depth:]

    def close_open(self, tags: tuple[str, ...], within: tuple[str, ...]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return self.pop_to(depth)
            if self.open[depth][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.words.append(" ")
        if tag in ("html", "hr") or tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        node = self.open[-1][1]
        if tag == "body":
            self.close_open(("head",), ())
        if tag in BLOCKS:
            self.close_open(("p",), ("td", "th", "button", "object"))
            if tag in SIBLINGS:
                self.close_open(("dt", "dd") if tag in ("dt", "dd") else ("td", "th") if tag in ("td", "th") else (tag,), SIBLINGS[tag])
            self.end_block()
            name = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            self.nodes.append(Node(self.open[-1][1], tag, name))
            node = len(self.nodes) - 1
        self.open.append((tag, node))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                return self.pop_to(depth)
        return None

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.words.append(data)
            if self.links:
                self.link_chars += len(data)


def labelled_pages() -> Iterator[list[tuple[str, bool]]]:
    """Made-up pages as pieces of markup, each with whether its elements and text are content.

    Adverts, asides and comments stand beside the article or inside it, and
    some pages have their text directly in the body.
    """
    long, short = "Some sentences of plain prose, one after the other, tell what the page is about. " * 3, "A short line."
    link = '<a href="/x">Another page</a>'
    bodies = ("article", "main", 'div class="post-content"', 'section id="story"', "div")
    menus = (f"<nav><ul><li>{link}</li><li>{link}</li><li>{link}</li></ul></nav>", f'<div class="menu"><p>{link}</p><p>{link}</p></div>')
    extras = (f'<div class="ad">{long}</div>', f"<aside><p>{short}</p><p>{link}</p></aside>", f'<div id="cookie-notice"><p>{long}</p></div>',
              f"<form><p>{short}</p></form>", f'<section class="comments"><p>{long}</p><p>{short}</p></section>', f'<div class="sidebar"><ul><li>{link}</li></ul></div>',
              f"<aside><p>{long}</p></aside>")
    foot = f"<footer>{short} {link}</footer>", f'<div class="footer"><p>{long}</p></div>'
    start = f"<h1>{short}</h1><p>{long}</p><p>{short}</p><ul><li>{short}</li></ul>"
    rest = f"<p>{long} {link}</p><blockquote>{long}</blockquote><p>{short}</p>"
    for body, menu, extra, end in itertools.product(bodies, menus, extras, foot):
        head = [("<body>", False), (f"<header><p>{short}</p></header>{menu}", False)]
        yield [*head, (extra, False), (f"<{body}>{start}{rest}</{body.split()[0]}>", True), (end, False)]
        yield [*head, (f"<{body}>{start}", True), (extra, False), (f"{rest}</{body.split()[0]}>", True), (end, False)]
        yield [("<body><div>", False), head[1], (f"<{body}>{start}{rest}</{body.split()[0]}>", True), (f"{extra}</div>{end}", False)]
    for menu, extra, end in itertools.product(menus, extras, foot):
        yield [("<body>", False), (menu, False), (f"{long}<br>{long}", True), (extra, False), (long, True), (end, False)]
        yield [("<body>", False), (menu, False), (start, True), (extra, False), (rest, True), (end, False)]


class ContentModel:
    """Potentials of nodes and of parent-child pairs, as log probabilities."""

    def __init__(self) -> None:
        own, pairs, totals = Counter(), Counter(), Counter()
        for pieces in labelled_pages():
            page, state = "", [False]
            for piece, content in pieces:
                page += piece
                nodes = PageTree(page).nodes
                state += [content] * (len(nodes) - len(state))
            for i, (node, bond) in enumerate(zip(nodes, bonds_of(nodes))):
                for feature in node.features:
                    own[feature, state[i]] += 1
                    totals[feature[0], state[i]] += 1
                if i:
                    pairs[bond, state[node.parent], state[i]] += 1
        self.own = {f: tuple(math.log((own[f, s] + 0.5) / (totals[f[0], s] + 5)) for s in (False, True)) for f, _ in own}
        self.pairs = {bond: [[(pairs[bond, p, c] + 0.5) / (pairs[bond, p, False] + pairs[bond, p, True] + 1)
                              for c in (False, True)] for p in (False, True)] for bond in ("side", "prose", "part")}

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability that each node is content."""
        up = [[1.0, 1.0] for _ in nodes]
        for node, belief in zip(nodes, up):
            logs = [self.own.get(f, (0.0, 0.0)) for f in node.features]
            odds = max(-40.0, min(40.0, sum(b - a for a, b in logs)))
            belief[1] = 1 / (1 + math.exp(-odds))
            belief[0] = 1 - belief[1] + 1e-18
        bonds = [self.pairs[bond] for bond in bonds_of(nodes)]
        sent = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            (bb, bc), (cb, cc) = bonds[i]
            b, c = up[i]
            sent[i] = bb * b + bc * c, cb * b + cc * c
            parent = up[nodes[i].parent]
            b, c = parent[0] * sent[i][0], parent[1] * sent[i][1]
            parent[0], parent[1] = b / (b + c), c / (b + c)
        down = [(1.0, 0.0)] * len(nodes)  # the root holds the whole page, so it is not content by itself
        result = [0.0] * len(nodes)
        for i, node in enumerate(nodes):
            if i:
                (bb, bc), (cb, cc) = bonds[i]
                # What the parent knows without this child.
                b, c = (1 - result[node.parent]) / sent[i][0], result[node.parent] / sent[i][1]
                down[i] = b * bb + c * cb, b * bc + c * cc
            b, c = up[i][0] * down[i][0], up[i][1] * down[i][1]
            result[i] = c / (b + c)
        return result


def main_text_of(html: str, model: ContentModel) -> str:
    nodes = PageTree(html).nodes
    return "\n\n".join(n.text for n, p in zip(nodes, model.marginals(nodes)) if n.text and p > 0.5)


def main_text(html: Column) -> Column:
    """The main text of a page: its content blocks in page order, joined by empty lines.

    Character references are decoded and white space inside a block becomes one
    space. A page without content, an empty one and a null one give empty text;
    broken markup and pages that stop in the middle are read as far as they go.
    """
    model = ContentModel()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda page: main_text_of(page, model))

    return extract(F.coalesce(html, F.lit("")))
