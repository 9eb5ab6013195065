"""The main text of web pages, by boosted trees over the nodes of the page.

Every element gets a score for holding main text, from its tag, the words of its
class, id and role, its depth and siblings, and how much text, links and markup
lie in its subtree.  The best consistent choice is then taken: an element inside a
dropped one is dropped too, so no part contradicts what it lies in.
"""

from __future__ import annotations

import math
import random
import re
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.boosting import BoostedTrees

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
MATH = set("math maction menclose merror mfrac mglyph mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
INLINE = MATH | set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
SILENT = set("head script style template noscript title iframe object svg annotation annotation-xml select textarea button option datalist".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = set("ul ol dl table article section div main body aside nav header footer form blockquote".split())
TAGS = ["p", "h1", "h2", "li", "a", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "table"]
AWAY = set("ad ads advert advertisement banner sponsor sponsored promo sidebar side menu nav navigation navbar breadcrumb breadcrumbs footer header masthead comment comments reply disqus respond cookie cookies consent notice alert popup modal overlay share sharing social related recommended more newsletter subscribe signup login search widget toolbar pagination pager copyright legal toc tags meta byline".split())
TOWARD = set("article content main post entry story body text prose page single markdown".split())
MARK = "data-main"


class Page(HTMLParser):
    """Elements of a page in order, parents first, and its text by block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.attrs, self.silent = ["html"], [-1], [{}], [False]
        self.stack, self.open = [0], {"html": 1}
        self.pieces: list[tuple[int, int, str]] = []  # block, element, text
        self.block = 0
        self.feed(html)
        self.close()

    def _pop(self) -> str:
        tag = self.tags[self.stack.pop()]
        self.open[tag] -= 1
        return tag

    def _close_any(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies in between."""
        if any(self.open.get(t) for t in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                tag = self.tags[self.stack[depth]]
                if tag in tags:
                    while len(self.stack) > depth:
                        self._pop()
                    return
                if tag in within:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag == "body":
            while len(self.stack) > 1:
                self._pop()
        if tag not in INLINE:
            self.block += 1
            self._close_any({"p"}, HOLDS)
            if tag in CLOSES:
                self._close_any(CLOSES[tag], HOLDS - {"section", "div"})
        if tag == "br":
            self.pieces.append((self.block, self.stack[-1], " "))
        if tag in VOID:
            return
        self.parents.append(self.stack[-1])
        self.silent.append(self.silent[self.stack[-1]] or tag in SILENT)
        self.stack.append(len(self.tags))
        self.open[tag] = self.open.get(tag, 0) + 1
        self.tags.append(tag)
        self.attrs.append(dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in ("html", "body") and self.open.get(tag):
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.silent[self.stack[-1]]:
            self.pieces.append((self.block, self.stack[-1], data))

    def features(self) -> list[list[float]]:
        """A row per element: own traits, then subtree, sibling and ancestor statistics."""
        n = len(self.tags)
        chars, linked, stops, size = [0] * n, [0] * n, [0] * n, [1] * n
        children, same, depth = [0] * n, [0] * n, [0] * n
        away, toward, above, order = [0] * n, [0] * n, [0] * n, [0] * n
        inside: list[bool] = [False] * n
        kinds: dict[tuple[int, str], int] = {}
        for i in range(1, n):
            p = self.parents[i]
            words = " ".join(filter(None, (self.attrs[i].get(k) for k in ("class", "id", "role"))))
            if words:
                found = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", words).lower())
                away[i], toward[i] = sum(w in AWAY for w in found), sum(w in TOWARD for w in found)
            depth[i], order[i] = depth[p] + 1, children[p]
            above[i] = above[p] + away[p] + (self.tags[p] in ("nav", "header", "footer", "aside", "form"))
            inside[i] = inside[p] or self.tags[p] in ("article", "main") or toward[p] > 0
            children[p] += 1
            kinds[p, self.tags[i]] = kinds.get((p, self.tags[i]), 0) + 1
        total = 0
        for _, i, text in self.pieces:
            chars[i] += len(text)
            total += len(text)
            stops[i] += text.count(".") + text.count(",")
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            if self.tags[i] == "a":
                linked[i] = chars[i]
            chars[p] += chars[i]
            linked[p] += linked[i]
            stops[p] += stops[i]
            size[p] += size[i]
            same[i] = kinds[p, self.tags[i]]
        rows = []
        for i in range(n):
            p, tag = max(self.parents[i], 0), self.tags[i]
            own = TAGS.index(tag) if tag in TAGS else len(TAGS)
            rows.append([
                *(float(own == k) for k in range(len(TAGS))), away[i], toward[i], above[i], inside[i], depth[i], order[i],
                children[p], same[i], math.log1p(chars[i]), linked[i] / (chars[i] + 1), stops[i] / (chars[i] + 1),
                chars[i] / size[i], chars[i] / (total + 1), chars[i] / (chars[p] + 1), linked[p] / (chars[p] + 1),
            ])
        return rows

    def choose(self, scores: list[float]) -> list[bool]:
        """Which elements to keep: the choice of the highest total in which no kept one lies in a dropped one."""
        n = len(scores)
        keep, drop = list(scores), [-s for s in scores]
        for i in range(n - 1, 0, -1):
            keep[self.parents[i]] += max(keep[i], drop[i])
            drop[self.parents[i]] += drop[i]
        out = [True] * n
        for i in range(1, n):
            out[i] = out[self.parents[i]] and keep[i] > drop[i]
        return out

    def text(self, kept: list[bool]) -> str:
        """Text of the kept elements, a line per block."""
        blocks: dict[int, list[str]] = {}
        for block, i, text in self.pieces:
            if kept[i]:
                blocks.setdefault(block, []).append(text)
        return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def training_page(rng: random.Random) -> str:
    """A made-up page in a random layout; elements with main text carry the attribute ``data-main``."""

    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice("abcdeghilmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
        return re.sub(r"(\w+ \w+ \w+ \w+)", lambda m: m[1] + rng.choice(["", "", ",", "."]), text).capitalize() + "."

    def named(*names: str) -> str:
        return rng.choice(['class="%s"', 'id="%s"', 'class="box %s"', 'class="%s-wrap"', 'class="site-%s"']) % rng.choice(names)

    def links(low: int = 2, high: int = 9) -> str:
        items = [f'<a href="/{i}">{words(1, 2)}</a>' for i in range(rng.randint(low, high))]
        return f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>" if rng.random() < 0.7 else " | ".join(items)

    def away(inside: bool = False) -> str:
        long = rng.random() < 0.3
        body = f"<p>{words(8, 60)}</p>" if long else words(3, 15)
        choices = [
            f"<div {named('ad', 'ads', 'advert', 'banner', 'sponsored', 'promo')}>{body}</div>",
            f"<div {named('share', 'social', 'related', 'newsletter', 'subscribe')}>{links() if rng.random() < 0.6 else body}</div>",
            f"<aside>{rng.choice([links(), body])}</aside>",
            f"<form action='/s'><label>{words(1, 4)}</label><input name='q'><p>{words(2, 9)}</p></form>",
        ]
        if not inside:
            choices += [
                f"<div {named('sidebar', 'menu', 'navigation', 'breadcrumb')}>{links()}<p>{words(3, 30)}</p></div>",
                f"<div {named('cookie', 'notice', 'consent', 'popup', 'alert')}>{body}</div>",
                f"<nav>{links()}</nav>",
            ]
        return rng.choice(choices)

    def main() -> str:
        parts = [f"<{h} data-main>{words(3, 12)}</{h}>" for h in ["h1"] if rng.random() < 0.8]
        for _ in range(rng.randint(1, 12)):
            kind = rng.random()
            if kind < 0.75:
                link = f' <a data-main href="/x">{words(1, 3)}</a> {words(2, 9)}' if rng.random() < 0.2 else ""
                parts.append(f"<p data-main>{words(*rng.choice([(1, 5), (10, 40), (30, 120)]))}{link}</p>")
            elif kind < 0.8:
                parts.append(f"<h2 data-main>{words(1, 7)}</h2>")
            elif kind < 0.86:
                parts.append("<ul data-main>" + "".join(f"<li data-main>{words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.9:
                parts.append(f"<blockquote data-main><p data-main>{words(8, 40)}</p></blockquote>")
            elif kind < 0.93:
                parts.append(f"<table data-main><tr data-main><td data-main>{words(1, 6)}</td><td data-main>{words(1, 6)}</td></tr></table>")
            elif kind < 0.96:
                parts.append(f"<p data-main><b data-main>{words(2, 12)}<br>")
            else:
                parts.append(away(True))
        tag = rng.choice(["<article %s>", "<article %s>", "<main %s>", "<div %s>", "<section %s>"]) % "data-main"
        if tag[1] in "ds":
            tag = tag[:-1] + " " + named("content", "article", "post", "entry", "story") + ">"
        return tag + "".join(parts) + f"</{re.match('<([a-z]+)', tag)[1]}>"

    head = [rng.choice([f"<header>{links()}<p>{words(1, 9)}</p></header>", f"<nav>{links()}</nav>", f"<div {named('header', 'masthead', 'navbar')}>{links()}{words(1, 6)}</div>", ""])]
    notes = "".join(f"<div class='{rng.choice(['comment', 'reply', 'item'])}'><b>{words(1, 2)}</b><p>{words(3, 60)}</p></div>" for _ in range(rng.randint(1, 5)))
    after = [rng.choice([f"<section {named('comments', 'respond', 'disqus')}><h2>{words(1, 3)}</h2>{notes}</section>", "", ""])]
    foot = [rng.choice([f"<footer>{words(2, 20)}{rng.choice([links(), ''])}</footer>", f"<div {named('footer', 'copyright', 'legal')}>{words(2, 20)}</div>"])]
    body = head + [away() for _ in range(rng.randint(0, 2))] + [main()] + after + [away() for _ in range(rng.randint(0, 2))] + foot
    inner = "".join(body)
    for _ in range(rng.choice([0, 0, 1, 2])):
        inner = f"<div {rng.choice(['', named('page', 'wrapper', 'container')])}>{inner}</div>"
    return f"<html><head><title>{words(2, 9)}</title></head><body>{inner}</body></html>"


def marked(page: Page) -> list[bool]:
    """Elements of a training page that hold marked text, themselves or below."""
    out = [MARK in a for a in page.attrs]
    for i in range(len(out) - 1, 0, -1):
        out[page.parents[i]] |= out[i]
    return out


@cache
def node_model(pages: int = 600, seed: int = 11) -> BoostedTrees:
    """Trees trained on made-up pages, once per process."""
    rng = random.Random(seed)
    found = [Page(training_page(rng)) for _ in range(pages)]
    x = np.array([row for page in found for row in page.features()], dtype=float)
    return BoostedTrees(x, np.array([m for page in found for m in marked(page)], dtype=float))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page; empty if it has none."""
    out: list[str] = []
    for first in range(0, len(pages), 200):
        found = [Page(html) for html in pages[first : first + 200]]
        rows = [page.features() for page in found]
        scores, at = model.scores(np.array([r for own in rows for r in own], dtype=float)), 0
        for page, own in zip(found, rows):
            out.append(page.text(page.choose(scores[at : at + len(own)].tolist())))
            at += len(own)
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """All rows and columns of ``pages`` with ``text``, the main text of ``html``.

    Character references are decoded, white space in a block becomes one space and
    blocks are joined by a line break.  A null or empty page has an empty text.  A
    column of ``pages`` named ``text`` is replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(node_model())

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return pd.Series(main_texts([h or "" for h in html], model.value), dtype=object)

    return pages.withColumn("text", text(F.col("html").cast("string")))
