"""The main text of web pages by composite text density.

A page becomes a tree of elements. Every element has a density: its characters
per tag, lowered by the share of characters and tags that belong to links. The
container whose children's densities have the greatest sum holds the article.
The least density on the path from it up to the body is the threshold for the
rest: beside that path, elements that reach it belong to the article as well.

Elements that seldom hold article text (menus, forms, scripts, adverts, reader
comments and the like, known by tag, role, class or id) are left out first,
unless they hold the page's article or most of its text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

# A quote delimits a value only right after the equals sign.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+\"[^\"]*\"|=\s*+'[^']*'|=)*+)(?:>|\Z)", re.S)
LABELS = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
# Drawings and formulas stand within a line, and so do their parts.
DRAWN = frozenset(["svg", "math"])
PARTS = frozenset(
    "g defs use symbol path rect circle ellipse line polyline polygon text tspan textpath image marker mask pattern clippath filter"
    " lineargradient radialgradient stop desc metadata switch view animate animatetransform set semantics annotation annotation-xml"
    " mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced msub msup msubsup munder mover"
    " munderover mmultiscripts mprescripts none mtable mtr mtd maction".split()
)
# These part words without ending the line.
SPACES = frozenset("br text mtr mtd".split())
INLINE = DRAWN | PARTS | frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br".split())
CONTAINERS = frozenset("article body center div html main section table tbody td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Never text of the page: controls, and what a browser doesn't show.
HIDDEN = frozenset("button select annotation annotation-xml desc metadata".split()) | RAW
LEFT_OUT = frozenset("nav footer aside form dialog menu head".split())
# An element with one of these as its id, its role or one of its classes is no part of the article.
LEFT_OUT_LABELS = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|shar(?:e|ing)|social"
    r"|menu|nav|navbar|navigation|breadcrumbs?|sidebar|related|recommend\w*|footer|widget|toolbar|pagination|pager|login|signup"
    r"|search|complementary|contentinfo|ads?[-_](?:slot|unit|container|banner)|cookies?[-_](?:banner|notice|consent)"
    r"|(?:site|page|main|top)[-_](?:nav|navigation|menu|footer)|(?:share|social)[-_](?:buttons|links|icons)"
    r"|related[-_](?:posts|articles|stories)|widget[-_]area",
    re.I,
)
COMMENT_LABELS = re.compile(r"comments?|disqus|disqus_thread|comments?[-_](?:list|area|section)", re.I)
# The head of a page; within an article it holds the headline.
HEADER_LABELS = re.compile(r"header|masthead", re.I)
KEPT, OUT, COMMENTS = range(3)
# Opening one of these closes an open element of the same kind; any block closes an open paragraph.
CLOSES_SAME = frozenset("li dt dd tr td th option p".split())


class Page:
    """A page as parallel lists, one entry per element: its parent, tag, and what its subtree holds."""

    def __init__(self, source: str):
        self.parent, self.tag, self.mark = [-1], ["html"], [KEPT]
        self.texts: list[tuple[int, str]] = []  # (element, text); a block boundary has no text
        self._read(source)
        self._leave_out()
        self._measure()

    def _read(self, source: str) -> None:
        open_, at, end = [0], 0, len(source)
        opened: Counter[str] = Counter()
        while at < end:
            found = TAG.search(source, at)
            text = source[at : found.start()] if found else source[at:]
            if text:
                self.texts.append((open_[-1], html.unescape(text)))
            if not found:
                return
            at = found.end()
            closing, name = found.group(1), (found.group(2) or "").lower()
            if not name:
                continue
            block = name not in INLINE
            if name in SPACES:
                self.texts.append((open_[-1], " "))
            if closing:
                if opened[name]:
                    while True:
                        last = self.tag[open_.pop()]
                        opened[last] -= 1
                        if last == name:
                            break
            else:
                if block and name not in VOID:
                    opened.subtract(self._close(open_, name))
                self.mark.append(self._mark(open_, name, found.group(3)))
                self.parent.append(open_[-1])
                self.tag.append(name)
                shut_itself = found.group(3).endswith("/")
                if name in RAW and not (shut_itself and any(self.tag[i] in DRAWN for i in open_)):
                    shut = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                    at = shut.end() if shut else end
                elif name not in VOID and not shut_itself:
                    open_.append(len(self.tag) - 1)
                    opened[name] += 1
            if block:
                self.texts.append((open_[-1], ""))

    def _close(self, open_: list[int], name: str) -> list[str]:
        """Close what the start of a block ends, an open paragraph or an open item of the same list or row; returns the tags."""
        for depth in range(len(open_) - 1, 0, -1):
            tag = self.tag[open_[depth]]
            if tag == "p" or (tag == name and name in CLOSES_SAME):
                closed = [self.tag[i] for i in open_[depth:]]
                del open_[depth:]
                return closed
            if tag not in INLINE:
                break
        return []

    def _mark(self, open_: list[int], name: str, attributes: str) -> int:
        """What the tag and the labels of an element say by themselves: KEPT, OUT or COMMENTS."""
        if name in HEADINGS or name in ("html", "body", "article", "main"):
            return KEPT
        labels = [w for found in LABELS.findall(attributes) for w in "".join(found).split()] if "=" in attributes else []
        if any(COMMENT_LABELS.fullmatch(w) for w in labels):
            return COMMENTS
        if name in LEFT_OUT or any(LEFT_OUT_LABELS.fullmatch(w) for w in labels):
            return OUT
        if name == "header" or any(HEADER_LABELS.fullmatch(w) for w in labels):
            return KEPT if any(self.tag[i] in ("article", "main") for i in open_) else OUT
        return KEPT

    def _leave_out(self) -> None:
        """Set ``out``: the elements that are left out, with all they hold.

        What holds the article or main element with the most text stays. On a
        page that has none outside the marked elements, so does what holds most
        of the text: a short article may have longer adverts and comments
        around it. Links don't count as text here.
        """
        n = len(self.tag)
        held, no_text, comments, marked = [0] * n, [False] * n, [False] * n, [False] * n
        for i in range(1, n):
            up = self.parent[i]
            no_text[i] = no_text[up] or self.tag[i] == "a" or self.tag[i] in HIDDEN
            comments[i] = comments[up] or self.mark[i] == COMMENTS
            marked[i] = marked[up] or self.mark[i] != KEPT
        for i, text in self.texts:
            if not no_text[i]:
                held[i] += len("".join(text.split()))
        for i in range(n - 1, 0, -1):
            held[self.parent[i]] += held[i]
        named = [i for i in range(n) if self.tag[i] in ("article", "main") and held[i] and not comments[i]]
        at = max(named, key=held.__getitem__, default=0)
        around = set()
        while at > 0:
            around.add(at)
            at = self.parent[at]
        clear = any(not marked[i] for i in named)
        self.out = [False] * n
        for i in range(1, n):
            most = 2 * held[i] > held[0] and not clear
            left_out = self.tag[i] in HIDDEN or (self.mark[i] != KEPT and i not in around and not most)
            self.out[i] = self.out[self.parent[i]] or left_out

    def _measure(self) -> None:
        n = len(self.tag)
        chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
        in_link = [False] * n
        for i in range(1, n):
            in_link[i] = in_link[self.parent[i]] or self.tag[i] == "a"
        for i, text in self.texts:
            if not self.out[i]:
                size = len("".join(text.split()))
                chars[i] += size
                link_chars[i] += size * in_link[i]
        for i in range(n - 1, 0, -1):
            if not self.out[i]:
                up = self.parent[i]
                chars[up] += chars[i]
                link_chars[up] += link_chars[i]
                tags[up] += 1 if self.tag[i] in DRAWN else tags[i] + 1
                link_tags[up] += link_tags[i] + (self.tag[i] == "a")
        all_chars, all_links = max(1, chars[0]), link_chars[0]
        self.density, self.sums = [0.0] * n, [0.0] * n
        for i in range(n):
            if chars[i] and not self.out[i]:
                c, lc, t, lt = chars[i], max(1, link_chars[i]), max(1, tags[i]), max(1, link_tags[i])
                base = math.log(c / max(1, c - link_chars[i]) * link_chars[i] + all_links / all_chars * c + math.e)
                self.density[i] = c / t * math.log(max(1.0, c / lc * t / lt) + 1e-9, max(base, 1.0001))
        for i in range(1, n):
            self.sums[self.parent[i]] += self.density[i]

    def article(self) -> set[int]:
        """The top elements of the article."""
        holders = [i for i, tag in enumerate(self.tag) if tag in CONTAINERS and not self.out[i]]
        best = max(holders, key=lambda i: (self.sums[i], i), default=0)
        path = [best]
        while path[-1] > 0:
            path.append(self.parent[path[-1]])
        threshold = min(self.density[i] for i in path)
        on_path, chosen = set(path), {best}
        for i in range(1, len(self.tag)):
            heading = self.tag[i] in ("h1", "h2", "h3")
            if self.parent[i] in on_path and i not in on_path and self.parent[i] != best and not self.out[i]:
                if self.density[i] >= threshold > 0 or heading:
                    chosen.add(i)
        return chosen

    def text(self) -> str:
        """The article's blocks, each with single spaces, joined by line breaks."""
        inside, chosen = [False] * len(self.tag), self.article()
        for i in range(len(self.tag)):
            inside[i] = not self.out[i] and (i in chosen or (i > 0 and inside[self.parent[i]]))
        blocks, parts = [], []
        for i, text in [*self.texts, (0, "")]:
            if not text:
                blocks.append(" ".join("".join(parts).split()))
                parts = []
            elif inside[i]:
                parts.append(text)
        return "\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with their main text: page_id, url, text, n_chars.

    A null or empty page, or one without article text, has an empty text.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [Page(source).text() if source else "" for source in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {kind}, url string, text string, n_chars long")
