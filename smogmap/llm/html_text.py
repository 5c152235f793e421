"""Main text of web pages by a minimum cut between content and boilerplate."""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import whole_text

INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Void elements within a line of text; only a line break parts words.
WITHIN_LINE = VOID - {"hr"}
UNSEEN = set("script style noscript template iframe object svg canvas head title button select textarea option".split())
HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
CONTENT = {"article", "main"}
BOILERPLATE = {"nav", "footer", "aside", "dialog", "menu"}
BOILERPLATE_NAMES = re.compile(
    r"(?i)(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|nav\w*|menu|breadcrumbs?|sidebar|"
    r"footer|header|masthead|comments?|replies|disqus|related|share|social|subscribe|newsletter|popup|modal)($|[\s_-])")


@dataclass
class Block:
    text: str
    parent: int
    zone: str
    linked: float
    suspect: int = 0
    doubt: float = 0.0


class Blocks(HTMLParser):
    """Split a page into text blocks at block-level tags; unclosed and stray tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, str, int]] = [("", 0, "", 0)]
        self.suspects: dict[int, int] = {}
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.link_chars = 0
        self.elements = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, parent, zone, suspect = next(e for e in reversed(self.open) if e[0] not in INLINE)
            self.blocks.append(Block(text, parent, zone, min(1.0, self.link_chars / len(text)), suspect))
        self.parts, self.link_chars = [], 0

    def end_head(self) -> None:
        """The end tag of the head may be left out; text or a tag of the body ends it, too."""
        at = next((i for i, e in enumerate(self.open) if e[0] == "head"), 0)
        if at:
            del self.open[at:]

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE | WITHIN_LINE:
            self.end_block()
        if tag == "body" or (self.open[-1][0] == "head" and tag not in HEAD):
            self.end_head()
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        if tag in ("p", "li") and self.open[-1][0] == tag:
            self.open.pop()
        zone, suspect = self.open[-1][2:]
        named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in UNSEEN or any(k == "hidden" for k, _ in attrs):
            zone = "unseen"
        elif zone != "unseen":
            if tag in CONTENT and not BOILERPLATE_NAMES.search(named):
                zone, suspect = "content", 0
            elif tag in BOILERPLATE or (tag == "header" and zone != "content"):
                zone = "boilerplate"
            elif tag == "form" or (tag not in ("html", "body") and BOILERPLATE_NAMES.search(named)):
                self.suspects[self.elements + 1] = suspect
                suspect = self.elements + 1
        self.elements += 1
        self.open.append((tag, self.elements, zone, suspect))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if self.open[-1][2] != "unseen":
            self.parts.append(data)
            if any(e[0] == "a" for e in self.open[-3:]):
                self.link_chars += len(data.strip())


def weigh_suspects(blocks: list[Block], suspects: dict[int, int]) -> None:
    """Set how far forms and telling names around each block speak against it.

    The doubt about such an element fades with the unlinked words inside it,
    unless the page has text of its own outside: a form or a class name around
    the whole page says little, a long comment section below an article much.
    ``suspects`` gives for each such element the one around it, or 0.
    """
    inside: Counter[int] = Counter()
    outside = 0.0
    for block in blocks:
        words = len(block.text.split()) * (1 - block.linked)
        inside[block.suspect] += words
        if not block.suspect and block.zone != "boilerplate":
            outside += words * (10 if block.zone == "content" else 1)
    for element in reversed(suspects):
        inside[suspects[element]] += inside[element]
    doubt = {0: 0.0}
    for element, around in suspects.items():
        doubt[element] = max(doubt[around], min(1.0, max(30, 4 * outside) / max(inside[element], 1)))
    for block in blocks:
        block.doubt = doubt[block.suspect]


def content_score(block: Block) -> float:
    """Evidence that a block is content, in log odds."""
    score = {"content": 4.0, "boilerplate": -6.0}.get(block.zone, 0.0)
    score += block.doubt * (-6.0 - score)
    words = len(block.text.split())
    return score + min(words, 30) / 10 - 0.5 - 3.0 * block.linked


def source_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the content side of the minimum cut; positive scores tie to the source, negative to the sink."""
    n = len(scores)
    source, sink = n, n + 1
    links: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def connect(a: int, b: int, forth: float, back: float) -> None:
        for x, y, capacity in ((a, b, forth), (b, a, back)):
            links[x].append(len(to))
            to.append(y)
            room.append(capacity)

    for i, score in enumerate(scores):
        connect(source, i, score, 0.0) if score > 0 else connect(i, sink, -score, 0.0)
    for a, b, weight in edges:
        connect(a, b, weight, weight)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in links[node]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, node = [], source
            elif tried[node] < len(links[node]):
                e = links[node][tried[node]]
                if room[e] > 1e-9 and level.get(to[e]) == level[node] + 1:
                    path.append(e)
                    node = to[e]
                else:
                    tried[node] += 1
            elif path:
                node = to[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(html: str) -> str:
    """Content blocks in page order, one per line."""
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = page.blocks
    weigh_suspects(blocks, page.suspects)
    kinds = ["boilerplate" if b.doubt > 0.5 else b.zone for b in blocks]
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 0.6 if kinds[i - 1] == kinds[i] else 0.1))
        if block.parent in last:
            edges.append((last[block.parent], i, 0.4))
        last[block.parent] = i
    keep = source_side([content_score(b) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without their markup, plus columns text and n_chars.

    A null or empty page gives an empty text.  Existing columns of these names are replaced.
    """

    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", F.pandas_udf(texts, "string")(whole_text(html_col))).withColumn(
        "n_chars", F.length("text").cast("long")).drop(html_col)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
