"""Main text of web pages by minimum cut.

Every block of text is a node. How much its markup and wording speak for content or
for boilerplate gives it capacities to the two terminals; neighbours on the page and
blocks of one parent element are tied by smaller ones. The cheapest cut then labels
all blocks of a page together, so a short paragraph follows its article and a long
notice follows its frame.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as text of the page.
UNSEEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea", "select", "button"}
#: Elements that may stand in a head; any other ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that never hold an article.
FRAME = {"nav", "footer", "aside", "dialog", "menu"}
#: Words in class, id or role: of page frames, and of parts that stay apart even around an article.
FRAME_WORDS = set(
    "ad ads adbox advert advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar widget related recommended share sharing social newsletter subscribe signup "
    "login search cookie cookies consent notice alert popup modal overlay toolbar pagination pager copyright".split()
)
#: Words in class, id or role of what usually holds the article.
CONTENT_WORDS = set("article content entry main post recipe story".split())
APART_WORDS = set("comment comments reply replies respond disqus complementary contentinfo".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_WORDS = re.compile("[a-z]+")
#: Names of what stands beside an element, such as with-sidebar.
_BESIDE = re.compile(r"\b(?:with|without|has|no)[-_][a-z_-]+")

FRAMED, OPEN, ARTICLE, APART, FORM, NAMED = -1, 0, 1, -2, -3, 2
#: What surroundings add to the cost of a block: long texts and ties can outweigh each.
HINTS = {FRAMED: -3.0, APART: -5.0, OPEN: 0.0, ARTICLE: 2.0, FORM: -1.0, NAMED: 1.2}


class Blocks(HTMLParser):
    """Text blocks of a page: text, parent element, what surrounds them, and their share of links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, surroundings, element's number, and the innermost tag that isn't inline.
        self.stack: list[tuple[str, int, int, str]] = [("", OPEN, 0, "")]
        self.open: Counter[str] = Counter()
        self.made = self.unseen = self.links = self.linked = 0
        self.text: list[str] = []
        self.blocks: list[tuple[str, int, int, float, bool]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            outer = self.stack[-1][3]
            heading = len(outer) == 2 and outer[0] == "h"
            self.blocks.append((text, self.stack[-1][2], self.stack[-1][1], min(1.0, self.linked / len(text)), heading))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.end("head", set())
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.flush()
            if tag == "p" or tag == "li":
                self.end(tag, {"ul", "ol", "div", "article", "section", "main", "body", "td", "blockquote"})
        if tag in VOID:
            return
        around = self.stack[-1][1]
        if tag in UNSEEN:
            self.unseen += 1
        elif tag in FRAME:
            around = APART
        elif tag not in ("html", "body") and around != APART:
            words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in _WORDS.findall(_BESIDE.sub("", v.lower()))}
            if words & APART_WORDS:
                around = APART
            elif tag in ("article", "main"):
                around = ARTICLE
            elif words & FRAME_WORDS or tag == "header" and around != ARTICLE:
                around = FRAMED
            elif words & CONTENT_WORDS and around in (OPEN, FORM):
                around = NAMED
            elif tag == "form":
                around = FORM
        if tag == "a":
            self.links += 1
        number = self.stack[-1][2]
        if tag not in INLINE and tag not in ("p", "li", "tr", "td", "dd", "dt") and not re.fullmatch("h[1-6]", tag):
            self.made += 1
            number = self.made
        self.stack.append((tag, around, number, self.stack[-1][3] if tag in INLINE else tag))
        self.open[tag] += 1

    def end(self, tag: str, within: set[str]) -> None:
        """End the innermost open ``tag`` and what is left open inside it, if it lies in the same parent."""
        if not self.open[tag]:
            return
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at][0] == tag:
                for name, *_ in self.stack[at:]:
                    self.open[name] -= 1
                    self.unseen -= name in UNSEEN
                    self.links -= name == "a"
                del self.stack[at:]
                return
            if self.stack[at][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.end(tag, set())

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def page_hints(blocks: list[tuple[str, int, int, float, bool]]) -> dict[int, float]:
    """What surroundings count for on this page, by how its unlinked words are spread over them.

    An article weakens what stands outside it. Frames hold the article only where little
    text stands elsewhere, as in a page that is all sidebar. A page with few words and no
    mark of an article has a short one.
    """
    words = dict.fromkeys(HINTS, 0.0)
    for text, _, around, linked, _ in blocks:
        words[around] += (text.count(" ") + 1) * (1 - linked)
    hints = dict(HINTS)
    if words[ARTICLE] > words[OPEN] / 2:
        hints[OPEN] -= 3
    elif not words[ARTICLE] + words[NAMED] + words[FORM] and words[FRAMED] / 8 <= words[OPEN] < 40:
        hints[OPEN] += 1
    if words[ARTICLE] + words[NAMED] + words[OPEN] + words[FORM] > words[FRAMED] / 8:
        hints[FRAMED] -= 3
    return hints


def cost(text: str, hint: float, linked: float, heading: bool) -> float:
    """Above 0 the block looks like content, below 0 like boilerplate."""
    words = text.count(" ") + 1
    looks = min(words, 40) / 10 - 0.4 + 0.4 * (text[-1] in ".!?:;\"'”»") + 0.5 * heading - 3 * linked
    return looks + hint


def minimum_cut(costs: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Labels with the least total cost; True is content.

    A node labelled against its cost pays that cost's size, and a tie between
    different labels pays its weight. Nodes whose cost exceeds all their ties are
    settled first, which leaves little for the flow.
    """
    n = len(costs)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, w in ties:
        if a != b:
            near[a][b] = near[a].get(b, 0) + w
            near[b][a] = near[b].get(a, 0) + w
    label: list[bool | None] = [None] * n
    left, queue = list(costs), deque(range(n))
    while queue:
        a = queue.popleft()
        if label[a] is None and abs(left[a]) >= sum(w for b, w in near[a].items() if label[b] is None):
            label[a] = left[a] > 0
            for b, w in near[a].items():
                if label[b] is None:
                    left[b] += w if label[a] else -w
                    queue.append(b)
    open_nodes = [a for a in range(n) if label[a] is None]
    if open_nodes:
        source, sink = n, n + 1
        room: dict[int, dict[int, float]] = {a: {b: w for b, w in near[a].items() if label[b] is None} for a in open_nodes}
        room[source], room[sink] = {}, {}
        for a in open_nodes:
            room[source][a], room[a][source] = max(left[a], 0.0), 0.0
            room[a][sink], room[sink][a] = max(-left[a], 0.0), 0.0
        while True:
            came = {source: source}
            queue = deque([source])
            while queue and sink not in came:
                a = queue.popleft()
                for b, w in room[a].items():
                    if w > 1e-9 and b not in came:
                        came[b] = a
                        queue.append(b)
            if sink not in came:
                break
            path, b = [], sink
            while b != source:
                path.append((came[b], b))
                b = came[b]
            flow = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
        for a in open_nodes:
            label[a] = a in came
    return [bool(x) for x in label]


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    blocks = parser.blocks
    hints = page_hints(blocks)
    costs = [cost(text, hints[around], linked, heading) for text, _, around, linked, heading in blocks]
    ties = [(k, k + 1, 0.6 if a[1] == b[1] else 0.1) for k, (a, b) in enumerate(zip(blocks, blocks[1:]))]
    parents: dict[int, int] = {}
    for k, block in enumerate(blocks):  # a node of its own ties the blocks of one parent
        ties.append((k, parents.setdefault(block[1], len(blocks) + len(parents)), 1.5))
    labels = minimum_cut(costs + [0.0] * len(parents), ties)
    return "\n".join(block[0] for block, kept in zip(blocks, labels) if kept)


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add ``name``, the article of each page. Missing and empty pages have an empty one."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return pages.withColumn(name, extract(html))
