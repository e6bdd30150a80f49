"""Main text of web pages by a graphical model over the page's tree.

Every block element is a node that either belongs to the article or doesn't.
A node's own look (tag, words in its class and id, length, share of link text)
speaks for one or the other; a parent's state makes its children's likelier to
be the same, how much depends on the child's kind. Messages passed from the
leaves up and from the root down (sum-product) give each node's exact
probability given the whole page. All potentials are relative frequencies in
labelled pages (``labelled_pages``).
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.labelled_pages import LABELLED_PAGES
from postpulse.llm.words import slices

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.DOTALL)
_HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_LABEL = re.compile(r'data-label="(\w+)"')
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
#: Elements whose contents are never text of the page. The first hold plain characters up to their end tag.
_RAW = {"script", "style", "textarea", "title"}
_SKIPPED = {"noscript", "template", "svg", "iframe", "select", "object", "math"}
_RAW_END = {tag: re.compile(f"</{tag}[^>]*>", re.IGNORECASE) for tag in _RAW}
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "col", "area", "base", "embed", "track"}
#: Elements that start a text block of their own.
_BLOCKS = set(
    "html body main article section div nav header footer aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "blockquote pre table caption thead tbody tfoot tr td th figure figcaption address details summary dialog menu hgroup "
    "search button label legend center".split()
)
#: A start tag of the key ends an open element of the values that is nearer than any other block around it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in classes and ids, by what they tell.
_HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs",
    "frame": "header footer masthead banner topbar copyright legal",
    "side": "sidebar side aside widget related recommended more popular trending tags tagcloud",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe signup login gdpr",
    "comment": "comment comments reply replies respond discussion disqus",
    "share": "share sharing social",
    "main": "article content main post entry story body text blog",
}
_HINT_OF = {word: kind for kind, words in _HINTS.items() for word in words.split()}
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Node:
    tag: str
    parent: int
    hint: str = ""
    label: bool | None = None
    texts: list[tuple[int, str]] = field(default_factory=list)
    size: int = 0
    linked: int = 0

    def looks(self) -> tuple[str, str, str]:
        length = "none" if not self.size else "short" if self.size < 40 else "middle" if self.size < 200 else "long"
        links = "none" if not self.linked else "few" if 2 * self.linked < self.size else "most"
        return f"tag {self.tag}", f"hint {self.hint}", f"text {length} links {links}"


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """(start, end, closing, name, attributes) of tags and comments, which have no name. A raw element is one comment."""
    at: int | None = 0
    while at is not None:
        start, at = at, None
        for m in _TOKEN.finditer(page, start):
            tag = (m[2] or "").lower()
            if tag in _RAW and not m[1]:
                end = _RAW_END[tag].search(page, m.end())
                at = end.end() if end else len(page)
                yield m.start(), at, False, "", ""
                break
            yield m.start(), m.end(), bool(m[1]), tag, m[3] or ""


def _skips(tags: list[tuple[int, int, bool, str, str]]) -> dict[int, int]:
    """Where each skipped element ends, by the numbers of its tags. One that the block around it cuts off is missing."""
    ends: dict[int, int] = {}
    path: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    for i, (_, _, closing, tag, rest) in enumerate(tags):
        if tag not in _SKIPPED and tag not in _BLOCKS:
            continue
        if not closing:
            if tag in _BLOCKS and path and path[-1][0] == "p":
                opened[path.pop()[0]] -= 1
            if tag in _BLOCKS or not rest.endswith("/"):
                path.append((tag, i))
                opened[tag] += 1
        elif opened[tag]:
            name = ""
            while name != tag:
                name, start = path.pop()
                opened[name] -= 1
            if tag in _SKIPPED:
                ends[start] = i
    return ends


def tree(page: str) -> list[Node]:
    """The page's block elements, parents first, each with its own text in pieces between child blocks.

    The head needs no end tag: all it may hold is skipped by itself. A skipped
    element without one ends where a block starts or ends.
    """
    nodes = [Node("page", -1)]
    path, at, links, order = [0], 0, 0, 0
    tags = list(_tags(page))
    ends = _skips(tags)
    skipped_to, cut_off = -1, False

    def add(raw: str) -> None:
        nonlocal order
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            node = nodes[path[-1]]
            node.texts.append((order, text))
            size = len(text) - text.count(" ") if not text.isspace() else 0
            node.size += size
            node.linked += size if links else 0

    for i, (start, end, closing, tag, rest) in enumerate(tags):
        if i <= skipped_to:
            at = end
            continue
        if not cut_off:
            add(page[at:start])
        at = end
        if tag in _SKIPPED:
            if not closing and not rest.endswith("/"):
                skipped_to = ends.get(i, i)
                cut_off = cut_off or i not in ends
            continue
        if cut_off and tag not in _BLOCKS:
            continue
        cut_off = False
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            add(" ")
        elif tag in _BLOCKS:
            order += 1
            if closing:
                if any(nodes[i].tag == tag for i in path):
                    while nodes[path.pop()].tag != tag:
                        pass
            else:
                if nodes[path[-1]].tag == "p":
                    path.pop()
                if nodes[path[-1]].tag in _ENDS.get(tag, ()):
                    path.pop()
                words = _WORDS.findall(" ".join(a or b or c for a, b, c in _HINT.findall(rest)).lower()) if rest else ()
                kinds = [_HINT_OF[w] for w in words if w in _HINT_OF]
                hint = "hidden" if rest and _HIDDEN.search(rest) else next((k for k in kinds if k != "main"), kinds[0] if kinds else "")
                label = _LABEL.search(rest) if rest else None
                nodes.append(Node(tag, path[-1], hint, label[1] == "main" if label else None))
                path.append(len(nodes) - 1)
                links = 0
    if not cut_off:
        add(page[at:])
    return nodes


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: each look's odds for the article, and per kind of child (state of parent, of child)."""

    odds: dict[str, float]
    pairs: dict[str, tuple[tuple[float, float], tuple[float, float]]]

    @staticmethod
    def trained(pages: Iterable[str]) -> TreeModel:
        """Count looks and parent-child states in pages whose elements carry ``data-label``; children inherit it."""
        looks: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        pairs: Counter[tuple[str, bool, bool]] = Counter()
        totals = [0, 0]
        for page in pages:
            nodes = tree(page)
            for node in nodes:
                above = nodes[node.parent].label if node.parent >= 0 else False
                node.label = above if node.label is None else node.label
                totals[node.label] += 1
                looks[node.label].update(node.looks())
                pairs[_kind(node), bool(above), node.label] += 1
        odds = {k: log((looks[1][k] + 0.5) / (totals[1] + 1)) - log((looks[0][k] + 0.5) / (totals[0] + 1)) for k in {**looks[0], **looks[1]}}
        kinds = {k for k, _, _ in pairs} | {"plain"}
        chances = {
            k: tuple(tuple((pairs[k, a, b] + 0.2) / (pairs[k, a, False] + pairs[k, a, True] + 0.4) for b in (False, True)) for a in (False, True))
            for k in kinds
        }
        return TreeModel(odds, chances)

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability to belong to the article, by one pass up and one down."""
        own, up = [], []
        for node in nodes:
            score = sum(self.odds.get(k, 0.0) for k in node.looks())
            own.append([1.0, exp(max(-30.0, min(30.0, score)))])
        belief = [list(x) for x in own]
        up = [(1.0, 1.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            node, (off, on) = nodes[i], belief[i]
            p = self.pairs.get(_kind(node), self.pairs["plain"])
            a, b = p[0][0] * off + p[0][1] * on, p[1][0] * off + p[1][1] * on
            up[i] = (a / (a + b), b / (a + b))
            above = belief[node.parent]
            above[0] *= up[i][0]
            above[1] *= up[i][1]
            total = above[0] + above[1]
            above[0] /= total
            above[1] /= total
        belief[0] = [1.0, 0.0]
        for i in range(1, len(nodes)):
            node = nodes[i]
            p = self.pairs.get(_kind(node), self.pairs["plain"])
            # what the parent says without this node's own message
            off, on = (max(belief[node.parent][k], 1e-300) / max(up[i][k], 1e-300) for k in (0, 1))
            off, on = off / (off + on), on / (off + on)
            below = belief[i]
            below[0] *= off * p[0][0] + on * p[1][0]
            below[1] *= off * p[0][1] + on * p[1][1]
            total = below[0] + below[1] or 1.0
            below[0] /= total
            below[1] /= total
        return [b[1] for b in belief]

    def text(self, page: str) -> str:
        """The article's blocks, one a line."""
        nodes = tree(page)
        blocks: dict[tuple[int, int], list[str]] = {}
        for i, (node, p) in enumerate(zip(nodes, self.marginals(nodes), strict=True)):
            if p > 0.5:
                for order, text in node.texts:
                    blocks.setdefault((order, i), []).append(text)
        lines = (_SPACE.sub(" ", "".join(blocks[k])).strip() for k in sorted(blocks))
        return "\n".join(line for line in lines if line)


def _kind(node: Node) -> str:
    """How a child follows its parent: by its hint, else by its tag where that names a part of the page."""
    if node.hint and node.hint != "main":
        return node.hint
    return node.tag if node.tag in {"nav", "header", "footer", "aside", "form", "article", "main", "button", "dialog"} else "plain"


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row; a null or empty page has the empty text."""
    model = TreeModel.trained(LABELLED_PAGES)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [model.text(page or "") for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    narrow = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return narrow.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page in the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
