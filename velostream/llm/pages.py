"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Some pages of each host are parsed to trees and aligned by
simple tree matching. Text that reads the same at the same place of all of them is template, and is
taken out of every page of the host; what varies is content. Parts that vary without being content
(menus, adverts, comments, forms) are told by their element, class or id.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.tables import read_table, written

SAMPLED_PAGES = 16  # of each host at most, to learn its template from
MIN_PAGES = 3  # so many different pages must agree on a template
MOST_SHARED = 0.75  # of their text; pages with more in common are copies
MAX_DEPTH = 200  # elements nested deeper count as children of the element at this depth
PART = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW_TEXT = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "mark", "q", "s", "samp", "script", "small", "span", "strong", "style", "sub", "sup", "time", "tt", "u", "var", "wbr"}
NOT_CONTENT = {"nav", "footer", "aside", "form", "head", "menu", "button", "select", "dialog"}
NAMED_NOT_CONTENT = re.compile(
    r"(?<![a-z])(?:(?:ads?|advert\w*|banner|sponsor\w*|promo|cookies?|consent|notice|popup|newsletter|subscribe|comments?|disqus|"
    r"replies|sidebar|widget|menu|nav\w*|breadcrumbs?|footer|share|social)(?![a-z])|"
    r"related(?:[-_]?(?:articles?|content|items?|links?|news|pages?|posts?|stories|topics?))?(?![\w-]))")
CONTENT_ROOTS = {"article", "main"}
# Start tags that end an open element whose end tag may be left out, unless one of the last set was opened since.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "thead": ({"thead", "tbody"}, {"table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"})}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "center", "details", "div", "dl", "fieldset", "figure", "footer", "form",
                  "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}


class Node:
    """All elements of one name, class and id within the same parent: one place of a page's template."""

    __slots__ = ("name", "path", "depth", "parent", "children", "texts", "left_out", "in_root")

    def __init__(self, name: str, label: str, words: str, parent: Node | None):
        self.name, self.parent = name, parent
        self.path = f"{parent.path}/{label}" if parent else ""
        self.depth = parent.depth + 1 if parent else 0
        self.children: dict[str, Node] = {}
        self.texts: set[str] = set()
        self.in_root = name in CONTENT_ROOTS or (parent is not None and parent.in_root)
        self.left_out = parent is not None and (
            parent.left_out or name in NOT_CONTENT or name in RAW_TEXT or (name == "header" and not self.in_root)
            or (name not in ("html", "body", *CONTENT_ROOTS) and NAMED_NOT_CONTENT.search(words) is not None))

    def child(self, name: str, attributes: str) -> Node:
        if self.depth >= MAX_DEPTH:
            return self.parent.child(name, attributes)
        words = " ".join("".join(found) for found in NAMES.findall(attributes)).lower() if "=" in attributes else ""
        label = f"{name} {re.sub('[0-9/]+', '', words)}".strip()
        if label not in self.children:
            self.children[label] = Node(name, label, words, self)
        return self.children[label]


class OpenElements:
    """The elements open at a point of a page, with the places of each name among them."""

    def __init__(self, root: Node):
        self.nodes, self.places = [root], defaultdict(list)
        self.blocks = [0]  # places of the elements that aren't inline

    def last(self, names: set[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places[name]), default=0)

    def add(self, node: Node) -> None:
        self.places[node.name].append(len(self.nodes))
        if node.name not in INLINE:
            self.blocks.append(len(self.nodes))
        self.nodes.append(node)

    def end(self, place: int) -> bool:
        """Close the element at ``place`` and all in it; whether a block ends with them."""
        while len(self.nodes) > place:
            self.places[self.nodes.pop().name].pop()
        ended = self.blocks[-1] >= place
        while self.blocks[-1] >= place:
            self.blocks.pop()
        return ended


def parse(page: str | None) -> tuple[Node, list[tuple[Node, str]]]:
    """The tree of a page and its blocks of text in page order, each with its place; tolerant of missing tags.

    Text that is left out by its element, class or id is in no block.
    """
    page = page or ""
    root = Node("", "", "", None)
    opened, at = OpenElements(root), 0
    blocks: list[tuple[Node, str]] = []
    pieces: list[str] = []

    def end_block(owner: Node) -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            owner.texts.add(text)
            blocks.append((owner, text))

    def end(place: int) -> None:
        owner = opened.nodes[opened.blocks[-1]]
        if opened.end(place):
            end_block(owner)

    while at < len(page):
        found = PART.search(page, at)
        upto = found.start() if found else len(page)
        if upto > at and not opened.nodes[-1].left_out:
            pieces.append(html.unescape(page[at:upto]))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            place = opened.last({name})
            # The end tag of an inline element doesn't close the blocks that were opened in it.
            if place and (name not in INLINE or place > opened.blocks[-1]):
                end(place)
            continue
        ended, unless = ENDS.get(name, ({"p"}, {"table", "td", "th"}) if name in ENDS_PARAGRAPH else (set(), set()))
        if opened.last(ended) > opened.last(unless):
            end(opened.last(ended))
        if name not in INLINE:
            end_block(opened.nodes[opened.blocks[-1]])
        node = opened.nodes[-1].child(name, found[3])
        if name == "br" and not node.left_out:
            pieces.append(" ")
        if name in RAW_TEXT:
            at = re.compile(rf"</{re.escape(name)}\b[^>]*>|\Z", re.I).search(page, at).end()
        elif name not in VOID and not found[3].endswith("/"):
            opened.add(node)
    end_block(opened.nodes[opened.blocks[-1]])
    return root, blocks


def matched(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most node pairs of equal names that keep order and ancestry.

    Names are unique among the children of a node, so the best pairs of children are the heaviest
    rising sequence of places, found in one pass.
    """
    places = {label: place for place, label in enumerate(b.children)}
    ends: list[int] = []  # places in b at which a best sequence ends, with its weight, last pairs and the one before
    best: list[tuple[int, list, tuple | None]] = []
    for label, child in a.children.items():
        if label in places:
            weight, pairs = matched(child, b.children[label])
            k = bisect_left(ends, places[label])
            before = best[k - 1] if k else None
            total = weight + (before[0] if before else 0)
            worse = k
            while worse < len(ends) and best[worse][0] <= total:
                worse += 1
            ends[k:worse], best[k:worse] = [places[label]], [(total, pairs, before)]
    found, last = [(a, b)], best[-1] if best else None
    size = 1 + (last[0] if last else 0)
    while last:
        found += last[1]
        last = last[2]
    return size, found


def place_key(path: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def learn_template(pages: list[str]) -> list[int]:
    """Keys of the texts that are template: the same at the same place of all ``pages``.

    Fewer than MIN_PAGES different pages tell nothing. Pages that have most of their text in common
    are copies of each other rather than pages of one template: what they share is content.
    """
    parsed = [parse(page) for page in pages]
    if len(parsed) < MIN_PAGES:
        return []
    first = parsed[0][0]
    same = {node.path: set(node.texts) for node, _ in matched(first, first)[1]}
    for other, _ in parsed[1:]:
        aligned = {node.path: its.texts for node, its in matched(first, other)[1]}
        same = {path: texts & aligned[path] for path, texts in same.items() if path in aligned}
    sizes = [(text in same.get(owner.path, ()), len(text)) for _, blocks in parsed for owner, text in blocks]
    if sum(size for shared, size in sizes if shared) > MOST_SHARED * sum(size for _, size in sizes):
        return []
    return sorted(place_key(path, text) for path, texts in same.items() for text in texts)


def main_text(page: str | None, template: list[int] | None) -> str:
    """Text blocks of a page in page order, one a line, without those of its host's template.

    A page with an article or main element is read from there, any other from its whole body.
    """
    _, blocks = parse(page)
    if any(owner.in_root for owner, _ in blocks):
        blocks = [(owner, text) for owner, text in blocks if owner.in_root]
    known = set(template) if template else ()
    return "\n".join(text for owner, text in blocks if not known or place_key(owner.path, text) not in known)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of ``pages`` (page_id, url, html; other columns are left out).

    A null or empty page has an empty text. Pages without a host, and hosts of one or two pages,
    are read without a template. Repeated rows stay, and count once when a template is learned.
    """
    rows = pages.select("page_id", "url", "html", F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1)).alias("host"))
    chance = F.xxhash64("html")
    sample = (rows.filter("host <> '' AND html <> ''").groupBy("host", F.pmod(chance, F.lit(SAMPLED_PAGES)).alias("slot"))
              .agg(F.min_by("html", chance).alias("html")))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": group["host"].iloc[:1], "template": [learn_template(sorted(group["html"]))]})

    templates = written(sample.groupBy("host").applyInPandas(learn, "host string, template array<long>"), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(*x) for x in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return (rows.join(templates, "host", "left").select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "template")
            .mapInArrow(extract, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
