"""Main text of web pages by scoring the page's tree.

Paragraphs pass points for their length and commas to their ancestors. A
container's points are discounted by the share of its text that lies in
links. The best container is kept, with the whole article around it and those
of its siblings that hold text of their own. Menus, headers, footers, sidebars,
notices, adverts, forms and reader comments are left out by element or by their
class and id. A class of several words, such as `header-fixed`, may describe the
page around an article as well; such an element stays if it holds most of the
page or is plain text within an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.session import ship_package

# A comment, a declaration, or a tag with its name and attributes.
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)>",
    re.S,
)
HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is not markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end a line of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
    "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul",
}
# Elements that hold one block of text and pass its points on to their parent.
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "li", "dt", "dd", "td", "th", "figcaption", "caption"}
LEFT_OUT = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "header", "iframe", "menu",
    "nav", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
# Words of a class, id or role that mark page furniture.
FURNITURE = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
    "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "widget",
}
# Those that mark it inside a class of several words too, whatever the element holds; the others may only describe it.
TELLING = {
    "ad", "ads", "advert", "advertisement", "adverts", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "navbar", "newsletter", "pagination", "replies", "respond", "sidebar", "signup",
    "sponsor", "sponsored", "subscribe",
}
# First words of a class that tells what an element has, not what it is.
STATES = {"has", "have", "is", "no", "not", "show", "hide", "with", "without"}
# Open elements that an opening tag closes first, and the elements that shield them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Letters from which a block counts as a paragraph of text.
PARAGRAPH_LETTERS = 25
# Share of linked text up to which a paragraph beside the best container belongs to it.
LINKED_SHARE = 0.25

# Parts of a paragraph's points that its container and the next ancestors get.
SHARES = (1.0, 0.5, 0.25, 0.125)


@dataclass(eq=False)
class Node:
    """An element that can hold blocks, with what its subtree adds up to."""

    name: str
    parent: Node | None
    dropped: bool
    mark: str = ""
    titled: bool = False
    points: float = 0.0
    letters: int = 0
    linked: int = 0
    blocks: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)

    @property
    def score(self) -> float:
        return self.points * (1 - self.linked / self.letters) if self.letters else 0.0


def furniture(attributes: str) -> str:
    """How an element's class, id or role mark it: "sure", "telling" or "maybe" page furniture, or not at all."""
    marks = set()
    for name in " ".join("".join(found) for found in HINTS.findall(attributes)).split():
        words = re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if words[0] in FURNITURE and len(words) == 1:
            return "sure"
        if words[0] not in STATES and not FURNITURE.isdisjoint(words):
            marks.add("maybe" if TELLING.isdisjoint(words) else "telling")
    return max(marks, default="")


class Page:
    """Reads a page into a tree of containers and a list of text blocks in page order."""

    def __init__(self, html: str):
        self.root = self.node = Node("", None, False)
        self.nodes = [self.root]
        self.opened: Counter[str] = Counter()
        self.texts: list[str] = []
        self.pieces: list[str] = []
        self.link_pieces: list[str] = []
        self.in_link = False
        at, last = 0, html.rfind(">") + 1
        if html.rfind("<!--") >= last:
            last = len(html)
        while found := MARKUP.search(html, at, last):
            self.text(html[at : found.start()])
            at = found.end()
            name = (found[2] or "").lower()
            if not name:
                continue
            if found[1]:
                self.close(name)
            else:
                self.open(name, found[3])
                if name in RAW:
                    end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
        self.text(html[at:])
        self.end_block()
        self.add_up()
        if any(node.mark for node in self.nodes):
            self.drop_furniture()

    def add_up(self) -> None:
        for node in reversed(self.nodes[1:]):
            if not node.dropped:
                node.parent.letters += node.letters
                node.parent.linked += node.linked
                node.parent.titled |= node.titled

    def drop_furniture(self) -> None:
        """Drop the marked elements, but for those that hold the page itself or plain text of an article."""
        total, own = self.root.letters, [(node.letters, node.linked) for node in self.nodes]
        for node in self.nodes[1:]:
            most = node.letters * 2 > total and node.titled
            if node.mark == "maybe" and not most:
                plain = node.letters >= PARAGRAPH_LETTERS and node.linked <= LINKED_SHARE * node.letters
                most = node.letters * 5 > total * 4 or (plain and inside_article(node))
            node.dropped = node.dropped or node.parent.dropped or (bool(node.mark) and not most)
        # What is dropped counts for none of the elements around it.
        for node, (letters, linked) in zip(reversed(self.nodes), reversed(own)):
            if node.dropped and not node.parent.dropped:
                above = node.parent
                while above:
                    above.letters, above.linked = above.letters - letters, above.linked - linked
                    above = above.parent

    def text(self, raw: str) -> None:
        if raw and not self.node.dropped:
            self.pieces.append(raw)
            if self.in_link:
                self.link_pieces.append(raw)

    def end_block(self) -> None:
        """Store the text read since the last block and give its points to the ancestors."""
        if self.pieces:
            text = " ".join(unescape("".join(self.pieces)).split())
            if text:
                linked = len(" ".join(unescape("".join(self.link_pieces)).split()))
                self.node.blocks.append(len(self.texts))
                self.texts.append(text)
                points = 1 + text.count(",") + min(len(text) / 100, 3.0) if len(text) >= PARAGRAPH_LETTERS else 0.0
                self.node.letters += len(text)
                self.node.linked += linked
                holder = self.node
                if holder.name in PARAGRAPHS and holder.parent:
                    holder = holder.parent
                for share in SHARES:
                    if holder:
                        holder.points += points * share
                        holder = None if holder.mark else holder.parent
            self.pieces, self.link_pieces = [], []

    def open(self, name: str, attributes: str) -> None:
        if name == "a":
            self.in_link = True
        elif name == "br":
            self.text(" ")
        if name not in BLOCKS and name not in LEFT_OUT:
            return
        if name in BLOCKS:
            self.end_block()
            if self.node.name == "p":
                self.leave(self.node)
        if name in VOID:
            return
        ended, shields = CLOSES.get(name, ((), ()))
        above = self.node
        while any(self.opened[x] for x in ended) and above.parent and above.name not in shields:
            if above.name in ended:
                self.leave(above)
            above = above.parent
        mark = "" if name in ("html", "body", "main", "article") else furniture(attributes)
        out = self.node.dropped or name in LEFT_OUT or mark == "sure"
        node = Node(name, self.node, out, mark, name in ("h1", "main"))
        self.node.children.append(node)
        self.nodes.append(node)
        if name not in RAW:
            self.node = node
            self.opened[name] += 1

    def close(self, name: str) -> None:
        if name == "a":
            self.in_link = False
        if name not in BLOCKS and name not in LEFT_OUT:
            return
        if name in BLOCKS:
            self.end_block()
        if self.opened[name]:
            above = self.node
            while above.name != name:
                above = above.parent
            self.leave(above)

    def leave(self, node: Node) -> None:
        """Close an open element and all that is open inside it."""
        while self.node is not node.parent:
            self.opened[self.node.name] -= 1
            self.node = self.node.parent


def inside_article(node: Node | None) -> bool:
    while node and node.name != "article":
        node = node.parent
    return node is not None


def belongs(node: Node, best: Node, enough: float) -> bool:
    """Whether an element beside the best container is part of the main text."""
    if node.name in HEADINGS:
        return not node.linked
    plain = node.linked <= LINKED_SHARE * node.letters
    if node.name in PARAGRAPHS:
        # A short line next to the article may be anything, but not within an element around both.
        return plain and (node.letters >= PARAGRAPH_LETTERS or node.parent.name not in ("", "html", "body"))
    return node.score >= enough or (node.name == best.name == "section" and plain)


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, one a line."""
    page = Page(html or "")
    best, todo = page.root, [page.root]
    while todo:
        node = todo.pop()
        if not node.dropped:
            todo += node.children
            if node.name not in PARAGRAPHS and node.score > best.score:
                best = node
    enough = max(2.0, best.score * 0.2)
    # Nothing else of an article is dropped, however its parts are nested.
    above = best
    while above:
        if above.name == "article":
            best = above
        above = above.parent
    kept = [best]
    if best.parent:
        kept += [x for x in best.parent.children if x is not best and not x.dropped and belongs(x, best, enough)]
    found = []
    while kept:
        node = kept.pop()
        if not node.dropped:
            found += node.blocks
            kept += node.children
    return "\n".join(page.texts[i] for i in sorted(found))


def _extract(batches: Iterable[pa.RecordBatch], html_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html) for html in batch.column(html_col).to_pylist()]
        names = [x for x in batch.schema.names if x != html_col]
        arrays = [*(batch.column(x) for x in names), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, [*names, "text"])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The pages with their main text in `text`, in place of the markup.

    Character references are decoded and white space inside a block is one
    space. A page without main text, also a null or empty one, has an empty
    text. A column already named `text` is replaced; every row is kept.
    """
    ship_package(pages.sparkSession)
    source = pages if html_col == "text" else pages.drop("text")
    schema = source.drop(html_col).withColumn("text", F.lit("")).schema
    return source.mapInArrow(lambda batches: _extract(batches, html_col), schema)


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page of the folder."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
