"""A small HTML tree builder for extracting listing rows and list links.

A tokenizer driven by regular expressions finds tags and text; the builder
applies the tree-construction rules of the HTML standard that matter for
tables and lists: void elements, implied end tags (a new ``tr`` closes the open
row, a new ``td`` the open cell, ``li`` the open item, block elements an open
``p``), end tags that do not match an open element in scope are ignored,
formatting elements left open across a closed block are reopened before later
content, blocks opened inside a formatting element move out of it when it ends,
and table-part tags outside a table are ignored.

It is a per-row helper run inside Arrow-batched Spark tasks, not a general
parser: it keeps only element names, attributes, parents and text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.entities import html5

VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open p element (when one is in button scope).
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
        "footer header hgroup main menu nav ol p section summary ul h1 h2 h3 h4 h5 h6 pre listing form "
        "li dd dt plaintext table hr xmp"
    ).split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())

# Elements that stop the search for an open element in the default scope.
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
BUTTON_SCOPE = SCOPE_BOUNDARY | {"button"}
LIST_SCOPE = SCOPE_BOUNDARY | {"ol", "ul"}
TABLE_SCOPE = frozenset("html table template".split())

# Elements of the standard's "special" category: an end tag for another
# element never closes them.
SPECIAL = frozenset(
    (
        "address applet area article aside base basefont bgsound blockquote body br button caption center "
        "col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form frame frameset "
        "h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link listing main marquee "
        "menu meta nav noembed noframes noscript object ol p param plaintext pre script section select "
        "source style summary table tbody td template textarea tfoot th thead title tr track ul wbr xmp"
    ).split()
)

# Start tags that do not reopen formatting elements before being inserted.
NO_RECONSTRUCT = CLOSES_P | frozenset(
    "html head body title meta link base script style tr td th tbody thead tfoot caption colgroup col "
    "textarea select option optgroup frameset frame iframe template noscript".split()
)

MARKER_TAGS = frozenset("td th caption applet marquee object template".split())

# Table-part tags; outside an open table their start and end tags are ignored.
TABLE_PARTS = frozenset("tr td th tbody thead tfoot caption col colgroup".split())


class Node:
    __slots__ = ("tag", "attrs", "parent", "children", "classes", "open", "source")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children: list[Node | str] = []
        self.open = False
        self.source: str | None = None  # the markup of a plain row, which has no children here
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else frozenset()

    def move_to(self, parent: "Node") -> None:
        siblings = self.parent.children
        for k in range(len(siblings) - 1, -1, -1):
            if siblings[k] is self:
                del siblings[k]
                break
        self.parent = parent
        parent.children.append(self)

    def append_text(self, text: str) -> None:
        if self.children and isinstance(self.children[-1], str):
            self.children[-1] += text
        else:
            self.children.append(text)

    def iter_elements(self):
        """Descendant elements in document order (pre-order), not including self."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def text_pieces(self):
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                yield item
            else:
                stack.extend(reversed(item.children))

    def stripped_text(self) -> str:
        """Text pieces, each stripped of white space, empty ones left out, joined with no separator."""
        return "".join(p for p in (piece.strip() for piece in self.text_pieces()) if p)


class _Builder:
    def __init__(self):
        self.root = Node("#document", {}, None)
        self.root.open = True
        self.stack: list[Node] = [self.root]
        self.formatting: list[Node | None] = []  # None is a scope marker
        self.tables = 0  # open table and template elements

    # -- helpers -------------------------------------------------------
    def _current(self) -> Node:
        return self.stack[-1]

    def _in_scope(self, tags, boundary) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                return i
            if tag in boundary:
                return -1
        return -1

    def _pop_to(self, index: int) -> None:
        while len(self.stack) > index:
            node = self.stack.pop()
            node.open = False
            if node.tag in ("table", "template"):
                self.tables -= 1
            if node.tag in MARKER_TAGS:
                self._clear_to_marker()

    def _clear_to_marker(self) -> None:
        while self.formatting:
            entry = self.formatting.pop()
            if entry is None:
                break

    def takes_plain_row(self) -> bool:
        """Whether a row that starts here neither depends on what is open nor lies in another row."""
        return self._in_table() and not self.formatting and "tr" not in [node.tag for node in self.stack]

    def add_plain_row(self, source: str) -> None:
        parent = self._current()
        node = Node("tr", {}, parent)
        node.source = source
        parent.children.append(node)

    def _close_p(self) -> None:
        idx = self._in_scope(("p",), BUTTON_SCOPE)
        if idx > 0:
            self._pop_to(idx)

    def _insert(self, tag: str, attrs: dict[str, str]) -> Node:
        parent = self._current()
        node = Node(tag, attrs, parent)
        parent.children.append(node)
        if tag not in VOID:
            self.stack.append(node)
            node.open = True
            if tag in ("table", "template"):
                self.tables += 1
        return node

    def _reconstruct(self) -> None:
        formatting = self.formatting
        if not formatting or formatting[-1] is None or formatting[-1].open:
            return
        # Find the first entry after the last marker that is not open.
        start = len(formatting)
        for i in range(len(formatting) - 1, -1, -1):
            entry = formatting[i]
            if entry is None or entry.open:
                break
            start = i
        for i in range(start, len(self.formatting)):
            old = self.formatting[i]
            node = self._insert(old.tag, dict(old.attrs))
            self.formatting[i] = node

    def _remove_formatting(self, node: Node) -> None:
        for i in range(len(self.formatting) - 1, -1, -1):
            if self.formatting[i] is node:
                del self.formatting[i]
                return

    # -- tokenizer callbacks ------------------------------------------
    def _in_table(self) -> bool:
        return self.tables > 0

    def handle_starttag(self, tag, attrs):
        if tag in TABLE_PARTS and not self._in_table():
            return
        attributes: dict[str, str] = {}
        for name, value in attrs:
            if name not in attributes:
                attributes[name] = "" if value is None else value
        if tag in CLOSES_P:
            self._close_p()
        if tag == "li":
            idx = self._in_scope(("li",), LIST_SCOPE | (SPECIAL - {"address", "div", "p", "li"}))
            if idx > 0:
                self._pop_to(idx)
        elif tag in ("dd", "dt"):
            idx = self._in_scope(("dd", "dt"), SCOPE_BOUNDARY | (SPECIAL - {"address", "div", "p", "dd", "dt"}))
            if idx > 0:
                self._pop_to(idx)
        elif tag in HEADINGS and self._current().tag in HEADINGS:
            self._pop_to(len(self.stack) - 1)
        elif tag == "tr":
            idx = self._in_scope(("tr",), TABLE_SCOPE)
            if idx > 0:
                self._pop_to(idx)
        elif tag in ("td", "th"):
            idx = self._in_scope(("td", "th"), TABLE_SCOPE | {"tr"})
            if idx > 0:
                self._pop_to(idx)
        elif tag in ("tbody", "thead", "tfoot"):
            idx = self._in_scope(("tbody", "thead", "tfoot"), TABLE_SCOPE)
            if idx > 0:
                self._pop_to(idx)
        elif tag == "a":
            for entry in reversed(self.formatting):
                if entry is None:
                    break
                if entry.tag == "a":
                    self._end_formatting("a")
                    self._remove_formatting(entry)
                    if entry.open:
                        self.stack.remove(entry)
                        entry.open = False
                    break
        elif tag == "option" and self._current().tag == "option":
            self._pop_to(len(self.stack) - 1)
        if tag not in NO_RECONSTRUCT:
            self._reconstruct()
        node = self._insert(tag, attributes)
        if tag in FORMATTING:
            self.formatting.append(node)
        elif tag in MARKER_TAGS:
            self.formatting.append(None)

    def handle_endtag(self, tag):
        if tag in TABLE_PARTS and not self._in_table():
            return
        if tag in ("p",):
            idx = self._in_scope(("p",), BUTTON_SCOPE)
            if idx > 0:
                self._pop_to(idx)
            return
        if tag == "li":
            idx = self._in_scope(("li",), LIST_SCOPE)
        elif tag in ("td", "th", "tr", "tbody", "thead", "tfoot", "table"):
            idx = self._in_scope((tag,), TABLE_SCOPE)
        elif tag in HEADINGS:
            idx = self._in_scope(HEADINGS, SCOPE_BOUNDARY)
        elif tag in ("body", "html", "br"):
            return
        elif tag in FORMATTING:
            self._end_formatting(tag)
            return
        else:
            idx = self._generic_end(tag)
        if idx > 0:
            self._pop_to(idx)

    def _end_formatting(self, tag: str) -> None:
        """End a formatting element; blocks opened inside it move out and hold a copy of it."""
        for _ in range(8):
            entry = None
            for candidate in reversed(self.formatting):
                if candidate is None or candidate.tag == tag:
                    entry = candidate
                    break
            if entry is None:
                idx = self._generic_end(tag)
                if idx > 0:
                    self._pop_to(idx)
                return
            if not entry.open:
                self._remove_formatting(entry)
                return
            at = self.stack.index(entry)
            inside = [node.tag for node in self.stack[at + 1 :]]
            if not SCOPE_BOUNDARY.isdisjoint(inside):
                return
            block = next((k for k, name in enumerate(inside, at + 1) if name in SPECIAL), None)
            if block is None:
                self._remove_formatting(entry)
                self._pop_to(at)
                return
            self._move_out(at, block)

    def _move_out(self, at: int, inner: int) -> None:
        """Move the block at `inner` of the stack out of the formatting element at `at`."""
        entry, block, outer = self.stack[at], self.stack[inner], self.stack[at - 1]
        last, copies = block, []
        for k, node in enumerate(reversed(self.stack[at + 1 : inner]), 1):
            node.open = False
            if node not in self.formatting:
                continue
            if k > 3:
                self._remove_formatting(node)
                continue
            copy = Node(node.tag, dict(node.attrs), outer)
            copy.open = True
            self.formatting[self.formatting.index(node)] = copy
            copies.insert(0, copy)
            last.move_to(copy)
            last = copy
        last.move_to(outer)
        again = Node(entry.tag, dict(entry.attrs), block)
        again.open, entry.open = True, False
        for child in block.children:
            if isinstance(child, Node):
                child.parent = again
        again.children, block.children = block.children, [again]
        place = self.formatting.index(copies[-1]) + 1 if copies else self.formatting.index(entry)
        self.formatting.insert(place, again)
        self._remove_formatting(entry)
        self.stack[at : inner + 1] = [*copies, block, again]

    def _generic_end(self, tag: str) -> int:
        for i in range(len(self.stack) - 1, 0, -1):
            node = self.stack[i]
            if node.tag == tag:
                return i
            if node.tag in SPECIAL:
                return -1
        return -1

    def handle_data(self, data):
        if not data:
            return
        self._reconstruct()
        self._current().append_text(data)



def first_match(root: Node, predicate) -> Node | None:
    for node in root.iter_elements():
        if predicate(node):
            return node
    return None


# -- tokenizer -------------------------------------------------------------

_TAG_OPEN = re.compile(r"<(?:(!--)|(/?)([a-zA-Z][^\s/>]*)|(/>)|([!?/]))")
_ATTR = re.compile(r"""\s*([^\s/>=][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?|\s*/""")
# Elements that hold only text; in the second kind, character references count.
_RAW_TEXT = frozenset("script style xmp iframe noembed noframes".split())
_PLAIN_TEXT = frozenset(("title", "textarea"))
_REFERENCE = re.compile(r"&(?:#(?:[xX][0-9a-fA-F]+|[0-9]+);?|[a-zA-Z][a-zA-Z0-9]*[;=]?)")


_TAG_REST = re.compile(r"""[^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*>""")


def _attribute_value(text: str) -> str:
    """Decode references; a name without ";" stays text before a letter, a digit or "="."""
    return _REFERENCE.sub(lambda m: unescape(m[0]) if m[0][1] == "#" or m[0][1:] in html5 else m[0], text)


def _tag_end(text: str, pos: int) -> tuple[list, int, bool]:
    """Parse attributes from ``pos`` up to the closing '>'; returns (attrs, end, self_closing)."""
    if pos < len(text) and text[pos] == ">":
        return [], pos + 1, False
    whole = _TAG_REST.match(text, pos)
    if whole is not None and '"' not in whole.group() and "'" not in whole.group() and "=" not in whole.group():
        rest = whole.group()[:-1]
        closing = rest.rstrip().endswith("/")
        attrs = [(a.lower(), None) for a in rest.replace("/", " ").split()]
        return attrs, whole.end(), closing
    attrs: list[tuple[str, str | None]] = []
    n = len(text)
    self_closing = False
    while pos < n:
        ch = text[pos]
        if ch == ">":
            return attrs, pos + 1, self_closing
        if ch.isspace():
            pos += 1
            continue
        if ch == "/":
            self_closing = text.startswith("/>", pos)
            pos += 1
            continue
        m = _ATTR.match(text, pos)
        if m is None or m.end() == pos:
            pos += 1
            continue
        name, value = m.group(1), m.group(2)
        if name is not None:
            if value is not None and value[:1] in ("'", '"'):
                value = value[1:-1]
            attrs.append((name.lower(), None if value is None else _attribute_value(value)))
        pos = m.end()
    return attrs, n, self_closing


# A table row whose cells hold only text, links and inline elements, each with its end tag.
# The tree rules have nothing to mend in such a row, so it can be read from its markup.
_PLAIN_ATTRS = r"""(?:\s+[^\s"'<>/=]+(?:="[^"]*")?)*+\s*+"""
_INLINE = "|".join(rf"<{tag}{_PLAIN_ATTRS}>[^<]*+</{tag}>" for tag in ("span", "b", "i", "em", "strong", "small", "u"))
_CELL_CONTENT = rf"(?:[^<]++|{_INLINE}|<a{_PLAIN_ATTRS}>(?:[^<]++|{_INLINE})*+</a>)*+"
_CELLS = "|".join(rf"<{tag}{_PLAIN_ATTRS}>{_CELL_CONTENT}</{tag}>" for tag in ("td", "th"))
_PLAIN_ROW = re.compile(rf"<tr{_PLAIN_ATTRS}>\s*+(?:(?:{_CELLS})\s*+)*+</tr>")
# Parts of a row that is known to be plain; a quoted value may hold any of the signs.
_REST = r"""(?:[^>"]++|"[^"]*")*+"""
_PLAIN_ROW_START = re.compile(rf"<tr({_REST})>")
_PLAIN_CELL = re.compile(rf"<(td|th)({_REST})>((?:[^<]++|<(?!/t[dh]>){_REST}>)*+)")
_PLAIN_LINK = re.compile(rf"<a(?![a-z])({_REST})>((?:[^<]++|<(?!/a>){_REST}>)*+)")
_PLAIN_TAG = re.compile(rf"<{_REST}>")
_PLAIN_ATTR = re.compile(r"""\s+([^\s"'<>/=]+)(?:="([^"]*)")?""")


def plain_row_attributes(source: str) -> str:
    """The attributes of a plain row's own tag, as markup."""
    return _PLAIN_ROW_START.match(source)[1]


def plain_cells(source: str) -> list[tuple[str, str, str]]:
    """The cells of a plain row as (name, attributes, content)."""
    return _PLAIN_CELL.findall(source)


def plain_links(content: str) -> list[tuple[str, str]]:
    """The links in the content of a plain cell as (attributes, content)."""
    return _PLAIN_LINK.findall(content) if "<a" in content else []


def plain_text(content: str) -> str:
    """The text of plain markup, as ``Node.stripped_text`` gives it."""
    pieces = _PLAIN_TAG.split(content) if "<" in content else [content]
    return "".join([(unescape(piece) if "&" in piece else piece).strip() for piece in pieces])


def plain_attributes(text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, value in _PLAIN_ATTR.findall(text):
        attributes.setdefault(name.lower(), _attribute_value(value) if "&" in value else value)
    return attributes


@lru_cache(4096)
def plain_classes(text: str) -> frozenset[str]:
    """Class names among the attributes of a row or cell; most cells of a listing have no others."""
    return frozenset(plain_attributes(text).get("class", "").split())


def parse(html: str, plain_rows: bool = False) -> Node:
    """Build the element tree of an HTML document.

    Comments and declarations are skipped; character references are decoded
    except in raw text such as scripts. With ``plain_rows``, table rows that
    need no tree rules become one element each that keeps its ``source``.
    """
    builder = _Builder()
    text = html.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", "")
    n = len(text)
    pos = 0
    data_start = 0
    while True:
        m = _TAG_OPEN.search(text, pos)
        if m is None:
            break
        start = m.start()
        comment, slash, name, _empty_end, bogus = m.groups()
        if comment:
            end = text.find("-->", m.end())
            if start > data_start:
                builder.handle_data(unescape(text[data_start:start]))
            pos = n if end < 0 else end + 3
            data_start = pos
            continue
        if name is None:
            if bogus:
                if start > data_start:
                    builder.handle_data(unescape(text[data_start:start]))
                end = text.find(">", m.end())
                pos = n if end < 0 else end + 1
                data_start = pos
            else:
                pos = m.end()
            continue
        if start > data_start:
            builder.handle_data(unescape(text[data_start:start]))
        if plain_rows and name == "tr" and not slash and builder.takes_plain_row():
            row = _PLAIN_ROW.match(text, start)
            if row is not None:
                builder.add_plain_row(row.group())
                pos = data_start = row.end()
                continue
        tag = name.lower()
        attrs, pos, self_closing = _tag_end(text, m.end())
        data_start = pos
        if slash:
            builder.handle_endtag(tag)
            continue
        builder.handle_starttag(tag, attrs)
        if tag in _RAW_TEXT or tag in _PLAIN_TEXT:
            close = re.compile(r"</" + tag + r"(?=[\s/>])", re.IGNORECASE).search(text, pos)
            end = n if close is None else close.start()
            if end > pos:
                builder.stack[-1].append_text(text[pos:end] if tag in _RAW_TEXT else unescape(text[pos:end]))
            pos = data_start = end
    if data_start < n:
        builder.handle_data(unescape(text[data_start:]))
    return builder.root
