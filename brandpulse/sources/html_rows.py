"""Record extraction from landed HTML, as Arrow-batched Spark tasks.

Each page is parsed where it lies (``mapInArrow``), so HTML bodies never
cross a shuffle; only the extracted records, which are far smaller, move on
to later stages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from brandpulse.operators.joins import spread
from brandpulse.session import releasing, ship_package
from brandpulse.sources.htmltree import parse, plain_attributes, plain_cells, plain_classes, plain_links, plain_row_attributes, plain_text

ROW_FIELDS = ("post_id", "title", "href", "time_text", "views_text", "replies_text")

# Pages parsed before their records are passed on, so that a task never holds the records of a whole batch.
PAGES_AT_ONCE = 100

LIST_LINK_SCHEMA = "page_id bigint, pos int, href string, text string"


def _has_title_ancestor(node) -> bool:
    parent = node.parent
    while parent is not None:
        if "title" in parent.classes:
            return True
        parent = parent.parent
    return False


def listing_fields(tr) -> tuple:
    """The six raw fields of one table row: NULL when absent, '' when empty."""
    no = title_a = time_td = views_td = reply_a = None
    for node in tr.iter_elements():
        tag = node.tag
        if tag == "td":
            classes = node.classes
            if no is None and "no" in classes:
                no = node
            if time_td is None and "time" in classes:
                time_td = node
            if views_td is None and "m_no" in classes:
                views_td = node
        elif tag == "a":
            if reply_a is None and "replyNum" in node.classes:
                reply_a = node
            if title_a is None and _has_title_ancestor(node):
                title_a = node
    return (
        None if no is None else no.stripped_text(),
        None if title_a is None else title_a.stripped_text(),
        None if title_a is None else title_a.attrs.get("href"),
        None if time_td is None else time_td.stripped_text(),
        None if views_td is None else views_td.stripped_text(),
        None if reply_a is None else reply_a.stripped_text(),
    )


def plain_fields(tr) -> tuple:
    """The same fields of a row that the tree keeps as markup."""
    no = title = href = time_text = views = reply = None
    above = "title" in plain_classes(plain_row_attributes(tr.source)) or _has_title_ancestor(tr)
    for tag, attributes, content in plain_cells(tr.source):
        classes = plain_classes(attributes)
        if tag == "td":
            if no is None and "no" in classes:
                no = plain_text(content)
            if time_text is None and "time" in classes:
                time_text = plain_text(content)
            if views is None and "m_no" in classes:
                views = plain_text(content)
        for link, text in plain_links(content):
            found = plain_attributes(link)
            if reply is None and "replyNum" in found.get("class", "").split():
                reply = plain_text(text)
            if title is None and (above or "title" in classes):
                title, href = plain_text(text), found.get("href")
    return no, title, href, time_text, views, reply


def page_rows(html: str | None) -> list[tuple]:
    """One tuple of raw fields per tr element of the page, in document order."""
    if html is None:
        return []
    root = parse(html, plain_rows=True)
    rows = (node for node in root.iter_elements() if node.tag == "tr")
    return [listing_fields(node) if node.source is None else plain_fields(node) for node in rows]


def page_list_links(html: str | None) -> list[tuple[str, str]]:
    """(href, text) of every a element with an href whose parent is an li, in document order."""
    if html is None:
        return []
    root = parse(html)
    out = []
    for node in root.iter_elements():
        if node.tag == "a" and "href" in node.attrs and node.parent is not None and node.parent.tag == "li":
            out.append((node.attrs["href"], node.stripped_text()))
    return out


def _in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _listing_batches(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in _in_steps(batches):
        page, position, fields = [], [], []
        for i, html in enumerate(batch.column("html").to_pylist()):
            rows = page_rows(html)
            page += [i] * len(rows)
            position += range(len(rows))
            fields += rows
        columns = list(zip(*fields)) or [()] * len(ROW_FIELDS)
        arrays = [batch.column(k).take(pa.array(page, pa.int64())) for k in keys]
        arrays += [pa.array(position, pa.int32()), *(pa.array(c, pa.string()) for c in columns)]
        yield pa.RecordBatch.from_arrays(arrays, names=[*keys, "row_pos", *ROW_FIELDS])


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_steps(batches):
        ids = batch.column("page_id").to_pylist()
        htmls = batch.column("html").to_pylist()
        out_ids, out_pos, out_href, out_text = [], [], [], []
        for page_id, html in zip(ids, htmls):
            for pos, (href, text) in enumerate(page_list_links(html)):
                out_ids.append(page_id)
                out_pos.append(pos)
                out_href.append(href)
                out_text.append(text)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out_ids, pa.int64()),
                pa.array(out_pos, pa.int32()),
                pa.array(out_href, pa.string()),
                pa.array(out_text, pa.string()),
            ],
            names=["page_id", "pos", "href", "text"],
        )


def extract_rows(pages: DataFrame, keys: tuple[str, ...] = ("run_id", "page_no")) -> DataFrame:
    """One raw record per tr element of each page (key columns and decoded ``html``).

    row_pos counts the page's tr elements from 0 in document order. The
    fields take the first matching element inside the row: ``td.no``,
    ``.title a`` (text and href), ``td.time``, ``td.m_no`` and ``a.replyNum``;
    NULL when the element or attribute is absent, '' when it is empty. The
    key columns are carried through unchanged.
    """
    ship_package(pages.sparkSession)
    narrow = spread(pages.select(*keys, "html"))
    types = dict((f.name, f.dataType.simpleString()) for f in narrow.schema.fields)
    schema = ", ".join(f"{k} {types[k]}" for k in keys) + ", row_pos int, " + ", ".join(
        f"{f} string" for f in ROW_FIELDS
    )
    return narrow.mapInArrow(releasing(partial(_listing_batches, keys=keys)), schema)


def extract_list_links(pages: DataFrame) -> DataFrame:
    """Links of list items: a elements with an href whose parent element is an li."""
    ship_package(pages.sparkSession)
    narrow = spread(pages.select("page_id", "html"))
    return narrow.mapInArrow(releasing(_link_batches), LIST_LINK_SCHEMA)
