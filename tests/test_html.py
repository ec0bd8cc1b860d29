"""HTML record extraction: standard tree rules, field selection, round trip through rendering."""

from __future__ import annotations

import html as htmllib

import pyarrow as pa
from pyspark.sql import functions as F

from brandpulse.session import BATCH_ROWS
from brandpulse.sources.html_rows import extract_list_links, extract_rows, page_list_links, page_rows

LISTING = """<table>
  <tr><th>No</th><th>Title</th></tr>
  <tr><td class="no">101</td>
      <td class="title"><a href="/board/101">샤넬 <b>립</b> 추천</a> <a class="replyNum">12</a></td>
      <td class="time">13:05</td><td class="m_no">1,234</td></tr>
  <tr><td class="no pinned"><strong>공지</strong></td>
      <td class="title"><a href="/board/7">디올 &amp; 나스</a></td>
      <td class="time">01.02</td><td class="m_no"> 9 </td></tr>
  <tr><td class="no">102</td><td class="title"><a href="/board/102">맥 별로</a></td>
      <td class="time">13:01</td></tr>
</table>"""


def test_listing_rows():
    assert page_rows(LISTING) == [
        (None, None, None, None, None, None),
        ("101", "샤넬립추천", "/board/101", "13:05", "1,234", "12"),
        ("공지", "디올 & 나스", "/board/7", "01.02", "9", None),
        ("102", "맥 별로", "/board/102", "13:01", None, None),
    ]


def test_implied_end_tags_and_empty_cells():
    page = '<table><tr><td class=no>1<td class="title"><a href=x>a<td class=time>t<td class=m_no><tr><td class=no>2</table>'
    assert page_rows(page) == [("1", "a", "x", "t", "", None), ("2", None, None, None, None, None)]


def test_script_and_comment_text_are_not_rows():
    page = (
        '<script>var t = "<tr><td class=no>0</td></tr>"; if (a < b) {}</script>'
        '<!-- <tr><td class="no">999</td></tr> --><table><tr><td class="no">&nbsp;5&#32;</td></table>'
    )
    assert page_rows(page) == [("5", None, None, None, None, None)]


def test_nested_table_rows_count_in_document_order():
    page = '<table><tr><td class="no">1<table><tr><td class="no">2</td></tr></table></td></tr></table>'
    assert [r[0] for r in page_rows(page)] == ["12", "2"]


def test_list_links_need_li_parent():
    page = (
        '<ul><li><a href="/a?x=1&amp;y=2">A <b>b</b></a></li><li><b><a href="/c">c</a></b></li>'
        '<li><a>no href</a><li><a href="">e</a></ul><p><b>x<p>y<ul><li><a href="/z">z</a></li></ul>'
    )
    # The unclosed <b> is reopened inside the last list item, so /z's parent is b, not li.
    assert page_list_links(page) == [("/a?x=1&y=2", "Ab"), ("", "e")]


def render(rows) -> str:
    """A listing page holding the given raw fields (None leaves an element out)."""
    out = ["<html><body><table><thead><tr><th>번호</th><th>제목</th></tr></thead><tbody>"]
    for post_id, title, href, time_text, views, replies in rows:
        cells = []
        if post_id is not None:
            cells.append(f'<td class="no">{htmllib.escape(post_id)}</td>')
        if title is not None:
            link = "" if href is None else f' href="{htmllib.escape(href)}"'
            reply = "" if replies is None else f' <a class="replyNum">{htmllib.escape(replies)}</a>'
            cells.append(f'<td class="title"><a{link}>{htmllib.escape(title)}</a>{reply}</td>')
        if time_text is not None:
            cells.append(f'<td class="time">{htmllib.escape(time_text)}</td>')
        if views is not None:
            cells.append(f'<td class="m_no">{htmllib.escape(views)}</td>')
        out.append("<tr>" + "".join(cells) + "</tr>")
    out.append("</tbody></table></body></html>")
    return "\n".join(out)


def test_round_trip_of_landed_rows(spark, small):
    from brandpulse.functions.text import strip_ws
    from brandpulse.operators.validate import earliest_landing

    rows = earliest_landing(spark.read.parquet(f"{small}/listing_rows.parquet"))
    fields = ["post_id", "title", "href", "time_text", "views_text", "replies_text"]
    # Rendering keeps text pieces whole, so compare stripped values of rows with a title.
    typed = rows.where(F.col("title").isNotNull() & (strip_ws("title") != "")).select(
        "run_id", "page_no", "row_pos", *[strip_ws(c).alias(c) if c != "href" else F.col(c) for c in fields]
    )
    local = typed.orderBy("run_id", "page_no", "row_pos").collect()
    pages = {}
    for r in local:
        pages.setdefault((r["run_id"], r["page_no"]), []).append(r)
    html_rows = [(k[0], k[1], render([tuple(r[c] for c in fields) for r in v])) for k, v in pages.items()]
    df = spark.createDataFrame(html_rows, "run_id bigint, page_no int, html string")
    got = {(r["run_id"], r["page_no"], r["row_pos"]): tuple(r[c] for c in fields) for r in extract_rows(df).collect()}
    for (run_id, page_no), members in pages.items():
        for i, r in enumerate(members):
            want = tuple(r[c] for c in fields)
            assert got[(run_id, page_no, i + 1)] == want


def test_extract_list_links_of_crawled_pages(spark, small):
    import re

    pages = spark.read.parquet(f"{small}/pages.parquet")
    got = extract_list_links(pages.where(F.col("html").isNotNull())).collect()
    expected = 0
    for r in pages.select("html").collect():
        if r["html"]:
            expected += len(re.findall(r"<li><a href=", r["html"]))
    assert len(got) == expected
    assert all(r["pos"] >= 0 for r in got)


def test_decode_pages_window_and_choice(spark):
    import datetime as dt

    from brandpulse.sources.pages import decode_pages

    t = dt.datetime(2026, 1, 1)
    schema = (
        "run_id bigint, url string, fetched_at timestamp_ntz, landed_at timestamp_ntz, "
        "http_status int, content_type string, body binary"
    )
    # Made-up fetches: pages 0 and 21 fall outside the window; page 1 is fetched twice.
    fetches = [
        (1, "https://forum.example/b?page=0", t, t, 200, "text/html", b"zero"),
        (1, "https://forum.example/b?page=1", t, t, 503, "text/html", b"error"),
        (1, "https://forum.example/b?sort=new&page=1", t + dt.timedelta(minutes=1), t, 200, "text/html", b"a\xffb"),
        (1, "https://forum.example/b?page=20", t, t, 200, "text/html; charset=euc-kr", b"\xef\xbb\xbfok"),
        (1, "https://forum.example/b?page=21", t, t, 200, "text/html", b"over"),
    ]
    got = {r["page_no"]: (r["http_status"], r["html"]) for r in decode_pages(spark.createDataFrame(fetches, schema)).collect()}
    assert got == {1: (200, "a\ufffdb"), 20: (200, "\ufeffok")}


def test_table_parts_outside_a_table_are_ignored():
    page = '<div><tr><td class="no">1</td></tr></div><table><tr><td class="no">2</td></tr></table>'
    assert [r[0] for r in page_rows(page)] == ["2"]


def test_references_in_attributes():
    page = '<ul><li><a href="/l?a=1&copy=2&amp;b=3&copyx&notit;&lt;&#65;&reg">x</a></ul>'
    assert page_list_links(page) == [("/l?a=1&copy=2&b=3&copyx&notit;<A\u00ae", "x")]


def test_text_only_elements_hold_no_rows():
    row = '<table><tr><td class="no">9</td></tr></table>'
    hidden = "".join(f"<{tag}>{row}</{tag}>" for tag in ("title", "textarea", "iframe", "noframes", "xmp"))
    assert [r[0] for r in page_rows(hidden + row.replace("9", "1"))] == ["1"]


def outline(node) -> str:
    """The tree as text, each element as its name and its content in brackets."""
    return "".join(c if isinstance(c, str) else f"{c.tag}[{outline(c)}]" for c in node.children)


def test_misnested_formatting():
    from brandpulse.sources.htmltree import parse

    assert outline(parse("<b>x<p>y</b><a>z")) == "b[x]p[b[y]a[z]]"
    assert outline(parse("<b>1<i>2</b>3</i>4")) == "b[1i[2]]i[3]4"
    assert outline(parse("<b><i><p>1</b>2</i>3")) == "b[i[]]i[]p[i[b[1]2]3]"
    assert outline(parse("<a>1<div>2<a>3</a></div>")) == "a[1]div[a[2]a[3]]"


def test_plain_rows_read_from_markup_give_the_fields_of_the_tree():
    """The markup is made up for the test; only its well-formed rows are read without the tree."""
    from brandpulse.sources.html_rows import listing_fields, page_rows
    from brandpulse.sources.htmltree import parse

    rows = [
        '<tr data-n="1"><td class="no"> 7 </td><td class="title"><a href="/a?x=1&amp;y">A &amp; <b> b</b> c</a> <a class="replyNum">3</a></td></tr>',
        '<tr class="title"><td title="x class=" class="time">1:00</td><th><a name="k">z</a></th><td class="m_no"></td></tr>',
        '<tr><td class="no">8<td class="title"><a href=\'/b\'>open cells</a></tr>',
        '<tr><td><table><tr><td class="no">9</td></tr></table></td></tr>',
    ]
    pages = ["<table>" + "".join(rows) + "</table>", "".join(rows), '<div class="title"><table>' + rows[0] + rows[1], "<b><table>" + rows[0]]
    for page in pages:
        assert page_rows(page) == [listing_fields(node) for node in parse(page).iter_elements() if node.tag == "tr"]
    kept = [node.source is not None for node in parse(pages[0], plain_rows=True).iter_elements() if node.tag == "tr"]
    assert kept == [True, True, False, False, False]


def test_records_are_passed_on_after_a_bounded_number_of_pages():
    import pyarrow as pa

    from brandpulse.sources import html_rows

    pages = pa.RecordBatch.from_pydict({"page_no": list(range(250)), "html": ["<table><tr><td class=no>1</td></tr></table>"] * 250})
    steps = [step.num_rows for step in html_rows._listing_batches(iter([pages]), ("page_no",))]
    assert sum(steps) == 250 and max(steps) <= html_rows.PAGES_AT_ONCE


def test_signs_inside_quoted_attributes_of_plain_rows():
    """The markup is made up for the test."""
    from brandpulse.sources.htmltree import parse, plain_cells, plain_links

    row = '<tr data-x="a>b"><td data-y="</td><a>" class="no">5</td><td class="title"><b>x</b><a title="</a>" href="/p?q=>">T <i>u</i></a></td></tr>'
    page = f"<table>{row}</table>"
    assert page_rows(page) == [("5", "Tu", "/p?q=>", None, None, None)]
    assert parse(page, plain_rows=True).children[0].children[0].source == row
    cells = plain_cells(row)
    assert [text for _, _, text in cells] == ["5", '<b>x</b><a title="</a>" href="/p?q=>">T <i>u</i></a>']
    assert plain_links(cells[1][2]) == [(' title="</a>" href="/p?q=>"', "T <i>u</i>")]


def test_python_steps_get_few_rows_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for given, most in (("10000", BATCH_ROWS), ("0", BATCH_ROWS), ("50", 50)):
        spark.conf.set(key, given)
        extract_rows(spark.createDataFrame([(1, 1, "<p>")], "run_id long, page_no int, html string"))
        sizes = spark.range(0, 2500, 1, 1).mapInArrow(lambda batches: (pa.record_batch({"n": [b.num_rows]}) for b in batches), "n long")
        assert max(r.n for r in sizes.collect()) == most
    spark.conf.set(key, str(BATCH_ROWS))
