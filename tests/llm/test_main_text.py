"""Main text of small pages made up for the test."""

import time

import pytest

from brandpulse.llm.main_text import extract_main_text, main_text

LONG = "A paragraph with several words, some commas, and enough text to count as one."


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain words", "plain words"),
        (page("<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One</p></article><footer>F</footer>"), "Title\nOne"),
        (page(f"<div class='ad'>{LONG}</div><article><p>{LONG}<br><p>Two  &amp;\n three</article>"), f"{LONG}\nTwo & three"),
        (page(f"<div id=main><p>{LONG}</p><p>{LONG}</p><ul><li>a<li>b</ul></div><div class=sidebar>{LONG}</div>"), f"{LONG}\n{LONG}\na\nb"),
        (page(f"<article><section><p>{LONG}</section><section><p>{LONG}</p></section></article>"), f"{LONG}\n{LONG}"),
        (page(f"<article><p>{LONG}</p></article><section id='user-comments'><p>{LONG}</p></section>"), LONG),
        (page(f"<h1>Head</h1><div><p>{LONG}</p></div><div><a href=x>{LONG}</a></div>"), f"Head\n{LONG}"),
        (page(f"<script>var t='</p><p>no</p>'</script><article><!-- <p>no --><p>{LONG}</p></article>"), LONG),
        (page(f"<article><p title='a > b'>{LONG}</p><form>Name <input></form><p>5 &lt; 6</p></article>"), f"{LONG}\n5 < 6"),
        (page(f"<article><p>Intro</p><div>{f'<p>{LONG}</p>' * 10}</div><p>Closing</p></article>"), "\n".join(["Intro", *[LONG] * 10, "Closing"])),
        (
            page(f"<article><section><h3>A</h3>{f'<p>{LONG}</p>' * 10}</section><section><h3>B</h3><p>Short</p></section></article>"),
            "\n".join(["A", *[LONG] * 10, "B", "Short"]),
        ),
        (
            page(f"<div><h3>Part</h3><p>{LONG}</p><div>{f'<p>{LONG}</p>' * 10}</div><p><a href=x>{LONG}</a></p></div>"),
            "\n".join(["Part", *[LONG] * 11]),
        ),
        (page(f"<div class='site-content has-sidebar'><h1>Head</h1><p>{LONG}</p></div><div class=sidebar>{LONG}</div>"), f"Head\n{LONG}"),
        (page(f"<div class='page header-fixed'><nav>Menu</nav><article><p>{LONG}</p></article></div>"), LONG),
        (page(f"<article><p>{LONG}</p><div class=related-work><p>{LONG}</p></div><div class=related-posts><a href=x>{LONG}</a></div></article>"), f"{LONG}\n{LONG}"),
        (page(f"<section>{f'<p>{LONG}</p>' * 10}</section><section><p>Short</p></section>"), "\n".join([*[LONG] * 10, "Short"])),
        (page(f"<div><p>Intro</p><div>{f'<p>{LONG}</p>' * 10}</div><p>Bye</p></div>"), "\n".join(["Intro", *[LONG] * 10, "Bye"])),
        (page(f"<article><h1>Head</h1><p>{LONG}</p></article><div class=comment-list>{f'<p>{LONG}</p>' * 9}</div>"), f"Head\n{LONG}"),
        (page(f"<div class=site-notice>{LONG}</div><article><p>{LONG}</p></article>"), LONG),
        ("<p>never closed <b>bold", "never closed bold"),
        ("a < b", "a < b"),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


def test_broken_markup_takes_linear_time():
    began = time.time()
    for part in ("<", "<a", "<!--", '<a "', "<div>", "</p>", "<li>", "<a b='"):
        main_text(part * 5_000 + ">")
    assert time.time() - began < 20


def test_whole_table(spark, small, odd):
    for folder in (small, odd):
        pages = spark.read.parquet(f"{folder}/pages.parquet")
        rows = extract_main_text(pages).collect()
        assert len(rows) == pages.count()
        articles = {r.page_id: r.html for r in pages.collect()}
        assert all("<p" not in r.text and not r.text.startswith(" ") for r in rows)
        assert all(bool(r.text) == bool(articles[r.page_id]) for r in rows if articles[r.page_id] is None or r.page_id is None)
    clash = spark.createDataFrame([(1, "<p>x</p>", 5)], "page_id long, html string, text long")
    assert extract_main_text(clash).collect()[0].asDict() == {"page_id": 1, "text": "x"}
    assert extract_main_text(clash.limit(0)).count() == 0
