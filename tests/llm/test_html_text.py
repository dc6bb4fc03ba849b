"""Main texts of made-up web pages."""

from __future__ import annotations

import pytest

from seatsense.llm.html_text import Page, host_of, host_paths, main_texts

LONG = "A sentence of running text that is long enough to matter, with a comma. "
SCHEMA = "page_id long, url string, html string, paths string"


def own_text(html: str) -> str:
    return Page(html).text([])


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("no markup &amp; no &lt;tags&gt;", "no markup & no <tags>"),
    (f"<nav>Menu</nav><article><h1>Title</h1><p>{LONG}<p>x&nbsp;&eacute;\n\t y<br>z</article><footer>(c)</footer>", f"Title\n{LONG.strip()}\nx é y z"),
    (f"<article><section><p>{LONG}</section><section><p>{LONG * 9}</section></article>", f"{LONG.strip()}\n{(LONG * 9).strip()}"),
    (f"<body><header><h1>Site</h1></header><main><header><h1>Title</h1></header><p>{LONG}</p></main></body>", f"Title\n{LONG.strip()}"),
    (f"<div id=page><div class=content><h2>T</h2><div class=text><p>{LONG}</p></div></div>"
     f"<div class='side-bar sidebar'>{LONG}</div><section id=comments>{LONG * 9}</section></div>", f"T\n{LONG.strip()}"),
    (f"<article><p>{LONG}</p><aside>x</aside><div class='cookie-notice'>x</div><form>x</form><script>'</p>x'</script><!-- x --></article>", LONG.strip()),
    (f"<ul class=menu><li><a href=/>x</a></ul><table><tr><td>{LONG}<td>{LONG}</table>", f"{LONG.strip()}\n{LONG.strip()}"),
    (f"<div><div class=post-body><div>Intro.</div><div>{LONG}</div></div><div>Elsewhere.</div></div>", f"Intro.\n{LONG.strip()}"),
    ("<article><h1>Only a title</h1></article>", "Only a title"),
    (f"<p>{LONG}<b>unclosed<p>next", f"{LONG}unclosed\nnext"),
    ("<div hidden>x</div><div style='display: none'>x</div><p>y</p>", "y"),
])
def test_text_of_one_page(html, text):
    assert own_text(html) == text


def test_long_and_deeply_nested_pages_take_linear_time():
    assert own_text("<div>" * 20_000 + "x") == "x"
    assert own_text("<p>" + "<b>y " * 20_000) == " ".join(["y"] * 20_000)
    assert len(own_text(f"<article>{f'<p>{LONG}</p>' * 20_000}</article>")) == 20_000 * len(LONG) - 1


def page(article: str, talk: str) -> str:
    return f"<html><body class='a b'><div id='post-{len(article)}'><h1>T</h1><p>{article}</p></div><div class=talk><p>{talk}</p></div></body></html>"


def test_other_pages_of_the_host_set_a_misleading_page_right(spark):
    """Made-up pages: in one, visitors wrote far more than the author."""
    rows = [(i, f"https://user@Blog.example:80/{i}", page(LONG * (9 + i), "Nice."), "x") for i in range(9)]
    rows += [(9, "http://blog.example/odd", page(LONG, LONG * 50), "x"), (10, "http://other.example/", page(LONG, LONG * 50), "x"),
             (11, None, page(LONG, LONG * 50), None), (12, "not a url", None, None), (None, None, "", None)]
    pages = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    got = main_texts(pages)
    texts = {r["page"]["page_id"]: r["text"] for r in got.collect()}
    assert got.count() == len(rows) + 1 and got.select("page.*").columns == ["page_id", "url", "paths"]
    assert texts[9] == f"T\n{LONG.strip()}" and texts[3] == f"T\n{(LONG * 12).strip()}"
    assert texts[10] == texts[11] == (LONG * 50).strip()
    assert texts[12] == texts[None] == ""
    assert {r["host"]: len(r["paths"]) for r in host_paths(pages).collect()} == {"blog.example": 2, "other.example": 1}
    assert main_texts(pages.limit(0)).count() == 0
    assert [r[0] for r in pages.select(host_of(pages["url"])).limit(1).collect()] == ["blog.example"]
