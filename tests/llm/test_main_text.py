"""Main text of web pages, on pages made up for the tests."""

import pytest

from pitchlake.llm.main_text import extract_main_text, main_text

LONG = "The river rose in the night and took the lower road with it, so nobody came to the market. " * 3
MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"


def page(body, head="<title>Not this</title><style>p{margin:0}</style><script>var t='</p>';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body class='no-sidebar'>{body}</body></html>"


CASES = {
    "nothing": (None, ""),
    "empty": ("", ""),
    "markup only": (page(MENU), ""),
    "article": (
        page(f"{MENU}<!-- <p>no</p> --><div class='ad'>{LONG}</div><article><h1>A &amp; B</h1><p><b>One\n  two<br><p>Three.</article><footer>&copy; x</footer>"),
        "A & B\nOne two\nThree.",
    ),
    "cut off": ("<article><p>One</p><p>Two &lt;3 <a href='x", "One\nTwo <3 <a href='x"),
    "advert inside": ("<article><p>One</p><div id=ad-7><div>Buy</div>now</div><aside>More</aside><p>Two</p></article>", "One\nTwo"),
    "comments": (f"<main><p>One</p></main><section id='comments'><article class='comment'>{LONG}</article></section>", "One"),
    "subject of an article": ("<article class='post tag-search'><header><h1>Title</h1></header><p>One</p></article>", "Title\nOne"),
    "menu without end": ("<nav><a href='/'>Home</a><article><p>One</p></article>", "One"),
    "no article": (
        page(f"<div><a href='/'>Home</a></div><div><a href='/n'>News</a></div><div><a href='/s'>Sport</a></div>"
             f"<h1>Flood</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p><div></div><div></div><div></div><div>Imprint</div>"),
        f"Flood\n{LONG.strip()}\nShort.\n{LONG.strip()}",
    ),
    "short page": ("<div>Only this.</div>", "Only this."),
    "plain text": ("a < b and  c > d", "a < b and c > d"),
}


@pytest.mark.parametrize("case", CASES)
def test_main_text(case):
    html, want = CASES[case]
    assert main_text(html) == want


def test_extraction_keeps_other_columns(spark):
    rows = [(i, html, "clash", "old") for i, (html, _) in enumerate(CASES.values())]
    pages = spark.createDataFrame(rows, "page_id long, html string, `row.x` string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "row.x", "text"]
    assert [r.text for r in got.orderBy("page_id").collect()] == [want for _, want in CASES.values()]
    assert extract_main_text(pages.where("false")).count() == 0
