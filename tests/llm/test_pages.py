"""Main text of pages and judging of addresses."""

from __future__ import annotations

import tracemalloc

from ticktape.llm.page_text import extract_main_text, main_text
from ticktape.llm.url_filter import canonical, judge_urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x = "</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu, a long one. With much text, and more of it.</a></li></ul></nav>
<div class="cookie-notice">We use cookies, as everybody does. You may agree.</div><div class="ad">Buy now, and buy more!</div>
<div id="content"><h1>News &amp; more</h1><p>First   line,
 with <b>bold</b> words, and more of them.<br>Next line.<p>Short.</p><ul><li>One<li>Two</ul></div>
<div class="comments"><p>Great article, thanks, I liked it, much more than all the others, to be frank.</p></div>
<form><p>Your name, please.</p></form><aside>Elsewhere, too.</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark):
    want = "News & more\n\nFirst line, with bold words, and more of them. Next line.\n\nShort.\n\nOne\n\nTwo"
    assert main_text(PAGE) == want
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<nav>Menu</nav>", "x"), (5, "u", "no tags", "x"),
            (6, "u", "<p>" + "long text, " * 50_000, "x"), (7, "u", "<article><p>cut in a ta<b", "x")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[1] == (want, len(want))
    assert [got[i][0] for i in (2, 3, 4, 5)] == ["", "", "", "no tags"]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert got[6][1] == 549_999 and got[7][0] == "cut in a ta"


def test_an_article_in_unequal_parts_is_whole():
    long = "A long sentence, with much to say, and more of it to come. " * 6
    intro = "An introduction, which says what follows, and why. " * 5
    parts = {
        "list": f"<p>{intro}</p><ul>" + f"<li>{long}</li>" * 5 + "</ul>",
        "sections": f'<div id="one">{f"<p>{long}</p>" * 6}</div><div id="two"><p>{intro}</p></div>',
        "quotation": f"<blockquote><p>{intro}</p></blockquote><div>{f'<p>{long}</p>' * 6}</div>",
    }
    for name, body in parts.items():
        text = main_text(f'<body><nav>Menu</nav><div class="post">{body}</div><footer>End</footer></body>')
        assert text.count(intro.strip()) == 1 and text.count(long.strip()) >= 5 and "Menu" not in text, name


def test_names_drop_nothing_of_an_article():
    long = "<p>" + "A long sentence, with much to say, and more of it to come. " * 6 + "</p>"
    menu, comments = "<nav><a href='/'>Menu</a></nav>", f'<div id="comments"><h3>Comments</h3>{long.replace("long", "silly") * 3}</div>'
    for start, end, kept in [
        ('<div class="content no-sidebar">', "</div>", ""), ('<div class="content-sidebar-wrap">', '<div class="sidebar">Side</div></div>', ""),
        ('<article><header class="entry-header"><h1>Title</h1></header>', "</article>", "Title"),
        ("<article>", '<section id="legal"><p>Legal matters.</p></section></article>', "Legal matters."),
        ('<main><div class="notice"><p>Notice this.</p></div>', "</main>", "Notice this."),
    ]:
        text = main_text(f'<body><header>Site</header>{menu}<div class="ad">Buy!</div>{start}{long * 4}{end}{comments}<div class="copyright">Me</div></body>')
        assert text.count("A long sentence") == 24 and kept in text, (start, text[:200])
        assert not any(word in text for word in ("silly", "Menu", "Buy", "Side", "Site", "Me\n", "Comments")), (start, text)


def test_deep_pages_take_little_memory_and_time():
    page = "<div>a" * 50_000 + "</b></i></p></span>" * 50_000
    tracemalloc.start()
    assert main_text(page).count("a") > 0
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


def test_judged_urls(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/": "block"}
    urls = ["https://A.Example.ORG/es/7", "http://example.org/en/12?x=1", "http://example.org/en/2", "http://example.org", "http://notexample.org/es/1",
            "http://shop.net/a?utm_source=f&b=1&a=2#top", "http://shop.net/a?b=1", "http://x.com/a", None, "", "nothing", "a://b://c/d", "http://shop.net/a?utm_source=f&b=1&a=2#top"]
    pages = spark.createDataFrame([(i, u, "r", "v") for i, u in enumerate(urls)], "page_id long, url string, rule string, hit string")
    listed = spark.createDataFrame([("https://www.shop.net/a/?a=2&b=1",), ("http://example.org/en/2",), (None,), ("",)], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules, listed).collect()}
    assert got == {
        0: ("a.example.org", "/es/7", "example.org/es/", "block"), 1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "/en/2", "org/", "allow"), 3: ("example.org", "", None, "allow"), 4: ("notexample.org", "/es/1", "org/", "allow"),
        5: ("shop.net", "/a", None, "block"), 6: ("shop.net", "/a", None, "allow"), 7: ("x.com", "/a", "com/", "block"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("", "", None, "allow"), 11: ("b:", "//c/d", None, "allow"),
        12: ("shop.net", "/a", None, "block")}
    assert judge_urls(pages.limit(0), rules, listed.limit(0)).count() == 0
    assert spark.createDataFrame([("HTTP://WWW.A.b/x//?ref=1#f",)], "u string").select(canonical("u")).first()[0] == "a.b/x"
