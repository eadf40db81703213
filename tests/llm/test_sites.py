import pytest
from pyspark.sql import functions as F

from earshot.llm.sites import extract_main_text, frame_branches, main_text

ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></ul></nav><div class="ad">Buy &amp; save</div><!-- <p>gone</p> -->
<article><header><h1>A  title</h1></header><p><b>Bo</b>ld &amp; &lt;plain&gt;<br>line<p>a < b
and more</p><aside>See also</aside><p>See <span class="ad">Buy this</span> it</p><form><p>Mail</p></form>
<div class="comments"><article><p>First!</p></article></div></article><footer>&copy; 2020</footer></body></html>"""


def test_markup_names_the_article():
    assert main_text(ARTICLE, set()) == "A title Bold & <plain> line a < b and more See it"


LONG = "The main text of this page is longer than the rest."


@pytest.mark.parametrize(
    "html",
    [
        f'<article class="post has-sidebar category-social"><p>{LONG}</p></article>',
        f'<div class="has-sidebar"><article class="post">{LONG}</article><div class="sidebar"><article>Short</article></div></div>',
        f'<article class="tag-ads">{LONG}</article><div class="related-posts"><article>{LONG} Or so.</article></div>',
        f'<div id="page" class="with-banner"><div class="no-menu"><p>{LONG}</p><div class="menu">Home</div></div></div>',
        f'<main class="widget-layout">{LONG}</main><div class="comments"><article class="comment-body">{LONG * 3}</article></div>',
        f'<div class="text">{LONG}</div><div class="comments"><article>{LONG * 3}</article></div>',
        f'<article>{LONG}</article><article class="comment">First!</article><div class="ad">{LONG * 3}</div>',
    ],
)
def test_class_words_never_remove_the_main_text(html):
    assert main_text(html, set()) == LONG


def test_adverts_beside_an_empty_article_stay_out():
    assert main_text('<div class="ad">Buy this</div><article></article>', set()) == ""


def test_deeply_nested_pages(spark):
    html = "".join(f"<div>text {i}" for i in range(4000))
    pages = spark.createDataFrame([(i, "http://deep.example/", html + f"<p>{i}") for i in range(2)], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert texts == {i: " ".join([*(f"text {n}" for n in range(4000)), str(i)]) for i in range(2)}
    assert main_text("<div>" * 100_000 + "end", set()) == "end"


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("only text", "only text"),
        ("<p>open <b>ends", "open ends"),
        ("</p></div>a<div", "a"),
        ("<a title='x > y'>link</a>text", "linktext"),
        ("<p>a</p><script>never closed <p>b", "a"),
        ("<td>a<td>b", "a b"),
        ("<p>a&nbsp;&#8364;&bogus;</p>", "a €&bogus;"),
        ("<article>one</article><p>between</p><article>two</article>", "one two"),
        ('<p "' + "<a '" * 20000, ""),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html, set()) == text


def _page(i, body):
    return f"<html><body><div><div class='top'>All our pages say this</div><div class='text'><p>{body} {i}</p></div></div></body></html>"


def test_site_tree_finds_unmarked_frames(spark):
    rows = [(i, f"http://Site.example/{i}", _page(i, "news")) for i in range(8)]
    rows += [(100 + i, f"http://copies.example/{i}", _page(0, "the same")) for i in range(5)]
    rows += [(200, "http://alone.example/", _page(9, "one")), (201, None, _page(10, "none")), (202, "not a url", None), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"host": F.lit(1), "branches": F.lit("x")})
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    frame = "All our pages say this"
    expected = [(0, "news 0"), *((i, f"news {i}") for i in range(8))]
    expected += [(100 + i, f"{frame} the same 0") for i in range(5)]
    expected += [(200, f"{frame} one 9"), (201, f"{frame} none 10"), (202, "")]
    assert got == expected


def test_repeated_rules_outweigh_no_page(spark):
    """Texts that every page repeats go, however little else a page says."""
    rules = "".join(f"<p>House rule number {n}</p>" for n in range(4))
    rows = [(i, "http://short.example/", f"<article><h1>Title {i}</h1><p>One sentence {i}.</p>{rules}</article>") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {i: f"Title {i} One sentence {i}." for i in range(6)}


def test_articles_that_recur_on_a_site_stay(spark):
    rows = [(i, "http://site.example/", ARTICLE) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert frame_branches(pages).count() == 1
    assert {r.text for r in extract_main_text(pages).collect()} == {main_text(ARTICLE, set())}
    assert extract_main_text(pages.limit(0)).collect() == []


def test_site_tree_judges_text_beside_and_in_articles(spark):
    cards = "<div class='row'><article><h2>Latest</h2><p>Same teaser</p></article></div>"
    beside = "<div class='top'>All our pages say this</div><div class='text'><p>story {0}</p><p>more {0}</p></div>" + cards
    within = "<article><h1>title {0}</h1><p>story {0}</p><p>We may earn money from links</p></article><div>Open daily</div>"
    rows = [(i, "http://beside.example/", beside.format(i)) for i in range(5)]
    rows += [(10 + i, "http://within.example/", within.format(i)) for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {i: f"story {i} more {i}" for i in range(5)} | {10 + i: f"title {i} story {i}" for i in range(5)}
