"""Extract the main text of web pages with a style tree for each site.

The element trees of all pages of a host are merged: a node is the chain of
tags and classes that leads to it, and it remembers in how many pages each
arrangement of its children and each text beneath it occurs.  A node whose
arrangement and texts vary between pages is content; one that says the same
everywhere is part of the site's frame.  Both are measured by entropy.  Each
page then loses its branches of low importance, and single texts that most
pages repeat in the same place.

What a page's own markup says about a branch comes first: scripts, menus,
footers, forms, adverts, notices and comments go.  Words in a class are weak
evidence, as a layout may be called ``has-sidebar``, so they never remove the
branch that holds the page's main text.  Where the markup names an article,
other branches stay if the site's tree shows that they are content; those that
too few pages have to tell go.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Set
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.textbuf import written

# A branch below this importance is part of the site's frame, if the host has enough pages with it to tell.
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 3

# What the texts count for in a node's importance; the rest is for the arrangement of its children.
CONTENT_SHARE = 0.9

# Elements nested deeper than this count as neighbors, which bounds the work for each text.
MOST_LEVELS = 40

_ATTRIBUTES = r"""(?:[^"'>]++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+(?:>|\Z)"""
# Elements whose content is not markup, comments and declarations, and other tags.
_TOKEN = re.compile(
    rf"<(script|style|textarea|title|iframe|noembed|noframes|xmp)(?=[\s/>]){_ATTRIBUTES}(?s:.*?)(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<!--(?s:.*?)(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})",
    re.IGNORECASE,
)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FRAME_TAGS = frozenset(
    "head nav footer aside form dialog menu button select option noscript template object svg canvas audio video".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
# Flowing text of an article: all its paragraphs are one branch, so its texts are judged one by one instead.
_FLOW_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption caption header".split())

# Words in a class, id or role that name a part of the frame.
_FRAME_WORDS = frozenset(
    """
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies disclaimer footer gdpr login
    menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related
    search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget
    """.split()
)
_COMMENT_WORDS = frozenset("comment comments replies respond".split())
_HEADER_WORDS = frozenset("header masthead topbar".split())
_NAMED = re.compile(r"""(?:^|\s)(class|id|role|itemprop|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)

# Open elements that a new one ends, and those that shield outer ones from it.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}


@functools.lru_cache(100_000)
def _role(tag: str, attributes: str) -> tuple[str, bool, bool, bool, bool]:
    """``(name, frame, doubtful, header, article)``: a node's name in the tree, and what its markup says it is.

    ``doubtful`` nodes are part of the frame by a word in their class, id or role alone.
    """
    named = {k.lower(): v.strip("\"'").lower() for k, v in _NAMED.findall(attributes)}
    names = " ".join(named.get(k, "") for k in ("class", "id", "role"))
    words = set(re.findall(r"[a-z]+", names))
    article = tag in _ARTICLE_TAGS or named.get("role") in _ARTICLE_TAGS or named.get("itemprop") == "articlebody"
    hidden = "hidden" in named or named.get("aria-hidden") == "true"
    if article:  # an article's class lists its topics and layout, so only a whole name tells
        words = set(re.split(r"[\s_-]+(?:body|content)\b|\s+", names))
    elif tag in ("html", "body"):
        words = set()
    frame = tag in _FRAME_TAGS or hidden or bool(words & _COMMENT_WORDS)
    header = tag == "header" or bool(words & _HEADER_WORDS)
    return f"{tag}.{named.get('class', '')}", frame, bool(words & _FRAME_WORDS), header, article and not frame


class _Node:
    __slots__ = ("tag", "path", "parent", "level", "frame", "doubts", "article", "flow", "children")

    def __init__(self, tag: str, name: str, parent: _Node | None) -> None:
        self.tag, self.parent, self.children = tag, parent, []
        self.path = xxhash.xxh64_intdigest(f"{parent.path if parent else ''}/{name}") - (1 << 63)
        self.level = parent.level + 1 if parent else 0
        self.frame = parent.frame if parent else False
        self.doubts: tuple[_Node, ...] = parent.doubts if parent else ()  # doubtful branches around it, the outermost first
        self.article = parent.article if parent else False
        self.flow = False


def _trusted(blocks: list[tuple[str, _Node]], articles: list[_Node]) -> list[tuple[str, _Node]]:
    """The blocks outside doubtful branches.

    A doubtful branch with most of the text is no part of the frame, unless the page has an article outside of all such branches.
    """
    sizes: dict[int, int] = {}
    for said, node in blocks:
        for branch in node.doubts:
            sizes[id(branch)] = sizes.get(id(branch), 0) + len(said)
    most = sum(len(said) for said, _ in blocks) / 2
    cleared: set[int] = set()
    outside = lambda node: all(id(branch) in cleared for branch in node.doubts)
    for branch in sorted({id(b): b for _, node in blocks for b in node.doubts}.values(), key=lambda b: b.level):
        if any(map(outside, articles)):
            break
        if sizes[id(branch)] > most:
            cleared.add(id(branch))
    return [(said, node) for said, node in blocks if outside(node)]


def read_page(html: str) -> list[tuple[str, _Node]]:
    """The page's blocks of text in order, each with the element that holds it."""
    root = node = _Node("", "", None)
    blocks: list[tuple[str, _Node]] = []
    articles: list[_Node] = []
    text: list[str] = []

    def close_block() -> None:
        said = " ".join(unescape("".join(text)).split())
        if said:
            blocks.append((said, node))
        text.clear()

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at and not node.frame:
            text.append(html[at : token.start()])
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag in ("br", "hr"):
            text.append(" ")
        if tag in _VOID:
            continue
        if tag in _INLINE:
            # An inline element is only followed where its markup takes it out of the text.
            if not token[2] and any(_role(tag, token[4] if tag != "a" else "")[1:3]) or node.tag in _INLINE:
                if token[2]:
                    if node.tag == tag:
                        node = node.parent
                else:
                    inner = _Node(tag, tag, node)
                    inner.frame = True
                    node = inner
            continue
        close_block()
        while node.tag in _INLINE:  # left open
            node = node.parent
        if token[2]:
            up = node
            while up.parent and up.tag != tag:
                up = up.parent
            if up.parent:
                node = up.parent
            continue
        ends, shields = _CLOSES.get(tag, ({"p"}, {"button", "td", "th", "object"}))
        up = node
        while up.parent and up.tag not in ends and up.tag not in shields:
            up = up.parent
        if up.tag in ends:
            node = up.parent
        name, frame, doubtful, header, article = _role(tag, token[4])
        outer = node if node.level < MOST_LEVELS else node.parent
        outer.children.append(name)
        inner = _Node(tag, name, outer)
        inner.frame |= node.frame or frame or (tag == "header" and not node.article)
        if doubtful or (header and not node.article):
            inner.doubts = (*node.doubts, inner)
        inner.article |= article
        if article and not inner.frame:
            articles.append(inner)
        inner.flow = node.article and (node.flow or node.tag in _ARTICLE_TAGS) and tag in _FLOW_TAGS or article
        node = inner
    if at < len(html) and not node.frame:
        text.append(html[at:])
    close_block()
    return _trusted(blocks, articles)


def _mark(said: str) -> int:
    return xxhash.xxh64_intdigest(said) - (1 << 63)


def _ancestors(node: _Node) -> Iterator[_Node]:
    while node.parent:
        yield node
        node = node.parent


def _host(pages: DataFrame):
    return F.lower(F.regexp_extract(F.col("url").cast("string"), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\s]+)", 1))


def frame_branches(pages: DataFrame) -> DataFrame:
    """``host, branches, content``: the nodes of each site's tree whose importance is low, and the others.

    Only nodes that at least ``LEAST_PAGES`` pages of the host have are judged.
    ``branches`` also has the texts that most pages with a node repeat there,
    each as the exclusive or of the node and the text's hash.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [])
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts, styles = set(), {}
                for said, node in read_page(html):
                    mark = _mark(said)
                    for up in _ancestors(node):
                        texts.add((up.path, True, mark))
                        styles[id(up)] = up
                arranged: dict[int, list[str]] = {}
                for up in styles.values():
                    arranged.setdefault(up.path, []).extend(dict.fromkeys(up.children))
                texts |= {(path, False, _mark("/".join(x))) for path, x in arranged.items()}
                for path, is_text, mark in texts:
                    for column, x in zip(rows, (host, path, is_text, mark)):
                        column.append(x)
            kinds = (pa.string(), pa.int64(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(rows, kinds)], ["host", "branch", "is_text", "mark"])

    sited = pages.select(_host(pages).alias("host"), F.col("html").cast("string").alias("html"))
    sited = sited.where((F.col("host") != "") & (F.col("html") != ""))
    marks = sited.mapInArrow(merge, "host string, branch long, is_text boolean, mark long")
    marks = written(marks.groupBy("host", "branch", "is_text", "mark").agg(F.count(F.lit(1)).alias("k")), "site-marks")
    k, is_text = F.col("k"), F.col("is_text")
    nodes = marks.groupBy("host", "branch").agg(
        F.sum(F.when(~is_text, k)).alias("pages"),
        F.sum(F.when(~is_text, k * F.ln(k))).alias("alike"),
        F.sum(F.when(is_text, k)).alias("texts"),
        F.sum(F.when(is_text, k * F.ln(k))).alias("repeated"),
    )
    most = F.ln("pages")
    varied = 1 - F.col("alike") / (F.col("pages") * most)  # entropy of the arrangements
    fresh = 1 - F.col("repeated") / (F.col("texts") * most)  # one minus the texts' mean entropy over pages
    low = (1 - CONTENT_SHARE) * varied + CONTENT_SHARE * fresh < LEAST_IMPORTANCE
    judged = written(nodes.where(F.col("pages") >= LEAST_PAGES).select("host", "branch", "pages", low.alias("low")), "site-nodes")
    repeated = (
        marks.where(is_text & (k >= LEAST_PAGES))
        .join(judged.select("host", "branch", "pages"), ["host", "branch"])
        .where(2 * k > F.col("pages"))
        .select("host", F.col("branch").bitwiseXOR(F.col("mark")).alias("branch"), F.lit(True).alias("low"))
    )
    return judged.select("host", "branch", "low").unionByName(repeated).groupBy("host").agg(
        F.collect_list(F.when(F.col("low"), F.col("branch"))).alias("branches"),
        F.collect_list(F.when(~F.col("low"), F.col("branch"))).alias("content"),
    )


def main_text(html: str, frame: set[int], content: Set[int] = frozenset()) -> str:
    """A page's text without its frame; ``frame`` and ``content`` are the site's branches of low and of high importance."""
    blocks = read_page(html)
    around = {id(up) for _, node in blocks if node.article for up in _ancestors(node)}
    if around:  # a branch that holds an article says nothing about the text beside it
        blocks = [
            (said, node)
            for said, node in blocks
            if node.article or any(up.path in content and (up is node or id(up) not in around) for up in _ancestors(node))
        ]
    kept = [x for x in blocks if not any(up.path in frame and not up.flow for up in _ancestors(x[1]))] or blocks
    own = [x for x in kept if x[1].path ^ _mark(x[0]) not in frame]
    # A page with nothing of its own is a copy of others, and whole.
    return " ".join(said for said, _ in own or kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space.  A null or empty page has an
    empty text.  Pages without a host are judged by their own markup alone.  A
    page whose every branch recurs all over its site keeps them all, as copies
    of one page do.
    """
    # A row for each host; Spark sends the table to all tasks if it is small, and else joins by host.
    frames = written(frame_branches(pages), "site-frames").withColumnRenamed("host", "_host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites: dict[str, tuple[set[int], set[int]]] = {}
            texts = []
            for row, (html, host) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                if host not in sites:
                    sites[host] = set(batch.column(4)[row].as_py() or ()), set(batch.column(5)[row].as_py() or ())
                texts.append(main_text(html or "", *sites[host]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    own = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), _host(pages).alias("_host"))
    kind = pages.schema["page_id"].dataType.simpleString()
    joined = own.join(frames, "_host", "left").select("page_id", "url", "html", "_host", "branches", "content")
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string")
