"""Main-text extraction from web pages with a site style tree.

Pages of one host are merged into a tree of style nodes (the path of tags and
classes from the body). A node matters when what it shows differs from page to
page: its importance is the larger of two normalised entropies, that of its
content and that of its presentation (the layout of its children). Menus,
adverts and footers draw on a few variants and score low; their branches are
removed from every page. Inside an article that takes more than repetition: the
branch must also consist mostly of links wherever it is seen, or have a name
that speaks of menus, adverts and the like. Paragraphs, quotes, code and tables
of an article always stay. Nodes that a host shows once or twice are judged by
the tree of all hosts. Copies and later versions of a page count once, so they
cannot make an article look like a menu.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm.batches import materialize
from faresight.sources.tables import read_table

MIN_IMPORTANCE = 0.5
# What a node needs whose name speaks of menus, adverts and the like.
MIN_NAMED_IMPORTANCE = 0.8
# A node is kept if contents of a single page are this frequent, measured by its most common content.
MAX_UNIQUE = 0.05
# Modulus and base of the running hash of a page's text.
PRIME, BASE = (1 << 61) - 1, 0x1E3779B97F4A7C15

# Tags that do not end a block of text, tags without content, and tags whose content is not markup.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript textarea title template iframe svg select".split())
# Branches that are never part of an article by their tag, and names that make it less likely.
OUTSIDE = frozenset("head nav footer aside form button dialog menu".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "social sponsored subscribe widget complementary contentinfo".split())
# Names of what differs from page to page as articles do, so that no importance tells it apart. They decide
# alone, but only as a whole name: "comments" or "comments-area", not "comments-open".
VARYING_NAMES = frozenset(
    "ad ads advert advertisement breadcrumb breadcrumbs comment comments disqus pagination related replies sponsored "
    "navigation complementary contentinfo".split())
PLACE_NAMES = frozenset("area block bottom box container inner left list outer right section top wrap wrapper".split())
MAIN = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Inside an article these are never judged themselves; they stay or go with the section or list they belong to.
PARTS = HEADINGS | frozenset("blockquote caption dd dt figcaption figure li p pre table tbody td tfoot th thead tr".split())
# What is counted of a style node: its contents, its layouts, and that it holds prose of an article.
CONTENT, LAYOUT, PROSE = range(3)
# Elements that hold the article and are never judged themselves.
FRAME = MAIN | {"html", "body"}

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+[^>]*)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""(?<![-\w])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Node:
    """An open element: its style node, how much text came before it and the layout of its children.

    ``outside`` says that its tag or name rules it out, ``dropped`` that the
    style tree does, and ``linked`` that it lies in a link. ``sizes`` are the
    characters of all text and of link text before it.
    """

    __slots__ = ("tag", "style", "outside", "dropped", "main", "linked", "start", "sizes", "layout")

    def __init__(self, tag: str, style: int, outside: bool, dropped: bool, main: bool, linked: bool, start: int, sizes: tuple[int, int]):
        self.tag, self.style, self.outside, self.dropped = tag, style, outside, dropped
        self.main, self.linked, self.start, self.sizes = main, linked, start, sizes
        self.layout = 0


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), seed) >> 1


@lru_cache(maxsize=1 << 14)
def _names(attributes: str, main: bool) -> tuple[str, bool, bool]:
    """The words of an element's names, whether they rule it out, and whether they speak against it.

    Inside an article an id is an anchor for links and says nothing of the kind.
    """
    words, out, against = set(), False, False
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            parts = set(re.split(r"[^a-z]+", name)) - {""}
            words |= parts
            if not (main and kind.lower() == "id"):
                out = out or bool(parts & VARYING_NAMES) and parts <= VARYING_NAMES | PLACE_NAMES
                against = against or bool(parts & OUTSIDE_NAMES)
    return " ".join(sorted(words)), out, against


def parse(page: str, dropped: frozenset[int] = frozenset()) -> tuple[list[tuple[str, bool, bool, bool]], list[tuple[int, int, int, bool]]]:
    """Text pieces (text, inside main, outside, dropped) in page order, and closed style nodes (style, content, layout, prose).

    ``prose`` marks a node of an article that neither consists mostly of links
    nor has a name that speaks against it.

    Unclosed and misnested tags are closed by their parents. A block's end
    appears as a piece holding one space.
    """
    pieces: list[tuple[str, bool, bool, bool]] = []
    sums = [0]  # the running hash after every piece that is not blank
    closed: list[tuple[int, int, int, bool]] = []
    sizes = (0, 0)
    stack = [Node("", 0, False, False, False, False, 0, sizes)]

    def close(count: int) -> None:
        for _ in range(count):
            node = stack.pop()
            judged = node.tag not in INLINE and node.tag not in FRAME and not (node.main and node.tag in PARTS)
            if judged and not node.outside and (size := len(sums) - 1 - node.start):
                content = (sums[-1] - sums[node.start] * pow(BASE, size, PRIME)) % PRIME
                every, linked = sizes[0] - node.sizes[0], sizes[1] - node.sizes[1]
                closed.append((node.style, content, node.layout, node.main and not node.style & 1 and 2 * linked <= every))

    def text(part: str) -> None:
        nonlocal sizes
        if part:
            top = stack[-1]
            part = html.unescape(part)
            pieces.append((part, top.main, top.outside, top.dropped))
            if words := " ".join(part.split()):
                sums.append((sums[-1] * BASE + _hash(words)) % PRIME)
                sizes = sizes[0] + len(words), sizes[1] + len(words) * top.linked

    at = 0
    while (found := MARKUP.search(page, at)) is not None:
        text(page[at: found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag not in INLINE:
            pieces.append((" ", stack[-1].main, stack[-1].outside, stack[-1].dropped))
        if found[1]:
            depth = next((i for i in range(1, len(stack)) if stack[-i].tag == tag), 0)
            close(depth)
        elif tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag in ("p", "li"):
                depth = next((i for i in range(1, len(stack)) if stack[-i].tag not in INLINE), 0)
                close(depth if depth and stack[-depth].tag == tag else 0)
            parent = stack[-1]
            words, out, against = _names(found[3], parent.main) if "=" in found[3] else ("", False, False)
            named = tag not in FRAME and tag not in HEADINGS
            # The lowest bit of a style node says that its name speaks against it.
            style = _hash(f"{tag} {words}", parent.style) & ~1 | (named and against) if tag not in INLINE else parent.style
            parent.layout = _hash(tag, parent.layout)
            outside = (parent.outside or tag in OUTSIDE or named and out or tag == "header" and not parent.main)
            # An article stays even where the branch around it is dropped.
            gone = tag not in FRAME and (parent.dropped or style in dropped and not (parent.main and tag in PARTS))
            stack.append(Node(tag, style, outside, gone, parent.main or tag in MAIN, parent.linked or tag == "a", len(sums) - 1, sizes))
    text(page[at:])
    close(len(stack) - 1)
    return pieces, closed


def main_text(page: str, dropped: frozenset[int] = frozenset()) -> str:
    """The article of a page: its main element if it has one with text, else all that is not removed.

    A main element that the style tree would empty stays whole.
    """
    pieces, _ = parse(page, dropped)
    for main_only, tree in ((True, True), (True, False), (False, True)):
        found = " ".join("".join(text for text, main, outside, gone in pieces
                                 if not outside and not (tree and gone) and (main or not main_only)).split())
        if found:
            return found
    return ""


PAGE_TREE = "row long, host string, address string, copy long, nodes array<struct<style:long,kind:int,value:long>>"


def _page_trees(batches) -> Iterator[pa.RecordBatch]:
    """The style nodes of every page, each content and layout once, and a hash of the page's whole text."""
    for batch in batches:
        copies, nodes, ends = [], [], [0]
        for page in batch["html"].to_pylist():
            pieces, closed = parse(page)
            copies.append(_hash(" ".join("".join(p[0] for p in pieces).split())))
            nodes += {counted for style, content, layout, prose in closed
                      for counted in ((style, CONTENT, content), (style, LAYOUT, layout), *([(style, PROSE, 0)] if prose else []))}
            ends.append(len(nodes))
        columns = list(zip(*nodes)) or [(), (), ()]
        types = {"style": pa.int64(), "kind": pa.int32(), "value": pa.int64()}
        flat = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["host"], batch["address"], pa.array(copies, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], ["row", "host", "address", "copy", "nodes"])


def _distinct_pages(trees: DataFrame) -> DataFrame:
    """One row for each page of a host: (row, leads), ``leads`` for one host of those that show the same page.

    Pages with equal text are copies, pages with equal addresses are versions.
    """
    texts = trees.groupBy("host", "copy").agg(F.min(F.struct("row", "address")).alias("first")).select("copy", "first.*")
    pages = texts.groupBy(F.coalesce("address", F.col("copy").cast("string"))).agg(
        F.min(F.struct("row", "copy")).alias("first")).select("first.*")
    leads = pages.groupBy("copy").agg(F.min("row").alias("row")).select("row", F.lit(1).alias("leads"))
    return pages.select("row").join(leads, "row", "left").select("row", F.coalesce("leads", F.lit(0)).alias("leads"))


def _unimportant(counts: DataFrame, keys: list[str]) -> DataFrame:
    """How often each style node was seen, and whether both entropies are low and it never held prose of an article.

    One more page with a content of its own is assumed, so that one or two
    sightings never make a node unimportant and no least number is needed.
    """
    n = F.col("n")
    least = F.when(F.first("style").bitwiseAND(F.lit(1)) == 1, MIN_NAMED_IMPORTANCE).otherwise(MIN_IMPORTANCE)
    entropy = counts.groupBy(*keys, "kind").agg(
        F.sum("n").alias("seen"), F.sum(n * F.log2(n)).alias("spread"),
        (F.count_if(n == 1) / F.max("n")).alias("unique")).withColumn(
        "importance", 1 - F.col("spread") / (F.col("seen") + 1) / F.log2(F.col("seen") + 1))
    return entropy.groupBy(*keys).agg(
        F.max("seen").alias("seen"),
        ((F.max(F.when(F.col("kind") != PROSE, F.col("importance"))) < least) & (F.max(F.when(F.col("kind") == CONTENT, F.col("unique"))) < MAX_UNIQUE)
         & (F.count_if(F.col("kind") == PROSE) == 0)).alias("low"))


def low_importance_nodes(pages: DataFrame) -> DataFrame:
    """For each host, the style nodes to remove: (host, dropped). ``pages`` has url, host and html."""
    # Written once, since parsing the pages is the costly part; so are the counts, which three aggregations read.
    trees = materialize(pages.select(
        F.monotonically_increasing_id().alias("row"), "host", F.regexp_replace("url", "#.*", "").alias("address"), "html").mapInArrow(
        _page_trees, PAGE_TREE), "page-trees")
    counts = materialize(trees.join(_distinct_pages(trees), "row").select("host", "leads", F.inline("nodes")).groupBy(
        "host", "style", "kind", "value").agg(F.count("*").alias("n"), F.sum("leads").alias("leads")), "style-counts")
    everywhere = _unimportant(counts.where("leads > 0").groupBy("style", "kind", "value").agg(F.sum("leads").alias("n")), ["style"])
    own = _unimportant(counts, ["host", "style"])
    verdict = own.join(everywhere.select("style", F.col("low").alias("low_everywhere")), "style", "left")
    low = F.col("low") | (F.col("seen") <= 2) & F.coalesce("low_everywhere", F.lit(False))
    return verdict.where(low).groupBy("host").agg(F.collect_set("style").alias("dropped"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by one space in page order. Null or empty
    pages, and pages without an article, give an empty text. Pages whose url
    is null or has no host share one style tree. Repeated rows give repeated
    results; extra columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z]+://([^/?#:]+)", 1)).alias("host"))
    dropped = materialize(low_importance_nodes(rows.select("url", "host", "html")), "style-trees")

    def run(batches):
        for batch in batches:
            texts = [main_text(page, frozenset(gone or ())) for page, gone in
                     zip(batch["html"].to_pylist(), batch["dropped"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.join(dropped, "host", "left").select("page_id", "url", "html", "dropped").mapInArrow(
        run, f"page_id {id_type}, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
