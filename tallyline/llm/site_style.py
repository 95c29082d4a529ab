"""Main text of web pages, with a style tree of each site to tell its content from its dressing.

Pages of a host are merged into one tree of elements, and two entropies tell how much each
branch varies from page to page. Where a site lays out branches side by side, the one with its
articles is built anew for each page, while menus, adverts and footers keep their form whatever
their words: these are removed. So is a branch anywhere whose content hardly varies. Elements
that name their purpose (menus, adverts, forms and the like) are left out besides, so a host
with a single page is served too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyline.session import work_dir

#: Distinct pages that must show a branch before its variety says anything. Of so few, all must agree for it to be removed.
LEAST_PAGES = 3
#: Entropy of a branch's contents, as a share of the highest possible, below which it is removed.
LEAST_ENTROPY = 0.3
#: Entropy of a branch's presentation, as a share of that of the most varied branch beside it, below which it is removed.
LEAST_VARIETY = 0.5
#: A branch that holds this share of its pages' text or more is what the pages are about.
MAIN_SHARE = 0.4

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")

#: Elements without text of the page whose content is no markup: only their own end tag ends them.
RAW = {"script", "style", "title", "textarea", "iframe", "xmp"}
#: Elements without text of the page that hold other elements and end with their parent at the latest.
UNREAD = {"noscript", "template", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements of running text; they are no branches of the style tree.
FLOW = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "dt", "dd", "td", "th", "tr", "tbody", "br", "hr", "html", "body"}
#: Elements that one of the same kind closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
DRESSING = {"nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}
DRESSING_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar", "form"}
#: Words in a class or id that name a purpose other than content.
DRESSING_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "promoted", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
}


def _attributes(source: str) -> dict[str, str]:
    return {k.lower(): html.unescape(v.strip("\"'")) for k, v in _ATTRIBUTE.findall(source)} if source.strip(" /\n\t") else {}


def _closes_itself(source: str) -> bool:
    """Whether a tag's attributes end in a slash that isn't part of an unquoted value."""
    return source.endswith("/") and not re.search(r"""=\s*[^\s"'>]+/$""", source)


def _is_dressing(name: str, attributes: dict[str, str], in_main: bool) -> bool:
    if name in DRESSING or name == "header" and not in_main or "hidden" in attributes:
        return True
    if not attributes:
        return False
    if attributes.get("role", "").lower() in DRESSING_ROLES or attributes.get("aria-hidden", "").lower() == "true":
        return True
    if "display:none" in attributes.get("style", "").replace(" ", "").lower():
        return True
    words = set(re.split(r"[\s_-]+", f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()))
    return not words.isdisjoint(DRESSING_NAMES) or "header" in words and not in_main


class Block(NamedTuple):
    """A piece of running text and its place in the style tree."""

    text: str
    #: Branches that it lies in, from the outermost.
    branches: tuple[int, ...]
    #: The element that holds it, as its path of tags and classes.
    holder: int
    #: Whether an element around it names a purpose other than content.
    dressing: bool
    #: The article or main element around it, 0 if none.
    main: int


def page_blocks(page: str | None) -> list[Block]:
    """All blocks of text that a page shows, in order. Elements left open end with what contains them.

    Text in an inline element that names its purpose is left out, as such an element is no branch.
    """
    page = page or ""
    stack: list[tuple[str, int, tuple[int, ...], bool, bool, int]] = [("", 0, (), False, False, 0)]
    blocks: list[Block] = []
    waiting: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(waiting)).split())
        if text:
            _, path, branches, _, dressing, main = stack[-1]
            blocks.append(Block(text, branches, path, dressing, main))
        waiting.clear()

    place, size = 0, len(page)
    while place < size:
        tag = _TAG.search(page, place)
        if not stack[-1][3]:
            waiting.append(page[place : tag.start() if tag else size])
        if not tag:
            break
        place = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if name in INLINE and stack[depth][0] not in INLINE and stack[depth][0] not in UNREAD:
                    break
            continue
        if stack[-1][3] or name in UNREAD:
            open_names = [entry[0] for entry in stack]
            drawing = "svg" in open_names and "foreignobject" not in open_names
            if _closes_itself(tag[3]) and (drawing or name in UNREAD):
                continue
            if drawing and name in SELF_CLOSING:  # no drawing holds these, so it was left open
                del stack[open_names.index("svg") :]
        if name in RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, place)
            place = end.end() if end else size
            continue
        if name in VOID:
            continue
        if name in SELF_CLOSING and stack[-1][0] == name:
            stack.pop()
        _, path, branches, skipped, dressing, main = stack[-1]
        attributes = _attributes(tag[3])
        if name not in INLINE:
            path = xxhash.xxh64_intdigest(f"{path}/{name}.{attributes.get('class', '')}") >> 1
            if name not in FLOW:
                branches = (*branches, path)
        if not main and (name in ("article", "main") or attributes.get("role") == "main"):
            main = path
        named = _is_dressing(name, attributes, main != 0)
        skipped = skipped or name in UNREAD or named and name in INLINE
        stack.append((name, path, branches, skipped, dressing or named, main))
    flush()
    return blocks


def without_dressing(blocks: list[Block]) -> list[Block]:
    """Blocks outside elements that name another purpose. If any lies in an article or main element, only such count."""
    plain = [block for block in blocks if not block.dressing]
    return [block for block in plain if block.main] or plain


def text_blocks(page: str | None) -> list[tuple[str, list[int]]]:
    """The blocks of a page by itself that are no dressing, each with its branches of the style tree."""
    return [(block.text, list(block.branches)) for block in without_dressing(page_blocks(page))]


def _digest(parts: Iterable[object]) -> int:
    return xxhash.xxh64_intdigest(" ".join(map(str, parts))) >> 1


def branches_of(blocks: list[Block]) -> list[tuple[int, int, int, int, float, bool]]:
    """(branch, the branch around it, content, presentation, share of the page's text, whether it is layout).

    Content is a hash of the branch's words, presentation one of the elements that hold them. A
    branch is layout if nothing around it is an article or has running text of its own.
    """
    inside: dict[int, list[Block]] = {}
    around: dict[int, tuple[int, ...]] = {}
    running = {block.branches[-1] if block.branches else 0 for block in blocks} | {block.main for block in blocks if block.main}
    for block in blocks:
        for depth, branch in enumerate(block.branches):
            if branch not in around:
                around[branch] = (0, *block.branches[:depth])
            found = inside.setdefault(branch, [])
            if not found or found[-1] is not block:
                found.append(block)
    total = sum(len(block.text) for block in blocks)
    return [
        (branch, around[branch][-1], _digest(b.text for b in found), _digest(b.holder for b in found),
         sum(len(b.text) for b in found) / total, running.isdisjoint(around[branch]))
        for branch, found in inside.items()
    ]


BLOCKS = ArrayType(StructType([StructField("text", StringType()), StructField("branches", ArrayType(LongType()))]))
BRANCHES = "host string, page long, branch long, around long, content long, presentation long, share double, layout boolean"


def branch_entropies(pages: DataFrame) -> DataFrame:
    """Each branch of each host in a table with columns (host, html), and how much it varies.

    Returns (host, branch, around, pages, share, layout, content_entropy, presentation_entropy),
    entropies in nats. Pages of a host with the same text but for their dressing count once,
    however often they were crawled.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, page in zip(batch["host"], batch["html"]):
                blocks = page_blocks(page)
                text = _digest(block.text for block in without_dressing(blocks))
                rows += [(host, text, *branch) for branch in branches_of(blocks)]
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in BRANCHES.split(", ")])

    of_page = F.min(F.struct("around", "content", "presentation", "share", "layout")).alias("it")
    distinct = pages.mapInPandas(read, BRANCHES).groupBy("host", "page", "branch").agg(of_page)
    forms = F.explode(F.array(
        F.struct(F.lit(True).alias("is_content"), F.col("it.content").alias("form")),
        F.struct(F.lit(False).alias("is_content"), F.col("it.presentation").alias("form")))).alias("of")
    seen = distinct.select("host", "branch", "it", forms).groupBy("host", "branch", "of").agg(
        F.count(F.lit(1)).alias("n"), F.sum("it.share").alias("share"), F.min("it.around").alias("around"),
        F.min("it.layout").alias("layout"))

    def entropy(of: Column) -> Column:
        return F.log(F.sum(F.when(of, F.col("n")))) - F.sum(F.when(of, F.col("n") * F.log("n"))) / F.sum(F.when(of, F.col("n")))

    content = F.col("of.is_content")
    return seen.groupBy("host", "branch").agg(
        F.min("around").alias("around"), F.sum(F.when(content, F.col("n"))).alias("pages"),
        (F.sum("share") / F.sum("n")).alias("share"), F.min("layout").alias("layout"),
        entropy(content).alias("content_entropy"), entropy(~content).alias("presentation_entropy"))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(host, dull) of a table with columns (host, html): branches that tell nothing about the single page.

    These are branches whose content hardly varies on the host, and layout whose presentation
    varies much less than that of the most varied layout beside it.
    """
    known = branch_entropies(pages).where(F.col("pages") >= LEAST_PAGES)
    most = F.max(F.when(F.col("layout"), F.col("presentation_entropy"))).over(Window.partitionBy("host", "around"))
    repeated = F.col("content_entropy") < LEAST_ENTROPY * F.log("pages")
    uniform = F.col("layout") & (F.col("presentation_entropy") < LEAST_VARIETY * F.col("most"))
    return known.withColumn("most", most).where((F.col("share") < MAIN_SHARE) & (repeated | uniform)).groupBy("host").agg(F.collect_set("branch").alias("dull"))


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html_column: str = "html",
              by_name: bool = True) -> DataFrame:
    """(key, url, text, n_chars) of every page: its main text, blocks in page order joined by one space.

    With `by_name` off, the style tree alone decides, whatever elements are called. Null and empty pages have an empty text. Pages without a host form a site of their own.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.col(html_column).alias("html"))
    folder = work_dir(pages.sparkSession, "site-styles")
    unimportant_branches(rows.select("host", "html")).write.parquet(folder)
    styles = pages.sparkSession.read.parquet(folder)  # its size is known, so it is broadcast only if small

    @F.pandas_udf(BLOCKS)
    def blocks(html_texts: pd.Series) -> pd.Series:
        choose = without_dressing if by_name else list
        return html_texts.map(lambda page: [{"text": b.text, "branches": b.branches} for b in choose(page_blocks(page))])

    kept = F.filter("blocks", lambda b: F.col("dull").isNull() | ~F.arrays_overlap(b.branches, F.col("dull")))
    text = F.array_join(F.transform(kept, lambda b: b.text), " ")
    return rows.select("key", "url", "host", blocks("html").alias("blocks")).join(styles, "host", "left").select(
        F.col("key").alias(key), F.col("url").alias(url), text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
