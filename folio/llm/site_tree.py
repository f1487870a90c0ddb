"""Main text of web pages, with the help of a style tree of each site.

Pages of one host share a template.  Merged by their element paths, their trees show which branches
look and read alike on page after page: those have low entropy in their child elements and in their
text, hold no news of their own, and are cut from each page.  Elements that say what they are, such
as ``nav``, ``footer`` or ``class="comments"``, are cut on any page.  Being in an ``article`` or in
``main`` makes a branch more important, but does not decide alone.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from folio.llm.stored import stored
from folio.llm.url_rules import url_host

#: Elements whose text is never part of an article.
NOISE = frozenset("head nav footer aside form script style noscript template button select textarea iframe svg dialog menu object audio video canvas".split())
#: Elements that run within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content has no markup.
RAW = frozenset("script style title textarea noscript iframe xmp".split())
#: An element of a group ends an open one of the same group, up to the element that holds both.
SIBLINGS = {tag: (group.split(), holders.split()) for group, holders in (
    ("p", "article main section div td th li blockquote body"), ("li", "ul ol menu"), ("dt dd", "dl"), ("tr", "table"), ("td th", "tr table"), ("option", "select"))
    for tag in group.split()}
#: Elements in front of which an open paragraph ends.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Words of a class, id or role that mark what surrounds an article.
NOISE_NAMES = re.compile(r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus
    |footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notices|pagination|popup|promo\w*|related|replies|reply|search|share|sharing|sidebar
    |social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])""", re.I | re.X)

#: How much more important a branch is for being in one of these elements.
PLACES = {"article": 2.0, "main": 1.5, None: 1.0}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


class Node:
    """An element: its path in the page as a hash, and what its ancestors and it say about its text."""

    __slots__ = ("tag", "parent", "key", "noise", "inside", "children")

    def __init__(self, tag: str, attributes: str, parent: Node | None, low: frozenset[int]):
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        self.tag, self.parent, self.children = tag, parent, []
        self.key = xxh3_64_intdigest(f"{tag} {names}", parent.key if parent else 0) >> 1
        self.inside = parent.inside if parent else None
        marked = tag not in ("html", "body", "main") and bool(names and NOISE_NAMES.search(names) or attributes and _HIDDEN.search(attributes))
        self.noise = bool(parent and parent.noise) or tag in NOISE or marked or tag == "header" and not self.inside or self.key in low
        if not self.noise and (tag in ("article", "main") or "main" in names.split()) and self.inside != "article":
            self.inside = "article" if tag == "article" else "main"


def parse(page: str, low: frozenset[int] = frozenset()) -> tuple[list[Node], list[tuple[Node, str | None]]]:
    """The elements of a page and its texts in order, each with its element; None ends a block.

    ``low`` has the paths of branches to treat as noise.  Unclosed and stray tags are put up with.
    """
    root = Node("", "", None, low)
    stack, nodes, texts, at = [root], [], [], 0
    open_tags = Counter()

    def close(first: int) -> None:
        open_tags.subtract(node.tag for node in stack[first:])
        del stack[first:]

    while found := _TOKEN.search(page, at):
        if found.start() > at:
            texts.append((stack[-1], page[at:found.start()]))
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            texts.append((stack[-1], None))
        if closing:
            for i in range(len(stack) - 1, 0, -1) if open_tags[tag] else ():
                if stack[i].tag == tag:
                    close(i)
                    break
            continue
        group, holders = SIBLINGS.get(tag, ((), ()))
        if tag in ENDS_PARAGRAPH:
            group, holders = SIBLINGS["p"]
        for i in range(len(stack) - 1, 0, -1) if any(open_tags[x] for x in group) else ():
            if stack[i].tag in group:
                close(i)
                break
            if stack[i].tag in holders:
                break
        stack[-1].children.append(tag)
        if tag in VOID:
            continue
        node = Node(tag, attributes, stack[-1], low)
        nodes.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
        stack.append(node)
        open_tags[tag] += 1
    if at < len(page):
        texts.append((stack[-1], page[at:]))
    return nodes, texts


def main_text(page: str | None, low: frozenset[int] = frozenset()) -> str:
    """The text of a page that isn't noise; ``low`` has the paths of branches that its site has on many pages.

    A page that has nothing else keeps the text of those branches.  Character references are decoded,
    white space in a block becomes one space, and blocks are joined by one space.  A null page has an
    empty text.
    """
    _, texts = parse(page, low) if page else (0, [])
    found = " ".join(html.unescape("".join([" " if text is None else text for node, text in texts if not node.noise])).split())
    return found or (main_text(page) if low else "")


def branches(page: str | None) -> list[tuple[int, float, int, int]]:
    """Path, weight of its place, hash of the child elements and hash of the text of each branch that isn't noise already."""
    if not page:
        return []
    nodes, texts = parse(page)
    digest = lambda parts: xxh3_64_intdigest(" ".join(parts)) >> 1
    # An element's text is known by its own words and the digests of its children, so each text is read once.
    inner, looks, words, places = defaultdict(list), defaultdict(list), defaultdict(list), {}
    for node, text in texts:
        if text and (own := text.split()):
            inner[node] += own
    for node in reversed(nodes):  # children come before their parents
        parts = inner.pop(node, None)
        if parts:
            parts = [str(digest(parts))]
            inner[node.parent] += parts
        if not node.noise and node.tag not in INLINE:
            looks[node.key] += [*node.children, "/"]
            words[node.key] += parts or ()
            places[node.key] = PLACES[node.inside]
    return [(key, places[key], digest(looks[key]), digest(words[key])) for key in looks]


def _branches(html: Column) -> Column:
    @F.pandas_udf("array<struct<path: long, place: double, look: long, words: long>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("path", "place", "look", "words"), x)) for x in branches(text)] for text in texts], dtype=object)

    return found(html)


def site_branches(pages: DataFrame) -> DataFrame:
    """The branches of each page: host, page (a digest of its html), path, place, look and words."""
    return pages.select(url_host(F.col("url")).alias("host"), F.sha2("html", 256).alias("page"), F.inline(_branches(F.col("html"))))


def unimportant_branches(seen: DataFrame, least_pages: int = 5, threshold: float = 0.2, weight: float = 0.9) -> DataFrame:
    """The low-importance branches of each host: host and path (a hash), from the table of :func:`site_branches`.

    The importance of a branch joins the entropy of its child elements over the pages that have it
    and that of its text, each from 0 (the same everywhere) to 1 (different on every page); the
    text counts for ``weight``, and the sum is multiplied by the weight of the branch's place.
    Branches on under ``least_pages`` pages tell too little and stay.
    """
    # Counted by value first, so that a host with most of the pages is spread over many tasks.
    kinds = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(c).alias("value")) for i, c in enumerate(("look", "words"))]))
    counts = seen.select("host", "path", "place", kinds.alias("k")).groupBy("host", "path", "place", "k.kind", "k.value").agg(F.count("*").alias("n"))
    sums = counts.groupBy("host", "path", "place").agg(
        F.sum(F.when(F.col("kind") == 0, F.col("n"))).alias("pages"),
        *[F.sum(F.when(F.col("kind") == i, F.col("n") * F.log("n")).otherwise(0.0)).alias(f"s{i}") for i in (0, 1)])
    share = lambda i: (F.log("pages") - F.col(f"s{i}") / F.col("pages")) / F.log("pages")
    return (sums.where(F.col("pages") >= max(2, least_pages)).where(F.col("place") * ((1 - weight) * share(0) + weight * share(1)) < threshold)
            .select("host", "path"))


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (its code points).

    Null and empty pages have an empty text.  Pages with a null url count as one site.  Repeated rows
    are extracted each by itself, and other columns are ignored.  A page gets only those of its site's
    branches that it has itself, so no site's branches have to fit in one row.
    """
    seen = stored(site_branches(pages), "branches")
    low = stored(unimportant_branches(seen), "low-branches")
    own = stored(seen.select("host", "page", "path").join(low, ["host", "path"]).groupBy("host", "page").agg(F.collect_set("path").alias("low")), "page-branches")
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"), F.sha2("html", 256).alias("page"))
    joined = rows.join(own, ["host", "page"], "left")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, paths in batches:
            yield pd.Series([main_text(x, frozenset() if p is None else frozenset(map(int, p))) for x, p in zip(htmls, paths)], dtype=object)

    return (joined.select("page_id", "url", text(F.col("html"), F.col("low")).alias("text"))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))
