"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Every page is aligned with the next one
of its host by simple tree matching. Over all alignments of a host, texts that stay
equal at their place are template, and every place whose text varies is a slot for
content. Menus, adverts, forms and the like may vary as well, so elements of such
kinds are never content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickbeam.session import work_dir

#: A text is template if it is equal in so many alignments, and in such a share of those that have its place.
LEAST_EQUAL, EQUAL_SHARE = 5, 0.9
#: Paths (with a final slash) of what lies in an element that is the article by its kind.
IN_ARTICLE = r"/(?:article|main)[./]"
#: Names in a path. Elements nested deeper are aligned by the path of the last one named.
PATH_NAMES = 100
#: Words of a varying text outside the article that make it a part of it, such as a lead.
LEAD_WORDS = 15
#: Share of a page's text by which an element is its content, not a form or sidebar.
MOST_TEXT = 0.75

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
NEVER_CONTENT = frozenset("aside button canvas datalist dialog embed footer head iframe input menu nav noscript object script select style svg template textarea title".split())
#: Elements that hold whole pages or articles, whatever their class says.
WHOLE = frozenset("html body main article".split())
#: Words in the class, id or role of elements that hold no part of an article.
NOISE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert|adverts|advertisement|sponsor|sponsored|promo|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|cookies?|consent|"
    r"notice|popup|modal|newsletter|subscribe|social|share|sharing|comments?|replies|related|recommended|widget|search|login|pagination|pager|"
    r"masthead|complementary|contentinfo)(?:$|[\s_-])", re.IGNORECASE)
#: Such words of elements that are never the content of a page, however long.
TALK = re.compile(r"(?:^|[\s_-])(?:comments?|replies)(?:$|[\s_-])", re.IGNORECASE)
#: Open elements that a start tag ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Node:
    """An element: its name for alignment, and its texts and elements in order.

    ``noise`` elements hold no part of an article. ``doubtful`` ones seem to, unless the article turns out to lie in them.
    """

    __slots__ = ("children", "doubtful", "inline", "name", "noise", "parent", "size", "tag")

    def __init__(self, tag: str, parent: Node | None = None, marks: str = "", noise: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.noise, self.doubtful, self.inline, self.children, self.size = tag, parent, noise, doubtful, tag in INLINE, [], 0
        self.name = f"{tag}.{re.sub('[^a-z]+', '', marks.split()[0].lower())}" if marks else tag


class TreeBuilder(HTMLParser):
    """A forgiving parser: unclosed elements end where HTML lets them end, or with their parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("")
        self.open, self.nodes, self.article = [self.root], [self.root], None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        ended = ENDED_BY.get(tag) or ({"p"} if tag in ENDS_PARAGRAPH else ())
        for place in range(len(self.open) - 1, 0, -1) if ended else ():
            if self.open[place].tag in ended:
                del self.open[place:]
                break
            if not self.open[place].inline:
                break
        marks = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value) if attrs else ""
        marked = bool(marks) and bool(NOISE.search(marks))
        noise = tag in NEVER_CONTENT or any(name == "hidden" for name, _ in attrs) or marked and tag not in WHOLE and bool(TALK.search(marks))
        doubtful = tag == "form" or marked and tag not in WHOLE or tag == "header" and not any(x.tag in ("article", "main") for x in self.open)
        node = Node(tag, self.open[-1], marks, noise, doubtful)
        self.open[-1].children.append(node)
        self.nodes.append(node)
        if self.article is None and tag in ("article", "main") and not marked:
            self.article = node
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                del self.open[place:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)
        self.open[-1].size += len(data.strip())

    def settle_doubts(self) -> None:
        """Elements around the article aren't noise; without one, neither is an element with most of the page's text."""
        node = self.article
        while node:
            node.doubtful, node = False, node.parent
        if self.article is None and any(x.doubtful for x in self.nodes):
            for node in reversed(self.nodes[1:]):
                node.parent.size += 0 if node.noise else node.size
            for node in self.nodes:
                node.doubtful = node.doubtful and node.size < MOST_TEXT * self.root.size


def text_blocks(html: str | None) -> list[tuple[str, str]]:
    """The path and text of each block of a page in order, without noise."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.settle_doubts()
    found, parts = [], []

    def flush(path: str) -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append((path, text))

    # Elements that are being read, with their path and number of names: pages may be nested to any depth.
    reading = [(iter(builder.root.children), "", 0, True)]
    while reading:
        children, path, names, inline = reading[-1]
        child = next(children, None)
        if child is None:
            reading.pop()
            if not inline:
                flush(path)
        elif isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append(" ")
        else:
            if not child.inline:
                flush(path)
            if not (child.noise or child.doubtful):
                named = not child.inline and (names < PATH_NAMES or child.tag in ("article", "main") and not re.search(IN_ARTICLE, f"{path}/"))
                reading.append((iter(child.children), f"{path}/{child.name}" if named else path, names + named, child.inline))
    flush("")
    return found


def block_tree(blocks: list[tuple[str, str]]) -> dict:
    """Blocks as nested elements, equal siblings merged: name -> (texts by hash, elements)."""
    root: dict = {}
    for path, text in blocks:
        inside, texts = root, {}
        for name in path.split("/")[1:]:
            texts, inside = inside.setdefault(name, ({}, {}))
        texts[crc32(text.encode("utf-8", "replace"))] = len(text)
    return root


def match_trees(a: dict, b: dict, path: str = "") -> tuple[int, list[tuple[str, dict, dict]]]:
    """Simple tree matching: the greatest number of elements that align in order, and the texts of each pair."""
    left, right = list(a), list(b)
    best: list[tuple[int, list]] = [(0, [])] * (len(right) + 1)
    for x in left:
        above, best = best, [(0, [])]
        for j, y in enumerate(right):
            options = [above[j + 1], best[j]]
            if x == y:
                size, pairs = match_trees(a[x][1], b[y][1], f"{path}/{x}")
                options.append((above[j][0] + 1 + size, above[j][1] + [(f"{path}/{x}", a[x][0], b[y][0]), *pairs]))
            best.append(max(options, key=lambda option: option[0]))
    return best[-1]


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Learn a wrapper for each host from all its pages (``host``, ``html``).

    Returns ``host``, ``slots`` (paths outside article and main parts whose text
    varies) and ``template`` (texts that belong to the template, as path and hash).
    Large hosts spread over tasks.
    """
    def align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, tree = None, {}
        for rows in batches:
            times, varied = Counter(), Counter()
            for host, html in zip(rows["host"], rows["html"], strict=True):
                now = block_tree(text_blocks(html))
                pairs = match_trees(now, tree)[1] if host == last else []
                changed = sum(size for _, a, b in pairs for text, size in a.items() if text not in b)
                # Pages that are mostly copies of each other don't tell template from content.
                if 2 * changed > sum(sum(a.values()) for _, a, _ in pairs):
                    for path, a, b in pairs:
                        times[host, path, None] += 1
                        for text, size in a.items():
                            if text in b:
                                times[host, path, text] += 1
                            else:
                                varied[host, path, None] += size
                last, tree = host, now
            yield pd.DataFrame([(*key, n, varied[key]) for key, n in times.items()], columns=["host", "path", "text", "n", "varied"]).astype({"text": "Int64"})

    spread = pages.where("host is not null").repartitionByRange("host", F.xxhash64("html")).sortWithinPartitions("host", F.xxhash64("html"))
    votes = (spread.select("host", "html").mapInPandas(align, "host string, path string, text long, n long, varied long")
             .groupBy("host", "path", "text").agg(F.sum("n").alias("n"), F.sum("varied").alias("varied")))
    places = votes.groupBy("host", "path").agg(
        F.sum("varied").alias("varied"),
        F.max(F.when(F.col("text").isNull(), F.col("n"))).alias("aligned"),
        F.collect_list(F.when(F.col("text").isNotNull() & (F.col("n") >= LEAST_EQUAL), F.struct("text", "n"))).alias("texts"))
    fixed = F.transform(F.filter("texts", lambda x: x["n"] >= EQUAL_SHARE * F.col("aligned")), lambda x: F.concat_ws(" ", "path", x["text"].cast("string")))
    slot = F.when((F.col("varied") > 0) & ~F.concat("path", F.lit("/")).rlike(IN_ARTICLE), F.col("path"))
    return places.groupBy("host").agg(F.collect_list(slot).alias("slots"), F.flatten(F.collect_list(fixed)).alias("template"))


def article(html: str | None, slots: Iterable[str], template: Iterable[str]) -> str:
    """The text of a page's article.

    That is all of its article or main part, and of what lies outside and varies, the title and
    whatever reads like a lead. A page without such a part gives all blocks that aren't template.
    """
    blocks, varying, fixed = text_blocks(html), set(slots), set(template)
    inside = [bool(re.search(IN_ARTICLE, f"{path}/")) for path, _ in blocks]
    has_part = any(inside)

    def is_template(path: str, text: str) -> bool:
        return bool(fixed) and f"{path} {crc32(text.encode('utf-8', 'replace'))}" in fixed

    def belongs(path: str, text: str) -> bool:
        return path in varying and (bool(re.search(r"/h1[^/]*$", path)) or len(text.split()) >= LEAD_WORDS)

    return "\n".join(text for (path, text), sure in zip(blocks, inside, strict=True)
                     if sure or not is_template(path, text) and (not has_part or belongs(path, text)))


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Returns one row per page row: its columns ``page_id`` and ``url``, and ``text``.
    White space within a block (character references decoded) becomes one space,
    blocks are joined by line ends in page order. Null or empty html gives ''. Pages
    without a host, and hosts with few or equal pages, do without a wrapper: there
    the kinds of elements alone decide. Other columns are ignored.
    """
    spark = pages.sparkSession
    hosts = pages.select("page_id", "url", "html", F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)).alias("host"))
    hosts = hosts.withColumn("host", F.when(F.col("host") != "", F.col("host")))
    # Read back from a table, the wrappers have a known size, by which Spark picks the join.
    place = work_dir(spark, "wrappers")
    induce_wrappers(hosts.select("host", "html")).write.parquet(place)
    wrapped = hosts.join(spark.read.parquet(place).withColumnRenamed("host", "of"), F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "slots", "template")

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [article(html, () if slots is None else slots, () if template is None else template) for html, slots, template in zip(rows["html"], rows["slots"], rows["template"], strict=True)]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts})

    return wrapped.mapInPandas(extract, wrapped.select("page_id", "url", F.lit("").alias("text")).schema)
