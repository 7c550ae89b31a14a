"""Extracting the main text of web pages with a style tree for each site.

Pages of a site share its frame.  Merging their element trees shows, for each branch, how its text
and the elements among it vary: an advert or notice repeats from page to page, an article doesn't.
The entropy of both is the branch's importance; text of branches of low importance is removed from
each page, as is text whose element or name says that it is no article text.  Pages of a site with the
same text count once, so that copies don't make an article look like a frame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from heapq import heappop, heappush
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.partitioning import bounded_broadcast
from .text_columns import add_columns, free_name

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold no article text.
FRAME = frozenset("head title script style noscript template nav header footer aside form button select textarea iframe svg canvas object dialog menu".split())
MAIN = frozenset(("article", "main"))
#: Words in a class, id or role that mark a branch as no article text.
FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related reply replies search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Names that say what a page has or lacks, not what an element is.
QUALIFIED = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")
#: Elements that hold the page or its article, whatever their names say.
PAGE = frozenset(("html", "body", "main"))
#: Elements that end an open paragraph.
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements whose end tag may be left out: what each start ends, within what.
ENDS = {tag: (frozenset(ended.split()), frozenset(holders.split())) for tags, ended, holders in (
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("option", "option", "select"), ("tr", "tr", "table"),
    ("td th", "td th", "tr table"), ("thead tbody tfoot", "thead tbody tfoot", "table")) for tag in tags.split()}
#: Contents of a branch are worth removing below this entropy, as a share of the greatest possible.
LEAST_IMPORTANCE = 0.3
#: Pages of a site that must have a branch before its contents are judged.
LEAST_PAGES = 10
HOST = r"^(?i)[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


class Element:
    """An open element: its branch of the site's tree, whether it is removed, and the innermost frame around it."""

    __slots__ = "tag", "branch", "removed", "frame", "children"

    def __init__(self, tag: str, branch: int, removed: bool, frame: int) -> None:
        self.tag, self.branch, self.removed, self.frame = tag, branch, removed, frame
        self.children: Counter[str] = Counter()


def below(branch: int, step: str) -> int:
    """The branch that ``step`` leads to, as a number that is the same on every page."""
    return int.from_bytes(blake2b(b"%d/%s" % (branch, step.encode()), digest_size=8).digest(), "little", signed=True)


class PageTree(HTMLParser):
    """Blocks of a page's text, each with the branch it is in.

    A branch leads from the page to an element, by the class, id and role of the elements on its way or,
    where they have none, by their places.  Text outside the first ``article`` or ``main`` is left
    out if the page has one.  An element whose name marks it as a frame is kept if it is around the
    page's article.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("", 0, False, 0)
        self.open = [self.root]
        self.tags: Counter[str] = Counter()  # of open elements
        self.blocks: list[tuple[int, int, int, str]] = []  # branch, its article, innermost frame, text
        self.outer = [0]  # the frame around each element that its names mark; the first stands for none
        self.articles = [0]  # the frame around each article or main; the first stands for none
        self.within = [0]  # the open ones
        self.styles: dict[int, str] = {}  # what elements a branch holds
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        while len(self.open) > 1:
            self.end_element()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.blocks.append((self.open[-1].branch, self.within[-1], self.open[-1].frame, text))

    def end_element(self) -> str:
        element = self.open.pop()
        self.tags[element.tag] -= 1
        if element.tag in MAIN:
            self.within.pop()
        if element.children:
            self.styles[element.branch] = str(sorted(element.children.items()))
        return element.tag

    def end_open(self, ended: frozenset[str], holders: frozenset[str]) -> None:
        """End the innermost of the ``ended`` elements if it is open within the nearest of ``holders``."""
        if any(self.tags[tag] for tag in ended):
            for element in reversed(self.open):
                if element.tag in ended:
                    self.handle_endtag(element.tag)
                    return
                if element.tag in holders:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE or tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            if tag in VOID:
                if tag not in INLINE:
                    self.end_block()
                return
        else:
            self.end_block()
            if tag in CLOSES_P and self.tags["p"]:
                self.handle_endtag("p")
            if tag in ENDS:
                self.end_open(*ENDS[tag])
        parent = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        branch = parent.branch
        if tag not in INLINE:
            step = f"{tag}.{names}" if names else tag
            parent.children[step] += 1
            branch = below(branch, step if names else f"{tag} {parent.children[step]}")
        marked = bool(names) and tag not in PAGE and not FRAME_NAMES.isdisjoint(re.split(r"[^a-z]+", QUALIFIED.sub("", names.lower())))
        if marked and tag == "article":  # one in another is a comment or the like
            marked = self.tags["article"] > 0
        removed, frame = parent.removed or tag in FRAME or marked and tag in INLINE, parent.frame
        if marked and not removed:
            self.outer.append(frame)
            frame = len(self.outer) - 1
        if tag in MAIN:
            self.within.append(len(self.articles))
            self.articles.append(frame)
        self.open.append(Element(tag, branch, removed, frame))
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.tags[tag]:
            return
        if tag not in INLINE:
            self.end_block()
        while True:
            if self.open[-1].frame:
                self.end_block()
            if self.end_element() == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].removed:
            self.parts.append(data)

    def text_blocks(self) -> list[tuple[int, str]]:
        """Branch and text of each block that may be article text."""
        around = self.around_article()
        shown = [True]  # whether all frames around each frame, and itself, are around the article
        for frame, outer in enumerate(self.outer[1:], 1):
            shown.append(shown[outer] and frame in around)
        blocks = [(branch, article, text) for branch, article, frame, text in self.blocks if shown[frame]]
        main = any(article for _, article, _ in blocks)
        return [(branch, text) for branch, article, text in blocks if article or not main]

    def around_article(self) -> set[int]:
        """Elements with the name of a frame that are around the page's article.

        That is the longest ``article`` or ``main``, if it has more text than all that is in no
        frame.  On a page without these elements, whose text is all in frames, the longest are around it.
        """
        if not any(frame for _, _, frame, _ in self.blocks):
            return set()
        sizes: Counter[int] = Counter()
        around: set[int] = set()
        if len(self.articles) > 1:
            free = sum(len(text) for _, article, frame, text in self.blocks if article and not frame)
            for _, article, frame, text in self.blocks:
                if article and frame == self.articles[article]:
                    sizes[article] += len(text)
            longest = max(sizes, key=sizes.__getitem__, default=0)
            frame = self.articles[longest] if sizes[longest] > free else 0
            while frame:
                around.add(frame)
                frame = self.outer[frame]
            return around
        for _, _, frame, text in self.blocks:
            sizes[frame] += len(text)
        own, inner = set(sizes), [[] for _ in self.outer]
        for frame in range(len(self.outer) - 1, 0, -1):  # inner frames have higher numbers
            sizes[self.outer[frame]] += sizes[frame]
            inner[self.outer[frame]].append(frame)
        frame, waiting = 0, []
        while frame not in own:
            for one in inner[frame]:
                heappush(waiting, (-sizes[one], one))
            frame = heappop(waiting)[1]
            around.add(frame)
        return around


def branch_contents(pages: DataFrame) -> DataFrame:
    """(host, page, branch, content): a row for each branch of each page that has text of its own, with
    a hash of that text and of the elements among it; ``page`` is a hash of the whole page's text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, page_ids, branches, contents = [], [], [], []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                tree = PageTree(html)
                blocks = tree.text_blocks()
                texts: dict[int, list[str]] = {}
                for branch, text in blocks:
                    texts.setdefault(branch, [tree.styles.get(branch, "")]).append(text)
                page = blake2b("\n".join(text for _, text in blocks).encode(), digest_size=8).digest()
                hosts += [host] * len(texts)
                page_ids += [int.from_bytes(page, "little", signed=True)] * len(texts)
                branches += texts
                contents += map("\n".join, texts.values())
            columns = [pa.array(hosts, pa.string()), pa.array(page_ids, pa.int64()), pa.array(branches, pa.int64()), pa.array(contents, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "page", "branch", "content"])

    read = pages.select(F.regexp_extract("url", HOST, 1).alias("host"), "html").where("host != '' and html is not null")
    found = read.mapInArrow(run, "host string, page long, branch long, content string")
    return found.select(F.lower("host").alias("host"), "page", "branch", F.xxhash64("content").alias("content"))


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """(site, branches): the branches of each site whose contents vary little between its pages."""
    counts = branch_contents(pages).distinct().groupBy("host", "branch", "content").agg(F.count("*").alias("n"))
    # With n of N pages having a content, the entropy is log N - sum(n log n) / N.
    merged = counts.groupBy("host", "branch").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("repeated"))
    importance = 1 - F.col("repeated") / (F.col("pages") * F.log("pages"))
    low = merged.where((F.col("pages") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE))
    return low.groupBy(F.col("host").alias("site")).agg(F.collect_set("branch").alias("branches"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with ``text``, the page's article, in place of an input column of that name.

    Its blocks (paragraphs, headings, items and the like) are joined by an empty line; white space
    within a block is one blank.  A null or empty page has an empty text.  A page whose url is
    null or has no host is judged by its elements alone.
    """
    low = bounded_broadcast(unimportant_branches(pages))
    own = [c for c in pages.columns if c.lower() != "text"]
    host, site, removed = (free_name(pages, name) for name in ("host", "site", "branches"))
    joined = pages.select(*own, F.lower(F.regexp_extract("url", HOST, 1)).alias(host)).join(low.toDF(site, removed), F.col(host) == F.col(site), "left")

    def start():
        def extract(part: pa.RecordBatch) -> list[pa.Array]:
            texts = []
            for html, branches in zip(part.column("html").to_pylist(), part.column(removed).to_pylist()):
                low = frozenset(branches or ())
                texts.append("\n\n".join(text for branch, text in PageTree(html or "").text_blocks() if branch not in low))
            return [pa.array(texts, pa.string())]

        return extract

    return add_columns(joined, "text string", start, text="html").select(*own, "text")
