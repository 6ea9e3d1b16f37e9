"""Extracts the main text of web pages with wrappers inferred from pages of the same host.

A wrapper is a union-free regular expression over a page's elements and texts. Pages are aligned one after another: what
reads the same on both sides holds the alignment in place, text that differs becomes a slot, elements of one kind in
differing number fold into a repeated group, and what only some pages have becomes optional. Wrappers align with each
other as pages do, so every task first folds its own pages of a host into one. Each page is then aligned with its host's
wrapper: text that the wrapper holds fixed is the site's (menus, notices, copyright lines), text in slots is the page's.
"""

from __future__ import annotations

import html as character
import pickle
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellframe.llm.url_filter import host_and_path
from cellframe.session import run_folder
from cellframe.sources.tables import read_table

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements without main text, wherever they stand.
ASIDE_TAGS = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template textarea".split())
#: Words in class, id or role names of elements without main text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form login menu "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
#: Elements that an opening tag of the same kind closes.
SIBLINGS = frozenset("dd dt li option p td th tr".split())
#: Depth from which plain elements are part of the one around them; asides and articles stay elements of their own.
MOST_DEPTH = 60
_TOKEN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<")
_NAMES = re.compile(r"(?is)\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")


class Node:
    """An element, or a text (label ``#``), of a page or wrapper."""

    __slots__ = ("label", "children", "text", "digest", "count", "repeated", "marked")

    def __init__(self, label: str, text: str | None = None):
        self.label, self.children, self.text = label, [], text
        self.digest: int | None = None  # hash of all text in it; none if that differs between pages
        self.count, self.repeated = 1, False  # how many pages have it; whether it stands for any number of elements
        self.marked = False  # whether it is or holds a marked article


def _starts_part(node: Node, stack: list[Node]) -> bool:
    """Whether a deep element is an article, heading or aside that is in no other deep one of its kind."""

    def kind(x: Node) -> str:
        tag, *names = x.label.split(" ")
        if tag in ("article", "main", "h1"):
            return tag
        if tag in ASIDE_TAGS or not ASIDE_NAMES.isdisjoint(names):
            return "aside"
        return "header" if tag == "header" or "header" in names else ""

    return kind(node) != "" and kind(node) not in map(kind, stack[MOST_DEPTH:])


def parse(page: str) -> Node:
    """The page's elements and texts; inline markup is part of the text around it."""
    root = Node("")
    stack, run = [root], []  # the element that takes the text, for each open one
    opened = [""]  # their tags

    def flush() -> None:
        text = " ".join(character.unescape("".join(run)).split())
        run.clear()
        if text:
            stack[-1].children.append(Node("#", text))

    for token in _TOKEN.finditer(page):
        name = (token[3] or "").lower()
        if not name:
            if token[0][0] != "<" or token[0] == "<":
                run.append(token[0])
            continue
        if name in INLINE:
            continue
        flush()
        if token[2]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if opened[i] == name), 0)
            del stack[at or len(stack) :], opened[at or len(opened) :]
        elif name not in VOID:
            if name in SIBLINGS and opened[-1] == name:
                stack.pop()
                opened.pop()
            words = {w for x in _NAMES.findall(token[4]) for w in re.findall(r"[a-z]+", x.lower())}
            node = Node(" ".join([name, *sorted(words)]))
            opened.append(name)
            if len(stack) >= MOST_DEPTH and not _starts_part(node, stack):
                stack.append(stack[-1])
                continue
            stack[-1].children.append(node)
            stack.append(node)
    flush()
    return root


def _comment(node: Node) -> bool:
    """Whether an element's names are those of comments, notices and the like, and no others."""
    names = node.label.split(" ")[1:]
    return bool(names) and ASIDE_NAMES.issuperset(names)


def sign(node: Node, keep_text: bool = True) -> Node:
    """Hash the text in every element, and note which ones hold an article. Wrappers need no more than the hashes."""
    for child in node.children:
        sign(child, keep_text)
    node.digest = xxhash.xxh64_intdigest(node.text if node.text is not None else b"".join(x.digest.to_bytes(8) for x in node.children))
    is_article = node.label.partition(" ")[0] in ("article", "main", "h1") and not _comment(node)
    node.marked = is_article or any(x.marked for x in node.children)
    if not keep_text:
        node.text = None
    return node


def _pieces(ours: list[Node], theirs: list[Node]) -> Iterator[tuple[list[Node], list[Node]]]:
    """Cut two rows of elements at those that read the same in both and stand once in each, as far as their order agrees."""
    keys = [[(x.label, x.digest) if x.digest is not None else None for x in side] for side in (ours, theirs)]
    once = [{k: i for i, k in enumerate(side) if k and seen[k] == 1} for side in keys for seen in (Counter(side),)]
    shared = [(i, once[1][k]) for k, i in once[0].items() if k in once[1]]
    ends: list[int] = []  # the longest run of rising places, by its least last place for each length
    last: list[int] = []
    before = []
    for n, (_, j) in enumerate(shared):
        at = bisect_left(ends, j)
        ends[at:at + 1], last[at:at + 1] = [j], [n]
        before.append(last[at - 1] if at else -1)
    cuts, n = [], last[-1] if last else -1
    while n >= 0:
        cuts.append(shared[n])
        n = before[n]
    a = b = 0
    for i, j in reversed(cuts):
        yield ours[a:i], theirs[b:j]
        yield [ours[i]], [theirs[j]]
        a, b = i + 1, j + 1
    yield ours[a:], theirs[b:]


def _by_label(ours: list[Node], theirs: list[Node]) -> Iterator[tuple[list[Node], list[Node]]]:
    found: dict[str, tuple[list[Node], list[Node]]] = defaultdict(lambda: ([], []))
    for side, nodes in enumerate((ours, theirs)):
        for x in nodes:
            found[x.label][side].append(x)
    yield from found.values()


def align(wrapper: Node, other: Node) -> None:
    """Extend a wrapper so that it fits what another one fits."""
    wrapper.count += other.count
    if wrapper.digest != other.digest:
        wrapper.digest = None
    if wrapper.repeated or other.repeated:
        _repeat(wrapper)
        return
    children = []
    for ours, theirs in _pieces(wrapper.children, other.children):
        gone, more = set(), []
        for mine, its in _by_label(ours, theirs):
            if len(mine) == len(its):
                for x, y in zip(mine, its, strict=True):
                    align(x, y)
            elif not mine:
                more += its
            elif its:
                mine[0].count = max(sum(x.count for x in side) for side in (mine, its))
                _repeat(mine[0])
                gone.update(map(id, mine[1:]))
        children += [x for x in ours if id(x) not in gone] + more
    wrapper.children = children


def _repeat(node: Node) -> None:
    """Make an element a repeated group. All text in such a group counts as the page's own, so it needs no inner parts."""
    node.repeated, node.digest, node.children = True, None, []


def _is_fixed(node: Node, around: Node) -> bool:
    """Whether an element reads the same on all pages that have it, and most of those that have the one around it do."""
    return node.digest is not None and node.count > 1 and 2 * node.count > around.count


def finish(node: Node) -> Node:
    """Leave out the parts of a wrapper that decide nothing: those of fixed elements."""
    if node.digest is not None:
        node.children = []
    for child in node.children:
        finish(child)
    return node


def fixed_parts(wrapper: Node, page: Node) -> set[int]:
    """The elements of a page (their Python ids) that its host's wrapper holds fixed; none if all pages read the same."""
    out: set[int] = set()
    if wrapper.digest is None and not wrapper.repeated:
        for ours, theirs in _pieces(wrapper.children, page.children):
            for mine, its in _by_label(ours, theirs):
                if len(mine) == len(its):
                    for x, y in zip(mine, its, strict=True):
                        if x.digest == y.digest and _is_fixed(x, wrapper):
                            out.add(id(y))
                        else:
                            out |= fixed_parts(x, y)
    return out


def _aside(node: Node, in_article: bool) -> bool:
    """Whether an element holds menus, notices, comments or the like, by its kind or its names."""
    tag, *names = node.label.split(" ")
    if tag in ASIDE_TAGS:
        return True
    if tag in ("article", "main"):
        return _comment(node)
    if tag in ("html", "body", "#", "") or (node.marked and tag != "header"):
        return False
    return not ASIDE_NAMES.isdisjoint(names) or (not in_article and (tag == "header" or "header" in names))


def texts_in(node: Node, marked: bool, fixed: set[int], inside: bool = False) -> Iterator[str]:
    """Texts outside of asides and fixed parts, in page order; with ``marked`` only those of marked articles.

    Fixed parts within a marked article stay: articles may share passages.
    """
    if _aside(node, inside) or (not inside and id(node) in fixed):
        return
    inside = inside or node.label.partition(" ")[0] in ("article", "main")
    if node.text and (inside or not marked):
        yield node.text
    for child in node.children:
        yield from texts_in(child, marked, fixed, inside)


def main_text(page: Node, wrapper: Node) -> str:
    """The page's own marked articles, else any marked ones, else its own text, else all text outside of asides."""
    fixed = fixed_parts(wrapper, page)
    choices = (texts_in(page, marked, parts) for marked in (True, False) for parts in (fixed, set()))
    return next((x for texts in choices if (x := " ".join(texts))), "")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: its id, url, text (the article's blocks joined by one space) and n_chars.

    If a page marks its article, the text is that, else all text outside of menus, notices and the like. Text that most
    pages of the host share in the same place is left out, unless it is within a marked article or the page has no other.
    White space within a block is one space. Null and empty pages, and pages without main text, give an empty text. Pages
    without a host share one wrapper. Repeated rows give equal texts; other columns are ignored.
    """
    spark = pages.sparkSession
    url = F.col(url_col).cast("string")
    read = pages.select(F.col(id_col).alias("id"), url.alias("url"), host_and_path(url)[0].alias("host"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))

    def infer(batches: Iterator[pa.RecordBatch], stored: bool) -> Iterator[pa.RecordBatch]:
        found: dict[str, Node] = {}
        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                wrapper = pickle.loads(page) if stored else sign(parse(page), keep_text=False)
                if host in found:
                    align(found[host], wrapper)
                else:
                    found[host] = wrapper
        done = map(finish, found.values()) if stored else found.values()
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array(map(pickle.dumps, done), pa.binary())], ["host", "wrapper"])

    schema = "host string, wrapper binary"
    partial = read.select("host", "html").mapInArrow(lambda x: infer(x, False), schema)
    path = run_folder(spark, "wrappers")
    partial.repartition("host").mapInArrow(lambda x: infer(x, True), schema).write.parquet(path)
    wrappers = spark.read.parquet(path)
    joined = read.join(wrappers, "host").select("id", "url", "host", "html", "wrapper")
    schema = T.StructType([*joined.schema.fields[:2], *T.StructType.fromDDL("text string, n_chars bigint")])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Node] = {}
        for batch in batches:
            texts = []
            for host, page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), batch.column(4), strict=True):
                if host not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[host] = pickle.loads(wrapper.as_py())
                texts.append(main_text(sign(parse(page)), known[host]))
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], schema.names)

    return joined.mapInArrow(extract, schema).withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, base, "pages"))
