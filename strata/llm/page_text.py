"""Main text of web pages by wrapper induction.

Pages of one host share a template. Every page is parsed where it lies and gives
its blocks of text and its shape, the tree of all its block elements. The most frequent
shape of a host is the reference; simple tree matching aligns each other shape with
it, which finds the largest set of equal nodes in equal order. A text that stands in
the same slot on nearly all pages of the host belongs to the template; texts that
vary are content, and so is everything inside an article or main element, however
many pages repeat it. Elements that say what they are - menus, footers, adverts,
comments - are left out on every page, so a host with a single page gives a clean
text too.

Slots and texts are counted over the whole host, so the result does not depend
on how pages are spread over tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.host_reputation import host_of
from strata.llm.storage import stored

# A text belongs to the template if so many distinct pages of the host, and this share of them, have it in one slot.
MIN_PAGES = 5
TEMPLATE_SHARE = 0.8

# Quotes count only after an equals sign; the possessive repeats never go back, so a tag is read once.
_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)>")
_PLAIN_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_ATTRIBUTE = re.compile(r"([^\s=/]++)\s*+(?:=\s*+(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_NAME_PARTS = re.compile(r"[-_]+")

RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
# A start tag ends these open elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
ASIDE = {"nav", "footer", "aside", "form", "button", "select", "svg", "dialog", "head", "menu"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar",
               "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar",
               "social", "sponsor", "sponsored", "subscribe"}
MAIN = {"article", "main"}
# In a class name like "no-sidebar" the words after these say what the element has or lacks, not what it is.
ABOUT_OTHERS = {"no", "has", "with", "without", "hide", "show"}


class Node:
    """An element: its label, whether it is beside the content, its place in the page's shape and its
    children; texts are strings."""
    __slots__ = ("tag", "beside", "around_main", "children", "place")

    def __init__(self, tag: str, beside: bool = False):
        self.tag, self.beside, self.around_main, self.children, self.place = tag, beside, False, [], 0

    @property
    def aside(self) -> bool:
        """What stands around the main element is a layout, whatever it is called."""
        return self.beside and not self.around_main


def _says_aside(attributes: str) -> bool:
    """Whether a class, id or role names something beside the content, whole or in a part such as ``ad-slot``."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() in {"class", "id", "role"}:
            for word in "".join(values).lower().split():
                for part in _NAME_PARTS.split(word):
                    if part in ABOUT_OTHERS:
                        break
                    if part in ASIDE_NAMES:
                        return True
    return False


def _tags(html: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """Start, end and match of every tag; comments and declarations have no match.

    Reads the page once. Where a quoted value is never closed before the page ends, later
    tags end at their first ``>``.
    """
    tag_at, done, last = _TAG, 0, html.rfind(">")
    while (start := _TAG_START.search(html, done)) and (at := start.start()) < last:
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4)
            done = end + 3 if end >= 0 else len(html)
            yield at, done, None
        elif html[at + 1] in "!?":
            done = html.index(">", at) + 1
            yield at, done, None
        else:
            tag = tag_at.match(html, at)
            if not tag and html[at + 1] != "/":
                tag_at = _PLAIN_TAG
                tag = tag_at.match(html, at)
            if not tag:
                done = at + 1
                continue
            done = tag.end()
            if not tag[1] and tag[2].lower() in RAW:
                end = re.compile(f"</{re.escape(tag[2])}\\b", re.I).search(html, done)
                done = html.find(">", end.end()) + 1 if end else 0
                done = done or len(html)
            yield at, done, tag
    if (at := html.find("<!--", done)) >= 0:
        yield at, len(html), None


def parse(html: str) -> Node:
    """The element tree of a page, however broken its markup is."""
    root = Node("#page")
    path, done = [root], 0
    around = [0]  # where in the path its block elements are
    opened: Counter[str] = Counter()

    def close(k: int) -> None:
        opened.subtract(node.tag for node in path[k:])
        del path[k:]
        while around[-1] >= k:
            around.pop()

    for start, end, tag in _tags(html):
        if start > done:
            path[-1].children.append(html[done:start])
        done, name = end, tag[2].lower() if tag else ""
        if name in RAW or not name:
            continue
        if tag[1]:
            if opened[name] > 0:
                close(next(k for k in range(len(path) - 1, 0, -1) if path[k].tag == name))
            continue
        if name not in INLINE and path[around[-1]].tag in ENDS.get(name, set()) | {"p"}:
            close(around[-1])  # a block ends an open paragraph
        inside = opened["article"] > 0 or opened["main"] > 0
        node = Node(name, name in ASIDE or name == "header" and not inside
                    or name not in {"html", "body", "main"} and (name != "article" or opened["article"] > 0)
                    and bool(tag[3]) and _says_aside(tag[3]))
        if name in MAIN and not opened["article"] > 0:  # an article inside an article may be a comment
            for outer in reversed(path):
                if outer.around_main:
                    break
                outer.around_main = True
        path[-1].children.append(node)
        if name not in VOID:
            opened[name] += 1
            path.append(node)
            if name not in INLINE:
                around.append(len(path) - 1)
    path[-1].children.append(html[done:])
    return root


def blocks(root: Node) -> list[tuple[int, bool, str]]:
    """Place, whether inside the main element, and text of every block outside menus and the like."""
    found: list[tuple[int, bool, list[str]]] = [(0, False, [])]
    waiting: list[tuple[Node | str, int, bool]] = [(root, 0, False)]
    while waiting:
        node, place, main = waiting.pop()
        if isinstance(node, str):
            if found[-1][:2] != (place, main):
                found.append((place, main, []))
            found[-1][2].append(node)
        elif node.aside:
            found.append((place, main, []))
        elif node.tag in INLINE:
            waiting.extend((child, place, main) for child in reversed(node.children))
            if node.tag == "br":
                waiting.append((" ", place, main))
        else:
            inner = main or node.tag in MAIN
            found.append((node.place or place, inner, []))
            waiting.append((Node("#end", beside=True), place, main))
            waiting.extend((child, node.place or place, inner) for child in reversed(node.children))
    texts = ((place, main, " ".join(unescape("".join(parts)).split())) for place, main, parts in found)
    return [block for block in texts if block[2]]


def _inner_blocks(node: Node) -> Iterator[Node]:
    """The nearest block elements inside an element, also those that inline elements hold."""
    waiting = node.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, str):
            continue
        if child.tag in INLINE and not child.aside:
            waiting.extend(reversed(child.children))
        else:
            yield child


def shape_of(root: Node) -> str:
    """Number the places of all block elements of a page and return its shape: parent and label of every place.

    Neighbours of one kind, and siblings that follow the same kind of sibling, share a place, so a list of
    any length looks the same. Menus, adverts and the like have places of their own, labelled ``~``: they
    tell parts of a page apart, but don't change the places of the siblings around them.
    """
    shape, members = [], [[root]]
    for parent, nodes in enumerate(members):  # grows while places are found
        places: dict[tuple[str, str], int] = {}
        for node in nodes:
            before = ""
            for child in _inner_blocks(node):
                label = f"~{child.tag}" if child.aside else child.tag
                if label != before:
                    place = places.setdefault((before, label), len(members))
                    if place == len(members):
                        members.append([])
                        shape.append(f"{parent}:{label}")
                    child.place = place
                else:
                    child.place = last
                members[child.place].append(child)
                if not child.aside:
                    before, last = label, child.place
    return " ".join(shape)


def _read_shape(shape: str) -> tuple[list[int], list[str], list[list[int]]]:
    """Parent, label and children of every place."""
    parents, labels, children = [0], ["#page"], [[]]
    for k, part in enumerate(shape.split(" ") if shape else (), 1):
        parent, _, label = part.partition(":")
        parents.append(int(parent))
        labels.append(label)
        children.append([])
        children[int(parent)].append(k)
    return parents, labels, children


def align(reference: str, shape: str) -> list[int]:
    """Simple tree matching: for every place of ``shape`` its partner's number in ``reference``.

    A place without a partner belongs to the slot of the place around it.
    """
    parents, labels, children = _read_shape(shape)
    if shape == reference:
        return list(range(len(labels)))
    _, other_labels, other_children = _read_shape(reference)
    pairs = [(0, 0)]
    for x, y in pairs:  # grows: children can only be partners if their parents are
        pairs.extend((i, j) for i in other_children[x] for j in children[y] if other_labels[i] == labels[j])
    weight: dict[tuple[int, int], int] = {}
    partners: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for x, y in reversed(pairs):
        a, b = other_children[x], children[y]
        size = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, p in enumerate(a):
            for j, q in enumerate(b):
                size[i + 1][j + 1] = max(size[i][j + 1], size[i + 1][j], size[i][j] + weight.get((p, q), 0))
        weight[x, y], partners[x, y] = 1 + size[-1][-1], []
        i, j = len(a), len(b)
        while i and j:
            if size[i][j] == size[i - 1][j]:
                i -= 1
            elif size[i][j] == size[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                partners[x, y].append((a[i], b[j]))
    slots, chosen = [-1] * len(labels), [(0, 0)]
    for x, y in chosen:
        slots[y] = x
        chosen.extend(partners[x, y])
    for place, parent in enumerate(parents):
        if slots[place] < 0:
            slots[place] = slots[parent]
    return slots


_BLOCK = pa.struct([("place", pa.int32()), ("main", pa.bool_()), ("text", pa.string())])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shape and blocks of every page; of a page with a main element only the blocks inside it."""
    for batch in batches:
        for first in range(0, batch.num_rows, 64):
            part, shapes, found = batch.slice(first, 64), [], []
            for html in part.column("html").to_pylist():
                tree = parse(html or "")
                shapes.append(shape_of(tree))
                page = blocks(tree)
                page = [b for b in page if b[1]] or page
                found.append([{"place": place, "main": main, "text": text} for place, main, text in page])
            yield pa.record_batch([part.column("host"), part.column("page_id"), part.column("url"),
                                   pa.array(shapes, pa.string()), pa.array(found, pa.list_(_BLOCK))],
                                  names=["host", "page_id", "url", "shape", "blocks"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = map(align, batch.column("reference").to_pylist(), batch.column("shape").to_pylist())
        yield pa.record_batch([batch.column("host"), batch.column("shape"), pa.array(slots, pa.list_(pa.int32()))],
                              names=["host", "shape", "slots"])


def template_texts(parsed: DataFrame) -> DataFrame:
    """``slots`` and ``template`` of every shape of a host that has a template.

    ``template`` holds keys of slot and text. It is never much longer than a page, because
    most pages of the host have all of it.
    """
    shapes = stored(parsed.groupBy("host", "shape").count(), "shapes")
    reference = shapes.groupBy("host").agg(F.max(F.struct("count", "shape"))["shape"].alias("reference"))
    slots = stored(shapes.join(reference, "host").mapInArrow(_aligned, "host string, shape string, slots array<int>"),
                   "slots")

    # Copies of a page say nothing about the template, so they count once.
    loose = F.transform(F.filter("blocks", lambda b: ~b["main"]),
                        lambda b: F.struct(b["place"].alias("place"), F.xxhash64(b["text"]).alias("text")))
    distinct = (parsed.select("host", "shape", loose.alias("loose")).where(F.size("loose") > 0)
                .groupBy("host", F.xxhash64("loose.text").alias("page")).agg(F.min(F.struct("shape", "loose")).alias("first"))
                .select("host", "first.*"))
    keys = F.array_distinct(F.transform("loose", lambda b: F.xxhash64(F.col("slots")[b["place"]], b["text"])))
    placed = stored(distinct.join(slots, ["host", "shape"]).select("host", keys.alias("keys")), "placed")
    least = placed.groupBy("host").agg(F.greatest(F.lit(float(MIN_PAGES)), TEMPLATE_SHARE * F.count("*")).alias("least"))
    template = (placed.select("host", F.explode("keys").alias("key")).groupBy("host", "key").count()
                .join(least, "host").where("count >= least").groupBy("host").agg(F.collect_list("key").alias("template")))
    return slots.join(template, "host")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page.

    A NULL or empty page has an empty text; pages without a host are aligned with
    each other. Repeated rows each give their own result.
    """
    parsed = stored(pages.select(F.coalesce(host_of(), F.lit("")).alias("host"), F.col("page_id").cast("long"),
                                 F.col("url").cast("string"), F.col("html").cast("string"))
                    .mapInArrow(_parsed, "host string, page_id long, url string, shape string, "
                                         "blocks array<struct<place: int, main: boolean, text: string>>"), "parsed-pages")
    constant = lambda b: F.array_contains("template", F.xxhash64(F.col("slots")[b["place"]], F.xxhash64(b["text"])))
    content = F.filter("blocks", lambda b: b["main"] | ~F.coalesce(constant(b), F.lit(False)))
    text = F.array_join(F.transform(content, lambda b: b["text"]), "\n")
    return (parsed.join(template_texts(parsed), ["host", "shape"], "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
