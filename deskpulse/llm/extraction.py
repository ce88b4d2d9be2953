"""Extract the main text of web pages with wrappers inferred from the pages of each host."""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.text import stored

HELD_HOSTS = 1000
LONGEST_GROUP = 4

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<raw>script|style|textarea|template|noscript|iframe|svg|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
MARK = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr br".split()
)
ASIDE_TAGS = frozenset("nav header footer aside form button dialog menu head".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related replies search share sharing sidebar social sponsor sponsored subscribe".split()
)
COMMENT_WORDS = frozenset("comment comments commentlist disqus".split())
# With these a name tells of a page or an article that may have comments, not of the comments.
COMMENT_STATES = frozenset("no has with without open opened closed enabled disabled allow show hide".split())
CONTENT_TAGS = ("article", "main")
# Tags that an opening tag of the same kind closes, as in lists of paragraphs without end tags.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


@dataclass
class Node:
    """Part of a wrapper: an element with its contents, or (label ``()``) a group of elements.

    The contents are a regular expression without alternatives: parts in order,
    each of them optional or repeated or neither. ``size`` counts the text in it, ``pages``
    the pages that have it, and ``digest`` is that of its text if all of them have the same.
    """

    label: str
    parts: list[Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    size: int = 0
    pages: int = 1
    digest: int | None = 0

    def key(self) -> tuple:
        return (self.label, *[part.key() for part in self.parts]) if self.label == "()" else (self.label,)

    def pack(self) -> list:
        return [self.label, int(self.optional), int(self.repeated), self.size, self.pages, self.digest, [part.pack() for part in self.parts]]

    def is_fixed(self) -> bool:
        """Whether several pages have it with the same text."""
        return self.pages > 1 and self.digest is not None


def unpack(values: list) -> Node:
    label, optional, repeated, size, pages, digest, parts = values
    return Node(label, [unpack(part) for part in parts], bool(optional), bool(repeated), size, pages, digest)


def merge(one: Node, other: Node) -> Node:
    """One expression that matches what either of two expressions with the same key matches."""
    return Node(
        one.label,
        align(one.parts, other.parts),
        one.optional or other.optional,
        one.repeated or other.repeated,
        one.size + other.size,
        one.pages + other.pages,
        one.digest if one.digest == other.digest else None,
    )


def join(one: Node, other: Node) -> Node:
    """Merge two parts that follow each other on the same pages."""
    joined = merge(one, other)
    joined.pages = max(one.pages, other.pages)
    joined.digest = None if None in (one.digest, other.digest) else zlib.crc32(b"%d" % other.digest, one.digest)
    return joined


def align(one: list[Node], other: list[Node]) -> list[Node]:
    """Align two token streams; parts without a partner become optional, repeats become groups."""
    a, b = [part.key() for part in one], [part.key() for part in other]
    if a == b:
        return [merge(x, y) for x, y in zip(one, other, strict=True)]
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for k in reversed(range(len(b))):
            longest[i][k] = longest[i + 1][k + 1] + 1 if a[i] == b[k] else max(longest[i + 1][k], longest[i][k + 1])
    found, i, k = [], 0, 0
    while i < len(a) or k < len(b):
        if i < len(a) and k < len(b) and a[i] == b[k]:
            found.append(merge(one[i], other[k]))
            i, k = i + 1, k + 1
            continue
        if k == len(b) or (i < len(a) and longest[i + 1][k] >= longest[i][k + 1]):
            part, i = one[i], i + 1
        else:
            part, k = other[k], k + 1
        found.append(Node(part.label, part.parts, True, part.repeated, part.size, part.pages, part.digest))
    return fold_repeats(found)


def fold_repeats(parts: list[Node]) -> list[Node]:
    """Replace neighbouring equal parts, or equal runs of up to four parts, by one repeated part."""
    for length in range(1, LONGEST_GROUP + 1):
        folded: list[Node] = []
        for part in parts:
            folded.append(part)
            last, before = folded[-length:], folded[-2 * length : -length]
            if len(before) == length and [x.key() for x in last] == [x.key() for x in before]:
                joined = [join(x, y) for x, y in zip(before, last, strict=True)]
                if length == 1:
                    joined[0].repeated = True
                else:
                    joined = [Node("()", joined, repeated=True, size=sum(x.size for x in joined))]
                folded[-2 * length :] = joined
            elif length > 1 and len(folded) > length and folded[-length - 1].label == "()":
                group = folded[-length - 1]
                if [x.key() for x in group.parts] == [x.key() for x in last]:
                    group.parts = [join(x, y) for x, y in zip(group.parts, last, strict=True)]
                    group.size += sum(x.size for x in last)
                    del folded[-length:]
        parts = folded
    return parts


@dataclass
class Opened:
    """An open element: its tag, the place of its event, the text and main text before it, and what it is."""

    tag: str
    at: int
    text: int
    main: int
    content: bool
    aside: bool
    comment: bool


def is_aside_name(name: str) -> bool:
    """Whether a class or id says as a whole that its element is beside the content, as ``cookie-notice`` does."""
    parts = re.split(r"[-_]+", name.lower())
    return all(part in ASIDE_WORDS for part in parts)


def is_comment_name(name: str) -> bool:
    """Whether a class, id or role names reader comments, as ``post-comments``, ``commentList`` and ``comment-12`` do."""
    parts = {part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
    return bool(parts & COMMENT_WORDS) and not parts & COMMENT_STATES


def label_of(tag: str, marks: list[tuple[str, str]]) -> str:
    """The tag with its first class or id without digits, which would differ from page to page."""
    names = [name for kind, value in marks if kind != "role" for name in value.split()]
    first = next((name for name in names if not re.search(r"\d", name)), "") if tag not in CONTENT_TAGS else ""
    return f"{tag}{'.' + first if first else ''}".replace("/", "_").rstrip("!")


def events(page: str | None) -> list[tuple[str, str]]:
    """The page's token stream: (``text``, decoded text), (``open``, label), (``close``, label), (``break``, tag).

    Elements left open are closed where a browser would close them at the latest. In
    labels ``!`` marks what is beside the content. An element that holds most of the
    text in article and main elements, or of all text on a page without them, is never beside it.
    Reader comments always are, however long, unless they enclose such an element or all text.
    """
    page = page or ""
    found: list[tuple[str, str]] = []
    stack: list[Opened] = []
    asides: list[tuple[int, int, int, int, bool]] = []
    at = text = main = within = 0

    def add_text(part: str) -> None:
        nonlocal text
        part = html.unescape(part)
        text += len(part.strip())
        found.append(("text", part))

    def close() -> None:
        nonlocal main, within
        opened = stack.pop()
        if opened.content:
            within -= 1
            if not within:
                main += text - opened.text
        if opened.aside:
            asides.append((opened.at, len(found), text - opened.text, main - opened.main, opened.comment))
        found.append(("close", found[opened.at][1]))

    for token in TOKEN.finditer(page):
        if token.start() > at:
            add_text(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE or tag in VOID:
            found.append(("break" if tag == "br" or tag not in INLINE else "inline", tag))
            continue
        if token["end"]:
            if any(opened.tag == tag for opened in stack):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in SELF_CLOSING and stack and stack[-1].tag == tag:
            close()
        marks = [(name.lower(), a or b or c) for name, a, b, c in MARK.findall(token["attributes"] or "")]
        names = [name for _, value in marks for name in value.split()] if tag not in ("html", "body") else []
        comment = any(map(is_comment_name, names))
        aside = comment or (tag in ASIDE_TAGS and not (tag == "header" and within)) or (
            tag not in CONTENT_TAGS and any(map(is_aside_name, names))
        )
        content = tag in CONTENT_TAGS and not comment
        stack.append(Opened(tag, len(found), text, main, content, aside, comment))
        within += content
        found.append(("open", label_of(tag, marks)))
    if at < len(page):
        add_text(page[at:])
    while stack:
        close()
    for start, end, own_text, own_main, comment in asides:
        if comment and not own_main:
            beside = own_text < text
        else:
            beside = 2 * own_main <= main if main else 2 * own_text <= text
        if beside:
            found[start] = ("open", found[start][1] + "!")
            found[end] = ("close", found[end][1] + "!")
    return found


def page_expression(page: str | None) -> Node:
    """The expression of one page, its repeats folded."""
    root = Node("")
    stack = [root]
    for kind, value in events(page):
        if kind == "open":
            node = Node(value)
            stack[-1].parts.append(node)
            stack.append(node)
        elif kind == "close":
            node = stack.pop()
            node.parts = fold_repeats(node.parts)
            stack[-1].size += node.size
            stack[-1].digest = zlib.crc32(b"%d" % node.digest, stack[-1].digest)
        elif kind == "text" and (size := len(value.strip())):
            stack[-1].size += size
            digest = zlib.crc32(value.strip().encode(errors="replace"))
            stack[-1].digest = zlib.crc32(b"%d" % digest, stack[-1].digest)
            if not stack[-1].parts or stack[-1].parts[-1].label != "#":
                stack[-1].parts.append(Node("#"))
            stack[-1].parts[-1].size += size
            stack[-1].parts[-1].digest = zlib.crc32(b"%d" % digest, stack[-1].parts[-1].digest)
    root.parts = fold_repeats(root.parts)
    return root


def elements(node: Node) -> Iterator[Node]:
    """The elements directly within a node, those of groups included."""
    for part in node.parts:
        if part.label == "()":
            yield from elements(part)
        elif part.label != "#":
            yield part


def loose_text(node: Node) -> Iterator[Node]:
    """The text slots directly within a node, those of groups included."""
    for part in node.parts:
        if part.label == "()":
            yield from loose_text(part)
        elif part.label == "#":
            yield part


def content_paths(wrapper: Node) -> list[str]:
    """Paths of the elements that hold the main text: all article and main elements, or else the densest one.

    Without an article the way leads down as long as one element that is not
    repeated holds most of the text that is not beside the content. Elements passed on
    the way stay too, unless they have the same text on all pages while that one varies.
    """
    found: list[str] = []

    def search(node: Node, path: str) -> None:
        for part in elements(node):
            here = f"{path}/{part.label}"
            if part.label.endswith("!"):
                continue
            if part.label.split(".")[0] in CONTENT_TAGS:
                found.append(here)
            else:
                search(part, here)

    def content(node: Node) -> int:
        return node.size - sum(part.size if part.label.endswith("!") else part.size - content(part) for part in elements(node))

    search(wrapper, "")
    if found:
        return sorted(set(found))
    node, path, kept = wrapper, "", set()
    while True:
        beside = [part for part in elements(node) if not part.label.endswith("!")]
        best = max((part for part in beside if not part.repeated), key=content, default=None)
        if best is None or best.label.split(".")[0] in SELF_CLOSING or content(best) < 0.6 * content(node):
            break
        others = [part for part in beside if part is not best and part.size and (best.is_fixed() or not part.is_fixed())]
        if any(best.is_fixed() or not part.is_fixed() for part in loose_text(node)) or any(part.label == best.label for part in others):
            break
        kept |= {f"{path}/{part.label}" for part in others}
        node, path = best, f"{path}/{best.label}"
    return sorted({*kept, path}) if path else []


def extract(page: str | None, paths: list[str]) -> str:
    """Text blocks in the elements at ``paths``, or in the whole page if it has none there."""
    blocks: dict[bool, list[str]] = {True: [], False: []}
    current: list[str] = []
    stack = [""]
    inside = depth = 0

    def end_block() -> None:
        if text := " ".join("".join(current).split()):
            blocks[False].append(text)
            if inside:
                blocks[True].append(text)
        current.clear()

    for kind, value in events(page):
        if kind == "text":
            if not depth:
                current.append(value)
        elif kind == "break":
            current.append(" ")
            if value == "hr":
                end_block()
        elif kind == "open":
            end_block()
            stack.append(f"{stack[-1]}/{value}")
            depth += value.endswith("!")
            inside += stack[-1] in paths
        elif kind == "close":
            end_block()
            inside -= stack.pop() in paths
            depth -= value.endswith("!")
    end_block()
    return "\n".join(blocks[True] or blocks[False])


def host_of(url: Column) -> Column:
    """The lower-cased host of an address; an empty string without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\s*[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each host as JSON: (host, wrapper).

    Each task aligns the pages of a host that it reads into one expression, so
    only a few small expressions per host travel; they are aligned in two steps.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Node] = {}

        def flush() -> pa.RecordBatch:
            texts = [json.dumps(wrapper.pack()) for wrapper in wrappers.values()]
            batch = pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(texts, pa.string())], ["host", "wrapper"])
            wrappers.clear()
            return batch

        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                expression = page_expression(page.as_py())
                wrappers[host] = merge(wrappers[host], expression) if host in wrappers else expression
                if len(wrappers) >= HELD_HOSTS:
                    yield flush()
        yield flush()

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = None
        for text in rows["wrapper"].sort_values():
            other = unpack(json.loads(text))
            wrapper = other if wrapper is None else merge(wrapper, other)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(wrapper.pack())]})

    parts = pages.select(host_of(pages["url"]).alias("host"), "html").mapInArrow(partial, "host string, wrapper string")
    salted = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(combine, "host string, wrapper string")
    return salted.groupBy("host").applyInPandas(combine, "host string, wrapper string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: the article without what surrounds it.

    The pages of each host are aligned into a wrapper, a regular expression of
    elements without alternatives whose mismatches became optional or repeated
    groups and text slots. It tells where the host keeps its main text; the slots
    there are read from each whole page. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and comments are left out, references decoded,
    white space within a block made one space, and blocks joined by line ends.

    Returns one row per row of ``pages``: page_id, url, text. A null or empty page
    gives an empty text; pages without a readable address share one wrapper; a page
    without the host's main element gives all its text beside menus and the like;
    repeated rows are read alike; an empty table gives no rows; other columns are ignored.
    """
    places = F.udf(lambda text: content_paths(unpack(json.loads(text))), "array<string>")
    wrappers = stored(infer_wrappers(pages).select("host", places("wrapper").alias("paths")), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract(page.as_py(), paths or []) for page, paths in zip(batch.column("html"), batch.column("paths").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"], pages["html"])
    located = rows.withColumn("host", host_of(F.col("url"))).join(wrappers, "host", "left")
    return located.select("page_id", "url", "html", "paths").mapInArrow(read, "page_id long, url string, text string")
