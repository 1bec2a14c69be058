"""Main text of web pages, found with a wrapper learned for every host.

Every page is read without its asides first: menus, comments, adverts and the like, known by the tags and names of
their elements. What is left still has the host's template in it. The token streams (tags and texts) of a host's
pages are aligned one after the other into one expression without alternatives: what only some pages have becomes
optional, what comes again becomes repeated, and a text that differs between
pages becomes a slot. The expression then tells which texts are the template's, and every page
of the host is read with that answer.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.llm.url_filter import url_host
from fintally.sources.tables import materialize

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"""
                   r"""|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
                   r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
                      span strike strong sub sup time tt u var wbr""".split())
#: An opening tag ends these if they are still open.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: An open paragraph ends before any of these.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6
                              header hr main nav ol p pre section table ul""".split())
ARTICLE = frozenset(["article", "main"])
ARTICLE_NAMES = frozenset(["main", "main-content"])
#: Elements, and classes, ids and roles, whose text is not part of an article.
ASIDE_TAGS = frozenset("head nav footer aside button select dialog menu".split())
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
ASIDE_WORDS = COMMENT_WORDS | frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    consent cookie cookies disclaimer discussion footer login menu modal nav navbar navigation newsletter notice
    notification pager pagination popup promo promoted promotion related search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split())
#: A class such as ``left-sidebar-box`` means the same as ``sidebar``; ``has-sidebar`` does not.
PLACE_WORDS = frozenset("""area article bar block body bottom box button buttons container form global group icons inner item items
    left link links list main outer page panel post primary right secondary section site text thread top unit wrap wrapper""".split())
#: Outside the article only; inside, they hold its title.
HEADER_NAMES = frozenset("header masthead site-header main-header global-header top-header".split())
#: A new list item, row or paragraph does not end one outside of these.
HOLDS = frozenset("table ul ol dl div article section main aside td th form button".split())
#: Text in elements nested deeper than this counts as text of the one at this depth.
DEEPEST = 100
#: Classes of more words than this name a single page or are made by a program, and don't tell templates apart.
CLASS_WORDS = 3
CONTAINERS = frozenset("html body div section center table tbody tr td".split())
#: Shares in which the tasks' expressions of one host are merged.
HOST_SHARES = 32
TEXT = "#"


def _name(tag: str, more: str) -> str:
    """Tag with its classes, id and role; digits, which often number a page, are left out."""
    names = {"-".join(re.findall("[a-z]+", name)) for m in NAMES.finditer(more)
             for name in (m[1] or m[2] or m[3] or "").lower().split()}
    return ".".join([tag, *sorted(names - {""})])


@lru_cache(1 << 14)
def _marks_article(name: str) -> bool:
    tag, *names = name.split(".")
    return tag in ARTICLE or not ARTICLE_NAMES.isdisjoint(names)


def _says(name: str, words: frozenset[str]) -> bool:
    """Whether a whole class, id or role of the element is made of these words and words for places."""
    return any(not words.isdisjoint(own) and own <= ASIDE_WORDS | PLACE_WORDS
               for own in (set(n.split("-")) for n in name.split(".")[1:]))


@lru_cache(1 << 14)
def _role(name: str) -> str:
    """What the element's tag and names say: ``aside``, ``header``, ``perhaps`` an aside, ``article`` or nothing."""
    tag, *names = name.split(".")
    if tag in ("html", "body"):
        return ""
    if tag in ASIDE_TAGS or tag != "main" and _says(name, COMMENT_WORDS):
        return "aside"
    if _marks_article(name):
        return "article"
    if tag == "header" or not HEADER_NAMES.isdisjoint(names):
        return "header"
    return "perhaps" if tag == "form" or _says(name, ASIDE_WORDS) else ""


def read_tokens(page: str) -> Iterator[tuple[str, str]]:
    """The page as ``("open", name)``, ``("close", name)``, ``("void", tag)`` and ``("text", text)``.
    Missing end tags are supplied and stray ones ignored."""
    open_tags: list[str] = []
    names: list[str] = []
    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            yield "text", page[at:token.start()]
        at, tag = token.end(), (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            yield "void", tag
            continue
        cut = len(open_tags)
        if token["end"]:
            if tag in open_tags:
                last = len(open_tags) - 1 - open_tags[::-1].index(tag)
                if tag not in INLINE or INLINE.issuperset(open_tags[last:]):
                    cut = last
        else:
            ended = {"p"} if tag in ENDS_PARAGRAPH else ENDED_BY.get(tag, ())
            inside = next((i for i in range(len(open_tags), 0, -1) if open_tags[i - 1] in HOLDS), 0)
            cut = next((i for i in range(inside, len(open_tags)) if open_tags[i] in ended), cut)
        for name in reversed(names[cut:]):
            yield "close", name
        del open_tags[cut:], names[cut:]
        if not token["end"]:
            open_tags.append(tag)
            names.append(_name(tag, token["more"]))
            yield "open", names[-1]
    if at < len(page):
        yield "text", page[at:]
    for name in reversed(names):
        yield "close", name


def content_tokens(page: str) -> Iterator[tuple[str, str]]:
    """The tokens of a page without its asides.

    Some classes that name asides are also given to the frame around a whole page. Such an element is a frame, not an
    aside, if nothing outside of the elements so named has a sign of the article: a main heading or a paragraph of a
    marked article, else any paragraph, else any text. Comments are always left out, and headers outside of a marked article.
    """
    tokens = list(read_tokens(page))
    signs = np.zeros((3, len(tokens) + 1), np.int64)
    ends, doubtful, skipped = {}, {-1: []}, set()
    path: list[tuple[int, str]] = []
    holders, hidden, marked = [-1], 0, 0
    for i, (kind, value) in enumerate(tokens):
        if kind == "open":
            role = "" if hidden else _role(value)
            if role == "aside" or role == "header" and not marked:
                skipped.add(i)
                hidden += 1
                role = "hidden"
            elif role == "perhaps":
                doubtful[holders[-1]].append(i)
                doubtful[i] = []
                holders.append(i)
            marked += role == "article"
            path.append((i, role))
            tag = value.partition(".")[0]
            signs[:2, i + 1] = not hidden and (tag in ("h1", "main") or tag == "p" and marked > 0), not hidden and tag == "p"
        elif kind == "close":
            start, role = path.pop()
            ends[start] = i
            hidden -= role == "hidden"
            marked -= role == "article"
            if role == "perhaps":
                holders.pop()
        elif kind == "text":
            signs[2, i + 1] = not hidden and not value.isspace()
    signs = signs.cumsum(axis=1)
    waiting = [(-1, 0, len(tokens))]
    while waiting:
        holder, start, end = waiting.pop()
        own = doubtful[holder]
        for counts in signs:
            inside = [counts[ends[i] + 1] - counts[i] for i in own]
            if total := counts[end] - counts[start]:
                break
        for i, count in zip(own, inside):
            if count and total == sum(inside):
                waiting.append((i, i, ends[i] + 1))
            else:
                skipped.add(i)
    i = 0
    while i < len(tokens):
        if i in skipped:
            i = ends[i]
        else:
            yield tokens[i]
        i += 1


def _wrapper_name(name: str) -> str:
    tag, *names = name.split(".")
    return ".".join([tag, *(n for n in names if n.count("-") < CLASS_WORDS)])


def page_expression(page: str) -> dict:
    """One page's content as an expression: elements with their content in order, where
    like elements are already one repeated element. ``page`` tells texts of different pages apart."""
    number = zlib.crc32(page.encode("utf-8", "replace"))
    path = [{"name": "", "items": []}]
    depth = 0
    for kind, value in content_tokens(page):
        if kind == "open":
            depth += 1
            if depth <= DEEPEST:
                path.append({"name": _wrapper_name(value), "items": []})
        elif kind == "close":
            if depth <= DEEPEST:
                done = path.pop()
                path[-1]["items"].append(_gathered(done))
            depth -= 1
        elif kind == "text" and (text := " ".join(value.split())):
            path[-1]["items"].append({"name": TEXT, "text": zlib.crc32(text.encode("utf-8", "replace")), "page": number})
    return _gathered(path[0])


def _names(items: list[dict]) -> list[str]:
    return [item["name"] for item in items]


def _gathered(node: dict) -> dict:
    """The node with items of one name merged into a repeated one.

    If others stand between them, all of its items are a repeated group of optional parts, which fits them in any order. So a node never
    has more items than there are names, however many pages are merged.
    """
    names = _names(node["items"])
    if len(set(names)) == len(names):
        return node
    found: dict[str, dict] = {}
    mixed = node.get("mixed", False)
    for i, item in enumerate(node["items"]):
        if item["name"] in found:
            mixed = mixed or names[i - 1] != item["name"]
            found[item["name"]] = merge(found[item["name"]], item) | {"repeated": True}
        else:
            found[item["name"]] = item
    items = list(found.values())
    return node | ({"items": [item | {"optional": True} for item in items], "mixed": True} if mixed else {"items": items})


def merge(a: dict, b: dict) -> dict:
    """One expression that fits whatever either of two equally named ones fits."""
    flags: dict = {k: True for k in ("optional", "repeated", "mixed") if k in a or k in b}
    if a["name"] == TEXT:
        return flags | {"name": TEXT, "text": a["text"] if a["text"] == b["text"] else None,
                        "page": a["page"] if a["page"] == b["page"] else None}
    ours, theirs = a["items"], b["items"]
    if (left := _names(ours)) == (right := _names(theirs)):
        return flags | {"name": a["name"], "items": [merge(x, y) for x, y in zip(ours, theirs)]}
    items: list[dict] = []
    if "mixed" in flags:  # in any order, so equal names fit each other wherever they stand
        known = {item["name"]: item for item in theirs}
        items = [merge(item, known.pop(item["name"])) if item["name"] in known else item | {"optional": True} for item in ours]
        return flags | {"name": a["name"], "items": items + [item | {"optional": True} for item in known.values()]}
    for what, i, j, m, n in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if what == "equal":
            items += [merge(x, y) for x, y in zip(ours[i:j], theirs[m:n])]
        else:
            items += [x | {"optional": True} for x in ours[i:j] + theirs[m:n]]
    return _gathered(flags | {"name": a["name"], "items": items})


def _section(path: tuple[str, ...]) -> int:
    """Depth of the innermost container on a path."""
    return next((i for i in range(len(path), 0, -1) if path[i - 1].partition(".")[0] in CONTAINERS), 0)


def article_paths(wrapper: dict) -> list[str]:
    """Paths of the wrapper's elements that hold text; those of the template's own texts start with ``?``.

    All text in elements that mark an article can belong to it, and outside of them all that is not
    the same on different pages. Labels that pages repeat belong to it where they stand in one container with such text.
    """
    slots: list[tuple[tuple[str, ...], bool, bool]] = []
    waiting: list[tuple[dict, tuple[str, ...], bool]] = [(wrapper, (), False)]
    while waiting:
        node, path, marked = waiting.pop()
        for item in node["items"]:
            if item["name"] == TEXT:
                slots.append((path, marked, item["text"] is None or item["page"] is not None))
            else:
                waiting.append((item, (*path, item["name"]), marked or _marks_article(item["name"])))
    sections = {path[:_section(path)] for path, marked, telling in slots if telling and not marked}
    frames = {path for path in sections if not path or path[-1].partition(".")[0] in ("html", "body")}

    def kept(path: tuple[str, ...]) -> bool:
        own = _section(path)
        return path[:own] in sections or any(path[:i] in sections - frames for i in range(own))

    return sorted({("" if marked or kept(path) else "?") + "/".join(path) for path, marked, _ in slots})


@lru_cache(1 << 10)
def _ranks(paths: frozenset[str]) -> dict[str, int]:
    """0 for paths in a marked article, 1 for other text of articles, 2 for labels."""
    return {path.removeprefix("?"): 2 if path[:1] == "?" else 0 if any(map(_marks_article, path.split("/"))) else 1
            for path in sorted(paths, key=lambda path: path[:1] != "?")}


def article_text(page: str | None, paths: frozenset[str]) -> str:
    """Text at the given paths: character references decoded, white space folded, and one
    space between blocks.

    A marked article is the page's text if it holds most of what is not the template's. Otherwise the marks stand for something
    less, and all such text counts, but for marked elements that are nothing but links to other pages. A page with nothing but
    the template's texts gives these.
    """
    ranks = _ranks(paths)
    parts: list[tuple[int, str]] = []
    path: list[str] = []
    rank, depth, links, length = ranks.get(""), 0, 0, [0, 0, 0]
    linked = 0
    for kind, value in content_tokens(page or ""):
        if kind == "text":
            if rank is not None:
                text = html.unescape(value)
                parts.append((rank, text))
                size = len("".join(text.split()))
                length[rank] += size
                linked += size if links and not rank else 0
            continue
        tag = value.partition(".")[0]
        if tag not in INLINE:
            parts.append((-1, " "))
        if kind != "void":
            links += (tag == "a") * (1 if kind == "open" else -1)
            depth += kind == "open"
            if depth <= DEEPEST:
                path.append(_wrapper_name(value)) if kind == "open" else path.pop()
                rank = ranks.get("/".join(path))
            depth -= kind == "close"
    marked, other, _ = length
    if not marked and not other:
        chosen = {2}
    elif marked - linked >= other:
        chosen = {0}
    else:
        chosen = {1} if marked == linked else {0, 1}
    return " ".join("".join(text for rank, text in parts if rank == -1 or rank in chosen).split())


def learn_wrappers(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """``(host, paths)``: where the article stands on each host's pages.

    All pages take part. Each task aligns its own pages first and passes on one
    expression per host. Those of a host that many tasks have met are merged in shares, then the
    shares, and each merge reads them one at a time, so no task holds them all.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, dict] = {}
        for batch in batches:
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = page_expression(page.as_py())
                wrappers[name] = merge(wrappers[name], own) if name in wrappers else own
        yield pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()),
                                          pa.array(map(json.dumps, wrappers.values()), pa.string())],
                                         names=["host", "wrapper"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, whole = None, None
        for batch in batches:
            for name, text in zip(batch.column("host").to_pylist(), batch.column("wrapper")):
                part = json.loads(text.as_py())
                whole = merge(whole, part) if whole else part
        yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([json.dumps(whole)], pa.string())],
                                         names=["host", "wrapper"])

    @F.arrow_udf("array<string>")
    def paths(wrappers: pa.Array) -> pa.Array:
        return pa.array([article_paths(json.loads(text.as_py())) for text in wrappers], pa.list_(pa.string()))

    wrapper = "host string, wrapper string"
    return (pages.where(F.col(html_col).isNotNull()).select(host.alias("host"), F.col(html_col).alias("page"))
            .mapInArrow(align, wrapper).withColumn("share", F.pmod(F.spark_partition_id(), F.lit(HOST_SHARES)))
            .groupBy("host", "share").applyInArrow(combine, wrapper)
            .groupBy("host").applyInArrow(combine, wrapper)
            .select("host", paths("wrapper").alias("paths")))


def extract_articles(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars``, the main text of each page, to every row of ``pages``.

    The whole page is read. A NULL page has an empty text. Pages whose url is NULL or
    has no host share one wrapper. Columns ``text`` and ``n_chars`` of ``pages`` are replaced.
    """
    @F.arrow_udf("string")
    def text_of(html_pages: pa.Array, paths: pa.Array) -> pa.Array:
        known: dict[tuple[str, ...], frozenset[str]] = {}
        texts = []
        for page, own in zip(html_pages, paths):
            own = tuple(own.as_py() or ())
            texts.append(article_text(page.as_py(), known.setdefault(own, frozenset(own))))
        return pa.array(texts, pa.string())

    wrappers = materialize(learn_wrappers(pages, url_host(F.col(url_col)), html_col), "page_wrappers")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in ("text", "n_chars")]).alias("row"),
                        url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("page"))
    return (rows.join(wrappers, "host", "left").select("row.*", text_of(F.col("page"), F.col("paths")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
