"""Web pages, archives and vectors. Addresses and pages are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from fintally.llm.bloom import build_filter, may_contain
from fintally.llm.html_extraction import article_paths, article_text, extract_articles, merge, page_expression
from fintally.llm.url_filter import judge_urls
from fintally.llm.vector_search import CentroidGraph, nearest_neighbours
from fintally.llm.warc_archive import plan_records, read_archive, write_archive

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "http://", "http://a.NET", "http://a.net/x", "https://b.example.net/en/1?q=/",
            "https://example.net/en", "http://anexample.net/en/", "http://example.com/de/a://b/", "http://org/fr/x#y",
            "http://x.org/fr/", "http://net/?/en/", "x\ny://example.com/de/\n1", "http://a.net/x"]
    want = []
    for url in urls:
        _, found, rest = (url or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if found else ""
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fits = [(len(rule), rule, verdict) for rule, verdict in RULES
                if f".{host.lower()}".endswith(f".{rule.partition('/')[0]}") and path.startswith("/" + rule.partition("/")[2])]
        want.append((url, host.lower(), path, *(max(fits)[1:] if fits else (None, "allow"))))
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, want))


def test_filter_never_misses_a_key(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 5000)
    table = build_filter(spark.createDataFrame([(int(k),) for k in keys], "k bigint"))
    assert may_contain(table, keys).all()
    assert may_contain(table, np.random.default_rng(2).integers(-2**63, 2**63, 20000)).mean() < 0.05


def test_archive_round_trip(spark, tmp_path):
    draw = random.Random(4)
    bodies = [None, "", "é" * 500, "b" * 999, *("c" * 1000 + str(i) for i in range(4)), draw.randbytes(2_000_000).hex()]
    rows = [(i, draw.choice(["http://a/\r\nX: 1", None]), draw.choice(bodies)) for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    index = write_archive(plan_records(pages), str(tmp_path))
    got = {int(r.record_id): r for r in read_archive(index, str(tmp_path)).collect()}
    payload = {i: (body or "").encode() for i, _, body in rows}
    last = {data: i for i, data in payload.items()}
    assert len(got) == len(rows)
    for i, data in payload.items():
        record, stored = got[i], len(data) < 1000 or last[data] == i
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (record.record_type, record.refers_to) == (("response", None) if stored else ("revisit", str(last[data])))
        assert record.payload == (data if stored else None)
    one = read_archive(index.where("record_id = '7'"), str(tmp_path)).collect()
    assert [r.record_id for r in one] == ["7"]
    for bundle in tmp_path.glob("*.zst"):  # plain decoders skip the seek table
        with bundle.open("rb") as file:
            assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read(8) == b"WARC/1.1"
    nothing = write_archive(plan_records(pages.limit(0)), str(tmp_path))
    assert read_archive(nothing, str(tmp_path)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 3, 4000])
def test_vector_recall(spark, count):
    random_numbers = np.random.default_rng(6)
    vectors = random_numbers.normal(size=(count, 24)).tolist()
    vectors[100:400] = [vectors[0] for _ in vectors[100:400]]  # one vector that many rows share
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, []]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest_neighbours(table, F.col("id") % 50 == 0).collect()
    unit = np.array(vectors).reshape(-1, 24)
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    hits, asked = 0, range(0, count, 50)
    for query in asked:
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        cosine = unit @ unit[query]
        assert [r[0] for r in own] == list(range(1, min(5, count - 1) + 1)) and query not in {r[1] for r in own}
        assert all(score == pytest.approx(cosine[i], abs=1e-12) for _, i, score in own)
        nearest = sorted((i for i in range(count) if i != query), key=lambda i: (-round(cosine[i], 12), i))[:5]
        hits += len({r[1] for r in own} & set(nearest))
    assert hits >= 0.9 * min(5, max(0, count - 1)) * len(asked)


def page(article: str, menu: str = "Home", tag: str = "article") -> str:
    return (f"<!doctype html><html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><header>Site</header>"
            f"<nav><ul><li>{menu}<li>About</ul></nav><div class='cookie-notice'>We use cookies {menu}</div>"
            f"<{tag}>{article}<form><button>Send</button></form><div id=comments><p>Nice {menu}!</div></{tag}>"
            f"<aside>Ads {menu}</aside><footer>&copy; {menu}</footer></body></html>")


@pytest.mark.parametrize("tag", ["article", "div"])
def test_article_text(spark, tag):
    """With and without a template that marks the article."""
    bodies = {f"<h1>Head {i}</h1><p>One &amp; tw<b>o</b>\n {i} <p>x<br>y &lt;{i}&gt;" + "<p>more words here" * i:
              f"Head {i} One & two {i} x y <{i}>" + " more words here" * i for i in range(1, 9)}
    rows = [(i, "http://a.org/1", page(body, f"Menu {i}", tag), 5) for i, body in enumerate(bodies)]
    rows += [(90, "http://a.org/2", None, 5), (91, None, "", 5), (92, "http://b.org/", "just text", 5),
             (93, "http://c.org", "<div>" * 3000 + "deep", 5), (94, "http://c.org", "</p></div><b", 5)]
    got = extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string, text int")).collect()
    text = {r.page_id: r.text for r in got}
    assert [text[i] for i in range(8)] == list(bodies.values())
    assert (text[90], text[91], text[92]) == ("", "", "just text") and len(got) == len(rows)
    assert all(r.n_chars == len(r.text) for r in got)


def test_wrapper_marks_optional_and_repeated_parts():
    whole = merge(page_expression("<ul><li>a<li>b</ul><p>x"), page_expression("<ul><li>c</ul><h2>n</h2><p>y"))
    assert [(i["name"], "repeated" in i, "optional" in i) for i in whole["items"]] == [
        ("ul", False, False), ("h2", False, True), ("p", False, False)]
    assert whole["items"][0]["items"][0]["repeated"]
    assert article_text("<p>z", frozenset(article_paths(whole))) == "z"


def texts_of(spark, pages: list[tuple[str | None, str]]) -> list[str]:
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    got = extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


@pytest.mark.parametrize("url", ["http://a.org/", None])
def test_templates_of_one_host_do_not_cost_each_other_text(spark, url):
    """Marked pages, pages without a mark, a rare template, and a title beside the text."""
    site = "<body><div class=brand>Site name</div>"
    pages = [(f"{site}<article><h1>A{i}</h1><p>{'marked text ' * 30}{i}</article>", f"A{i} {'marked text ' * 30}{i}")
             for i in range(5)]
    pages += [(f"{site}<div class=title>Title {i}</div><div class=text><h2>Summary</h2><p>{'plain text ' * 40}{i}</div>",
               f"Title {i} Summary {'plain text ' * 40}{i}") for i in range(5)]
    pages += [(f"{site}<section><p>short note</section>", "short note")] * 2
    assert texts_of(spark, [(url, page) for page, _ in pages]) == [text for _, text in pages]


@pytest.mark.parametrize("start", [
    "<html class=no-comments><body class='page has-sidebar'><div>", "<body class=sidebar><main class=search>",
    "<body><article class='post comments-open'>", "<body><div class='content share-enabled'>", "<body><div class=widget>"])
def test_layout_classes_do_not_hide_the_page(spark, start):
    pages = [f"{start}<h1>Head {i}</h1><p>{'some words ' * 9}{i}<div class='left-sidebar-box'>Ads {i}</div>" for i in range(3)]
    assert texts_of(spark, [("http://a.org/", page) for page in pages]) == [
        f"Head {i} {'some words ' * 9}{i}" for i in range(3)]


STORY = "The river rose again last night and the old bridge is closed. "


def test_comments_and_notices_are_never_the_article(spark):
    """However long they are beside a short article."""
    notice = "We keep what you read here for thirty days and share it with our partners. " * 4
    pages = [f"<body><div class=top-line>{notice}</div><div class=text><p>Short news {i}</div><div id=comments>"
             + f"<p>I don't agree at all {i}!" * 40 + "</div>" for i in range(4)]
    pages += [f"<body><article><p>Short piece {i}</article><article class=comment-body><p>{STORY * 9}{i}</article>" for i in range(3)]
    assert texts_of(spark, [("http://a.org/", page) for page in pages]) == [f"Short news {i}" for i in range(4)] + [
        f"Short piece {i}" for i in range(3)]


def test_a_link_card_does_not_hide_the_story(spark):
    pages = [f"<body><div class=story><h1>Flood {i}</h1><p>{STORY * 5}{i}</div><article><a href=/{i}>Read on: fire {i}</a></article>"
             for i in range(4)]
    assert texts_of(spark, [("http://a.org/", page) for page in pages]) == [f"Flood {i} {STORY * 5}{i}" for i in range(4)]


def test_menus_are_left_out_at_any_depth(spark):
    pages = ["<div>" * 400 + f"<nav><a>Menu {i}</a></nav><p>Deep text {i}<div class=sidebar><p>Ads {i}</div>" for i in range(3)]
    assert texts_of(spark, [("http://a.org/", page) for page in pages]) == [f"Deep text {i}" for i in range(3)]


def test_the_frame_of_a_page_is_no_aside(spark):
    """A form or a box with an aside's name around everything, beside real asides."""
    pages = [f"<body><form><div class='page widget'><h1>Head {i}</h1><p>{STORY}</div><div class=newsletter><p>Join {i}</div></form>"
             for i in range(3)]
    pages += [f"<body><div class=panel-box><p>{STORY}{i}</div><div class=sidebar><article>Other news {i}</article></div>" for i in range(3)]
    assert texts_of(spark, [("http://a.org/", page) for page in pages]) == [f"Head {i} {STORY.strip()}" for i in range(3)] + [
        f"{STORY}{i}" for i in range(3)]


def test_unmarked_pages_need_the_whole_host(spark):
    """One page alone can't tell the template's texts from its own."""
    pages = [f"<body><div class=brand>The Daily River</div><div class=text><p>{STORY}{i}</div><div class=imprint>Printed in town</div>"
             for i in range(5)]
    assert texts_of(spark, [("http://a.org/", page) for page in pages]) == [f"{STORY}{i}" for i in range(5)]
    alone = texts_of(spark, [(f"http://a{i}.org/", page) for i, page in enumerate(pages)])
    assert alone == [f"The Daily River {STORY}{i} Printed in town" for i in range(5)]


def count_items(node: dict) -> int:
    return 1 + sum(map(count_items, node.get("items", [])))


def test_a_wrapper_stops_growing():
    """Pages of blocks in any order and number, with a class of their own each."""
    draw = random.Random(3)
    whole, sizes = None, []
    for i in range(2000):
        blocks = "".join(f"<{tag}>{draw.random()}</{tag}>" for tag in draw.choices("h2 p ul table blockquote figure pre div".split(), k=40))
        name = "-".join(draw.choices("abcdefgh", k=5))
        own = page_expression(f"<body><div class='post {name}'>{blocks}</div>")
        whole = merge(whole, own) if whole else own
        sizes.append(count_items(whole))
    assert sizes[-1] == sizes[100] < 60


def test_pages_in_odd_tables(spark):
    one = spark.createDataFrame([("http://a.org", "<p>x" + " y" * 2_000_000, 1, 2, 3, 4)],
                                "url string, html string, _host int, host int, row int, paths int")
    (row,) = extract_articles(one).collect()
    assert row.n_chars == 4_000_001 and (row._host, row.host, row.row, row.paths) == (1, 2, 3, 4)
    assert extract_articles(one.limit(0)).count() == 0


def test_cosines_of_tiny_and_huge_vectors(spark):
    rows = [(0, [1e-200, 2e-200]), (1, [2e200, 1e200]), (2, [3.0, 6.0]), (3, [-1e-300, 0.0]), (4, [5e-324, 5e-324])]
    table = spark.createDataFrame([(*row, 7, 7) for row in rows], "vec_id bigint, embedding array<double>, id int, score int")
    got = {(r.query_id, r.vec_id): r.score for r in nearest_neighbours(table, F.lit(True)).collect()}
    angle = {0: np.arctan2(2, 1), 1: np.arctan2(1, 2), 2: np.arctan2(6, 3), 3: np.pi, 4: np.pi / 4}
    assert got == {(a, b): pytest.approx(np.cos(angle[a] - angle[b]), abs=1e-12) for a in angle for b in angle if a != b}


def test_a_walk_compares_no_centroid_twice(monkeypatch):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3040, 12)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    sample, vectors = vectors[40:], vectors[:40]
    graph, compared, einsum = CentroidGraph.fit(sample, 400), [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda *args: compared.append(einsum(*args)) or compared[-1])
    found, far = graph.search(vectors, 30)
    assert sum(cosines.size for cosines in compared) <= len(vectors) * len(graph.centroids)
    cosine = vectors @ graph.centroids.T
    assert np.allclose(far, np.sqrt(2 - 2 * np.take_along_axis(cosine, found, axis=1)), atol=1e-3) and (np.diff(far) >= 0).all()
    assert (found[:, 0] == cosine.argmax(axis=1)).mean() > 0.95 and all(len(set(row)) == 30 for row in found.tolist())
    assert graph.within(vectors[:0], 1.1, 4) == []


def test_what_is_found_for_a_query_holds_no_vector(spark):
    """Two rows share the id 1, and two the vector of the first row, one of them with a negative zero."""
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, -0.0]), (3, [3.0, 4.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("id") < 3, k=1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 1.0), (1, 1, 3, 0.8), (2, 1, 1, 1.0)]
    assert re.search(r"FlatMapCoGroupsInArrow .*\[query#\d+L, ids#\d+, score#\d+\]", found._jdf.queryExecution().toString())


def test_long_urls_and_odd_tables(spark):
    urls = ["http://a.net/" + "/" * 100_000, "http://example.net/en/" + "x/" * 50_000, "http://" + "a." * 20_000 + "org/fr/", "http://org/fr/" + "y" * 99]
    pages = spark.createDataFrame([(i, url, 1, 2, 3, 4) for i, url in enumerate(urls)], "_id int, url string, rule int, _url int, _hit int, row int")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = judge_urls(pages, rules).orderBy("_id").collect()
    assert [r.rule for r in got] == ["net/", "example.net/en/", "org/fr/", "org/fr/"]
    assert {(r._url, r._hit, r.row) for r in got} == {(2, 3, 4)}
    assert judge_urls(pages.limit(0), rules).count() == 0 and judge_urls(pages, rules.limit(0)).where("rule IS NULL").count() == 4


def test_lists_and_queries_in_parts_find_the_same(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(900, 8)).tolist()
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    whole = {tuple(r) for r in nearest_neighbours(table, F.col("id") % 3 == 0).collect()}
    monkeypatch.setattr("fintally.llm.vector_search.PART_SIZE", 40)
    assert {tuple(r) for r in nearest_neighbours(table, F.col("id") % 3 == 0).collect()} == whole
