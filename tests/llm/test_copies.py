"""Duplicate detection against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from fintally.llm.bloom import MAX_KEYS
from fintally.llm.exact_dedup import exact_duplicates
from fintally.llm.language_id import identify_languages, train
from fintally.llm.periodic_runs import collapse_runs
from fintally.llm.simhash_dedup import near_duplicates, simhash
from fintally.llm.source_mixing import plan_mix, take_copies
from fintally.llm.substring_dedup import remove_repeated_passages
from fintally.operators.graphs import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, size int"


def made_up_texts(seed: int = 3, count: int = 120) -> list[tuple]:
    """Texts of few different words with copies, near copies and shared passages; made up for the tests."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Éa", "ß", "x" * 300]
    passage = " ".join(draw.choice(words) for _ in range(55))
    texts = [None, "", " ", "one", "two words", "a\tb\n c", "a b c", "same " * 400]
    while len(texts) < count:
        kind = draw.random()
        if kind < 0.5:
            texts.append(" ".join(draw.choice(words) for _ in range(draw.choice([3, 12, 13, 14, 200]))))
        elif kind < 0.65:
            texts.append(draw.choice(texts))
        elif kind < 0.8:
            near = (draw.choice(texts) or "x").split(" ")
            near[draw.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
        else:
            texts.append(f"{draw.random()} start {passage}\n{draw.random()}")
    ids = draw.sample(range(1000), len(texts))
    return [(i, text, 1) for i, text in zip(ids, texts)]


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.lit("00")])
def test_exact_duplicates(spark, content_hash):
    """Also when every text has the same hash, so that only their bytes tell them apart."""
    rows = made_up_texts()
    groups: dict[str, list[int]] = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), content_hash=content_hash).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def brute_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(links: dict[int, set[int]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for start in sorted(links):
        waiting = [start]
        while waiting:
            if (node := waiting.pop()) not in found:
                found[node] = start
                waiting += links[node]
    return found


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_near_duplicates(spark, max_bits):
    rows = made_up_texts()
    prints = {i: brute_fingerprint(text) for i, text, _ in rows}
    links = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits} for i in prints}
    components = brute_components(links)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), max_bits=max_bits).collect()
    assert {tuple(r) for r in got} == {(i, f"{prints[i]:016x}", components[i]) for i in prints}
    assert len(got) == len(rows)


def test_dense_fingerprints_link_through_chains(spark):
    """Texts of one word each have hashes far apart; chains are tested on the component step itself."""
    draw = random.Random(5)
    pairs = [(i, i + 1) for i in range(0, 200)] + [(500, x) for x in range(501, 700)] + [
        (draw.randrange(1000, 1100), draw.randrange(1000, 1100)) for _ in range(60)] + [(7, 7), (None, 3)]
    links: dict[int, set[int]] = {}
    for a, b in pairs:
        if a is not None and a != b:
            links.setdefault(a, set()).add(b)
            links.setdefault(b, set()).add(a)
    got = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in got} == set(brute_components(links).items()) and len(got) == len(links)


def test_simhash_of_odd_texts():
    assert simhash(None, 3) == simhash(" \n", 3) == 0
    assert simhash("A b", 3) == simhash("a  B", 3) != simhash("É b", 3)


@pytest.mark.parametrize("max_keys", [MAX_KEYS, 0])
def test_repeated_passages(spark, max_keys):
    """With a filter, and with more shared anchors than a filter may hold."""
    rows = made_up_texts()
    seen: dict[tuple, int] = {}
    want = set()
    for i, text, _ in sorted(rows):
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 13]) for k in range(len(words) - 12)]
        gone = {k + n for k, window in enumerate(windows) if window in seen for n in range(13)}
        for window in windows:
            seen.setdefault(window, i)
        want.add((i, 1, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), max_keys=max_keys).drop("text").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert any(row[3] for row in want)


def test_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, id int, fingerprint int, n_words int, hash int")
    one = spark.createDataFrame([(1, "a b", 5, 5, 5, 5)], empty.schema)
    for table, count in ((empty, 0), (one, 1)):
        assert exact_duplicates(table).count() == count
        assert near_duplicates(table).count() == count
        assert remove_repeated_passages(table).count() == count


ODD_COLUMNS = "doc_id bigint, text string, source string, _id int, _row int, _key int, _host int, row int, id int, copies int, words int"


def test_every_column_of_the_input_survives(spark):
    """Whatever its name, in a very long text too."""
    rows = [(i, text, "s", *range(8)) for i, text in enumerate(["a b " * 2_000_000, "x y " * 9, None])]
    docs = spark.createDataFrame(rows, ODD_COLUMNS)
    model = train(docs.withColumn("lang", F.lit("en")))
    for table in (remove_repeated_passages(docs), identify_languages(docs, model), collapse_runs(docs),
                  take_copies(docs, plan_mix(docs, docs.select("source", F.lit(1).alias("weight")).distinct()))):
        got = table.select(*docs.columns).collect()
        assert {tuple(r)[3:] for r in got} == {tuple(range(8))} and {r.doc_id for r in got} >= {0}
    assert exact_duplicates(docs).count() == near_duplicates(docs).count() == 3


def test_windows_of_one_hash_are_told_apart(spark):
    """Half of the bits are the same for all windows here."""
    draw = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(i, " ".join(draw.choices(["a", "b", "c"], k=60)) + (f" {passage}" if i % 9 == 0 else "")) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")

    def collide(data: bytes) -> bytes:
        return b"\0" * 8 + xxhash.xxh3_64_digest(data)

    want = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(docs, window_digest=collide).collect()} == want
    assert want[9] >= 20 and not want[1]
