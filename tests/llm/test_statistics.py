"""Token counts, periodic runs and importance resampling against brute force on small made-up texts."""

from __future__ import annotations

import json
import math
import os
import random
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fintally.llm.jobs import COUNT_VOCABULARY, run_digests
from fintally.llm.periodic_runs import collapse_runs, find_runs, range_successors
from fintally.llm.target_resampling import draw_documents, exact_ranks
from fintally.llm.token_counts import TokenCounter, count_tokens, load_counter


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], COUNT_VOCABULARY)


def test_token_counts_are_those_of_the_library(spark, vocabulary_file):
    draw = random.Random(5)
    texts = [None, "", " ", "   ", "a  b", "a\n b", "a \n\n  b\t", "It's we'll 12,000 x_y", "日本語 テキスト ½", "aaaa" * 999,
             "a<|endoftext|>b", "<|endoftext|><|endoftext|>", "".join(draw.choice("acgt") for _ in range(20_000)), " " * 700_000,
             "the cat " * 80_000, "　x\x1c y\x85 z", "é​🙂🙂"]
    texts += ["".join(draw.choice(" \n\tab'sT1.é") for _ in range(40)) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "old") for i, text in enumerate(texts)], "id int, text string, n_tokens string")
    got = dict(count_tokens(docs, load_counter(spark, vocabulary_file)).select("id", "n_tokens").collect())
    library = Tokenizer.from_file(vocabulary_file)
    assert got == {i: len(library.encode(text or "", add_special_tokens=False)) for i, text in enumerate(texts)}
    assert count_tokens(docs.limit(0), load_counter(spark, vocabulary_file)).count() == 0


def test_token_counts_of_every_code_point(vocabulary_file):
    """The pre-tokens treat every character as the library does."""
    with open(vocabulary_file, encoding="utf-8") as file:
        counter = TokenCounter(json.load(file))
    texts = [f"a{c}b 1{c}{c} .{c}" for c in map(chr, range(0x30000)) if not 0xD800 <= ord(c) < 0xE000]
    library = Tokenizer.from_file(vocabulary_file).encode_batch_fast(texts, add_special_tokens=False)
    assert counter.count(texts) == [len(encoding) for encoding in library]


def slow_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """Runs found by trying every period at every word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, 4 * period):
                found.setdefault((start, end - start), period)  # smaller periods come first
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_runs(draw: random.Random) -> list[str]:
    """Words with repeated passages in and beside each other; made up for the test."""
    words: list[str] = []
    for _ in range(draw.randrange(6)):
        root = [draw.choice("abcé") for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 13, 40]))]
        words += (root * 11)[:draw.randrange(len(root), 7 * len(root) + 1)]
        words += [draw.choice("abcd") for _ in range(draw.randrange(9))]
    return words


def test_runs_equal_brute_force(spark):
    draw = random.Random(8)
    lists = [made_up_runs(draw) for _ in range(400)] + [[], ["a"] * 5, ["a"] * 6, ["x", "y"] * 30_000, list("ab" * 3 + "abc" * 4)]
    rows = [(i, " \n".join(words), 0) for i, words in enumerate(lists)] + [(-1, None, 0), (-2, " \t", 0)]
    docs = spark.createDataFrame(rows, "id int, text string, runs int")
    seen = 0
    for row in collapse_runs(docs).join(run_digests(docs, "id"), "id").collect():
        words = (row.text or "").split()
        runs = slow_runs(words, 6) if len(words) < 9999 else [(0, 60_000, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in dropped)
        assert [tuple(run) for run in row.runs] == runs and row.collapsed_text == kept
        best = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None, None, None))
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None) and row.n_runs == len(runs)
        assert row.runs_sha256 == sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(kept.encode()).hexdigest()
        seen += len(runs)
    assert seen > 300
    assert collapse_runs(docs.limit(0)).count() == 0


def test_runs_in_one_long_sequence():
    """Many sequences of few symbols, so that blocks recur in all sorts of ways."""
    draw = random.Random(2)
    for _ in range(300):
        words = [draw.randrange(draw.choice([2, 3])) for _ in range(draw.randrange(200))]
        found = find_runs(np.array(words, np.int64), len(words), 6)
        assert list(zip(*(x.tolist() for x in found))) == slow_runs(words, 6)


def test_range_successors():
    draw = np.random.default_rng(4)
    for size in (1, 2, 7, 64, 100):
        values, low = draw.permutation(size), draw.integers(0, size, 300)
        high, after = low + draw.integers(0, size + 1, 300).clip(max=size - low), draw.integers(0, size + 3, 300)
        want = [min((v for v in values[i:j] if v > x), default=-1) for i, j, x in zip(low, high, after)]
        assert range_successors(values, low, high, after).tolist() == want


def slow_draw(docs: list[tuple], target: list[str | None], percent: int) -> dict:
    """The draw as its rule says it, one document at a time."""
    def found(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    ours, theirs = [0] * 10_000, [0] * 10_000
    for counts, texts in ((ours, [text for _, text in docs]), (theirs, target)):
        for text in texts:
            for bucket in found(text)[1]:
                counts[bucket] += 1
    rows = {}
    for i, text in docs:
        words, own = found(text)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * (sum(ours) + 10_000) / ((ours[b] + 1) * (sum(theirs) + 10_000))))
                 for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20
    order = sorted((i for i in rows if rows[i][3]), key=lambda i: (-rows[i][2], i))
    rank = {i: n for n, i in enumerate(order[:percent * len(order) // 100], 1)}
    return {i: (*row[:3], rank.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("segment_rows", [7, 20_000])
def test_draw_equals_brute_force(spark, segment_rows):
    """Also when the order is put together from many segments."""
    draw = random.Random(6)
    words = ["Tea", "ÉCOLE", "x1", "run", "in-deed", "b", "日本"]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([0, 1, 19, 20, 21, 60])))) for i in draw.sample(range(9999), 400)]
    docs += [(10_000, None), (10_001, "tea " * 30_000)]
    target = [None, "tea run tea run", "Tea! run?"]
    table = spark.createDataFrame([(*row, 0, 0) for row in docs], "doc_id bigint, text string, score int, id int").repartition(5)
    got = draw_documents(table, spark.createDataFrame([(x,) for x in target], "text string"), segment_rows=segment_rows)
    assert {row.doc_id: tuple(row)[1:] for row in got.collect()} == slow_draw(docs, target, 25)


def test_draw_from_odd_tables(spark):
    table = spark.createDataFrame([(None, "a " * 20)] * 3 + [(5, "a " * 20)] * 5, "doc_id bigint, text string")
    ranks = [row["rank"] for row in draw_documents(table, table.limit(0), percent=100).collect()]
    assert sorted(ranks) == list(range(1, 9))
    assert draw_documents(table.limit(0), table).count() == 0


def test_exact_ranks_with_one_score(spark):
    """Rows that all share a score are spread over the segments by id."""
    rows = spark.range(5000).select(F.lit(3).cast("bigint").alias("score"), (4999 - F.col("id")).alias("_tie")).repartition(6)
    ranked = exact_ranks(rows, segment_rows=100)
    assert ranked.where("rank <> _tie + 1").count() == 0 and ranked.count() == 5000
