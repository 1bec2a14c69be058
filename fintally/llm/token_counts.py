"""Counting the tokens of whole texts with a byte-level BPE vocabulary.

A text is first cut into pre-tokens: words, numbers and signs, each with the space before it. Different
pre-tokens wait in one ragged array. Every round finds the pair of neighbouring symbols with the lowest
rank in each of them and merges all its occurrences at once, until no known pair is left. The
symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pre-tokens: English endings, letters, numbers, other signs, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space before a space: the two may belong to one pre-token.
GAP = regex.compile(r"\s ")
#: Pre-tokens that are gathered, over any number of texts, before their new ones are merged.
GATHERED = 500_000
#: Characters of pre-tokens whose counts a task remembers.
REMEMBERED = 16_000_000
NO_RANK = np.iinfo(np.int32).max


class TokenCounter:
    """A vocabulary as arrays: the symbol of every byte, and the rank and outcome of every known pair."""

    def __init__(self, vocabulary: dict):
        model, added = vocabulary["model"], vocabulary.get("added_tokens") or []
        if model["type"] != "BPE" or (vocabulary.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("this vocabulary is not a byte-level BPE")
        ids = model["vocab"]
        # printable bytes stand for themselves in the file, the others for the code points from 256 on
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        rest = iter(range(256, 512))
        letters = [chr(b if b in printable else next(rest)) for b in range(256)]
        self.of_byte = np.array([ids[c] for c in letters], np.int32)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.size = max(ids.values()) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)[order]
        byte_of = {c: b for b, c in enumerate(letters)}
        #: Bytes that follow each other in some token; no merge reaches across any others.
        self.joined = np.zeros((256, 256), bool)
        for a, b in pairs:
            self.joined[byte_of[a[-1]], byte_of[b[0]]] = True
        special = [regex.escape(token["content"]) for token in added]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        #: Token counts of pre-tokens, and of what follows a space up to the next one.
        self.known: dict[str, int] = {}
        self.after_space: dict[str, int] = {}
        self.remembered = 0

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the table, or -1."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, at, -1)

    def count_symbols(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of every pre-token."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        symbols, counts = self.of_byte[data], lengths.copy()
        apart = (word[1:] != word[:-1]) | ~self.joined[data[:-1], data[1:]]
        piece = np.concatenate(([0], np.cumsum(apart)))[:len(data)]
        #: For every symbol the place of its pair with the next one in the table, or -1.
        place = np.full(len(data), -1)
        changed = np.arange(0, len(data) + 1, 2)[:(len(data) + 1) // 2]  # with their left neighbours, all
        while len(changed):
            for pairs in (changed, changed[changed > 0] - 1):
                place[pairs] = -1
                inside = pairs[pairs + 1 < len(piece)]
                inside = inside[piece[inside] == piece[inside + 1]]
                place[inside] = self._lookup(symbols[inside], symbols[inside + 1])
            known = np.flatnonzero(place >= 0)
            if not len(known):
                break
            rank, own = self.ranks[place[known]], piece[known]
            first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(own))))
            known = known[rank == lowest]
            # of pairs that overlap, as in "aaa", every other one is merged, from the left
            starts = np.concatenate(([True], np.diff(known) > 1))
            offset = known - known[np.maximum.accumulate(np.where(starts, np.arange(len(known)), 0))]
            known = known[offset % 2 == 0]
            symbols[known] = self.merged[place[known]]
            counts -= np.bincount(word[known], minlength=len(words))
            # pieces without a known pair are finished
            unfinished = np.zeros(piece[-1] + 1, bool)
            unfinished[own] = True
            stay = unfinished[piece]
            stay[known + 1] = False
            changed = (np.cumsum(stay) - 1)[known]
            symbols, word, piece, place = symbols[stay], word[stay], piece[stay], place[stay]
        return counts

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The pre-tokens of a text, a limited number at a time."""
        if len(text) <= GATHERED:
            yield PRE_TOKEN.findall(text)
            return
        found = PRE_TOKEN.finditer(text)
        while part := [match[0] for match in islice(found, GATHERED)]:
            yield part

    def _learn(self, tokens: set[str], pieces: set[str]) -> None:
        """Remember the counts of new pre-tokens and of new pieces, which follow a space."""
        split = [[" " + piece] if piece.isascii() and piece.isalpha() else PRE_TOKEN.findall(" " + piece) for piece in pieces]
        words = [*tokens, *chain.from_iterable(split)]
        counts = self.count_symbols([word.encode() for word in words])
        self.known.update(zip(tokens, counts.tolist()))
        ends = np.cumsum([len(tokens), *map(len, split)])
        self.after_space.update(zip(pieces, np.diff(np.concatenate(([0], np.cumsum(counts)))[ends]).tolist()))
        self.remembered += sum(map(len, words))

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """The number of tokens of every text. The names of special tokens count as one token each."""
        totals: list[int] = []
        #: Lists of pre-tokens, and of what stands between single spaces, with the row that each belongs to.
        tokens: list[tuple[int, list[str]]] = []
        pieces: list[tuple[int, list[str]]] = []

        def settle() -> None:
            self._learn(*({word for _, part in found for word in part if word not in counts}
                          for found, counts in ((tokens, self.known), (pieces, self.after_space))))
            for found, counts in ((tokens, self.known), (pieces, self.after_space)):
                for row, part in found:
                    totals[row] += sum(map(counts.__getitem__, part))
                found.clear()
            if self.remembered > REMEMBERED:
                self.known, self.after_space, self.remembered = {}, {}, 0

        held = 0
        for row, text in enumerate(texts):
            separate = self.special.split(text or "") if self.special else [text or ""]
            totals.append(len(separate) - 1)
            for part in separate:
                if len(part) <= GATHERED and not GAP.search(part):
                    # a pre-token starts at every space that follows something else
                    first, *rest = part.split(" ")
                    tokens.append((row, PRE_TOKEN.findall(first)))
                    pieces.append((row, rest))
                    held += len(rest) + 1
                else:
                    for found in self._parts(part):
                        tokens.append((row, found))
                        held += len(found)
                        if held >= GATHERED:
                            settle()
                            held = 0
            if held >= GATHERED:
                settle()
                held = 0
        settle()
        return totals


def load_counter(spark: SparkSession, vocabulary_file: str):
    """Broadcast a vocabulary (a few megabytes, whatever the data) that the driver reads from a JSON file."""
    with open(vocabulary_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(TokenCounter(json.load(file)))


def count_tokens(docs: DataFrame, counter, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens of the whole text, to every row of ``docs``.

    Nothing is added at a text's begin or end, and nothing is cut off. NULL and empty texts have no
    tokens. A text may be one giant word or nothing but spaces. A column ``n_tokens`` of ``docs`` is replaced.
    """
    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(text.as_py() for text in texts), pa.int64())

    return docs.withColumn("n_tokens", counted(F.col(text_col)))
