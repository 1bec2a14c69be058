"""Language identification by prediction by partial matching (PPM) over bytes.

Every language has a tree of byte contexts with the counts of what followed
them. The code length of a byte is read at the longest context that was seen;
a byte that did not follow there costs an escape and is tried at the next
shorter context. The language that encodes a text in the fewest bits wins.

The counts are frozen after training, so the code length of a byte depends only
on the bytes before it and can be looked up in sorted tables. Every language has tables
of its own that hold what it has seen and no more, made in a task of its own.
Texts are scored many at a time, so each distinct byte sequence is looked up once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.sources.tables import materialize

UNKNOWN = "und"
CONTEXT_BYTES = 3
#: Code lengths are kept in units of 1/256 bit, so sums are exact in any order.
UNITS = 256
#: Texts are read in pieces of this many bytes, so a very long text needs no more memory.
PIECE = 1 << 18
#: Training and scoring read about this many bytes at once, of one text or of many.
BLOCK = 1 << 22


class Order(NamedTuple):
    """What a language knows of contexts of one length. A path is a context and the byte after it, read as one number.

    ``bits`` has the code length of the last byte of each path, and ``escapes`` that of the escape from each context.
    """

    paths: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


#: How the four tables of an order are stored.
STORED = Order(np.uint32, np.uint16, np.uint32, np.uint16)


@dataclass
class LanguageModel:
    """``trees[i][n]`` has the contexts of ``n`` bytes that ``languages[i]`` has seen."""

    languages: list[str]
    trees: list[list[Order]]


def _paths(data: bytes) -> Iterator[np.ndarray]:
    """For every byte the number that it and the context bytes before it make. ASCII letters count as lower case."""
    for start in range(0, len(data), PIECE):
        before = data[max(0, start - CONTEXT_BYTES):start].rjust(CONTEXT_BYTES)
        piece = data[start:start + PIECE]
        seen = np.frombuffer((before + piece).lower(), np.uint8)
        path = np.zeros(len(piece), np.uint32)
        for i in range(CONTEXT_BYTES + 1):
            path <<= 8
            path |= seen[i:i + len(piece)]
        yield path


def _last_bytes(paths: np.ndarray, count: int) -> np.ndarray:
    return paths & np.uint32((1 << 8 * count) - 1)


def _context_tree(paths: np.ndarray, n: np.ndarray) -> list[Order]:
    """The tables of one language from its longest paths and their counts.

    A context seen n times with d different followers gives a follower its count
    over n + d and the escape d over n + d (PPM method C). Below the empty
    context all 256 bytes are equally likely.
    """
    tree = []
    for order in range(CONTEXT_BYTES + 1):
        own, at = np.unique(_last_bytes(paths, order + 1), return_inverse=True)
        count = np.bincount(at, n)
        contexts, context, kinds = np.unique(own >> 8, return_inverse=True, return_counts=True)
        total = np.bincount(context, count) + kinds
        units = [np.rint(np.log2(x) * UNITS) for x in (total[context] / count, total / kinds)]
        tree.append(Order(*(table.astype(kind) for table, kind in zip((own, units[0], contexts, units[1]), STORED))))
    return tree


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          docs_per_language: int = 4000) -> LanguageModel:
    """Fit the context trees on labelled texts.

    About ``docs_per_language`` documents of each language are read at most, chosen
    by a hash of the id, so training takes the same time for any number of rows
    and a rare language keeps all its documents. Rows with a NULL text or language
    teach nothing. All 256 byte values are told apart. Each language's tables are made in one task from the
    counts of its sample; the driver receives them finished, some six bytes for every sequence that occurs there.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rates = materialize(known.groupBy(F.col(lang_col).alias("_lang")).agg(
        (F.lit(docs_per_language) / F.count(F.lit(1))).alias("_rate")), "language_rates")
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = materialize(known.join(rates, F.col(lang_col) == F.col("_lang")).where(draw < F.col("_rate"))
                         .select(F.col(lang_col).alias("lang"), F.encode(F.col(text_col), "UTF-8").alias("data")),
                         "language_sample")

    def counted(lang: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)],
                                          names=["lang", "path", "n"])

    def paths_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist())
            for lang in np.unique(langs):
                parts, held = [], 0
                for i in np.flatnonzero(langs == lang):
                    for path in _paths(batch.column(1)[int(i)].as_py()):
                        parts.append(path)
                        held += len(path)
                        if held >= BLOCK:
                            yield counted(str(lang), parts)
                            parts, held = [], 0
                if parts:
                    yield counted(str(lang), parts)

    def fit(seen: pa.Table) -> pa.Table:
        tree = _context_tree(seen.column("path").to_numpy().astype(np.uint32), seen.column("n").to_numpy())
        tables = {name: pa.array([getattr(order, name).tobytes() for order in tree], pa.binary()) for name in Order._fields}
        return pa.table({"lang": [seen.column("lang")[0].as_py()] * len(tree), "context_bytes": range(len(tree)), **tables})

    stored = ", ".join(f"{name} binary" for name in Order._fields)
    orders = (sample.mapInArrow(paths_seen, "lang string, path bigint, n bigint")
              .groupBy("lang", "path").agg(F.sum("n").alias("n"))
              .groupBy("lang").applyInArrow(fit, f"lang string, context_bytes bigint, {stored}").collect())
    trees: dict[str, list[Order]] = {}
    for row in sorted(orders, key=lambda row: (row.lang, row.context_bytes)):
        tables = Order(*(np.frombuffer(row[name], kind) for name, kind in zip(Order._fields, STORED)))
        trees.setdefault(row.lang, []).append(tables)
    return LanguageModel(list(trees), list(trees.values()))


def _find(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values stand in the sorted table, and where those do."""
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    found = table[at] == values
    return found, at[found]


def _code_lengths(paths: np.ndarray, tree: list[Order]) -> np.ndarray:
    """What the last byte of every path costs a language."""
    units, left = np.zeros(len(paths), np.int64), np.arange(len(paths))
    for order in reversed(range(CONTEXT_BYTES + 1)):  # what was not seen is tried at the next shorter context
        known, own = tree[order], _last_bytes(paths[left], order + 1)
        found, at = _find(own, known.paths)
        units[left[found]] += known.bits[at]
        left, own = left[~found], own[~found]
        met, at = _find(own >> 8, known.contexts)
        units[left[met]] += known.escapes[at]
    units[left] += 8 * UNITS
    return units


def score_texts(texts: Iterable[str | None], model: LanguageModel) -> list[tuple[str, float] | None]:
    """For every text the language that needs the fewest bits for the whole of it, and its probability
    if all languages are equally likely beforehand; None for None."""
    totals: list[np.ndarray | None] = []
    parts: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def add_up() -> None:
        starts = np.cumsum([0] + [len(part) for part in parts[:-1]])
        paths = pa.array(np.concatenate(parts)).dictionary_encode()
        distinct, at = paths.dictionary.to_numpy(), paths.indices.to_numpy()
        units = np.stack([np.add.reduceat(_code_lengths(distinct, tree)[at], starts) for tree in model.trees], axis=1)
        for total, own in zip(owners, units):
            total += own
        parts.clear()
        owners.clear()

    held = 0
    for text in texts:
        totals.append(None if text is None else np.zeros(len(model.languages), np.int64))
        for path in _paths((text or "").encode("utf-8", "replace")):
            parts.append(path)
            owners.append(totals[-1])
            held += len(path)
            if held >= BLOCK:
                add_up()
                held = 0
    if parts:
        add_up()
    best = [None if total is None else int(total.argmin()) for total in totals]
    return [None if i is None else (model.languages[i], float(1 / np.exp2((total[i] - total) / UNITS).sum()))
            for i, total in zip(best, totals)]


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    The whole text is scored and nothing but the text. Texts that are NULL or have
    no letter are ``und`` with score 0, as is every text if the model has learned
    no language. Equal code lengths go to the language that sorts first. Columns
    of ``docs`` with these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [guess or (None, None) for guess in score_texts((x.as_py() for x in texts), shared.value)]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    readable = has_letter(F.col(text_col)) & F.lit(bool(model.languages))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(F.struct(*kept).alias("row"), predict(F.when(readable, F.col(text_col))).alias("guess"))
            .select("row.*", F.coalesce("guess.lang", F.lit(UNKNOWN)).alias("lang_pred"),
                    F.coalesce("guess.score", F.lit(0.0)).alias("score")))
