"""Removing passages that already stand in an earlier document.

A window is a number of consecutive words. Every word goes that is covered by a
window which also starts in a document with a smaller id. So what is removed are the
maximal spans, no shorter than a window, that match earlier text.

Most windows stand in one document only, and comparing them all would move more
data than the texts themselves. So one short word sequence, its anchor, is chosen from
every window by its smallest hash. Equal windows have equal anchors; a window whose
anchor occurs in a single document can't repeat, and only the others are compared.
Tasks know the anchors of several documents from a broadcast filter or, where these are too many for one, from a
list that is joined to each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fintally.llm.bloom import MAX_KEYS, build_filter, may_contain
from fintally.sources.tables import materialize

#: Windows that a task gathers before it compares them among themselves and passes them on.
GATHERED = 2_000_000


class Words:
    """The words of a text (between ASCII white space) with hashes of their sequences."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode("utf-8", "replace").split()
        self.joined = b" ".join(self.words)
        lengths = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def hashes(self, count: int, at: np.ndarray | None = None, digest: Callable = xxhash.xxh64_digest) -> np.ndarray:
        """Hash of the ``count`` words from each position, or from those in ``at``; a row has one number for every 64 bits."""
        at = np.arange(max(0, len(self.words) - count + 1)) if at is None else at
        joined = self.joined
        found = b"".join([digest(joined[i:j]) for i, j in zip(self.starts[at].tolist(),
                                                              self.ends[at + count - 1].tolist())])
        return np.frombuffer(found, ">i8").astype(np.int64).reshape(len(at), -1)

    def anchors(self, window: int, anchor: int) -> np.ndarray:
        """The smallest hash among the anchor-long sequences of every window."""
        if len(self.words) < window:
            return np.zeros(0, np.int64)
        return np.lib.stride_tricks.sliding_window_view(self.hashes(anchor)[:, 0], window - anchor + 1).min(axis=1)


def _anchors(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """``(anchor, id)``: the hash of every anchor that a document has, once."""
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.unique(Words(text.as_py()).anchors(window, anchor)) for text in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x) for x in own])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own)), pa.array(ids)], names=["anchor", "id"])

    return docs.mapInArrow(chosen, "anchor bigint, id bigint")


def _repeated_windows(docs: DataFrame, window: int, anchor: int, window_digest: Callable, max_keys: int) -> DataFrame:
    """``(id, at)``: word positions where a window starts that an earlier document has too.

    Windows are told apart by 128 bits, so even among a million billion of them no two different ones are likely to agree.
    """
    anchors = _anchors(docs, window, anchor)
    shared = materialize(anchors.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                         .where("low < high").select("anchor"), "shared_anchors")
    if shared.count() <= max_keys:
        known = docs.sparkSession.sparkContext.broadcast(build_filter(shared))
        docs = docs.withColumn("shared", F.lit(None).cast("array<bigint>"))
    else:
        known = None
        docs = docs.join(anchors.join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("shared")), "id")

    def repeats(found: np.ndarray, own: pa.ListScalar) -> np.ndarray:
        """Which of a document's anchors other documents may have."""
        return may_contain(known.value, found) if known else np.isin(found, own.values.to_numpy(zero_copy_only=False))

    def settle(gathered: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        """Mark the windows that a smaller id in this task has, so each one asks the others once."""
        hashes, ids, at = (np.concatenate(x) for x in zip(*gathered))
        order = np.lexsort((ids, hashes[:, 1], hashes[:, 0]))
        hashes, ids, at = hashes[order], ids[order], at[order]
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]).any(axis=1)))[:len(hashes)]
        first = ids[new][np.cumsum(new) - 1]
        return pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(ids), pa.array(at),
                                           pa.array(ids > first)], names=["window", "more", "id", "at", "settled"])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, count = [], 0
        for batch in batches:
            for doc, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = Words(text.as_py())
                at = np.flatnonzero(repeats(words.anchors(window, anchor), own))
                if len(at):
                    gathered.append((words.hashes(window, at, window_digest), np.full(len(at), doc), at.astype(np.int32)))
                    count += len(at)
                if count >= GATHERED:
                    yield settle(gathered)
                    gathered, count = [], 0
        if gathered:
            yield settle(gathered)

    found = docs.mapInArrow(candidates, "window bigint, more bigint, id bigint, at int, settled boolean")
    # settled windows need no partner and are dealt out by their place
    spread = F.when(F.col("settled"), F.xxhash64("id", "at")).otherwise(F.col("window"))
    first = F.min("id").over(Window.partitionBy("settled", "spread", "more"))
    return (found.select("settled", "id", "at", "more", spread.alias("spread")).withColumn("first", first)
            .where(F.col("settled") | (F.col("first") < F.col("id"))).select("id", "at"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 13, anchor: int = 6, window_digest: Callable = xxhash.xxh3_128_digest,
                             max_keys: int = MAX_KEYS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every row of ``docs``.

    ``kept_text`` is what is left, its words joined by one space. Windows are judged on the
    texts as they come in, not on what is left of them. Windows that only repeat inside
    their own document stay. NULL texts have no words, and texts shorter than a window
    lose nothing. Ids are whole numbers. Rows that share an id count as one document and lose words
    at the same positions; rows with a NULL id are left as they are.

    A window that very many documents share is settled inside each task first, so the shuffle has
    a few rows of it for every task, not one for every document. Up to ``max_keys`` anchors of several
    documents are broadcast as a filter of 64 MB at most; more are joined to the documents.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"),
                                                         F.col(text_col).alias("text"))
    removed = (_repeated_windows(texts, window, anchor, window_digest, max_keys).groupBy("id")
               .agg(F.collect_list("at").alias("starts")))

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept_text: string>")
    def cut(column: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, at in zip(column, starts):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            edges = np.zeros(len(words) + 1, np.int64)
            if at.is_valid:
                places = at.values.to_numpy(zero_copy_only=False)
                places = places[places + window <= len(words)]
                np.add.at(edges, places, 1)
                np.add.at(edges, places + window, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = b" ".join([w for w, out in zip(words, gone.tolist()) if not out]) if gone.any() else b" ".join(words)
            rows.append((len(words), int(gone.sum()), kept.decode()))
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["n_words", "n_removed", "kept_text"])

    added = ("n_words", "n_removed", "kept_text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row"),
                       F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("words"))
    return rows.join(removed, "id", "left").select("row", cut(F.col("words"), F.col("starts")).alias("cut")).select("row.*", "cut.*")
