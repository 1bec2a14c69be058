"""Near duplicates: documents whose SimHash fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fintally.operators.graphs import connected_components
from fintally.sources.tables import materialize

HASH_SEED = 42
FINGERPRINT_BYTES = 8


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text; 0 for a text without words.

    ASCII letters are lower-cased, words are split at ASCII white space, and a
    text with fewer words than a shingle is one shingle. A bit is set if it is
    set in over half of the shingles' hashes, repeats counted.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], HASH_SEED)
                       for i, j in zip(starts[:len(words) - span].tolist(), ends[span:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, FINGERPRINT_BYTES), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """:func:`simhash` of a text column."""
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle_words) for text in texts], pa.int64())

    return hashed(text)


def links_in_list(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of members that join the distinct fingerprints within ``max_bits`` into groups.

    Every fingerprint is compared with those that no group has reached yet, so
    a dense list of copies costs a few passes and yields one link per member.
    """
    links, left = [], np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            found = left[near]
            links.extend((int(at), int(x)) for x in found)
            reached.extend(found)
            left = left[~near]
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links.

    Candidates come from an inverted index over byte positions. Two such
    fingerprints differ in at most ``max_bits`` of their eight bytes, so they
    share at least ``8 - max_bits`` bytes at equal positions. That guaranteed
    count is built into the index: there is one posting list for each choice of
    that many positions and their bytes, so exactly the pairs that reach the
    count meet in a list, and no pair is counted that falls short of it. Members
    of a list differ only in the bytes left out, which bounds a list of distinct
    fingerprints (65,536 for two bytes) however many documents there are. The
    bit distance is then verified inside the list, where each member gets one
    link to its group instead of one to every partner.

    Equal fingerprints are one entry from the start, so thousands of exact
    copies cost as much as one. NULL and empty texts have fingerprint zero and
    link to each other. Rows with a NULL id keep a component if another member
    has an id. Other columns are not looked at.
    """
    if not 0 <= max_bits < FINGERPRINT_BYTES:
        raise ValueError("max_bits must be from 0 to 7")
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words)
                                     .alias("fingerprint")), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))

    left_out = [sum(0xFF << 8 * i for i in places) for places in combinations(range(FINGERPRINT_BYTES), max_bits)]
    signed = [(m ^ (1 << 63)) - (1 << 63) for m in ((1 << 64) - 1 - out for out in left_out)]
    # each fingerprint becomes many rows, so the few megabytes that they take are dealt to all tasks first;
    # by a hash of its own, since Spark leaves out a repartitioning by what the rows are grouped by already
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    postings = distinct.select("fingerprint").repartition(tasks, F.xxhash64("fingerprint")).select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
        for i, m in enumerate(signed)])).alias("key"))
    lists = (postings.groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            members, offsets = column.flatten().to_numpy(), column.offsets.to_numpy()
            offsets = offsets - offsets[0]
            a, b = [], []
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = members[start:end]
                for i, j in links_in_list(own, max_bits):
                    a.append(own[i])
                    b.append(own[j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    groups = connected_components(lists.mapInArrow(linked, "a bigint, b bigint"))
    smallest = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
                .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = materialize(smallest, "fingerprint_groups")
    named = (smallest.select("fingerprint", "component")
             .join(smallest.groupBy("component").agg(F.min("first_id").alias("component_id")), "component"))
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
