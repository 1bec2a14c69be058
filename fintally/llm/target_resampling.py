"""Drawing the documents that look most like a target set, by importance resampling.

Words and pairs of words fall into a fixed number of buckets. A bucket's gain tells how much more frequent it is in
the target texts than in the corpus, and a document's weight is the mean gain of its features. Noise with a Gumbel
distribution turns the largest scores into a random draw in proportion to the weights.

The exact order comes from parallel sorting by regular sampling: every task sorts its own rows, rows at equal distances in
these runs give the splitters, each segment between two splitters is merged by one task, and the
sizes of the segments before it give its first rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fintally.sources.tables import materialize

#: Letters and digits stay, in lower case, as do all bytes beyond ASCII; everything else separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Regular samples that the driver sorts, at most, besides one for each task.
SAMPLES = 200_000
SEGMENTS = 4096
SEGMENT_ROWS = 20_000
LAST = (1 << 63) - 1


def features(text: str | None, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each run of 1 to ``longest`` words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    found = [np.fromiter(map(crc32, words), np.uint32, len(words))]
    for size in range(1, min(longest, len(words))):
        # a longer run's checksum goes on from that of the run one word shorter
        joined = map(crc32, repeat(b" "), found[-1].tolist())
        found.append(np.fromiter(map(crc32, words[size:], joined), np.uint32, len(words) - size))
    return len(words), np.concatenate(found) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task adds up its own; the driver gets one number a bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py(), buckets, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (texts.select(text_col).mapInArrow(counted, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(buckets, np.int64)
    total[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus; each bucket counts once more."""
    size = len(corpus)
    ratio = ((target + 1.0) * (corpus.sum() + float(size))) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(id_col: str, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on nothing but the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(even)))


def _segment(splitters: np.ndarray):
    """The number of splitters that come before each row, by falling score, then rising id."""
    @F.arrow_udf("int")
    def segment(score: pa.Array, tie: pa.Array) -> pa.Array:
        falls = np.concatenate([-splitters[0], -score.to_numpy(zero_copy_only=False)])
        ties = np.concatenate([splitters[1], tie.to_numpy(zero_copy_only=False)])
        count = splitters.shape[1]
        order = np.lexsort((np.arange(len(falls)) < count, ties, falls))
        before = np.empty(len(falls), np.int32)
        before[order] = np.cumsum(order < count)
        return pa.array(before[count:], pa.int32())

    return segment


def exact_ranks(rows: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to rows with whole numbers ``score`` and ``_tie``, by falling score, then rising ``_tie``.

    However many rows share a score, no segment holds much more than ``segment_rows`` rows, or its even share
    of the table where that would take more than 4,096 segments.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    by = [F.desc("score"), F.asc("_tie")]
    runs = materialize(rows.sortWithinPartitions(*by).withColumn("_place", place), "sorted_runs")
    total = runs.count()
    picked = runs.where(F.col("_place") % F.lit(total // SAMPLES + 1) == 0).select("score", "_tie").toArrow()
    sample = np.stack([picked.column(c).to_numpy() for c in ("score", "_tie")])
    sample = sample[:, np.lexsort((sample[1], -sample[0]))]
    segments = min(SEGMENTS, total // segment_rows + 1)
    cuts = np.arange(1, segments) * sample.shape[1] // segments
    dealt = materialize(runs.withColumn("_segment", _segment(sample[:, cuts])("score", "_tie")), "dealt_rows")
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_segment").agg(F.count(F.lit(1)).alias("_rows"))  # one row a segment
               .select("_segment", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy("_segment").orderBy(*by))
    return (dealt.withColumn("_own", own).join(offsets, "_segment")
            .select(*rows.columns, (F.col("_before") + F.col("_own")).alias("rank")))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id", text_col: str = "text",
                   target_text_col: str = "text", buckets: int = 10_000, longest: int = 2, min_words: int = 20,
                   seed: int = 7, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, the given percentage with the highest scores is drawn and
    ranked from 1; equal scores go to the smaller id. Others have a NULL rank. Ids are whole numbers; a NULL id comes last
    among equal scores. NULL texts have no features and weight 0, as has every document if both sets are empty. Rows that
    repeat are ranked one by one. Other columns of ``docs`` are not looked at. Whole texts are read, twice.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_text_col, buckets, longest)))

    @F.arrow_udf("struct<words: bigint, n_features: bigint, weight: bigint>")
    def weighed(texts: pa.Array) -> pa.Array:
        found = np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            words, own = features(text.as_py(), buckets, longest)
            found[:, i] = words, len(own), gains.value[own].sum() // max(1, len(own))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["words", "n_features", "weight"])

    scored = materialize(docs.select(F.col(id_col).alias("id"), weighed(F.col(text_col)).alias("_own"))
                         .select("id", "_own.*").withColumn("score", F.col("weight") + noise("id", seed))
                         .withColumn("_tie", F.coalesce(F.col("id").cast("bigint"), F.lit(LAST))), "scored_documents")
    drawable = F.col("words") >= min_words
    count = scored.where(drawable).count() * percent // 100
    ranked = exact_ranks(scored.where(drawable), segment_rows)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return (ranked.unionByName(scored.where(~drawable).withColumn("rank", F.lit(None).cast("bigint")))
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))
