"""SentencePiece encoding and decoding of whole texts with a published model.

The ids are those of the SentencePiece library. A piece of the vocabulary can hold
spaces only at its start, so no piece and no merge reaches across the gap before a
space: a text's encoding is the encodings of its words, one after the other. That
makes every such gap a point where a giant text may be cut into chunks. Each chunk
is encoded by itself, in whatever task, and the chunks' ids are joined in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fintally.sources.tables import materialize

SPACE_MARK = "▁"
WORD_END = re.compile("(?<! ) ")
CHUNK_CHARS = 1 << 16
TEXTS_AT_ONCE = 2000


def _unsliced(array: pa.Array) -> pa.Array:
    """The array itself, or a copy if it is a view of a longer one."""
    return array.take(pa.array(range(len(array)))) if array.offset else array


def _in_parts(work: Callable[[pa.Array], pa.Array], column: pa.Array) -> pa.Array:
    """``work`` on a few texts at a time, which bounds the memory that their words take."""
    starts = range(0, max(1, len(column)), TEXTS_AT_ONCE)
    return pa.concat_arrays([work(column.slice(start, TEXTS_AT_ONCE)) for start in starts])


def _chunks(text: str, size: int) -> Iterator[str]:
    """The text cut before the first space that follows a word at or after each ``size`` characters."""
    start, last = 0, len(text.rstrip(" "))
    while (gap := WORD_END.search(text, start + size, last)) is not None:
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


class Codec:
    """Encodes and decodes with one model; made anew in each Python worker."""

    def __init__(self, model: bytes):
        self.model, self.ready = model, False

    def __reduce__(self):
        return Codec, (self.model,)

    def load(self) -> Codec:
        if not self.ready:
            self.library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            ids = range(self.library.get_piece_size())
            pieces = [self.library.id_to_piece(i) for i in ids]
            if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
                raise ValueError("this model has pieces that reach across words")
            self.bytes_of = pa.array([self._bytes(i, piece) for i, piece in zip(ids, pieces)], pa.binary())
            self.ready = True
        return self

    def _bytes(self, i: int, piece: str) -> bytes:
        if self.library.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if self.library.is_control(i):
            return b""
        return (" ⁇ " if self.library.is_unknown(i) else piece.replace(SPACE_MARK, " ")).encode()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of every text. The library puts a space before whatever it encodes, which stands for
        the one that each word but the first begins with, so each different word is
        encoded once. Texts with other spaces than single ones between words are encoded whole."""
        texts = _unsliced(texts)
        whole = pc.fill_null(pc.match_substring_regex(texts, "^ |  | $"), False)
        separate = pc.if_else(whole, texts.cast(pa.string()), None)
        split = pc.split_pattern(pc.if_else(whole, None, texts), " ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self.library.encode(words.dictionary.to_pylist(), num_threads=1), pa.list_(pa.int32()))
        ids = ids.take(words.indices)
        ends = ids.offsets.take(split.offsets) if len(ids) else pa.array([0] * (len(texts) + 1), pa.int32())
        found = pa.ListArray.from_arrays(ends, ids.values, mask=texts.is_null())
        if not pc.any(whole).as_py():
            return found
        rest = pa.array([None if text is None else self.library.encode(text) for text in separate.to_pylist()],
                        pa.list_(pa.int32()))
        return pc.if_else(whole, rest, found)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids, without the space that encoding put before it."""
        ids = _unsliced(ids)
        pieces = pa.ListArray.from_arrays(ids.offsets, self.bytes_of.take(ids.values), mask=ids.is_null())
        data = pc.binary_join(pieces, b"")
        try:
            texts = data.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text encodes to
            texts = pa.array([x and x.decode("utf-8", "replace") for x in data.to_pylist()], pa.string())
        return pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)


def load_codec(spark: SparkSession, model_file: str):
    """Broadcast a model (at most a few megabytes) that the driver reads from ``model_file``."""
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(Codec(file.read()))


def encoded(text: Column, codec) -> Column:
    """Ids of a text column; NULL stays NULL and an empty text has none."""
    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        return _in_parts(codec.value.load().encode, texts)

    return ids_of(text)


def decoded(ids: Column, codec) -> Column:
    """Text of an id column; NULL stays NULL."""
    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        return _in_parts(codec.value.load().decode, lists)

    return text_of(ids)


def encode_texts(docs: DataFrame, codec, text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add ``tokens``, the ids of each text, to every row of ``docs``.

    Texts of more than ``chunk_chars`` characters are cut before a space near each
    multiple of it and their chunks are spread over the cluster; a stretch without any
    space stays whole. Only those texts are shuffled. A column ``tokens`` of ``docs`` is replaced.
    """
    docs = docs.drop("tokens")
    long = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))
    short = docs.where(~long).withColumn("tokens", encoded(F.col(text_col), codec))

    giants = materialize(docs.where(long).select(F.struct(*docs.columns).alias("_row"))
                         .withColumn("_key", F.monotonically_increasing_id()), "giant_texts")
    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([list(_chunks(text.as_py(), chunk_chars)) for text in texts], pa.list_(pa.string()))

    chunks = (giants.select("_key", F.posexplode(cut(F.col(f"_row.`{text_col}`"))).alias("_place", "_chunk")).repartition("_key", "_place")
              # the space that a later chunk begins with is the one that encoding puts there
              .select("_key", "_place", encoded(F.when(F.col("_place") > 0, F.substr("_chunk", F.lit(2)))
                                                .otherwise(F.col("_chunk")), codec).alias("_ids")))
    joined = chunks.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_place", "_ids"))).alias("_parts"))
    return short.unionByName(giants.join(joined, "_key").select("_row.*", F.flatten("_parts._ids").alias("tokens")))
