"""Web archives (WARC) in seekable Zstandard bundles.

A bundle is a file of independently compressed frames, each holding about a
megabyte of records, and ends in a seek table with the size of every frame (the
Zstandard seekable format, which plain decoders read as one stream). An index
maps each record's id to its bundle, its frame and its offset inside that
frame, so reading one record decompresses one frame.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.sources.shared_files import shared_file_system
from fintally.sources.tables import materialize

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
SEEK_FOOTER = 9
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FRAME_BYTES = 1 << 20
FRAMES_PER_TASK = 32
INDEX_SCHEMA = "record_id string, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes bigint, payload binary")


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                 min_revisit_bytes: int = 1000) -> DataFrame:
    """One WARC record per page: a ``response`` with its payload, or a ``revisit`` of an equal one.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with the
    largest id is stored and the others refer to it; smaller payloads are always
    stored. A NULL body is an empty payload. Rows that repeat the largest id are
    all stored. Digests are counted before any page is moved, so a payload that a
    third of all pages share is one row in that count.
    """
    payload = F.coalesce(F.col(body_col).cast("binary"), F.lit("").cast("binary"))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("target_uri"),
                         payload.alias("payload")).withColumns(
        {"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("bigint")})
    shared = materialize(pages.where(F.col("payload_bytes") >= min_revisit_bytes)
                         .groupBy("payload_digest").agg(F.max("id").alias("stored_id"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("payload_digest", "stored_id"), "shared_payloads")
    revisit = F.col("stored_id") > F.col("id")
    return (pages.join(shared, "payload_digest", "left")
            .select(F.col("id").cast("string").alias("record_id"),
                    F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisit, F.col("stored_id").cast("string")).alias("refers_to"),
                    "target_uri", "payload_digest", "payload_bytes",
                    F.when(revisit, F.lit(None)).otherwise(F.col("payload")).alias("payload")))


def _urn(record_id: str) -> str:
    return f"<urn:record:{record_id.encode().hex()}>"


def _record_id(urn: str | None) -> str | None:
    return bytes.fromhex(urn[len("<urn:record:"):-1]).decode() if urn else None


def format_record(row: dict, date: str) -> bytes:
    """A whole WARC record. The HTTP head in its block keeps the payload's length, so a
    revisit tells it without the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = head.encode() + (row["payload"] or b"")
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": _urn(row["record_id"]), "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(block)}
    if row["target_uri"] is not None:  # control characters would end the field
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["target_uri"])
    if row["refers_to"] is not None:
        fields |= {"WARC-Refers-To": _urn(row["refers_to"]), "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What :func:`format_record` wrote; raises ``ValueError`` if a payload does not fit its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"record_id": _record_id(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "refers_to": _record_id(fields.get("WARC-Refers-To")), "target_uri": fields.get("WARC-Target-URI"),
            "payload_digest": digest, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": payload if stored else None}


class BundleWriter:
    """Writes one bundle and remembers where each record went."""

    def __init__(self, path: str, out):
        self.path, self.out, self.zstd = path, out, zstandard.ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.open_frame, self.open_bytes = [], 0
        self.index: dict[str, list] = {k: [] for k in ("record_id", "bundle", "frame", "offset", "length")}

    def add(self, record_id: str, record: bytes) -> None:
        for name, value in zip(self.index, (record_id, self.path, len(self.sizes), self.open_bytes, len(record))):
            self.index[name].append(value)
        self.open_frame.append(record)
        self.open_bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.open_frame:
            frame = self.zstd.compress(b"".join(self.open_frame))
            self.out.write(frame)
            self.sizes.append((len(frame), self.open_bytes))
            self.open_frame, self.open_bytes = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + SEEK_FOOTER) + table
                       + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC))


def read_seek_table(file) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the end of an open bundle."""
    size = file.size()
    frames, _, magic = struct.unpack("<IBI", file.read_at(SEEK_FOOTER, size - SEEK_FOOTER))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    table = file.read_at(8 * frames, size - SEEK_FOOTER - 8 * frames)
    places, start = [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        places.append((start, packed))
        start += packed
    return places


def write_archive(records: DataFrame, folder: str) -> DataFrame:
    """Write records (columns of :func:`plan_records`) as bundles under ``folder``; return their index.

    Every task writes one bundle under a new name. The index is stored by Spark's
    own writer, which keeps the rows of one successful attempt per task, so a
    bundle left by a lost executor is never referred to. An empty table gives an
    empty index.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        if (first := next(batches, None)) is None:
            return
        files, root = shared_file_system(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            bundle = BundleWriter(name, out)
            for batch in chain([first], batches):
                _add_all(bundle, batch, date)
            bundle.close()
        yield pa.RecordBatch.from_pydict(bundle.index, schema=pa.schema(
            [("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()),
             ("offset", pa.int64()), ("length", pa.int64())]))

    return materialize(records.mapInArrow(write, INDEX_SCHEMA), "archive_index")


def _add_all(bundle: BundleWriter, batch: pa.RecordBatch, date: str) -> None:
    for i in range(batch.num_rows):
        row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
        bundle.add(row["record_id"], format_record(row, date))


def read_archive(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists; filter it first to fetch only some.

    Each frame is fetched by its place in the seek table and decompressed once,
    whichever task wrote it. Without payloads only the records' fields return,
    though stored payloads are still checked against their digests.
    """
    frames = materialize(index.groupBy("bundle", "frame").agg(
        F.collect_list(F.struct("offset", "length")).alias("places")), "archive_frames")
    # the list of frames is tiny next to what they hold, so its size can't tell how many tasks to use
    frames = frames.repartition(-(-frames.count() // FRAMES_PER_TASK) or 1, "bundle", "frame")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = shared_file_system(folder)
        schema = pa.schema([(f.split()[0], {"bigint": pa.int64(), "binary": pa.binary()}.get(f.split()[1], pa.string()))
                            for f in RECORD_SCHEMA.split(", ")])
        for batch in batches:
            for row in sorted(batch.to_pylist(), key=lambda r: (r["bundle"], r["frame"])):
                with files.open_input_file(f"{root}/{row['bundle']}") as file:
                    start, packed = read_seek_table(file)[row["frame"]]
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(packed, start))
                found = [parse_record(data[p["offset"]:p["offset"] + p["length"]]) for p in row["places"]]
                if not with_payload:
                    found = [r | {"payload": None} for r in found]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    return frames.mapInArrow(read, RECORD_SCHEMA)
