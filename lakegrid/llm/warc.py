"""WARC records in seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, and a bundle ends with a
seek table in a skippable frame that lists the sizes of all frames.  Any
Zstandard reader can unpack a bundle, and this module's reader fetches single
frames.  An index maps each page to its bundle, frame and offset in the
unpacked frame.

A page whose payload equals that of a page with a smaller identifier becomes a
revisit record, which keeps the headers and refers to the response.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.session import cut_lineage

FRAME_BYTES = 1 << 20
# Payloads under this size are always stored whole.
LEAST_REVISIT_BYTES = 100
# Numbers of the seekable Zstandard format: skippable frame, end of the seek table.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page_id, url: str | None, payload: bytes, digest: str, refers_to, revisit: bool, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has the HTTP headers of the response without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{_text(page_id)}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{_text(refers_to)}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _text(identifier) -> str:
    return "" if identifier is None else str(identifier)


def parse_record(record: bytes) -> dict:
    """Fields and payload of a record; size and digest are the full payload's, also for revisits."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    identifier = lambda name: fields[name][len("<urn:page:"):-1] or None if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": identifier("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": identifier("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"),
            "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
            "payload": None if revisit else payload}


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for frames of the given (packed, unpacked) sizes."""
    table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table


class Bundle:
    """Reads single frames of a bundle."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        size = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        width = 12 if flags & 0x80 else 8  # with a checksum for each frame
        table = self.file.read_at(frames * width, size - 9 - frames * width)
        self.frames, at = [], 0
        for i in range(frames):
            packed, unpacked = struct.unpack_from("<II", table, i * width)
            self.frames.append((at, packed, unpacked))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, unpacked = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=unpacked)


def classify_payloads(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest``, and the response a page ``refers_to`` if it is a ``revisit``."""
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.filter(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
              .agg(F.count("*").alias("pages"), F.min("page_id").alias("refers_to")).filter("pages > 1").drop("pages"))
    revisit = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    return (rows.join(shared, "digest", "left").withColumn("revisit", revisit)
            .withColumn("refers_to", F.when(revisit, F.col("refers_to"))))


def write_bundles(records: DataFrame, folder: str) -> DataFrame:
    """Write classified pages as bundles below the URI ``folder``; returns their index.

    The index has ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.  Each task
    writes files with names of their own, and only those of tasks that
    succeeded are in the index, so a repeated task does no harm.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = records.select("page_id", "url", "payload", "digest", "refers_to", "revisit")
    schema = rows.select("page_id", F.lit("").alias("bundle"), F.lit(0).alias("frame"),
                         F.lit(0).cast("long").alias("offset"), F.lit(0).cast("long").alias("length"))
    id_type = rows.limit(0).toArrow().schema.field("page_id").type

    def run(batches):
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, pack = f"{uuid.uuid4().hex}.warc.zst", zstandard.ZstdCompressor(write_content_size=True).compress
        out, sizes, frame, placed = None, [], bytearray(), []

        def close_frame():
            packed = pack(bytes(frame))
            out.write(packed)
            sizes.append((len(packed), len(frame)))
            ids, offsets, lengths = zip(*placed, strict=True)
            index = pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array([f"{folder}/{name}"] * len(ids)),
                 pa.array([len(sizes) - 1] * len(ids), pa.int32()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], names=["page_id", "bundle", "frame", "offset", "length"])
            frame.clear()
            placed.clear()
            return index

        for batch in batches:
            out = out or system.open_output_stream(f"{root}/{name}", compression=None)
            for values in zip(*batch.columns, strict=True):
                page_id, url, payload, digest, refers_to, revisit = (v.as_py() for v in values)
                record = record_bytes(page_id, url, payload, digest, refers_to, revisit, date)
                placed.append((page_id, len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    yield close_frame()
        if placed:
            yield close_frame()
        if out:
            out.write(seek_table(sizes))
            out.close()

    return cut_lineage(rows.mapInArrow(run, schema.schema))


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that an index, or any part of one, points to; only their frames are read."""
    kind = index.schema["page_id"].dataType.simpleString()
    frames = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))
    columns = {"page_id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "url": pa.string(),
               "payload_bytes": pa.int64(), "payload_digest": pa.string()} | ({"payload": pa.binary()} if with_payload else {})
    schema = ("page_id string, record_type string, refers_to string, url string, payload_bytes long, "
              "payload_digest string" + ", payload binary" * with_payload)

    def run(batches):
        bundles: dict[str, Bundle] = {}
        for batch in batches:
            for uri, number, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if uri not in bundles:
                    bundles = {uri: Bundle(uri)}
                frame = bundles[uri].frame(number)
                found = [parse_record(frame[p["offset"]:p["offset"] + p["length"]]) for p in places]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], t) for c, t in columns.items()],
                                                 names=list(columns))

    read = frames.sortWithinPartitions("bundle", "frame").mapInArrow(run, schema)
    return read.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})
