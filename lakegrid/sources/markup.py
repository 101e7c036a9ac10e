"""KML and GPX files as vector features, large files in many tasks.

Files are dealt out in byte ranges.  An entry (a placemark, waypoint, track or
route) belongs to the range that holds its first byte and is read to its end, so
the ranges make no difference to the result.  Files have to be in UTF-8 or ASCII, and
an entry's opening tag must not occur within a CDATA section.
"""

from __future__ import annotations

import re
import struct
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.sources.files import _fs_and_path

RANGE_BYTES = 64 << 20
READ_BYTES = 1 << 20
OPENING = re.compile(rb"<(?:\w+:)?(Placemark|wpt|trk|rte)(?:\s[^<>]*)?/?>")
# A file's closing tag is looked for in so many last bytes.
LAST_BYTES = 4096
ENTRY = "uri string, fid long, fields map<string,string>, geometry binary, error string"


def _wkb(kind: int, rings) -> bytes:
    body = b"".join((struct.pack("<I", len(r)) if kind > 1 else b"") + b"".join(struct.pack("<dd", *p) for p in r) for r in rings)
    return struct.pack("<BI", 1, kind) + (struct.pack("<I", len(rings)) if kind == 3 else b"") + body


def _local(element) -> str:
    return element.tag.rpartition("}")[2]


def _below(element, *names):
    return [e for e in element.iter() if _local(e) in names]


def _kml_points(element):
    return [tuple(map(float, p.split(",")[:2])) for c in _below(element, "coordinates") for p in (c.text or "").split()]


def shape_of(entry) -> bytes | None:
    """WKB geometry of an entry; several shapes make a collection, none makes None."""
    if _local(entry) == "Placemark":
        found = []
        for shape in _below(entry, "Point", "LineString", "Polygon"):
            rings = [_kml_points(b) for side in ("outerBoundaryIs", "innerBoundaryIs") for b in _below(shape, side)]
            found.append(_wkb(3, rings) if _local(shape) == "Polygon" else _wkb(1 if _local(shape) == "Point" else 2, [_kml_points(shape)]))
    else:
        place = lambda e: (float(e.get("lon")), float(e.get("lat")))
        lines = {"wpt": [entry], "rte": [entry], "trk": _below(entry, "trkseg")}[_local(entry)]
        found = [_wkb(1, [[place(entry)]]) if _local(entry) == "wpt" else _wkb(2, [[place(p) for p in _below(line, "trkpt", "rtept")]])
                 for line in lines]
    return found[0] if len(found) == 1 else struct.pack("<BII", 1, 7, len(found)) + b"".join(found) if found else None


def fields_of(entry) -> dict[str, str]:
    """An entry's own text fields, with those of KML's extended data or GPX's extensions."""
    own = {_local(e): e.text for e in [*entry, *(x for part in entry if _local(part) == "extensions" for x in part)] if not len(e) and e.text}
    return own | {e.get("name"): "".join(v.text or "" for v in _below(e, "value")) for e in _below(entry, "Data")}


def parse_entry(text: bytes):
    """The element of one entry; name prefixes declared further up in its file are accepted."""
    prefixes = set(re.findall(rb"[<\s/]([A-Za-z_]\w*):\w", text)) - {b"xml", b"xmlns"}
    declared = b"".join(b' xmlns:%s="%s"' % (p, p) for p in sorted(prefixes))
    return ET.fromstring(b"<entry" + declared + b">" + text + b"</entry>")[0]


def entries_between(file, start: int, end: int):
    """(first byte, text) of the entries that start in a range of an open file; the text is None if an entry never ends."""
    file.seek(start)
    buffer, at, place = b"", start, 0  # ``at`` is the file's place of the buffer's first byte, ``place`` the search's in the buffer
    while True:
        opening = OPENING.search(buffer, place)
        if opening is None:
            keep = max(place, buffer.rfind(b"<") % (len(buffer) + 1))  # a tag may go on in what is read next
            buffer, at, place = buffer[keep:], at + keep, 0
            more = file.read(max(READ_BYTES, len(buffer))) if at < end else b""
            if not more:
                return
            buffer += more
            continue
        first = at + opening.start()
        if first >= end:
            return
        closing = re.compile(rb"/>" if opening[0].endswith(b"/>") else rb"</(?:\w+:)?" + opening[1] + rb"\s*>")
        tail = opening.end() - 2
        while (found := closing.search(buffer, tail)) is None:
            more = file.read(max(READ_BYTES, len(buffer)))
            if not more:
                yield first, None
                return
            tail = max(tail, buffer.rfind(b"<"))
            buffer += more
        yield first, buffer[opening.start():found.end()]
        place = found.end()


def read_markup(uris: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Features of the KML and GPX files in column ``uri``: uri, fid, fields, geometry and error.

    ``fid`` is the place of the entry's first byte.  A file that cannot be opened or is cut
    off, and an entry that cannot be parsed, give a row with an ``error``; the rest is read.
    """
    def ranges(frames):
        for frame in frames:
            out = []
            for uri in frame["uri"]:
                system, path = _fs_and_path(uri)
                size = system.get_file_info(path).size or 0
                out += [(uri, a, min(size, a + range_bytes), size) for a in range(0, max(size, 1), range_bytes)]
            yield pd.DataFrame(out, columns=["uri", "start", "end", "size"])

    def read(frames):
        for frame in frames:
            for r in frame.itertuples(index=False):
                rows = []
                try:
                    system, path = _fs_and_path(r.uri)
                    with system.open_input_file(path) as file:
                        for first, text in entries_between(file, r.start, r.end):
                            try:
                                entry = parse_entry(text or b"")
                                rows.append((r.uri, first, fields_of(entry), shape_of(entry), None))
                            except Exception as exc:  # one bad entry is a row with its error
                                rows.append((r.uri, first, None, None, f"{type(exc).__name__}: {exc}"))
                            if len(rows) == 1000:
                                yield pd.DataFrame(rows, columns=columns)
                                rows = []
                        if r.end == r.size:
                            file.seek(max(0, r.size - LAST_BYTES))
                            if not re.search(rb"</(\w+:)?(kml|gpx)\s*>", file.read()):
                                rows.append((r.uri, r.size, None, None, "the file is cut off"))
                except Exception as exc:  # an unreadable file is a row with its error
                    rows.append((r.uri, r.start, None, None, f"{type(exc).__name__}: {exc}"))
                yield pd.DataFrame(rows, columns=columns)

    columns = [c.split()[0] for c in ENTRY.split(", ")]
    dealt = uris.select("uri").distinct().mapInPandas(ranges, "uri string, start long, end long, size long")
    return dealt.repartition(F.col("uri"), F.col("start")).mapInPandas(read, ENTRY)
