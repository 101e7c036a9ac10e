"""GeoJSON FeatureCollections as vector features, one large file in many tasks.

A file is one nested JSON document, so a byte range alone doesn't tell whether it
starts inside a text or how deep.  Each range is therefore read twice.  First it
reports, once for a start outside and once for a start inside a text, how far it
goes up and down and how many objects it opens at each level.  These reports are
chained for each file, which gives every range its true start and the number of its
first feature.  Then the features that start in a range are parsed by its task.
Where a file is cut has no effect on the result.
"""

from __future__ import annotations

import json
import re
import struct
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegrid.sources.files import _fs_and_path

GEOJSON_CRS = "WGS 84"
WKB_TYPES = {"Point": 1, "LineString": 2, "Polygon": 3, "MultiPoint": 4, "MultiLineString": 5, "MultiPolygon": 6,
             "GeometryCollection": 7}
RANGE_BYTES = 32 << 20
BATCH_BYTES = 16 << 20
ESCAPE = re.compile(rb"\\.", re.DOTALL)
FEATURES = re.compile(rb'"features"[ \t\r\n]*:[ \t\r\n]*\[')
BRACKETS = np.isin(np.arange(256), list(b"{}[]"))
# The level of the root's members, and of the objects in its list of features.
MEMBER, FEATURE = 1, 2
REPORT = "uri string, start long, end long, size long, report string"
SPAN = "uri string, start long, end long, level long, in_text boolean, fid long, error string"
ROW = ("file_path string, layer_index int, layer string, fid long, crs string, geometry binary, properties string, id string, "
       "error string")


def geometry_to_wkb(geometry: dict | None) -> bytes | None:
    """Little-endian WKB of a GeoJSON geometry (2-D; extra ordinates dropped)."""
    if geometry is None:
        return None
    kind = geometry["type"]
    head = struct.pack("<BI", 1, WKB_TYPES[kind])
    if kind == "GeometryCollection":
        parts = [geometry_to_wkb(g) for g in geometry["geometries"]]
        return head + struct.pack("<I", len(parts)) + b"".join(parts)
    places = geometry["coordinates"]
    points = lambda seq: struct.pack("<I", len(seq)) + np.array([p[:2] for p in seq], "<f8").tobytes()
    if kind == "Point":
        return head + struct.pack("<dd", *(places[:2] or (np.nan, np.nan)))
    if kind == "LineString":
        return head + points(places)
    parts = [points(p) if kind == "Polygon" else geometry_to_wkb({"type": kind[5:], "coordinates": p}) for p in places]
    return head + struct.pack("<I", len(parts)) + b"".join(parts)


def read_from(file, start: int, end: int) -> tuple[bytes, int]:
    """The bytes of a range with escaped characters blanked out, and how many bytes before the range come first.

    Enough is read before the range to tell an escape, or the name of a list, that the range's start would part.
    """
    back = 64
    while True:
        at = max(0, start - back)
        file.seek(at)
        before = file.read(start - at)
        if at == 0 or len(before.strip(b" \t\r\n:\\")) > 12 and before[:1] != b"\\":
            break
        back *= 2
    return ESCAPE.sub(b"__", before + file.read(end - start)), len(before)


def brackets(data: bytes, skip: int, in_text: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Where brackets outside texts stand, which ones, the level after each, and whether the data ends inside a text.

    Places and levels are relative to the byte after the first ``skip``.
    """
    a = np.frombuffer(data, np.uint8)[skip:]
    inside = np.logical_xor.accumulate(a == ord('"')) if len(a) else np.zeros(0, bool)
    place = np.flatnonzero(BRACKETS[a])
    place = place[inside[place] == in_text]
    kind = a[place]
    level = np.cumsum(np.where((kind == ord("{")) | (kind == ord("[")), 1, -1))
    return place, kind, level, bool(len(a) and inside[-1]) != in_text


def report(data: bytes, skip: int, in_text: bool) -> dict:
    """What a range says about its file if it starts at level 0, outside or inside a text."""
    place, kind, level, ends_in_text = brackets(data, skip, in_text)
    opened = level[kind == ord("{")] - 1
    lists = []
    for found in FEATURES.finditer(data):
        i = int(np.searchsorted(place, found.end() - 1 - skip))
        if found.end() > skip and i < len(place) and place[i] == found.end() - 1 - skip:
            own = level[i:]
            closed = np.flatnonzero(own < own[0])
            until = i + (int(closed[0]) if len(closed) else len(own))
            count = np.count_nonzero((kind[i:until] == ord("{")) & (level[i:until] == own[0] + 1))
            lists.append((int(place[i]) + 1, int(own[0]) - 1, int(count), not len(closed)))
    return {"in_text": ends_in_text, "change": int(level[-1]) if len(level) else 0, "low": int(level.min(initial=0)),
            "opened": sorted(Counter(opened[opened <= FEATURE].tolist()).items()), "lists": lists}


def chain(ranges: pd.DataFrame) -> pd.DataFrame:
    """The true start of every range of one file that has features; one row with an error if the file is damaged."""
    uri, out, columns = ranges["uri"].iloc[0], [], [c.split()[0] for c in SPAN.split(", ")]
    level, in_text, listing, fid, lists = 0, False, False, 1, 0
    for r in ranges.sort_values("start").itertuples(index=False):
        own = json.loads(r.report)
        if "error" in own:
            return pd.DataFrame([(uri, 0, 0, 0, False, 0, own["error"])], columns=columns)
        own = own["inside" if in_text else "outside"]
        if listing:
            out.append((uri, r.start, r.end, level, in_text, fid, None))
            fid += dict(own["opened"]).get(FEATURE - level, 0)
            listing = level + own["low"] > MEMBER
        for place, before, count, is_open in own["lists"]:
            if level + before == MEMBER:
                out.append((uri, r.start + place, r.end, FEATURE, False, fid, None))
                fid, listing, lists = fid + count, is_open, lists + 1
        level, in_text = level + own["change"], own["in_text"]
    if level or in_text or not lists:
        error = "the file is cut off" if level > 0 or in_text or not ranges["size"].iloc[0] else "not a feature collection"
        out = [(uri, 0, 0, 0, False, 0, error)]
    return pd.DataFrame(out, columns=columns)


def features_from(file, start: int, end: int, level: int, in_text: bool):
    """The text of each feature that starts in a range of an open file."""
    data, skip = read_from(file, start, end)
    place, kind, depth, _ = brackets(data, skip, in_text)
    depth = depth + level
    closed = np.flatnonzero(depth <= MEMBER)
    place, kind, depth = (x[:closed[0] if len(closed) else None] for x in (place, kind, depth))
    first = place[(kind == ord("{")) & (depth == FEATURE + 1)]
    last = place[(kind == ord("}")) & (depth == FEATURE)]
    if not len(first):
        return
    last = last[last > first[0]]
    file.seek(start)
    raw = file.read(end - start)
    for a, b in zip(first, last, strict=False):
        yield raw[a:b + 1]
    if len(last) < len(first):  # the last one goes on after the range
        text, more = raw[first[-1]:], 1 << 16
        while True:
            added = file.read(more)
            text, more = text + added, 2 * more
            place, _, depth, _ = brackets(ESCAPE.sub(b"__", text), 0, False)
            if len(ends := np.flatnonzero(depth == 0)) or not added:
                yield text[:place[ends[0]] + 1] if len(ends) else text
                return


def parse_feature(text: bytes) -> tuple[bytes | None, str, str | None]:
    """Geometry, properties and identifier of a feature."""
    feature = json.loads(text)
    own = feature.get("id")
    return (geometry_to_wkb(feature.get("geometry")), json.dumps(feature.get("properties") or {}, ensure_ascii=False),
            own if own is None or isinstance(own, str) else json.dumps(own))


def read_geojson(uris: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Features of the GeoJSON files in column ``uri``, as rows of the layout of ``vector_features``.

    ``fid`` counts a file's features from 1, ``id`` is the identifier that a feature carries, and ``error`` is NULL
    for what could be read.  A file that cannot be opened, is cut off or is no FeatureCollection gives one row, with
    its error and without features; so does a feature that cannot be parsed, while the others are read.
    """
    def ranges(frames):
        for frame in frames:
            out = []
            for uri in frame["uri"]:
                system, path = _fs_and_path(uri)
                size = system.get_file_info(path).size or 0
                out += [(uri, a, min(size, a + range_bytes), size) for a in range(0, max(size, 1), range_bytes)]
            yield pd.DataFrame(out, columns=["uri", "start", "end", "size"])

    def look(frames):
        for frame in frames:
            found = []
            for r in frame.itertuples(index=False):
                try:
                    system, path = _fs_and_path(r.uri)
                    with system.open_input_file(path) as file:
                        data, skip = read_from(file, r.start, r.end)
                    found.append({"outside": report(data, skip, False), "inside": report(data, skip, True)})
                except Exception as exc:  # an unreadable file is a row with its error
                    found.append({"error": f"{type(exc).__name__}: {exc}"})
            yield frame.assign(report=[json.dumps(x) for x in found])

    def read(frames):
        for frame in frames:
            for r in frame.itertuples(index=False):
                layer = r.uri.rpartition("/")[2].rpartition(".")[0] or r.uri.rpartition("/")[2]
                row = lambda fid, found, error: (r.uri, 0, layer, fid, GEOJSON_CRS, *found, error)
                if r.error:
                    yield pd.DataFrame([row(None, (None, None, None), r.error)], columns=columns)
                    continue
                rows, held = [], 0
                system, path = _fs_and_path(r.uri)
                with system.open_input_file(path) as file:
                    for i, text in enumerate(features_from(file, r.start, r.end, r.level, r.in_text)):
                        try:
                            rows.append(row(r.fid + i, parse_feature(text), None))
                        except Exception as exc:  # one bad feature is a row with its error
                            rows.append(row(r.fid + i, (None, None, None), f"{type(exc).__name__}: {exc}"))
                        held += len(text)
                        if held >= BATCH_BYTES:
                            yield pd.DataFrame(rows, columns=columns).astype({"fid": "Int64"})
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"fid": "Int64"})

    columns = [c.split()[0] for c in ROW.split(", ")]
    dealt = uris.select("uri").distinct().mapInPandas(ranges, "uri string, start long, end long, size long")
    reports = dealt.repartition(F.col("uri"), F.col("start")).mapInPandas(look, REPORT)
    spans = reports.groupBy("uri").applyInPandas(chain, SPAN)  # a short row for each range
    return spans.repartition(F.col("uri"), F.col("start")).mapInPandas(read, ROW)
