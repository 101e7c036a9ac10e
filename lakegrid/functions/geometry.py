"""WKB geometry as Spark columns: decode to coordinate rings, encode rings back.

Decoding and encoding run as Arrow-batched Pandas UDFs over NumPy buffers;
all geometric work (edges, crossings, areas, bounds) is then done with
built-in array and aggregate expressions.  Rings are arrays of
``struct<x double, y double>``; a polygon is an array of rings (exterior
first), a multipolygon simply contributes all its rings.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StringType, StructField, StructType

POINT_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RINGS_TYPE = ArrayType(ArrayType(POINT_TYPE))
POLYGONS_TYPE = ArrayType(ArrayType(ArrayType(POINT_TYPE)))

BOX_TYPE = StructType([StructField(c, DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax")])

SUMMARY_TYPE = StructType([StructField("geometry_type", StringType()), StructField("n_points", LongType())])

WKB_POLYGON, WKB_MULTIPOLYGON = 3, 6
GEOMETRY_NAMES = {1: "Point", 2: "LineString", 3: "Polygon", 4: "MultiPoint", 5: "MultiLineString",
                  6: "MultiPolygon", 7: "GeometryCollection"}


def wkb_parts(buf: bytes) -> list[tuple[int, int, np.ndarray]]:
    """(geometry type, ring number, coordinates) of each point, line or ring of a 2-D WKB geometry, nested ones included."""
    parts = []

    def coordinates(kind, ring, at, order, n):
        parts.append((kind, ring, np.frombuffer(buf, order + "f8", 2 * n, at).reshape(n, 2)))
        return at + 16 * n

    def read(at):
        order = "<" if buf[at] == 1 else ">"
        number = lambda place: struct.unpack_from(order + "I", buf, place)[0]
        kind, at = number(at + 1) % 1000, at + 5
        if kind == 1:
            return coordinates(kind, 0, at, order, 1)
        n, at = number(at), at + 4
        if kind == 2:
            return coordinates(kind, 0, at, order, n)
        for ring in range(n):
            at = coordinates(kind, ring, at + 4, order, number(at)) if kind == WKB_POLYGON else read(at)
        return at

    read(0)
    return parts


def bounds_of(parts) -> tuple[float, float, float, float] | None:
    """Least and greatest x and y of all vertices; None without a vertex (an empty point is stored as NaN)."""
    points = np.concatenate([xy for _, _, xy in parts]) if parts else np.empty((0, 2))
    points = points[~np.isnan(points).any(axis=1)]
    return (*points.min(axis=0).tolist(), *points.max(axis=0).tolist()) if len(points) else None


@pandas_udf(BOX_TYPE)
def wkb_bounds(geometry: pd.Series) -> pd.DataFrame:
    """Bounding box of each WKB geometry; all four fields are NULL for a NULL or empty one."""
    boxes = [None if g is None else bounds_of(wkb_parts(bytes(g))) for g in geometry]
    return pd.DataFrame([b or (None,) * 4 for b in boxes], columns=["xmin", "ymin", "xmax", "ymax"], dtype=float)


@pandas_udf(SUMMARY_TYPE)
def wkb_summary(geometry: pd.Series) -> pd.DataFrame:
    """Type name and number of vertices, closing ones included; both are NULL for a NULL geometry."""
    def facts(g):
        kind = int.from_bytes(g[1:5], "little" if g[0] else "big") % 1000
        return GEOMETRY_NAMES.get(kind, "Unknown"), sum(len(xy) for _, _, xy in wkb_parts(g))

    rows = [(None, None) if g is None else facts(bytes(g)) for g in geometry]
    return pd.DataFrame(rows, columns=["geometry_type", "n_points"]).astype({"n_points": "Int64"})


@pandas_udf(BinaryType())
def wkb_of_box(box: pd.Series) -> pd.Series:
    """WKB polygon of each array [xmin, ymin, xmax, ymax]; NULL for NULL and for other lengths."""
    def polygon(b):
        if b is None or len(b) != 4:
            return None
        x0, y0, x1, y1 = b
        return struct.pack("<BIII10d", 1, WKB_POLYGON, 1, 5, x0, y0, x1, y0, x1, y1, x0, y1, x0, y0)

    return box.map(polygon)


@pandas_udf(DoubleType())
def wkb_area(geometry: pd.Series) -> pd.Series:
    """Planar area of each WKB geometry: its outer rings less their holes; 0 for points and lines."""
    def area(buf):
        if buf is None:
            return None
        total = 0.0
        for kind, ring, xy in wkb_parts(bytes(buf)):
            if kind == WKB_POLYGON and len(xy):
                x, y = (xy - xy[0]).T
                size = abs(float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))) / 2
                total += -size if ring else size
        return total

    return geometry.map(area).astype(float)


def _read_polygon(buf: bytes, off: int, order: str, out: list) -> int:
    n = struct.unpack_from(order + "I", buf, off)[0]
    off += 4
    for _ in range(n):
        m = struct.unpack_from(order + "I", buf, off)[0]
        off += 4
        pts = np.frombuffer(buf, dtype=order + "f8", count=2 * m, offset=off).reshape(m, 2)
        off += 16 * m
        out.append([{"x": float(x), "y": float(y)} for x, y in pts])
    return off


def decode_polygons(buf: bytes | None):
    """Polygons (each a list of rings, exterior first) of a WKB Polygon or MultiPolygon.

    None for NULL or for other geometry types.
    """
    if buf is None:
        return None
    buf = bytes(buf)
    order = "<" if buf[0] == 1 else ">"
    kind = struct.unpack_from(order + "I", buf, 1)[0] % 1000
    polygons: list = []
    if kind == WKB_POLYGON:
        rings: list = []
        _read_polygon(buf, 5, order, rings)
        polygons.append(rings)
    elif kind == WKB_MULTIPOLYGON:
        n = struct.unpack_from(order + "I", buf, 5)[0]
        off = 9
        for _ in range(n):
            o2 = "<" if buf[off] == 1 else ">"
            rings = []
            off = _read_polygon(buf, off + 5, o2, rings)
            polygons.append(rings)
    else:
        return None
    return polygons


def encode_multipolygon(polygons) -> bytes:
    """Little-endian WKB of a MultiPolygon (or a Polygon when there is exactly one)."""
    def ring_bytes(ring):
        xy = np.array([[p["x"], p["y"]] for p in ring], dtype="<f8")
        return struct.pack("<I", len(xy)) + xy.tobytes()

    def poly_bytes(rings):
        return struct.pack("<BII", 1, WKB_POLYGON, len(rings)) + b"".join(ring_bytes(r) for r in rings)

    polygons = list(polygons)
    if len(polygons) == 1:
        return poly_bytes(list(polygons[0]))
    return struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(polygons)) + b"".join(poly_bytes(list(p)) for p in polygons)


@pandas_udf(POLYGONS_TYPE)
def wkb_polygons(geometry: pd.Series) -> pd.Series:
    """Polygons of WKB polygons and multipolygons (NULL for other geometry)."""
    return geometry.map(decode_polygons)


def oriented_rings(polygons: Column) -> Column:
    """All rings of all polygons, exteriors counter-clockwise and holes clockwise."""
    def orient(ring, i):
        a = ring_signed_area(ring)
        flip = ((i == 0) & (a < 0)) | ((i > 0) & (a > 0))
        return F.when(flip, F.reverse(ring)).otherwise(ring)

    return F.flatten(F.transform(polygons, lambda rings: F.transform(rings, lambda r, i: orient(r, i))))


@arrow_udf(BinaryType())
def wkb_from_polygons(polygons: pa.Array) -> pa.Array:
    """WKB of an array of polygons, each an array of rings (exterior first)."""
    return pa.array([None if p is None else encode_multipolygon(p) for p in polygons.to_pylist()], pa.binary())


def ring_edges(rings: Column) -> Column:
    """Edges of every ring as ``struct<ring int, i int, x1, y1, x2, y2>``, in ring order."""
    def edges_of(ring, r):
        idx = F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)))
        return F.transform(F.filter(idx, lambda i: i < F.size(ring)), lambda i: F.struct(
            r.cast("int").alias("ring"), i.cast("int").alias("i"),
            F.element_at(ring, i.cast("int"))["x"].alias("x1"), F.element_at(ring, i.cast("int"))["y"].alias("y1"),
            F.element_at(ring, (i + 1).cast("int"))["x"].alias("x2"),
            F.element_at(ring, (i + 1).cast("int"))["y"].alias("y2")))

    return F.flatten(F.transform(rings, lambda ring, r: edges_of(ring, r)))


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a closed ring (positive when counter-clockwise)."""
    idx = F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1)))
    terms = F.transform(F.filter(idx, lambda i: i < F.size(ring)), lambda i: (
        F.element_at(ring, i.cast("int"))["x"] * F.element_at(ring, (i + 1).cast("int"))["y"]
        - F.element_at(ring, (i + 1).cast("int"))["x"] * F.element_at(ring, i.cast("int"))["y"]))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t) / F.lit(2.0)


def rings_area(rings: Column) -> Column:
    """Area of a polygon given as rings: |exterior| minus |holes|."""
    areas = F.transform(rings, lambda r, i: F.when(i == 0, F.abs(ring_signed_area(r))).otherwise(-F.abs(ring_signed_area(r))))
    return F.aggregate(areas, F.lit(0.0), lambda acc, a: acc + a)


def rings_bounds(rings: Column) -> Column:
    pts = F.flatten(rings)
    xs, ys = F.transform(pts, lambda p: p["x"]), F.transform(pts, lambda p: p["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))
