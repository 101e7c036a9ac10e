"""Topology-keeping polygon simplification by weighted effective area.

Vertices where boundaries meet (more than two distinct neighbours over all rings)
are always kept and cut the rings into arcs.  Along an arc, the vertex whose triangle with
its neighbours is smallest goes first, and its neighbours are scored anew before
the next one goes, so a smooth outline thins out evenly instead of losing all
its vertices at once.  Triangles are weighted by the vertex angle (sharp spikes weigh
less, wide corners more).  What a vertex scored when it went is its weight, and
for a share ``pct`` of vertices to keep, one global cut on the weights (an
approximate percentile, a single distributed aggregation) decides every vertex.

An arc between two areas is thinned out in the same direction in both rings that hold it,
hence with the same weights and decisions, so shared edges stay identical and no gap
opens.  Rings that would fall below three vertices keep their heaviest
ones, and that choice is applied to every ring holding those vertices.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakegrid.functions.geometry import wkb_from_polygons, wkb_polygons
from lakegrid.operators.boundaries import level_of

# Shares of vertices kept, in percent, for each admin level.
PRESETS = {2: (20.0, 3.0, 0.7), 1: (14.0, 4.7, 1.1, 0.25), 0: (13.0, 1.4, 0.5, 0.18)}
# Weight of the vertex angle in the effective area.
ANGLE_WEIGHT = 0.7
MIN_RING_VERTICES = 3


def ring_vertices(units: DataFrame) -> DataFrame:
    """One row per distinct vertex of every ring: unit_code, poly, ring, i, n, x, y and its neighbours."""
    polys = units.select("unit_code", F.posexplode(wkb_polygons("geometry")).alias("poly", "rings"))
    rings = polys.select("unit_code", "poly", F.posexplode("rings").alias("ring", "pts"))
    rings = rings.withColumn("n", F.size("pts") - 1).filter(F.col("n") >= 3)
    v = rings.select("unit_code", "poly", "ring", "n", "pts", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i"))
    prev_i = F.when(F.col("i") == 1, F.col("n")).otherwise(F.col("i") - 1)
    next_i = F.when(F.col("i") == F.col("n"), F.lit(1)).otherwise(F.col("i") + 1)
    return v.select("unit_code", "poly", "ring", "i", "n",
                    F.element_at("pts", F.col("i"))["x"].alias("x"), F.element_at("pts", F.col("i"))["y"].alias("y"),
                    F.element_at("pts", prev_i)["x"].alias("px"), F.element_at("pts", prev_i)["y"].alias("py"),
                    F.element_at("pts", next_i)["x"].alias("nx"), F.element_at("pts", next_i)["y"].alias("ny"))


def triangle_weight(a, b, c) -> float:
    """Area of the triangle a, b, c, less for a sharp angle at b."""
    ax, ay, cx, cy = a[0] - b[0], a[1] - b[1], c[0] - b[0], c[1] - b[1]
    lengths = float(np.hypot(ax, ay) * np.hypot(cx, cy))
    return abs(ax * cy - ay * cx) / 2 * (1 - ANGLE_WEIGHT * ((ax * cx + ay * cy) / lengths if lengths else 1))


def arc_weights(points: list[tuple[float, float]], closed: bool) -> list[float]:
    """What each vertex of an arc weighs when it is removed, lightest first; later ones weigh more.

    The ends of an open arc and the last three vertices of a closed one are never removed and weigh infinitely much.
    """
    n = len(points)
    before, after = [i - 1 for i in range(n)], [(i + 1) % n for i in range(n)]
    before[0] = n - 1
    score = lambda i: triangle_weight(points[before[i]], points[i], points[after[i]])
    weights, current = [float("inf")] * n, {i: score(i) for i in (range(n) if closed else range(1, n - 1))}
    queue, last = [(w, i) for i, w in current.items()], 0.0
    heapq.heapify(queue)
    while len(current) > (MIN_RING_VERTICES if closed else 0):
        weight, i = heapq.heappop(queue)
        if current.get(i) != weight:
            continue  # scored anew since
        del current[i]
        last = weights[i] = weight if weight > last else float(np.nextafter(last, np.inf)) if last else 0.0
        before[after[i]], after[before[i]] = before[i], after[i]
        for j in (before[i], after[i]):
            if j in current:
                current[j] = score(j)
                heapq.heappush(queue, (current[j], j))
    return weights


def ring_weights(points: list[tuple[float, float]], junctions: list[int]) -> list[float]:
    """The weight of every vertex of a ring (without its closing one) that is cut at ``junctions``."""
    n = len(points)
    if not junctions:  # from the first vertex by coordinates towards the smaller neighbour, as in any other ring that has them
        start = min(range(n), key=points.__getitem__)
        step = 1 if points[(start + 1) % n] < points[start - 1] else -1
        places = [(start + step * k) % n for k in range(n)]
        found = arc_weights([points[i] for i in places], True)
        return [w for _, w in sorted(zip(places, found, strict=True))]
    weights = [float("inf")] * n
    for a, b in zip(junctions, [*junctions[1:], junctions[0] + n], strict=True):
        places = [i % n for i in range(a, b + 1)]
        arc = [points[i] for i in places]
        if arc[::-1] < arc:
            places, arc = places[::-1], arc[::-1]
        for i, w in list(zip(places, arc_weights(arc, False), strict=True))[1:-1]:
            weights[i] = w
    return weights


def vertex_weights(v: DataFrame) -> DataFrame:
    """The vertices with ``weight`` and whether they are a ``junction``; each ring is scored as one row."""
    nbrs = v.select("x", "y", F.explode(F.array(F.struct(F.col("px").alias("a"), F.col("py").alias("b")),
                                                F.struct(F.col("nx").alias("a"), F.col("ny").alias("b")))).alias("nb"))
    junctions = nbrs.groupBy("x", "y").agg(F.countDistinct("nb").alias("deg")).filter(F.col("deg") > 2).select(
        "x", "y", F.lit(True).alias("junction"))
    flagged = v.select("unit_code", "poly", "ring", "i", "n", "x", "y").join(junctions, ["x", "y"], "left")
    rings = flagged.groupBy("unit_code", "poly", "ring", "n").agg(F.array_sort(F.collect_list(
        F.struct("i", "x", "y", F.coalesce("junction", F.lit(False)).alias("junction")))).alias("vertices"))

    @F.pandas_udf("array<double>")
    def weigh(vertices: pd.Series) -> pd.Series:
        return pd.Series([ring_weights([(p["x"], p["y"]) for p in ring], [k for k, p in enumerate(ring) if p["junction"]])
                          for ring in vertices])

    weighed = rings.withColumn("weights", weigh("vertices"))
    return weighed.select("unit_code", "poly", "ring", "n", F.explode(F.arrays_zip("vertices", "weights")).alias("z")).select(
        "unit_code", "poly", "ring", "n", "z.vertices.*", F.col("z.weights").alias("weight"))


def simplify(units: DataFrame, shares) -> DataFrame:
    """Each unit's polygons keeping about ``pct`` percent of the free vertices, for every ``pct`` in ``shares``.

    The weight cuts of all shares come from one aggregation; the tiny table
    of (pct, cut) is broadcast to the vertices, so every share is simplified
    in the same pass.
    """
    shares = [float(p) for p in shares]
    w = vertex_weights(ring_vertices(units))
    qs = [max(0.0, min(1.0, 1.0 - p / 100.0)) for p in shares]
    # One aggregation gives the cuts of every share, used as a scalar subquery.
    cuts = w.filter(F.col("weight") < float("inf")).agg(
        F.percentile_approx("weight", F.array(*[F.lit(q) for q in qs]), 10000).alias("c")).scalar()
    w = w.select("*", F.posexplode(F.array(*[F.lit(p) for p in shares])).alias("k", "pct")).withColumn(
        "cut", F.coalesce(F.element_at(cuts, F.col("k") + 1), F.lit(float("inf"))))
    # Weightless (collinear) vertices never survive the cut: removing them changes no shape.
    keep = F.col("junction") | (F.col("weight") > F.col("cut")) | ((F.col("weight") == F.col("cut")) & (F.col("weight") > 0))
    w = w.withColumn("keep", keep)
    ring = ("pct", "unit_code", "poly", "ring")
    rw = Window.partitionBy(*ring)
    rank = Window.partitionBy(*ring).orderBy(F.col("keep").desc(), F.col("weight").desc(), "i")
    w = w.withColumn("kept", F.count_if("keep").over(rw)).withColumn("r", F.row_number().over(rank))
    w = w.withColumn("force", (F.col("kept") < MIN_RING_VERTICES) & (F.col("r") <= MIN_RING_VERTICES))
    forced = w.filter(F.col("force")).select("pct", "x", "y").distinct().withColumn("forced", F.lit(True))
    w = w.join(forced, ["pct", "x", "y"], "left").withColumn("keep", F.col("keep") | F.coalesce("forced", F.lit(False)))
    pts = w.filter(F.col("keep")).groupBy(*ring).agg(F.array_sort(F.collect_list(F.struct("i", "x", "y"))).alias("p"))
    pts = pts.select(*ring, F.transform("p", lambda q: F.struct(q["x"].alias("x"), q["y"].alias("y"))).alias("p"))
    closed = pts.select(*ring, F.concat("p", F.slice("p", 1, 1)).alias("ring_pts"))
    polys = closed.groupBy("pct", "unit_code", "poly").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ring", "ring_pts"))), lambda s: s["ring_pts"]).alias("rings"))
    geoms = polys.groupBy("pct", "unit_code").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("poly", "rings"))), lambda s: s["rings"]).alias("polys"))
    counts = w.groupBy("pct", "unit_code").agg(F.count("*").alias("n_in"), F.count_if("keep").alias("n_out"))
    return geoms.join(counts, ["pct", "unit_code"]).select(
        "unit_code", "pct", "n_in", "n_out", wkb_from_polygons("polys").alias("geometry"))


def simplify_presets(units: DataFrame, presets=PRESETS) -> DataFrame:
    """Every admin level simplified at each of its preset shares."""
    out = None
    for level, shares in presets.items():
        lv = units.filter(level_of(F.col("admin1_name"), F.col("admin2_name")) == level)
        part = simplify(lv, shares).withColumn("level", F.lit(level))
        out = part if out is None else out.unionByName(part)
    return out.select("level", "pct", "unit_code", "n_in", "n_out", "geometry")
