"""GeoJSON files read in byte ranges of any size, odd and damaged ones included."""

from __future__ import annotations

import json

import pytest

from lakegrid.functions.geometry import wkb_parts
from lakegrid.sources.geojson import chain, features_from, geometry_to_wkb, read_geojson, report, read_from

# Features made up for the test: texts hold brackets, quotes, escapes and the name of the list.
TEXTS = ['{"features": [{', "]}]}", "a \\ b", '\\"', "\\\\", "Ñandú\n\t", "", '"features" : [']
FEATURES = [{"type": "Feature", "id": i, "properties": {"t": t, "features": [{"features": [i]}], "n": None},
             "geometry": {"type": "LineString", "coordinates": [[i, 0.1], [i + 1, -2.5]]}} for i, t in enumerate(TEXTS)]
DOCS = [json.dumps({"type": "FeatureCollection", "features": FEATURES}),
        json.dumps({"name": TEXTS, "other": [{"features": [{"a": 1}]}], "features": FEATURES, "after": [{"x": {}}]}, ensure_ascii=False),
        json.dumps({"features": FEATURES, "type": "FeatureCollection"}, indent=3).replace('"features": [', '"features"' + " " * 90 + ":\n[")]


def ranges_of(path, size):
    """What a file's ranges lead to, without Spark."""
    import pandas as pd
    length, rows = path.stat().st_size, []
    with path.open("rb") as f:
        for start in range(0, max(1, length), size):
            data, skip = read_from(f, start, min(length, start + size))
            found = {"outside": report(data, skip, False), "inside": report(data, skip, True)}
            rows.append((str(path), start, min(length, start + size), length, json.dumps(found)))
        spans = chain(pd.DataFrame(rows, columns=["uri", "start", "end", "size", "report"]))
        errors = [e for e in spans["error"] if e]
        return errors, [(s.fid + i, json.loads(t)) for s in spans.itertuples() if not s.error
                        for i, t in enumerate(features_from(f, s.start, s.end, s.level, s.in_text))]


@pytest.mark.parametrize("doc", range(len(DOCS)))
def test_any_range_gives_the_same_features(tmp_path, doc):
    path = tmp_path / "x.geojson"
    path.write_text(DOCS[doc], encoding="utf-8")
    for size in (1, 2, 3, 7, 16, 61, 250, 1000, 1 << 20):
        assert ranges_of(path, size) == ([], list(enumerate(FEATURES, 1)))


def test_every_cut_is_noticed(tmp_path):
    path, whole = tmp_path / "x.geojson", DOCS[1].encode()
    for length in range(len(whole)):
        path.write_bytes(whole[:length])
        errors, features = ranges_of(path, 300)
        assert (errors, features) == (["the file is cut off"], [])


def test_files_in_many_tasks(spark, tmp_path):
    bad = DOCS[0].replace('"LineString"', '"Line"', 1)
    empty = json.dumps({"features": []})
    for name, text in (("a", DOCS[0]), ("b", DOCS[2]), ("cut", DOCS[0][:-1]), ("bad", bad), ("other", "[]"), ("none", ""), ("empty", empty)):
        (tmp_path / f"{name}.geojson").write_text(text, encoding="utf-8")
    uris = [(f"{tmp_path}/{n}.geojson",) for n in ("a", "b", "cut", "bad", "other", "none", "empty", "missing")]
    rows = read_geojson(spark.createDataFrame(uris + uris[:1], "uri string"), range_bytes=200).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r.fid or 0):
        found.setdefault(r.layer, []).append(r)
    for name in ("a", "b"):
        assert [(r.fid, r.id, json.loads(r.properties), r.error) for r in found[name]] == [
            (i, str(i - 1), f["properties"], None) for i, f in enumerate(FEATURES, 1)]
        assert wkb_parts(bytes(found[name][3].geometry))[0][2].tolist() == [[3, 0.1], [4, -2.5]]
    assert [r.error is None for r in found["bad"]] == [False] + [True] * 7
    assert {n: [(r.fid, r.error, r.geometry) for r in found[n]] for n in ("cut", "other", "none")} == {
        "cut": [(None, "the file is cut off", None)], "other": [(None, "not a feature collection", None)],
        "none": [(None, "the file is cut off", None)]}
    assert len(found["missing"]) == 1 and found["missing"][0].error
    assert "empty" not in found


def test_geometries():
    point = {"type": "Point", "coordinates": [1, 2, 3]}
    many = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}
    both = geometry_to_wkb({"type": "GeometryCollection", "geometries": [point, many]})
    assert [(kind, len(xy)) for kind, _, xy in wkb_parts(both)] == [(1, 1), (3, 4), (3, 4)]
    assert geometry_to_wkb(None) is None
