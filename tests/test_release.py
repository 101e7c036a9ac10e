"""A release of the whole lake, repeated over the earlier one."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from lakegrid.plans.release import lake_release
from lakegrid.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_a_second_release_replaces_the_first(spark, folder, request, tmp_path):
    root = request.getfixturevalue(folder)
    rows = {kind: Counter(r[0] for r in read_table(spark, root, table).filter(only).select("file_path", key).distinct().collect())
            for kind, table, only, key in (("raster", "raster_bands", "true", "band"), ("vector", "vector_features", "layer_index = 0", "fid"))}
    kinds = {"raster": ("tif", "tiff", "asc", "img", "vrt"), "vector": ("gpkg", "json", "geojson", "fgb", "kml", "gpx", "shp")}
    expected = {}
    for path in {r.path for r in read_table(spark, root, "lake_files").select("path").collect()}:
        stem, dot, extension = path.rpartition("/")[2].rpartition(".")
        for kind, known in kinds.items():
            if dot and extension.lower() in known:
                expected[path] = kind, f"/data/release/{stem}.{'tif' if kind == 'raster' else 'parquet'}"
    shared = Counter(dst for _, dst in expected.values())

    def outcome(src):
        kind, dst = expected[src]
        n = rows[kind][src]
        if shared[dst] > 1 or not n:
            return src, kind, dst, "collision" if shared[dst] > 1 else "failed", None, None
        return src, kind, dst, "converted", "s3://lake-public/release/" + os.path.basename(dst), n

    release = lambda: {tuple(r) for r in lake_release(spark, root, str(tmp_path / "out"), str(tmp_path / "buckets")).collect()}
    first = release()
    assert {r for r in first if r[0] in expected} == {outcome(s) for s in {r[0] for r in first}}
    assert {r[0] for r in first} <= set(expected) and any(r[3] == "converted" and r[1] == "vector" for r in first)
    files = sorted((tmp_path / "out/data/release").iterdir())
    for path in files:
        path.write_bytes(b"earlier")
    assert release() == first
    assert sorted((tmp_path / "out/data/release").iterdir()) == files
    assert all(p.stat().st_size > 7 and p.stat().st_size == (tmp_path / "buckets/lake-public/release" / p.name).stat().st_size for p in files)
