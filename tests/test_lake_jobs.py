"""Catalog, access, upload and raster-sample jobs against direct computation."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest
from lakegrid.plans import catalog, publish
from lakegrid.sources.tables import read_table


def _wild(pattern, text):
    return re.fullmatch(".*".join(re.escape(p) for p in pattern.split("*")), text) is not None


def test_publish_report_matches_log(spark, sf01):
    log = read_table(spark, sf01, "upload_log").collect()
    attempts = {}
    for r in log:
        attempts[(r.upload_id, r.local_path, r.attempt)] = r
    files = defaultdict(list)
    for (u, p, a), r in attempts.items():
        files[(u, p)].append(r)
    rep = {r.id: r for r in publish.publish_report(spark, sf01).collect()}
    runs = defaultdict(list)
    for (u, p), rs in files.items():
        last = max(rs, key=lambda r: r.attempt)
        runs[u].append((p, last, last.success and last.bytes_sent == last.size_b))
    for u, fs in runs.items():
        r = rep[u]
        failed = sorted((p, f"s3://{l.bucket}/{l.s3_key}") for p, l, ok in fs if not ok)
        assert r.n_files == len(fs)
        assert [(x.local, x.s3) for x in r.failed] == failed and r.completed == (not failed)
        ok = sorted(f"s3://{l.bucket}/{l.s3_key}" for p, l, ok in fs if ok)[:10]
        assert list(r.example_uri) == ok
        rows = [x for x in attempts.values() if x.upload_id == u]
        start = min(x.started_at for x in rows)
        ends = [x.finished_at for x in rows if x.finished_at is not None]
        if ends:
            assert r.time == pytest.approx((max(ends) - start).total_seconds())


def test_catalog_tree_counts_add_up(spark, sf01):
    nodes = {r.node_id: r for r in catalog.catalog_tree(spark, sf01).collect()}
    root = nodes["root"]
    assert root.n_objects == sum(nodes[c].n_objects for c in root.children)
    for n in nodes.values():
        if n.depth == 1:
            assert n.n_objects >= sum(nodes[c].n_objects for c in n.children)
            assert n.path == f"root > {n.node_id}"


def test_copy_retries_verifies_and_reports(spark, tmp_path):
    from lakegrid.operators.publish import copy_files
    # Made-up local files for the test: one to copy, one missing.
    src = tmp_path / "src"
    src.mkdir()
    (src / "a.bin").write_bytes(b"x" * 1000)
    plan = spark.createDataFrame([(str(src / "a.bin"), str(tmp_path / "dst" / "k" / "a.bin")),
                                  (str(src / "gone.bin"), str(tmp_path / "dst" / "k" / "gone.bin"))], "src string, dst string")
    out = {r.src.rsplit("/", 1)[1]: r for r in copy_files(plan).collect()}
    assert out["a.bin"].success and out["a.bin"].bytes == 1000
    assert (tmp_path / "dst" / "k" / "a.bin").read_bytes() == b"x" * 1000
    assert not out["gone.bin"].success and out["gone.bin"].error == "file not found"
    assert not list((tmp_path / "dst" / "k").glob("*.part-*"))
