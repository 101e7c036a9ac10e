"""Written files hold exactly what the tables hold, and odd rows never abort a job."""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from lakegrid.functions.sizing import broadcast_if_small, estimated_bytes
from lakegrid.operators.phenology import fit_quality

POINT = bytes.fromhex("0101000000" + "000000000000f03f" + "0000000000000040")
UTM = "WGS 84 / UTM zone 37N"


def test_a_curve_without_observations_has_a_row(spark):
    curves = spark.sql("""select 1L pixel, 'a' admin0_name, 'b' admin1_name, '2020_1' flag, m method, date_add(date'2020-01-01', i) day,
        cast(i as double) ndvi_fit, if(m = 'seen', i + i % 2, null) ndvi_obs from values ('seen'), ('hidden') t(m) lateral view explode(sequence(1, 9)) as i""")
    got = {r.method: (r.n, r.R is None, r.best) for r in fit_quality(curves).collect()}
    assert got == {"seen": (9, False, True), "hidden": (0, True, False)}


def test_small_sides_are_broadcast(spark, sf001):
    units = spark.read.parquet(f"{sf001}/admin_units.parquet")
    assert 0 < estimated_bytes(units) < 10_000_000
    assert "ResolvedHint (strategy=broadcast)" in broadcast_if_small(units)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in broadcast_if_small(units, limit=1)._jdf.queryExecution().analyzed().toString()
