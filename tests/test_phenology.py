"""Season dates and fit quality on curves with known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from lakegrid.operators import phenology as N
from lakegrid.operators.curvefit import fit_curves
from lakegrid.plans import phenology as P

CURVES = ("pixel long, admin0_name string, admin1_name string, flag string, method string, day date, "
          "ndvi_fit double, ndvi_obs double, rain_mm double")
D0 = dt.date(2020, 1, 1)


def curve_rows(fit, obs=None, method="m", pixel=1, rain=1.0):
    # Made-up 8-day curve of one pixel and season.
    obs = obs or [None] * len(fit)
    return [(pixel, "A", "a1", "2020_1", method, D0 + dt.timedelta(days=8 * i), float(f),
             None if o is None else float(o), rain) for i, (f, o) in enumerate(zip(fit, obs))]


def test_der_and_threshold_dates(spark):
    fit = [0.1, 0.2, 0.5, 0.6, 0.6, 0.4, 0.1, 0.1]
    df = spark.createDataFrame(curve_rows(fit), CURVES)
    der = N.season_dates_der(df).first()
    assert der.der_sos == D0 + dt.timedelta(days=16) and der.der_eos == D0 + dt.timedelta(days=48)
    trs = N.season_dates_trs(df).first()
    # amplitude 0.5: 20% threshold 0.2, 50% threshold 0.35; peak is the first 0.6 (day 24)
    assert trs.trs2_sos == D0 + dt.timedelta(days=8) and trs.trs2_eos == D0 + dt.timedelta(days=48)
    assert trs.trs5_sos == D0 + dt.timedelta(days=16) and trs.trs5_eos == D0 + dt.timedelta(days=48)
    flat = N.season_dates_der(spark.createDataFrame(curve_rows([0.3] * 5), CURVES)).first()
    assert flat.der_sos is None and flat.der_eos is None


def test_seasonal_rain_between_best_dates(spark, sf01):
    rain = {(r.pixel, r.flag): r for r in P.seasonal_rainfall(spark, sf01).collect()}
    best = {(r.pixel, r.flag): r.method for r in P.fit_quality(spark, sf01).collect() if r.best}
    assert set(rain) == set(best)
    der = {(r.pixel, r.flag, r.method): r for r in P.season_dates_der(spark, sf01).collect()}
    rows = P._curves(spark, sf01).collect()
    for key, r in list(rain.items())[:10]:
        d = der[key + (r.meth,)]
        if d.der_sos is None or d.der_eos is None:
            assert r.rain_der is None
            continue
        want = sum(x.rain_mm for x in rows if (x.pixel, x.flag, x.method) == key + (r.meth,)
                   and d.der_sos <= x.day <= d.der_eos)
        assert r.rain_der == pytest.approx(want)


def test_curve_fitting_recovers_a_double_logistic(spark):
    t = np.arange(0, 23) * 8.0
    truth = 0.15 + 0.6 * (1 / (1 + np.exp(-0.12 * (t - 50))) - 1 / (1 + np.exp(-0.12 * (t - 130))))
    rows = curve_rows(list(truth), list(truth), "x")
    fitted = fit_curves(spark.createDataFrame(rows, CURVES)).collect()
    by = {}
    for r in sorted(fitted, key=lambda r: r.day):
        by.setdefault(r.method, []).append(r.ndvi_fit)
    assert set(by) == {"harmonic", "double_logistic", "linear"}
    assert np.sqrt(np.mean((np.array(by["double_logistic"]) - truth) ** 2)) < 0.02
    assert np.allclose(by["linear"], truth)


def test_published_season_table_joins_its_parts(spark, sf01, tmp_path):
    table = P.publish_phenology_plus_rain(spark, sf01, str(tmp_path / "pheno"))
    rows = {(r.pixel, r.flag): r for r in table.collect()}
    best = {(r.pixel, r.flag): r for r in P.fit_quality(spark, sf01).collect() if r.best}
    der = {(r.pixel, r.flag, r.method): r for r in P.season_dates_der(spark, sf01).collect()}
    trs = {(r.pixel, r.flag, r.method): r for r in P.season_dates_trs(spark, sf01).collect()}
    rain = {(r.pixel, r.flag): r for r in P.seasonal_rainfall(spark, sf01).collect()}
    assert set(rows) == set(best)
    for key, r in rows.items():
        b = best[key]
        assert r.meth == b.method and r.NSE == b.NSE and r.RMSE == b.RMSE and r.pvalue == b.pvalue
        assert (r.der_sos, r.der_eos) == (der[key + (b.method,)].der_sos, der[key + (b.method,)].der_eos)
        assert r.trs5_eos == trs[key + (b.method,)].trs5_eos and r.rain_der == rain[key].rain_der
    folders = [p for p in (tmp_path / "pheno").iterdir() if p.name.startswith("admin0_name=")]
    assert len(folders) == len({r.admin0_name for r in rows.values()})
    assert all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
