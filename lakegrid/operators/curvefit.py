"""Fitting smooth seasonal curves to observed vegetation index series.

Each (pixel, flag) season is a few dozen 8-day observations, fitted in one
task by an Arrow-batched ``applyInPandas`` kernel; the seasons themselves
are spread over tasks by the grouping shuffle.  Methods:

* ``harmonic``: least squares on a constant and two harmonics of the season;
* ``double_logistic``: base + amplitude x (rise - fall), two logistic steps
  whose midpoints and rates are searched on a grid, with base and amplitude
  solved by least squares for each candidate;
* ``linear``: straight lines between observations, held flat at the ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each method with the observations it needs at least.
FIT_METHODS = {"harmonic": 5, "double_logistic": 2, "linear": 1}
LOGISTIC_RATES = (0.03, 0.06, 0.12, 0.25)
MIDPOINT_STEPS = 9
REFINE_ROUNDS = 60


def _harmonic(t, y, tq, span):
    def design(u):
        w = 2 * np.pi * (u - t.min()) / span
        return np.column_stack([np.ones_like(u), np.cos(w), np.sin(w), np.cos(2 * w), np.sin(2 * w)])
    coef, *_ = np.linalg.lstsq(design(t), y, rcond=None)
    return design(tq) @ coef


def _shapes(t, m1, m2, r1, r2):
    """Double-logistic shapes (rise minus fall) of many candidates at once: (candidates, points)."""
    t = t[None, :]
    return 1 / (1 + np.exp(-r1[:, None] * (t - m1[:, None]))) - 1 / (1 + np.exp(-r2[:, None] * (t - m2[:, None])))


def _fit_linear(shapes, y):
    """Least-squares y ~ a + b * shape for every candidate shape: (a, b, sse) arrays."""
    sm = shapes.mean(axis=1)
    ym = y.mean()
    ds = shapes - sm[:, None]
    var = (ds * ds).sum(axis=1)
    b = np.where(var > 0, (ds * (y - ym)[None, :]).sum(axis=1) / np.where(var > 0, var, 1.0), 0.0)
    a = ym - b * sm
    resid = y[None, :] - a[:, None] - b[:, None] * shapes
    return a, b, (resid * resid).sum(axis=1)


def _double_logistic(t, y, tq):
    """Grid search of midpoints and rates, then a shrinking pattern search, all candidates vectorised."""
    lo, hi = t.min(), t.max()
    mids = np.linspace(lo, hi, MIDPOINT_STEPS + 2)[1:-1]
    rates = np.array(LOGISTIC_RATES)
    grid = np.array([(m1, m2, r1, r2) for m1 in mids for m2 in mids if m2 > m1 for r1 in rates for r2 in rates])
    _, _, sse = _fit_linear(_shapes(t, *grid.T), y)
    params = grid[int(np.argmin(sse))]
    best = float(sse.min())
    steps = np.array([(hi - lo) / (MIDPOINT_STEPS + 1) / 2] * 2 + [params[2] / 2, params[3] / 2])
    moves = np.vstack([np.eye(4), -np.eye(4)])
    for _ in range(REFINE_ROUNDS):
        trials = params[None, :] + moves * steps[None, :]
        ok = (trials[:, 2] > 0) & (trials[:, 3] > 0) & (trials[:, 0] < trials[:, 1])
        if ok.any():
            trials = trials[ok]
            _, _, sse = _fit_linear(_shapes(t, *trials.T), y)
            k = int(np.argmin(sse))
            if sse[k] < best:
                best, params = float(sse[k]), trials[k]
                continue
        steps = steps / 2
    a, b, _ = _fit_linear(_shapes(t, *params[:, None]), y)
    return a[0] + b[0] * _shapes(tq, *params[:, None])[0]


def fit_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Fitted values of every method at every day of one (pixel, flag) season."""
    days = np.sort(pdf["d"].unique())
    obs = pdf.dropna(subset=["ndvi_obs"]).groupby("d")["ndvi_obs"].mean()
    t, y = obs.index.to_numpy(dtype=float), obs.to_numpy(dtype=float)
    tq = days.astype(float)
    out = []
    for method, needed in FIT_METHODS.items():
        if len(t) < needed:
            fit = np.full(len(tq), np.nan)
        elif method == "harmonic":
            fit = _harmonic(t, y, tq, max(tq.max() - tq.min(), 1.0) + 8.0)
        elif method == "double_logistic":
            fit = _double_logistic(t, y, tq)
        else:
            fit = np.interp(tq, t, y)
        out.append(pd.DataFrame({"pixel": pdf["pixel"].iloc[0], "flag": pdf["flag"].iloc[0], "method": method,
                                 "d": days, "ndvi_fit": fit, "n_obs": len(t)}))
    return pd.concat(out, ignore_index=True)


def fit_curves(curves: DataFrame) -> DataFrame:
    """Fitted curves per (pixel, flag, method, day) from the observed values of each season."""
    obs = curves.select("pixel", "flag", F.unix_date("day").alias("d"), "ndvi_obs").dropDuplicates(["pixel", "flag", "d"])
    fitted = obs.groupBy("pixel", "flag").applyInPandas(
        fit_season, "pixel long, flag string, method string, d int, ndvi_fit double, n_obs long")
    return fitted.select("pixel", "flag", "method", F.date_from_unix_date("d").alias("day"),
                         F.when(~F.isnan("ndvi_fit"), F.col("ndvi_fit")).alias("ndvi_fit"), "n_obs")
