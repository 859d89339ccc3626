"""Confidence band of a LOESS curve, one series per group.

The band needs the whole local-fit operator of a series (how every fitted value depends
on every observation), so each series is handed to NumPy as one pandas frame through
``group_apply``. A series is one line of a chart, such as one board position's daily
accuracy, so its length is bounded by the days it covers.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

# Functions of this module run inside Python workers (the grouped pandas steps); shipping
# them with the task means workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_apply(df: DataFrame, keys: Sequence[str],
                fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType) -> DataFrame:
    """Applies a pandas table-to-table function to each group and stacks the results;
    groups travel as Arrow batches."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def _local_weights(xs: np.ndarray, g: float, span: float) -> np.ndarray | None:
    """Row l(g) with fitted(g) = l(g) · y for a local quadratic fit with tricube
    weights; None when h = 0 or fewer than three distinct x carry weight."""
    n = len(xs)
    q = int(math.floor(span * n))
    if q < 1:
        return None
    d = np.abs(xs - g)
    h = np.sort(d)[q - 1]
    if h <= 0:
        return None
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    if len(np.unique(xs[w > 0])) < 3:
        return None
    u = xs - g
    design = np.column_stack([np.ones(n), u, u * u])
    gram = design.T @ (w[:, None] * design)
    return np.linalg.solve(gram, design.T * w)[0]


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b) by its continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _incomplete_beta(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    total = d
    for m in range(1, 500):
        for aa in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                   -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + aa * d
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = 1.0 + aa / c
            c = c if abs(c) > tiny else tiny
            total *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return front * total


def t_quantile(p: float, dof: float) -> float:
    """Quantile of Student's t (any positive degrees of freedom) by bisection."""
    def cdf(t: float) -> float:
        tail = 0.5 * _incomplete_beta(dof / 2, 0.5, dof / (dof + t * t))
        return 1 - tail if t > 0 else tail

    hi = 1.0
    while cdf(hi) < p and hi < 1e300:  # widen until the quantile is bracketed
        hi *= 2
    lo = -hi
    for _ in range(400):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if cdf(mid) < p else (lo, mid)
        if hi - lo <= 1e-12 * max(1.0, abs(mid)):
            break
    return (lo + hi) / 2


def band_for_series(xs: np.ndarray, ys: np.ndarray, span: float, grid: int,
                    level: float) -> pd.DataFrame:
    """Fitted curve, standard error and band at ``grid`` even points of one series."""
    points = xs.min() + (np.arange(1, grid + 1) - 1) * (xs.max() - xs.min()) / (grid - 1)
    rows = [_local_weights(xs, g, span) for g in points]
    at_data = [_local_weights(xs, x, span) for x in xs]
    sigma = dof = None
    if all(r is not None for r in at_data) and len(xs) > 0:
        resid_op = np.eye(len(xs)) - np.vstack(at_data)
        gram = resid_op.T @ resid_op
        delta1, delta2 = np.trace(gram), np.trace(gram @ gram)
        if delta1 > 0 and delta2 > 0:
            resid = resid_op @ ys
            sigma = math.sqrt(float(resid @ resid) / delta1)
            dof = delta1 * delta1 / delta2
    quantile = t_quantile(0.5 + level / 2, dof) if dof else None
    out = []
    for i, (g, row) in enumerate(zip(points, rows), start=1):
        fit = se = lower = upper = None
        if row is not None:
            fit = float(row @ ys)
            if sigma is not None:
                se = sigma * float(np.sqrt(row @ row))
                lower, upper = fit - quantile * se, fit + quantile * se
        out.append((i, float(g), fit, se, lower, upper))
    return pd.DataFrame(out, columns=["point", "x", "fitted", "std_error", "lower", "upper"])


def loess_band(points: DataFrame, keys: Sequence[str], x: str, y: str, span: float = 0.75,
               grid: int = 80, level: float = 0.95) -> DataFrame:
    """LOESS curve with its pointwise confidence band per series: ``keys``, ``point``,
    ``x``, ``fitted``, ``std_error``, ``lower``, ``upper``. The residual scale uses the
    fit's equivalent degrees of freedom, and the band Student's t with
    δ1²/δ2 degrees of freedom (Cleveland's approximation)."""
    keys = list(keys)
    series = points.select(*keys, F.col(x).cast("double").alias("__x"),
                           F.col(y).cast("double").alias("__y")).na.drop(subset=["__x", "__y"])
    key_fields = [f for f in series.schema.fields if f.name in keys]
    schema = StructType([*key_fields, StructField("point", IntegerType()),
                         *[StructField(c, DoubleType()) for c in
                           ["x", "fitted", "std_error", "lower", "upper"]]])

    def one_series(pdf: pd.DataFrame) -> pd.DataFrame:
        band = band_for_series(pdf["__x"].to_numpy(), pdf["__y"].to_numpy(), span, grid, level)
        for k in keys:
            band.insert(keys.index(k), k, pdf[k].iloc[0])
        return band

    return group_apply(series, keys, one_series, schema)
