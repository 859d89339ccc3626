"""Statistics operators against independent computations on small built inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from draftlens.operators.ranking import bucketed_row_number


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, qab, qap, qam = 1e-300, a + b, a + 1, a - 1
    c, d = 1.0, 1 - qab * x / qap
    d = 1 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 400):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1 + aa * d
        d = 1 / (d if abs(d) > tiny else tiny)
        c = 1 + aa / c if abs(1 + aa / c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1 + aa * d
        d = 1 / (d if abs(d) > tiny else tiny)
        c = 1 + aa / c if abs(1 + aa / c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return h


def _t_two_sided(t: float, dof: int) -> float:
    """P(|T| >= |t|) = I_{dof/(dof+t²)}(dof/2, 1/2), from the incomplete beta function."""
    if t == 0:
        return 1.0
    x = dof / (dof + t * t)
    a, b = dof / 2, 0.5
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1 - front * _betacf(b, a, 1 - x) / b


def _loess_direct(xs, ys, g, span):
    n = len(xs)
    q = int(math.floor(span * n))
    if q < 1:
        return None
    d = np.abs(xs - g)
    h = np.sort(d)[q - 1]
    if h <= 0:
        return None
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    if len(set(xs[w > 0])) < 3:
        return None
    u = xs - g
    X = np.vstack([np.ones(n), u, u ** 2]).T
    W = np.diag(w)
    beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ ys)
    return beta[0]


def test_bucketed_row_number_equals_plain_window(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, None]), rng.choice([None, 1.0, 1.5, 2.0, 7.25]), f"p{i}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "grp int, v double, name string")
    order = [F.col("v").asc_nulls_last(), F.col("name")]
    got = bucketed_row_number(df, ["grp"], order, F.col("v"), "rn", nulls_last=True)
    want = {}
    for grp in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == grp),
                         key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        for i, r in enumerate(members, 1):
            want[r[2]] = i
    assert {r["name"]: r["rn"] for r in got.collect()} == want
    down = bucketed_row_number(df, ["grp"], [F.col("v").desc_nulls_last(), F.col("name")],
                               F.floor("v"), "rn", descending=True, nulls_last=True)
    for grp in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == grp),
                         key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        want.update({r[2]: i for i, r in enumerate(members, 1)})
    assert {r["name"]: r["rn"] for r in down.collect()} == want
