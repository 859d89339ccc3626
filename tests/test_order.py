"""The exact median, and positions in a sorted table of any size."""

from __future__ import annotations

import random
import statistics

import pytest

from draftlens.operators.median import exact_median
from draftlens.operators.ranking import positions_in_order


@pytest.mark.parametrize("values", [
    [], [None], [3.0], [1.0, 2.0], [5.0, None, 5.0, 1.0], [1.0] * 300 + [2.0] * 300,
    [random.Random(1).gauss(0, 1) for _ in range(3001)],
    [2.0 ** random.Random(i).randint(-900, 900) for i in range(2000)],
    [7.0] * 900 + [float(i) for i in range(1000)]])
def test_median_equals_sorting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    known = [v for v in values if v is not None]
    want = statistics.median(known) if known else None
    assert exact_median(df, "v", few=20) == exact_median(df, "v") == want


def test_positions_equal_sorting(spark):
    rng = random.Random(2)
    # One leading value holds most rows; some keys are null or repeat.
    rows = [(rng.choice([1, 1, 1, 1, 2, None]), rng.randint(0, 400), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(7)
    got = positions_in_order(df, ["a", "b"], "at").collect()
    assert sorted(r["at"] for r in got) == list(range(len(rows)))
    keys = [(r["a"] or 0, r["b"]) for r in sorted(got, key=lambda r: r["at"])]
    assert keys == sorted((a or 0, b) for a, b, _ in rows)
    assert {r["c"] for r in got} == set(range(len(rows)))
    assert positions_in_order(df.limit(0), ["a", "b"], "at").count() == 0
