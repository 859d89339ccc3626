"""The edit-distance join against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from draftlens.operators import edit_join


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def edited(chance: random.Random, text: str, times: int) -> str:
    for _ in range(times):
        i = chance.randint(0, len(text))
        text = text[:i] + chance.choice(["", "a", "é", "𝄞"]) + text[i + chance.randint(0, 1):]
    return text


@pytest.mark.parametrize("longest", [edit_join.LONGEST_DELETED, 6])
@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, most, longest):
    monkeypatch.setattr(edit_join, "LONGEST_DELETED", longest)
    chance = random.Random(most)
    right = {"", "a", "ab", *("".join(chance.choices("abcdé", k=chance.randint(1, 34))) for _ in range(60))}
    left = {"", "b", *(edited(chance, t, chance.randint(0, 4)) for t in sorted(right) for _ in range(2))}
    found = edit_join.edit_distance_join(*[spark.createDataFrame([(t,) for t in side], "text string")
                                           for side in (left, right)], most)
    expected = [(a, b, distance(a, b)) for a in left for b in right if distance(a, b) <= most]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_forms_are_never_broadcast(spark):
    texts = spark.range(200).selectExpr("concat('player', id) text").distinct()
    found = edit_join.edit_distance_join(texts, texts, 3)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
