"""Near words against a comparison of all pairs of words of small texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from draftlens.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long, form string"


def near(a: str, b: str) -> bool:
    """One edit apart, by trying every edit of the shorter word."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(rows, damaged):
    counts = Counter()
    for key, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            if h % damaged == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, close = {}, {w: [v for v in counts if near(w, v)] for w in counts}
    for word, n in counts.items():
        best = min(close[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    result = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.append((word, forms[word], root, n, len(close[word]), counts.get(forms[word])))
    return sorted(result)


@pytest.mark.parametrize("cell, leaf", [(50_000, 24), (30, 2)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    chance = random.Random(3)
    base = ["".join(chance.choices("abcdéÉstÿ×", k=chance.randint(5, 8))) for _ in range(40)]

    def slip(word: str) -> str:
        i, new = chance.randrange(len(word)), chance.choice(["", "a", "é", "St"])
        return word[:i] + new + word[i + chance.randint(0, 1):]

    words = base + [slip(w) for w in base for _ in range(5)] + [slip(slip(w)) for w in base]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(chance.choices(words, weights, k=120)) + " Ωmega_a1b, Ā", "x", 5, None) for i in range(60)]
    rows += [(None, "abcde ABCDE abcde abcdf", None, None, None), (3, None, "", 0, ""), (4, "", "", 0, ""),
             (5, "long" * 3000 + " " + ("long" * 3000 + "x ") * 3, "", 0, ""), rows[0], rows[0]]
    found = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA), damaged=7)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = by_hand(rows, 7)
    assert len({r[2] for r in expected}) < len(expected) and any(r[1] != r[2] != r[0] for r in expected if r[1])
    assert sorted(map(tuple, found.collect())) == expected


def test_no_documents(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
