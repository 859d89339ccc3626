"""Backoff scores against a plain recursive model of small texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from draftlens.llm import katz

SCHEMA = "doc_id long, text string, learn boolean, score double, doc string, size long"


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^ \t-\r]+", lower) + ["\n"]


class Plain:
    """The model written out with dictionaries."""

    def __init__(self, texts, order):
        self.order, self.grams = order, defaultdict(Counter)
        for text in texts:
            words = ["\n"] * (order - 1) + tokens(text)
            for i in range(order - 1, len(words)):
                for length in range(1, order + 1):
                    self.grams[length][tuple(words[i + 1 - length:i + 1])] += 1
        self.after = defaultdict(dict)
        self.rules = {}
        for length, grams in self.grams.items():
            ones = Counter(grams.values())
            self.rules[length] = katz.Discounts([*(ones[r] for r in range(1, 7)), len(grams)], sum(grams.values()))
            for gram, n in grams.items():
                self.after[gram[:-1]][gram[-1]] = n
        self.weights = {}

    def left(self, length, n):
        return float(self.rules[length].of(katz.np.array([n]))[0])

    def chance(self, history, word):
        length, followers = len(history) + 1, self.after.get(history)
        if length == 1:
            total = sum((followers or {}).values())
            known = {w: self.left(1, n) / total for w, n in (followers or {}).items()}
            return known.get(word, 1 - sum(known.values()))
        if not followers:
            return self.chance(history[1:], word)
        total = sum(followers.values())
        if word in followers:
            return self.left(length, followers[word]) / total
        if history not in self.weights:
            kept = sum(self.left(length, n) for n in followers.values()) / total
            self.weights[history] = (1 - kept) / (1 - sum(self.chance(history[1:], w) for w in followers))
        return self.weights[history] * self.chance(history[1:], word)

    def score(self, text):
        words = ["\n"] * (self.order - 1) + tokens(text)
        return sum(math.log10(self.chance(tuple(words[i + 1 - self.order:i]), words[i]))
                   for i in range(self.order - 1, len(words)))


def made_rows():
    chance = random.Random(8)
    words = [f"w{i}" for i in range(80)] + ["The", "the", "ÉTÉ", "."]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(chance.choices(words, weights, k=chance.randint(0, 60))) + chance.choice(["", "\n", " new%d" % i]),
             i % 4 > 0, 1.0, "x", 3) for i in range(150)]
    return rows + [(None, None, True, None, None, None), (3, "", None, None, None, None), rows[5], rows[5],
                   (900, "w1 w2 w3 " * 2000, False, 0.0, "", 1)]


@pytest.mark.parametrize("order, chunk", [(1, 4_000_000), (2, 4_000_000), (2, 300), (3, 300)])
def test_equals_recursive_model(spark, monkeypatch, order, chunk):
    monkeypatch.setattr(katz, "CHUNK_TOKENS", chunk)
    monkeypatch.setattr(katz, "RANGE_BITS", 3)
    rows = made_rows()
    found = katz.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("learn"), order=order).collect()
    learned = [r[1] for r in rows if r[2]]
    model = Plain(learned, order)
    words = model.grams[1]
    total = sum(words.values())
    expected = []
    for doc, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((words[(t,)] + 0.5) / (total + 0.5 * (len(words) + 1))) for t in own)
        expected.append((doc or -1, len(own), sum((t,) in words for t in own), total, base, model.score(text)))
    assert len(found) == len(expected)
    for row, wanted in zip(sorted((r[0] or -1, *r[1:]) for r in found), sorted(expected)):
        assert row[:4] == wanted[:4]
        assert row[4:] == pytest.approx(wanted[4:], rel=1e-9, abs=1e-9)


def test_probabilities_after_a_history_add_up_to_one():
    model = Plain([r[1] for r in made_rows() if r[2]], 3)
    words = [w for w, in model.grams[1]] + ["never seen"]
    for history in random.Random(1).sample(sorted(h for h in model.after if len(h) == 2), 20):
        assert sum(model.chance(history, w) for w in words) == pytest.approx(1)


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(1, "a b", False, None, None, None)], SCHEMA)
    assert [tuple(r) for r in katz.score_texts(docs, F.col("learn")).collect()] == [(1, 3, 0, 0, 0.0, 0.0)]
    assert katz.score_texts(docs.limit(0), F.col("learn")).count() == 0
