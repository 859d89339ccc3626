"""Phrases against a plain count of every phrase of small texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from draftlens.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, score double"


def by_hand(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    result = []
    for lang, found in counts.items():
        n = totals[lang]
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {long[i:j] for long in often for i in range(len(long)) for j in range(i + 2, len(long) + 1)
                  if j - i < len(long) and often[long] >= often[long[i:j]]}
        scored = []
        for phrase, a in often.items():
            if phrase not in inside:
                score, _, l, r = min((1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k,
                                      found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, n, -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("hot_share", [collocations.HOT_SHARE, 20])
def test_equals_plain_counts(spark, monkeypatch, hot_share):
    monkeypatch.setattr(collocations, "HOT_SHARE", hot_share)
    monkeypatch.setattr(collocations, "GATHERED", 500)
    chance = random.Random(5)
    words = ["the", "The", "of", "été", "ÉTÉ", "a-b", "x", "big", "red", "dog"]
    rows = [(i, "".join(chance.choice(words) + chance.choice([" ", " ", " ", "\t ", ". ", "\r\n", ","])
                        for _ in range(60)) + " one fixed closing phrase here",
             chance.choice(["en", "de", None]), "old", 3, 0.5) for i in range(120)]
    rows += [(None, None, "en", None, None, None), (1, "", "fr", None, None, None),
             (1, "the the the the the the the", "en", "x", 1, 1.0), (7, rows[7][1] * 40, "en", "x", 1, 1.0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = collocations.collocations(docs, least=5, top=70)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 5, 5, 70)


def test_long_text_is_read_in_parts(spark, monkeypatch):
    monkeypatch.setattr("draftlens.llm.words.PART_BYTES", 50)
    rows = [(1, "one two three four five " * 300, "en", "", 1, 1.0)]
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=100)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 100, 5, 2000)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
