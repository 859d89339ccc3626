"""Benchmark items of every length in documents, against plain containment of word runs."""

from __future__ import annotations

import random
import re

from draftlens.llm import decontaminate


def _runs(words: list[str], length: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + length]) for i in range(len(words) - length + 1)}


def _contained(docs, items, words=5, least=0.8):
    """Every pair of a document and an item, compared one by one."""
    found = {}
    split = lambda text: re.findall(r"\w+", (text or "").lower())
    for doc, text in docs:
        for item, wanted in items:
            length = min(words, len(split(wanted)))
            if not length:
                continue
            runs = _runs(split(wanted), length)
            shared = len(runs & _runs(split(text), length))
            if shared >= least * len(runs) - 1e-9:
                found[doc, item] = max(shared, found.get((doc, item), 0))
    return found


def test_items_of_every_length_equal_brute_force(spark):
    rng = random.Random(5)
    letters = [f"w{i}" for i in range(12)]
    say = lambda n: " ".join(rng.choices(letters, k=n))
    items = [(i, say(i % 9)) for i in range(60)] + [(60, None), (61, "!?"), (None, say(3)), (2, say(4))]
    docs = [(i, say(rng.randrange(60))) for i in range(80)]
    # Whole items with one word changed, inside longer texts, and rows that repeat an id.
    long_items = [(70 + i, " ".join(f"x{i}y{j}" for j in range(20 + 9 * i))) for i in range(5)]
    for i, (_, text) in enumerate(long_items):
        words = text.split()
        words[i * 3] = "other"
        docs.append((100 + i, f"{say(300)} {' '.join(words)}, {say(300)}"))
    docs += [(None, say(40)), (None, say(40)), (7, say(30)), docs[0], (200, None), (201, "")]
    items += long_items
    got = decontaminate.find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                   spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = _contained(docs, items)
    assert len(got) == len(expected)
    # The item that has two texts gives its best match.
    assert {(r.doc_id, r.item_id) for r in got} == set(expected)
    assert all(r.shared == expected[r.doc_id, r.item_id] for r in got)


def test_documents_with_columns_named_like_results(spark):
    docs = spark.createDataFrame([(1, "say the magic word now", "a", 3)],
                                 "doc_id long, text string, item_id string, shared int")
    items = spark.createDataFrame([(9, "Magic word", 1)], "item_id long, text string, doc_id long")
    assert [tuple(r) for r in decontaminate.find_items(docs, items).collect()] == [(1, 9, 1, 1, 1.0)]
