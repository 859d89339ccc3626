"""Groups of equal texts against a dictionary of whole texts."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from draftlens.llm import exact_dedup

# Two columns have the names of results, which must not disturb them.
SCHEMA = "doc_id long, text string, kept string, score double, lang string"


def made_rows():
    chance = random.Random(2)
    texts = [None, "", "a", "ab", "é" * 7, "ab" * 8, "ab" * 9, "ab" * 500]
    texts += [t[:chance.randint(0, 40)] + chance.choice(["", "x", "yz"]) for t in texts[5:] for _ in range(20)]
    rows = [(i, chance.choice(texts), f"k{i}", i / 2, "en") for i in range(300)]
    return rows + [(None, "ab", "none", None, None), (None, "only", "none", None, None), rows[3], rows[3]]


@pytest.mark.parametrize("first, growth", [(64, 8), (2, 2), (1, 8)])
def test_equals_grouping_by_whole_text(spark, monkeypatch, first, growth):
    monkeypatch.setattr(exact_dedup, "FIRST_BYTES", first)
    monkeypatch.setattr(exact_dedup, "GROWTH", growth)
    rows = made_rows()
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[text or ""].append(-1 if key is None else key)
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, SCHEMA), carry=("text", "kept", "score")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text or "", r.score or 0) for r in found) == \
        sorted((-1 if r[0] is None else r[0], r[1] or "", r[3] or 0) for r in rows)
    kept = defaultdict(list)
    for r in found:
        own = groups[r.text or ""]
        assert (-1 if r.keep_id is None else r.keep_id, r.group_size) == (max(own), len(own))
        if r.kept:
            kept[r.text or ""].append(r.doc_id)
    assert {t: [-1 if k is None else k for k in keys] for t, keys in kept.items()} == \
        {t: [max(own)] for t, own in groups.items()}


def test_stages_keep_other_columns(spark, data_dir):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert found.columns == docs.columns and set(map(tuple, found.collect())) <= set(rows)
    assert found.count() == len({r[1] or "" for r in rows})
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {(r[0], r[2], r[3]) for r in map(tuple, found.collect())} == {(r[0], r[2], r[3]) for r in rows if r[1]}


def test_kept_texts_do_not_move(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat(repeat('a', 70), int(id / 2) * int(id > 99)) text")
    kept = exact_dedup.distinct_texts(docs.repartition(4))
    assert kept.count() == 1951
    join = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in join and "Join Inner" not in join
