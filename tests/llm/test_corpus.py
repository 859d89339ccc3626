"""Corpus operators against brute force, library results and worked cases on small rows."""

from __future__ import annotations

import base64
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from draftlens.llm import (bpe, decontaminate, exact_dedup, language_id, licenses, near_dedup,
                           secrets, sharding, tool_calls, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "the quick brown fox jumps over one lazy dog and runs far away " * 400
ODD = [(1, "Same text", "en", "a", 9), (2, "Same text", "en", "a", 9), (3, None, None, None, None),
       (4, "", "en", "a", 0), (5, LONG, "en", "a", 1), (6, LONG + "x", "en", "a", 1),
       (7, LONG, None, "b", 1), (8, "... 123", "en", "b", 7), (None, "no id here", "en", "b", 10),
       (9, "Same text", "en", "a", 9), (9, "Same text", "en", "a", 9)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(odd, empty):
    rows = exact_dedup.exact_duplicates(odd, carry=("text",)).collect()
    texts = [r[1] or "" for r in ODD]
    assert len(rows) == len(ODD)
    assert sum(r.kept for r in rows) == len(set(texts))
    for r in rows:
        group = [d for d, t, *_ in ODD if (t or "") == (r.text or "")]
        assert r.group_size == len(group)
        assert r.keep_id == max((d for d in group if d is not None), default=None)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_close_pairs_equal_brute_force():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2**63, 200, dtype=np.uint64)
    near = values[:100] ^ (np.uint64(1) << rng.integers(0, 64, 100, dtype=np.uint64))
    values = np.concatenate([values, near, near ^ np.uint64(0b1011)])
    distance = np.bitwise_count(values[:, None] ^ values[None])
    for radius in (0, 1, 3, 4, 6):
        close = near_dedup.close_pairs(values, radius)
        bits = np.unpackbits(close.view(np.uint8), axis=1, bitorder="little")[:, :len(values)]
        assert (bits.astype(bool) == (distance <= radius)).all()


def test_near_duplicates(spark, odd, empty):
    assert near_dedup.fingerprint("One two", 3) % 2**64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert near_dedup.fingerprint(None, 3) == near_dedup.fingerprint(" \n", 3) == 0
    rows = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(odd).collect()}
    assert {(1, 1), (2, 1), (9, 1), (3, 3), (4, 3), (5, 5), (6, 5), (7, 5)} <= rows
    assert near_dedup.near_duplicates(empty).count() == 0


def test_contained_items(spark, odd, empty):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "Same text"), (3, None), (4, "")],
                                  "item_id long, text string")
    filler = " ".join(f"f{i}" for i in range(5000))
    docs = spark.createDataFrame([
        (1, f"{filler} {' '.join(words).upper()}! {filler}"),
        (2, " ".join([*words[:34], "other", *words[35:]])),  # 31 of 36 shingles
        (3, " ".join([*words[:20], "other", *words[21:]])),  # 31 of 36 shingles
        (4, " ".join(words[:25])), (5, "same, text"), (6, "the same text"), (7, None)],
        "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.shared) for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(1, 1, 36), (2, 1, 31), (3, 1, 31), (5, 2, 1), (6, 2, 1)}
    # Scripts without spaces, inside a longer clause.
    unspaced = ["今天天气很好我们去公园", "วันนี้อากาศดีมาก"]
    items = spark.createDataFrame(list(enumerate(unspaced)), "item_id long, text string")
    longer = spark.createDataFrame([(0, f"他说{unspaced[0]}散步。"), (1, f"เขาว่า{unspaced[1]}เลย"), (2, "今天我们")],
                                   "doc_id long, text string")
    found = decontaminate.find_items(longer, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert decontaminate.find_items(empty, items).count() == 0
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0


def test_shards(spark, empty):
    keys = spark.range(6000).withColumnRenamed("id", "doc_id")
    small = sharding.assign_shards(keys, "doc_id", [1, 1, 2]).toPandas()
    grown = sharding.assign_shards(keys, "doc_id", [1, 1, 2, 1]).toPandas()
    assert abs((small["shard"] == 2).mean() - 0.5) < 0.03
    both = small.merge(grown, on="doc_id")
    assert ((both["shard_x"] == both["shard_y"]) | (both["shard_y"] == 3)).all()
    for _, part in small.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert sharding.assign_shards(empty, "doc_id", [1, 1]).count() == 0


def test_languages(spark, odd, empty):
    rng = random.Random(2)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, make("abcde" if i % 2 else "defgh"), "x" if i % 2 else "y", "s", 0) for i in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA)
    trees = language_id.train(docs.where("doc_id < 60"), "text", "lang")
    found = language_id.identify(docs.where("doc_id >= 60"), trees).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found)
    marks = {r.doc_id: r.lang_pred for r in language_id.identify(odd, trees).collect()}
    assert marks[3] == marks[4] == marks[8] == "und" != marks[1]
    assert language_id.train(empty, "text", "lang") is None


@pytest.fixture(scope="module")
def varied():
    """Made-up letters with some 90,000 different four-letter sequences, each at least twice."""
    return " ".join(["".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=100_000))] * 2)


def test_languages_know_rare_words(spark, varied):
    rows = [(i, f"{varied} {word}", word, "s", 0) for i, word in enumerate(["quixoz", "vorblek", "wampyj"])]
    trees = language_id.train(spark.createDataFrame(rows, SCHEMA), "text", "lang")
    words = spark.createDataFrame([(i, word, word, "s", 0) for i, _, word, *_ in rows], SCHEMA)
    assert all(r.lang_pred == r.lang for r in language_id.identify(words, trees).collect())


def test_encoding_equals_the_library():
    definition = bpe.read_definition()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    rng = random.Random(3)
    texts = ["".join(rng.choices("aabbcdeEé'sT<|>/w!?. ́İΣσ一²\t😀ß", k=rng.randint(0, 40)))
             for _ in range(2000)]
    texts += [LONG, "a" * 3000, "<|endoftext|> It's<|startoftext|>x", "", None]
    encoder = bpe.Encoder(definition)
    ids = encoder.encode_column(pa.array(texts))
    expected = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert ids.to_pylist() == [e.ids for e in expected]
    assert encoder.decode_column(ids).to_pylist() == [
        library.decode(e.ids, skip_special_tokens=False) for e in expected]


def test_merging_and_walking_encode_words_alike():
    vocabulary = bpe.Vocabulary(bpe.read_definition())
    rng = random.Random(4)
    words = sorted({bytes(rng.choices(b"aaabcdeinorst\xc3\xa9!", k=rng.randint(1, 32))) for _ in range(3000)})
    merged = dict(zip(words, vocabulary._merge_words(words, 32)))
    assert merged == vocabulary._walk_words(words) == vocabulary.encode_words(words)


def test_only_long_words_are_walked(monkeypatch):
    walked = []
    encoder = bpe.Encoder(bpe.read_definition())
    monkeypatch.setattr(encoder.vocabulary, "_walk_words", lambda words: walked.extend(words) or {})
    encoder.encode_column(pa.array([" ".join(f"word{'abcdefghij'[i]}" for i in range(10)) + " don't été"]))
    assert walked == []


def test_long_text_in_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_BYTES", 100)
    encoder = bpe.Encoder(bpe.read_definition())
    whole = encoder.vocabulary.encode_words([b"fox"])[b"fox"]
    ids = encoder.encode_column(pa.array(["fox " * 500, None, "fox"])).to_pylist()
    assert ids == [whole * 500, [], whole]


def test_secrets():
    # Made-up credentials: the key and the token hold no real secret.
    number = lambda n: b"\x02\x01" + bytes([n])
    key = base64.b64encode(b"\x30\x1b" + number(0) + b"".join(map(number, range(1, 9)))).decode()
    part = lambda o: base64.urlsafe_b64encode(json.dumps(o).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.c2ln"
    text = f"é PassWord = 'abc123' {key} {token} AKIA{'A' * 16} {'0a' * 12} token=abc"
    found = {(kind, text[start:end]) for kind, start, end in secrets.find_secrets(text)}
    assert found == {("assign", "PassWord = 'abc123"), ("private_key", key), ("signed_token", token),
                     ("access", "AKIA" + "A" * 16), ("hex", "0a" * 12)}
    assert secrets.find_secrets(None) == []
    # Equal length, but the nested lengths no longer fit.
    assert secrets.find_secrets(base64.b64encode(b"\x30\x1b" + b"\x02\x09" * 13 + b"a").decode()) == []


def test_secret_keys_end_where_they_end():
    # Made-up key of the right form: 48 bytes, so its base64 has no padding.
    data = bytes.fromhex("302e020100300506032b657004220420") + bytes(range(32))
    key = base64.b64encode(data).decode()
    numbers = b"\x02\x01\x00" + b"".join(b"\x02\x20" + bytes([n] * 32) for n in range(1, 9))
    long = base64.b64encode(b"\x30\x82" + len(numbers).to_bytes(2) + numbers).decode()
    lines = [long[at:at + 64] for at in range(0, len(long), 64)]
    for text, wanted in [(f"-----BEGIN PRIVATE KEY-----\n{key}\n-----END PRIVATE KEY-----\n", key),
                         (f"{key}\nhello and more text", key), (f"{key}\r\nabc", key),
                         ("-----BEGIN RSA PRIVATE KEY-----\\n" + "\\n".join(lines) + "\\n-----END", "\\n".join(lines)),
                         ("\n".join(lines), "\n".join(lines))]:
        found = [(kind, text[start:end]) for kind, start, end in secrets.find_secrets(text)]
        assert found == [("private_key", wanted)]


def test_licenses():
    text = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use it.\n"
            "Released under the MIT License.\nText. Licensed under CC BY-NC 4.0.")
    assert [f.license for f in licenses.find_licenses(text)] == ["Apache-2.0", "MIT", "CC-BY-NC-4.0"]
    assert licenses.find_licenses("We discussed licensed drivers.") == licenses.find_licenses(None) == []
    assert all(licenses._TELLING.search(s) for s in licenses.SENTENCES.values())


def test_license_notices():
    notices = {
        "This project is licensed under the MIT License.": "MIT",
        "The code and its tools are released under the terms of the GNU LGPL v2.1 or later.": "LGPL-2.1-or-later",
        "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0-only",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation; either version "
        "2.1 of the License, or (at your option) any later version.": "LGPL-2.1-or-later"}
    for text, license in notices.items():
        assert licenses.find_licenses(f"Read me\n{text}\nMore") == [(license, 8, 8 + len(text))]
    assert licenses.find_licenses("This project is not licensed under the MIT License.") == []


def test_toxicity(spark, empty):
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choices("river stone cloud window garden table".split(), k=30))
    # Invented insult; the disguised spellings are made up for the test.
    rows = [(i, plain() + (" blorfit" if i % 3 == 0 else ""), "en", "s", 0) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels)
    cases = ["you bl0rfit", "b l o r f i t", "blooorfit", "blorf!t", "river stone", "", None]
    new = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(new, model).collect()}
    assert [found[i] for i in range(7)] == [1, 1, 1, 1, 0, 0, 0]
    assert toxicity.train_toxicity(empty, labels) is None


def test_rare_words_are_restored(spark, varied):
    # Invented words, once each; the disguised spellings are made up for the test.
    words = {"zorf1k": "zorflk", "vump1t": "vumpit", "kew1b": "kewlb", "dax1n": "daxin"}
    docs = spark.createDataFrame([(f"{varied} {' '.join(words.values())}", "all")], "text string, label string")
    model = toxicity.CharacterModel(language_id.train(docs, "text", "label"))
    assert {w: model.decode(w) for w in words} == words


def test_symbols_at_the_end_may_be_letters(spark):
    # Invented words; the disguised spellings are made up for the test.
    docs = spark.createDataFrame([("grass blorfass stupid " * 50, "all")], "text string, label string")
    trees = language_id.train(docs, "text", "label")
    restorer = toxicity.Restorer(toxicity.CharacterModel(trees))
    assert restorer.words("blorfa$$.") == [("blorfa", "blorfass")]
    assert restorer.words("stupid$$$")[0][0] == "stupid"
    model = toxicity.ToxicityModel(trees, {"blorfass ": 2.0, "stupid ": 1.5})
    assert model.evidence(restorer.words("blorfa$$ stupid$$$"))[:3] == [2.0, 1.5, 0.0]


def test_tool_calls(spark):
    # Made-up chat turns.
    calls = spark.createDataFrame([
        (1, 3, "b", "add", '{"y": 2, "x": 1}', ["a"]), (1, 5, "a", "add", '{"x": 1}', None),
        (1, 6, "c", "add", '{"x": "1", "y": 1, "z": 0}', ["d"]), (1, 7, "d", "add", "oops", ["c"]),
        (1, 3, "b", "add", '{"y": 2, "x": 1}', ["a"])],
        "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, 4, "b", "3"), (1, 9, "zz", "?")],
                                    "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)],
                                    "name string, parameter string, type string, required boolean")
    rows = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert rows["b"].record == ('{"arguments":{"x":1,"y":2},"call_id":"b","content":"3","name":"add",'
                                '"position":2}')
    assert (rows["a"].position, rows["a"].errors, rows["a"].status) == (1, ["missing y"], "no result")
    assert rows["c"].errors == ["x is no integer", "unknown z", "needs itself"]
    assert rows["d"].errors == ["arguments are no JSON object", "needs itself"]
    assert rows["zz"].status == "no call" and rows["zz"].record is None


def test_pipeline(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    assert 0 < kept.count() <= docs.select("text").distinct().count()
    assert kept.where("n_tokens = 0").count() == 0
