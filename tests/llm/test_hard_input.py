"""Scans end in time and report nothing false on input made to trip them; all of it is made up."""

from __future__ import annotations

import base64
import random
import time

from pyspark.sql import functions as F

from draftlens.llm import licenses, secrets, tool_calls


def _encoded(*fields: bytes) -> str:
    return base64.b64encode(b"".join(len(f).to_bytes(4, "big") + f for f in fields)).decode()


def test_deeply_nested_token_header():
    part = base64.urlsafe_b64encode(b'{"alg":' + b"[" * 100_000).decode().rstrip("=")
    assert not [s for s in secrets.find_secrets(f"{part}.{part}.x") if s[0] == "signed_token"]


def test_ssh_keys_on_successive_lines():
    keys = [_encoded(b"ssh-ed25519", bytes([n]) * 32) for n in (1, 2)]
    text = "".join(f"ssh-ed25519 {key}\n" for key in keys) + "word"
    found = [text[a:b] for kind, a, b in secrets.find_secrets(text) if kind == "ssh_key"]
    assert found == keys


def test_unfilled_notice_ends_soon():
    began = time.time()
    licenses.find_licenses("Neither the name of " + "_" * 5000 + " nor the names of its contributors")
    assert time.time() - began < 5


def test_more_ways_to_name_a_license():
    for text in ("Distributed under the MIT License.", "This tool is available under the MIT license"):
        assert [f.license for f in licenses.find_licenses(text)] == ["MIT"]


def test_random_texts():
    chance, began = random.Random(6), time.time()
    pieces = ["eyJ", "AKIA", "token=", "_", "-----", "\\n", "\n", "=", "AAAA", "licensed under", "the", ".", "é", " ",
              "Neither the name of", "permission", "0f", "ssh-rsa", "\u0000", "😀"]
    for _ in range(300):
        text = "".join(chance.choice(pieces) * chance.choice([1, 1, 2, 30]) for _ in range(200))
        for _, start, end in secrets.find_secrets(text) + licenses.find_licenses(text):
            assert 0 <= start < end <= len(text)
    assert time.time() - began < 60


def test_parameter_names_with_quotes(spark):
    calls = spark.createDataFrame([("c", 1, "a", "f", '{"o\'k": 1, "b]\\"": "x"}', [])],
                                  "conv_id string, turn int, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id string, turn int, call_id string, content string")
    schemas = spark.createDataFrame([("f", "o'k", "integer", True), ("f", 'b]"', "integer", True)],
                                    "name string, parameter string, type string, required boolean")
    row = tool_calls.link_tool_calls(calls, results, schemas).select(F.to_json(F.struct("*"))).first()[0]
    assert "is no integer" in row and "o'k is no" not in row
