"""Secrets in text: assigned values, access keys and hex strings by pattern, and keys and
signed tokens confirmed by decoding them."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import short_batches
from draftlens.sources.tables import read_table

# Pattern kinds in their order of report, with the least length of the telling part.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
# Runs shorter than 24 are dropped anyway, so they need not match.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("private_key", "public_key", "ssh_key", "signed_token")
KINDS = PATTERN_KINDS + CONFIRMED_KINDS

# Line breaks, also as written in JSON strings.
_BREAKS = r"(?:[\r\n]|\\[rn])+"
# Starts behind a written line break, not inside it, and ends before a line of dashes.
_ENCODED = re.compile(r"(?:(?<=\\[rn])|(?<![A-Za-z0-9+/_-])(?!(?<=\\)[rn]))[A-Za-z0-9+/_-]{32,}"
                      rf"(?:{_BREAKS}(?!-----)[A-Za-z0-9+/_-]+)*={{0,2}}")
_ENCODED_PART = re.compile(rf"{_BREAKS}|[^\r\n\\]+")
_SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# Object identifiers of key algorithms as encoded: RSA, elliptic curve, Ed25519, X25519.
_KEY_ALGORITHMS = (bytes.fromhex("2a864886f70d010101"), bytes.fromhex("2a8648ce3d0201"),
                   bytes.fromhex("2b6570"), bytes.fromhex("2b656e"))
# Fields of each kind of public SSH key, its name included.
_SSH_FIELDS = {b"ssh-rsa": 3, b"ssh-dss": 5, b"ssh-ed25519": 2, b"ecdsa-sha2-nistp256": 3,
               b"ecdsa-sha2-nistp384": 3, b"ecdsa-sha2-nistp521": 3}
_SSH_PRIVATE = b"openssh-key-v1\0"


def _decode(text: str) -> bytes | None:
    """The bytes of a hexadecimal or base64 string, or None."""
    if len(text) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", text):
        return bytes.fromhex(text)
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element in ``data``, or None if lengths don't fit."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size]), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def _first_element(data: bytes) -> bytes:
    """The DER element that ``data`` begins with; all of ``data`` if it is not complete."""
    size = data[1] & 0x7F if len(data) > 1 and data[1] >= 0x80 else 0
    length = int.from_bytes(data[2:2 + size]) if size else int.from_bytes(data[1:2])
    return data[:2 + size + length]


def _der_key(data: bytes) -> str | None:
    """The kind of key that a DER structure holds, by its nested elements."""
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return None
    inner = _elements(outer[0][1])
    if not inner:
        return None
    tags = [tag for tag, _ in inner]
    # A PKCS#1 key is a row of whole numbers: version and eight more, or modulus and exponent.
    if tags == [0x02] * 9 and inner[0][1] == b"\0":
        return "private_key"
    if tags == [0x02] * 2 and len(inner[0][1]) >= 64:
        return "public_key"
    # An elliptic-curve key is version 1 and a secret of the curve's size.
    if tags[:2] == [0x02, 0x04] and inner[0][1] == b"\1" and len(inner[1][1]) >= 20:
        return "private_key"
    for head, kind, body in ((1, "private_key", 0x04), (0, "public_key", 0x03)):
        if len(inner) > head + 1 and tags[head] == 0x30 and tags[head + 1] == body:
            name = _elements(inner[head][1])
            if name and name[0][0] == 0x06 and name[0][1] in _KEY_ALGORITHMS:
                return kind
    return None


def _ssh_fields(data: bytes, at: int, count: int) -> tuple[list[bytes], int] | None:
    """``count`` fields from ``at``, each behind its length, and where they end."""
    fields = []
    for _ in range(count):
        length = int.from_bytes(data[at:at + 4])
        if at + 4 + length > len(data):
            return None
        fields.append(data[at + 4:at + 4 + length])
        at += 4 + length
    return fields, at


def _ssh_key(data: bytes) -> tuple[str, int] | None:
    """The kind of an OpenSSH key that ``data`` begins with, and its size."""
    if data.startswith(_SSH_PRIVATE):
        # Cipher, key derivation and its options, then a number of public keys, then the private ones.
        head = _ssh_fields(data, len(_SSH_PRIVATE), 3)
        if not head or not head[0][0] or not head[0][1]:
            return None
        keys = int.from_bytes(data[head[1]:head[1] + 4])
        rest = _ssh_fields(data, head[1] + 4, keys + 1) if 0 < keys <= len(data) else None
        return rest and ("private_key", rest[1])
    name = _ssh_fields(data, 0, 1)
    fields = name and name[0][0] in _SSH_FIELDS and _ssh_fields(data, 0, _SSH_FIELDS[name[0][0]])
    return ("ssh_key", fields[1]) if fields and fields[0][-1] else None


def _key(encoded: str) -> tuple[str, int] | None:
    """The kind of key that an encoded string with line breaks begins with, and where it ends."""
    parts = [m for m in _ENCODED_PART.finditer(encoded) if m[0][0] not in "\r\n\\"]
    joined = "".join(m[0] for m in parts)
    data = _decode(joined)
    if data is None:
        # Text behind a key may leave a last letter that is no whole byte.
        data = _decode(joined.rstrip("=")[:-1])
    if not data:
        return None
    first = _first_element(data)
    kind, size = _der_key(first), len(first)
    if not kind:
        kind, size = _ssh_key(data) or (None, 0)
    if not kind:
        return None
    if size == len(data):
        return kind, len(encoded)
    left = size * 2 if data.hex() == joined.lower() else -(-size * 4 // 3)
    for m in parts:
        if left <= len(m[0]):
            return kind, m.start() + left
        left -= len(m[0])
    return kind, len(encoded)


def _is_signed_token(text: str) -> bool:
    """A JSON web token: header and claims are JSON objects and the header names an algorithm."""
    head, claims, _ = text.split(".")
    try:
        parsed = [json.loads(_decode(part) or b"") for part in (head, claims)]
    except (ValueError, RecursionError):
        # Not JSON, or nested too deeply for a token.
        return False
    return all(isinstance(p, dict) for p in parsed) and isinstance(parsed[0].get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each secret, by start, then kind.

    Pattern kinds are the leftmost non-overlapping matches of their own pattern, without
    those too short to tell. Longer encoded strings are decoded, and reported as well if
    they hold a key or a signed token. A null text counts as empty.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("signed_token", *m.span()) for m in _SIGNED.finditer(text) if _is_signed_token(m[0])]
    at = 0
    while m := _ENCODED.search(text, at):
        at = m.end()
        if key := _key(m[0]):
            at = m.start() + key[1]
            found.append((key[0], m.start(), at))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end), replacing a column of that name."""
    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)]
                             for t in texts], dtype=object)

    return short_batches(docs).drop("secrets").withColumn("secrets", spans(F.col(text)))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                        ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern kind, a digest of those, and all spans."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))
    counts = [_count(kind).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
