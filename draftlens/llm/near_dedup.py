"""Near-duplicate documents by SimHash, compared on vertical bit planes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import short_batches, sized_join, store
from draftlens.llm.components import connected_components
from draftlens.sources.tables import read_table

BITS = 64
# Fingerprints compared with each other in one task's group.
BLOCK_SIZE = 2048
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    ASCII letters are lower-cased and words are runs without ASCII white space. A bit is
    set if more than half of the shingle hashes (XXH64, seed 42) have it. A text of fewer
    words is one shingle; a null text or one without words gives 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*[tokens[i:] for i in range(words)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS
                             for i in range(8)])
    bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """``doc`` and ``fp`` of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"],
                                "fp": [fingerprint(t, words) for t in batch["text"]]})

    kind = docs.schema[key].dataType.simpleString()
    return (short_batches(docs).select(F.col(key).cast("string").alias("doc"), F.col(text).alias("text"))
            .mapInPandas(run, "doc string, fp long").select(F.col("doc").cast(kind), "fp"))


def close_pairs(values: np.ndarray, radius: int) -> np.ndarray:
    """Which of ``values`` (unsigned 64-bit) differ in at most ``radius`` bits.

    Row i of the result has bit j (packed, little-endian words) set if values i and j are
    close. Bit planes are stored vertically: one word holds one bit of 64 values, so each
    step updates 64 distances with a few bitwise operations on carry-save counters. Words
    in which all 64 distances exceed the radius are abandoned.
    """
    n = len(values)
    width = -(-n // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1,
                         bitorder="little")
    padded = np.zeros((BITS, width * 64), dtype=np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    flips = np.where(bits.T == 1, np.uint64(2**64 - 1), np.uint64(0))
    full = np.uint64(2**64 - 1)
    result = np.zeros((n, width), dtype="<u8")
    digits = max(1, radius.bit_length())
    for first in range(0, n, 256):
        rows = np.repeat(np.arange(first, min(n, first + 256)), width)
        words = np.tile(np.arange(width), len(rows) // width)
        counters = [np.zeros(len(rows), dtype=np.uint64) for _ in range(digits)]
        beyond = np.zeros(len(rows), dtype=np.uint64)
        for bit in range(BITS):
            carry = planes[bit][words] ^ flips[bit][rows]
            for counter in counters:
                held = counter & carry
                counter ^= carry
                carry = held
            beyond |= carry
            if bit % 8 == 7 and bit >= 15:
                live = np.flatnonzero((beyond | _above(counters, radius)) != full)
                if not len(live):
                    rows = rows[:0]
                    break
                if len(live) < len(rows):
                    rows, words, beyond = rows[live], words[live], beyond[live]
                    counters = [c[live] for c in counters]
        if len(rows):
            result[rows, words] = ~(beyond | _above(counters, radius))
    return result


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits set where the counters' binary number exceeds ``radius``."""
    above = np.zeros_like(counters[0])
    equal = np.full_like(counters[0], np.uint64(2**64 - 1))
    for digit in reversed(range(len(counters))):
        if radius >> digit & 1:
            equal = equal & counters[digit]
        else:
            above = above | (equal & counters[digit])
            equal = equal & ~counters[digit]
    return above


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of close values: every member with its group's first."""
    n = len(values)
    close = close_pairs(values, radius)
    linked = np.flatnonzero(np.bitwise_count(close).sum(axis=1) > 1)
    seen = np.zeros(n, dtype=bool)
    members, firsts = [], []
    for start in linked:
        if seen[start]:
            continue
        seen[start] = True
        front = np.array([start])
        while len(front):
            reached = np.bitwise_or.reduce(close[front], axis=0)
            found = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[:n])
            front = found[~seen[found]]
            seen[front] = True
            members.append(front)
            firsts.append(np.full(len(front), start))
    if not members:
        return values[:0], values[:0]
    return values[np.concatenate(members)], values[np.concatenate(firsts)]


def _block_keys(count: int, radius: int) -> list[Column]:
    """Columns of which at least one is equal for any two fingerprints within ``radius``.

    The bits are cut into ``radius`` + m parts. At most ``radius`` parts can differ, so
    some m of them are equal. More fingerprints need longer keys to keep groups small, so
    m grows with their number; unneeded key bits are left out.
    """
    wanted = max(0, math.ceil(math.log2(max(1, count) / (BLOCK_SIZE / 2))))
    for parts in range(1, BITS - radius + 1):
        bounds = np.linspace(0, BITS, radius + parts + 1).astype(int)
        widths = np.diff(bounds)
        if sum(sorted(widths)[:parts]) >= wanted or parts == 4:
            break
    keys = []
    for table, chosen in enumerate(combinations(range(len(widths)), parts)):
        left, pieces = wanted, []
        for part in chosen:
            take = min(left, int(widths[part]))
            left -= take
            if take:
                pieces.append(F.shiftrightunsigned("fp", int(bounds[part]))
                              .bitwiseAND(F.lit((1 << take) - 1)))
        keys.append(F.struct(F.lit(table).alias("table"),
                             F.xxhash64(*pieces).alias("bits") if pieces
                             else F.lit(0).cast("long").alias("bits")))
    return keys


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all of ``distinct`` (column ``fp``) within ``radius`` bits.

    Each fingerprint goes to one group per block key. A group above the block size is cut
    into slices, and every pair of slices is compared in a task of its own, so a crowded
    group takes more tasks rather than a longer one.
    """
    blocks = distinct.select("fp", F.explode(F.array(*_block_keys(distinct.count(), radius)))
                             .alias("block"))
    sizes = store(blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1)
                  .select("block", F.ceil(F.col("n") / BLOCK_SIZE).cast("int").alias("slices")),
                  "block-sizes")
    mine = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    dealt = (sized_join(blocks, sizes, ["block"])
             .withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
             # With several slices, a slice meets itself within its pairs with others.
             .where("slices = 1 or other <> mine")
             .select("fp", "block", F.least("mine", "other").alias("i"),
                     F.greatest("mine", "other").alias("j")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(group["fp"].to_numpy().view("uint64"), radius)
        return pd.DataFrame({"a": a.view("int64"), "b": b.view("int64")})

    return dealt.groupBy("block", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked when their SimHash fingerprints differ in at most ``radius``
    bits; groups are the connected components. Returns ``key``, ``fp`` and
    ``component_id`` (the smallest key in the group), one row per input row. Documents
    without words have fingerprint 0 and are linked like any other. Null keys take part
    but never name a group unless it has no other key.
    """
    prints = store(fingerprints(docs, key, text, words), "fingerprints")
    nodes = store(prints.groupBy("fp").agg(F.min("doc").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(nodes.select("fp"), radius))
    named = nodes.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_doc", F.coalesce("component", "fp").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    labels = named.join(lowest, "component").select(F.col("fp").alias("labelled"), "component_id")
    return (prints.join(labels, F.col("fp") == F.col("labelled"))
            .select(F.col("doc").alias(key), "fp", "component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")
