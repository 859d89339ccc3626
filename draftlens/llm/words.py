"""Words of whole texts as 64-bit keys, read in bulk inside tasks, and bit sets of such keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
# Bytes of a text split into words at once, and words whose keys a task remembers.
PART_BYTES = 1 << 20
REMEMBERED = 300_000
# A bit set of keys has this many bits (8 MB), however many keys there are.
FILTER_BITS = 26


def parts(data: bytes) -> Iterator[bytes]:
    """A long text in parts that end between words; spaces must separate its words."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PART_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


class WordKeys(dict):
    """The XXH64 of each word, as Spark's ``xxhash64`` gives it, remembered for repeats."""

    def __init__(self, seed: int = SEED, fixed: dict[bytes, int] | None = None):
        self.seed, self.fixed = seed, fixed or {}
        super().__init__(self.fixed)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.fixed)
        return self.setdefault(word, self.fixed.get(word, xxhash.xxh64_intdigest(word, self.seed)))

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def joined(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Keys of sequences made of ``first`` followed by the word ``then``."""
    mixed = (first ^ first >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + then
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def bit_set(df: DataFrame, key: Column) -> np.ndarray:
    """Bit set of the low bits of ``key``; tells for sure which keys are absent.

    It is built from partial bitmaps and never exceeds its fixed size. More keys only
    make it let more absent keys through.
    """
    place = key.bitwiseAND((1 << FILTER_BITS) - 1) + 1
    pieces = (df.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    found = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    for bucket, bits in pieces:
        found[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return found


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are surely not in the bit set."""
    place = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
