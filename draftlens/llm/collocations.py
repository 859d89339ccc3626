"""Phrases whose words keep company more often than chance, found with stripes.

A stripe belongs to a prefix (a word or a phrase) and counts the words that follow it.
Tasks fill stripes from their own texts, and stripes of the same prefix are added up
element by element. A merged stripe gives the phrases that extend its prefix, their
counts, and with them the largest count of a longer phrase around a shorter one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import short_batches, store
from draftlens.llm.words import REMEMBERED, SEED, WordKeys, bit_set, joined, may_hold, parts
from draftlens.operators.ranking import bucketed_row_number
from draftlens.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# Word positions gathered before a task sends out its stripes.
GATHERED = 3_000_000
# Stripes travel in this many ranges of prefixes, by their first bits.
RANGE_BITS = 14
# A prefix with more than one in so many of all positions has its stripe cut in 64 slices.
HOT_SHARE = 1000
# ASCII letters in lower case; what ends a piece of text becomes a line break.
_PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r",
                            b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
# Stands between pieces; it ends a piece, so no word is spelled like this.
_GAP = b"."


def _words(data: bytes) -> Iterator[list[bytes]]:
    """Words of a text, with a gap mark between its pieces."""
    for part in parts(data.translate(_PREPARED)):
        yield part.replace(b"\n", b" . ").split()


def _texts(docs: DataFrame, text: str, group: str, missing: str) -> DataFrame:
    return short_batches(docs).select(
        F.coalesce(F.col(group).cast("string"), F.lit(missing)).alias("lang"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: ``lang, word, n``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = defaultdict(Counter)

        def rows() -> pd.DataFrame:
            found = [(lang, word.decode(), n) for lang, own in held.items()
                     for word, n in own.items() if word != _GAP]
            held.clear()
            return pd.DataFrame(found, columns=["lang", "word", "n"])

        for batch in batches:
            for lang, data in zip(batch["lang"], batch["data"]):
                for words in _words(data):
                    held[lang].update(words)
            if sum(map(len, held.values())) > REMEMBERED:
                yield rows()
        yield rows()

    return (texts.mapInPandas(run, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def _added(prefix: np.ndarray, following: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Counts of equal (prefix, following) pairs added up, in order of both."""
    order = np.lexsort((following, prefix))
    prefix, following = prefix[order], following[order]
    new = np.ones(len(prefix), dtype=bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (following[1:] != following[:-1])
    first = np.flatnonzero(new)
    return prefix[first], following[first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def _rows(prefix: np.ndarray, following: np.ndarray, n: np.ndarray, hot: np.ndarray) -> pa.RecordBatch:
    """Stripes in rows of neighbouring prefixes, with the length of each stripe.

    The stripe of a hot prefix is cut in slices that travel apart.
    """
    apart = np.isin(prefix, hot)
    place = np.where(apart, joined(prefix, following >> np.uint64(58)), prefix) >> np.uint64(64 - RANGE_BITS)
    new = np.ones(len(prefix), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    rows = np.flatnonzero(new)
    new[1:] |= prefix[1:] != prefix[:-1]
    stripe = np.flatnonzero(new)

    def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))

    inside = np.searchsorted(stripe, rows)
    return pa.record_batch({
        "place": place[rows].astype(np.int64), "prefix": lists(prefix[stripe].view(np.int64), inside),
        "size": lists(np.diff(stripe, append=len(prefix)), inside),
        "following": lists(following.view(np.int64), rows), "n": lists(n, rows)})


_STRIPES = "place long, prefix array<long>, size array<long>, following array<long>, n array<long>"


def stripes(texts: DataFrame, shorter: int, longest: int, seen: np.ndarray,
            hot: np.ndarray) -> DataFrame:
    """Each task's stripes for phrases of ``shorter + 1`` to ``longest`` words.

    ``seen`` is the bit set of phrases of ``shorter`` words that occur often enough. A
    phrase with any other phrase inside cannot, so it is not counted.
    """
    shared = texts.sparkSession.sparkContext.broadcast((seen, hot))

    def counted(keys: np.ndarray) -> pa.RecordBatch:
        seen, hot = shared.value
        phrase, inside = keys, keys != 0
        for more in range(1, shorter):
            phrase = joined(phrase[:-1], keys[more:])
            inside = inside[:-1] & (keys[more:] != 0)
        often = inside & may_hold(seen, phrase)
        start = np.flatnonzero(often)
        phrase = phrase[start]
        found = []
        for size in range(shorter, longest):
            # Phrases of ``size`` words that start here; the next one begins a word later.
            going = start + size - shorter + 1 < len(often)
            start, phrase = start[going], phrase[going]
            going = often[start + size - shorter + 1]
            start, phrase = start[going], phrase[going]
            following = keys[start + size]
            found.append((phrase, following))
            phrase = joined(phrase, following)
        prefix, following = (np.concatenate(side) for side in zip(*found))
        return _rows(*_added(prefix, following, np.ones(len(prefix), dtype=np.int64)), hot)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, WordKeys] = {}
        gathered, size = [], 0
        gap = np.zeros(1, dtype=np.uint64)
        for batch in batches:
            for lang, data in zip(batch["lang"].to_pylist(), batch["data"].to_pylist()):
                if lang not in known:
                    known[lang] = WordKeys(xxhash.xxh64_intdigest(lang.encode(), SEED), {_GAP: 0})
                own = [known[lang].of(words) for words in _words(data)]
                gathered += [*own, gap]
                size += 1 + sum(map(len, own))
                if size >= GATHERED:
                    yield counted(np.concatenate(gathered))
                    gathered, size = [], 0
        if gathered:
            yield counted(np.concatenate(gathered))

    return texts.mapInArrow(run, _STRIPES)


def merged(found: DataFrame, least: int) -> DataFrame:
    """Stripes of the same prefix added up element by element: ``prefix, following, n, key``.

    One row for each phrase with a count of ``least`` or more; ``key`` is the phrase's own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, size = [], 0

        def add() -> tuple[np.ndarray, ...]:
            return _added(*[np.concatenate(side) for side in zip(total, *waiting)])

        for batch in batches:
            prefix, size_of, following, n = (batch[c].flatten().to_numpy()
                                             for c in ("prefix", "size", "following", "n"))
            waiting.append((np.repeat(prefix, size_of).view(np.uint64), following.view(np.uint64), n))
            size += len(waiting[-1][0])
            if size > max(GATHERED, len(total[0])):
                total, waiting, size = add(), [], 0
        prefix, following, n = add()
        often = n >= least
        prefix, following = prefix[often], following[often]
        yield pa.record_batch({"prefix": prefix.view(np.int64), "following": following.view(np.int64),
                               "n": n[often], "key": joined(prefix, following).view(np.int64)})

    return (found.repartition("place")
            .mapInArrow(run, "prefix long, following long, n long, key long"))


def _hot(df: DataFrame, total: int) -> np.ndarray:
    """Keys of at most ``HOT_SHARE`` words or phrases with the largest counts."""
    rows = df.where(F.col("n") > total // HOT_SHARE).select("key").collect()
    return np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64)


def frequent_phrases(texts: DataFrame, counts: DataFrame, least: int, longest: int) -> DataFrame:
    """Words and phrases of up to ``longest`` words with their counts: ``lang, words, n``."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    words = store(counts.where(F.col("n") >= least)
                  .withColumn("key", F.xxhash64("lang", "word")), "words")
    pairs = store(merged(stripes(texts, 1, 2, bit_set(words, F.col("key")), _hot(words, total)),
                         least), "pairs")
    longer = store(merged(stripes(texts, 2, longest, bit_set(pairs, F.col("key")),
                                  _hot(pairs, total)), least), "longer")
    following = words.select("word", F.col("key").alias("following"))
    level = words.select("lang", F.array("word").alias("words"), "n", "key")
    found = level
    for size in range(2, longest + 1):
        begun = level.select("lang", "words", F.col("key").alias("prefix"))
        level = store((pairs if size == 2 else longer).join(begun, "prefix").join(following, "following")
                      .select("lang", F.concat("words", F.array("word")).alias("words"), "n", "key"),
                      "phrases")
        found = found.unionAll(level)
    return found.drop("key")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, text: str = "text", group: str = "lang", least: int = MIN_COUNT,
                 longest: int = MAX_WORDS, top: int = TOP, subsumed_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language by how far they exceed chance.

    Texts are split at punctuation and line breaks into pieces, and pieces at spaces and
    tabs into words, ASCII letters in lower case. A phrase has 2 to ``longest`` words of
    one piece and occurs ``a >= least`` times. Cut in two parts that occur ``l`` and ``r``
    times among ``n`` words, it scores floor(1000 * a * n / (l * r)); the cut with the
    lowest score counts, the earliest of equals. A phrase inside a longer one that has
    ``subsumed_percent`` of its count or more is dropped.

    Returns ``lang, rank, phrase, a, l, r, n, score``. Equal scores are ordered by ``a``,
    then by phrase. A null language is ``und``, a null text is empty; empty tables give no
    rows. Repeated rows count each time, and other columns of ``docs`` are not read. Texts
    of any length are read whole, in parts.
    """
    texts = _texts(docs, text, group, "und")
    counts = store(word_counts(texts), "word-counts")
    found = store(frequent_phrases(texts, counts, least, longest)
                  .withColumn("phrase", _phrase(F.col("words"))), "frequent")
    size = F.size("words")
    candidates = found.where(size > 1)
    # A longer phrase never occurs more often than one inside it, so one word more suffices.
    around = candidates.where(size > 2).select("lang", "n", F.explode(F.array(
        _phrase(F.slice("words", F.lit(1), size - 1)),
        _phrase(F.slice("words", F.lit(2), size - 1)))).alias("phrase"))
    longer = around.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    kept = (candidates.join(longer, ["lang", "phrase"], "left")
            .where(F.col("most").isNull() | (100 * F.col("most") < subsumed_percent * F.col("n"))))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words",
                       F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _phrase(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
                       _phrase(F.slice("words", F.col("k") + 1, size)).alias("right"))
    left = found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    total = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n")}
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(total, "lang")
              .withColumns({"over": exact["a"] * 1000 * exact["n"], "under": exact["l"] * exact["r"]})
              .withColumn("score", F.expr("over div under")))
    best = (scored.groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    ranked = bucketed_row_number(best, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")],
                                 F.col("score"), "rank", descending=True, kind="long")
    return (ranked.where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
