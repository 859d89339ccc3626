"""Toxicity scores for text that may be disguised.

Disguises are undone first, as messages sent through a noisy channel: a word written with
look-alike symbols, drawn-out letters or spaces between letters has several readings, and
the most likely one under a character model of the whole corpus is taken (Viterbi). The
restored words are then scored against word beginnings learned from labelled documents.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from heapq import nlargest
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import held_out, short_batches, sized_join, store
from draftlens.llm.language_id import ContextTrees, train
from draftlens.sources.tables import read_table

# The classifier learns from at most this many labelled documents, chosen by a hash of their id.
MAX_LABELLED = 20_000
# The most telling word beginnings kept.
MAX_SIGNS = 50_000
# Strength of the prior share of toxic documents when a sign has been seen rarely.
PRIOR_DOCUMENTS = 4.0
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Words whose evidence counts for a document, strongest first.
TOP_WORDS = 6

# Letters that a symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Cost in nats of reading a symbol as a letter, and of dropping one letter of a run.
SYMBOL_COST, REPEAT_COST = 0.5, 0.2

_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:[ .*_-][^\W_]){2,}(?![^\W_])")
_DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
_EDGES = re.compile(r"^[^\w@$!|+]+|[\W_]+$")
# Symbols at the end of a word may be letters or mere punctuation.
_TAIL = re.compile(r"(?<=[^\W_])[@$!|+]+(?=[\W_]*$)")
_PARTS = re.compile(r"[^\W_]+(?:[@$!|+]+[^\W_]+)*|[@$!|+]+[^\W_]+(?:[@$!|+]+[^\W_]+)*")


class CharacterModel:
    """Price of a letter after the three bytes before it, from a context tree."""

    def __init__(self, trees: ContextTrees):
        tree = trees.trees[0]
        # Views give plain numbers, which single look-ups need.
        self.levels = [tuple(map(memoryview, (*seen, *escapes)))
                       for seen, escapes in zip(tree.seen, tree.escapes)]
        self.unseen = tree.unseen
        self.prices: dict[tuple[bytes, bytes], float] = {}

    def _byte_price(self, seq: int) -> float:
        """Code length of the last of four bytes, as in ``ContextTree.code_lengths``."""
        total = 0.0
        for length, (keys, lengths, contexts, escapes) in zip((3, 2, 1, 0), self.levels):
            seq &= (1 << 8 * (length + 1)) - 1
            at = bisect_left(keys, seq)
            if at < len(keys) and keys[at] == seq:
                return total + lengths[at]
            at = bisect_left(contexts, seq >> 8)
            if at < len(contexts) and contexts[at] == seq >> 8:
                total += escapes[at]
        return total + self.unseen

    def price(self, before: bytes, letter: bytes) -> float:
        key = (before, letter)
        if key not in self.prices:
            data = before + letter
            self.prices[key] = sum(self._byte_price(int.from_bytes(data[at:at + 4]))
                                   for at in range(len(letter)))
        return self.prices[key]

    def decode(self, word: str) -> str:
        """The most likely letters behind a disguised lower-case word.

        Each run of one symbol is a step of the lattice. It stands for one or two of its
        letters, or of the letters that the symbol looks like. Separators are passed over. States are the last three bytes, so the best path is exact.
        """
        paths = {b"   ": (0.0, "")}
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            symbol, length = run[1], len(run[0])
            if symbol.isalpha():
                options = [(symbol, REPEAT_COST * (length - 1))]
                if length > 1:
                    options.append((symbol * 2, REPEAT_COST * (length - 2)))
            else:
                options = [(letter * n, SYMBOL_COST) for letter in LOOKALIKES.get(symbol, "")
                           for n in range(1, min(length, 2) + 1)]
            if not options:
                continue
            longer: dict[bytes, tuple[float, str]] = {}
            for before, (cost, text) in paths.items():
                for letters, channel in options:
                    state, total = before, cost + channel
                    for letter in letters:
                        data = letter.encode("utf-8", "replace")
                        total += self.price(state, data)
                        state = (state + data)[-3:]
                    if state not in longer or (total, text + letters) < longer[state]:
                        longer[state] = (total, text + letters)
            paths = longer
        return min((cost + self.price(state, b" "), text) for state, (cost, text) in paths.items())[1]


class Remembered(dict):
    """Results of ``compute`` by argument; starts afresh after ``most`` of them."""

    def __init__(self, compute: Callable, most: int = 200_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = found = self.compute(key)
        return found


class Restorer:
    """The restored words of texts; remembers disguised words and chunks it has read."""

    def __init__(self, model: CharacterModel):
        self.known = Remembered(model.decode)
        self.chunks = Remembered(self._chunk)

    def word(self, word: str) -> str:
        return self.known[word]

    def _chunk(self, chunk: str) -> tuple[list[str], tuple[str, str] | None]:
        """Words of a chunk with other signs than letters, and its last word with the
        reading that takes symbols at the end for letters, if there are any."""
        found, other = [], None
        tail = _TAIL.search(chunk)
        chunk = _EDGES.sub("", chunk)
        parts = [chunk] if chunk.isalpha() else _PARTS.findall(chunk)
        last = parts[-1] if tail and parts else ""
        if any(map(str.isalpha, last)):
            other = (last if last.isalpha() else self.word(last), self.word(last + tail[0]))
        for part in parts:
            if part.isalpha():
                found.append(part)
            elif not part.isdigit() and any(map(str.isalpha, part)):
                found.append(self.word(part))
        return found, other

    def words(self, text: str | None) -> list[tuple[str, ...]]:
        """Distinct lower-case words of a text, as they read without disguise.

        Each word comes with its other readings: those that take look-alike symbols at its
        end for letters.

        A chunk between white space that is all letters reads as it stands, unless a letter
        is drawn out to three or more. Numbers are left out.
        """
        text = (text or "").lower()
        chunks = set(text.split())
        plain = set(filter(str.isalpha, chunks))
        found = set(plain)
        others: dict[str, set[str]] = {}
        for chunk in chunks - plain:
            words, other = self.chunks[chunk]
            found.update(words)
            if other:
                others.setdefault(other[0], set()).add(other[1])
        if _DRAWN_OUT.search(text):
            found.update([self.word(w) for w in found if _DRAWN_OUT.search(w)])
        found.update(self.word(m[0]) for m in _SPACED.finditer(text))
        return [(word, *others.get(word, ())) for word in found]


def _signs(words: Iterable[str]) -> set[str]:
    """Whole words (marked by a closing space) and their beginnings."""
    words = set(words)
    return {w + " " for w in words} | {w[:n] for n in STEM_LENGTHS for w in words if len(w) > n}


class ToxicityModel:
    """Character model, signs with their evidence, and the curve from evidence to score."""

    def __init__(self, trees: ContextTrees, signs: dict[str, float]):
        self.trees, self.signs = trees, signs
        self.heads = {s[:STEM_LENGTHS[0]] for s in signs}
        self.curve = np.array([-3.0, 1.0] + [0.0] * (TOP_WORDS - 1))

    def word_evidence(self, readings: tuple[str, ...]) -> float:
        """Evidence of a word's most telling reading, in log odds; 0 if there is none."""
        head = STEM_LENGTHS[0]
        if not any((word + " ")[:head] in self.heads for word in readings):
            return 0.0
        return max(self.signs.get(s, 0.0) for s in _signs(readings))

    def evidence(self, words: Iterable[tuple[str, ...]]) -> list[float]:
        """Evidence of the strongest words, highest first; zeros fill up."""
        return _strongest(map(self.word_evidence, words))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.curve[0] + evidence @ self.curve[1:])))

    def fit(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton steps, with a small penalty that keeps it finite."""
        x = np.column_stack([np.ones(len(evidence)), evidence])
        curve = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            gradient = x.T @ (p - toxic) + 0.01 * curve
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1])
            step = np.linalg.solve(hessian, gradient)
            curve = curve - step
            if np.abs(step).max() < 1e-8:
                break
        self.curve = curve


def _sign_counts(labelled: DataFrame, trees: ContextTrees) -> DataFrame:
    """Toxic and other documents with each sign: ``sign, toxic, other``."""
    shared = labelled.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(CharacterModel(shared.value))
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else other).update(_signs(chain.from_iterable(restorer.words(text))))
        # A sign that no toxic document of this task has still counts against it elsewhere.
        names = list(toxic.keys() | other.keys())
        yield pd.DataFrame({"sign": names, "toxic": [toxic[s] for s in names],
                            "other": [other[s] for s in names]})

    return (labelled.select("text", "toxic").mapInPandas(run, "sign string, toxic long, other long")
            .groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                   text: str = "text", label: str = "toxic") -> ToxicityModel | None:
    """A model from the whole corpus's characters and a bounded sample of labelled documents.

    Half of the sample gives the signs, the other half the curve from evidence to score.
    Rows without a label or text are left out. None if no text is left, or no toxic one.
    """
    trees = train(docs.withColumn("__all", F.lit("all")), text, "__all")
    sample = store(labels.where(F.col(label).isNotNull())
                   .select(F.col(key), F.col(label).cast("int").alias("toxic"))
                   .orderBy(F.xxhash64(key), key, "toxic").limit(MAX_LABELLED), "label-sample")
    rows = store(sized_join(docs.where(F.col(text).isNotNull())
                            .select(key, F.col(text).alias("text")), sample, [key])
                 .withColumn("half", F.pmod(F.xxhash64(F.lit("half"), key), F.lit(2)))
                 .repartition(32, key), "labelled")
    half = rows.where("half = 0").dropDuplicates(["text"])
    sizes = half.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    if trees is None or not sizes[0]:
        return None
    prior = sizes[0] / sizes[1]
    share = (F.col("toxic") + PRIOR_DOCUMENTS * prior) / (F.col("toxic") + F.col("other") + PRIOR_DOCUMENTS)
    odds = F.log(share / (1 - share + 1e-9)) - float(np.log(prior / (1 - prior + 1e-9)))
    signs = (_sign_counts(half, trees).where("toxic > 1").select("sign", odds.alias("odds"))
             .where("odds > 1").orderBy(F.desc("odds"), "sign").limit(MAX_SIGNS).toPandas())
    model = ToxicityModel(trees, dict(zip(signs["sign"], signs["odds"])))
    seen = _evidence(rows.where("half = 1"), model, "text").select("toxic", "evidence").toPandas()
    if 0 < seen["toxic"].sum() < len(seen):
        model.fit(np.array(seen["evidence"].tolist()), seen["toxic"].to_numpy())
    return model


def _strongest(evidence: Iterable[float]) -> list[float]:
    """Positive evidence of the strongest words, highest first; zeros fill up."""
    return (nlargest(TOP_WORDS, filter(None, evidence)) + [0.0] * TOP_WORDS)[:TOP_WORDS]


def _evidence(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        restorer, evidence = Restorer(CharacterModel(own.trees)), Remembered(own.word_evidence)
        for texts in batches:
            yield pd.Series([_strongest(evidence[word] for word in restorer.words(t)) for t in texts],
                            dtype=object)

    return short_batches(docs).withColumn("evidence", found(F.col(text)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to ``docs``.

    Columns of those names are replaced. A null or empty text gets the score of a text
    without evidence. Without a model every score is 0.
    """
    rest = docs.drop("score", "predicted", "evidence")
    if model is None:
        return rest.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    weights = F.array(*[F.lit(float(w)) for w in model.curve[1:]])
    total = F.aggregate(F.zip_with("evidence", weights, lambda e, w: e * w),
                        F.lit(float(model.curve[0])), lambda a, b: a + b)
    return (_evidence(rest, model, text).withColumn("score", 1 / (1 + F.exp(-total)))
            .drop("evidence").withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; held-out documents' labels are not used."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return (score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
