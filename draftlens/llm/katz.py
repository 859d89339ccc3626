"""Log probabilities of whole texts under a Katz backoff model learned from the same table.

Texts are read once into chunks of some million tokens. Each chunk asks for the corpus
counts of its own distinct n-grams: tables partitioned by ranges of n-gram keys add up
what all chunks send and answer each of them. The same exchange gives every history what
it keeps for unseen words, so probabilities after a history add up to exactly one. With
the answers a chunk prices its tokens, longest history first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import held_out, short_batches, store
from draftlens.llm.words import WordKeys, joined, parts
from draftlens.sources.tables import read_table

ORDER = 2
CHUNK_TOKENS = 1_500_000
# N-gram keys are dealt into this many ranges, by their first bits.
RANGE_BITS = 10
# Counts up to this many are discounted by Good-Turing, larger ones by half an occurrence.
SMALL_COUNT = 5
FOLDS = 5
_LOWER = bytes(32 if chr(c) in "\t\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
# Ends each text and stands before its first word; no word has a line break.
_END = b"\n"


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; equal places of neighbours lie together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    size = np.int64(planes.size).tobytes()
    return size + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    size, kind = int(np.frombuffer(data[:8], np.int64)[0]), np.dtype(kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, -1).T).view(kind).ravel()


def chunks(docs: DataFrame, key: str, text: str, learn: Column) -> DataFrame:
    """Texts as runs of word numbers, some million tokens to a row, with each chunk's words."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, number, held, size = WordKeys(), 0, [], 0
        end = np.array([keys[_END]], dtype=np.uint64)

        def row() -> pd.DataFrame:
            words, tokens = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
            return pd.DataFrame({
                "chunk": [TaskContext.get().partitionId() << 32 | number],
                "doc": [[h[0] for h in held]], "learn": [[h[1] for h in held]],
                "size": [[len(h[2]) for h in held]], "tokens": [packed(tokens.astype(np.uint32))],
                "words": [packed(words)]})

        for batch in batches:
            for doc, learned, data in zip(batch["doc"], batch["learn"], batch["data"]):
                own = [keys.of(part.split()) for part in parts(data.translate(_LOWER))]
                held.append((doc, learned, np.concatenate([*own, end])))
                size += len(held[-1][2])
                if size >= CHUNK_TOKENS:
                    yield row()
                    number, held, size = number + 1, [], 0
        if held:
            yield row()

    plain = short_batches(docs).select(F.col(key).cast("string").alias("doc"), learn.alias("learn"),
                                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    return plain.mapInPandas(run, "chunk long, doc array<string>, learn array<boolean>, "
                                  "size array<long>, tokens binary, words binary")


class Chunk:
    """One chunk's n-grams and the answers it has so far."""

    def __init__(self, row: pd.Series, answers: pd.DataFrame | None, order: int):
        self.size = np.asarray(row["size"], dtype=np.int64)
        self.starts = np.cumsum(self.size) - self.size
        self.learn = np.repeat(np.asarray(row["learn"], dtype=bool), self.size)
        end = pad = np.uint64(WordKeys()[_END])
        word = unpacked(row["words"], "<u8")[unpacked(row["tokens"], "<u4")]
        # Keys of the n-gram that ends at each token and of the history before it, by length.
        self.grams, self.histories = {1: word}, {}
        for length in range(2, order + 1):
            before = np.roll(self.grams[length - 1], 1)
            before[self.starts] = pad
            self.histories[length], self.grams[length] = before, joined(before, word)
            pad = joined(np.array([pad]), np.array([end]))[0]
        self.answers = answers

    def answer(self, kind: str, length: int) -> list[np.ndarray]:
        """The answered numbers, in order of the distinct keys asked for."""
        own = self.answers[(self.answers["kind"] == kind) & (self.answers["length"] == length)]
        own = own.sort_values("range")
        return [np.concatenate([unpacked(v, "<f8") for v in own[c]]) for c in ("one", "two")]


def _questions(chunk: int, kind: str, length: int, keys: np.ndarray,
               *values: np.ndarray) -> pd.DataFrame:
    """Rows that ask for the corpus sums of ``values`` at each of the sorted ``keys``."""
    ranges = (keys >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    cuts = list(zip(first, np.append(first[1:], len(keys))))
    sides = {name: [packed(v[a:b].astype("<f8")) for a, b in cuts] for name, v in zip(("one", "two", "three"), values)}
    steps = [packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts]
    return pd.DataFrame({"chunk": chunk, "kind": kind, "length": length, "range": ranges[first],
                         "steps": steps, **{n: sides.get(n) for n in ("one", "two", "three")}})


_ASKED = ("chunk long, kind string, length int, range long, steps binary, one binary, two binary, "
          "three binary")
_ANSWERED = "chunk long, kind string, length int, range long, one binary, two binary, ones array<long>, total double"


def _answers(questions: DataFrame) -> DataFrame:
    """Sums over all chunks for each key, sent back to every chunk that asked.

    For counts, ``one`` is the corpus count and ``two`` marks the chunk that stands for
    the n-gram; ``ones`` says how many n-grams occur once, twice and so on, and at all.
    For histories, ``one`` is how often they occur and ``two`` their backoff weight.
    """
    def add(group: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpacked(s, "<u8"), dtype=np.uint64) for s in group["steps"]]
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        counting = group["kind"].iloc[0] == "count"
        one, *more = [np.bincount(where, np.concatenate([unpacked(v, "<f8") for v in group[c]]), len(found))
                      for c in (("one",) if counting else ("one", "two", "three"))]
        ones, total = [[0]] * len(group), 0.0
        if counting:
            second = np.zeros(len(where))
            second[np.unique(where, return_index=True)[1]] = 1
            small = np.bincount(np.minimum(one, SMALL_COUNT + 2).astype(int), minlength=SMALL_COUNT + 3)
            ones[0], total = [*small[1:SMALL_COUNT + 2].tolist(), int((one > 0).sum())], one.sum()
        else:
            kept, seen = more
            weight = np.where(one > 0, (one - kept) / np.maximum(one, 1) / np.maximum(1 - seen, 1e-12), 1)
            second = weight[where]
        ends = np.cumsum([0, *map(len, keys)])
        cuts = list(zip(ends[:-1], ends[1:]))
        return pd.DataFrame({
            "chunk": group["chunk"], "kind": group["kind"], "length": group["length"], "range": group["range"],
            "one": [packed(one[where[a:b]]) for a, b in cuts], "two": [packed(second[a:b]) for a, b in cuts],
            "ones": ones, "total": [total] + [0.0] * (len(group) - 1)})

    return questions.groupBy("kind", "length", "range").applyInPandas(add, _ANSWERED)


class Discounts:
    """What is left of each count of n-grams of one length, from counts of counts."""

    def __init__(self, ones: list[int], total: float):
        *ones, self.distinct = ones
        self.total = total
        small = np.arange(SMALL_COUNT + 1, dtype=float)
        self.left = np.maximum(small - 0.5, 0)
        if min(ones) > 0:
            common = (SMALL_COUNT + 1) * ones[SMALL_COUNT] / ones[0]
            for r in range(1, SMALL_COUNT + 1):
                share = ((r + 1) * ones[r] / (r * ones[r - 1]) - common) / (1 - common) if common != 1 else 0
                # Too few n-grams can give a share that is no discount.
                if 0 < share < 1:
                    self.left[r] = r * share
        lost = sum(n * (r - self.left[r]) for r, n in enumerate(ones[:SMALL_COUNT], 1))
        lost += (self.distinct - sum(ones[:SMALL_COUNT])) / 2
        self.unknown = lost / total if total else 1.0

    def of(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts <= SMALL_COUNT,
                        self.left[np.minimum(counts, SMALL_COUNT).astype(int)], counts - 0.5)


def _asked_again(texts: DataFrame, answers: DataFrame, run, schema: str) -> DataFrame:
    """``run`` on every chunk together with its answers."""
    missing = [c for c in answers.columns if c not in texts.columns]
    rows = texts.withColumns({c: F.lit(None).cast(answers.schema[c].dataType) for c in missing})
    return rows.unionByName(answers, allowMissingColumns=True).groupBy("chunk").applyInPandas(run, schema)


def _opened(group: pd.DataFrame, order: int) -> Chunk:
    is_text = group["kind"].isna()
    return Chunk(group[is_text].iloc[0], group[~is_text], order)


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                order: int = ORDER) -> DataFrame:
    """Log10 probability of each text under a backoff model of the rows where ``learn`` is true.

    Tokens are words between ASCII white space, with ASCII letters in lower case, and one
    end for each text, also for an empty or null one. A token's probability after the
    ``order - 1`` tokens before it is its discounted share of that history's followers. A
    token never seen there gets the history's backoff weight times its probability after a
    history one token shorter. Words never seen share what single words lose to discounts.

    Returns ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score``, one row per input row, repeated and null keys included. ``base_score`` adds
    half an occurrence to every word and has no histories. If nothing is learned, both
    are 0. Other columns are not read. Texts of any length are read whole.
    """
    lengths = range(1, order + 1)
    texts = store(chunks(docs, key, text, F.coalesce(learn, F.lit(False))), "chunks")

    def ask_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                own = Chunk(row, None, order)
                for length in lengths:
                    keys, where = np.unique(own.grams[length], return_inverse=True)
                    yield _questions(row["chunk"], "count", length, keys, np.bincount(where, own.learn))

    counts = store(_answers(texts.mapInPandas(ask_counts, _ASKED)), "counts")
    found = {r["length"]: r for r in counts.where(F.size("ones") > 1).groupBy("length").agg(
        F.array(*[F.sum(F.col("ones")[i]) for i in range(SMALL_COUNT + 2)]).alias("ones"),
        F.sum("total").alias("total")).collect()}
    none = {"ones": [0] * (SMALL_COUNT + 2), "total": 0.0}
    rules = {n: Discounts(found.get(n, none)["ones"], found.get(n, none)["total"]) for n in lengths}

    def single(seen: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, rules[1].of(seen) / max(rules[1].total, 1), rules[1].unknown)

    def ask_histories(length: int):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            own = _opened(group, order)
            grams, at = np.unique(own.grams[length], return_index=True)
            seen, stands = own.answer("count", length)
            # Each n-gram of the corpus adds to its history once, from the chunk that stands for it.
            mine = (stands > 0) & (seen > 0)
            shorter, place = np.unique(own.grams[length - 1], return_inverse=True)
            below = own.answer("count", length - 1)[0][place[at]]
            if length == 2:
                lower = single(below)
            else:
                histories, before = np.unique(own.histories[length - 1], return_inverse=True)
                lower = rules[length - 1].of(below) / np.maximum(
                    own.answer("history", length - 1)[0][before[at]], 1)
            histories, before = np.unique(own.histories[length], return_inverse=True)
            sums = [np.bincount(before[at], np.where(mine, v, 0), len(histories))
                    for v in (seen, rules[length].of(seen), lower)]
            return _questions(group["chunk"].iloc[0], "history", length, histories, *sums)
        return run

    answers = counts
    for length in lengths[1:]:
        asked = _asked_again(texts, answers, ask_histories(length), _ASKED)
        answers = answers.unionAll(store(_answers(asked), "histories"))

    def price(group: pd.DataFrame) -> pd.DataFrame:
        own = _opened(group, order)
        known = own.answer("count", 1)[0][np.unique(own.grams[1], return_inverse=True)[1]]
        chance = np.log10(single(known))
        for length in lengths[1:]:
            seen = own.answer("count", length)[0][np.unique(own.grams[length], return_inverse=True)[1]]
            times, weight = [v[np.unique(own.histories[length], return_inverse=True)[1]]
                             for v in own.answer("history", length)]
            share = rules[length].of(seen) / np.maximum(times, 1)
            chance = np.log10(np.where(seen > 0, share, weight)) + np.where(seen > 0, 0, chance)
        base = np.log10((known + 0.5) / (rules[1].total + 0.5 * (rules[1].distinct + 1)))
        sums = [np.add.reduceat(v, own.starts) for v in (known > 0, base, chance)]
        return pd.DataFrame({"doc": group["doc"].dropna().iloc[0], "n_tokens": own.size,
                             "n_known": sums[0].astype(np.int64), "train_tokens": int(rules[1].total),
                             "base_score": sums[1], "score": sums[2]})

    scored = _asked_again(texts, answers, price, "doc string, n_tokens long, n_known long, "
                                                 "train_tokens long, base_score double, score double")
    kind = docs.schema[key].dataType
    return scored.select(F.col("doc").cast(kind).alias(key), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learned from the four fifths that are not held out."""
    apart = held_out(F.col("doc_id"), FOLDS, 1)
    scores = score_texts(read_table(spark, folder, "documents"), ~apart)
    return scores.select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
