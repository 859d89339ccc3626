"""Language identification by prediction by partial matching (PPM).

For each language, counts of bytes after contexts of zero to three bytes form a context
tree. A byte seen after the longest known context costs the code length of its share
there. Otherwise it costs the escape from that context plus its price in the next shorter
one. The language with the shortest code for the whole text wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import held_out, short_batches
from draftlens.sources.tables import read_table

UNDETERMINED = "und"
# Bytes scored at once in a task.
PIECE_BYTES = 1 << 19
# Letters and bytes beyond ASCII keep their value; everything else is one gap symbol.
_SYMBOLS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


def _symbols(data: bytes) -> np.ndarray:
    """Bytes with each run of non-letters made one space."""
    symbols = _SYMBOLS[np.frombuffer(data, dtype=np.uint8)]
    gap = symbols == 32
    keep = ~gap
    keep[:1] = True
    keep[1:] |= ~gap[:-1]
    return symbols[keep]


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols of several texts in a row, with the row and the start of each.

    Every text begins with three gaps, so its first letters have contexts of their own. A
    long text comes in several pieces that overlap by those three symbols.
    """
    parts, rows, size = [], [], 0
    lead = np.full(3, 32, dtype=np.uint8)
    for row, text in enumerate(texts):
        whole = np.concatenate([lead, _symbols((text or "").lower().encode("utf-8", "replace"))])
        for start in range(0, max(1, len(whole) - 3), PIECE_BYTES):
            part = whole[start:start + PIECE_BYTES + 3]
            parts.append(part)
            rows.append(row)
            size += len(part)
            if size >= PIECE_BYTES:
                yield np.concatenate(parts), np.array(rows), np.cumsum([0, *map(len, parts)])
                parts, rows, size = [], [], 0
    if parts:
        yield np.concatenate(parts), np.array(rows), np.cumsum([0, *map(len, parts)])


def _sequences(symbols: np.ndarray) -> np.ndarray:
    """Each run of four symbols as one number, by the position of its first."""
    wide = symbols.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


def sequence_counts(docs: DataFrame, text: str, label: str) -> DataFrame:
    """How often each four-byte sequence occurs in each label's texts: ``label, seq, n``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def merged(name: str, seq: np.ndarray, n: np.ndarray) -> None:
            if name in held:
                seq, n = np.concatenate([held[name][0], seq]), np.concatenate([held[name][1], n])
                seq, where = np.unique(seq, return_inverse=True)
                n = np.bincount(where, n).astype(np.int64)
            held[name] = seq, n

        for batch in batches:
            for name, group in batch.groupby("label"):
                for symbols, _, starts in _pieces(group["text"]):
                    inside = np.ones(len(symbols), dtype=bool)
                    for back in range(1, 4):
                        inside[np.maximum(starts[1:] - back, 0)] = False
                    merged(name, *np.unique(_sequences(symbols)[inside[:-3]], return_counts=True))
        for name, (seq, n) in held.items():
            yield pd.DataFrame({"label": name, "seq": seq.astype(np.int64), "n": n})

    return (short_batches(docs).select(F.col(text).alias("text"), F.col(label).alias("label"))
            .mapInPandas(run, "label string, seq long, n long")
            .groupBy("label", "seq").agg(F.sum("n").alias("n")))


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of ``n`` of each."""
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, n, len(keys))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """Frozen context tree of one label: sorted tables of what was seen, longest contexts first.

    ``seen`` has the code length of a byte after its context, by both as one number.
    ``escapes`` has the code length of a byte not seen after a context, by the context.
    """

    def __init__(self, seq: np.ndarray, n: np.ndarray, symbols: int):
        self.unseen = float(np.log(symbols))
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []
        for length in (3, 2, 1, 0):
            keys, n = _summed(seq & np.uint32((1 << 8 * (length + 1)) - 1), n)
            contexts, first, distinct = np.unique(keys >> 8, return_index=True, return_counts=True)
            # The escape takes one share for each distinct byte seen.
            total = np.add.reduceat(n, first) + distinct
            self.seen.append((keys, np.log(np.repeat(total, distinct) / n).astype(np.float32)))
            self.escapes.append((contexts, np.log(total / distinct).astype(np.float32)))
            seq = keys

    def code_lengths(self, seq: np.ndarray) -> np.ndarray:
        """Code length in nats of the last byte of each sequence after the three before it."""
        cost, rest = np.zeros(len(seq), dtype=np.float32), np.arange(len(seq))
        for length, (keys, lengths), (contexts, escapes) in zip((3, 2, 1, 0), self.seen, self.escapes):
            tail = seq[rest] & np.uint32((1 << 8 * (length + 1)) - 1)
            at, known = _find(keys, tail)
            cost[rest[known]] += lengths[at[known]]
            rest, tail = rest[~known], tail[~known]
            # A context that was never seen adds nothing to the shorter one.
            at, known = _find(contexts, tail >> 8)
            cost[rest[known]] += escapes[at[known]]
        cost[rest] += self.unseen
        return cost


class ContextTrees:
    """Frozen context trees of several labels."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.labels = sorted(counts)
        used = {32}.union(*[np.unique(seq >> s & 255).tolist() for seq, _ in counts.values()
                            for s in (0, 8, 16, 24)])
        # One more for bytes never seen.
        self.trees = [ContextTree(*counts[label], len(used) + 1) for label in self.labels]

    def code_lengths(self, texts: pd.Series) -> np.ndarray:
        """Code length in nats of every text under every label."""
        result = np.zeros((len(texts), len(self.labels)))
        for symbols, rows, starts in _pieces(texts):
            if len(symbols) < 4:
                continue
            seq = _sequences(symbols)
            distinct = np.unique(seq)
            where = np.searchsorted(distinct, seq)
            # Positions whose sequence would run into the next text cost nothing.
            ends = np.maximum(starts[1:] - 3, starts[:-1])
            for column, tree in enumerate(self.trees):
                sums = np.concatenate([[0.0], np.cumsum(tree.code_lengths(distinct)[where], dtype=np.float64)])
                np.add.at(result[:, column], rows, sums[ends] - sums[starts[:-1]])
        return result


def train(docs: DataFrame, text: str, label: str) -> ContextTrees | None:
    """Context trees of every label, from all rows of ``docs`` with a text and a label.

    None if there is no such row. Every sequence counts, however rare.
    """
    counts = sequence_counts(docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()),
                             text, label).persist()
    found = {}
    for name in [r[0] for r in counts.select("label").distinct().collect()]:
        own = counts.where(F.col("label") == name).select("seq", "n").toArrow()
        found[name] = own["seq"].to_numpy().astype(np.uint32), own["n"].to_numpy().astype(float)
    counts.unpersist()
    return ContextTrees(found) if found else None


def identify(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing columns of those names.

    The score is the winner's share of the labels' likelihoods. A null text, or one
    without any letter, is ``und`` with score 0; so is every text if there are no trees.
    """
    rest = short_batches(docs).drop("lang_pred", "score")
    if trees is None or not trees.labels:
        return rest.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array(model.labels, dtype=object)
        for texts in batches:
            lengths = model.code_lengths(texts)
            share = np.exp(lengths.min(axis=1, keepdims=True) - lengths)
            yield pd.DataFrame({"lang_pred": names[lengths.argmin(axis=1)],
                                "score": 1 / share.sum(axis=1)})

    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (rest.withColumns({"__found": best(F.col(text)), "__readable": readable})
            .withColumns({"lang_pred": F.when(F.col("__readable"), F.col("__found.lang_pred"))
                          .otherwise(UNDETERMINED),
                          "score": F.when(F.col("__readable"), F.col("__found.score")).otherwise(0.0)})
            .drop("__found", "__readable"))


def train_on_documents(docs: DataFrame) -> ContextTrees | None:
    """Context trees of ``docs``' languages, without the held-out documents."""
    return train(docs.where(~held_out(F.col("doc_id"))), "text", "lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    return (identify(docs, train_on_documents(docs))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
