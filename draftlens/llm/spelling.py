"""Spelling variants: words one edit apart, found with k-d trees over their letter counts.

A word is a point whose coordinates count its letters. Inserting or deleting a letter
moves one coordinate by one, and replacing one moves two. So only the boxes of a k-d tree
within one step up and one down can hold a near word; letter order is compared there.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import short_batches, store
from draftlens.llm.words import REMEMBERED, parts
from draftlens.sources.tables import read_table

MIN_LETTERS = 5
MIN_COUNT = 3
# One in so many runs of letters of a document loses a letter before words are counted.
DAMAGED = 97
# Words searched together in one task, and words compared one by one in a leaf.
CELL_WORDS = 50_000
LEAF_WORDS = 24
# Words that decide where cells are cut; results do not depend on them.
SAMPLE_WORDS = 100_000
# Letters in Latin-1: ASCII ones in lower case, those from 0xC0 as they are, others a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def runs(key: str, text: str, damaged: int = DAMAGED) -> Counter:
    """Runs of letters in a text with their counts, some of them damaged.

    A run whose CRC-32 together with ``key`` is divisible by ``damaged`` loses one letter,
    so that texts hold slips of known rate; 0 leaves all runs whole.
    """
    found: Counter = Counter()
    for part in parts(text.encode("latin-1", "replace").translate(_LETTERS)):
        found.update(part.split())
    if damaged:
        start, slips = zlib.crc32(f"{key}:".encode()), []
        for run in found:
            chance = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
            if chance % damaged == 0:
                slips.append((run, chance % len(run)))
        for (run, place), n in [(slip, found.pop(slip[0])) for slip in slips]:
            found[run[:place] + run[place + 1:]] += n
    return found


def word_counts(docs: DataFrame, key: str, text: str, letters: int, damaged: int) -> DataFrame:
    """How often each word of at least ``letters`` letters occurs: ``word, n``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()

        def rows() -> pd.DataFrame:
            found = pd.DataFrame({"word": [w.decode("latin-1") for w in held], "n": list(held.values())})
            held.clear()
            return found.astype({"n": "int64"})

        for batch in batches:
            for name, text in zip(batch["key"], batch["text"]):
                for word, n in runs(name, text, damaged).items():
                    if len(word) >= letters:
                        held[word] += n
            if len(held) > REMEMBERED:
                yield rows()
        if held:
            yield rows()

    plain = short_batches(docs).select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                                         for name, c in (("key", key), ("text", text))])
    return plain.mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def spelled(words: pd.Series, length: int) -> np.ndarray:
    """Letters of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Points of the words; letters 32 codes apart share a coordinate."""
    points, rows = np.zeros((len(letters), 32), dtype=np.int32), np.arange(len(letters))
    for column in letters.T:
        points[rows, column & 31] += 1
    return points


class LetterTree:
    """K-d tree over points of whole numbers, with at most ``most`` different points a leaf."""

    def __init__(self, points: np.ndarray, most: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._split(points, np.arange(len(points)), most)

    def _split(self, points: np.ndarray, rows: np.ndarray, most: int):
        if len(rows) > most:
            own = points[rows]
            cuts = own.mean(axis=0).astype(np.int32) + 1
            above = (own >= cuts).mean(axis=0)
            axis = int(np.minimum(above, 1 - above).argmax())
            right = own[:, axis] >= cuts[axis]
            if 0 < right.sum() < len(rows):
                return (axis, int(cuts[axis]), self._split(points, rows[~right], most),
                        self._split(points, rows[right], most))
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def near(self, points: np.ndarray, up: int, down: int) -> Iterator[tuple[np.ndarray, int]]:
        """Rows of ``points`` and the leaf, for all leaves that a few steps may reach.

        At most ``up`` steps raise a coordinate by one, and at most ``down`` lower one.
        """
        none = np.zeros(len(points), dtype=np.int32)
        waiting = [(self.root, np.arange(len(points)), none, none, {}, {})]
        while waiting:
            node, rows, ups, downs, low, high = waiting.pop()
            if not len(rows):
                continue
            if isinstance(node, int):
                yield rows, node
                continue
            axis, cut, left, right = node
            at = points[rows, axis]
            # Steps to this half of the box, less those already counted for this axis.
            fewer = downs + np.maximum(at - cut + 1, 0) - np.maximum(at - high.get(axis, 1 << 30), 0)
            more = ups + np.maximum(cut - at, 0) - np.maximum(low.get(axis, 0) - at, 0)
            go, stay = fewer <= down, more <= up
            waiting.append((left, rows[go], ups[go], fewer[go], low, {**high, axis: cut - 1}))
            waiting.append((right, rows[stay], more[stay], downs[stay], {**low, axis: cut}, high))


def one_edit(words: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose letters differ by one edit; lengths differ by one at most."""
    if words.shape[1] > others.shape[1]:
        second, first = one_edit(others, words)
        return first, second
    a, b = words[:, None, :], others[None, :, :]
    if words.shape[1] == others.shape[1]:
        return np.nonzero((a != b).sum(axis=2, dtype=np.int32) == 1)
    # The shorter word goes on after the inserted letter where it stopped before it.
    ahead, behind = a != b[:, :, :-1], a != b[:, :, 1:]
    size = words.shape[1]
    same = np.where(ahead.any(axis=2), ahead.argmax(axis=2), size)
    rest = np.where(behind.any(axis=2), size - behind[:, :, ::-1].argmax(axis=2), 0)
    return np.nonzero(rest <= same)


def _cell_trees(words: DataFrame) -> dict[int, LetterTree]:
    """For each word length, the tree whose leaves are the cells of its words."""
    share = max(1, words.count() // SAMPLE_WORDS)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").toPandas()["word"]
    trees = {}
    for length, own in sample.groupby(sample.str.len()):
        tree = trees[length] = LetterTree(letter_counts(spelled(own, length)), max(1, CELL_WORDS // share))
        tree.leaves = [leaf[:0] for leaf in tree.leaves]
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """For each word with a near one: ``word``, ``n_near`` and the commonest as ``best``.

    ``words`` has distinct ``word`` and ``n``. Every word belongs to one cell and is looked
    up in the cells that one edit may reach, so no task sees more than a few cells.
    ``best`` has the negative count and the word, the smallest of equals.
    """
    shared = words.sparkSession.sparkContext.broadcast(_cell_trees(words))
    # Steps up and down from a word to near ones with one letter less, as many, or one more.
    steps = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = shared.value
        for batch in batches:
            for length, own in batch.groupby(batch["word"].str.len()):
                points = letter_counts(spelled(own["word"], length))
                names, counts = own["word"].to_numpy(object), own["n"].to_numpy()
                for more, (up, down) in [*steps.items(), (None, (0, 0))]:
                    target = length + (more or 0)
                    tree = trees.get(target)
                    found = tree.near(points, up, down) if tree else [(np.arange(len(own)), 0)]
                    for rows, leaf in found:
                        yield pd.DataFrame({"word": names[rows], "n": counts[rows], "length": target,
                                            "cell": leaf, "member": more is None})

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        members, result = cell[cell["member"]], []
        if len(members):
            length = int(members["length"].iloc[0])
            letters = spelled(members["word"], length)
            tree = LetterTree(letter_counts(letters), LEAF_WORDS)
            names, counts = members["word"].to_numpy(object), members["n"].to_numpy()
            asked = cell[~cell["member"]]
            for own_length, own in asked.groupby(asked["word"].str.len()):
                own_letters = spelled(own["word"], own_length)
                own_names = own["word"].to_numpy(object)
                for rows, leaf in tree.near(letter_counts(own_letters), *steps[length - own_length]):
                    inside = tree.leaves[leaf]
                    # Words with the same letters share a leaf, however many they are.
                    for first in range(0, len(inside), 1000):
                        some = inside[first:first + 1000]
                        for start in range(0, len(rows), 4000):
                            part = rows[start:start + 4000]
                            one, other = one_edit(own_letters[part], letters[some])
                            result.append((own_names[part[one]], names[some[other]], counts[some[other]]))
        if not result:
            return pd.DataFrame({"word": [], "near": [], "n": [], "n_near": []}, dtype=object)
        word, near, n = (np.concatenate(side) for side in zip(*result))
        pairs = pd.DataFrame({"word": word, "near": near, "n": n})
        best = pairs.sort_values(["n", "near"], ascending=[False, True]).drop_duplicates("word")
        best["n_near"] = best["word"].map(pairs["word"].value_counts())
        return best.astype({"word": object, "near": object})

    cells = words.select("word", "n").mapInPandas(
        deal, "word string, n long, length int, cell int, member boolean")
    return (cells.groupBy("length", "cell")
            .applyInPandas(search, "word string, near string, n long, n_near long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one: ``word, root``.

    Each round doubles the steps taken. Forms must not lead back to a word.
    """
    links = store(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        then = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = store(links.join(then, "root", "left"), "forms")
        if ahead.where("further is not null").isEmpty():
            return links
        links = ahead.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      letters: int = MIN_LETTERS, least: int = MIN_COUNT,
                      damaged: int = DAMAGED) -> DataFrame:
    """Words of the texts with the common word that each may be a variant of.

    Words are runs of ASCII letters and those from U+00C0 to U+00FF, with ASCII letters in
    lower case, of at least ``letters`` letters and ``least`` occurrences ``n``. Near words
    differ by one inserted, deleted or replaced letter. ``form`` is the near word with the
    largest count ``form_n``, the smallest of equals, if that is at least twice the word's
    own; ``root`` is the end of the chain of forms. ``damaged`` sets the share of runs that
    lose a letter first (see ``runs``).

    Returns ``word, form, root, n, n_near, form_n``. Null texts have no words, a null key
    counts as an empty one, repeated rows count each time and other columns are not read.
    Texts of any length are read whole. An empty table gives no rows.
    """
    words = store(word_counts(docs, key, text, letters, damaged).where(F.col("n") >= least), "words")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best")).alias("best"))
    near = store(near.select("word", "n", "n_near", F.col("best.near").alias("form"),
                             (-F.col("best.less")).alias("form_n")), "near-words")
    return (near.join(last_forms(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents with their near words and the forms they lead to."""
    return spelling_variants(read_table(spark, folder, "documents"))
