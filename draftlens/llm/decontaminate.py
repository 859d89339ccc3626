"""Benchmark items inside training documents, by MinHash containment search.

Containment is the share of an item's word shingles that a document has. The smallest
hash of an item's shingles, and the second smallest, and so on, are in a document with
that same share as their chance. So an item's sketch is its smallest hashes: as many as
its size class needs for one of them to be in every document that has enough of the item.
Unlike a comparison of two sketches, this does not weaken as the document grows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import sized_join, store
from draftlens.operators.ranking import null_safe_join
from draftlens.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# A letter, with its marks, of a script that is written without spaces between words. All of
# them come after U+0E00, which is quicker to test than scripts.
_UNSPACED = (r"([\u0e00-\x{3ffff}&&\p{L}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsBopomofo}\p{IsYi}\p{IsThai}\p{IsLao}"
             r"\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}\p{IsJavanese}\p{IsBalinese}]]\p{M}*)")


def _words(text: Column) -> Column:
    """Lower-case words: runs of letters, marks and digits.

    In scripts written without spaces, such as Chinese or Thai, each letter is a word.
    """
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{M}\p{N}]+"), "")


def _per_shingle(words: Column, lengths: Sequence[int], value: Callable[[Column], Column]) -> Column:
    """``value`` of each run of as many words as one of ``lengths`` says, in one array."""
    def runs(length: int) -> Column:
        starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - (length - 1)))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                           lambda i: value(F.slice(words, i, length)))

    return F.concat(*map(runs, lengths))


def _shingles(words: Column, lengths: Sequence[int]) -> Column:
    return F.array_distinct(_per_shingle(words, lengths, lambda s: F.array_join(s, " ")))


def item_sketches(items: DataFrame, least: float) -> DataFrame:
    """``hash, item`` for the smallest hashes of each item (columns ``item``, ``shingles``).

    Items are put in size classes that double. A document with a share ``least`` of n
    shingles lacks at most (1 - ``least``) n, so one hash more than that, for the largest n of
    the class, cannot all be missing.
    """
    size = F.size("shingles")
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(size)))
    wanted = (F.floor(largest * (1 - least) + 1e-9) + 1).cast("int")
    sketch = F.slice(F.array_sort(F.array_distinct(
        F.transform("shingles", lambda s: F.xxhash64(F.split(s, " "))))), 1, wanted)
    return items.select("item", F.explode(sketch).alias("hash"))


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text",
               words: int = SHINGLE_WORDS, least: float = MIN_CONTAINMENT) -> DataFrame:
    """Items of which a document contains at least a share ``least`` of the word shingles.

    Returns ``key``, ``item_key``, ``shared``, ``shingles`` and ``containment``, one row per
    document key and item. Candidates come from the items' sketches and are confirmed on
    the shingles themselves. An item with fewer than ``words`` words is one shingle of its
    own length, so it is found wherever a document has the same words in a row. Null texts
    and texts without words match nothing.
    Rows that repeat a key count as one document if their texts are the same, and give
    their best match otherwise.
    """
    told = items.select(F.col(item_key).alias("item"), _words(F.col(item_text)).alias("words"))
    short = F.when(F.size("words") < words, F.array(F.array_join("words", " ")))
    targets = store(told.where(F.size("words") > 0).select(
        "item", F.least(F.size("words"), F.lit(words)).alias("length"),
        F.coalesce(short, _shingles(F.col("words"), [words])).alias("shingles")), "items")
    # Only lengths that some item has are looked up: mostly one, at most ``words``.
    lengths = sorted(r.length for r in targets.select("length").distinct().collect()) or [words]
    sketches = store(item_sketches(targets, least), "item-sketches")
    source = docs.select(F.col(key).alias("doc"), _words(F.col(text)).alias("words"))
    hashed = source.select("doc", F.explode(
        _per_shingle(F.col("words"), lengths, F.xxhash64)).alias("hash"))
    candidates = store(sized_join(hashed, sketches, ["hash"]).select("doc", "item").distinct(),
                       "candidates")
    suspects = store(candidates.select("doc").distinct(), "suspects")
    suspected = sized_join(source, suspects, ["doc"], "left_semi").select(
        "doc", _shingles(F.col("words"), lengths).alias("own"))
    pairs = null_safe_join(sized_join(candidates, targets, ["item"]), suspected, ["doc"])
    shared = F.size(F.array_intersect("own", "shingles"))
    return (pairs.select("doc", "item", shared.alias("shared"), F.size("shingles").alias("shingles"))
            .where(F.col("shared") >= F.col("shingles") * least - 1e-9)
            .groupBy("doc", "item").agg(F.max("shared").alias("shared"),
                                        F.max("shingles").alias("shingles"))
            .select(F.col("doc").alias(key), F.col("item").alias(item_key), "shared", "shingles",
                    (F.col("shared") / F.col("shingles")).alias("containment")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
