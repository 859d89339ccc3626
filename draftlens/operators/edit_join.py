"""Joining texts that are a few edits apart, without comparing all pairs.

Two texts at most k edits apart become equal when at most k characters are deleted from
each. So each text is indexed under every form it takes with up to k deletions, and only
texts that share a form are compared. Long texts have too many such forms. They are cut
into k + 1 segments instead, of which k edits leave one whole, at most k places away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts with more characters are looked up by segments.
LONGEST_DELETED = 24


def _by_deletion(texts: DataFrame, name: str, most: int) -> DataFrame:
    """Each text with the hashes of all forms it takes with up to ``most`` characters deleted."""
    end = F.length(name) + 1
    forms = texts.select(name, F.lit("").alias("__kept"), F.lit(1).alias("__next"))
    for _ in range(most):
        # Where the next character is deleted; the place after the end deletes none.
        places = F.sequence(F.least(F.col("__next"), end), end)
        forms = forms.select("*", F.explode(places).alias("__place")).select(
            name, F.concat("__kept", F.substring(F.col(name), F.col("__next"), F.col("__place") - F.col("__next")))
            .alias("__kept"), (F.col("__place") + 1).alias("__next"))
    form = F.concat("__kept", F.substring(F.col(name), F.col("__next"), end))
    return forms.select(name, F.xxhash64(form).alias("__form"))


def _segment(text: Column, length: Column, part: Column, most: int, shift: Column | int = 0) -> Column:
    """Segment ``part`` of a text of ``length`` characters, hashed with its place."""
    begin, end = (F.floor(length * p / (most + 1)).cast("int") for p in (part, part + 1))
    # A start before the text would count from its end.
    inside = begin + shift >= 0
    return F.when(inside, F.xxhash64(length, part, F.substring(text, begin + shift + 1, end - begin)))


def _by_segment(texts: DataFrame, name: str, most: int) -> DataFrame:
    parts = texts.select(name, F.explode(F.sequence(F.lit(0), F.lit(most))).alias("__part"))
    return parts.select(name, _segment(F.col(name), F.length(name), F.col("__part"), most).alias("__form"))


def _segments_sought(texts: DataFrame, name: str, most: int) -> DataFrame:
    """Where a segment of a text up to ``most`` characters shorter or longer may lie."""
    steps = F.sequence(F.lit(-most), F.lit(most))
    sought = (texts.select(name, F.explode(steps).alias("__more"))
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("__part"))
              .select("*", F.explode(steps).alias("__shift")))
    return sought.select(name, _segment(F.col(name), F.length(name) + F.col("__more"), F.col("__part"),
                                        most, F.col("__shift")).alias("__form")).where("__form is not null")


def _spread(texts: DataFrame) -> DataFrame:
    """``texts`` over all shuffle partitions, since each of them grows to hundreds of forms."""
    return texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), *texts.columns)


def edit_distance_join(left: DataFrame, right: DataFrame, most: int) -> DataFrame:
    """Pairs of texts at most ``most`` edits apart: ``left``, ``right``, ``distance``.

    Each side has one column of distinct, non-null texts. An edit inserts, deletes or
    replaces one character.
    """
    a, b = _spread(left.toDF("left")), _spread(right.toDF("right"))
    short = F.length("left") <= LONGEST_DELETED
    # A text has hundreds of forms, but Spark judges their size by the texts alone. It would
    # broadcast them all, so the joins are told to sort and merge.
    found = [_by_deletion(a.where(short), "left", most).hint("merge").join(
        _by_deletion(b.where(F.length("right") <= LONGEST_DELETED + most), "right", most), "__form")]
    found.append(_segments_sought(a.where(~short), "left", most).hint("merge").join(
        _by_segment(b.where(F.length("right") > LONGEST_DELETED - most), "right", most), "__form"))
    pairs = reduce(DataFrame.unionAll, [f.select("left", "right").distinct() for f in found])
    distance = F.levenshtein("left", "right", most)
    return pairs.withColumn("distance", distance).where("distance >= 0")
