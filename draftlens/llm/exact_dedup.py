"""Exact duplicate documents by radix partitioning on successive bytes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.common import store
from draftlens.llm.words import bit_set, may_hold
from draftlens.sources.tables import read_table

FIRST_BYTES = 64
GROWTH = 8


def _bytes(start: int, end: int) -> Column:
    """Bytes ``start`` to ``end`` of the text; a null text is an empty one."""
    return F.substring(F.coalesce(F.col("__text"), F.lit("")).cast("binary"), start + 1, end - start)


def _shared(rows: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    """Groups of two or more rows with equal ``keys``, stored with an id for each."""
    grouped = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), *extra)
    return store(grouped.where("__n > 1").withColumn("__next", F.monotonically_increasing_id()),
                 "radix-groups")


def _in_bit_set(rows: DataFrame, column: str, value: Column) -> Column:
    """False where ``value`` is surely not in a column of ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(bit_set(rows, F.xxhash64(column)))

    @F.pandas_udf("boolean")
    def found(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, hashes.to_numpy().view("u8")))

    return found(F.xxhash64(value))


def _split(docs: DataFrame, key: str, text: str, columns: Sequence[str],
           only_kept: bool = False) -> DataFrame:
    """Every row's ``columns`` as ``__c0`` and so on, with ``__keep``, ``__size`` and ``__kept``;
    or just the columns, of the rows that are kept."""
    carried = [f"__c{i}" for i in range(len(columns))]
    source = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"),
                         *[F.col(c).alias(name) for c, name in zip(columns, carried) if c != text])
    output = [F.col("__text").alias(n) if c == text else F.col(n) for c, n in zip(columns, carried)]
    alone = [] if only_kept else [F.col("__key").alias("__keep"), F.lit(1).cast("long").alias("__size"), F.lit(True).alias("__kept")]

    # Most texts share their first bytes with no other. A bit set of those that are shared
    # tells them apart where they lie, so that only the others move.
    heads = source.groupBy(_bytes(0, FIRST_BYTES).alias("__head")).count().where("count > 1")
    opened = source.withColumn("__open", _in_bit_set(heads, "__head", _bytes(0, FIRST_BYTES)))
    done = [opened.where(~F.col("__open")).select(*output, *alone)]
    texts = store(opened.where("__open").drop("__open")
                  .withColumn("__row", F.monotonically_increasing_id()), "radix-texts")
    rows, found = texts.select("__row", F.lit(0).cast("long").alias("__group")), []
    start, step = 0, FIRST_BYTES
    while not rows.isEmpty():
        # Only this step's bytes of rows that are still open meet their groups.
        part = texts.select("__row", "__key", _bytes(start, step).alias("__head"))
        if found:
            part = part.where(_in_bit_set(rows, "__row", F.col("__row")))
        cut = part.join(rows, "__row")
        groups = _shared(cut, ["__group", "__head"], F.max(F.struct("__key", "__row")).alias("__top"))
        split = store(cut.join(groups, ["__group", "__head"], "left").select(
            "__row", "__next", (F.octet_length("__head") < step - start).alias("__ended"),
            F.coalesce(F.col("__top.__key"), F.when(F.col("__next").isNull(), F.col("__key"))).alias("__keep"),
            F.coalesce("__n", F.lit(1)).alias("__size"),
            F.coalesce(F.col("__row") == F.col("__top.__row"), F.lit(True)).alias("__kept")), "radix-split")
        over = F.col("__next").isNull() | F.col("__ended")
        found.append(split.where(over).select("__row", "__keep", "__size", "__kept"))
        rows = split.where(~over).select("__row", F.col("__next").alias("__group"))
        start, step = step, step * GROWTH
    if found and only_kept:
        # Only texts that may be dropped move, to meet the rows that are.
        dropped = reduce(DataFrame.unionAll, found).where(~F.col("__kept")).select("__row")
        marked = texts.withColumn("__open", _in_bit_set(dropped, "__row", F.col("__row")))
        done.append(marked.where(~F.col("__open")).select(*output))
        done.append(marked.where("__open").join(dropped, "__row", "left_anti").select(*output))
    elif found:
        done.append(texts.join(reduce(DataFrame.unionAll, found), "__row")
                    .select(*output, "__keep", "__size", "__kept"))
    return reduce(DataFrame.unionAll, done)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Groups of documents whose texts are the same bytes.

    Documents are split by their first bytes, and each group that still has two or more
    members by the bytes that follow, until it holds one document or its texts have
    ended. Each step takes eight times as many bytes as the last, so long texts need few
    steps, and moves only those bytes of the documents that share all bytes so far. A text
    repeated in a third of all rows is counted before it moves.

    Returns ``key``, ``keep_id`` (the largest key of the group), ``group_size``, ``kept``
    and the ``carry`` columns, one row per input row; a carried column of one of these
    names gives way. A null text is an empty one. Of rows that repeat both key and text,
    one is kept. Null keys sort below all others. An empty table gives no rows.
    """
    result = {"keep_id": "__keep", "group_size": "__size", "kept": "__kept"}
    columns = [key, *[c for c in carry if c not in (key, *result)]]
    return _split(docs, key, text, columns).select(
        F.col("__c0").alias(key), *[F.col(c).alias(name) for name, c in result.items()],
        *[F.col(f"__c{i}").alias(c) for i, c in enumerate(columns) if i])


def distinct_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the largest key."""
    return _split(docs, key, text, docs.columns, only_kept=True).select(
        *[F.col(f"__c{i}").alias(c) for i, c in enumerate(docs.columns)])


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate group of every document, with the SHA-256 of its text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text",
        F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("text_sha256"))
    return exact_duplicates(docs, carry=("text_sha256",))
