"""Assignment of records to weighted shards by rendezvous hashing."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.ranking import bucketed_row_number
from draftlens.sources.tables import read_table

SHARDS = 8
# Rows numbered together in one window group.
SLOT_GROUP_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard whose score for ``key`` is highest.

    Each shard draws a number u in (0, 1) from a hash of the key and the shard's index,
    and scores -weight / ln(u). A shard wins keys in proportion to its weight. Appending
    a shard leaves the other scores as they were, so keys only move into the new one. A
    null key is a key like any other; shards of weight 0 get nothing.
    """
    scores = []
    for shard, weight in enumerate(weights):
        if weight <= 0:
            continue
        # 52 high bits of the hash, centred in their cell, give 0 < u < 1 exactly.
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
        u = (bits.cast("double") + 0.5) / float(1 << 52)
        scores.append(F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"),
                               F.lit(-shard).alias("shard")))
    return (-F.array_max(F.array(*scores))["shard"]).cast("int")


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place 0..n-1 within its shard.

    Slots follow a hash of the key and are numbered in groups of bounded size, so no
    shard passes through one task. Repeated keys share a shard and get slots of their
    own. Existing columns named ``shard`` or ``slot`` are replaced. An empty table gives
    an empty result.
    """
    groups = max(1, records.count() // (SLOT_GROUP_ROWS * max(1, len(weights))))
    bits = max(1, math.ceil(math.log2(groups + 1)))
    rest = records.drop("shard", "slot")
    spread = F.xxhash64(F.col(key), F.lit("slot"))
    placed = rest.withColumns({"shard": rendezvous_shard(F.col(key), weights),
                               "__spread": spread})
    numbered = bucketed_row_number(placed, ["shard"], [F.col("__spread"), F.col(key)],
                                   F.shiftright("__spread", 64 - bits), "slot",
                                   kind="long")
    return numbered.withColumn("slot", F.col("slot") - 1).drop("__spread")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of eight equal ones, and its shard if there were nine.

    ``size`` is the text's UTF-8 length plus one and ``text_crc32`` its checksum; a null
    text counts as empty.
    """
    docs = read_table(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"))
    return (assign_shards(records, "doc_id", [1.0] * SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                    rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard")))
