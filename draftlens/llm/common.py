"""Helpers shared by the corpus operators: stored intermediate tables, joins whose small
side is measured before it is broadcast, and the share of documents held out of training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.operators.ranking import null_safe_join
from draftlens.session import new_work_dir

# The largest table that is broadcast, in bytes of its values.
BROADCAST_BYTES = 16 << 20


# Documents handed to a Python worker at once; some of them are long.
BATCH_ROWS = 1000


def short_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session's Arrow batches cut to ``BATCH_ROWS`` rows.

    This bounds the memory of workers that read whole texts. It holds for later queries
    of the session too; a smaller setting stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return df


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps read files instead of recomputing, also after executors are lost, and
    values such as row ids stay as they were first written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def value_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df``; nested values count as their JSON text."""
    size = F.lit(16)
    for field in df.schema:
        column, kind = F.col(field.name), field.dataType.typeName()
        if kind in ("array", "map", "struct"):
            column, kind = F.to_json(F.struct(column)), "string"
        size += F.coalesce(F.octet_length(column), F.lit(0)) if kind in ("string", "binary") else 8
    return df.agg(F.sum(size.cast("long"))).first()[0] or 0


def sized_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
               most: int = BROADCAST_BYTES) -> DataFrame:
    """Join on ``keys`` (null matches null), broadcasting ``right`` only if it is small.

    ``right`` must be a stored table; its values are measured first. Above ``most`` bytes
    both sides are shuffled, where adaptive execution splits skewed keys.
    """
    small = value_bytes(right) <= most
    return null_safe_join(left, F.broadcast(right) if small else right, keys, how)


def held_out(key: Column, folds: int = 5, fold: int = 0) -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))
