"""Row numbers over large partitions without moving a whole partition into one task.

A plain ``row_number().over(Window.partitionBy(board))`` sends every row of a board to one
task; one board may hold a third of the data. Here the ordering is split on a *bucket*
column that is monotone in the sort order (the leading sort key, or a coarse function of
it). Rows are numbered inside each (partition, bucket) window, and each bucket is shifted
by the number of rows in the buckets before it, taken from a small count table. The
count table has one row per (partition, bucket), so its window stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.session import new_work_dir


def _order(c: Column, descending: bool, nulls_last: bool) -> Column:
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key; keeps the left's keys."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys]
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in keys])


def bucketed_row_number(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                        bucket: Column, name: str, *, descending: bool = False,
                        nulls_last: bool = False, kind: str = "int") -> DataFrame:
    """Add ``name`` = 1..n within ``partition_by`` in ``order_by`` order.

    ``bucket`` must never decrease along the ordering (never increase when
    ``descending``), with its nulls placed as ``nulls_last`` says, e.g. the leading sort
    key itself. Rows that tie on the whole ordering get distinct, arbitrary numbers, so
    give a total order when the result must be deterministic. ``kind`` is the type of
    ``name``; pass ``long`` where a partition may hold more than 2^31 rows.
    """
    parts = list(partition_by)
    b = "__bucket"
    with_bucket = df.withColumn(b, bucket)
    counts = with_bucket.groupBy(*parts, b).agg(F.count(F.lit(1)).alias("__n"))
    before = (Window.partitionBy(*parts)
              .orderBy(_order(F.col(b), descending, nulls_last))
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*parts, b, F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    inner = Window.partitionBy(*parts, b).orderBy(*order_by)
    numbered = with_bucket.withColumn(name, F.row_number().over(inner))
    joined = null_safe_join(numbered, offsets, [*parts, b])
    return (joined.withColumn(name, (F.col(name) + F.col("__offset")).cast(kind))
            .drop(b, "__offset"))


def row_number_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                      name: str) -> DataFrame:
    """Plain windowed row number, for partitions bounded by the data model (a few rows)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def positions_in_order(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add ``name`` = 0-based position of each row when all rows are sorted by ``order_by``.

    Rows are dealt out by ranges of the ordering, sorted within them and stored beneath the
    shared checkpoint folder. A row's position is its place in its range plus the rows of all
    ranges before. Only one count for each range reaches the driver. However few values the
    leading column has, the ranges are even, since they are cut on the whole ordering.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "sorted")
    # This number holds the range in its upper bits and the place in the range in the lower 33.
    (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
     .withColumn("__place", F.monotonically_increasing_id()).write.parquet(path))
    rows = (spark.read.schema(df.schema.add("__place", "long")).parquet(path)
            .withColumn("__range", F.shiftright("__place", 33)))
    before, offsets = 0, []
    for number, n in sorted(rows.groupBy("__range").count().collect()):
        offsets.append((number, before))
        before += n
    offsets = spark.createDataFrame(offsets, "__range long, __before long")
    place = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(offsets, "__range").withColumn(name, place + F.col("__before"))
            .select(*df.columns, name))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order_by`` (ascending struct order).

    Written as ``min`` of a struct, which aggregates partially before the shuffle, so a
    key with very many rows costs no more than any other. ``order_by`` entries are
    compared left to right, nulls first; wrap a column as ``isNull()`` first to put its
    nulls last.
    """
    rest = [c for c in df.columns if c not in keys]
    fields = [e.alias(f"__o{i}") for i, e in enumerate(order_by)]
    packed = F.struct(*fields, *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("__first"))
            .select(*keys, *[F.col(f"__first.{c}").alias(c) for c in rest])
            .select(*df.columns))
