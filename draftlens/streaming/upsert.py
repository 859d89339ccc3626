"""The shared shape of the incremental jobs: keep what arrived, recompute what it touched.

All that arrives in one run is handled as one batch. It is first written to a *store* under
its own ``batch_id`` partition, so a batch replayed after a failure overwrites itself instead
of adding copies. The handler then finds the units the batch touched (board days, or buckets of games), recomputes
those units from everything stored with the same batch functions the one-off jobs use,
and overwrites just their partitions in the *target*. Restarting from the checkpoint,
or replaying a batch, therefore leaves the same target.

Where results add up, a batch stores only what it adds, and a unit is the sum of what its
batches added; the rows that arrived are then read again only to tell repeats.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark import StorageLevel

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

# Batches handed to a handler, up to which micro-batch, and whether it has finished.
HANDLED = StructType([StructField("upto", LongType()), StructField("done", BooleanType())])


def write_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrites the partitions that ``rows`` fill; others stay.

    Rows are first brought together by partition, so that each gets one file, or several of
    even size where it is large, and not one from every task.
    """
    (rows.hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def store_batch(batch: DataFrame, store: str, partition_by: Sequence[str], batch_id: int) -> None:
    """Keeps one micro-batch under ``batch_id``, replacing that batch if it is replayed."""
    write_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), store,
                     [*partition_by, "batch_id"])


def store_sorted(batch: DataFrame, store: str, key: str, batch_id: int) -> None:
    """Keeps one micro-batch like ``store_batch``, in files that each hold a range of ``key``.

    A later read of a few keys then skips most files by their statistics, without a folder
    for each key.
    """
    (batch.repartitionByRange(key).sortWithinPartitions(key)
     .write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}"))


def replace_slices(rows: DataFrame, target: str, partition_by: Sequence[str],
                   slices: Sequence[tuple]) -> None:
    """Makes the target's partitions ``slices`` hold exactly ``rows``; others stay.

    Spark's partition overwrite leaves alone a partition for which no row comes, so those
    of ``slices`` that still hold rows are overwritten one by one with an empty table.
    """
    keys = list(partition_by)
    spark = rows.sparkSession
    with persisted(rows) as found:
        write_partitions(found, target, keys)
        filled = {tuple(r) for r in found.select(*keys).distinct().collect()} if slices else set()
    stale = set(slices) - filled
    if stale:
        held = read_target(spark, target, rows.schema).select(*keys).distinct().collect()
        stale &= {tuple(r) for r in held}
    empty = spark.createDataFrame([], rows.drop(*keys).schema)
    for values in stale:
        folder = "/".join(f"{k}={v}" for k, v in zip(keys, values))
        empty.write.mode("overwrite").parquet(f"{target}/{folder}")


@contextlib.contextmanager
def persisted(batch: DataFrame) -> Iterator[DataFrame]:
    """Keeps a batch cached (memory, spilling to disk) while a handler uses it several
    times; a lost block is recomputed from the batch's stored files."""
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield batch
    finally:
        batch.unpersist()


def run_until_caught_up(stream: DataFrame, work: str,
                        handler: Callable[[DataFrame, int], None]) -> None:
    """Takes in everything available now, then hands it all to ``handler`` as one batch.

    Micro-batches are only stored as they arrive. A unit that many of them touch is so
    recomputed once a run, and not once for each. The checkpoint lets the next run start
    where this one ended. A batch whose handler was stopped is handed on again first, with
    the same rows and id.
    """
    spark = stream.sparkSession
    arrived, log = f"{work}/arrived", f"{work}/handled"
    schema = StructType([*stream.schema, StructField("batch_id", LongType())])

    def note(upto: int, done: bool) -> None:
        spark.createDataFrame([(upto, done)], HANDLED).coalesce(1).write.mode("append").parquet(log)

    def hand_on(after: int, upto: int) -> None:
        rows = read_target(spark, arrived, schema).where(F.col("batch_id").between(after + 1, upto))
        handler(rows.drop("batch_id"), upto)
        note(upto, True)

    done, begun = read_target(spark, log, HANDLED).agg(
        F.max(F.when(F.col("done"), F.col("upto"))), F.max("upto")).first()
    done = -1 if done is None else done
    if begun is not None and begun > done:
        hand_on(done, begun)
        done = begun
    query = (stream.writeStream
             .foreachBatch(lambda batch, i: batch.write.mode("overwrite").parquet(f"{arrived}/batch_id={i}"))
             .option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    last = (read_target(spark, arrived, schema).where(F.col("batch_id") > done)
            .agg(F.max("batch_id")).first()[0])
    if last is not None:
        note(last, False)
        hand_on(done, last)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store)


def read_earlier(spark: SparkSession, store: str, schema: StructType, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` left in ``store``; nothing before the first of them.

    A replayed batch therefore sees the same rows as it did the first time.
    """
    return (read_target(spark, store, StructType([*schema, StructField("batch_id", LongType())]))
            .where(F.col("batch_id") < batch_id).drop("batch_id"))


def read_target(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The target table read back with its schema; empty while no batch has written rows."""
    try:
        return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
