"""Incremental board-day tables: captured pages, landed CSV lines and raw draft picks
streamed into date-partitioned board tables.

All three keep whole board days consistent. For pages and files, a store is partitioned by
day and a hash bucket of the board, a batch touches the (day, bucket) slices it carries, and
those slices are recomputed from the store and overwritten in the target, which is
partitioned the same way. Picks add up, so each batch stores what it adds to a board day. A
late item therefore replaces its own day, never mixing old and new rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType)

from draftlens.operators.ranking import null_safe_join
from draftlens.plans import collection
from draftlens.plans.picks import board_from_sums, player_sums
from draftlens.schemas import ADP, BOARD_ROW
from draftlens.sources import landed
from draftlens.sources.tables import distinct_rows
from draftlens.streaming.upsert import (persisted, read_earlier, read_store, read_target,
                                        replace_slices, run_until_caught_up, store_batch,
                                        store_sorted, write_partitions)

# Boards are spread over this many buckets inside each day partition.
BOARD_BUCKETS = 16
SLICE = ["scrape_date", "board_bucket"]
BOARD_DAY = ["board_id", "draft_date"]
STORED_PICK = [*BOARD_DAY, "draft_id", "pick", "player", "team", "position"]


def board_bucket(board_id: str | Column = "board_id") -> Column:
    c = F.col(board_id) if isinstance(board_id, str) else board_id
    return F.pmod(F.xxhash64(c), F.lit(BOARD_BUCKETS)).cast("int")


def _slices(df: DataFrame, day: str) -> list[tuple]:
    """(day, bucket) slices one micro-batch touches: bounded by days × buckets."""
    return [tuple(r) for r in df.select(day, "board_bucket").distinct().collect()]


def _in_slices(df: DataFrame, day: str, slices: list[tuple]) -> DataFrame:
    days = sorted({d for d, _ in slices})
    chosen = F.struct(F.col(day), F.col("board_bucket")).isin(
        [F.struct(F.lit(d), F.lit(b)) for d, b in slices])
    return df.where(F.col(day).isin(days)).where(chosen)


def _board_day_handler(store: str, target: str, day: str,
                       recompute: Callable[[DataFrame], DataFrame],
                       on_batch: Callable[[DataFrame, int], None] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as rows:
            update(rows, batch_id)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumn("board_bucket", board_bucket())
        store_batch(keyed, store, [day, "board_bucket"], batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)
        slices = _slices(keyed, day)
        if not slices:
            return
        stored = _in_slices(read_store(spark, store), day, slices).drop("batch_id")
        rows = recompute(stored.drop("board_bucket"))
        replace_slices(rows.withColumn("board_bucket", board_bucket()), target, SLICE, slices)
    return handle


def read_board_target(spark: SparkSession, target: str) -> DataFrame:
    return read_target(spark, target, BOARD_ROW)


PICK_BOARD = StructType([StructField(n, t) for n, t in [
    ("board_id", LongType()), ("scrape_date", DateType()), ("rk", IntegerType()),
    ("player", StringType()), ("team", StringType()), ("position", StringType()),
    ("adp", ADP), ("min_pick", IntegerType()), ("max_pick", IntegerType()),
    ("picks", LongType())]])


def ingest_pages_incremental(spark: SparkSession, pages: DataFrame, work: str) -> DataFrame:
    """Streams captured pages into ``<work>/boards``; a page captured later for a day
    already loaded replaces that day whole, also when it lists nobody. Pages are parsed once,
    on arrival, and stored as typed rows. Page status rows go to
    ``<work>/page_status``. Returns the target read back."""
    store, target, status_path = f"{work}/page_store", f"{work}/boards", f"{work}/page_status"

    def statuses(batch: DataFrame, batch_id: int) -> None:
        (collection.status_from_parsed(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(status_path))

    def recompute(stored: DataFrame) -> DataFrame:
        return collection.rows_from_parsed(stored.dropDuplicates(["page_id"]))

    handler = _board_day_handler(store, target, "scrape_date", recompute, statuses)
    run_until_caught_up(collection.parsed_pages(pages), work, handler)
    return read_board_target(spark, target)


def ingest_files_incremental(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Streams landed CSV lines into ``<work>/boards``; a later landing of a board day
    replaces it. Rejected lines go to ``<work>/rejects``.

    A batch parses again every file landed on the days it touches, so a file counts once all
    its lines have arrived. Its rows belong to the board day that the lines themselves give,
    whatever the file is called.
    """
    store, accepted, target = f"{work}/line_store", f"{work}/accepted", f"{work}/boards"

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("landed_day", F.to_date("landed_at"))
        days = [r[0] for r in dated.select("landed_day").distinct().collect()]
        if not days:
            return
        store_batch(dated, store, ["landed_day"], batch_id)
        landed_lines = (read_store(spark, store).where(F.col("landed_day").isin(days))
                        .dropDuplicates(["file_name", "line_no"]))
        with persisted(landed.parse_lines(landed_lines)) as parsed:
            dated = parsed.withColumn("landed_day", F.to_date("landed_at"))
            rejects = dated.where("reason is not null").select(
                "file_name", "line_no", "board_id", "line", "reason", "landed_day")
            replace_slices(rejects, f"{work}/rejects", ["landed_day"], [(d,) for d in days])
            good = dated.where("reason is null").withColumn("board_bucket", board_bucket())
            # Accepted lines only grow in number, so overwriting their partitions is enough.
            replace_slices(good, accepted, [*SLICE, "landed_day"], [])
            slices = _slices(good, "scrape_date")
        if slices:
            stored = _in_slices(read_store(spark, accepted), "scrape_date", slices)
            rows = landed.board_rows_from_lines(stored)
            replace_slices(rows.withColumn("board_bucket", board_bucket()), target, SLICE, slices)

    run_until_caught_up(lines, work, handle)
    return read_board_target(spark, target)


def picks_stream_daily_board(spark: SparkSession, picks: DataFrame, work: str) -> DataFrame:
    """Streams raw draft picks into daily ADP boards at ``<work>/boards``.

    Each batch stores the sums that its new picks add to a board day, and a board day is
    made from the sums of all batches. So a pick recorded late rewrites its own board day
    alone. Picks stored earlier are read only for the days a batch touches, to leave out
    rows that repeat and drafts already counted. Returns the target read back.
    """
    store, sums, target = f"{work}/pick_store", f"{work}/pick_sums", f"{work}/boards"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with persisted(distinct_rows(batch, "draft_picks", STORED_PICK)) as arrived:
            days = [r[0] for r in arrived.select("draft_date").distinct().collect()]
            if not days:
                return
            earlier = (read_earlier(spark, store, arrived.schema, batch_id)
                       .where(F.col("draft_date").isin(days)))
            with persisted(null_safe_join(arrived, earlier, STORED_PICK, "left_anti")) as new:
                store_sorted(new, store, "draft_date", batch_id)
                drafts = (new.select(*BOARD_DAY, "draft_id").distinct()
                          .join(earlier, [*BOARD_DAY, "draft_id"], "left_anti")
                          .groupBy(*BOARD_DAY).agg(F.count(F.lit(1)).alias("drafts")))
                # The rows without a player carry the number of drafts.
                added = player_sums(new, BOARD_DAY).unionByName(drafts, allowMissingColumns=True)
                store_sorted(added, sums, "draft_date", batch_id)
            touched = arrived.select(*BOARD_DAY).distinct()
            known = (read_earlier(spark, sums, added.schema, batch_id + 1)
                     .where(F.col("draft_date").isin(days)).join(touched, BOARD_DAY, "left_semi"))
            players = (known.where("player is not null")
                       .groupBy(*BOARD_DAY, "player", "team", "position")
                       .agg(F.sum("picks").alias("picks"), F.sum("pick_sum").alias("pick_sum"),
                            F.min("min_pick").alias("min_pick"), F.max("max_pick").alias("max_pick")))
            counts = known.where("player is null").groupBy(*BOARD_DAY).agg(F.sum("drafts").alias("drafts"))
            board = board_from_sums(players, counts, BOARD_DAY)
            write_partitions(board.withColumnRenamed("draft_date", "scrape_date"), target,
                             ["scrape_date", "board_id"])

    run_until_caught_up(picks, work, handle)
    return read_target(spark, target, PICK_BOARD)
