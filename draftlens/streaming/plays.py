"""Game box scores kept current while play-by-play streams in.

Plays, and the box scores made from them, are stored batch by batch. A batch computes anew
the games it carries, from all their stored plays; the last stored version of a game counts.
The target is partitioned by the season and week that begin a game id. A batch rewrites the
weeks of its own games and of games whose team game number changes: a game seen for the
first time shifts the numbers of that team's later games. Those weeks are put together from
stored box scores, so no play of an untouched game is read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.ranking import null_safe_join
from draftlens.plans.scoring import (EXCLUDED_GAMES, LOADED_COLUMNS, MAX_WEEK, SEASONS,
                                     game_box_score, team_game_numbers)
from draftlens.schemas import COPY_KEYS
from draftlens.sources.tables import distinct_rows
from draftlens.streaming.upsert import (persisted, read_store, read_target, run_until_caught_up,
                                        store_sorted, write_partitions)

STORED = sorted(set(LOADED_COLUMNS) | set(COPY_KEYS["plays"]))
TEAM_GAME = ["season", "game_id", "posteam"]


def game_week(game_id: str = "game_id") -> Column:
    """Season and week as a game id begins with them; all games without an id share one value."""
    return F.coalesce(F.substring_index(F.col(game_id), "_", 2), F.lit("none"))


def _touched_weeks(games: DataFrame, batch_id: int) -> list[str]:
    """Weeks to rewrite for one batch: those of its own games, and of later games of every team
    that gained a game not seen in earlier batches (their game numbers shift).

    ``games`` is the small table of (season, game, team, week) rows kept per batch."""
    own = games.where(F.col("batch_id") == batch_id)
    earlier = games.where(F.col("batch_id") < batch_id)
    new_games = (own.where(F.col("posteam").isNotNull())
                 .join(earlier.select(*TEAM_GAME), TEAM_GAME, "left_anti")
                 .groupBy("season", "posteam").agg(F.min("week").alias("__from")))
    shifted = (earlier.join(new_games, ["season", "posteam"])
               .where(F.col("week") >= F.col("__from")).select("game_week"))
    return sorted(r[0] for r in own.select("game_week").union(shifted).distinct().collect())


def stream_game_box_score(spark: SparkSession, plays: DataFrame, roster: DataFrame, work: str,
                          seasons: Sequence[int] | None = SEASONS, max_week: int = MAX_WEEK,
                          excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """Streams plays into ``<work>/game_box_score`` and returns the target read back."""
    store, target = f"{work}/play_store", f"{work}/game_box_score"
    game_store, box_store = f"{work}/game_store", f"{work}/box_store"

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("week") <= max_week)
        if seasons is not None:
            kept = kept.where(F.col("season").isin(list(seasons)))
        with persisted(kept.select(*STORED).withColumn("game_week", game_week())) as rows:
            if not rows.isEmpty():
                update(rows, batch_id)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store_sorted(batch, store, "game_week", batch_id)
        # One row per team and game seen in this batch: the numbering input.
        store_sorted(batch.groupBy(*TEAM_GAME, "game_week").agg(F.min("week").alias("week")),
                     game_store, "game_week", batch_id)
        # A batch that is replayed must not see what later batches stored.
        games = read_store(spark, game_store).where(F.col("batch_id") <= batch_id)
        own = games.where(F.col("batch_id") == batch_id).select("game_id", "game_week").distinct()
        weeks = [r[0] for r in own.select("game_week").distinct().collect()]
        stored = (read_store(spark, store)
                  .where((F.col("batch_id") <= batch_id) & F.col("game_week").isin(weeks)))
        played = distinct_rows(null_safe_join(stored, own.select("game_id"), ["game_id"], "left_semi"),
                               "plays", LOADED_COLUMNS)
        box = game_box_score(played, roster, excluded).drop("__half", "__full", "game_num")
        store_sorted(box.withColumn("game_week", game_week()), box_store, "game_week", batch_id)

        touched = F.col("game_week").isin(_touched_weeks(games, batch_id))
        latest = games.where(touched).groupBy("game_id").agg(F.max("batch_id").alias("batch_id"))
        current = null_safe_join(read_store(spark, box_store).where(touched), latest,
                                 ["game_id", "batch_id"], "left_semi").drop("batch_id")
        numbers = team_game_numbers(games).withColumn("game_num", F.col("game_num").cast("int"))
        write_partitions(null_safe_join(current, numbers, TEAM_GAME, "left"), target, ["game_week"])

    run_until_caught_up(plays, work, handle)
    # The published columns, from the batch job's plan over no plays.
    empty = spark.createDataFrame([], plays.schema).select(*LOADED_COLUMNS)
    schema = game_box_score(empty, roster, excluded).drop("__half", "__full").schema
    return read_target(spark, target, schema)
