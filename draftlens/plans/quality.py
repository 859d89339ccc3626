"""Rule checks over loaded boards and play-by-play, one row per violation, so a load can
be checked before any analysis reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.schemas import ADP_SNAPSHOTS, PLAYS
from draftlens.sources.tables import distinct_rows, repeated_rows

ROLES = {"passer": "passer_player_id", "rusher": "rusher_player_id",
         "receiver": "receiver_player_id"}


def _row_rule(rows: DataFrame, rule: str, condition) -> DataFrame:
    return rows.where(condition).select(F.lit(rule).alias("rule"), "board_id", "scrape_date", "rk",
                                        "player", F.lit(1).cast("long").alias("n"))


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Repeated rows, board days whose ranks are not 1..m, impossible pick ranges, ADP
    below the earliest pick and names with outer white space. ADP above the latest pick
    is valid, since an undrafted draft counts as pick 281."""
    columns = ADP_SNAPSHOTS.fieldNames()
    copies = (repeated_rows(snapshots.select(*columns), "adp_snapshots")
              .select(F.lit("duplicate_row").alias("rule"), "board_id", "scrape_date", "rk",
                      "player", "n"))
    rows = distinct_rows(snapshots, "adp_snapshots", columns)
    days = (rows.groupBy("board_id", "scrape_date")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("rk").alias("__ranks"),
                 F.min("rk").alias("__lo"), F.max("rk").alias("__hi")))
    gaps = (days.where((F.col("__ranks") != F.col("n")) | (F.col("__lo") != 1)
                       | (F.col("__hi") != F.col("n")))
            .select(F.lit("rank_gap").alias("rule"), "board_id", "scrape_date",
                    F.lit(None).cast("int").alias("rk"), F.lit(None).cast("string").alias("player"),
                    "n"))
    bad_range = ((F.col("min_pick") > F.col("max_pick")) | (F.col("min_pick") < 1)
                 | (F.col("max_pick") > F.col("num_teams") * 20))
    trimmed = F.regexp_replace("player", r"^\s+|\s+$", "")
    return (copies.unionByName(gaps)
            .unionByName(_row_rule(rows, "pick_range", bad_range))
            .unionByName(_row_rule(rows, "adp_below_min", F.col("adp") < F.col("min_pick")))
            .unionByName(_row_rule(rows, "padded_name", F.col("player") != trimmed)))


def validate_plays(plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Repeated plays, plays without a game id, and role ids the roster does not know."""
    columns = PLAYS.fieldNames()
    copies = (repeated_rows(plays.select(*columns), "plays")
              .select(F.lit("duplicate_row").alias("rule"), "game_id", "play_id",
                      F.lit(None).cast("string").alias("detail"), "n"))
    rows = distinct_rows(plays, "plays", ["game_id", "play_id", *ROLES.values()])
    no_game = rows.where(F.col("game_id").isNull()).select(
        F.lit("null_game_id").alias("rule"), "game_id", "play_id",
        F.lit(None).cast("string").alias("detail"), F.lit(1).cast("long").alias("n"))
    credits = F.array(*[F.struct(F.lit(role).alias("detail"), F.col(c).alias("pid"))
                        for role, c in ROLES.items()])
    ids = rows.select("game_id", "play_id", F.explode(credits).alias("__c")).select(
        "game_id", "play_id", "__c.detail", "__c.pid").where(F.col("pid").isNotNull())
    known = roster.select(F.col("player_id").alias("pid")).distinct()
    unknown = ids.join(known, "pid", "left_anti").select(
        F.lit("unknown_player").alias("rule"), "game_id", "play_id", "detail",
        F.lit(1).cast("long").alias("n"))
    return copies.unionByName(no_game).unionByName(unknown)


# DuckDB statements stating what the checks above return.
VALIDATE_SNAPSHOTS_SQL = f"""
with s as (select distinct * from adp_snapshots)
select 'duplicate_row' as rule, board_id, scrape_date, rk, player, count(*) as n
from adp_snapshots group by {", ".join(ADP_SNAPSHOTS.fieldNames())} having count(*) > 1
union all
select 'rank_gap', board_id, scrape_date, null::int, null::varchar, count(*)
from s group by board_id, scrape_date
having count(distinct rk) != count(*) or min(rk) != 1 or max(rk) != count(*)
union all
select 'pick_range', board_id, scrape_date, rk, player, 1 from s
where min_pick > max_pick or min_pick < 1 or max_pick > num_teams * 20
union all
select 'adp_below_min', board_id, scrape_date, rk, player, 1 from s where adp < min_pick
union all
select 'padded_name', board_id, scrape_date, rk, player, 1 from s
where player != regexp_replace(player, '^\\s+|\\s+$', '', 'g')
"""

VALIDATE_PLAYS_SQL = f"""
with s as (select distinct * from plays)
select 'duplicate_row' as rule, game_id, play_id, null::varchar as detail, count(*) as n
from plays group by {", ".join(f'"{c}"' for c in PLAYS.fieldNames())} having count(*) > 1
union all
select 'null_game_id', game_id, play_id, null, 1 from s where game_id is null
union all
select 'unknown_player', game_id, play_id, role, 1 from (
  select game_id, play_id, 'passer' as role, passer_player_id as pid from s union all
  select game_id, play_id, 'rusher', rusher_player_id from s union all
  select game_id, play_id, 'receiver', receiver_player_id from s)
where pid is not null and pid not in (select player_id from roster)
"""
