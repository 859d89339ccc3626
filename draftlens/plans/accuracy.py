"""How well boards predicted outcomes: per-day Pearson correlation of board rank with
season finish rank, its smoothed curve, value gaps, and the name matching behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.expr import normalize_name
from draftlens.operators.band import loess_band
from draftlens.operators.edit_join import edit_distance_join
from draftlens.operators.ranking import bucketed_row_number
from draftlens.operators.stats import (loess_curve, loess_curve_sql, pearson_exact,
                                      pearson_exact_sql)
from draftlens.plans.boards import DAILY_BOARD_RANK_SQL, RANK_BUCKET, board_rows, daily_board_rank
from draftlens.plans.scoring import (EXCLUDED_GAMES, MAX_WEEK, SEASON_RESULTS_SQL, SEASONS,
                                     season_results)
from draftlens.sources.tables import distinct_rows

# Team defences have no roster entry and are left out of accuracy work.
DEFENCE = "TDSP"


def finish_ranks(plays: DataFrame, roster: DataFrame, seasons: Sequence[int] | None = SEASONS,
                 max_week: int = MAX_WEEK, excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """Full-PPR season finish of every player, keyed by roster full name."""
    return season_results(plays, roster, "full_ppr", seasons, max_week, excluded)


def adp_accuracy(snapshots: DataFrame, results: DataFrame,
                 aliases: dict[str, str] | None = None) -> DataFrame:
    """Pearson correlation of board rank and finish rank per board, day and board
    position, over names matched exactly after normalisation; namesakes add pairs."""
    ranked = (daily_board_rank(snapshots).where(F.col("position") != DEFENCE)
              .withColumn("__name", normalize_name("player", aliases)))
    finish = results.where(F.col("full_player_name").isNotNull()).select(
        F.col("full_player_name").alias("__name"), F.col("rank").alias("__finish"))
    pairs = ranked.join(finish, "__name", "left")
    return pairs.groupBy("board_id", "scrape_date", "position").agg(
        pearson_exact(F.col("board_rank"), F.col("__finish")).alias("estimate"))


def accuracy_curve(accuracy: DataFrame, span: float = 0.75, grid: int = 80) -> DataFrame:
    """LOESS curve of the correlation over the summer per board and position; only
    estimates in [0, 1] are used, x is the date as days since 1970-01-01."""
    points = (accuracy.where(F.col("estimate").between(0, 1))
              .withColumn("__day", F.datediff("scrape_date", F.lit("1970-01-01").cast("date"))))
    return loess_curve(points, ["board_id", "position"], "__day", "estimate", span, grid)


def accuracy_band(accuracy: DataFrame, span: float = 0.75, grid: int = 80,
                  level: float = 0.95) -> DataFrame:
    """The accuracy curve with its pointwise confidence band (standard error and the
    lower and upper bounds at ``level``), per board and position."""
    points = (accuracy.where(F.col("estimate").between(0, 1))
              .withColumn("__day", F.datediff("scrape_date", F.lit("1970-01-01").cast("date"))))
    return loess_band(points, ["board_id", "position"], "__day", "estimate", span, grid, level)


def unmatched_board_names(snapshots: DataFrame, roster: DataFrame,
                          aliases: dict[str, str] | None = None) -> DataFrame:
    """Board players whose normalised name equals no roster full name."""
    names = roster.where(F.col("full_player_name").isNotNull()).select(
        F.col("full_player_name").alias("normalized")).distinct()
    players = (snapshots.where(F.col("position") != DEFENCE)
               .groupBy("board_id", "player")
               .agg(F.count_distinct("scrape_date").alias("days"))
               .withColumn("normalized", normalize_name("player", aliases)))
    return (players.join(names, "normalized", "left_anti")
            .select("board_id", "player", "normalized", "days"))


def _comparison_form(name: str) -> Column:
    """Letters and digits of a name in lower case, so that only spelling counts."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def suggest_name_aliases(snapshots: DataFrame, roster: DataFrame, max_distance: int = 3) -> DataFrame:
    """The roster names nearest to each board name that no roster entry has.

    Names are compared by their letters and digits alone. ``suggestions`` has all roster
    names at the smallest ``distance`` (edited characters), if that is at most
    ``max_distance``; otherwise it is empty. ``lost_rows`` counts the board rows that
    accuracy figures miss for want of an alias.
    """
    rows = distinct_rows(snapshots.where(F.col("position") != DEFENCE), "adp_snapshots",
                         snapshots.columns)
    lost = (rows.groupBy(normalize_name("player").alias("normalized"))
            .agg(F.count(F.lit(1)).alias("lost_rows")))
    names = (roster.where(F.col("full_player_name").isNotNull())
             .select(F.col("full_player_name").alias("name")).distinct())
    unmatched = (lost.join(names, F.col("normalized") == F.col("name"), "left_anti")
                 .where(F.col("normalized").isNotNull())
                 .withColumn("left", _comparison_form("normalized")))
    known = names.withColumn("right", _comparison_form("name"))
    near = edit_distance_join(unmatched.select("left").distinct(), known.select("right").distinct(),
                              max_distance)
    best = near.groupBy("left").agg(F.min("distance").alias("distance"))
    suggested = (near.join(best, ["left", "distance"]).join(known, "right")
                 .groupBy("left", "distance").agg(F.array_sort(F.collect_set("name")).alias("suggestions")))
    return unmatched.join(suggested, "left", "left").select(
        "normalized", F.coalesce("suggestions", F.array().cast("array<string>")).alias("suggestions"),
        "distance", "lost_rows")


def board_value_gap(snapshots: DataFrame, results: DataFrame,
                    aliases: dict[str, str] | None = None) -> DataFrame:
    """Positional rank on each board's latest day against the player's finish rank;
    a positive gap means the player finished better than drafted."""
    rows = board_rows(snapshots, ["board_id", "scrape_date", "rk", "player", "position"])
    last = snapshots.groupBy("board_id").agg(F.max("scrape_date").alias("scrape_date"))
    latest = rows.join(last, ["board_id", "scrape_date"], "left_semi")
    ranked = bucketed_row_number(latest, ["board_id", "position"], [F.col("rk")],
                                 F.floor(F.col("rk") / RANK_BUCKET), "board_pos_rank")
    ranked = (ranked.where(F.col("position") != DEFENCE)
              .withColumn("__name", normalize_name("player", aliases)))
    finish = results.where(F.col("full_player_name").isNotNull()).select(
        F.col("full_player_name").alias("__name"), "player_id",
        F.col("position").alias("finish_position"), F.col("rank").alias("finish_rank"))
    return ranked.join(finish, "__name").select(
        "board_id", "player", "position", "board_pos_rank", "player_id", "finish_position",
        "finish_rank", (F.col("board_pos_rank") - F.col("finish_rank")).alias("gap"))


def roster_namesakes(roster: DataFrame) -> DataFrame:
    """Full names held by two or more roster ids, with those ids in binary order."""
    named = roster.where(F.col("full_player_name").isNotNull())
    return (named.groupBy("full_player_name")
            .agg(F.array_sort(F.collect_set("player_id")).alias("ids"))
            .withColumn("n_ids", F.size("ids").cast("long"))
            .where(F.col("n_ids") >= 2)
            .select("full_player_name", "n_ids", "ids"))


# DuckDB statements stating what the queries above return.
ADP_ACCURACY_SQL = f"""
with f as ({SEASON_RESULTS_SQL}),
b as (select * from ({DAILY_BOARD_RANK_SQL}) where position != 'TDSP'),
p as (select b.board_id, b.scrape_date, b.position, b.board_rank as x, f.rank as y
      from b left join f on replace(b.player, '.', '') = f.full_player_name)
select board_id, scrape_date, position, {pearson_exact_sql("x", "y")} as estimate
from p group by all
"""

UNMATCHED_BOARD_NAMES_SQL = """
select board_id, player, replace(player, '.', '') as normalized,
       count(distinct scrape_date) as days
from adp_snapshots
where position != 'TDSP'
  and replace(player, '.', '') not in (select full_player_name from roster
                                        where full_player_name is not null)
group by all
"""

BOARD_VALUE_GAP_SQL = f"""
with f as ({SEASON_RESULTS_SQL}),
s as (select distinct * from adp_snapshots),
l as (select s.* from s join (select board_id, max(scrape_date) as d from s group by 1) m
        on s.board_id = m.board_id and s.scrape_date = m.d),
r as (select board_id, player, position,
             (row_number() over (partition by board_id, position order by rk))::int
               as board_pos_rank
      from l)
select r.board_id, r.player, r.position, r.board_pos_rank, f.player_id,
       f.position as finish_position, f.rank as finish_rank,
       (r.board_pos_rank - f.rank)::int as gap
from r join f on replace(r.player, '.', '') = f.full_player_name
where r.position != 'TDSP'
"""

ROSTER_NAMESAKES_SQL = """
select full_player_name, count(distinct player_id) as n_ids,
       list_sort(list(distinct player_id)) as ids
from roster where full_player_name is not null
group by full_player_name having count(distinct player_id) >= 2
"""

ACCURACY_CURVE_SQL = loess_curve_sql(f"""
select board_id, position, datediff('day', date '1970-01-01', scrape_date) as x, estimate as y
from ({ADP_ACCURACY_SQL}) where estimate between 0 and 1
""", ["board_id", "position"])

SUGGEST_NAME_ALIASES_SQL = r"""
with lost as (select replace(player, '.', '') as normalized, count(*) as lost_rows
              from (select distinct * from adp_snapshots where position <> 'TDSP') group by 1),
names as (select distinct full_player_name as name, regexp_replace(lower(full_player_name), '[^\p{L}\p{Nd}]', '', 'g') as form
          from roster where full_player_name is not null),
missing as (select *, regexp_replace(lower(normalized), '[^\p{L}\p{Nd}]', '', 'g') as form from lost
            where normalized is not null and normalized not in (select name from names)),
near as (select normalized, name, levenshtein(m.form, n.form) as d from missing m, names n
         where abs(length(m.form) - length(n.form)) <= 3),
best as (select normalized, min(d) as distance from near where d <= 3 group by 1)
select m.normalized,
       coalesce((select list(name order by name) from near where near.normalized = m.normalized and d = distance), []) as suggestions,
       distance::int as distance, lost_rows
from missing m left join best b on m.normalized = b.normalized
"""
