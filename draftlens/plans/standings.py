"""Which drafts paid off: every drafted team scored by its best possible lineup each week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.expr import normalize_name
from draftlens.plans.scoring import (BOX_COLUMNS, EXCLUDED_GAMES, GAME_BOX_SCORE_SQL, MAX_WEEK, SEASONS,
                                     game_box_score, loaded_plays)
from draftlens.sources.tables import distinct_rows

# Starters by position, and how many more may come from any of the flexible positions.
PLACES = {"QB": 1, "RB": 2, "WR": 3, "TE": 1}
FLEXIBLE = ("RB", "WR", "TE")
FLEX_PLACES = 1


def pick_slot(pick: str = "pick", teams: str = "num_teams") -> Column:
    """The team that makes a pick in a snake draft, from 1; even rounds run backwards."""
    place = (F.col(pick) - 1) % F.col(teams)
    backwards = F.floor((F.col(pick) - 1) / F.col(teams)) % 2 == 1
    return F.when(backwards, F.col(teams) - place).otherwise(place + 1).cast("int")


def weekly_points(plays: DataFrame, roster: DataFrame, seasons: Sequence[int] | None = SEASONS,
                  max_week: int = MAX_WEEK, excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """Full-PPR points of each player by week, in hundredths, as one array per player."""
    box = game_box_score(loaded_plays(plays, seasons, max_week, BOX_COLUMNS), roster, excluded)
    weeks = (box.where(F.col("player_id").isNotNull()).groupBy("player_id", "season", "week")
             .agg(F.sum("__full").alias("points")))
    return weeks.groupBy("player_id").agg(F.collect_list(F.struct("season", "week", "points")).alias("weeks"))


def _best(points: Column, first: int, most: int) -> Column:
    """Sum of the positive ones among ``most`` points of a falling array, from ``first``."""
    return F.aggregate(F.slice(points, first, most), F.lit(0).cast("long"),
                       lambda total, p: total + F.greatest(p, F.lit(0).cast("long")))


def lineup_points(places: dict[str, int] = PLACES, flexible: Sequence[str] = FLEXIBLE,
                  flex_places: int = FLEX_PLACES) -> Column:
    """Greatest total of a lineup, as an aggregate over ``position`` and ``points`` of a team.

    The best players of each position fill its places. The flexible places go to the best
    of those left over. No place must be filled, so negative points never count.
    """
    ranked = {p: F.sort_array(F.collect_list(F.when(F.col("position") == p, F.col("points"))), asc=False)
              for p in places}
    # A team's left-over players count only as far as there are flexible places.
    left = F.sort_array(F.concat(*[F.slice(ranked[p], places[p] + 1, flex_places) for p in flexible]), asc=False)
    return sum((_best(ranked[p], 1, n) for p, n in places.items()), _best(left, 1, flex_places))


def draft_standings(picks: DataFrame, plays: DataFrame, roster: DataFrame,
                    seasons: Sequence[int] | None = SEASONS, max_week: int = MAX_WEEK,
                    excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """Every drafted team with its season total of best weekly lineups, ranked in its draft.

    A pick counts for the first roster entry with its name (dots removed) and position.
    Picks without one score nothing, and a player taken twice counts twice.
    """
    made = distinct_rows(picks, "draft_picks", picks.columns).select(
        "draft_id", pick_slot().alias("slot"), "position", normalize_name("player").alias("name"))
    entries = (roster.where(F.col("full_player_name").isNotNull())
               .groupBy(F.col("full_player_name").alias("name"), "position")
               .agg(F.min(F.struct("roster_seq", "player_id")).alias("entry")))
    scores = (entries.select("name", "position", F.col("entry.player_id").alias("player_id"))
              .join(weekly_points(plays, roster, seasons, max_week, excluded), "player_id")
              .select("name", "position", "weeks"))
    # Teams are brought together before their players' weeks are spread out.
    teams = made.join(scores, ["name", "position"], "left").repartition("draft_id", "slot")
    sizes = teams.groupBy("draft_id", "slot").agg(F.count(F.lit(1)).alias("picks"))
    weeks = (teams.select("draft_id", "slot", "position", F.inline("weeks"))
             .groupBy("draft_id", "slot", "season", "week").agg(lineup_points().alias("points"))
             .groupBy("draft_id", "slot").agg(F.sum("points").alias("hundredths")))
    total = (F.coalesce("hundredths", F.lit(0)).cast("decimal(20,0)") / 100).cast("decimal(12,2)")
    # A draft has a dozen teams or so.
    order = Window.partitionBy("draft_id").orderBy(F.desc("points"), "slot")
    return (sizes.join(weeks, ["draft_id", "slot"], "left")
            .select("draft_id", "slot", "picks", total.alias("points"))
            .withColumn("rank", F.row_number().over(order)))


DRAFT_STANDINGS_SQL = f"""
with box as ({GAME_BOX_SCORE_SQL}),
points as (select player_id, season, week, sum(full_ppr::decimal(18,2)) as fp from box group by all),
entries as (select full_player_name, position, arg_min(player_id, roster_seq) as player_id
            from roster where full_player_name is not null and position is not null group by all),
made as (select draft_id, position, replace(player, '.', '') as name, row_number() over () as n,
                case when ((pick - 1) // num_teams) % 2 = 0 then (pick - 1) % num_teams + 1
                     else num_teams - (pick - 1) % num_teams end as slot
         from (select distinct * from draft_picks)),
played as (select m.draft_id, m.slot, m.position, season, week, greatest(fp, 0) as fp, n,
                  row_number() over (partition by m.draft_id, slot, season, week, m.position order by fp desc, n) as i
           from made m join entries e on m.name = e.full_player_name and m.position = e.position
           join points p on e.player_id = p.player_id),
marked as (select *, i <= case position when 'QB' then 1 when 'RB' then 2 when 'WR' then 3 when 'TE' then 1 else 0 end as starts
           from played),
weeks as (select draft_id, slot, season, week, coalesce(sum(fp) filter (starts), 0)
                 + coalesce(max(fp) filter (not starts and position in ('RB', 'WR', 'TE')), 0) as fp
          from marked group by all),
teams as (select draft_id, slot, count(*) as picks from made group by all),
totals as (select draft_id, slot, sum(fp) as fp from weeks group by all)
select draft_id, slot::int as slot, picks, coalesce(fp, 0)::decimal(12,2) as points,
       (row_number() over (partition by draft_id order by coalesce(fp, 0) desc, slot))::int as rank
from teams left join totals using (draft_id, slot)
"""
