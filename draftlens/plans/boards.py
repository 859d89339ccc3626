"""Board views: the history trend work reads, weekly pick-weighted boards, rank changes,
per-day ranks, a consensus across boards and player series.

Every function takes the stored ``adp_snapshots`` table (exact repeats are counted once
here) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.expr import fractional_year, half_even_sql, position_label, weighted_adp
from draftlens.operators.ranking import bucketed_row_number, row_number_within
from draftlens.sources.tables import distinct_rows

# Board days within this many days of a board's first or latest day form its first or
# recent week; both ends are inclusive, so a week is eight board days.
WEEK_DAYS = 7
# Rank given to a player absent from the first week, and the cut on the recent board.
MISSING_START_RANK = 300
TOP_RANKS = 250
# Buckets of this many board ranks bound the rows numbered in one window.
RANK_BUCKET = 1024


def board_rows(snapshots: DataFrame, columns: list[str]) -> DataFrame:
    return distinct_rows(snapshots, "adp_snapshots", columns)


def board_history(snapshots: DataFrame) -> DataFrame:
    """Every board row once, with the fractional year trend regressions use."""
    rows = board_rows(snapshots, ["board_id", "player", "scrape_date", "adp", "team", "picks",
                                  "position", "rk"])
    return rows.select("board_id", "player", "scrape_date", F.col("adp").cast("double").alias("adp"),
                       "team", "picks", "position", "rk",
                       fractional_year("scrape_date").alias("year"))


def daily_draft_count(snapshots: DataFrame) -> DataFrame:
    """Drafts behind each board day: the largest pick count on that day's board."""
    return (snapshots.groupBy("board_id", "scrape_date")
            .agg(F.max("picks").alias("drafts")))


def _rows_of_days(snapshots: DataFrame, columns: list[str], chosen: Column) -> DataFrame:
    """Rows of the board days for which ``chosen`` holds, given the board's ``__first`` and
    ``__last`` day.

    The days are found first, from two columns (a table partitioned by date takes one of
    them from its folder names). As a list of dates they reach the scan, which skips the
    partitions or row groups of all other days.
    """
    bounds = snapshots.groupBy("board_id").agg(F.min("scrape_date").alias("__first"),
                                               F.max("scrape_date").alias("__last"))
    # At most one date for each day that any board covers.
    dates = [day for day, in snapshots.select("board_id", "scrape_date").distinct()
             .join(bounds, "board_id").where(chosen).select("scrape_date").distinct().collect()]
    return (board_rows(snapshots.where(F.col("scrape_date").isin(dates)), columns)
            .join(bounds, "board_id").where(chosen).drop("__first", "__last"))


def first_week_rows(snapshots: DataFrame, columns: list[str], days: int = WEEK_DAYS) -> DataFrame:
    """Rows of each board's first ``days`` + 1 days."""
    return _rows_of_days(snapshots, columns, F.col("scrape_date") <= F.date_add("__first", days))


def recent_week_rows(snapshots: DataFrame, columns: list[str], days: int = WEEK_DAYS) -> DataFrame:
    """Rows of each board's latest ``days`` + 1 days."""
    return _rows_of_days(snapshots, columns, F.col("scrape_date") >= F.date_sub("__last", days))


def _weighted_board(rows: DataFrame, keys: list[str]) -> DataFrame:
    adp_agg, picks, adp = weighted_adp("adp", "picks")
    board = rows.groupBy("board_id", *keys).agg(adp_agg.alias("adp_agg"), picks.alias("picks"),
                                                adp.alias("adp"))
    order = [F.col("adp").asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]]
    return bucketed_row_number(board, ["board_id"], order, F.col("adp"), "rk", nulls_last=True)


def first_week_board(snapshots: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Pick-weighted board of each board's first week, one row per exact player name."""
    rows = first_week_rows(snapshots, ["board_id", "scrape_date", "player", "adp", "picks"], days)
    return _weighted_board(rows, ["player"]).select(
        "board_id", "player", "adp_agg", "picks", "adp", "rk")


def recent_week_board(snapshots: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Pick-weighted board of each board's latest week, by player, position and team."""
    rows = recent_week_rows(snapshots, ["board_id", "scrape_date", "player", "position", "team",
                                        "adp", "picks"], days)
    return _weighted_board(rows, ["player", "position", "team"]).select(
        "board_id", "player", "position", "team", "adp_agg", "picks", "adp", "rk")


def draft_trend(snapshots: DataFrame, rookies: DataFrame, days: int = WEEK_DAYS,
                top: int = TOP_RANKS, missing_rank: int = MISSING_START_RANK) -> DataFrame:
    """Latest-week rank against the first week, cut to the top ranks, with positional
    labels and a rookie flag. A negative ``diff`` means the player is rising."""
    recent = recent_week_board(snapshots, days).where(F.col("rk") <= top)
    first = first_week_board(snapshots, days).select(
        "board_id", "player", F.col("rk").alias("start_rank"))
    rookie_names = rookies.select("player").distinct().withColumn("rookie", F.lit(1))
    trend = (recent.join(first, ["board_id", "player"], "left")
             .withColumn("start_rank", F.coalesce("start_rank", F.lit(missing_rank)))
             .withColumn("diff", F.col("rk") - F.col("start_rank")))
    # A position on one board holds at most ``top`` rows here, so this window is bounded.
    trend = row_number_within(trend, ["board_id", "position"], [F.col("rk")], "rank")
    return (trend.join(rookie_names, "player", "left")
            .select("board_id", "player", "position", "team", "picks", "adp", "rk",
                    F.col("start_rank").cast("int").alias("start_rank"),
                    F.col("diff").cast("int").alias("diff"), "rank",
                    position_label("position", "rank").alias("pos_label"),
                    F.coalesce("rookie", F.lit(0)).alias("rookie")))


def rookie_trend(snapshots: DataFrame, rookies: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """The draft-trend rows of rookies only; positional ranks count every player."""
    return draft_trend(snapshots, rookies, days).where(F.col("rookie") == 1).drop("rookie")


def daily_board_rank(snapshots: DataFrame) -> DataFrame:
    """Rows of each board day numbered 1..n across positions, in the board's own order."""
    rows = board_rows(snapshots, ["board_id", "scrape_date", "rk", "player", "position"])
    return bucketed_row_number(rows, ["board_id", "scrape_date"], [F.col("rk")],
                               F.floor(F.col("rk") / RANK_BUCKET), "board_rank")


def daily_position_rank(snapshots: DataFrame) -> DataFrame:
    """True positional rank of each board day's rows, e.g. WR3."""
    rows = board_rows(snapshots, ["board_id", "scrape_date", "rk", "player", "position"])
    ranked = bucketed_row_number(rows, ["board_id", "scrape_date", "position"], [F.col("rk")],
                                 F.floor(F.col("rk") / RANK_BUCKET), "position_rank")
    return ranked.withColumn("pos_label", position_label("position", "position_rank"))


def player_team_changes(snapshots: DataFrame) -> DataFrame:
    """Players shown under more than one team on a board, with when each team was shown."""
    spans = (snapshots.groupBy("board_id", "player", "team")
             .agg(F.min("scrape_date").alias("first_seen"), F.max("scrape_date").alias("last_seen"),
                  F.count_distinct("scrape_date").alias("days")))
    movers = (spans.groupBy("board_id", "player").agg(F.count(F.lit(1)).alias("__teams"))
              .where(F.col("__teams") >= 2).drop("__teams"))
    return spans.join(movers, ["board_id", "player"], "left_semi")


def consensus_board(snapshots: DataFrame) -> DataFrame:
    """One board per date across all boards, each board's ADP weighted by its picks."""
    rows = board_rows(snapshots, ["board_id", "scrape_date", "player", "adp", "picks"])
    _, picks, adp = weighted_adp("adp", "picks")
    board = rows.groupBy("scrape_date", "player").agg(
        F.count_distinct("board_id").alias("boards"), picks.alias("picks"), adp.alias("adp"))
    order = [F.col("adp").asc_nulls_last(), F.col("player")]
    return bucketed_row_number(board, ["scrape_date"], order, F.col("adp"), "rk", nulls_last=True)


def player_rank_series(snapshots: DataFrame) -> DataFrame:
    """Each player's history on a board as one list ordered by date, then rank."""
    rows = board_rows(snapshots, ["board_id", "player", "scrape_date", "rk", "adp", "picks"])
    point = F.struct(F.col("scrape_date"), F.col("rk"), F.col("adp").cast("double").alias("adp"),
                     F.col("picks"))
    grouped = rows.groupBy("board_id", "player").agg(F.array_sort(F.collect_list(point))
                                                     .alias("series"))
    return grouped.select("board_id", "player", F.size("series").cast("long").alias("n"),
                          F.col("series")[0]["scrape_date"].alias("first_date"),
                          F.element_at("series", -1)["scrape_date"].alias("last_date"),
                          "series")



def board_volatility(snapshots: DataFrame) -> DataFrame:
    """How jumpy each player's rank is on a board: the day-to-day rank changes between
    consecutive days the exact name is listed (the best rank when listed twice a day).

    ``changes`` counts those steps, ``mean_abs_change`` and ``change_sd`` (sample
    deviation, null below two changes) describe them, ``biggest_rise`` and
    ``biggest_fall`` are the largest single-day moves up and down the board, 0 for a player
    who never moved that way and null below one change.
    """
    daily = (board_rows(snapshots, ["board_id", "scrape_date", "player", "rk"])
             .groupBy("board_id", "player", "scrape_date").agg(F.min("rk").alias("rk")))
    # One row per day a player is listed, so each window holds at most the board's days.
    w = Window.partitionBy("board_id", "player").orderBy("scrape_date")
    steps = daily.withColumn("__change", F.col("rk") - F.lag("rk").over(w))
    change = F.col("__change")

    def largest(move: Column) -> Column:
        return F.max(F.when(move > 0, move).when(move <= 0, 0))

    return steps.groupBy("board_id", "player").agg(
        F.count(F.lit(1)).alias("days"), F.count(change).alias("changes"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
        F.stddev_samp(change).alias("change_sd"),
        largest(-change).alias("biggest_rise"), largest(change).alias("biggest_fall"))

# DuckDB statements over the stored tables (registered as views under their names) that
# state what the queries above return; tests compare both engines.
DISTINCT_SNAPSHOTS_SQL = "(select distinct * from adp_snapshots)"

BOARD_HISTORY_SQL = f"""
select board_id, player, scrape_date, adp::double as adp, team, picks, position, rk,
       year(scrape_date) + dayofyear(scrape_date) / 365.0 as year
from {DISTINCT_SNAPSHOTS_SQL}
"""

DAILY_DRAFT_COUNT_SQL = """
select board_id, scrape_date, max(picks) as drafts from adp_snapshots group by all
"""

_WEEK_ROWS_SQL = f"""
with s as {DISTINCT_SNAPSHOTS_SQL},
b as (select board_id, min(scrape_date) as first_day, max(scrape_date) as last_day
      from s group by board_id)
select s.* from s join b using (board_id) where {{window}}
"""

FIRST_WEEK_BOARD_SQL = f"""
with w as ({_WEEK_ROWS_SQL.format(window="scrape_date <= first_day + interval 7 day")}),
g as (select board_id, player, sum(adp * picks)::decimal(20,2) as adp_agg,
             sum(picks)::bigint as picks,
             {half_even_sql("sum(adp * 100 * picks)", "sum(picks) * 100", 1)}::double as adp
      from w group by board_id, player)
select *, (row_number() over (partition by board_id order by adp, player))::int as rk from g
"""

RECENT_WEEK_BOARD_SQL = f"""
with w as ({_WEEK_ROWS_SQL.format(window="scrape_date >= last_day - interval 7 day")}),
g as (select board_id, player, position, team, sum(adp * picks)::decimal(20,2) as adp_agg,
             sum(picks)::bigint as picks,
             {half_even_sql("sum(adp * 100 * picks)", "sum(picks) * 100", 1)}::double as adp
      from w group by board_id, player, position, team)
select *, (row_number() over (partition by board_id order by adp, player, position, team))::int
       as rk
from g
"""

DRAFT_TREND_SQL = f"""
with recent as ({RECENT_WEEK_BOARD_SQL}),
first as ({FIRST_WEEK_BOARD_SQL}),
t as (select r.board_id, r.player, r.position, r.team, r.picks, r.adp, r.rk,
             coalesce(f.rk, 300)::int as start_rank
      from recent r left join first f on r.board_id = f.board_id and r.player = f.player
      where r.rk <= 250),
k as (select *, (rk - start_rank)::int as diff,
             (row_number() over (partition by board_id, position order by rk))::int as rank
      from t)
select k.*, position || rank::varchar as pos_label,
       case when k.player in (select player from rookie_list) then 1 else 0 end as rookie
from k
"""

ROOKIE_TREND_SQL = f"""
select board_id, player, position, team, picks, adp, rk, start_rank, diff, rank, pos_label
from ({DRAFT_TREND_SQL}) where rookie = 1
"""

DAILY_BOARD_RANK_SQL = f"""
select board_id, scrape_date, rk, player, position,
       (row_number() over (partition by board_id, scrape_date order by rk))::int as board_rank
from {DISTINCT_SNAPSHOTS_SQL}
"""

DAILY_POSITION_RANK_SQL = f"""
select *, position || position_rank::varchar as pos_label from (
  select board_id, scrape_date, rk, player, position,
         (row_number() over (partition by board_id, scrape_date, position order by rk))::int
           as position_rank
  from {DISTINCT_SNAPSHOTS_SQL})
"""

PLAYER_TEAM_CHANGES_SQL = """
with spans as (select board_id, player, team, min(scrape_date) as first_seen,
                      max(scrape_date) as last_seen, count(distinct scrape_date) as days
               from adp_snapshots group by all)
select * from spans where (board_id, player) in
  (select (board_id, player) from spans group by board_id, player having count(*) >= 2)
"""

CONSENSUS_BOARD_SQL = f"""
with g as (select scrape_date, player, count(distinct board_id) as boards,
                  sum(picks)::bigint as picks,
                  {half_even_sql("sum(adp * 100 * picks)", "sum(picks) * 100", 1)}::double as adp
           from {DISTINCT_SNAPSHOTS_SQL} group by scrape_date, player)
select *, (row_number() over (partition by scrape_date order by adp, player))::int as rk from g
"""

BOARD_VOLATILITY_SQL = f"""
with d as (select board_id, player, scrape_date, min(rk) as rk
           from {DISTINCT_SNAPSHOTS_SQL} group by all),
c as (select *, rk - lag(rk) over (partition by board_id, player order by scrape_date) as ch
      from d)
select board_id, player, count(*) as days, count(ch) as changes,
       avg(abs(ch))::double as mean_abs_change, stddev_samp(ch) as change_sd,
       case when max(-ch) < 0 then 0 else max(-ch) end as biggest_rise,
       case when max(ch) < 0 then 0 else max(ch) end as biggest_fall
from c group by board_id, player
"""

PLAYER_RANK_SERIES_SQL = f"""
with g as (select board_id, player,
                  list(struct_pack(scrape_date := scrape_date, rk := rk, adp := adp::double,
                                   picks := picks) order by scrape_date, rk) as series
           from {DISTINCT_SNAPSHOTS_SQL} group by board_id, player)
select board_id, player, len(series)::bigint as n, series[1].scrape_date as first_date,
       series[-1].scrape_date as last_date, series
from g
"""
