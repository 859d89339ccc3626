"""Boards rebuilt from raw draft picks, draft counts per day (exact and approximate),
pick spread per player, arrival delays and pick checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.expr import half_even_sql, round_ratio
from draftlens.operators.ranking import bucketed_row_number
from draftlens.sources.tables import distinct_rows, repeated_rows

# A player nobody took in a draft counts as taken at this pick.
UNDRAFTED_PICK = 281
PICK_COLUMNS = ["draft_id", "board_id", "draft_date", "num_teams", "pick", "player", "team",
                "position", "recorded_at"]


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(c) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def player_sums(picks: DataFrame, day_keys: list[str]) -> DataFrame:
    """Picks, their sum, and the first and last pick per ``day_keys``, player, team and position.

    Sums over separate picks can be added up later. Picks without a player do not count.
    """
    return (picks.where(F.col("player").isNotNull())
            .groupBy(*day_keys, "player", "team", "position")
            .agg(F.count(F.lit(1)).alias("picks"), F.sum(F.col("pick").cast("long")).alias("pick_sum"),
                 F.min("pick").alias("min_pick"), F.max("pick").alias("max_pick")))


def board_from_sums(sums: DataFrame, drafts: DataFrame, day_keys: list[str],
                    undrafted: int = UNDRAFTED_PICK) -> DataFrame:
    """ADP rows from each player's sums and the ``drafts`` behind each of ``day_keys``: with
    D drafts and n picks of the player, adp = (sum(pick) + undrafted × (D − n)) / D."""
    board = sums.join(drafts, day_keys)
    num = F.col("pick_sum") + F.lit(undrafted) * (F.col("drafts") - F.col("picks"))
    board = board.withColumn("adp", round_ratio(num, F.col("drafts"), 2).cast("decimal(7,2)"))
    order = [F.col("adp").asc_nulls_last(), F.col("player"), F.col("team"), F.col("position")]
    ranked = bucketed_row_number(board, day_keys, order, F.col("adp"), "rk", nulls_last=True)
    return ranked.drop("pick_sum", "drafts")


def _adp_board(picks: DataFrame, day_keys: list[str], undrafted: int) -> DataFrame:
    drafts = picks.groupBy(*day_keys).agg(F.count_distinct("draft_id").alias("drafts"))
    return board_from_sums(player_sums(picks, day_keys), drafts, day_keys, undrafted)


def board_from_picks(picks: DataFrame, start: dt.date, end: dt.date, num_teams: int = 12,
                     undrafted: int = UNDRAFTED_PICK) -> DataFrame:
    """A board for one league size over an inclusive date range; undrafted counts as pick
    281. Picks without a player are ignored but their drafts still count."""
    chosen = picks.where(F.col("draft_date").between(F.lit(start), F.lit(end))
                         & (F.col("num_teams") == num_teams))
    rows = distinct_rows(chosen, "draft_picks", ["num_teams", "draft_id", "pick", "player",
                                                 "team", "position"])
    # Every row has the chosen league size, so it is the (single) day key here.
    board = _adp_board(rows, ["num_teams"], undrafted)
    return board.select("rk", "player", "team", "position", "adp", "min_pick", "max_pick", "picks")


def daily_boards_from_picks(picks: DataFrame, undrafted: int = UNDRAFTED_PICK) -> DataFrame:
    """Every board's daily ADP table recomputed from its own drafts of that day."""
    rows = distinct_rows(picks, "draft_picks", ["board_id", "draft_date", "draft_id", "pick",
                                                "player", "team", "position"])
    board = _adp_board(rows, ["board_id", "draft_date"], undrafted)
    return board.select("board_id", F.col("draft_date").alias("scrape_date"), "rk", "player",
                        "team", "position", "adp", "min_pick", "max_pick", "picks")


def write_daily_boards(boards: DataFrame, path: str) -> None:
    """Writes board rows partitioned by date, replacing only the dates written."""
    (boards.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("scrape_date").parquet(path))


def drafts_per_day(picks: DataFrame) -> DataFrame:
    """Drafts, distinct picks and drafts recorded late (first record on a date after the
    day following the draft) per board and day."""
    rows = distinct_rows(picks, "draft_picks", PICK_COLUMNS)
    per_draft = rows.groupBy("board_id", "draft_date", "draft_id").agg(
        F.count(F.lit(1)).alias("__picks"), F.min("recorded_at").alias("__first"))
    late = utc_date("__first") > F.date_add("draft_date", 1)
    return per_draft.groupBy("board_id", "draft_date").agg(
        F.count(F.lit(1)).alias("drafts"), F.sum("__picks").cast("long").alias("picks"),
        F.count_if(late).cast("long").alias("late_drafts"))


def approx_drafts_per_day(picks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct drafts per day across boards."""
    return picks.groupBy("draft_date").agg(
        F.approx_count_distinct("draft_id", rsd).cast("long").alias("drafts_est"))


def approx_pick_quantiles(picks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile pick per board and player, from
    mergeable quantile sketches (relative rank error about 1/accuracy)."""
    rows = distinct_rows(picks.where(F.col("player").isNotNull()), "draft_picks",
                         ["board_id", "player", "pick"])
    q = F.percentile_approx("pick", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("board_id", "player").agg(F.count(F.lit(1)).alias("picks"), q.alias("__q"))
    return out.select("board_id", "player", "picks", F.col("__q")[0].alias("p10"),
                      F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"))


def validate_picks(picks: DataFrame) -> DataFrame:
    """One row per finding: repeated rows, a player taken twice in a draft, drafts whose
    picks are not 1..m, and picks without a player."""
    copies = (repeated_rows(picks.select(*PICK_COLUMNS), "draft_picks")
              .select(F.lit("duplicate_row").alias("rule"), "draft_id", "pick", "player", "n"))
    repeated = (picks.where(F.col("player").isNotNull()).groupBy("draft_id", "player")
                .agg(F.count_distinct("pick").alias("n")).where(F.col("n") >= 2)
                .select(F.lit("repeated_player").alias("rule"), "draft_id",
                        F.lit(None).cast("int").alias("pick"), "player", "n"))
    gaps = (picks.groupBy("draft_id")
            .agg(F.count_distinct("pick").alias("n"), F.min("pick").alias("__lo"),
                 F.max("pick").alias("__hi"))
            .where((F.col("__lo") != 1) | (F.col("__hi") != F.col("n")))
            .select(F.lit("pick_gap").alias("rule"), "draft_id", F.lit(None).cast("int").alias("pick"),
                    F.lit(None).cast("string").alias("player"), "n"))
    missing = (distinct_rows(picks.where(F.col("player").isNull()), "draft_picks", PICK_COLUMNS)
               .select(F.lit("null_player").alias("rule"), "draft_id", "pick", "player",
                       F.lit(1).cast("long").alias("n")))
    return copies.unionByName(repeated).unionByName(gaps).unionByName(missing)


def late_arrivals(pages: DataFrame, files: DataFrame, picks: DataFrame) -> DataFrame:
    """How many calendar days (UTC) after the day it describes each page, landed file and
    draft record arrived."""
    page = pages.select(F.lit("page").alias("source"), F.col("page_id").cast("string").alias("item"),
                        "board_id", F.col("scrape_date").alias("day"),
                        F.col("captured_at").alias("arrived"))
    file = (files.groupBy("file_name")
            .agg(F.first("board_id").alias("board_id"), F.min("landed_at").alias("arrived"))
            .select(F.lit("file").alias("source"), F.col("file_name").alias("item"), "board_id",
                    F.try_to_date(F.regexp_extract("file_name", r"ADP_(\d{4}-\d{2}-\d{2})", 1),
                                  "yyyy-MM-dd").alias("day"),
                    "arrived"))
    draft = (picks.groupBy("draft_id")
             .agg(F.first("board_id").alias("board_id"), F.min("draft_date").alias("day"),
                  F.min("recorded_at").alias("arrived"))
             .select(F.lit("draft").alias("source"), F.col("draft_id").cast("string").alias("item"),
                     "board_id", "day", "arrived"))
    out = page.unionByName(file).unionByName(draft)
    return out.withColumn("days_late", F.datediff(utc_date("arrived"), F.col("day")))



# Consecutive picks at one position count as a run from this many on.
RUN_LENGTH = 3


def position_runs(picks: DataFrame, min_length: int = RUN_LENGTH) -> DataFrame:
    """Streaks of consecutive pick numbers at one position within a draft, of at
    least ``min_length`` picks: when the room starts taking one position in a row."""
    rows = distinct_rows(picks, "draft_picks", ["draft_id", "board_id", "draft_date", "pick",
                                                 "position"])
    # A draft holds at most num_teams × 20 picks, so this window stays small.
    in_position = Window.partitionBy("draft_id", "position").orderBy("pick")
    islands = rows.withColumn("__run", F.col("pick")
                              - F.row_number().over(in_position))
    runs = islands.groupBy("draft_id", "board_id", "draft_date", "position", "__run").agg(
        F.min("pick").alias("first_pick"), F.max("pick").alias("last_pick"),
        F.count(F.lit(1)).alias("length"))
    return (runs.where(F.col("length") >= min_length)
            .select("draft_id", "board_id", "draft_date", "position", "first_pick",
                    "last_pick", "length"))

# DuckDB statements stating what the queries above return.
def pick_value_vs_board(picks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every pick of a player against the latest board from before the draft's day.

    ``value`` is the pick minus the player's ADP there: positive for a bargain, negative for
    one taken early, null where that board does not list the player.
    """
    made = distinct_rows(picks, "draft_picks", ["draft_id", "board_id", "draft_date", "pick",
                                                "player", "position"]).where("player is not null")
    # Board days and draft days of a board in one sequence, a row for each day.
    days = (snapshots.select("board_id", F.col("scrape_date").alias("day"),
                             F.col("scrape_date").alias("__board")).distinct()
            .unionByName(made.select("board_id", F.col("draft_date").alias("day"),
                                     F.lit(None).cast("date").alias("__board")).distinct()))
    before = (Window.partitionBy("board_id").orderBy(F.unix_date("day"))
              .rangeBetween(Window.unboundedPreceding, -1))
    seen = (days.withColumn("board_date", F.max("__board").over(before)).where("__board is null")
            .select("board_id", F.col("day").alias("draft_date"), "board_date"))
    listed = (snapshots.groupBy("board_id", F.col("scrape_date").alias("board_date"), "player",
                                "position")
              .agg(F.min(F.struct("rk", "adp")).alias("__row")))
    return (made.join(seen, ["board_id", "draft_date"], "left")
            .join(listed, ["board_id", "board_date", "player", "position"], "left")
            .select("draft_id", "pick", "player", "position", "board_date",
                    F.col("__row.rk").alias("board_rk"), F.col("__row.adp").alias("adp"),
                    (F.col("pick") - F.col("__row.adp")).cast("decimal(13,2)").alias("value")))


PICK_VALUE_VS_BOARD_SQL = """
with s as (select board_id, scrape_date, player, position, min(rk) as rk, arg_min(adp, rk) as adp
           from adp_snapshots group by all),
p as (select p.*, (select max(scrape_date) from adp_snapshots a
                   where a.board_id = p.board_id and a.scrape_date < p.draft_date) as board_date
      from (select distinct * from draft_picks where player is not null) p)
select p.draft_id, p.pick, p.player, p.position, p.board_date, s.rk as board_rk, s.adp,
       (p.pick - s.adp)::decimal(13,2) as value
from p left join s on s.board_id = p.board_id and s.scrape_date = p.board_date
                  and s.player = p.player and s.position = p.position
"""


def _adp_board_sql(source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
with s as ({source}),
d as (select {k}, count(distinct draft_id) as dd from s group by all),
t as (select {k}, player, team, position, count(*) as picks, sum(pick) as sp,
             min(pick) as min_pick, max(pick) as max_pick
      from s where player is not null group by all),
b as (select t.*, {half_even_sql("sp + 281 * (dd - picks)", "dd", 2)}::decimal(7,2) as adp
      from t join d using ({k}))
select *, (row_number() over (partition by {k} order by adp, player, team, position))::int as rk
from b
"""


BOARD_FROM_PICKS_SQL = f"""
select rk, player, team, position, adp, min_pick, max_pick, picks from ({_adp_board_sql(
    "select distinct * from draft_picks where num_teams = 12 and draft_date between "
    "(select min(draft_date) from draft_picks) and (select max(draft_date) from draft_picks)",
    ["num_teams"])})
"""

DAILY_BOARDS_FROM_PICKS_SQL = f"""
select board_id, draft_date as scrape_date, rk, player, team, position, adp, min_pick, max_pick,
       picks
from ({_adp_board_sql("select distinct * from draft_picks", ["board_id", "draft_date"])})
"""

_UTC_DAY_SQL = "(date '1970-01-01' + floor(epoch({ts}) / 86400)::int)"

DRAFTS_PER_DAY_SQL = f"""
with s as (select distinct * from draft_picks),
d as (select board_id, draft_date, draft_id, count(*) as n, min(recorded_at) as first_at
      from s group by all)
select board_id, draft_date, count(*) as drafts, sum(n)::bigint as picks,
       count(*) filter (where {_UTC_DAY_SQL.format(ts="first_at")} > draft_date + 1) as late_drafts
from d group by all
"""

VALIDATE_PICKS_SQL = f"""
select 'duplicate_row' as rule, draft_id, pick, player, count(*) as n
from draft_picks group by {", ".join(PICK_COLUMNS)} having count(*) > 1
union all
select 'repeated_player', draft_id, null::int, player, count(distinct pick)
from draft_picks where player is not null group by draft_id, player
having count(distinct pick) >= 2
union all
select 'pick_gap', draft_id, null::int, null::varchar, count(distinct pick)
from draft_picks group by draft_id
having min(pick) != 1 or max(pick) != count(distinct pick)
union all
select 'null_player', draft_id, pick, player, 1
from (select distinct * from draft_picks where player is null)
"""

LATE_ARRIVALS_SQL = f"""
with a as (
  select 'page' as source, page_id::varchar as item, board_id, scrape_date as day,
         captured_at as arrived from board_pages
  union all
  select 'file', file_name, first(board_id), try_strptime(regexp_extract(file_name,
         'ADP_(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')::date, min(landed_at)
  from board_files group by file_name
  union all
  select 'draft', draft_id::varchar, first(board_id), min(draft_date), min(recorded_at)
  from draft_picks group by draft_id)
select *, ({_UTC_DAY_SQL.format(ts="arrived")} - day)::int as days_late from a
"""

POSITION_RUNS_SQL = """
with s as (select distinct * from draft_picks),
i as (select *, pick - row_number() over (partition by draft_id, position order by pick) as run
      from s),
r as (select draft_id, board_id, draft_date, position, min(pick) as first_pick,
             max(pick) as last_pick, count(*) as length
      from i group by draft_id, board_id, draft_date, position, run)
select * from r where length >= 3
"""
