"""Play-by-play to fantasy results: loading seasons, scoring single plays, box scores per
role and game, the merged game box score, and season and weekly finishes.

Box scores come from one aggregation: each play is expanded into all it credits (passer,
rusher, receiver, sacked passer, team), and a single ``groupBy`` on the game keys computes
every figure with conditional aggregates. Null keys form their own groups, which is the
null-matching merge of the role tables, done without joins. Sacks and team totals reach
the players' rows through windows over one game's rows, so plays are read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.expr import (game_points_hundredths, pass_play_points, round_ratio,
                                      rush_play_points, sum0, sum_na, target_play_points)
from draftlens.operators.ranking import bucketed_row_number, keep_first, null_safe_join
from draftlens.operators.median import exact_median
from draftlens.session import new_work_dir
from draftlens.sources.tables import distinct_rows

# Defaults of the scoring jobs: the season scored, the last regular-season week counted,
# and game ids left out of box scores.
SEASONS = (2020,)
MAX_WEEK = 16
EXCLUDED_GAMES = ("2011120406",)

GAME_KEYS = ["posteam", "player_id", "season", "week", "game_id"]

LOADED_COLUMNS = [
    "game_id", "play_id", "season", "week", "posteam", "play_type", "down", "yardline_100",
    "passer_player_id", "rusher_player_id", "receiver_player_id", "yards_gained", "air_yards",
    "yards_after_catch", "sack", "touchdown", "interception", "complete_pass", "pass_touchdown",
    "rush_touchdown", "fumble_lost", "cp", "xyac_mean_yardage", "xyac_median_yardage",
]


# What box scores read of the plays.
BOX_COLUMNS = [c for c in LOADED_COLUMNS if c not in (
    "play_id", "yardline_100", "touchdown", "cp", "xyac_mean_yardage", "xyac_median_yardage")]


def loaded_plays(plays: DataFrame, seasons: Sequence[int] | None = SEASONS,
                 max_week: int = MAX_WEEK, columns: Sequence[str] = tuple(LOADED_COLUMNS)
                 ) -> DataFrame:
    """Plays of the chosen seasons (all when ``seasons`` is None) up to ``max_week``,
    exact repeats once, projected to ``columns``. The filters reach the Parquet scan."""
    kept = plays.where(F.col("week") <= max_week)
    if seasons is not None:
        kept = kept.where(F.col("season").isin(list(seasons)))
    return distinct_rows(kept, "plays", list(columns))


def stored_plays(plays: DataFrame, seasons: Sequence[int] | None = SEASONS,
                 max_week: int = MAX_WEEK) -> DataFrame:
    """``loaded_plays`` written once as Parquet, partitioned by season, to a fresh folder
    under the shared checkpoint folder, and read back.

    Later jobs then read only the columns and season partitions they ask for.
    """
    spark = plays.sparkSession
    path = new_work_dir(spark, "loaded-plays")
    loaded = loaded_plays(plays, seasons, max_week)
    store_seasons(loaded, path)
    stored = spark.read.schema(loaded.schema).parquet(path)
    if seasons is not None:
        stored = stored.where(F.col("season").isin(list(seasons)))
    return stored.select(*LOADED_COLUMNS)


def without_excluded(plays: DataFrame, excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """Removes listed games; a null game id is not in any list, so it stays."""
    if not excluded:
        return plays
    return plays.where(~F.coalesce(F.col("game_id").isin(list(excluded)), F.lit(False)))


def load_seasons(plays: DataFrame, seasons: Sequence[int] | None = SEASONS,
                 max_week: int = MAX_WEEK, excluded: Sequence[str] = EXCLUDED_GAMES,
                 columns: Sequence[str] = tuple(LOADED_COLUMNS)) -> DataFrame:
    """The input of every scoring job: chosen seasons, cut at a week, excluded games and
    exact repeats removed."""
    return without_excluded(loaded_plays(plays, seasons, max_week, columns), excluded)


def store_seasons(loaded: DataFrame, path: str) -> None:
    """Writes loaded plays partitioned by season, replacing only the seasons written, so
    later jobs read just the partitions they ask for."""
    (loaded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("season").parquet(path))


def centered_on_median(df: DataFrame, column: str, out: str) -> DataFrame:
    """Adds ``out`` = ``column`` minus its median over all rows (mean of the two middle
    values for an even count). The median is computed at once, the result stays lazy."""
    middle = exact_median(df, column)
    return df.withColumn(out, (F.col(column) - F.lit(middle)).cast("double"))


def pass_plays_scored(plays: DataFrame, seasons: Sequence[int] | None = SEASONS,
                      max_week: int = MAX_WEEK, carry: Sequence[str] = ()) -> DataFrame:
    """Every non-sack dropback with the passer's fantasy points and passing features.

    ``carry`` names further columns of the loaded plays to keep, as in the other two.
    """
    rows = (loaded_plays(plays, seasons, max_week)
            .where(F.col("passer_player_id").isNotNull() & (F.col("sack") == 0))
            .withColumn("fp", pass_play_points()))
    rows = centered_on_median(rows, "season", "season_c")
    return (rows.withColumn("xyac_mean_yardage", F.coalesce("xyac_mean_yardage", F.lit(0.0)))
            .where(F.col("air_yards").isNotNull() & F.col("cp").isNotNull())
            .select("season", "play_id", "game_id", "yardline_100", "air_yards", "cp", "fp",
                    "xyac_mean_yardage", "season_c", *carry))


def _with_roster_position(rows: DataFrame, roster: DataFrame, id_col: str) -> DataFrame:
    """Left join on player id; a repeated roster id gives one row per listing."""
    positions = roster.select(F.col("player_id").alias("__pid"), "position", "roster_seq")
    return rows.join(positions, rows[id_col] == positions["__pid"], "left").drop("__pid")


def rush_plays_scored(plays: DataFrame, roster: DataFrame, seasons: Sequence[int] | None = SEASONS,
                      max_week: int = MAX_WEEK, carry: Sequence[str] = ()) -> DataFrame:
    """Every run with a rusher, with the rusher's points and roster position."""
    rows = (loaded_plays(plays, seasons, max_week)
            .where(F.col("rusher_player_id").isNotNull())
            .withColumn("fp", rush_play_points()))
    rows = centered_on_median(_with_roster_position(rows, roster, "rusher_player_id"),
                              "season", "season_c")
    return (rows.where(F.col("position").isNotNull())
            .select("season", "play_id", "game_id", "yardline_100", "fp", "position", "season_c",
                    *carry))


def target_plays_scored(plays: DataFrame, roster: DataFrame,
                        seasons: Sequence[int] | None = SEASONS,
                        max_week: int = MAX_WEEK, carry: Sequence[str] = ()) -> DataFrame:
    """Every pass target, with the receiver's full-PPR points, features and position."""
    columns = [*LOADED_COLUMNS, "desc"]
    rows = (loaded_plays(plays, seasons, max_week, columns)
            .where(F.col("receiver_player_id").isNotNull())
            .withColumn("fp", target_play_points()))
    rows = centered_on_median(_with_roster_position(rows, roster, "receiver_player_id"),
                              "season", "season_c")
    return (rows.withColumn("xyac_median_yardage", F.coalesce("xyac_median_yardage", F.lit(0.0)))
            .where(F.col("position").isNotNull() & F.col("cp").isNotNull())
            .select("season", "desc", "play_id", "game_id", "yardline_100", "air_yards",
                    "yards_gained", "touchdown", "position", "cp", "xyac_median_yardage", "fp",
                    "season_c", *carry))


# Which plays credit each role, and which column names the player.
def _role_filter(role: str):
    down = F.col("down").isNotNull()
    if role == "pass":
        return F.col("passer_player_id").isNotNull() & down & (F.col("sack") != 1)
    if role == "rush":
        return (F.col("play_type") == "run") & down
    if role == "rec":
        return F.col("receiver_player_id").isNotNull() & down
    raise ValueError(role)


ROLE_PLAYER = {"pass": "passer_player_id", "rush": "rusher_player_id", "rec": "receiver_player_id"}


def _in(role: str, c: str):
    return F.when(F.col("__role") == role, F.col(c))


def _count_role(role: str):
    return F.count_if(F.col("__role") == role).cast("long")


def _sum0_role(role: str, c: str):
    return sum0(_in(role, c))


def _sum_na_role(role: str, c: str):
    """Null when any of the role's rows has a null ``c`` (or the role has no rows)."""
    return sum_na(c, F.col("__role") == role)


ROLE_AGGREGATES = {
    "pass": lambda: [
        _count_role("pass").alias("attempts"),
        _sum0_role("pass", "complete_pass").alias("completions"),
        _sum0_role("pass", "yards_gained").alias("pass_yards"),
        _sum_na_role("pass", "pass_touchdown").alias("pass_tds"),
        _sum_na_role("pass", "interception").alias("ints"),
        _sum0_role("pass", "air_yards").alias("pass_air_yards"),
        _sum0_role("pass", "yards_after_catch").alias("pass_yac"),
    ],
    "rush": lambda: [
        _count_role("rush").alias("carries"),
        _sum0_role("rush", "yards_gained").alias("rush_yards"),
        _sum_na_role("rush", "rush_touchdown").alias("rush_tds"),
        _sum_na_role("rush", "fumble_lost").alias("rush_fum"),
    ],
    "rec": lambda: [
        _count_role("rec").alias("targets"),
        _sum_na_role("rec", "complete_pass").alias("catches"),
        _sum0_role("rec", "yards_gained").alias("rec_yards"),
        _sum_na_role("rec", "pass_touchdown").alias("rec_tds"),
        _sum_na_role("rec", "fumble_lost").alias("rec_fum"),
        _sum0_role("rec", "air_yards").alias("rec_air_yards"),
        _sum0_role("rec", "yards_after_catch").alias("yac"),
    ],
}


def game_figures(loaded: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """All box-score figures of each player in each game, from one pass over the plays.

    Each play becomes a row for every role it credits and one for its team. The rusher id
    may be null and then forms its own group. A role's count is 0 where the player had no
    such play. Sacks, team totals and the team's ``game_num`` are null where there are
    none. Plays of ``excluded`` games count for the game numbers alone.
    """
    counts = ~F.coalesce(F.col("game_id").isin(list(excluded)), F.lit(False))
    sacked = F.col("passer_player_id").isNotNull() & F.col("down").isNotNull() & (F.col("sack") == 1)
    sources = [(role, _role_filter(role), F.col(ROLE_PLAYER[role])) for role in ROLE_PLAYER]
    sources.append(("sack", sacked, F.col("passer_player_id")))
    team = F.struct(F.lit("team").alias("role"), F.lit(None).cast("string").alias("pid"))
    credits = F.array(team, *[F.when(own & counts, F.struct(F.lit(role).alias("role"), player.alias("pid")))
                              for role, own, player in sources])
    needed = ["posteam", "season", "week", "game_id", "yards_gained", "air_yards",
              "yards_after_catch", "complete_pass", "pass_touchdown", "rush_touchdown",
              "interception", "fumble_lost"]
    is_run, is_target = (F.coalesce(c & counts, F.lit(False)) for c in _team_plays())
    expanded = (loaded.select(*needed, is_run.alias("__run"), is_target.alias("__target"),
                              F.explode(credits).alias("__c"))
                .where(F.col("__c").isNotNull())
                .select("*", F.col("__c.role").alias("__role"), F.col("__c.pid").alias("player_id")))
    kind = F.when(F.col("__role").isin(*ROLE_PLAYER), "player").otherwise(F.col("__role"))
    in_team = F.col("__role") == "team"
    totals = expanded.groupBy(*GAME_KEYS, kind.alias("__kind")).agg(
        *[a for role in ROLE_PLAYER for a in ROLE_AGGREGATES[role]()],
        _count_role("sack").alias("sacks"), _sum0_role("sack", "yards_gained").alias("sack_yards"),
        _sum0_role("sack", "fumble_lost").alias("sack_fum"),
        F.count_if(in_team & F.col("__run")).cast("long").alias("team_carries"),
        F.count_if(in_team & F.col("__target")).cast("long").alias("team_targets"),
        sum0(F.when(in_team & F.col("__target"), F.col("air_yards"))).alias("team_air_yards"))

    def from_rows(kind: str, column: str, *keys: str):
        # A game has a few dozen players, so these windows stay small.
        return F.sum(F.when(F.col("__kind") == kind, F.col(column))).over(Window.partitionBy(*keys))

    of_team = {c: from_rows("team", c, "posteam", "game_id")
               for c in ("team_carries", "team_targets", "team_air_yards")}
    spread = (totals.withColumns({**of_team, "__week": F.min("week").over(
                  Window.partitionBy("posteam", "game_id", "season"))})
              .withColumns({c: from_rows("sack", c, "player_id", "game_id", "season")
                            for c in ("sacks", "sack_yards", "sack_fum")})
              .withColumn("game_num", F.dense_rank().over(Window.partitionBy("season", "posteam").orderBy(
                  F.col("__week").asc_nulls_last(), F.col("game_id").asc_nulls_last()))))
    some = {"team_carries": "team_carries", "team_targets": "team_targets", "team_air_yards": "team_targets"}
    return (spread.where(F.col("__kind") == "player")
            .withColumns({**{c: F.when(F.col(n) > 0, F.col(c)) for c, n in some.items()},
                          "game_num": F.when(F.col("posteam").isNotNull(), F.col("game_num"))})
            .drop("__kind", "__week"))


def sack_totals(played: DataFrame) -> DataFrame:
    """Sacks, sack yards and lost sack fumbles per passer, season and game."""
    sacks = played.where(F.col("passer_player_id").isNotNull() & F.col("down").isNotNull()
                         & (F.col("sack") == 1))
    return (sacks.groupBy(F.col("passer_player_id").alias("player_id"), "season", "game_id")
            .agg(F.count(F.lit(1)).alias("sacks"), sum0("yards_gained").alias("sack_yards"),
                 sum0("fumble_lost").alias("sack_fum")))


def _team_plays() -> tuple[Column, Column]:
    """Which plays count as a team's carries and as its targets."""
    return (F.col("play_type") == "run",
            (F.col("play_type") == "pass") & F.col("down").isNotNull() & (F.col("sack") != 1))


def team_game_totals(played: DataFrame) -> DataFrame:
    """Team carries (every run, no down filter), targets and air yards (passes with a
    down, not sacks) per team and game; null where the team had no such play."""
    is_run, is_target = _team_plays()
    carries = F.count_if(is_run)
    targets = F.count_if(is_target)
    air = sum0(F.when(is_target, F.col("air_yards")))
    return played.groupBy("posteam", "game_id").agg(
        F.when(carries > 0, carries.cast("long")).alias("team_carries"),
        F.when(targets > 0, targets.cast("long")).alias("team_targets"),
        F.when(targets > 0, air).alias("team_air_yards"))


def pass_box_score(played: DataFrame) -> DataFrame:
    """Passing box score per passer and game, with that passer's sacks in the game."""
    passing = game_figures(played).where(F.col("attempts") > 0)
    return passing.na.fill(0, ["sacks", "sack_yards", "sack_fum"]).select(
        *GAME_KEYS, "attempts", "completions", F.col("pass_yards").alias("yards"),
        F.col("pass_tds").alias("tds"), "ints", F.col("pass_air_yards").alias("air_yards"),
        F.col("pass_yac").alias("yac"), "sacks", "sack_yards", "sack_fum")


def rush_box_score(played: DataFrame) -> DataFrame:
    """Rushing box score per rusher and game, with the team's carries in the game."""
    return game_figures(played).where(F.col("carries") > 0).select(
        *GAME_KEYS, "carries", F.col("rush_yards").alias("yards"),
        F.col("rush_tds").alias("tds"), "rush_fum", "team_carries")


def rec_box_score(played: DataFrame) -> DataFrame:
    """Receiving box score per receiver and game, with the team's targets and air yards."""
    return game_figures(played).where(F.col("targets") > 0).select(
        *GAME_KEYS, "targets", "catches", F.col("rec_yards").alias("yards"),
        F.col("rec_tds").alias("tds"), "rec_fum", F.col("rec_air_yards").alias("air_yards"),
        "yac", "team_targets", "team_air_yards")


def team_game_numbers(loaded: DataFrame) -> DataFrame:
    """Each team's games in a season numbered by week, then game id (null last)."""
    games = (loaded.where(F.col("posteam").isNotNull())
             .groupBy("season", "game_id", "posteam").agg(F.min("week").alias("__week")))
    # A team plays a few dozen games a season at most, so this window stays small.
    w = Window.partitionBy("season", "posteam").orderBy(
        F.col("__week").asc_nulls_last(), F.col("game_id").asc_nulls_last())
    return games.select("season", "game_id", "posteam",
                        F.row_number().over(w).alias("game_num"))


def roster_first_entry(roster: DataFrame) -> DataFrame:
    """One roster row per player id, the earliest listed, with how often it is listed."""
    packed = F.struct("roster_seq", "player", "full_player_name", "position")
    return (roster.groupBy("player_id")
            .agg(F.min(packed).alias("__first"), F.count(F.lit(1)).alias("n_entries"))
            .select("player_id", "__first.player", "__first.full_player_name",
                    "__first.position", "__first.roster_seq", "n_entries"))


FLAGS = [("over300_pass", "pass_yards", 300), ("over400_pass", "pass_yards", 400),
         ("over100_rush", "rush_yards", 100), ("over175_rush", "rush_yards", 175),
         ("over100_rec", "rec_yards", 100), ("over175_rec", "rec_yards", 175)]

MEASURES = ["attempts", "completions", "pass_yards", "pass_air_yards", "pass_tds", "ints",
            "sacks", "sack_yards", "carries", "rush_yards", "rush_tds", "targets", "catches",
            "rec_yards", "rec_tds", "rec_air_yards", "yac", "fum_lost", "team_targets",
            "team_air_yards"]


def game_box_score(loaded: DataFrame, roster: DataFrame,
                   excluded: Sequence[str] = EXCLUDED_GAMES,
                   numbers: DataFrame | None = None) -> DataFrame:
    """One fantasy box score per player and game: roles merged, nulls as 0, milestones,
    half and full PPR points, roster name and position, and the team's game number.

    ``loaded`` is the output of ``loaded_plays``; excluded games are removed here but
    still count when numbering a team's games. ``numbers`` (from ``team_game_numbers``)
    may be given when ``loaded`` holds only some of the games, as in incremental runs.
    """
    merged = game_figures(loaded, excluded)
    no_pass = F.col("attempts") == 0
    for c in ["sacks", "sack_yards", "sack_fum"]:
        merged = merged.withColumn(c, F.when(no_pass, F.lit(0)).otherwise(F.col(c)))
    fill = ["attempts", "completions", "pass_yards", "pass_air_yards", "pass_tds", "ints",
            "sacks", "sack_yards", "sack_fum", "carries", "rush_yards", "rush_tds", "rush_fum",
            "targets", "catches", "rec_yards", "rec_tds", "rec_fum", "rec_air_yards", "yac",
            "team_targets", "team_air_yards"]
    merged = merged.select(*GAME_KEYS, "game_num", *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long"))
                                         .alias(c) for c in fill])
    merged = merged.withColumn("fum_lost", F.col("sack_fum") + F.col("rush_fum") + F.col("rec_fum"))
    for name, source, threshold in FLAGS:
        merged = merged.withColumn(name, (F.col(source) >= threshold).cast("int"))
    merged = (merged.withColumn("__half", game_points_hundredths("half_ppr"))
              .withColumn("__full", game_points_hundredths("full_ppr")))
    # Each player's earliest roster listing: a roster-sized table, broadcast by AQE.
    names = roster_first_entry(roster).select("player_id", "full_player_name", "position",
                                              "roster_seq")
    merged = merged.join(names, "player_id", "left")
    if numbers is not None:
        merged = null_safe_join(merged.drop("game_num"), numbers, ["season", "game_id", "posteam"], "left")
    # Rows sharing a player and game id (several posteams, or several games with a
    # null id) keep the smallest posteam (nulls last), then earliest season and week.
    first = keep_first(merged, ["player_id", "game_id"],
                       [F.col("posteam").isNull(), F.col("posteam"), F.col("roster_seq"),
                        F.col("season"), F.col("week")])
    return first.select(
        *GAME_KEYS, "full_player_name", "position", *MEASURES[:-2], "team_targets",
        "team_air_yards", *[name for name, _, _ in FLAGS],
        (F.col("__half") / 100.0).alias("half_ppr"), (F.col("__full") / 100.0).alias("full_ppr"),
        F.col("game_num").cast("int").alias("game_num"), "__half", "__full")


def game_box_score_table(plays: DataFrame, roster: DataFrame,
                         seasons: Sequence[int] | None = SEASONS, max_week: int = MAX_WEEK,
                         excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """``game_box_score`` from the raw plays table, with its published columns only."""
    box = game_box_score(loaded_plays(plays, seasons, max_week, BOX_COLUMNS), roster, excluded)
    return box.drop("__half", "__full")


def _points_decimal(hundredths_sum, digits: int):
    return round_ratio(hundredths_sum, F.lit(100), digits).cast("double")


def season_results(plays: DataFrame, roster: DataFrame, scheme: str = "full_ppr",
                   seasons: Sequence[int] | None = SEASONS, max_week: int = MAX_WEEK,
                   excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """Season points per player (seasons pooled), ranked within roster position."""
    box = game_box_score(loaded_plays(plays, seasons, max_week, BOX_COLUMNS), roster, excluded)
    source = "__full" if scheme == "full_ppr" else "__half"
    totals = box.groupBy("player_id", "full_player_name", "position").agg(
        _points_decimal(F.sum(source), 1).alias("fp"))
    order = [F.col("fp").desc_nulls_last(), F.col("player_id").asc_nulls_last()]
    ranked = bucketed_row_number(totals, ["position"], order, F.floor("fp"), "rank",
                                 descending=True, nulls_last=True)
    return ranked.select("player_id", "full_player_name", "position", "fp", "rank")


def season_points_by_season(plays: DataFrame, roster: DataFrame,
                            seasons: Sequence[int] | None = None, max_week: int = MAX_WEEK,
                            excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """Points per player and season, ranked within season and position."""
    box = game_box_score(loaded_plays(plays, seasons, max_week, BOX_COLUMNS), roster, excluded)
    totals = box.groupBy("season", "player_id").agg(
        F.first("position", ignorenulls=True).alias("position"),
        F.count(F.lit(1)).alias("games"),
        _points_decimal(F.sum("__full"), 1).alias("full_ppr"),
        _points_decimal(F.sum("__half"), 1).alias("half_ppr"))
    order = [F.col("full_ppr").desc_nulls_last(), F.col("player_id").asc_nulls_last()]
    ranked = bucketed_row_number(totals, ["season", "position"], order, F.floor("full_ppr"),
                                 "rank", descending=True, nulls_last=True)
    return ranked.select("season", "player_id", "position", "games", "full_ppr", "half_ppr",
                         "rank")


def weekly_position_ranks(plays: DataFrame, roster: DataFrame,
                          seasons: Sequence[int] | None = None, max_week: int = MAX_WEEK,
                          excluded: Sequence[str] = EXCLUDED_GAMES) -> DataFrame:
    """Each player's weekly full-PPR score ranked within season, week and position."""
    box = game_box_score(loaded_plays(plays, seasons, max_week, BOX_COLUMNS), roster, excluded)
    totals = box.groupBy("season", "week", "player_id").agg(
        F.first("position", ignorenulls=True).alias("position"),
        _points_decimal(F.sum("__full"), 2).alias("full_ppr"))
    order = [F.col("full_ppr").desc_nulls_last(), F.col("player_id").asc_nulls_last()]
    ranked = bucketed_row_number(totals, ["season", "week", "position"], order,
                                 F.floor("full_ppr"), "week_rank", descending=True,
                                 nulls_last=True)
    return ranked.select("season", "week", "player_id", "position", "full_ppr", "week_rank")


def milestone_games(plays: DataFrame, roster: DataFrame, seasons: Sequence[int] | None = None,
                    max_week: int = MAX_WEEK, excluded: Sequence[str] = EXCLUDED_GAMES
                    ) -> DataFrame:
    """Milestone games per player and season; players without any show zeros."""
    box = game_box_score(loaded_plays(plays, seasons, max_week, BOX_COLUMNS), roster, excluded)
    return box.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(name).cast("long").alias(name) for name, _, _ in FLAGS])


def usage_shares(played: DataFrame) -> DataFrame:
    """Each rusher's and receiver's share of team carries, targets and air yards."""
    joined = game_figures(played).where((F.col("carries") > 0) | (F.col("targets") > 0))

    def share(num, den):
        return F.when(F.col(den).isNotNull() & (F.col(den) != 0),
                      F.col(num).cast("double") / F.col(den))

    return joined.select(*GAME_KEYS, "carries", "targets",
                         F.col("rec_air_yards").alias("air_yards"),
                         share("carries", "team_carries").alias("carry_share"),
                         share("targets", "team_targets").alias("target_share"),
                         share("rec_air_yards", "team_air_yards").alias("air_share"))


# DuckDB statements stating what the queries above return, written the direct way: three
# role tables merged with full outer joins on null-safe keys. Tests compare both engines.
LOADED_PLAYS_SQL = """
(select distinct * from plays where season in (2020) and week <= 16)
"""

PLAYED_PLAYS_SQL = f"""
(select * from {LOADED_PLAYS_SQL} where game_id is null or game_id not in ('2011120406'))
"""

LOAD_SEASONS_SQL = f"select {', '.join(LOADED_COLUMNS)} from {PLAYED_PLAYS_SQL}"

PASS_PLAYS_SCORED_SQL = f"""
with p as (select *, 0.04::double * yards_gained + 4 * touchdown - interception as fp
           from {LOADED_PLAYS_SQL} where passer_player_id is not null and sack = 0),
m as (select median(season) as med from p)
select season, play_id, game_id, yardline_100, air_yards, cp, fp,
       coalesce(xyac_mean_yardage, 0)::double as xyac_mean_yardage,
       (season - med)::double as season_c
from p, m where air_yards is not null and cp is not null
"""

RUSH_PLAYS_SCORED_SQL = f"""
with r as (select *, yards_gained / 10 + 6 * touchdown as fp
           from {LOADED_PLAYS_SQL} where rusher_player_id is not null),
j as (select r.*, ro.position from r left join roster ro on ro.player_id = r.rusher_player_id),
m as (select median(season) as med from j)
select season, play_id, game_id, yardline_100, fp, position, (season - med)::double as season_c
from j, m where position is not null
"""

TARGET_PLAYS_SCORED_SQL = f"""
with r as (select *, complete_pass / 2 + yards_gained / 10 + 6 * touchdown as fp
           from {LOADED_PLAYS_SQL} where receiver_player_id is not null),
j as (select r.*, ro.position from r left join roster ro on ro.player_id = r.receiver_player_id),
m as (select median(season) as med from j)
select season, "desc", play_id, game_id, yardline_100, air_yards, yards_gained, touchdown,
       position, cp, coalesce(xyac_median_yardage, 0)::double as xyac_median_yardage, fp,
       (season - med)::double as season_c
from j, m where position is not null and cp is not null
"""

SACK_TOTALS_SQL = f"""
select passer_player_id as player_id, season, game_id, count(*) as sacks,
       coalesce(sum(yards_gained), 0)::bigint as sack_yards,
       coalesce(sum(fumble_lost), 0)::bigint as sack_fum
from {PLAYED_PLAYS_SQL}
where passer_player_id is not null and down is not null and sack = 1
group by all
"""

TEAM_GAME_TOTALS_SQL = f"""
select posteam, game_id,
       case when count(*) filter (where play_type = 'run') > 0
            then count(*) filter (where play_type = 'run') end::bigint as team_carries,
       case when count(*) filter (where tgt) > 0 then count(*) filter (where tgt) end::bigint
         as team_targets,
       case when count(*) filter (where tgt) > 0
            then coalesce(sum(air_yards) filter (where tgt), 0) end::bigint as team_air_yards
from (select *, play_type = 'pass' and down is not null and sack != 1 as tgt
      from {PLAYED_PLAYS_SQL})
group by posteam, game_id
"""


def _sum_na_sql(c: str) -> str:
    return f"case when count({c}) = count(*) then sum({c}) end::bigint"


_PASS_GROUPS_SQL = f"""
select posteam, passer_player_id as player_id, season, week, game_id, count(*) as attempts,
       coalesce(sum(complete_pass), 0)::bigint as completions,
       coalesce(sum(yards_gained), 0)::bigint as yards, {_sum_na_sql("pass_touchdown")} as tds,
       {_sum_na_sql("interception")} as ints, coalesce(sum(air_yards), 0)::bigint as air_yards,
       coalesce(sum(yards_after_catch), 0)::bigint as yac
from {PLAYED_PLAYS_SQL}
where passer_player_id is not null and down is not null and sack != 1
group by all
"""

PASS_BOX_SCORE_SQL = f"""
with p as ({_PASS_GROUPS_SQL}), s as ({SACK_TOTALS_SQL})
select p.*, coalesce(s.sacks, 0)::bigint as sacks, coalesce(s.sack_yards, 0)::bigint as sack_yards,
       coalesce(s.sack_fum, 0)::bigint as sack_fum
from p left join s on p.player_id is not distinct from s.player_id
  and p.season is not distinct from s.season and p.game_id is not distinct from s.game_id
"""

_RUSH_GROUPS_SQL = f"""
select posteam, rusher_player_id as player_id, season, week, game_id, count(*) as carries,
       coalesce(sum(yards_gained), 0)::bigint as yards, {_sum_na_sql("rush_touchdown")} as tds,
       {_sum_na_sql("fumble_lost")} as rush_fum
from {PLAYED_PLAYS_SQL}
where play_type = 'run' and down is not null
group by all
"""

RUSH_BOX_SCORE_SQL = f"""
with r as ({_RUSH_GROUPS_SQL}), t as ({TEAM_GAME_TOTALS_SQL})
select r.*, t.team_carries
from r left join t on r.posteam is not distinct from t.posteam
  and r.game_id is not distinct from t.game_id
"""

_REC_GROUPS_SQL = f"""
select posteam, receiver_player_id as player_id, season, week, game_id, count(*) as targets,
       {_sum_na_sql("complete_pass")} as catches, coalesce(sum(yards_gained), 0)::bigint as yards,
       {_sum_na_sql("pass_touchdown")} as tds, {_sum_na_sql("fumble_lost")} as rec_fum,
       coalesce(sum(air_yards), 0)::bigint as air_yards,
       coalesce(sum(yards_after_catch), 0)::bigint as yac
from {PLAYED_PLAYS_SQL}
where receiver_player_id is not null and down is not null
group by all
"""

REC_BOX_SCORE_SQL = f"""
with c as ({_REC_GROUPS_SQL}), t as ({TEAM_GAME_TOTALS_SQL})
select c.*, t.team_targets, t.team_air_yards
from c left join t on c.posteam is not distinct from t.posteam
  and c.game_id is not distinct from t.game_id
"""

TEAM_GAME_NUMBERS_SQL = f"""
with g as (select season, game_id, posteam, min(week) as wk from {LOADED_PLAYS_SQL}
           where posteam is not null group by all)
select season, game_id, posteam,
       (row_number() over (partition by season, posteam
                           order by wk nulls last, game_id nulls last))::int as game_num
from g
"""

ROSTER_FIRST_ENTRY_SQL = """
select player_id, player, full_player_name, position, roster_seq, n_entries from (
  select *, row_number() over (partition by player_id order by roster_seq) as rn,
         count(*) over (partition by player_id) as n_entries
  from roster) where rn = 1
"""

_KEYS_MATCH = " and ".join(f"k.{c} is not distinct from {{t}}.{c}" for c in GAME_KEYS)

_GAME_BOX_HUNDREDTHS_SQL = f"""
with p as ({PASS_BOX_SCORE_SQL}), r as ({_RUSH_GROUPS_SQL}), c as ({_REC_GROUPS_SQL}),
t as ({TEAM_GAME_TOTALS_SQL}), n as ({TEAM_GAME_NUMBERS_SQL}),
ro as ({ROSTER_FIRST_ENTRY_SQL}),
k as (select posteam, player_id, season, week, game_id from p union
      select posteam, player_id, season, week, game_id from r union
      select posteam, player_id, season, week, game_id from c),
m as (
  select k.*,
    coalesce(p.attempts, 0)::bigint as attempts, coalesce(p.completions, 0)::bigint as completions,
    coalesce(p.yards, 0)::bigint as pass_yards, coalesce(p.air_yards, 0)::bigint as pass_air_yards,
    coalesce(p.tds, 0)::bigint as pass_tds, coalesce(p.ints, 0)::bigint as ints,
    coalesce(p.sacks, 0)::bigint as sacks, coalesce(p.sack_yards, 0)::bigint as sack_yards,
    coalesce(p.sack_fum, 0)::bigint as sack_fum,
    coalesce(r.carries, 0)::bigint as carries, coalesce(r.yards, 0)::bigint as rush_yards,
    coalesce(r.tds, 0)::bigint as rush_tds, coalesce(r.rush_fum, 0)::bigint as rush_fum,
    coalesce(c.targets, 0)::bigint as targets, coalesce(c.catches, 0)::bigint as catches,
    coalesce(c.yards, 0)::bigint as rec_yards, coalesce(c.tds, 0)::bigint as rec_tds,
    coalesce(c.rec_fum, 0)::bigint as rec_fum, coalesce(c.air_yards, 0)::bigint as rec_air_yards,
    coalesce(c.yac, 0)::bigint as yac
  from k
  left join p on {_KEYS_MATCH.format(t="p")}
  left join r on {_KEYS_MATCH.format(t="r")}
  left join c on {_KEYS_MATCH.format(t="c")}),
f as (
  select m.*, (sack_fum + rush_fum + rec_fum)::bigint as fum_lost,
    coalesce(t.team_targets, 0)::bigint as team_targets,
    coalesce(t.team_air_yards, 0)::bigint as team_air_yards,
    ro.full_player_name, ro.position, ro.roster_seq, n.game_num
  from m
  left join t on m.posteam is not distinct from t.posteam and m.game_id is not distinct from t.game_id
  left join ro on m.player_id = ro.player_id
  left join n on m.season = n.season and m.game_id is not distinct from n.game_id
    and m.posteam = n.posteam),
h as (
  select *,
    4 * pass_yards + 400 * pass_tds - 100 * ints + 10 * (rush_yards + rec_yards)
      + 600 * (rush_tds + rec_tds) - 100 * fum_lost as base_h
  from f)
select * exclude (rn) from (
  select *, base_h + 50 * catches as half_h, base_h + 100 * catches as full_h,
    row_number() over (partition by player_id, game_id
                       order by posteam nulls last, roster_seq nulls last, season,
                                week) as rn
  from h) where rn = 1
"""

GAME_BOX_SCORE_SQL = f"""
select posteam, player_id, season, week, game_id, full_player_name, position, attempts,
  completions, pass_yards, pass_air_yards, pass_tds, ints, sacks, sack_yards, carries,
  rush_yards, rush_tds, targets, catches, rec_yards, rec_tds, rec_air_yards, yac, fum_lost,
  team_targets, team_air_yards,
  (pass_yards >= 300)::int as over300_pass, (pass_yards >= 400)::int as over400_pass,
  (rush_yards >= 100)::int as over100_rush, (rush_yards >= 175)::int as over175_rush,
  (rec_yards >= 100)::int as over100_rec, (rec_yards >= 175)::int as over175_rec,
  half_h / 100.0 as half_ppr, full_h / 100.0 as full_ppr, game_num
from ({_GAME_BOX_HUNDREDTHS_SQL})
"""


def _season_results_sql(points: str) -> str:
    return f"""
with g as (select player_id, full_player_name, position,
                  round_even(sum({points})::decimal(38,0) * 0.01::decimal(3,2), 1)::double as fp
           from ({_GAME_BOX_HUNDREDTHS_SQL}) group by all)
select *, (row_number() over (partition by position order by fp desc nulls last,
                                                              player_id nulls last))::int as rank
from g
"""


SEASON_RESULTS_SQL = _season_results_sql("full_h")
SEASON_RESULTS_HALF_PPR_SQL = _season_results_sql("half_h")

USAGE_SHARES_SQL = f"""
with r as ({_RUSH_GROUPS_SQL}), c as ({_REC_GROUPS_SQL}), t as ({TEAM_GAME_TOTALS_SQL}),
k as (select posteam, player_id, season, week, game_id from r union
      select posteam, player_id, season, week, game_id from c),
m as (select k.*, coalesce(r.carries, 0)::bigint as carries,
             coalesce(c.targets, 0)::bigint as targets,
             coalesce(c.air_yards, 0)::bigint as air_yards
      from k left join r on {_KEYS_MATCH.format(t="r")}
      left join c on {_KEYS_MATCH.format(t="c")})
select m.*,
  case when t.team_carries <> 0 then carries / t.team_carries end as carry_share,
  case when t.team_targets <> 0 then targets / t.team_targets end as target_share,
  case when t.team_air_yards <> 0 then air_yards / t.team_air_yards end as air_share
from m left join t on m.posteam is not distinct from t.posteam
  and m.game_id is not distinct from t.game_id
"""

# The same game rows over every season (the default of the per-season jobs).
_ALL_SEASONS_GAME_BOX_SQL = _GAME_BOX_HUNDREDTHS_SQL.replace(
    "season in (2020) and week <= 16", "week <= 16")

SEASON_POINTS_BY_SEASON_SQL = f"""
with g as (select season, player_id, max(position) as position, count(*) as games,
                  round_even(sum(full_h)::decimal(38,0) * 0.01::decimal(3,2), 1)::double
                    as full_ppr,
                  round_even(sum(half_h)::decimal(38,0) * 0.01::decimal(3,2), 1)::double
                    as half_ppr
           from ({_ALL_SEASONS_GAME_BOX_SQL}) group by season, player_id)
select *, (row_number() over (partition by season, position
                              order by full_ppr desc nulls last, player_id nulls last))::int
          as rank
from g
"""

WEEKLY_POSITION_RANKS_SQL = f"""
with g as (select season, week, player_id, max(position) as position,
                  (sum(full_h)::decimal(38,0) * 0.01::decimal(3,2))::double as full_ppr
           from ({_ALL_SEASONS_GAME_BOX_SQL}) group by season, week, player_id)
select *, (row_number() over (partition by season, week, position
                              order by full_ppr desc nulls last, player_id nulls last))::int
          as week_rank
from g
"""

MILESTONE_GAMES_SQL = f"""
select season, player_id, count(*) as games,
       sum((pass_yards >= 300)::int)::bigint as over300_pass,
       sum((pass_yards >= 400)::int)::bigint as over400_pass,
       sum((rush_yards >= 100)::int)::bigint as over100_rush,
       sum((rush_yards >= 175)::int)::bigint as over175_rush,
       sum((rec_yards >= 100)::int)::bigint as over100_rec,
       sum((rec_yards >= 175)::int)::bigint as over175_rec
from ({_ALL_SEASONS_GAME_BOX_SQL}) group by season, player_id
"""
