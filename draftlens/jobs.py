"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler or notebook calls; each reads what it needs with
``read_table`` and hands the DataFrames to the plan functions, using their defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.plans import (accuracy, boards, collection, models, quality, schedule, scoring,
                             standings, trends)
from draftlens.plans import picks as picks_plan
from draftlens.session import new_work_dir
from draftlens.sources.tables import read_table
from draftlens.streaming import boards as stream_boards
from draftlens.streaming import plays as stream_plays
from draftlens.streaming.sources import table_stream


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "adp_snapshots")


def run_board_history(spark: SparkSession, root: str) -> DataFrame:
    return boards.board_history(_snapshots(spark, root))


def run_daily_draft_count(spark: SparkSession, root: str) -> DataFrame:
    return boards.daily_draft_count(_snapshots(spark, root))


def run_first_week_board(spark: SparkSession, root: str) -> DataFrame:
    return boards.first_week_board(_snapshots(spark, root))


def run_recent_week_board(spark: SparkSession, root: str) -> DataFrame:
    return boards.recent_week_board(_snapshots(spark, root))


def run_draft_trend(spark: SparkSession, root: str) -> DataFrame:
    return boards.draft_trend(_snapshots(spark, root), read_table(spark, root, "rookie_list"))


def run_rookie_trend(spark: SparkSession, root: str) -> DataFrame:
    return boards.rookie_trend(_snapshots(spark, root), read_table(spark, root, "rookie_list"))


def run_daily_board_rank(spark: SparkSession, root: str) -> DataFrame:
    return boards.daily_board_rank(_snapshots(spark, root))


def run_daily_position_rank(spark: SparkSession, root: str) -> DataFrame:
    return boards.daily_position_rank(_snapshots(spark, root))


def run_player_team_changes(spark: SparkSession, root: str) -> DataFrame:
    return boards.player_team_changes(_snapshots(spark, root))


def run_consensus_board(spark: SparkSession, root: str) -> DataFrame:
    return boards.consensus_board(_snapshots(spark, root))


def run_board_volatility(spark: SparkSession, root: str) -> DataFrame:
    return boards.board_volatility(_snapshots(spark, root))


def run_player_rank_series(spark: SparkSession, root: str) -> DataFrame:
    return boards.player_rank_series(_snapshots(spark, root))


# Trends -------------------------------------------------------------------------------

def run_player_trend_slopes(spark: SparkSession, root: str) -> DataFrame:
    return trends.player_trend_slopes(_snapshots(spark, root))


def run_trend_inference(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_inference(_snapshots(spark, root))


def run_regular_players(spark: SparkSession, root: str) -> DataFrame:
    return trends.regular_players(_snapshots(spark, root))


def run_top_fallers(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_fallers(_snapshots(spark, root))


def run_top_risers(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_risers(_snapshots(spark, root))


def run_faller_trend_curves(spark: SparkSession, root: str) -> DataFrame:
    return trends.faller_trend_curves(_snapshots(spark, root))


# Scoring ------------------------------------------------------------------------------

def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plays")


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster")


def _played(spark: SparkSession, root: str) -> DataFrame:
    """What box scores read of the default seasons, without excluded games."""
    return scoring.load_seasons(_plays(spark, root), columns=scoring.BOX_COLUMNS)


def run_load_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Loads the default seasons, writes them partitioned by season to a fresh folder
    under the shared folder, and reads back only the chosen season partitions."""
    return scoring.without_excluded(scoring.stored_plays(_plays(spark, root)))


def run_validate_plays(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_plays(_plays(spark, root), _roster(spark, root))


def run_pass_plays_scored(spark: SparkSession, root: str) -> DataFrame:
    return scoring.pass_plays_scored(_plays(spark, root))


def run_rush_plays_scored(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rush_plays_scored(_plays(spark, root), _roster(spark, root))


def run_target_plays_scored(spark: SparkSession, root: str) -> DataFrame:
    return scoring.target_plays_scored(_plays(spark, root), _roster(spark, root))


def run_sack_totals(spark: SparkSession, root: str) -> DataFrame:
    return scoring.sack_totals(scoring.load_seasons(_plays(spark, root)))


def run_team_game_totals(spark: SparkSession, root: str) -> DataFrame:
    return scoring.team_game_totals(scoring.load_seasons(_plays(spark, root)))


def run_pass_box_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.pass_box_score(_played(spark, root))


def run_rush_box_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rush_box_score(_played(spark, root))


def run_rec_box_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.rec_box_score(_played(spark, root))


def run_game_box_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.game_box_score_table(_plays(spark, root), _roster(spark, root))


def run_team_game_numbers(spark: SparkSession, root: str) -> DataFrame:
    return scoring.team_game_numbers(scoring.loaded_plays(_plays(spark, root)))


def run_roster_first_entry(spark: SparkSession, root: str) -> DataFrame:
    return scoring.roster_first_entry(_roster(spark, root))


def run_season_results(spark: SparkSession, root: str) -> DataFrame:
    return scoring.season_results(_plays(spark, root), _roster(spark, root), "full_ppr")


def run_season_results_half_ppr(spark: SparkSession, root: str) -> DataFrame:
    return scoring.season_results(_plays(spark, root), _roster(spark, root), "half_ppr")


def run_season_points_by_season(spark: SparkSession, root: str) -> DataFrame:
    return scoring.season_points_by_season(_plays(spark, root), _roster(spark, root))


def run_weekly_position_ranks(spark: SparkSession, root: str) -> DataFrame:
    return scoring.weekly_position_ranks(_plays(spark, root), _roster(spark, root))


def run_milestone_games(spark: SparkSession, root: str) -> DataFrame:
    return scoring.milestone_games(_plays(spark, root), _roster(spark, root))


def run_usage_shares(spark: SparkSession, root: str) -> DataFrame:
    return scoring.usage_shares(_played(spark, root))


def run_expected_pass_points_fit(spark: SparkSession, root: str) -> DataFrame:
    return models.expected_pass_points_fit(_plays(spark, root))


def run_expected_target_points_fit(spark: SparkSession, root: str) -> DataFrame:
    return models.expected_target_points_fit(_plays(spark, root), _roster(spark, root))


def run_expected_rush_points_fit(spark: SparkSession, root: str) -> DataFrame:
    return models.expected_rush_points_fit(_plays(spark, root), _roster(spark, root))


# Accuracy -----------------------------------------------------------------------------

def _results(spark: SparkSession, root: str) -> DataFrame:
    return accuracy.finish_ranks(_plays(spark, root), _roster(spark, root))


def run_adp_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return accuracy.adp_accuracy(_snapshots(spark, root), _results(spark, root))


def run_accuracy_curve(spark: SparkSession, root: str) -> DataFrame:
    acc = accuracy.adp_accuracy(_snapshots(spark, root), _results(spark, root))
    return accuracy.accuracy_curve(acc)


def run_accuracy_band(spark: SparkSession, root: str) -> DataFrame:
    acc = accuracy.adp_accuracy(_snapshots(spark, root), _results(spark, root))
    return accuracy.accuracy_band(acc)


def run_points_over_expected(spark: SparkSession, root: str) -> DataFrame:
    return models.points_over_expected(_plays(spark, root), _roster(spark, root))


def run_unmatched_board_names(spark: SparkSession, root: str) -> DataFrame:
    return accuracy.unmatched_board_names(_snapshots(spark, root), _roster(spark, root))


def run_suggest_name_aliases(spark: SparkSession, root: str) -> DataFrame:
    return accuracy.suggest_name_aliases(_snapshots(spark, root), _roster(spark, root))


def run_board_value_gap(spark: SparkSession, root: str) -> DataFrame:
    return accuracy.board_value_gap(_snapshots(spark, root), _results(spark, root))


def run_roster_namesakes(spark: SparkSession, root: str) -> DataFrame:
    return accuracy.roster_namesakes(_roster(spark, root))


# Quality ------------------------------------------------------------------------------

def run_validate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_snapshots(_snapshots(spark, root))


# Picks --------------------------------------------------------------------------------

def _picks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "draft_picks")


# The range used when a table holds no dates at all: empty, so the jobs return no rows.
NO_DATES = (dt.date(1970, 1, 1), dt.date(1969, 12, 31))


def _date_range(df: DataFrame, column: str) -> tuple[dt.date, dt.date]:
    """First and last value of a date column: one small aggregate row."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return (row["lo"], row["hi"]) if row["lo"] is not None else NO_DATES


def run_board_from_picks(spark: SparkSession, root: str) -> DataFrame:
    """A 12-team board over every draft date present."""
    picks = _picks(spark, root)
    start, end = _date_range(picks, "draft_date")
    return picks_plan.board_from_picks(picks, start, end)


def run_daily_boards_from_picks(spark: SparkSession, root: str) -> DataFrame:
    """Recomputes every board day and writes it partitioned by date; returns it read back."""
    path = new_work_dir(spark, "boards-from-picks")
    boards_df = picks_plan.daily_boards_from_picks(_picks(spark, root))
    picks_plan.write_daily_boards(boards_df, path)
    return spark.read.schema(boards_df.schema).parquet(path).select(*boards_df.columns)


def run_position_runs(spark: SparkSession, root: str) -> DataFrame:
    return picks_plan.position_runs(_picks(spark, root))


def run_pick_value_vs_board(spark: SparkSession, root: str) -> DataFrame:
    return picks_plan.pick_value_vs_board(_picks(spark, root), _snapshots(spark, root))


def run_draft_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.draft_standings(_picks(spark, root), _plays(spark, root), _roster(spark, root))


def run_drafts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return picks_plan.drafts_per_day(_picks(spark, root))


def run_approx_drafts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return picks_plan.approx_drafts_per_day(_picks(spark, root))


def run_approx_pick_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return picks_plan.approx_pick_quantiles(_picks(spark, root))


def run_validate_picks(spark: SparkSession, root: str) -> DataFrame:
    return picks_plan.validate_picks(_picks(spark, root))


def run_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return picks_plan.late_arrivals(read_table(spark, root, "board_pages"),
                                    read_table(spark, root, "board_files"), _picks(spark, root))


# Collection ---------------------------------------------------------------------------

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "board_pages")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "board_files")


def run_board_page_status(spark: SparkSession, root: str) -> DataFrame:
    return collection.board_page_status(_pages(spark, root))


def run_collect_daily_boards(spark: SparkSession, root: str) -> DataFrame:
    """Writes the collected boards by date and the page status; returns the boards."""
    work = new_work_dir(spark, "collect")
    rows, status = collection.collect_daily_boards(_pages(spark, root))
    status.write.mode("errorifexists").parquet(f"{work}/page_status")
    collection.write_board_dates(rows, f"{work}/boards")
    return collection.read_board_table(spark, f"{work}/boards")


def run_daily_collection_run(spark: SparkSession, root: str) -> DataFrame:
    """One scheduled run over every captured date into a new target; returns rows added."""
    work = new_work_dir(spark, "daily-run")
    pages = _pages(spark, root)
    start, last = _date_range(pages, "scrape_date")
    return collection.daily_collection_run(spark, pages, f"{work}/boards", start,
                                           last + dt.timedelta(days=1), f"{work}/page_status",
                                           f"{work}/staging-1")


def run_scheduled_collection(spark: SparkSession, root: str) -> DataFrame:
    """Every daily run from the first capture to the day after the last, into a new target."""
    pages = _pages(spark, root)
    _, last = _date_range(pages.select(schedule.utc_date("captured_at").alias("day")), "day")
    return schedule.collect_until(spark, pages, new_work_dir(spark, "schedule"),
                                  last + dt.timedelta(days=1))


def run_missing_board_dates(spark: SparkSession, root: str) -> DataFrame:
    """Board days still to collect over the captured date span."""
    pages = _pages(spark, root)
    start, last = _date_range(pages, "scrape_date")
    return collection.missing_board_dates(pages, start, last + dt.timedelta(days=1))


def run_load_board_files(spark: SparkSession, root: str) -> DataFrame:
    """Loads landed files, writes rows by date and the quarantine; returns the rows."""
    work = new_work_dir(spark, "landed")
    rows, rejects = collection.load_board_files(_files(spark, root))
    rejects.write.mode("errorifexists").parquet(f"{work}/rejects")
    collection.write_board_dates(rows, f"{work}/boards")
    return collection.read_board_table(spark, f"{work}/boards")


def run_full_board_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the combined board history by date; returns it read back."""
    path = new_work_dir(spark, "board-history")
    rows = collection.full_board_history(_snapshots(spark, root), _files(spark, root),
                                         _pages(spark, root))
    collection.write_board_dates(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def run_board_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    return collection.board_file_rejects(_files(spark, root))


def run_board_file_status(spark: SparkSession, root: str) -> DataFrame:
    return collection.board_file_status(_files(spark, root))


def run_export_board_csv(spark: SparkSession, root: str) -> DataFrame:
    """Exports the board table as one CSV file and returns the file read back."""
    path = new_work_dir(spark, "export")
    collection.export_board_csv(_snapshots(spark, root), path)
    return collection.read_export(spark, path)


# Streams ------------------------------------------------------------------------------

def run_stream_game_box_score(spark: SparkSession, root: str) -> DataFrame:
    """Streams the plays table into a fresh game box score target; returns it."""
    work = new_work_dir(spark, "stream-box")
    return stream_plays.stream_game_box_score(spark, table_stream(spark, root, "plays"),
                                              _roster(spark, root), work)


def run_picks_stream_daily_board(spark: SparkSession, root: str) -> DataFrame:
    """Streams the draft picks into fresh daily boards; returns them."""
    work = new_work_dir(spark, "stream-picks")
    return stream_boards.picks_stream_daily_board(spark, table_stream(spark, root, "draft_picks"),
                                                  work)


def run_ingest_pages_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Streams the captured pages into a fresh board table; returns it."""
    work = new_work_dir(spark, "stream-pages")
    return stream_boards.ingest_pages_incremental(spark, table_stream(spark, root, "board_pages"),
                                                  work)


def run_ingest_files_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Streams the landed CSV lines into a fresh board table; returns it."""
    work = new_work_dir(spark, "stream-files")
    return stream_boards.ingest_files_incremental(spark, table_stream(spark, root, "board_files"),
                                                  work)
