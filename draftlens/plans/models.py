"""Expected fantasy points models: least-squares fits over the scored plays."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.operators.stats import least_squares_fit
from draftlens.plans.scoring import (MAX_WEEK, SEASONS, pass_plays_scored, rush_plays_scored,
                                     target_plays_scored)

PASS_TERMS = ["air_yards", "cp", "yardline_100", "xyac_mean_yardage", "season_c"]
TARGET_TERMS = ["air_yards", "cp", "yardline_100", "xyac_median_yardage", "season_c"]
# Rushers' positions with their own intercept shift; RB and any other are the baseline.
RUSH_POSITIONS = ["QB", "WR", "TE"]
RUSH_TERMS = ["yardline_100", "season_c", *[f"pos_{p}" for p in RUSH_POSITIONS]]


def expected_pass_points_fit(plays: DataFrame, seasons: Sequence[int] | None = SEASONS,
                             max_week: int = MAX_WEEK) -> DataFrame:
    """Passer points of a dropback on air yards, completion probability, field position,
    expected yards after catch and centred season."""
    rows = pass_plays_scored(plays, seasons, max_week)
    return least_squares_fit(rows, "fp", PASS_TERMS)


def expected_target_points_fit(plays: DataFrame, roster: DataFrame,
                               seasons: Sequence[int] | None = SEASONS,
                               max_week: int = MAX_WEEK) -> DataFrame:
    """Receiver points of a target on the same kind of features."""
    rows = target_plays_scored(plays, roster, seasons, max_week)
    return least_squares_fit(rows, "fp", TARGET_TERMS)


def expected_rush_points_fit(plays: DataFrame, roster: DataFrame,
                             seasons: Sequence[int] | None = SEASONS,
                             max_week: int = MAX_WEEK) -> DataFrame:
    """Rusher points of a run on field position, centred season and position shifts."""
    rows = _with_position_shifts(rush_plays_scored(plays, roster, seasons, max_week))
    return least_squares_fit(rows, "fp", RUSH_TERMS)


def _with_position_shifts(rows: DataFrame) -> DataFrame:
    return rows.withColumns({f"pos_{p}": (F.col("position") == p).cast("int")
                             for p in RUSH_POSITIONS})


def points_over_expected(plays: DataFrame, roster: DataFrame,
                         seasons: Sequence[int] | None = SEASONS,
                         max_week: int = MAX_WEEK) -> DataFrame:
    """Each player's points as passer, rusher and receiver beside what the three models
    expect of the same plays.

    A model is linear, so a player's expected points follow from the sums of each term:
    plays are added up per player first, and only those totals meet the estimates. All
    listings of a repeated roster id count in the fit, the earliest alone in the totals.
    ``expected`` is null where a model has no estimates.
    """
    scored = {
        "pass": (pass_plays_scored(plays, seasons, max_week, ["passer_player_id"])
                 .withColumn("roster_seq", F.lit(0)), "passer_player_id", PASS_TERMS),
        "rush": (_with_position_shifts(rush_plays_scored(
            plays, roster, seasons, max_week, ["rusher_player_id", "roster_seq"])),
            "rusher_player_id", RUSH_TERMS),
        "target": (target_plays_scored(
            plays, roster, seasons, max_week, ["receiver_player_id", "roster_seq"]),
            "receiver_player_id", TARGET_TERMS),
    }
    totals, fits = [], []
    for role, (rows, player, terms) in scored.items():
        used = rows.na.drop(subset=["fp", *terms])
        sums = [F.sum(F.col(t).cast("double")) for t in terms]
        listed = used.groupBy(F.col(player).alias("player_id"), "roster_seq").agg(
            F.count(F.lit(1)).alias("plays"), F.sum("fp").alias("points"),
            F.array(F.count(F.lit(1)).cast("double"), *sums).alias("sums"))
        first = F.min_by(F.struct("plays", "points", "sums"), "roster_seq").alias("first")
        totals.append(listed.groupBy("player_id").agg(first)
                      .select("player_id", F.lit(role).alias("role"), "first.*"))
        estimates = [F.max(F.when(F.col("term") == t, F.col("estimate")))
                     for t in ["intercept", *terms]]
        fits.append(least_squares_fit(used, "fp", terms)
                    .agg(F.array(*estimates).alias("estimates"))
                    .select(F.lit(role).alias("role"), "estimates"))
    # One row per role.
    rows = reduce(DataFrame.union, totals).join(F.broadcast(reduce(DataFrame.union, fits)), "role")
    parts = F.zip_with("estimates", "sums", lambda e, s: F.coalesce(e * s, F.lit(0.0)))
    expected = F.when(F.col("estimates")[0].isNotNull(),
                      F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))
    return (rows.withColumn("expected", expected)
            .select("player_id", "role", "plays", F.round("points", 4).alias("points"),
                    F.round("expected", 4).alias("expected"),
                    F.round(F.col("points") - F.col("expected"), 4).alias("over_expected")))
