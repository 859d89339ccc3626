"""Small worked cases of the rules the jobs keep, each on a few rows built here (names,
teams and ids are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from draftlens.functions.expr import normalize_name
from draftlens.plans import boards, collection, picks, scoring
from draftlens.schemas import ADP_SNAPSHOTS, DRAFT_PICKS, PLAYS, ROOKIE_LIST, ROSTER

DAY = dt.date(2020, 6, 1)


def _snap(spark, rows):
    """rows: (day offset, rk, player, position, team, adp, picks)."""
    full = [(1, 12, rk, player, team, pos, decimal.Decimal(str(adp)), 1, 240, picks,
             DAY + dt.timedelta(days=d), None) for d, rk, player, pos, team, adp, picks in rows]
    return spark.createDataFrame(full, ADP_SNAPSHOTS)


def test_weighted_adp_and_half_even(spark):
    df = _snap(spark, [(0, 1, "Ann", "RB", "AAA", 10.0, 3), (1, 1, "Ann", "RB", "AAA", 20.0, 1),
                       (0, 2, "Bob", "WR", "BBB", 1.2, 1), (1, 2, "Bob", "WR", "BBB", 1.3, 1)])
    got = {r["player"]: r for r in boards.recent_week_board(df).collect()}
    assert (got["Ann"]["adp"], got["Ann"]["picks"]) == (12.5, 4)
    assert got["Bob"]["adp"] == 1.2  # 1.25 rounds half to even


def test_rounded_ties_rank_by_name(spark):
    df = _snap(spark, [(0, 1, "B", "RB", "AAA", 5.01, 1), (0, 2, "A", "RB", "AAA", 5.04, 1)])
    got = {r["player"]: (r["adp"], r["rk"]) for r in boards.first_week_board(df).collect()}
    assert got == {"A": (5.0, 1), "B": (5.0, 2)}


def test_week_windows_are_eight_days(spark):
    rows = [(d, 1, "Ann", "RB", "AAA", 1.0, 1) for d in range(20)]
    df = _snap(spark, rows)
    cols = ["board_id", "scrape_date", "player", "adp", "picks"]
    first = sorted(r["scrape_date"] for r in boards.first_week_rows(df, cols).collect())
    recent = sorted(r["scrape_date"] for r in boards.recent_week_rows(df, cols).collect())
    assert first == [DAY + dt.timedelta(days=d) for d in range(8)]
    assert recent == [DAY + dt.timedelta(days=d) for d in range(12, 20)]


def test_board_ranks_across_and_within_positions(spark):
    df = _snap(spark, [(0, 1, "Ann", "RB", "AAA", 1, 1), (0, 2, "Bob", "WR", "AAA", 2, 1),
                       (0, 3, "Cy", "RB", "AAA", 3, 1)])
    assert [r["board_rank"] for r in boards.daily_board_rank(df).orderBy("rk").collect()] == [1, 2, 3]
    pos = boards.daily_position_rank(df).orderBy("rk").collect()
    assert [(r["position_rank"], r["pos_label"]) for r in pos] == [(1, "RB1"), (1, "WR1"), (2, "RB2")]


def test_absent_first_week_and_team_change(spark):
    first = [(0, 1, "Ann", "RB", "AAA", 1, 5)]
    recent = [(20, 1, "Ann", "RB", "AAA", 1, 5), (20, 2, "New", "QB", "CCC", 2, 5),
              (21, 2, "New", "QB", "DDD", 2, 5)]
    df = _snap(spark, first + recent)
    rookies = spark.createDataFrame([("New", 1), ("New", 1)], ROOKIE_LIST)
    rows = boards.draft_trend(df, rookies).collect()
    new = [r for r in rows if r["player"] == "New"]
    assert len(new) == 2  # one row per team shown in the recent week
    assert all(r["start_rank"] == 300 and r["diff"] == r["rk"] - 300 and r["rookie"] == 1
               for r in new)


def test_undrafted_counts_as_281(spark):
    rows = [(d, 1, dt.date(2020, 7, 1), 12, p, None, None, "QB",
             dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc)) for d in range(10) for p in [1]]
    rows.append((0, 1, dt.date(2020, 7, 1), 12, 240, "Late Pick", "AAA", "TE",
                 dt.datetime(2020, 7, 1, tzinfo=dt.timezone.utc)))
    df = spark.createDataFrame(rows, DRAFT_PICKS)
    got = picks.board_from_picks(df, dt.date(2020, 7, 1), dt.date(2020, 7, 1)).collect()
    assert [(r["player"], r["adp"], r["min_pick"], r["max_pick"], r["picks"]) for r in got] == [
        ("Late Pick", decimal.Decimal("276.90"), 240, 240, 1)]


def _play(pid, **kw):
    base = dict(game_id="2020_01_AAA_BBB", play_id=pid, season=2020, week=1,
                game_date=dt.date(2020, 9, 10), home_team="BBB", away_team="AAA", posteam="AAA",
                defteam="BBB", qtr=1, play_type="pass", desc="made-up play", down=1, ydstogo=10,
                yardline_100=50, passer_player_id=None, rusher_player_id=None,
                receiver_player_id=None, yards_gained=0, air_yards=None, yards_after_catch=None,
                sack=0, touchdown=0, interception=0, complete_pass=0, pass_touchdown=0,
                rush_touchdown=0, fumble_lost=0, cp=None, xyac_mean_yardage=None,
                xyac_median_yardage=None, epa=None, wp=None)
    base.update(kw)
    return tuple(base[f] for f in PLAYS.fieldNames())


def _roster(spark):
    return spark.createDataFrame([("00-P", "P.One", "Pat One", "QB", 1),
                                  ("00-Z", "Z.Two", "Zed Two", "QB", 2),
                                  ("00-Q", "Q.Three", "Quin Three", "WR", 3),
                                  ("00-Q", "Q.Three", "Quin Three", "TE", 4)], ROSTER)


def test_game_points_and_flags(spark):
    plays = [
        _play(1, passer_player_id="00-P", receiver_player_id="00-Q", yards_gained=150,
              complete_pass=1, pass_touchdown=1, touchdown=1),
        _play(2, passer_player_id="00-P", receiver_player_id="00-Q", yards_gained=150,
              complete_pass=1, pass_touchdown=1, touchdown=1),
        _play(3, passer_player_id="00-P", receiver_player_id="00-Q", interception=1),
        _play(4, play_type="run", rusher_player_id="00-P", yards_gained=20, fumble_lost=1),
        _play(5, passer_player_id="00-Z", receiver_player_id="00-P", yards_gained=10,
              complete_pass=1, pass_touchdown=1, touchdown=1),
        _play(6, passer_player_id="00-Z", receiver_player_id="00-P", yards_gained=10,
              complete_pass=1),
        _play(7, passer_player_id="00-Z", receiver_player_id="00-P", yards_gained=5,
              complete_pass=1),
    ]
    df = spark.createDataFrame(plays, PLAYS)
    box = {r["player_id"]: r for r in
           scoring.game_box_score_table(df, _roster(spark)).collect()}
    p = box["00-P"]
    assert (p["half_ppr"], p["full_ppr"]) == (30.0, 31.5)
    assert p["full_ppr"] - p["half_ppr"] == p["catches"] / 2
    flags = ["over300_pass", "over400_pass", "over100_rush", "over175_rush", "over100_rec",
             "over175_rec"]
    assert [p[f] for f in flags] == [1, 0, 0, 0, 0, 0]
    # The receiver listed twice in the roster still has one row per game.
    assert sum(1 for r in scoring.game_box_score_table(df, _roster(spark)).collect()
               if r["player_id"] == "00-Q") == 1


def test_null_aware_sums_and_role_filters(spark):
    plays = [
        _play(1, passer_player_id="00-P", pass_touchdown=1),
        _play(2, passer_player_id="00-P", pass_touchdown=None),
        _play(3, passer_player_id="00-Z", sack=1, yards_gained=-7),  # only a sack
        _play(4, play_type="run", rusher_player_id="00-Q", yards_gained=3),
        _play(5, play_type="run", rusher_player_id="00-Q", yards_gained=4, down=None),
        _play(6, game_id=None, play_type="run", rusher_player_id="00-Q", yards_gained=1),
    ]
    df = scoring.load_seasons(spark.createDataFrame(plays, PLAYS))
    passing = {r["player_id"]: r for r in scoring.pass_box_score(df).collect()}
    assert set(passing) == {"00-P"}
    assert passing["00-P"]["tds"] is None and passing["00-P"]["air_yards"] == 0
    rushing = [r for r in scoring.rush_box_score(df).collect() if r["game_id"] is not None]
    assert [(r["carries"], r["team_carries"]) for r in rushing] == [(1, 2)]
    assert df.where(F.col("game_id").isNull()).count() == 1  # a null game id is kept
    box = {(r["player_id"], r["game_id"]): r for r in
           scoring.game_box_score(df, _roster(spark)).collect()}
    assert box[("00-P", "2020_01_AAA_BBB")]["pass_tds"] == 0


def test_name_normalisation(spark):
    df = spark.createDataFrame([("A.B. Smith",), ("Jeffery Wilson",)], "player string")
    got = [r[0] for r in df.select(normalize_name("player", {"Jeffery Wilson": "Jeff Wilson"}))
           .collect()]
    assert got == ["AB Smith", "Jeff Wilson"]


def test_date_spine_is_half_open(spark):
    b = spark.createDataFrame([(1,)], "board_id long")
    days = [r["scrape_date"] for r in
            collection.date_spine(b, dt.date(2020, 2, 28), dt.date(2020, 3, 1)).collect()]
    assert days == [dt.date(2020, 2, 28), dt.date(2020, 2, 29)]
    assert collection.date_spine(b, dt.date(2020, 3, 1), dt.date(2020, 3, 1)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from draftlens.sources.tables import read_table
    root = str(data_dir / "odd")
    snaps = read_table(spark, root, "adp_snapshots")
    rookies = read_table(spark, root, "rookie_list")
    one = sorted(tuple(r) for r in boards.draft_trend(snaps.coalesce(1), rookies).collect())
    many = sorted(tuple(r) for r in boards.draft_trend(snaps.repartition(13), rookies).collect())
    assert one == many
    ranks = boards.recent_week_board(snaps).groupBy("board_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("rk").alias("lo"), F.max("rk").alias("hi"),
        F.count_distinct("rk").alias("d")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] == r["d"] for r in ranks)


def test_position_runs_need_consecutive_picks(spark):
    day, at = dt.date(2020, 6, 1), dt.datetime(2020, 6, 1)
    rows = [(d, 1, day, 12, p, f"P{p}", "T", "QB", at) for d, ps in ((1, (1, 2, 7)), (2, (3, 4, 5, 9)))
            for p in ps]
    drafted = spark.createDataFrame(rows, "draft_id long, board_id long, draft_date date, num_teams int, "
                                    "pick int, player string, team string, position string, "
                                    "recorded_at timestamp")
    found = [(r.draft_id, r.first_pick, r.last_pick, r.length)
             for r in picks.position_runs(drafted).collect()]
    assert found == [(2, 3, 5, 3)]


def test_picks_against_the_latest_earlier_board(spark):
    from draftlens.plans.picks import pick_value_vs_board
    from draftlens.schemas import ADP_SNAPSHOTS, DRAFT_PICKS

    def board(day, rk, player, adp):
        return (7, 12, rk, player, "AAA", "RB", Decimal(adp), 1, 9, 9, dt.date(2021, 8, day), None)

    def pick(day, n, player):
        return (day, 7, dt.date(2021, 8, day), 12, n, player, "AAA", "RB", dt.datetime(2021, 8, day))

    boards = [board(2, 1, "Al Ba", "1.50"), board(4, 1, "Bo Ca", "1.25"), board(4, 2, "Al Ba", "3.00")]
    picks = [pick(2, 1, "Al Ba"), pick(4, 5, "Al Ba"), pick(4, 6, "Bo Ca"), pick(9, 1, "Al Ba"),
             pick(9, 1, "Al Ba"), pick(9, 2, None)]
    got = pick_value_vs_board(spark.createDataFrame(picks, DRAFT_PICKS),
                              spark.createDataFrame(boards, ADP_SNAPSHOTS))
    assert sorted((r["draft_id"], r["pick"], str(r["board_date"]), r["board_rk"], str(r["value"]))
                  for r in got.collect()) == [
        (2, 1, "None", None, "None"), (4, 5, "2021-08-02", 1, "3.50"),
        (4, 6, "2021-08-02", None, "None"), (9, 1, "2021-08-04", 2, "-2.00")]
