"""Queries whose results no SQL statement states: exact round trips, brute-force
recomputation in Python, and the error bounds of the approximate ones."""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import io
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from draftlens import jobs
from draftlens.plans import collection, scoring
from draftlens.sources.tables import read_table


def _rows(data_dir, folder, table):
    return pq.read_table(f"{data_dir}/{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_round_trip(spark, data_dir, folder, tmp_path):
    root = str(data_dir / folder)
    path = str(tmp_path / "export")
    collection.export_board_csv(read_table(spark, root, "adp_snapshots"), path)
    assert len(glob.glob(f"{path}/*.csv")) == 1
    back = collection.read_export(spark, path).collect()
    source = _rows(data_dir, folder, "adp_snapshots")
    key = sorted(source, key=lambda r: (r["board_id"], r["scrape_date"], r["rk"]))
    assert [r["idx"] for r in back] == list(range(len(source)))
    for got, want in zip(back, key):
        for c in ["board_id", "rk", "player", "team", "position", "adp", "min_pick",
                  "max_pick", "picks", "scrape_date", "start_date"]:
            assert got[c] == want[c], c
    with open(glob.glob(f"{path}/*.csv")[0]) as f:
        assert f.readline().strip() == ",".join(collection.EXPORT_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_bounds(spark, data_dir, folder):
    picks = _rows(data_dir, folder, "draft_picks")
    exact = defaultdict(set)
    for r in picks:
        exact[r["draft_date"]].add(r["draft_id"])
    got = {r["draft_date"]: r["drafts_est"]
           for r in jobs.run_approx_drafts_per_day(spark, str(data_dir / folder)).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= math.ceil(0.05 * len(ids))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_quantiles_within_bounds(spark, data_dir, folder):
    seen = {tuple(r.values()) for r in _rows(data_dir, folder, "draft_picks")}
    by_player = defaultdict(list)
    cols = list(_rows(data_dir, folder, "draft_picks")[0])
    for row in seen:
        r = dict(zip(cols, row))
        if r["player"] is not None:
            by_player[(r["board_id"], r["player"])].append(r["pick"])
    got = jobs.run_approx_pick_quantiles(spark, str(data_dir / folder)).collect()
    assert len(got) == len(by_player)
    for r in got:
        picks = sorted(by_player[(r["board_id"], r["player"])])
        n = len(picks)
        assert r["picks"] == n and r["p10"] <= r["p50"] <= r["p90"]
        slack = max(1, math.ceil(0.01 * n))
        for q, value in [(0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(picks) if p == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_player_rank_series_brute_force(spark, data_dir):
    source = {tuple(r.values()): r for r in _rows(data_dir, "odd", "adp_snapshots")}.values()
    series = defaultdict(list)
    for r in source:
        series[(r["board_id"], r["player"])].append(
            (r["scrape_date"], r["rk"], float(r["adp"]), r["picks"]))
    got = jobs.run_player_rank_series(spark, str(data_dir / "odd")).collect()
    assert len(got) == len(series)
    for r in got:
        want = sorted(series[(r["board_id"], r["player"])])
        assert [tuple(p) for p in r["series"]] == want
        assert (r["n"], r["first_date"], r["last_date"]) == (len(want), want[0][0], want[-1][0])


def test_load_seasons_reads_only_chosen_partitions(spark, data_dir):
    df = jobs.run_load_seasons(spark, str(data_dir / "sf0.01"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    filters = [line for line in out.getvalue().splitlines() if "PartitionFilters" in line]
    assert filters and "season" in filters[0] and "2020" in filters[0]
    assert {r["season"] for r in df.select("season").distinct().collect()} == {2020}


@pytest.mark.parametrize("job,rows_job,target,terms", [
    (jobs.run_expected_pass_points_fit, jobs.run_pass_plays_scored, "fp",
     ["air_yards", "cp", "yardline_100", "xyac_mean_yardage", "season_c"]),
    (jobs.run_expected_target_points_fit, jobs.run_target_plays_scored, "fp",
     ["air_yards", "cp", "yardline_100", "xyac_median_yardage", "season_c"]),
])
def test_expected_points_fit_against_numpy(spark, data_dir, job, rows_job, target, terms):
    root = str(data_dir / "sf0.01")
    rows = [r for r in rows_job(spark, root).collect()
            if all(r[c] is not None for c in [target, *terms])]
    fit = {r["term"]: r for r in job(spark, root).collect()}
    live = [t for t in terms if len({r[t] for r in rows}) > 1]
    X = np.array([[1.0] + [float(r[t]) for t in live] for r in rows])
    y = np.array([float(r[target]) for r in rows])
    beta = np.linalg.lstsq(X, y, rcond=None)[0]
    assert fit["intercept"]["n"] == len(rows)
    assert fit["intercept"]["estimate"] == pytest.approx(beta[0], rel=1e-6, abs=1e-9)
    for t, b in zip(live, beta[1:]):
        assert fit[t]["estimate"] == pytest.approx(b, rel=1e-6, abs=1e-9)
    for t in set(terms) - set(live):
        assert fit[t]["estimate"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_points_over_expected_against_numpy(spark, data_dir, folder):
    got = {(r["role"], r["player_id"]): r
           for r in jobs.run_points_over_expected(spark, str(data_dir / folder)).collect()}
    plays = [dict(p) for p in {tuple(r.items()) for r in _rows(data_dir, folder, "plays")}
             if dict(p)["season"] == 2020 and dict(p)["week"] <= 16]
    listings = defaultdict(list)
    for r in sorted(_rows(data_dir, folder, "roster"), key=lambda r: r["roster_seq"]):
        if r["position"] is not None:
            listings[r["player_id"]].append(r["position"])
    want = {}
    for role, player, terms in [
            ("pass", "passer_player_id", ["air_yards", "cp", "yardline_100", "xyac_mean_yardage"]),
            ("target", "receiver_player_id",
             ["air_yards", "cp", "yardline_100", "xyac_median_yardage"])]:
        used = []
        for p in plays:
            parts = [p[c] for c in ("yards_gained", "touchdown",
                                    "interception" if role == "pass" else "complete_pass")]
            x = [(p[t] or 0.0) if t.startswith("xyac") else p[t] for t in terms]
            if p[player] is None or None in parts + x or (role == "pass" and p["sack"] != 0):
                continue
            yards, score, other = parts
            fp = (0.04 * yards + 4 * score - other if role == "pass"
                  else other / 2 + yards / 10 + 6 * score)
            copies = 1 if role == "pass" else len(listings[p[player]])
            used += [(p[player], i, fp, [1.0, *x]) for i in range(copies)]
        beta = np.linalg.lstsq(np.array([u[3] for u in used]), np.array([u[2] for u in used]))[0]
        for who, copy, fp, x in used:
            if copy == 0:
                total = want.setdefault((role, who), [0, 0.0, 0.0])
                total[0] += 1
                total[1] += fp
                total[2] += float(beta @ x)
    assert want and want.keys() == {k for k in got if k[0] != "rush"}
    assert any(role == "rush" for role, _ in got)
    for key, (n, points, expected) in want.items():
        row = got[key]
        assert row["plays"] == n
        assert (row["points"], row["expected"], row["over_expected"]) == pytest.approx(
            (points, expected, points - expected), abs=2e-4)
    assert sum(r["over_expected"] for (role, _), r in got.items() if role == "pass") == \
        pytest.approx(0, abs=1e-4 * len(got))


def test_rush_fit_position_terms(spark, data_dir):
    root = str(data_dir / "sf0.01")
    fit = [r["term"] for r in jobs.run_expected_rush_points_fit(spark, root).collect()]
    assert fit == ["intercept", "yardline_100", "season_c", "pos_QB", "pos_WR", "pos_TE"]


def test_season_points_over_all_seasons(spark, data_dir):
    root = str(data_dir / "sf0.01")
    plays = read_table(spark, root, "plays")
    box = scoring.game_box_score_table(plays, read_table(spark, root, "roster"), seasons=None)
    totals = defaultdict(float)
    for r in box.collect():
        totals[(r["season"], r["player_id"])] += r["full_ppr"]
    got = jobs.run_season_points_by_season(spark, root).collect()
    assert len(got) == len(totals)
    for r in got:
        assert r["full_ppr"] == pytest.approx(round(totals[(r["season"], r["player_id"])], 1),
                                              abs=0.051)
    seasons = {r["season"] for r in got}
    assert len(seasons) > 1


def test_daily_csv_folder_reads_back(spark, data_dir, tmp_path):
    from draftlens.sources.csv_files import read_snapshot_csvs, stamp_snapshot

    folder = tmp_path / "landing"
    folder.mkdir()
    source = [r for r in _rows(data_dir, "odd", "adp_snapshots")]
    days = sorted({r["scrape_date"] for r in source})[:3]
    chosen = [r for r in source if r["scrape_date"] in days]
    for day in days:
        lines = ["Rk,Player,Team,Position(s),ADP,Min,Max,# Picks,ScrapeDate"]
        for r in sorted((r for r in chosen if r["scrape_date"] == day), key=lambda r: r["rk"]):
            name = f'"{r["player"]}"' if "," in r["player"] or "'" in r["player"] else r["player"]
            lines.append(f'{r["rk"]},{name},{r["team"]},{r["position"]},{r["adp"]},'
                         f'{r["min_pick"]},{r["max_pick"]},{r["picks"]},{day}')
        (folder / f"ADP_{day}.csv").write_text("\n".join(lines) + "\n")
    (folder / "ADP_2020-05-31.csv").write_text("\n")  # a failed capture: one empty line
    (folder / "notes.txt").write_text("not a board\n")
    got = read_snapshot_csvs(spark, str(folder), board_id=chosen[0]["board_id"]).collect()
    want = sorted((r["board_id"], r["scrape_date"], r["rk"], r["player"], r["adp"])
                  for r in chosen)
    assert sorted((r["board_id"], r["scrape_date"], r["rk"], r["player"], r["adp"])
                  for r in got) == want
    stamped = stamp_snapshot(spark.createDataFrame([(1,)], "rk int"),
                             days[0], True).collect()[0]
    assert (stamped["scrape_date"], stamped["start_date"]) == (
        days[0], days[0] - dt.timedelta(days=1))


def test_lookup_csv_with_quotes(spark, tmp_path):
    from draftlens.schemas import ROOKIE_LIST
    from draftlens.sources.csv_files import read_lookup_csv

    path = tmp_path / "rookie_lookup.csv"
    # Made-up rookie names for the test, quoted as the lookup files are.
    path.write_text('"Player","Rookie"\n"D\'Andre Hill",1\n"Smith, Jr.",1\n"Trailing ",1\n')
    got = read_lookup_csv(spark, str(path), "Player string, Rookie int",
                          {"Player": "player", "Rookie": "rookie"})
    assert got.schema.fieldNames() == ROOKIE_LIST.fieldNames()
    assert sorted(tuple(r) for r in got.collect()) == [
        ("D'Andre Hill", 1), ("Smith, Jr.", 1), ("Trailing ", 1)]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_board_dates_round_trip_and_replace_only_their_dates(spark, data_dir, tmp_path, fmt):
    from pyspark.sql import functions as F

    rows = collection.read_board_table(spark, str(data_dir / "sf0.01" / "adp_snapshots.parquet"))
    path = str(tmp_path / "boards")
    collection.write_board_dates(rows, path, fmt)
    first_day = rows.agg(F.min("scrape_date")).first()[0]
    # Rewriting one date leaves the others as they were.
    collection.write_board_dates(rows.where(F.col("scrape_date") == first_day)
                                 .withColumn("picks", F.lit(0)), path, fmt)
    back = collection.read_board_table(spark, path, fmt)
    assert back.count() == rows.count()
    changed = back.where(F.col("picks") == 0).select("scrape_date").distinct().collect()
    assert [r[0] for r in changed] == [first_day]
    names = {r["player"] for r in back.collect()}
    assert names == {r["player"] for r in rows.collect()}


def test_jobs_on_empty_tables(spark, tmp_path):
    from draftlens import jobs as all_jobs
    from draftlens.schemas import SCHEMAS

    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    names = sorted(n[len("run_"):] for n in dir(all_jobs) if n.startswith("run_"))
    for name in names:
        rows = getattr(all_jobs, f"run_{name}")(spark, str(tmp_path)).collect()
        # The fits still report their terms (with null estimates and n = 0).
        assert all(r["estimate"] is None for r in rows) if name.endswith("_fit") else not rows, name
