"""Physical plans: Python runs only where a job needs it, and never row at a time."""

from __future__ import annotations

import contextlib
import io
import re
from pathlib import Path

import pytest

from draftlens import jobs
from draftlens.plans import boards
from draftlens.session import shared_dir

STREAMS = {"stream_game_box_score", "picks_stream_daily_board", "ingest_pages_incremental",
           "ingest_files_incremental"}
# Jobs that hand one small aggregate row or one chart series at a time to pandas.
PANDAS = {"expected_pass_points_fit": "MapInPandas", "expected_target_points_fit": "MapInPandas",
          "expected_rush_points_fit": "MapInPandas", "points_over_expected": "MapInPandas",
          "accuracy_band": "FlatMapGroupsInPandas", "accuracy_curve": "FlatMapGroupsInPandas",
          "faller_trend_curves": "FlatMapGroupsInPandas"}
NAMES = sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_")
               and n[len("run_"):] not in STREAMS)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_python_only_where_needed(spark, data_dir, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, str(data_dir / "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    python_nodes = [n for n in ("MapInPandas", "FlatMapGroupsInPandas") if n in plan]
    assert python_nodes == ([PANDAS[name]] if name in PANDAS else [])


# Jobs allowed a single-partition exchange: the one-row sums of a least-squares fit.
SINGLE_PARTITION = {"expected_pass_points_fit", "expected_target_points_fit",
                    "expected_rush_points_fit", "points_over_expected"}


@pytest.mark.parametrize("name", NAMES)
def test_no_data_funnels_through_one_partition(spark, data_dir, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, str(data_dir / "sf0.001")))
    assert ("SinglePartition" in plan) == (name in SINGLE_PARTITION)


@pytest.mark.parametrize("name", ["pass_box_score", "rush_box_score", "rec_box_score", "usage_shares",
                                  "game_box_score", "draft_standings"])
def test_box_scores_read_plays_once_and_store_nothing(spark, data_dir, name):
    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir()) if folder.exists() else set()
    plan = _plan(getattr(jobs, f"run_{name}")(spark, str(data_dir / "sf0.001")))
    assert len(re.findall(r"Location: .*plays\.parquet", plan)) == 1
    assert (set(folder.iterdir()) if folder.exists() else set()) == before


@pytest.mark.parametrize("build, kept", [(boards.recent_week_board, range(13, 21)),
                                         (boards.first_week_board, range(1, 9))])
def test_week_boards_read_the_days_of_the_week_only(spark, tmp_path, build, kept):
    rows = spark.range(1, 21).selectExpr(
        "1L as board_id", "'A' as player", "'QB' as position", "'X' as team", "1 as rk", "100 as picks",
        "cast(id as decimal(7,2)) as adp", "date_add(date'2020-07-31', cast(id as int)) as scrape_date")
    path = str(tmp_path / "boards")
    rows.write.partitionBy("scrape_date").parquet(path)
    board = build(spark.read.parquet(path))
    filters = re.findall(r"PartitionFilters: \[.*scrape_date#\d+ IN \((.*?)\)", _plan(board))
    assert filters and all(sorted(map(int, re.findall(r"2020-08-(\d\d)", f))) == list(kept)
                           for f in filters)
    assert board.first()["picks"] == 800
