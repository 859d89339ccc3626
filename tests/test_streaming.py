"""Incremental jobs end where the one-off jobs do, however the input is cut into batches,
after a restart, with repeated rows, and when a rerun finds nothing new."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from draftlens import jobs
from draftlens.sources.tables import read_table
from draftlens.streaming import boards as stream_boards
from draftlens.streaming import plays as stream_plays
from draftlens.streaming.sources import table_stream
from tests.compare import normalized


def _land(table: pa.Table, folder: str, name: str, chunks: list[list[int]], start: int) -> None:
    """A table stored as a folder, with one part file for each chunk of rows."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    for i, rows in enumerate(chunks):
        pq.write_table(table.take(rows), f"{folder}/{name}.parquet/part-{start + i:03d}.parquet")


def _cuts(n: int, seed: int) -> tuple[list[list[int]], list[list[int]]]:
    """Row indices in random order cut into five files, plus two files landing later that
    repeat a few rows already sent."""
    order = list(range(n))
    random.Random(seed).shuffle(order)
    first = [order[i::5] for i in range(5)]
    # The last fifth arrives after a restart, together with repeats of earlier rows.
    later = [first.pop(), order[: max(1, n // 20)]]
    return first, later


CASES = {
    "plays": (lambda spark, root: jobs.run_game_box_score(spark, root),
              lambda spark, root: (lambda s, w: stream_plays.stream_game_box_score(
                  spark, s, read_table(spark, root, "roster"), w))),
    "draft_picks": (lambda spark, root: jobs.run_daily_boards_from_picks(spark, root),
                    lambda spark, root: (lambda s, w: stream_boards.picks_stream_daily_board(
                        spark, s, w))),
    "board_pages": (lambda spark, root: jobs.run_collect_daily_boards(spark, root),
                    lambda spark, root: (lambda s, w: stream_boards.ingest_pages_incremental(
                        spark, s, w))),
    "board_files": (lambda spark, root: jobs.run_load_board_files(spark, root),
                    lambda spark, root: (lambda s, w: stream_boards.ingest_files_incremental(
                        spark, s, w))),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", list(CASES))
def test_stream_matches_batch(spark, data_dir, folder, table):
    root = str(data_dir / folder)
    batch_job, stream_job = CASES[table]
    expected = normalized(batch_job(spark, root).collect())

    source = pq.read_table(f"{root}/{table}.parquet")
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    first, later = _cuts(source.num_rows, seed=len(table))
    _land(source, landing, table, first, 0)

    def run():
        stream = table_stream(spark, landing, table)
        return stream_job(spark, root)(stream, work)

    run()
    _land(source, landing, table, later, len(first))
    after_restart = normalized(run().collect())
    assert after_restart == expected
    # A rerun with nothing new leaves the target as it is.
    assert normalized(run().collect()) == expected


def test_replayed_batch_overwrites_itself(spark, tmp_path):
    from draftlens.streaming.upsert import store_batch

    store = str(tmp_path / "store")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "day int, v string")
    store_batch(batch, store, ["day"], 7)
    store_batch(batch, store, ["day"], 7)  # the same micro-batch again after a failure
    store_batch(batch.limit(1), store, ["day"], 8)
    rows = sorted(tuple(r) for r in spark.read.parquet(store).collect())
    assert rows == [("a", 1, 7), ("a", 1, 8), ("b", 2, 7)]


def _land_rows(spark, rows, schema, folder, name, cuts):
    for i, part in enumerate(cuts):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.mode(
            "errorifexists").parquet(f"{folder}/{name}_{i:03d}")


@pytest.mark.parametrize("kind", ["pages", "files"])
def test_made_up_inputs_stream_like_batch(spark, tmp_path, kind):
    import glob
    import shutil

    from draftlens.plans import collection
    from draftlens.schemas import BOARD_FILES, BOARD_PAGES
    from tests.test_sources import MADE_UP_PAGES, _made_up_lines

    rows, schema, name = ((MADE_UP_PAGES, BOARD_PAGES, "board_pages") if kind == "pages"
                          else (_made_up_lines(), BOARD_FILES, "board_files"))
    batch = spark.createDataFrame(rows, schema)
    expected = normalized((collection.collect_daily_boards(batch)[0] if kind == "pages"
                           else collection.load_board_files(batch)[0]).collect())
    staging, landing, work = (str(tmp_path / d) for d in ("staging", "landing", "work"))
    # Later captures and retried files arrive in later batches, after earlier ones.
    order = sorted(range(len(rows)), key=lambda i: rows[i][4] if kind == "files" else rows[i][4])
    cuts = [order[i::3] for i in range(3)]
    _land_rows(spark, rows, schema, staging, name, cuts)
    os.makedirs(f"{landing}/{name}.parquet")
    for i, folder in enumerate(sorted(glob.glob(f"{staging}/{name}_*"))):
        part = glob.glob(f"{folder}/*.parquet")[0]
        shutil.copy(part, f"{landing}/{name}.parquet/part-{i:03d}.parquet")
        stream = table_stream(spark, landing, name)
        run = (stream_boards.ingest_pages_incremental if kind == "pages"
               else stream_boards.ingest_files_incremental)
        got = run(spark, stream, work)
    assert normalized(got.collect()) == expected


def _stream_in_order(spark, folder, name, batches, schema, run):
    """Each batch of rows lands as one more part file and is processed before the next."""
    os.makedirs(f"{folder}/{name}.parquet")
    for i, rows in enumerate(batches):
        table = pa.Table.from_pandas(spark.createDataFrame(rows, schema).toPandas())
        if "html" in table.column_names or "line_no" in table.column_names:
            types = {"line_no": pa.int32(), "scrape_date": pa.date32(), "start_date": pa.date32(),
                     "captured_at": pa.timestamp("us", "UTC"), "landed_at": pa.timestamp("us", "UTC")}
            table = table.cast(pa.schema([(c, types.get(c, table.schema.field(c).type))
                                          for c in table.column_names]))
        pq.write_table(table, f"{folder}/{name}.parquet/part-{i:03d}.parquet")
        got = run(spark, table_stream(spark, folder, name), f"{folder}/work").collect()
    return got


def test_a_later_empty_page_empties_its_day(spark, tmp_path):
    from draftlens.schemas import BOARD_PAGES

    # Pages made up for the test: the second capture of the day lists nobody.
    head = "".join(f"<th>{h}</th>" for h in
                   ["Rk", "Player", "Team", "Position(s)", "ADP", "Min", "Max", "# Picks"])
    row = "".join(f"<td>{v}</td>" for v in [1, "Al Ba", "AAA", "RB", "1.5", 1, 2, 9])
    page = "<table id='adp'><tr>" + head + "</tr>{}</table>"
    day, noon = dt.date(2020, 9, 1), dt.datetime(2020, 9, 1, 12)
    batches = [[(1, 5, day, None, noon, page.format(f"<tr>{row}</tr>"))],
               [(2, 5, day, None, noon + dt.timedelta(hours=1), page.format(""))]]
    assert _stream_in_order(spark, str(tmp_path), "board_pages", batches, BOARD_PAGES,
                            stream_boards.ingest_pages_incremental) == []


def test_files_count_for_the_day_their_lines_give(spark, tmp_path):
    from draftlens.schemas import BOARD_FILES

    # Files made up for the test: one without a date in its name, one named for another day.
    head = "Rk,Player,Team,Position(s),ADP,Min,Max,# Picks,ScrapeDate"
    noon = dt.datetime(2020, 9, 3, 12)

    def lines(name, player, day):
        return [(name, 5, 1, head, noon), (name, 5, 2, f"1,{player},AAA,RB,1.5,1,2,9,{day}", noon)]

    batches = [lines("ADP_2020-09-01.csv", "Al Ba", "2020-09-01"),
               lines("board.csv", "Bo Ca", "2020-09-02"),
               lines("ADP_2020-09-01b.csv", "Cy Da", "2020-09-03")]
    got = _stream_in_order(spark, str(tmp_path), "board_files", batches, BOARD_FILES,
                           stream_boards.ingest_files_incremental)
    assert sorted((str(r["scrape_date"]), r["player"]) for r in got) == [
        ("2020-09-01", "Al Ba"), ("2020-09-02", "Bo Ca"), ("2020-09-03", "Cy Da")]


def _written(target: str) -> dict[str, set[str]]:
    """The data files of each partition; a rewritten partition has files of other names."""
    return {os.path.relpath(folder, target): {f for f in files if f.endswith(".parquet")}
            for folder, _, files in os.walk(target) if "=" in folder}


def test_a_late_pick_rewrites_only_its_own_board_day(spark, tmp_path):
    from draftlens.plans.picks import daily_boards_from_picks
    from draftlens.schemas import DRAFT_PICKS

    days = [dt.date(2020, 8, 1), dt.date(2020, 8, 2)]
    noon = dt.datetime(2020, 8, 3, 12, tzinfo=dt.timezone.utc)

    def pick(board, day, n, player):
        draft = board * 10 + day
        return dict(draft_id=draft, board_id=board, draft_date=days[day], num_teams=12, pick=n,
                    player=player, team="AAA", position="RB", recorded_at=noon)

    first = [pick(b, d, n, f"P{n}") for b in (1, 2) for d in (0, 1) for n in (1, 2)]
    # A new pick of one draft, together with a row that was already sent.
    late = [pick(2, 0, 3, "P3"), first[4]]
    work = f"{tmp_path}/work"
    os.makedirs(f"{tmp_path}/draft_picks.parquet")
    seen = []
    for i, rows in enumerate([first, late]):
        part = spark.createDataFrame([tuple(r[c] for c in DRAFT_PICKS.names) for r in rows], DRAFT_PICKS)
        pq.write_table(part.toArrow(), f"{tmp_path}/draft_picks.parquet/part-{i}.parquet")
        got = stream_boards.picks_stream_daily_board(
            spark, table_stream(spark, str(tmp_path), "draft_picks"), work)
        seen.append(_written(f"{work}/boards"))
    own = "scrape_date=2020-08-01/board_id=2"
    assert {p for p in seen[1] if seen[1][p] != seen[0].get(p)} == {own}
    expected = daily_boards_from_picks(read_table(spark, str(tmp_path), "draft_picks"))
    assert normalized(got.collect()) == normalized(expected.collect())


def test_a_run_is_handled_at_once_and_again_after_a_stop(spark, tmp_path):
    from draftlens.streaming.upsert import run_until_caught_up

    seen = []

    def land(values):
        for v in values:
            pq.write_table(pa.table({"v": [v]}), f"{tmp_path}/in/part-{v}.parquet")

    def handler(batch, batch_id):
        seen.append((batch_id, sorted(r.v for r in batch.collect())))
        if len(seen) == 1:
            raise OSError("stopped")

    def run():
        stream = (spark.readStream.schema("v long").option("maxFilesPerTrigger", 1)
                  .parquet(f"{tmp_path}/in"))
        run_until_caught_up(stream, f"{tmp_path}/work", handler)

    os.makedirs(f"{tmp_path}/in")
    land([0, 1, 2])
    with pytest.raises(OSError):
        run()
    land([3, 4])
    run()
    run()
    assert seen == [(2, [0, 1, 2]), (2, [0, 1, 2]), (4, [3, 4])]


def test_a_run_parses_its_landed_days_once(spark, tmp_path, monkeypatch):
    # A file made up for the test; its lines arrive in three parts.
    lines = ["Rk,Player,Team,Position(s),ADP,Min,Max,# Picks,ScrapeDate",
             "1,Al Ba,AAA,RB,1.5,1,2,9,2020-09-01", "2,Bo Ca,AAA,RB,2.5,1,4,9,2020-09-01"]
    noon = dt.datetime(2020, 9, 2, 12, tzinfo=dt.timezone.utc)
    os.makedirs(f"{tmp_path}/board_files.parquet")
    for i, line in enumerate(lines):
        part = pa.table({"file_name": ["a.csv"], "board_id": [5], "line_no": pa.array([i + 1], pa.int32()),
                         "line": [line], "landed_at": pa.array([noon], pa.timestamp("us", "UTC"))})
        pq.write_table(part, f"{tmp_path}/board_files.parquet/part-{i}.parquet")
    parsed, parse = [], stream_boards.landed.parse_lines
    monkeypatch.setattr(stream_boards.landed, "parse_lines", lambda rows: parsed.append(1) or parse(rows))
    got = stream_boards.ingest_files_incremental(
        spark, table_stream(spark, str(tmp_path), "board_files"), f"{tmp_path}/work")
    assert sorted(r.player for r in got.collect()) == ["Al Ba", "Bo Ca"] and len(parsed) == 1


def test_small_part_files_share_a_micro_batch(spark, tmp_path):
    os.makedirs(f"{tmp_path}/rookie_list.parquet")
    for i in range(5):
        pq.write_table(pa.table({"player": [f"P{i}"], "rookie": pa.array([1], pa.int32())}),
                       f"{tmp_path}/rookie_list.parquet/part-{i}.parquet")
    sizes = []
    query = (table_stream(spark, str(tmp_path), "rookie_list").writeStream
             .foreachBatch(lambda batch, i: sizes.append(batch.count()))
             .option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sizes == [5]


def test_only_slices_that_hold_rows_are_emptied(spark, tmp_path):
    from draftlens.streaming.upsert import replace_slices

    target = f"{tmp_path}/target"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "v string, day int")
    replace_slices(rows, target, ["day"], [(1,), (2,), (3,)])
    assert not os.path.exists(f"{target}/day=3")
    replace_slices(rows.where("day = 1"), target, ["day"], [(1,), (2,)])
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [("a", 1)]
