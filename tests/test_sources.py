"""Page and landed-file loaders against plain-Python parsers (html.parser, csv) on the
stored tables and on small hand-made inputs with the awkward cases."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import html.parser
import re

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from draftlens.plans import collection
from draftlens.sources.html import decode_entities
from draftlens.schemas import BOARD_FILES, BOARD_PAGES
from draftlens.sources.html import REQUIRED_HEADERS

UTC = dt.timezone.utc


class _Tables(html.parser.HTMLParser):
    """Collects header and body cells of the table whose id is 'adp'."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found, self.depth, self.headers, self.rows = False, 0, [], []
        self._cell, self._kind, self._row = None, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table" and dict(attrs).get("id") == "adp" and not self.found:
            self.found, self.depth = True, 1
        elif self.depth:
            if tag == "tr":
                self._row = []
            elif tag in ("th", "td"):
                self._cell, self._kind = [], tag

    def handle_endtag(self, tag):
        if not self.depth:
            return
        if tag == "table":
            self.depth = 0
        elif tag in ("th", "td") and self._cell is not None:
            text = "".join(self._cell).strip(" \t\n\r\f\v")
            (self.headers if self._kind == "th" else self._row).append(text)
            self._cell = None
        elif tag == "tr" and self._row:
            self.rows.append(self._row)

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def _to_int(s):
    return int(s) if re.fullmatch(r"[+-]?\d+", s or "") else None


def _to_adp(s):
    try:
        v = decimal.Decimal(s).quantize(decimal.Decimal("0.01"))
    except (decimal.InvalidOperation, TypeError):
        return None
    return v if abs(v) < 100000 else None


def expected_page(html_text):
    p = _Tables()
    p.feed(html_text)
    if not p.found:
        return "no_table", 0, None, []
    missing = [h for h in REQUIRED_HEADERS if h not in p.headers]
    rows = []
    for cells in p.rows:
        def get(h):
            i = p.headers.index(h) if h in p.headers else -1
            return cells[i] if 0 <= i < len(cells) else None
        rows.append((_to_int(get("Rk")), get("Player"), get("Team"), get("Position(s)"),
                     _to_adp(get("ADP")), _to_int(get("Min")), _to_int(get("Max")),
                     _to_int(get("# Picks"))))
    converts = all(r[0] is not None and r[4] is not None and r[5] is not None
                   and r[6] is not None and r[7] is not None for r in rows)
    if missing or not converts:
        return "unparsed", 0, missing, []
    return "ok", len(rows), [], rows


def _page(rows_html, headers=("Rk", "Player", "Team", "Position(s)", "ADP", "Min", "Max",
                              "# Picks"), table_attr='id="adp" class="data"'):
    head = "".join(f"<th>{h}</th>" for h in headers)
    return (f"<html><body><h1>Average Draft Position</h1><table {table_attr}><thead><tr>{head}"
            f"</tr></thead><tbody>\n{rows_html}</tbody></table></body></html>")


def _row(*cells):
    return "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>\n"


# Made-up pages for the test: entity-escaped names inside links, an extra column, a
# page with no table, one missing a header, one with a non-numeric ADP, reordered
# headers and an unquoted id.
GOOD = _page(_row(1, '<a href="/p/1">D&#39;Andre &amp; Sons</a>', "AAA", "RB", "1.5", 1, 2, 10)
             + _row(2, "Zoë O&#x27;Neil Jr.", "BBB", "WR", "2", 2, 2, 10)
             + _row(3, " Spaced Name ", "FA", "TDSP", "281", 240, 240, 1))
EXTRA = _page(_row(1, "Al Smith", "CCC", "QB", "3.25", 3, 4, 8, 7)
              + _row(2, "Bo &lt;B&gt; Jones", "CCC", "TE", "4", 4, 4, 8, 9),
              headers=("Rk", "Player", "Team", "Position(s)", "ADP", "Min", "Max", "# Picks", "Bye"))
NOTICE = "<html><body><p>The board is being updated, try again later.</p></body></html>"
MISSING = _page(_row(1, "Al Smith", "CCC", "QB", "3.25", 3, 4),
                headers=("Rk", "Player", "Team", "Position(s)", "ADP", "Min", "Max"))
BROKEN = _page(_row(1, "Al Smith", "CCC", "QB", "N/A", 3, 4, 8))
REORDERED = _page(_row("Cy Young", 1, "QB", "DDD", "5.5", 5, 6, 2),
                  headers=("Player", "Rk", "Position(s)", "Team", "ADP", "Min", "Max", "# Picks"),
                  table_attr="class='x' id=adp")

D1, D2, D3 = dt.date(2020, 9, 1), dt.date(2020, 9, 2), dt.date(2020, 9, 3)


def _ts(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


MADE_UP_PAGES = [
    (1, 10, D1, None, _ts(D1, 6), GOOD),
    (2, 10, D1, None, _ts(D1, 9), BROKEN),     # a later capture that fails: 1 still counts
    (3, 10, D2, D1, _ts(D2, 6), MISSING),
    (4, 10, D2, D1, _ts(D3, 6), EXTRA),        # captured a day late, still the board of D2
    (5, 10, D3, None, _ts(D3, 6), NOTICE),
    (6, 11, D1, None, _ts(D1, 6), REORDERED),
    (7, 11, D1, None, _ts(D1, 6), GOOD),       # same capture time: the higher id wins
]


def _check_pages(spark, pages_df, page_rows):
    status = {r["page_id"]: r for r in collection.board_page_status(pages_df).collect()}
    expected_rows = []
    best = {}
    for page_id, board, day, start, at, text in page_rows:
        st, n, missing, rows = expected_page(text)
        got = status[page_id]
        assert (got["status"], got["n_rows"], got["missing_columns"]) == (st, n, missing), page_id
        if st == "ok":
            key = (board, day)
            if key not in best or (at, page_id) > best[key][0]:
                best[key] = ((at, page_id), start, rows)
    for (board, day), (_, start, rows) in best.items():
        expected_rows += [(board, day, start, *r) for r in rows]
    rows, _ = collection.collect_daily_boards(pages_df)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == sorted(expected_rows)


def test_made_up_pages(spark):
    df = spark.createDataFrame(MADE_UP_PAGES, BOARD_PAGES)
    _check_pages(spark, df, MADE_UP_PAGES)
    missing = collection.missing_board_dates(df, D1, dt.date(2020, 9, 5)).collect()
    assert sorted((r["board_id"], r["scrape_date"]) for r in missing) == [
        (10, D3), (10, dt.date(2020, 9, 4)), (11, D2), (11, D3), (11, dt.date(2020, 9, 4))]
    assert collection.missing_board_dates(df, D2, D2).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/board_pages.parquet"
    rows = [tuple(r.values()) for r in pq.read_table(path).to_pylist()]
    _check_pages(spark, spark.read.schema(BOARD_PAGES).parquet(path), rows)


def test_daily_collection_run_is_a_no_op_the_second_time(spark, tmp_path):
    df = spark.createDataFrame(MADE_UP_PAGES, BOARD_PAGES)
    target, status = str(tmp_path / "boards"), str(tmp_path / "status")
    first = collection.daily_collection_run(spark, df, target, D1, D3, status,
                                            str(tmp_path / "s1"))
    assert sorted({(r["board_id"], r["scrape_date"]) for r in first.collect()}) == [
        (10, D1), (10, D2), (11, D1)]
    again = collection.daily_collection_run(spark, df, target, D1, D3, status,
                                            str(tmp_path / "s2"))
    assert again.count() == 0
    assert collection.read_board_table(spark, target).count() == first.count()
    pages = [r[0] for r in spark.read.parquet(status).select("page_id").collect()]
    assert len(pages) == len(set(pages)) > 0


def test_daily_runs_give_what_one_late_run_gives(spark, tmp_path):
    from draftlens.plans import schedule

    df = spark.createDataFrame(MADE_UP_PAGES, BOARD_PAGES)
    captured = sorted(r[0] for r in df.select(schedule.utc_date("captured_at")).collect())
    run, last = captured[0] + dt.timedelta(days=1), captured[-1] + dt.timedelta(days=1)
    once = schedule.collect_until(spark, df, str(tmp_path / "once"), last)
    while run <= last:
        daily = schedule.collect_until(spark, df, str(tmp_path / "daily"), run)
        run += dt.timedelta(days=1)
    again = schedule.collect_until(spark, df, str(tmp_path / "daily"), last)
    want = sorted(map(str, once.collect()))
    assert want and sorted(map(str, daily.collect())) == sorted(map(str, again.collect())) == want
    pages = spark.read.parquet(str(tmp_path / "daily" / "pages")).select("page_id").collect()
    assert len(pages) == len(set(pages)) > 0


def test_entities_are_decoded_once(spark):
    import html

    # Made up for the test: named, numeric and doubly escaped entities, and none at all.
    texts = ["Jos&eacute; &amp; Zo&#235;", "&#38;lt;", "&amp;eacute;", "&#x1F3C8; &#127944;", "&zzz;",
             "a & b; c", "", "&sup2;&lt;&gt;", "Ja&#146;Marr &#x80;5 &#0;"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decode_entities(F.col("t"))).collect()]
    assert got == [html.unescape(t) for t in texts]


# ---- landed CSV files --------------------------------------------------------------

def expected_lines(lines):
    """(accepted rows per file, rejects) computed with the csv module."""
    files: dict[str, list] = {}
    for name, board, no, line, landed in lines:
        files.setdefault(name, []).append((no, line, board, landed))
    accepted, rejects = {}, []
    for name, items in files.items():
        items.sort()
        header = next(csv.reader([items[0][1]])) if items[0][0] == 1 else None
        for no, line, board, landed in items:
            if no == 1 or line == "":
                continue
            fields = next(csv.reader([line]))
            if header is None or len(fields) != len(header):
                rejects.append((name, no, board, line, "field_count"))
                continue
            get = dict(zip(header, fields)).get
            try:
                scrape = dt.datetime.strptime(get("ScrapeDate") or "", "%Y-%m-%d").date()
                start_text = get("StartDate")
                start = (dt.datetime.strptime(start_text, "%Y-%m-%d").date()
                         if start_text else None)
            except ValueError:
                scrape = None
            row = (board, scrape, start if scrape else None, _to_int(get("Rk")), get("Player"),
                   get("Team"), get("Position(s)"), _to_adp(get("ADP")), _to_int(get("Min")),
                   _to_int(get("Max")), _to_int(get("# Picks")))
            if scrape is None or None in (row[3], row[7], row[8], row[9], row[10]):
                rejects.append((name, no, board, line, "bad_value"))
                continue
            accepted.setdefault(name, []).append((row, landed))
    winners = {}
    for name, rows in accepted.items():
        for row, landed in rows:
            key = (row[0], row[1])
            if key not in winners or (landed, name) > winners[key]:
                winners[key] = (landed, name)
    out = [row for name, rows in accepted.items() for row, landed in rows
           if winners[(row[0], row[1])] == (landed, name)]
    return out, rejects


HEADER = "Rk,Player,Team,Position(s),ADP,Min,Max,# Picks,ScrapeDate"
EXPORT_HEADER = ",Rk,Player,Team,Position(s),ADP,Min,Max,# Picks,StartDate,ScrapeDate"

# Made-up landed files for the test: quoted names with apostrophes, commas and doubled
# quotes, an N/A ADP, a truncated line, an empty failed capture, a retry landing later,
# and the export variant with an unnamed index column and a start date.
MADE_UP_FILES = {
    ("landing/b1/ADP_2020-09-08.csv", 1, _ts(dt.date(2020, 9, 8), 6)): [
        HEADER, '1,"D\'Andre Smith",AAA,RB,1.5,1,2,10,2020-09-08',
        '2,"Jones, ""Bo""",BBB,WR,2,2,2,10,2020-09-08', "3,Cy Young,CCC,QB,N/A,3,3,10,2020-09-08",
        "4,Dee Dee,DDD,TE,4.25,4,5,10,2020-0", "5,Ed Eddy ,EEE,TE,281,240,240,1,2020-09-08"],
    ("landing/b1/ADP_2020-09-09.csv", 1, _ts(dt.date(2020, 9, 9), 6)): [
        HEADER, "1,Al One,AAA,RB,1,1,1,12,2020-09-09"],
    ("landing/b1/ADP_2020-09-09_retry1.csv", 1, _ts(dt.date(2020, 9, 11), 6)): [
        HEADER, "1,Al One,AAA,RB,1.1,1,2,12,2020-09-09", "2,Bea Two,BBB,WR,2.2,2,3,12,2020-09-09"],
    ("landing/b1/ADP_2020-09-10.csv", 1, _ts(dt.date(2020, 9, 10), 6)): [""],
    ("landing/b2/ADP_2020-09-08.csv", 2, _ts(dt.date(2020, 9, 8), 7)): [
        EXPORT_HEADER, "0,1,Fay Three,FFF,QB,3,3,3,5,2020-09-07,2020-09-08",
        "1,2,Gus Four,GGG,RB,4,4,4,5,,2020-09-08"],
}


def _made_up_lines():
    return [(name, board, i + 1, line, landed)
            for (name, board, landed), lines in MADE_UP_FILES.items()
            for i, line in enumerate(lines)]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _check_files(spark, lines):
    df = spark.createDataFrame(lines, BOARD_FILES)
    want_rows, want_rejects = expected_lines(lines)
    rows, rejects = collection.load_board_files(df)
    assert _sorted(tuple(r) for r in rows.collect()) == _sorted(want_rows)
    assert _sorted(tuple(r) for r in rejects.collect()) == _sorted(want_rejects)
    return df


def test_made_up_files(spark):
    df = _check_files(spark, _made_up_lines())
    status = {r["file_name"]: (r["status"], r["accepted"], r["rejected"], r["scrape_date"])
              for r in collection.board_file_status(df).collect()}
    assert status == {
        "landing/b1/ADP_2020-09-08.csv": ("loaded", 3, 2, dt.date(2020, 9, 8)),
        "landing/b1/ADP_2020-09-09.csv": ("superseded", 1, 0, dt.date(2020, 9, 9)),
        "landing/b1/ADP_2020-09-09_retry1.csv": ("loaded", 2, 0, dt.date(2020, 9, 9)),
        "landing/b1/ADP_2020-09-10.csv": ("empty", 0, 0, None),
        "landing/b2/ADP_2020-09-08.csv": ("loaded", 2, 0, dt.date(2020, 9, 8)),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_files(spark, data_dir, folder):
    table = pq.read_table(f"{data_dir}/{folder}/board_files.parquet").to_pylist()
    _check_files(spark, [tuple(r.values()) for r in table])


@pytest.mark.parametrize("which", ["rows", "rejects", "status"])
def test_made_up_files_match_sql(spark, tmp_path, which):
    import pyarrow as pa

    from draftlens.sources import landed
    from tests.compare import assert_same, duck

    lines = _made_up_lines()
    table = pa.Table.from_pylist([dict(zip(BOARD_FILES.fieldNames(), r)) for r in lines])
    pq.write_table(table, tmp_path / "board_files.parquet")
    for name in ["adp_snapshots", "board_pages", "draft_picks", "rookie_list", "roster",
                 "plays"]:
        pq.write_table(pa.table({"x": [1]}), tmp_path / f"{name}.parquet")
    df = spark.createDataFrame(lines, BOARD_FILES)
    rows, rejects = collection.load_board_files(df)
    spark_df, sql = {"rows": (rows, landed.LOAD_BOARD_FILES_SQL),
                     "rejects": (rejects, landed.BOARD_FILE_REJECTS_SQL),
                     "status": (collection.board_file_status(df), landed.BOARD_FILE_STATUS_SQL)}[which]
    assert assert_same(spark_df, duck(tmp_path), sql) > 0


@pytest.mark.parametrize("which", ["status", "rows"])
def test_made_up_pages_match_sql(spark, tmp_path, which):
    import pyarrow as pa

    from tests.compare import assert_same, duck

    table = pa.Table.from_pylist([dict(zip(BOARD_PAGES.fieldNames(), r)) for r in MADE_UP_PAGES])
    pq.write_table(table, tmp_path / "board_pages.parquet")
    for name in ["adp_snapshots", "board_files", "draft_picks", "rookie_list", "roster", "plays"]:
        pq.write_table(pa.table({"x": [1]}), tmp_path / f"{name}.parquet")
    df = spark.createDataFrame(MADE_UP_PAGES, BOARD_PAGES)
    spark_df, sql = {"status": (collection.board_page_status(df), collection.BOARD_PAGE_STATUS_SQL),
                     "rows": (collection.collect_daily_boards(df)[0],
                              collection.COLLECT_DAILY_BOARDS_SQL)}[which]
    assert assert_same(spark_df, duck(tmp_path), sql) > 0


def test_text_after_a_closing_quote_is_kept(spark):
    from draftlens.sources.landed import split_fields

    lines = ['1,"Ann" Smith,"a,b","say ""hi""",', '"a" "b",' + '"' + "x" * 100_000 + '"', ""]
    df = spark.createDataFrame([(t,) for t in lines], "t string")
    assert [r[0] for r in df.select(split_fields(F.col("t"))).collect()] == [
        ["1", '"Ann" Smith', "a,b", 'say "hi"', ""], ['"a" "b"', "x" * 100_000], [""]]
