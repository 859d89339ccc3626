"""Daily board collection: captured pages and landed CSV files become a date-partitioned
board table, with a status per page or file, a quarantine of bad lines, the dates still
to collect, and a CSV export.

Writers replace whole dates (dynamic partition overwrite), so rerunning a load for the
same dates leaves the same table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.operators.ranking import positions_in_order
from draftlens.plans.boards import board_rows
from draftlens.schemas import BOARD_ROW
from draftlens.sources import landed
from draftlens.sources.html import PARSED_PAGES_SQL, TABLE_PATTERN, parse_board_pages, sql_text

PAGE_KEYS = ["page_id", "board_id", "scrape_date", "start_date", "captured_at"]
# Spark's CSV writer and reader trim outer spaces by default; names keep theirs.
CSV_TEXT_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per page with its parse result in ``__page``."""
    return parse_board_pages(pages.select(*PAGE_KEYS, "html")).drop("html")


def board_page_status(pages: DataFrame) -> DataFrame:
    """Status of every captured page (ok, unparsed, no_table), rows it yields and the
    required headers it lacks."""
    return status_from_parsed(parsed_pages(pages))


def status_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.select("page_id", "board_id", "scrape_date", "captured_at", "__page.status",
                         "__page.n_rows", "__page.missing_columns")


def rows_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rows of the usable page that counts for each board day: latest capture, then
    highest page id."""
    # Usable pages rank first inside the window, and the status is tested only after it:
    # a filter placed before the window would be pushed into the staged parse and repeat
    # it. A board day is captured a few times at most, so this window stays small.
    usable = F.col("__page.status") == "ok"
    w = Window.partitionBy("board_id", "scrape_date").orderBy(
        usable.desc(), F.col("captured_at").desc(), F.col("page_id").desc())
    chosen = (parsed.withColumn("__rn", F.row_number().over(w))
              .where((F.col("__rn") == 1) & usable))
    return (chosen.select("board_id", "scrape_date", "start_date",
                          F.explode("__page.rows").alias("__r"))
            .select(*[F.col(c) if c in ("board_id", "scrape_date", "start_date")
                      else F.col(f"__r.{c}").alias(c) for c in BOARD_ROW.fieldNames()]))


def collect_daily_boards(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Board rows and the per-page status, from captured pages."""
    parsed = parsed_pages(pages)
    return rows_from_parsed(parsed), status_from_parsed(parsed)


def write_board_dates(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Writes board rows partitioned by date, replacing every date written (and no
    other). ``fmt`` is ``parquet`` or ``csv`` (with a header, names kept exactly)."""
    writer = (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("scrape_date"))
    if fmt == "csv":
        writer.option("header", True).options(**CSV_TEXT_EXACT).csv(path)
    else:
        writer.parquet(path)


def read_board_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A board table written by these jobs, columns in the standard order."""
    reader = spark.read.schema(BOARD_ROW)
    if fmt == "csv":
        reader = reader.option("header", True).options(**CSV_TEXT_EXACT)
        return reader.csv(path).select(*BOARD_ROW.fieldNames())
    return reader.parquet(path).select(*BOARD_ROW.fieldNames())


def date_spine(boards: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """(board_id, scrape_date) for each board and each date in [start, end); empty when
    end <= start. Each board row is expanded, so no join builds the pairs."""
    days = (end - start).days
    if days <= 0:
        return boards.select("board_id", F.lit(None).cast("date").alias("scrape_date")).limit(0)
    dates = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    return boards.select("board_id", F.explode(dates).alias("scrape_date"))


def missing_board_dates(pages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Board days in [start, end) with no captured page holding a board table."""
    boards = pages.select("board_id").distinct()
    # A page holding the board table counts as done even if it failed to parse.
    done = (pages.where((F.col("scrape_date") >= F.lit(start)) & (F.col("scrape_date") < F.lit(end))
                        & F.col("html").rlike(TABLE_PATTERN))
            .select("board_id", "scrape_date"))
    return date_spine(boards, start, end).join(done, ["board_id", "scrape_date"], "left_anti")


def daily_collection_run(spark: SparkSession, pages: DataFrame, target: str, start: dt.date,
                         end: dt.date, status_path: str, staging: str) -> DataFrame:
    """Collects every board day in [start, end) that the target lacks, from its latest
    usable page, appending those dates only; days already in the target are untouched.

    The new rows are first written to ``staging`` (a folder unique to this run), then
    appended to ``target``; the staged rows are returned. A second run finds nothing
    missing and adds nothing; each page has one status row, from the run that first saw it.
    """
    in_range = pages.where((F.col("scrape_date") >= F.lit(start)) & (F.col("scrape_date") < F.lit(end)))
    try:
        # The target is partitioned by date, so the range filter prunes to the run's dates.
        present = (read_board_table(spark, target)
                   .where((F.col("scrape_date") >= F.lit(start)) & (F.col("scrape_date") < F.lit(end)))
                   .select("board_id", "scrape_date").distinct())
        todo = in_range.join(present, ["board_id", "scrape_date"], "left_anti")
    except AnalysisException as err:
        # A target that does not exist yet holds no dates.
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        todo = in_range
    rows, status = collect_daily_boards(todo)
    try:
        status = status.join(spark.read.parquet(status_path).select("page_id"), "page_id",
                             "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    status.write.mode("append").parquet(status_path)
    rows.write.mode("errorifexists").partitionBy("scrape_date").parquet(staging)
    added = read_board_table(spark, staging)
    added.write.mode("append").partitionBy("scrape_date").parquet(target)
    return read_board_table(spark, staging)


def full_board_history(snapshots: DataFrame, files: DataFrame, pages: DataFrame) -> DataFrame:
    """One history from loaded boards, landed files and captured pages, with ``source``
    (``loaded``, ``file`` or ``page``). Each board day comes whole from the first of them, in
    this order, that has rows for it."""
    columns = BOARD_ROW.fieldNames()
    sources = {"loaded": board_rows(snapshots, columns), "file": load_board_files(files)[0],
               "page": collect_daily_boards(pages)[0]}
    parts = [rows.select(*columns, F.lit(name).alias("source"), F.lit(i).alias("__order"))
             for i, (name, rows) in enumerate(sources.items())]
    # A window holds the rows of one board day, a few hundred for each source.
    day = Window.partitionBy("board_id", "scrape_date")
    return (reduce(DataFrame.unionByName, parts).withColumn("__first", F.min("__order").over(day))
            .where(F.col("__order") == F.col("__first")).select(*columns, "source"))


def load_board_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Board rows from landed CSV lines, and the quarantined lines."""
    parsed = landed.parse_lines(files)
    return landed.board_rows_from_lines(parsed), landed.rejected_lines(parsed)


def board_file_rejects(files: DataFrame) -> DataFrame:
    return landed.rejected_lines(landed.parse_lines(files))


def board_file_status(files: DataFrame) -> DataFrame:
    return landed.file_status(files, landed.parse_lines(files))


EXPORT_COLUMNS = ["idx", "board_id", "rk", "player", "team", "position", "adp", "min_pick",
                  "max_pick", "picks", "scrape_date", "start_date"]


def export_rows(snapshots: DataFrame) -> DataFrame:
    """Every board row, repeats included, with ``idx`` = 0-based position in board, date
    and rank order."""
    return positions_in_order(snapshots, ["board_id", "scrape_date", "rk"], "idx").select(*EXPORT_COLUMNS)


def export_board_csv(snapshots: DataFrame, path: str) -> None:
    """Writes the board table as one CSV file with a header, in ``idx`` order, into a
    folder that must not exist yet (nothing already there is replaced).

    One file needs one writer task; it sorts its rows itself, spilling to disk.
    """
    rows = export_rows(snapshots).repartition(1).sortWithinPartitions("idx")
    (rows.write.mode("errorifexists").option("header", True)
     .options(**CSV_TEXT_EXACT).option("dateFormat", "yyyy-MM-dd").csv(path))


EXPORT_SCHEMA = ("idx long, board_id long, rk int, player string, team string, "
                 "position string, adp decimal(7,2), min_pick int, max_pick int, picks int, "
                 "scrape_date date, start_date date")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(EXPORT_SCHEMA).option("header", True).options(**CSV_TEXT_EXACT)
            .option("dateFormat", "yyyy-MM-dd").csv(path))



# DuckDB statements stating what the page jobs return (registered date ranges cover
# every captured date).
BOARD_PAGE_STATUS_SQL = f"""
select page_id, board_id, scrape_date, captured_at, status, n_rows, missing_columns
from ({PARSED_PAGES_SQL})
"""

COLLECT_DAILY_BOARDS_SQL = f"""
with w as (select * from (
             select *, row_number() over (partition by board_id, scrape_date
                                          order by (status = 'ok') desc, captured_at desc,
                                                   page_id desc) as rn
             from ({PARSED_PAGES_SQL}))
           where rn = 1 and status = 'ok')
select board_id, scrape_date, start_date, unnest(rows, recursive := true) from w
"""

_BOARD_ROW_SQL = ", ".join(BOARD_ROW.fieldNames())

FULL_BOARD_HISTORY_SQL = f"""
select {_BOARD_ROW_SQL}, source from (
  select 1 as o, 'loaded' as source, {_BOARD_ROW_SQL} from (select distinct * from adp_snapshots)
  union all select 2, 'file', {_BOARD_ROW_SQL} from ({landed.LOAD_BOARD_FILES_SQL})
  union all select 3, 'page', {_BOARD_ROW_SQL} from ({COLLECT_DAILY_BOARDS_SQL}))
qualify o = min(o) over (partition by board_id, scrape_date)
"""

MISSING_BOARD_DATES_SQL = f"""
with r as (select min(scrape_date) as lo, max(scrape_date) as hi from board_pages),
d as (select b.board_id, unnest(generate_series(r.lo, r.hi, interval 1 day))::date as scrape_date
      from (select distinct board_id from board_pages) b, r),
done as (select board_id, scrape_date from board_pages
         where regexp_matches(html, {sql_text(TABLE_PATTERN)}))
select d.board_id, d.scrape_date from d anti join done using (board_id, scrape_date)
"""

EXPORT_BOARD_CSV_SQL = """
select (row_number() over (order by board_id, scrape_date, rk) - 1)::bigint as idx, board_id,
       rk, player, team, position, adp, min_pick, max_pick, picks, scrape_date, start_date
from adp_snapshots
"""
