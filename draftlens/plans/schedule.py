"""Board collection on a daily schedule, into tables that last from run to run."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from draftlens.plans.collection import parsed_pages
from draftlens.schemas import BOARD_ROW
from draftlens.sources.html import PARSED_PAGES_SQL

BOARD_DAY = ["board_id", "scrape_date"]
COLLECTED_ROW = StructType([StructField("run_date", DateType()), StructField("page_id", LongType()),
                            *BOARD_ROW.fields])


def utc_date(timestamp: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def first_run() -> Column:
    """The first daily run that sees a page: it covers only captures and board dates before it."""
    return F.date_add(F.greatest(utc_date("captured_at"), "scrape_date"), 1)


def _lasting_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table kept between runs, empty before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def collect_until(spark: SparkSession, pages: DataFrame, folder: str, last_run: dt.date) -> DataFrame:
    """Catches up on all daily runs up to ``last_run`` and returns the board table.

    ``folder`` keeps two tables between calls: ``pages``, each page once with its status
    and parsed rows, and ``boards``. A run takes every board day that has no rows yet from
    the usable page captured last before the run (then the highest page id); days with
    rows stay as they are. Several missed runs are caught up in one job, with the result
    that daily calls would have given; repeating a call adds nothing. A page that cannot be
    read only gets its status.
    """
    known_path, boards_path = f"{folder}/pages", f"{folder}/boards"
    parsed_schema = parsed_pages(pages).schema
    known = _lasting_table(spark, known_path, parsed_schema)
    new = (pages.where(first_run() <= F.lit(last_run))
           .join(known.select("page_id"), "page_id", "left_anti"))
    parsed_pages(new).write.mode("append").parquet(known_path)

    known = spark.read.schema(parsed_schema).parquet(known_path)
    finished = _lasting_table(spark, boards_path, COLLECTED_ROW).select(*BOARD_DAY).distinct()
    # Captures a run sees for the first time are later than all it saw before, so the last
    # of them is the page that run takes. If it has no rows, the day waits for another.
    taken = (known.where(F.col("__page.status") == "ok")
             .join(finished, BOARD_DAY, "left_anti")
             .groupBy(*BOARD_DAY, first_run().alias("run_date"))
             .agg(F.max(F.struct("captured_at", "page_id", "__page.n_rows")).alias("page")))
    added = (taken.where(F.col("page.n_rows") > 0).groupBy(*BOARD_DAY)
             .agg(F.min(F.struct("run_date", "page.page_id")).alias("first")).select("first.*"))
    rows = (known.join(added, "page_id")
            .select("run_date", "page_id", *BOARD_DAY, "start_date", F.inline("__page.rows"))
            .select(*COLLECTED_ROW.fieldNames()))
    rows.write.mode("append").partitionBy("scrape_date").parquet(boards_path)
    return spark.read.schema(COLLECTED_ROW).parquet(boards_path).select(*COLLECTED_ROW.fieldNames())


# DuckDB statement of the board table after the last run, going through every run.
SCHEDULED_COLLECTION_SQL = f"""
with p as (select *, date '1970-01-01' + floor(epoch(captured_at) / 86400)::integer as captured
           from ({PARSED_PAGES_SQL})),
runs as (select unnest(generate_series(lo + 1, hi + 1, interval 1 day))::date as run_date
         from (select min(captured) as lo, max(captured) as hi from p)),
seen as (select r.run_date, p.* from runs r
         join p on p.captured < r.run_date and p.scrape_date < r.run_date
         where p.status = 'ok'
         qualify row_number() over (partition by r.run_date, board_id, scrape_date
                                    order by captured_at desc, page_id desc) = 1),
taken as (select * from seen where n_rows > 0
          qualify run_date = min(run_date) over (partition by board_id, scrape_date))
select run_date, page_id, board_id, scrape_date, start_date, unnest(rows, recursive := true)
from taken
"""
