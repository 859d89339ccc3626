"""Reading boards and lookups stored as CSV files, with declared schemas.

Daily boards may be kept as one CSV file per date (``ADP_<yyyy-MM-dd>.csv`` with the
header ``Rk,Player,Team,Position(s),ADP,Min,Max,# Picks,ScrapeDate``). A failed capture
leaves a file holding a single empty line, which adds no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.schemas import BOARD_ROW

# Header names of a daily board file and the column each becomes.
SNAPSHOT_HEADERS = {"Rk": "rk", "Player": "player", "Team": "team", "Position(s)": "position",
                    "ADP": "adp", "Min": "min_pick", "Max": "max_pick", "# Picks": "picks",
                    "ScrapeDate": "scrape_date"}
SNAPSHOT_FILE_SCHEMA = ("Rk int, Player string, Team string, `Position(s)` string, "
                        "ADP decimal(7,2), Min int, Max int, `# Picks` int, ScrapeDate date")
# Outer spaces, backslashes and line breaks in quoted names are data, so they are kept;
# a quote inside a quoted field is doubled.
EXACT_TEXT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "escape": '"', "multiLine": True}


def read_snapshot_csvs(spark: SparkSession, folder: str, board_id: int | None = None,
                       mode: str = "FAILFAST") -> DataFrame:
    """Every ``*.csv`` in ``folder`` as one board table, columns renamed to snake case.

    Without a ``board_id``, files lie in folders named ``board_id=<number>``. The schema
    is declared, not inferred; ``mode`` is Spark's CSV parse mode, failing on a malformed
    line by default. A file with only an empty line contributes nothing. A text field left
    empty is an empty text.
    """
    schema = SNAPSHOT_FILE_SCHEMA + (", board_id long" if board_id is None else "")
    raw = (spark.read.schema(schema).option("header", True)
           .option("enforceSchema", False).option("mode", mode)
           .option("pathGlobFilter", "*.csv").option("dateFormat", "yyyy-MM-dd")
           .options(**EXACT_TEXT).csv(folder))
    renamed = raw.withColumnsRenamed(SNAPSHOT_HEADERS)
    board = F.col("board_id") if board_id is None else F.lit(board_id).cast("long")
    stamped = renamed.withColumns({"board_id": board, "start_date": F.lit(None).cast("date"),
                                   **{c: F.coalesce(c, F.lit(""))
                                      for c in ("player", "team", "position")}})
    return stamped.where(F.col("rk").isNotNull()).select(*BOARD_ROW.fieldNames())


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType | str,
                    renames: dict[str, str] | None = None) -> DataFrame:
    """A small quoted CSV lookup (rookies, roster) with a declared schema."""
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
          .option("mode", "FAILFAST").options(**EXACT_TEXT).csv(path))
    return df.withColumnsRenamed(renames) if renames else df


def board_history_from_csv(spark: SparkSession, folder: str, rookies: str) -> DataFrame:
    """All daily board files under ``folder``, with ``rookie`` = 1 for players that the
    rookie lookup file names exactly as the board does, else 0."""
    names = (read_lookup_csv(spark, rookies, "Player string, Rookie int")
             .select(F.coalesce("Player", F.lit("")).alias("player"), F.lit(1).alias("rookie"))
             .distinct())
    rows = read_snapshot_csvs(spark, folder).drop("start_date")
    return (rows.join(names, "player", "left").withColumn("rookie", F.coalesce("rookie", F.lit(0)))
            .select("board_id", "scrape_date", *[c for c in rows.columns if c not in
                                                 ("board_id", "scrape_date")], "rookie"))


def stamp_snapshot(rows: DataFrame, scrape_date: dt.date | Column,
                   start_date: dt.date | Column | None = None) -> DataFrame:
    """Adds the board's date to parsed rows; a board covering a two-day range also gets
    its start date (the day before, when ``start_date`` is True-ish and not a date)."""
    day = scrape_date if isinstance(scrape_date, Column) else F.lit(scrape_date)
    if start_date is None:
        start = F.lit(None).cast("date")
    elif start_date is True:
        start = F.date_sub(day, 1)
    else:
        start = start_date if isinstance(start_date, Column) else F.lit(start_date)
    return rows.withColumns({"scrape_date": day, "start_date": start})
