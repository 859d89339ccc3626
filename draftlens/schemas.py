"""Declared schemas of every input table, and the columns whose equality marks a copy.

Files are never read with schema inference; streams need a schema up front anyway.
"""

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

ADP = DecimalType(7, 2)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ADP_SNAPSHOTS = _schema(
    ("board_id", LongType()), ("num_teams", IntegerType()), ("rk", IntegerType()),
    ("player", StringType()), ("team", StringType()), ("position", StringType()),
    ("adp", ADP), ("min_pick", IntegerType()), ("max_pick", IntegerType()),
    ("picks", IntegerType()), ("scrape_date", DateType()), ("start_date", DateType()),
)

BOARD_PAGES = _schema(
    ("page_id", LongType()), ("board_id", LongType()), ("scrape_date", DateType()),
    ("start_date", DateType()), ("captured_at", TimestampType()), ("html", StringType()),
)

BOARD_FILES = _schema(
    ("file_name", StringType()), ("board_id", LongType()), ("line_no", IntegerType()),
    ("line", StringType()), ("landed_at", TimestampType()),
)

DRAFT_PICKS = _schema(
    ("draft_id", LongType()), ("board_id", LongType()), ("draft_date", DateType()),
    ("num_teams", IntegerType()), ("pick", IntegerType()), ("player", StringType()),
    ("team", StringType()), ("position", StringType()), ("recorded_at", TimestampType()),
)

ROOKIE_LIST = _schema(("player", StringType()), ("rookie", IntegerType()))

ROSTER = _schema(
    ("player_id", StringType()), ("player", StringType()), ("full_player_name", StringType()),
    ("position", StringType()), ("roster_seq", LongType()),
)

PLAYS = _schema(
    ("game_id", StringType()), ("play_id", LongType()), ("season", IntegerType()),
    ("week", IntegerType()), ("game_date", DateType()), ("home_team", StringType()),
    ("away_team", StringType()), ("posteam", StringType()), ("defteam", StringType()),
    ("qtr", IntegerType()), ("play_type", StringType()), ("desc", StringType()),
    ("down", IntegerType()), ("ydstogo", IntegerType()), ("yardline_100", IntegerType()),
    ("passer_player_id", StringType()), ("rusher_player_id", StringType()),
    ("receiver_player_id", StringType()), ("yards_gained", IntegerType()),
    ("air_yards", IntegerType()), ("yards_after_catch", IntegerType()),
    ("sack", IntegerType()), ("touchdown", IntegerType()), ("interception", IntegerType()),
    ("complete_pass", IntegerType()), ("pass_touchdown", IntegerType()),
    ("rush_touchdown", IntegerType()), ("fumble_lost", IntegerType()),
    ("cp", DoubleType()), ("xyac_mean_yardage", DoubleType()),
    ("xyac_median_yardage", DoubleType()), ("epa", DoubleType()), ("wp", DoubleType()),
)

SCHEMAS = {
    "adp_snapshots": ADP_SNAPSHOTS,
    "board_pages": BOARD_PAGES,
    "board_files": BOARD_FILES,
    "draft_picks": DRAFT_PICKS,
    "rookie_list": ROOKIE_LIST,
    "roster": ROSTER,
    "plays": PLAYS,
}

# Rows that agree on these columns are exact copies of each other, so de-duplicating a
# projection that keeps them is the same as de-duplicating whole rows.
COPY_KEYS = {
    "adp_snapshots": ["board_id", "scrape_date", "rk"],
    "board_files": ["file_name", "line_no"],
    "draft_picks": ["draft_id", "pick"],
    "rookie_list": ["player"],
    "roster": ["roster_seq"],
    "plays": ["season", "week", "away_team", "home_team", "play_id"],
}

# The board columns every loader produces, in output order.
BOARD_ROW = _schema(
    ("board_id", LongType()), ("scrape_date", DateType()), ("start_date", DateType()),
    ("rk", IntegerType()), ("player", StringType()), ("team", StringType()),
    ("position", StringType()), ("adp", ADP), ("min_pick", IntegerType()),
    ("max_pick", IntegerType()), ("picks", IntegerType()),
)
