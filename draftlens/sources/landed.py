"""Landed board CSV files stored one row per physical line, parsed with Spark expressions.

A file is its lines by ``file_name``; line 1 is the header. Fields are comma separated
with double-quote quoting (``""`` inside quotes is a quote). Columns are found by header
name, so the export variant with an unnamed index column and ``StartDate`` parses the
same way. A data line is accepted when its field count equals the header's and every
typed field converts; otherwise it is quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each field is matched together with the comma before it, on the line with a comma put
# in front, so every match consumes at least one character.
QUOTED = r"\"[^\"]*(?:\"\"[^\"]*)*\""
# Text after a closing quote belongs to the field, which is then kept as written.
FIELD = f",({QUOTED}[^,]*|[^,]*)"
INT_FIELDS = {"Rk": "rk", "Min": "min_pick", "Max": "max_pick", "# Picks": "picks"}
TEXT_FIELDS = {"Player": "player", "Team": "team", "Position(s)": "position"}
DATE_FORMAT = "yyyy-MM-dd"


def split_fields(line: Column) -> Column:
    """The fields of one CSV line, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))

    def unquote(f):
        quoted = f.rlike(f"^{QUOTED}$")
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def _field(fields: Column, header: Column, name: str) -> Column:
    idx = F.array_position(header, F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at(fields, idx))


def parse_lines(files: DataFrame) -> DataFrame:
    """Every non-empty data line (``line_no`` > 1) with its typed fields and ``reason``
    (null when accepted, else ``field_count`` or ``bad_value``)."""
    headers = (files.where(F.col("line_no") == 1)
               .select("file_name", split_fields(F.col("line")).alias("__header")))
    data = files.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, "file_name", "left").withColumn(
        "__fields", split_fields(F.col("line")))
    h, f = F.col("__header"), F.col("__fields")
    typed = {name: _field(f, h, header).try_cast("int") for header, name in INT_FIELDS.items()}
    typed["adp"] = _field(f, h, "ADP").try_cast("decimal(7,2)")
    scrape_text = _field(f, h, "ScrapeDate")
    start_text = _field(f, h, "StartDate")
    typed["scrape_date"] = F.try_to_date(scrape_text, DATE_FORMAT)
    typed["start_date"] = F.try_to_date(start_text, DATE_FORMAT)
    texts = {name: _field(f, h, header) for header, name in TEXT_FIELDS.items()}
    # An empty StartDate is an absent start date, not a broken one.
    start_ok = (start_text.isNull() | (start_text == "") | typed["start_date"].isNotNull())
    converts = (typed["rk"].isNotNull() & typed["min_pick"].isNotNull()
                & typed["max_pick"].isNotNull() & typed["picks"].isNotNull()
                & typed["adp"].isNotNull() & typed["scrape_date"].isNotNull() & start_ok
                & texts["player"].isNotNull())
    reason = (F.when(h.isNull() | (F.size(f) != F.size(h)), F.lit("field_count"))
              .when(~converts, F.lit("bad_value")))
    return joined.select(
        "file_name", "line_no", "board_id", "line", "landed_at",
        *[v.alias(k) for k, v in {**typed, **texts}.items()], reason.alias("reason"))


BOARD_COLUMNS = ["board_id", "scrape_date", "start_date", "rk", "player", "team", "position",
                 "adp", "min_pick", "max_pick", "picks"]


def winning_files(accepted: DataFrame) -> DataFrame:
    """Per (board, scrape date) the file that counts: latest landed, then greatest name."""
    files = accepted.groupBy("board_id", "scrape_date", "file_name").agg(
        F.max("landed_at").alias("landed_at"))
    # A board day is landed a handful of times at most, so this window stays small.
    w = Window.partitionBy("board_id", "scrape_date").orderBy(
        F.col("landed_at").desc(), F.col("file_name").desc())
    return (files.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
            .select("board_id", "scrape_date", "file_name"))


def board_rows_from_lines(parsed: DataFrame) -> DataFrame:
    """Accepted lines of each board day's winning file, as board rows."""
    accepted = parsed.where(F.col("reason").isNull())
    winners = winning_files(accepted)
    return (accepted.join(winners, ["board_id", "scrape_date", "file_name"], "left_semi")
            .select(*BOARD_COLUMNS))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: every data line that cannot become a board row, with its reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "board_id", "line", "reason"))


def file_status(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per landed file: empty, superseded or loaded, with line counts."""
    per_file = files.groupBy("file_name").agg(
        F.first("board_id").alias("board_id"), F.max("landed_at").alias("landed_at"),
        F.count_if(F.col("line") != "").alias("__non_empty"))
    first_date = F.min_by(F.when(F.col("reason").isNull(), F.col("scrape_date")),
                          F.when(F.col("reason").isNull(), F.col("line_no")))
    counts = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        first_date.alias("scrape_date"))
    status = per_file.join(counts, "file_name", "left").na.fill(0, ["accepted", "rejected"])
    w = Window.partitionBy("board_id", "scrape_date").orderBy(
        F.col("landed_at").desc(), F.col("file_name").desc())
    ranked = status.withColumn("__rn", F.when(F.col("scrape_date").isNotNull(),
                                              F.row_number().over(w)))
    label = (F.when(F.col("__non_empty") == 0, F.lit("empty"))
             .when(F.col("__rn") > 1, F.lit("superseded"))
             .otherwise(F.lit("loaded")))
    return ranked.select("file_name", "board_id", "scrape_date", "landed_at",
                         label.alias("status"), F.col("accepted").cast("long").alias("accepted"),
                         F.col("rejected").cast("long").alias("rejected"))


# DuckDB statements stating what the loaders above return: the same field pattern, the
# same header-named columns and conversions, the same choice of file per board day.
_PARSED_LINES_SQL = r"""
with u as (
  select *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1),
                           lambda x: case when regexp_full_match(x, '"(?:[^"]|"")*"')
                                     then replace(x[2:-2], '""', '"') else x end) as fields
  from board_files),
h as (select file_name, fields as header from u where line_no = 1),
d as (select u.*, h.header from u left join h using (file_name)
      where line_no > 1 and line != ''),
t as (
  select *,
    try_cast(fields[list_position(header, 'Rk')] as integer) as rk,
    try_cast(fields[list_position(header, 'Min')] as integer) as min_pick,
    try_cast(fields[list_position(header, 'Max')] as integer) as max_pick,
    try_cast(fields[list_position(header, '# Picks')] as integer) as picks,
    try_cast(fields[list_position(header, 'ADP')] as decimal(7,2)) as adp,
    fields[list_position(header, 'ScrapeDate')] as scrape_text,
    fields[list_position(header, 'StartDate')] as start_text,
    fields[list_position(header, 'Player')] as player,
    fields[list_position(header, 'Team')] as team,
    fields[list_position(header, 'Position(s)')] as position
  from d),
p as (
  select *, try_strptime(scrape_text, '%Y-%m-%d')::date as scrape_date,
         try_strptime(start_text, '%Y-%m-%d')::date as start_date
  from t)
select *, case
    when header is null or len(fields) != len(header) then 'field_count'
    when rk is null or min_pick is null or max_pick is null or picks is null or adp is null
      or scrape_date is null or player is null
      or not (start_text is null or start_text = '' or start_date is not null) then 'bad_value'
  end as reason
from p
"""

BOARD_FILE_REJECTS_SQL = f"""
select file_name, line_no, board_id, line, reason from ({_PARSED_LINES_SQL})
where reason is not null
"""

LOAD_BOARD_FILES_SQL = f"""
with a as (select * from ({_PARSED_LINES_SQL}) where reason is null),
f as (select board_id, scrape_date, file_name, max(landed_at) as landed_at from a group by all),
w as (select * from (select *, row_number() over (partition by board_id, scrape_date
                                                  order by landed_at desc, file_name desc) as rn
                     from f) where rn = 1)
select a.board_id, a.scrape_date, a.start_date, a.rk, a.player, a.team, a.position, a.adp,
       a.min_pick, a.max_pick, a.picks
from a join w using (board_id, scrape_date, file_name)
"""

BOARD_FILE_STATUS_SQL = f"""
with p as ({_PARSED_LINES_SQL}),
files as (select file_name, first(board_id) as board_id, max(landed_at) as landed_at,
                 count(*) filter (where line != '') as non_empty
          from board_files group by file_name),
counts as (select file_name, count(*) filter (where reason is null) as accepted,
                  count(*) filter (where reason is not null) as rejected,
                  arg_min(scrape_date, line_no) filter (where reason is null) as scrape_date
           from p group by file_name),
s as (select files.*, coalesce(accepted, 0) as accepted, coalesce(rejected, 0) as rejected,
             counts.scrape_date
      from files left join counts using (file_name)),
r as (select *, case when scrape_date is not null then row_number() over (
                  partition by board_id, scrape_date order by landed_at desc, file_name desc)
                end as rn
      from s)
select file_name, board_id, scrape_date, landed_at,
       case when non_empty = 0 then 'empty' when rn > 1 then 'superseded' else 'loaded' end
         as status,
       accepted::bigint as accepted, rejected::bigint as rejected
from r
"""
