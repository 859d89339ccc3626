"""Board tables extracted from captured HTML pages with Spark's regular expressions.

Pages are flat tables (no nesting), so a table is found by its id, header cells by
``<th>``, body rows by ``<tr>`` holding ``<td>`` cells. Cell text has its tags removed,
HTML entities decoded and outer white space trimmed. All of it runs as JVM expressions.
"""

from __future__ import annotations

from html import unescape
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Headers a board table must carry, in the order they are reported when missing.
REQUIRED_HEADERS = ["Rk", "Player", "Team", "Position(s)", "ADP", "Min", "Max", "# Picks"]
# Output column of each required header.
HEADER_COLUMNS = {"Rk": "rk", "Player": "player", "Team": "team", "Position(s)": "position",
                  "ADP": "adp", "Min": "min_pick", "Max": "max_pick", "# Picks": "picks"}
INT_HEADERS = ["Rk", "Min", "Max", "# Picks"]

# An unquoted id must end at white space or the tag's end; written without look-ahead so
# the same pattern also runs in engines that lack it.
TABLE_PATTERN = (r"(?is)<table\b[^>]*?\sid\s*=\s*(?:\"adp\"[^>]*|'adp'[^>]*|adp(?:\s[^>]*)?)>"
                 r"(.*?)</table\s*>")
HEADER_CELL = r"(?is)<th\b[^>]*>(.*?)</th\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
DATA_CELL = r"(?is)<td\b[^>]*>(.*?)</td\s*>"
ENTITY = r"&(?:#[0-9]{1,10}|#[xX][0-9a-fA-F]{1,8}|[A-Za-z][A-Za-z0-9]*);"
# White space trimmed around cell text: ASCII white space and the no-break space.
OUTER_SPACE = r"^[\s\x{a0}]+|[\s\x{a0}]+$"
NAMED_ENTITIES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}

# Numbers that browsers read as Windows-1252 characters, or as the sign for no character.
RENUMBERED = {n: unescape(f"&#{n};") for n in (0, *range(128, 160))}


def _lit(pattern: str) -> Column:
    return F.lit(pattern)


def decode_entities(text: Column) -> Column:
    """Decodes each ``&…;`` once, named or numeric; one that names no character stays."""
    named = F.str_to_map(F.lit("\x01".join(f"{k}\x02{v}" for k, v in NAMED_ENTITIES.items())),
                         F.lit("\x01"), F.lit("\x02"))

    renumbered = F.map_from_arrays(*[F.array(*[F.lit(x) for x in side]) for side in
                                     (map(int, RENUMBERED), RENUMBERED.values())]).cast("map<bigint,string>")

    def decode_one(entity: Column) -> Column:
        name = F.substring(entity, F.lit(2), F.length(entity) - 2)
        code = (F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 8), 16, 10))
                .when(name.startswith("#"), F.substring(name, 2, 10)).try_cast("long"))
        is_character = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return F.coalesce(F.try_element_at(renumbered, code), F.when(is_character, char), F.try_element_at(named, name), entity)

    between = F.split(text, ENTITY, -1)
    decoded = F.transform(F.regexp_extract_all(text, _lit(ENTITY), F.lit(0)), decode_one)
    joined = F.array_join(F.zip_with(between, decoded, lambda a, b: F.concat(
        a, F.coalesce(b, F.lit("")))), "")
    return F.when(F.contains(text, F.lit("&")), joined).otherwise(text)


def cell_text(cell: Column) -> Column:
    """Visible text of a cell: tags removed, entities decoded, outer white space trimmed."""
    no_tags = F.regexp_replace(cell, r"<[^>]*>", "")
    return F.regexp_replace(decode_entities(no_tags), OUTER_SPACE, "")


def parse_board_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``__page``, a struct describing each page: ``status`` (ok, unparsed,
    no_table), ``n_rows``, ``missing_columns`` and the typed ``rows`` of an ok page.

    The parse is staged as successive projections (table, then header and body cells,
    then header positions, then typed rows), so every step is computed once per page
    and later steps only refer to its result, instead of repeating the header scan for
    every cell.
    """
    staged = (pages
              .withColumn("__has_table", F.col(html).rlike(TABLE_PATTERN))
              .withColumn("__table", F.regexp_extract(html, TABLE_PATTERN, 1)))
    staged = staged.withColumn("__headers", F.transform(
        F.regexp_extract_all("__table", _lit(HEADER_CELL), F.lit(1)), cell_text))
    body = F.filter(F.regexp_extract_all("__table", _lit(ROW), F.lit(1)),
                    lambda r: r.rlike(r"(?is)<td\b"))
    staged = staged.withColumn("__cells", F.transform(body, lambda r: F.transform(
        F.regexp_extract_all(r, _lit(DATA_CELL), F.lit(1)), cell_text)))
    positions = {h: f"__at_{i}" for i, h in enumerate(REQUIRED_HEADERS)}
    staged = staged.select(
        "*", *[F.array_position("__headers", F.lit(h)).cast("int").alias(c)
               for h, c in positions.items()],
        F.filter(F.array(*[F.lit(h) for h in REQUIRED_HEADERS]),
                 lambda h: ~F.array_contains(F.col("__headers"), h)).alias("__missing"))

    def typed(row_cells: Column) -> Column:
        parts = []
        for header, name in HEADER_COLUMNS.items():
            idx = F.col(positions[header])
            value = F.when(idx > 0, F.try_element_at(row_cells, idx))
            if header in INT_HEADERS:
                value = value.try_cast("int")
            elif header == "ADP":
                value = value.try_cast("decimal(7,2)")
            parts.append(value.alias(name))
        return F.struct(*parts)

    staged = staged.withColumn("__rows", F.transform("__cells", typed))
    converts = F.forall("__rows", lambda r: r["rk"].isNotNull() & r["adp"].isNotNull()
                        & r["min_pick"].isNotNull() & r["max_pick"].isNotNull()
                        & r["picks"].isNotNull())
    status = (F.when(~F.col("__has_table"), F.lit("no_table"))
              .when((F.size("__missing") > 0) | ~converts, F.lit("unparsed"))
              .otherwise(F.lit("ok")))
    staged = staged.withColumn("__status", status)
    ok = F.col("__status") == "ok"
    page = F.struct(
        F.col("__status").alias("status"),
        F.when(ok, F.size("__rows")).otherwise(F.lit(0)).alias("n_rows"),
        F.when(F.col("__has_table"), F.col("__missing")).alias("missing_columns"),
        F.when(ok, F.col("__rows")).otherwise(F.array().cast(rows_type())).alias("rows"))
    helpers = ["__has_table", "__table", "__headers", "__cells", *positions.values(),
               "__missing", "__rows", "__status"]
    return staged.withColumn("__page", page).drop(*helpers)


def rows_type() -> str:
    return ("array<struct<rk:int,player:string,team:string,position:string,"
            "adp:decimal(7,2),min_pick:int,max_pick:int,picks:int>>")


# DuckDB statement of the same parse, for tests that compare both engines: the same
# patterns, entity decoding and conversions, one row per page.
def sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _list_sql(texts) -> str:
    return "[" + ", ".join(map(sql_text, texts)) + "]"


def _cell_text_sql(x: str) -> str:
    no_tags = f"regexp_replace({x}, '<[^>]*>', '', 'g')"
    code = ("(case when z[2][3] in ('x', 'X') then try_cast('0x' || z[2][4:-2] as bigint) "
            "when z[2][2] = '#' then try_cast(z[2][3:-2] as bigint) end)")
    char = (f"case when {code} between 1 and 1114111 and {code} not between 55296 and 57343 "
            f"and z[2][2] = '#' then chr({code}::integer) end")
    named = (f"{_list_sql(NAMED_ENTITIES.values())}"
             f"[list_position({_list_sql(NAMED_ENTITIES)}, z[2][2:-2])]")
    pieces = (f"list_zip(regexp_split_to_array({no_tags}, {sql_text(ENTITY)}), "
              f"regexp_extract_all({no_tags}, {sql_text(ENTITY)}))")
    joined = (f"array_to_string(list_transform({pieces}, "
              f"lambda z: z[1] || coalesce({char}, {named}, z[2], '')), '')")
    return f"regexp_replace({joined}, {sql_text(OUTER_SPACE)}, '', 'g')"


_REQUIRED_SQL = _list_sql(REQUIRED_HEADERS)


def _typed_sql(h: str) -> str:
    cell = f"r[list_position(headers, {sql_text(h)})]"
    if h in INT_HEADERS:
        return f"try_cast({cell} as integer)"
    if h == "ADP":
        return f"try_cast({cell} as decimal(7,2))"
    return cell


_ROW_SQL = ", ".join(f"{c} := {_typed_sql(h)}" for h, c in HEADER_COLUMNS.items())


PARSED_PAGES_SQL = f"""
with p as (select *, regexp_matches(html, {sql_text(TABLE_PATTERN)}) as has_table,
                  regexp_extract(html, {sql_text(TABLE_PATTERN)}, 1) as tbl
           from board_pages),
c as (select *,
        list_transform(regexp_extract_all(tbl, {sql_text(HEADER_CELL)}, 1),
                       lambda x: {_cell_text_sql("x")}) as headers,
        list_transform(list_filter(regexp_extract_all(tbl, {sql_text(ROW)}, 1),
                                   lambda r: regexp_matches(r, '(?is)<td\\b')),
                       lambda r: list_transform(regexp_extract_all(r, {sql_text(DATA_CELL)}, 1),
                                                lambda x: {_cell_text_sql("x")})) as cells
      from p),
t as (select *,
        list_filter({_REQUIRED_SQL}, lambda h: not list_contains(headers, h)) as missing,
        list_transform(cells, lambda r: struct_pack({_ROW_SQL})) as rows
      from c),
s as (select *, case when not has_table then 'no_table'
                     when len(missing) > 0 or len(list_filter(rows, lambda r: r.rk is null
                          or r.adp is null or r.min_pick is null or r.max_pick is null
                          or r.picks is null)) > 0 then 'unparsed'
                     else 'ok' end as status
      from t)
select page_id, board_id, scrape_date, start_date, captured_at, status,
       (case when status = 'ok' then len(rows) else 0 end)::integer as n_rows,
       case when has_table then missing end as missing_columns, rows
from s
"""
