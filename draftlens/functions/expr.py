"""Column expressions shared by the jobs. All run inside the JVM, in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fractional_year(date: str | Column) -> Column:
    """Calendar year plus day of year over 365, also in leap years."""
    d = col(date)
    return F.year(d) + F.dayofyear(d) / F.lit(365.0)


def sum0(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0 when every value is null."""
    return F.coalesce(F.sum(col(c)).cast("long"), F.lit(0).cast("long"))


def sum_na(c: str | Column, where: Column | None = None) -> Column:
    """Sum that is null as soon as one value in the group is null (or, with ``where``,
    one value of the rows it selects; null too when it selects none)."""
    x = col(c)
    if where is None:
        return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x).cast("long"))
    nulls = F.count_if(where & x.isNull())
    return F.when(nulls == 0, F.sum(F.when(where, x)).cast("long"))


def floor_div(num: Column, den: Column) -> Column:
    """Integer floor division of longs, exact for negative numerators (``den`` > 0)."""
    return F.call_function("div", num - F.pmod(num, den), den)


def half_even_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to a whole number, in exact long arithmetic."""
    q = floor_div(num, den)
    twice_r = F.pmod(num, den) * 2
    up = (twice_r > den) | ((twice_r == den) & (F.pmod(q, F.lit(2)) == 1))
    return F.when(up, q + 1).otherwise(q)


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half to even to ``digits`` decimals, as an exact decimal.

    ``num`` and ``den`` are whole numbers (longs); null when ``den`` is 0 or null.
    """
    scale = 10 ** digits
    n = num.cast("long") * F.lit(scale).cast("long")
    d = den.cast("long")
    units = half_even_quotient(n, d)
    value = units.cast(DecimalType(38, 0)) / F.lit(scale).cast(DecimalType(38, 0))
    return F.when(d > 0, value.cast(DecimalType(38, digits)))


def hundredths(dec: str | Column) -> Column:
    """A decimal with two places as a whole number of hundredths."""
    return (col(dec) * 100).cast("long")


def weighted_adp(adp: str | Column, picks: str | Column) -> tuple[Column, Column, Column]:
    """Aggregates of a pick-weighted board: exact ``sum(adp × picks)``, ``sum(picks)``, and
    their ratio rounded half to even to one decimal, as a double."""
    a_h = F.sum(hundredths(adp) * col(picks).cast("long"))
    p = F.sum(col(picks).cast("long"))
    adp_agg = (a_h.cast(DecimalType(38, 0)) / 100).cast(DecimalType(20, 2))
    rounded = round_ratio(a_h, p * 100, 1).cast("double")
    return adp_agg, p, rounded


def normalize_name(name: str | Column, aliases: dict[str, str] | None = None) -> Column:
    """Board name as matched to roster names: dots removed, then whole-name aliases."""
    out = F.translate(col(name), ".", "")
    if aliases:
        mapping = F.create_map(*[F.lit(x) for kv in sorted(aliases.items()) for x in kv])
        out = F.coalesce(F.element_at(mapping, out), out)
    return out


def position_label(position: str | Column, rank: str | Column) -> Column:
    """Position followed by its rank, as in ``RB12``."""
    return F.concat(col(position), col(rank).cast("string"))


# Scoring weights in hundredths of a point per unit: passing yards, passing touchdowns,
# interceptions, rushing and receiving yards, rushing and receiving touchdowns, lost
# fumbles. Catches are worth 50 (half PPR) or 100 (full PPR).
POINTS_HUNDREDTHS = {
    "pass_yards": 4, "pass_tds": 400, "ints": -100, "rush_yards": 10, "rec_yards": 10,
    "rush_tds": 600, "rec_tds": 600, "fum_lost": -100,
}
CATCH_HUNDREDTHS = {"half_ppr": 50, "full_ppr": 100}


def game_points_hundredths(scheme: str) -> Column:
    """Fantasy points of a box-score row in exact hundredths of a point."""
    total = F.lit(0).cast("long")
    for name, weight in POINTS_HUNDREDTHS.items():
        total = total + F.col(name).cast("long") * weight
    return total + F.col("catches").cast("long") * CATCH_HUNDREDTHS[scheme]


def pass_play_points() -> Column:
    """Fantasy points of one pass play for the passer; null if an operand is null."""
    return 0.04 * F.col("yards_gained") + 4 * F.col("touchdown") - F.col("interception")


def rush_play_points() -> Column:
    """Fantasy points of one run for the rusher; null if an operand is null."""
    return F.col("yards_gained") / 10 + 6 * F.col("touchdown")


def target_play_points() -> Column:
    """Full-PPR points of one target for the receiver; null if an operand is null."""
    return F.col("complete_pass") / 2 + F.col("yards_gained") / 10 + 6 * F.col("touchdown")


def half_even_sql(num: str, den: str, digits: int) -> str:
    """SQL text of ``round_ratio`` for the DuckDB statements that state query results:
    ``num / den`` (whole numbers, ``den`` > 0) rounded half to even, exactly."""
    n = f"(({num})::hugeint * {10 ** digits})"
    d = f"(({den})::hugeint)"
    r = f"((({n} % {d}) + {d}) % {d})"
    q = f"(({n} - {r}) // {d})"
    up = f"(case when 2 * {r} > {d} or (2 * {r} = {d} and {q} % 2 != 0) then 1 else 0 end)"
    return f"(({q} + {up})::decimal(38,0) / {10 ** digits})::decimal(38,{digits})"
