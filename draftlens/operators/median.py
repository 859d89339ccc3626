"""The exact median of a column of any size, by narrowing the range that holds it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Once the range holds no more distinct values than this, they are read in order.
FEW_VALUES = 1000
# Splits of the range in each pass over its values.
SPLITS = 32


def exact_median(df: DataFrame, column: str, few: int = FEW_VALUES) -> float | None:
    """Median of the non-null values of ``column``: the mean of the two middle ones for an
    even count, None if there is no value.

    Values are counted once each. Each pass then counts the rows below some quantiles of the
    values left and keeps the range between the two quantiles around the middle, about one
    part in ``SPLITS``. A column of few distinct values needs no such pass. The quantiles may
    be approximate, as the counts are exact. At most ``few`` values reach the driver.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        total = counts.agg(F.sum("n")).first()[0]
        if not total:
            return None
        # Positions from 0 of the middle values, and the rows before the range.
        low, high, before = (total - 1) // 2, total // 2, 0
        left = counts
        while len(values := left.orderBy("value").limit(few + 1).collect()) > few:
            splits = left.agg(F.percentile_approx(
                "value", [i / SPLITS for i in range(1, SPLITS)])).first()[0]
            splits = sorted(set(splits))
            below = left.agg(*[F.coalesce(F.sum(F.when(F.col("value") < s, F.col("n"))), F.lit(0))
                               for s in splits]).first()
            below = [before + b for b in below]
            start = max((i for i, b in enumerate(below) if b <= low), default=None)
            end = min((i for i, b in enumerate(below) if b > high), default=None)
            if start is not None:
                left, before = left.where(F.col("value") >= splits[start]), below[start]
            if end is not None:
                left = left.where(F.col("value") < splits[end])
        middle = []
        for value, n in values:
            middle += [value for position in (low, high) if before <= position < before + n]
            before += n
        return float(middle[0] + middle[1]) / 2
    finally:
        counts.unpersist()
