"""Reading the stored tables.

Every table is Parquet at ``<root>/<name>.parquet``; ``root`` may be any Hadoop URI.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.ranking import null_safe_join
from draftlens.schemas import COPY_KEYS, SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def distinct_rows(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``df`` with exact repeated rows counted once.

    The table's copy-key columns are kept in the projection while de-duplicating, so
    two rows that differ only in a column not asked for are still both kept.
    """
    keys = [k for k in COPY_KEYS[table] if k not in columns]
    return df.select(*columns, *keys).distinct().select(*columns)


def repeated_rows(df: DataFrame, table: str) -> DataFrame:
    """Every row of ``df`` that occurs more than once, once each, with ``n`` = copies.

    Two identical rows share their copy-key columns, so only rows whose keys repeat can
    be copies: those few are found on the narrow key columns first, and only they are
    grouped on every column. The result is exact whatever the data holds.
    """
    keys = COPY_KEYS[table]
    suspects = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select(*keys))
    candidates = null_safe_join(df, suspects, keys, "left_semi")
    return (candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))
