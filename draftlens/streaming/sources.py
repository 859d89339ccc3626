"""Streaming reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.schemas import SCHEMAS
from draftlens.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A file stream over ``<folder>/<name>.parquet``, one file or a folder of part files,
    with the table's schema; part files added to the folder are picked up by later runs.

    Micro-batches are cut by size: each has a fixed cost, which many small files share."""
    # A pattern that matches this one path: a plain path would have to be a folder.
    path = table_path(folder, name)
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(f"{path[:-1]}[{path[-1]}]"))
