"""Tables as file streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from medalgrid.schema import TABLE_SCHEMAS
from medalgrid.sources.tables import table_path


def _local_file(path: str) -> bool:
    p = path[5:] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(p)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<name>.parquet`` under ``tables_dir`` as a stream with its declared schema.

    A table stored as a folder of files is streamed file by file; a table
    stored as one file is picked out of its folder with a glob filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)
