"""Shared steps of the jobs: loading inputs and writing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalgrid.session import new_run_dir
from medalgrid.sources.results import normalise_results
from medalgrid.sources.tables import read_table


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def medals_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised medals table of the exported result lines."""
    return normalise_results(read_table(spark, tables_dir, "result_lines"))


def written(df: DataFrame, name: str, out_dir: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage."""
    spark = df.sparkSession
    path = out_dir or new_run_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)
