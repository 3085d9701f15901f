"""Data-quality reports over the result lines and the medals table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.schema import KEY_COLUMNS, MEDAL_COLUMNS, SLOT_COLUMNS


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line (null equals null, '' differs) with its copy count."""
    return lines.groupBy(*MEDAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_results(medals: DataFrame) -> DataFrame:
    """Editions (Year, Sport, Discipline) recorded with two or more different podiums.

    A podium is the six slot columns packed in one struct, so nulls compare equal.
    """
    podium = F.struct(*SLOT_COLUMNS)
    return (
        medals.groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct(podium).alias("versions"))
        .filter(F.col("versions") >= 2)
    )


def events_per_year_sport(medals: DataFrame) -> DataFrame:
    """Recorded editions per (Year, Sport); repeats counted, null a group value."""
    return medals.groupBy("Year", "Sport").agg(F.count(F.lit(1)).alias("events"))
