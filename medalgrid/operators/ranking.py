"""Frequency rankings of podiums.

Counting runs as a partial aggregate in every task followed by one shuffle of
the per-task counts, so a podium that fills a third of the table costs no
more than any other.  Top-k runs as a distributed take-ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalgrid.schema import MEDALIST_COLUMNS, NATION_COLUMNS


def count_groups(df: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Rows per group of exact key values; null is a group value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def top_counts(counts: DataFrame, keys: Sequence[str], k: int | None = 100, count_col: str = "count") -> DataFrame:
    """The ``k`` largest groups; equal counts ordered by the keys, nulls first."""
    ordered = counts.orderBy(F.col(count_col).desc(), *[F.col(c).asc_nulls_first() for c in keys])
    return ordered.limit(k) if k is not None else ordered


def common_podiums(df: DataFrame, slots: Sequence[str], k: int | None = 100) -> DataFrame:
    """Most frequent ordered podiums over the given three slot columns."""
    return top_counts(count_groups(df, slots), slots, k)


def common_podiums_by_nation(df: DataFrame, k: int | None = 100) -> DataFrame:
    """Most frequent ordered nation podiums; a tie's text is one value."""
    return common_podiums(df, NATION_COLUMNS, k)


def common_podiums_by_medalist(df: DataFrame, k: int | None = 100) -> DataFrame:
    """Most frequent ordered podiums of athletes or teams."""
    return common_podiums(df, MEDALIST_COLUMNS, k)


def most_common_per_group(df: DataFrame, group: str, keys: Sequence[str]) -> DataFrame:
    """For each value of ``group``, its most frequent key tuple, all ties kept.

    ``rank() == 1`` lets Spark keep only each task's leaders before the
    shuffle, so a large group is cut down where it is read.
    """
    counts = count_groups(df, [group, *keys])
    w = Window.partitionBy(group).orderBy(F.col("count").desc())
    return (
        counts.withColumn("_rank", F.rank().over(w))
        .filter(F.col("_rank") == 1)
        .select(group, *keys, "count")
    )


def running_counts(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many rows each group has from each ``day`` on that changes it, up to ``until``.

    ``changes`` has the keys, a ``day`` and a signed ``change``, so rows that are corrected later
    are taken back. Changes are summed per day first: a group costs one row per day at most.
    """
    daily = changes.groupBy(*keys, "day").agg(F.sum("change").alias("change")).where("change != 0")
    in_order = Window.partitionBy(*keys).orderBy("day")
    return daily.select(*keys, "day", F.lead("day").over(in_order).alias("until"), F.sum("change").over(in_order).alias("count")).where("count > 0")


def daily_top_counts(counts: DataFrame, days: DataFrame, keys: Sequence[str], k: int = 100) -> DataFrame:
    """The ``k`` largest groups on each of ``days``, from the periods of :func:`running_counts`.

    Every task keeps its leaders of each day before the shuffle.
    """
    last = days.agg(F.max("day").alias("last"))
    open_end = F.coalesce(F.date_sub("until", 1), F.col("last"))
    standing = counts.join(F.broadcast(last)).select(*keys, "count", F.explode(F.sequence("day", open_end)).alias("day"))
    order = Window.partitionBy("day").orderBy(F.desc("count"), *(F.asc_nulls_first(key) for key in keys))
    ranked = standing.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(days, "day", "left_semi").select("day", "rank", *keys, "count")
