"""Reshaping between the three shapes of the same facts.

``awards``: one row per winner (place, medalist, nation); ``slots``: one row
per (event, place) with its winners in order; ``medals``: one row per event
with six slot columns, ties joined with '; ' and empty places null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalgrid.functions.text import TIE_SEPARATOR
from medalgrid.schema import MEDALIST_COLUMNS, NATION_COLUMNS

PLACES = (1, 2, 3)


def collect_ties(awards: DataFrame, keys: Sequence[str], order_by: str = "tie_pos") -> DataFrame:
    """Gather each slot's winners, names aligned with nations, in ``order_by`` order.

    One row per (keys, place) with ``winners`` as an array of
    {medalist, nation}; the order column travels inside the sorted struct, so
    the order does not depend on how rows arrived.
    """
    w = F.struct(F.col(order_by).alias("_ord"), F.col("medalist"), F.col("nation"))
    return (
        awards.filter(F.col("place").isin(list(PLACES)))
        .groupBy(*keys, "place")
        .agg(F.sort_array(F.collect_list(w)).alias("_w"))
        .select(*keys, "place", F.transform("_w", lambda x: F.struct(x["medalist"].alias("medalist"),
                                                                    x["nation"].alias("nation"))).alias("winners"))
    )


def pivot_podium(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spread the three slots of each event over six columns; an empty slot gives two nulls."""
    wide = slots.groupBy(*keys).pivot("place", list(PLACES)).agg(F.first("winners"))

    def join(place: int, field: str) -> F.Column:
        vals = F.filter(F.transform(F.col(f"`{place}`"), lambda x: x[field]), lambda v: v.isNotNull())
        return F.when(F.size(vals) > 0, F.array_join(vals, TIE_SEPARATOR))

    return wide.select(
        *keys,
        *[join(p, "medalist").alias(c) for p, c in zip(PLACES, MEDALIST_COLUMNS)],
        *[join(p, "nation").alias(c) for p, c in zip(PLACES, NATION_COLUMNS)],
    )


def combine_results(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables of the same shape by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
