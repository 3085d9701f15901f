"""Page-to-row extraction: result pages in, podium rows and rejects out.

Everything here is a narrow transformation of one page at a time (explode,
regex, array functions), so extraction runs in the scan stage without a
shuffle; only the lookup of sport names is a join, against a small,
size-checked dimension.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalgrid.functions.markup import (
    DEFAULT_LAYOUT, EVENT_HREF, Layout, after_first, cell_winners, join_slot,
    starts_after_space, text_before, winner_struct,
)
from medalgrid.functions.text import host_of
from medalgrid.schema import MEDALIST_COLUMNS, NATION_COLUMNS
from medalgrid.session import broadcast_if_small

SLOTS = ("gold", "silver", "bronze")


def candidate_rows(pages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Table rows of result pages that open with a right-aligned result link.

    ``row_pos`` numbers the pieces that follow each row opener, from 1; a
    piece is cut at its first row end.  The html column is dropped here.
    """
    pieces = F.posexplode(after_first(F.col("html"), layout.row_open)).alias("_i", "_piece")
    rows = pages.select("page_key", pieces).select(
        "page_key",
        (F.col("_i") + 1).cast("int").alias("row_pos"),
        text_before(F.col("_piece"), layout.row_close).alias("row"),
    )
    return rows.filter(starts_after_space(F.col("row"), layout.result_row_start))


def parse_rows(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT, winner: Callable[..., Column] = winner_struct) -> DataFrame:
    """Event key and medal cells of candidate rows.

    The first link of a row gives the season, year, sport code and slug; a
    link of another shape leaves them null (``key_ok`` false).
    """
    href = F.regexp_extract("row", 'href="([^"]*)', 1)
    key_ok = href.rlike(EVENT_HREF)
    cells = after_first(F.col("row"), layout.medal_cell)
    return rows.select(
        "page_key", "row_pos",
        key_ok.alias("key_ok"),
        F.when(key_ok, F.regexp_extract(href, EVENT_HREF, 2).try_cast("int")).alias("Year"),
        F.when(key_ok, F.regexp_extract(href, EVENT_HREF, 3)).alias("code"),
        F.when(key_ok, F.regexp_extract(href, EVENT_HREF, 4)).alias("Discipline"),
        F.size(cells).alias("n_cells"),
        *[cell_winners(F.get(cells, i), layout, winner).alias(s) for i, s in enumerate(SLOTS)],
    )


SPORTS_BROADCAST_MAX = 100_000


def with_sport_name(df: DataFrame, sports: DataFrame, code_col: str = "code", broadcast: bool | None = None) -> DataFrame:
    """Add ``Sport``, the full name of each row's sport code (null when unknown).

    The sport dimension is broadcast when it has at most
    ``SPORTS_BROADCAST_MAX`` rows, checked by counting unless the caller
    already knows (``broadcast``); a larger one is joined by the optimizer's
    choice.
    """
    names = sports.select(F.col("code").alias(code_col), F.col("name").alias("Sport"))
    if broadcast is None:
        names = broadcast_if_small(names, SPORTS_BROADCAST_MAX)
    elif broadcast:
        names = F.broadcast(names)
    return df.join(names, code_col, "left")


def classify_rows(
    pages: DataFrame, sports: DataFrame, layout: Layout = DEFAULT_LAYOUT, broadcast_sports: bool | None = None,
    winner: Callable[..., Column] = winner_struct,
) -> DataFrame:
    """Parsed candidate rows with the sport name and a reject reason.

    ``reason`` is null for accepted rows, else the first that applies of
    ``bad_key``, ``unknown_sport`` and ``missing_cells``.
    """
    joined = with_sport_name(parse_rows(candidate_rows(pages, layout), layout, winner), sports, broadcast=broadcast_sports)
    reason = (
        F.when(~F.col("key_ok"), "bad_key")
        .when(F.col("Sport").isNull(), "unknown_sport")
        .when(F.col("n_cells") < 3, "missing_cells")
    )
    return joined.withColumn("reason", reason)


def podiums(classified: DataFrame) -> DataFrame:
    """Accepted rows as lossless podiums: each slot an ordered list of winners."""
    return classified.filter(F.col("reason").isNull()).select(
        "page_key", "row_pos", "Year", "Sport", "Discipline", *SLOTS
    )


def medals_from_podiums(pods: DataFrame) -> DataFrame:
    """Podiums as nine-column medal rows (with page_key and row_pos).

    Tied winners are joined with '; ' in page order; an empty slot is null.
    """
    return pods.select(
        "page_key", "row_pos", "Year", "Sport", "Discipline",
        *[join_slot(F.col(s), "medalist").alias(c) for s, c in zip(SLOTS, MEDALIST_COLUMNS)],
        *[join_slot(F.col(s), "nation").alias(c) for s, c in zip(SLOTS, NATION_COLUMNS)],
    )


def awards_from_podiums(pods: DataFrame) -> DataFrame:
    """One row per winner: place 1..3 from the cell, tie_pos from the order in it, and the winner's fields."""
    slots = F.array(*[
        F.struct(F.lit(p).alias("place"), F.col(s).alias("w")) for p, s in zip((1, 2, 3), SLOTS)
    ])
    per_slot = pods.select("page_key", "row_pos", "Year", "Sport", "Discipline", F.explode(slots).alias("_s"))
    return per_slot.select(
        "page_key", "row_pos", "Year", "Sport", "Discipline",
        F.col("_s.place").alias("place"),
        F.posexplode(F.col("_s.w")).alias("_t", "_w"),
    ).select(
        "page_key", "row_pos", "Year", "Sport", "Discipline", "place",
        (F.col("_t") + 1).cast("int").alias("tie_pos"),
        "_w.*",
    )


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Candidate rows left out, with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select("page_key", "row_pos", "reason")


def unknown_sport_codes(classified: DataFrame) -> DataFrame:
    """Well-formed rows whose sport code the dimension lacks: rows and pages per code."""
    return (
        classified.filter(F.col("key_ok") & F.col("Sport").isNull())
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("page_key").alias("pages"))
    )


def event_key_collisions(medals: DataFrame) -> DataFrame:
    """Editions found on two or more pages, with their podium versions."""
    podium = F.struct(*MEDALIST_COLUMNS, *NATION_COLUMNS)
    return (
        medals.groupBy("Year", "Sport", "Discipline")
        .agg(
            F.countDistinct("page_key").alias("pages"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(podium).alias("versions"),
        )
        .filter(F.col("pages") >= 2)
    )


def discipline_catalog(medals: DataFrame) -> DataFrame:
    """Disciplines with their span of editions and the pages and hosts they came from."""
    return medals.groupBy("Sport", "Discipline").agg(
        F.countDistinct("Year").alias("editions"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.countDistinct("page_key").alias("pages"),
        F.countDistinct(host_of(F.col("page_key"))).alias("hosts"),
    )
