"""Winners read from result lines, and periods in which page rows stood; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from medalgrid.functions.names import plain_name
from medalgrid.operators.pages import standing_periods
from medalgrid.plans.combined import combine_award_sources
from medalgrid.plans.common import load
from medalgrid.plans.pages import extract_awards, medal_revision_history, page_medals
from medalgrid.schema import MEDAL_COLUMNS
from medalgrid.sources.results import awards_from_lines
from tests.conftest import data_root


def test_every_spelling_of_a_tie_gives_its_winners(spark):
    gold = """['Al Bo', "Cy O'Dee"]"""
    line = (" 1990 ", "Lift", "m", gold, '["D\\u0061", "E; F"]', r"['a\'b', 'c\\d']", "N; M; ", None, "['broken'")
    rows = spark.createDataFrame([line, line, ("x", None, None, "", None, "", "", None, None)], ", ".join(f"{c} string" for c in MEDAL_COLUMNS))
    got = sorted((r.Year, r.place, r.tie_pos, r.medalist, r.nation) for r in awards_from_lines(rows).collect())
    assert got == [
        (1990, 1, 1, "Al Bo", "N"), (1990, 1, 2, "Cy O'Dee", "M"), (1990, 1, 3, None, ""),
        (1990, 2, 1, "Da", None), (1990, 2, 2, "E; F", None),
        (1990, 3, 1, "a'b", "['broken'"), (1990, 3, 2, "c\\d", None),
    ]


def test_a_row_that_returns_has_two_periods(spark):
    at = [datetime(2026, 1, day) for day in range(1, 6)]
    fetches = spark.createDataFrame([("p", at[k], k) for k in (3, 0, 2, 1, 4)], "page_key string, fetched_at timestamp, fetch_id long")
    shown = spark.createDataFrame(
        [(("p", at[k], k), name) for k, name in [(0, "a"), (1, "a"), (1, "a"), (3, "a"), (4, "a"), (2, None), (3, None)]],
        "fetch struct<page_key string, fetched_at timestamp, fetch_id long>, name string",
    )
    got = {(r.name, r.first_fetch_id, r.valid_from, r.replaced_by, r.valid_to) for r in standing_periods(shown, fetches).collect()}
    assert got == {("a", 0, at[0], 2, at[2]), ("a", 3, at[3], None, None), (None, 2, at[2], 4, at[4])}


def test_rows_that_still_stand_are_those_of_the_newest_pages(spark):
    folder = str(data_root() / "sf0.001")
    columns = ["page_key", *MEDAL_COLUMNS]
    standing = medal_revision_history(spark, folder).where("replaced_by IS NULL").select(columns)
    newest = page_medals(spark, folder).select(columns).distinct()
    assert standing.count() > 0
    assert standing.exceptAll(newest).isEmpty() and newest.exceptAll(standing).isEmpty()


def test_combined_sources_lose_and_add_no_row(spark):
    folder = str(data_root() / "sf0.001")
    awards = combine_award_sources(spark, folder)
    sums = awards.selectExpr("sum(pages)", "sum(lines)", "sum(feed)").first()
    feed = load(spark, folder, "award_rows").distinct().where("place BETWEEN 1 AND 3")
    lines = awards_from_lines(load(spark, folder, "result_lines"))
    assert tuple(sums) == (extract_awards(spark, folder).count(), lines.count(), feed.count())
    assert awards.select("Year", "Sport", "Discipline", "place", "medalist", "nation").distinct().count() == awards.count()


def test_names_are_decoded_once_and_composed(spark):
    rows = spark.createDataFrame([(" A &amp;lt; B&#39;s ",), ("Jose\u0301 ",), (None,), ("",)], "name string")
    assert [r[0] for r in rows.select(plain_name(F.col("name"))).collect()] == ["A &lt; B's", "Jos\u00e9", None, ""]
