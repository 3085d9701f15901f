"""Stored pages: the newest successful fetch per page key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def successful(site_pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and some html."""
    return site_pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def latest_pages(site_pages: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Per page key, its newest successful fetch (ties: the larger fetch_id).

    ``row_number() == 1`` lets Spark keep each task's newest fetch per key
    before the shuffle, so only about one copy of a page's html is moved per
    task, however often the page was refetched.
    """
    ok = successful(site_pages)
    if kinds is not None:
        ok = ok.filter(F.col("kind").isin(list(kinds)))
    w = Window.partitionBy("page_key").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return ok.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")


def standing_periods(shown: DataFrame, fetches: DataFrame) -> DataFrame:
    """For each row a page ever showed, the runs of successive fetches that show it.

    ``fetches`` has ``page_key``, ``fetched_at`` and ``fetch_id``; ``shown`` has these in a
    struct ``fetch`` beside the columns of the row. Only small columns are shuffled.
    """
    row = [c for c in shown.columns if c != "fetch"]
    key = F.struct("page_key", "fetched_at", "fetch_id").alias("fetch")
    in_order = Window.partitionBy("fetch.page_key").orderBy("fetch.fetched_at", "fetch.fetch_id")
    numbered = fetches.select(key).distinct().select("fetch", F.row_number().over(in_order).alias("n"), F.lead("fetch").over(in_order).alias("next"))
    seen = shown.distinct().join(numbered, "fetch").withColumn("page_key", F.col("fetch.page_key"))
    same = Window.partitionBy("page_key", *row).orderBy("n")
    runs = seen.withColumn("run", F.col("n") - F.row_number().over(same)).groupBy("page_key", *row, "run")
    return runs.agg(F.min_by("fetch", "n").alias("first"), F.max_by("next", "n").alias("after")).select(
        "page_key", *row,
        F.col("first.fetch_id").alias("first_fetch_id"), F.col("first.fetched_at").alias("valid_from"),
        F.col("after.fetch_id").alias("replaced_by"), F.col("after.fetched_at").alias("valid_to"),
    )
