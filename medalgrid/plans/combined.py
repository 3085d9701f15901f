"""Jobs that bring the crawled pages, the exported lines and the results feed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.functions.names import plain_name
from medalgrid.plans.common import load, written
from medalgrid.plans.pages import extract_awards
from medalgrid.sources.results import awards_from_lines

AWARD = ["Year", "Sport", "Discipline", "place", "medalist", "nation"]
SOURCES = ["pages", "lines", "feed"]


def _counted(awards: DataFrame) -> DataFrame:
    return awards.groupBy(*AWARD).agg(*[F.sum(source).alias(source) for source in SOURCES])


def combine_award_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one awards table with the number of rows by which each source confirms an award.

    Rows are counted as spelled first, so that names are cleaned once per spelling.
    """
    awards = {
        "pages": extract_awards(spark, tables_dir),
        "lines": awards_from_lines(load(spark, tables_dir, "result_lines")),
        "feed": load(spark, tables_dir, "award_rows").distinct().where("place BETWEEN 1 AND 3"),
    }
    pages, lines, feed = (
        rows.select(*AWARD, *[F.lit(int(source == name)).cast("long").alias(name) for name in SOURCES]) for source, rows in awards.items()
    )
    names = load(spark, tables_dir, "sport_codes").groupBy(F.col("code").alias("Sport")).agg(F.min("name").alias("full_name"))
    spelled = _counted(pages.unionByName(lines).unionByName(feed)).join(names, "Sport", "left")
    cleaned = spelled.withColumns(
        {"Sport": F.coalesce("full_name", "Sport"), "medalist": plain_name(F.col("medalist")), "nation": plain_name(F.col("nation"))}
    )
    return written(_counted(cleaned), "combined-awards", out_dir)
