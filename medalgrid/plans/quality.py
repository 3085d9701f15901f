"""Jobs that reconcile spellings and podiums across sources, and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.operators import extract, feed, names, sketches
from medalgrid.functions.text import tied_names
from medalgrid.operators.pages import latest_pages
from medalgrid.plans.common import load, medals_from_lines
from medalgrid.plans.pages import classified_rows
from medalgrid.schema import MEDALIST_COLUMNS, NATION_COLUMNS


def nation_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nation spellings that differ only in case, surrounding white space or Unicode form.

    Occurrences come from the feed and from the three nation slots of the
    normalised result lines; tie slots (holding ';' or '[') are left out.
    """
    feed = load(spark, tables_dir, "award_rows").select("nation")
    lines = medals_from_lines(spark, tables_dir)
    slots = lines.select(F.explode(F.array(*NATION_COLUMNS)).alias("nation"))
    values = feed.unionByName(slots).filter(
        F.col("nation").isNotNull() & ~F.col("nation").contains(";") & ~F.col("nation").contains("[")
    )
    return names.nation_name_variants(values)


def medalist_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medalist spellings grouped into identities across the feed, the lines and the pages.

    Tie slots of the result lines are split into single names, each paired
    with the nation at the same position of the nation slot.
    """
    feed_names = load(spark, tables_dir, "award_rows").select("medalist", "nation", F.lit("feed").alias("source"))
    slots = medals_from_lines(spark, tables_dir).select(
        F.explode(F.arrays_zip(
            F.array(*MEDALIST_COLUMNS).alias("m"), F.array(*NATION_COLUMNS).alias("n")
        )).alias("slot")
    )
    pairs = slots.select(F.explode(F.arrays_zip(
        tied_names(F.col("slot.m")).alias("medalist"), tied_names(F.col("slot.n")).alias("nation")
    )).alias("p"))
    line_names = pairs.select(F.col("p.medalist").alias("medalist"), F.col("p.nation").alias("nation"),
                              F.lit("lines").alias("source"))
    page_names = extract.awards_from_podiums(extract.podiums(classified_rows(spark, tables_dir))).select(
        "medalist", "nation", F.lit("pages").alias("source")
    )
    return names.medalist_identities(feed_names.unionByName(line_names).unionByName(page_names))


def nation_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nation spellings grouped into one nation key across the feed, the lines and the pages.

    Tie slots of the result lines are split into single nations; page
    nations are the title attributes of the extracted winners.
    """
    feed_values = load(spark, tables_dir, "award_rows").select("nation", F.lit("feed").alias("source"))
    slots = medals_from_lines(spark, tables_dir).select(F.explode(F.array(*NATION_COLUMNS)).alias("slot"))
    line_values = slots.select(F.explode(F.split(F.col("slot"), "; ")).alias("nation"), F.lit("lines").alias("source"))
    page_values = extract.awards_from_podiums(extract.podiums(classified_rows(spark, tables_dir))).select(
        "nation", F.lit("pages").alias("source")
    )
    return names.nation_identities(feed_values.unionByName(line_values).unionByName(page_values))


def sport_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sport values of the result lines that are not dimension names, mapped by code or case."""
    values = medals_from_lines(spark, tables_dir).select("Sport")
    return names.sport_name_variants(values, load(spark, tables_dir, "sport_codes"))


SPORT_NAME_VARIANTS_SQL = """
WITH v AS (SELECT Sport, count(*) AS occurrences FROM result_lines WHERE Sport IS NOT NULL AND Sport <> ''
           GROUP BY Sport),
c AS (SELECT DISTINCT lower(trim(name, ' ')) AS k, name FROM sport_codes)
SELECT v.Sport, v.occurrences, coalesce(bc.name, c.name) AS name,
  CASE WHEN bc.name IS NOT NULL THEN 'code' WHEN c.name IS NOT NULL THEN 'case' ELSE 'unmatched' END AS how
FROM v LEFT JOIN sport_codes bc ON bc.code = v.Sport
LEFT JOIN c ON c.k = lower(trim(v.Sport, ' '))
WHERE v.Sport NOT IN (SELECT name FROM sport_codes)
"""


def approx_common_podiums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered nation podiums holding at least 0.1% of the lines, approximate counts."""
    return sketches.frequent_items(load(spark, tables_dir, "result_lines"), NATION_COLUMNS, 0.001, 0.0005)


def approx_html_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and tail html sizes of the stored pages per page kind."""
    # The html column is replaced by its length first, so that no page text is shuffled.
    sizes = load(spark, tables_dir, "site_pages").withColumn("html", F.length("html"))
    return sketches.size_quantiles(latest_pages(sizes), "kind", "html")


def nation_medal_table_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold, silver and bronze per nation counted from the crawled result pages.

    Every winner of the newest stored page of each discipline is one medal,
    so a tie gives each tied winner a medal, as in the feed's medal table.
    """
    awards = extract.awards_from_podiums(extract.podiums(classified_rows(spark, tables_dir)))
    return feed.nation_medal_table(awards)


def feed_vs_lines_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions whose podium in the results feed differs from the exported result lines."""
    feed_medals = feed.awards_to_medals(load(spark, tables_dir, "award_rows"))
    return feed.podium_mismatches(feed_medals, medals_from_lines(spark, tables_dir))


def feed_vs_pages_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions whose podium in the results feed differs from the newest crawled result pages."""
    feed_medals = feed.awards_to_medals(load(spark, tables_dir, "award_rows"))
    page_medals = extract.medals_from_podiums(extract.podiums(classified_rows(spark, tables_dir)))
    return feed.podium_mismatches(feed_medals, page_medals).withColumnRenamed("lines_versions", "pages_versions")


# --- reference SQL (DuckDB dialect) ---------------------------------------------

def _feed_vs_lines_sql() -> str:
    from medalgrid.plans.feed import AWARDS_TO_MEDALS_SQL
    from medalgrid.plans.results import LOAD_RESULTS_JSON_SQL

    pod = ("struct_pack(a := Gold_Medalist, b := Silver_Medalist, c := Bronze_Medalist, "
           "d := Gold_Nation, e := Silver_Nation, f := Bronze_Nation)")
    return f"""
WITH f AS (SELECT DISTINCT Year, Sport, Discipline, {pod} AS p FROM ({AWARDS_TO_MEDALS_SQL})),
l AS (SELECT DISTINCT Year, Sport, Discipline, {pod} AS p FROM ({LOAD_RESULTS_JSON_SQL})),
k AS (
  SELECT Year, Sport, Discipline,
    (SELECT count(*) FROM f WHERE f.Year IS NOT DISTINCT FROM x.Year AND f.Sport IS NOT DISTINCT FROM x.Sport
       AND f.Discipline IS NOT DISTINCT FROM x.Discipline) AS feed_versions,
    (SELECT count(*) FROM l WHERE l.Year IS NOT DISTINCT FROM x.Year AND l.Sport IS NOT DISTINCT FROM x.Sport
       AND l.Discipline IS NOT DISTINCT FROM x.Discipline) AS lines_versions,
    (SELECT count(*) FROM f JOIN l ON f.p IS NOT DISTINCT FROM l.p
       AND f.Year IS NOT DISTINCT FROM l.Year AND f.Sport IS NOT DISTINCT FROM l.Sport
       AND f.Discipline IS NOT DISTINCT FROM l.Discipline
     WHERE f.Year IS NOT DISTINCT FROM x.Year AND f.Sport IS NOT DISTINCT FROM x.Sport
       AND f.Discipline IS NOT DISTINCT FROM x.Discipline) AS shared_versions
  FROM (SELECT DISTINCT Year, Sport, Discipline FROM f) x
)
SELECT * FROM k WHERE lines_versions > 0 AND (shared_versions < feed_versions OR shared_versions < lines_versions)
"""


FEED_VS_LINES_MISMATCHES_SQL = _feed_vs_lines_sql()
