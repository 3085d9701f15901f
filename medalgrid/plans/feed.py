"""Jobs over the results feed (one row per winner per event edition)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medalgrid.operators import feed, strength
from medalgrid.plans.common import load, written


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.clean_awards(load(spark, tables_dir, "award_rows"))


def nation_medal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold, silver and bronze counts per nation."""
    return feed.nation_medal_table(_clean(spark, tables_dir))


def medalist_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career summary of every athlete or team."""
    return feed.medalist_summary(_clean(spark, tables_dir))


def nation_podium_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two nations share a podium."""
    return feed.nation_podium_pairs(load(spark, tables_dir, "award_rows"))


def repeat_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold medalists of consecutive editions of a discipline."""
    return feed.repeat_champions(_clean(spark, tables_dir))


def first_medal_year_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last medal year, and first gold year, of every nation."""
    return feed.first_medal_year_by_nation(_clean(spark, tables_dir))


def medal_rollup_sport_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medal counts per sport and nation with sport subtotals and a grand total."""
    return feed.medal_rollup_sport_nation(_clean(spark, tables_dir))


def yearly_medal_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's medal table, ranked."""
    return feed.yearly_medal_ranking(_clean(spark, tables_dir))


def medalist_nation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Athletes or teams recorded under more than one nation."""
    return feed.medalist_nation_changes(_clean(spark, tables_dir))


def top_medalists_per_nation(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most decorated medalists of every nation."""
    return feed.top_medalists_per_nation(_clean(spark, tables_dir), n)


def nation_share_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each nation's share of the medals of every decade."""
    return feed.nation_share_by_decade(_clean(spark, tables_dir))


def tie_and_vacancy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with tied places or places nobody received."""
    return feed.tie_and_vacancy_report(load(spark, tables_dir, "award_rows"))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that arrived more than a day after their event's first row."""
    return feed.late_arrivals(load(spark, tables_dir, "award_rows"))


def awards_to_medals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one nine-column medal row per event of the feed and return it."""
    return written(feed.awards_to_medals(load(spark, tables_dir, "award_rows")), "event-medals", out_dir)


def nation_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nations rated by whom they beat on the podium, so that golds won against strong nations count for more."""
    return strength.nation_strength(load(spark, tables_dir, "award_rows"))


def approx_distinct_medalists_by_nation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct athletes or teams per nation."""
    return feed.approx_distinct_medalists_by_nation(load(spark, tables_dir, "award_rows"))


# --- reference SQL (DuckDB dialect) ---------------------------------------------

_CLEAN = "WITH clean AS (SELECT DISTINCT * FROM award_rows WHERE place BETWEEN 1 AND 3)\n"
_COUNTS = (
    "count(*) FILTER (WHERE place = 1) AS gold, count(*) FILTER (WHERE place = 2) AS silver, "
    "count(*) FILTER (WHERE place = 3) AS bronze"
)

NATION_MEDAL_TABLE_SQL = _CLEAN + f"""
SELECT nation, {_COUNTS}, count(*) AS total FROM clean WHERE nation IS NOT NULL GROUP BY nation
"""

MEDALIST_SUMMARY_SQL = _CLEAN + f"""
SELECT medalist, count(DISTINCT event_id) AS events, {_COUNTS},
  min(Year) AS first_year, max(Year) AS last_year, count(DISTINCT nation) AS nations
FROM clean WHERE medalist IS NOT NULL GROUP BY medalist
"""

NATION_PODIUM_PAIRS_SQL = _CLEAN + """
, en AS (SELECT DISTINCT event_id, nation FROM clean WHERE nation IS NOT NULL)
SELECT a.nation AS nation_a, b.nation AS nation_b, count(*) AS events
FROM en a JOIN en b ON a.event_id = b.event_id AND a.nation < b.nation GROUP BY 1, 2
"""

REPEAT_CHAMPIONS_SQL = _CLEAN + """
, ed AS (
  SELECT Sport, Discipline, Year, row_number() OVER (PARTITION BY Sport, Discipline ORDER BY Year) AS edition
  FROM (SELECT DISTINCT Sport, Discipline, Year FROM clean WHERE Year IS NOT NULL)
), g AS (
  SELECT DISTINCT c.Sport, c.Discipline, c.medalist, c.Year, ed.edition
  FROM clean c JOIN ed ON c.Sport = ed.Sport AND c.Discipline = ed.Discipline AND c.Year = ed.Year
  WHERE c.place = 1 AND c.medalist IS NOT NULL
), runs AS (
  SELECT Sport, Discipline, medalist, count(*) AS streak, min(Year) AS first_year
  FROM (SELECT *, edition - row_number() OVER (PARTITION BY Sport, Discipline, medalist ORDER BY edition) AS island FROM g)
  GROUP BY Sport, Discipline, medalist, island
)
SELECT Sport, Discipline, medalist, CAST(streak AS INTEGER) AS streak, first_year FROM runs
QUALIFY row_number() OVER (PARTITION BY Sport, Discipline, medalist ORDER BY streak DESC, first_year) = 1
  AND streak >= 2
"""

FIRST_MEDAL_YEAR_BY_NATION_SQL = _CLEAN + """
SELECT nation, min(Year) AS first_year, max(Year) AS last_year,
  min(Year) FILTER (WHERE place = 1) AS first_gold_year
FROM clean WHERE nation IS NOT NULL AND Year IS NOT NULL GROUP BY nation
"""

MEDAL_ROLLUP_SPORT_NATION_SQL = _CLEAN + """
SELECT CASE grouping(Sport, nation) WHEN 0 THEN 'sport_nation' WHEN 1 THEN 'sport' ELSE 'all' END AS level,
  Sport, nation, count(*) AS medals
FROM clean GROUP BY ROLLUP (Sport, nation)
"""

YEARLY_MEDAL_RANKING_SQL = _CLEAN + f"""
SELECT Year, nation, {_COUNTS},
  CAST(rank() OVER (PARTITION BY Year ORDER BY gold DESC, silver DESC, bronze DESC) AS INTEGER) AS rank
FROM clean WHERE Year IS NOT NULL AND nation IS NOT NULL GROUP BY Year, nation
"""

MEDALIST_NATION_CHANGES_SQL = _CLEAN + """
SELECT medalist, list_sort(list(DISTINCT nation) FILTER (WHERE nation IS NOT NULL)) AS nations,
  count(DISTINCT event_id) AS events
FROM clean WHERE medalist IS NOT NULL GROUP BY medalist HAVING count(DISTINCT nation) >= 2
"""

TOP_MEDALISTS_PER_NATION_SQL = _CLEAN + """
SELECT nation, medalist, count(*) AS medals,
  CAST(rank() OVER (PARTITION BY nation ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM clean WHERE nation IS NOT NULL AND medalist IS NOT NULL GROUP BY nation, medalist
QUALIFY rank <= 10
"""

NATION_SHARE_BY_DECADE_SQL = _CLEAN + """
SELECT decade, nation, count(*) AS medals, count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share
FROM (SELECT CAST(Year - Year % 10 AS INTEGER) AS decade, nation FROM clean
      WHERE Year IS NOT NULL AND nation IS NOT NULL)
GROUP BY decade, nation
"""

TIE_AND_VACANCY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM award_rows),
c AS (
  SELECT event_id, count(*) FILTER (WHERE place = 1) AS c1, count(*) FILTER (WHERE place = 2) AS c2,
    count(*) FILTER (WHERE place = 3) AS c3 FROM d GROUP BY event_id
), r AS (
  SELECT event_id,
    list_filter([1, 2, 3], lambda p: [c1, c2, c3][p] >= 2) AS tied_places,
    list_filter([1, 2, 3], lambda p: [c1, c2, c3][p] = 0) AS missing_places
  FROM c
)
SELECT * FROM r WHERE len(tied_places) > 0 OR len(missing_places) > 0
"""

LATE_ARRIVALS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM award_rows),
f AS (SELECT event_id, min(received_at) AS first_at FROM d GROUP BY event_id)
SELECT d.event_id, place, tie_pos, medalist, nation, received_at,
  (epoch_us(received_at) - epoch_us(first_at)) / 3600000000.0 AS delay_hours
FROM d JOIN f USING (event_id)
WHERE epoch_us(received_at) - epoch_us(first_at) > 86400000000
"""


def _slot_sql(place: int, field: str, name: str) -> str:
    return (
        f"string_agg({field}, '; ' ORDER BY tie_pos NULLS FIRST, medalist NULLS FIRST, nation NULLS FIRST) "
        f"FILTER (WHERE place = {place}) AS {name}"
    )


AWARDS_TO_MEDALS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM award_rows)\n"
    "SELECT event_id, max(Year) AS Year, max(Sport) AS Sport, max(Discipline) AS Discipline, "
    + ", ".join(
        [_slot_sql(p, "medalist", f"{s}_Medalist") for p, s in zip((1, 2, 3), ("Gold", "Silver", "Bronze"))]
        + [_slot_sql(p, "nation", f"{s}_Nation") for p, s in zip((1, 2, 3), ("Gold", "Silver", "Bronze"))]
    )
    + " FROM d GROUP BY event_id"
)
