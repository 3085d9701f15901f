"""Jobs over the exported result lines: searches, rankings and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.functions.terms import criterion
from medalgrid.operators import custom_searches, name_search, quality, ranking, search
from medalgrid.operators import sql as sql_ops
from medalgrid.plans.common import load, medals_from_lines, written
from medalgrid.schema import NATION_COLUMNS
from medalgrid.session import cut_lineage, new_run_dir
from medalgrid.sources.csv import read_csv_records, write_results_csv
from medalgrid.sources.results import awards_from_lines


def common_podiums_by_nation(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent ordered nation podiums of the result lines."""
    return ranking.common_podiums_by_nation(load(spark, tables_dir, "result_lines"), k)


def common_podiums_by_medalist(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent ordered podiums of athletes or teams."""
    return ranking.common_podiums_by_medalist(load(spark, tables_dir, "result_lines"), k)


def most_common_podium_per_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sport's most frequent ordered nation podium, ties kept."""
    return ranking.most_common_per_group(load(spark, tables_dir, "result_lines"), "Sport", NATION_COLUMNS)


def podium_by_nation(
    spark: SparkSession, tables_dir: str, gold: str = "Dorwenia", silver: str = "", bronze: str = "_s%a"
) -> DataFrame:
    """Editions whose nations match the gold, silver and bronze terms in order."""
    return search.podium_by_nation(load(spark, tables_dir, "result_lines"), gold, silver, bronze)


def podium_by_medalist(
    spark: SparkSession, tables_dir: str, gold: str = "Dorwenia", silver: str = "Crew", bronze: str = ""
) -> DataFrame:
    """Editions whose winners match the gold, silver and bronze terms in order."""
    return search.podium_by_medalist(load(spark, tables_dir, "result_lines"), gold, silver, bronze)


def podium_any_order(
    spark: SparkSession, tables_dir: str, nations: tuple[str, str, str] = ("Dorwenia", "Isfanuvik", "Dorwenia")
) -> DataFrame:
    """Editions whose nation slots the three terms fill in some order."""
    return search.podium_any_order(load(spark, tables_dir, "result_lines"), nations)


def medals_of(spark: SparkSession, tables_dir: str, name: str = "O'") -> DataFrame:
    """Editions in which a name appears in any medal slot."""
    return search.medals_of(load(spark, tables_dir, "result_lines"), name)


def custom_search(
    spark: SparkSession,
    tables_dir: str,
    predicate: Column | None = None,
    columns: Sequence[str] | None = None,
    order_by: str | Column | None = None,
) -> DataFrame:
    """Chosen columns of the result lines for which ``predicate`` is true.

    Without a predicate, an example: ((Year has 19 and Sport has Lift) or gold
    nation has Dorwenia) and not bronze nation has Isfanuvik.
    """
    if predicate is None:
        predicate = (
            (criterion("Year", "19") & criterion("Sport", "Lift")) | criterion("Gold_Nation", "Dorwenia")
        ) & ~criterion("Bronze_Nation", "Isfanuvik")
    return search.search(load(spark, tables_dir, "result_lines"), predicate, columns, order_by)


def run_sql(
    spark: SparkSession,
    tables_dir: str,
    sql: str = "SELECT Sport, count(*) AS editions, count(DISTINCT Discipline) AS disciplines "
               "FROM Medals GROUP BY Sport",
    order_by: str | None = "editions",
    limit: int | None = None,
    args: dict | None = None,
) -> DataFrame:
    """Run user SQL over the normalised medals table registered as ``Medals``.

    The result is optionally sorted (ties broken on the other columns) and capped.
    """
    return sql_ops.run_sql(spark, medals_from_lines(spark, tables_dir), sql, args=args, order_by=order_by, limit=limit)


def first_results(spark: SparkSession, tables_dir: str, order_by: str = "Year", limit: int | None = 1000) -> DataFrame:
    """The first rows of the medals table in a chosen order, numbered."""
    return search.first_results(medals_from_lines(spark, tables_dir), order_by, limit)


def batch_saved_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All saved searches against the whole result lines in one scan."""
    return search.batch_saved_searches(load(spark, tables_dir, "result_lines"), load(spark, tables_dir, "saved_searches"))


def batch_custom_searches(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """All stored custom searches against the whole result lines; searches that can't run are written aside with a reason."""
    checked = custom_searches.check_searches(load(spark, tables_dir, "custom_searches"))
    written(checked.where("reason IS NOT NULL").drop("program"), "rejected-searches", rejects_dir)
    return custom_searches.run_custom_searches(load(spark, tables_dir, "result_lines"), checked)


def saved_search_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching rows per saved search, zero included."""
    return search.saved_search_hit_counts(load(spark, tables_dir, "result_lines"), load(spark, tables_dir, "saved_searches"))


def forgiving_name_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medalists that the names in saved searches may mean, spelling mistakes included, with their number of awards."""
    searches = load(spark, tables_dir, "saved_searches").where("kind IN ('medalist', 'podium_medalist')")
    asked = searches.select("search_id", F.posexplode(F.array("term1", "term2", "term3")).alias("at", "term")).where("term IS NOT NULL")
    awards = awards_from_lines(load(spark, tables_dir, "result_lines")).where("medalist IS NOT NULL")
    medalists = cut_lineage(awards.groupBy("medalist").agg(F.count("*").alias("awards")))
    found = name_search.find_names(asked.select("term").distinct(), medalists.select(F.col("medalist").alias("name")))
    named = found.join(medalists, F.col("name") == F.col("medalist")).join(asked, "term")
    return named.select("search_id", (F.col("at") + 1).alias("term_no"), "medalist", "edits", "awards")


def load_results_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the result lines with the declared text schema and write the medals table."""
    return written(medals_from_lines(spark, tables_dir), "medals", out_dir)


def result_lines_to_awards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write an awards table, one row per winner, from the exported result lines."""
    return written(awards_from_lines(load(spark, tables_dir, "result_lines")), "line-awards", out_dir)


def dedupe_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct result lines with their copy counts."""
    return quality.dedupe_lines(load(spark, tables_dir, "result_lines"))


def conflicting_event_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editions with more than one different podium."""
    return quality.conflicting_results(medals_from_lines(spark, tables_dir))


def events_per_year_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded editions per year and sport."""
    return quality.events_per_year_sport(medals_from_lines(spark, tables_dir))


def export_results_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the medals table as CSV and return the written data records as text lines."""
    path = out_dir or new_run_dir(spark, "medals-csv")
    write_results_csv(medals_from_lines(spark, tables_dir), path)
    return read_csv_records(spark, path)


# --- reference SQL (DuckDB dialect, tables registered as views by name) --------
# Each constant states in plain SQL what the job of the same name returns; the
# tests run both and compare the rows.

# The medals table: the normalising projection of the result lines.
MEDALS_FROM_LINES_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(trim(Year, ' '), '[0-9]+') THEN TRY_CAST(trim(Year, ' ') AS INTEGER) END AS Year,
  {slots}
FROM result_lines
"""
_SLOT_SQL = (
    "CASE WHEN {c} IS NULL OR {c} = '' THEN NULL "
    "WHEN regexp_full_match({c}, '{rx}') THEN array_to_string(from_json({c}, '[\"VARCHAR\"]'), '; ') "
    "ELSE {c} END AS {c}"
)


def _medals_cte() -> str:
    from medalgrid.functions.text import JSON_STRING_ARRAY
    from medalgrid.schema import TEXT_COLUMNS

    # DuckDB's patterns have no possessive repeats and need none.
    rx = JSON_STRING_ARRAY.replace("++", "+").replace("*+", "*").replace("'", "''")
    slots = ",\n  ".join(_SLOT_SQL.format(c=c, rx=rx) for c in TEXT_COLUMNS)
    return "WITH medals AS (" + MEDALS_FROM_LINES_SQL.format(slots=slots) + ")\n"


COMMON_PODIUMS_BY_NATION_SQL = """
SELECT Gold_Nation, Silver_Nation, Bronze_Nation, count(*) AS count
FROM result_lines GROUP BY Gold_Nation, Silver_Nation, Bronze_Nation
ORDER BY count DESC, Gold_Nation NULLS FIRST, Silver_Nation NULLS FIRST, Bronze_Nation NULLS FIRST
LIMIT 100
"""

COMMON_PODIUMS_BY_MEDALIST_SQL = """
SELECT Gold_Medalist, Silver_Medalist, Bronze_Medalist, count(*) AS count
FROM result_lines GROUP BY Gold_Medalist, Silver_Medalist, Bronze_Medalist
ORDER BY count DESC, Gold_Medalist NULLS FIRST, Silver_Medalist NULLS FIRST, Bronze_Medalist NULLS FIRST
LIMIT 100
"""

MOST_COMMON_PODIUM_PER_SPORT_SQL = """
WITH c AS (
  SELECT Sport, Gold_Nation, Silver_Nation, Bronze_Nation, count(*) AS count
  FROM result_lines GROUP BY ALL
)
SELECT * FROM c QUALIFY rank() OVER (PARTITION BY Sport ORDER BY count DESC) = 1
"""

PODIUM_BY_NATION_SQL = r"""
SELECT Year, Sport, Discipline, Gold_Medalist, Silver_Medalist, Bronze_Medalist FROM result_lines
WHERE Gold_Nation LIKE '%Dorwenia%' ESCAPE '\' AND Silver_Nation LIKE '%%' ESCAPE '\'
  AND Bronze_Nation LIKE '%_s%a%' ESCAPE '\'
"""

PODIUM_BY_MEDALIST_SQL = r"""
SELECT Year, Sport, Discipline, Gold_Medalist, Silver_Medalist, Bronze_Medalist FROM result_lines
WHERE Gold_Medalist LIKE '%Dorwenia%' ESCAPE '\' AND Silver_Medalist LIKE '%Crew%' ESCAPE '\'
  AND Bronze_Medalist LIKE '%%' ESCAPE '\'
"""

PODIUM_ANY_ORDER_SQL = r"""
SELECT Year, Sport, Discipline, Gold_Nation, Silver_Nation, Bronze_Nation FROM result_lines
WHERE (Gold_Nation LIKE '%Dorwenia%' AND Silver_Nation LIKE '%Isfanuvik%' AND Bronze_Nation LIKE '%Dorwenia%')
   OR (Gold_Nation LIKE '%Dorwenia%' AND Silver_Nation LIKE '%Dorwenia%' AND Bronze_Nation LIKE '%Isfanuvik%')
   OR (Gold_Nation LIKE '%Isfanuvik%' AND Silver_Nation LIKE '%Dorwenia%' AND Bronze_Nation LIKE '%Dorwenia%')
"""

MEDALS_OF_SQL = r"""
SELECT Year, Sport, Discipline, Gold_Medalist, Silver_Medalist, Bronze_Medalist FROM result_lines
WHERE Gold_Medalist LIKE '%O''%' ESCAPE '\' OR Silver_Medalist LIKE '%O''%' ESCAPE '\'
   OR Bronze_Medalist LIKE '%O''%' ESCAPE '\'
"""

CUSTOM_SEARCH_SQL = r"""
SELECT * FROM result_lines
WHERE ((Year LIKE '%19%' AND Sport LIKE '%Lift%') OR Gold_Nation LIKE '%Dorwenia%')
  AND NOT (Bronze_Nation LIKE '%Isfanuvik%')
"""

DEDUPE_RESULT_LINES_SQL = """
SELECT *, count(*) AS copies FROM result_lines GROUP BY ALL
"""


def _saved_search_match_sql() -> str:
    def like(col, term):
        return f"{col} LIKE '%' || replace(coalesce({term}, ''), '\\', '\\\\') || '%' ESCAPE '\\'"

    def podium(cols, terms):
        return "(" + " AND ".join(like(c, t) for c, t in zip(cols, terms)) + ")"

    nat = ["Gold_Nation", "Silver_Nation", "Bronze_Nation"]
    med = ["Gold_Medalist", "Silver_Medalist", "Bronze_Medalist"]
    terms = ["s.term1", "s.term2", "s.term3"]
    perms = [(0, 1, 2), (0, 2, 1), (1, 0, 2), (1, 2, 0), (2, 0, 1), (2, 1, 0)]
    any_order = " OR ".join(podium([nat[i] for i in p], terms) for p in perms)
    one = " OR ".join(like(c, "s.term1") for c in med)
    return (
        "SELECT s.search_id, r.* FROM result_lines r JOIN saved_searches s ON "
        f"CASE s.kind WHEN 'podium_nation' THEN {podium(nat, terms)} "
        f"WHEN 'podium_medalist' THEN {podium(med, terms)} "
        f"WHEN 'any_order' THEN ({any_order}) "
        f"WHEN 'medalist' THEN ({one}) END"
    )


BATCH_SAVED_SEARCHES_SQL = _saved_search_match_sql()

SAVED_SEARCH_HIT_COUNTS_SQL = (
    "WITH m AS (" + BATCH_SAVED_SEARCHES_SQL + ") "
    "SELECT s.search_id, s.kind, count(m.search_id) AS hits FROM saved_searches s "
    "LEFT JOIN m ON m.search_id = s.search_id GROUP BY s.search_id, s.kind"
)

LOAD_RESULTS_JSON_SQL = _medals_cte() + "SELECT * FROM medals"

FIRST_RESULTS_SQL = _medals_cte() + """
SELECT CAST(row_number() OVER (ORDER BY Year NULLS FIRST, Sport NULLS FIRST, Discipline NULLS FIRST,
  Gold_Medalist NULLS FIRST, Silver_Medalist NULLS FIRST, Bronze_Medalist NULLS FIRST,
  Gold_Nation NULLS FIRST, Silver_Nation NULLS FIRST, Bronze_Nation NULLS FIRST) AS INTEGER) AS rank, *
FROM medals ORDER BY rank LIMIT 1000
"""

CONFLICTING_EVENT_RESULTS_SQL = _medals_cte() + """
SELECT Year, Sport, Discipline, count(*) AS lines,
  count(DISTINCT struct_pack(a := Gold_Medalist, b := Silver_Medalist, c := Bronze_Medalist,
                             d := Gold_Nation, e := Silver_Nation, f := Bronze_Nation)) AS versions
FROM medals GROUP BY Year, Sport, Discipline HAVING versions >= 2
"""

EVENTS_PER_YEAR_SPORT_SQL = _medals_cte() + """
SELECT Year, Sport, count(*) AS events FROM medals GROUP BY Year, Sport
"""
