"""Hand-made tables and pages with known answers.

All names, nations and pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medalgrid.functions.terms import criterion
from medalgrid.operators import crawl, extract, ranking, search
from medalgrid.operators.sql import run_sql
from medalgrid.schema import MEDALS

SEVEN = [
    (1924, "Art Competitions", "mixed-music", None, None, None, None, None, None),
    (1956, "Equestrianism", "mixed-jumping-team", "Avalon Riders", "Borduria Riders", "Corvia Riders",
     "Avalon", "Borduria", "Corvia"),
    (1996, "Athletics", "mens-100-metres", "Gus Orr", "Ed Fox", "Flo Ng", "Avalon", "Borduria", "Corvia"),
    (2000, "Athletics", "mens-100-metres", "Gus Orr", 'Hal "Jet" Poe, Jr.', "Ed Fox", "Avalon", "Avalon", "Borduria"),
    (2004, "Athletics", "mens-100-metres", "Di Roe", "Ed Fox", "Flo Ng", "East Avalon", "Borduria", "Corvia"),
    (2008, "Swimming", "mens-200-metres-freestyle", "Bo O'Neil", "Ada Lind", "Cy Müller", "Borduria", "Avalon", "Corvia"),
    (2012, "Swimming", "mens-200-metres-freestyle", "Ada Lind", "Bo O'Neil; Cy Müller", None, "Avalon", "Borduria; Corvia", None),
]


@pytest.fixture(scope="module")
def seven(spark):
    return spark.createDataFrame(SEVEN, MEDALS)


def years(df):
    return sorted(r["Year"] for r in df.collect())


def test_podium_by_nation(seven):
    assert years(search.podium_by_nation(seven, "Avalon", "Borduria", "Corvia")) == [1956, 1996, 2004]
    assert years(search.podium_by_nation(seven, "Avalon", "", "")) == [1956, 1996, 2000, 2004]
    assert years(search.podium_by_nation(seven, "Avalon", "", "", missing_as_empty=True)) == [1956, 1996, 2000, 2004, 2012]


def test_podium_by_medalist(seven):
    assert years(search.podium_by_medalist(seven, "Gus", "Ed", "Flo")) == [1996]


def test_any_order(seven):
    assert years(search.podium_any_order(seven, ["Corvia", "Avalon", "Borduria"])) == [1956, 1996, 2004, 2008]
    assert years(search.podium_any_order(seven, ["Avalon", "Avalon", "Borduria"])) == [2000]


def test_medals_of(seven):
    assert years(search.medals_of(seven, "O'Neil")) == [2008, 2012]
    assert years(search.medals_of(seven, "ada")) == []


def test_wildcards_and_literal(seven):
    assert years(search.search(seven, criterion("Gold_Medalist", "G_s"))) == [1996, 2000]
    assert years(search.search(seven, criterion("Gold_Medalist", "G_s", literal=True))) == []


def test_negation_drops_null(seven):
    p = criterion("Year", "19") & ~criterion("Bronze_Nation", "Borduria")
    assert years(search.search(seven, p)) == [1956, 1996]


def test_rankings(seven):
    nations = ranking.common_podiums_by_nation(seven).collect()
    assert len(nations) == 6
    assert tuple(nations[0]) == ("Avalon", "Borduria", "Corvia", 2)
    medalists = ranking.common_podiums_by_medalist(seven).collect()
    assert len(medalists) == 7 and all(r["count"] == 1 for r in medalists)


def test_first_results_breaks_ties(seven):
    page = search.first_results(seven, order_by="Sport", limit=3).collect()
    assert [r["rank"] for r in page] == [1, 2, 3]
    assert [r["Year"] for r in page] == [1924, 1996, 2000]


def test_sql_pass_through(spark, seven):
    join = run_sql(spark, seven, "SELECT a.Year, b.Year AS y2 FROM Medals a JOIN Medals b "
                                 "ON a.Discipline = b.Discipline AND a.Year < b.Year", order_by="Year")
    assert join.count() == 4
    win = run_sql(spark, seven, "SELECT Year, rank() OVER (PARTITION BY Sport ORDER BY Year) AS r FROM Medals",
                  order_by="Year")
    assert [r["r"] for r in win.collect()] == [1, 1, 1, 2, 3, 1, 2]
    roll = run_sql(spark, seven, "SELECT Sport, count(*) AS n FROM Medals GROUP BY ROLLUP (Sport)", limit=None)
    assert {(r["Sport"], r["n"]) for r in roll.collect()} >= {(None, 7), ("Athletics", 3)}
    sets = run_sql(spark, seven, "SELECT Gold_Nation FROM Medals EXCEPT SELECT Silver_Nation FROM Medals")
    assert {r[0] for r in sets.collect()} == {"East Avalon"}
    bound = run_sql(spark, seven, "SELECT Year FROM Medals WHERE Gold_Medalist = :who", args={"who": "Bo O'Neil"})
    assert [r[0] for r in bound.collect()] == [2008]


# --- extraction ------------------------------------------------------------------

SEED = """<table>
<tr><td align="left" ><a href="/olympics/sports/SWI/">Swimming</a></td>
<td align="left" ><a href="/olympics/summer/">Summer</a></td></tr>
<tr><td align="left" ><a href="/olympics/sports/LUG/">Luge</a></td>
<td align="left" ><a href="/olympics/winter/">Winter</a></td></tr>
</table>"""

SPORT = """<a href="/olympics/sports/">All sports</a>
<table>
<tr><td align="left" ><a href="/olympics/sports/SWI/mens-200-metres-freestyle.html">200 m</a></td>
<td align="left" ><a href="/olympics/countries/AVA/">Avalon</a></td></tr>
</table>"""

RESULTS = """<table>
<tr valign="top"  class=""><th>Year</th></tr>
<tr valign="top"  class="">
<td align="right" ><a href="/olympics/summer/2012/SWI/mens-200-metres-freestyle.html">2012</a></td>
<td align="left" ><img title="Avalon" height="11"> <a href="/a/1.html">Ada Lind</a></td>
<td align="left" ><img title="Borduria" height="11"> <a href="/a/2.html">Bo O'Neil</a><br><img title="Corvia" height="11"> <a href="/a/3.html">Cy Müller</a></td>
<td align="left" ></td>
</tr>
<tr valign="top"  class="">
<td align="right" ><a href="/olympics/equestrian/1956/EQU/mixed-jumping-team.html">1956</a></td>
<td align="left" ><a href="/c/AVA/"><img title="Avalon" height="11"></a>Avalon Riders</td>
<td align="left" ><a href="/c/BOR/"><img title="Borduria" height="11"></a>Borduria Riders</td>
<td align="left" ><a href="/c/COR/"><img title="Corvia" height="11"></a>Corvia Riders</td>
<td align="left" >ignored fourth cell</td>
</tr>
<tr valign="top"  class="">
<td align="right" ><a href="/olympics/summer/1924/ART/mixed-music.html">1924</a></td>
<td align="left" ></td><td align="left" ></td><td align="left" ></td>
</tr>
<tr valign="top"  class="">
<td align="right" ><a href="/olympics/winter/1928/ZZZ/unknown-sport.html">1928</a></td>
<td align="left" ></td><td align="left" ></td><td align="left" ></td>
</tr>
<tr valign="top"  class="">
<td align="right" ><a href="/olympics/winter/1964/LUG/short-row.html">1964</a></td>
<td align="left" ></td>
</tr>
<tr valign="top"  class="">
<td align="right" ><a href="/olympics/summer/20x2/SWI/bad-year.html">20x2</a></td>
<td align="left" ></td><td align="left" ></td><td align="left" ></td>
</tr>
</table>"""


@pytest.fixture(scope="module")
def site(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "h/sports.html", "http://h/olympics/sports/", "seed", t, 200, SEED),
        (2, "h/olympicssportsSWI.html", "http://h/olympics/sports/SWI", "sport", t, 200, SPORT),
        (3, "h/olympicssportsSWImens-200-metres-freestyle.htm", None, "discipline", t, 200, RESULTS),
    ]
    pages = spark.createDataFrame(rows, "fetch_id bigint, page_key string, url string, kind string, "
                                        "fetched_at timestamp, status int, html string")
    sports = spark.createDataFrame(
        [("SWI", "Swimming"), ("EQU", "Equestrianism"), ("ART", "Art Competitions"), ("LUG", "Luge")],
        "code string, name string")
    return pages, sports


def test_links(site):
    pages, _ = site
    seed_links = crawl.sport_links(pages.filter("kind = 'seed'")).collect()
    assert [(r["href"], r["page_key"]) for r in seed_links] == [
        ("/olympics/sports/SWI", "h/olympicssportsSWI.html"),
        ("/olympics/sports/LUG", "h/olympicssportsLUG.html"),
    ]
    disc = crawl.discipline_links(pages.filter("kind = 'sport'")).collect()
    assert [(r["href"], r["page_key"], r["url"]) for r in disc] == [
        ("/olympics/sports/SWI/mens-200-metres-freestyle.html",
         "h/olympicssportsSWImens-200-metres-freestyle.htm",
         "http://h/olympics/sports/SWI/mens-200-metres-freestyle.html"),
    ]


def test_extraction(site):
    pages, sports = site
    classified = extract.classify_rows(pages.filter("kind = 'discipline'"), sports)
    medals = extract.medals_from_podiums(extract.podiums(classified)).orderBy("row_pos").collect()
    assert [tuple(r)[1:] for r in medals] == [
        (2, 2012, "Swimming", "mens-200-metres-freestyle", "Ada Lind", "Bo O'Neil; Cy Müller", None,
         "Avalon", "Borduria; Corvia", None),
        (3, 1956, "Equestrianism", "mixed-jumping-team", "Avalon Riders", "Borduria Riders", "Corvia Riders",
         "Avalon", "Borduria", "Corvia"),
        (4, 1924, "Art Competitions", "mixed-music", None, None, None, None, None, None),
    ]
    rejects = {(r["row_pos"], r["reason"]) for r in extract.rejected_rows(classified).collect()}
    assert rejects == {(5, "unknown_sport"), (6, "missing_cells"), (7, "bad_key")}
    awards = extract.awards_from_podiums(extract.podiums(classified)).filter("row_pos = 2").collect()
    assert [(r["place"], r["tie_pos"], r["medalist"], r["nation"]) for r in awards] == [
        (1, 1, "Ada Lind", "Avalon"), (2, 1, "Bo O'Neil", "Borduria"), (2, 2, "Cy Müller", "Corvia")]


# --- plans -----------------------------------------------------------------------

def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark, site, seven):
    pages, sports = site
    p = plan_of(extract.classify_rows(pages, sports))
    assert "Exchange hashpartitioning" not in p and "Broadcast" in p
    for df in [search.podium_any_order(seven, ["a", "b", "c"]), ranking.common_podiums_by_nation(seven)]:
        assert "Python" not in plan_of(df) and "ArrowEval" not in plan_of(df)
    assert "TakeOrderedAndProject" in plan_of(ranking.common_podiums_by_nation(seven))


# --- properties ------------------------------------------------------------------

NATIONS = st.sampled_from(["Avalon", "Borduria", "Corvia", "East Avalon", None])


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(NATIONS, NATIONS, NATIONS), min_size=1, max_size=30),
       terms=st.permutations(["Avalon", "Borduria", "Corvia"]))
def test_any_order_properties(spark, rows, terms):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "Year int, Gold_Nation string, Silver_Nation string, Bronze_Nation string") \
        .withColumn("Sport", F.lit("S")).withColumn("Discipline", F.lit("d"))
    base = years(search.podium_any_order(df, ["Avalon", "Borduria", "Corvia"]))
    assert years(search.podium_any_order(df, list(terms))) == base
    exact = years(search.search(df, search.podium_predicate(
        ["Gold_Nation", "Silver_Nation", "Bronze_Nation"], list(terms)), ["Year"]))
    assert set(exact) <= set(base)
    counts = ranking.common_podiums(df.repartition(3), ["Gold_Nation", "Silver_Nation", "Bronze_Nation"], k=None)
    assert sum(r["count"] for r in counts.collect()) == len(rows)


def test_awards_round_trip_to_medals(site):
    from medalgrid.operators import reshape

    pages, sports = site
    classified = extract.classify_rows(pages.filter("kind = 'discipline'"), sports)
    pods = extract.podiums(classified)
    awards = extract.awards_from_podiums(pods)
    keys = ["page_key", "row_pos", "Year", "Sport", "Discipline"]
    rebuilt = reshape.pivot_podium(reshape.collect_ties(awards, keys), keys)
    want = extract.medals_from_podiums(pods).filter("Gold_Medalist IS NOT NULL OR Silver_Medalist IS NOT NULL")
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, want.collect()))
    both = reshape.combine_results(rebuilt, rebuilt)
    assert both.count() == 2 * rebuilt.count()


def test_unbounded_page_numbering(spark, sf001):
    from medalgrid.plans.common import medals_from_lines

    medals = medals_from_lines(spark, sf001).repartition(7)
    page = search.first_results(medals, order_by="Discipline", limit=None).collect()
    assert sorted(r["rank"] for r in page) == list(range(1, len(page) + 1))
    small = search.first_results(medals, order_by="Discipline", limit=len(page)).collect()
    key = lambda r: r["rank"]
    assert [tuple(r) for r in sorted(page, key=key)] == [tuple(r) for r in sorted(small, key=key)]


def test_large_limit_is_numbered_across_tasks(spark, sf001):
    import medalgrid.operators.search as search_ops
    from medalgrid.plans.common import medals_from_lines

    medals = medals_from_lines(spark, sf001)
    small = search_ops.first_results(medals, "Sport", 50).collect()
    bound = search_ops._WINDOW_RANK_MAX
    try:
        search_ops._WINDOW_RANK_MAX = 10
        big = search_ops.first_results(medals, "Sport", 50).collect()
    finally:
        search_ops._WINDOW_RANK_MAX = bound
    key = lambda r: r["rank"]
    assert [tuple(r) for r in sorted(big, key=key)] == [tuple(r) for r in sorted(small, key=key)]


def test_plans_limit_hot_groups_before_the_shuffle(spark, sf001):
    from medalgrid.operators import feed
    from medalgrid.operators.pages import latest_pages
    from medalgrid.sources.tables import read_table

    awards = read_table(spark, sf001, "award_rows")
    for df in [latest_pages(read_table(spark, sf001, "site_pages")),
               feed.top_medalists_per_nation(feed.clean_awards(awards))]:
        p = plan_of(df)
        assert "WindowGroupLimit" in p and "Partial" in p
    late = plan_of(feed.late_arrivals(awards))
    assert "BroadcastHashJoin" not in late and "BroadcastNestedLoopJoin" not in late


def test_scan_reads_only_needed_columns(spark, sf001):
    from medalgrid.plans import results

    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        p = plan_of(results.common_podiums_by_nation(spark, sf001))
        q = plan_of(results.podium_by_nation(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert "ReadSchema: struct<Gold_Nation:string,Silver_Nation:string,Bronze_Nation:string>" in p
    assert "StringContains(Gold_Nation,Dorwenia)" in q
