"""Rankings by day, alerts and forgiving name search against repeated runs and plain loops. Odd names are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from medalgrid.operators import extract, ranking
from medalgrid.operators.name_search import find_names, plain_words_text
from medalgrid.operators.pages import latest_pages
from medalgrid.operators.search import batch_saved_searches
from medalgrid.plans import pages, results
from medalgrid.plans.common import load
from medalgrid.schema import MEDAL_COLUMNS, NATION_COLUMNS


def _medals_as_of(spark, folder: str, moment: datetime):
    """Medal rows of the pages as they stood before a moment."""
    stored = latest_pages(load(spark, folder, "site_pages").where(F.col("fetched_at") < F.lit(moment)), ["discipline"])
    return extract.medals_from_podiums(extract.podiums(extract.classify_rows(stored, load(spark, folder, "sport_codes"))))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_daily_rankings_equal_full_recounts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    history = pages.podium_ranking_history(spark, folder).collect()
    by_day: dict = {}
    for row in sorted(history, key=lambda r: (r.day, r["rank"])):
        by_day.setdefault(row.day, []).append((row["rank"], *row[2:]))
    days = sorted(by_day)
    for day in {days[0], days[len(days) // 3], days[len(days) // 2], days[-2], days[-1]}:
        moment = datetime(day.year, day.month, day.day) + timedelta(days=1)
        want = ranking.common_podiums(_medals_as_of(spark, folder, moment), NATION_COLUMNS).collect()
        assert by_day[day] == [(k, *row) for k, row in enumerate(want, 1)]
    assert by_day[days[-1]] == [(k, *row) for k, row in enumerate(pages.common_podiums_from_pages(spark, folder).collect(), 1)]


def test_alerts_compare_two_moments(spark, sf001):
    alerts = pages.search_change_alerts(spark, sf001)
    searches = load(spark, sf001, "saved_searches")
    chosen = [r.search_id for r in alerts.groupBy("search_id").count().orderBy(F.desc("count"), "search_id").limit(2).collect()]
    chosen.append(searches.orderBy(F.desc("created_at")).first().search_id)
    columns, end = ["page_key", *MEDAL_COLUMNS], datetime(2100, 1, 1)
    for search in searches.where(F.col("search_id").isin(chosen)).collect():
        one = searches.where(F.col("search_id") == search.search_id)

        def found(moment: datetime) -> set:
            shown = _medals_as_of(spark, sf001, moment).select(columns).distinct()
            rows = {tuple(r)[1:] for r in batch_saved_searches(shown, one).collect()}
            return {tuple(r) for r in shown.collect() if tuple(r)[1:] in rows}

        then, now = found(search.created_at + timedelta(microseconds=1)), found(end)
        got = {tuple(r)[1:] for r in alerts.where(F.col("search_id") == search.search_id).collect()}
        assert got == {(*r, "new") for r in now - then} | {(*r, "gone") for r in then - now}
    assert alerts.count() > 0


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for k, x in enumerate(a, 1):
        above, row = row, [k]
        for at, y in enumerate(b, 1):
            row.append(min(above[at] + 1, row[-1] + 1, above[at - 1] + (x != y)))
    return row[-1]


def _edits(term: str, name: str) -> int | None:
    term, words = plain_words_text(term), (plain_words_text(name) or "").split()
    if not term or not words:
        return None
    runs = {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)}
    fewest = min(_distance(term, run) for run in runs)
    return fewest if fewest <= min(2, len(term) // 4) else None


def test_names_with_mistakes_against_edit_distance(spark, sf001):
    searches = load(spark, sf001, "saved_searches").where("kind IN ('medalist', 'podium_medalist')").collect()
    terms = {t for s in searches for t in (s.term1, s.term2, s.term3) if t} | {"a", "Jo", "anna", "annalise k", " ", "%", "MÜLLER  x", "naaa"}
    names = {r.medalist for r in results.awards_from_lines(load(spark, sf001, "result_lines")).where("medalist IS NOT NULL").select("medalist").distinct().limit(300).collect()}
    names |= {"Anna Lise K.", "annaliese K", "Jo", "Jo Jo", "Müller X", "", " ", "100% Crew", "A", "aaan aaa"}
    want = {(t, n, e) for t in terms for n in names if (e := _edits(t, n)) is not None}
    table = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    got = {tuple(r) for r in find_names(table(terms, "term"), table(names, "name")).collect()}
    assert got == want and {e for *_, e in want} == {0, 1, 2}


def test_name_search_counts_awards(spark, odd):
    rows = results.forgiving_name_search(spark, odd).collect()
    counts = {r.medalist: r["count"] for r in results.awards_from_lines(load(spark, odd, "result_lines")).groupBy("medalist").count().collect()}
    assert rows and all(r.awards == counts[r.medalist] for r in rows)
    assert len({(r.search_id, r.term_no, r.medalist) for r in rows}) == len(rows)
