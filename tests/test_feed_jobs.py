"""Results-feed jobs against their reference SQL on three table sets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medalgrid.plans import feed
from tests.oracle import assert_same, rows_of_sql

CASES = [
    "nation_medal_table", "medalist_summary", "nation_podium_pairs", "repeat_champions",
    "first_medal_year_by_nation", "medal_rollup_sport_nation", "yearly_medal_ranking",
    "medalist_nation_changes", "top_medalists_per_nation", "nation_share_by_decade",
    "tie_and_vacancy_report", "late_arrivals_report", "awards_to_medals",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["odd", "sf001", "sf01"])
def test_job_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    df = getattr(feed, name)(spark, tables)
    assert_same(df, tables, getattr(feed, name.upper() + "_SQL"))


@pytest.mark.parametrize("which", ["odd", "sf001", "sf01"])
def test_approx_distinct_within_bound(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r[0]: r[1] for r in feed.approx_distinct_medalists_by_nation(spark, tables).collect()}
    exact = dict(rows_of_sql(tables, "SELECT nation, count(DISTINCT medalist) FROM award_rows "
                                     "WHERE nation IS NOT NULL GROUP BY nation"))
    assert set(got) == set(exact)
    for nation, d in exact.items():
        assert abs(got[nation] - d) <= 0.05 * d + 2, (nation, got[nation], d)


def test_shares_sum_to_one(spark, sf001):
    sums = feed.nation_share_by_decade(spark, sf001).groupBy("decade").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
