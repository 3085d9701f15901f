"""Result-line jobs against their reference SQL on three table sets."""

from __future__ import annotations

import pytest

from medalgrid.plans import results
from tests.oracle import assert_same

CASES = [
    ("common_podiums_by_nation", results.COMMON_PODIUMS_BY_NATION_SQL, True),
    ("common_podiums_by_medalist", results.COMMON_PODIUMS_BY_MEDALIST_SQL, True),
    ("most_common_podium_per_sport", results.MOST_COMMON_PODIUM_PER_SPORT_SQL, False),
    ("podium_by_nation", results.PODIUM_BY_NATION_SQL, False),
    ("podium_by_medalist", results.PODIUM_BY_MEDALIST_SQL, False),
    ("podium_any_order", results.PODIUM_ANY_ORDER_SQL, False),
    ("medals_of", results.MEDALS_OF_SQL, False),
    ("custom_search", results.CUSTOM_SEARCH_SQL, False),
    ("dedupe_result_lines", results.DEDUPE_RESULT_LINES_SQL, False),
    ("batch_saved_searches", results.BATCH_SAVED_SEARCHES_SQL, False),
    ("saved_search_hit_counts", results.SAVED_SEARCH_HIT_COUNTS_SQL, False),
    ("load_results_json", results.LOAD_RESULTS_JSON_SQL, False),
    ("first_results", results.FIRST_RESULTS_SQL, False),
    ("conflicting_event_results", results.CONFLICTING_EVENT_RESULTS_SQL, False),
    ("events_per_year_sport", results.EVENTS_PER_YEAR_SPORT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001", "sf01"])
def test_job_matches_sql(spark, request, which, name, sql, ordered):
    tables = request.getfixturevalue(which)
    df = getattr(results, name)(spark, tables)
    assert_same(df, tables, sql, ordered=ordered)
