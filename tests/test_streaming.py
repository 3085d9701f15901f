"""Streaming jobs end in the same tables as their batch counterparts, also across restarts."""

from __future__ import annotations

import pytest

from medalgrid.operators import feed
from medalgrid.plans import feed as feed_jobs
from medalgrid.plans import fetches, pages
from medalgrid.plans.common import medals_from_lines
from medalgrid.sources.tables import read_table
from medalgrid.streaming import jobs
from tests.oracle import rows_of_spark, same_rows

WHICH = ["odd", "sf001"]


def same(a, b):
    ra, rb = rows_of_spark(a), rows_of_spark(b)
    assert len(ra) == len(rb)
    assert same_rows(ra, rb)


@pytest.mark.parametrize("which", WHICH)
def test_result_lines(spark, request, which):
    t = request.getfixturevalue(which)
    same(jobs.run_result_lines_to_medals(spark, t), medals_from_lines(spark, t))


@pytest.mark.parametrize("which", WHICH)
def test_dedupe(spark, request, which):
    t = request.getfixturevalue(which)
    same(jobs.run_dedupe_award_rows(spark, t), read_table(spark, t, "award_rows").distinct())


@pytest.mark.parametrize("which", WHICH)
def test_nation_counts(spark, request, which):
    t = request.getfixturevalue(which)
    same(jobs.run_nation_medal_counts(spark, t), feed_jobs.nation_medal_table(spark, t))


@pytest.mark.parametrize("which", WHICH)
def test_fetch_stats(spark, request, which):
    t = request.getfixturevalue(which)
    same(jobs.run_fetch_stats(spark, t), fetches.fetch_stats_by_host_day(spark, t))


@pytest.mark.parametrize("which", WHICH)
def test_event_medals(spark, request, which):
    t = request.getfixturevalue(which)
    same(jobs.run_award_rows_to_medals(spark, t), feed.awards_to_medals(read_table(spark, t, "award_rows")))


@pytest.mark.parametrize("which", WHICH)
def test_page_medals(spark, request, which):
    t = request.getfixturevalue(which)
    same(jobs.run_pages_to_medals(spark, t), pages.page_medals(spark, t))


@pytest.mark.parametrize("which", WHICH)
def test_frontier(spark, request, which):
    t = request.getfixturevalue(which)
    same(jobs.run_pending_fetches(spark, t), pages.pending_page_fetches(spark, t))


def test_restart_resumes_without_loss_or_doubling(spark, sf001, tmp_path):
    df = read_table(spark, sf001, "award_rows")
    src = tmp_path / "src"
    halves = df.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(str(src / "a"))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(str(src))
        jobs._drain(jobs.start_nation_medal_counts(stream, out, ck, available_now=True))

    run()
    run()
    halves[1].write.parquet(str(src / "b"))
    run()
    got = jobs._read_or_empty(spark, out, "nation string, gold bigint, silver bigint, bronze bigint, total bigint", ["nation"])
    same(got, feed_jobs.nation_medal_table(spark, sf001))


def test_fetch_stats_match_batch(spark, sf001, tmp_path):
    stream = jobs.stream_table(spark, sf001, "fetch_log")
    out, ck = str(tmp_path / "o"), str(tmp_path / "c")
    jobs._drain(jobs.start_fetch_stats(stream, out, ck, available_now=True))
    got = jobs._read_or_empty(
        spark, out,
        "host string, day date, requests bigint, ok bigint, client_errors bigint, "
        "server_errors bigint, no_response bigint, bytes bigint", ["host", "day"])
    same(got, fetches.fetch_stats_by_host_day(spark, sf001))


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_frontier_batch_by_batch(spark, request, which, tmp_path):
    from medalgrid.plans import stores

    t = request.getfixturevalue(which)
    frontier = jobs.Frontier(spark, str(tmp_path / "f"))
    batches = list(stores.monthly_batches(read_table(spark, t, "site_pages")))
    for i, b in batches:
        frontier.apply(b, i)
    mid = len(batches) // 2
    frontier.apply(batches[mid][1], batches[mid][0])
    same(frontier.pending(), pages.pending_page_fetches(spark, t))


RESTARTS = {
    "pages": ("site_pages", jobs.start_pages_to_medals),
    "events": ("award_rows", jobs.start_award_rows_to_medals),
    "lines": ("result_lines", jobs.start_result_lines_to_medals),
    "dedupe": ("award_rows", jobs.start_dedupe_award_rows),
}


@pytest.mark.parametrize("kind", sorted(RESTARTS))
def test_restart_of_each_stream(spark, sf001, tmp_path, kind):
    from medalgrid.plans.stores import medals_store, store_medals

    table, start = RESTARTS[kind]
    df = read_table(spark, sf001, table)
    halves = df.randomSplit([0.5, 0.5], seed=11)
    src, out, ck = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "ck")
    halves[0].write.parquet(str(src / "a"))
    sports = read_table(spark, sf001, "sport_codes")

    def run():
        stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(str(src))
        if kind == "pages":
            q = start(stream, sports, out, ck, available_now=True)
        else:
            q = start(stream, out, ck, available_now=True)
        jobs._drain(q)

    run()
    run()
    halves[1].write.parquet(str(src / "b"))
    run()
    if kind == "pages":
        same(store_medals(medals_store(spark, out, sports), spark), pages.page_medals(spark, sf001))
    elif kind == "events":
        got = jobs._read_or_empty(spark, out, "event_id bigint, Year int, Sport string, Discipline string, "
                                  + ", ".join(f"{c} string" for c in feed_cols()), ["event_id"])
        same(got, feed.awards_to_medals(df))
    elif kind == "lines":
        same(spark.read.parquet(out).select(*medals_from_lines(spark, sf001).columns), medals_from_lines(spark, sf001))
    else:
        same(spark.read.parquet(out).select(*df.columns), df.distinct())


def feed_cols():
    from medalgrid.schema import MEDAL_COLUMNS

    return MEDAL_COLUMNS[3:]
