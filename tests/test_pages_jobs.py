"""Page extraction and crawl jobs against plain-Python statements of their rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from medalgrid.plans import pages
from tests import brute_pages as brute
from tests.oracle import rows_of_spark, same_rows

WHICH = ["odd", "sf001", "sf01"]


def check(df, expected):
    got = rows_of_spark(df)
    exp = [tuple(r) for r in expected]
    assert len(got) == len(exp)
    assert same_rows(got, exp)


@pytest.mark.parametrize("which", WHICH)
def test_build_medals(spark, request, which):
    t = request.getfixturevalue(which)
    check(pages.build_medals_from_pages(spark, t), brute.medals(t))


@pytest.mark.parametrize("which", WHICH)
def test_rejects(spark, request, which):
    t = request.getfixturevalue(which)
    check(pages.rejected_result_rows(spark, t), brute.rejects(t))


@pytest.mark.parametrize("which", WHICH)
def test_awards_agree_with_podiums_and_medals(spark, request, which):
    t = request.getfixturevalue(which)
    awards = pages.extract_awards(spark, t)
    pods = pages.extract_podiums(spark, t)
    n_winners = pods.select(
        (F.size("gold") + F.size("silver") + F.size("bronze")).alias("n")
    ).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    assert awards.count() == n_winners
    assert pods.count() == len(brute.medals(t))


@pytest.mark.parametrize("which", WHICH)
def test_sport_links(spark, request, which):
    t = request.getfixturevalue(which)
    check(pages.crawl_sport_links(spark, t), brute.sport_links(t))


@pytest.mark.parametrize("which", WHICH)
def test_discipline_links(spark, request, which):
    t = request.getfixturevalue(which)
    check(pages.crawl_discipline_links(spark, t), brute.discipline_links(t))


@pytest.mark.parametrize("which", WHICH)
def test_pending(spark, request, which):
    t = request.getfixturevalue(which)
    check(pages.pending_page_fetches(spark, t), brute.pending(t))


@pytest.mark.parametrize("which", WHICH)
def test_reachability(spark, request, which):
    t = request.getfixturevalue(which)
    check(pages.crawl_reachability(spark, t), brute.reachability(t))


@pytest.mark.parametrize("which", WHICH)
def test_change_history(spark, request, which):
    t = request.getfixturevalue(which)
    check(pages.page_change_history(spark, t), brute.changes(t))


@pytest.mark.parametrize("which", WHICH)
def test_unknown_codes(spark, request, which):
    t = request.getfixturevalue(which)
    got = {r["code"]: (r["rows"], r["pages"]) for r in pages.unknown_sport_codes(spark, t).collect()}
    exp: dict = {}
    for r in brute.classify(t):
        if r["reason"] == "unknown_sport":
            n, ps = exp.get(r["code"], (0, set()))
            exp[r["code"]] = (n + 1, ps | {r["page_key"]})
    assert got == {k: (n, len(ps)) for k, (n, ps) in exp.items()}


@pytest.mark.parametrize("which", WHICH)
def test_coverage_totals(spark, request, which):
    t = request.getfixturevalue(which)
    cov = pages.crawl_coverage_by_host(spark, t)
    tot = cov.agg(*[F.sum(c).alias(c) for c in ["seed_links", "discipline_links", "result_rows", "rejected"]]).first()
    assert tot["seed_links"] == len(brute.sport_links(t))
    assert tot["discipline_links"] == len(brute.discipline_links(t))
    assert tot["result_rows"] == len(brute.medals(t))
    assert tot["rejected"] == len(brute.rejects(t))
    hosts = {p["page_key"].split("/")[0] for p in brute.table(t, "site_pages")}
    assert {r["host"] for r in cov.collect()} == hosts


def _medal_rows(t):
    cols = ["page_key", "row_pos", "Year", "Sport", "Discipline", "GM", "SM", "BM", "GN", "SN", "BN"]
    return [dict(zip(cols, r)) for r in brute.medals(t)]


@pytest.mark.parametrize("which", WHICH)
def test_event_key_collisions(spark, request, which):
    t = request.getfixturevalue(which)
    groups: dict = {}
    for r in _medal_rows(t):
        g = groups.setdefault((r["Year"], r["Sport"], r["Discipline"]), [set(), 0, set()])
        g[0].add(r["page_key"])
        g[1] += 1
        g[2].add(tuple(r[c] for c in ["GM", "SM", "BM", "GN", "SN", "BN"]))
    want = [(*k, len(p), n, len(v)) for k, (p, n, v) in groups.items() if len(p) >= 2]
    check(pages.event_key_collisions(spark, t), want)


@pytest.mark.parametrize("which", WHICH)
def test_discipline_catalog(spark, request, which):
    t = request.getfixturevalue(which)
    groups: dict = {}
    for r in _medal_rows(t):
        g = groups.setdefault((r["Sport"], r["Discipline"]), [set(), set(), set()])
        if r["Year"] is not None:
            g[0].add(r["Year"])
        g[1].add(r["page_key"])
        g[2].add(r["page_key"].split("/")[0])
    want = [(*k, len(y), min(y) if y else None, max(y) if y else None, len(p), len(h))
            for k, (y, p, h) in groups.items()]
    check(pages.discipline_catalog(spark, t), want)


@pytest.mark.parametrize("which", WHICH)
def test_common_podiums_from_pages(spark, request, which):
    t = request.getfixturevalue(which)
    counts: dict = {}
    for r in _medal_rows(t):
        k = (r["GN"], r["SN"], r["BN"])
        counts[k] = counts.get(k, 0) + 1

    def key(item):
        (g, s, b), n = item
        return (-n, *[(v is not None, (v or "").encode()) for v in (g, s, b)])

    want = [(*k, n) for k, n in sorted(counts.items(), key=key)[:100]]
    got = rows_of_spark(pages.common_podiums_from_pages(spark, t))
    assert got == want


def test_change_history_of_a_page_fetched_often(spark):
    # Made-up fetches of one page: many per hour over several days, content flipping at times.
    import datetime as dt
    from medalgrid.operators.crawl import page_changes

    start = dt.datetime(2026, 3, 1)
    rows, prev, want = [], None, []
    for i in range(400):
        html = "A" if (i // 7) % 3 else "B"
        ts = start + dt.timedelta(minutes=17 * i)
        status = 500 if i % 11 == 5 else 200
        rows.append((i, "h/p", None, "discipline", ts, status, html))
        if status != 200:
            continue
        if prev is not None and prev[1] != html:
            want.append(("h/p", i, ts, prev[0]))
        prev = (i, html)
    df = spark.createDataFrame(rows, "fetch_id bigint, page_key string, url string, kind string, "
                                     "fetched_at timestamp, status int, html string")
    for hours in (1, 24):
        got = sorted(tuple(r) for r in page_changes(df, hours).collect())
        assert got == sorted(want)


@pytest.mark.parametrize("which", WHICH)
def test_coverage_per_host(spark, request, which):
    t = request.getfixturevalue(which)
    host = lambda k: k.split("/")[0]
    want: dict = {}

    def bump(k, i):
        want.setdefault(host(k), [0] * 6)[i] += 1

    for p in brute.table(t, "site_pages"):
        want.setdefault(host(p["page_key"]), [0] * 6)
    for l in brute.sport_links(t):
        bump(l[0], 0)
    latest = brute.latest(brute.table(t, "site_pages"))
    for k, p in latest.items():
        if p["kind"] == "sport":
            bump(k, 1)
        if p["kind"] == "discipline":
            bump(k, 3)
    for l in brute.discipline_links(t):
        bump(l[0], 2)
    for r in brute.classify(t):
        bump(r["page_key"], 5 if r["reason"] else 4)
    got = {r["host"]: list(r)[1:] for r in pages.crawl_coverage_by_host(spark, t).collect()}
    assert got == want


@pytest.mark.parametrize("which", WHICH)
def test_awards_and_podiums_row_for_row(spark, request, which):
    t = request.getfixturevalue(which)
    accepted = [r for r in brute.classify(t) if not r["reason"]]
    want_awards = [
        (r["page_key"], r["row_pos"], r["Year"], r["Sport"], r["Discipline"], place, tie, name, nation)
        for r in accepted
        for place, winners in enumerate(r["slots"], start=1)
        for tie, (name, nation) in enumerate(winners, start=1)
    ]
    check(pages.extract_awards(spark, t), want_awards)
    want_pods = [
        (r["page_key"], r["row_pos"], r["Year"], r["Sport"], r["Discipline"], *[tuple(s) for s in r["slots"]])
        for r in accepted
    ]
    check(pages.extract_podiums(spark, t), want_pods)
