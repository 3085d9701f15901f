"""Strengths, priorities, the athlete register and outage alerts against plain calculations. Odd rows are made up for the test."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from medalgrid.operators import strength
from medalgrid.operators.athletes import athlete_register
from medalgrid.operators.pages import latest_pages
from medalgrid.plans import feed, pages
from medalgrid.plans.common import load
from medalgrid.streaming import jobs
from medalgrid.streaming.outages import OutageWatch

DAY = timedelta(days=1)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _strengths(events: dict, nations: list) -> np.ndarray:
    """The best values by Newton's method on the full matrix."""
    at = {n: i for i, n in enumerate(nations)}
    x = np.zeros(len(at))
    for _ in range(50):
        slope, bend = -x.copy(), -np.eye(len(at))
        for awards in events.values():
            for place, nation in awards:
                left = [at[n] for p, n in awards if p >= place]
                share = np.bincount(left, np.exp(x[left]), len(at)) / np.exp(x[left]).sum()
                slope[at[nation]] += 1
                slope -= share
                bend -= np.diag(share) - np.outer(share, share)
        step = np.linalg.solve(bend, slope)
        x -= step
        if abs(step).max() < 1e-10:
            return x
    raise AssertionError("no solution")


def test_strengths_equal_newton(spark, folder):
    rows = load(spark, folder, "award_rows").where("place BETWEEN 1 AND 3 AND nation IS NOT NULL").distinct().collect()
    events, counts = defaultdict(list), defaultdict(int)
    for r in rows:
        events[r.event_id].append((r.place, r.nation))
        counts[r.nation] += 1
    nations = sorted(counts)
    want = dict(zip(nations, np.exp(_strengths(events, nations))))
    got = {r.nation: r for r in feed.nation_strength(spark, folder).collect()}
    assert {n: r.awards for n, r in got.items()} == dict(counts)
    assert all(math.isclose(got[n].strength, want[n], rel_tol=1e-3) for n in nations)
    assert abs(sum(math.log(r.strength) for r in got.values())) < 1e-3


def test_rounds_read_one_counted_row_per_event(spark):
    rows = [(1, 1, "A", k) for k in range(50)] + [(1, 2, "B", 0), (2, 1, "A", 0), (None, 1, "A", 0), (None, 2, "B", 0)]
    awards = spark.createDataFrame(rows, "event_id long, place int, nation string, tie_pos int")
    counted = awards.groupBy("event_id", "place", "nation").agg(F.count("*").alias("n"))
    contests = strength._contests(counted, spark.createDataFrame([("A", 0), ("B", 1)], "nation string, at long")).collect()
    assert [sorted(map(tuple, r.awards)) for r in contests] == [[(1, 0, 50), (2, 1, 1)]]
    assert {r.nation: r.awards for r in strength.nation_strength(awards).collect()} == {"A": 52, "B": 2}
    assert strength.nation_strength(awards.limit(0)).isEmpty()


def test_fetch_priority_equals_dense_weights(spark, folder):
    stored = latest_pages(load(spark, folder, "site_pages")).collect()
    links, nodes = set(), set()
    for page in stored:
        host = page.page_key.split("/")[0]
        own = host + "/olympicssports" if page.kind == "seed" else re.sub(r"\.html?\Z", "", page.page_key)
        nodes.add(own)
        for piece in page.html.split('href="')[1:]:
            if piece.startswith("/") and '"' in piece:
                node = host + "/" + piece.split('"')[0].replace("/", "").removesuffix(".html")
                nodes.add(node)
                links |= {(own, node)} if node != own else set()
    at = {n: i for i, n in enumerate(sorted(nodes))}
    source, target = np.array([(at[a], at[b]) for a, b in links]).T
    leaving = np.bincount(source, minlength=len(at))
    w = np.full(len(at), 1 / len(at))
    for _ in range(250):
        passed = np.bincount(target, w[source] / leaving[source], len(at)) + w[leaving == 0].sum() / len(at)
        w = 0.15 / len(at) + 0.85 * passed
    got = pages.crawl_fetch_priority(spark, folder)
    pending = pages.pending_page_fetches(spark, folder)
    assert sorted(map(tuple, got.select(pending.columns).collect())) == sorted(map(tuple, pending.collect()))
    for row in got.collect():
        node = re.sub(r"\.html?\Z", "", row.page_key)
        assert (row.weight is None) == (node not in at)
        assert row.weight is None or math.isclose(row.weight, w[at[node]], rel_tol=1e-6)


def _rate(intervals: list) -> float | None:
    if not any(not c for _, c in intervals):
        return None
    low, high = 0.0, 1e6
    for _ in range(200):
        r = (low + high) / 2
        slope = sum((t / math.expm1(min(r * t, 700)) if c else -t) for t, c in intervals) if r else 1
        low, high = (r, high) if slope > 0 else (low, r)
    return low


def test_refetch_priority_equals_bisection(spark, folder):
    table = load(spark, folder, "site_pages").collect()
    visits, intervals = defaultdict(list), defaultdict(list)
    for r in sorted(table, key=lambda r: (r.fetched_at, r.fetch_id)):
        if r.status == 200 and r.html is not None:
            visits[r.page_key].append(r)
    for key, seen in visits.items():
        for a, b in zip(seen, seen[1:]):
            if a.fetched_at != b.fetched_at:
                intervals[key.split("/")[0], b.kind].append(((b.fetched_at - a.fetched_at) / DAY, a.html != b.html))
    rates = {g: _rate(found) for g, found in intervals.items()}
    newest = max(r.fetched_at for r in table)
    got = {r.page_key: r for r in pages.page_refetch_priority(spark, folder).collect()}
    assert got.keys() == visits.keys()
    for key, seen in visits.items():
        group, row, age = (key.split("/")[0], seen[-1].kind), got[key], (newest - seen[-1].fetched_at) / DAY
        found, rate = intervals.get(group, []), rates.get(group)
        assert (row.last_fetched_at, row.intervals, row.changes) == (seen[-1].fetched_at, len(found), sum(c for _, c in found))
        outdated = None if not found else float(age > 0) if rate is None else -math.expm1(-rate * age)
        for have, want in ((row.rate, rate), (row.outdated, outdated)):
            assert (have is None) == (want is None)
            assert want is None or math.isclose(have, want, rel_tol=1e-6, abs_tol=1e-9)


def _register(awards: list) -> dict:
    by_link = defaultdict(list)
    for a in awards:
        if a["link"] is not None:
            by_link[a["link"]].append(a)
    names = {link: {a["medalist"] for a in rows} for link, rows in by_link.items()}
    return {
        link: (
            sorted(names[link]), sorted({a["nation"] for a in rows}),
            *(len({(a["Year"], a["Sport"], a["Discipline"]) for a in rows if a["place"] == p}) for p in (1, 2, 3)),
            min(a["Year"] for a in rows), max(a["Year"] for a in rows),
            sum(1 for other in names if other != link and names[other] & names[link]),
        )
        for link, rows in by_link.items()
    }


def test_register_of_pages(spark, folder):
    awards = pages.extract_awards(spark, folder)
    html = {r.page_key: r.html for r in latest_pages(load(spark, folder, "site_pages"), ["discipline"]).collect()}
    linked = []
    for a in awards.collect():
        row = html[a.page_key].split('<tr valign="top"  class="">')[a.row_pos].split("</tr>")[0]
        winner = row.split('<td align="left"')[a.place].split(' title="')[a.tie_pos]
        found = re.search(r'href="([^"]*html)">', winner)
        linked.append(a.asDict() | {"link": found and found[1]})
    assert {r.link: tuple(r)[1:] for r in pages.athlete_register(spark, folder).collect()} == _register(linked)


def test_namesakes_with_several_spellings(spark):
    names = {"a": "xy", "b": "xy", "c": "x", "d": "xyz", "e": "z", "f": "q", "g": "x", "h": "yz"}
    rows = [{"link": k, "medalist": n, "nation": "N", "place": 1, "Year": 1900, "Sport": "S", "Discipline": k} for k, v in names.items() for n in v]
    table = spark.createDataFrame(rows, "link string, medalist string, nation string, place int, Year int, Sport string, Discipline string")
    assert {r.link: tuple(r)[1:] for r in athlete_register(table).collect()} == _register(rows)


def _alerts(log: list) -> set:
    by_url, newest, alerts = defaultdict(list), max(r[2] for r in log), set()
    for r in sorted(set(log), key=lambda r: (r[2], r[0])):
        by_url[r[1]].append(r)
    for url, rows in by_url.items():
        for i, (rid, _, start, status) in enumerate(rows):
            if status != 200 and (i == 0 or rows[i - 1][3] == 200) and newest > start + DAY:
                within = [r for r in rows[i:] if r[2] <= start + DAY]
                if all(r[3] != 200 for r in within):
                    alerts.add((url, rid, start, len(within)))
    return alerts


def test_outage_alerts_of_the_log(spark, folder):
    log = [tuple(r) for r in load(spark, folder, "fetch_log").select("request_id", "url", "requested_at", "status").collect()]
    got = [tuple(r) for r in jobs.run_fetch_outages(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == _alerts(log)


def test_outage_alerts_after_stops_and_repeated_batches(spark, tmp_path):
    rng = np.random.default_rng(5)
    moments = np.sort(rng.integers(0, 40, 90)) * timedelta(hours=4)
    log = [(i, f"u{rng.integers(5)}", datetime(2026, 1, 1) + m, [200, 500, None, 404, 500][rng.integers(5)]) for i, m in enumerate(moments)]
    log += log[::9]
    log.sort(key=lambda r: r[2])
    schema = "request_id long, url string, requested_at timestamp, status int"
    for number, at in enumerate(range(0, len(log), 17)):
        for _ in range(1 + number % 2):
            OutageWatch(spark, str(tmp_path)).apply(spark.createDataFrame(log[at:at + 17], schema), number)
    got = [tuple(r) for r in OutageWatch(spark, str(tmp_path)).alerts().collect()]
    assert len(got) == len(set(got)) and set(got) == _alerts(log) and got
