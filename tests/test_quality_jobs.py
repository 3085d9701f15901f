"""Spelling reconciliation and approximate summaries, checked against exact computations."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from medalgrid.functions.names import identity_key_text
from medalgrid.plans import quality
from tests import brute_pages as brute
from tests.oracle import rows_of_sql

WHICH = ["odd", "sf001", "sf01"]


@pytest.mark.parametrize("which", WHICH)
def test_approx_common_podiums_bounds(spark, request, which):
    t = request.getfixturevalue(which)
    exact = {r[:3]: r[3] for r in rows_of_sql(t, "SELECT Gold_Nation, Silver_Nation, Bronze_Nation, count(*) "
                                                 "FROM result_lines GROUP BY ALL")}
    n = sum(exact.values())
    got = {tuple(r[:3]): r[3] for r in quality.approx_common_podiums(spark, t).collect()}
    for key, f in exact.items():
        if f >= 0.001 * n:
            assert key in got
        if f < 0.0005 * n:
            assert key not in got
    for key, c in got.items():
        assert exact[key] - 0.0005 * n <= c <= exact[key]


@pytest.mark.parametrize("which", WHICH)
def test_html_quantiles_within_rank_error(spark, request, which):
    t = request.getfixturevalue(which)
    lengths: dict = {}
    for p in brute.latest(brute.table(t, "site_pages")).values():
        lengths.setdefault(p["kind"], []).append(len(p["html"]))
    got = {r["kind"]: r for r in quality.approx_html_size_quantiles(spark, t).collect()}
    assert set(got) == set(lengths)
    for kind, ls in lengths.items():
        ls.sort()
        assert got[kind]["pages"] == len(ls)
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            target = math.ceil(q * len(ls))
            positions = [i + 1 for i, v in enumerate(ls) if v == got[kind][name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(ls) + 1e-9


@pytest.mark.parametrize("which", WHICH)
def test_nation_variants_match_python(spark, request, which):
    t = request.getfixturevalue(which)
    vals = [r[0] for r in rows_of_sql(t, "SELECT nation FROM award_rows")]
    from medalgrid.plans.results import LOAD_RESULTS_JSON_SQL
    for r in rows_of_sql(t, LOAD_RESULTS_JSON_SQL):
        vals.extend(r[6:9])
    vals = [v for v in vals if v is not None and ";" not in v and "[" not in v]
    occ = Counter(vals)
    canon = {v: unicodedata.normalize("NFC", v.strip()).lower() for v in occ}
    groups = Counter(canon.values())
    want = sorted((v, canon[v], occ[v]) for v in occ if groups[canon[v]] >= 2)
    got = sorted(tuple(r) for r in quality.nation_name_variants(spark, t).collect())
    assert got == want


def test_identity_key_rules():
    # Made-up names for the test.
    assert identity_key_text("Cy M&#252;ller") == identity_key_text("cy  MULLER")
    assert identity_key_text("Müller, Cy") == identity_key_text("Cy Müller")
    assert identity_key_text("Bo O&#39;Neil") == identity_key_text("bo o'neil")
    assert identity_key_text("Ada Lind") != identity_key_text("Ada Linde")


def test_identities_group_spellings(spark, sf001):
    got = quality.medalist_identity_resolution(spark, sf001)
    rows = got.collect()
    by_id: dict = {}
    for r in rows:
        by_id.setdefault((r["identity"], tuple(r["nations"])), set()).add(r["medalist"])
    assert all(len(v) >= 2 for v in by_id.values())
    assert all(r["spellings"] == len(by_id[r["identity"], tuple(r["nations"])]) for r in rows)


def test_identities_against_labelled_names(spark):
    # Made-up names for the test; the number says which person a spelling stands for.
    labelled = [
        ("Ann Lee", "Xandia", 1), ("ann  lee", "XANDIA ", 1), ("Ann Lee", "Ystria", 2), ("ANN LEE", "Ystria", 2),
        ("Cy M&uuml;ller", "Xandia", 3), ("Müller, Cy", "Xandia", 3), ("राम", "Xandia", 4), ("मार", "Xandia", 5),
        ("Ann Leeds", "Xandia", 6),
    ]
    from medalgrid.operators.names import medalist_identities

    rows = spark.createDataFrame([(m, n, "feed") for m, n, _ in labelled], "medalist string, nation string, source string")
    got: dict = {}
    for r in medalist_identities(rows, min_spellings=1).collect():
        got.setdefault((r["identity"], tuple(r["nations"])), set()).update((r["medalist"], n) for n in r["nations"])
    people: dict = {}
    for m, n, who in labelled:
        people.setdefault(who, set()).add(m)
    assert sorted(sorted({m for m, _ in group}) for group in got.values()) == sorted(sorted(x) for x in people.values())


def test_tied_names(spark):
    from medalgrid.functions.text import tied_names

    # Made-up slots for the test.
    rows = spark.createDataFrame([("A; B",), ("['A', 'B']",), ("""["O'Neil", 'B']""",), ("A",)], "s string")
    assert [r[0] for r in rows.select(tied_names(F.col("s"))).collect()] == [["A", "B"], ["A", "B"], ["O'Neil", "B"], ["A"]]


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_feed_vs_lines_matches_sql(spark, request, which):
    from tests.oracle import assert_same

    t = request.getfixturevalue(which)
    assert_same(quality.feed_vs_lines_mismatches(spark, t), t, quality.FEED_VS_LINES_MISMATCHES_SQL)


@pytest.mark.parametrize("which", WHICH)
def test_page_medal_table(spark, request, which):
    t = request.getfixturevalue(which)
    want: dict = {}
    for r in brute.classify(t):
        if r["reason"]:
            continue
        for place, ws in enumerate(r["slots"], start=1):
            for _, nation in ws:
                if nation is not None:
                    want.setdefault(nation, [0, 0, 0])[place - 1] += 1
    got = {r["nation"]: [r["gold"], r["silver"], r["bronze"]] for r in quality.nation_medal_table_from_pages(spark, t).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_feed_vs_pages_against_plain_rules(spark, request, which):
    t = request.getfixturevalue(which)
    from medalgrid.plans.feed import AWARDS_TO_MEDALS_SQL

    feed_sets: dict = {}
    for r in rows_of_sql(t, AWARDS_TO_MEDALS_SQL):
        feed_sets.setdefault(tuple(r[1:4]), set()).add(tuple(r[4:]))
    page_sets: dict = {}
    for r in brute.medals(t):
        page_sets.setdefault(tuple(r[2:5]), set()).add(tuple(r[5:]))
    want = []
    for k in feed_sets.keys() & page_sets.keys():
        f, p = feed_sets[k], page_sets[k]
        if f != p:
            want.append((*k, len(f), len(p), len(f & p)))
    got = [tuple(r) for r in quality.feed_vs_pages_mismatches(spark, t).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_nation_key_rules():
    from medalgrid.functions.names import nation_key_text

    # Made-up nation names for the test.
    assert nation_key_text("C&ocirc;te  Nord") == nation_key_text("cote nord") == nation_key_text("CÔTE NORD ")
    assert nation_key_text("Nord Cote") != nation_key_text("Cote Nord")


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_nation_identities_group_by_key(spark, request, which):
    from medalgrid.functions.names import nation_key_text

    t = request.getfixturevalue(which)
    rows = quality.nation_identity_resolution(spark, t).collect()
    by_key: dict = {}
    for r in rows:
        assert nation_key_text(r["nation"]) == r["identity"]
        by_key.setdefault(r["identity"], set()).add(r["nation"])
    assert all(len(v) >= 2 for v in by_key.values())
    assert all(r["spellings"] == len(by_key[r["identity"]]) for r in rows)
    if which == "odd":
        assert rows


@pytest.mark.parametrize("which", WHICH)
def test_sport_name_variants_match_sql(spark, request, which):
    from tests.oracle import assert_same

    t = request.getfixturevalue(which)
    assert_same(quality.sport_name_variants(spark, t), t, quality.SPORT_NAME_VARIANTS_SQL)
