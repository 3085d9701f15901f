"""Matching, event medal rows, ties and nation pairs against plain statements of their rules, on generated input."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from medalgrid.functions.terms import term_matches

ALPHABET = st.sampled_from(list("aAbB _%\\'\"é;ß\n") + ["中"])
TEXT = st.text(ALPHABET, max_size=8)


def rule(value: str | None, term: str, literal: bool) -> bool | None:
    """Some substring of value matches term; % is any run, _ one character."""
    if value is None:
        return None
    if literal:
        return term in value
    body = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term)
    return re.search(body, value, re.DOTALL) is not None


@settings(max_examples=25, deadline=None)
@given(pairs=st.lists(st.tuples(st.one_of(st.none(), TEXT), TEXT), min_size=1, max_size=20),
       literal=st.booleans())
def test_term_matches_rule(spark, pairs, literal):
    df = spark.createDataFrame([(i, v, t) for i, (v, t) in enumerate(pairs)], "i int, v string, t string")
    by_value = df.select("i", term_matches("v", F.col("t"), literal=literal).alias("m")).collect()
    got = {r["i"]: r["m"] for r in by_value}
    for i, (v, t) in enumerate(pairs):
        assert got[i] == rule(v, t, literal), (v, t, literal)
    # string terms take the literal-pattern path
    for i, (v, t) in enumerate(pairs[:3]):
        one = df.filter(F.col("i") == i).select(term_matches("v", t, literal=literal).alias("m")).first()["m"]
        assert one == rule(v, t, literal), (v, t, literal)


def awards_rule(rows):
    """One medal row per event from distinct feed rows, stated plainly."""
    events: dict = {}
    for r in set(rows):
        events.setdefault(r[0], []).append(r)
    out = []
    for eid, rs in events.items():
        def biggest(i):
            vals = [r[i] for r in rs if r[i] is not None]
            return max(vals) if vals else None

        def slot(place, field):
            ws = sorted((r for r in rs if r[4] == place),
                        key=lambda r: (r[5], (r[6] is not None, r[6] or ""), (r[7] is not None, r[7] or "")))
            vals = [r[field] for r in ws if r[field] is not None]
            return "; ".join(vals) if vals else None

        out.append((eid, biggest(1), biggest(2), biggest(3),
                    *[slot(p, 6) for p in (1, 2, 3)], *[slot(p, 7) for p in (1, 2, 3)]))
    return out


NAMES = st.sampled_from([None, "Ada", "Bo", "Cy", "ada"])
AWARD = st.tuples(
    st.integers(1, 3), st.sampled_from([None, 1996, 2000]), st.sampled_from(["S"]), st.sampled_from(["d"]),
    st.sampled_from([None, 0, 1, 2, 3, 4]), st.integers(1, 2), NAMES, NAMES, st.sampled_from([0, 1]),
)


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(AWARD, min_size=1, max_size=25))
def test_awards_to_medals_rule(spark, rows):
    import datetime as dt

    from medalgrid.operators.feed import awards_to_medals

    base = dt.datetime(2026, 1, 1)
    full = [(*r[:8], base + dt.timedelta(days=r[8])) for r in rows + rows[:3]]  # repeats on purpose
    df = spark.createDataFrame(full, "event_id bigint, Year int, Sport string, Discipline string, place int, "
                                     "tie_pos int, medalist string, nation string, received_at timestamp")
    got = sorted((tuple(r) for r in awards_to_medals(df).collect()), key=repr)
    assert got == sorted(awards_rule(full), key=repr)


def ties_rule(rows):
    distinct = set(rows)
    out = []
    for eid in {r[0] for r in rows}:
        counts = {p: sum(1 for r in distinct if r[0] == eid and r[4] == p) for p in (1, 2, 3)}
        tied = [p for p in (1, 2, 3) if counts[p] >= 2]
        missing = [p for p in (1, 2, 3) if counts[p] == 0]
        if tied or missing:
            out.append((eid, tied, missing))
    return out


def pairs_rule(rows):
    by_event: dict = {}
    for r in set(rows):
        if r[4] in (1, 2, 3) and r[7] is not None:
            by_event.setdefault(r[0], set()).add(r[7])
    counts: dict = {}
    for ns in by_event.values():
        for a in ns:
            for b in ns:
                if a.encode() < b.encode():
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    return [(a, b, n) for (a, b), n in counts.items()]


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(AWARD, min_size=1, max_size=25))
def test_ties_and_pairs_rules(spark, rows):
    import datetime as dt

    from medalgrid.operators.feed import nation_podium_pairs, tie_and_vacancy_report

    base = dt.datetime(2026, 1, 1)
    full = [(*r[:8], base + dt.timedelta(days=r[8])) for r in rows + rows[:2]]
    df = spark.createDataFrame(full, "event_id bigint, Year int, Sport string, Discipline string, place int, "
                                     "tie_pos int, medalist string, nation string, received_at timestamp")
    got = sorted(((r[0], list(r[1]), list(r[2])) for r in tie_and_vacancy_report(df).collect()), key=repr)
    assert got == sorted(ties_rule(full), key=repr)
    got_pairs = sorted((tuple(r) for r in nation_podium_pairs(df).collect()), key=repr)
    assert got_pairs == sorted(pairs_rule(full), key=repr)
