"""Medal rows rendered into result-page markup and extracted again."""

from __future__ import annotations

import datetime as dt

import pytest

from medalgrid.operators import extract
from tests.oracle import rows_of_sql

UNSAFE = ('<', '>', '"', "html", "title=", "\n", "\r")


def _safe(v) -> bool:
    return v is None or not any(u in v for u in UNSAFE)


def _winner(name: str, nation: str, team: bool) -> str:
    if team:
        return f'<a href="/c/X/"><img title="{nation}" height="11"></a>{name}'
    return f'<img title="{nation}" height="11"> <a href="/a/x.html">{name}</a>'


def _cell(names, nations, team: bool) -> str:
    if names is None:
        return '<td align="left" ></td>'
    ws = [_winner(n, c, team) for n, c in zip(names.split("; "), nations.split("; "))]
    return '<td align="left" >' + "<br>".join(ws) + "</td>"


def render(rows, codes) -> tuple[list, list]:
    """Pages (one per sport and discipline) and the medal rows they should give back."""
    pages: dict = {}
    expected = []
    for i, r in enumerate(rows):
        year, sport, disc, gm, sm, bm, gn, sn, bn = r
        if year is None or sport not in codes or disc is None or not all(_safe(v) for v in r[1:]):
            continue
        slots = [(gm, gn), (sm, sn), (bm, bn)]
        if any((m is None) != (n is None) or (m is not None and m.count("; ") != n.count("; ")) for m, n in slots):
            continue
        if any(m is not None and ("" in m.split("; ") or "" in n.split("; ")) for m, n in slots):
            continue
        key = f"h/{codes[sport]}{disc}.htm"
        body = pages.setdefault(key, ['<table>\n<tr valign="top"  class=""><th>Year</th></tr>'])
        cells = "".join(_cell(m, n, team=(i % 2 == 0)) for m, n in slots)
        body.append(f'<tr valign="top"  class="">\n<td align="right" ><a href="/olympics/summer/{year}/'
                    f'{codes[sport]}/{disc}.html">{year}</a></td>\n{cells}\n</tr>')
        expected.append((key, len(body), year, sport, disc, gm, sm, bm, gn, sn, bn))
    return [(k, "\n".join(v) + "\n</table>") for k, v in pages.items()], expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_render_then_extract(spark, request, which):
    from medalgrid.plans.results import LOAD_RESULTS_JSON_SQL

    t = request.getfixturevalue(which)
    codes = {name: code for code, name in rows_of_sql(t, "SELECT code, name FROM sport_codes")}
    pages, expected = render(rows_of_sql(t, LOAD_RESULTS_JSON_SQL), codes)
    assert len(expected) > 0
    now = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame(
        [(i, k, None, "discipline", now, 200, h) for i, (k, h) in enumerate(pages)],
        "fetch_id bigint, page_key string, url string, kind string, fetched_at timestamp, status int, html string",
    )
    sports = spark.createDataFrame([(c, n) for n, c in codes.items()], "code string, name string")
    got = extract.medals_from_podiums(extract.podiums(extract.classify_rows(df, sports))).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
