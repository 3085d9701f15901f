"""Learning an unknown markup from pages with known awards. The pages and names are made up for the test."""

from __future__ import annotations

import pytest

from medalgrid.operators import layouts
from medalgrid.plans.pages import awards_of_changed_layouts

AWARD = "page_key string, Year int, Sport string, Discipline string, place int, tie_pos int, medalist string, nation string"


def _row(year: int, winners: list) -> str:
    """One edition: bronze first, classes alike for all medals, a team without a link."""
    cells = "".join(
        "<dd>" + "<br>".join(f'<u data-n="{n}"></u>' + (f"<a href=\"/p/{m}\">{m}</a>" if "Team" not in m else m) for m, n in cell) + "</dd>"
        for cell in reversed(winners)
    )
    return f'<dl class="e"><dt><a href="/olympics/summer/{year}/ABC/run.html">{year}</a></dt>{cells}</dl>'


def _pages(count: int):
    pages, awards = [], []
    for p in range(count):
        html = "<main><h2>Run</h2><dl class='e'><dt>Year</dt></dl>"
        for e in range(4):
            year = 1900 + 4 * e
            cells = [[(f"{'Team ' if (p + e + c) % 4 == 0 else ''}N{p}x{e}{c}{t} > &amp;", f"L{(p * 7 + e + c + t) % 9}") for t in range(2 if p == count - 1 and c == 2 else 1)] for c in range(3)]
            cells[1] = [] if e == 3 else cells[1]
            html += _row(year, cells)
            awards += [(f"h/{p}", year, "Alpha", "run", c + 1, t + 1, *w) for c, cell in enumerate(cells) for t, w in enumerate(cell)]
        html += _row(1990, [[("Nobody", "L1")]]) + "</main>"
        pages.append((5, f"h/{p}", html, p < 4))
    return pages, awards


def test_unseen_ties_and_empty_cells(spark):
    pages, awards = _pages(9)
    table = spark.createDataFrame(pages, "group long, page_key string, html string, example boolean")
    known = spark.createDataFrame([a for a in awards if int(a[0][2:]) < 4], AWARD)
    sports = spark.createDataFrame([("ABC", "Alpha")], "code string, name string")
    got = awards_of_changed_layouts(table, known, sports)
    columns = ["page_key", "Year", "Sport", "Discipline", "place", "tie_pos", "medalist", "nation"]
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(awards)
    assert {r.page_key for r in got.where("example").collect()} == {f"h/{p}" for p in range(4)}
    assert awards_of_changed_layouts(table.limit(0), known, sports).isEmpty()


def test_rules_go_to_the_pages_of_a_group(spark):
    pages = spark.createDataFrame([(5, "h/1", "<p></p>")], "group long, page_key string, html string")
    found = layouts.read_records(pages, spark.createDataFrame([(5, "p")], "group long, record string"))
    assert "hashpartitioning(group" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("html", ["", "no tags", "</a></b>", "<a href=", "<p><p><br/><img x=\"1\">t", "<" * 50])
def test_broken_markup_holds_no_records(html):
    assert layouts.record_paths(html) == [] and layouts.page_records(html, "p") == []
