"""Stored custom searches against DuckDB, which reads each formula as SQL text."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pytest

from medalgrid.operators.custom_searches import formula_program
from medalgrid.plans import results
from medalgrid.schema import MEDAL_COLUMNS


def _as_sql(search: dict) -> str | None:
    """The search's condition as SQL, or None if a name or number is unknown; bad syntax is left to the parser."""
    criteria, formula = search["criteria"], (search["formula"] or "").replace(" ", "")
    if not {c["field"] for c in criteria} | {*search["fields"], search["sort_field"]} <= {*MEDAL_COLUMNS}:
        return None
    formula = formula or ("1" if len(criteria) == 1 else "x")
    if re.search("[^0-9aon()]", formula) or any(not 1 <= int(n) <= len(criteria) for n in re.findall("[0-9]+", formula)):
        return None

    def test(match: re.Match) -> str:
        c = criteria[int(match[0]) - 1]
        term = (c["term"] or "").replace("\\", "\\\\").replace("'", "''")
        return f" ({c['field']} LIKE '%{term}%' ESCAPE '\\') "

    formula = re.sub(r"(?<=[0-9)])n", " AND NOT ", formula).replace("n", " NOT ").replace("a", " AND ").replace("o", " OR ")
    return re.sub("[0-9]+", test, formula)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_custom_searches_against_sql(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    got: dict[int, Counter] = {}
    for search_id, *row in results.batch_custom_searches(spark, folder, str(tmp_path / "rejects")).collect():
        got.setdefault(search_id, Counter())[tuple(row)] += 1
    db = duckdb.connect()
    db.execute(f"CREATE TABLE lines AS FROM '{folder}/result_lines.parquet'")
    rejected = set()
    for row in spark.read.parquet(f"{folder}/custom_searches.parquet").collect():
        search = row.asDict(recursive=True)
        condition = _as_sql(search)
        shown = ", ".join(c if c in search["fields"] or not search["fields"] else "NULL" for c in MEDAL_COLUMNS)
        try:
            sql = f"SELECT rank() OVER (ORDER BY {search['sort_field']} NULLS FIRST), {shown} FROM lines WHERE {condition}"
            want = Counter(db.execute(sql).fetchall()) if condition else None
        except duckdb.Error:
            want = None
        if want is None:
            rejected.add(row.search_id)
        assert got.pop(row.search_id, Counter()) == (want or Counter()), search
    assert not got
    assert {r.search_id for r in spark.read.parquet(str(tmp_path / "rejects")).collect()} == rejected != set()


def test_found_rows_are_not_stored_on_the_way(spark, sf001):
    found = results.batch_custom_searches(spark, sf001)
    assert "MapInArrow" in found._jdf.queryExecution().toString()


def test_formulas_become_programs():
    assert formula_program("1o2a n3", 3) == ["1", "2", "3", "n", "a", "o"]
    assert formula_program("n(1o2)n3", 3) == ["1", "2", "o", "n", "3", "n", "a"]
    assert formula_program(None, 1) == formula_program(" ", 1) == ["1"]
    for bad in ("", "()", "(1", "1)", "1a", "a1", "1(2)", "(1)(2)", "1 2 a", "0", "3", "1A2", "1aa2", "n", "1\t"):
        assert formula_program(bad, 2) is None, bad
