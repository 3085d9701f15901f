"""Long values, odd addresses and file limits that tables rarely hold; all input is made up for the test."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from medalgrid.functions.markup import winner_struct
from medalgrid.functions.text import host_of_url, normalise_slot
from medalgrid.operators import search
from medalgrid.operators.sql import run_sql
from medalgrid.schema import MEDAL_COLUMNS
from medalgrid.sources.csv import read_csv_records, read_results_csv, write_results_csv

TEXT = ", ".join(f"{c} string" for c in MEDAL_COLUMNS)


def test_long_ties_are_read(spark):
    ties = [["a" * 200_000], ["b"] * 50_000]
    rows = spark.createDataFrame([(json.dumps(t),) for t in ties], "slot string")
    assert [r[0] for r in rows.select(normalise_slot(F.col("slot"))).collect()] == ["; ".join(t) for t in ties]


def test_host_is_after_the_first_marker(spark):
    rows = spark.createDataFrame([("http://h.x/r?u=http://evil.y/z",), ("https://h",), ("plain",)], "url string")
    assert [r[0] for r in rows.select(host_of_url(F.col("url"))).collect()] == ["h.x", "h", ""]


def test_team_names_may_hold_the_closing_sign(spark):
    rows = spark.createDataFrame([('Avalon" height="11"></a> A > B<br>',), ('Avalon" height="11">',)], "piece string")
    got = [tuple(r[0]) for r in rows.select(winner_struct(F.col("piece"))).collect()]
    assert got == [(" A > B", "Avalon"), (None, "Avalon")]


def _medals(spark, names):
    return spark.createDataFrame([("1990", "s", "d", n, None, "x", "N", None, "Y") for n in names], TEXT)


def test_csv_round_trip_with_quotes_breaks_and_file_limits(spark, tmp_path):
    names = ['"' * 5000, "a,b", "c\r\nd", "e\nf", " g ", "h", "i", "j", "k", "l"]
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "3")
    try:
        write_results_csv(_medals(spark, names), str(tmp_path / "csv"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert sorted(r.Gold_Medalist for r in read_results_csv(spark, str(tmp_path / "csv")).collect()) == sorted(names)
    assert read_csv_records(spark, str(tmp_path / "csv")).count() == len(names)


def test_empty_table_still_has_its_header(spark, tmp_path):
    write_results_csv(_medals(spark, ["a"]).limit(0), str(tmp_path / "csv"))
    parts = [p.read_bytes() for p in (tmp_path / "csv").glob("part-*")]
    assert b"".join(parts) == (",".join(MEDAL_COLUMNS) + "\r\n").encode()
    assert read_results_csv(spark, str(tmp_path / "csv")).count() == 0


def test_sql_results_are_whole_by_default(spark):
    assert run_sql(spark, _medals(spark, ["a"] * 1500), "SELECT * FROM Medals").count() == 1500


def test_searches_sort_on_columns_they_do_not_return(spark):
    rows = spark.createDataFrame([("1990", "s", "d", m, "", "", n, "n", "n") for m, n in (("a", "n2"), ("b", "n1"))], TEXT)
    got = search.podium_by_nation(rows, "n", "n", "n", order_by="Gold_Nation").collect()
    assert [r.Gold_Medalist for r in got] == ["b", "a"] and "Gold_Nation" not in got[0].asDict()
