"""Round trips and stores: CSV export and conversion, page files, incremental stores."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pytest

from medalgrid.operators.pages import latest_pages
from medalgrid.plans import pages, results, stores
from medalgrid.plans.common import medals_from_lines
from medalgrid.sources.csv import convert_results, write_results_csv
from medalgrid.sources.store import PageStore
from medalgrid.sources.tables import read_table
from tests.oracle import rows_of_spark, rows_of_sql, same_rows

WHICH = ["odd", "sf001"]


def csv_line(row) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="\r\n").writerow(["" if v is None else v for v in row])
    return buf.getvalue()[:-2]


@pytest.mark.parametrize("which", WHICH)
def test_export_matches_python_csv(spark, request, which):
    t = request.getfixturevalue(which)
    got = [r[0] for r in results.export_results_csv(spark, t).collect()]
    want = [csv_line(r) for r in rows_of_sql(t, results.LOAD_RESULTS_JSON_SQL)]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("which", WHICH)
def test_csv_round_trip(spark, request, which, tmp_path):
    t = request.getfixturevalue(which)
    medals = medals_from_lines(spark, t)
    write_results_csv(medals, str(tmp_path / "csv"))
    back = convert_results(spark, str(tmp_path / "csv"), str(tmp_path / "json"), str(tmp_path / "pq"))
    assert same_rows(rows_of_spark(back), rows_of_spark(medals))


def test_csv_keeps_quotes_and_spaces(spark, tmp_path):
    rows = [(2000, " Sp, ort ", 'say "hi"', None, "", "é", "a; b", None, "x"),
            (2001, "line\nbreak", "carriage\rreturn", "both\r\n", "plain", None, None, None, None)]
    df = spark.createDataFrame(rows, "Year int, Sport string, Discipline string, Gold_Medalist string, "
                                     "Silver_Medalist string, Bronze_Medalist string, Gold_Nation string, "
                               "Silver_Nation string, Bronze_Nation string")
    write_results_csv(df, str(tmp_path / "c"))
    text = "".join(open(os.path.join(tmp_path / "c", f), encoding="utf-8", newline="").read()
                   for f in sorted(os.listdir(tmp_path / "c")) if f.startswith("part-"))
    assert text.startswith("Year,Sport,Discipline,Gold_Medalist")
    assert text.count("Year,Sport,Discipline") == len([f for f in os.listdir(tmp_path / "c") if f.startswith("part-") and os.path.getsize(tmp_path / "c" / f)])
    for r in rows:
        assert csv_line(r) + "\r\n" in text
    back = convert_results(spark, str(tmp_path / "c"), str(tmp_path / "j"), str(tmp_path / "p"))
    # The dialect writes null and '' alike, so '' reads back as null.
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", WHICH)
def test_page_store_equals_latest_and_replay_is_noop(spark, request, which, tmp_path):
    t = request.getfixturevalue(which)
    fetches = read_table(spark, t, "site_pages")
    want = rows_of_spark(latest_pages(fetches).select(*PageStore.COLUMNS))
    got = rows_of_spark(stores.upsert_page_store(spark, t, str(tmp_path / "a")))
    assert same_rows(got, want)
    store = PageStore(spark, str(tmp_path / "b"))
    batches = list(stores.monthly_batches(fetches))
    for i, b in reversed(batches):
        store.apply(b, i)
    store.apply(batches[0][1], batches[0][0])
    assert same_rows(rows_of_spark(store.pages()), want)


@pytest.mark.parametrize("which", WHICH)
def test_medals_upsert_equals_full_build(spark, request, which, tmp_path):
    t = request.getfixturevalue(which)
    want = rows_of_spark(pages.page_medals(spark, t))
    got = rows_of_spark(stores.upsert_medals_table(spark, t, str(tmp_path / "m")))
    assert same_rows(got, want)
    sports = read_table(spark, t, "sport_codes")
    store = stores.medals_store(spark, str(tmp_path / "n"), sports)
    batches = list(stores.monthly_batches(read_table(spark, t, "site_pages")))
    for i, b in batches[::2] + batches[1::2] + batches[:1]:
        store.apply(b, i)
    assert same_rows(rows_of_spark(stores.store_medals(store, spark)), want)
    rejects = rows_of_spark(stores.store_rejects(store))
    assert same_rows(rejects, rows_of_spark(pages.rejected_result_rows(spark, t)))


def test_compaction_keeps_current_state(spark, sf001, tmp_path):
    sports = read_table(spark, sf001, "sport_codes")
    fetches = read_table(spark, sf001, "site_pages")
    store = stores.medals_store(spark, str(tmp_path / "m"), sports)
    pstore = PageStore(spark, str(tmp_path / "p"))
    for i, b in stores.monthly_batches(fetches):
        store.apply(b, i)
        pstore.apply(b, i)
    small = store.compact(str(tmp_path / "m2"))
    assert same_rows(rows_of_spark(small.rows()), rows_of_spark(store.rows()))
    psmall = pstore.compact(str(tmp_path / "p2"))
    assert same_rows(rows_of_spark(psmall.pages()), rows_of_spark(pstore.pages()))
    # the compacted store keeps taking batches: replaying everything changes nothing
    for i, b in stores.monthly_batches(fetches):
        small.apply(b, i + 100)
    assert same_rows(rows_of_spark(small.rows()), rows_of_spark(store.rows()))


def test_medals_from_page_store(spark, sf001, tmp_path):
    store = PageStore(spark, str(tmp_path / "s"))
    for i, b in stores.monthly_batches(read_table(spark, sf001, "site_pages")):
        store.apply(b, i)
    got = pages.write_medals_from_pages(store.pages(), read_table(spark, sf001, "sport_codes"), str(tmp_path / "m"))
    assert same_rows(rows_of_spark(got), rows_of_spark(pages.page_medals(spark, sf001)))
