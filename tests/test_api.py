"""Public helpers not covered by the named jobs."""

from __future__ import annotations

from medalgrid.plans.common import medals_from_lines
from medalgrid.session import cluster_conf
from medalgrid.sources.results import read_results_json, register_results, write_medals
from medalgrid.sources.tables import read_table
from medalgrid.operators.search import sort_results
from tests.oracle import rows_of_spark, same_rows


def test_json_lines_round_trip(spark, odd, tmp_path):
    lines = read_table(spark, odd, "result_lines")
    lines.write.json(str(tmp_path / "lines"))
    got = read_results_json(spark, str(tmp_path / "lines"))
    assert same_rows(rows_of_spark(got), rows_of_spark(medals_from_lines(spark, odd)))
    write_medals(got, str(tmp_path / "pq"))
    assert spark.read.parquet(str(tmp_path / "pq")).count() == lines.count()


def test_register_and_sort(spark, sf001):
    medals = register_results(medals_from_lines(spark, sf001), "MedalsTest")
    assert spark.sql("SELECT count(*) FROM MedalsTest").first()[0] == medals.count()
    rows = sort_results(medals, "Sport").collect()
    keys = [(r["Sport"] is not None, r["Sport"] or "") for r in rows]
    assert keys == sorted(keys)


def test_cluster_conf_sizes_partitions():
    conf = cluster_conf(100 * 2**40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(cluster_conf(1 << 20, 8)["spark.sql.shuffle.partitions"]) == 16


def test_json_inference_mode(spark, tmp_path):
    # Made-up lines: a tie written as a real JSON array, a numeric year, a missing field.
    lines = [
        '{"Year": 2012, "Sport": "Swimming", "Discipline": "d", "Gold_Medalist": "A", '
        '"Silver_Medalist": ["B", "C"], "Gold_Nation": "X", "Silver_Nation": ["Y", "Z"]}',
        '{"Year": " 1996 ", "Sport": "Athletics", "Discipline": "e", "Gold_Medalist": "", '
        '"Silver_Medalist": "[\\"D\\"]", "Gold_Nation": null, "Silver_Nation": "W"}',
    ]
    (tmp_path / "in.jsonl").write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = {r["Discipline"]: r for r in read_results_json(spark, str(tmp_path / "in.jsonl"), infer=True).collect()}
    assert got["d"]["Year"] == 2012 and got["d"]["Silver_Medalist"] == "B; C" and got["d"]["Silver_Nation"] == "Y; Z"
    assert got["d"]["Bronze_Medalist"] is None
    assert got["e"]["Year"] == 1996 and got["e"]["Gold_Medalist"] is None and got["e"]["Silver_Medalist"] == "D"


def test_year_partitioned_medals_prune(spark, sf001, tmp_path):
    medals = medals_from_lines(spark, sf001)
    write_medals(medals, str(tmp_path / "by_year"), partition_by=["Year"])
    back = spark.read.parquet(str(tmp_path / "by_year"))
    one = back.filter("Year = 1996")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan
    assert one.count() == medals.filter("Year = 1996").count()
