"""Physical plans: pruning, no Python in the hot path, partitioning-independent results."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

from velodock.plans.consolidate import city_code_lookup
from velodock import jobs
from velodock.plans.history import History
from velodock.sources.polls import read_fetch_logs


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_latest_day_query_prunes_partitions(spark, sf_small):
    text = plan_text(jobs.docks_available_by_city(spark, sf_small))
    assert "PartitionFilters: [isnotnull(created_date" in text
    assert "ReadSchema: struct<city_id:string,bicycle_docks_available:int>" in text


def test_core_plans_run_without_python(spark, sf_small):
    h = History(read_fetch_logs(spark, sf_small))
    for df in (h.stations, h.statements, h.facts):
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "PythonUDF" not in text


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    logs = read_fetch_logs(spark, sf_small)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            h = History(logs)
            results.append({k: sorted(map(tuple, df.collect()), key=repr)
                            for k, df in h.tables().items()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_keys_unique_and_facts_have_dimensions(spark, sf_small):
    assert jobs.foreign_key_check(spark, sf_small).count() == 0
    assert all(r.null_rows == 0 for r in jobs.not_null_check(spark, sf_small).collect())
    t = jobs.built_warehouse(spark, sf_small).tables()
    for name, key in (("consolidate_station", ["id", "created_date"]),
                      ("fact_station_statement", ["station_id", "city_id", "created_date"])):
        df = t[name]
        assert df.count() == df.select(*key).distinct().count()
    assert t["fact_station_statement"].where("created_date > date'2025-03-30'").count() == 0
    assert isinstance(jobs.last_run_date(spark, sf_small), dt.date)


def test_only_names_of_feeds_are_followed_through_the_registry(spark):
    day = lambda n: dt.date(2025, 3, n)
    cities = spark.createDataFrame([("1", "Nantes", day(1)), ("2", "Nantes", day(2)), ("3", "Issy", day(1)), ("4", None, day(1))],
                                   "id string, name string, created_date date")
    bodies = spark.createDataFrame([(2, day(1), "Nantes", "2"), (2, day(3), "Nantes", "2"), (3, day(1), "nantes", "3")],
                                   "feed_id long, created_date date, feed_city_name string, id_prefix string")
    lookup = city_code_lookup(cities, bodies.selectExpr("*", "'city_fixed' AS layout"))
    assert {(r.feed_id, r.run_date.day, r.city_code) for r in lookup.collect()} == {(2, 1, "1"), (2, 3, "2"), (3, 1, "3")}
    assert "Join LeftSemi" in lookup._jdf.queryExecution().optimizedPlan().toString()
