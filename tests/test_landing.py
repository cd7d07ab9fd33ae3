"""Fetch classification and the choice of the landed body."""

from __future__ import annotations

from velodock.plans.backfill import backfill, land
from velodock.sources.landing import classify_polls, landed_bodies, poll_kind, read_landing
from velodock.sources.polls import REGISTRY_SOURCE
from velodock.warehouse import Warehouse


def test_poll_kinds(spark, logs_builder):
    lg = logs_builder.feed(1, "a", "commune_rows", "1", None, "Paris")
    ids = {
        "good": lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", "  [{\"stationcode\": \"1\"}]  "),
        "http_status": lg.poll(1, "2025-03-01", "2025-03-01 06:00:00", "<html>503</html>", status=503),
        "empty_array": lg.poll(1, "2025-03-01", "2025-03-01 07:00:00", "[]"),
        "not_array": lg.poll(1, "2025-03-01", "2025-03-01 08:00:00", {"error": "quota"}),
        "unparsable": lg.poll(1, "2025-03-01", "2025-03-01 09:00:00", "[{\"stationcode\": \"1\"}, {\"sta"),
        "junk": lg.poll(1, "2025-03-01", "2025-03-01 10:00:00", "[{\"a\": 1}] trailing"),
    }
    got = {r.poll_id: r.kind for r in classify_polls(lg.frames(spark).polls()).collect()}
    assert got[ids["good"]] == "good"
    assert got[ids["http_status"]] == "http_status"
    assert got[ids["empty_array"]] == "empty_array"
    assert got[ids["not_array"]] == "not_array"
    assert got[ids["unparsable"]] == "unparsable"
    assert got[ids["junk"]] == "unparsable"


def test_bodies_are_told_apart_in_one_reading(spark):
    # Texts made up for the test; some close the array that a check puts around them.
    kinds = {'[{"a": 1}]': "good", ' [ {"a": [1], "b": "]"} ]\n': "good", "[[]]": "good", '["]"]': "good", "[1]": "good",
             "[ \n]": "empty_array", "[]": "empty_array", "7": "not_array", '{"a": [1]}': "not_array", "[1],[2]]": "unparsable",
             "1,2]": "unparsable", "[1],2]": "unparsable", "[[1]": "unparsable", '[{"a": 1}': "unparsable", '["a]': "unparsable",
             "[1], 0], [0]": "unparsable", "": "unparsable", "[1],0": "unparsable", "[1]]": "unparsable"}
    polls = spark.createDataFrame([(200, text) for text in kinds], "http_status int, body string")
    kind = polls.select("body", poll_kind().alias("kind"))
    assert dict(map(tuple, kind.collect())) == kinds
    good = polls.where(poll_kind() == "good")._jdf.queryExecution().optimizedPlan().toString()
    assert "JsonArray(body" not in good  # the text alone is not read again to count its elements


def test_latest_good_fetch_lands_and_copies_count_once(spark, logs_builder):
    lg = logs_builder.feed(1, "a", "commune_rows", "1", None, "Paris")
    first = lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", [{"stationcode": "1"}])
    late = lg.poll(1, "2025-03-01", "2025-03-02 00:10:00", [{"stationcode": "2"}])
    lg.feed_polls.append(lg.feed_polls[-1])  # the same fetch delivered twice
    lg.poll(1, "2025-03-01", "2025-03-02 01:00:00", "oops", status=500)
    lg.registry("2025-03-01", "2025-03-01 04:00:00", [{"code": "75056", "nom": "Paris"}])
    landed = landed_bodies(lg.frames(spark).polls()).collect()
    feed_rows = [r for r in landed if r.source == "feed"]
    assert [(r.poll_id, str(r.created_date)) for r in feed_rows] == [(late, "2025-03-01")]
    # A cutoff before the late fetch lands the earlier one.
    early = landed_bodies(lg.frames(spark).polls(), "2025-03-01 12:00:00").collect()
    assert [r.poll_id for r in early if r.source == "feed"] == [first]
    assert [r.feed_id for r in landed if r.source == "registry"] == [None]


def test_ties_on_fetch_time_go_to_greatest_poll_id(spark, logs_builder):
    lg = logs_builder.feed(1, "a", "commune_rows", "1", None, "Paris")
    lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", [{"stationcode": "1"}], poll_id=7)
    lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", [{"stationcode": "2"}], poll_id=9)
    landed = landed_bodies(lg.frames(spark).polls()).collect()
    assert [r.poll_id for r in landed] == [9]


def test_backfill_reads_what_it_landed_from_few_files(spark, logs_builder, tmp_path):
    days = [f"2025-03-{d:02}" for d in range(1, 5)]
    lg = logs_builder
    for n in range(1, 6):
        lg.feed(n, f"f{n}", "commune_rows", str(n), None, "Paris")
        for day in days:
            lg.poll(n, day, f"{day} 05:00:00", [{"stationcode": "1"}])
    for day in days:
        lg.registry(day, f"{day} 04:00:00", [{"code": "75056", "nom": "Paris"}])
    warehouse = Warehouse(spark, str(tmp_path))
    landed = land(spark, lg.frames(spark), warehouse)
    folder = read_landing(spark, warehouse.landing_path)
    assert len(folder.inputFiles()) == 24 > len(landed.inputFiles())  # one per feed and day, and the registry's
    rows = lambda df: sorted(map(str, df.select(*folder.columns).collect()))
    assert rows(landed) == rows(folder)
    # Parts of the folder are read without listing the rest.
    part = read_landing(spark, warehouse.landing_path, days[:2], REGISTRY_SOURCE)
    assert len(part.inputFiles()) == 2
    assert sorted(str(r.created_date) for r in part.collect()) == days[:2]
    assert read_landing(spark, warehouse.landing_path, ["2025-04-01"]).isEmpty()


def test_backfill_checks_and_writes_rows_computed_already(spark, logs_builder, tmp_path, monkeypatch):
    lg = logs_builder.feed(1, "a", "commune_rows", "1", None, "Paris")
    lg.poll(1, "2025-03-01", "2025-03-01 05:00:00", [{"stationcode": "1"}])
    lg.registry("2025-03-01", "2025-03-01 04:00:00", [{"code": "75056", "nom": "Paris"}])
    tables = {}
    monkeypatch.setattr("velodock.plans.backfill.check_tables", tables.update)
    backfill(spark, lg.frames(spark), Warehouse(spark, str(tmp_path)))
    assert len(tables) == 6
    for table in tables.values():
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert plan.startswith("Relation") and "\n" not in plan.strip()
