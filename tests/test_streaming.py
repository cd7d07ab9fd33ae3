"""Streams over fetch logs.  All bodies are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from velodock.streaming.board import start_station_board
from velodock.warehouse import Warehouse

NANTES = [{"code": "44109", "nom": "Nantes", "population": 5}]


def station(number, bikes=6, time="2025-03-01T05:00:00+01:00", **more):
    return {"number": number, "name": f"S{number}", "address": "x", "position": {"lon": 1.0, "lat": 2.0},
            "status": "OPEN", "bike_stands": 10, "available_bike_stands": 4, "available_bikes": bikes,
            "last_update": time} | more


def arrive(logs, folder, poll_ids):
    """Add files with these fetches to the folders that a stream watches."""
    for name in ("feed_polls", "registry_polls"):
        rows = getattr(logs, name).where(F.col("poll_id").isin(*poll_ids))
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def files(warehouse, table):
    return {r[0]: str(r[1]) for r in warehouse.read(table).select(F.input_file_name(), "created_date").distinct().collect()}


def test_board_is_the_same_for_any_order_and_after_a_restart(spark, logs_builder, tmp_path):
    lg = logs_builder.feed(2, "b", "city_fixed", "2", "Nantes", "Nantes")
    at = lambda hour: f"2025-03-01T{hour:02}:00:00+01:00"
    old = lg.poll(2, "2025-03-01", "2025-03-01 05:00:00", [station(1, 6, at(5)), station(2, 7, at(5))])
    new = lg.poll(2, "2025-03-01", "2025-03-01 07:00:00", [station(1, None, at(7), status="CLOSED"), station(1, 5, at(7))])
    empty = lg.poll(2, "2025-03-01", "2025-03-01 08:00:00", [])
    logs = lg.frames(spark)
    boards = []
    for n, batches in enumerate([[[old, new, empty]], [[new], [old, new], [empty]]]):
        warehouse = Warehouse(spark, str(tmp_path / f"board{n}"))
        for batch in batches:
            arrive(logs, tmp_path / f"in{n}", batch)
            start_station_board(spark, logs.feeds, str(tmp_path / f"in{n}/feed_polls"), warehouse,
                                str(tmp_path / f"checkpoint{n}")).awaitTermination()
        boards.append(sorted(map(tuple, warehouse.read("station_board").collect())))
    assert boards[0] == boards[1] == [("2-1", "S1", "CLOSED", None, 4, dt.datetime(2025, 3, 1, 6)),
                                      ("2-2", "S2", "OPEN", 7, 4, dt.datetime(2025, 3, 1, 4))]
