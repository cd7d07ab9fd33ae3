"""Independent DuckDB SQL stating what several jobs return.

Each ``.sql`` file in ``velodock/sql`` computes one result directly from the
``feeds``, ``feed_polls`` and ``registry_polls`` tables (registered as views) with
DuckDB's JSON functions, independently of the Spark code.  Tests compare the Spark jobs
with them.  ``common.sql`` holds the shared CTEs (landing, records, snapshots) that
every other file is appended to.
"""

from __future__ import annotations

from importlib import resources

# Job name -> SQL file computing the same rows.
ORACLE_FILES: dict[str, str] = {
    "anchored_snapshot": "anchored_snapshot.sql",
    "avg_bikes_by_station": "avg_bikes_by_station.sql",
    "avg_by_station": "avg_by_station.sql",
    "backfill_history": "backfill_history.sql",
    "city_aggregate_join": "city_aggregate_join.sql",
    "city_code_lookup": "city_code_lookup.sql",
    "city_name_map": "city_name_map.sql",
    "column_default": "column_default.sql",
    "conform_schema": "conform_schema.sql",
    "consolidate_cities": "consolidate_cities.sql",
    "consolidate_statements": "consolidate_statements.sql",
    "constant_columns": "constant_columns.sql",
    "date_partition_label": "date_partition_label.sql",
    "dedup_keep_first": "dedup_keep_first.sql",
    "dim_city": "dim_city.sql",
    "dim_station": "dim_station.sql",
    "distinct_rows": "distinct_rows.sql",
    "docks_available_by_city_daily": "docks_available_by_city_daily.sql",
    "feed_fetch_health": "feed_fetch_health.sql",
    "feed_latency_report": "feed_latency_report.sql",
    "flatten_nested": "flatten_nested.sql",
    "foreign_key_check": "foreign_key_check.sql",
    "latest_snapshot": "latest_snapshot.sql",
    "lower_name": "lower_name.sql",
    "max_snapshot_date": "max_snapshot_date.sql",
    "missing_feed_skip": "missing_feed_skip.sql",
    "name_in_list": "name_in_list.sql",
    "not_null_check": "not_null_check.sql",
    "null_code_rows": "null_code_rows.sql",
    "primary_key_check": "primary_key_check.sql",
    "raw_json_scan": "raw_json_scan.sql",
    "raw_landing": "raw_landing.sql",
    "required_field_check": "required_field_check.sql",
    "stale_run_report": "stale_run_report.sql",
    "statement_date_cast": "statement_date_cast.sql",
    "statement_station_join": "statement_station_join.sql",
    "station_city_join": "station_city_join.sql",
    "station_empty_full_report": "station_empty_full_report.sql",
    "stations_commune_layout": "stations_commune_layout.sql",
    "sum_by_city": "sum_by_city.sql",
    "union_feeds": "union_feeds.sql",
    "unmatched_commune_stations": "unmatched_commune_stations.sql",
    "valid_city_code": "valid_city_code.sql",
}


def _read(name: str) -> str:
    return resources.files("velodock.sql").joinpath(name).read_text(encoding="utf-8")


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB query."""
    if not ORACLE_FILES:
        return {}
    common = _read("common.sql")
    return {job: common + "\n" + _read(f) for job, f in ORACLE_FILES.items()}
