"""Column-level functions (JVM-side expressions, no UDFs)."""

from velodock.functions.columns import (
    as_count,
    as_double,
    as_float,
    date_label,
    failed_conversion,
    is_usable_city_code,
    lower_name,
    midnight,
    station_key,
    statement_date,
)

__all__ = [
    "as_count",
    "as_double",
    "as_float",
    "date_label",
    "failed_conversion",
    "is_usable_city_code",
    "lower_name",
    "midnight",
    "station_key",
    "statement_date",
]
