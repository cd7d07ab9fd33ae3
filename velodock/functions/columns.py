"""Scalar column expressions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.  JSON leaves are always parsed as text first and
converted here, because a typed JSON schema silently turns ``"12"`` into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_count(text: Column | str) -> Column:
    """Integer count from JSON leaf text.

    ``12``, ``"12"``, ``12.0`` and ``"12.0"`` all give 12; null, non-numeric text, values
    with a fraction and values outside the integer range give null.
    """
    value = _col(text).try_cast("decimal(38,18)")
    return F.coalesce(_col(text).try_cast("int"),  # most counts; decimals take longer
                      F.when(value == F.floor(value), value.try_cast("int")))


def as_double(text: Column | str) -> Column:
    """Double from a JSON number or decimal numeric text; anything else gives null.

    A cast alone would also take ``NaN``, ``Infinity`` and Java's ``1.5d``.
    """
    return F.when(_col(text).rlike(_DECIMAL), _col(text).try_cast("double"))


def as_float(text: Column | str) -> Column:
    """32-bit float, the storage type of coordinates in the snapshot tables."""
    return as_double(text).cast("float")


def failed_conversion(text: Column | str, converted: Column) -> Column:
    """1 when a leaf is present with a value that does not convert, else 0."""
    return F.when(_col(text).isNotNull() & converted.isNull(), 1).otherwise(0)


def station_key(prefix: Column | str, code: Column | str) -> Column:
    """Namespaced station id ``<prefix>-<code>``.

    ``concat`` (not ``concat_ws``) so that a null code gives a null id rather than a
    dangling ``"2-"``.
    """
    return F.concat(_col(prefix), F.lit("-"), _col(code))


def statement_date(text: Column | str) -> Column:
    """Calendar date written in the first ten characters of an ISO time.

    The offset is ignored on purpose: ``2025-03-02T00:30:00+01:00`` is 2 March whatever
    the session time zone.  Text that does not start with a valid date gives null.
    """
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def midnight(day: Column | str) -> Column:
    """A date as a timestamp without time zone at 00:00:00."""
    return _col(day).cast("timestamp_ntz")


def lower_name(name: Column | str) -> Column:
    """Unicode lower case; accents, spaces and punctuation are kept."""
    return F.lower(_col(name))


def date_label(day: Column | str) -> Column:
    """Folder label of a day, ``yyyy-MM-dd``."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def is_usable_city_code(code: Column | str) -> Column:
    """A commune code is usable when it is not null and not text reading as integer zero.

    ``'0'``, ``'00'`` are rejected; ``'2A004'`` and ``'01001'`` pass.  ``try_cast`` keeps
    alphanumeric codes from raising under ANSI mode.
    """
    c = _col(code)
    return c.isNotNull() & ~F.coalesce(c.try_cast("int") == 0, F.lit(False))
