"""Elapsed-time expressions between two timestamps."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_US_DAY, _US_HOUR, _US_MIN = 86_400_000_000, 3_600_000_000, 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds; NULL if either is NULL.

    Computed from the day-time interval between the two wall-clock values, so no session time zone (and no
    daylight-saving shift) enters the difference of two zone-less timestamps.
    """
    d = _col(end) - _col(start)
    return (F.date_part(F.lit("DAY"), d).cast("long") * F.lit(_US_DAY)
            + F.date_part(F.lit("HOUR"), d).cast("long") * F.lit(_US_HOUR)
            + F.date_part(F.lit("MINUTE"), d).cast("long") * F.lit(_US_MIN)
            + (F.date_part(F.lit("SECOND"), d) * F.lit(1_000_000)).cast("long"))


def _whole(us: Column, unit: int) -> Column:
    # Integral division truncating toward zero: the remainder keeps the dividend's sign, so the numerator is
    # an exact multiple of the unit.
    return ((us - us % F.lit(unit)) / F.lit(unit)).cast("long")


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes of ``end - start``, truncated toward zero (119 s is 1, -119 s is -1)."""
    return _whole(elapsed_micros(start, end), _US_MIN)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Seconds of ``end - start`` rounded half to even (2.5 s is 2, 1.5 s is 2)."""
    return F.bround(elapsed_micros(start, end) / F.lit(1e6)).cast("long")


def interval_parts(start: Column | str, end: Column | str) -> dict[str, Column]:
    """Day, hour, minute and second fields of ``end - start``, each carrying the sign of the difference."""
    us = elapsed_micros(start, end)
    return {
        "part_days": _whole(us, _US_DAY).cast("int"),
        "part_hours": _whole(us % F.lit(_US_DAY), _US_HOUR).cast("int"),
        "part_minutes": _whole(us % F.lit(_US_HOUR), _US_MIN).cast("int"),
        "part_seconds": (us % F.lit(_US_MIN)) / F.lit(1e6),
    }


# Each part is widened first: an hour in microseconds does not fit the integer that extract returns.
_SQL_MICROS = ("(CAST(extract(DAY FROM end_ts - start_ts) AS BIGINT) * 86400000000"
               " + CAST(extract(HOUR FROM end_ts - start_ts) AS BIGINT) * 3600000000"
               " + CAST(extract(MINUTE FROM end_ts - start_ts) AS BIGINT) * 60000000"
               " + CAST(extract(SECOND FROM end_ts - start_ts) * 1000000 AS BIGINT))")

SQL_FUNCTIONS = {
    "elapsed_minutes": f"{_SQL_MICROS} div 60000000",
    "elapsed_seconds": f"CAST(bround({_SQL_MICROS} / 1e6) AS BIGINT)",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Make ``elapsed_minutes(end, start)`` and ``elapsed_seconds(end, start)`` callable from SQL.

    They are SQL functions, so they are inlined into the plan and usable inside filtered aggregates.
    """
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(end_ts TIMESTAMP_NTZ, start_ts TIMESTAMP_NTZ) "
            f"RETURNS BIGINT RETURN {body}"
        )
    return list(SQL_FUNCTIONS)
