"""Elapsed time does not depend on the session's time zone."""

import pytest
from pyspark.sql import functions as F

from statledger.functions.arith import elapsed_micros, ts_literal, whole_days, whole_hours


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_time_ignores_daylight_saving(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        start, end = ts_literal("2026-03-08 01:30:00"), ts_literal("2026-03-09 04:00:00")
        row = spark.range(1).select(F.call_function("div", elapsed_micros(start, end), F.lit(1_000_000)), whole_days(start, end),
                                    whole_hours(start, end), whole_hours(end, start)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (95_400, 1, 26, -26)
