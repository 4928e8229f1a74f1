"""Results do not depend on the session time zone: timestamps here have none."""

import pytest

from starloom.jobs import checks, loads, metrics


@pytest.mark.parametrize("job", [checks.check_source_freshness, metrics.revenue_by_order_hour,
                                 loads.snapshot_orders_history])
def test_same_rows_in_another_session_time_zone(spark, small, job):
    expected = sorted(map(tuple, job(spark, small).drop("scd_id").collect()))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted(map(tuple, job(spark, small).drop("scd_id").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == expected
