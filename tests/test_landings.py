"""Loads that are out of the ordinary are found, others are left alone."""

import datetime as dt
import random
import statistics

from starloom.jobs import checks
from starloom.operators.landings import EARLIER_LOADS, FEWEST_LOADS, daily_measures, judge_loads

START = dt.datetime(2024, 1, 1, 6)


def _judged(spark, rows):
    table = spark.createDataFrame(rows, "loaded_at timestamp_ntz, price double")
    return judge_loads(daily_measures(table, "loaded_at", ["price"]), []).collect()


def test_planted_faults_are_found_and_nothing_else(spark):
    """Made-up loads of about 100 rows a day, with four faults."""
    rng, rows = random.Random(5), []
    for day in range(70):
        if 60 <= day < 68:
            continue
        for _ in range(400 if day == 20 else rng.randint(90, 110)):
            price = rng.gauss(50, 10) * (3 if day == 35 else 1)
            rows.append((START + dt.timedelta(days=day), None if day == 50 and rng.random() < .3 else price))
        if day == 40:  # One missing price is nothing unusual.
            rows.append((START + dt.timedelta(days=day), None))
    rows.append((None, 1.0))
    found = {((r.load_day - START.date()).days, r.measure) for r in _judged(spark, rows) if r.is_unusual}
    assert found == {(20, "rows"), (35, "mean price"), (50, "null share of price"), (68, "days_since_last_load")}


def test_usual_values_come_from_earlier_loads_only(spark):
    rng = random.Random(6)
    sizes = [rng.randint(1, 9) for _ in range(40)]
    judged = {(r.load_day - START.date()).days: r for r in _judged(
        spark, [(START + dt.timedelta(days=d), 1.0) for d, n in enumerate(sizes) for _ in range(n)])
        if r.measure == "rows"}
    for day, size in enumerate(sizes):
        before, row = sizes[max(0, day - EARLIER_LOADS):day], judged[day]
        assert (row.value, row.earlier_loads) == (size, len(before))
        assert row.usual == (statistics.median(before) if before else None)
        assert (row.score is None) == (len(before) < FEWEST_LOADS)


def test_empty_table_and_sources(spark, odd):
    assert _judged(spark, []) == []
    result = checks.detect_unusual_loads(spark, odd)
    assert {r.table_name for r in result.select("table_name").distinct().collect()} == set(checks.WATCHED_VALUES)
