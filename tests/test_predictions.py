"""Predictions against what really happened afterwards."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starloom.jobs import predictions as jobs
from starloom.jobs.context import StarModels
from starloom.plans.predictions import forecast_revenue


def test_return_probability_ranks_held_out_lines(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = jobs.predict_line_returns(spark, location)
    labels = StarModels(spark, location).stg_line_items.select(
        "order_item_key", (F.col("return_flag") == "returned").cast("double").alias("label"))
    area = BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(
        scored.join(labels, "order_item_key"))
    assert area >= 0.6


def test_forecast_is_last_year_times_growth(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(24)]
    rows = [(r, m, Decimal(100 * (2 if m.year == 2024 else 1) * m.month)) for m in months for r in ("A", None)]
    monthly = spark.createDataFrame(rows, "region string, month date, revenue decimal(38,2)")
    found = {(r.region, r.forecast_month): float(r.forecast_revenue)
             for r in forecast_revenue(monthly, dt.date(2024, 12, 1), "region", 3).collect()}
    assert found == {(r, dt.date(2025, m, 1)): 400.0 * m for r in ("A", None) for m in (1, 2, 3)}
