"""What comes next: revenue of the coming months, and which order lines will be returned."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.drill import null_safe_join


def forecast_revenue(monthly: DataFrame, last_month: dt.date, by: str, horizon: int = 6) -> DataFrame:
    """Revenue of the ``horizon`` (at most 12) months after ``last_month``, per value of ``by``.

    Each month is forecast as the same month a year earlier, times the group's growth: the last
    twelve months' revenue over that of the twelve before, or 1 without such a history.
    ``monthly`` holds (``by``, month, revenue).
    """
    age = F.months_between(F.lit(last_month), F.col("month")).cast("int")
    known = monthly.withColumn("_age", age).filter(F.col("_age").between(0, 23))
    growth = known.groupBy(by).agg(
        F.coalesce(F.try_divide(F.sum(F.when(F.col("_age") < 12, F.col("revenue"))).cast("double"),
                                F.sum(F.when(F.col("_age") >= 12, F.col("revenue"))).cast("double")),
                   F.lit(1.0)).alias("_growth"))
    year_ago = known.filter(F.col("_age").between(12 - horizon, 11))
    return null_safe_join(year_ago, growth, [by], "left").select(
        F.add_months("month", 12).alias("forecast_month"), by,
        (F.col("revenue").cast("double") * F.col("_growth")).cast("decimal(38,2)")
        .alias("forecast_revenue"))


def predict_returns(lines: DataFrame, since: dt.date) -> DataFrame:
    """Probability that each received line ordered on or after ``since`` gets returned.

    ``lines`` are priced order lines with their ``return_flag``. A logistic regression learns from
    the lines received and ordered before ``since``: discount, quantity band and ship mode.
    """
    received = lines.filter(F.col("return_flag").isin("returned", "accepted")).select(
        "order_item_key", "order_date", (F.col("return_flag") == "returned").cast("double").alias("label"),
        F.coalesce("discount_percentage", F.lit(0)).cast("double").alias("discount"),
        F.coalesce("quantity", F.lit(0)).cast("double").alias("quantity"),
        F.coalesce(F.upper("ship_mode"), F.lit("NONE")).alias("ship_mode"))
    stages = [
        Bucketizer(splits=[-float("inf"), 10, 20, 30, 40, float("inf")], inputCol="quantity",
                   outputCol="quantity_band"),
        StringIndexer(inputCol="ship_mode", outputCol="mode_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["quantity_band", "mode_index"], outputCols=["bands", "modes"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["discount", "bands", "modes"], outputCol="features"),
        LogisticRegression(maxIter=30, regParam=1e-4),
    ]
    model = Pipeline(stages=stages).fit(received.filter(F.col("order_date") < F.lit(since)))
    scored = model.transform(received.filter(F.col("order_date") >= F.lit(since)))
    return scored.select("order_item_key", vector_to_array("probability")[1].alias("return_probability"))
