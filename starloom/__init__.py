"""starloom: an order-data star schema, its metrics, loads and data checks, as Spark jobs.

Every model is a plain function from DataFrames to a DataFrame, planned by Catalyst and
run by Spark. ``starloom.jobs`` binds the models to a folder of raw Parquet tables.
"""

__version__ = "0.1.0"
