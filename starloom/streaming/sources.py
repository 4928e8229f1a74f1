"""Raw tables read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.storage import file_system
from starloom.sources.raw import RAW_SCHEMAS


def read_raw_stream(spark: SparkSession, location: str, name: str,
                    max_files_per_trigger: int | None = 100) -> DataFrame:
    """Stream a raw table's files with its declared schema.

    A table is either a folder of Parquet files that grows as files land, or a single
    ``<name>.parquet`` file in ``location``, picked out of the folder by name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{location.rstrip('/')}/{name}.parquet"
    fs, jpath = file_system(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(location)
