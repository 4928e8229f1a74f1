"""What the footers of Parquet files tell, read by one Spark job instead of by the driver.

A footer holds a file's columns and, per block of rows, the range of each column. Tasks open only
the footers, through Arrow, which knows local folders, HDFS, S3 and Google Cloud Storage. Files of other
stores come back without a schema, for the caller to read another way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FOOTER = "table string, file string, schema string, newest string, complete boolean"


def _reader(newest_of: str):
    """The task's function, nested so that executors get it with the job."""
    def footer(file):
        import pyarrow.fs
        import pyarrow.parquet as pq
        from pyspark.sql import types as T
        from pyspark.sql.pandas.types import from_arrow_schema

        store, path = pyarrow.fs.FileSystem.from_uri(file)
        with store.open_input_file(path) as opened, pq.ParquetFile(opened) as parquet:
            schema = from_arrow_schema(parquet.schema_arrow, prefer_timestamp_ntz=True)
            leaves = {parquet.schema.column(i).path: i for i in range(len(parquet.schema.names))}
            for field in schema.fields:
                leaf = leaves.get(field.name)
                if leaf is not None and parquet.schema.column(leaf).physical_type == "INT96":
                    field.dataType = T.TimestampType()
            newest, complete = None, newest_of in leaves
            for block in range(parquet.num_row_groups if complete else 0):
                column = parquet.metadata.row_group(block).column(leaves[newest_of])
                known = column.statistics
                if known is not None and known.has_min_max:
                    greatest = known.max.isoformat(sep=" ", timespec="microseconds")
                    newest = max(newest or greatest, greatest)
                elif known is None or known.null_count != column.num_values:
                    complete = False
        return schema.json(), newest, complete

    def read(batches):
        import pandas as pd
        import pyarrow as pa

        for batch in batches:
            rows = []
            for table, file in zip(batch["table"], batch["file"]):
                try:
                    rows.append((table, file, *footer(file)))
                except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
                    rows.append((table, file, None, None, False))
            yield pd.DataFrame(rows, columns=["table", "file", "schema", "newest", "complete"], dtype=object)

    return read


def read_footers(spark: SparkSession, files: dict[str, list[str]], newest_of: str = "loaded_at") -> DataFrame:
    """One row per file of each table: its schema as JSON and the greatest ``newest_of`` in it.

    ``complete`` is false where the footer can't tell the greatest value; ``newest`` is a wall-clock
    time as text, or null if the file holds none.
    """
    listed = [(table, file) for table, found in files.items() for file in found]
    tasks = max(1, min(len(listed), 4 * spark.sparkContext.defaultParallelism))
    return (spark.createDataFrame(listed, "table string, file string").repartition(tasks)
            .mapInPandas(_reader(newest_of), FOOTER))
