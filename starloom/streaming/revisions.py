"""The order change feed applied as a stream to the current orders table.

Each micro-batch of revisions is reduced to the latest revision per key within the batch and
written, under its batch id, to a keyed log (a replayed batch overwrites its own files). The
orders table is the start table with, per key, the latest logged revision applied, ordered by
``changed_at`` and then ``revision_id``, so a late older revision never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.storage import RunTable
from starloom.plans.revisions import apply_revisions, latest_revisions
from starloom.sources.raw import RAW_SCHEMAS
from starloom.streaming.sources import read_raw_stream


class RevisionStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = RunTable(spark, f"{self.root}/revisions")
        self.checkpoint = f"{self.root}/_checkpoint"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(latest_revisions(batch), batch_id + 1)

    def orders(self, start: DataFrame) -> DataFrame:
        """The start orders with every logged revision applied."""
        logged = self.log.read()
        if logged is None:
            logged = self.spark.createDataFrame([], RAW_SCHEMAS["order_revisions"])
        return apply_revisions(start, latest_revisions(logged))

    def run(self, revisions: DataFrame):
        return (revisions.writeStream
                .foreachBatch(lambda df, batch_id: self.write_batch(df, batch_id))
                .option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())


def run_revision_stream(spark: SparkSession, location: str, root: str) -> RevisionStream:
    stream = RevisionStream(spark, root)
    stream.run(read_raw_stream(spark, location, "order_revisions")).awaitTermination()
    return stream
