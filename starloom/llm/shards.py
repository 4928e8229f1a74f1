"""Shuffle a corpus into shards in two passes.

The first pass scatters whole records by seeded hashes into buckets small enough for memory; the
second shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it. The
buckets of a shard lie end to end. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import new_run_dir

PLACES = ("shard", "bucket", "slot", "grown_shard")


def record_size(text: str = "text") -> Column:
    """Bytes of the text in UTF-8 plus eight for the id; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def shuffle_into_shards(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text",
                        seed: int = 42, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Every record of ``docs`` with its ``shard``, ``bucket``, ``slot`` and ``grown_shard``.

    The key and the number of shards alone decide the shard: the one whose seeded hash with the
    key is largest. With one more shard a record therefore moves only if the new one wins, which
    ``grown_shard`` tells. ``slot`` counts from 0 without gaps in each shard, bucket after bucket.
    Records whose keys are equal or null share a shard; their buckets differ with their contents.
    Write the result before using it twice, since each run shuffles buckets anew. Columns of the
    four names are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in PLACES]
    total = docs.agg(F.sum(record_size(text))).first()[0] or 0
    buckets = -(-total // (shards * bucket_bytes)) or 1
    weight = lambda s: F.xxhash64(F.lit(seed), F.col(f"`{key}`"), s)
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                                   lambda s: F.struct(weight(s).alias("weight"), s.alias("shard"))))
    hashed = [F.col(f"`{f.name}`") for f in docs.schema.fields
              if f.name in columns and not isinstance(f.dataType, (T.MapType, T.VariantType))]
    scattered = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("record"), best.alias("best"),
        weight(F.lit(shards)).alias("new_weight"),
        F.pmod(F.xxhash64(F.lit(seed + 1), *hashed), F.lit(buckets)).alias("bucket"),
    ).select("bucket", F.col("best.shard").alias("shard"), F.struct(
        "record", F.when(F.col("new_weight") > F.col("best.weight"), shards)
        .otherwise(F.col("best.shard")).alias("grown_shard")).alias("entry"))
    piles = scattered.groupBy("shard", "bucket").agg(F.collect_list("entry").alias("entries"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (scattered.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
               .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return (piles.join(offsets, ["shard", "bucket"])
            .select("shard", "bucket", "offset", F.posexplode(F.shuffle("entries", F.lit(seed))))
            .select("col.record.*", "shard", "bucket", (F.col("offset") + F.col("pos")).alias("slot"),
                    F.col("col.grown_shard").alias("grown_shard")))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard and in it one per bucket, each in slot order.

    A bucket is written by the task that shuffled it, so the records do not move again.
    """
    (placed.sortWithinPartitions("shard", "bucket", "slot").write.option("compression", "zstd")
     .partitionBy("shard", "bucket").parquet(path))


def read_shards(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The written records; ``columns`` are those of the placed records."""
    return spark.read.schema(columns).parquet(path)


def shard_plan(docs: DataFrame) -> DataFrame:
    """Write all shards, then tell from them where each document went, with its size and checksum."""
    placed, path = shuffle_into_shards(docs.select("doc_id", "text")), new_run_dir(docs.sparkSession, "shards")
    write_shards(placed, path)
    return read_shards(docs.sparkSession, path, placed.schema).select(
        "doc_id", record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard")
