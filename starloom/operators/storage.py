"""Stored tables: files written by Spark and named in its catalog.

* ``replace_table`` writes a table anew and points its catalog name at the new files.
* ``replace_bucketed_table`` does so for tables that are joined or grouped by one key: their files
  are split by that key once, at write time, so that reading them needs no shuffle on it.
* ``RunTable`` keeps state across runs. Every run of a job fills one partition, written with
  dynamic partition overwrite: a run that is repeated replaces its own rows, and one that stops
  leaves no partition behind. With a key, the table's view shows the newest row of each key. Split by
  a column that goes with the key, the newest rows are found without a shuffle.

Any session on the same catalog can query both by name. Files are compressed with Zstandard, which
takes about half the space of Parquet's default for hashed keys.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SCHEMA = "loads"
COMPRESSION = "zstd"


def file_system(spark: SparkSession, path: str):
    """The store that holds ``path``, and the path as that store's object."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    store_of, place = file_system(spark, path)
    return bool(store_of.exists(place))


def publish_table(df: DataFrame, path: str, sort_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write the table at ``path`` (replacing it by default), optionally sorted by ``sort_by``.

    Sorting uses a range shuffle so files hold disjoint, ordered key ranges; it is done only
    here, at write time.
    """
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    df.write.mode(mode).option("compression", COMPRESSION).parquet(path)


def publish_view(df: DataFrame, name: str) -> None:
    """Expose a model under a name without storing it."""
    df.createOrReplaceTempView(name)


def store(df: DataFrame, folder: str, sort_by: list[str] | None = None) -> str:
    """Write the table to a folder of its own under ``folder`` and return that path."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}"
    publish_table(df, path, sort_by, mode="errorifexists")
    return path


def name_table(spark: SparkSession, schema: str, name: str, path: str, location: str) -> None:
    """Point the catalog table ``schema.name`` at the files at ``path``.

    While the columns stay the same the table moves to its new files in one step. ``location`` is
    the folder of a new schema.
    """
    table, columns = f"{schema}.{name}", spark.read.parquet(path).schema
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    if (spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW"
            and spark.table(table).schema == columns):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        free_name(spark, table)
        spark.catalog.createTable(table, path=path, source="parquet", schema=columns)


def free_name(spark: SparkSession, table: str) -> None:
    """Take a table or view out of the catalog, if there is one of this name; its files stay."""
    if spark.catalog.tableExists(table):
        kind = "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {table}")


def replace_table(df: DataFrame, schema: str, name: str, location: str,
                  sort_by: list[str] | None = None) -> DataFrame:
    """Replace the catalog table ``schema.name``, kept under ``location``; return the stored table.

    Readers always see a whole table, and a stop mid-write leaves the previous one.
    """
    path = store(df, f"{location}/{name}", sort_by)
    name_table(df.sparkSession, schema, name, path, location)
    return df.sparkSession.read.parquet(path)


def replace_bucketed_table(df: DataFrame, schema: str, name: str, location: str, bucket_by: str,
                           sort_by: list[str], buckets: int | None = None,
                           complete: Callable[[DataFrame], DataFrame] | None = None,
                           dealt: bool = False) -> DataFrame:
    """Replace the catalog table ``schema.name`` by one bucketed by a column; return the stored table.

    Tables with the same number of buckets (the session's shuffle partitions unless given) join on
    that column without a shuffle. Rows are sorted within each bucket's files, so a filter on the
    first sort column still skips most blocks. A key with very many rows is written by several tasks.
    The name is briefly missing while it moves to the new files; frames read before keep the old ones.
    ``complete`` adds the columns that follow from others, after the rows were dealt out to the buckets.
    Rows that a join or grouping on the column has ``dealt`` out already are written without a shuffle.
    """
    spark, table = df.sparkSession, f"{schema}.{name}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path, written = f"{location}/{name}/{uuid.uuid4().hex[:12]}", f"{table}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
    rows = df if dealt else df.hint("rebalance", buckets, bucket_by)
    ((complete(rows) if complete else rows).write.bucketBy(buckets, bucket_by).sortBy(*sort_by)
     .option("path", path).option("compression", COMPRESSION).saveAsTable(written))
    free_name(spark, table)
    spark.sql(f"ALTER TABLE {written} RENAME TO {table}")
    return spark.table(table)


class RunTable:
    """A catalog table with one partition per run, at a folder that a later session can take up.

    ``stored`` names the table with the rows of all runs, and ``name`` the view on its state:
    all rows or, with a ``key``, the row of each key that is greatest in ``newest_by``. ``split_by``
    names a column with one value per key, by which the files of every run are bucketed.
    """

    RUN = "run"

    def __init__(self, spark: SparkSession, path: str, key: str | None = None, newest_by: str = RUN,
                 split_by: str | None = None):
        self.spark, self.path, self.key, self.newest_by = spark, path.rstrip("/"), key, newest_by
        self.split_by = split_by
        base = re.sub(r"\W+", "_", self.path.rsplit("/", 1)[-1]).lower()
        self.name = f"{STATE_SCHEMA}.{base}_{zlib.crc32(self.path.encode()):08x}"
        self.stored = f"{self.name}_runs"
        if not self.exists() and path_exists(spark, self.path):
            self._register(spark.read.parquet(self.path).drop(self.RUN).schema)
            spark.sql(f"ALTER TABLE {self.stored} RECOVER PARTITIONS")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.stored)

    def _register(self, columns: T.StructType, buckets: int | None = None) -> None:
        """Name the table and the view on its state."""
        names = [f"`{c}`" for c in columns.fieldNames()]
        typed = [f"{n} {f.dataType.simpleString()}" for n, f in zip(names, columns.fields)]
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {STATE_SCHEMA} "
                       f"LOCATION '{self.path.rsplit('/', 1)[0]}'")
        self.spark.sql(f"CREATE TABLE {self.stored} ({', '.join(typed)}, {self.RUN} int) USING parquet "
                       f"OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({self.RUN}) "
                       + (f"CLUSTERED BY (`{self.split_by}`) INTO {buckets} BUCKETS " if buckets else "")
                       + f"LOCATION '{self.path}'")
        keys = [f"`{k}`" for k in (self.split_by, self.key) if k]
        shown = [n if n in keys else f"max_by({n}, {self.newest_by}) AS {n}" for n in names] if self.key else names
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT {', '.join(shown)} FROM {self.stored}"
                       + (f" GROUP BY {', '.join(keys)}" if self.key else ""))

    def runs(self) -> list[int]:
        """The numbers of the completed runs, ascending."""
        if not self.exists():
            return []
        return sorted(int(r[0].split("=")[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.stored}").collect())

    def write(self, df: DataFrame, run: int | None = None) -> int:
        """Fill the partition of a run, the next one unless given; returns its number."""
        run = run or max(self.runs(), default=0) + 1
        if self.split_by:
            return self._write_split(df, run)
        (df.withColumn(self.RUN, F.lit(run)).write.mode("overwrite").partitionBy(self.RUN)
         .option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).parquet(self.path))
        if not self.exists():
            self._register(df.schema)
        self.spark.sql(f"ALTER TABLE {self.stored} ADD IF NOT EXISTS PARTITION ({self.RUN} = {run})")
        self.spark.catalog.refreshTable(self.stored)
        return run

    def _write_split(self, df: DataFrame, run: int) -> int:
        """Fill a run's partition through the catalog, which knows how its files are split.

        A folder taken up from another catalog stays as it is: its runs are read and written unsplit.
        """
        if not self.exists():
            self._register(df.schema, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        columns = [c for c in self.spark.table(self.stored).columns if c != self.RUN]
        self.spark.sql(f"INSERT OVERWRITE {self.stored} PARTITION ({self.RUN} = {run}) SELECT * FROM {{rows}}",
                       rows=df.select(*columns))
        # A run without rows is complete too.
        self.spark.sql(f"ALTER TABLE {self.stored} ADD IF NOT EXISTS PARTITION ({self.RUN} = {run})")
        self.spark.catalog.refreshTable(self.stored)
        return run

    def rows(self, upto: int | None = None) -> DataFrame | None:
        """The rows of all runs, or of those up to one, with the column ``run``."""
        if not self.exists():
            return None
        rows = self.spark.table(self.stored)
        return rows if upto is None else rows.where(F.col(self.RUN) <= upto)

    def read(self) -> DataFrame | None:
        """The table's state, or None before the first run."""
        return self.spark.table(self.name) if self.runs() else None

    def publish(self, schema: str, name: str, location: str) -> DataFrame:
        """Give the table's state the catalog name ``schema.name`` too, without storing it again.

        ``location`` is the folder of a new schema.
        """
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")
        free_name(self.spark, f"{schema}.{name}")
        self.spark.sql(f"CREATE VIEW {schema}.{name} AS SELECT * FROM {self.name}")
        return self.spark.table(f"{schema}.{name}")
