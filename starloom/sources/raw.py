"""Declared schemas of the raw order data and a reader that refuses files that differ."""

from __future__ import annotations

import json
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.footers import read_footers

MONEY = T.DecimalType(12, 2)
ORDER_MONEY = T.DecimalType(15, 2)
LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_ORDER_VALUES = (
    ("o_orderkey", LONG), ("o_custkey", LONG), ("o_orderstatus", STR),
    ("o_totalprice", ORDER_MONEY), ("o_orderdate", DATE), ("o_ordertime", TS),
    ("o_orderpriority", STR), ("o_clerk", STR), ("o_shippriority", LONG), ("o_comment", STR),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_region": _schema(("r_regionkey", LONG), ("r_name", STR), ("r_comment", STR),
                          ("loaded_at", TS)),
    "raw_nation": _schema(("n_nationkey", LONG), ("n_name", STR), ("n_regionkey", LONG),
                          ("n_comment", STR), ("loaded_at", TS)),
    "raw_customer": _schema(("c_custkey", LONG), ("c_name", STR), ("c_address", STR),
                            ("c_nationkey", LONG), ("c_phone", STR), ("c_acctbal", MONEY),
                            ("c_mktsegment", STR), ("c_comment", STR)),
    "raw_supplier": _schema(("s_suppkey", LONG), ("s_name", STR), ("s_address", STR),
                            ("s_nationkey", LONG), ("s_phone", STR), ("s_acctbal", MONEY),
                            ("s_comment", STR), ("loaded_at", TS)),
    "raw_part": _schema(("p_partkey", LONG), ("p_name", STR), ("p_mfgr", STR), ("p_brand", STR),
                        ("p_type", STR), ("p_size", LONG), ("p_container", STR),
                        ("p_retailprice", MONEY), ("p_comment", STR), ("loaded_at", TS)),
    "raw_partsupp": _schema(("ps_partkey", LONG), ("ps_suppkey", LONG), ("ps_availqty", LONG),
                            ("ps_supplycost", MONEY), ("ps_comment", STR), ("loaded_at", TS)),
    "raw_orders": _schema(*_ORDER_VALUES, ("loaded_at", TS)),
    "raw_lineitem": _schema(("l_orderkey", LONG), ("l_partkey", LONG), ("l_suppkey", LONG),
                            ("l_linenumber", INT), ("l_quantity", MONEY),
                            ("l_extendedprice", MONEY), ("l_discount", MONEY), ("l_tax", MONEY),
                            ("l_returnflag", STR), ("l_linestatus", STR), ("l_shipdate", DATE),
                            ("l_commitdate", DATE), ("l_receiptdate", DATE),
                            ("l_shipinstruct", STR), ("l_shipmode", STR), ("l_comment", STR),
                            ("loaded_at", TS)),
    "order_revisions": _schema(("revision_id", LONG), ("op", STR), ("changed_at", TS),
                               *_ORDER_VALUES),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Source names used by freshness checks, mapped to their raw tables.
SOURCE_TABLES = {
    "region": "raw_region", "nation": "raw_nation", "customer": "raw_customer",
    "supplier": "raw_supplier", "part": "raw_part", "partsupp": "raw_partsupp",
    "orders": "raw_orders", "lineitem": "raw_lineitem",
}


class SchemaMismatchError(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between two schemas, by column name and type."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = [f"missing column {n}" for n in want if n not in have]
    problems += [f"unexpected column {n}" for n in have if n not in want]
    problems += [f"column {n} is {have[n].simpleString()}, declared {want[n].simpleString()}"
                 for n in want if n in have and have[n] != want[n]]
    return problems


def raw_files(spark: SparkSession, location: str, name: str) -> list[str]:
    """The files of a raw table, listed without opening any."""
    return list(spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(location, name)).inputFiles())


def check_every_file(spark: SparkSession, location: str, names=RAW_TABLES) -> None:
    """Refuse tables if any of their files differs from the declared schema.

    Reading a folder takes the columns from one file and fills what another lacks with nulls, so
    every footer counts. One job reads them all; only the different schemas reach the driver, each
    with one file that has it. Files that the job can't open are read through Spark, several at a time.
    """
    footers = read_footers(spark, {name: raw_files(spark, location, name) for name in names}).cache()
    try:
        found = [(r.table, r.file, T.StructType.fromJson(json.loads(r.schema))) for r in
                 footers.filter("schema IS NOT NULL").groupBy("table", "schema")
                 .agg(F.min("file").alias("file")).collect()]
        unread = footers.filter("schema IS NULL").select("table", "file").collect()
    finally:
        footers.unpersist()
    with ThreadPool(16) as pool:
        found += pool.map(lambda r: (r.table, r.file, spark.read.parquet(r.file).schema), unread)
    problems = [f"{file}: {p}" for name, file, schema in sorted(found, key=lambda f: f[:2])
                for p in schema_differences(schema, RAW_SCHEMAS[name])]
    if problems:
        raise SchemaMismatchError("; ".join(problems[:20]))


def read_raw(spark: SparkSession, location: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``check`` the columns and types Spark finds are compared with the declaration first, and
    a difference is refused rather than silently cast. Landing checks every file of a folder.
    """
    declared = RAW_SCHEMAS[name]
    path = table_path(location, name)
    if not check:
        return spark.read.schema(declared).parquet(path)
    df = spark.read.parquet(path)
    problems = schema_differences(df.schema, declared)
    if problems:
        raise SchemaMismatchError(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def load_raw_sources(spark: SparkSession, location: str, names=RAW_TABLES,
                     check: bool = True) -> dict[str, DataFrame]:
    """All raw tables of a folder, keyed by table name."""
    return {name: read_raw(spark, location, name, check) for name in names}
