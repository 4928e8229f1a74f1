"""Model contracts: declared column names, types and string widths, checked before a write.

Names and types must match exactly or the model is refused. String widths cannot be
enforced by a cast, so they are measured in one distributed pass and reported.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.raw import schema_differences


class ContractError(ValueError):
    """A model's columns or types differ from its contract."""


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def spark_type(name: str) -> T.DataType:
    """Spark type of a declared type name such as 'bigint' or 'decimal(12,2)'."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    max_length: int | None = None


@dataclass(frozen=True)
class Contract:
    model: str
    columns: tuple[Column, ...]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.dtype), True)
                             for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _c(spec: str) -> Column:
    """Parse 'name type' or 'name type width'."""
    parts = spec.split()
    return Column(parts[0], parts[1], int(parts[2]) if len(parts) > 2 else None)


def _contract(model: str, *specs: str) -> Contract:
    return Contract(model, tuple(_c(s) for s in specs))


_PART_SUPPLIER_SHARED = (
    "part_supplier_key string 32", "part_key bigint", "part_name string 55",
    "manufacturer string 25", "brand string 10", "part_type string 25", "part_size bigint",
)
_PART_SUPPLIER_SUPPLIER = (
    "retail_price decimal(12,2)", "supplier_key bigint", "supplier_name string 25",
    "supplier_address string 40", "phone_number string 15", "account_balance decimal(12,2)",
    "nation_key bigint", "available_quantity bigint", "cost decimal(12,2)",
)

# Declared contracts of the published models: column, Spark type and, for strings, width.
CONTRACTS: dict[str, Contract] = {
    "int_part_suppliers_v1": _contract(
        "int_part_suppliers_v1", *_PART_SUPPLIER_SHARED, "container string 10",
        *_PART_SUPPLIER_SUPPLIER),
    "int_part_suppliers_v2": _contract(
        "int_part_suppliers_v2", *_PART_SUPPLIER_SHARED, *_PART_SUPPLIER_SUPPLIER,
        "total_inventory_value decimal(38,2)", "supply_margin decimal(13,2)",
        "stock_status string 12"),
    "dim_customers": _contract(
        "dim_customers", "customer_key bigint", "name string 25", "address string 40",
        "nation string 25", "region string 25", "phone_number string 15",
        "account_balance decimal(12,2)", "market_segment string 10",
        "lifetime_value decimal(24,2)", "tier_name string", "is_high_value string 1",
        "is_mid_value string 1", "is_low_value string 1"),
    "dim_suppliers": _contract(
        "dim_suppliers", "supplier_key bigint", "supplier_name string 25",
        "supplier_address string 40", "nation string 25", "region string 25",
        "phone_number string 15", "account_balance decimal(12,2)"),
    "fct_orders": _contract(
        "fct_orders", "order_key bigint", "order_date date", "order_time timestamp_ntz",
        "customer_key bigint", "status_code string 1", "status_label string 9",
        "priority_code string 15", "priority_label string", "is_high_priority boolean",
        "clerk_name string 15", "ship_priority bigint", "order_count int", "return_count bigint",
        "gross_item_sales_amount decimal(28,2)", "item_discount_amount decimal(28,3)",
        "item_tax_amount decimal(28,3)", "net_item_sales_amount decimal(28,3)"),
    "fct_order_items": _contract(
        "fct_order_items", "order_item_key string 32", "order_key bigint", "order_date date",
        "customer_key bigint", "part_key bigint", "supplier_key bigint",
        "order_item_status_code string", "is_return boolean", "line_number bigint",
        "ship_date date", "commit_date date", "receipt_date date", "ship_mode string 10",
        "supplier_cost decimal(12,2)", "base_price decimal(16,3)",
        "discount_percentage decimal(12,2)", "discounted_price decimal(16,3)",
        "tax_rate decimal(12,2)", "nation_key bigint", "order_item_count int", "quantity bigint",
        "gross_item_sales_amount decimal(12,2)", "item_discount_amount decimal(16,3)",
        "item_tax_amount decimal(16,3)", "net_item_sales_amount decimal(16,3)",
        "discounted_item_sales_amount decimal(16,3)"),
}
CONTRACTS["int_part_suppliers"] = CONTRACTS["int_part_suppliers_v2"]

VIOLATION_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("check", T.StringType()), T.StructField("detail", T.StringType()),
    T.StructField("n_records", T.LongType()),
])


def structure_problems(df: DataFrame, contract: Contract) -> list[tuple[str, str, str]]:
    """(column, check, detail) for every missing, extra or mistyped column."""
    problems = []
    for text in schema_differences(df.schema, contract.schema):
        column = text.split()[1] if text.startswith("column ") else text.split()[-1]
        check = "type" if text.startswith("column ") else text.split()[0] + "_column"
        problems.append((column, check, text))
    return problems


def width_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per width-limited column: how many values are longer than declared.

    All columns are measured in a single aggregation over the model.
    """
    limited = [c for c in contract.columns if c.max_length and c.name in df.columns]
    if not limited:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    counts = df.agg(*[F.count_if(F.length(c.name) > c.max_length).alias(c.name) for c in limited])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c.name).alias("column_name"),
                 F.lit(f"longer than {c.max_length} characters").alias("detail"),
                 F.col(c.name).cast("bigint").alias("n_records")) for c in limited])).alias("v"))
    return stacked.select(F.lit(contract.model).alias("model_name"), "v.column_name",
                          F.lit("width").alias("check"), "v.detail", "v.n_records")


def contract_violations(df: DataFrame, contract: Contract) -> DataFrame:
    """Every violation of a contract: structure problems, then overlong strings (if any)."""
    spark: SparkSession = df.sparkSession
    rows = [(contract.model, col, check, detail, None)
            for col, check, detail in structure_problems(df, contract)]
    structure = spark.createDataFrame(rows, VIOLATION_SCHEMA)
    widths = width_counts(df, contract).filter(F.col("n_records") > 0)
    return structure.unionByName(widths)


def enforce_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """The model in contract column order; raises ContractError on a structure problem."""
    problems = structure_problems(df, contract)
    if problems:
        raise ContractError(f"{contract.model}: " + "; ".join(p[2] for p in problems))
    return df.select(*contract.names)


def all_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Violations of every contracted model given, stacked."""
    frames = [contract_violations(df, CONTRACTS[name]) for name, df in models.items()]
    return reduce(DataFrame.unionByName, frames)
