"""Incremental loads: keyed upsert with a cursor, insert-only append, schema-change refusal.

Each function computes the next state (or the rows to add) as a DataFrame; storing it is left
to ``starloom.operators.storage``, so a load is always "read state, compute, commit".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import packed_key, unpacked_key
from starloom.sources.raw import schema_differences


class SchemaChangeError(ValueError):
    """A batch's columns or types differ from the target's."""


class DuplicateKeyError(ValueError):
    """A batch holds a key more than once."""


def refuse_schema_change(target: DataFrame | None, batch: DataFrame) -> None:
    """Raise SchemaChangeError unless the batch has exactly the target's columns and types."""
    if target is None:
        return
    problems = schema_differences(batch.schema, target.schema)
    if problems:
        raise SchemaChangeError("; ".join(problems))


def refuse_duplicate_keys(batch: DataFrame, key: list[str] | str) -> None:
    """Raise DuplicateKeyError if any key occurs twice in the batch (one aggregation)."""
    keys = [key] if isinstance(key, str) else list(key)
    text = {f.name for f in batch.schema.fields if isinstance(f.dataType, T.StringType)}
    repeated = (batch.groupBy(*[packed_key(k).alias(k) if k in text else F.col(k) for k in keys]).count()
                .filter(F.col("count") > 1)
                .select(*[unpacked_key(k).alias(k) if k in text else F.col(k) for k in keys]).limit(1))
    found = repeated.collect()
    if found:
        raise DuplicateKeyError(f"key {found[0].asDict()} occurs more than once in the batch")


def cursor_value(target: DataFrame, cursor: str):
    """The greatest cursor value already loaded: one scalar, computed by Spark."""
    return target.agg(F.max(cursor)).first()[0]


def insert_new_rows(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Rows of the batch whose key is not in the target yet: the rows an append adds.

    Existing rows never change; a batch offered twice adds nothing the second time.
    """
    refuse_schema_change(target, batch)
    if target is None:
        return batch
    return batch.join(target.select(key), key, "left_anti")
