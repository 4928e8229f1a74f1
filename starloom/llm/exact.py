"""Exact duplicates by Grace hashing: equal texts are found by comparing complete contents.

Each map task first folds the copies it sees into one record, so a text that fills a third of
the corpus reaches the shuffle once per task. Each reduce task then fills an in-memory table up
to a limit; contents that no longer fit go to spill files by the next byte of their digest, and
every file is treated the same way until its contents fit.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
FAN_OUT = 16


def normalised(text: str | None) -> bytes:
    """The text in UTF-8 without ASCII white space; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def _better(a: tuple, b: tuple) -> tuple:
    """The record that stays: most characters, then smallest id; a null id comes last."""
    rank = lambda x: (-x[0], x[1] is None, x[1] if x[1] is not None else 0)
    return a if rank(a) <= rank(b) else b


def _fold(table: dict, content: bytes, count: int, best: tuple) -> bool:
    """Add a record to its content's entry; False if there is none.

    A dict is an open-addressing table that compares whole keys when their hashes agree.
    """
    entry = table.get(content)
    if entry is None:
        return False
    table[content] = (entry[0] + count, _better(entry[1], best))
    return True


def grace_groups(records: Iterable[tuple[bytes, int, tuple]], memory_bytes: int,
                 level: int = 0) -> Iterator[tuple[bytes, int, tuple]]:
    """Merge (content, count, best) records of equal content within bounded memory.

    The spill files are nameless scratch of the running task; a task that is run again makes
    its own.
    """
    table: dict[bytes, tuple] = {}
    held, spills = 0, {}
    for content, count, best in records:
        if _fold(table, content, count, best):
            continue
        # Once one content was turned away, later new ones must follow it.
        if not spills and (held + len(content) <= memory_bytes or not table):
            table[content] = (count, best)
            held += len(content) + 200
        else:
            digit = hashlib.blake2b(content, digest_size=1, salt=level.to_bytes(8, "big")).digest()[0]
            digit %= FAN_OUT
            if digit not in spills:
                spills[digit] = tempfile.TemporaryFile()
            pickle.dump((content, count, best), spills[digit])
    for content, (count, best) in table.items():
        yield content, count, best
    table.clear()
    for spill in spills.values():
        with spill:
            spill.seek(0)
            yield from grace_groups(_read_back(spill), memory_bytes, level + 1)


def _read_back(spill) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(spill)
        except EOFError:
            return


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 map_memory: int = 32 << 20, reduce_memory: int = 64 << 20) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and which row stays.

    Texts are equal when identical after removing ASCII white space; null counts as empty. The
    row with the most characters stays, then the smallest id. Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. No other column of
    ``docs`` is read. An empty table gives an empty result.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("binary")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(normalised(t)).digest() for t in texts], dtype=object)

    # Nondeterministic only in name: else the join's null filter would run it a second time.
    digest = digest.asNondeterministic()
    record = f"digest binary, content binary, n bigint, chars bigint, doc_id {id_type}"

    def records_to_arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, t) for column, t in zip(zip(*rows), schema.types)], schema=schema)

    def fold_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, tuple] = {}
        held, schema = 0, None

        def flush() -> Iterator[pa.RecordBatch]:
            rows = [(hashlib.sha256(c).digest(), c, n, *best) for c, (n, best) in table.items()]
            table.clear()
            if rows:
                yield records_to_arrow(rows, schema)

        for batch in batches:
            schema = pa.schema([("digest", pa.binary()), ("content", pa.binary()),
                                ("n", pa.int64()), ("chars", pa.int64()),
                                ("doc_id", batch.schema.field("doc_id").type)])
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                value = value.as_py()
                content, best = normalised(value), (len(value or ""), key)
                if not _fold(table, content, 1, best):
                    table[content] = (1, best)
                    held += len(content) + 200
                    if held > map_memory:
                        yield from flush()
                        held = 0
        yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []

        def records() -> Iterator[tuple]:
            for batch in batches:
                seen[:] = [batch.schema.field("doc_id").type]
                for row in zip(*(batch[c] for c in ("content", "n", "chars", "doc_id"))):
                    content, n, chars, key = (x.as_py() for x in row)
                    yield content, n, (chars, key)

        rows: list[tuple] = []

        def out() -> pa.RecordBatch:
            schema = pa.schema([("digest", pa.binary()), ("group_size", pa.int64()),
                                ("keep_id", seen[0])])
            return records_to_arrow(rows, schema)

        for content, n, best in grace_groups(records(), reduce_memory):
            rows.append((hashlib.sha256(content).digest(), n, best[1]))
            if len(rows) == 10_000:
                yield out()
                rows = []
        if rows:
            yield out()

    groups = (plain.mapInArrow(fold_map_side, record).repartition("digest")
              .mapInArrow(merge, f"digest binary, group_size bigint, keep_id {id_type}"))
    return (plain.select("doc_id", digest("text").alias("digest")).join(groups, "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row keeps; rows without an id stay."""
    dropped = exact_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
