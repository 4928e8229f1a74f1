"""Pack tokenized documents into training sequences of a fixed length.

Each group of pieces is packed best-fit decreasing, and dual-feasible functions give a lower
bound on the sequences the group needs. A group that meets its bound is done. A group with a
gap gives up its unfilled sequences: their pieces are exchanged with those of other groups and
packed again. Only piece lengths move between tasks while packing; token ids join their places
once at the end.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.names import free_name
from starloom.session import new_run_dir

# How the byte-level vocabularies cut a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

PIECES = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())]))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from text to token ids.

    The look-ahead in the split pattern only matters where two white-space characters meet;
    texts without such a place take the pattern without it, which scans much faster.
    """
    import tiktoken

    full, plain = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                     special_tokens={}).encode_ordinary
                   for pattern in (SPLIT_PATTERN, SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")))
    meeting = re.compile(r"[\s\x85]{2}")
    return lambda text: (full if meeting.search(text) else plain)(text)


def token_pieces(docs: DataFrame, ranks_path: str, text: str = "text", capacity: int = 2048,
                 separator: int = 0, id_type: str = "<u4") -> DataFrame:
    """One row per piece of each document, with all its other columns.

    Adds ``piece``, ``start`` (ids of the document before it), ``length`` and ``ids`` (unsigned
    little-endian 32-bit token ids, or another numpy ``id_type``). Every document ends with the
    ``separator`` id, so a null or empty text is one piece of one id. Only documents longer than
    ``capacity`` are cut; their first piece takes the remainder. Columns of these names in
    ``docs`` are replaced.
    """
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encoder(read_ranks(ranks_path))
        for batch in texts:
            out = []
            for value in batch:
                ids = np.array([*encode(value or ""), separator], dtype=id_type)
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] \
                    if len(ids) > capacity else [0, len(ids)]
                out.append([{"piece": k, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                            for k, (a, b) in enumerate(zip(edges, edges[1:]))])
            yield pd.Series(out)

    # Nondeterministic only in name: it keeps the planner from running the encoder twice.
    pieces = F.pandas_udf(cut, PIECES).asNondeterministic()(F.col(text))
    kept = [c for c in docs.columns if c not in ("piece", "start", "length", "ids")]
    return docs.select(*kept, F.inline(pieces))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there."""
    bins, offsets = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of rooms: some bin has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The most bins that any of two families of dual-feasible functions proves necessary.

    The first family rounds items above ``capacity - t`` up to a full bin and those below ``t``
    down to nothing, for every t up to half a bin; t = 0 is the plain volume bound. The second
    rounds each item to multiples of 1/k.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    below = np.concatenate([[0], np.cumsum(counts)])  # below[s]: items shorter than s
    volume = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    t = np.arange(capacity // 2 + 1)
    full = below[-1] - below[capacity - t + 1]
    between = volume[capacity - t + 1] - volume[t]
    best = int((-(-(full * capacity + between) // capacity)).max())
    sizes = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = sizes * (k + 1)
        exact = scaled % capacity == 0
        # In units of 1 / (k * capacity) of a bin, so that the sum stays in whole numbers.
        worth = np.where(exact, sizes * k, scaled // capacity * capacity)
        best = max(best, int(-(-(counts * worth).sum() // (k * capacity))))
    return best


def pack(pieces: DataFrame, capacity: int = 2048, group_rows: int = 20_000,
         rounds: int = 4) -> DataFrame:
    """Place rows with a ``length`` of 1 to ``capacity`` into as few sequences as possible.

    Adds ``sequence_id`` (any numbers) and ``offset`` (gapless from 0 within a sequence);
    columns of these names are replaced. All rows come back. Groups hold about ``group_rows``
    rows whatever the input size. After each round, groups above their lower bound hand on all
    sequences with room; groups at the bound hand on only their emptiest one, so that the
    leftovers of many groups fill up together. The last round keeps what it packs.
    """
    base = f"{new_run_dir(pieces.sparkSession, 'packing')}"
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    left = pieces.select(*columns)
    group, reopened = free_name(left, "group"), free_name(left, "open")
    schema = T.StructType([*left.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()),
                           T.StructField(reopened, T.BooleanType())])
    closed = None
    rows = left.count()
    for step in range(rounds):
        groups = -(-rows // group_rows) or 1
        last = step == rounds - 1 or groups == 1
        # By content, so that a task that is run again deals the same rows to each group.
        dealt = left.withColumn(group, F.pmod(F.xxhash64(F.lit(step), *_plain(left)), F.lit(groups)))
        path = f"{base}/{step}"
        dealt.groupBy(group).applyInArrow(_place(capacity, step, last, group, reopened),
                                          schema).write.parquet(path)
        done = left.sparkSession.read.schema(schema).parquet(path)
        part = done.where(~F.col(reopened)).drop(reopened)
        closed = part if closed is None else closed.unionByName(part)
        left = done.where(reopened).select(*columns)
        rows = 0 if last else left.count()
        if not rows:
            break
    return closed


def _place(capacity: int, step: int, last: bool, group: str, reopened: str) -> Callable[[pa.Table], pa.Table]:
    """Packs one group and marks the pieces that go to the next round."""
    def place(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy().astype("int64")
        bins, offsets = best_fit_decreasing(lengths, capacity)
        room = capacity - np.bincount(bins, weights=lengths).astype("int64")
        if last:
            again = np.zeros(len(room), bool)
        elif len(room) > bin_lower_bound(lengths, capacity):
            again = room > 0
        else:
            again = (np.arange(len(room)) == room.argmax()) & (room > 0)
        sequence = (step << 56) + (table[group][0].as_py() << 24) + bins
        return (table.drop_columns([group]).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offsets))
                .append_column(reopened, pa.array(again[bins])))

    return place


def _plain(rows: DataFrame) -> list:
    """Columns that can be hashed."""
    return [F.col(f"`{f.name}`") for f in rows.schema.fields
            if not isinstance(f.dataType, (T.MapType, T.VariantType))]


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that still carry their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))


def _ranks_path(given: str | None) -> str:
    return given or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_tokens(docs: DataFrame, ranks_path: str | None = None, capacity: int = 2048) -> DataFrame:
    """The token ids of every piece of each document and their place in a training sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``;
    ``sequences`` puts the ids of each sequence together. Documents are tokenized once.
    """
    spark, path = docs.sparkSession, f"{new_run_dir(docs.sparkSession, 'pieces')}"
    ranks_path = _ranks_path(ranks_path)
    # Ids that fit 16 bits are stored and shuffled so, and widened at the end.
    narrow = max(read_ranks(ranks_path).values()) < 1 << 16
    # Numbered by row, since ids of documents may be null or repeated.
    (token_pieces(docs.select("doc_id", "text"), ranks_path, capacity=capacity,
                  id_type="<u2" if narrow else "<u4")
     .drop("text").withColumn("row", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    pieces = spark.read.parquet(path)
    places = pack(pieces.select("row", "length"), capacity).drop("length")
    placed = pieces.join(places, "row").drop("row")
    if narrow:
        wide = F.unhex(F.regexp_replace(F.hex("ids"), "(.{4})", "$1" + "0000"))
        placed = placed.withColumn("ids", wide)
    return placed


def packed_documents(docs: DataFrame, ranks_path: str | None = None,
                     capacity: int = 2048) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids.

    Documents are tokenized once; the piece table written here holds no ids.
    """
    path = f"{new_run_dir(docs.sparkSession, 'pieces')}"
    (token_pieces(docs.select("doc_id", "text"), _ranks_path(ranks_path), capacity=capacity)
     .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
     .write.parquet(path))
    return pack(docs.sparkSession.read.parquet(path), capacity)
