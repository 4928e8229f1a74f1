"""Near-duplicates by MinHash: documents whose sets of word shingles overlap enough.

Every document gets a signature. Each of its coordinates joins the smallest values of four hash
functions, so that documents which share only a common passage seldom agree in one. Documents are
posted under each coordinate and value. The search counts collisions as a threshold join does:
two signatures with enough of them also meet under one of the rarer postings of each (prefix),
so the longest lists of a document are never opened (skip). Under the postings left, pairs with
enough collisions are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.simhash import LOWER
from starloom.session import new_run_dir

# With these, a pair of similarity 0.85 has too few collisions once in about 30 million cases.
COORDINATES, ROWS, COLLISIONS = 32, 4, 3
_multipliers = np.random.default_rng(42).integers(0, 1 << 63, (COORDINATES * ROWS, 1), "uint64") * np.uint64(2) \
    + np.uint64(1)


def shingle_hashes(text: str | None, width: int = 3) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles; words are lower-cased (A-Z).

    Fewer words than ``width`` make one shingle of all of them; a text without words has none.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, "uint64")
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - width + 1].tolist()
    return np.unique(np.array([xxh64_intdigest(joined[a:b]) for a, b in
                               zip(starts, (ends[width - 1:] - 1).tolist())], "uint64"))


def signature(hashes: np.ndarray) -> np.ndarray:
    """One signed 64-bit number per coordinate, for a set with at least one hash."""
    lowest = np.full(len(_multipliers), np.iinfo("uint64").max, "uint64")
    for at in range(0, len(hashes), 2048):
        np.minimum(lowest, (hashes[at:at + 2048] * _multipliers).min(1), out=lowest)
    joined = np.arange(COORDINATES, dtype="uint64")
    for part in lowest.reshape(COORDINATES, ROWS).T:
        joined = (joined ^ part) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    return joined.view("int64")


def signatures(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a digest of the set) and ``signature`` of each text."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                hashes = shingle_hashes(text, width)
                rows.append((len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(),
                             signature(hashes) if len(hashes) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "content", "signature"])

    made = F.pandas_udf(run, "n_shingles bigint, content binary, signature array<bigint>")
    return docs.select("doc_id", made.asNondeterministic()("text").alias("made")).select("doc_id", "made.*")


def candidate_lists(nodes: DataFrame) -> DataFrame:
    """``key``, ``node``, ``parts``: which nodes to compare under which posting.

    Postings held by one node are left out, as are nodes with fewer than COLLISIONS others. Of the
    rest each node keeps all but its COLLISIONS - 1 longest, and of postings that end up with the
    same members one stays. ``parts`` says into how many blocks to cut a long list.
    """
    spark, base = nodes.sparkSession, new_run_dir(nodes.sparkSession, "postings")
    posted = nodes.select("node", "n_shingles", F.explode("signature").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    ordered = F.sort_array(F.collect_list(F.struct("n", "key")))
    (posted.join(shared, "key").groupBy("node", "n_shingles").agg(ordered.alias("lists"))
     .where(F.size("lists") >= COLLISIONS)
     .select("node", "n_shingles", F.explode(F.slice("lists", 1, F.size("lists") - COLLISIONS + 1)).alias("list"))
     .select("node", "n_shingles", "list.key").write.parquet(f"{base}/kept"))
    kept = spark.read.parquet(f"{base}/kept")
    members = kept.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("a"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"), F.sum("n_shingles").alias("size")).where("n > 1")
    parts = F.greatest(F.ceil(F.col("n") / 1024), F.ceil(F.col("size") / (1 << 20))).cast("int")
    chosen = members.groupBy("n", "a", "b").agg(F.min("key").alias("key"), F.max(parts).alias("parts"))
    return kept.join(chosen.select("key", "parts"), "key").select("key", "node", "parts")


def similar_pairs(shingles: list[np.ndarray], signed: np.ndarray, block: np.ndarray,
                  percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of sets whose similarity is at least ``percent``.

    If there are two blocks, pairs within one are left to another call.
    """
    sizes = np.array([len(s) for s in shingles])
    codes = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    group, links, marked = np.arange(len(sizes)), [], np.zeros(codes.max() + 1, "int64")
    across = len(np.unique(block)) > 1
    for a in range(len(sizes) - 1):
        open_ = (group != group[a]) & (np.arange(len(sizes)) > a)
        open_ &= 100 * np.minimum(sizes, sizes[a]) >= percent * np.maximum(sizes, sizes[a])
        if across:
            open_ &= block != block[a]
        if open_.any():
            open_ &= (signed == signed[a]).sum(1) >= COLLISIONS
        if not open_.any():
            continue
        own = codes[starts[a]:starts[a] + sizes[a]]
        marked[own] = 1
        both = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        for b in np.flatnonzero(open_ & (100 * both >= percent * (sizes + sizes[a] - both))):
            if group[b] != group[a]:
                group[group == group[b]] = group[a]
                links.append((a, int(b)))
    return links


def _compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        links = similar_pairs([np.frombuffer(s, "uint64") for s in table["shingles"].to_pylist()],
                              np.array(table["signature"].to_pylist()), table["block"].to_numpy(), percent)
        node = table["node"]
        return pa.table({"a": node.take(pa.array([a for a, _ in links], pa.int64())),
                         "b": node.take(pa.array([b for _, b in links], pa.int64()))})

    return compare


def similar_sets(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` whose sets have a similarity of at least ``percent``.

    The sets are made again from the texts, for the nodes on a list only. A long list is cut into
    blocks and every two blocks meet in a task of their own.
    """
    spark, base = nodes.sparkSession, new_run_dir(nodes.sparkSession, "candidates")
    candidate_lists(nodes).write.parquet(f"{base}/lists")
    lists = spark.read.parquet(f"{base}/lists")

    @F.pandas_udf("binary")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, width).tobytes() for t in texts], dtype=object)

    listed = nodes.join(lists.select("node").distinct(), "node", "left_semi").select("node", "signature")
    (docs.select(F.col("doc_id").alias("node"), "text").join(listed, "node")
     .select("node", "signature", shingles.asNondeterministic()("text").alias("shingles"))
     .write.parquet(f"{base}/sets"))
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (lists.withColumn("block", block).withColumn("other", other)
             .select("key", "node", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    node_type = nodes.schema["node"].dataType.simpleString()
    return (dealt.join(spark.read.parquet(f"{base}/sets"), "node").groupBy("key", "low", "high")
            .applyInArrow(_compare(percent), f"a {node_type}, b {node_type}"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Documents link when their shingle sets overlap in at least ``percent`` of their union;
    ``component_id`` is the smallest id reachable over links, the document's own included, and
    that document is kept. Equal sets are one node of the graph, whatever their number. A text
    without words, or null, links with nothing. Other columns of ``docs`` are not read.
    """
    path = new_run_dir(docs.sparkSession, "signatures")
    signatures(docs, width).write.parquet(path)
    signed = docs.sparkSession.read.parquet(path)
    nodes = (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("content")
             .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                  F.first("signature").alias("signature")))
    groups = connected_components(similar_sets(docs, nodes.drop("content"), width, percent))
    named = (nodes.select("content", "node").join(groups, "node", "left")
             .select("content", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (signed.join(named, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
