"""Near-duplicates by SimHash fingerprints that differ in few bits.

Candidates come from the pigeonring principle: cut two 64-bit fingerprints into m segments laid
in a ring. If they differ in at most d bits, some run of segments exists whose first l segments
together differ in at most l * d / m bits, for every l. While l * d / m is under one those
segments must be equal, which makes them a join key; the longer prefixes of the run then prune
candidates before the full distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.session import new_run_dir

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, width: int = 3, seed: int = 42) -> int:
    """64-bit SimHash over all ``width``-word shingles, as a signed integer.

    Words are separated by ASCII white space, A-Z lower-cased. Fewer words than ``width`` make
    one shingle of all of them; no word at all gives zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - width + 1].tolist()
    ends = (ends[width - 1:] - 1).tolist()
    set_bits, n = np.zeros(64, "int64"), len(starts)
    for at in range(0, n, 100_000):
        hashes = np.array([xxh64_intdigest(joined[a:b], seed)
                           for a, b in zip(starts[at:at + 100_000], ends[at:at + 100_000])], ">u8")
        set_bits += np.unpackbits(hashes.view("uint8").reshape(-1, 8), axis=1).sum(0, dtype="int64")
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint",
                 width: int = 3) -> DataFrame:
    """Add each whole text's fingerprint as a long."""
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, width) for t in batch], dtype="int64")

    return docs.withColumn(output, F.pandas_udf(run, "bigint").asNondeterministic()(F.col(text)))


def ring_pairs(values: np.ndarray, a: np.ndarray, b: np.ndarray, start: np.ndarray, segments: int,
               distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the pairs of positions (a, b), those whose fingerprints are within ``distance`` bits.

    Each pair's run begins at its ``start``; pairs are dropped at the first prefix of the run
    that differs in too many bits.
    """
    step = 64 // segments
    spent = np.zeros(len(a), "int64")
    for length in range(segments):
        shift = (64 - step * ((start + length) % segments + 1)).astype("uint64")
        differing = ((values[a] ^ values[b]) >> shift) & np.uint64(2 ** step - 1)
        spent = spent + np.bitwise_count(differing)
        near = spent <= (length + 1) * distance // segments
        a, b, start, spent = a[near], b[near], start[near], spent[near]
    return a, b


def ring_links(values: np.ndarray, sizes: np.ndarray, starts: np.ndarray, segments: int, distance: int,
               at_once: int = 1 << 20) -> list[tuple[int, int]]:
    """Pairs of positions in ``values`` that belong to one group and are within ``distance`` bits.

    Groups follow each other in ``values``: ``sizes`` has their lengths and ``starts`` where their
    runs begin. Groups of one size are compared together, about ``at_once`` pairs at a time. Of the
    links within a group only a spanning forest comes back.
    """
    values, first = values.view("uint64"), np.cumsum(sizes) - sizes
    root: dict[int, int] = {}
    links = []

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    for size in np.unique(sizes):
        a, b = np.triu_indices(size, 1)
        groups = np.flatnonzero(sizes == size)
        step = max(1, at_once // max(1, len(a)))
        for k in range(0, len(groups), step):
            some = groups[k:k + step]
            near = ring_pairs(values, np.add.outer(first[some], a).ravel(), np.add.outer(first[some], b).ravel(),
                              np.repeat(starts[some], len(a)), segments, distance)
            for x, y in zip(*(side.tolist() for side in near)):
                x, y = find(x), find(y)
                if x != y:
                    root[y] = x
                    links.append((x, y))
    return links


def fingerprint_links(nodes: DataFrame, distance: int = 2, segments: int = 16,
                      crowd: int = 128) -> DataFrame:
    """Edges (a, b) that connect all ``node`` ids whose ``fingerprint`` is within ``distance``.

    ``nodes`` has one row per distinct fingerprint. Join keys shared by up to ``crowd``
    fingerprints are compared pair by pair inside the key. Fingerprints under more crowded keys
    are linked without pairs: two of them are within ``distance`` bits exactly when flipping up
    to half of it in one and the rest in the other makes them equal, so each joins the smallest
    node of every such flipped value. For a single bit, only one of the two is flipped.
    """
    if distance not in (1, 2):
        raise ValueError("crowded keys are linked for one or two differing bits")
    step, fixed = 64 // segments, -(-segments // distance) - 1
    mask = (1 << step * fixed) - 1
    # Rotating the ring by ``start`` segments brings the run's segments to the top bits.
    turned = lambda k: (F.shiftleft("fingerprint", step * k).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - step * k)) if k else F.col("fingerprint"))
    keyed = nodes.select("node", "fingerprint", F.explode(F.array(*[
        F.struct(F.lit(k).alias("start"),
                 F.shiftrightunsigned(turned(k), 64 - step * fixed).bitwiseAND(F.lit(mask)).alias("key"))
        for k in range(segments)])).alias("run")).select("node", "fingerprint", "run.*")
    shared = keyed.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    path = new_run_dir(nodes.sparkSession, "candidates")
    keyed.join(shared, ["start", "key"]).write.parquet(path)
    candidates = nodes.sparkSession.read.parquet(path)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                ids, values = np.concatenate(batch["nodes"]), np.concatenate(batch["fingerprints"])
                links = ring_links(values, batch["nodes"].map(len).to_numpy(), batch["start"].to_numpy("int64"),
                                   segments, distance)
                yield pd.DataFrame(ids[np.array(links, "int64").reshape(-1, 2)], columns=["a", "b"])

    few = (candidates.where(F.col("n") <= crowd).groupBy("start", "key")
           .agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("fingerprints"))
           .select("start", "nodes", "fingerprints").mapInPandas(compare, "a bigint, b bigint"))
    flipped = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(v)) for v in
                                              [1 << i for i in range(63)] + [-(1 << 63)]])
    near = (candidates.where(F.col("n") > crowd).select("node", "fingerprint").distinct()
            .select("node", "fingerprint", F.explode(flipped).alias("value")))
    hub = F.col("node") if distance == 2 else F.when(F.col("value") == F.col("fingerprint"), F.col("node"))
    lowest = near.groupBy("value").agg(F.min(hub).alias("a"), F.count("*").alias("n")).where("n > 1")
    crowded = (near.join(lowest, "value").where("a <> node").select("a", F.col("node").alias("b"))
               .distinct())
    return few.unionByName(crowded)


def near_copies(docs: DataFrame, distance: int = 2, width: int = 3) -> DataFrame:
    """Each document's ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable over links, the document's own included. Equal
    fingerprints are one node of the graph, whatever their number. Empty and null texts have
    fingerprint zero and link like any other.
    """
    path = new_run_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs.select("doc_id", "text"), width=width).drop("text").write.parquet(path)
    marked = docs.sparkSession.read.parquet(path)
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(nodes.where("node IS NOT NULL"), distance))
    named = (nodes.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one of smallest id."""
    dropped = near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
