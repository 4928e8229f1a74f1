"""Hard negatives for contrastive training: wrong-label vectors that score nearly as well as right ones.

Every vector is stored with the mean and the deviation of each of its segments. For two vectors,
the product of the means, plus or minus that of the deviations, bounds a segment's share of the
inner product. The search starts with few long segments and halves them while pairs are left that
could still matter; only what remains gets an exact score. Anchors and rows meet block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import new_run_dir

SEGMENTS = 16  # of the stored summaries; halved twice for the coarser ones
LARGEST = 1 << 22  # components beyond are clipped, so that inner products stay exact


def with_summaries(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Add ``units`` (each component times ``scale``, rounded down), ``means`` and ``deviations``.

    All three are null for a null vector and for one with a null or non-finite component.
    """
    def run(vectors: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in vectors:
            out = []
            for value in batch:
                x = np.array([] if value is None else value, "float64")
                if value is None or not np.isfinite(x).all():
                    out.append((None, None, None))
                    continue
                units = np.clip(np.floor(x * scale), -LARGEST, LARGEST)
                parts = np.pad(units, (0, -len(units) % SEGMENTS)).reshape(SEGMENTS, -1)
                mean = parts.mean(1) if parts.size else np.zeros(SEGMENTS)
                spread = parts.std(1) if parts.size else np.zeros(SEGMENTS)
                out.append((units.astype("int32"), mean, spread))
            yield pd.DataFrame(out, columns=["units", "means", "deviations"])

    made = F.pandas_udf(run, "units array<int>, means array<double>, deviations array<double>")
    return rows.withColumn("made", made.asNondeterministic()(vector)).select("*", "made.*").drop("made")


class Vectors:
    """A block of vectors with their segment summaries at three levels, coarsest first."""

    def __init__(self, table: pa.Table, width: int):
        self.ids = table["vec_id"].to_numpy()
        self.labels = table["label"].to_numpy()
        lengths = [len(v) for v in table["units"]]
        self.units = np.zeros((len(lengths), width))
        self.units[np.arange(width) < np.array(lengths)[:, None]] = table["units"].combine_chunks().flatten()
        mean, spread = (np.array(table[c].combine_chunks().flatten()).reshape(-1, SEGMENTS)
                        for c in ("means", "deviations"))
        self.levels = [(mean, spread)]
        for _ in range(2):
            left, right = mean[:, ::2], mean[:, 1::2]
            spread = np.sqrt((spread[:, ::2] ** 2 + spread[:, 1::2] ** 2) / 2 + (left - right) ** 2 / 4)
            mean = (left + right) / 2
            self.levels.insert(0, (mean, spread))


def scores_in_question(anchors: Vectors, rows: Vectors, at: np.ndarray,
                       matters: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The exact scores of all anchors with the rows ``at``, and which pairs of them can matter.

    ``matters`` tells from a lower and an upper bound of each score. Rows that cannot matter to
    any anchor are left out level by level; the second result holds the rest's positions.
    """
    width = anchors.units.shape[1]
    for (mean, spread), (row_mean, row_spread) in zip(anchors.levels, rows.levels):
        length = -(-width // SEGMENTS) * SEGMENTS / mean.shape[1]
        middle, reach = mean @ row_mean[at].T, spread @ row_spread[at].T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        at = at[matters(length * (middle - reach), length * (middle + reach)).any(0)]
        if not len(at):
            break
    return anchors.units @ rows.units[at].T, at


def _best(score: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` allowed entries of highest score, ties by smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[score[at] >= np.partition(score[at], -k)[-k]]
    return at[np.lexsort((ids[at], -score[at]))[:k]]


CHUNK = 1024


def _search(anchors: pa.Table, rows: pa.Table, k: int, windows: Callable, allowed: Callable) -> list[tuple]:
    """For every window of every anchor, its best ``k`` rows: (anchor, window, row, score)."""
    width = max((len(v) for t in (anchors, rows) for v in t["units"]), default=0)
    a, r = Vectors(anchors, width), Vectors(rows, width)
    low, high = windows(anchors)
    floor, best = low.copy(), {}
    for start in range(0, len(r.ids), CHUNK):
        chunk = np.arange(start, min(start + CHUNK, len(r.ids)))

        def matters(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            reached = np.zeros(least.shape, bool)
            for w in range(low.shape[1]):
                reached |= (most >= floor[:, w, None]) & (least <= high[:, w, None])
            return reached

        score, at = scores_in_question(a, r, chunk, matters)
        fits = allowed(a.labels[:, None], r.labels[at]) & (a.ids[:, None] != r.ids[at])
        for w in range(low.shape[1]):
            inside = fits & (score >= floor[:, w, None]) & (score <= high[:, w, None])
            for i in np.flatnonzero(inside.any(1)):
                top = _best(score[i], r.ids[at], inside[i], k)
                held = sorted([*best.get((i, w), []), *zip((-score[i, top]).tolist(), r.ids[at[top]].tolist())])[:k]
                best[i, w] = held
                if len(held) == k:
                    floor[i, w] = max(floor[i, w], -held[-1][0])
    return [(a.ids[i], w, row, -int(score)) for (i, w), held in best.items() for score, row in held]


def _to_table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else [[] for _ in names]
    return pa.table({n: pa.array([int(v) for v in c], pa.int64()) for n, c in zip(names, columns)})


def _blocks(rows: DataFrame, block_rows: int) -> int:
    return -(-rows.count() // block_rows) or 1


def _dealt(rows: DataFrame, blocks: int, others: int, own: str, other: str) -> DataFrame:
    """Each row once for every block of the other side."""
    return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>"))))


def _top(found: DataFrame, keys: list[str], row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = 5,
                   negatives: int = 3, percent: tuple[int, int] = (50, 95), anchor_block: int = 1024,
                   row_block: int = 16_384) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best rows of other labels in a window.

    ``rows`` has ``vec_id``, ``label`` and the vector. A row's score is its inner product with the
    anchor, both in whole units (``with_summaries``); ties go to the smaller id. Positives share
    the anchor's label. A negative's score must lie within ``percent`` of the positive's. Rows
    without id, label or a finite vector take no part, and an anchor is never its own partner;
    shorter vectors count as padded with zeros. Returns ``anchor_id``, ``positive_id``, ``rank``
    (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark, base = rows.sparkSession, new_run_dir(rows.sparkSession, "negatives")
    (with_summaries(rows.select("vec_id", F.col("label").cast("long").alias("label"), vector,
                                F.coalesce(is_anchor, F.lit(False)).alias("anchor")), vector)
     .where("vec_id IS NOT NULL AND label IS NOT NULL AND units IS NOT NULL").drop(vector)
     .write.parquet(f"{base}/vectors"))
    # Read twice, since a table cannot be grouped together with itself.
    anchors, stored = (spark.read.parquet(f"{base}/vectors") for _ in range(2))
    anchors, stored = anchors.where("anchor").drop("anchor"), stored.drop("anchor")
    n_anchors, n_rows = _blocks(anchors, anchor_block), _blocks(stored, row_block)
    dealt = _dealt(stored, n_rows, n_anchors, "row_part", "anchor_part")

    def nearest(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _to_table([], ["anchor_id", "positive_id", "score"])
        everything = lambda t: (np.full((len(t), 1), -np.inf), np.full((len(t), 1), np.inf))
        found = _search(left, right, positives, everything, np.equal)
        return _to_table([(a, row, score) for a, _, row, score in found], ["anchor_id", "positive_id", "score"])

    keys = ["label", "anchor_part", "row_part"]
    near = (_dealt(anchors, n_anchors, n_rows, "anchor_part", "row_part").groupBy(*keys)
            .cogroup(dealt.groupBy(*keys))
            .applyInArrow(nearest, "anchor_id bigint, positive_id bigint, score bigint"))
    (_top(near, ["anchor_id"], "positive_id", positives).write.parquet(f"{base}/positives"))
    chosen = spark.read.parquet(f"{base}/positives")

    def within(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["anchor_id", "place", "negative_id", "score"]
        if not len(left) or not len(right):
            return _to_table([], names)

        def windows(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            low, high = np.full((len(t), positives), np.inf), np.full((len(t), positives), -np.inf)
            for i, goals in enumerate(t["goals"].to_pylist()):
                # Whole numbers: the least and greatest score s with low% <= 100 s <= high%.
                low[i, :len(goals)] = [-(-percent[0] * g // 100) for g in goals]
                high[i, :len(goals)] = [percent[1] * g // 100 for g in goals]
            return low, high

        return _to_table(_search(left, right, negatives, windows, np.not_equal), names)

    goals = (chosen.groupBy(F.col("anchor_id").alias("vec_id"))
             .agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("goals"))
             .withColumn("goals", F.col("goals.score")))
    keys = ["anchor_part", "row_part"]
    hard = (_dealt(anchors.join(goals, "vec_id"), n_anchors, n_rows, "anchor_part", "row_part").groupBy(*keys)
            .cogroup(dealt.groupBy(*keys))
            .applyInArrow(within, "anchor_id bigint, place bigint, negative_id bigint, score bigint"))
    best = _top(hard, ["anchor_id", "place"], "negative_id", negatives)
    named = chosen.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), "positive_id",
                          F.col("score").alias("positive_score"))
    return (best.join(named, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    F.col("score").alias("negative_score")))
