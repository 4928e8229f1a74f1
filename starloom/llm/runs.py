"""Find and collapse periodic runs: stretches of words that repeat with a fixed period.

For periods from B up to 2B, B a power of two, texts are cut into blocks of B words. A number
theoretic transform gives the sum of squared differences between each block and every place in
the words after it; a zero marks a repeat, and its distance a possible period. Two neighbouring
blocks that repeat at the same distance are the seed of a run, which is then extended word by
word. A word can only be part of a run if the three-word phrases around it come back, so all other
words are left out beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 15 * 2^27 + 1 is prime and 31 generates its non-zero residues.
PRIME, GENERATOR = 15 * 2 ** 27 + 1, 31
_prime = np.uint64(PRIME)


def _powers(root: int, n: int) -> np.ndarray:
    """1, root, root^2, ... modulo the prime."""
    out = np.ones(1, "uint64")
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % _prime])
    return out[:n]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number theoretic transform of each row, in bit-reversed order; lengths are powers of two."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        twiddle = _powers(pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME), half)
        rows = np.stack([(left + right) % _prime, (left + _prime - right) * twiddle % _prime], 2)
        half //= 2
    return rows.reshape(count, size)


def restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        twiddle = _powers(pow(GENERATOR, PRIME - 1 - (PRIME - 1) // (2 * half), PRIME), half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * twiddle % _prime
        rows = np.stack([(left + right) % _prime, (left + _prime - right) % _prime], 2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % _prime


def repeats(words: np.ndarray, blocks: np.ndarray, size: int) -> np.ndarray:
    """For each block of ``size`` words and distance from ``size`` up to twice that, is it repeated there?

    ``blocks`` holds the blocks' first words. The sums are exact modulo the prime, so no repeat is
    missed; a false one would not survive its extension.
    """
    block = words[blocks[:, None] + np.arange(size)].astype("uint64") % _prime
    window = words[blocks[:, None] + size + np.arange(2 * size)].astype("uint64") % _prime
    padded = np.concatenate([block[:, ::-1], np.zeros_like(block)], 1)
    product = restore(transform(padded) * transform(window) % _prime)[:, size - 1:2 * size - 1]
    squares = np.cumsum(np.pad(window * window % _prime, ((0, 0), (1, 0))), 1, dtype="uint64")
    there = (squares[:, size:2 * size] - squares[:, :size]) % _prime
    here = (block * block % _prime).sum(1, dtype="uint64")[:, None] % _prime
    return (here + there) % _prime == 2 * product % _prime


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays agree."""
    at, step, n = 0, 16, min(len(a), len(b))
    while at < n:
        wrong = np.flatnonzero(a[at:min(at + step, n)] != b[at:min(at + step, n)])
        if len(wrong):
            return at + int(wrong[0])
        at, step = at + step, 2 * step
    return n


def runs_in(words: np.ndarray, breaks: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run in ``words``, whose elements at ``breaks`` are all different."""
    edges = np.concatenate([[-1], breaks, [len(words)]])
    longest = int(np.diff(edges).max()) - 1
    broken = np.zeros(len(words) + 1, "int64")
    broken[breaks + 1] = 1
    broken = np.cumsum(broken)
    covered = np.zeros(len(words), "int64")  # where the run of shorter period around a word ends
    found: dict[tuple[int, int], int] = {}
    size = 1
    while 4 * size <= longest:
        padded = np.pad(words, (0, 3 * size), constant_values=-1)
        starts = np.arange(0, len(words) - 2 * size + 1, size)
        starts = starts[(broken[starts + 2 * size] == broken[starts])]
        per_pass = max(2, (1 << 19) // size)
        # Passes overlap by a block, so that neighbours always meet in one.
        for at in range(0, len(starts), per_pass - 1):
            part = starts[at:at + per_pass]
            if len(part) < 2:
                break
            zero = repeats(padded, part, size)
            # Inside a run of shorter period, only that run repeats.
            zero &= np.arange(size) + 2 * size > (covered[part] - part)[:, None]
            both = zero[:-1] & zero[1:] & (np.diff(part) == size)[:, None]
            first = both.copy()
            first[1:] &= ~both[:-1]
            for block, shift in zip(*map(np.ndarray.tolist, np.nonzero(first))):
                start, period = int(part[block]), size + shift
                end = start + period + _agreement(words[start:], words[start + period:])
                start -= _agreement(words[:start][::-1], words[:start + period][::-1])
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end), period)
        for (start, end), _ in found.items():
            covered[start:end] = np.maximum(covered[start:end], end)
        size *= 2
    return [(start, end, period) for (start, end), period in found.items()]


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs as (start, end, period), by start, then period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    lengths = np.array([len(t) for t in texts], "int64")
    if lengths.sum() < 6:
        return out
    codes = pd.factorize(np.array([w for t in texts for w in t], dtype=object))[0].astype("uint64")
    text = np.repeat(np.arange(len(texts)), lengths)
    # Phrases of three words that occur three times in a text; equal hashes only add work.
    mix = np.uint64(0x9E3779B97F4A7C15)
    phrase = ((codes[:-2] * mix + codes[1:-1]) * mix + codes[2:]) * mix + text[2:].astype("uint64")
    _, which, count = np.unique(phrase, return_inverse=True, return_counts=True)
    often = (count[which] >= 3) & (text[:-2] == text[2:])
    change = np.diff(np.concatenate([[False], often, [False]]).astype("int8"))
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + 2
    long_enough = last - first >= 6
    first, last = first[long_enough], last[long_enough]
    if not len(first):
        return out
    # The stretches left, one after another, each followed by a break that equals nothing.
    sizes = last - first + 1
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1]) - np.repeat(ends - sizes - first, sizes)
    breaks = ends - 1
    kept = codes[np.minimum(place, len(codes) - 1)].astype("int64")
    kept[breaks] = len(codes) + np.arange(len(breaks))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    for start, end, period in runs_in(kept, breaks):
        at = int(place[start])
        owner = int(text[at])
        at -= int(offsets[owner])
        out[owner].append((at, at + end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that repeat the first period of a run."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, end, period in runs:
        kept[start + period:end] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])


def _some_at_a_time(texts: pd.Series, limit: int = 4 << 20) -> Iterator[list[list[bytes]]]:
    """The texts' words, for as many texts as hold about ``limit`` bytes, one at least."""
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(raw) > limit:
            yield held
            held, size = [], 0
        held.append(raw.split())
        size += len(raw)
    yield held


def find_runs(docs: DataFrame, text: str = "text", output: str = "repeats") -> DataFrame:
    """Add a struct of the ``runs`` in each whole text and its ``collapsed`` text.

    Words are what ASCII white space separates. A run has a ``start`` (word number), ``length``
    and smallest ``period``, in words; it repeats at least four times, has six words or more and
    cannot be longer on either side. Of each run, ``collapsed`` keeps the first period. A null or
    empty text has no runs and an empty collapsed text. A column named ``output`` is replaced.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            for some in _some_at_a_time(batch):
                rows = [([{"start": a, "length": b - a, "period": p} for a, b, p in runs],
                         collapse(words, runs).decode("utf-8", "surrogatepass"))
                        for words, runs in zip(some, runs_of_texts(some))]
                yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    result = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return docs.withColumn(output, F.pandas_udf(run, result).asNondeterministic()(text))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the one with the most repetitions, and checksums of runs and collapsed text."""
    runs = F.col("repeats.runs")
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)),
                    lambda held, new: F.when(more(new, held), new).otherwise(held))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (find_runs(docs.select("doc_id", "text")).withColumn("best", best)
            .select("doc_id", F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length",
                    "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256)
                    .alias("runs_sha256"),
                    F.sha2("repeats.collapsed", 256).alias("collapsed_sha256")))
