"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import pytest
from pyspark.sql import functions as F

from starloom.llm.negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, note string"


def expected(rows):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in whole:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in whole if i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(n, s) for s, n, other in scored
                       if other != label and -50 * positive <= -100 * s <= -95 * positive][:3]
            out += [(anchor, i, k, n, -positive, -s) for k, (n, s) in enumerate(fitting, 1)]
    return sorted(out)


def vectors(seed, n=400, width=20):
    """Clustered vectors, repeated ones and rows that must take no part; made up for the test."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, .3) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rng.choice([0, 0, 0, 1, 2, 3])
        vector = [c + rng.gauss(0, .2) for c in centres[label if rng.random() < .8 else 0]]
        rows.append((i * 7 % 1009, [float(f"{x:.3f}") for x in vector], label, "x"))
    rows += [(2000 + k, rows[k][1], rows[k][2], None) for k in range(30)]
    return rows + [(3000, None, 1, "x"), (3005, rows[0][1], None, "x"), (3010, [math.nan] * width, 1, "x"),
                   (3015, [None] + [.1] * (width - 1), 1, "x"), (None, rows[0][1], 0, "x"),
                   (3020, [0.0] * width, 2, "x"), (3025, [math.inf] * width, 2, "x")]


@pytest.mark.parametrize("blocks", [(1024, 16_384), (30, 100)])
def test_hard_negatives_match_all_pairs(spark, blocks):
    import numpy as np

    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label, note)
            for i, v, label, note in vectors(blocks[0])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, anchor_block=blocks[0], row_block=blocks[1])
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(table, F.col("vec_id") % 5 == 0).count() == 0
