"""Periodic runs against a search of all periods."""

import hashlib
import random
import time
from fractions import Fraction

import numpy as np
import pytest

from starloom.llm import runs
from tests.llm.samples import document_rows, documents


def expected(words):
    """All runs of a text by trying every period."""
    n, spans = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                spans.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b, p) for (a, b), p in spans.items()), key=lambda r: (r[0], r[2]))


def periodic_text(rng):
    """Random words with repeated parts, nested ones too; made up for the test."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        part = [rng.choice("abc") for _ in range(rng.randrange(1, 30))]
        if rng.random() < .4:
            part = part[:3] * rng.randrange(1, 9) + part
        words += part * rng.randrange(1, 8) + part[:rng.randrange(len(part))]
    return [w.encode() for w in words]


@pytest.mark.parametrize("seed", range(20))
def test_all_runs_are_found(seed):
    rng = random.Random(seed)
    texts = [periodic_text(rng) for _ in range(25)] + [[], [b"a"], [b"a"] * 6, [b"a"] * 5, [b"a", b"b"] * 50]
    assert runs.runs_of_texts(texts) == [expected(t) for t in texts]


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, runs.PRIME, (3, 16)).astype("uint64") for _ in range(2))
    found = runs.restore(runs.transform(a) * runs.transform(b) % np.uint64(runs.PRIME))
    for x, y, z in zip(a.tolist(), b.tolist(), found.tolist()):
        assert z == [sum(x[i] * y[(k - i) % 16] for i in range(16)) % runs.PRIME for k in range(16)]


def test_very_long_texts():
    rng = random.Random(5)
    part = [f"w{rng.randrange(5000)}".encode() for _ in range(40_001)]
    start = time.monotonic()
    texts = [[b"a"] * 300_000 + [b"b"] + [b"a"] * 300_000, part * 5, ([b"a"] * 999 + [b"b"]) * 300]
    found = runs.runs_of_texts(texts)
    assert found[0] == [(0, 300_000, 1), (300_001, 600_001, 1)]
    assert found[1] == [(0, 200_005, 40_001)]
    assert found[2][0][2] == 1 and (0, 300_000, 1000) in found[2] and len(found[2]) == 301
    assert time.monotonic() - start < 60


def test_report(spark):
    rows = document_rows() + [(-5, "x y " * 9 + "end end end end end end end", None, None, None)]
    found = {r.doc_id: tuple(r[1:]) for r in runs.run_report(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        spans = expected(words) if len(words) < 1000 else runs.runs_of_texts([words])[0]
        best = max(spans, key=lambda r: Fraction(r[1] - r[0], r[2]), default=None)
        listed = "".join(f"{a},{b - a},{p}\n" for a, b, p in spans)
        dropped = {i for a, b, p in spans for i in range(a + p, b)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert found[doc_id] == (
            len(spans), *((best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2])
                          if best else (None,) * 4),
            hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(left).hexdigest())
    assert runs.run_report(documents(spark, [])).count() == 0
