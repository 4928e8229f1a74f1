"""Near-duplicates by shingle overlap against a comparison of all pairs."""

import random
import re

import pytest

from starloom.llm import minhash
from tests.llm.samples import document_rows, documents, prose

SPACE = re.compile("[\x20\x09-\x0d]+")


def shingle_set(text, width=3):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = [w for w in SPACE.split(lower) if w]
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def expected(rows, percent=85):
    sets = [(doc_id, shingle_set(text)) for doc_id, text, *_ in rows]
    root = {doc_id: doc_id for doc_id, _ in sets}
    for i, (x, a) in enumerate(sets):
        for y, b in sets[:i]:
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[x] != root[y]:
                low, high = sorted((root[x], root[y]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {doc_id: (len(s), root[doc_id], root[doc_id] == doc_id) for doc_id, s in sets}


def edited(rng, text, edits):
    """The text with so many words replaced; made up for the test."""
    words = text.split()
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Odd rows, and three families of copies with up to nine edits each."""
    rng, made = random.Random(3), document_rows()
    for length, copies in ((150, 120), (40, 30), (1200, 15)):
        base = prose(rng, length)
        made += [(rng.randrange(10 ** 12), edited(rng, base, rng.randrange(10)), None, None, None)
                 for _ in range(copies)]
    return made


def test_near_duplicates_match_all_pairs(spark, rows):
    found = minhash.near_duplicates(documents(spark, rows), width=3, percent=85).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == expected(rows)


def test_blocks_of_a_long_list_lose_no_link(rows):
    import numpy as np

    texts = [text for _, text, *_ in rows[-165:-45]]
    sets = [minhash.shingle_hashes(t) for t in texts]
    signed = np.array([minhash.signature(s) for s in sets])
    block = np.arange(len(sets)) % 3

    def groups(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return [root.index(r) for r in root]

    whole = minhash.similar_pairs(sets, signed, np.zeros(len(sets)), 85)
    parts = []
    for low, high in ((0, 0), (1, 1), (2, 2), (0, 1), (0, 2), (1, 2)):
        at = np.flatnonzero((block == low) | (block == high))
        parts += [(at[a], at[b]) for a, b in
                  minhash.similar_pairs([sets[i] for i in at], signed[at], block[at], 85)]
    assert groups(parts) == groups(whole)


def test_empty_table_and_missing_ids(spark):
    assert minhash.near_duplicates(documents(spark, [])).count() == 0
    rows = [(None, "a b c d e f", None, None, None), (5, "a b c d e f", None, None, None),
            (6, None, None, None, None)]
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(documents(spark, rows)).collect()}
    assert found == {None: 5, 5: 5, 6: 6}
