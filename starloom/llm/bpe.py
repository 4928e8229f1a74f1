"""Byte-level BPE encoding and decoding as recursive SQL in an embedded DuckDB per worker.

Texts are split by the tokenizer's pattern; a worker encodes each distinct match once, as long as
its bounded cache holds it. The match's bytes become token-position rows, and each step of a
recursive query joins neighbouring tokens to the merge table and contracts the pair of lowest
rank, leftmost first, until no pair of a match can merge. Decoding joins ids to their bytes and
puts them together in position order.
"""

from __future__ import annotations

import gc
import os
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.packing import SPLIT_PATTERN, read_ranks

# One number orders a word's pairs by rank, then place: rank * 2^21 + pos.
CONTRACT = """
WITH RECURSIVE tokens(step, word, pos, id, right_pos, right_id) AS (
    SELECT 0, word, pos, id, lead(pos) OVER w, lead(id) OVER w
    FROM start WINDOW w AS (PARTITION BY word ORDER BY pos)
    UNION ALL
    (WITH best AS (
        SELECT t.word, min(m.merged * 2097152 + t.pos) AS pair,
               arg_min(t.right_pos, m.merged * 2097152 + t.pos) AS eaten
        FROM tokens t JOIN merges m ON m.left_id = t.id AND m.right_id = t.right_id
        GROUP BY t.word),
    chosen AS (
        SELECT b.word, b.eaten, pair % 2097152 AS place, pair // 2097152 AS merged,
               t.right_pos AS next_pos, t.right_id AS next_id
        FROM best b JOIN tokens t ON t.word = b.word AND t.pos = b.eaten)
    SELECT t.step + 1, t.word, t.pos,
           CASE WHEN t.pos = place THEN merged ELSE t.id END,
           CASE WHEN t.pos = place THEN next_pos ELSE t.right_pos END,
           CASE WHEN t.pos = place THEN next_id WHEN t.right_pos = place THEN merged
                ELSE t.right_id END
    FROM tokens t JOIN chosen c ON t.word = c.word WHERE t.pos <> c.eaten)
)
SELECT word, step, pos, id FROM tokens
"""

# For long matches: tokens are replaced in place, and all places of the lowest pair contract in
# one step (every second one where they overlap, as in "aaa"). Where the merged token could join
# a pair of still lower rank, only the leftmost place does.
CONTRACT_LONG = """
WITH RECURSIVE tokens(word, pos, id) USING KEY (word, pos) AS (
    SELECT word, pos, id FROM start
    UNION
    (WITH pairs AS (
        SELECT r.word, r.pos, r.id, lead(r.id) OVER w AS right_id, lead(r.pos) OVER w AS right_pos,
               row_number() OVER w AS place
        FROM recurring.tokens r SEMI JOIN tokens t ON r.word = t.word
        WHERE r.id >= 0 WINDOW w AS (PARTITION BY r.word ORDER BY r.pos)),
    ranked AS (
        SELECT p.*, m.merged, m.stepwise, min(m.merged) OVER (PARTITION BY p.word) AS lowest
        FROM pairs p JOIN merges m ON m.left_id = p.id AND m.right_id = p.right_id),
    lowest AS (
        SELECT *, row_number() OVER (PARTITION BY word ORDER BY place) AS nth
        FROM ranked WHERE merged = lowest),
    chosen AS (
        SELECT *, row_number() OVER (PARTITION BY word, place - nth ORDER BY place) AS in_run
        FROM lowest)
    SELECT word, unnest([pos, right_pos]), unnest([merged, -1])
    FROM chosen WHERE in_run % 2 = 1 AND (nth = 1 OR NOT stepwise))
)
SELECT word, 0 AS step, pos, id FROM tokens WHERE id >= 0
"""

DECODE = """
SELECT pos // 4096 AS block, string_agg(v.hex, '' ORDER BY i.pos) AS hex
FROM ids i JOIN vocabulary v USING (id) GROUP BY block ORDER BY block
"""


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], memory: str = "200MB", long_word: int = 64,
                 word_limit: int = 600_000):
        import duckdb
        import regex

        self.split, self.long_word, self.ranks = regex.compile(SPLIT_PATTERN).findall, long_word, ranks
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": memory,
                                          "temp_directory": ""})
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        merges = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items()
                  for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        stepwise = {part for *parts, merged in merges for part in parts if part > merged}
        left, right, merged = zip(*merges)
        self._table("merges", left_id=left, right_id=right, merged=merged,
                    stepwise=[m in stepwise for m in merged])
        self._table("vocabulary", id=list(ranks.values()), hex=[t.hex() for t in ranks])
        # A merge can only cross a place if a token holds the bytes on both sides of it.
        self.couples = _codes([t for t in ranks if len(t) == 2], 2)
        self.triples = _codes({t[i:i + 3] for t in ranks for i in range(len(t) - 2)}, 3)
        self.lengths = np.zeros(max(ranks.values()) + 1, "int64")
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]
        self.words: dict[str, tuple[bytes, bytes]] = {}
        self.word_limit = word_limit

    def _table(self, name: str, **columns) -> None:
        arriving = pa.table({k: pa.array(v) for k, v in columns.items()})
        self.con.register("arriving", arriving)
        self.con.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM arriving")
        self.con.unregister("arriving")

    def _encode_words(self, words: list[str]) -> None:
        """Add distinct matches to ``self.words`` with their ids and the bytes these decode to."""
        coded = [(w, w.encode("utf-8", "surrogatepass")) for w in words]
        whole = [(w, self.ranks[raw]) for w, raw in coded if raw in self.ranks]
        self._keep([w for w, _ in whole], np.array([rank for _, rank in whole], "int64"),
                   np.arange(len(whole) + 1))
        rest = [c for c in coded if c[1] not in self.ranks]
        short = [c for c in rest if len(c[1]) <= self.long_word]
        for at in range(0, len(short), 20_000):
            names, batch = zip(*short[at:at + 20_000])
            self._keep(names, *self._contract(CONTRACT, batch))
        for name, raw in rest:
            if len(raw) > self.long_word:
                ids = self._encode_long(raw)
                self._keep([name], ids, np.array([0, len(ids)]))

    def _contract(self, query: str, batch: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's end."""
        word, pos = _positions(np.array([0, *np.cumsum([len(w) for w in batch])]))
        self._table("start", word=word, pos=pos, id=self.byte_ids[np.frombuffer(b"".join(batch), "uint8")])
        return _last_step(self.con.sql(query).to_arrow_table(), len(batch))

    def _encode_long(self, raw: bytes) -> np.ndarray:
        """The ids of a long match, whose parts between places no merge can cross stand alone."""
        data = np.frombuffer(raw, "uint8").astype("int64")
        couples = data[:-1] << 8 | data[1:]
        triples = np.isin(couples[:-1] << 8 | data[2:], self.triples)
        crossed = np.isin(couples, self.couples)
        crossed[1:] |= triples
        crossed[:-1] |= triples
        cuts = [0, *(np.flatnonzero(~crossed) + 1).tolist(), len(raw)]
        parts = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
        coded = self._encode_parts([p for p in set(parts) if len(p) <= self.long_word])
        coded |= {p: self._by_windows(p) for p in set(parts) if len(p) > self.long_word}
        return np.concatenate([coded[p] for p in parts])

    def _encode_parts(self, parts: list[bytes], rows: int = 2_000_000) -> dict[bytes, np.ndarray]:
        """The ids of distinct short parts; a batch makes about ``rows`` token rows."""
        coded, step = {}, max(1, 2 * rows // max(map(len, parts), default=1) ** 2)
        for at in range(0, len(parts), step):
            batch = parts[at:at + step]
            ids, ends = self._contract(CONTRACT, batch)
            coded.update(zip(batch, [ids[a:b] for a, b in zip(ends, ends[1:])]))
        return coded

    def _by_windows(self, raw: bytes, size: int = 128) -> np.ndarray:
        """The ids of a long part, from overlapping windows that are encoded on their own.

        A row of tokens is the encoding of its bytes exactly if that holds for every two
        neighbours. So two windows may be joined at any token that both have at the same place.
        Where there is none, wider windows are tried, in the end the part as a whole.
        """
        if 2 * size > 2048 or size >= len(raw):
            return self._contract(CONTRACT_LONG, [raw])[0]
        starts = range(0, max(1, len(raw) - size // 2), size // 2)
        windows = [raw[a:a + size] for a in starts]
        coded = {w: (ids, np.cumsum(self.lengths[ids]) - self.lengths[ids])
                 for w, ids in self._encode_parts(list(set(windows))).items()}
        whole, first = [], 0
        for here, there in zip(windows, windows[1:]):
            (ids, places), (next_ids, next_places) = coded[here], coded[there]
            _, a, b = np.intersect1d(places - size // 2, next_places, return_indices=True)
            shared = np.flatnonzero((ids[a] == next_ids[b]) & (a >= first))
            if not len(shared):
                return self._by_windows(raw, 2 * size)
            middle = shared[len(shared) // 2]
            whole.append(ids[first:a[middle]])
            first = b[middle]
        return np.concatenate([*whole, coded[windows[-1]][0][first:]])

    def _keep(self, words: Sequence[str], ids: np.ndarray, ends: np.ndarray) -> None:
        raw, packed, cuts = self._decode(ids, ends), ids.astype("<i4").tobytes(), (ends * 4).tolist()
        self.words.update(zip(words, zip([packed[a:b] for a, b in zip(cuts, cuts[1:])], raw)))

    def round_trip(self, texts: list[str]) -> list[tuple[np.ndarray, bytes]]:
        """For each text, its ids and the bytes they decode to."""
        # The many small objects made here form no cycles, but searching them for some is slow.
        collecting = gc.isenabled()
        gc.disable()
        try:
            split = list(map(self.split, texts))
            needed = set(chain.from_iterable(split))
            new = needed.difference(self.words)
            if len(self.words) + len(new) > self.word_limit:
                self.words, new = {}, needed
            self._encode_words(list(new))
            coded = (zip(*map(self.words.__getitem__, words)) if words else ((), ()) for words in split)
            return [(np.frombuffer(b"".join(ids), "<i4"), b"".join(raw)) for ids, raw in coded]
        finally:
            if collecting:
                gc.enable()

    def decode(self, rows: list[np.ndarray]) -> list[bytes]:
        """The bytes of each array of ids; unknown ids stand for nothing."""
        return self._decode(np.concatenate([np.zeros(0, "int64"), *rows]),
                            np.array([0, *np.cumsum([len(r) for r in rows], dtype="int64")]))

    def _decode(self, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The bytes of each run of ids; all are put together in order, then cut by length."""
        known = (ids >= 0) & (ids < len(self.lengths))
        lengths = np.where(known, self.lengths[np.where(known, ids, 0)], 0)
        cuts = np.concatenate([[0], np.cumsum(lengths)])[ends].tolist()
        raw = b""
        if len(ids):
            self._table("ids", pos=np.arange(len(ids)), id=ids)
            raw = bytes.fromhex("".join(h for _, h in self.con.sql(DECODE).fetchall()))
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def worker_codec(ranks_path: str) -> Codec:
    """The codec of this Python worker, which the tasks it runs one after the other share."""
    return Codec(read_ranks(ranks_path))


def _last_step(tokens: pa.Table, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids that each word ended with, word after word, and the words' boundaries."""
    word, step, pos, ids = (tokens[c].to_numpy().astype("int64") for c in ("word", "step", "pos", "id"))
    last = np.zeros(n_words, "int64")
    np.maximum.at(last, word, step)
    final = np.flatnonzero(step == last[word])
    final = final[np.lexsort((pos[final], word[final]))]
    return ids[final], np.concatenate([[0], np.cumsum(np.bincount(word[final], minlength=n_words))])


def _codes(pieces: Iterable[bytes], size: int) -> np.ndarray:
    """Each piece of ``size`` bytes as a number."""
    return np.array([int.from_bytes(p) for p in pieces if len(p) == size], "int64")


def _positions(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number and place in the group of each element, from the groups' boundaries."""
    lengths = np.diff(ends)
    return np.repeat(np.arange(len(lengths)), lengths), np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)


def encode_and_decode(docs: DataFrame, ranks_path: str, text: str = "text",
                      output: str = "tokens") -> DataFrame:
    """Add a struct of ``ids`` (array of int) and ``decoded`` (binary) made from each whole text.

    A null or empty text has no ids. A column named ``output`` is replaced; all others stay.
    """
    def code(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(ranks_path)
        for batch in texts:
            for at in range(0, len(batch), 1000):
                rows = codec.round_trip([t or "" for t in batch[at:at + 1000]])
                yield pd.DataFrame({"ids": [ids for ids, _ in rows],
                                    "decoded": [raw for _, raw in rows]})

    coded = F.pandas_udf(code, "ids array<int>, decoded binary").asNondeterministic()
    return docs.withColumn(output, coded(F.col(text)))


def decode(rows: DataFrame, ranks_path: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add the bytes that each array of ids stands for; a null array decodes to nothing."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = worker_codec(ranks_path)
        for batch in batches:
            yield pd.Series(codec.decode([() if r is None else r for r in batch]), dtype=object)

    return rows.withColumn(output, F.pandas_udf(run, "binary")(F.col(ids)))


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded bytes of each document."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                            "byte_bpe_multi_50k.tiktoken")
    coded = encode_and_decode(docs.select("doc_id", "text"), ranks_path)
    return coded.select("doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("tokens.ids").cast("array<string>")), 256)
                        .alias("ids_sha256"),
                        F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
