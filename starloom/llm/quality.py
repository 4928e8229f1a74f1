"""Quality rules as a short-circuit cascade.

Each rule is timed on a sample of the documents, which also shows how many it rejects. Rules
that reject most per unit of cost run first, and a document leaves at its first rejection. The
order changes the time a corpus takes, never which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Measures:
    """Measures of one text, each computed when first asked for. Null counts as empty."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        """What ASCII white space separates."""
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\x0b\x0c\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, "#*$%&|<>"))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\x0b\x0c\r")]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def word_numbers(self) -> np.ndarray:
        """Equal numbers for equal words."""
        numbers: dict[bytes, int] = {}
        return np.array([numbers.setdefault(w, len(numbers)) for w in self.words], "int64")

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any three-word window that occurs more than once."""
        ids = self.word_numbers
        if len(ids) < 4:
            return 0
        pairs = ids[:-1] * len(ids) + ids[1:]
        if len(ids) > 2_000_000:  # keeps the product below 2^63
            pairs = np.unique(pairs, return_inverse=True)[1]
        windows = pairs[:-1] * len(ids) + ids[2:]
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        again = np.append(times[which] > 1, [False, False])
        return int((again | np.roll(again, 1) | np.roll(again, 2)).sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], bool]


# The first two are the floor below which a text is never kept.
BASE_RULES = [
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
]
RULES = [
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 4 * len(m.lines)),
    Rule("exclamations", lambda m: 2 * m.text.count("!") > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("few_distinct_words", lambda m: 10 * len(set(m.words)) < m.n_words),
]


def order_rules(texts: list[str | None], rules: list[Rule] = RULES) -> list[Rule]:
    """The rules by rejections per second on sample texts, best first."""
    gain = {}
    for rule in rules:
        start = time.perf_counter()
        rejected = sum(rule.rejects(Measures(t)) for t in texts)
        gain[rule.name] = rejected / (time.perf_counter() - start + 1e-9)
    return sorted(rules, key=lambda r: -gain[r.name])


def judge(docs: DataFrame, text: str = "text", output: str = "quality", rules: list[Rule] = RULES,
          measures: tuple[str, ...] = (), sample_rows: int = 300) -> DataFrame:
    """Add a struct with ``kept`` and any named ``measures`` of each whole text.

    Asked-for measures are computed for every text; all else only as far as the cascade goes.
    """
    sample = docs.select(F.col(text).alias("text")).limit(sample_rows).collect()
    ordered = order_rules([r["text"] for r in sample], rules)

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for value in batch:
                seen = Measures(value)
                kept = not any(rule.rejects(seen) for rule in ordered)
                rows.append((kept, *(getattr(seen, m) for m in measures)))
            yield pd.DataFrame(rows, columns=["kept", *measures])

    result = ", ".join(["kept boolean", *(f"{m} bigint" for m in measures)])
    return docs.withColumn(output, F.pandas_udf(run, result).asNondeterministic()(F.col(text)))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures, the base rules' verdict and the whole cascade's for each document."""
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = judge(docs.select("doc_id", "text"), measures=columns)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judged.select("doc_id", "quality.*")
            .select("doc_id", *columns, failed.alias("base_failed"), "kept"))
