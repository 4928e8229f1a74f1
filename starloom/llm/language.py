"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training scores by its log frequency in each language. An unseen word is scored
by the longest character n-grams of it that are known, down to single letters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.names import free_name

UNDETERMINED = "und"
LONGEST = 4
_letter_run = re.compile(r"[^\W\d_]+")


def _grams(word: str, size: int) -> list[str]:
    """The character n-grams of a word with its edges marked; kept apart from whole words."""
    marked = f"<{word}>" if size > 1 else word
    return [f"{size}:{marked[k:k + size]}" for k in range(len(marked) - size + 1)]


class Model:
    """Per-language log frequencies of words and n-grams."""

    def __init__(self, languages: list[str], table: dict[str, np.ndarray]):
        self.languages, self.table = languages, table
        self.places: dict[str, int] = {}
        self.evidence = np.zeros((1 << 10, len(languages) + 2))

    def word_scores(self, word: str) -> np.ndarray:
        """Log frequency of one word in each language, relative to their mean."""
        found = self.table.get(word)
        if found is not None:
            return found
        for size in range(LONGEST, 0, -1):
            known = [self.table[g] for g in _grams(word, size) if g in self.table]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.languages))

    def is_known(self, word: str) -> bool:
        """Whether training saw the word whole or a pair of its letters."""
        return word in self.table or any(g in self.table for g in _grams(word, 2))

    def _learn_part(self, part: str) -> None:
        """Keep the summed scores, letters and letters of known words of a part between white space."""
        if len(self.places) == len(self.evidence):
            self.evidence = np.concatenate([self.evidence, np.zeros_like(self.evidence)])
        row = self.evidence[len(self.places)]
        words = _letter_run.findall(part)
        row[:-2] = sum((self.word_scores(w) for w in words), np.zeros(len(self.languages)))
        row[-2:] = sum(map(len, words)), sum(len(w) for w in words if self.is_known(w))
        self.places[part] = len(self.places)

    def predict(self, text: str | None, least_known: float = 0.0) -> tuple[str, float]:
        """The likeliest language and its probability from the mean evidence per part.

        Undetermined without a letter, or if less than ``least_known`` of the letters stand in
        known words.
        """
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        parts = text.lower().split()
        if len(self.places) > 300_000:
            self.places.clear()
        for part in set(parts).difference(self.places):
            self._learn_part(part)
        found = self.evidence[[self.places[p] for p in parts]].sum(axis=0)
        letters, known = found[-2:]
        if known < least_known * max(1, letters):
            return UNDETERMINED, 0.0
        total = found[:-2] / math.sqrt(len(parts))
        weights = np.exp(total - total.max())
        best = int(weights.argmax())
        return self.languages[best], float(weights[best] / weights.sum())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 8_000,
          vocabulary: int = 40_000) -> Model:
    """Fit the model on at most about ``sample_rows`` labelled rows.

    Every language has an equal share of the sample, spread over its rows by a hash of the text;
    what languages with fewer rows leave over goes to the others. Of all words and n-grams the
    ``vocabulary`` most frequent per language are kept, which bounds the model's size; counting
    runs in Spark. Rows without a language or text are left out; without any others the model
    knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("first")).collect()
    if not sizes:
        return Model([], {})
    limits, left = [], sample_rows
    for k, size in enumerate(sorted(sizes, key=lambda r: r["n"])):
        share = min(1.0, left / (len(sizes) - k) / size["n"])
        left -= share * size["n"]
        # At least one text of each language, also where most rows are copies.
        limits += [F.lit(size["lang"]), F.lit(max(int(share * (1 << 40)), size["first"] + 1))]
    chosen = rows.where(place < F.create_map(*limits)[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for value, language in zip(batch["text"], batch["lang"]):
                words = Counter(_letter_run.findall(value.lower()))
                into = counts.setdefault(language, Counter())
                into.update(words)
                for word, n in words.items():
                    for size in range(1, LONGEST + 1):
                        for gram in _grams(word, size):
                            into[gram] += n
        for language, found in counts.items():
            yield pd.DataFrame({"lang": language, "gram": list(found), "n": list(found.values())})

    from pyspark.sql import Window
    total = (chosen.mapInPandas(count, "lang string, gram string, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    kept = (total.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= vocabulary).toPandas())
    languages = sorted(kept["lang"].unique())
    column = {language: k for k, language in enumerate(languages)}
    counts: dict[str, np.ndarray] = {}
    for language, gram, n in zip(kept["lang"], kept["gram"], kept["n"]):
        counts.setdefault(gram, np.zeros(len(languages)))[column[language]] = n
    sizes = np.ones((LONGEST + 1, len(languages)))
    kind = lambda gram: int(gram[0]) if gram[1:2] == ":" else 0
    for gram, values in counts.items():
        sizes[kind(gram)] += values
    table = {}
    for gram, values in counts.items():
        logs = np.log((values + 0.5) / sizes[kind(gram)])
        table[gram] = logs - logs.mean()
    return Model(languages, table)


def identify(docs: DataFrame, model: Model, text: str = "text", output: str = "language",
             least_known: float = 0.0) -> DataFrame:
    """Add a struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is one with less than
    ``least_known`` of its letters in words known at least by parts.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.table))

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = Model(*sent.value)
        for batch in texts:
            yield pd.DataFrame([own.predict(t, least_known) for t in batch], columns=["lang", "score"])

    return docs.withColumn(output, F.pandas_udf(run, "lang string, score double")
                           .asNondeterministic()(F.col(text)))


def held_out_predictions(docs: DataFrame) -> DataFrame:
    """Predict every document; a quarter of them, chosen by checksum of the id, never trains."""
    docs = docs.select("doc_id", "text", "lang", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    found = identify(docs, train(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"),
                        "language.score")


def keep_identified(docs: DataFrame, least_known: float = 0.5) -> DataFrame:
    """``docs`` without the texts whose language cannot be identified.

    Each text's language is predicted. A text goes if it has no letter, or if less than
    ``least_known`` of its letters stand in words known at least by parts, as in a script that no
    labelled text uses. Without any labels, or with a label too rare to learn from, there is
    nothing to judge by, and a text with a letter stays.
    """
    model, has_letter = train(docs), F.col("text").rlike(r"\p{L}")
    if not model.languages:
        return docs.where(has_letter)
    language = free_name(docs, "language")
    found = identify(docs, model, output=language, least_known=least_known)
    unlearned = F.col("lang").isNotNull() & ~F.col("lang").isin(model.languages)
    identified = F.col(language)["lang"] != UNDETERMINED
    return found.where(has_letter & (identified | unlearned)).select(docs.columns)
