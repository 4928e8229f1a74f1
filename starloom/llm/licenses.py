"""Find license notices: exact phrases, and text blocks that contain most of a known notice.

The second search is an exact set-similarity join between notice templates and text blocks.
Template words are ordered by their frequency over all documents, rarest first. A text with a
block that holds enough of a template must hold one of its few rarest words (prefix filter), must
have enough template words at all (length filter), and must have enough of them left after the
first match (positional filter); only then does a block slide over the text, word by word, to
count the overlap.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard notices, or the part of them that says what is permitted.
NOTICES = [
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms "
             "of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms "
             "of the gnu affero general public license as published by the free software foundation"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file "
               "except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted provided that the above copyright notice and this permission "
            "notice appear in all copies"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy "
            "of the mpl was not distributed with this file you can obtain one at"),
]

# Words that tell a license from its relatives: those its block must hold, and must not hold.
TELLING = {
    "gpl": ("gnu general public", "lesser affero"),
    "lgpl": ("gnu lesser", "affero"),
    "agpl": ("gnu affero", "lesser"),
    "apache": ("apache", ""),
    "isc": ("purpose fee", ""),
    "mpl": ("mozilla", ""),
}

# What may follow the name of the Creative Commons attribution license, and its short form.
CREATIVE_COMMONS = [b"creative commons attribution", b"cc by"]
CONDITIONS = {b"nc": "nc", b"noncommercial": "nc", b"sa": "sa", b"sharealike": "sa", b"nd": "nd",
              b"noderivatives": "nd", b"noderivs": "nd"}

# Lower-cases A-Z; every other ASCII character but digits and letters separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                   else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def phrase_places(words: list[bytes], phrases: dict[bytes, str]) -> list[tuple[int, str]]:
    """The first word's index and the label of every place where a phrase stands."""
    line = b" " + b" ".join(words) + b" "
    found = []
    for phrase, label in phrases.items():
        at, last, before = line.find(b" " + phrase + b" "), 0, 0
        while at >= 0:
            before += line.count(b" ", last, at)
            found.append((before, label))
            last, at = at, line.find(b" " + phrase + b" ", at + 1)
    return found


def creative_commons(words: list[bytes]) -> set[str]:
    """The Creative Commons licenses named in a text, each with all its conditions."""
    line, found = b" " + b" ".join(words) + b" ", set()
    # Some texts write a condition as two words.
    for apart, joined in ((b" non commercial ", b" noncommercial "), (b" share alike ", b" sharealike "),
                          (b" no derivatives ", b" noderivatives ")):
        line = line.replace(apart, joined)
    for name in CREATIVE_COMMONS:
        at = line.find(b" " + name + b" ")
        while at >= 0:
            at += len(name) + 1
            conditions = []
            for word in line[at:at + 60].split():
                if word not in CONDITIONS:
                    break
                conditions.append(CONDITIONS[word])
            found.add("-".join(["cc-by", *conditions]))
            at = line.find(b" " + name + b" ", at)
    return found


class TemplateIndex:
    """Templates by the rare words of which any sufficient overlap must hold one."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[bytes, int],
                 threshold: float, block_words: int):
        self.order = {w: k for k, w in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
        self.templates, self.prefix = [], {}
        for label, text in templates:
            words = words_of(text)
            tokens = sorted(set(words), key=self.order.__getitem__)
            need = math.ceil(threshold * len(tokens) - 1e-9)
            for place, token in enumerate(tokens[:len(tokens) - need + 1]):
                self.prefix.setdefault(token, []).append((len(self.templates), place))
            must, never = (set(t.encode().split()) for t in TELLING.get(label, ("", "")))
            self.templates.append((label, tokens, need, max(block_words, 2 * len(words)), must, never))

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """For each label, the largest containment of one of its templates in a block.

        Blocks start at every word. They are twice as long as the template, and at least
        ``block_words`` words. A block counts only if the license's telling words fit.
        """
        best: dict[str, float] = {}
        if self.prefix.keys().isdisjoint(words):
            return best
        known = sorted(self.order.keys() & set(words), key=self.order.__getitem__)
        tried = set()
        for at, token in enumerate(known):
            for which, place in self.prefix.get(token, ()):
                label, tokens, need, length, must, never = self.templates[which]
                if which in tried or min(len(known) - at, len(tokens) - place) < need:
                    continue
                tried.add(which)
                most = _most_in_block(words, set(tokens), length, must, never)
                if most >= need:
                    best[label] = max(best.get(label, 0.0), most / len(tokens))
        return best


def _most_in_block(words: list[bytes], tokens: set[bytes], length: int, must: set[bytes],
                   never: set[bytes]) -> int:
    """The most different ``tokens`` that any ``length`` words in a row hold.

    Only rows of words that hold all of ``must`` and none of ``never`` count.
    """
    counted = tokens | must | never
    places = [(k, w) for k, w in enumerate(words) if w in counted]
    held: Counter = Counter()
    most = first = distinct = 0
    for at, word in places:
        distinct += word in tokens and not held[word]
        held[word] += 1
        while places[first][0] <= at - length:
            gone = places[first][1]
            held[gone] -= 1
            distinct -= gone in tokens and not held[gone]
            first += 1
        if distinct > most and all(held[w] for w in must) and not any(held[w] for w in never):
            most = distinct
    return most


def word_frequencies(docs: DataFrame, words: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each of the given words occurs over all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                found = words_of(value)
                if not words.isdisjoint(found):
                    total.update(w for w in found if w in words)
        yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    rows = (docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return dict.fromkeys(words, 0) | {bytes(r["word"]): r["n"] for r in rows}


def scan_licenses(docs: DataFrame, text: str = "text", output: str = "license",
                  templates: list[tuple[str, str]] = NOTICES, threshold: float = 0.8,
                  block_words: int = 60) -> DataFrame:
    """Add a struct describing the license notices of each whole text.

    ``n_words``; ``n_base`` places of PHRASES with the smallest and largest word index
    (``first_word``, ``last_word``; null without any); ``base_labels`` and ``labels``, the latter
    with Creative Commons variants and those of templates contained to at least ``threshold``;
    ``score``, the best containment, 1 for a name, 0 without a finding. A null text counts as empty.
    """
    frequency = word_frequencies(docs, {w for _, t in templates for w in words_of(t)}, text)
    phrases = {p.encode(): label for p, label in PHRASES.items()}

    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = TemplateIndex(templates, frequency, threshold, block_words)
        for batch in texts:
            rows = []
            for value in batch:
                words = words_of(value)
                places = phrase_places(words, phrases)
                near = index.matches(words) | dict.fromkeys(creative_commons(words), 1.0)
                base = {label for _, label in places}
                at = [k for k, _ in places]
                rows.append((len(words), len(at), min(at, default=None), max(at, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | near.keys())),
                             1.0 if base else max(near.values(), default=0.0)))
            frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word",
                                                "base_labels", "labels", "score"])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    result = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
    return docs.withColumn(output, F.pandas_udf(scan, result).asNondeterministic()(F.col(text)))


def license_report(docs: DataFrame) -> DataFrame:
    """The findings of each document as columns."""
    return scan_licenses(docs.select("doc_id", "text")).select("doc_id", "license.*")
