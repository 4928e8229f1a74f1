"""Small document tables made up for the tests, odd rows included."""

import random

WORDS = ("the of and to in ledger ships harbour of grain price market river Étude naïve "
         "straße 中文 customers orders, returned. Monthly (net) 3.14 x").split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (rng.choice("abcdef") if rng.random() < .3 else "")
                    for _ in range(n))


def document_rows(seed: int = 7) -> list[tuple]:
    """(doc_id, text, lang, source, n_chars): ordinary rows, copies, nulls, empty and long texts."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([3, 20, 80, 400])) for _ in range(60)]
    texts += [texts[0]] * 9 + [texts[1].replace(" ", "  "), texts[1].replace(" ", "\n\t"), texts[2] + " "]
    texts += [None, None, "", " ", "\n", "a", "\0 b", "!!!! ....", "x" * 3000, prose(rng, 9000),
              "one two three one two three", " lead\xa0space \u2003 end ", "\x1c\x1f odd \x85 marks",
              "<|endoftext|> is ordinary text", "line\nline\nline\n\nother"]
    ids = rng.sample(range(10 ** 12), len(texts))
    return [(i, t, rng.choice(["en", "de", None]), None if k % 7 == 0 else "src", None)
            for k, (i, t) in enumerate(zip(ids, texts))]


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows=None):
    """The sample rows spread over a few partitions, or the given rows."""
    return spark.createDataFrame(document_rows() if rows is None else rows, SCHEMA).repartition(5)
