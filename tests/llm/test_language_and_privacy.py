"""Language prediction on held-out rows, pseudonyms, and the whole pipeline."""

import os
import re

import corpus_pipeline
from starloom.llm import language
from starloom.llm.packing import sequences
from starloom.llm.pseudonyms import Permutation, luhn_digit, pseudonymise
from tests.llm.samples import SCHEMA, document_rows, documents

KEY = Permutation(b"test")


def test_held_out_accuracy(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = [r for r in language.held_out_predictions(docs).collect() if r.held_out]
    right = sum(r.lang_pred == truth[r.doc_id] for r in found)
    assert len(found) > 30 and right >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark):
    rows = document_rows() + [(-1, "123 456 !", "en", None, None)]
    for r in language.held_out_predictions(documents(spark, rows)).collect():
        text = dict((d, t) for d, t, *_ in rows)[r.doc_id]
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in text or ""))


def test_unseen_words_fall_back_to_shorter_grams():
    import numpy as np
    model = language.Model(["a", "b"], {"word": np.array([1., -1.]), "3:<xy": np.array([-2., 2.]),
                                        "1:x": np.array([5., -5.])})
    assert model.word_scores("word")[0] == 1
    assert model.word_scores("xyz")[0] == -2
    assert model.word_scores("qx")[0] == 5
    assert model.word_scores("qq")[0] == 0


def test_unlabelled_texts_stay(spark):
    rows = [(1, "plain words", None, None, None), (2, "слова", None, None, None), (3, "1 2", None, None, None)]
    assert sorted(r.doc_id for r in language.keep_identified(documents(spark, rows)).collect()) == [1, 2]


def test_texts_in_a_script_without_labels_go(spark):
    rows = [(k, f"the grain market and the harbour {k}", "en", None, None) for k in range(20)]
    rows += [(20, "зерно и рынок", None, None, None), (21, "a market and grains", None, None, None),
             (22, "你好", "zh", None, None)]
    kept = {r.doc_id for r in language.keep_identified(documents(spark, rows)).collect()}
    assert kept == {*range(20), 21, 22}


def test_texts_stay_by_their_predicted_language(spark):
    rows = [(k, f"the grain market and the harbour {k}", "en", None, None) for k in range(20)]
    rows += [(k, f"der alte Hafen und das Korn {k}", "de", None, None) for k in range(20, 40)]
    rows += [(40, "der Hafen", None, None, None), (41, "зерно и рынок", None, None, None), (42, "7", None, None, None)]
    docs = documents(spark, rows)
    found = language.identify(docs, language.train(docs), least_known=0.5).select("doc_id", "language.lang").collect()
    assert {r.doc_id: r.lang for r in found} == {
        **{k: "en" if k < 20 else "de" for k in range(40)}, 40: "de", 41: "und", 42: "und"}
    kept = {r.doc_id for r in language.keep_identified(docs).collect()}
    assert kept == {r.doc_id for r in found if r.lang != "und"}


def test_rare_languages_are_learned_from_large_tables(spark):
    rows = [(k, f"the grain market {k}", "en", None, None) for k in range(4000)]
    rows += [(-k, f"der alte Hafen {k}", "de", None, None) for k in range(1, 4)]
    model = language.train(documents(spark, rows), sample_rows=40)
    assert model.predict("der Hafen")[0] == "de" and model.predict("the market")[0] == "en"


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(KEY(v, size, "t") for v in range(size)) == list(range(size))


# Invented values, made up for the test.
PRIVATE = {
    "email": "jane.roe7@mail.example.org", "card": "4111 1111 1111 1111", "ssn": "219-09-9999",
    "ip": "169.122.221.182", "date": "1984-02-29", "phone": "+1 (136) 555-7479",
    "iban": "GB82 WEST 1234 5698 7654 32", "secret": "9233a8ecf7c5b09fe5949719b6b82bc439e9329b",
}


def test_pseudonyms_keep_the_format_and_link_equal_values():
    shape = lambda s: re.sub("[a-f0-9]", "h", s) if len(s) == 40 else re.sub(r"\d", "9", s)
    for kind, value in PRIVATE.items():
        new, found = pseudonymise(f"Met: {value}, then.", KEY)
        again, _ = pseudonymise(f"({value})", KEY)
        assert [f["kind"] for f in found] == [kind] and value not in new
        made = again[1:-1]
        assert made in new
        if kind not in ("ip", "email", "iban"):
            assert shape(made) == shape(value)
        if kind == "card":
            digits = made.replace(" ", "")
            assert luhn_digit(digits[:-1]) == digits[-1]
        assert [f["kind"] for f in pseudonymise(made, KEY)[1]] == [kind]


def test_values_next_to_other_digits_and_capitals():
    """Cards and accounts made up for the test."""
    card, iban, phone = "4111 1111 1111 1111", "BE68 5390 0754 7034", "+1 136 555 7479"
    for value, text in [(card, "{} 12/27"), (card, "{} 123"), (card, "12 {}"), (card, "{} 12/25/1990"),
                        (card.replace(" ", "-"), "12-{}-1227"), (card.replace(" ", ""), "{} 123"),
                        ("3782 822463 10005", "{} 1234"), (card, "GB82 WEST 1234 5698 7654 32 {}"),
                        (iban, "{} BIC"), (iban, "NR34 {} BIC GEBABEBB"), (iban, f"{{}} {iban}"),
                        (phone, "{} 12/25/1990")]:
        new, found = pseudonymise(text.format(value), KEY)
        alone, _ = pseudonymise(value, KEY)
        assert value not in new and alone in new, text


def test_month_first_dates():
    made = {pseudonymise(f"12/{day}/1990", KEY)[0] for day in range(13, 32)}
    assert len(made) == 19 and not any(f"12/{day}/1990" in made for day in range(13, 32))
    assert all(int(m[:2]) <= 12 < int(m[3:5]) for m in made)


def test_invalid_values_and_plain_text_stay():
    for text in ("4111 1111 1111 1112", "999.1.1.300", "2023-02-30", "000-12-3456", "page 12 of 300", "",
                 None, "3.14159", "version 2.0.1"):
        assert pseudonymise(text, KEY) == (text, [])


def test_pipeline(spark, small):
    result = corpus_pipeline.run(spark, small)
    docs = {r.doc_id for r in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()}
    rows = result.collect()
    packed = {r.doc_id for r in rows}
    assert packed < docs and len(packed) > 0.7 * len(docs)
    assert all(len(r.ids) == 4 * r.length for r in rows)
    assert sum(len(r.ids) for r in sequences(result).collect()) == 4 * sum(r.length for r in rows)


def test_stages_take_odd_and_empty_tables(spark, small):
    docs = documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns
        assert stage(spark, docs, small).count() > 0
        assert stage(spark, spark.createDataFrame([], SCHEMA), small).count() == 0


def test_time_grows_with_length_only():
    """Long runs of letters and digits, and a text with very many addresses; made up for the test."""
    import time

    permute = Permutation(b"key")
    start = time.monotonic()
    for text in ("a" * 1_000_000 + "@", "a1" * 500_000, "9" * 1_000_000, "a." * 500_000 + "1",
                 "1111-" * 200_000, "ab@cd.ef " * 30_000):
        new, found = pseudonymise(text, permute)
        assert len(new) == len(text)
    assert len(found) == 30_000 and time.monotonic() - start < 30


def test_punctuation_before_an_address():
    permute = Permutation(b"key")
    plain, marked = (pseudonymise(t, permute)[0] for t in ("jo.doe@mail.org", "see __jo.doe@mail.org"))
    assert marked == "see __" + plain and plain != "jo.doe@mail.org"
