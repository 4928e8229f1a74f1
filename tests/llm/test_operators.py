"""The corpus operators against brute-force versions on small made-up tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from starloom.llm import bpe, exact, licenses, packing, quality, shards, simhash, urls
from starloom.llm.components import connected_components
from tests.llm.samples import SCHEMA, document_rows, documents, prose

ROWS = document_rows()
SPACE = re.compile("[\x20\x09-\x0d]+")


def split_words(text):
    return [w for w in SPACE.split(text or "") if w]


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    found = defaultdict(list)
    fill = defaultdict(list)
    for r in packing.packed_documents(documents(spark)).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        fill[r.sequence_id].append((r.offset, r.length))
    assert len(found) == len(ROWS)
    for doc_id, text, *_ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)] if len(ids) > 2048 else [0, len(ids)]
        expected = [(k, a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b])))
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        assert sorted(found[doc_id]) == expected
    for places in fill.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    total = sum(n for places in fill.values() for _, n in places)
    assert len(fill) <= -(-total // 2048) + 1


def test_exchange_between_groups_fills_sequences(spark):
    """Many small groups end near the bound that all rows together allow."""
    lengths = [(k, (k * 7919) % 900 + 1) for k in range(6000)]
    packed = packing.pack(spark.createDataFrame(lengths, "doc_id bigint, length bigint"), group_rows=300)
    sizes = Counter()
    rows = packed.collect()
    for r in rows:
        sizes[r.sequence_id] += r.length
    assert sorted((r.doc_id, r.length) for r in rows) == lengths
    assert max(sizes.values()) <= 2048
    assert len(sizes) <= -(-sum(n for _, n in lengths) // 2048) + 3


def test_sequences_rebuild_token_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(documents(spark, ROWS[:20]), path)
    whole = packing.sequences(packing.pack(pieces.drop("lang", "source", "n_chars"))).collect()
    assert sum(len(r.ids) for r in whole) == 4 * sum(r.length for r in pieces.collect())


def test_packed_tokens_hold_the_ids(spark):
    packed = packing.packed_tokens(documents(spark))
    assert sorted(packed.columns) == ["doc_id", "ids", "length", "offset", "piece", "sequence_id", "start"]
    found = packed.collect()
    expected = packing.packed_documents(documents(spark)).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in found) \
        == sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in expected)


@pytest.mark.parametrize("lengths, bound", [([1500] * 7, 7), ([1024] * 8, 4), ([683] * 7, 4), ([], 0),
                                            ([2048, 1], 2)])
def test_lower_bound(lengths, bound):
    import numpy as np
    sizes = np.array(lengths, "int64")
    assert packing.bin_lower_bound(sizes, 2048) == bound
    assert len(set(packing.best_fit_decreasing(sizes, 2048)[0].tolist())) == bound


def exact_expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), doc_id))
    return {d: (min(g)[1], len(g), min(g)[1] == d, hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, d in g}


@pytest.mark.parametrize("memory", [64 << 20, 1])
def test_exact_groups(spark, memory):
    """With next to no memory every text goes through spill files; the groups stay the same."""
    found = exact.exact_groups(documents(spark), map_memory=memory, reduce_memory=memory).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == exact_expected(ROWS)


def test_drop_copies_keeps_rows_without_id(spark):
    rows = [(None, "same", None, None, None), (2, "same", "en", None, 4), (1, "sa me", "en", None, 5)]
    kept = exact.drop_copies(documents(spark, rows))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_bpe_matches_tiktoken(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    encoding = tiktoken.Encoding("own", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens={})
    found = {r.doc_id: tuple(r[1:]) for r in bpe.token_digests(documents(spark)).collect()}
    for doc_id, text, *_ in ROWS:
        ids = encoding.encode_ordinary(text or "")
        assert found[doc_id] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                                 hashlib.sha256((text or "").encode()).hexdigest())


def test_long_matches():
    """Texts without a white space, against the native tokenizer; made up for the test."""
    import random
    import time

    import tiktoken

    ranks = packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encode = tiktoken.Encoding("own", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    rng, codec = random.Random(4), bpe.Codec(ranks)
    texts = ["a" * 1_000_000, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000)), "abc" * 30_000]
    for _ in range(60):
        letters = rng.choice(["ab", "aeinst", "=-", "éa", "中文a", "the"])
        part = "".join(rng.choices(letters, k=rng.randrange(1, 40)))
        texts.append((part * rng.randrange(1, 60))[:rng.randrange(65, 1500)])
    start = time.monotonic()
    found = codec.round_trip(texts)
    assert time.monotonic() - start < 60
    for text, (ids, raw) in zip(texts, found):
        assert ids.tolist() == encode(text) and raw == text.encode()


def test_decode_of_any_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = bpe.encode_and_decode(documents(spark), path).select("text", "tokens.ids")
    for r in bpe.decode(rows, path).collect():
        assert bytes(r.decoded) == (r.text or "").encode()


def license_expected(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
              if words[k:k + len(phrase.split())] == phrase.split()]
    at = [k for k, _ in places]
    return (len(words), len(at), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in places})))


def test_license_report(spark):
    texts = ["Under the MIT License, MIT-license. cc by cc by", "GNU\ngeneral (Public) license; apache license",
             "émit license", "MIT licensed", "apache LICENSE " * 50, None, "",
             # A notice that names its license in no phrase, with two words changed.
             "filler " * 200 + "Permission is hereby granted, free of cost, to any person obtaining a "
             "copy of this program and associated documentation files" + " filler" * 200]
    rows = ROWS + [(k, t, None, None, None) for k, t in enumerate(texts)]
    found = {r.doc_id: r for r in licenses.license_report(documents(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        assert tuple(found[doc_id][1:6]) == license_expected(text)
        assert set(filter(None, found[doc_id].base_labels.split(","))) <= set(found[doc_id].labels.split(","))
    assert found[7].labels == "mit" and 0.8 <= found[7].score < 1
    assert found[0].score == 1 and found[6].score == 0


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("a Creative Commons Attribution-NoDerivatives 4.0 International License", "cc-by-nd"),
    ("under the Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("the Creative Commons Attribution-Non Commercial-Share Alike License", "cc-by-nc-sa"),
    ("Licensed under CC BY 4.0", "cc-by"),
    # The phrase "cc by" is a finding of its own.
    ("Licensed under CC BY-SA 4.0", "cc-by,cc-by-sa"),
    ("Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc"),
    ("This work is licensed under the MIT license version 3 for general public use", "mit"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation, either version 3", "gpl"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "Lesser General Public License as published by the Free Software Foundation", "lgpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
     "copies.", "isc"),
    ("you may attribute creative people in common", "")])
def test_related_licenses_keep_apart(text, labels):
    words = licenses.words_of(text)
    templates = {w for _, t in licenses.NOTICES for w in licenses.words_of(t)}
    index = licenses.TemplateIndex(licenses.NOTICES, dict.fromkeys(templates, 1), 0.8, 60)
    phrases = {p.encode(): label for p, label in licenses.PHRASES.items()}
    found = {label for _, label in licenses.phrase_places(words, phrases)}
    assert ",".join(sorted(found | index.matches(words).keys() | licenses.creative_commons(words))) == labels


def test_template_search_loses_no_match():
    """Filters and index against the containment of every template in a block at every word."""
    import random
    rng = random.Random(3)
    templates = [(str(k), " ".join(rng.sample("abcdefghijklmnop", 6))) for k in range(8)]
    frequency = {w.encode(): rng.randint(0, 5) for w in "abcdefghijklmnop"}
    index = licenses.TemplateIndex(templates, frequency, 0.8, 8)
    for _ in range(300):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz").encode() for _ in range(30)]
        expected = {}
        for label, text in templates:
            tokens = set(text.encode().split())
            best = max(len(tokens & set(words[k:k + 12])) for k in range(30)) / 6
            if best >= 5 / 6:
                expected[label] = best
        assert index.matches(words) == expected


def test_templates_are_found_wherever_they_stand():
    """A notice spread over 46 words, and one with more different words than the shortest block."""
    notice = dict(licenses.NOTICES)["bsd"].split()
    spread = " filler filler ".join(list(dict.fromkeys(notice))[:16]).split()
    whole = [f"w{k}" for k in range(300)]
    templates = [("bsd", " ".join(notice)), ("whole", " ".join(whole))]
    index = licenses.TemplateIndex(templates, dict.fromkeys(map(str.encode, notice + whole), 1), 0.8, 60)
    for before in range(0, 70, 5):
        text = " ".join(["filler"] * before + spread + ["filler"] * 700 + whole)
        assert index.matches(licenses.words_of(text)) == {"bsd": 16 / 19, "whole": 1}


def simhash_expected(rows):
    import xxhash
    marks = {}
    for doc_id, text, *_ in rows:
        words = split_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    parent = {d: d for d in marks}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = list(marks)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if (marks[a] ^ marks[b]).bit_count() <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (f"{marks[d]:016x}", root(d)) for d in ids}


def test_near_copies(spark):
    rows = ROWS + [(k, ROWS[59][1].replace(" ", " new " if k == 3 else "  ", k), None, None, None)
                   for k in range(5)]
    found = {r.doc_id: tuple(r[1:]) for r in simhash.near_copies(documents(spark, rows)).collect()}
    assert found == simhash_expected(rows)


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("crowd", [2, 64])
def test_fingerprint_links_connect_all_within_distance(spark, crowd, distance):
    """Crowded keys and small ones find the same groups as comparing all pairs."""
    import random
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.choice([0, 1, 2, 3, 4]))})
                   for _ in range(25)}
    values = sorted(values)
    signed = [(k, v - (1 << 64) if v >> 63 else v) for k, v in enumerate(values)]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "node bigint, fingerprint bigint"),
                                      distance, crowd=crowd)
    found = {r.node: r.component for r in connected_components(links).collect()}
    label = list(range(len(values)))
    near = [(a, b) for a in label for b in range(a) if (values[a] ^ values[b]).bit_count() <= distance]
    for _ in label:
        for a, b in near:
            label[a] = label[b] = min(label[a], label[b])
    assert [found.get(k, k) for k in range(len(values))] == label


def test_many_small_groups_are_compared_together():
    import numpy as np
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 5, 500)
    group = np.repeat(np.arange(500), sizes)
    values = rng.integers(-2 ** 62, 2 ** 62, 500)[group] ^ np.left_shift(1, rng.integers(0, 62, len(group)))
    links = {link for start in range(16)
             for link in simhash.ring_links(values, sizes, np.full(500, start), 16, 2, at_once=100)}
    assert all(group[a] == group[b] for a, b in links)
    # All of a group differ from its centre in one bit, so over all starts each group is connected.
    label = list(range(len(group)))
    for _ in range(4):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert len(set(label)) == 500


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(500, 400)], "a int, b int")
    found = {r.node: r.component for r in connected_components(chain).collect()}
    assert found == dict.fromkeys(range(101), 0) | {500: 400, 400: 400}


def test_shards(spark):
    found = shards.shuffle_into_shards(documents(spark), bucket_bytes=500).collect()
    assert sorted((r.doc_id, r.text or "") for r in found) == sorted((d, t or "") for d, t, *_ in ROWS)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24) and 0 <= r.shard < 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = {r.doc_id: r.shard for r in shards.shuffle_into_shards(documents(spark), shards=25).collect()}
    assert grown == {r.doc_id: r.grown_shard for r in found}
    assert shards.shuffle_into_shards(documents(spark, [])).count() == 0
    for r in shards.shard_plan(documents(spark)).collect():
        text = (dict((d, t) for d, t, *_ in ROWS)[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))


def test_written_shards_hold_all_records_in_slot_order(spark, tmp_path):
    import pyarrow.parquet as pq

    shards.write_shards(shards.shuffle_into_shards(documents(spark), bucket_bytes=500), str(tmp_path / "out"))
    texts = {}
    for shard in (tmp_path / "out").glob("shard=*"):
        slots = []
        for bucket in sorted(shard.glob("bucket=*"), key=lambda p: int(p.name.split("=")[1])):
            for file in sorted(bucket.glob("*.parquet")):
                rows = pq.ParquetFile(file).read().to_pylist()
                slots += [r["slot"] for r in rows]
                texts |= {r["doc_id"]: r["text"] for r in rows}
        assert slots == list(range(len(slots)))
    assert texts == {doc_id: text for doc_id, text, *_ in ROWS}


def test_clashing_column_names(spark):
    """Columns named like intermediate or result ones come through, or are replaced where stated."""
    from pyspark.sql import functions as F

    from starloom.llm import language, pseudonyms

    names = ["group", "open", "known", "private", "made", "best", "record"]
    docs = documents(spark).select("*", *[F.lit(n).alias(n) for n in names])
    for work in (language.keep_identified, exact.drop_copies, simhash.drop_near_copies, pseudonyms.with_pseudonyms,
                 lambda d: packing.pack(d.withColumn("length", F.lit(9))), shards.shuffle_into_shards):
        rows = work(docs).select(*names).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(names)]


def url_expected(url):
    _, mark, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if mark else ""
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for verdict, rule in urls.RULES
            if (host == (h := rule.split("/")[0]) or host.endswith("." + h)) and path.startswith(rule[len(h):])]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts(spark):
    addresses = ["http://www.Example.com/en/1?x", "https://a.example.com/en/", "http://example.com/en",
                 "http://example.com", "//example.com/en/", None, "", "http://b.net/es/x#y", "x://NET/fr/",
                 "http://notexample.com/en/z", "http://net/en/es/", "http://com/", "http://a.b.www.example.com/en/a/b",
                 "http://é.com/ /", "http://x.net?/es/", "a://b://com/en/"]
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id bigint, url string")
    assert {r.page_id: tuple(r[1:]) for r in urls.url_verdicts(pages).collect()} \
        == {k: url_expected(u) for k, u in enumerate(addresses)}


def quality_expected(text):
    text = text or ""
    words = split_words(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if split_words(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_quality_report(spark):
    import random
    good = prose(random.Random(1), 300)
    rows = ROWS + [(1, good, None, None, None), (2, good.replace(" ", " ### "), None, None, None),
                   (3, "a b c " * 60, None, None, None)]
    found = {r.doc_id: r for r in quality.quality_report(documents(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        assert tuple(found[doc_id][1:7]) == quality_expected(text)
        assert not (found[doc_id].base_failed and found[doc_id].kept)
    assert found[1].kept and not found[2].kept and not found[3].kept


def test_cheap_rejecting_rules_run_first():
    slow = quality.Rule("slow", lambda m: sum(range(20_000)) < 0)
    strict = quality.Rule("strict", lambda m: True)
    assert [r.name for r in quality.order_rules(["a", None], [slow, strict])] == ["strict", "slow"]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for work in (packing.packed_documents, exact.exact_groups, bpe.token_digests, licenses.license_report,
                 simhash.near_copies, shards.shard_plan, quality.quality_report):
        assert work(empty).count() == 0
