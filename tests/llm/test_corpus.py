"""Corpus operators against plain versions of themselves, on small made-up texts."""

import hashlib
import os
import random
import tracemalloc
from zlib import crc32

import numpy as np
import pytest

from urbanflow.llm import suffix_dedup, token_counts
from urbanflow.llm.decontamination import drop_contaminated, find_benchmark_passages
from urbanflow.llm.encoding import WordEncoder, load_tokenizer, pack
from urbanflow.llm.licenses import find_licenses
from urbanflow.llm.ngram_join import drop_near_duplicates, linked_documents, local_links, similar
from urbanflow.llm.packing import balance, pack_documents
from urbanflow.llm.spot_signatures import fingerprint_edits
from urbanflow.llm.suffix_dedup import BlindTrie, dealt_segments, remove_repeats, removal_report, unpacked_segments
from urbanflow.llm.token_counts import count_tokens
from urbanflow.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from urbanflow.llm.toxicity import drop_toxic, score_toxicity
from urbanflow.llm.url_rules import judge_urls

DOCS = "doc_id long, text string, lang string, n_tokens string, component string, n long"


def tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n))


def texts():
    """Copies, near copies, shared passages, odd and missing texts."""
    rng = random.Random(7)
    base, passage = words(rng, 120), words(rng, 30)
    near = base.split()
    near[60] = "changed"
    out = [base, base, " ".join(near), words(rng, 80) + " " + passage + ".", passage + "\n\n" + words(rng, 50)]
    out += [None, "", "  ", "one two", "one two", "ONE  two", "x" * 300, "the of and", "é" * 60, words(rng, 3000)]
    return [*out, *(words(rng, rng.randint(1, 60)) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", "clash", "clash", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def plain(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_word_encoder_equals_tokenizer():
    path = tokenizer("byte_bpe_50k.json")
    odd = ["a  b", "a   b", " \n x", "x<|endoftext|> y \n", "", " ", "a\n\n b's 'll", "　 x", "don't  stop\t now\r\n ",
           "ab\n\nNext. a.\nB\n.\nC é.\n\nF a.b!!?c \nq ×.y", "long" * 50 + ". " + "long" * 50, *filter(None, texts())]
    whole = load_tokenizer(path).encode_batch(odd, add_special_tokens=False)
    encoder = WordEncoder(path)
    for _ in range(2):  # the second time from what it kept
        assert encoder.encode(odd) == [pack(e.ids) for e in whole]


def test_token_counts(docs, no_docs):
    path = tokenizer("word_bpe_49k.json")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path, limit=100).collect()}
    for doc, text in plain(docs).items():
        n = len(load_tokenizer(path).encode(text, add_special_tokens=False).ids)
        assert found.pop(doc) == (len(text.encode()), n, n > 100)
    assert not found and count_tokens(no_docs, path).count() == 0


def test_token_counts_of_repeated_words(spark, monkeypatch):
    """Rare and frequent words alike, whichever the sample holds; a word's uses
    meet by one shuffle of the words."""
    path = tokenizer("word_bpe_49k.json")
    docs = spark.createDataFrame([(None if i % 50 == 7 else i, f"same same unseen{i % 9} alone{i}") for i in range(300)], "doc_id long, text string")
    expected = {}
    for doc, text in docs.collect():
        n = len(load_tokenizer(path).encode(text, add_special_tokens=False).ids)
        expected[doc] = expected.get(doc, 0) + n
    for most_used in ({32: 3}, {32: 250_000}):
        monkeypatch.setattr(token_counts, "FREQUENT", most_used)
        counts = count_tokens(docs, path)
        assert {r.doc_id: r.n_tokens for r in counts.collect()} == expected
        plan = counts._jdf.queryExecution().sparkPlan().toString() + counts._jdf.queryExecution().executedPlan().toString()
        assert plan.split("== Initial Plan ==")[-1].count("Exchange hashpartitioning(word") == 1


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 4000):
        for most in (1, 2, 50_000, 2**32):
            ids = rng.integers(0, most, n, dtype=np.uint64).astype("<u4")
            ids[::37] = 2**32 - 1
            data = encode_blocks(ids)
            assert (decode_blocks(data) == ids).all()
            assert (decode_blocks(data, 100, 300) == ids[100:300]).all()


def test_token_files(spark, docs, no_docs, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    write_token_files(docs, str(tmp_path / "ids"), path)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for doc, text in sorted(plain(docs).items()):
        ids = load_tokenizer(path).encode(text, add_special_tokens=False).ids + [0]
        assert found[doc] == (start, len(ids), crc32(pack(ids)))
        start += len(ids)
    write_token_files(no_docs, str(tmp_path / "none"), path)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing(docs, no_docs):
    path = tokenizer("byte_bpe_50k.json")
    pieces = pack_documents(docs, path, capacity=512, grain=64).toPandas()
    for doc, text in plain(docs).items():
        ids, at = load_tokenizer(path).encode(text, add_special_tokens=False).ids + [1], 0
        for p in pieces[pieces.doc_id == doc].sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == crc32(pack(ids[at : at + p.length]))
            at += p.length
        assert at == len(ids)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.length.sum() <= 512 and (window.offset == window.length.cumsum() - window.length).all()
    assert pack_documents(no_docs, path).count() == 0


def test_differencing_fills_windows():
    sizes = np.random.default_rng(2).integers(1, 257, 3000)
    sums = np.bincount(balance(sizes, 2048), sizes)
    assert sums.max() <= 2048 and sizes.sum() > 0.98 * 2048 * len(sums)


def shingles(text):
    w = text.encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_linked_documents(docs, no_docs):
    sets = {doc: shingles(text) for doc, text in plain(docs).items()}
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and sets[b] and similar(len(sets[a] & sets[b]), len(sets[a]), len(sets[b])):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {d: new if c == old else c for d, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(docs).collect()}
    assert found == {d: (len(sets[d]), component[d]) for d in sets}
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(d for d in sets if component[d] == d)
    assert linked_documents(no_docs).count() == 0


def test_local_links_join_the_same_groups_as_all_pairs():
    rng = random.Random(3)
    base = rng.sample(range(10**6), 60)
    sets = [sorted({*rng.sample(base, 60 - k % 9), *(10**6 + 100 * k + i for i in range(k % 7))}) for k in range(120)]
    links = local_links([len(s) for s in sets], [np.array(s, np.uint64) for s in sets], [0] * len(sets))
    component = lambda pairs: _components(len(sets), pairs)
    every = [(a, b) for a in range(120) for b in range(a) if similar(len({*sets[a]} & {*sets[b]}), len(sets[a]), len(sets[b]))]
    assert component(links) == component(every) and len(links) < 120


def _components(n, pairs):
    group = list(range(n))
    for a, b in pairs:
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group]
    least = {}
    return [least.setdefault(g, i) for i, g in enumerate(group)]


def assert_repeats_removed(docs):
    seen, found = set(), {r.doc_id: r for r in removal_report(docs).collect()}
    for doc, text in sorted(plain(docs).items()):
        data = text.encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = (b"\0" + bytes(gone)).count(b"\0\1")
        assert found[doc][1:] == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())


def test_removed_passages(docs, no_docs):
    assert_repeats_removed(docs)
    cut = remove_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert removal_report(no_docs).count() == 0


def test_removed_passages_with_any_other_columns(spark):
    """Columns named like the operator's own, and a null text, come back as they were."""
    passage = "A passage made up for this test, which is a little longer than fifty bytes. "
    rows = [(1, passage + "One.", 7, "a", "b", "c"), (2, "Two. " + passage, 0, "d", None, "e"), (3, None, None, "f", "g", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, repeats string, ranges string, id string")
    cut = sorted(map(tuple, remove_repeats(docs).collect()))
    assert cut == [(1, passage + "One.", 80, "a", "b", "c"), (2, "Two. ", 5, "d", None, "e"), (3, None, None, "f", "g", "h")]


def most_in_a_bucket(docs):
    size = lambda r: sum(x.nbytes for x in unpacked_segments([r.segments]))
    sizes = {}
    for r in dealt_segments(docs).where("segments is not null").collect():
        sizes[r.bucket] = sizes.get(r.bucket, 0) + size(r)
    return max(sizes.values())


def test_hashes_take_little_room():
    """Equal strings have equal hashes wherever they stand, others do not."""
    data = np.tile(np.random.default_rng(3).integers(0, 256, 1_000_003, dtype=np.uint8), 4)
    start = np.arange(0, len(data) - 90, 1000)
    start = np.unique(np.concatenate([start, start[start < 1_000_003] + 1_000_003]))
    tracemalloc.start()
    found = suffix_dedup.hashes(data, start, start + 50 + start % 1_000_003 % 40)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * len(data)
    strings = [data[a : a + 50 + a % 1_000_003 % 40].tobytes() for a in start]
    assert len(set(zip(strings, found.tolist()))) == len(set(strings)) == len(set(found.tolist())) < len(start)


def test_frequent_strings_do_not_fill_a_bucket(spark, monkeypatch):
    """Made-up texts in which one phrase stands in every passage."""
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 40_000)
    rng = random.Random(11)
    texts = ["".join("a frequent phrase of all " + "".join(rng.choices("abcdefgh", k=12)) for _ in range(40)) for _ in range(300)]
    texts += [texts[3][100:400] + t[:200] for t in texts[:20]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    assert most_in_a_bucket(docs) < 4 * 40_000
    assert_repeats_removed(docs)


def test_runs_of_equal_characters_stay_small(spark):
    """Made-up rules, padding and repeated lines."""
    runs = ["x" * 70, "a" + "x" * 50 + "b", "x" * 400, "-=" * 90, "begin " + "-=" * 200 + " end", "=-" * 40, "abc" * 60 + "x" * 99, "a line of some length, which comes again and again\n" * 9]
    docs = spark.createDataFrame([*enumerate([*runs, *runs[::-1]])], "doc_id long, text string").repartition(3)
    assert_repeats_removed(docs)
    long = spark.createDataFrame([(1, "x" * 3_000_000), (2, runs[-1] * 4000)], "doc_id long, text string")
    assert most_in_a_bucket(long) < 2_000_000


def test_blind_trie_finds_equal_strings():
    rng, trie, seen = random.Random(4), BlindTrie(), set()
    for _ in range(3000):
        text = bytes(rng.choices(b"\0ab", k=7))
        assert (trie.add(text) is not text) == (text in seen) or text in seen
        assert trie.add(text) == text
        seen.add(text)


def test_fingerprints(docs, no_docs):
    own = plain(docs)
    order = sorted(own, reverse=True)
    for r in fingerprint_edits(docs).collect():
        text, following = own[r.doc_id], own[order[(order.index(r.doc_id) + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        assert text != following or r.near_next == 1
    assert fingerprint_edits(no_docs).count() == 0


def test_licenses(spark, no_docs):
    rows = [(1, "Some code.\nReleased under the MIT License.\nMore"), (2, "licensed to kill. All fine"), (3, None),
            (4, "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.licenses, r.unmatched) for r in find_licenses(docs).collect()}
    assert found == {1: (["MIT"], []), 4: (["Apache-2.0"], [])}
    assert find_licenses(no_docs).count() == 0


NOTICES = {
    "GPL-3.0-or-later": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
    "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS.
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
    "GPL-3.0-only": "This work is licensed under the\nGNU General Public License, version 3.\n",
    "CC-BY-4.0": "This work is licensed under a\nCreative Commons Attribution 4.0 International License.\n",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.\n",
    "proprietary": "Copyright (c) 2020 Nobody\nAll rights reserved.\n",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_wrapped_notices(spark):
    """Whole notices as their licences word them, plain and in a comment, below a made-up title."""
    plain = {name: "A program\n\n" + text for name, text in NOTICES.items()}
    comments = {name: "".join(f" * {line}\n" for line in text.split("\n")) for name, text in plain.items()}
    rows = [(f"{name} {i}", text) for i, texts in enumerate((plain, comments)) for name, text in texts.items()]
    found = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert {k: (r.licenses, r.unmatched) for k, r in found.items()} == {k: ([k.split()[0]], []) for k, _ in rows}
    assert found["GPL-3.0-or-later 0"].sentences == ["GplFree", "GplWarranty"]
    assert found["Apache-2.0 0"].sentences == ["ApacheGrant", "ApacheComply", "ApacheCopy"]


def test_benchmark_passages(spark, docs, no_docs):
    rng = random.Random(9)
    items = [words(rng, 40) for _ in range(5)]
    bench = spark.createDataFrame([*enumerate(items), (5, None), (6, "short")], "item_id long, text string")
    edited = items[3][:50] + "#" + items[3][51:]
    rows = [(1, words(rng, 99) + "\n" + items[0].upper()), (2, edited), (3, words(rng, 200)), (4, items[2][20:140]), (5, None)]
    leaky = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_passages(leaky, bench).collect()}
    assert found == {(2, 3), (4, 2)} | ({(1, 0)} if items[0].upper().lower() == items[0] and items[0].isascii() else found & {(1, 0)})
    assert drop_contaminated(docs, bench).count() == docs.count()
    assert find_benchmark_passages(no_docs, bench).count() == 0
    assert find_benchmark_passages(leaky, bench.limit(0)).count() == 0


def test_repetition_is_no_passage(spark):
    """Made-up rules, indents and tables: long ones take bounded room, and none counts as a quote."""
    code = "".join(f"{' ' * 40}if value_{i} == {i * 7}:\n{' ' * 200}return {i}\n" for i in range(9))
    table = "| --- | :-: " * 30
    rows = [(1, " " * 200), (2, "-" * 90), (3, "-=" * 90), (4, table), (5, code), (6, "total\n" + "-=" * 80 + "\n" + table)]
    bench = spark.createDataFrame(rows * 20, "item_id long, text string")
    texts = [" " * 1_000_000, "milk\n" + "-" * 100 + "\neggs", "=-" * 300_000, table * 2000, "x\t" * 400_000,
             "so:\n" + code.replace(" " * 40, "\t"), "x" * 500_000 + code]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.first_byte for r in find_benchmark_passages(docs, bench).collect()}
    assert found.keys() == {(5, 5), (6, 5)}
    assert found[5, 5] < 300 and 0 <= found[6, 5] - 499_900 < 400


def test_edited_quotes_follow_edit_distance(spark):
    """Quotes of 80 bytes with random edits are found exactly if some 80 bytes
    of the item lie in the text within five edits."""

    def edits(passage, text):
        row = [0] * (len(text) + 1)
        for i, x in enumerate(passage, 1):
            row, above = [i], row
            for j, y in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return min(row)

    rng = random.Random(9)
    item = " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(60))
    docs, near = [], set()
    for i in range(80):
        at = rng.randrange(20, len(item) - 100)
        quote = list(item[at : at + 80])
        for _ in range(rng.choice([0, 3, 5, 6, 7, 12])):
            k = rng.randrange(len(quote))
            quote[k : k + 1] = rng.choice(["", "z", quote[k] + "z"])
        docs.append((i, "".join(rng.choices("uvwxy", k=20)) + "".join(quote) + "".join(rng.choices("uvwxy", k=20))))
        if any(edits(item[a : a + 80], docs[i][1]) <= 5 for a in (at, *range(at - 5, at + 6))):
            near.add(i)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = find_benchmark_passages(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert 30 < len(near) < 75 and {r.doc_id for r in found.collect()} == near


def test_short_quotes_of_benchmark_items(spark):
    """Quotes of any passage length, from every place of an item, between made-up words."""
    rng = random.Random(10)
    plain = lambda n: words(rng, n).replace("é", "f").replace("ß", "g")
    items = [plain(60), plain(50)]
    quotes = [(n, at) for n in (60, *range(80, 119)) for at in range(len(items[0]) - n + 1)]
    before, after = plain(30), plain(30)
    rows = [(i, before + items[0][at : at + n] + after) for i, (n, at) in enumerate(quotes)]
    leaky, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(leaky, bench).collect()}
    assert sorted(found) == [i for i, (n, _) in enumerate(quotes) if n >= 80]
    assert all(r.item_id == 0 and abs(r.first_byte - len(before)) < 24 for r in found.values())


def test_toxicity_on_held_out_rows(spark, no_docs):
    """The marking words are made up for the test."""
    rng = random.Random(5)
    rows = [(i, words(rng, 60) + (" zorgly vexnard" if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5000, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    held = [(i, y) for i, _, y in rows if crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out for i, _ in held)
    assert sum(found[i].predicted == y for i, y in held) > 0.97 * len(held)
    assert found[1000].predicted == 0
    assert drop_toxic(docs, labels).count() == 901 - sum(r.predicted for r in found.values())
    again = score_toxicity(docs.union(docs), labels.union(labels)).where("held_out").distinct()
    assert {(r.doc_id, r.predicted) for r in again.collect()} == {(i, r.predicted) for i, r in found.items() if r.held_out}
    assert score_toxicity(no_docs, labels).count() == 0
    assert {r.predicted for r in score_toxicity(docs, labels.limit(0)).collect()} == {0}


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "ads.net")]
    urls = {
        "https://A.Example.ORG/en/17?x": ("a.example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/2/1": ("example.org", "/en/2/1", "org/", "allow"),
        "http://example.org#/es/": ("example.org", "", None, "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://x.ads.net": ("x.ads.net", "", "ads.net", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
