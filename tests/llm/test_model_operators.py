"""Corpus operators that learn, encode, search or render, on small rows that the tests make up."""

import math
import os
import random
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ordermart.llm import language_id, language_model, neighbours, pieces
from ordermart.llm.html_text import extract_text, visible_text
from ordermart.llm.language_id import identify_languages
from ordermart.llm.language_model import score_texts
from ordermart.llm.licenses import file_licenses
from ordermart.llm.neighbours import nearest_vectors
from ordermart.llm.pieces import Encoder, decode_ids, encode_texts
from ordermart.llm.queries import piece_model
from ordermart.session import shared_dir


def test_pieces_equal_the_library_and_decode_back(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("aabcdee  the\n\té漢ing.1 ") for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    texts += ["", " ", "a" * 300, "x" + " " * 40 + "y", "word " * 2000]
    with open(piece_model(), "rb") as file:
        own = Encoder(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for text in texts:
        ids = np.frombuffer(own.encode(text), np.int32).tolist()
        assert ids == library.encode(text) and own.decode(ids) == text
    rows = spark.createDataFrame([(k, text) for k, text in enumerate([None, *texts[-4:]])], "ids long, text string")
    encoded = encode_texts(rows, piece_model(), ids="pieces")
    assert all(r.text == r.back for r in decode_ids(encoded, piece_model(), "pieces", "back").collect())


def test_words_that_come_again_outlast_new_ones(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 40)
    with open(piece_model(), "rb") as file:
        own = Encoder(file.read())
    searched, search = [], own._together
    monkeypatch.setattr(own, "_together", lambda words: searched.extend(words) or search(words))
    for k in range(20):
        own.encode_all(["the same words " + " ".join(f"new{k}x{n}" for n in range(10))])
    assert [searched.count(f"▁{word}") for word in ("the", "same", "words")] == [1, 1, 1]
    assert sum(map(len, own.remembered.values())) <= 40


def test_decoding_keeps_nulls_and_marks_broken_characters():
    with open(piece_model(), "rb") as file:
        own = Encoder(file.read())
    whole = np.frombuffer(own.encode("a 𓀀"), np.int32).tolist()
    lists = pa.array([None, [], whole, whole[:-1]], pa.list_(pa.int32()))
    assert own.decode_all(lists[1:]).to_pylist() == ["", "a 𓀀", "a \ufffd"]
    assert own.decode_all(lists).to_pylist()[0] is None


def test_language_model_counts_exactly_and_beats_single_words(spark):
    rng = random.Random(4)
    follow = {w: rng.sample("alpha beta gamma delta epsilon zeta".split(), 2) for w in "alpha beta gamma delta epsilon zeta".split()}

    def sentence():
        words = ["alpha"]
        while len(words) < 30:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [sentence() for _ in range(200)] + [None, "", "Alpha  unseen"]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(t for k, own in enumerate(tokens) if k % 4 for t in own)
    total = sum(counts.values())
    for k, own in enumerate(tokens):
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert found[k].base_score == pytest.approx(base) and found[k].score <= 0 and found[k].held_out == (k % 4 == 0)
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)
    assert {r.n_known for r in score_texts(docs, F.lit(False)).collect()} == {0}


def test_language_model_keeps_rare_pairs_whatever_the_filter_may_take(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randint(0, 80))) for _ in range(400)] + [None]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string").repartition(5)
    small, large = ({r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 0, size).collect()} for size in (1 << 10, 1 << 27))
    assert small.keys() == large.keys() == set(range(401))
    for k, own in large.items():
        assert small[k].score == pytest.approx(own.score) and small[k].n_known == own.n_known


def test_language_model_asks_a_large_filter_for_many_texts_together(spark):
    docs = spark.range(600).selectExpr("id doc_id", "repeat(concat('w', id, ' the '), 200) text").repartition(1)
    stored = Path(shared_dir(spark), "corpus")
    before = set(stored.glob("slices-*"))
    assert score_texts(docs, F.lit(True), 1 << 10).where("score < 0").count() == 600
    asked, = set(stored.glob("slices-*")) - before
    assert spark.read.parquet(str(asked)).count() == 1


@pytest.mark.parametrize("max_bytes", [1 << 10, 1 << 27])
def test_language_model_stays_close_to_exact_pair_counts(spark, monkeypatch, max_bytes):
    """Small pieces, all full, and one word that starts most pairs."""
    monkeypatch.setattr(language_model, "PIECE", 1 << 11)
    rng = random.Random(11)
    texts = [" ".join(w for _ in range(rng.randint(0, 60)) for w in ("the", f"w{int(rng.paretovariate(0.5)) % 9000}"))
             for _ in range(900)]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 4 != 0, max_bytes).collect()}
    tokens = [[*text.split(), None] for text in texts]
    learnt = [own for k, own in enumerate(tokens) if k % 4]
    single = Counter(w for own in learnt for w in own)
    double = Counter(pair for own in learnt for pair in zip([None, *own], own))
    follow = Counter(first for first, _ in double)
    total, held = sum(single.values()) + len(single) + 1, [k for k in found if k % 4 == 0]

    def exact(first, word):
        after = max(follow[first], 1)
        return math.log10((double[first, word] + after * (single[word] + 1) / total) / (single[first] + after))

    expected = sum(exact(*pair) for k in held for pair in zip([None, *tokens[k]], tokens[k]))
    assert abs(sum(found[k] for k in held) - expected) < 0.01 * sum(len(tokens[k]) for k in held)


def test_languages_on_held_out_texts(spark):
    words = {"en": "the of and that with from this which have".split(), "de": "der und nicht mit auch über wird sich eine".split(),
             "fr": "les des est une dans pour qui avec être".split()}
    rng = random.Random(6)
    rows = [(k, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for k, lang in enumerate(list(words) * 40)]
    rows += [(500, None, "en"), (501, "12 !?", "en"), (502, "the of and that", None), (503, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") % 5 != 0).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:120])
    assert [found[k].lang_pred for k in (500, 501, 502, 503)] == ["und", "und", "en", "und"]
    assert all(0 <= r.lang_score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_neighbour_search_takes_no_more_memory_for_more_queries():
    vectors = np.random.default_rng(1).standard_normal((3000, 8))
    forest = neighbours.Forest(np.arange(50), vectors[:50])
    tracemalloc.start()
    found = forest.nearest(np.arange(3000), vectors, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 3000 and peak < 30 << 20


@pytest.mark.parametrize("chunk", [10_000, 5])
def test_neighbours_recall_ties_and_unusable_vectors(spark, monkeypatch, chunk):
    monkeypatch.setattr(neighbours, "CHUNK", chunk)
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((600, 24)).astype(np.float32)
    vectors[300:] = vectors[0] + 0.1 * rng.standard_normal((300, 24))
    vectors[1:4] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (950, [0.0] * 24), (951, [float("nan")] * 24), (952, [None] + [1.0] * 23), (1000, [1.0, 2.0]), (None, [1.0] * 24)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        scores = unit @ unit[query]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in own) and len(own) == 5
        scores[query] = -2
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:5]))
    assert hits >= 0.9 * 60 and {r.query_id for r in found} == set(range(0, 600, 50))
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 50][:3] == [1, 2, 3]


def test_page_layout(spark):
    page = """<html><head><title>No</title></head><body><h1>A &amp; B</h1><p>one <b>two</b><br>three<p hidden>no
        <ul><li>x<li>y</ul><ol start=3><li>z</ol><table><tr><th>Name<th>N<tr><td>Apple pie<td>3</table>
        <script>var t = "</p>";</script><div style="display:none">no</div><pre>a\n  b</pre>end"""
    text = "A & B\n\none two\nthree\n\n- x\n- y\n\n3. z\n\nName       N\nApple pie  3\n\na\n  b\n\nend"
    assert visible_text(page) == text
    assert visible_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, page, 5), (2, None, 5), (3, "", 5)], "page_id long, html string, text int")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {1: text, 2: None, 3: ""}


@pytest.mark.parametrize("page, text", [
    ("a <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> b", "a x=2 b"),
    ('<span class="katex"><span class="katex-mathml"><math><mi>y</mi></math></span><span aria-hidden="true">y</span></span>', "y"),
    ("<svg><title>no</title><defs/><rect/><g><text>Sales</text><text>2020</text></g></svg>", "Sales 2020"),
    ("<textarea>one\n two</textarea>", "one\n two"),
    ("Size <select><option>S<option selected>M<option>L</select> now", "Size M now"),
    ("<select multiple><option>S<option>M</select>", "S M"),
    ("<table><tr>stray<td>a<td>b</table>", "stray\n\na  b"),
])
def test_everything_a_page_shows_is_text(page, text):
    assert visible_text(page) == text


def test_licenses_from_notices_and_folders(spark):
    mit, gpl = "Released under the MIT License.", "# This work is licensed under the GNU General Public License, version 3."
    rows = [("a/LICENSE", mit), ("a/b/c/one.py", "code\n" * 3), ("a/b/COPYING.txt", f"x\n{gpl}"), ("a/two.py", None), ("a/b/three.py", mit),
            ("z/four.py", "the license of a bird"), (None, mit), ("LICENSES/x", "")]
    files = spark.createDataFrame(rows, "path string, text string").withColumn("word", F.lit(1))
    found = {r.path: (r.license, r.license_from) for r in file_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", "notice"), "a/b/c/one.py": ("GPL-3.0", "folder"), "a/b/COPYING.txt": ("GPL-3.0", "notice"),
                     "a/two.py": ("MIT", "folder"), "a/b/three.py": ("MIT", "notice"), "z/four.py": (None, None), None: (None, None),
                     "LICENSES/x": (None, None)}
    assert file_licenses(files.where("false")).count() == 0


def test_standard_headers_and_full_license_texts(spark):
    """Shortened licence texts and headers as they stand in source files; the names are made up for the test."""
    bsd = """Copyright (c) 2019, Jane Doe
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
    cases = [
        ("MIT", "MIT License\n\nCopyright (c) 2020 Jane Doe\n\nPermission is hereby granted, free of charge, to any person obtaining a "
                "copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without "
                "restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, "
                "sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do "
                "so, subject to the following conditions:\n\nThe above copyright notice shall be included."),
        ("BSD-2-Clause", bsd),
        ("BSD-3-Clause", bsd + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or "
                               "promote products derived from\n   this software without specific prior written permission.\n"),
        ("GPL-3.0", "      GNU GENERAL PUBLIC LICENSE\n        Version 3, 29 June 2007\n\n Everyone is permitted to copy this document."),
        ("GPL-2.0", "/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General "
                    "Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n * (at your "
                    "option) any later version.\n *\n * It comes without warranty.\n */\nint main() {}"),
        ("Apache-2.0", "# Copyright 2021 Jane Doe. All rights reserved.\n#\n# Licensed under the Apache License, Version 2.0 (the "
                       "\"License\");\n# you may not use this file except in compliance with the License.\n# You may obtain a copy of "
                       "the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n\nimport os"),
        ("MPL-2.0", "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was "
                    "not distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/.\n\nfn main() {}"),
        ("MIT", "// SPDX-License-Identifier: MIT\nfn main() {}"),
        (None, "The driver lost her license\nand asked for permission to drive."),
        ("LicenseRef-Proprietary", "Made in 2019.\nAll rights reserved."),
    ]
    plain = [(f"plain/{k}", f"line {k} of the text\nand it is of no use to any person") for k in range(40)]
    files = spark.createDataFrame([(f"{k}/x", text) for k, (_, text) in enumerate(cases)] + plain, "path string, text string")
    files = files.withColumns({name: F.lit(1) for name in ("folder", "given", "above", "words")})
    found = {r.path: r.license for r in file_licenses(files).collect()}
    assert {path: name for path, name in found.items() if name} == {f"{k}/x": name for k, (name, _) in enumerate(cases) if name}


def test_an_unknown_license_file_ends_inheritance_from_above(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/LICENSE", "Terms that nobody knows."), ("a/b/one.py", "x"),
            ("c/NOTICE", "Thanks to all."), ("c/two.py", "x")]
    found = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"LICENSE": "MIT", "a/LICENSE": None, "a/b/one.py": None, "c/NOTICE": "MIT", "c/two.py": "MIT"}


def test_piece_model_folder():
    assert piece_model("/models").startswith("/models/") and os.path.exists(piece_model())


def test_broken_pages_and_odd_numbers_never_fail():
    """Made-up fragments of tags in any order."""
    rng = random.Random(1)
    bits = ["<", "</", ">", "<!", "<![", "<!--", "-->", "<?", "&", "&#x", "&#999999999999;", " rowspan=0", " colspan=-3", "<table>",
            "<tr>", "<td rowspan=3>", "</td>", "</table>", "<ul>", "<li>", "<select>", "<option>", "<svg>", "<text>", "</svg>",
            "CDATA[", "]]>", "<style>", "{", "}", ".a{display:none}", "</style>", "<script>", "<textarea>", "<title>", '="', "'", "\0", "é", "\n"]
    for _ in range(3000):
        assert isinstance(visible_text("".join(rng.choices(bits, k=rng.randint(1, 25)))), str)
    assert visible_text("<p>a<![foo b") == "a" and visible_text("<p>a<![foo b>c") == "ac"
    assert visible_text('<ol start="²"><li>x</ol>') == "1. x" and visible_text("<ol start=-1><li>x<li>y</ol>") == "-1. x\n0. y"
    assert visible_text(f"<table><tr><td colspan={'9' * 5000}>a<td>b</table>") == "a  b"
    assert visible_text("x" + "<p" * 100_000) == "x"


def test_spans_fields_and_styles_show_as_in_a_browser():
    assert visible_text("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>") == "a  b\n   c\nd  e"
    assert visible_text("<input value=hi><input type=hidden value=no><input type=submit value=Go>") == "hi Go"
    assert visible_text('<div style="visibility:hidden">x<b style="visibility: visible">y</b></div>') == "y"
    assert visible_text("<style>.a, p.b {display:none} @media print {.c{display:none}}</style>"
                        "<p class=a>1<p class=b>2<p class=c>3<div class=b>4</div>") == "3\n\n4"
    assert visible_text("<svg><text><![CDATA[in]]></text></svg>") == "in"


def test_language_weights_are_sparse_and_confidence_is_calibrated(spark):
    """Made-up words from alphabets that overlap."""
    rng = random.Random(8)
    letters = {"xa": "abcdefgh", "xb": "efghijkl", "xc": "ijklmnab"}
    docs = [(" ".join("".join(rng.choices(own, k=4)) for _ in range(rng.randint(1, 12))), lang) for lang, own in letters.items() for _ in range(150)]
    model = language_id.fit(spark.createDataFrame([*docs, (None, "xa"), ("abc", None)], "text string, lang string"))
    used = np.unique(np.concatenate([np.flatnonzero(c) for c in language_id.grams(pa.array([text for text, _ in docs]))]))
    assert 0 < (model.weights[used] != 0).mean() < 0.25
    low, high = language_id.TEMPERATURES
    assert 1.2 * low < model.temperature < high / 1.2
