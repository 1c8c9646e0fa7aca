"""Corpus operators against brute force on small texts that the tests make up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ordermart.llm import groups, passages
from ordermart.llm.components import connected_components
from ordermart.llm.decontamination import distance_within, find_leaks, without_leaks
from ordermart.llm.line_repeats import within_edits, without_repeated_lines
from ordermart.llm.near_duplicates import near_duplicates
from ordermart.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, key long, item string, root string"


def edits(one, other, anywhere=False):
    row = [0 if anywhere else k for k in range(len(other) + 1)]
    for k, x in enumerate(one):
        now = [k + 1]
        for n, y in enumerate(other):
            now.append(min(row[n] + (x != y), row[n + 1] + 1, now[n] + 1))
        row = now
    return min(row) if anywhere else row[-1]


def documents(spark, texts):
    """Texts with running ids, and columns named like some that the operators use themselves."""
    return spark.createDataFrame([(k, text, 1, "x", "y") for k, text in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    bases = [[word() for _ in range(60)] for _ in range(5)]
    found = [None, "", "  \n ", "one", "One", "two words", "a b c d e", "A  b\tc d E", "x " * 3000, "long" * 5000]
    for _ in range(150):
        own = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 6, 30])):
            own[rng.randrange(len(own))] = word()
        found.append(" ".join(own))
    return found


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1000, 6])
def test_near_duplicates_match_brute_force(spark, texts, monkeypatch, block):
    """Blocks of six make every family of copies a large one."""
    monkeypatch.setattr(groups, "BLOCK", block)
    sets = [shingle_set(text) for text in texts]
    group = list(range(len(sets)))
    for k, one in enumerate(sets):
        for n, other in enumerate(sets[:k]):
            if one and other and 100 * len(one & other) >= 80 * len(one | other) and group[k] != group[n]:
                low, high = sorted((group[k], group[n]))
                group = [low if g == high else g for g in group]
    expected = sorted((k, len(one), group[k]) for k, one in enumerate(sets))
    assert len(set(group)) < len(group) - 20
    assert sorted(map(tuple, near_duplicates(documents(spark, texts)).collect())) == expected


def test_near_duplicates_of_nothing_and_without_ids(spark):
    assert near_duplicates(documents(spark, []).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (9, "A b")], "doc_id long, text string")
    assert sorted(map(str, near_duplicates(rows).select("component_id").toPandas().component_id.tolist())) == ["7.0"] * 3 + ["nan"]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**{k: 0 for k in range(51)}, 100: 100, 101: 100}


def test_suffix_array_sorts_all_suffixes():
    import numpy as np
    rng = random.Random(1)
    for _ in range(200):
        text = bytes(rng.choice(b"aab\xff") for _ in range(rng.randint(0, 50)))
        assert suffix_array(np.frombuffer(text, np.uint8), 60).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


@pytest.mark.parametrize("together,length", [(20_000, 40), (2, 40), (20_000, 400)])
def test_repeated_passages_match_brute_force(spark, texts, monkeypatch, together, length):
    monkeypatch.setattr(passages, "TOGETHER", together)
    if length == 400:  # two texts in one are long enough to share such passages
        texts = [f"{one} {other}" for one, other in zip(texts[10:], texts[11:])] + texts[:11] + [f"<{texts[10]} {texts[11]} {texts[12]}>"]
    data = [(text or "").encode() for text in texts]
    counts = {}
    for text in data:
        for k in range(len(text) - length + 1):
            counts[text[k:k + length]] = counts.get(text[k:k + length], 0) + 1
    expected = []
    for number, text in enumerate(data):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if counts[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        kept = bytes(x for x, cut in zip(text, gone) if not cut)
        expected.append((number, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    found = passages.without_repeated_passages(documents(spark, texts), length).drop("kept")
    assert sorted(map(tuple, found.collect())) == expected


def test_edit_distances():
    rng = random.Random(2)
    for _ in range(1000):
        one, other = ("".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(2))
        assert distance_within(one, other) == edits(one, other, anywhere=True)
        for most in range(4):
            assert within_edits(one.encode(), other.encode(), most) == (edits(one, other) <= most)


def test_repeated_lines_go_from_copies_too(spark):
    line, own = "This line stands in many documents.", "{} has this line of text for itself and no other".format
    texts = [f"{own('Anna')}\n{line}", f"{own('Robert')} at all\n{line}", f"{own('Christopher')}, none\nThis line stand in many documents!",
             f"{own('Anna')}\n{line}", "short\nshort", None, "", line]
    found = {r.doc_id: (r.text, r.lines_removed) for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: (texts[1].split("\n")[0], 1), 2: (texts[2].split("\n")[0], 1), 3: ("", 2),
                     4: ("short", 1), 5: (None, 0), 6: ("", 0), 7: ("", 1)}
    assert without_repeated_lines(documents(spark, texts).where("false")).count() == 0


def test_repeated_lines_match_brute_force(spark, monkeypatch):
    """Made-up lines with up to four edits between them, shorter ones among them, in families larger than a block."""
    monkeypatch.setattr(groups, "BLOCK", 6)
    rng = random.Random(6)
    bases = ["".join(rng.choices("abcd ", k=size)) for size in (19, 21, 24, 30, 60, 61)]

    def line():
        own = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 2])):
            own[rng.randrange(len(own))] = rng.choice(["", "x", "yz", "a"])
        return "".join(own)

    texts = ["\n".join(line() for _ in range(rng.randint(1, 4))) for _ in range(90)]
    lines = [(k, n, own) for k, text in enumerate(texts) for n, own in enumerate(text.split("\n"))]
    group = list(range(len(lines)))
    for a, (_, _, one) in enumerate(lines):
        for b, (_, _, other) in enumerate(lines[:a]):
            if group[a] != group[b] and (one == other or min(len(one), len(other)) >= 20 and edits(one, other) <= 2):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    kept = {k: [] for k in range(len(texts))}
    for place, (k, _, own) in enumerate(lines):
        if group[place] == place or not own.strip():
            kept[k].append(own)
    found = {r.doc_id: r.text for r in without_repeated_lines(documents(spark, texts)).collect()}
    assert found == {k: "\n".join(own) for k, own in kept.items()} and sum(map(len, kept.values())) < len(lines) / 2


def test_only_the_first_of_repeated_lines_stays_in_one_text_or_in_repeated_rows(spark):
    line = "The same line again and again."
    rows = [(1, f"{line}\n{line}\nend\n{line}"), (None, "A line of rows without any id\nx"), (None, "A line of rows without any id\nx")]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.lines_removed) for r in found) == [("", 2), ("A line of rows without any id\nx", 0), (f"{line}\nend", 2)]


def test_leaks_are_found_with_edits_and_near_misses_are_not(spark):
    item = "the quick brown fox jumps over the lazy dog while forty-two owls keep watch in the old barn"
    texts = [f"Before. {item.upper()} After.", "x " + item.replace("quick", "quik").replace("owls", "0wls"), item[:60],
             item.replace("quick brown fox", "slow grey wolf"), None, "", item.replace(" ", "\n")]
    items = spark.createDataFrame([(1, item), (2, None), (3, " "), (4, "zz unseen zz")], "item_id long, text string")
    docs = documents(spark, texts)
    assert sorted(map(tuple, find_leaks(docs, items).collect())) == [(0, 1, 0), (1, 1, 2), (6, 1, 0)]
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [2, 3, 4, 5]
    assert find_leaks(docs, items.where(F.lit(False))).count() == 0
