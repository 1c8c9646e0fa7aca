"""URL rules, hard negatives and centroid clusters against brute force on small rows that the tests make up."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import centroids, hard_negatives, url_rules
from ordermart.llm.centroids import Centroids, cluster_vectors
from ordermart.llm.hard_negatives import bounds, mine_hard_negatives, pack
from ordermart.llm.url_rules import judge_urls

RULES = "host string, path string, verdict string"
VECTORS = "vec_id long, embedding array<float>, label int, size string, tile string"


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):])[0]


@pytest.mark.parametrize("together", [1 << 23, 150])
def test_urls_are_judged_exactly_under_long_lists(spark, monkeypatch, together):
    """With the smaller number the list is dealt over several cascades."""
    monkeypatch.setattr(url_rules, "TOGETHER", together)
    rng = random.Random(3)
    host = lambda: ".".join(rng.choice("abcde") for _ in range(rng.randint(1, 4)))
    path = lambda: "".join(rng.choice(["", "/", "/x", "/y", "/x1", "é"]) for _ in range(rng.randint(0, 3)))
    rules = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(400)]
    rules += [("A.B", None, "block"), (None, "/", "block"), ("c", "/", None), rules[0]]
    urls = [f"http{rng.choice(['', 's'])}://{host()}{path()}{rng.choice(['', '?q=/x', '#y'])}" for _ in range(3000)]
    urls += [None, "", "no scheme/x", "http://", "x://A.B.a://c", "http://E.É/x\ny", f"http://{'a.' * 500}b/{'x' * 5000}", urls[0]]
    verdicts = {}
    for own, start, verdict in rules:
        if own and verdict and verdicts.get((own.lower(), start or "")) != "block":
            verdicts[own.lower(), start or ""] = verdict
    expected = []
    for number, url in enumerate(urls):
        own, rest = parts(url)
        fits = [(len(a + b), len(a), a + b, v) for (a, b), v in verdicts.items()
                if (own == a or own.endswith("." + a)) and rest.startswith(b)]
        expected.append((number, own, rest, *(max(fits)[2:] if fits else (None, "allow"))))
    pages = spark.createDataFrame([(k, url, "x", "y") for k, url in enumerate(urls)], "page_id long, url string, rule string, high string")
    found = judge_urls(pages, spark.createDataFrame(rules, RULES))
    assert sorted(map(tuple, found.select("page_id", "host", "path", "rule", "verdict").collect())) == expected
    assert set(found.columns) == {*pages.columns, "host", "path", "verdict"}


def test_urls_without_rules_or_pages(spark):
    pages = spark.createDataFrame([("http://a.b/c",)], "url string")
    rules = spark.createDataFrame([("b", "/", "block")], RULES)
    assert [tuple(r) for r in judge_urls(pages, rules.where("false")).collect()] == [("http://a.b/c", "a.b", "/c", None, "allow")]
    assert judge_urls(pages.where("false"), rules).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(k, x, label, "x", "y") for k, x, label in rows], VECTORS)


def made_up(rng, count, size):
    """Few different components, so that scores and distances tie, with copies and unusable rows."""
    rows = [(k, [rng.choice([-0.5, -0.25, 0.0, 0.3, 1.0]) for _ in range(size)], rng.randrange(3)) for k in range(count)]
    rows[50:90] = [(k, rows[0][1], k % 2) for k in range(50, 90)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1e30] * size, [0.5] * (size - 1)]
    return rows + [(count + k, x, 1) for k, x in enumerate(odd)] + [rows[3]]


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "RUN", 60)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "BLOCK", 7)
    rows = made_up(random.Random(5), 300, 6) + [(900, [1.0] * 6, None)]
    usable = {k: (np.floor(256 * np.array(x)).astype(int), label) for k, x, label in rows
              if x and len(x) == 6 and None not in x and max(map(abs, x)) < 9 and label is not None}
    expected = []
    for anchor in (k for k in usable if k % 10 == 0):
        query, label = usable[anchor]
        ranked = sorted((-int(x @ query), k) for k, (x, _) in usable.items() if k != anchor)
        for score, positive in [(-s, k) for s, k in ranked if usable[k][1] == label][:5]:
            fits = [(-s, k) for s, k in ranked if usable[k][1] != label and 50 * score <= -100 * s <= 95 * score][:3]
            expected += [(anchor, positive, rank, k, score, s) for rank, (s, k) in enumerate(fits, 1)]
    found = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100
    assert mine_hard_negatives(vectors(spark, rows[:1]), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors(spark, rows[:1]).where("false"), F.lit(True)).count() == 0


def test_boxes_bound_the_scores_of_their_leaves():
    rng = np.random.default_rng(2)
    rows, queries = rng.integers(-50, 50, (1000, 7)), rng.integers(-50, 50, (20, 7))
    leaves = pack(rows, 16)
    assert sorted(np.concatenate(leaves)) == list(range(1000)) and max(map(len, leaves)) <= 32
    least, most = bounds(queries, *(np.array([edge(rows[leaf], axis=0) for leaf in leaves]) for edge in (np.min, np.max)))
    for k, leaf in enumerate(leaves):
        scores = queries @ rows[leaf].T
        assert (least[:, k] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most[:, k]).all()


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(centroids, "MARKS", 100)
    rows = made_up(random.Random(7), 200, 4)
    kept = [(k, np.floor(64 * np.array(x)).astype(int)) for k, x, _ in rows if x and len(x) == 4 and None not in x and max(map(abs, x)) < 9]
    first = sorted(kept, key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())[:9]
    centres = [x.tolist() for _, x in first]

    def assign():
        return [min((int(((x - centre) ** 2).sum()), number) for number, centre in enumerate(centres)) for _, x in kept]

    for _ in range(3):
        own = assign()
        for number in range(9):
            if mine := [x for (_, x), (_, cluster) in zip(kept, own) if cluster == number]:
                centres[number] = (np.sum(mine, axis=0) // len(mine)).tolist()
    expected = sorted((k, cluster, distance) for (k, _), (distance, cluster) in zip(kept, assign()))
    members, found = cluster_vectors(vectors(spark, rows), count=9, size=4)
    assert sorted(map(tuple, members.collect())) == expected
    assert [r.centroid for r in found.orderBy("cluster").collect()] == centres


def test_clusters_of_few_vectors(spark):
    rows = [(None, [0.0, 1.0], 1), (5, [1.0, 0.0], 1)]
    members, found = cluster_vectors(vectors(spark, rows), size=2)
    assert sorted(map(str, members.collect())) == ["Row(vec_id=5, cluster=0, distance=0)", "Row(vec_id=None, cluster=1, distance=0)"]
    members, found = cluster_vectors(vectors(spark, rows).where("false"), size=2)
    assert members.count() == found.count() == 0


def test_neighbour_lists_find_the_nearest_centroid_from_any_start():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 5, (40, 3))
    rows = rng.integers(0, 5, (500, 3))
    apart = ((rows[:, None] - centres) ** 2).sum(axis=2)
    own, away = Centroids(centres).nearest(rows, rng.integers(0, 40, 500))
    assert (own == apart.argmin(axis=1)).all() and (away == apart.min(axis=1)).all()
