"""Normalised location keys and duplicate-customer groups, checked against a brute-force reading of
small customer rows built here (names and places are made up for the test)."""

from itertools import combinations

from ordermart.plans.geography import customer_location_keys, duplicate_customer_groups
from edge_model import edge_model

ROWS = [
    (1, "Ash Trading", "  Paris ", "75001", "FR"),
    (2, "ash  trading", "paris", "75001", "fr "),
    (3, "ASH TRADING ", "PARIS", " 75001", "Fr"),
    (4, "Ash Trading", "Pâris", "75001", "FR"),
    (5, "Birch", None, "1000", "BE"),
    (6, "Birch", "", "1000", "BE"),
    (7, "Cedar", "Lyon", "69000", None),
    (8, "cedar", "lyon", "69000", "   "),
    (9, "Ash\tTrading", "Paris", "75001", "FR"),
]


def _model(spark):
    m = edge_model(spark)
    customers = spark.createDataFrame(
        [(i, n, None, None, c, p, k) for i, n, c, p, k in ROWS],
        "customer_id long, customer_name string, contact_name string, address string, city string, "
        "postal_code string, country string")
    return m.replace(customers=customers)


def _norm(s, collapse):
    if s is None:
        return None
    s = " ".join(s.split()) if collapse else s.strip()
    return s.lower() or None


def test_location_keys(spark):
    got = {r.customer_id: (r.country_key, r.city_key) for r in customer_location_keys(_model(spark)).collect()}
    assert got == {i: (_norm(k, False), _norm(c, False)) for i, _, c, _, k in ROWS}
    assert got[1] == got[2] == got[3] and got[4] != got[1]


def test_duplicate_groups_match_brute_force(spark):
    keys = {i: tuple(_norm(v, True) for v in (n, c, p)) for i, n, c, p, _ in ROWS}
    keys = {i: k for i, k in keys.items() if None not in k}
    pairs = {(a, b) for a, b in combinations(sorted(keys), 2) if keys[a] == keys[b]}
    got = duplicate_customer_groups(_model(spark)).collect()
    members = {r.customer_id: r.keep_customer_id for r in got}
    derived = {(a, b) for a, b in combinations(sorted(members), 2) if members[a] == members[b]}
    assert derived == pairs
    assert all(r.keep_customer_id == min(i for i in members if members[i] == r.keep_customer_id) for r in got)
