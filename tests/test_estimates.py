"""Estimates stay within their stated error against exact answers on the same tables."""

from decimal import Decimal

import pytest

from compare import duck
from ordermart.plans import approx
from ordermart.sources.model import load_raw_model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return str(data_dir / request.param)


def test_distinct_buyers_within_error(spark, tables):
    got = {(r.year, r.month): r.buyers_estimate
           for r in approx.approx_distinct_buyers_by_month(load_raw_model(spark, tables)).collect()}
    _, exact = duck(tables, """SELECT year(new_order_date), month(new_order_date), count(DISTINCT customer_id)
                               FROM order_headers WHERE customer_id IS NOT NULL AND new_order_date IS NOT NULL GROUP BY ALL""")
    assert set(got) == {(y, m) for y, m, _ in exact}
    for y, m, n in exact:
        assert abs(got[(y, m)] - n) <= (2 if n < 40 else 0.05 * n)


def test_order_value_quantiles_are_ranked_values(spark, tables):
    result = approx.approx_order_value_quantiles(load_raw_model(spark, tables)).collect()
    _, values = duck(tables, """
        WITH o AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1),
        l AS (SELECT DISTINCT * FROM order_details),
        v AS (SELECT o.order_id, o.customer_id, sum(l.quantity * p.price) AS value
              FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id GROUP BY ALL)
        SELECT c.country, v.value FROM v LEFT JOIN customers c ON v.customer_id = c.customer_id WHERE v.value IS NOT NULL""")
    by_country = {}
    for country, value in values:
        by_country.setdefault(country, []).append(Decimal(value))
    assert {r.country for r in result} == set(by_country)
    for r in result:
        vals = sorted(by_country[r.country])
        n = len(vals)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vals
            target = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(rank - target) for rank in ranks) <= max(1.0, 0.01 * n) + 1


def test_heavy_hitters(spark, tables):
    result = {r.product_id: r.units_estimate
              for r in approx.approx_top_products_by_units(load_raw_model(spark, tables)).collect()}
    _, exact = duck(tables, "SELECT product_id, sum(quantity) FROM order_details WHERE quantity > 0 GROUP BY product_id")
    total = sum(u for _, u in exact)
    for pid, units in exact:
        if pid is not None and units >= 0.01 * total:
            assert pid in result and abs(result[pid] - units) <= 0.001 * total
        if units < 0.005 * total:
            assert pid not in result


def test_sample_is_seeded_and_scaled(spark, tables):
    m = load_raw_model(spark, tables)
    a = sorted(map(tuple, approx.sampled_revenue_by_category(m, seed=7).collect()), key=repr)
    b = sorted(map(tuple, approx.sampled_revenue_by_category(m, seed=7).collect()), key=repr)
    assert a == b
    total_lines = sum(r[1] for r in a)
    delivered = m.delivered_lines.count()
    assert 0.005 * delivered < total_lines < 0.02 * delivered


def test_sample_does_not_depend_on_partitioning(spark, data_dir):
    from types import SimpleNamespace

    from ordermart.plans.approx import approx_top_products_by_units, sampled_revenue_by_category
    from ordermart.sources.model import load_raw_model

    model = load_raw_model(spark, str(data_dir / "sf0.001"))
    found = []
    for parts in (2, 7):
        lines = model.delivered_lines.repartition(parts)
        part = SimpleNamespace(delivered_lines=lines, lines=lines, products=model.products)
        found.append(sorted(map(str, sampled_revenue_by_category(part, 0.2).collect())))
        unnamed = lines.union(lines.selectExpr("order_detail_id", "order_id", "cast(null as long)", "quantity"))
        named = approx_top_products_by_units(SimpleNamespace(delivered_lines=unnamed, lines=unnamed))
        assert named.where("product_id is null").count() == 0
    assert found[0] == found[1] and found[0]
