"""The model deals order versions and lines by order once, with no table of a whole file in a task before that."""

import datetime as dt
import re

import pytest

from edge_model import edge_model
from ordermart.sources.model import current_orders, distinct_lines
from ordermart.sources.tables import SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_sides(spark):
    """Plans as for tables that are too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_lines_meet_their_orders_in_one_shuffle_each(spark, large_sides):
    m = edge_model(spark)
    plan = _plan(m.lines.join(m.orders, "order_id"))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "HashAggregate" not in plan


def test_copies_go_and_the_latest_version_stays(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    day = dt.date(2024, 1, 1)
    headers = [(1, 5, 1, 1, day, early), (1, None, 2, 1, day, late), (1, None, 2, 1, day, late), (2, 6, 1, 1, None, early)]
    found = current_orders(spark.createDataFrame(headers, SCHEMAS["order_headers"])).collect()
    assert sorted(tuple(r) for r in found) == [headers[1], headers[3]]
    lines = [(1, None, 7, 2), (1, None, 7, 2), (1, None, 7, None), (2, 1, 7, 2), (2, 1, 7, 2), (None, 1, 7, 2)]
    found = distinct_lines(spark.createDataFrame(lines, SCHEMAS["order_details"])).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, set(lines)))
