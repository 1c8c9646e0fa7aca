"""Order versions, monthly closes, revenue anomalies and the sales mart on small made-up orders worked out by hand."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ordermart.plans.anomalies import daily_revenue_anomalies
from ordermart.plans.history import monthly_close_restatement, order_version_history
from ordermart.sources.model import model_from_raw
from ordermart.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def model(spark, headers, lines=(), prices=((1, "10.00"),)):
    raw = {"order_headers": spark.createDataFrame(headers, SCHEMAS["order_headers"]),
           "order_details": spark.createDataFrame(list(lines), SCHEMAS["order_details"]),
           "products": spark.createDataFrame([(i, "P", None, None, None, Decimal(p)) for i, p in prices], SCHEMAS["products"])}
    return model_from_raw(raw)


def test_versions_open_on_changes_only(spark):
    day = dt.date(2024, 1, 5)
    rows = [(1, 7, 1, 1, day, at(1, 5)), (1, 7, 1, 1, day, at(1, 5)),  # delivered twice
            (1, 7, 1, 1, day, at(1, 6)),  # nothing new
            (1, 7, None, 1, day, at(1, 7)), (1, 7, None, 1, day, at(1, 8)),  # NULL equals NULL only
            (1, 7, 1, 1, day, at(1, 9)),  # back to the first state
            (2, None, None, None, None, at(1, 1))]
    found = order_version_history(model(spark, rows)).orderBy("order_id", "version").collect()
    stamp = lambda value: value and value.astimezone(UTC)
    assert [(r.order_id, r.version, r.employee_id, stamp(r.valid_from), stamp(r.valid_to), r.is_current) for r in found] == [
        (1, 1, 1, at(1, 5), at(1, 7), False), (1, 2, None, at(1, 7), at(1, 9), False), (1, 3, 1, at(1, 9), None, True),
        (2, 1, None, at(1, 1), None, True)]


def test_closes_see_what_was_loaded_before_them(spark):
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    rows = [(1, 1, 1, 1, january, at(2, 5, 23)),  # in time for the close on 6 February
            (2, 1, 1, 1, january, at(2, 6)),  # at the close: too late
            (3, 1, 1, 1, january, at(2, 1)), (3, 1, 1, 1, february, at(2, 7)),  # moves to February after the close
            (4, 1, 1, 1, february, at(2, 1)), (4, 1, 1, 1, january, at(2, 2)),  # moves to January before it
            (5, 1, 1, 1, january, at(2, 1)), (5, 1, 1, 1, None, at(2, 8)),  # loses its date
            (6, 1, 1, 1, dt.date(2024, 3, 1), at(5, 1))]  # known too late for its own close, without lines
    lines = [(k, k, 1, k) for k in range(1, 6)] + [(9, 1, 1, None), (10, 1, 99, 5), (1, 1, 1, 1)]
    found = monthly_close_restatement(model(spark, rows, lines)).orderBy("month").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 4, 3, Decimal(130), Decimal(70), Decimal(-60)), (2, 1, 1, Decimal(30), Decimal(30), Decimal(0)),
                                             (3, 0, 1, Decimal(0), Decimal(0), Decimal(0))]


def test_quiet_and_busy_days_stand_out(spark):
    start = dt.date(2024, 1, 1)
    sold = [k for k in range(40) if k not in (30, 31)]  # two days without any order
    rows = [(k, 1, 1, 1, start + dt.timedelta(k), at(6, 1)) for k in sold] + [(99, 1, 1, 1, dt.date(1970, 1, 1), at(6, 1))]
    lines = [(k, k, 1, 100 + k % 2) for k in sold] + [(99, 99, 1, 5)]
    found = daily_revenue_anomalies(model(spark, rows, lines)).orderBy("order_date").collect()
    assert [(r.order_date.isoformat(), r.revenue, r.expected_revenue) for r in found] == [("2024-01-31", 0, 1005.0), ("2024-02-01", 0, pytest.approx(27140 / 28))]
    assert found[0].deviation == pytest.approx(-201)
    lines = [(k, k, 1, 100 if k < 35 else 101) for k in sold[:30] + sold[-5:]]
    even = daily_revenue_anomalies(model(spark, rows[:30] + rows[33:38], lines), days=5).orderBy("order_date").collect()
    assert [(r.order_date.day, r.deviation) for r in even][:1] == [(31, None)]
