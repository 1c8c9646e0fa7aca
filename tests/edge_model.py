"""A small hand-built sales model with the awkward cases: orphan lines and orders, unknown products,
ties, NULL names, half cents and gaps between months. Rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from ordermart.sources.model import SalesModel, model_from_raw
from ordermart.sources.tables import SCHEMAS

CATEGORIES = [(1, "Drinks", None), (2, "Snacks", None), (3, "Tools", None), (4, "Unused", None)]
SUPPLIERS = [(1, "Alpha"), (2, "Beta"), (3, "Gamma"), (4, "Delta")]
SHIPPERS = [(1, "Fast", None), (2, "Slow", None)]
EMPLOYEES = [(1, "Ames", "Kim"), (2, "Bell", "Lee"), (3, "Cole", None)]
CUSTOMERS = [(1, "Ash", "Paris", "FR"), (2, "Birch", "Paris", "US"), (3, "Cedar", "Lyon", "FR"),
             (4, "Dune", "Lyon", "FR"), (5, "Elm", "Nice", "FR"), (6, "Fir", "Nice", "FR")]
PRODUCTS = [(1, "Tea", 1, 1, "10.00"), (2, "Nuts", 1, 2, "5.00"), (3, "Saw", 2, 3, "20.00"),
            (4, "Tea", 3, 1, "2.01"), (5, "Idle", 2, 2, "1.00"), (6, "File", 2, 3, "3.00")]
ORDERS = [(101, 1, 1, 1, "2024-02-29"), (102, 1, 2, 2, "2024-03-15"), (103, 1, 1, 1, "2024-04-15"),
          (104, 1, 1, 1, "2024-05-15"), (105, 1, 1, 1, "2024-06-15"), (106, 1, 1, 1, "2024-07-15"),
          (107, 1, 1, 1, "2024-08-31"), (201, 2, 1, 2, "2024-02-29"), (202, 2, 1, 2, "2024-03-20"),
          (203, 2, 1, 2, "2024-04-20"), (204, 2, 1, 2, "2024-06-20"), (205, 2, 1, 2, "2024-07-20"),
          (206, 2, 1, 2, "2024-08-20"), (301, 3, 2, 1, "2024-01-10"), (401, 4, 2, 1, "2024-01-10"),
          (501, 5, 2, 2, "2023-11-05"), (901, 98, 1, 1, "2024-08-01"), (902, 99, 2, 2, "2024-08-01")]
LINES = [(1, 101, 1, 2), (2, 101, 2, 1), (3, 101, 3, 1), (4, 102, 1, 2), (5, 201, 2, 3), (6, 301, 4, 1),
         (7, 501, 1, 1), (8, 501, 4, 1), (9, 901, 3, 1), (10, 902, 2, 2), (11, 999, 3, 1), (12, 201, 77, 5),
         (13, 101, 2, 1), (14, 902, 6, 1)]


def _date(s):
    return dt.date.fromisoformat(s)


def edge_model(spark, lines=LINES, products=PRODUCTS) -> SalesModel:
    loaded = dt.datetime(2024, 9, 1, 12, 0)
    # Every order arrives once, plus a stale earlier version of order 101 with another shipper and
    # a repeated delivery of one line, which the model must collapse.
    headers = [(o, c, e, s, _date(d), loaded) for o, c, e, s, d in ORDERS]
    headers.append((101, 1, 1, 2, _date("2024-02-29"), dt.datetime(2024, 3, 1, 9, 0)))
    details = list(lines) + ([lines[0]] if lines else [])
    raw = {
        "categories": spark.createDataFrame(CATEGORIES, SCHEMAS["categories"]),
        "suppliers": spark.createDataFrame([r + (None,) * 6 for r in SUPPLIERS], SCHEMAS["suppliers"]),
        "shippers": spark.createDataFrame(SHIPPERS, SCHEMAS["shippers"]),
        "employees": spark.createDataFrame([r + (None, None, None) for r in EMPLOYEES], SCHEMAS["employees"]),
        "customers": spark.createDataFrame([(i, n, None, None, c, None, k) for i, n, c, k in CUSTOMERS],
                                           SCHEMAS["customers"]),
        "products": spark.createDataFrame(
            [(i, n, s, c, None, None if p is None else Decimal(p)) for i, n, s, c, p in products],
            SCHEMAS["products"]),
        "order_headers": spark.createDataFrame(headers, SCHEMAS["order_headers"]),
        "order_details": spark.createDataFrame(details, SCHEMAS["order_details"]),
    }
    return model_from_raw(raw)
