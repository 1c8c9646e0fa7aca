"""The clean sales model every analysis runs on.

Raw order headers arrive once per delivered version of an order, sometimes twice, and corrections
arrive later with a newer ``loaded_at``. Raw order lines can be delivered twice as identical rows.
The model keeps the latest-loaded version of each order and each distinct line once; it alters no
value and drops no row for NULLs or dangling keys, because each analysis defines what those mean.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.tables import read_table

ORDER_COLUMNS = ("order_id", "customer_id", "employee_id", "shipper_id", "new_order_date", "loaded_at")
LINE_COLUMNS = ("order_detail_id", "order_id", "product_id", "quantity")


def _first_of(rows: DataFrame, keys: tuple[str, ...], order: Column) -> DataFrame:
    """The first row of each group of equal ``keys``, all rows dealt by ``order_id``, the first key.

    Few rows repeat. Rows are sorted, which can spill, rather than hashed: a hash table of the rows of a file,
    as a summary before the shuffle needs, takes gigabytes of one task. Joins to orders find them dealt and sorted.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return rows.repartition("order_id").withColumn("_copy", place).where(F.col("_copy") == 1).drop("_copy")


def current_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order_id: the version with the latest ``loaded_at``.

    Versions equal in (order_id, loaded_at) are identical copies, so any of them is that version.
    """
    return _first_of(order_headers.select(*ORDER_COLUMNS), ("order_id",), F.col("loaded_at").desc_nulls_last())


def distinct_lines(order_details: DataFrame) -> DataFrame:
    """Order lines with repeated identical rows kept once."""
    keys = ("order_id", "product_id", "order_detail_id", "quantity")
    return _first_of(order_details.select(*LINE_COLUMNS), keys, F.col("order_detail_id").asc())


TABLES = ("categories", "shippers", "employees", "suppliers", "products", "customers", "orders", "lines",
          "order_versions", "delivered_lines")


class SalesModel:
    """The eight model tables as DataFrames.

    ``orders`` holds the current version of each order and ``lines`` the distinct order lines; the
    other six are the raw tables as read. ``order_versions`` and ``delivered_lines``, when present,
    are the raw order headers and order lines with every delivery, for analyses of the deliveries
    themselves.

    Tables may be given directly or produced on first use by ``loader(name)``, so an analysis only
    opens the tables it reads.
    """

    def __init__(self, loader: Callable[[str], DataFrame | None] | None = None, **tables: DataFrame | None):
        unknown = set(tables) - set(TABLES)
        if unknown:
            raise TypeError(f"unknown model tables: {sorted(unknown)}")
        self._tables = {k: v for k, v in tables.items() if v is not None}
        self._loader = loader

    def _get(self, name: str) -> DataFrame | None:
        if name not in self._tables and self._loader is not None:
            table = self._loader(name)
            if table is not None:
                self._tables[name] = table
        return self._tables.get(name)

    categories = property(lambda self: self._get("categories"))
    shippers = property(lambda self: self._get("shippers"))
    employees = property(lambda self: self._get("employees"))
    suppliers = property(lambda self: self._get("suppliers"))
    products = property(lambda self: self._get("products"))
    customers = property(lambda self: self._get("customers"))
    orders = property(lambda self: self._get("orders"))
    lines = property(lambda self: self._get("lines"))
    order_versions = property(lambda self: self._get("order_versions"))
    delivered_lines = property(lambda self: self._get("delivered_lines"))

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {name: table for name in TABLES if (table := self._get(name)) is not None}

    def replace(self, **tables: DataFrame) -> "SalesModel":
        """A model with some tables swapped; the others come from this model."""
        return SalesModel(loader=self._get, **tables)


DIMENSIONS = ("categories", "shippers", "employees", "suppliers", "products", "customers")


def _derive(raw: Callable[[str], DataFrame | None]) -> Callable[[str], DataFrame | None]:
    """Loader of model tables from a loader of raw tables."""
    def load(name: str) -> DataFrame | None:
        if name == "orders":
            return current_orders(raw("order_headers"))
        if name == "lines":
            return distinct_lines(raw("order_details"))
        if name == "order_versions":
            return raw("order_headers")
        if name == "delivered_lines":
            return raw("order_details")
        return raw(name)
    return load


def model_from_raw(raw: dict[str, DataFrame]) -> SalesModel:
    """Derive the model lazily from the raw tables (nothing runs until an action)."""
    return SalesModel(loader=_derive(raw.get))


def load_raw_model(spark: SparkSession, tables_dir: str) -> SalesModel:
    """The model of the raw tables under ``tables_dir``, each read with its declared schema when an
    analysis first uses it."""
    return SalesModel(loader=_derive(lambda name: read_table(spark, tables_dir, name)))
