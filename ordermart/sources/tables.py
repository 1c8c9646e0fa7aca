"""Declared schemas of the eight raw order-system tables and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY_IN = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "categories": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "shippers": T.StructType([
        T.StructField("shipper_id", T.LongType()),
        T.StructField("shipper_name", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]),
    "employees": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("photo", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]),
    "suppliers": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("phone", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("unit", T.StringType()),
        T.StructField("price", MONEY_IN),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
    "order_headers": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("shipper_id", T.LongType()),
        T.StructField("new_order_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "order_details": T.StructType([
        T.StructField("order_detail_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference, so types never drift)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in TABLE_NAMES}


def table_files(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Pattern for the files of a table that grows by files: ``<name>.parquet`` as a file or a folder of
    part files, and any further ``<name>*.parquet`` beside it. Fails if there is none yet."""
    pattern = f"{tables_dir.rstrip('/')}/{name}*.parquet"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
        raise FileNotFoundError(f"no table files match {pattern}")
    return pattern


def read_table_files(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Everything that :func:`table_files` matches, as one table."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_files(spark, tables_dir, name))
