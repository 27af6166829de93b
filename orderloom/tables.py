"""Readers for a data folder that stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.skew import ensure_min_partitions
from orderloom.schemas import SHOP_TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its schema from ``SHOP_TABLE_SCHEMAS`` if one is declared."""
    reader = (
        spark.read.schema(SHOP_TABLE_SCHEMAS[name])
        if name in SHOP_TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of uploads or feed lines, with enough partitions to parse on all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded orders and their arrival timestamps using the declared nested schema."""
    return read_table(spark, data_dir, "nested_orders")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog, in which product ids may be missing or duplicated."""
    return read_table(spark, data_dir, "product_catalog")
