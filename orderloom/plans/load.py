"""Load job: read and profile order and catalog files that have no declared schema."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_or_zero
from orderloom.sources import csv_files, inference
from orderloom.sources.order_json import read_order_texts
from orderloom.workspace import materialize


class LoadedInputs:
    """Order JSON files in any layout and catalog CSV files, loaded with inferred schemas.

    Args:
        whole_files: Read each order file as a single document, never as JSON Lines.
        map_fields: The order fields to read as maps instead of structs.
    """

    def __init__(
        self,
        spark: SparkSession,
        orders_path: str | Sequence[str],
        products_path: str,
        whole_files: bool = False,
        map_fields: Sequence[str] = inference.MAP_FIELDS,
    ):
        self._order_files = read_order_texts(spark, orders_path, whole_files)
        self._product_files = csv_files.read_csv_uploads(spark, products_path)
        self._map_fields = map_fields

    def orders(self) -> DataFrame:
        """Return the orders with all source fields, preserving the original field names."""
        return inference.read_inferred(self._order_files, self._map_fields)

    def order_schema(self) -> DataFrame:
        """Return the type and counts for every order field path, including nested fields."""
        return inference.describe_paths(inference.profile_documents(self._order_files))

    def products(self) -> DataFrame:
        """Return catalog records with CSV header names and the narrowest compatible types."""
        return csv_files.parse_typed_records(self._product_files, self._product_profile)

    def description(self) -> DataFrame:
        """Return the type and populated record count for each input's top-level fields."""
        return self._describe_orders().unionByName(self._describe_products())

    def tables(self) -> dict[str, DataFrame]:
        """Return all output tables, keyed by name."""
        return {
            "description": self.description(),
            "order_schema": self.order_schema(),
            "orders": self.orders(),
            "products": self.products(),
        }

    @cached_property
    def _product_profile(self) -> DataFrame:
        return materialize(csv_files.profile_columns(self._product_files))

    def _describe_orders(self) -> DataFrame:
        profile = materialize(
            inference.profile_documents(self._order_files, top_level_only=True)
        )
        record_count = profile.filter(F.size("path") == 0).agg(sum_or_zero("count"))
        return inference.describe_paths(profile).select(
            F.lit("orders").alias("input_name"),
            F.col("field_path").alias("field_name"),
            "data_type",
            record_count.scalar().alias("record_count"),
            F.col("value_count").alias("filled_count"),
        )

    def _describe_products(self) -> DataFrame:
        record_count = self._product_profile.filter("column_pos = 0").agg(
            sum_or_zero("record_count")
        )
        return csv_files.infer_overall_types(self._product_profile).select(
            F.lit("products").alias("input_name"),
            F.col("column_name").alias("field_name"),
            F.col("overall_type").alias("data_type"),
            record_count.scalar().alias("record_count"),
            "filled_count",
        )
