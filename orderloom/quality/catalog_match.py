"""Reconcile the catalog against orders and uploaded catalogs, and detect duplicate listings."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.catalog import get_catalog_listings
from orderloom.operators.dedup import keep_first, least
from orderloom.operators.flatten import order_lines
from orderloom.operators.skew import skew_join
from orderloom.operators.totals import aggregate_product_sales


def find_unmatched_products(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ordered products that are missing from the catalog, with their sales.

    ``suggested_id`` is the smallest catalog id that differs only in case or surrounding spaces.
    """
    listings = get_catalog_listings(catalog)
    normalized_id = _normalize_product_id(F.col("product")).alias("spelling")
    suggestions = listings.groupBy(normalized_id).agg(
        F.min("product").alias("suggested_id")
    )
    unmatched = aggregate_product_sales(order_lines(orders)).join(
        listings.select("product").distinct(), "product", "left_anti"
    )
    return skew_join(
        unmatched.select("*", normalized_id), suggestions, "spelling", "left"
    ).select("product", "line_count", "total_cost", "suggested_id")


def find_duplicate_listings(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return products with multiple listings and the ``excess_cost`` they add to reported sales."""
    duplicate_products = (
        get_catalog_listings(catalog)
        .groupBy("product")
        .agg(
            F.count("*").alias("listing_count"),
            F.count_distinct("category").alias("category_count"),
        )
        .filter("listing_count > 1")
    )
    return (
        duplicate_products.join(
            aggregate_product_sales(order_lines(orders)), "product", "left"
        )
        .fillna({"line_count": 0, "total_cost": 0})
        .select(
            F.col("product").alias("product_id"),
            "listing_count",
            "category_count",
            "line_count",
            "total_cost",
            (F.col("total_cost") * (F.col("listing_count") - 1)).alias("excess_cost"),
        )
    )


def diff_catalogs(catalog: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Return products that differ between ``catalog`` and ``uploaded``, with both versions.

    ``difference`` is the first that applies of 'only_in_catalog', 'only_uploaded', 'category' and
    'name'. Each side is deduplicated to the first listing per product, sorted by category and name.
    """
    catalog_listings, uploaded_listings = (
        keep_first(
            get_catalog_listings(df), ["product"], least("category", "product_name")
        ).select("product", F.struct("product_name", "category").alias(alias))
        for df, alias in ((catalog, "listed"), (uploaded, "sent"))
    )
    difference = (
        F.when(F.isnull("sent"), "only_in_catalog")
        .when(F.isnull("listed"), "only_uploaded")
        .when(F.col("listed.category").eqNullSafe(F.col("sent.category")), "name")
        .otherwise("category")
    )
    return (
        catalog_listings.join(uploaded_listings, "product", "full")
        .filter(~F.col("listed").eqNullSafe(F.col("sent")))
        .select(
            F.col("product").alias("product_id"),
            difference.alias("difference"),
            F.col("listed.product_name").alias("catalog_name"),
            F.col("sent.product_name").alias("uploaded_name"),
            F.col("listed.category").alias("catalog_category"),
            F.col("sent.category").alias("uploaded_category"),
        )
    )


def _normalize_product_id(product: Column) -> Column:
    # Ids are ASCII codes; ``upper`` would also convert non-ASCII letters, e.g. U+00DF to SS.
    return F.translate(F.trim(product), string.ascii_lowercase, string.ascii_uppercase)
