"""Joins to the product catalog, in which a product id may be missing or duplicated.

The sales report counts a line once per *listing* (catalog row) of its product. The analyses assign
each product *one* category, so duplicate listings cause no fan-out. The catalog can grow
arbitrarily large, so no join here forces a broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import TILE_ROWS, skew_join
from orderloom.workspace import materialize

# Catalogs up to this row count get no join hint, since Spark will broadcast them automatically.
_SMALL_CATALOG_MAX_ROWS = 100_000


def get_catalog_listings(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with a non-null ``product_id``, renamed to the join key ``product``."""
    return catalog.filter(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("product"), "product_name", "category"
    )


def get_product_categories(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog ``product`` with its minimum non-null ``category``."""
    return (
        get_catalog_listings(catalog)
        .groupBy("product")
        .agg(F.min("category").alias("category"))
    )


def with_category(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a single ``category`` for each row's product, or null if it has none.

    Large catalogs use a shuffle hash join, so each task buffers its catalog partition and streams
    ``df``. A sort-merge join would buffer ``df`` instead, including all rows of a hot product.
    """
    categories = get_product_categories(catalog)
    if catalog.count() > _SMALL_CATALOG_MAX_ROWS:
        categories = categories.hint("shuffle_hash")
    return skew_join(df, categories, "product", "left")


def with_listings(
    lines: DataFrame, catalog: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Left join ``product_name`` and ``category``: one row per listing, or nulls if unmatched.

    Spark can only split skewed partitions on the left side of a left join. Products with more than
    ``tile_rows`` listings are therefore salted into blocks, with their lines replicated to each.
    """
    listings = get_catalog_listings(catalog)
    num_blocks = F.ceil(F.count("*") / tile_rows).alias("_blocks")
    hot_products = listings.groupBy("product").agg(num_blocks).filter("_blocks > 1")
    if hot_products.isEmpty():
        return skew_join(lines, listings, "product", "left")

    hot_products = materialize(hot_products)
    num_blocks = F.coalesce("_blocks", F.lit(1))
    count, offset = F.col("count"), F.col("first")
    salted_listings = (
        skew_join(
            listings.groupBy(listings.columns).count(), hot_products, "product", "left"
        )
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(tile_rows)))
        )
        .select(
            *listings.columns,
            F.pmod(F.xxhash64(*listings.columns, offset), num_blocks).alias("_block"),
            F.least(count - offset, F.lit(tile_rows)).alias("_copies"),
        )
    )
    salt = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    replicated_lines = skew_join(lines, hot_products, "product", "left").withColumn(
        "_block", salt
    )
    return (
        skew_join(replicated_lines, salted_listings, ["product", "_block"], "left")
        .withColumn("_copies", F.explode_outer(F.sequence(F.lit(1), "_copies")))
        .drop("_blocks", "_block", "_copies")
    )


def sum_by_listed_category(
    df: DataFrame, catalog: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by category, counting each row once per listing of its product.

    Both sides are pre-aggregated by product, so hot products and heavily duplicated listings
    contribute at most one row per category to the join.
    """
    product_totals = df.groupBy("product").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    listing_counts = (
        get_catalog_listings(catalog).groupBy("product", "category").count()
    )
    weight = F.coalesce("count", F.lit(1))
    return (
        skew_join(product_totals, listing_counts, "product", "left")
        .groupBy("category")
        .agg(*(F.sum(F.col(name) * weight).alias(name) for name in measures))
    )
