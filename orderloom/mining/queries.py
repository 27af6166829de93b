"""Pattern mining queries over the orders in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.nested import format_array
from orderloom.mining import baskets, graph, itemsets, sequences, similarity
from orderloom.tables import read_orders


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs that share at least three baskets."""
    return baskets.compute_pair_affinity(read_orders(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all itemsets that occur in at least ten baskets and at least 0.1% of all baskets."""
    return itemsets.mine_frequent_itemsets(read_orders(spark, data_dir)).select(
        format_array("products").alias("product_set"),
        F.size("products").alias("set_size"),
        "basket_count",
    )


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each order's most likely missing product using rules mined from all orders."""
    return itemsets.complete_baskets(read_orders(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two- and three-product sequences with a minimum support of 20 customers and 1%."""
    return sequences.mine_frequent_sequences(read_orders(spark, data_dir))


def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs whose purchased products have a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_customers(read_orders(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by connected component of the co-purchase graph."""
    return graph.find_product_components(read_orders(spark, data_dir))


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return graph.compute_product_centrality(read_orders(spark, data_dir))
