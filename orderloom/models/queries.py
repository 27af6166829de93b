"""Queries that run the models on a data directory. Predictions hold out the last quarter."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.defaults import HISTORY_START, LAST_QUARTER_START, YEAR_END
from orderloom.functions.dates import start_of_day
from orderloom.models.categories import predict_categories
from orderloom.models.demand import forecast_units
from orderloom.models.recommendations import recommend, find_substitutes
from orderloom.models.repeat_purchase import predict_repeat_probabilities
from orderloom.models.segments import segment_customers
from orderloom.models.unusual_orders import score_orders
from orderloom.tables import read_catalog, read_orders


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Recommend ten new products per customer, based on orders received before ``cutoff``."""
    return recommend(
        read_orders(spark, data_dir).filter(F.col("received_at") < start_of_day(cutoff))
    )


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three substitutes to offer for each product when it is unavailable."""
    return find_substitutes(read_orders(spark, data_dir), read_catalog(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase frequency, quantity and unit price."""
    return segment_customers(read_orders(spark, data_dir))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from product names, to fill missing labels and flag suspect ones."""
    return predict_categories(read_catalog(spark, data_dir))


def forecast_category_demand(
    spark: SparkSession, data_dir: str, first_day: date = LAST_QUARTER_START
) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks from ``first_day``."""
    orders = read_orders(spark, data_dir)
    return forecast_units(
        orders, read_catalog(spark, data_dir), HISTORY_START, first_day
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    first_day: date = LAST_QUARTER_START,
    last_day: date = YEAR_END,
) -> DataFrame:
    """Return each customer's repeat purchase probability for a quarter and the actual outcome."""
    return predict_repeat_probabilities(
        read_orders(spark, data_dir), first_day, last_day
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each order is for its customer, with a reason, for manual review."""
    return score_orders(read_orders(spark, data_dir), read_catalog(spark, data_dir))
