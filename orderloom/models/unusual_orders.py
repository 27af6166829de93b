"""Order anomaly scoring against each customer's baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.catalog import with_category
from orderloom.operators.flatten import order_lines
from orderloom.operators.skew import skew_join
from orderloom.quality.prices import compute_median_prices
from orderloom.workspace import materialize

ANOMALY_FEATURES = (
    "many_lines",
    "odd_quantity",
    "dear_products",
    "odd_price",
    "unfamiliar_categories",
)

# Weight of the global prior in each customer's baseline, as a pseudo-count of orders.
_PRIOR_WEIGHT = 5
# Features are logs or ratios; a smaller standard deviation would exaggerate trivial differences.
_MIN_STDDEV = 0.1


def score_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``ANOMALY_FEATURES`` z-scores and an overall score per customer and non-empty order.

    Each order is compared with its customer's *other* orders, smoothed with a global prior so that
    new and unknown customers also get a reasonable score. Negative z-scores are clipped to 0.
    ``score`` is their L2 norm, and ``main_reason`` names the largest, or is null if all are 0.
    """
    features = materialize(_build_order_features(orders, catalog))
    global_stats = features.agg(
        *(F.array(F.avg(name), F.var_pop(name)) for name in ANOMALY_FEATURES)
    ).first()
    customer_stats = features.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("other_orders"),
        *(F.sum(name).alias(f"sum_{name}") for name in ANOMALY_FEATURES),
        *(
            F.sum(F.col(name) ** 2).alias(f"squares_{name}")
            for name in ANOMALY_FEATURES
        ),
    )
    z_scores = {
        name: _z_score(name, mean or 0.0, variance or 0.0)
        for name, (mean, variance) in zip(ANOMALY_FEATURES, global_stats, strict=True)
    }
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("z"), F.lit(name).alias("name"))
            for name in ANOMALY_FEATURES
        )
    )
    return (
        skew_join(features, customer_stats, "customer_id", "left")
        .fillna({"other_orders": 0})
        .withColumns(z_scores)
        .select(
            "order_id",
            "customer_id",
            "other_orders",
            *ANOMALY_FEATURES,
            F.sqrt(sum(F.col(name) ** 2 for name in ANOMALY_FEATURES)).alias("score"),
            F.when(top_feature["z"] > 0, top_feature["name"]).alias("main_reason"),
        )
    )


def _build_order_features(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the raw anomaly features of each order. Higher values are more anomalous."""
    products = materialize(with_category(compute_median_prices(orders), catalog))
    lines = order_lines(orders.filter(F.col("order_id").isNotNull()))
    price = F.greatest("price", F.lit(0))
    price_gap = F.when(
        F.isnotnull("price"), F.abs(F.log1p(price) - F.log1p("median_price"))
    )
    order_categories = materialize(
        skew_join(lines, products, "product", "left")
        .groupBy("customer_id", "order_id", "category")
        .agg(
            F.max("pos").alias("last_pos"),
            F.max(F.abs(F.col("quantity").cast("bigint"))).alias("quantity"),
            F.max("median_price").alias("median_price"),
            F.max(price_gap).alias("price_gap"),
        )
    )
    category_counts = order_categories.groupBy("customer_id", "category").agg(
        F.count("*").alias("orders_with")
    )
    return (
        skew_join(
            order_categories, category_counts, ["customer_id", "category"], "left"
        )
        .groupBy("customer_id", "order_id")
        .agg(
            F.log1p(F.max("last_pos")).alias("many_lines"),
            F.log1p(F.max("quantity")).alias("odd_quantity"),
            F.log1p(F.max("median_price")).alias("dear_products"),
            F.log1p(F.max("price_gap")).alias("odd_price"),
            F.avg(1 / F.col("orders_with")).alias("unfamiliar_categories"),
        )
        .fillna(0.0, ANOMALY_FEATURES)
    )


def _z_score(name: str, global_mean: float, global_variance: float) -> Column:
    value = F.col(name)
    weight = F.col("other_orders") + _PRIOR_WEIGHT

    def smooth(leave_one_out_sum: Column, prior: float) -> Column:
        return (
            F.coalesce(leave_one_out_sum, F.lit(0.0)) + _PRIOR_WEIGHT * prior
        ) / weight

    mean = smooth(F.col(f"sum_{name}") - value, global_mean)
    mean_square = smooth(
        F.col(f"squares_{name}") - value**2, global_variance + global_mean**2
    )
    stddev = F.sqrt(F.greatest(mean_square - mean**2, F.lit(_MIN_STDDEV**2)))
    return F.greatest((value - mean) / stddev, F.lit(0.0))
