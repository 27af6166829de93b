"""Customer segmentation by purchase frequency, quantity and unit price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.flatten import get_paid_lines
from orderloom.workspace import materialize

SEGMENT_FEATURES = ("line_count", "units_per_line", "price_per_unit")


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each paying customer's ``SEGMENT_FEATURES`` and k-means ``segment``.

    Features are log-transformed and standardized so that they carry equal weight and a few very
    large accounts do not dominate the clusters.
    """
    customers = materialize(
        get_paid_lines(orders.filter(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("line_count"),
            (F.sum("quantity") / F.count("*")).alias("units_per_line"),
            (F.sum("total_cost") / F.sum("quantity")).alias("price_per_unit"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn("features", _log_standardize_features(customers))
    k_means = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=seed
    )
    return k_means.fit(features_df).transform(features_df).drop("features")


def _log_standardize_features(customers: DataFrame) -> Column:
    log_features = [F.log(name) for name in SEGMENT_FEATURES]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
    ]
    return array_to_vector(F.array(*scaled))
