"""Repeat purchase propensity model."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import start_of_day
from orderloom.workspace import materialize

_LOOKBACK_DAYS = (30, 90, 180, 365)


def predict_repeat_probabilities(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Predict each existing customer's probability of ordering from ``first_day`` to ``last_day``.

    A logistic regression is trained on the preceding period of equal length, with features as of
    its start and labels from its orders. Data from ``first_day`` onward never leaks into
    ``probability``; it is used only to compute ``ordered_again`` for evaluation.
    """
    customer_orders = orders.filter(F.col("customer_id").isNotNull())
    order_days = materialize(
        customer_orders.select(
            "customer_id", F.col("received_at").cast("date").alias("day")
        ).distinct()
    )
    period = last_day - first_day + timedelta(1)
    train_df = materialize(
        _build_customer_features(order_days, first_day - period, period)
    )
    inference_df = _build_customer_features(order_days, first_day, period)

    total_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("ordered_again")
    ).first()
    if 0 < positive_count < total_count:
        labeled_df = train_df.withColumn("label", F.col("ordered_again").cast("double"))
        model = LogisticRegression(regParam=0.001, tol=1e-4).fit(labeled_df)
        scored_df = model.transform(inference_df)
        probability = vector_to_array("probability")[1]
    else:
        scored_df = inference_df
        probability = F.lit((positive_count + 1) / (total_count + 2))

    past_orders = (
        customer_orders.filter(F.col("received_at") < start_of_day(first_day))
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("past_orders"))
    )
    return scored_df.join(past_orders, "customer_id").select(
        "customer_id", "past_orders", "ordered_again", probability.alias("probability")
    )


def _build_customer_features(
    order_days: DataFrame, cutoff: date, period: timedelta
) -> DataFrame:
    """Build each customer's ``features`` from order days before ``cutoff``, plus the label."""
    age = F.datediff(F.lit(cutoff), "day")
    past_age = F.when(age > 0, age)
    recency = F.min(past_age)
    tenure = F.max(past_age)
    active_days = F.count(past_age)
    # Expected number of orders since the last one, at the customer's historical order rate.
    expected_orders = recency * active_days / (tenure - recency + 30)
    recent_counts = [F.count_if(past_age <= days) for days in _LOOKBACK_DAYS]
    features = F.array(
        *map(F.log1p, (recency, tenure, active_days, expected_orders, *recent_counts))
    )
    return (
        order_days.groupBy("customer_id")
        .agg(
            features.alias("features"),
            F.bool_or(age.between(1 - period.days, 0)).alias("ordered_again"),
            active_days.alias("active_days"),
        )
        .filter("active_days > 0")
        .select(
            "customer_id",
            array_to_vector("features").alias("features"),
            "ordered_again",
        )
    )
