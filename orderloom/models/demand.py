"""Daily demand forecasting per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import sum_or_zero
from orderloom.operators.catalog import with_category
from orderloom.operators.flatten import filter_valid_date_orders, order_lines
from orderloom.workspace import materialize


def forecast_units(
    orders: DataFrame,
    catalog: DataFrame,
    train_start: date,
    forecast_start: date,
    horizon_days: int = 28,
    level_days: int = 112,
) -> DataFrame:
    """Return daily ``forecast_units`` and ``actual_units`` per category from ``forecast_start``.

    The forecast is the category's level times a weekday seasonal factor, fitted only on earlier
    days. Factors are pooled across categories to stabilize low-volume ones. The level is the median
    of deseasonalized units over the last ``level_days``, which makes it robust to bulk orders.
    """
    train_end = forecast_start - timedelta(1)
    forecast_end = train_end + timedelta(horizon_days)
    day = F.col("sales_day")
    lines = order_lines(
        filter_valid_date_orders(orders).filter(day.between(train_start, forecast_end))
    )
    daily_sales = materialize(
        with_category(lines.filter("quantity > 0"), catalog)
        .groupBy("category", "sales_day")
        .agg(F.sum("quantity").alias("units"))
        .filter(F.col("category").isNotNull())
    )
    train_sales = daily_sales.filter(day <= train_end)
    categories = train_sales.groupBy("category").agg(F.min(day).alias("first_sold"))
    factor = _weekday_factor(train_sales, train_end)

    def build_daily_series(df: DataFrame, start: Column, end: date) -> DataFrame:
        date_spine = df.withColumn(
            "sales_day", F.explode(F.sequence(start, F.lit(end)))
        )
        return date_spine.join(daily_sales, ["category", "sales_day"], "left").fillna(
            {"units": 0}
        )

    level_start = F.greatest(
        "first_sold", F.lit(forecast_start - timedelta(level_days))
    )
    levels = (
        build_daily_series(categories, level_start, train_end)
        .groupBy("category")
        .agg(
            F.coalesce(F.median(F.try_divide("units", factor)), F.lit(0.0)).alias(
                "level"
            )
        )
    )
    return build_daily_series(levels, F.lit(forecast_start), forecast_end).select(
        "category",
        "sales_day",
        F.col("units").alias("actual_units"),
        (F.col("level") * factor).alias("forecast_units"),
    )


def _weekday_factor(train_sales: DataFrame, last_day: date) -> Column:
    """Return the seasonal factor for ``sales_day``: its weekday's mean units / the daily mean."""
    weekday = F.weekday("sales_day")
    first_day, *units = train_sales.agg(
        F.coalesce(F.min("sales_day"), F.lit(last_day)),
        *(sum_or_zero("units", where=weekday == dow) for dow in range(7)),
    ).first()
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]
    weekdays = [day.weekday() for day in days]
    mean = sum(units) / len(days)
    factors = [
        units[dow] / weekdays.count(dow) / mean if mean and dow in weekdays else 1.0
        for dow in range(7)
    ]
    return F.lit(factors)[weekday]
