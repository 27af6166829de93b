"""Repair order and catalog errors where the correct value can be inferred from the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.nested import bind
from orderloom.operators.skew import skew_join

# Sentinel values that the point-of-sale systems send for an unknown date or price.
PLACEHOLDER_DATES = ("1970-01-01", "2099-12-31")
PLACEHOLDER_PRICE = 999_999_999

# Supported date patterns and the regex replacements that convert them to year-month-day.
_DATE_FORMAT_REWRITES = {
    r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:T[0-9:]+)?\z": "$1-$2-$3",
    r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z": "$1-$2-$3",
    r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z": "$3-$2-$1",
}
_MALFORMED_ID_PATTERN = r"\A(?!P[0-9]++\z) *+[Pp]?([0-9]++) *+\z"


def apply_order_repairs(orders: DataFrame) -> DataFrame:
    """Apply row-level repairs without a shuffle and record the ones applied in ``repairs``.

    * 'date_format': normalize dates to yyyy-MM-dd. Slash-separated dates are parsed day first.
    * 'date_from_arrival': replace a missing, invalid or placeholder date with the arrival date.
    * 'product_spelling': normalize ids that are lowercase, padded or missing the P prefix, in both
      the array and the map. If keys collide, prefer the price of the already well-formed key.
    * 'placeholder_price': replace the placeholder with null so it does not inflate totals.
    """
    parsed_date = F.col("_written_day")
    has_malformed_product = F.exists("products", _is_malformed_id)
    has_malformed_key = F.exists(F.map_keys("price_map"), _is_malformed_id)
    has_placeholder_price = F.array_contains(
        F.map_values("price_map"), PLACEHOLDER_PRICE
    )
    repair_conditions = {
        "date_format": parsed_date != F.col("order_date"),
        "date_from_arrival": parsed_date.isNull(),
        "product_spelling": has_malformed_product | has_malformed_key,
        "placeholder_price": has_placeholder_price,
    }
    repair_names = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in repair_conditions.items())
        )
    )

    needs_id_repair = F.array_contains("repairs", "product_spelling")
    normalized_products = F.when(
        needs_id_repair, F.transform("products", _normalize_product_id)
    )
    repaired_columns = {
        "order_date": F.coalesce(
            parsed_date, F.col("received_at").cast("date").cast("string")
        ),
        "products": normalized_products.otherwise(F.col("products")),
        "price_map": F.when(
            needs_id_repair | has_placeholder_price, _repair_price_map()
        ).otherwise(F.col("price_map")),
    }
    return (
        orders.withColumn("_written_day", _written_day())
        .withColumn("repairs", repair_names)
        .withColumns(repaired_columns)
        .drop("_written_day")
    )


def build_category_mapping(catalog: DataFrame) -> DataFrame:
    """Return each ``category`` with its ``listing_count`` and canonical ``standard_category``.

    Variants that differ only in case or surrounding spaces map to the most frequent one, with
    ties broken in ascending lexicographic order.
    """
    variants = (
        catalog.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("listing_count"))
        .withColumn("plain", F.lower(F.trim("category")))
    )
    most_frequent = F.min_by("category", F.struct(-F.col("listing_count"), "category"))
    standard_categories = variants.groupBy("plain").agg(
        most_frequent.alias("standard_category")
    )
    return skew_join(variants, standard_categories, "plain").drop("plain")


def with_standard_categories(catalog: DataFrame) -> DataFrame:
    """Standardize category names so reports do not split sales across spelling variants."""
    return (
        skew_join(catalog, build_category_mapping(catalog), "category", "left")
        .withColumn("category", F.col("standard_category"))
        .select(*catalog.columns)
    )


def _written_day() -> Column:
    date_text = F.trim("order_date")
    candidates = [
        F.when(
            date_text.rlike(pattern), F.regexp_replace(date_text, pattern, replacement)
        )
        for pattern, replacement in _DATE_FORMAT_REWRITES.items()
    ]
    parsed_date = F.coalesce(*candidates).try_cast("date").cast("string")
    return bind(parsed_date, lambda date: F.when(~date.isin(*PLACEHOLDER_DATES), date))


def _is_malformed_id(product: Column) -> Column:
    return product.rlike(_MALFORMED_ID_PATTERN)


def _normalize_product_id(product: Column) -> Column:
    return F.regexp_replace(product, _MALFORMED_ID_PATTERN, "P$1")


def _repair_price_map() -> Column:
    price_map = F.col("price_map")

    def rebuild_map(keys: Column) -> Column:
        def resolve_price(key: Column) -> Column:
            fallback_price = F.element_at(
                F.map_values(price_map), F.array_position(keys, key).cast("int")
            )
            price = F.coalesce(price_map[key], fallback_price)
            return F.when(price != PLACEHOLDER_PRICE, price)

        return F.map_from_arrays(
            F.array_distinct(keys), F.transform(F.array_distinct(keys), resolve_price)
        )

    return bind(F.transform(F.map_keys(price_map), _normalize_product_id), rebuild_map)
