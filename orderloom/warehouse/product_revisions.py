"""Product revisions: the current catalog, its history, and sales by point-in-time category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.dedup import (
    keep_first,
    get_latest_revisions,
    least,
    latest_revision_ordering,
)
from orderloom.operators.flatten import order_lines
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.skew import skew_join
from orderloom.warehouse.store import KeyedTable


class CatalogTable(KeyedTable):
    """The stored catalog, with one current row per product.

    ``outcome`` records how a row relates to the initial catalog: 'kept', 'updated' by a revision,
    or 'inserted' by one.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, keys=["product_id"], precedence=latest_revision_ordering()
        )

    def create(self, catalog: DataFrame) -> None:
        """Store the initial state of every product in the catalog."""
        self.replace(
            get_initial_product_states(catalog).withColumn("outcome", F.lit("kept"))
        )

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions, even late, duplicate or out-of-order ones."""
        initial_products = self.read().filter("outcome != 'inserted'")
        updates = initial_products.select(
            "product_id", F.lit("updated").alias("outcome")
        )
        latest = get_latest_revisions(revisions, "product_id")
        self.upsert(
            latest.join(updates, "product_id", "left").fillna({"outcome": "inserted"})
        )


def get_initial_product_states(catalog: DataFrame) -> DataFrame:
    """Return each product's first catalog row by category and name, in the revision schema."""
    products = catalog.filter(F.col("product_id").isNotNull())
    return keep_first(
        products, ["product_id"], least("category", "product_name")
    ).withColumns(
        {
            "revision_id": F.lit(None).cast("bigint"),
            "revised_at": F.lit(None).cast("timestamp_ntz"),
        }
    )


def build_product_states(catalog: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one state per product and ``revised_at``, which is null for the initial state."""
    states = catalog.unionByName(revisions, allowMissingColumns=True)
    return keep_first(
        states.filter(F.col("product_id").isNotNull()),
        ["product_id", "revised_at"],
        [F.desc("revision_id"), *least("category", "product_name")],
    ).drop("revision_id")


def catalog_history(catalog: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's name and category.

    Each numbered version runs from ``valid_from`` to ``valid_to``, where null means unbounded.
    A revision that changes nothing does not create a version.
    """
    state = F.struct("product_name", "category")
    states = build_product_states(catalog, revisions).withColumnRenamed(
        "revised_at", "valid_from"
    )
    changes = (
        with_running_columns(
            states, ["product_id"], ["valid_from"], previous={"state": state}
        )
        .filter(~state.eqNullSafe(F.col("previous_state")))
        .drop("previous_state")
    )
    periods = with_running_columns(
        changes, ["product_id"], ["valid_from"], sums={"periods": F.lit(1)}
    ).withColumn("version_no", F.col("running_periods").cast("int"))
    period_ends = periods.select(
        "product_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return periods.join(period_ends, ["product_id", "version_no"], "left").select(
        "product_id", "version_no", "product_name", "category", "valid_from", "valid_to"
    )


def compare_as_of_and_current_sales(
    orders: DataFrame, catalog: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Aggregate line counts and sales by category as of order arrival and by current category.

    Sales and states are unioned into one timeline per product, so a line never matches more than
    one state. Its exact timestamp matters only between a product's first and last revision. Lines
    are pre-aggregated outside that range and for the many products that never changed category.
    """
    states = build_product_states(catalog, revisions).select(
        F.col("product_id").alias("product"),
        F.col("revised_at").alias("moment"),
        "category",
    )
    state = F.struct("category")
    has_initial_state = F.bool_or(F.col("moment").isNull())
    revision_ranges = states.groupBy("product").agg(
        ((F.min(state) != F.max(state)) | ~has_initial_state).alias("moved"),
        F.min("moment").alias("first_revised"),
        F.max("moment").alias("last_revised"),
        F.max_by("category", F.struct("moment")).alias("category_now"),
    )
    as_of_time = F.when(
        F.col("moved") & (F.col("received_at") >= F.col("first_revised")),
        F.least("received_at", "last_revised"),
    )
    sales = (
        skew_join(order_lines(orders), revision_ranges, "product", "left")
        .groupBy("product", as_of_time.alias("moment"), "category_now")
        .agg(F.count("*").alias("line_count"), F.sum("total_cost").alias("total_cost"))
    )
    is_sale = F.col("line_count").isNotNull()
    timeline = with_running_columns(
        sales.unionByName(states, allowMissingColumns=True),
        keys=["product"],
        order=["moment", is_sale],
        previous={"state": F.when(~is_sale, state)},
    )
    return (
        timeline.filter(is_sale)
        .groupBy(
            F.col("previous_state.category").alias("category_then"), "category_now"
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("total_cost").alias("total_cost"),
        )
    )
