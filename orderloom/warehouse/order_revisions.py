"""Order revisions: upserts, restatement of published totals, and line-level changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import sum_or_zero
from orderloom.operators.catalog import sum_by_listed_category
from orderloom.operators.dedup import get_latest_revisions, latest_revision_ordering
from orderloom.operators.flatten import order_lines
from orderloom.operators.nesting import merge_repeated_lines
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.skew import skew_join
from orderloom.warehouse.store import KeyedTable


class OrderTable(KeyedTable):
    """A table of nested orders. An order's latest revision fully replaces all rows with its id."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, keys=["order_id"], precedence=latest_revision_ordering()
        )

    def create(self, orders: DataFrame) -> None:
        """Store unrevised orders as is, including duplicates and null ids."""
        null_revision_columns = {
            "revision_id": F.lit(None).cast("bigint"),
            "revised_at": F.lit(None).cast("timestamp_ntz"),
        }
        self.replace(orders.withColumns(null_revision_columns))

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions, even late, duplicate or out-of-order ones, without a table rewrite."""
        self.upsert(get_latest_revisions(revisions, "order_id"))


class CategoryLedger:
    """Published category totals, with the amounts ``withdrawn`` and ``added`` by later revisions.

    ``orders`` and ``catalog`` are the inputs that the published totals are based on.
    """

    def __init__(self, path: str, orders: DataFrame, catalog: DataFrame):
        self._orders = orders
        self._catalog = catalog
        self._totals = KeyedTable(
            orders.sparkSession, f"{path}/totals", ["category"], partitions=1
        )
        self._revised = OrderTable(orders.sparkSession, f"{path}/revised_orders")

    def publish(self) -> None:
        """Store the totals of all orders. Only this step computes the cost of every line."""
        self._store(self._book(self._orders, "old_total"))

    def is_published(self) -> bool:
        """Return whether totals have been stored."""
        return self._totals.exists()

    def restate(self, revisions: DataFrame) -> None:
        """Correct the stored totals, computing line costs only for revised orders.

        Corrections are recomputed from all revisions seen so far instead of being accumulated,
        so replaying revisions or retrying after an interruption is idempotent.
        """
        self._revised.merge(revisions)
        revised = self._revised.read()
        replaced = skew_join(
            self._orders, revised.select("order_id"), "order_id", "left_semi"
        )
        published = self._totals.read().filter("published")
        self._store(
            published.selectExpr(
                "category", "'old_total' AS account", "old_total AS total_cost"
            )
            .unionByName(self._book(replaced, "withdrawn"))
            .unionByName(self._book(revised, "added"))
        )

    def read(self) -> DataFrame:
        """Return ``old_total, withdrawn, added, new_total`` per category."""
        return self._totals.read().drop("published")

    def _book(self, orders: DataFrame, account: str) -> DataFrame:
        totals = sum_by_listed_category(
            order_lines(orders), self._catalog, ["total_cost"]
        )
        return totals.withColumn("account", F.lit(account))

    def _store(self, entries: DataFrame) -> None:
        totals = entries.groupBy("category").agg(
            F.bool_or(F.col("account") == "old_total").alias("published"),
            *(
                sum_or_zero("total_cost", where=F.col("account") == account).alias(
                    account
                )
                for account in ("old_total", "withdrawn", "added")
            ),
        )
        new_total = F.col("old_total") - F.col("withdrawn") + F.col("added")
        self._totals.replace(totals.withColumn("new_total", new_total))


def compute_line_changes(revisions: DataFrame) -> DataFrame:
    """Return the products each revision 'added', 'removed' or 'changed' since the previous one.

    A product's units are summed over its lines, so reordering or splitting lines is not a change.
    An order's first revision has no predecessor and produces no rows.
    """
    products = F.coalesce("products", F.array())
    amounts = F.arrays_zip(
        F.col("quantities").alias("units"), F.map_values("price_map").alias("price")
    )
    versions = (
        merge_repeated_lines(revisions.filter(F.col("order_id").isNotNull()))
        .select(
            "order_id",
            "revised_at",
            "revision_id",
            F.arrays_zip(products, F.coalesce(amounts, F.array())).alias("lines"),
        )
        .distinct()
    )
    with_previous = with_running_columns(
        versions,
        ["order_id"],
        ["revised_at", "revision_id"],
        previous={"lines": F.col("lines")},
    )
    pairs = F.map_zip_with(
        F.map_from_entries("previous_lines"),
        F.map_from_entries("lines"),
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    old, new = F.col("sides.old"), F.col("sides.new")
    return (
        with_previous.select(
            "revision_id", "order_id", F.explode(pairs).alias("product", "sides")
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "revision_id",
            "product",
            "order_id",
            _classify_change(old, new).alias("change_kind"),
            old["units"].alias("old_units"),
            new["units"].alias("new_units"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )


def _classify_change(old: Column, new: Column) -> Column:
    return (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
