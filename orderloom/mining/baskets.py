"""Market basket construction and product co-occurrence counts.

A basket is the set of non-null products across all rows with the same non-null order ID.
"""

import sys
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.nested import distinct_values, size_or_zero
from orderloom.operators.flatten import explode_products
from orderloom.operators.sizing import estimate_load
from orderloom.operators.skew import skew_join, tiled_join
from orderloom.workspace import materialize

# Baskets with more line items than this are never collected or expanded into pairs in one task.
WIDE_BASKET_THRESHOLD = 1024

_PAIR_COLUMNS = ("product_a", "product_b")
_TASK_PAIRS = 2_000_000

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def select_basket_rows(orders: DataFrame) -> DataFrame:
    """Select ``order_id`` and distinct non-null ``products``, dropping null IDs and empty arrays."""
    orders_with_id = orders.filter(F.col("order_id").isNotNull())
    rows = orders_with_id.select(
        "order_id", distinct_values("products").alias("products")
    )
    return rows.filter(F.size("products") > 0)


class Baskets:
    """Order baskets, materialized once for reuse across multiple passes.

    A regular basket is stored as one row with a sorted product array. A wide basket has more than
    ``wide_threshold`` line items (e.g. when a faulty point-of-sale system reuses an order ID) and
    is stored as one row per product.
    """

    def __init__(self, orders: DataFrame, wide_threshold: int = WIDE_BASKET_THRESHOLD):
        rows = select_basket_rows(orders)
        sizes = rows.groupBy("order_id").agg(
            F.sum(F.size("products")).alias("wide_lines")
        )
        wide_sizes = materialize(sizes.filter(F.col("wide_lines") > wide_threshold))
        self._wide_count = wide_sizes.count()

        is_wide = F.col("wide_lines").isNotNull()
        row_products = F.when(is_wide, F.array("alone")).otherwise(F.col("products"))
        merged_products = F.sort_array(
            F.array_distinct(F.flatten(F.collect_set("products")))
        )
        self._pieces = materialize(
            skew_join(rows, wide_sizes, "order_id", "left")
            .withColumn("alone", F.explode_outer(F.when(is_wide, F.col("products"))))
            .withColumn("products", row_products)
            .groupBy("order_id", "wide_lines", "alone")
            .agg(merged_products.alias("products"))
            .drop("alone")
        )

    def count(self) -> int:
        """Return the number of non-empty baskets."""
        return (
            self._pieces.filter(F.col("wide_lines").isNull()).count() + self._wide_count
        )

    @cached_property
    def product_counts(self) -> DataFrame:
        """The number of baskets (``basket_count``) containing each ``product``."""
        by_product = explode_products(self._pieces).groupBy("product")
        return materialize(by_product.agg(F.count("*").alias("basket_count")))

    def pair_counts(self, min_baskets: int = 3) -> DataFrame:
        """Return pairs ``product_a < product_b`` with a ``pair_count`` of at least ``min_baskets``.

        A basket of k products generates about k * k / 2 pairs, nearly all of which occur only once
        if k is large. Prefix filtering therefore prunes each product from its ``min_baskets - 1``
        largest wide baskets. A frequent pair is still generated from the smallest basket containing
        it, and the pruned baskets are then added back to the candidates' counts. Counts are exact,
        and the largest wide baskets generate no pairs.
        """
        regular_baskets = self._pieces.filter(
            F.col("wide_lines").isNull() & (F.size("products") > 1)
        )
        counts = _find_frequent_pairs(regular_baskets.drop("wide_lines"), min_baskets)
        if self._wide_count:
            counts = (
                counts.unionByName(
                    self._count_with_wide_baskets(regular_baskets, min_baskets)
                )
                .groupBy(*_PAIR_COLUMNS)
                .agg(F.max("pair_count").alias("pair_count"))
            )
        return materialize(counts.filter(F.col("pair_count") >= min_baskets))

    def links(self, min_baskets: int = 3) -> DataFrame:
        """Return ``pair_counts`` with each product's basket count as ``count_a`` and ``count_b``."""
        pairs = self.pair_counts(min_baskets)
        for side in "ab":
            counts = self.product_counts.toDF(f"product_{side}", f"count_{side}")
            pairs = skew_join(pairs, counts, f"product_{side}")
        return pairs.select(*_PAIR_COLUMNS, "pair_count", "count_a", "count_b")

    def _count_with_wide_baskets(
        self, regular_baskets: DataFrame, min_baskets: int
    ) -> DataFrame:
        """Count co-occurrences in all baskets for pairs whose products both occur in wide baskets."""
        items = explode_products(self._pieces.filter(F.col("wide_lines").isNotNull()))
        widest_first = Window.partitionBy("product").orderBy(
            F.desc("wide_lines"), "order_id"
        )
        rank = F.col("place")
        pruned_baskets = materialize(
            items.withColumn("place", F.row_number().over(widest_first))
            .filter(rank <= min_baskets)
            .groupBy("product")
            .agg(
                F.collect_list(F.when(rank < min_baskets, F.col("order_id"))).alias(
                    "sat_out"
                ),
                (F.max(rank) == min_baskets).alias("in_others"),
            )
        )
        retained_items = materialize(
            skew_join(items, pruned_baskets.filter("in_others"), "product")
            .filter(~F.array_contains("sat_out", F.col("order_id")))
            .select("order_id", "product")
        )
        product_a, product_b = (
            pruned_baskets.select(F.col("product").alias(name))
            for name in _PAIR_COLUMNS
        )
        partner_lists = skew_join(
            _build_partner_lists(regular_baskets), product_a, "product_a", "left_semi"
        )
        regular_pairs = skew_join(
            _explode_pairs(partner_lists), product_b, "product_b", "left_semi"
        ).select(*_PAIR_COLUMNS)
        wide_pairs = tiled_join(
            retained_items,
            retained_items,
            ["order_id"],
            F.expr("a.product < b.product"),
        )
        partial_counts = _count_pairs(
            regular_pairs.union(wide_pairs.select("a.product", "b.product"))
        )
        candidates = partial_counts.filter(
            F.col("pair_count") + self._wide_count >= min_baskets
        )
        return _add_pruned_basket_counts(
            candidates, pruned_baskets, retained_items, min_baskets
        )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as ``product, partner``, keeping the other columns."""
    directions = [
        F.struct(F.col(src).alias("product"), F.col(dst).alias("partner"))
        for src, dst in (_PAIR_COLUMNS, reversed(_PAIR_COLUMNS))
    ]
    return pairs.select(F.inline(F.array(*directions)), "*").drop(*_PAIR_COLUMNS)


def compute_pair_affinity(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute ``confidence`` (of b given a) and ``lift`` for co-purchased product pairs."""
    baskets = Baskets(orders)
    confidence = F.col("pair_count") / F.col("count_a")
    return baskets.links(min_baskets).withColumns(
        {
            "confidence": confidence,
            "lift": confidence * baskets.count() / F.col("count_b"),
        }
    )


def _build_partner_lists(baskets: DataFrame) -> DataFrame:
    """Emit each basket product but the last as ``product_a``, with those after it in ``later``."""
    size = F.size("products")
    leading_products = F.posexplode(F.slice("products", 1, size - 1)).alias(
        "place", "product_a"
    )
    return baskets.select("products", leading_products).select(
        "product_a",
        F.slice("products", F.col("place") + 2, size).alias("later"),
        (size - F.col("place") - 1).alias("pairs"),
    )


def _explode_pairs(partner_lists: DataFrame) -> DataFrame:
    return partner_lists.select("product_a", F.explode("later").alias("product_b"))


def _find_frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Find the pairs that occur in at least ``min_baskets`` regular baskets.

    Partners are shuffled as arrays keyed by ``product_a``, so infrequent pairs never become rows.
    Only hot keys, which would overload a task, are exploded and shuffled as individual pairs.
    """
    load = estimate_load(
        _build_partner_lists(baskets), "product_a", F.col("pairs"), _TASK_PAIRS
    )
    partner_lists = _build_partner_lists(
        baskets.repartition(load.tasks, "order_id")
    ).drop("pairs")
    counts = load.deal(partner_lists.filter(~load.is_hot)).mapInArrow(
        partial(_count_partners, min_baskets=min_baskets),
        _count_pairs(_explode_pairs(partner_lists)).schema,
    )
    hot_key_counts = _count_pairs(_explode_pairs(partner_lists.filter(load.is_hot)))
    return counts.unionByName(hot_key_counts.filter(F.col("pair_count") >= min_baskets))


def _count_partners(
    batches: Iterator[pa.RecordBatch], min_baskets: int
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    products, partner_lists = pa.Table.from_batches(batches).columns
    products = products.combine_chunks().dictionary_encode()
    partner_lists = partner_lists.combine_chunks()
    partners = partner_lists.flatten().dictionary_encode()
    num_partners = len(partners.dictionary)
    product_indices = np.repeat(
        products.indices.to_numpy(), partner_lists.value_lengths()
    ).astype(np.int64)
    pair_keys, counts = np.unique(
        product_indices * num_partners + partners.indices.to_numpy(), return_counts=True
    )
    is_frequent = counts >= min_baskets
    a, b = np.divmod(pair_keys[is_frequent], num_partners)
    columns = [
        products.dictionary.take(a),
        partners.dictionary.take(b),
        counts[is_frequent],
    ]
    yield pa.record_batch(columns, [*_PAIR_COLUMNS, "pair_count"])


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("pair_count"))


def _add_pruned_basket_counts(
    pairs: DataFrame,
    pruned_baskets: DataFrame,
    retained_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add co-occurrences from pruned baskets to the pairs that can still reach ``min_baskets``.

    A basket pruned for both products is counted directly. A basket pruned for only one is counted
    if it contains the other, which requires a lookup in ``retained_items``.
    """
    pruning_info = pruned_baskets.select("product", F.struct("sat_out", "in_others"))
    for side in "ab":
        pairs = skew_join(
            pairs, pruning_info.toDF(f"product_{side}", side), f"product_{side}", "left"
        )

    def build_lookup_keys(pruned_side: str, other_side: str) -> Column:
        one_sided_ids = F.array_except(
            f"{pruned_side}.sat_out", f"{other_side}.sat_out"
        )
        candidate_ids = F.when(
            F.col(f"{other_side}.in_others"), one_sided_ids
        ).otherwise(F.array())
        other_product = F.col(f"product_{other_side}").alias("product")
        return F.transform(
            candidate_ids,
            lambda order_id: F.struct(order_id.alias("order_id"), other_product),
        )

    confirmed_count = F.col("pair_count") + size_or_zero(
        F.array_intersect("a.sat_out", "b.sat_out")
    )
    lookup_keys = F.concat(build_lookup_keys("a", "b"), build_lookup_keys("b", "a"))
    lookups = (
        pairs.select(
            *_PAIR_COLUMNS, confirmed_count.alias("certain"), lookup_keys.alias("open")
        )
        .filter(F.col("certain") + size_or_zero("open") >= min_baskets)
        .select(*_PAIR_COLUMNS, "certain", F.inline_outer("open"))
    )
    return (
        skew_join(
            lookups,
            retained_items.withColumn("found", F.lit(1)),
            ["order_id", "product"],
            "left",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("certain") + F.count("found")).alias("pair_count"))
    )
