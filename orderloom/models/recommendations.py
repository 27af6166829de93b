"""Product recommendations for customers and substitutes for products."""

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.money import sum_or_zero
from orderloom.functions.nested import size_or_zero
from orderloom.functions.packed import (
    pack_numbers,
    positions_within_runs,
    unpack_numbers,
)
from orderloom.mining.baskets import Baskets, symmetrize_pairs
from orderloom.mining.similarity import get_distinct_purchases
from orderloom.operators.catalog import get_product_categories, with_category
from orderloom.operators.flatten import explode_products
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.sizing import skew_aware_join, estimate_task_count
from orderloom.operators.skew import (
    TILE_ROWS,
    repartition_for_fan_out,
    skew_join,
    tiled_join,
)
from orderloom.workspace import materialize

# Customers with more distinct purchases than this are always scored across multiple tasks.
LONG_HISTORY = 4096

_CANDIDATES_PER_TASK = 1_000_000

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def companions(
    orders: DataFrame, min_baskets: int = 3, with_counts: bool = False
) -> DataFrame:
    """Return association rules from ``product`` to ``partner`` with their ``confidence``.

    Confidence is the fraction of the product's baskets that also contain the partner.
    ``with_counts`` adds its numerator and denominator, ``pair_count`` and ``basket_count``.
    """
    baskets = Baskets(orders)
    pairs = symmetrize_pairs(baskets.pair_counts(min_baskets))
    confidence = (F.col("pair_count") / F.col("basket_count")).alias("confidence")
    count_cols = ["pair_count", "basket_count"] if with_counts else []
    return skew_join(pairs, baskets.product_counts, "product").select(
        "product", "partner", confidence, *count_cols
    )


def recommend(
    orders: DataFrame, per_customer: int = 10, min_confidence: float = 0.05
) -> DataFrame:
    """Return the top unpurchased products for each customer, with ``rank_no`` and ``score``.

    A product's score is the summed confidence of all rules from the customer's purchases to that
    product, plus the fraction of all customers who bought it. The number of rules per product is
    bounded by its mean basket size divided by ``min_confidence``. Among products with no matching
    rule, only the most popular can qualify, so the ranking is exact without scoring the whole
    catalog.

    Each purchase is shuffled by customer as a single row with its rules packed, and each task
    emits only the top products. Only the longest purchase histories are expanded to one row per
    rule.
    """
    purchases = get_distinct_purchases(orders)
    customers = materialize(purchases.groupBy("customer_id").count())
    customer_count = max(customers.count(), 1)
    product_popularity = materialize(_compute_popularity(purchases, customer_count))
    confident_rules = companions(orders, with_counts=True).filter(
        F.col("confidence") >= min_confidence
    )
    confident_rules = confident_rules.toDF(
        "given", "product", "pull", "pair_count", "basket_count"
    )
    rules = materialize(
        skew_join(confident_rules, product_popularity.drop("place"), "product")
    )

    packed_rules = materialize(_pack_rules_by_product(rules, product_popularity))
    candidate_count, max_packed_size = packed_rules.agg(
        sum_or_zero(F.col("size") * F.col("buyers")), F.max("size")
    ).first()
    history_limit = min(LONG_HISTORY, _CANDIDATES_PER_TASK // (max_packed_size or 1))
    skewed_customers = customers.filter(F.col("count") > history_limit)
    ranked_dfs = []
    if not skewed_customers.isEmpty():
        skewed_customers = materialize(skewed_customers)
        skewed_purchases = skew_join(
            purchases, skewed_customers, "customer_id", "left_semi"
        )
        ranked_dfs.append(
            _rank_candidates_by_rows(
                skewed_purchases,
                skewed_customers,
                rules,
                product_popularity,
                per_customer,
            )
        )
        purchases = skew_join(purchases, skewed_customers, "customer_id", "left_anti")

    top_products = product_popularity.filter(
        F.col("place") <= history_limit + per_customer
    ).select("place", "number", "buyers")
    top_products = np.array(sorted(top_products.collect()), np.int64).reshape(-1, 3)[
        :, 1:
    ]
    rank_partition = partial(
        _rank_candidates_in_batches,
        chart=top_products,
        customer_count=customer_count,
        wanted=per_customer,
    )
    num_partitions = estimate_task_count(
        purchases, candidate_count + customer_count * per_customer, _CANDIDATES_PER_TASK
    )
    customer_id_type = purchases.schema["customer_id"].dataType.simpleString()
    top_candidates = (
        skew_aware_join(purchases, packed_rules.select("product", "rules"), "product")
        .select("customer_id", "rules")
        .repartition(num_partitions, "customer_id")
        .mapInArrow(
            rank_partition,
            f"customer_id {customer_id_type}, rank_no int, number long, score double",
        )
    )
    recommendations = skew_aware_join(
        materialize(top_candidates),
        product_popularity.select("number", "product"),
        "number",
    )
    ranked_dfs.append(
        recommendations.select("customer_id", "rank_no", "product", "score")
    )
    return reduce(DataFrame.unionByName, ranked_dfs)


def find_substitutes(
    orders: DataFrame,
    catalog: DataFrame,
    per_product: int = 3,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Return each product's top substitutes: same-category products bought instead of it.

    ``context_similarity`` is the cosine similarity of the two products' companion vectors, where
    each companion is weighted by the confidence of its rule to the product. A best-seller has no
    strong rule to any particular product, so it does not inflate similarity. ``bought_together``
    is the higher of the two confidences between the products themselves, and ``score`` is
    ``context_similarity * (1 - bought_together)``.

    Products with no such substitute fall back to their category's best-sellers with a score of 0;
    ``basis`` records which method was used. Only products with no category peer are omitted.
    """
    rules = materialize(companions(orders))
    contexts = rules.filter(F.col("confidence") >= min_confidence).toDF(
        "companion", "product", "weight"
    )
    norms = contexts.groupBy("product").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    vectors = materialize(
        skew_join(contexts, with_category(norms, catalog).dropna(), "product").select(
            "companion",
            "category",
            "product",
            (F.col("weight") / F.col("norm")).alias("weight"),
        )
    )
    a, b = F.col("a"), F.col("b")
    similarities = (
        tiled_join(
            vectors, vectors, ["companion", "category"], a["product"] < b["product"]
        )
        .groupBy(
            a["product"].alias("product_a"), b["product"].alias("product_b"), "category"
        )
        .agg(
            F.count("*").alias("shared_companions"),
            F.sum(a["weight"] * b["weight"]).alias("context_similarity"),
        )
    )
    co_purchases = rules.groupBy(
        F.least("product", "partner").alias("product_a"),
        F.greatest("product", "partner").alias("product_b"),
    ).agg(F.max("confidence").alias("bought_together"))
    scored_pairs = (
        similarities.join(co_purchases, ["product_a", "product_b"], "left")
        .fillna({"bought_together": 0.0})
        .withColumn(
            "score", F.col("context_similarity") * (1 - F.col("bought_together"))
        )
        .filter("score > 0")
    )
    substitutes = materialize(
        _top_k_per_key(
            symmetrize_pairs(scored_pairs), "product", F.col("partner"), per_product
        )
    )
    fallback = _fall_back_to_best_sellers(
        orders, catalog, substitutes, per_product
    ).withColumns(
        {
            "basis": F.lit("best_seller"),
            "shared_companions": F.lit(0),
            "score": F.lit(0.0),
        }
    )
    substitutes = substitutes.withColumn("basis", F.lit("companions"))
    return substitutes.unionByName(fallback, allowMissingColumns=True).select(
        "product",
        "rank_no",
        F.col("partner").alias("substitute"),
        "category",
        "basis",
        "shared_companions",
        "context_similarity",
        "bought_together",
        "score",
    )


def _fall_back_to_best_sellers(
    orders: DataFrame, catalog: DataFrame, substitutes: DataFrame, per_product: int
) -> DataFrame:
    """Return the most ordered category peers of each catalog product not in ``substitutes``."""
    catalog_products = get_product_categories(catalog).dropna()
    sales = catalog_products.join(
        explode_products(orders).groupBy("product").count(), "product", "left"
    )
    sales_window = Window.partitionBy("category").orderBy(F.desc("count"), "product")
    best_sellers = (
        sales.withColumn("rank_no", F.row_number().over(sales_window))
        .filter(F.col("rank_no") <= per_product + 1)
        .groupBy("category")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank_no", "product")))[
                "product"
            ].alias("chart")
        )
    )
    other_best_sellers = F.slice(
        F.array_remove("chart", F.col("product")), 1, per_product
    )
    return (
        skew_join(
            catalog_products.join(substitutes, "product", "left_anti"),
            best_sellers,
            "category",
        )
        .select(
            "product",
            "category",
            F.posexplode(other_best_sellers).alias("rank_no", "partner"),
        )
        .withColumn("rank_no", F.col("rank_no") + 1)
    )


def _compute_popularity(purchases: DataFrame, customer_count: int) -> DataFrame:
    """Compute each product's ``buyers`` count and ``popularity`` (fraction of all customers).

    ``place`` is the popularity rank, and ``number`` is a sequential ID in product name order.
    """
    buyers, one = F.col("buyers"), F.lit(1)
    buyer_counts = purchases.groupBy("product").agg(F.count("*").alias("buyers"))
    numbered = with_running_columns(buyer_counts, [], ["product"], sums={"number": one})
    numbered = numbered.select(
        "product", "buyers", F.col("running_number").alias("number")
    )
    ranked = with_running_columns(
        numbered, [], [-buyers, "product"], sums={"place": one}
    )
    popularity = (buyers / customer_count).alias("popularity")
    return ranked.select(
        *numbered.columns, F.col("running_place").alias("place"), popularity
    )


def _pack_rules_by_product(
    rules: DataFrame, product_popularity: DataFrame
) -> DataFrame:
    """Pack each product's rules into a binary ``rules`` column of ``size`` integer triples.

    The first triple is a header: (product number, basket count, 0). Each remaining triple is a
    rule: (partner number XOR product number, shared basket count, partner's buyer count).
    """
    partners = rules.groupBy(F.col("given").alias("product")).agg(
        F.max("basket_count").alias("basket_count"),
        F.collect_list(F.array("number", "pair_count", "buyers")).alias("partners"),
    )
    header = F.array("number", F.coalesce("basket_count", F.lit(1)), F.lit(0))
    rule_triples = F.transform(
        "partners",
        lambda rule: F.array(rule[0].bitwiseXOR(F.col("number")), rule[1], rule[2]),
    )
    triples = F.coalesce(F.concat(header, F.flatten(rule_triples)), header)
    return product_popularity.join(partners, "product", "left").select(
        "product",
        "buyers",
        (size_or_zero("partners") + 1).alias("size"),
        F.arrow_udf(pack_numbers, "binary")(triples).alias("rules"),
    )


def _rank_candidates_in_batches(
    batches: Iterator[pa.RecordBatch],
    chart: np.ndarray,
    customer_count: int,
    wanted: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``wanted`` unpurchased products for each customer in a partition.

    ``chart`` holds (product number, buyer count) for the most popular products, in rank order.
    """
    if not (batches := list(batches)):
        return
    customers, packed_rules = pa.Table.from_batches(batches).columns
    customers = customers.combine_chunks().dictionary_encode()
    customer_idx = customers.indices.to_numpy()
    encoded_numbers, basket_counts, buyer_counts = (
        unpack_numbers(packed_rules).reshape(-1, 3).T
    )
    is_header = buyer_counts == 0
    purchase_idx = np.cumsum(is_header) - 1
    popular_counts = np.clip(np.bincount(customer_idx) + wanted, 0, len(chart))
    popular_products = chart[positions_within_runs(popular_counts)]

    candidate_customers = np.r_[
        customer_idx[purchase_idx],
        np.repeat(np.arange(len(popular_counts)), popular_counts),
    ]
    product_numbers = np.r_[
        np.where(
            is_header,
            encoded_numbers,
            encoded_numbers ^ encoded_numbers[is_header][purchase_idx],
        ),
        popular_products[:, 0],
    ]
    popularity = np.r_[buyer_counts, popular_products[:, 1]] / customer_count
    # Mark purchased products with -inf so no sum of confidences can make them eligible.
    confidences = np.r_[
        np.where(
            is_header, -np.inf, basket_counts / basket_counts[is_header][purchase_idx]
        ),
        np.zeros(len(popular_products)),
    ]
    _, first_idx, group_idx = np.unique(
        candidate_customers * (product_numbers.max() + 1) + product_numbers,
        return_index=True,
        return_inverse=True,
    )
    scores = (
        np.floor(
            (np.bincount(group_idx, confidences) + popularity[first_idx]) * 1e9 + 0.5
        )
        / 1e9
    )
    first_idx = first_idx[np.isfinite(scores)]
    scores = scores[np.isfinite(scores)]

    rank_no = positions_within_runs(np.bincount(candidate_customers[first_idx])) + 1
    top_idx = np.lexsort((-scores, candidate_customers[first_idx]))[rank_no <= wanted]
    yield pa.record_batch(
        {
            "customer_id": customers.dictionary.take(
                candidate_customers[first_idx[top_idx]]
            ),
            "rank_no": rank_no[rank_no <= wanted].astype(np.int32),
            "number": product_numbers[first_idx[top_idx]],
            "score": scores[top_idx],
        }
    )


def _rank_candidates_by_rows(
    purchases: DataFrame,
    customers: DataFrame,
    rules: DataFrame,
    product_popularity: DataFrame,
    wanted: int,
) -> DataFrame:
    """Return the top ``wanted`` unpurchased products per customer, for histories of any length."""
    candidate_cols = ("customer_id", "product", "popularity")
    rule_candidates = skew_join(
        purchases.toDF("customer_id", "given"), rules, "given"
    ).select(*candidate_cols, "pull")
    popular_candidates = skew_join(
        _generate_popularity_ranks(customers, wanted), product_popularity, "place"
    )
    # Purchases are unioned in with a null popularity, which marks their group as already bought.
    scored_candidates = (
        rule_candidates.unionByName(
            popular_candidates.select(*candidate_cols), allowMissingColumns=True
        )
        .unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_id", "product")
        .agg(
            (sum_or_zero("pull") + F.max("popularity")).alias("score"),
            F.bool_and(F.isnotnull("popularity")).alias("new"),
        )
        .filter("new")
    )
    top_candidates = _top_k_per_key(
        scored_candidates, "customer_id", F.col("product"), wanted
    )
    return top_candidates.select("customer_id", "rank_no", "product", "score")


def _generate_popularity_ranks(customers: DataFrame, wanted: int) -> DataFrame:
    """Generate popularity ranks (``place``) from 1 to ``count + wanted`` for each customer.

    This range is enough to cover ``wanted`` new products for a customer with ``count`` purchases.
    Ranks are shuffled in chunks so the guest account's long range is generated by many tasks.
    """
    max_rank = F.col("count") + wanted
    chunks = customers.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(TILE_ROWS)))
    )
    ranks = F.sequence("first", F.least(F.col("first") + TILE_ROWS - 1, max_rank))
    return repartition_for_fan_out(chunks, "customer_id", "first").withColumn(
        "place", F.explode(ranks)
    )


def _top_k_per_key(df: DataFrame, key: str, tie_breaker: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows per key by score.

    Scores are rounded to nine decimal places so summation order cannot affect ties.
    """
    score_window = Window.partitionBy(F.hash(key), key).orderBy(
        F.desc("score"), tie_breaker
    )
    return (
        df.withColumn("score", F.floor(F.col("score") * 1e9 + 0.5) / 1e9)
        .withColumn("rank_no", F.row_number().over(score_window))
        .filter(F.col("rank_no") <= k)
    )
