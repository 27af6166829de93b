"""Jaccard similarity join over the sets of products that customers bought."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.flatten import explode_products
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.skew import skew_join, tiled_join
from orderloom.workspace import materialize

_SIGNATURE_WORDS = 4


def get_distinct_purchases(orders: DataFrame) -> DataFrame:
    """Materialize and return the distinct non-null ``customer_id, product`` rows."""
    purchases = explode_products(orders.filter(F.col("customer_id").isNotNull()))
    return materialize(purchases.select("customer_id", "product").distinct())


def find_similar_customers(
    orders: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_products: int = 5
) -> DataFrame:
    """Return customer pairs whose product sets have Jaccard similarity >= ``min_similarity``.

    Uses the prefix and positional filtering of Xiao et al. (2008), which has no false negatives.
    Sets are kept as rows, so the guest account's products are never collected into one array.
    """
    purchases = get_distinct_purchases(orders)
    candidates = materialize(
        _generate_candidate_pairs(purchases, min_similarity, min_products)
    )
    smaller_set_items = skew_join(
        candidates, purchases.toDF("smaller", "product"), "smaller"
    )
    overlap = F.col("shared_count")
    size_sum = F.col("sizes")
    return (
        skew_join(
            smaller_set_items,
            purchases.toDF("larger", "product"),
            ["larger", "product"],
        )
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared_count"))
        .filter(_meets_similarity_threshold(min_similarity, overlap, size_sum))
        .select(
            F.least("smaller", "larger").alias("customer_a"),
            F.greatest("smaller", "larger").alias("customer_b"),
            overlap,
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )


def _meets_similarity_threshold(
    threshold: Fraction, overlap: Column, size_sum: Column
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _generate_candidate_pairs(
    purchases: DataFrame, threshold: Fraction, min_products: int
) -> DataFrame:
    """Return candidate customer pairs (``smaller``, ``larger``) with their summed set ``sizes``.

    With each set sorted by ascending product frequency, the overlap of two sets is bounded by the
    products remaining from their first common one. Customers are therefore joined only on a prefix
    of rare products, which is shorter for the smaller set. Bit signatures then prune most matches.
    """
    size = F.col("size")
    remaining = F.col("remaining")
    ranked_items = with_running_columns(
        skew_join(purchases, purchases.groupBy("product").count(), "product"),
        keys=["customer_id"],
        order=["count", "product"],
        sums={"size": F.lit(1)},
    ).select(
        "customer_id",
        "product",
        F.col("overall_size").alias("size"),
        (F.col("overall_size") - F.col("running_size") + 1).alias("remaining"),
    )
    best_match_size = F.greatest(remaining, F.lit(min_products))
    in_prefix = (size >= min_products) & _meets_similarity_threshold(
        threshold, remaining, size + best_match_size
    )
    probe_prefixes = materialize(
        skew_join(
            ranked_items.filter(in_prefix),
            _build_bit_signatures(purchases),
            "customer_id",
        )
    )
    index_prefixes = probe_prefixes.filter(
        _meets_similarity_threshold(threshold, remaining, 2 * size)
    )

    a, b = F.col("a"), F.col("b")
    size_sum = a["size"] + b["size"]
    hamming_distance = sum(
        F.bit_count(a["bits"][i].bitwiseXOR(b["bits"][i]))
        for i in range(_SIGNATURE_WORDS)
    )
    max_overlap = F.least(
        a["remaining"], b["remaining"], F.shiftright(size_sum - hamming_distance, 1)
    )
    is_ordered = F.struct("a.size", "a.customer_id") < F.struct(
        "b.size", "b.customer_id"
    )
    is_candidate = (
        _meets_similarity_threshold(threshold, max_overlap, size_sum) & is_ordered
    )
    matches = tiled_join(index_prefixes, probe_prefixes, ["product"], is_candidate)
    pairs = matches.select("a.customer_id", "b.customer_id", size_sum)
    return pairs.toDF("smaller", "larger", "sizes").distinct()


def _build_bit_signatures(purchases: DataFrame) -> DataFrame:
    """Hash each customer's products into ``bits``. A differing bit implies an unshared product."""
    position = F.pmod(F.hash("product"), F.lit(64 * _SIGNATURE_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position % 64)
    words = [
        F.bit_or(F.when(F.shiftright(position, 6) == word_index, bit).otherwise(0))
        for word_index in range(_SIGNATURE_WORDS)
    ]
    return purchases.groupBy("customer_id").agg(F.array(*words).alias("bits"))
