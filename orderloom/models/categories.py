"""Product category classification from product names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.skew import skew_join
from orderloom.workspace import materialize

# Added to every name so that names with only unseen words fall back to the most common category.
_WILDCARD_TOKEN = ""


def predict_categories(catalog: DataFrame, num_folds: int = 10) -> DataFrame:
    """Return each product's ``known_category`` and a ``predicted_category`` based on its name.

    Each word votes for the categories it occurs in, weighted by their share of the products with
    that word, so discriminative words outweigh generic ones. Names are split into ``num_folds``
    folds and scored out-of-fold. A product's label therefore never leaks into its own prediction,
    and a mismatch suggests that the product may be mislabeled.
    """
    name = F.coalesce(F.min("product_name"), F.lit(""))
    words = F.regexp_extract_all(F.lower(name), F.lit(r"\p{L}+"), 0)
    products = materialize(
        catalog.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min("category").alias("known_category"),
            F.pmod(F.hash(name), F.lit(num_folds)).alias("fold"),
            F.array_union(words, F.array(F.lit(_WILDCARD_TOKEN))).alias("words"),
        )
    )
    product_words = products.withColumn("word", F.explode("words")).drop("words")
    sort_key = F.when(F.col("votes").isNotNull(), F.struct(-F.col("votes"), "category"))
    return (
        skew_join(
            product_words, _compute_word_votes(product_words), ["word", "fold"], "left"
        )
        .groupBy("product_id", "known_category", "category")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_id", "known_category")
        .agg(F.min_by("category", sort_key).alias("predicted_category"))
    )


def _compute_word_votes(product_words: DataFrame) -> DataFrame:
    """Compute the out-of-fold ``vote``, in millionths, per word, fold and category.

    Only categories with at least a quarter of the top vote for that word and fold are kept.
    """
    counts = (
        product_words.groupBy("word", "fold", F.col("known_category").alias("category"))
        .count()
        .groupBy("word", "category")
        .agg(
            F.sum("count").alias("count"),
            F.map_from_entries(F.collect_list(F.struct("fold", "count"))).alias(
                "by_fold"
            ),
        )
        .filter(F.col("category").isNotNull())
    )
    train_count = F.col("count") - F.coalesce(F.col("by_fold")[F.col("fold")], F.lit(0))
    # Each window partition has one row per category, however many products contain the word.
    window = Window.partitionBy("word", "fold")
    return (
        skew_join(product_words.select("word", "fold").distinct(), counts, "word")
        .withColumn(
            "vote", F.floor(1e6 * train_count / (F.sum(train_count).over(window) + 1))
        )
        .withColumn("best", F.max("vote").over(window))
        .filter(4 * F.col("vote") >= F.col("best"))
        .select("word", "fold", "category", "vote")
    )
