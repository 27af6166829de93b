"""Table readers, helpers and shared settings for the jobs that run on a corpus directory."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.copy_weights import (
    WeightFunction,
    fit_duplicate_weights,
    weight_column,
)
from orderloom.llm.importance import ImportanceModel, Resampling
from orderloom.llm.token_store import TokenStore
from orderloom.operators.skew import lookup_join
from orderloom.tables import read_table, table_path
from orderloom.workspace import materialize, create_scratch_folder, get_size_bytes

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
MIN_PLAUSIBLE_LOG_WEIGHT = -10.0

_SMALL_SCAN_BYTES = 2 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents`` or ``pages``, repartitioning across all cores if too small to split."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        get_size_bytes(spark, table_path(data_dir, table_name))
        < parallelism * _SMALL_SCAN_BYTES
    ):
        return df.repartition(parallelism)
    return df


def with_label_flag(
    docs: DataFrame, labels: DataFrame, condition: Column, flag_name: str
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a flag: true if any label meets ``condition``, else null."""
    flagged_ids = (
        labels.filter(condition)
        .select("doc_id")
        .distinct()
        .withColumn(flag_name, F.lit(True))
    )
    return lookup_join(
        docs.select("doc_id", "text"), materialize(flagged_ids), "doc_id", "left"
    )


def compute_label_fraction(
    docs: DataFrame, labels: DataFrame, condition: Column, weight_fn: WeightFunction
) -> float:
    """Return the weighted fraction of labelled documents that meet ``condition``, or 0 if none."""
    label_flags = labels.select("doc_id", condition.cast("int").alias("holds")).dropna()
    labelled_docs = lookup_join(docs.select("doc_id", "text"), label_flags, "doc_id")
    weighted_flags = labelled_docs.select(
        "holds", weight_column(docs.sparkSession, weight_fn).alias("weight")
    )
    return (
        weighted_flags.selectExpr("sum(holds * weight) / sum(weight)").first()[0] or 0.0
    )


def resample_by_quality(docs: DataFrame, labels: DataFrame) -> Resampling:
    """Run importance resampling with the documents labelled ``quality`` 1 as the target set.

    The sample size is the number of documents whose log weight reaches
    ``MIN_PLAUSIBLE_LOG_WEIGHT``, raised if needed to the lower bound on the good fraction implied
    by the labels. If there are no good labels, all documents are kept. The models count a group of
    duplicates as one text, so a text is not penalized for being duplicated.
    """
    is_good = F.col("quality") == 1
    examples = with_label_flag(docs, labels, is_good, "is_target")
    model = ImportanceModel.fit(examples, fit_duplicate_weights(docs))
    num_good, num_labelled = labels.agg(F.count_if(is_good), F.count("quality")).first()
    return Resampling(
        docs,
        model,
        _good_fraction_lower_bound(num_good, num_labelled),
        MIN_PLAUSIBLE_LOG_WEIGHT,
    )


def build_token_store(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> TokenStore:
    """Tokenize ``docs`` into ``output_dir``. Defaults to scratch space and ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = output_dir or create_scratch_folder(docs.sparkSession, "tokens")
    return TokenStore.write(docs, output_dir, tokenizer_file, END_ID, word_wise=True)


def _good_fraction_lower_bound(num_good: int, num_labelled: int) -> float:
    """Return the good fraction minus three standard errors, or 0 if only one class is labelled."""
    if num_good in (0, num_labelled):
        return 0.0
    return (
        num_good - 3 * math.sqrt(num_good * (1 - num_good / num_labelled))
    ) / num_labelled
