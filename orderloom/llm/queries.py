"""Queries that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import corpus
from orderloom.llm.copy_weights import fit_duplicate_weights
from orderloom.llm.decontamination import Decontaminator
from orderloom.llm.html_text import with_main_text
from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.language_id import train_language_network, with_language
from orderloom.llm.mixing import Mixture
from orderloom.llm.quality_rules import apply_quality_rules
from orderloom.llm.sampling import assign_fold
from orderloom.llm.token_store import ids_checksum
from orderloom.llm.toxicity import train_toxicity_model, with_toxicity
from orderloom.llm.warc import read_warc, write_warc
from orderloom.tables import read_table
from orderloom.workspace import create_scratch_folder


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using rule votes weighted by each rule's estimated accuracy."""
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        F.array_join("objections", ",").alias("objections"),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a token store and read back each document's start offset, token count and checksum."""
    tokens_df = corpus.build_token_store(
        read_table(spark, data_dir, "documents")
    ).read()
    return tokens_df.withColumn("ids_crc32", ids_checksum(spark, "ids")).drop("ids")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin().components(_read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on a 75% split."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", assign_fold("doc_id", 4) == 2
    )
    network = train_language_network(docs.filter(~F.col("held_out")))
    return with_language(docs, network).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a positive-unlabelled model trained on an 80% split.

    Negative labels (0) are only used to estimate the class prior. Duplicates are downweighted so
    that each group counts as one training example.
    """
    docs = _read_documents(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    is_toxic = F.col("toxic") == 1
    train_df = docs.filter(~held_out)
    weight_fn = fit_duplicate_weights(train_df)
    prior = corpus.compute_label_fraction(train_df, labels, is_toxic, weight_fn)
    examples = corpus.with_label_flag(train_df, labels, is_toxic, "confirmed")
    scored_df = with_toxicity(
        docs, train_toxicity_model(examples, prior, weigh=weight_fn)
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to those labelled good and flag the sampled ones."""
    labels = read_table(spark, data_dir, "labels")
    return corpus.resample_by_quality(
        _read_documents(spark, data_dir), labels
    ).decisions()


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisits, then read back and validate."""
    folder = create_scratch_folder(spark, "archives")
    write_warc(corpus.read_corpus_table(spark, data_dir, "pages"), folder)
    headers = F.col("headers")
    return read_warc(spark, folder).select(
        headers["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
        "problem",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document is contaminated with benchmark passages."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return Decontaminator().report(_read_documents(spark, data_dir), benchmark)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to meet the target source weights."""
    plan = Mixture(_read_documents(spark, data_dir), corpus.SOURCE_WEIGHTS).plan()
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = with_main_text(corpus.read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_corpus_table(spark, data_dir, "documents")
