import random
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.mixing import Mixture
from orderloom.llm.queries import source_mixture
from orderloom.tables import read_table
from tests.llm.texts import EDGE_CASE_ROWS, documents, words
from tests.support import assert_records_equal, rows


def compute_expected_targets(sizes, cap=3):
    """Allocate the total word count by weight, redistributing until no target exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            name: cap * sizes[name]
            for name in shares
            if shares[name] > cap * sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_meets_targets(plan, docs, tolerance):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source, _ in docs:
        source_sizes[source] += len(words(text))
    targets = compute_expected_targets(source_sizes)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(row.copies - row.rate) < 1 and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.copies * row.size
    assert len(plan) == len(docs)
    assert sampled_sizes == pytest.approx(targets, **tolerance)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build a skewed corpus: a hot source, successively capped sources, and one with no words."""
    rng = random.Random(8)
    counts = {
        "B": 4,
        "a": 1200,
        "b": 300,
        "z": 150,
        "é": 2,
        "Ｐ": 200,
        "🌿": 500,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = [
        "w " * (source != "é") * int(rng.lognormvariate(3.5, 1.2)) for source in sources
    ]
    return documents(spark, texts, sources=sources)


def test_plan_meets_capped_targets_and_is_independent_of_partitioning(
    lopsided, like_a_cluster
):
    plan = Mixture(lopsided, (5, 2, 1), lot_rows=100).plan()
    assert_meets_targets(plan.collect(), lopsided.collect(), {"rel": 0.002})
    assert_records_equal(
        rows(Mixture(lopsided.repartition(3), (5, 2, 1), lot_rows=100).plan()),
        rows(plan),
    )


def test_sampling_rates_preserve_length_distribution(spark):
    short_text, long_text = "w " * 8, "w " * 80
    texts = (
        [short_text] * 800 + [long_text] * 20 + [short_text] * 200 + [long_text] * 80
    )
    docs = documents(spark, texts, sources=["chat"] * 820 + ["books"] * 280)
    weights = spark.createDataFrame(
        [("chat", 7), ("books", 3)], "source string, weight int"
    )
    plan = Mixture(docs, weights, budget=0.5).plan().toPandas()
    plan["expected"] = plan["rate"] * plan["size"]
    assert plan.groupby("source")["expected"].sum().tolist() == pytest.approx(
        [2400, 5600]
    )
    # A single rate per source would give short texts 62% of the words, not their original 50%.
    assert plan.groupby("size")["expected"].sum()[8] / 8000 == pytest.approx(
        0.5, abs=0.015
    )
    log_rates = np.log(plan.pivot_table("rate", "source", "size").to_numpy())
    assert log_rates[0, 0] - log_rates[0, 1] == pytest.approx(
        log_rates[1, 0] - log_rates[1, 1]
    )
    stratum_means = plan.groupby(["source", "size"])[["rate", "copies"]].mean()
    assert stratum_means["copies"].tolist() == pytest.approx(
        stratum_means["rate"].tolist(), abs=0.2
    )


def test_excludes_source_without_weight(spark):
    docs = documents(spark, ["a b", "c d e f g h i j"], sources=[None, "other"])
    weights = spark.createDataFrame([(None, 1.0)], "source string, weight double")
    plan = Mixture(docs, weights).plan()
    assert rows(plan, "doc_id", "target", "copies") == [(0, 6, 3), (1, 0, 0)]


def test_edge_case_rows_are_replicated_unchanged_as_planned(odd_docs):
    mixture = Mixture(odd_docs, (5, 2, 1))
    plan = mixture.plan().collect()
    assert_meets_targets(plan, EDGE_CASE_ROWS, {"rel": 0.01})
    mixed_df = mixture.documents()
    assert mixed_df.columns == odd_docs.columns
    assert set(rows(mixed_df)) <= set(rows(odd_docs))
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_records_equal(rows(mixed_df, "doc_id", "source"), expected)


def test_empty_or_blank_input_returns_empty_mixture(spark, no_docs):
    assert Mixture(no_docs, (1,)).plan().isEmpty()
    blank_mixture = Mixture(documents(spark, [None, " "]), (1,))
    assert rows(blank_mixture.plan(), "target", "copies") == [(0, 0)] * 2


def test_query_meets_targets_on_corpus(spark, medium_dir):
    plan = source_mixture(spark, medium_dir).collect()
    assert all(row.taken == row.copies * row.size for row in plan)
    assert_meets_targets(
        plan, read_table(spark, medium_dir, "documents").collect(), {"rel": 0.02}
    )
