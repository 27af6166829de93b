"""Weakly supervised quality filtering: rules vote or abstain, and a label model weights the votes.

All per-document processing uses built-in Spark expressions. The label model follows data
programming (Ratner et al. 2016): each rule is a labelling function with its own accuracy,
conditionally independent of the others. The model is fitted without labels, using the frequency
of each vote pattern across the whole corpus.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.words import WORD_PATTERN, split_words
from orderloom.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Smoothing prior for each estimate: the number of pseudo-observations and their success rate.
_PRIOR_CASES, _PRIOR_SHARE = 20, 0.8
# Clamp accuracies so that no rule gets a negative weight or overrules all the others on its own.
_LEAST_ACCURACY, _MOST_ACCURACY = 0.5, 0.99


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on `compute_text_metrics` columns. Abstains if neither matches."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good, or 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# Rules that detect a single defect never vote good, since its absence is weak evidence of quality.
RULES = (
    Rule("few_words", "n_words < 3"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("shouting", "n_capitals > 0.5 * n_letters"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.4 * n_words"),
    Rule("stutter", "n_stutters > 0.2 * n_words"),
    Rule("letters", "n_letters <= 0.8 * word_chars", "n_letters > 0.92 * word_chars"),
    Rule("plain_words", "n_odd_words > 0.3 * n_words", "n_odd_words < 0.12 * n_words"),
    Rule(
        "small_words",
        "n_small_words < 0.04 * n_words",
        "n_small_words > 0.12 * n_words",
    ),
    Rule("vocabulary", "n_distinct_words < least(0.4 * n_words, 3 * sqrt(n_words))"),
    Rule("sentence_ends", "n_ended_lines = 0", "n_ended_lines > 0.9 * n_lines"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        metrics_df: DataFrame,
        rules: Sequence[Rule] = RULES,
        max_iterations: int = 200,
    ) -> "LabelModel":
        """Fit by expectation-maximisation on counts of up to ``3 ** len(rules)`` vote patterns."""
        vote_pattern = F.array(*(rule.vote() for rule in rules))
        pattern_counts = sorted(metrics_df.groupBy(vote_pattern).count().collect())
        model = cls(_PRIOR_SHARE, dict.fromkeys(rules, _PRIOR_SHARE))
        for _ in range(max_iterations):
            previous_model = model
            model = model._improved(pattern_counts)
            if math.dist(previous_model._log_odds(), model._log_odds()) < 1e-7:
                break
        return model

    def probability(self) -> Column:
        """Return the posterior probability that a `compute_text_metrics` row is a good document."""
        prior_log_odds, *weights = self._log_odds()
        weighted_votes = [
            weight * rule.vote() for rule, weight in zip(self.accuracies, weights)
        ]
        return 1 / (1 + F.exp(-sum(weighted_votes, F.lit(prior_log_odds))))

    def _log_odds(self) -> list[float]:
        return [
            math.log(p / (1 - p)) for p in (self.good_share, *self.accuracies.values())
        ]

    def _improved(
        self, pattern_counts: Sequence[tuple[list[int], int]]
    ) -> "LabelModel":
        """Run one EM step, treating the class prior as a rule that always votes good."""
        weights = self._log_odds()
        correct = [_PRIOR_CASES * _PRIOR_SHARE] * len(weights)
        totals = [_PRIOR_CASES] * len(weights)
        for votes, count in pattern_counts:
            nonzero_votes = [(i, vote) for i, vote in enumerate((1, *votes)) if vote]
            p_good = 1 / (
                1 + math.exp(-sum(weights[i] * vote for i, vote in nonzero_votes))
            )
            for i, vote in nonzero_votes:
                correct[i] += count * (p_good if vote > 0 else 1 - p_good)
                totals[i] += count
        class_prior, *rates = (
            min(hits / n, _MOST_ACCURACY) for hits, n in zip(correct, totals)
        )
        accuracies = (max(rate, _LEAST_ACCURACY) for rate in rates)
        return LabelModel(class_prior, dict(zip(self.accuracies, accuracies)))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's text metrics plus ``base_failed``, ``p_good``, ``kept`` and ``objections``.

    ``base_failed`` flags texts with fewer than 50 words or over half of their words in repeated
    phrases. Other texts are kept if ``p_good >= min_probability``, even if some rules vote bad.

    Null text is treated as empty and fails. Every row is returned and used in the fit, even with a
    null or duplicate id. Empty input yields empty output. Only ``doc_id`` and ``text`` are read.
    """
    metrics_df = materialize(compute_text_metrics(docs))
    p_good = LabelModel.fit(metrics_df, rules).probability()
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    violated_rules = F.array(*(F.when(rule.vote() < 0, rule.name) for rule in rules))
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (p_good >= min_probability),
            "p_good": p_good,
            "objections": F.array_compact(violated_rules),
        }
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics used by the quality rules, computed over the full text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated trigram, including its first occurrence.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.col("word_chars"),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(_covered_positions(F.col("repeats"))),
        "n_stutters": F.size(
            F.filter("repeats", lambda trigram: trigram["0"] == trigram["1"])
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": F.col("word_chars") - count_matches(r"[^\s\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_odd_words": count_matches(r"(?<![\p{L}\p{M}])[^\s\p{L}\p{M}](?!\S)"),
        "n_small_words": count_matches(r" \p{Ll}{1,3}(?= )"),
        "n_lines": F.size(lines),
        "n_ended_lines": count_matches(r"""[.?!。]["')»”]?[ \r]*+(?:\n|\z)"""),
    }
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", split_words(text))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("word_chars", F.length(F.concat_ws("", words)))
        .withColumn("windows", _sorted_trigrams(words))
        .withColumn("repeats", _repeated_trigrams(F.col("windows")))
        .select(
            "doc_id",
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return sorted trigrams as structs of the words (fields 0 to 2) and position (field 3)."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    positions = F.slice(F.sequence(F.lit(0), count), 1, count)
    return F.sort_array(
        F.arrays_zip(*(F.slice(words, i, count) for i in (1, 2, 3)), positions)
    )


def _repeated_trigrams(trigrams: Column) -> Column:
    """Find repeated trigrams by comparing adjacent elements. The input must be sorted."""

    def matches_at(trigram: Column, index: Column) -> Column:
        first, second, third = (
            trigram[field] == F.get(trigrams, index)[field] for field in "012"
        )
        return third & second & first

    return F.filter(trigrams, lambda x, i: matches_at(x, i - 1) | matches_at(x, i + 1))


def _covered_positions(trigrams: Column) -> Column:
    spans = F.transform(
        trigrams, lambda trigram: F.sequence(trigram["3"], trigram["3"] + 2)
    )
    return F.array_distinct(F.flatten(spans))
