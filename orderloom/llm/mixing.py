"""Mix sources to target weights using entropy balancing (Hainmueller 2012).

Each document gets a sampling rate, its expected number of copies. The rates minimize word-weighted
relative entropy from a uniform rate of 1 while meeting each source's target, respecting a cap, and
preserving the document length distribution. The last constraint is soft, since the targets and cap
can make it infeasible. The solution is ``min(cap, exp(source multiplier + length multiplier))``,
where the multipliers minimize a convex dual.

The dual is solved with Newton's method. Its Hessian is diagonal in the sources, so each task solves
for its own sources and returns one small matrix over the length bands. The sources are never
collected to the driver.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import Batches, build_list_array, map_batches, sum_vectors
from orderloom.llm.sampling import hash_uniform
from orderloom.llm.words import split_words
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.skew import skew_join
from orderloom.workspace import materialize, release

# Each length band spans a factor of four; 16 bands cover every possible text length.
_NUM_LENGTH_BANDS = 16
# Allowed relative deviation from a band's target word count, per unit of its multiplier.
_SOFTNESS = 0.05
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 50


class Mixture:
    """A sampling plan that assigns a number of copies to each document.

    A document's size is its word count; null texts have size 0 and are never sampled. A null source
    is treated as a regular source. Each row is a separate document, even if its id is null or
    duplicated. Results are deterministic, and empty input produces an empty mixture.

    Args:
        weights: A DataFrame of ``source`` and ``weight``, where missing sources get weight 0; or a
            sequence assigned round-robin to the sources in code point order, nulls last.
        budget: Size of the mixture, as a multiple of the total input size.
        max_copies: Maximum copies per document. A source's target is capped at this multiple of
            its size, and the excess is redistributed to the other sources by weight.
        lot_rows: Approximate number of rows per lot, a salted bucket of one source's documents
            whose rates are rounded together in one task.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame | Sequence[float],
        budget: float = 1.0,
        max_copies: int = 3,
        lot_rows: int = 256,
        seed: int = 0,
    ):
        self._docs, self._seed = docs, seed
        self._sizes = materialize(
            docs.select("doc_id", "source", _word_count().alias("size"))
        )
        band_words = [
            F.sum(F.col("size") * (_length_band() == band).cast("int"))
            for band in range(_NUM_LENGTH_BANDS)
        ]
        sources = materialize(
            self._sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"),
                F.array(*band_words).alias("words"),
                F.ceil(F.count("*") / lot_rows).alias("lots"),
            )
        )
        weighted_sources = materialize(_with_weight(sources, weights))
        source_targets = weighted_sources.withColumn(
            "target", _target_word_count(weighted_sources, budget, max_copies)
        )
        self.sources = materialize(_with_sampling_rates(source_targets, max_copies))
        release(sources, weighted_sources)

    def plan(self) -> DataFrame:
        """Return each row's ``size``, ``rate`` and ``copies``, and its source's size and target."""
        plan = self._rounded(self._sizes)
        return plan.select(
            "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated according to the plan, with columns unchanged."""
        row_struct = F.struct("*").alias("columns")
        plan = self._rounded(
            self._docs.select(
                "doc_id", "source", _word_count().alias("size"), row_struct
            )
        )
        exploded_copies = F.explode(
            F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        )
        return plan.select("columns", exploded_copies).select("columns.*")

    def _rounded(self, rows: DataFrame) -> DataFrame:
        """Add ``rate`` and ``copies``. Sources are salted into independently rounded lots."""
        size, rate = F.col("size"), F.col("rate")
        rows_with_rates = skew_join(
            rows, self.sources, "source", nulls_match=True
        ).select(
            *rows.columns,
            "source_size",
            "target",
            F.when(size > 0, F.col("rates")[_length_band()])
            .otherwise(0.0)
            .alias("rate"),
            F.pmod(F.xxhash64("doc_id", "size"), F.col("lots")).alias("lot"),
            hash_uniform("doc_id", "size", seed=self._seed).alias("draw"),
        )
        partition_cols = ["source", "lot"]
        order_cols = [size.desc(), "draw"]
        lot_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        lot_window = lot_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        fraction = rate - F.floor(rate)
        lots = rows_with_rates.withColumns(
            {
                "lot_rows": F.count("*").over(lot_window),
                "lot_owed": F.sum(fraction * size).over(lot_window),
                "lot_room": F.sum(F.ceil(fraction) * size).over(lot_window),
            }
        )
        schema = lots.withColumn("copies", size).schema
        return map_batches(
            lots.sortWithinPartitions(*partition_cols, *order_cols),
            _round_rates_stochastically,
            schema,
        )


def _word_count() -> Column:
    return F.size(split_words("text")).cast("long")


def _length_band() -> Column:
    return F.shiftright(F.length(F.bin("size")) - 1, 1)


def _with_weight(sources: DataFrame, weights: DataFrame | Sequence[float]) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return skew_join(
            sources, source_weights, "source", "left", nulls_match=True
        ).fillna({"weight": 0})
    ranked = with_running_columns(
        sources, [], [F.col("source").isNull(), "source"], {"rank": F.lit(1)}
    )
    weight_index = ((F.col("running_rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, F.lit([*map(float, weights)])[weight_index].alias("weight")
    )


def _target_word_count(sources: DataFrame, budget: float, max_copies: int) -> Column:
    """Compute capped source targets, raising words per unit weight until the budget is met."""
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= max_copies * size
        total, capped_words, free_weight, num_capped = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, max_copies * size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not free_weight:
            return F.least(
                weight * words_per_weight, (max_copies * size).cast("double")
            )
        words_per_weight = max(
            words_per_weight, (budget * total - capped_words) / free_weight
        )
        prev_num_capped = num_capped


def _with_sampling_rates(sources: DataFrame, cap: int) -> DataFrame:
    """Add ``rates``, the source's sampling rate for each length band."""
    multipliers = _solve_band_multipliers(sources, cap)

    def add_rates(batches: Batches) -> Batches:
        for batch in batches:
            rates = _SourceBlock(batch, multipliers, cap).rates.round(9)
            yield batch.append_column(
                "rates",
                build_list_array(np.full(len(batch), _NUM_LENGTH_BANDS), rates.ravel()),
            )

    schema = sources.withColumn("rates", F.lit(None).cast("array<double>")).schema
    return map_batches(sources, add_rates, schema)


def _solve_band_multipliers(sources: DataFrame, cap: int) -> np.ndarray:
    """Minimize the dual with damped Newton steps, eliminating the per-source multipliers."""
    agg_exprs = [
        F.sum("target"),
        *(F.sum(F.col("words")[band]) for band in range(_NUM_LENGTH_BANDS)),
    ]
    total_target, *band_words = sources.agg(*agg_exprs).first()
    multipliers = np.zeros(_NUM_LENGTH_BANDS)
    if not total_target:
        return multipliers
    band_targets = total_target * np.array(band_words) / sum(band_words)
    l2_weights = _SOFTNESS * np.maximum(band_targets, 1)

    def compute_derivatives(point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add_moments(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            acc += _SourceBlock(batch, point, cap).moments().ravel()

        moments = sum_vectors(
            sources.select("words", "target"),
            add_moments,
            (_NUM_LENGTH_BANDS + 1) * _NUM_LENGTH_BANDS,
            float,
        )
        sampled_words, *curvature = moments.reshape(-1, _NUM_LENGTH_BANDS)
        return sampled_words - band_targets + l2_weights * point, curvature + np.diag(
            l2_weights
        )

    (gradient, hessian), max_step = compute_derivatives(multipliers), 1.0
    for _ in range(_MAX_NEWTON_STEPS):
        if np.linalg.norm(gradient) <= _TOLERANCE * total_target:
            break
        step = -np.linalg.solve(hessian, gradient)
        step *= min(1, max_step / abs(step).max())
        trial_derivatives = compute_derivatives(multipliers + step)
        if (gradient + trial_derivatives[0]) @ step < 0:
            (gradient, hessian), multipliers = trial_derivatives, multipliers + step
        else:
            max_step = abs(step).max() / 2
    # Round so that floating-point summation order does not affect the result.
    return multipliers.round(6)


class _SourceBlock:
    """Sampling rates that meet the targets of a batch of sources, given the band multipliers."""

    def __init__(self, batch: pa.RecordBatch, multipliers: np.ndarray, cap: int):
        self.cap = cap
        self.words = batch["words"].flatten().to_numpy().reshape(-1, _NUM_LENGTH_BANDS)
        targets = batch["target"].to_numpy()
        band_factors = np.exp(multipliers)
        self.rates = np.zeros(self.words.shape)
        scale = np.zeros(len(targets))
        # Sampled word count is concave and piecewise linear in scale: one Newton step per segment.
        for _ in range(_NUM_LENGTH_BANDS + 1):
            residual = targets - (self.words * self.rates).sum(axis=1)
            slope = (self.words * band_factors * (self.rates < cap)).sum(axis=1)
            scale += np.divide(
                residual, slope, out=np.zeros(len(scale)), where=slope > 0
            )
            self.rates = np.minimum(cap, np.outer(scale, band_factors))

    def moments(self) -> np.ndarray:
        """Return sampled words per band, stacked above their Jacobian w.r.t. the multipliers."""
        sampled_words = self.words * self.rates
        uncapped = sampled_words * (self.rates < self.cap * (1 - 1e-9))
        shares = uncapped / np.maximum(uncapped.sum(axis=1, keepdims=True), 1e-12)
        return np.vstack(
            [
                sampled_words.sum(axis=0),
                np.diag(uncapped.sum(axis=0)) - uncapped.T @ shares,
            ]
        )


def _round_rates_stochastically(batches: Batches) -> Batches:
    """Stochastically round rates to copy counts, keeping each lot near its target word count.

    Documents are processed longest first. Each probability includes the accumulated rounding error,
    which also preserves the length distribution. Rounding is deterministic when one direction
    would leave the lot further from its target than the other.
    """
    rows_left = target_left = expected_left = capacity_left = 0

    def round_rate(size, rate, draw, lot_rows, lot_target, lot_capacity) -> int:
        nonlocal rows_left, target_left, expected_left, capacity_left
        if rows_left == 0:
            rows_left, target_left, expected_left, capacity_left = (
                lot_rows,
                lot_target,
                lot_target,
                lot_capacity,
            )
        rows_left -= 1
        fraction, integer_part = math.modf(rate)
        if fraction == 0:
            return int(integer_part)
        capacity_left, expected_left = (
            capacity_left - size,
            expected_left - fraction * size,
        )
        excess, shortfall = max(size - target_left, 0), max(
            target_left - capacity_left, 0
        )
        round_up = (
            draw * size < target_left - expected_left
            if excess == shortfall
            else excess < shortfall
        )
        target_left -= round_up * size
        return int(integer_part) + round_up

    for batch in batches:
        inputs = batch.select(
            ["size", "rate", "draw", "lot_rows", "lot_owed", "lot_room"]
        )
        copy_counts = map(round_rate, *inputs.to_pydict().values())
        yield batch.append_column("copies", pa.array(copy_counts, pa.int64()))
