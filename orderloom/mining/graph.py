"""Connected components and PageRank on the product co-purchase graph."""

import math
import sys
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.mining.baskets import Baskets, symmetrize_pairs
from orderloom.operators.components import find_connected_components
from orderloom.operators.ordered import with_running_columns
from orderloom.operators.skew import skew_join
from orderloom.workspace import materialize, release

# Products with a degree above this have their edges split across multiple tasks.
HUB_DEGREE_THRESHOLD = 100_000

_HUBS_PER_BLOCK = 5
_ITERATIONS_PER_TABLE = 8

_SCORES_TYPE = pa.list_(pa.float64())
_STATE_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "parts": pa.list_(pa.int64()),
        "score": _SCORES_TYPE,
        "earlier": _SCORES_TYPE,
    }
)
_INFLOW_SCHEMA = pa.schema(
    [*_STATE_SCHEMA, ("slots", pa.binary()), ("flows", pa.binary())]
)
_TILE_SCHEMA = "block long, part long, sources binary, shares binary, starts binary, targets binary"

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_product_components(
    orders: DataFrame, min_baskets: int = 3, min_jaccard: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Assign each purchased product to its connected component in the co-purchase graph.

    Two products share an edge if at least ``min_baskets`` baskets contain both and their Jaccard
    similarity is at least ``min_jaccard``. ``group_id`` is the minimum product in the component.
    """
    baskets = Baskets(orders)
    intersection_size = F.col("pair_count")
    union_size = F.col("count_a") + F.col("count_b") - intersection_size
    edges = baskets.links(min_baskets).where(
        intersection_size * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    roots = find_connected_components(edges.select("product_a", "product_b")).toDF(
        "product", "group_id"
    )
    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    components = baskets.product_counts.join(roots, "product", "left").withColumn(
        "group_id", F.coalesce("group_id", "product")
    )
    return (
        skew_join(components, sizes, "group_id", "left")
        .fillna({"group_size": 1})
        .select("product", "group_id", "group_size")
    )


def compute_product_centrality(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute each connected product's PageRank ``score``, weighting edges by basket count."""
    edges = symmetrize_pairs(Baskets(orders).pair_counts(min_baskets))
    return page_rank(edges.withColumnRenamed("pair_count", "weight"))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    hub_links: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Compute weighted PageRank over ``product, partner, weight`` edges listed in both directions.

    Products are partitioned into blocks with similar edge counts. Edges are packed once into cached
    sparse matrix tiles; each iteration multiplies a tile by its block's scores and shuffles only
    the partial sums. On an undirected graph, Chebyshev acceleration converges to ``tolerance`` in a
    known number of iterations: 37 by default, compared with up to 128 for power iteration.
    """
    width = _HUBS_PER_BLOCK * hub_links
    nodes = materialize(_assign_node_blocks(edges, width))
    max_parts = F.ceil(F.max("link_count") / hub_links)
    blocks = nodes.groupBy("block").agg(
        F.count("*").cast("int").alias("size"), max_parts.alias("most")
    )
    block_count, tile_count = blocks.agg(F.count("*"), F.sum("most")).first()
    if not block_count:
        return nodes.select("product", "link_count", F.lit(0.0).alias("score"))

    uniform_score = 1 / nodes.count()
    tile_keys = ["block", "part"]
    transitions = _build_transitions(edges, nodes, width, hub_links).repartition(
        tile_count, *tile_keys
    )
    tiles = transitions.groupBy(tile_keys).applyInArrow(_pack_tile, _TILE_SCHEMA)
    tiles = tiles.repartition(tile_count, *tile_keys).persist()

    def run_iteration(state: DataFrame, weight: float) -> DataFrame:
        scores = state.withColumn("part", F.explode("parts")).repartition(
            tile_count, *tile_keys
        )
        return (
            tiles.join(scores.hint("shuffle_hash"), tile_keys)
            .mapInArrow(
                partial(_propagate_scores, width=width),
                from_arrow_schema(_INFLOW_SCHEMA),
            )
            .repartition(block_count, "block")
            .groupBy("block")
            .applyInArrow(
                lambda messages: _update_block_state(
                    messages, damping, uniform_score, weight
                ),
                from_arrow_schema(_STATE_SCHEMA),
            )
        )

    initial_scores = F.array_repeat(F.lit(uniform_score), F.col("size"))
    try:
        # This also populates the cache, which Spark requires before it reuses the tiles' partitioning.
        block_parts = tiles.groupBy("block").agg(F.collect_list("part").alias("parts"))
        block_parts = block_parts.join(blocks, "block")
        state = checkpoint = materialize(
            block_parts.select(
                "block",
                "parts",
                initial_scores.alias("score"),
                initial_scores.alias("earlier"),
            )
        )
        weights = list(_chebyshev_weights(damping, tolerance))
        for iteration, weight in enumerate(weights, 1):
            state = run_iteration(state, weight)
            if iteration % _ITERATIONS_PER_TABLE == 0 or iteration == len(weights):
                state = materialize(state)
                release(checkpoint)
                checkpoint = state
    finally:
        tiles.unpersist()
    scores = state.select("block", F.posexplode("score").alias("slot", "score"))
    return nodes.join(scores, ["block", "slot"]).select(
        "product", "link_count", "score"
    )


def _assign_node_blocks(edges: DataFrame, width: int) -> DataFrame:
    """Assign each product a ``block`` and an index (``slot``) within it.

    Each block has fewer than ``width`` edges, excluding those of its last product.
    """
    nodes = edges.groupBy("product").agg(
        F.count("*").alias("link_count"), F.sum("weight").alias("sum")
    )
    running_totals = with_running_columns(
        nodes, [], ["product"], sums={"links": F.col("link_count")}
    )
    block = F.floor((F.col("running_links") - F.col("link_count")) / width)
    slot = F.row_number().over(Window.partitionBy("block").orderBy("product")) - 1
    return running_totals.select(*nodes.columns, block.alias("block")).withColumn(
        "slot", slot
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, width: int, hub_links: int
) -> DataFrame:
    """Compute each edge's transition probability (``share``) and encoded ``target`` block and slot."""
    target = F.col("block") * width + F.col("slot")
    targets = nodes.select(F.col("product").alias("partner"), target.alias("target"))
    part = F.pmod(F.hash("partner"), F.ceil(F.col("link_count") / hub_links))
    probability = F.col("weight").cast("double") / F.col("sum")
    transitions = skew_join(edges, nodes.hint("shuffle_hash"), "product").select(
        "block", part.alias("part"), "slot", "partner", probability.alias("share")
    )
    return skew_join(transitions, targets.hint("shuffle_hash"), "partner").drop(
        "partner"
    )


def _pack_tile(flows: pa.Table) -> pa.Table:
    """Pack a tile into one row of CSR-style arrays, with each target's edge offset in ``starts``."""
    flows = flows.sort_by([("target", "ascending"), ("slot", "ascending")])
    targets, offsets = np.unique(flows["target"].to_numpy(), return_index=True)
    arrays = {
        "sources": flows["slot"].to_numpy(),
        "shares": flows["share"].fill_null(0).to_numpy(),
        "starts": offsets.astype(np.int32),
        "targets": targets,
    }
    packed = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"block": flows["block"][:1], "part": flows["part"][:1], **packed})


def _propagate_scores(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's score contributions, one row per destination block."""
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        scores = tile["score"].values.to_numpy()
        contribs = scores[_unpack_array(tile["sources"], np.int32)] * _unpack_array(
            tile["shares"], np.float64
        )
        contribs = np.add.reduceat(contribs, _unpack_array(tile["starts"], np.int32))
        blocks, slots = np.divmod(_unpack_array(tile["targets"], np.int64), width)
        blocks, offsets = np.unique(blocks, return_index=True)
        by_block = zip(
            blocks,
            np.split(slots.astype(np.int32), offsets[1:]),
            np.split(contribs, offsets[1:]),
        )
        messages = [
            {"block": block, "slots": target_slots.tobytes(), "flows": sums.tobytes()}
            for block, target_slots, sums in by_block
        ]
        # One tile per block forwards the previous state, which avoids a join per iteration.
        if tile["part"] == tile["parts"][0]:
            state = {
                name: tile[name].values.to_numpy()
                for name in ("parts", "score", "earlier")
            }
            messages.append({"block": tile["block"].as_py(), **state})
        yield pa.RecordBatch.from_pylist(messages, _INFLOW_SCHEMA)


def _update_block_state(
    messages: pa.Table, damping: float, uniform_score: float, weight: float
) -> pa.Table:
    """Compute a block's next state from its incoming score contributions."""
    [state] = messages.filter(messages["score"].is_valid()).to_struct_array()
    parts, scores, prev_scores = (
        state[name].values.to_numpy() for name in ("parts", "score", "earlier")
    )
    contrib_sums = np.zeros(len(scores))
    for slots, contribs in zip(
        messages["slots"].drop_null(), messages["flows"].drop_null()
    ):
        contrib_sums[_unpack_array(slots, np.int32)] += _unpack_array(
            contribs, np.float64
        )
    damped_scores = (1 - damping) * uniform_score + damping * contrib_sums
    next_state = (
        state["block"].as_py(),
        parts,
        prev_scores + weight * (damped_scores - prev_scores),
        scores,
    )
    return pa.Table.from_pylist(
        [dict(zip(_STATE_SCHEMA.names, next_state))], _STATE_SCHEMA
    )


def _unpack_array(packed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.frombuffer(packed.as_py(), dtype)


def _chebyshev_weights(damping: float, tolerance: float) -> Iterator[float]:
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    yield 1.0
    weight = 2.0
    for _ in range(1, math.ceil(math.log(tolerance / 2, convergence_rate))):
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
