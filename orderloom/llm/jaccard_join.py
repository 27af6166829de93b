"""Exact Jaccard similarity self-join on word shingles, with connected-component grouping.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Similar sets fall in the same size band and overlap in their *prefixes*, the rarest shingles of
   each set (Chaudhuri et al. 2006; Wang et al. 2012). Nodes with too little overlap are pruned.
3. Within a size band, the minimum node id for a prefix shingle is the *leader* of all nodes with
   that shingle, so similar nodes share a leader. A leader's nodes form its *band*, and large bands
   are split into tiles.
4. Within a tile, popcounts of hashed bitmaps give an upper bound on each pair's overlap (Sandes et
   al. 2020). Only the remaining candidates are joined to their sorted shingles and intersected.
5. When only components are needed, pairs that are already connected are skipped. A large band is
   joined tile by tile first; then only nodes outside its largest group are compared with the rest.

Nothing is capped or sampled. Shingles are compared as 64-bit hashes and sets as 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    iter_batch_rows,
    build_list_array,
    map_batches,
    make_batch_mapper,
    sum_vectors,
    make_text_udf,
    iter_text_slices,
)
from orderloom.llm.hashing import WHITESPACE_TOKEN_CLASSES, TokenSpans, hash_to_bucket
from orderloom.operators.components import find_connected_components
from orderloom.operators.skew import repartition_for_fan_out, lookup_join, skew_join
from orderloom.workspace import materialize, release

_COUNTER_BITS = 22
_SKETCH_SCHEMA = (
    "digest binary, size long, bitmap binary, rare array<long>, common array<long>"
)


class JaccardJoinResult(NamedTuple):
    """Result of a Jaccard join. Rows with identical sets share a ``set_id``, their minimum id.

    ``pairs`` has the columns ``set_id, other_set_id, jaccard``. ``copies`` has ``doc_id, set_id``
    for every input row, with a null ``set_id`` for rows without words.
    """

    pairs: DataFrame
    copies: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A set holds the distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter
    text has its full word sequence as its only shingle. A null or blank text has no shingles and
    never matches. Matching depends only on the text, so ids may be null or duplicated.
    Empty input produces empty results.

    Args:
        prefix_margin: Extra prefix length, as a fraction of the set size. A larger margin shuffles
            more shingles but prunes more nodes that overlap only by chance.
        tile_nodes: Approximate number of nodes that a task compares pairwise at a time.
        tile_shingles: Approximate total shingles per tile, which limits tiles with large sets.
        common_nodes: Skew threshold. If a shingle's estimated document frequency is this far above
            the counters' baseline, its leader is found by aggregation instead of in one task.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    prefix_margin: Fraction = Fraction(1, 20)
    tile_nodes: int = 512
    tile_shingles: int = 4_000_000
    common_nodes: int = 256

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

        ``component_id`` is the minimum non-null id in the row's connected component.
        """
        return self._grouped(docs).select("row.doc_id", "n_shingles", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the minimum id from each component, preserving all columns.

        Rows without words are deduplicated only on exact id and text.
        """
        row_key = F.col("row")
        group_key = F.struct("group", F.when(F.col("group").isNull(), row_key))
        # Cast the key to string on both sides so dropDuplicates and the join share one shuffle.
        min_key = (
            F.min_by(row_key, F.struct(row_key["doc_id"].isNull(), row_key))
            .cast("string")
            .alias("row")
        )
        retained_keys = materialize(
            self._grouped(docs).groupBy(group_key).agg(min_key).select("row")
        )
        keyed_docs = docs.select(
            _row_key().cast("string").alias("row"), F.struct("*").alias("columns")
        )
        return (
            keyed_docs.dropDuplicates(["row"])
            .join(retained_keys, "row")
            .select("columns.*")
        )

    def links(self, docs: DataFrame) -> JaccardJoinResult:
        """Return all similar pairs of distinct sets. Prefer `components` for very large groups."""
        rows, nodes, members = self._index(docs)
        own_block = _block("blocks")
        tile_ids = _band_tiles(
            "blocks",
            lambda block: [F.least(own_block, block), F.greatest(own_block, block)],
        )
        candidates = self._screen(
            _with_singleton_groups(members, F.explode(tile_ids)), nodes
        )
        shingle_sets = self._sets(docs, nodes, candidates)

        def score_pairs(node_ids, _, sizes, bitmaps, shingles) -> Iterator[tuple]:
            matches = _Tile(sizes, bitmaps, self.threshold).links(
                np.array(node_ids), shingles
            )
            return (
                (node_ids[a], node_ids[b], n / (sizes[a] + sizes[b] - n))
                for a, b, n in matches
            )

        pairs = _apply_per_tile(
            candidates, shingle_sets, score_pairs, "a long, b long, jaccard double"
        ).distinct()
        for side in "ab":
            pairs = skew_join(
                pairs, nodes.select("node", "least_id").toDF(side, f"{side}_id"), side
            )
        sorted_ids = F.sort_array(F.array("a_id", "b_id"))
        copies = skew_join(rows, nodes.select("digest", "least_id"), "digest", "left")
        return JaccardJoinResult(
            pairs.select(
                sorted_ids[0].alias("set_id"),
                sorted_ids[1].alias("other_set_id"),
                "jaccard",
            ),
            copies.select("row.doc_id", F.col("least_id").alias("set_id")),
        )

    def _grouped(self, docs: DataFrame) -> DataFrame:
        rows, nodes, members = self._index(docs)
        roots = self._connect(docs, nodes, members)
        grouped = materialize(
            _with_group(nodes.select("node", "digest", "least_id"), roots)
        )
        release(members, nodes, roots)
        component_ids = grouped.groupBy("group").agg(
            F.min("least_id").alias("component_id")
        )
        digest_components = skew_join(
            grouped.select("digest", "group"), component_ids, "group"
        )
        return skew_join(rows, digest_components, "digest", "left").withColumn(
            "component_id", F.coalesce("component_id", "row.doc_id")
        )

    def _index(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Materialize three tables: row digests, one node per digest, and band membership."""
        sketches = materialize(self._sketches(_select_keyed_texts(docs)))
        nodes = materialize(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(
                F.min(F.struct("node", "size", "bitmap", "row", "common")).alias(
                    "first"
                ),
                F.min("row.doc_id").alias("least_id"),
            )
            .select("digest", "least_id", "first.*")
        )
        rows = materialize(
            sketches.select("row", "digest", F.col("size").alias("n_shingles"))
        )
        members = self._bands(self._followers(sketches, nodes), nodes)
        release(sketches)
        return rows, nodes, members

    def _shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        shingles = (
            TokenSpans(pc.ascii_lower(texts), WHITESPACE_TOKEN_CLASSES)
            .hashed()
            .ngrams(self.shingle_words)
        )
        for hashes in np.split(shingles.hashes, np.cumsum(shingles.counts))[:-1]:
            hashes.sort()
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each row's set digest, size, bitmap, and rare and common prefix shingles.

        Document frequencies are estimated with hashed counters. Collisions affect only the
        shingle ordering, and any ordering finds all matches.
        """

        def count_shingles(batch: pa.RecordBatch, counters: np.ndarray) -> None:
            for text_slice in iter_text_slices(batch["text"]):
                shingles = np.concatenate(
                    [*self._shingle_sets(batch["text"][text_slice].fill_null(""))]
                )
                np.add.at(counters, hash_to_bucket(shingles, _COUNTER_BITS), 1)

        counters = sum_vectors(texts.select("text"), count_shingles, 1 << _COUNTER_BITS)
        common_threshold = 2 * counters.mean() + self.common_nodes
        broadcast_counters = texts.sparkSession.sparkContext.broadcast(
            counters.astype(np.float32)
        )
        numerator, denominator = (
            1 - self.threshold + self.prefix_margin
        ).as_integer_ratio()

        def build_sketches(batch: pa.Array) -> pa.Array:
            shingle_sets = [*self._shingle_sets(batch)]
            rare = []
            common = []
            for shingles in shingle_sets:
                counts = broadcast_counters.value[
                    hash_to_bucket(shingles, _COUNTER_BITS)
                ]
                prefix = counts.argsort(kind="stable")[
                    : len(counts) * numerator // denominator + 1
                ]
                split_index = counts[prefix].searchsorted(common_threshold)
                rare.append(shingles[prefix[:split_index]])
                common.append(shingles[prefix[split_index:]])
            fields = {
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "bitmap": pa.array(map(_build_bitmap, shingle_sets), pa.binary()),
                "rare": _to_hash_list_array(rare),
                "common": _to_hash_list_array(common),
            }
            return pa.StructArray.from_arrays(fields.values(), fields.keys())

        sketch_col = make_text_udf(texts.sparkSession, build_sketches, _SKETCH_SCHEMA)(
            "text"
        ).alias("sketch")
        sketches = texts.select(
            F.monotonically_increasing_id().alias("node"), "row", sketch_col
        )
        return sketches.select("node", "row", "sketch.*")

    def _followers(self, sketches: DataFrame, nodes: DataFrame) -> DataFrame:
        """Count shared prefix shingles per ``node``, size band and ``leader``.

        Size bands are two steps wide and start one ``step`` apart. A step is slightly larger than
        the maximum size ratio of two similar sets, so similar sets always share a band.
        Near-duplicates share many shingles, but these map to only a few leaders.
        """
        step = F.floor(F.log(float(1.01 / self.threshold), "size")).alias("step")
        both_bands = F.explode(F.array("step", F.col("step") + 1))
        band_window = Window.partitionBy("shingle", "step")
        node_count = F.count("*")
        rare = (
            sketches.select("node", step, F.explode("rare").alias("shingle"))
            .withColumn("sharers", node_count.over(Window.partitionBy("shingle")))
            .filter("sharers > 1")
            .withColumn("step", both_bands)
            .withColumns(
                {
                    "leader": F.min("node").over(band_window),
                    "sharers": node_count.over(band_window),
                }
            )
        )
        common = nodes.select("node", step, F.explode("common").alias("shingle"))
        leaders = common.groupBy("shingle").agg(F.min("node"), node_count)
        common = skew_join(
            common, leaders.toDF("shingle", "leader", "sharers"), "shingle"
        )

        def count_by_leader(postings: DataFrame) -> DataFrame:
            return (
                postings.filter("sharers > 1").groupBy("node", "step", "leader").count()
            )

        return count_by_leader(rare).unionByName(
            count_by_leader(common).withColumn("step", both_bands)
        )

    def _bands(self, leader_counts: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return ``band, node, blocks`` for bands where two or more nodes pass the prefix filter.

        The prefix overlap of two similar sets exceeds the prefix margin of the smaller set.
        """
        numerator, denominator = (
            self.threshold * self.prefix_margin
        ).as_integer_ratio()
        shared_count = F.sum("count").over(Window.partitionBy("node", "step"))
        candidates = materialize(
            leader_counts.join(nodes.select("node", "size"), "node")
            .withColumn("shared", shared_count)
            .filter(F.col("shared") * denominator > F.col("size") * numerator)
            .select(F.xxhash64("leader", "step").alias("band"), "node", "size")
        )
        load_factor = F.greatest(
            F.count("*") / self.tile_nodes, F.sum("size") / self.tile_shingles
        )
        bands = candidates.groupBy("band").agg(
            F.when(F.count("*") > 1, F.ceil(load_factor)).alias("blocks")
        )
        members = materialize(
            skew_join(candidates.drop("size"), bands.dropna(), "band")
        )
        release(candidates)
        return members

    def _connect(
        self, docs: DataFrame, nodes: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return ``node, root`` for every node connected to a node with a smaller id."""
        candidates = self._screen(
            _with_singleton_groups(members, F.xxhash64("band", _block("blocks"))), nodes
        )
        large_bands = members.filter("blocks > 1")
        shingle_sets = self._sets(
            docs, nodes, candidates.select("node").union(large_bands.select("node"))
        )

        roots = find_connected_components(self._verify(candidates, shingle_sets))
        if not large_bands.isEmpty():
            remaining = self._screen(
                self._stray_tiles(materialize(_with_group(large_bands, roots))),
                shingle_sets,
            )
            roots = find_connected_components(
                roots.union(self._verify(remaining, shingle_sets))
            )
        release(candidates, shingle_sets)
        return roots

    def _sets(self, docs: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
        """Return ``size``, ``bitmap`` and sorted ``shingles`` for each ``node`` in ``wanted``."""

        def build_sets(batch: pa.Array) -> pa.Array:
            records = [
                (len(hashes), _build_bitmap(hashes), hashes.tobytes())
                for hashes in self._shingle_sets(batch)
            ]
            return pa.StructArray.from_arrays(
                list(zip(*records)), ["size", "bitmap", "shingles"]
            )

        schema = "size long, bitmap binary, shingles binary"
        shingle_udf = make_text_udf(docs.sparkSession, build_sets, schema)
        keys = materialize(
            skew_join(nodes.select("node", "row"), wanted, "node", "left_semi")
        )
        texts = lookup_join(_select_keyed_texts(docs), keys, "row").dropDuplicates(
            ["node"]
        )
        shingle_sets = materialize(
            texts.withColumn("set", shingle_udf("text")).select("node", "set.*")
        )
        release(keys)
        return shingle_sets

    def _stray_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each node outside its band's largest group with the whole band."""
        size = F.col("count")
        largest_group = F.max_by("group", "count").alias("largest")
        remaining_blocks = F.ceil(
            F.max("blocks") * (F.sum(size) - F.max(size)) / F.sum(size)
        )
        group_sizes = members.groupBy("band", "blocks", "group").count()
        bands = group_sizes.groupBy("band").agg(
            largest_group, remaining_blocks.alias("stray_blocks")
        )
        bands = materialize(bands.filter("stray_blocks > 0"))
        member_tiles = _band_tiles(
            "stray_blocks", lambda block: [block, _block("blocks")]
        )
        remaining_tiles = _band_tiles(
            "blocks", lambda block: [_block("stray_blocks"), block]
        )
        tile_ids = F.when(F.col("group") == F.col("largest"), member_tiles)
        tile_ids = F.explode(
            tile_ids.otherwise(F.array_union(member_tiles, remaining_tiles))
        )
        tiles = skew_join(members, bands, "band").select(
            tile_ids.alias("tile"), "node", "group"
        )
        return materialize(tiles)

    def _screen(self, tiles: DataFrame, sketches: DataFrame) -> DataFrame:
        """Reduce tiles to clusters of candidate nodes that pass the bitmap filter.

        A cluster's id is a hash of its nodes, so a cluster found in several tiles is verified once.
        """

        def find_clusters(node_ids, groups, sizes, bitmaps) -> Iterator[tuple]:
            tile = _Tile(sizes, bitmaps, self.threshold)
            for cluster in tile.clusters(np.array(groups)):
                cluster_id = xxhash.xxh3_128_digest(
                    np.array([node_ids[i] for i in cluster])
                )
                yield from ((cluster_id, node_ids[i], groups[i]) for i in cluster)

        schema = "tile binary, node long, group long"
        node_data = sketches.select("node", "size", "bitmap")
        return materialize(
            _apply_per_tile(tiles, node_data, find_clusters, schema).distinct()
        )

    def _verify(self, tiles: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Verify candidates and return a spanning forest of the matching groups in each tile."""

        def merge_groups(_, groups, sizes, bitmaps, shingles) -> set[tuple]:
            merged = np.array(groups)
            for a, b, _ in _Tile(sizes, bitmaps, self.threshold).links(
                merged, shingles
            ):
                low, high = sorted(merged[[a, b]])
                merged[merged == high] = low
            return {
                (old, new) for old, new in zip(groups, merged.tolist()) if old != new
            }

        return _apply_per_tile(
            tiles, shingle_sets, merge_groups, "node long, root long"
        )


class _Tile:
    """A bit matrix of a few hundred similarly sized sets, with one bitmap per row."""

    def __init__(self, sizes: tuple[int], bitmaps: tuple[bytes], threshold: Fraction):
        self.sizes = np.array(sizes)
        self.above, self.below = threshold.as_integer_ratio()
        width = min(map(len, bitmaps))
        folded = b"".join(_fold_bitmap(bitmap, width) for bitmap in bitmaps)
        self.bits = np.frombuffer(folded, np.uint64).reshape(len(sizes), -1)

    def clusters(self, groups: np.ndarray) -> Iterator[list[int]]:
        """Yield clusters of two or more rows connected by candidate pairs across groups."""
        unvisited = np.ones(len(groups), bool)
        for start in range(len(groups) - 1):
            if unvisited[start]:
                cluster, unvisited[start] = [start], False
                for row in cluster:
                    neighbors = self._possible(row, unvisited & (groups != groups[row]))
                    unvisited[neighbors] = False
                    cluster += neighbors.tolist()
                if len(cluster) > 1:
                    yield sorted(cluster)

    def links(
        self, groups: np.ndarray, shingles: tuple[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield pairs of similar rows from different groups, with their intersection size.

        The caller may merge ``groups`` in place during iteration.
        """
        shingle_sets = [np.frombuffer(hashes, np.uint64) for hashes in shingles]
        unvisited = np.ones(len(groups), bool)
        for row, row_set in enumerate(shingle_sets[:-1]):
            unvisited[row] = False
            for other in self._possible(row, unvisited & (groups != groups[row])):
                if groups[other] != groups[row]:
                    found = row_set.take(
                        row_set.searchsorted(shingle_sets[other]), mode="clip"
                    )
                    if self._enough(
                        overlap := np.count_nonzero(found == shingle_sets[other]),
                        row,
                        other,
                    ):
                        yield row, other, overlap

    def _possible(self, row: int, mask: np.ndarray) -> np.ndarray:
        """Return the rows in ``mask`` whose overlap upper bound with ``row`` meets the threshold.

        Each bit that differs between two bitmaps implies a shingle present in only one set.
        """
        candidates = mask.nonzero()[0]
        if len(candidates) == 0:
            return candidates
        size = self.sizes[row]
        other_sizes = self.sizes[candidates]
        hamming = np.bitwise_count(self.bits[candidates] ^ self.bits[row]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (
            size + other_sizes - np.maximum(hamming, abs(size - other_sizes))
        ) // 2
        return candidates[self._enough(max_overlap, row, candidates)]

    def _enough(self, overlap, row, other_rows):
        union_size = self.sizes[row] + self.sizes[other_rows] - overlap
        return overlap * self.below >= union_size * self.above


def _apply_per_tile(
    tiles: DataFrame, node_data: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Call ``func`` with the columns of each tile: node, group, then those of ``node_data``."""

    def process_partition(batches: Batches) -> Iterator[tuple]:
        for _, rows in groupby(iter_batch_rows(batches), itemgetter(0)):
            _, *columns = zip(*rows)
            yield from func(*columns)

    columns = ["tile", "node", "group", *node_data.drop("node").columns]
    rows = repartition_for_fan_out(
        lookup_join(node_data, tiles, "node").select(columns), "tile"
    )
    return map_batches(
        rows.sortWithinPartitions("tile", "node"),
        make_batch_mapper(process_partition, schema),
        schema,
    )


def _with_group(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("group", F.coalesce("root", "node")).drop("root")


def _with_singleton_groups(members: DataFrame, tile_id: Column) -> DataFrame:
    return members.select(tile_id.alias("tile"), "node", F.col("node").alias("group"))


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("row"), "text")


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("band", "node"), F.col(num_blocks_col))


def _band_tiles(
    num_blocks_col: str, to_block_pair: Callable[[Column], list[Column]]
) -> Column:
    """Return one tile id per block, hashed from the band and the result of ``to_block_pair``."""
    block_ids = F.sequence(F.lit(0), F.col(num_blocks_col) - 1)
    return F.transform(
        block_ids, lambda block: F.xxhash64("band", *to_block_pair(block))
    )


def _build_bitmap(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap whose width is a power of two, with two to four bits per shingle."""
    width = max(64, 2 << len(shingles).bit_length())
    bucket_counts = np.bincount(shingles.view(np.int64) & (width - 1), minlength=width)
    return np.packbits(bucket_counts.astype(np.uint8) & 1).tobytes()


def _fold_bitmap(bitmap: bytes, width: int) -> bytes:
    """XOR-fold a bitmap to ``width`` bytes, which is equivalent to building it at that width."""
    if len(bitmap) == width:
        return bitmap
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint8).reshape(-1, width)
    ).tobytes()


def _to_hash_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return build_list_array(
        np.array([*map(len, arrays)]), np.concatenate(arrays).view(np.int64)
    )
