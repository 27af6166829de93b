"""Parquet storage for token ids, with support for partial reads during training.

``<folder>/tokens`` has one row per document, sorted by ``doc_id`` within and across files. The ids
are a list column, dictionary or delta encoded; the other columns are delta encoded. Fixed row group
and page sizes plus page indexes let a filtered read decode only the matching pages, and reading
lengths decodes no ids. ``<folder>/shards`` records each file's start offset in the global token
stream. It is written last, so a store without it is incomplete.
"""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm.batches import (
    Batches,
    build_list_array,
    map_batches,
    iter_text_slices,
)
from orderloom.operators.skew import lookup_join
from orderloom.workspace import ship_library

_SLICE_BYTES = 4 << 20
_REMEMBERED_BYTES = 24 << 20
_IDS = pa.list_(pa.int32())
_PLAIN_WORD = r"^(?P<stem>[A-Z]?[a-zß-öø-ÿ]+)(?P<mark>[.,]?)$"
_PROBE = " It's  a\ttest,\r\nof 42 Straßen. Über Été, ß."

Encoder = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class TokenStoreLayout:
    """Parquet settings for token id encoding, row group size and page size."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 4 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str | int | bool]:
        use_dictionary = {"dictionary": True, "delta": False}[self.encoding]
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """A Parquet-backed store of tokenized documents."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        eos_token_id: int,
        word_wise: bool = False,
        layout: TokenStoreLayout = TokenStoreLayout(),
    ) -> "TokenStore":
        """Tokenize each full text, append ``eos_token_id`` and write the store. Fails if it exists.

        Null or empty text yields only the EOS token. Every row is written: null ``doc_id`` values
        sort first, and ties are broken by text hash. Empty input yields an empty store.
        Only ``doc_id`` and ``text`` are read.

        Args:
            tokenizer_file: Path to a ``tokenizers`` JSON file, which is broadcast to executors.
            word_wise: Encode each distinct word once. This gives the same ids several times
                faster, but requires a tokenizer that splits on whitespace and discards it.
        """
        spark = docs.sparkSession
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        # Fail fast on an incompatible tokenizer, before any task runs.
        _get_cached_encoder(definition, word_wise)
        broadcast_definition = spark.sparkContext.broadcast(definition)

        def encode_partition(batches: Batches) -> Batches:
            tokens_written = 0
            for batch in batches:
                encoder = _get_cached_encoder(broadcast_definition.value, word_wise)
                for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                    ids = encoder(batch["text"][row_slice].fill_null(""))
                    lengths = np.diff(ids.offsets).astype(np.int64) + 1
                    ids_with_eos = build_list_array(
                        lengths, np.insert(ids.values, ids.offsets[1:], eos_token_id)
                    )
                    offsets = tokens_written + np.cumsum(lengths) - lengths
                    tokens_written += lengths.sum()
                    columns = [
                        batch["doc_id"][row_slice],
                        offsets,
                        lengths,
                        ids_with_eos,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "offset", "n_tokens", "ids"]
                    )

        # Shuffle and sort before encoding, since texts are smaller than their token ids.
        sort_keys = ["doc_id", F.xxhash64("text")]
        texts_df = docs.select("doc_id", "text").repartitionByRange(*sort_keys)
        id_type = docs.schema["doc_id"].dataType.simpleString()
        schema = f"doc_id {id_type}, offset long, n_tokens long, ids array<int>"
        tokens_df = map_batches(
            texts_df.sortWithinPartitions(*sort_keys), encode_partition, schema
        )
        writer = tokens_df.withColumn("shard", F.spark_partition_id()).write
        writer.options(**layout.writer_options()).parquet(f"{folder}/tokens")

        store = cls(spark, folder)
        shards_df = (
            store._tokens()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
            "shard_tokens"
        )
        shards_df.withColumn("shard_start", shard_start).write.parquet(
            f"{folder}/shards"
        )
        return store

    def read(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, where ``start`` is the global token offset.

        Supports predicate pushdown on ``doc_id`` and column pruning.
        """
        return self._placed(self._tokens())

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the document slices covering the global token range ``[start, stop)``."""
        shard_start = F.col("shard_start")
        shard_end = F.col("shard_start") + F.col("shard_tokens")
        overlapping_shards_df = self._shards().filter(
            (shard_start < stop) & (shard_end > start)
        )
        shard_key = F.struct("shard", "shard_start")
        first, last = overlapping_shards_df.agg(
            F.min(shard_key), F.max(shard_key)
        ).first()
        if first is None or start >= stop:
            return self.read().limit(0)
        shard, offset = F.col("shard"), F.col("offset")
        candidates_df = self._tokens().filter(
            shard.between(first.shard, last.shard)
            & ((shard < last.shard) | (offset < stop - last.shard_start))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        sliced_ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return (
            self._placed(candidates_df)
            .filter(length > 0)
            .select(
                "doc_id",
                slice_start.alias("start"),
                length.alias("n_tokens"),
                sliced_ids.alias("ids"),
            )
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/tokens")

    def _shards(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/shards")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        shards_df = self._shards().select("shard", "shard_start")
        start = (F.col("shard_start") + F.col("offset")).alias("start")
        return lookup_join(tokens_df, shards_df, "shard").select(
            "doc_id", start, "n_tokens", "ids"
        )


def ids_checksum(spark: SparkSession, ids: Column | str) -> Column:
    """Compute the CRC-32 of a list of ids serialized as little-endian unsigned 32-bit integers."""
    ship_library(spark)

    def compute_checksums(rows: pa.Array) -> pa.Array:
        values = rows.values.to_numpy().astype("<i4", copy=False)
        offsets = rows.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
        )

    return F.arrow_udf(compute_checksums, "long")(ids)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, word_wise: bool) -> Encoder:
    """Return one encoder per Python worker, so that its word cache is reused across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(ids, _IDS, size=len(texts))

    if not word_wise:
        return encode
    probe = pa.array([_PROBE])
    word_encoder = _CachingWordEncoder(encode)
    for candidate in (
        _CachingWordEncoder(lambda words: word_encoder(_normalize_words(words))),
        word_encoder,
    ):
        if candidate(probe) == encode(probe):
            return candidate
    raise ValueError("This tokenizer encodes white space, so it can't work word-wise.")


def _normalize_words(words: pa.Array) -> pa.Array:
    """Normalize 'Word,' to 'word ,' to reduce cache misses. Uncased tokenizers are unaffected."""
    stems, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
    return pc.coalesce(
        pc.binary_join_element_wise(pc.ascii_lower(stems), punctuation, " "), words
    )


class _CachingWordEncoder:
    """Encodes texts using a per-word LFU cache, passing only cache misses to ``encode``."""

    def __init__(self, encode: Encoder):
        self.encode = encode
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _IDS)
        self.uses = np.zeros(0, np.float32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        while self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            top_indices = np.argsort(-self.uses)[: len(self.uses) // 2]
            self.words, self.ids = self.words.take(top_indices), self.ids.take(
                top_indices
            )
            self.uses = self.uses[top_indices] * 0.75
        input_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.ids = pa.concat_arrays([self.ids, self.encode(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        self.uses = np.r_[
            self.uses + (input_indices >= 0), np.ones(len(new_words), np.float32)
        ]
        return self.ids.take(cache_indices)
