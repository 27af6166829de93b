import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from orderloom.llm import token_store
from orderloom.llm.queries import token_ids
from orderloom.llm.token_store import TokenStoreLayout, TokenStore
from orderloom.tables import read_table
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_records_equal, rows


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_reference_tokenizer(texts, tokenizer_path, eos_id=1):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


@pytest.mark.parametrize(
    ("name", "word_wise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_round_trip_matches_reference_tokenizer(
    odd_docs, tmp_path, like_a_cluster, name, word_wise
):
    store = TokenStore.write(
        odd_docs, str(tmp_path), tokenizer_file(name), 7, word_wise
    )
    stored = store.read().orderBy("start").collect()
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    expected = zip(
        doc_ids, encode_with_reference_tokenizer(texts, tokenizer_file(name), 7)
    )
    assert_records_equal([(row.doc_id, row.ids) for row in stored], expected)
    non_null_ids = sorted(doc_id for doc_id in doc_ids if doc_id is not None)
    assert [row.doc_id for row in stored] == [None, None, *non_null_ids]
    assert [row.start + row.n_tokens for row in stored] == [
        *accumulate(len(r.ids) for r in stored)
    ]


def test_query_returns_offset_length_and_checksum_per_document(
    spark, small_dir, like_a_cluster
):
    doc_ids, texts, *_ = zip(
        *sorted(read_table(spark, small_dir, "documents").collect())
    )
    encoded = encode_with_reference_tokenizer(texts, tokenizer_file())
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded]
    expected = zip(
        doc_ids, accumulate(map(len, encoded), initial=0), map(len, encoded), checksums
    )
    assert_records_equal(rows(token_ids(spark, small_dir)), expected)


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout(
    spark, tmp_path, plan_of, encoding, stored_as
):
    docs = documents(spark, [prose(seed, 300) for seed in range(400)])
    layout = TokenStoreLayout(encoding, row_group_bytes=64 << 10, page_rows=32)
    store = TokenStore.write(docs, str(tmp_path), tokenizer_file(), 1, True, layout)
    footers = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers)
    assert all(
        group.total_byte_size < 3 * layout.row_group_bytes for group in row_groups
    )
    doc_id_column, _, _, ids_column, _ = (row_groups[0].column(i) for i in range(5))
    assert "DELTA_BINARY_PACKED" in doc_id_column.encodings
    assert stored_as in ids_column.encodings
    assert doc_id_column.has_column_index and ids_column.has_offset_index
    min_doc_ids = [group.column(0).statistics.min for group in row_groups]
    assert min_doc_ids == sorted(min_doc_ids)

    plan = plan_of(store.read().filter("doc_id = 7").select("start", "n_tokens"))
    assert "EqualTo(doc_id,7)" in plan
    assert "ids" not in plan


def test_read_range_spans_documents_and_files(spark, tmp_path, like_a_cluster):
    texts = [prose(seed, 10) for seed in range(40)]
    store = TokenStore.write(
        documents(spark, texts), str(tmp_path), tokenizer_file(), 1
    )
    token_stream = sum(encode_with_reference_tokenizer(texts, tokenizer_file()), [])
    for start, stop in (
        (0, 1),
        (13, 300),
        (len(token_stream) - 2, 10**6),
        (50, 50),
        (10**6, 10**7),
    ):
        chunks = store.read_range(start, stop).orderBy("start").collect()
        assert sum((chunk.ids for chunk in chunks), []) == token_stream[start:stop]


def test_word_caching_and_eviction_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_store, "_REMEMBERED_BYTES", 2000)
    encoder = token_store._get_cached_encoder(
        Tokenizer.from_file(tokenizer_file()).to_str(), True
    )
    rng = random.Random(3)
    fragments = [*"aJéÉß.,'s1  \n\u030c\xa0", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [prose(seed, 150) for seed in range(6)]
    texts += ["".join(rng.choices(fragments, k=400)) for _ in range(60)]
    ids = [[*encoder(pa.array([text]))[0].as_py(), 1] for text in texts]
    assert ids == encode_with_reference_tokenizer(texts, tokenizer_file())


def test_word_wise_mode_rejects_tokenizer_that_encodes_whitespace(no_docs, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        TokenStore.write(
            no_docs, str(tmp_path), tokenizer_file("byte_bpe_50k.json"), 1, True
        )


def test_empty_input_writes_empty_store_and_rejects_overwrite(no_docs, tmp_path):
    assert (
        TokenStore.write(no_docs, str(tmp_path), tokenizer_file(), 1).read().isEmpty()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        TokenStore.write(no_docs, str(tmp_path), tokenizer_file(), 1)
