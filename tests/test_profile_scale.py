"""Test profiling of documents whose dynamic keys produce an unbounded number of field paths."""

import json

import pyarrow as pa

from orderloom.sources.inference import _count_values, profile_documents
from tests.support import rows, create_order_files_df


def generate_price_map_payloads(count):
    return [
        json.dumps({"PriceMap": {f"P{n}-{k}": k for k in range(100)}})
        for n in range(count)
    ]


def test_value_counts_are_emitted_in_bounded_batches():
    input_batch = pa.record_batch({"body": [*generate_price_map_payloads(1000), None]})
    output_batches = list(_count_values(iter([input_batch]), top_level_only=False))
    assert max(map(len, output_batches)) < 25_000
    assert (
        sum(sum(batch["count"].to_pylist()) for batch in output_batches) == 1000 * 102
    )


def test_map_keys_are_aggregated_under_wildcard_path(spark):
    profile = profile_documents(
        create_order_files_df(spark, *generate_price_map_payloads(5)),
        map_fields=["PriceMap"],
    )
    assert rows(profile.filter("size(path) = 2")) == [
        ([".PriceMap", "*"], "bigint", 500)
    ]
