import json
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderloom.quality.validation import with_verdict
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources import inference
from orderloom.sources.export import LAYOUTS, read_orders_json, write_orders_json
from orderloom.sources.order_json import (
    LayoutError,
    parse_orders,
    read_order_documents,
    read_order_lines,
    read_order_texts,
    parse_readable_orders,
    recover_intact_orders,
)
from orderloom.sources.queries import (
    infer_order_schema,
    salvage_damaged_files,
    scan_json_multiline_inferred,
)
from orderloom.sources.uploads import read_uploads
from orderloom.tables import read_orders, read_table
from tests import plain_json
from tests.odd_shop import EDGE_CASE_JSON
from tests.support import NOON, assert_records_equal, rows, table, create_order_files_df

FIELDS = [
    "OrderID",
    "CustomerID",
    "Products",
    "Quantities",
    "PriceMap",
    "OrderDate",
    "Other",
]
STRINGS = ['"a"', '""', '"3"', '"é\\"1.5"']
SCALARS = [*STRINGS, "1", "2", "-7", "2147483648", "1.50", "1e3", "null", "true"]
NESTED = ["[]", "{}", "[1]", '{"OrderID":"inner"}']


@pytest.fixture(scope="module")
def fuzzed():
    """Generate order payloads with random field values; a third are corrupted at one position."""
    rng = random.Random(1)

    def random_value():
        pool = rng.choice([["1", "2", "null"], SCALARS + NESTED])
        members = rng.choices(pool, k=rng.randrange(4))
        entries = (f'"{rng.choice("abc")}": {member}' for member in members)
        candidates = [
            rng.choice(SCALARS),
            f"[{', '.join(members)}]",
            f"{{{','.join(entries)}}}",
        ]
        return rng.choice(candidates)

    def random_object():
        return (
            "{"
            + ",\n".join(f'"{key}": {random_value()}' for key in rng.sample(FIELDS, 4))
            + "}"
        )

    def corrupt(text):
        pos = rng.randrange(len(text))
        return (
            text[:pos] + rng.choice(["", *'[]{},:" x']) + text[pos + rng.randrange(2) :]
        )

    texts = [
        rng.choice([random_object(), f"[{random_object()}, {random_object()}]"])
        for _ in range(3000)
    ]
    nonstandard = [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": 1} // note',
        '{"a": "\t"}',
    ]
    return [*EDGE_CASE_JSON, *nonstandard, *texts[:2000], *map(corrupt, texts[2000:])]


def create_order_feed_df(spark, texts):
    return table(spark, "order_feed", [(n, NOON, text) for n, text in enumerate(texts)])


def comparable(order):
    *head, prices, order_date = order
    return *head, None if prices is None else sorted(prices.items()), order_date


def test_parsing_matches_python_reference(spark, fuzzed):
    parsed = parse_orders(create_order_feed_df(spark, fuzzed), "payload")
    expected = []
    for n, text in enumerate(fuzzed):
        objects = plain_json.parse_objects(text)
        if objects is None and text.strip():
            expected.append((n, True, *[None] * 6))
        expected += [
            (n, False, *plain_json.apply_order_schema(members)[0])
            for members in objects or []
        ]
    actual = parsed.select("line_id", "unreadable", *ORDER_COLUMNS).collect()
    assert_records_equal(map(comparable, actual), map(comparable, expected))


def test_verdicts_match_python_reference(spark, fuzzed):
    def classify_payload(text):
        objects = plain_json.parse_objects(text)
        if objects is None:
            return "malformed" if text.strip() else "blank"
        typed_orders = [plain_json.apply_order_schema(members) for members in objects]
        if any(has_type_mismatch for _, has_type_mismatch in typed_orders):
            return "ill_typed"
        return (
            "no_order_id"
            if any(order[0] is None for order, _ in typed_orders)
            else "ok"
        )

    actual = rows(
        with_verdict(create_order_feed_df(spark, fuzzed)), "payload", "verdict"
    )
    assert_records_equal(actual, [(text, classify_payload(text)) for text in fuzzed])


def test_numeric_ids_preserve_source_text(spark):
    text = '{"CustomerID": 10000574.0, "Products": ["a", 1.10, 7, [{"b":["]"]}], 2E3]}'
    parsed = parse_orders(create_order_feed_df(spark, [text]), "payload")
    products = ["a", "1.10", "7", '[{"b":["]"]}]', "2E3"]
    assert rows(parsed, "customer_id", "products") == [("10000574.0", products)]


@pytest.mark.parametrize(
    "written", ["-0", '{"a": 1.50}', '{"OrderID":1.5}', "[" * 50 + "]" * 50]
)
def test_string_fields_preserve_source_text_of_any_value(spark, written):
    text = f'{{"Box": {{"OrderID": 1.0}}, "OrderID": {written}, "Products": ["a", {written}, 1.0]}}'
    parsed = parse_orders(create_order_feed_df(spark, [text]), "payload")
    assert rows(parsed, "order_id", "products") == [(written, ["a", written, "1.0"])]


def test_recovers_complete_orders_from_truncated_file(spark):
    # Truncate a synthetic document at every offset. Its strings contain brackets and quotes.
    members = [
        '{"OrderID": "A}", "Box": {"a": [1, {}]}}',
        '{"OrderID": "\\"],B"}',
        "{}",
    ]
    document = "[\n " + " ,\r\n".join(members) + "]"
    end_offsets = [document.rindex(member) + len(member) for member in members]
    uploads = create_order_files_df(
        spark, *(document[:pos] for pos in range(len(document) + 1))
    )
    assert_records_equal(
        rows(recover_intact_orders(uploads), "file_id", "order_no", "order_id"),
        [
            (pos, order_no, json.loads(member).get("OrderID"))
            for order_no, member in enumerate(members)
            for pos in range(end_offsets[order_no], len(document))
        ],
    )


def test_recovers_intact_orders_around_corrupt_order(spark):
    a, b, c = (
        json.dumps({"OrderID": order_id, "PriceMap": {"a": 1}}) for order_id in "ABC"
    )
    deeply_nested = (
        '{"OrderID": "deep", "Box": ' + '[{"a": ' * 25 + "1" + "}]" * 25 + "}"
    )
    # Map each deliberately malformed synthetic payload to the orders that should be recovered.
    cases = {
        f'[{a}, {{"OrderID" "B", "Box": {{"OrderID": "inner"}}}}, {c}]': [
            (0, "A"),
            (2, "C"),
        ],
        f'[{a}, {{"OrderID": B, "Box": [{{"OrderID": "inner"}}]}}, {c}]': [
            (0, "A"),
            (2, "C"),
        ],
        f"[{a} {b}, {c}]": [(0, "A"), (1, "B"), (2, "C")],
        f"[{a[:-1]}, {b}, {c}]": [(1, "B"), (2, "C")],
        f"{a}\n{b}\nnoise\n{c}": [(0, "A"), (1, "B"), (2, "C")],
        f"[{a}, {deeply_nested}, {c}, {b[:9]}": [(0, "A"), (1, "deep"), (2, "C")],
        f"{a[5:]}, {b}]": [(0, "B")],
    }
    recovered = recover_intact_orders(create_order_files_df(spark, *cases))
    expected = [
        (n, *order) for n, orders in enumerate(cases.values()) for order in orders
    ]
    assert rows(recovered, "file_id", "order_no", "order_id") == expected


def test_upload_recovery_matches_closing_truncated_arrays(spark, medium_dir):
    expected = []
    for file_id, _, _, body in read_table(spark, medium_dir, "order_files").collect():
        if plain_json.parse_objects(body) is None:
            end_offsets = (
                end for end in range(len(body), 0, -1) if body[end - 1] == "}"
            )
            parsed_prefixes = (
                plain_json.parse_objects(body[:end] + "]") for end in end_offsets
            )
            for order_no, members in enumerate(next(filter(None, parsed_prefixes), [])):
                expected.append(
                    (file_id, order_no, plain_json.apply_order_schema(members)[0][0])
                )
    assert expected
    recovered = salvage_damaged_files(spark, medium_dir)
    assert_records_equal(rows(recovered, "file_id", "order_no", "order_id"), expected)


def test_field_paths_match_python_reference(spark, fuzzed):
    texts = [
        *fuzzed,
        '{"a.b": 1, "a": {"b": 2.0}, "big": 9223372036854775808, " ": [null]}',
    ]
    profile = inference.profile_documents(create_order_files_df(spark, *texts))
    assert_records_equal(
        rows(inference.describe_paths(profile)), plain_json.profile_field_paths(texts)
    )


def test_upload_field_paths_match_python_reference(spark, small_dir):
    bodies = [row.body for row in read_table(spark, small_dir, "order_files").collect()]
    assert_records_equal(
        rows(infer_order_schema(spark, small_dir)),
        plain_json.profile_field_paths(bodies),
    )


def test_narrow_inferred_schema_matches_spark_inference(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"Tip": 1, "PriceMap": {"P2": 3}, "Tags": []}]')
    (tmp_path / "b.json").write_text(
        '{\n"Tip": 1.5, "PriceMap": {"P1": 4},\n"Box": [{"ok": true}]}'
    )
    uploads = read_uploads(spark, str(tmp_path))
    actual = inference.read_inferred(uploads, map_fields=()).drop(
        "file_id", inference.OVERFLOW_COLUMN
    )
    expected = spark.read.json(str(tmp_path), multiLine=True)
    assert actual.schema == expected.schema
    assert rows(actual) == rows(expected)


def test_inferred_scan_preserves_non_null_fields(spark, small_dir):
    def summarize(record):
        non_null_fields = sorted(
            name for name, value in record.items() if value is not None
        )
        return record.get("OrderID"), record.get("Products"), non_null_fields

    bodies = [row.body for row in read_table(spark, small_dir, "order_files").collect()]
    documents = [json.loads(body) for body in bodies if plain_json.parse_objects(body)]
    expected = [
        record for doc in documents for record in (doc if type(doc) is list else [doc])
    ]
    scanned = scan_json_multiline_inferred(spark, small_dir)
    assert dict(scanned.dtypes)["Products"] == "array<string>"
    actual = [row.asDict() for row in scanned.drop("file_id").collect()]
    assert_records_equal(map(summarize, actual), map(summarize, expected))


@pytest.mark.parametrize("products", [3, 20_000])
def test_price_map_type_is_independent_of_product_count(spark, products):
    prices = {f"P{n}": n for n in range(products)}
    orders = inference.read_inferred(
        create_order_files_df(spark, json.dumps({"PriceMap": prices}))
    )
    assert dict(orders.dtypes)["PriceMap"] == "map<string,bigint>"
    assert rows(orders) == [(0, prices, None)]


def test_map_values_preserve_nested_types(spark):
    uploads = create_order_files_df(
        spark, '{"Box": {"a": [1]}}', '{"Box": {"b": [2.5]}}'
    )
    records = inference.read_inferred(uploads, map_fields=["Box"])
    assert rows(records, "Box") == [({"a": [1]},), ({"b": [2.5]},)]


def test_fields_over_typed_field_limit_go_to_overflow_map(spark):
    wide = {f"k{n}": n for n in range(12_000)}
    uploads = create_order_files_df(
        spark, json.dumps([{"Id": 1, "Wide": wide}, {"Id": 2, "Tip": 3}])
    )
    first, second = inference.read_inferred(uploads).orderBy("Id").collect()
    assert (first.Id, json.loads(first._more_fields["Wide"])) == (1, wide)
    assert second == (0, 2, 3, {})
    narrow = inference.read_inferred(uploads, typed_fields=1).where("Id = 2")
    assert rows(narrow) == [(0, 2, {"Tip": "3"})]


def test_auto_detects_mixed_layouts_in_directory(spark, tmp_path):
    (tmp_path / "day 1").mkdir()
    json_lines = "".join(f'{{"OrderID": "L{n}"}}\n' for n in range(50))
    # The first and last lines are deliberately malformed.
    (tmp_path / "day 1" / "log+.json").write_text(f"{{oops\n{json_lines}oops}}")
    assert rows(
        read_order_texts(spark, str(tmp_path)).groupBy("file_name").count()
    ) == [("day 1/log+.json", 52)]
    (tmp_path / "indented.json").write_text('[\n{"OrderID": "A"},\n{"OrderID": "B"}\n]')
    (tmp_path / "short.json").write_text('{"OrderID": "C"}\n[{"OrderID": "D"}]')
    orders = parse_readable_orders(read_order_texts(spark, str(tmp_path)), "body")
    expected = [*"ABCD", *(f"L{n}" for n in range(50))]
    assert sorted(order_id for (order_id,) in rows(orders, "order_id")) == sorted(
        expected
    )


def test_json_lines_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "log.json").write_text('{"OrderID": "A"}\n' * 5000)
    (tmp_path / "indented.json").write_text("{\n}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        texts = read_order_texts(spark, str(tmp_path))
        partition_sizes = (
            texts.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert partition_sizes.sum() == 5001
    assert partition_sizes.max() < 150


def test_typed_values_match_python_reference(spark, fuzzed):
    nodes = []

    def visit(record_key, ancestors, path, array_index, value):
        if value is not None:
            nodes.append(
                (
                    record_key,
                    ancestors,
                    path,
                    array_index,
                    value,
                    plain_json.to_source_text(value),
                )
            )
        if type(value) is tuple:
            for key, member in dict(reversed(value)).items():
                visit(
                    record_key, [*ancestors, path], f"{path}.{key}", array_index, member
                )
        for position, member in enumerate(value) if type(value) is list else ():
            visit(record_key, [*ancestors, path], f"{path}[]", position, member)

    def generate_expected_rows(texts):
        nodes.clear()
        for line_id, text in enumerate(texts):
            objects = plain_json.parse_objects(text)
            if objects is None and text.strip():
                objects = [(("_corrupt_record", text),)]
            for record_no, members in enumerate(objects or []):
                for key, member in dict(reversed(members)).items():
                    visit((line_id, record_no), [], key, None, member)
        by_path = groupby(sorted(nodes, key=lambda node: node[2]), lambda node: node[2])
        types = {
            path: plain_json.infer_type([node[4] for node in group])
            for path, group in by_path
        }
        container_paths = {
            path for path, dtype in types.items() if dtype in ("struct", "array")
        }
        for record_key, ancestors, path, array_index, value, text in nodes:
            if container_paths.issuperset(ancestors) and path not in container_paths:
                by_type = {
                    "string": text,
                    "bigint": value,
                    "double": value,
                    "boolean": value,
                }
                by_type = {
                    dtype: v if dtype == types[path] else None
                    for dtype, v in by_type.items()
                }
                by_type["double"] = by_type["double"] and float(by_type["double"])
                yield *record_key, path, array_index, types[path], *by_type.values()

    product_array_texts = [
        text for text in fuzzed if re.search(r'"Products": \[', text) and text[0] == "{"
    ]
    for texts in (fuzzed, product_array_texts):
        values = inference.explode_typed_values(
            create_order_feed_df(spark, texts).drop("received_at"), "payload"
        )
        assert_records_equal(rows(values), list(generate_expected_rows(texts)))


def test_json_lines_reader_keeps_valid_lines(spark, tmp_path):
    (tmp_path / "log.json").write_text(
        '{"OrderID": "A"}\n\n[{"OrderID": "B"}, {}]\n{"Ord\n'
    )
    orders = read_order_lines(spark, str(tmp_path))
    expected = [("A", False), ("B", False), (None, False), (None, True)]
    assert rows(orders, "order_id", "unreadable") == expected


def test_json_lines_reader_fails_fast_on_multiline_file(spark, tmp_path):
    (tmp_path / "indented.json").write_text(json.dumps([{"OrderID": "A"}], indent=2))
    with pytest.raises(LayoutError, match="indented.json is one JSON document"):
        read_order_lines(spark, str(tmp_path))
    assert rows(read_order_documents(spark, str(tmp_path)), "order_id") == [("A",)]


def test_byte_order_mark_is_ignored(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"OrderID": "A"}', encoding="utf-8-sig")
    for reader in (read_order_documents, read_order_lines):
        assert rows(reader(spark, str(tmp_path)), "order_id") == [("A",)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_exported_orders_round_trip(spark, odd_dir, tmp_path, layout):
    orders = read_orders(spark, odd_dir).select(*ORDER_COLUMNS)
    path = str(tmp_path / "export")
    write_orders_json(orders, path, layout)
    strict_reader = read_order_lines if layout == "line_wise" else read_order_documents
    for reloaded in (read_orders_json(spark, path, layout), strict_reader(spark, path)):
        assert_records_equal(
            map(comparable, rows(reloaded, *ORDER_COLUMNS)),
            map(comparable, rows(orders)),
        )


def test_export_splits_partition_by_document_size(spark, medium_dir, tmp_path):
    orders = read_orders(spark, medium_dir).coalesce(1)
    write_orders_json(orders, str(tmp_path / "export"), "multi_line", document_bytes=1)
    documents = [
        json.loads(file.read_text()) for file in tmp_path.glob("export/part-*")
    ]
    assert len(documents) > 1
    assert sum(map(len, documents)) == orders.count()
