"""Reference parser for order JSON, using only the standard library, to verify Spark's results."""

import json
from collections import defaultdict


class Decimal(str):
    """The source text of a JSON number with a fraction or exponent."""


def _reject_constant(constant):
    raise ValueError(constant)


def parse_objects(text):
    """Parse a JSON object or array of objects into a list of member tuples; otherwise return None."""
    try:
        value = _DECODER.decode(text or "")
    except ValueError:
        return None
    objects = value if type(value) is list else [value]
    return objects if all(type(obj) is tuple for obj in objects) else None


def to_source_text(value):
    """Return a parsed value's JSON source text, leaving strings and None unchanged."""
    if type(value) in (tuple, list):
        return _SOURCE_TEXTS[id(value)][1]
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _record_source_text(parse):
    def wrapper(text_and_offset, *args):
        (text, start), (value, end) = text_and_offset, parse(text_and_offset, *args)
        _SOURCE_TEXTS[id(value)] = value, text[start - 1 : end]
        return value, end

    return wrapper


# Use the standard decoder's pure Python scanner to record each array's and object's source text.
_SOURCE_TEXTS = {}
_DECODER = json.JSONDecoder(
    object_pairs_hook=tuple, parse_float=Decimal, parse_constant=_reject_constant
)
_DECODER.parse_object = _record_source_text(_DECODER.parse_object)
_DECODER.parse_array = _record_source_text(_DECODER.parse_array)
_DECODER.scan_once = json.scanner.py_make_scanner(_DECODER)


def apply_order_schema(members):
    """Convert an object to the order schema and return ``(fields, has_type_mismatch)``."""

    def all_int32_or_null(values):
        return all(
            v is None or type(v) is int and -(2**31) <= v < 2**31 for v in values
        )

    fields = dict(members)
    raw_values = [fields.get(name) for name in ("Products", "Quantities", "PriceMap")]
    products, quantities, prices = raw_values
    typed_values = [
        (
            [to_source_text(product) for product in products]
            if type(products) is list
            else None
        ),
        (
            quantities
            if type(quantities) is list and all_int32_or_null(quantities)
            else None
        ),
        (
            dict(reversed(prices))
            if type(prices) is tuple and all_int32_or_null(v for _, v in prices)
            else None
        ),
    ]
    order_id, customer_id, order_date = (
        to_source_text(fields.get(name))
        for name in ("OrderID", "CustomerID", "OrderDate")
    )
    return (order_id, customer_id, *typed_values, order_date), typed_values.count(
        None
    ) > raw_values.count(None)


def profile_field_paths(texts):
    """Return ``(path, type, non_null_count, null_count)`` per field path, skipping invalid texts."""
    values_by_path = defaultdict(list)

    def visit(path, value):
        values_by_path[path].append(value)
        if type(value) is tuple:
            for key, member in value:
                visit(f"{path}.{key}", member)
        if type(value) is list:
            for element in value:
                visit(f"{path}[]", element)

    for text in texts:
        for members in parse_objects(text) or []:
            for key, member in members:
                visit(key, member)
    return [
        (path, infer_type(values), len(values) - values.count(None), values.count(None))
        for path, values in values_by_path.items()
    ]


def infer_type(values):
    non_null_values = [value for value in values if value is not None]
    types = {type(value) for value in non_null_values}
    if types == {int} and all(-(2**63) <= value < 2**63 for value in non_null_values):
        return "bigint"
    if types and types <= {int, Decimal}:
        return "double"
    spark_types = {list: "array", tuple: "struct", bool: "boolean"}
    return spark_types.get(types.pop(), "string") if len(types) == 1 else "string"
