"""Column expressions for parsing and validating raw JSON text.

A *valid document* is exactly one well-formed JSON object or one array of objects. This module
works around two ways in which Spark's parser is more lenient:

* It ignores trailing content after the first value. To detect this, a *sentinel* derived from the
  text's hash is appended. It parses as the second element only if the text was one complete value.
* It reports a syntax error inside a declared field the same way as a type mismatch. To tell them
  apart, text that reports an error is parsed again with a schema containing only the sentinel.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from orderloom.functions.json_spans import ARRAY_ELEMENT, recover_records, quote_values
from orderloom.functions.nested import bind
from orderloom.schemas import ORDER_JSON_SCHEMA

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"
_ERROR_FIELD = "_error"

_STRING_FIELD_PATHS = {
    (".OrderID",),
    (".CustomerID",),
    (".OrderDate",),
    (".Products", ARRAY_ELEMENT),
}
# Matches the start of a value the parser would reformat: a container, a decimal or negative zero.
_LOSSY_VALUE_PATTERN = r"(?:[\[{]|-0|-?\d++[.eE])"
_LOSSLESS_ELEMENTS_PATTERN = (
    r'(?:(?:"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++|true|false|null)\s*+,\s*+)*+'
)
_LOSSY_STRING_FIELD_PATTERN = (
    rf'"(?:(?:OrderID|CustomerID|OrderDate)"\s*+:\s*+|Products"\s*+:\s*+\[\s*+{_LOSSLESS_ELEMENTS_PATTERN})'
    + _LOSSY_VALUE_PATTERN
)


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def is_valid_document(text: Column) -> Column:
    """Check for exactly one JSON object or array of objects, without materializing its values."""
    schema = f"array<array<struct<{_SENTINEL_FIELD}: string>>>"
    parsed = F.from_json(
        _append_sentinel(text, text, _SENTINEL_FIELD), schema, _STRICT_JSON_OPTIONS
    )
    return bind(parsed, lambda values: _is_fully_parsed(values, text, _SENTINEL_FIELD))


def parse_order_document(text: Column) -> Column:
    """Parse a document into a struct of ``orders`` and ``ill_typed``, or null if invalid.

    ``orders`` is an array in the declared schema. Missing or mistyped fields become null without
    affecting the order's other fields. ``ill_typed`` is true if any field had a type mismatch.
    """
    return _parse_with_sentinel(
        _quote_string_fields(text), text, ORDER_JSON_SCHEMA, "OrderID"
    )


def parse_json_orders(text: Column) -> Column:
    """Parse a document into an array of orders in the declared schema, or null if invalid."""
    return parse_order_document(text)["orders"]


def parse_json_records(text: Column, schema: StructType) -> Column:
    """Like ``parse_json_orders`` for any schema. Ignore each record's trailing sentinel field."""
    schema_with_sentinel = StructType(
        [*schema, StructField(_SENTINEL_FIELD, StringType())]
    )
    return _parse_with_sentinel(text, text, schema_with_sentinel, _SENTINEL_FIELD)[
        "orders"
    ]


def recover_order_texts(text: Column) -> Column:
    """Extract the text of each intact order from malformed JSON, with null for each corrupt one."""
    fields = ORDER_JSON_SCHEMA.names

    @F.arrow_udf("array<string>")
    def recover(texts: pa.Array) -> pa.Array:
        recovered = [
            list(recover_records(doc or "", fields)) for doc in texts.to_pylist()
        ]
        return pa.array(recovered, pa.list_(pa.string()))

    return recover(text)


def _parse_with_sentinel(
    content: Column, text: Column, record_schema: StructType, sentinel_field: str
) -> Column:
    schema = StructType().add("values", ArrayType(ArrayType(record_schema)))
    parsed = F.from_json(
        F.concat(
            F.lit('{"values":'),
            _append_sentinel(content, text, sentinel_field),
            F.lit("}"),
        ),
        schema.add(_ERROR_FIELD, StringType()),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _ERROR_FIELD},
    )

    def unwrap(result: Column) -> Column:
        values = result["values"]
        has_error = result[_ERROR_FIELD].isNotNull()
        is_valid = F.when(has_error, is_valid_document(text)).otherwise(
            _is_fully_parsed(values, text, sentinel_field)
        )
        document = F.struct(
            F.get(values, 0).alias("orders"), has_error.alias("ill_typed")
        )
        return F.when(is_valid, document)

    return bind(parsed, unwrap)


def _sentinel_value(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _append_sentinel(content: Column, text: Column, field: str) -> Column:
    """Build ``[[records], [sentinel]]`` from ``content``, a possibly rewritten form of ``text``."""
    is_object = _is_object(text)
    return F.concat(
        F.when(is_object, "[[").otherwise("["),
        content,
        F.when(is_object, "],").otherwise(","),
        F.lit(f'[{{"{field}":"'),
        _sentinel_value(text),
        F.lit('"}]]'),
    )


def _is_fully_parsed(values: Column, text: Column, field: str) -> Column:
    objects = F.get(values, 0)
    has_sentinel = F.get(F.get(values, 1), 0)[field] == _sentinel_value(text)
    is_single_value = (F.array_size(objects) == 1) | ~_is_object(text)
    return (has_sentinel & is_single_value & F.forall(objects, F.isnotnull)).eqNullSafe(
        True
    )


def _is_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def _quote_string_fields(text: Column) -> Column:
    """Quote ids such as ``10000574.0``, which the parser would reformat as ``1.0000574E7``.

    Only the rare documents containing such a value are passed to the Python UDF.
    """

    @F.arrow_udf("string")
    def quote(texts: pa.Array) -> pa.Array:
        quoted = [
            doc and quote_values(doc, _STRING_FIELD_PATHS) for doc in texts.to_pylist()
        ]
        return pa.array(quoted, pa.string())

    needs_quoting = text.rlike(_LOSSY_STRING_FIELD_PATTERN) & is_valid_document(text)
    return F.coalesce(quote(F.when(needs_quoting, text)), text)
