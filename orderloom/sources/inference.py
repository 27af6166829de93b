"""Schema inference for JSON documents, as a table of field paths instead of one very wide struct.

A price map read without a schema becomes a struct with one field per product, so the schema grows
with the data. This module keeps the schema in a DataFrame, the *profile*. Records are returned
either as one row per value, or in typed columns with dynamic-key fields as maps.
"""

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from orderloom.functions.json_spans import ARRAY_ELEMENT, string_value, iter_json_values
from orderloom.functions.json_text import (
    is_blank,
    is_valid_document,
    parse_json_records,
)
from orderloom.functions.money import sum_or_zero
from orderloom.operators.sizing import skew_aware_join
from orderloom.operators.skew import skew_join
from orderloom.workspace import materialize

# Fields with dynamic keys. They are always read as maps, regardless of key count.
MAP_FIELDS = ("PriceMap",)
# Limit on typed fields, including nested ones. The remaining fields go into the overflow map.
MAX_TYPED_FIELDS = 10_000
OVERFLOW_COLUMN = "_more_fields"

_WILDCARD_KEY = "*"
# After each document, a task flushes its counts if it has buffered at least this many entries.
_MAX_BUFFERED_COUNTS = 20_000
_KIND_BY_PYTHON_TYPE = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    tuple: "struct",
}
_SCALAR_TYPES = {"bigint": LongType(), "double": DoubleType(), "boolean": BooleanType()}
_VALUE_ARROW_TYPE = pa.struct(
    {
        "record_pos": pa.int32(),
        "path": pa.list_(pa.string()),
        "element_pos": pa.int32(),
        "kind": pa.string(),
        "text": pa.string(),
    }
)

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def profile_documents(
    uploads: DataFrame, top_level_only: bool = False, map_fields: Sequence[str] = ()
) -> DataFrame:
    """Count the values in valid documents by ``path`` and ``kind``. Records have an empty path.

    With ``top_level_only``, only top-level fields are counted, each once per record.
    The entries of each field in ``map_fields`` are counted together, regardless of key.
    """
    map_paths = {(f".{name}",) for name in map_fields}
    count_values = partial(_count_values, top_level_only=top_level_only, maps=map_paths)
    schema = "path array<string>, kind string, count bigint"
    counts = uploads.select("body").mapInArrow(count_values, schema)
    return counts.groupBy("path", "kind").agg(F.sum("count").alias("count"))


def describe_paths(profile: DataFrame) -> DataFrame:
    """Return the type and counts per ``field_path``, e.g. 'PriceMap.P003' or 'Quantities[]'."""
    is_null = F.col("kind") == "null"
    return (
        profile.filter(F.size("path") > 0)
        .groupBy(_format_field_path("path").alias("field_path"))
        .agg(
            _common_type().alias("data_type"),
            sum_or_zero("count", where=~is_null).alias("value_count"),
            sum_or_zero("count", where=is_null).alias("null_count"),
        )
    )


def read_inferred(
    uploads: DataFrame,
    map_fields: Sequence[str] = MAP_FIELDS,
    typed_fields: int = MAX_TYPED_FIELDS,
) -> DataFrame:
    """Parse valid documents into records with their ``file_id`` and every observed field.

    Columns are sorted alphabetically and use types that fit all records. If there are more than
    ``typed_fields`` fields, the least frequent top-level ones go into ``_more_fields`` as strings.
    """
    profile = profile_documents(uploads, map_fields=map_fields)
    fields = materialize(_infer_field_types(profile, map_fields))
    selected_fields, has_overflow = _select_typed_fields(fields, typed_fields)
    schema = _build_schema(selected_fields)
    body = F.col("body")
    untyped = F.from_json(
        body if has_overflow else F.lit("[]"), "array<map<string, string>>"
    )
    zipped = F.arrays_zip(
        parse_json_records(body, schema).alias("record"), untyped.alias("untyped")
    )
    overflow = F.map_filter("untyped", lambda name, _: ~name.isin(schema.names)).alias(
        OVERFLOW_COLUMN
    )
    records = uploads.select("file_id", F.inline(zipped)).select(
        "file_id", "record.*", overflow
    )
    return records.drop(records.columns[-2])


def explode_typed_values(df: DataFrame, column: str) -> DataFrame:
    """Explode the JSON text in ``column`` into one row per value, cast to its inferred type.

    Each row has ``record_pos``, ``field_path``, ``element_pos`` and the common ``data_type`` of its
    path, with the value in the column named after that type. Paths containing only objects or only
    arrays are flattened; in mixed-type paths, these are kept as raw JSON strings. Nulls and later
    values of a duplicate key are dropped. Invalid documents are returned as ``_corrupt_record``.
    """
    text, passthrough = F.col(column), df.drop(column)
    corrupt_record = F.to_json(F.struct(text.alias("_corrupt_record")))
    valid_json = (
        F.when(is_blank(text), "[]")
        .when(is_valid_document(text), text)
        .otherwise(corrupt_record)
    )
    value_ddl = (
        "record_pos int, path array<string>, element_pos int, kind string, text string"
    )
    schema = StructType([*passthrough.schema, *StructType.fromDDL(value_ddl)])
    documents = df.select(*passthrough.columns, valid_json.alias(column))
    values = materialize(documents.mapInArrow(_explode_value_batches, schema))

    data_type = F.col("data_type")
    return skew_aware_join(
        values, materialize(_infer_leaf_types(values)), "path"
    ).select(
        *passthrough.columns,
        "record_pos",
        "field_path",
        "element_pos",
        data_type,
        *(
            F.when(data_type == name, F.col("text")).cast(name).alias(f"{name}_value")
            for name in ("string", *_SCALAR_TYPES)
        ),
    )


def _infer_leaf_types(values: DataFrame) -> DataFrame:
    """Infer the type of each leaf: a scalar path whose ancestors are all structs or arrays."""
    kinds = materialize(values.select("path", "kind").distinct())
    kinds = kinds.withColumn("field_path", _format_field_path("path"))
    types = kinds.groupBy("field_path").agg(_common_type().alias("data_type"))
    scalar_paths = kinds.join(
        types.filter("data_type NOT IN ('struct', 'array')"), "field_path"
    )
    scalar_paths = materialize(
        scalar_paths.groupBy("path", "field_path", "data_type").agg(
            F.bool_or(F.col("kind").isin("struct", "array")).alias("has_members")
        )
    )
    mixed_paths = materialize(
        scalar_paths.filter("has_members").select(F.col("path").alias("above"))
    )
    prefixes = F.transform("path", lambda _, length: F.slice("path", 1, length))
    ancestors = scalar_paths.select("path", F.explode(prefixes).alias("above")).filter(
        "size(above) > 0"
    )
    excluded_paths = materialize(
        skew_join(ancestors, mixed_paths, "above", "left_semi").select("path")
    )
    return scalar_paths.join(excluded_paths, "path", "left_anti").drop("has_members")


def _format_field_path(path: str) -> Column:
    return F.substr(F.concat_ws("", path), F.lit(2))


def _common_type() -> Column:
    """Build an aggregate expression for the name of the common type of a group's values."""
    kind = F.nullif("kind", F.lit("null"))
    is_numeric = F.bool_and(kind.isin("bigint", "double"))
    is_uniform = F.min(kind) == F.max(kind)
    return (
        F.when(is_uniform, F.min(kind)).when(is_numeric, "double").otherwise("string")
    )


def _infer_field_types(profile: DataFrame, map_fields: Sequence[str]) -> DataFrame:
    """Return the type and count per path, grouping each map's entries under a wildcard key."""
    in_map = F.col("path")[0].isin([f".{name}" for name in map_fields])
    normalized_path = F.transform(
        "path",
        lambda segment, pos: F.when(
            in_map & (pos == 1) & (segment != ARRAY_ELEMENT), _WILDCARD_KEY
        ).otherwise(segment),
    )
    data_type = F.col("data_type")
    is_map = in_map & (F.size("path") == 1) & (data_type == "struct")
    return (
        profile.filter(F.size("path") > 0)
        .groupBy(normalized_path.alias("path"))
        .agg(_common_type().alias("data_type"), F.sum("count").alias("uses"))
        .withColumn("data_type", F.when(is_map, "map").otherwise(data_type))
    )


def _select_typed_fields(fields: DataFrame, limit: int) -> tuple[list[Row], bool]:
    """Return up to ``limit`` paths, and whether any were omitted.

    Top-level fields are selected by descending frequency, each with all of its nested paths.
    """
    if len(field_rows := fields.take(limit + 1)) <= limit:
        return field_rows, False
    top_level_field = F.col("path")[0]
    field_stats = fields.groupBy(top_level_field.alias("top")).agg(
        F.count("*").alias("paths"), F.min_by("uses", F.size("path")).alias("uses")
    )
    ranked = field_stats.filter(F.col("paths") <= limit).orderBy(F.desc("uses"), "top")
    selected, remaining = [], limit
    for segment, path_count, _ in ranked.take(limit):
        if path_count <= remaining:
            selected.append(segment)
            remaining -= path_count
    return fields.filter(top_level_field.isin(selected)).take(limit), True


def _build_schema(fields: list[Row]) -> StructType:
    children = defaultdict(dict)
    for field in fields:
        children[tuple(field.path[:-1])][field.path[-1]] = field.data_type

    def build_type(path: tuple[str, ...], data_type: str | None) -> DataType:
        def build_child_type(segment: str) -> DataType:
            return build_type((*path, segment), children[path].get(segment))

        if data_type == "array":
            return ArrayType(build_child_type(ARRAY_ELEMENT))
        if data_type == "map":
            return MapType(StringType(), build_child_type(_WILDCARD_KEY))
        if data_type == "struct":
            segments = sorted(children[path])
            return StructType(
                [
                    StructField(segment[1:], build_child_type(segment))
                    for segment in segments
                ]
            )
        return _SCALAR_TYPES.get(data_type, StringType())

    return build_type((), "struct")


def _explode_value_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Explode the last column, which must hold valid JSON documents, into one row per value."""

    def iter_values(text: str) -> Iterator[tuple]:
        for (
            record_pos,
            path,
            element_pos,
            kind,
            start,
            end,
            is_shadowed,
        ) in iter_json_values(text):
            if path and kind != "null" and not is_shadowed:
                value_text = (
                    string_value(text[start:end])
                    if kind == "string"
                    else text[start:end]
                )
                yield record_pos, path, element_pos, kind, value_text

    for batch in batches:
        for start in range(0, len(batch), 512):
            *passthrough, texts = batch.slice(start, 512).columns
            values = pa.array(
                [list(iter_values(text)) for text in texts.to_pylist()],
                pa.list_(_VALUE_ARROW_TYPE),
            )
            repeated_columns = [
                column.take(values.value_parent_indices()) for column in passthrough
            ]
            names = [
                *batch.schema.names[:-1],
                *(field.name for field in _VALUE_ARROW_TYPE),
            ]
            yield pa.record_batch(
                [*repeated_columns, *values.flatten().flatten()], names
            )


def _parse_records(text: str) -> list[tuple]:
    """Parse JSON objects as tuples to preserve duplicate keys. Return an empty list if invalid."""
    try:
        document = json.loads(
            text, object_pairs_hook=tuple, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return []
    records = document if type(document) is list else [document]
    return records if all(type(record) is tuple for record in records) else []


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")


def _count_values(
    batches: Iterator[pa.RecordBatch],
    top_level_only: bool,
    maps: Collection[tuple[str, ...]] = (),
) -> Iterator[pa.RecordBatch]:
    """Count values by path and kind at any depth, validating each document in the same parse."""
    counts = Counter()
    for batch in batches:
        for body in batch.column(0):
            records = _parse_records(body.as_py() or "")
            if top_level_only:
                records = [tuple(dict(record).items()) for record in records]
            stack = [((), records)]
            while stack:
                path, values = stack.pop()
                for kind, count in Counter(map(_infer_kind, values)).items():
                    counts[path, kind] += count
                if not (path and top_level_only):
                    children = _group_child_values(values, is_map=path in maps)
                    stack += [
                        ((*path, segment), child_values)
                        for segment, child_values in children.items()
                    ]
            if len(counts) >= _MAX_BUFFERED_COUNTS:
                yield _counts_to_record_batch(counts)
                counts.clear()
    if counts:
        yield _counts_to_record_batch(counts)


def _counts_to_record_batch(counts: Counter) -> pa.RecordBatch:
    # A JSON key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
    paths = [
        [segment.encode(errors="replace") for segment in path] for path, _ in counts
    ]
    return pa.record_batch(
        {
            "path": pa.array(paths, pa.list_(pa.string())),
            "kind": [kind for _, kind in counts],
            "count": list(counts.values()),
        }
    )


def _group_child_values(values: list, is_map: bool) -> dict[str, list]:
    """Group the children of the objects and arrays in ``values`` by path segment."""
    children = defaultdict(list)
    for value in values:
        if type(value) is tuple:
            for key, child in value:
                children[_WILDCARD_KEY if is_map else f".{key}"].append(child)
        elif type(value) is list:
            children[ARRAY_ELEMENT] += value
    return children


def _infer_kind(value: object) -> str:
    if type(value) is int and -(2**63) <= value < 2**63:
        return "bigint"
    return _KIND_BY_PYTHON_TYPE.get(type(value), "double")
