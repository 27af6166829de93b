"""Readers for CSV files with a header, using the declared catalog schema or inferred types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import csv_text
from orderloom.functions.csv_text import (
    infer_cell_type_index,
    cells,
    type_name_from_index,
)
from orderloom.operators.dedup import keep_first
from orderloom.operators.skew import skew_join
from orderloom.schemas import PRODUCT_FIELDS
from orderloom.sources.inference import OVERFLOW_COLUMN, MAX_TYPED_FIELDS
from orderloom.sources.uploads import is_archive, read_uploads, scan_files
from orderloom.workspace import materialize


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog CSV files by header name. All columns are strings, so IDs keep leading zeros.

    Plain files use Spark's CSV source and must have matching headers. Large files are split across
    tasks, unless a quoted cell contains a line break.
    """
    if is_archive(path):
        return parse_products(read_uploads(spark, path)).drop("file_id")
    reader = spark.read.options(
        recursiveFileLookup=True, multiLine=_has_multiline_records(spark, path)
    )
    raw_products = reader.csv(path, header=True, escape='"', enforceSchema=False)
    return raw_products.select(
        *(F.col(header).alias(name) for header, name in PRODUCT_FIELDS)
    )


def read_csv_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files into the upload schema expected by this module's functions.

    Plain files with one record per line are split across tasks regardless of size: each record
    becomes its own row, with the file's ID and with the file's header prepended.
    """
    if is_archive(path) or _has_multiline_records(spark, path):
        return read_uploads(spark, path)
    line_position = F.struct("block", F.monotonically_increasing_id())
    indexed_lines = scan_files(spark, path).withColumn("place", line_position)
    lines = materialize(indexed_lines.filter(csv_text.is_filled(F.col("body"))))
    first_lines = keep_first(lines, ["file_id"], [F.col("place")])
    headers = first_lines.select("file_id", F.struct("place", "body").alias("header"))
    record = F.when(F.col("place") != F.col("header.place"), F.col("body"))
    body = F.concat_ws("\n", "header.body", record).alias("body")
    return skew_join(lines, headers, "file_id").select(
        "file_id", "file_name", "received_at", body
    )


def parse_products(uploads: DataFrame) -> DataFrame:
    """Parse uploaded catalog CSV files into product records with their ``file_id``."""
    return _parse_records(uploads).select(
        "file_id",
        *(_get_cell_by_header(header).alias(name) for header, name in PRODUCT_FIELDS),
    )


def parse_signups(uploads: DataFrame) -> DataFrame:
    """Parse uploaded sign-up lists into records with their file's ``received_at`` timestamp.

    Spreadsheets may zero-pad an ID or append ``.0``. Both are stripped to build ``customer_id``,
    which is null unless the ID is a whole number.
    """
    digits = F.regexp_extract(_get_cell_by_header("id"), r"\A0*([0-9]+)(?:\.0+)?\z", 1)
    return _parse_records(uploads).select(
        F.when(digits != "", F.concat(F.lit("C"), digits)).alias("customer_id"),
        _get_cell_by_header("name").alias("shopper_name"),
        _get_cell_by_header("location").alias("shopper_location"),
        "received_at",
    )


def profile_columns(uploads: DataFrame) -> DataFrame:
    """Compute the record count, non-null count and widest type index per file and column."""
    cell = F.get("cells", F.col("column_pos"))
    return (
        _parse_records(uploads, keep_empty=True)
        .select(
            "file_id",
            "cells",
            F.posexplode("header").alias("column_pos", "column_name"),
        )
        .groupBy("file_id", "column_pos", "column_name")
        .agg(
            F.count("cells").alias("record_count"),
            F.count(cell).alias("filled_count"),
            F.max(infer_cell_type_index(cell)).alias("width"),
        )
    )


def infer_overall_types(profile: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all files, and the non-null count, per column name."""
    return profile.groupBy("column_name").agg(
        type_name_from_index(F.max("width")).alias("overall_type"),
        F.sum("filled_count").alias("filled_count"),
        F.min("column_pos").alias("column_pos"),
    )


def detect_type_drift(uploads: DataFrame) -> DataFrame:
    """Return each column's per-file ``file_type`` alongside its ``overall_type`` across files."""
    profile = materialize(profile_columns(uploads))
    overall_types = infer_overall_types(profile).select("column_name", "overall_type")
    return skew_join(
        profile, overall_types, "column_name", "left", nulls_match=True
    ).select(
        "file_id",
        "column_pos",
        "column_name",
        "record_count",
        "filled_count",
        type_name_from_index(F.col("width")).alias("file_type"),
        "overall_type",
    )


def parse_typed_records(
    uploads: DataFrame,
    profile: DataFrame | None = None,
    typed_fields: int = MAX_TYPED_FIELDS,
) -> DataFrame:
    """Parse all files into one DataFrame, casting each named column to its overall type.

    If there are more than ``typed_fields`` columns, the sparsest go into the ``_more_fields`` map.
    Pass a precomputed ``profile`` of the files to skip the inference pass.
    """
    types = infer_overall_types(
        profile_columns(uploads) if profile is None else profile
    )
    named_columns = types.filter(F.col("column_name").isNotNull())
    top_columns = named_columns.orderBy(F.desc("filled_count"), "column_name").take(
        typed_fields + 1
    )
    columns = sorted(
        top_columns[:typed_fields], key=lambda row: (row.column_pos, row.column_name)
    )
    overflow = F.lit(None).cast("map<string, string>")
    if len(top_columns) > typed_fields:
        typed_names = F.lit([column.column_name for column in columns])
        overflow_names = F.array_except(F.array_compact("header"), typed_names)
        overflow = F.map_from_arrays(
            overflow_names, F.transform(overflow_names, _get_cell_by_header)
        )
    return _parse_records(uploads).select(
        *(
            _get_cell_by_header(column.column_name)
            .cast(column.overall_type)
            .alias(column.column_name)
            for column in columns
        ),
        overflow.alias(OVERFLOW_COLUMN),
    )


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    return (
        not scan_files(spark, path)
        .filter(csv_text.has_unclosed_quote(F.col("body")))
        .isEmpty()
    )


def _parse_records(uploads: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse uploads into one row per record, with ``header`` and ``cells`` arrays.

    With ``keep_empty``, a header-only file produces one row with null ``cells``.
    """
    explode = F.explode_outer if keep_empty else F.explode
    lines = F.col("lines")
    return (
        uploads.withColumn("lines", csv_text.split_csv_records(F.col("body")))
        .withColumn("header", cells(F.get(lines, 0)))
        .withColumn("line", explode(F.slice(lines, 2, F.size(lines))))
        .withColumn("cells", cells(F.col("line")))
        .drop("body", "lines", "line")
    )


def _get_cell_by_header(name: Column | str) -> Column:
    return F.get("cells", (F.array_position("header", name) - 1).cast("int"))
