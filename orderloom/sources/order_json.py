"""Readers for order JSON with the declared schema, as whole-file documents or JSON Lines."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.csv_text import is_filled, text_lines
from orderloom.functions.json_text import (
    recover_order_texts,
    is_blank,
    is_valid_document,
    parse_json_orders,
)
from orderloom.functions.nested import deduplicate_map_keys
from orderloom.operators.skew import skew_join, ensure_min_partitions
from orderloom.schemas import ORDER_COLUMNS, ORDER_FIELDS, ORDER_JSON_SCHEMA
from orderloom.sources.uploads import is_archive, read_uploads, scan_files
from orderloom.workspace import get_size_bytes

FileFilter = Callable[[DataFrame], DataFrame]


class LayoutError(ValueError):
    """Raised on an attempt to read a multi-line JSON document as JSON Lines."""


def parse_orders(
    df: DataFrame, column: str, keep_repeated_keys: bool = False
) -> DataFrame:
    """Explode the JSON text in ``column`` into one row per order, with an ``unreadable`` flag.

    Valid input is an order object or an array of them. Blank input produces no rows, and anything
    else produces one flagged row with null order columns. Price map keys are deduplicated, keeping
    the first entry, unless ``keep_repeated_keys`` is set. Supports streaming DataFrames.
    """
    parsed = parse_or_reject(df, column, keep_repeated_keys)
    return parsed.withColumn("unreadable", F.isnotnull("rejected_text")).drop(
        "rejected_text"
    )


def parse_or_reject(
    df: DataFrame, column: str, keep_repeated_keys: bool = False
) -> DataFrame:
    """Parse like ``parse_orders``, but return the raw ``rejected_text`` instead of a flag."""
    text, parsed = F.col(column), F.col("_orders")
    rejected_text = F.when(parsed.isNull() & ~is_blank(text), text).alias(
        "rejected_text"
    )
    placeholder = F.when(
        F.isnotnull("rejected_text"), F.array(F.lit(None).cast(ORDER_JSON_SCHEMA))
    )
    # The first explode blocks predicate pushdown, which would make later filters reparse the JSON.
    return (
        df.withColumn("_orders", F.explode(F.array(parse_json_orders(text))))
        .select("*", rejected_text)
        .drop(column)
        .withColumn("_order", F.explode(F.coalesce(parsed, placeholder)))
        .select("*", *order_columns(F.col("_order"), keep_repeated_keys))
        .drop("_orders", "_order")
    )


def get_rejected_input(parsed: DataFrame) -> DataFrame:
    """Return the input rejected by ``parse_or_reject``, with its source file.

    ``whole_file`` is true if the file produced no orders.
    """
    is_order = F.isnull("rejected_text")
    file_keys = ["file_id", "file_name"]
    files = parsed.groupBy(file_keys).agg((~F.bool_or(is_order)).alias("whole_file"))
    return skew_join(
        parsed.filter(~is_order).select(*file_keys, "rejected_text"), files, file_keys
    )


def order_columns(order: Column, keep_repeated_keys: bool = False) -> list[Column]:
    """Return the fields of a parsed JSON order, aliased to this library's column names."""
    fields = {name: order[json_name] for json_name, name, _ in ORDER_FIELDS}
    if not keep_repeated_keys:
        fields["price_map"] = deduplicate_map_keys(fields["price_map"])
    return [field.alias(name) for name, field in fields.items()]


def parse_readable_orders(df: DataFrame, column: str) -> DataFrame:
    """Parse like ``parse_orders``, but drop malformed input."""
    return parse_orders(df, column).filter(~F.col("unreadable")).drop("unreadable")


def recover_intact_orders(uploads: DataFrame) -> DataFrame:
    """Recover intact orders from malformed uploads, with their zero-based ``order_no`` in the file.

    A truncated file yields the orders before the truncation; a file with a corrupt section yields
    those before and after it. Valid files are skipped, so the result can be unioned with their orders.
    """
    body = F.col("body")
    elements = F.posexplode(recover_order_texts(F.when(~is_valid_document(body), body)))
    fragments = uploads.select("*", elements.alias("order_no", "element")).drop("body")
    return parse_readable_orders(fragments, "element")


def read_order_texts(
    spark: SparkSession,
    paths: str | Sequence[str],
    whole_files: bool = False,
    file_filter: FileFilter = lambda files: files,
) -> DataFrame:
    """Read order JSON of any layout as upload rows whose ``body`` is a document or a line.

    A file containing exactly one object or array of objects becomes one row. Other files are split
    into lines, unless ``whole_files`` is set. A path may point to plain files, an upload archive,
    or a Parquet table of feed lines, which is treated as one JSON Lines file. ``file_filter`` can
    exclude files by ``file_id`` before any parsing.
    """
    paths = [paths] if isinstance(paths, str) else paths
    dfs = (_read_texts(spark, path, whole_files, file_filter) for path in paths)
    return reduce(DataFrame.unionByName, dfs)


def split_unreadable_documents(uploads: DataFrame) -> DataFrame:
    """Explode each ``body`` that is not a valid document into its non-blank lines."""
    body = F.col("body")
    texts = F.when(is_valid_document(body), F.array(body)).otherwise(text_lines(body))
    return uploads.withColumn("body", F.explode(texts))


def find_multiline_files(lines: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``file_bytes`` of likely multi-line documents in a line scan.

    There are no false negatives: in a multi-line document, the first line, the last line and at
    least one of any two consecutive lines are invalid on their own.
    """
    line = F.trim("body", F.lit(" \t"))
    flagged_lines = lines.filter(is_filled(line)).withColumn("bad", _is_bad_line(line))
    is_bad = F.col("bad")
    is_mostly_bad = 2 * F.count_if(is_bad) > F.greatest(F.count("*"), F.lit(2))
    has_open_bracket = F.bool_or(is_bad & F.left(line, F.lit(1)).isin("[", "{"))
    has_close_bracket = F.bool_or(is_bad & F.right(line, F.lit(1)).isin("]", "}"))
    files = flagged_lines.groupBy("file_name", "file_bytes").agg(
        (is_mostly_bad & has_open_bracket & has_close_bracket).alias("is")
    )
    return files.filter(F.col("is")).drop("is")


def read_order_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read orders from files that each contain one JSON document, pretty-printed or single-line."""
    return parse_readable_orders(read_uploads(spark, path), "body").select(
        *ORDER_COLUMNS
    )


def read_order_lines(
    spark: SparkSession, path: str, check_layout: bool = True
) -> DataFrame:
    """Read plain files with an order, or an array of orders, on each line; see ``parse_orders``.

    Files of any size are split across tasks. Disable ``check_layout`` for a trusted source to
    avoid an extra scan.

    Raises:
        LayoutError: If a file is a pretty-printed document whose lines cannot be parsed separately.
    """
    lines = scan_files(spark, path)
    if check_layout and (multiline_file := find_multiline_files(lines).first()):
        raise LayoutError(
            f"{multiline_file.file_name} is one JSON document spread over several lines, so a line-wise "
            "read would lose its orders. Read it with read_order_documents instead."
        )
    return parse_orders(lines.select("body"), "body")


def with_layout(uploads: DataFrame) -> DataFrame:
    """Add each file's ``layout`` and its counts of non-blank ``text_lines`` and ``bad_lines``.

    A bad line is not a valid document on its own. The layout is 'empty' with no lines, 'line_wise'
    with no bad lines, 'multi_line' if only the whole body is valid, and 'broken' otherwise.
    """
    counts = {
        "text_lines": F.size("_lines").cast("bigint"),
        "bad_lines": F.size(F.filter("_lines", _is_bad_line)).cast("bigint"),
    }
    layout = (
        F.when(F.col("text_lines") == 0, "empty")
        .when(F.col("bad_lines") == 0, "line_wise")
        .when(is_valid_document(F.col("body")), "multi_line")
        .otherwise("broken")
    )
    uploads_with_lines = uploads.withColumn("_lines", text_lines(F.col("body")))
    return (
        uploads_with_lines.withColumns(counts)
        .withColumn("layout", layout)
        .drop("_lines")
    )


def _read_texts(
    spark: SparkSession, path: str, whole_files: bool, file_filter: FileFilter
) -> DataFrame:
    if whole_files:
        return file_filter(read_uploads(spark, path))
    if not is_archive(path):
        return _read_plain_file_texts(spark, path, file_filter)
    if "payload" in (table := spark.read.parquet(path)).columns:
        # The ID hashes the size, so a feed that has grown is a new upload with the same name.
        file_id = F.xxhash64(F.lit(path), F.lit(get_size_bytes(spark, path))).alias(
            "file_id"
        )
        file_name = F.lit(path.rstrip("/").rpartition("/")[2]).alias("file_name")
        body = F.col("payload").alias("body")
        return file_filter(
            ensure_min_partitions(table).select(file_id, file_name, "received_at", body)
        )
    return split_unreadable_documents(file_filter(read_uploads(spark, path)))


def _read_plain_file_texts(
    spark: SparkSession, path: str, file_filter: FileFilter
) -> DataFrame:
    """Read plain files whole up to the size of the largest multi-line document, otherwise by line.

    That size bounds the text a task holds in memory. If there are no multi-line documents, no file
    is loaded whole.
    """
    lines = file_filter(ensure_min_partitions(scan_files(spark, path)))
    file_bytes = F.col("file_bytes")
    max_document_bytes = (
        find_multiline_files(lines).agg(F.max(file_bytes)).first()[0] or 0
    )
    small_file_texts = split_unreadable_documents(
        file_filter(
            scan_files(spark, path, whole=True).filter(file_bytes <= max_document_bytes)
        )
    )
    large_file_lines = lines.filter(
        (file_bytes > max_document_bytes) & is_filled(F.col("body"))
    )
    return small_file_texts.unionByName(large_file_lines).drop("file_bytes", "block")


def _is_bad_line(line: Column) -> Column:
    # Most lines of a pretty-printed file fail the cheap bracket check, avoiding a parser error each.
    trimmed = F.trim(line, F.lit(" \t"))
    return ~((trimmed.like("{%}") | trimmed.like("[%]")) & is_valid_document(line))
