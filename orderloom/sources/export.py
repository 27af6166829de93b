"""Exporting orders as JSON files, one order per line or one pretty-printed array per file."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.schemas import ORDER_COLUMNS, ORDER_JSON_SCHEMA

LAYOUTS = ("line_wise", "multi_line")


def write_orders_json(
    orders: DataFrame, path: str, layout: str, document_bytes: int = 32 * 1024**2
) -> None:
    """Write orders as JSON to a new directory, without a shuffle.

    Multi-line files are not splittable on read, so each task rolls over to a new file once the
    current one reaches about ``document_bytes``.
    """
    records = orders.select(*ORDER_COLUMNS).toDF(*ORDER_JSON_SCHEMA.names)
    if not _is_multi_line(layout):
        records.write.json(path, ignoreNullFields=False)
        return

    def build_document(json_objects: list[str]) -> pa.RecordBatch:
        array_body = ",\n".join(json_objects).replace("\n", "\n  ")
        return pa.record_batch({"value": [f"[\n  {array_body}\n]"]})

    def iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer += batch.column(0).to_pylist()
            buffered_bytes += batch.nbytes
            if buffered_bytes >= document_bytes:
                yield build_document(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield build_document(buffer)

    pretty_json = F.to_json(
        F.struct("*"), {"pretty": "true", "ignoreNullFields": "false"}
    )
    documents = records.select(pretty_json).mapInArrow(iter_documents, "value string")
    documents.write.option("maxRecordsPerFile", 1).text(path)


def read_orders_json(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read exported orders with Spark's built-in JSON source, failing on any malformed record."""
    records = spark.read.json(
        path, ORDER_JSON_SCHEMA, multiLine=_is_multi_line(layout), mode="FAILFAST"
    )
    return records.toDF(*ORDER_COLUMNS)


def _is_multi_line(layout: str) -> bool:
    if layout not in LAYOUTS:
        raise ValueError(
            f"Unknown layout {layout!r}; choose from {', '.join(LAYOUTS)}."
        )
    return layout == "multi_line"
