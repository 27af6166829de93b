"""Read uploaded files as rows of ``file_id, file_name, received_at, body``.

Every job that takes a path accepts two upload formats: plain files, or an *archive*, a Parquet
table of these rows whose path ends in ``.parquet``. An archive avoids the overhead of listing and
opening millions of small files.
"""

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orderloom.operators.skew import ensure_min_partitions
from orderloom.schemas import UPLOAD_SCHEMA
from orderloom.workspace import path_depth

_BYTE_ORDER_MARK = "\ufeff"
# By default Spark skips files a week older than the newest, such as a moved or copied backlog.
_MAX_FILE_AGE = "365000d"


def is_archive(path: str) -> bool:
    """Return whether the path refers to a Parquet archive of uploads rather than plain files."""
    return path.rstrip("/").endswith(".parquet")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive, or a file, folder or glob of text files, with one row per file.

    For plain files, ``file_name`` is the path relative to the input folder.
    """
    return ensure_min_partitions(_load_uploads(spark.read, path))


def scan_files(spark: SparkSession, path: str, whole: bool = False) -> DataFrame:
    """Read plain files with their ``file_bytes``, one row per line, or per file if ``whole``.

    Line mode splits files of any size across tasks; ``block`` is the start offset of a row's split.
    """
    return _load_plain_files(spark.read, path, whole)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that ingests every new file, regardless of its modification time.

    This requires tracking every file name seen. Limit that state by delivering uploads as archives
    and writing many rows per Parquet file.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )


def read_upload_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the uploads that arrive in ``folder``, in the same format as ``read_uploads``."""
    return _load_uploads(create_file_stream_reader(spark, files_per_batch), folder)


def _load_uploads(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    if is_archive(path):
        return reader.schema(UPLOAD_SCHEMA).parquet(path)
    return _load_plain_files(reader, path, whole=True).drop("file_bytes", "block")


def _load_plain_files(
    reader: DataFrameReader | DataStreamReader, path: str, whole: bool
) -> DataFrame:
    text_df = reader.text(path, wholetext=whole, recursiveFileLookup=True)
    root = re.sub(r"[^/]*[*?\[{].*", "", path) or "."
    relative_path_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{path_depth(text_df.sparkSession, root)}}}/(.+)"
    metadata = F.col("_metadata")
    file_name = F.regexp_extract(metadata["file_path"], relative_path_pattern, 1)
    file_name = F.when(file_name != "", file_name).otherwise(
        F.substring_index(metadata["file_path"], "/", -1)
    )
    return text_df.select(
        F.xxhash64(metadata["file_path"], metadata["file_modification_time"]).alias(
            "file_id"
        ),
        F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        metadata["file_modification_time"].cast("timestamp_ntz").alias("received_at"),
        F.ltrim("value", F.lit(_BYTE_ORDER_MARK)).alias("body"),
        metadata["file_size"].alias("file_bytes"),
        metadata["file_block_start"].alias("block"),
    )
