"""Shared cluster storage for truncating lineage and holding scratch tables.

Nothing here is stored on executors, so losing an executor only loses its running tasks.
"""

import io
import tempfile
import uuid
import zipfile
from contextlib import closing
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_contexts_with_library: WeakSet = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_temp_folder()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so it can be read repeatedly without recomputation.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner its actual
    size, so it is broadcast only if it really is small and never because of a bad estimate.
    """
    folder = create_scratch_folder(df.sparkSession, "step")
    table = write_new_table(df, f"{folder}/rows")
    _scratch_tables[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables from `materialize`, which must no longer be in use; ignore other DataFrames."""
    for table in tables:
        if folder := _scratch_tables.pop(table, None):
            file_system, path = _resolve_hadoop_path(table.sparkSession, folder)
            file_system.delete(path, True)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python tasks can import it on executors that lack it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    zip_path = (
        f"{create_scratch_folder(spark, 'code')}/{package.name}-{uuid.uuid4().hex}.zip"
    )
    create_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)


def write_new_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as a Parquet table that must not exist yet, and return that table."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's sorted entry names on any Hadoop file system; empty if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def path_depth(spark: SparkSession, location: str) -> int:
    """Return the number of path components from the file system root to ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).depth()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_file(spark: SparkSession, file_path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def create_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file that must not exist yet."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def create_marker(spark: SparkSession, file_path: str) -> None:
    """Create an empty marker file. This is atomic, even on object stores."""
    create_file(spark, file_path, b"")


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="orderloom-")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
