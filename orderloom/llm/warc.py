"""Read and write Zstandard-compressed web archives (``.warc.zst``).

An archive may begin with a skippable frame containing an optionally compressed dictionary,
followed by one frame per record. Archives are streamed frame by frame through Arrow file
systems: local or mounted directories, HDFS, S3, GCS and Azure. Large archives are split at frame
boundaries, located from the frame headers without decompression, and read in parallel.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    Batches,
    iter_batch_rows,
    map_batches,
    make_batch_mapper,
)
from orderloom.operators.skew import repartition_for_fan_out, skew_join
from orderloom.workspace import create_marker, list_names, materialize, release

# Magic numbers for data frames, the first skippable frame type, and dictionary frames.
DATA_FRAME = 0xFD2FB528
SKIPPABLE_FRAME = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DATA_MAGIC = struct.pack("<I", DATA_FRAME)
_BLANK_LINE = b"\r\n\r\n"
_DATE_PATTERN = r"^\d{4}(-\d\d){0,2}(T[\d:.]{5,}(Z|[+-][\d:]{5}))?$"
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 13
_SPLIT_SCHEMA = "path string, start long, stop long, dictionary_at long"
_WHOLE_FILE_SPLIT_EXPRS = (
    "path",
    "0L AS start",
    "length AS stop",
    "bigint(NULL) AS dictionary_at",
)
_FRAME_SCHEMA = """archive string, offset long, length long, version string, headers map<string, string>,
    block_bytes long, http_head string, payload binary, digest string, problem string"""


def read_warc(
    spark: SparkSession, path: str, streamed: bool = True, split_bytes: int = 128 << 20
) -> DataFrame:
    """Read ``*.warc.zst`` files from a file path, directory or glob, one row per record.

    ``archive``, ``offset`` and ``length`` locate the record's frame. ``headers`` has lowercase keys.
    ``payload`` is the content block without HTTP headers, and ``payload_digest`` is its base32 SHA-1.
    Revisit records have a null payload and report their declared digest and ``payload_bytes``.

    Nothing is dropped silently: ``problem`` is null for valid records and otherwise contains the
    first error. A corrupt byte range produces a row with only its location and error, and reading
    resumes at the next frame. An empty file or directory produces no rows.

    Archives are read in splits of about ``split_bytes``. Set ``streamed=False`` for storage that
    only Spark can access; each task then loads a whole archive into memory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )

    def read_splits(batches: Batches) -> Iterator[tuple]:
        for archive, start, stop, dictionary_offset, *content in iter_batch_rows(
            batches, step=1
        ):
            with (
                _open_archive(archive) if streamed else pa.BufferReader(*content)
            ) as stream:
                split_frames = _FrameReader(stream).between(
                    start, stop, dictionary_offset
                )
                for offset, length, record, error in split_frames:
                    fields = (*[None] * 6, error) if error else _parse_record(record)
                    yield archive, offset, length, *fields

    splits = (
        _pieces(files, split_bytes)
        if streamed
        else files.selectExpr(*_WHOLE_FILE_SPLIT_EXPRS, "content")
    )
    frames = map_batches(
        splits, make_batch_mapper(read_splits, _FRAME_SCHEMA, step=64), _FRAME_SCHEMA
    )
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_digest = F.upper(
        _extract_or_null(headers["warc-payload-digest"], r"(?i)^sha1:(\w{32})$")
    )
    declared_bytes = _extract_or_null(
        "http_head", r"(?im)^content-length: *(\d+)"
    ).try_cast("long")
    return frames.select(
        "archive",
        "offset",
        "length",
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-target-uri"].alias("url"),
        "headers",
        "http_head",
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("digest"))
        .alias("payload_digest"),
        F.coalesce("problem", _header_error(declared_digest)).alias("problem"),
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 32 << 10,
) -> int:
    """Write ``page_id, url, html`` as WARC to an empty or new directory; return the record count.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a response and
    the rest as revisits. Rows tied on that ID are all responses; a null ID is never the lowest.
    IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID`` extension fields. Null or empty URLs
    become ``about:blank``; line breaks and spaces are percent-encoded. Other columns are ignored.

    Each task trains a dictionary on its first records, writes one archive to a temporary path and
    renames it on completion, so task retries are idempotent. Empty input produces no archives.
    """
    spark = pages.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals = materialize(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("count"))
        .filter("count > 1")
        .drop("count")
    )
    captures = skew_join(payloads, originals, "content", "left").select(
        "page_id", "url", "payload", F.nullif("original", "page_id")
    )

    def write_partition(batches: Batches) -> Iterator[tuple]:
        records = (
            _serialize_record(*capture, date)
            for capture in iter_batch_rows(batches, step=64)
        )
        yield (_write_archive(records, output_dir, dictionary_bytes),)

    schema = "records long"
    total_df = map_batches(
        captures, make_batch_mapper(write_partition, schema), schema
    ).agg(F.sum("records"))
    count = total_df.first()[0] or 0
    create_marker(spark, f"{output_dir}/_SUCCESS")
    release(originals)
    return count


def _pieces(files: DataFrame, split_bytes: int) -> DataFrame:
    """Compute input splits: byte ranges with the offset of the dictionary active at their start."""

    def split_archives(batches: Batches) -> Iterator[tuple]:
        for (archive,) in iter_batch_rows(batches):
            with _open_archive(archive) as stream:
                yield from (
                    (archive, *split)
                    for split in _FrameReader(stream).pieces(split_bytes)
                )

    is_large = F.col("length") > split_bytes
    whole_file_splits = files.filter(~is_large).selectExpr(*_WHOLE_FILE_SPLIT_EXPRS)
    large_files = files.filter(is_large)
    if large_files.isEmpty():
        return whole_file_splits
    splits = map_batches(
        large_files.select("path"),
        make_batch_mapper(split_archives, _SPLIT_SCHEMA),
        _SPLIT_SCHEMA,
    )
    return whole_file_splits.union(repartition_for_fan_out(splits))


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _header_error(declared_digest: Column) -> Column:
    headers = F.col("headers")
    record_type = headers["warc-type"]
    needs_target = record_type.isin(
        "response", "resource", "request", "revisit", "conversion"
    )
    checks = {
        "unknown version": F.col("version").isin("WARC/1.0", "WARC/1.1"),
        "no record type": record_type != "",
        "bad record id": headers["warc-record-id"].rlike(r"^<\S+>$"),
        "bad date": headers["warc-date"].rlike(_DATE_PATTERN),
        "wrong content length": headers["content-length"].try_cast("long")
        == F.col("block_bytes"),
        "no target uri": ~needs_target | (headers["warc-target-uri"] != ""),
        "no revisit profile": (record_type != "revisit")
        | (headers["warc-profile"] != ""),
        "wrong payload digest": ~record_type.isin("response", "resource")
        | headers["warc-truncated"].isNotNull()
        | declared_digest.isNull()
        | (declared_digest == F.col("digest")),
    }
    return F.coalesce(
        *(F.when(is_valid, None).otherwise(error) for error, is_valid in checks.items())
    )


class _FrameReader:
    """Read an archive's frames as ``(offset, length, decompressed bytes, error)`` tuples."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, self.size = stream, stream.size()
        self.buffer, self.buffer_start = b"", 0
        self.decompressor = zstandard.ZstdDecompressor()

    def between(
        self, start: int, stop: int, dictionary_offset: int | None
    ) -> Iterator[tuple]:
        """Yield the frames that begin in ``[start, stop)``, omitting valid skippable frames."""
        if dictionary_offset is not None:
            self._step(dictionary_offset)
        while start < stop:
            end, record, error = self._step(start)
            if error or record is not None:
                yield start, end - start, record, error
            start = end

    def pieces(self, split_bytes: int) -> Iterator[tuple[int, int, int | None]]:
        """Yield splits covering the archive, as arguments for `between`.

        A frame is decompressed only if its end cannot be confirmed from the headers.
        """
        offset, latest_dictionary_offset = 0, None
        while offset < self.size:
            start = offset
            dictionary_offset = latest_dictionary_offset
            while offset < self.size and offset - start <= split_bytes:
                if int.from_bytes(self._read(offset, 4), "little") == DICTIONARY_FRAME:
                    latest_dictionary_offset = offset
                offset = self._stated_end(offset) or self._step(offset)[0]
            yield start, offset, dictionary_offset

    def _stated_end(self, start: int) -> int | None:
        """Compute a data frame's end offset from its block headers (RFC 8878).

        Return None unless another data frame begins at that offset.
        """
        header = self._read(start, 8)
        if len(header) < 8 or not header.startswith(_DATA_MAGIC):
            return None
        end = start + zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end < self.size:
            block_header = int.from_bytes(self._read(end, 3), "little")
            is_last = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle else block_header >> 3)
        has_checksum = header[4] >> 2 & 1
        end += 4 * has_checksum
        return end if end < self.size and self._read(end, 4) == _DATA_MAGIC else None

    def _step(self, start: int) -> tuple[int, bytes | None, str | None]:
        """Return `_frame`'s result plus any error. On error, the end is the next frame's start."""
        try:
            return *self._frame(start), None
        except (zstandard.ZstdError, EOFError) as exc:
            error = "cut-off frame" if isinstance(exc, EOFError) else "damaged frame"
            return self._next_frame(start + 1), None, error

    def _frame(self, start: int) -> tuple[int, bytes | None]:
        """Return the frame's end offset and decompressed content (None for skippable frames)."""
        magic, length = struct.unpack("<II", self._read(start, 8).ljust(8))
        if magic & ~0xF == SKIPPABLE_FRAME:
            if start + 8 + length > self.size:
                raise EOFError
            if magic == DICTIONARY_FRAME:
                self._load_dictionary(self._read(start + 8, length))
            return start + 8 + length, None
        decoder = self.decompressor.decompressobj()
        chunks = []
        while not decoder.eof:
            if not (data := self._read(start, _FEED_BYTES)):
                raise EOFError
            chunks.append(decoder.decompress(data))
            start += len(data)
        return start - len(decoder.unused_data), b"".join(chunks)

    def _load_dictionary(self, content: bytes) -> None:
        if content.startswith(_DATA_MAGIC):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        self.decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _next_frame(self, start: int) -> int:
        for offset in range(start, self.size, _FEED_BYTES):
            if (index := self._read(offset, _FEED_BYTES + 3).find(_DATA_MAGIC)) >= 0:
                return offset + index
        return self.size

    def _read(self, start: int, num_bytes: int) -> bytes:
        stop = min(start + num_bytes, self.size)
        if (
            not self.buffer_start
            <= start
            <= stop
            <= self.buffer_start + len(self.buffer)
        ):
            self.buffer_start = start
            self.buffer = self.stream.read_at(max(num_bytes, _READ_BYTES), start)
        return self.buffer[start - self.buffer_start : stop - self.buffer_start]


def _parse_record(record: bytes) -> tuple:
    """Return the version, headers, block length, HTTP headers, payload, digest and framing error."""
    raw_headers, _, rest = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = [line.partition(":") for line in lines]
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in fields}
    block = rest.removesuffix(_BLANK_LINE)
    http_head, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_head = http_head.decode("latin-1")
    error = None
    if len(block) == len(rest):
        error = "no record end"
    elif not all(colon for _, colon, _ in fields):
        error = "malformed header"
    return (
        version,
        headers,
        len(block),
        http_head,
        payload,
        _compute_payload_digest(payload),
        error,
    )


def _serialize_record(
    page_id, url: str | None, payload: bytes, original_page_id, date: str
) -> bytes:
    digest = _compute_payload_digest(payload)

    def make_record_id(record_page_id) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{digest}').urn}>"

    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%b" % (
        len(payload),
        payload if original_page_id is None else b"",
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": _escape_header_value(page_id),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_page_id),
            "Refers-To-Page-ID": _escape_header_value(original_page_id),
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _write_archive(
    records: Iterable[bytes], output_dir: str, dictionary_bytes: int
) -> int:
    records = iter(records)
    sample = []
    sample_bytes = 0
    while sample_bytes <= 64 * dictionary_bytes and (record := next(records, None)):
        sample.append(record)
        sample_bytes += len(record)
    if not sample:
        return 0
    # Skip the optional dictionary if the sample is too small to train it or justify its size.
    dictionary = None
    if dictionary_bytes and len(sample) >= 16 and sample_bytes >= 4 * dictionary_bytes:
        dictionary = zstandard.train_dictionary(dictionary_bytes, sample, k=512, d=8)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    file_system, path = _resolve_file_system(output_dir)
    file_system.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(temp_path, buffer_size=_READ_BYTES) as stream:
        if dictionary:
            content = zstandard.compress(dictionary.as_bytes())
            stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for count, record in enumerate(chain(sample, records), 1):
            stream.write(compressor.compress(record))
    file_system.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():05}.warc.zst"
    )
    return count


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _escape_header_value(value) -> str | None:
    if value is None:
        return None
    return re.sub(r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", str(value))


def _open_archive(archive: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(archive)
    return file_system.open_input_file(path)


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI or local path to an Arrow file system and path."""
    if local_match := re.fullmatch(r"file:/*(/.*)|((?!\w+://).*)", uri):
        return pyarrow.fs.LocalFileSystem(), local_match[1] or local_match[2]
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
