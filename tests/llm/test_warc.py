import base64
import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from orderloom.llm.queries import warc_round_trip
from orderloom.llm.warc import read_warc, write_warc
from orderloom.tables import read_table
from tests.llm.texts import LONG_TEXT, prose, with_conflicting_columns
from tests.support import assert_records_equal, rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, some of which contain WARC syntax.
EDGE_CASE_PAGES = [
    (3, "http://a.example/", "<p>same</p>"),
    *[(0, "http://b.example/ü", "<p>same</p>")] * 2,
    (None, "http://c.example/", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://d.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n🌿\x00\r\n\r\n",
    ),
    (7, "http://e.example/", LONG_TEXT),
    (None, None, "alone"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(payload=b"hello", end=b"\r\n\r\n", version="WARC/1.0", **changed):
    headers = {
        "WARC_Type": "resource",
        "warc_record_id": "<urn:uuid:1>",
        "WARC_Date": "2024-05-02T10:00:00Z",
        "WARC_Target_URI": "\r\n\thttp://a.example/",
        "WARC_Payload_Digest": f"sha1:{digest(payload)}",
        "Content_Length": len(payload),
    } | changed
    lines = [
        f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value
    ]
    return "\r\n".join([version, *lines, "", ""]).encode() + payload + end


def read_bytes(spark, directory, content, *columns):
    (directory / "made up.warc.zst").write_bytes(content)
    streamed_df, buffered_df = (
        read_warc(spark, str(directory), streamed) for streamed in (True, False)
    )
    assert (
        rows(streamed_df)
        == rows(buffered_df)
        == rows(read_warc(spark, str(directory), split_bytes=1))
    )
    return [
        tuple(row) for row in streamed_df.orderBy("offset").select(*columns).collect()
    ]


def test_edge_case_pages_round_trip(spark, tmp_path, like_a_cluster):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    original_ids = [0, None, None, 0, None, 4, None, None, None]
    expected = []
    for (page_id, _, html), original_id in zip(EDGE_CASE_PAGES, original_ids):
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (page_id, len(payload), digest(payload), record_type, original_id, None)
        )
    assert_records_equal(rows(warc_round_trip(spark, str(tmp_path))), expected)


def test_revisits_reference_original_response_and_skip_small_payloads(spark, tmp_path):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA)
    assert write_warc(pages_df, str(tmp_path), min_revisit_bytes=11) == len(
        EDGE_CASE_PAGES
    )
    records = read_warc(spark, str(tmp_path)).collect()
    payloads = {row.record_id: row.payload for row in records}
    revisits = [row for row in records if row.record_type == "revisit"]
    assert [payloads[row.headers["warc-refers-to"]] for row in revisits] == [
        b"<p>same</p>"
    ] * 2
    assert {row.payload for row in records} == {
        None,
        *((page[2] or "").encode() for page in EDGE_CASE_PAGES),
    }
    assert {"about:blank", "http://b.example/ü"} < {row.url for row in records}
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_archive_contains_dictionary_and_one_frame_per_page(
    spark, medium_dir, tmp_path
):
    pages_df = read_table(spark, medium_dir, "pages")
    write_warc(pages_df, str(tmp_path))
    [content] = [file.read_bytes() for file in tmp_path.glob("*.warc.zst")]
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    html_by_id = dict(rows(pages_df, "page_id", "html"))
    offset = 8 + size
    for row in read_warc(spark, str(tmp_path)).orderBy("offset").collect():
        frame = content[offset : row.offset + row.length]
        offset = offset + row.length
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert decompressed.endswith(
            html_by_id.pop(int(row.headers["page-id"])).encode() + b"\r\n\r\n"
        )
    assert (html_by_id, offset) == ({}, len(content))


def test_loads_uncompressed_dictionary_and_ignores_other_skippable_frames(
    spark, tmp_path
):
    texts = [prose(seed).encode() for seed in range(100)]
    dictionary = zstandard.train_dictionary(2000, [*map(record, texts)])
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    first_frame, second_frame = (
        compressor.compress(record(text)) for text in texts[:2]
    )
    content = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    content += first_frame + struct.pack("<II", 0x184D2A50, 3) + b"abc" + second_frame
    actual = read_bytes(spark, tmp_path, content, "url", "payload", "problem")
    assert actual == [("http://a.example/", text, None) for text in texts[:2]]


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # Deliberately corrupted synthetic records and frames.
    invalid_records = {
        "unknown version": record(version="HTTP/1.1"),
        "no record type": record(WARC_Type=None),
        "bad record id": record(warc_record_id="1"),
        "bad date": record(WARC_Date="yesterday"),
        "wrong content length": record(Content_Length=4),
        "no target uri": record(WARC_Target_URI=None),
        "no revisit profile": record(WARC_Type="revisit"),
        "wrong payload digest": record(WARC_Payload_Digest=f"sha1:{digest(b'')}"),
        "no record end": record(end=b"\r\n"),
        "malformed header": record(Note="a\r\nb"),
    }
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid = compress(record())
    frames = [
        *map(compress, invalid_records.values()),
        valid[:-9] + b"?" + valid[-8:],
        valid,
        b"noise",
        valid,
    ]
    actual = read_bytes(spark, tmp_path, b"".join(frames) + valid[:-1], "problem")
    frame_errors = ["damaged frame", None, "damaged frame", None, "cut-off frame"]
    assert actual == [(error,) for error in (*invalid_records, *frame_errors)]


def test_large_archive_is_split_across_tasks(spark, tmp_path):
    random_bytes = random.Random(0).randbytes(150_000)
    # A frame embedded in an incompressible payload must not be parsed as a record.
    payloads = [
        random_bytes
        + zstandard.compress(record(random_bytes[:900]))
        + random_bytes[::-1],
        bytes(400_000),
    ]
    payloads += [prose(seed).encode() for seed in range(200)]
    content = b""
    for batch, checksum in ((payloads[:100], True), (payloads[100:], False)):
        dictionary = zstandard.train_dictionary(2000, [*map(record, batch[2:])])
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=checksum
        )
        content += (
            struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
        )
        content += b"".join(compressor.compress(record(payload)) for payload in batch)
    (tmp_path / "joined.warc.zst").write_bytes(content)
    records = read_warc(spark, str(tmp_path), split_bytes=2000)
    records = records.withColumn("task", F.spark_partition_id()).collect()
    records.sort(key=lambda row: row.offset)
    assert [(row.payload, row.problem) for row in records] == [
        (payload, None) for payload in payloads
    ]
    assert len({row.task for row in records}) == 8


def test_empty_input_and_empty_file_yield_no_records(spark, tmp_path):
    assert write_warc(spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/new") == 0
    assert read_warc(spark, f"{tmp_path}/new").isEmpty()
    assert read_bytes(spark, tmp_path / "new", b"", "problem") == []
