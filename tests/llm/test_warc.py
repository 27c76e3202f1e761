import io
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from shelflens.llm.seekable import SeekableReader, compress_frame, build_seek_table
from shelflens.llm.warc import read_warc, write_warc
from tests.llm.samples import frame, generate_text, sha256
from tests.support import columns, rows_of, collect_sorted

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
CAPTURED_AT = datetime(2024, 7, 1, 12, tzinfo=UTC)
# Synthetic pages; one URL and one payload deliberately contain WARC syntax.
ROWS = [
    (1, "https://a.example/", "é" * 50),
    (2, None, "é" * 50),
    (None, "https://a.example/no-id", "é" * 50),
    (3, "", "x" * 99),
    (4, "https://a.example/ü b\r\nWARC-Type: revisit", "x" * 99),
    (5, "https://a.example/5", None),
    (6, "https://a.example/6", ""),
    (7, "https://a.example/7", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 9),
    *[(8, "https://a.example/8", generate_text(50_000, "long"))] * 2,
    *((100 + i, f"https://b.example/{i}", generate_text(60, i)) for i in range(60)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive ü"
    pages_df = frame(
        spark, [dict(zip(PAGE_SCHEMA.names, row)) for row in ROWS], PAGE_SCHEMA
    )
    write_warc(
        pages_df, str(archive_dir), CAPTURED_AT, frame_bytes=3000, bundle_bytes=10_000
    )
    return archive_dir


def test_round_trip(spark, archive):
    expected = [
        (
            page_id,
            len(data),
            sha256(data),
            *(
                ("revisit", 1, None)
                if page_id in (2, None)
                else ("response", None, data)
            ),
        )
        for page_id, data in (
            (page_id, (html or "").encode()) for page_id, _, html in ROWS
        )
    ]
    records_df = read_warc(spark, str(archive))
    actual = collect_sorted(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert actual == sorted(expected, key=lambda row: (row[0] is None, row[0]))


def test_reads_records_by_id(spark, archive):
    revisit, escaped = rows_of(
        read_warc(spark, str(archive), columns(spark, page_id=[2, 4, 999])).orderBy(
            "page_id"
        )
    )
    assert revisit["url"] == "about:blank"
    assert escaped["url"] == "https://a.example/%C3%BC%20b%0D%0AWARC-Type:%20revisit"
    original_df = read_warc(
        spark, str(archive), columns(spark, record_id=[revisit["refers_to_record"]])
    )
    assert collect_sorted(original_df, "page_id", "payload") == [(1, "é".encode() * 50)]


def test_bundles_are_standard_zstd_with_valid_warc_records(archive):
    total_records, total_frames = 0, 0
    for bundle in (archive / "bundles").iterdir():
        frame_count, _, magic = struct.unpack("<IBI", bundle.read_bytes()[-9:])
        assert magic == 0x8F92EAB1 and bundle.name.endswith(".warc.zst")
        total_frames += frame_count
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        stream = io.BufferedReader(reader)
        while version := stream.readline():
            headers = dict(
                line.decode().strip().split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            assert (
                version == b"WARC/1.1\r\n"
                and headers["WARC-Date"] == "2024-07-01T12:00:00Z"
            )
            assert stream.read(int(headers["Content-Length"])).startswith(
                b"HTTP/1.1 200 OK\r\n"
            )
            assert stream.read(4) == b"\r\n\r\n"
            total_records += 1
    assert (
        3
        < len(list((archive / "bundles").iterdir()))
        < total_frames
        < total_records
        == len(ROWS)
    )


def test_corrupt_frame_raises_and_other_frames_stay_readable():
    frames = [compress_frame(content, 3) for content in (b"first", b"second")]
    data = b"".join(frame.data for frame in frames).replace(
        b"first", b"frost"
    ) + build_seek_table(frames)
    reader = SeekableReader(pa.BufferReader(data))
    assert reader.frame(1) == b"second"
    with pytest.raises(ValueError, match="damaged"):
        reader.frame(0)


def test_empty_table(spark, tmp_path):
    write_warc(frame(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURED_AT)
    assert read_warc(spark, str(tmp_path)).count() == 0
