"""Web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles/`` holds ``.warc.zst`` files, in which records are grouped into independent frames
with a seek table at the end. ``index/`` is a Parquet table that maps each record id to its bundle, its frame and its
offset in that frame, so fetching a record decompresses one frame.

Bundles are named by partition id, sequence number and content hash, and are visible only once the index references
them. Spark commits the index, so retried or speculative tasks can't corrupt or duplicate data.
"""

import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelflens.llm.batches import Batches, slice_batches
from shelflens.llm.key_filter import split_by_bloom_filter
from shelflens.llm.seekable import (
    Frame,
    SeekableReader,
    compress_frame,
    build_seek_table,
)
from shelflens.operators.joins import salted_lookup
from shelflens.session import get_shuffle_parallelism
from shelflens.sources.files import Folder, resolve_folder
from shelflens.workspace import materialize

FRAME_BYTES = 1 << 19
BUNDLE_BYTES = 1 << 27
FRAMES_PER_READ = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
    compression_level: int = 3,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new archive at ``path``.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response and the others as
    revisits of it. Frames and bundles are flushed once their uncompressed size reaches ``frame_bytes`` and
    ``bundle_bytes``; a record is never split, regardless of its size.

    Null ids sort last. A null or empty URL is written as ``about:blank``, and characters that are invalid in a header
    are percent-encoded. Duplicate rows are all written, with the same type and record id. Empty input produces an
    archive without bundles, and other columns are ignored.
    """
    bundle_dir = resolve_folder(pages.sparkSession, f"{path}/bundles")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        frames, index, size, bundle_numbers = [], [], 0, count()
        for content, entries in _pack_frames(rows, date, frame_bytes):
            index += [{**entry, "frame": len(frames)} for entry in entries]
            frames.append(compress_frame(content, compression_level))
            size += len(content)
            if size >= bundle_bytes:
                yield _write_bundle(bundle_dir, next(bundle_numbers), frames, index)
                frames, index, size = [], [], 0
        if frames:
            yield _write_bundle(bundle_dir, next(bundle_numbers), frames, index)

    _mark_revisits(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{path}/index")


def read_warc(
    spark: SparkSession, path: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read an archive, optionally filtered by ``lookup_keys``, a single column of ``record_id`` or ``page_id``.

    A revisit has a null ``payload``. It includes the size and digest of the full payload, and references the page and
    record that contain it.
    """
    bundle_dir = resolve_folder(spark, f"{path}/bundles")

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
            with bundle_dir.open(bundle) as file:
                reader = SeekableReader(file)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.frame(frame)
                    records = [
                        _parse_record(
                            content[entry["offset"] : entry["offset"] + entry["length"]]
                        )
                        for entry in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    index = spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{path}/index")
    if lookup_keys is not None:
        index = index.join(lookup_keys, lookup_keys.columns, "left_semi")
    return (
        index.select("bundle", "frame", "offset", "length")
        .repartition(
            get_shuffle_parallelism(spark),
            "bundle",
            F.floor(F.col("frame") / FRAMES_PER_READ),
        )
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload``, its ``digest`` and, for revisits, the ``original`` page.

    Only candidate duplicates are shuffled, and the join is salted to spread copies of a payload across all tasks.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        F.col("url").cast("string").alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    first_page = F.min_by("page", F.struct(F.col("page.id").isNull(), "page"))
    large_payloads = rows.where(F.length("payload") >= min_revisit_bytes)
    digest_groups = large_payloads.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(
        digest_groups.where("copies > 1").drop("copies"), "repeated-payloads"
    )
    is_revisit = ~F.col("page.id").eqNullSafe(F.col("original.id"))
    unique, candidates = split_by_bloom_filter(rows, originals.select("digest"))
    candidates = materialize(
        candidates.withColumn("serial", F.monotonically_increasing_id()),
        "suspect-payloads",
    )
    matched = salted_lookup(candidates, originals, ["digest"], "serial", "left").drop(
        "serial"
    )
    matched = matched.withColumn("original", F.when(is_revisit, F.col("original")))
    return unique.unionByName(matched, allowMissingColumns=True)


def _pack_frames(
    rows: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    content, entries = bytearray(), []
    for row in rows:
        record_id = _record_id(row["page"], row["digest"])
        record = _serialize(record_id, date, **row)
        byte_range = {"offset": len(content), "length": len(record)}
        entries.append(
            {"record_id": record_id, "page_id": row["page"]["id"], **byte_range}
        )
        content += record
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _write_bundle(
    bundle_dir: Folder, bundle_number: int, frames: list[Frame], index: list[dict]
) -> pa.RecordBatch:
    chunks = [*(frame.data for frame in frames), build_seek_table(frames)]
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    name = f"{TaskContext.get().partitionId():06d}-{bundle_number:04d}-{digest.hexdigest()[:24]}.warc.zst"
    bundle_dir.write(name, chunks)
    return pa.RecordBatch.from_pylist(
        [{**entry, "bundle": name} for entry in index], INDEX_SCHEMA
    )


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str) -> str:
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{_target_uri(page)} {page['id']} {digest}"
    ).urn


def _serialize(
    record_id: str,
    date: str,
    page: dict,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_headers if original else http_headers + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, digest)}>",
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["id"],
        }
    return b"".join([_format_headers("WARC/1.1", fields), block, BLANK_LINE])


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(fields["Content-Length"])])
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }
