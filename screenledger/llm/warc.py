"""Read and write `.warc.zst` web archives, compressed with a shared dictionary.

Each file starts with a skippable frame containing a Zstandard dictionary, and each WARC 1.1 record
is a separate frame. This allows random access to records by offset, while the dictionary covers
the common headers and markup that would compress poorly in small individual records.
"""

import base64
import datetime as dt
import hashlib
import io
import math
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from screenledger.llm.batches import Batches, batch_by_size, iter_rows
from screenledger.llm.corpus import bounded_sample, min_id_sort_key, replicate_rows
from screenledger.llm.shards import (
    list_shards,
    open_shard,
    with_record_counts,
    write_shards,
)
from screenledger.operators.joins import lookup
from screenledger.sources.workspace import materialize

SUFFIX = ".warc.zst"

# Values defined by the WARC 1.1 standard and its Zstandard supplement.
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"

# Dictionary training fails with too few samples, so smaller sets are repeated to reach this count.
_MIN_EXAMPLES = 16
_READ_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    directory: str,
    *,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 110 << 10,
    dictionary_records: int = 1000,
    dictionary_end_bytes: int = 8192,
    level: int = 3,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new `directory`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id
    becomes a `response` and the others become `revisit` records that refer to it. `captured_at` is
    in UTC and defaults to now. Returns the stored index: `page_id`, `file`, and the `offset` and
    `length` of the record's frame.

    Every file starts with the dictionary, which is trained on at most `dictionary_records` records.
    Long payloads contribute only their first and last `dictionary_end_bytes`, where the
    boilerplate is.

    Null html becomes an empty payload, and long payloads are stored in full. A null URL is written
    as `about:blank`, and whitespace and control characters in URLs are percent-encoded. Null ids
    sort last, with ties broken by ascending URL. Extra copies of a duplicate row become revisits,
    each with a unique record id. Other columns are ignored, and empty input produces no files.
    """
    date = (captured_at or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    samples = _sample_records(captures, date, dictionary_records, dictionary_end_bytes)
    dictionary = _train_dictionary(samples, dictionary_bytes, level)
    header = struct.pack(_SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(dictionary))
    return write_shards(
        _with_originals(captures, min_revisit_bytes),
        directory,
        partial(_compress_records, dictionary, level, date),
        suffix=SUFFIX,
        shard_bytes=file_bytes,
        manifest_columns=["id AS page_id", "file", "offset", "length"],
        preamble=header + dictionary,
    )


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the records of the `.warc.zst` files in `directory`.

    Returns `file`, `record_type`, `record_id`, `page_id`, `url`, `payload` (null for a revisit),
    `payload_bytes` and `payload_digest` (base32 SHA-1), which both describe the full payload, and
    `refers_to`, the id of a revisit's original page. Fields missing from an archive are null.

    The job fails on a truncated frame or record, or on a digest mismatch. If the directory has a
    manifest, it also fails on a missing file or a record count mismatch. An empty directory returns
    no rows.
    """
    files = with_record_counts(list_shards(spark, directory, SUFFIX), directory)
    return files.mapInArrow(_read_files, from_arrow_schema(_RECORD_SCHEMA))


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add an `original` column linking each duplicate capture to the first page with its payload.

    The lookup table holds only duplicated payloads. It is materialized first, so the planner can
    avoid shuffling the payloads when the table is small.
    """
    hashed = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page_key = min_id_sort_key("page_id", "url")
    duplicates = materialize(
        hashed.where(F.length("payload") >= min_bytes)
        .groupBy("content", page_key.alias("original"))
        .agg(F.count("*").alias("times"))
        .groupBy("content")
        .agg(
            F.min(F.struct("original", "times")).alias("first"),
            F.sum("times").alias("copies"),
        )
        .where("copies > 1")
        .select("content", "first.*")
    )
    joined = lookup(hashed, duplicates, "content")
    is_original = F.col("original").eqNullSafe(page_key)

    def mark_revisits(df: DataFrame, is_revisit: Column) -> DataFrame:
        original = F.when(is_revisit, F.col("original")).alias("original")
        return df.select(*captures.columns, original)

    max_copies, total_copies = (
        duplicates.where("times > 1").agg(F.max("times"), F.sum("times")).first()
    )
    if max_copies is None:
        return mark_revisits(joined, ~is_original)
    # Exact duplicate rows are indistinguishable, so keep one and replicate it with a copy index.
    is_duplicated_original = is_original & (F.col("times") > 1)
    deduplicated = joined.where(is_duplicated_original).dropDuplicates(["content"])
    replicas = replicate_rows(deduplicated, "content", max_copies, total_copies)
    return mark_revisits(joined.where(~is_duplicated_original), ~is_original).union(
        mark_revisits(replicas, F.col("copy") > 0)
    )


def _sample_records(
    captures: DataFrame, date: str, max_records: int, end_bytes: int
) -> list[bytes]:
    head_and_tail = F.substring("payload", 1, end_bytes), F.substring(
        "payload", -end_bytes, end_bytes
    )
    is_long = F.length("payload") > 2 * end_bytes
    truncated = captures.select(
        "page_id",
        F.substring("url", 1, end_bytes).alias("url"),
        F.when(is_long, F.concat(*head_and_tail))
        .otherwise(F.col("payload"))
        .alias("payload"),
    )
    sample = bounded_sample(truncated, max_records).collect()
    return sorted(_format_record(date, **page.asDict()) for page in sample)


def _train_dictionary(samples: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw sample content if training fails."""
    training_samples = samples * math.ceil(_MIN_EXAMPLES / max(len(samples), 1))
    try:
        return zstandard.train_dictionary(
            size, training_samples, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compress_records(
    dictionary: bytes, level: int, date: str, pages: Iterable[dict]
) -> Iterator[tuple[int | None, bytes]]:
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    for page in pages:
        yield page["page_id"], compressor.compress(_format_record(date, **page))


def _format_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    digest = _sha1(payload)
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    # Response ids are deterministic so revisits can derive them. Revisit ids are never referenced.
    record_id = (
        f"<{uuid.uuid4().urn}>" if original else _record_id(date, page_id, url, digest)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _RECORD_END


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _record_id(date: str, page_id: int | None, url: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {digest} {url}').urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_files(batches: Batches) -> Batches:
    for archive in iter_rows(batches):
        name, expected_count, actual_count = archive["file"], archive["records"], 0
        if archive["uri"] is None:
            raise FileNotFoundError(f"{name} is in the manifest, but missing")
        with open_shard(archive["uri"]) as file:
            records = (record | {"file": name} for record in _read_records(file))
            for batch in batch_by_size(records, _size_in_memory, _BATCH_BYTES):
                actual_count += len(batch)
                yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
        if expected_count not in (None, actual_count):
            raise ValueError(
                f"{name} has {actual_count} records, but {expected_count} in the manifest"
            )


def _size_in_memory(record: dict) -> int:
    return sum(
        len(value) for value in record.values() if isinstance(value, str | bytes)
    )


class _StrictFrameReader(io.RawIOBase):
    """Decompresses consecutive frames. Unlike `stream_reader`, raises if the last is truncated."""

    def __init__(self, file: BinaryIO, decompressor: zstandard.ZstdDecompressor):
        self._pieces = self._decompress(file, decompressor)
        self._piece = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (size := self._piece.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._piece = io.BytesIO(chunk)
        return size

    @staticmethod
    def _decompress(
        file: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[bytes]:
        frame, unused = None, b""
        while data := unused or file.read(_READ_BYTES):
            frame = frame or decompressor.decompressobj()
            yield frame.decompress(data)
            frame, unused = (None, frame.unused_data) if frame.eof else (frame, b"")
        if frame:
            raise ValueError("the last frame is cut short")


def _read_records(file: BinaryIO) -> Iterator[dict]:
    dictionary = zstandard.ZstdCompressionDict(_read_dictionary(file))
    stream = io.BufferedReader(
        _StrictFrameReader(file, zstandard.ZstdDecompressor(dictionary))
    )
    while fields := _read_header(stream):
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield _parse_record(fields, block)


def _read_dictionary(file: BinaryIO) -> bytes:
    """Read the leading dictionary, decompressing it if needed. Return empty bytes if absent."""
    magic, size = struct.unpack(
        _SKIPPABLE_HEADER_FORMAT, file.read(struct.calcsize(_SKIPPABLE_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return b""
    content = file.read(size)
    if len(content) < size:
        raise ValueError("the dictionary is cut short")
    if content.startswith(zstandard.FRAME_HEADER):
        return zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return content


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Parse the fields between the start line and the next blank line, keyed by lowercase name."""
    stream.readline()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    content = io.BytesIO(block)
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields = _read_header(content) if is_http else {}
    declared_digest = re.fullmatch(
        r"sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    if fields["warc-type"] == "revisit":
        payload = None
        digest = declared_digest and declared_digest[1]
        size = _parse_int_field(http_fields, "content-length")
    else:
        payload = content.read()
        size, digest = len(payload), _sha1(payload)
        if declared_digest and declared_digest[1] != digest:
            raise ValueError(
                f"record {fields.get('warc-record-id')} contradicts its digest"
            )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "page_id": _parse_int_field(fields, "warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_int_field(fields, "warc-refers-to-page-id"),
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    return int(value) if re.fullmatch(r"-?\d+", value) else None
