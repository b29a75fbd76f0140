"""Sharded file I/O for binary formats that Spark has no writer for.

Tasks access the files through Arrow's file systems: local or mounted, HDFS, S3 and GCS.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

from screenledger.llm.batches import Batches, batch_by_size, iter_rows
from screenledger.sources.locations import Location
from screenledger.sources.outputs import staged

# Encodes a partition's rows as (source row id, record bytes) pairs.
Encoder = Callable[[Iterable[dict]], Iterator[tuple[int | None, bytes]]]

_MANIFEST_DIR = "_manifest"
_STAGING_DIR = "_attempts"
_ENTRY_DDL = "file string, ordinal long, id long, offset long, length long"
_ENTRY_SCHEMA = pa.schema(
    [("file", pa.string())]
    + [(name, pa.int64()) for name in ("ordinal", "id", "offset", "length")]
)
_ENTRIES_PER_BATCH = 10_000


def write_shards(
    df: DataFrame,
    folder: str,
    encode: Encoder,
    *,
    suffix: str,
    shard_bytes: int,
    manifest_columns: Sequence[str],
    preamble: bytes = b"",
) -> DataFrame:
    """Encode `df`, write it as shards in a new `folder`, and return the persisted manifest.

    Every shard starts with `preamble` and is closed once it reaches `shard_bytes`. The manifest has
    one row per record; `manifest_columns` are SQL expressions over its `file` name, `ordinal` in
    that file, `id`, `offset` and `length`.

    Tasks write to a hidden staging directory, and only files listed in the committed manifest are
    moved out of it. Retried or speculative tasks therefore create no duplicates, and `folder` is
    published atomically.
    """
    spark = df.sparkSession
    target = Location(spark, folder)
    with staged(target) as staging:
        (staging / _STAGING_DIR).make_folder()
        write = partial(
            _write_records, (staging / _STAGING_DIR).uri, suffix, preamble, shard_bytes
        )

        def write_partition(batches: Batches) -> Batches:
            entries = write(encode(iter_rows(batches)))
            for entry_batch in batch_by_size(entries, lambda _: 1, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)

        manifest = df.mapInArrow(write_partition, _ENTRY_DDL).selectExpr(
            *manifest_columns
        )
        manifest.write.parquet((staging / _MANIFEST_DIR / "records").path)
        reader = spark.read.schema(manifest.schema)
        committed = (
            reader.parquet((staging / _MANIFEST_DIR / "records").path)
            .select("file")
            .distinct()
        )
        committed.foreachPartition(partial(_commit_files, staging.uri))
    return reader.parquet((target / _MANIFEST_DIR / "records").path)


def list_shards(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List the `uri`, `file` name and `length` of each shard in `folder`, partitioned by size."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(str(folder))
    )
    file_name_expr = "substring_index(path, '/', -1) AS file"
    return files.selectExpr("_metadata.file_path AS uri", file_name_expr, "length")


def with_record_counts(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's manifest record count as `records`, or null if `folder` has no manifest.

    Files listed only in the manifest have a null `uri`. When a manifest exists, the result is
    repartitioned to about one task per file.
    """
    manifest = Location(files.sparkSession, folder) / _MANIFEST_DIR / "records"
    if not manifest.exists():
        return files.selectExpr("*", "bigint(NULL) AS records")
    counts = files.sparkSession.read.parquet(manifest.path).groupBy("file").count()
    files_with_counts = files.join(
        counts.withColumnRenamed("count", "records"), "file", "full"
    )
    return files_with_counts.repartition(max(files.count(), 1))


def open_shard(uri: str) -> pa.NativeFile:
    """Open a shard for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _write_records(
    folder_uri: str,
    suffix: str,
    preamble: bytes,
    shard_bytes: int,
    records: Iterator[tuple[int | None, bytes]],
) -> Iterator[dict]:
    file_system, folder = _resolve_filesystem(folder_uri)
    for first_record in records:
        name = f"part-{uuid.uuid4().hex}{suffix}"
        with file_system.open_output_stream(f"{folder}/{name}", None, 1 << 20) as shard:
            offset = shard.write(preamble)
            for ordinal, (row_id, record) in enumerate(chain([first_record], records)):
                length = shard.write(record)
                yield dict(
                    zip(_ENTRY_SCHEMA.names, (name, ordinal, row_id, offset, length))
                )
                offset += length
                if offset >= shard_bytes:
                    break


def _commit_files(folder_uri: str, files: Iterable[Row]) -> None:
    file_system, folder = _resolve_filesystem(folder_uri)
    for (name,) in files:
        if not file_system.get_file_info(f"{folder}/{name}").is_file:
            file_system.move(f"{folder}/{_STAGING_DIR}/{name}", f"{folder}/{name}")
