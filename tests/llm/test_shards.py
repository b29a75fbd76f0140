"""Test that shard writes are atomic and that task retries commit no duplicates."""

import pytest
from pyspark import TaskContext

from screenledger.llm.shards import list_shards, write_shards


def write(spark, output_dir, failing_attempts):
    def encode(rows):
        for row in rows:
            if (
                row["id"] % 50 == 40
                and TaskContext.get().attemptNumber() < failing_attempts
            ):
                raise OSError("stopped on purpose")
            yield row["id"], bytes([row["id"]])

    return write_shards(
        spark.range(0, 200, numPartitions=4),
        str(output_dir),
        encode,
        suffix=".bin",
        shard_bytes=16,
        manifest_columns=["file", "offset", "id"],
    )


def test_task_retry_after_partial_write_does_not_duplicate_records(spark, tmp_path):
    output_dir = tmp_path / "out"
    manifest = write(spark, output_dir, failing_attempts=1).collect()
    shards = list_shards(spark, str(output_dir), ".bin").collect()
    files = {row.file: (output_dir / row.file).read_bytes() for row in shards}
    assert len(list(output_dir.rglob("*.bin"))) > len(files)
    assert sorted(b"".join(files.values())) == list(range(200))
    assert [files[file][offset] for file, offset, _ in manifest] == [
        row.id for row in manifest
    ]


def test_failed_job_leaves_no_output_directory(spark, tmp_path):
    with pytest.raises(Exception, match="stopped on purpose"):
        write(spark, tmp_path / "out", failing_attempts=99)
    assert not (tmp_path / "out").exists()
