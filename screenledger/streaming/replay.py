"""Backfill a streaming job by replaying archived tables in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import indicator
from screenledger.operators.portions import repartition_by_group_size
from screenledger.sources.digests import ChangedInputError, content_digest
from screenledger.sources.inputs import read_stream, read_table
from screenledger.sources.locations import Location
from screenledger.sources.outputs import staged
from screenledger.streaming.job import StreamJob

NUM_BATCHES = 3

_SOURCE_FILE = "_source.txt"
# Up to this many batches are written with one scan each. Above that, a single shuffle is used.
_MAX_SCANS = 4

# The arrival time column of each table.
ARRIVAL_COLUMNS = {
    "issue_daily": "loaded_at",
    "assets_history": "export_date",
    "closed_case_export": "completed_date",
}


def replay(job: StreamJob, data_dir: str, num_batches: int = NUM_BATCHES) -> DataFrame:
    """Replay the job's inputs in `num_batches` arrival date ranges and return its result.

    Each batch is moved into the landing directory as a unit, and the job is resumed from its
    checkpoint for each one. An interrupted replay resumes with the remaining batches. Resuming
    with different input data or a different batch count raises `ChangedInputError`.
    """
    replay_dir = Location(job.spark, job.output_dir) / "replay"
    table_dirs = {table: replay_dir / table for table in job.inputs}
    for table, table_dir in table_dirs.items():
        _split_by_arrival(data_dir, table, num_batches, table_dir / "pending")
        (table_dir / "landed").make_folder()
    streams = [
        read_stream(job.spark, (table_dir / "landed").path, table)
        for table, table_dir in table_dirs.items()
    ]
    for batch_index in range(num_batches):
        for table_dir in table_dirs.values():
            batch_dir = table_dir / "pending" / f"delivery={batch_index}"
            if batch_dir.exists():
                batch_dir.move_to(table_dir / "landed" / str(batch_index))
        job.start(*streams).awaitTermination()
    return job.result()


def _split_by_arrival(
    data_dir: str, table: str, num_batches: int, target: Location
) -> None:
    """Partition a table into one directory per batch, unless the target already exists.

    Each batch covers roughly the same number of whole arrival days. A scan task never writes to
    multiple directories, since it would have to sort all its rows first. An empty batch gets no
    directory, so it does not trigger a micro-batch.
    """
    arrival_col = ARRIVAL_COLUMNS[table]
    source_df = read_table(target.spark, data_dir, table, needs=[arrival_col])
    fingerprint = f"{content_digest(source_df)} in {num_batches} batches"
    if target.exists():
        if (target / _SOURCE_FILE).read_text() != fingerprint:
            raise ChangedInputError(
                f"{target.path} replays other rows or batches of {table}"
            )
        return
    arrival_day = F.unix_date(F.to_date(arrival_col))
    probabilities = [i / num_batches for i in range(1, num_batches + 1)]
    cutoffs = (
        source_df.select(arrival_day.alias("day"))
        .distinct()
        .approxQuantile("day", probabilities, 0.0)
    )
    batch_index = sum(
        (indicator(arrival_day > int(cutoff)) for cutoff in cutoffs), F.lit(0)
    )
    with staged(target) as staging:
        if num_batches > _MAX_SCANS:
            partitioned_df = repartition_by_group_size(
                source_df.withColumn("delivery", batch_index), "delivery"
            )
            partitioned_df.write.parquet(staging.path, partitionBy="delivery")
        else:
            for i in range(num_batches):
                if not (batch_df := source_df.filter(batch_index == i)).isEmpty():
                    batch_df.write.parquet((staging / f"delivery={i}").path)
        (staging / _SOURCE_FILE).write_text(fingerprint)
