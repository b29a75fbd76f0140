"""Batching helpers that bound memory usage in Arrow tasks."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

_ROWS_PER_CHUNK = 64


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one small chunk at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            yield from batch.slice(start, _ROWS_PER_CHUNK).to_pylist()


def batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive `items`, yielding each batch as soon as its total size reaches `limit`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_of(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
