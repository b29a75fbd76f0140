"""Manage intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from screenledger.sources.locations import Location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ACTIVE_INTERMEDIATES: ContextVar[list[Location] | None] = ContextVar(
    "intermediates", default=None
)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """A new path below `spark.checkpoint.dir`, which every executor can reach."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_scoped_work_dir(spark: SparkSession, prefix: str) -> str:
    """Like `new_work_dir`, but deleted when the enclosing `intermediates` block exits."""
    work_dir = Location(spark, new_work_dir(spark, prefix))
    _register_intermediate(work_dir)
    return work_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` by writing it to a table that survives executor loss.

    Unlike `checkpoint()`, a Parquet table gives the planner accurate size statistics, so it keeps
    choosing suitable join strategies across loop iterations.
    """
    return ScratchTables().store(df)


class ScratchTables:
    """Tracks intermediate tables and deletes them when they are no longer needed.

    Only tables written by this instance are deleted. As a context manager, it deletes all of
    them on exit, so the block's result must be stored elsewhere.
    """

    def __init__(self) -> None:
        self._tables: list[Location] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._keep_newest(0)

    def store(self, df: DataFrame) -> DataFrame:
        """Store `df` as `materialize` does, and clean up the shuffle files used to compute it."""
        spark = df.sparkSession
        table = Location(spark, new_work_dir(spark, "intermediate"))
        self._tables.append(table)
        _register_intermediate(table)
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(table.path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(table.path)

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as the next iteration's result and delete the previous tables."""
        materialized_df = self.store(df)
        self._keep_newest(1)
        return materialized_df

    def advance_to[**P](
        self, query: Callable[P, DataFrame], *args: P.args, **kwargs: P.kwargs
    ) -> DataFrame:
        """Call `advance` on the result of `query`, then delete the query's intermediate tables."""
        with intermediates() as tables:
            result = self.advance(query(*args, **kwargs))
            tables.remove(self._tables[-1])
        _register_intermediate(self._tables[-1])
        return result

    def _keep_newest(self, count: int) -> None:
        while len(self._tables) > count:
            self._tables.pop(0).remove()


@contextmanager
def intermediates() -> Iterator[list[Location]]:
    """Yield a list of the intermediate tables written in the block, and delete them on exit."""
    tables: list[Location] = []
    token = _ACTIVE_INTERMEDIATES.set(tables)
    try:
        yield tables
    finally:
        _ACTIVE_INTERMEDIATES.reset(token)
        for table in tables:
            table.remove()


def keeps_only_result[**P](query: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate `query` to materialize its result and then delete its intermediate tables."""

    @wraps(query)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        return ScratchTables().advance_to(query, *args, **kwargs)

    return wrapper


def _register_intermediate(table: Location) -> None:
    if (tables := _ACTIVE_INTERMEDIATES.get()) is not None:
        tables.append(table)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="screenledger-"))
    return sc.getCheckpointDir()
