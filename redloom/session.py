"""Spark session setup, and materialization of intermediate results in a shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A callable like ``stored`` that materializes a DataFrame as a table labeled with its purpose.
Materializer = Callable[..., DataFrame]

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

RECOMMENDED_SETTINGS = {
    # Expressions over twelve columns can generate a method too large for the JVM to JIT-compile, which runs several
    # times slower. Matching the JVM's own limit makes Spark split such a stage into smaller methods instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column takes longer than planning a short job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "redloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: int | str | None) -> Iterator[None]:
    """Temporarily override a Spark config value. Does nothing if ``value`` is None."""
    if value is None:
        yield
        return
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def temporary_conf_default(
    spark: SparkSession, name: str, value: int | str
) -> AbstractContextManager[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    return setting(spark, name, value if spark.conf.get(name, None) is None else None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="redloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str, folder: str | None = None) -> str:
    """Return a unique path under ``folder``, defaulting to the active scratch scope or the shared directory."""
    return f"{folder or _SCRATCH_SCOPE.get() or shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(
    rows: DataFrame,
    purpose: str,
    folder: str | None = None,
    buckets: tuple[int, str] | None = None,
) -> DataFrame:
    """Like ``materialize``, but write a compressed Parquet table, which provides size statistics and column pruning.

    Pass ``buckets`` as (bucket count, column) to avoid shuffling the table in later joins and aggregations on that column.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose, folder)
    if not buckets:
        return materialize_at(rows, path)
    # Bucketing metadata requires a catalog entry, which can be dropped once the table has been resolved.
    table_name = f"redloom_{uuid.uuid4().hex}"
    rows.write.bucketBy(*buckets).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def materialize_at(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist.

    The upstream shuffle files are no longer needed after the write, so Spark is asked to clean them up immediately.
    """
    spark = rows.sparkSession
    with temporary_conf_default(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a version of ``stored`` that writes temporary tables to a new directory, which is deleted on exit."""
    with _scoped_scratch_folder(spark) as folder:
        yield partial(stored, folder=folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect default scratch paths in the block, including nested calls, to a directory that is deleted on exit."""
    with _scoped_scratch_folder(spark) as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


@contextmanager
def _scoped_scratch_folder(spark: SparkSession) -> Iterator[str]:
    folder = scratch_path(spark, "interim")
    sc = spark.sparkContext
    try:
        yield folder
    finally:
        hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(folder)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
